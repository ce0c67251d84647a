"""Output directories with atomic commits across multiple tables.

Overwriting a Parquet directory deletes the old table before the new one is complete, and appending
is not idempotent. Every write therefore goes to a draft directory. A small numbered manifest,
written last, commits the drafts, which are then renamed into place::

    reports/
      monthly_summary/part-*.parquet                   current data, for any Parquet reader
      _manifest/0000000007.json
      _versions/monthly_summary/0000000006-3f9c2a1b/   drafts and superseded versions

A job that fails before writing its manifest makes no changes visible to readers. If it fails
afterwards, the next job to open the zone completes the renames.

Each run deletes the superseded versions and manifests that it wrote, so a long-running stream uses
bounded storage. Versions written by earlier runs are only archived, and
``Zone.unused_folders`` lists them for a retention policy to clean up.
"""

import json
import logging
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, field, replace
from threading import RLock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlens.errors import (
    ConcurrentUpdateError,
    LedgerError,
    MissingInputError,
    SchemaError,
)
from ledgerlens.functions.frames import column, union_all
from ledgerlens.skew.joins import with_keys_in, with_keys_not_in
from ledgerlens.sources import filesystem
from ledgerlens.sources.filesystem import OwnedPaths, TemporaryFolder, escape_glob, join
from ledgerlens.sources.scratch import scratch_scope, shared_folder

log = logging.getLogger(__name__)

_MANIFESTS = "_manifest"
_VERSIONS = "_versions"
_RETAINED_MANIFESTS = 8

# Grace period for a job that has just committed to finish its renames before another takes over.
_RENAME_SECONDS = 2

# Auto-compaction runs once the appends since the last compaction reach both this count and this
# fraction of the appends already compacted. This limits write amplification.
MAX_SMALL_APPENDS = 16
REWRITE_FRACTION = 0.25

_Filter = Callable[[DataFrame], DataFrame]

_commit_lock = RLock()
_own_paths = OwnedPaths()


@dataclass(frozen=True)
class _TableMetadata:
    """A table's manifest entry. ``edition`` and ``drafts`` (oldest first) name version directories.

    ``edition`` is the table's base version, and ``appends`` counts the appends since. ``drafts``
    have yet to be moved into the table directory; if they include the base version, the existing
    directory is archived as ``retires``. ``key`` is set if an upsert wrote the base version.
    """

    edition: str
    schema: dict | None = None
    partition_by: list[str] = field(default_factory=list)
    compression: str = "snappy"
    appends: int = 0
    folded_appends: int = 0
    key: list[str] = field(default_factory=list)
    drafts: list[str] = field(default_factory=list)
    retires: str | None = None

    @property
    def content(self) -> str:
        """An identifier for the exact set of files in the table directory."""
        return f"{self.edition}-{self.appends}"


@dataclass(frozen=True)
class _Manifest:
    """A snapshot of a zone: its table metadata and each stream's last committed batch ID."""

    number: int = 0
    tables: dict[str, _TableMetadata] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)


class Zone:
    """A directory of named Parquet tables and saved models.

    If no path is given, the zone uses a new directory under the cluster's shared directory.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path or join(shared_folder(spark), f"output-{uuid4().hex}"))
        self._settled = _Manifest()

    def names(self) -> list[str]:
        """List the published tables and models."""
        return sorted(self._manifest().tables)

    def has(self, name: str) -> bool:
        """Return whether a table or model has been published."""
        return name in self._manifest().tables

    def read(self, name: str, *, or_empty: StructType | str | None = None) -> DataFrame:
        """Read a table. If ``or_empty`` provides a schema, a missing table reads as empty.

        As with any directory scan, the result is only valid until the table is replaced.
        """
        if or_empty is not None and not self.has(name):
            return self.spark.createDataFrame([], or_empty).limit(0)
        return self._read(name, self._table(name))

    def look_up(
        self,
        name: str,
        batch_df: DataFrame,
        *key: str,
        or_empty: StructType | str | None = None,
    ) -> DataFrame:
        """Read the rows of a table whose key appears in ``batch_df``.

        A small batch requires a table scan but no shuffle.
        """
        if not self.has(name):
            return self.read(name, or_empty=or_empty)
        return with_keys_in(self.read(name), batch_df, *key)

    def location(self, name: str) -> str:
        """Return the stable path where external tools can read the current table or model."""
        self._table(name)
        return join(self.path, name)

    def edition(self, name: str) -> str:
        """Return the table's base version ID, which changes on rewrites but not on appends."""
        return self._table(name).edition

    def was_upserted(self, name: str) -> bool:
        """Return whether an upsert wrote the base version, leaving the row order undefined."""
        return bool(self._table(name).key)

    def last_batch(self, stream_name: str) -> int:
        """Return a stream's last committed batch ID, or -1 if there is none."""
        return self._manifest().batches.get(stream_name, -1)

    def unused_folders(self) -> list[str]:
        """List version directories that are superseded or were orphaned by an interrupted job.

        Call this only while no job is writing, since uncommitted drafts would be listed too.
        """
        return [
            self._aside(name, version)
            for name in self._manifest().tables
            for version in filesystem.list_names(self.spark, self._aside(name))
        ]

    def publish(self, name: str, rows: DataFrame, **write_options) -> DataFrame:
        """Overwrite one table and read it back. See ``Update.replace`` for the write options."""
        with self.update() as update:
            update.replace(name, rows, **write_options)
        return self.read(name)

    def publish_if_absent(
        self, name: str, build_initial_df: Callable[[], DataFrame]
    ) -> None:
        """Create a table with its initial rows if it does not already exist."""
        if not self.has(name):
            self.publish(name, build_initial_df())

    @contextmanager
    def update(self) -> Iterator["Update"]:
        """Collect writes and commit them atomically if the block exits without an error.

        Scratch tables materialized inside the block are deleted on exit.
        """
        update = Update(self, self._manifest())
        with scratch_scope(), update._cleanup:
            try:
                yield update
            except Exception:
                update._remove_unused({})
                raise
        if update.tables or update.batches:
            self._commit(update)
            log.info("Published %s in %s", sorted(update.tables), self.path)

    def _commit(self, update: "Update") -> None:
        with _commit_lock:
            created = False
            while not created:
                latest = self._manifest()
                for name in update.tables:
                    if latest.tables.get(name) != update.start.tables.get(name):
                        update._remove_unused({})
                        raise ConcurrentUpdateError(
                            f"Another job changed {name} in {self.path}"
                        )
                manifest = _Manifest(
                    latest.number + 1,
                    latest.tables | update.tables,
                    latest.batches | update.batches,
                )
                path, content = self._manifest_path(manifest.number), json.dumps(
                    asdict(manifest)
                )
                created = filesystem.create_file(self.spark, path, content.encode())
            tables = {
                name: self._settle(name, table)
                for name, table in manifest.tables.items()
            }
            self._settled = replace(manifest, tables=tables)
            update._remove_unused(update.tables)
        _own_paths.add(path)
        _own_paths.remove_if_own(
            self.spark, self._manifest_path(latest.number - _RETAINED_MANIFESTS)
        )

    def _manifest(self) -> _Manifest:
        manifest_dir = join(self.path, _MANIFESTS)
        with _commit_lock:
            latest_file = filesystem.find_max_name(self.spark, manifest_dir, "*.json")
            if latest_file is None:
                return _Manifest()
            if latest_file != f"{_format_version(self._settled.number)}.json":
                stored = json.loads(
                    filesystem.read_text(self.spark, join(manifest_dir, latest_file))
                )
                committed = {
                    name: _parse_table_metadata(name, t)
                    for name, t in stored["tables"].items()
                }
                if any(map(self._awaits_renames, committed, committed.values())):
                    time.sleep(_RENAME_SECONDS)
                tables = {
                    name: self._settle(name, table) for name, table in committed.items()
                }
                self._settled = _Manifest(stored["number"], tables, stored["batches"])
            return self._settled

    def _awaits_renames(self, name: str, table: _TableMetadata) -> bool:
        draft_dirs = (self._aside(name, version) for version in table.drafts)
        return any(
            filesystem.find_max_name(self.spark, path, "[!_.]*") for path in draft_dirs
        )

    def _settle(self, name: str, table: _TableMetadata) -> _TableMetadata:
        """Move committed drafts into the table directory. Safe to retry after a partial run."""
        table_dir = join(self.path, name)
        for version in table.drafts:
            draft_dir = self._aside(name, version)
            if not filesystem.exists(self.spark, draft_dir):
                continue
            if version != table.edition:
                filesystem.move_data_files(self.spark, draft_dir, table_dir, version)
                continue
            if table.retires and filesystem.exists(self.spark, table_dir):
                filesystem.move(self.spark, table_dir, self._aside(name, table.retires))
            filesystem.move(self.spark, draft_dir, table_dir)
        return replace(table, drafts=[], retires=None)

    def _manifest_path(self, number: int) -> str:
        return join(self.path, _MANIFESTS, f"{_format_version(number)}.json")

    def _aside(self, *names: str) -> str:
        return join(self.path, _VERSIONS, *names)

    def _table(self, name: str) -> _TableMetadata:
        table = self._manifest().tables.get(name)
        if table is None:
            raise MissingInputError(f"There is no {name} in {self.path}")
        return table

    def _read(self, name: str, table: _TableMetadata) -> DataFrame:
        return self._scan(table, self._base_folders(name, table))

    def _base_folders(self, name: str, table: _TableMetadata) -> list[str]:
        draft_dirs = [self._aside(name, version) for version in table.drafts]
        return (
            draft_dirs
            if table.edition in table.drafts
            else [join(self.path, name), *draft_dirs]
        )

    def _scan(self, table: _TableMetadata, directories: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        reader = self.spark.read.schema(schema)
        paths = list(map(escape_glob, directories))
        if not table.partition_by:
            return reader.parquet(*paths)
        return union_all(map(reader.parquet, paths)).select(*map(column, schema.names))


@dataclass(frozen=True)
class WrittenRows:
    """Parquet files under ``Update.workspace`` that can be moved into a table without a rewrite."""

    folder: str
    schema: StructType


class Update:
    """The pending writes of one ``Zone.update`` block.

    Each write returns its rows read back from disk, valid inside the block. Afterwards, read the zone.
    """

    def __init__(self, zone: Zone, start: _Manifest):
        self.zone = zone
        self.start = start
        self.tables: dict[str, _TableMetadata] = {}
        self.batches: dict[str, int] = {}
        self._written: list[tuple[str, str]] = []
        self._cleanup = ExitStack()

    def replace(
        self,
        name: str,
        rows: DataFrame | WrittenRows,
        *,
        partition_by: Sequence[str] = (),
        compression: str = "snappy",
    ) -> DataFrame:
        """Overwrite the table with the given rows."""
        write_options = {"partition_by": list(partition_by), "compression": compression}
        table = replace(
            self._new_edition(name), schema=rows.schema.jsonValue(), **write_options
        )
        return self._write(name, table, table.edition, rows)

    def append(
        self, name: str, rows: DataFrame | WrittenRows, *, fold: bool = False
    ) -> DataFrame:
        """Append rows, matching columns by name. Columns missing from either side read as null.

        ``fold`` enables periodic compaction of small files. Leave it off for a table used as a
        streaming source, because the stream would treat the compacted files as new data.
        """
        table = self._current(name)
        if table is None:
            return self.replace(name, rows)
        if fold and table.appends >= max(
            MAX_SMALL_APPENDS, REWRITE_FRACTION * table.folded_appends
        ):
            self.compact(name, lambda df: df.hint("rebalance"))
            table = replace(
                self.tables[name], folded_appends=table.folded_appends + table.appends
            )
        schema = _evolve_schema(name, table, rows)
        draft = self._new_version(name)
        drafts = [*table.drafts, draft]
        table = replace(table, schema=schema, appends=table.appends + 1, drafts=drafts)
        return self._write(name, table, draft, rows)

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert rows, replacing all existing rows with the same key. Keys must not be null.

        The whole table is rewritten (copy-on-write). Only the upserted rows are returned.
        """
        table = self._current(name)
        if table is None:
            return self.replace(name, rows)
        table = replace(table, schema=_evolve_schema(name, table, rows))
        version = self._new_version(name)
        upserted_df = self._write(name, table, version, rows)
        unchanged_df = with_keys_not_in(self.zone._read(name, table), upserted_df, *key)
        write_options = {
            "partition_by": table.partition_by,
            "compression": table.compression,
        }
        self.replace(name, unchanged_df.unionByName(upserted_df), **write_options)
        self.tables[name] = replace(self.tables[name], key=list(key))
        return upserted_df

    def compact(self, name: str, transform: _Filter = lambda df: df) -> DataFrame:
        """Rewrite a table, using ``transform`` to control how rows are partitioned into files."""
        table = self._current(name) or self.zone._table(name)
        df = transform(self.zone._read(name, table))
        return self.replace(
            name, df, partition_by=table.partition_by, compression=table.compression
        )

    def reserve_folder(self, name: str) -> str:
        """Return a new draft path for saving a model, published as ``name`` on commit."""
        self.tables[name] = self._new_edition(name)
        return self.zone._aside(name, self.tables[name].edition)

    def workspace(self) -> str:
        """Return an empty temporary directory in the zone, deleted when the block exits."""
        temp_dir = TemporaryFolder(self.zone.spark, self.zone._aside())
        self._cleanup.callback(temp_dir.remove)
        return temp_dir.path

    def record_batch(self, stream_name: str, batch_id: int) -> None:
        """Record a stream's batch ID, to be committed atomically with the writes."""
        self.batches[stream_name] = batch_id

    def _current(self, name: str) -> _TableMetadata | None:
        return self.tables.get(name) or self.start.tables.get(name)

    def _new_edition(self, name: str) -> _TableMetadata:
        published = self.start.tables.get(name)
        path = join(self.zone.path, name)
        if (
            not published
            and filesystem.exists(self.zone.spark, path)
            and not self.zone.has(name)
        ):
            raise LedgerError(f"{path} exists, but is not a table that a job published")
        version = self._new_version(name)
        return _TableMetadata(
            version, drafts=[version], retires=published and published.content
        )

    def _new_version(self, name: str) -> str:
        version = f"{_format_version(self.start.number + 1)}-{uuid4().hex[:8]}"
        self._written.append((name, version))
        _own_paths.add(self.zone._aside(name, version))
        return version

    def _write(
        self,
        name: str,
        table: _TableMetadata,
        version: str,
        rows: DataFrame | WrittenRows,
    ) -> DataFrame:
        draft_dir = self.zone._aside(name, version)
        if isinstance(rows, WrittenRows):
            filesystem.move(self.zone.spark, rows.folder, draft_dir)
        else:
            partition_cols = table.partition_by or None
            rows.write.parquet(
                draft_dir, partitionBy=partition_cols, compression=table.compression
            )
        self.tables[name] = table
        return self.zone._scan(table, [draft_dir])

    def _remove_unused(self, published: dict[str, _TableMetadata]) -> None:
        """Delete versions written by this run that are obsolete once these tables are published."""
        version_path = self.zone._aside
        unused = set(self._written)
        for name, table in published.items():
            previous = self.start.tables.get(name)
            if (
                table.edition in table.drafts
                or version_path(name, previous.content) in _own_paths
            ):
                _own_paths.add(version_path(name, table.content))
            if previous:
                unused.add((name, previous.content))
            unused.discard((name, table.content))
        for name, version in unused:
            _own_paths.remove_if_own(self.zone.spark, version_path(name, version))


def _format_version(number: int) -> str:
    return f"{number:010d}"


def _parse_table_metadata(name: str, fields: dict) -> _TableMetadata:
    """Parse a manifest entry, rejecting legacy entries with upserts not yet applied to the table."""
    if fields.pop("upserts", None):
        raise SchemaError(
            f"Table {name} has pending upserts; compact it with the older library"
        )
    return _TableMetadata(**fields)


def _evolve_schema(
    name: str, table: _TableMetadata, rows: DataFrame | WrittenRows
) -> dict:
    """Add new columns from ``rows`` to a table's schema. Existing columns must keep their type."""
    schema = StructType.fromJson(table.schema)
    stored_types = {
        stored.name.lower(): stored.dataType.simpleString() for stored in schema
    }
    for incoming in rows.schema:
        incoming_type = incoming.dataType.simpleString()
        stored_type = stored_types.get(incoming.name.lower())
        if stored_type is None:
            schema.add(incoming)
        elif stored_type != incoming_type:
            raise SchemaError(
                f"{name}.{incoming.name} is {stored_type}, not {incoming_type}"
            )
    return schema.jsonValue()
