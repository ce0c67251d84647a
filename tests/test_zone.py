"""Tests for atomic zone updates and scratch table storage in the shared directory."""

import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pandas as pd
import pytest

from ledgerlens.errors import (
    ConcurrentUpdateError,
    LedgerError,
    MissingInputError,
    SchemaError,
)
from ledgerlens.plans.upkeep import compact_tables
from ledgerlens.sources import filesystem
from ledgerlens.sources import zone as zones
from ledgerlens.sources.scratch import materialize, scratch_scope, shared_folder
from ledgerlens.sources.zone import Zone
from tests.stops import stopped_at_commit
from tests.support import assert_rows, create_df


@pytest.fixture
def zone(spark, tmp_path) -> Zone:
    return Zone(spark, tmp_path / "reports [new]")


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, "id long, text string", *rows)


def assert_stored_rows(zone, table_name, *expected):
    table_dir = Path(zone.path) / table_name
    assert zone.location(table_name) == str(table_dir)
    assert sorted(pd.read_parquet(table_dir).itertuples(index=False)) == sorted(
        expected
    )
    assert_rows(
        zone.spark.read.parquet(filesystem.escape_glob(str(table_dir))), *expected
    )
    assert_rows(zone.read(table_name), *expected)


def test_table_path_is_stable_and_contains_only_current_rows(zone, pairs):
    zone.publish("table", pairs((1, "old")))
    zone.publish("table", pairs((2, "new")))
    with zone.update() as update:
        update.append("table", pairs((3, "more")))
        assert_stored_rows(zone, "table", (2, "new"))
    assert_stored_rows(zone, "table", (2, "new"), (3, "more"))
    assert list(Path(zone.location("table")).glob("*.snappy.parquet"))
    assert zone.unused_folders() == []


def test_overwritten_data_from_previous_run_is_retained(zone, pairs, monkeypatch):
    zone.publish("table", pairs((1, "old")))
    monkeypatch.setattr(zones, "_own_paths", filesystem.OwnedPaths())
    with zone.update() as update:
        update.append("table", pairs((2, "more")))
    zone.publish("table", pairs((3, "new")))
    (unused_dir,) = zone.unused_folders()
    assert sorted(pd.read_parquet(unused_dir).id) == [1, 2]
    assert_stored_rows(zone, "table", (3, "new"))


def test_publish_does_not_overwrite_unmanaged_directory(zone, pairs):
    (Path(zone.path) / "table").mkdir(parents=True)
    with pytest.raises(LedgerError, match="not a table"):
        zone.publish("table", pairs((1, "a")))


@pytest.mark.parametrize("moves_made", range(4))
def test_recovery_completes_interrupted_renames(
    spark, zone, pairs, monkeypatch, moves_made
):
    zone.publish("replaced", pairs((1, "old")))
    zone.publish("appended", pairs((1, "old")))
    original_move = filesystem.move
    remaining_moves = iter(range(moves_made, -1, -1))

    def move_or_fail(*args) -> None:
        if not next(remaining_moves):
            raise OSError("simulated stop")
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="simulated stop"):
        patch.setattr(filesystem, "move", move_or_fail)
        with zone.update() as update:
            update.replace("replaced", pairs((2, "new")))
            update.append(
                "appended", pairs((2, "a"), (3, "b")).repartitionByRange(2, "id")
            )
    reopened_zone = Zone(spark, zone.path)
    assert_stored_rows(reopened_zone, "replaced", (2, "new"))
    assert_stored_rows(reopened_zone, "appended", (1, "old"), (2, "a"), (3, "b"))


def test_file_and_manifest_counts_stay_bounded_across_batches(zone, pairs):
    for batch in range(50):
        with zone.update() as update:
            update.append("appended", pairs((batch, "a")), fold=True)
            update.upsert("upserted", pairs((batch % 3, str(batch))), ["id"])
        assert len(list(Path(zone.path).glob("_manifest/*.json"))) < 10
        assert len(list(Path(zone.path).rglob("*.parquet"))) < 32
    assert_stored_rows(zone, "appended", *((batch, "a") for batch in range(50)))
    assert_rows(zone.read("upserted"), (0, "48"), (1, "49"), (2, "47"))
    assert zone.unused_folders() == []


def test_failed_commit_leaves_all_tables_unchanged(zone, pairs):
    zone.publish("first", pairs((1, "old")))
    with stopped_at_commit(1), zone.update() as update:
        update.replace("first", pairs((1, "new")))
        update.replace("second", pairs((2, "new")))
    assert zone.names() == ["first"]
    assert_rows(zone.read("first"), (1, "old"))


def test_reading_missing_table_raises_unless_fallback_schema_is_given(zone):
    with pytest.raises(MissingInputError, match="absent"):
        zone.read("absent")
    assert_rows(zone.read("absent", or_empty="id long"))


def test_append_aligns_columns_by_name_and_rejects_type_mismatch(spark, zone, pairs):
    with zone.update() as update:
        update.append("table", pairs((1, "a")))
        update.append("table", create_df(spark, "flag boolean, id long", (True, 2)))
        with pytest.raises(SchemaError, match="table.id is bigint"):
            update.append("table", create_df(spark, "id string", ("3",)))
    assert_rows(zone.read("table"), (1, "a", None), (2, None, True))


def test_append_preserves_partitioning_and_compression(zone, pairs):
    zone.publish("table", pairs((1, "a")), partition_by=["id"], compression="gzip")
    with zone.update() as update:
        update.append("table", pairs((2, "b")))
    assert_rows(zone.read("table"), (1, "a"), (2, "b"))
    assert list(Path(zone.location("table")).glob("id=2/*.gz.parquet"))


def test_upsert_replaces_all_rows_per_key_and_is_visible_to_external_readers(
    zone, pairs
):
    expected = [(0, "a"), (0, "a"), (1, "b"), (9, "kept"), (9, "kept")]
    zone.publish("table", pairs(*expected))
    for step in range(6):
        updated_rows = [(step % 4, f"{step}a"), (step % 4, f"{step}b")]
        expected = [row for row in expected if row[0] != step % 4] + updated_rows
        with zone.update() as update:
            assert_rows(
                update.upsert("table", pairs(*updated_rows), ["id"]), *updated_rows
            )
        assert_stored_rows(zone, "table", *expected)

    assert_rows(compact_tables(zone.spark, zone.path, ["table"]))
    assert_stored_rows(zone, "table", *expected)


def test_legacy_manifest_is_readable_unless_it_has_pending_upserts(spark, zone, pairs):
    zone.publish("table", pairs((1, "a")))
    manifest = json.loads(Path(zone.path, "_manifest/0000000001.json").read_text())

    def reopen_with_upserts(upserts: list[str]) -> Zone:
        manifest["number"] += 1
        manifest["tables"]["table"]["upserts"] = upserts
        path = Path(zone.path, f"_manifest/{manifest['number']:010d}.json")
        path.write_text(json.dumps(manifest))
        return Zone(spark, zone.path)

    assert_rows(reopen_with_upserts([]).read("table"), (1, "a"))
    with pytest.raises(SchemaError, match="compact"):
        reopen_with_upserts(["layer"]).read("table")


def test_concurrent_updates_merge_unless_they_modify_same_table(zone, pairs):
    with zone.update() as update:
        update.replace("first", pairs((1, "slow")))
        zone.publish("second", pairs((2, "fast")))
    assert zone.names() == ["first", "second"]
    with pytest.raises(ConcurrentUpdateError), zone.update() as update:
        update.append("first", pairs((1, "lost")))
        zone.publish("first", pairs((1, "fast")))
    assert_rows(zone.read("first"), (1, "fast"))


def test_scratch_tables_use_shared_dir_and_scope_deletes_only_its_own_tables(spark):
    def get_table_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    unscoped_dir = get_table_dir(materialize(spark.range(3)))
    with scratch_scope():
        scoped_dir = get_table_dir(materialize(spark.range(3)))
    assert (
        scoped_dir.parent
        == unscoped_dir.parent
        == Path(urlparse(shared_folder(spark)).path)
    )
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(LedgerError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_sets_and_reuses_default_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: "".join(checkpoint_dirs),
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert [shared_folder(session)] == [shared_folder(session)] == checkpoint_dirs
