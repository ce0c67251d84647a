"""Read delivered CSV files as numbered lines, each paired with its file's header.

A landing directory stores a table as ``<table>.csv`` or as any number of files under ``<table>/``.
A very large file may arrive as a directory named ``*.csv``, whose part files are read in name order
as one logical file. A delivery must be moved into place atomically and must not change afterwards.
Spark ignores names that start with ``_`` or ``.``, so such files raise an error instead of being
silently skipped, unless they are writer marker files.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.errors import LedgerError, MissingInputError
from ledgerlens.functions.csv import split_record, normalize_header
from ledgerlens.skew.joins import salted_join
from ledgerlens.skew.sizes import broadcast_if_small
from ledgerlens.sources import filesystem
from ledgerlens.sources.scratch import materialize

_SPLIT_KEY = ["path", "block_start"]

# Commit markers, temporary directories and checksums that Spark and Hadoop write alongside data.
_MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_(started|committed)_\d+|\..*\.crc"
)


class Deliveries(NamedTuple):
    """The delivered files of one table.

    ``files`` has one row per file, including empty files: ``file_name``, ``header`` (the raw column
    names, null unless the first line is a valid record) and ``data_lines`` (the number of nonempty
    lines after the header).

    ``lines`` has one row per data line: ``file_name``, ``line_no``, ``line`` and ``names`` (the
    trimmed column names, null if the header is invalid).
    """

    files: DataFrame
    lines: DataFrame


def require_files(spark: SparkSession, folder: str, names: Sequence[str]) -> None:
    """Raise an error listing any required files that are missing from a directory."""
    missing = [
        name
        for name in names
        if not filesystem.exists(spark, filesystem.join(folder, name))
    ]
    if missing:
        raise MissingInputError(f"Missing from {folder}: {', '.join(missing)}")


class LandingTable:
    """Locates and reads one table's files in a landing directory."""

    def __init__(self, spark: SparkSession, landing_dir: str, name: str):
        candidates = [
            filesystem.join(landing_dir, entry) for entry in (name, f"{name}.csv")
        ]
        existing_paths = [path for path in candidates if filesystem.exists(spark, path)]
        if not existing_paths:
            raise MissingInputError(f"There is no table {name} in {landing_dir}")
        if len(existing_paths) > 1:
            raise LedgerError(
                f"Table {name} is both a file and a folder in {landing_dir}"
            )
        self.spark = spark
        self.name = name
        self.path = existing_paths[0]
        self._folder = (
            str(landing_dir) if filesystem.is_file(spark, self.path) else self.path
        )
        self._depth = filesystem.depth(spark, self._folder)

    def file_name(self, uri: Column) -> Column:
        """Extract a delivery's relative path from its URI or the URI of one of its part files."""
        prefix_pattern = rf"\A[^/]*(?://[^/]*)?/(?:[^/]+/){{{self._depth}}}"
        encoded_path = F.regexp_extract(uri, prefix_pattern + r"(.*?\.csv(?=/)|.*)", 1)
        return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))

    def list_files(self) -> DataFrame:
        """List each delivery's ``file_name`` without opening it."""
        self.refuse_hidden_files()
        return self._delivery_names(self._text([self.path])).distinct()

    def empty_files(self) -> DataFrame:
        """List zero-byte deliveries, which produce no rows in batch or streaming reads."""
        files_df = self.spark.read.load(
            filesystem.escape_glob(self.path), "binaryFile", recursiveFileLookup=True
        )
        nonempty_df = files_df.select(self.file_name(F.col("_metadata.file_path")))
        return self._delivery_names(files_df).subtract(nonempty_df)

    def refuse_hidden_files(self) -> None:
        """Raise an error listing any hidden files or directories that Spark would silently skip."""
        hidden_paths = [
            path
            for path in filesystem.find_names(self.spark, self.path, "[_.]*")
            if not any(map(_MARKER_FILE_PATTERN.fullmatch, path.split("/")))
        ]
        if hidden_paths:
            names = ", ".join(hidden_paths)
            raise LedgerError(
                f"Rename these in {self.path}, as Spark cannot read them: {names}"
            )

    def read(self, file_names: Sequence[str] | None = None) -> Deliveries:
        """Read all deliveries, or only those in ``file_names``, which must all exist.

        Spark reads large files in splits and provides no line numbers, so a first pass counts the
        lines in each split and extracts the headers. The lines themselves are never shuffled.
        """
        if file_names is None:
            self.refuse_hidden_files()
            text_df = self._text([self.path])
        else:
            text_df = self._text(
                [filesystem.join(self._folder, name) for name in file_names]
            )
        scan_df = text_df.select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("position"),
            _without_carriage_return(F.col("value")).alias("line"),
        )
        splits_df = materialize(self._index_splits(scan_df))
        lookup_df = splits_df.select(
            *_SPLIT_KEY,
            "file_name",
            "first_position",
            "line_count",
            "lines_before",
            normalize_header(F.col("header")).alias("names"),
        )
        line_offset = F.col("position") - F.col("first_position")
        line_no = F.when(
            line_offset.between(0, F.col("line_count") - 1),
            F.col("lines_before") + line_offset + 1,
        ).otherwise(
            F.raise_error(F.format_string("%s changed while it was read", "path"))
        )
        lines_df = (
            scan_df.join(broadcast_if_small(lookup_df), _SPLIT_KEY, "left")
            .select("file_name", line_no.alias("line_no"), "line", "names")
            .where((F.col("line_no") > 1) & (F.col("line") != ""))
        )
        headers_df = splits_df.where(F.col("lines_before") == 0).select(
            "file_name", "header", "data_lines"
        )
        files_df = (
            self._delivery_names(text_df)
            .distinct()
            .join(headers_df, "file_name", "left")
        )
        return Deliveries(files_df.fillna({"data_lines": 0}), lines_df)

    def _delivery_names(self, scan_df: DataFrame) -> DataFrame:
        uris_df = self.spark.range(1, numPartitions=1).select(
            F.explode(F.split(F.lit("\n".join(scan_df.inputFiles())), "\n")).alias(
                "uri"
            )
        )
        return uris_df.where("uri != ''").select(
            self.file_name(F.col("uri")).alias("file_name")
        )

    def _text(self, paths: Sequence[str]) -> DataFrame:
        # Both passes need identical file splits, but by default they depend on the executor count.
        conf_key = "spark.sql.files.minPartitionNum"
        if self.spark.conf.get(conf_key, None) is None:
            self.spark.conf.set(conf_key, self.spark.sparkContext.defaultParallelism)
        return self.spark.read.text(
            [filesystem.escape_glob(path) for path in paths],
            lineSep="\n",
            recursiveFileLookup=True,
        )

    def _index_splits(self, scan_df: DataFrame) -> DataFrame:
        first_split_line = F.when(F.col("block_start") == 0, F.col("line"))
        splits_df = scan_df.groupBy(*_SPLIT_KEY).agg(
            F.min("position").alias("first_position"),
            F.min_by(first_split_line, "position").alias("opening_line"),
            F.count("*").alias("line_count"),
            F.count_if(F.col("line") != "").alias("nonempty_lines"),
        )
        file_window = Window.partitionBy("file_name").orderBy(*_SPLIT_KEY)
        full_window = file_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        header_line = F.first("opening_line").over(file_window)
        nonempty_lines = F.sum("nonempty_lines").over(full_window)
        return splits_df.withColumn("file_name", self.file_name(F.col("path"))).select(
            *_SPLIT_KEY,
            "file_name",
            "first_position",
            "line_count",
            (F.sum("line_count").over(file_window) - F.col("line_count")).alias(
                "lines_before"
            ),
            split_record(header_line).alias("header"),
            _data_line_count(nonempty_lines, header_line).alias("data_lines"),
        )


def deliveries_from_lines(lines_df: DataFrame) -> Deliveries:
    """Build ``Deliveries`` from files stored as rows of ``file_name``, ``line_no`` and ``line``."""
    file_stats_df = lines_df.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"),
        F.min_by("line", "line_no").alias("header_line"),
        F.count_if(F.col("line") != "").alias("nonempty_lines"),
    )
    files_df = materialize(
        file_stats_df.select(
            "file_name",
            "header_no",
            split_record(F.col("header_line")).alias("header"),
            _data_line_count(F.col("nonempty_lines"), F.col("header_line")).alias(
                "data_lines"
            ),
        )
    )
    lookup_df = files_df.select(
        "file_name", "header_no", normalize_header(F.col("header")).alias("names")
    )
    data_lines_df = (
        salted_join(lines_df, lookup_df, "file_name")
        .where((F.col("line_no") > F.col("header_no")) & (F.col("line") != ""))
        .select("file_name", "line_no", "line", "names")
    )
    return Deliveries(files_df.drop("header_no"), data_lines_df)


def _data_line_count(nonempty_lines: Column, header_line: Column) -> Column:
    return nonempty_lines - (header_line != "").cast("int")


def _without_carriage_return(line: Column) -> Column:
    return F.when(
        line.endswith("\r"), F.substring(line, 1, F.length(line) - 1)
    ).otherwise(line)
