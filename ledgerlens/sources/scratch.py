"""Intermediate tables, written to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.errors import LedgerError
from ledgerlens.sources.filesystem import TemporaryFolder, escape_glob

_scope: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise LedgerError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, using ``spark`` or its own session.

    This truncates the lineage of a reused result. Unlike a checkpoint, Parquet allows downstream
    column pruning and gives the planner an accurate size when it chooses a join strategy.
    """
    spark = spark or rows.sparkSession
    temp_dir = TemporaryFolder(spark, shared_folder(spark))
    _scope.get([]).append(temp_dir)
    rows.write.mode("append").parquet(temp_dir.path)
    return spark.read.schema(rows.schema).parquet(escape_glob(temp_dir.path))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables materialized inside the block when it exits, instead of at session end."""
    temp_dirs: list[TemporaryFolder] = []
    token = _scope.set(temp_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()
