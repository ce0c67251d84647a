"""Read corpus tables and locate tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.errors import MissingInputError
from ledgerlens.sources.filesystem import join
from ledgerlens.sources.ledger import read_parquet, table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a data directory."""
    return read_parquet(spark, table_path(spark, data_dir, name))


def tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    """Return the path of a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise MissingInputError(
            f"Give the folder that holds {name}, or set TOKENIZER_DIR"
        )
    return join(tokenizer_dir, name)
