"""Detection of hot keys, which have too many rows for a single task."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Session config key and default for the minimum row count of a hot key.
HOT_KEY_ROWS_CONF = "spark.ledgerlens.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# A key outside the top 4096 has less than 1/4096 of the rows, and is not split across tasks.
MAX_HOT_KEYS = 4096

_SAMPLED_ROWS_PER_HOT_KEY = 50


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count for a key to be considered hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, key: str) -> dict:
    """Estimate the row counts of hot keys, including null, from a sample of the key column.

    A key is hot if it reaches both the configured threshold and half the average partition size.
    """
    fraction = min(
        1.0, _SAMPLED_ROWS_PER_HOT_KEY / get_hot_key_threshold(df.sparkSession)
    )
    return find_hot_keys_from_counts(
        df.select(key).sample(fraction, seed=0), key, F.count("*") / fraction
    )


def find_hot_keys_from_counts(
    summary_df: DataFrame, key: str, row_count: Column
) -> dict:
    """Find hot keys in a sample or summary, sizing each key with the ``row_count`` aggregate."""
    spark = summary_df.sparkSession
    top_counts = (
        summary_df.rollup(key)
        .agg(row_count.alias("_rows"), F.grouping(key).alias("_is_total"))
        .where(F.col("_rows") >= get_hot_key_threshold(spark))
        .orderBy(F.desc("_is_total"), F.desc("_rows"))
        .take(1 + MAX_HOT_KEYS)
    )
    if not top_counts:
        return {}
    avg_partition_rows = top_counts[0]["_rows"] / get_shuffle_partitions(spark)
    return {
        value: round(count)
        for value, count, _ in top_counts[1:]
        if count >= avg_partition_rows / 2
    }
