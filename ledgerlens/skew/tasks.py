"""Scale the shuffle partition count with the input to keep task sizes bounded.

AQE sizes partitions by compressed bytes. Ledger rows are narrow, so a single task gets millions of
them, and buffers them again for every sort, window and aggregation that it runs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.skew.hot_keys import find_hot_keys
from ledgerlens.skew.sizes import input_bytes

# Session config key and default for the target bytes of stored input per task.
TASK_INPUT_BYTES_CONF = "spark.ledgerlens.taskInputBytes"
DEFAULT_TASK_INPUT_BYTES = 4 * 1024**2

# Above this limit, tracking shuffle blocks costs more than letting larger tasks spill.
MAX_TASKS = 32_768


def estimate_task_count(*dfs: DataFrame) -> int | None:
    """Estimate the task count for the largest input, rounded up to a multiple of the core count.

    Returns None if one task per core is enough, leaving the partitioning to Spark.
    """
    spark = dfs[0].sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    bytes_per_task = int(
        spark.conf.get(TASK_INPUT_BYTES_CONF, str(DEFAULT_TASK_INPUT_BYTES))
    )
    tasks_per_core = -(-max(map(input_bytes, dfs)) // (bytes_per_task * num_cores))
    return min(tasks_per_core * num_cores, MAX_TASKS) if tasks_per_core > 1 else None


def spread(df: DataFrame, num_partitions: int | None, *key: str) -> DataFrame:
    """Repartition by key for a later window, join or aggregation, if ``num_partitions`` is set."""
    return df.repartition(num_partitions, *key) if num_partitions else df


def sum_by_keys(
    df: DataFrame,
    num_partitions: int | None,
    key: str,
    *subkeys: str,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Sum all other columns by ``key`` and ``subkeys``, where most groups have only a row or two.

    Partial aggregation would hold a whole input split in memory and barely reduce the shuffle, so
    only hot keys are pre-aggregated before repartitioning by ``key``. ``keys`` is an optional
    DataFrame with a similar key distribution that is cheaper to sample than ``df``.
    """

    def sum_by_group(input_df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name)
            for name in df.columns
            if name not in (key, *subkeys)
        ]
        return input_df.groupBy(key, *subkeys).agg(*sum_exprs)

    hot_keys = find_hot_keys(keys or df, key) if num_partitions else {}
    if hot_keys:
        is_hot = F.isnull(key) | F.col(key).isin(
            [value for value in hot_keys if value is not None]
        )
        df = df.where(~is_hot).unionByName(sum_by_group(df.where(is_hot)))
    return sum_by_group(spread(df, num_partitions, key))
