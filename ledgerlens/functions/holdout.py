"""Deterministic train/test split."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.policy import SEED, TEST_FRACTION

TRAIN = "train"
TEST = "test"
_BUCKETS = 1_000_000


def is_held_out(
    key: str, test_share: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Flag approximately ``test_share`` of the keys as the test set.

    The split hashes the key and seed, so it is stable across retries and repartitioning, and rows
    with the same key always get the same split. The key is cast to bigint regardless of its type.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must be between 0 and 1, not {test_share}")
    numeric_key = F.col(key).try_cast("bigint")
    return F.pmod(F.xxhash64(F.lit(seed), numeric_key), _BUCKETS) < round(
        test_share * _BUCKETS
    )


def split_label(
    key: str, test_share: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Return ``test`` for held-out keys and ``train`` otherwise."""
    return F.when(is_held_out(key, test_share, seed), TEST).otherwise(TRAIN)
