"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

Fingerprints are split into k // 2 + 1 segments, so any two within Hamming distance k have a segment
that differs in at most one bit. Each distinct segment value is indexed under all its variants with
one wildcard bit. Values that share a variant are neighbours, and their fingerprints form candidate
pairs that are verified on the full Hamming distance.
"""

from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import document_key, join_by_document, store, stores_result
from ledgerlens.llm.workers import broadcast_arrow_udf, sanitized_text
from ledgerlens.operators.graph import connected_components
from ledgerlens.skew.joins import salted_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

# Largest bucket (distinct fingerprints sharing a segment value) that is verified pairwise.
MAX_BUCKET_SIZE = 1024

_BITS = 64
_SHINGLE_BATCH_SIZE = 2**15


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash of a UTF-8 text, or zero if it has no words.

    A bit is set if it is set in the XXH64 of more than half of the shingles, including duplicates.
    ASCII letters are lowercased. A text shorter than ``shingle_words`` words is a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_holders: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Returns one row per input row, including duplicates, with ``doc_id``, ``text_hash``,
    ``fingerprint``, ``component_id`` (the smallest id in the group) and ``is_first`` (whether it is
    the group's canonical document). Null ids sort last, so ``component_id`` is null only if all ids
    in the group are null. Null texts and texts without words have fingerprint zero and are linked
    like any other text. Other columns are ignored.
    """
    simhash_udf = broadcast_arrow_udf(
        docs.sparkSession, partial(_compute_simhash_batch, shingle_words), "bigint"
    )
    fingerprints = store(
        docs.select(*document_key(), simhash_udf(sanitized_text()).alias("fingerprint"))
    )
    canonical_docs = _assign_canonical_documents(
        fingerprints, max_distance, max_holders
    )
    same_id = F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
    return salted_join(fingerprints, canonical_docs, "fingerprint").select(
        "doc_id",
        "text_hash",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (same_id & (F.col("text_hash") == F.col("first.text_hash"))).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    canonical_keys = store(
        groups.where("is_first").groupBy("doc_id", "text_hash").count()
    )
    result = join_by_document(
        docs, canonical_keys.where(F.col("count") == 1), "left_semi"
    )
    duplicate_keys = canonical_keys.where(F.col("count") > 1)
    if not duplicate_keys.isEmpty():
        deduplicated = join_by_document(
            docs, duplicate_keys, "left_semi"
        ).dropDuplicates(["_id", "_hash"])
        result = result.unionByName(deduplicated)
    return result.select("row.*")


def find_near_duplicate_pairs(
    prints: DataFrame, max_distance: int, max_holders: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return all ``fingerprint`` pairs ``node`` < ``other`` within ``max_distance`` bits.

    Pairwise verification is quadratic in the bucket size. Members of buckets with more than
    ``max_holders`` fingerprints instead probe every value within that Hamming distance, which has a
    fixed cost per fingerprint and misses no pairs.
    """
    segments = prints.select(
        "fingerprint", F.inline(_segment_masks(max_distance))
    ).withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask")))
    buckets = store(segments.groupBy("low", "high", "value").count())
    indexed_buckets, oversized_buckets = (
        buckets.where(f"count {op} {max_holders}") for op in ("<=", ">")
    )

    members = segments.select("low", "value", "fingerprint")
    self_pairs = indexed_buckets.where("count > 1").select(
        "low", "value", F.col("value").alias("neighbour")
    )
    hamming_distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    # Force sort-merge joins: the planner estimates one member per fingerprint and might broadcast.
    pairs = (
        _join_neighbouring_values(indexed_buckets)
        .unionByName(self_pairs)
        .join(members.hint("merge"), ["low", "value"])
        .join(
            members.toDF("low", "neighbour", "other").hint("merge"),
            ["low", "neighbour"],
        )
        .where(hamming_distance.between(1, max_distance))
        .where(
            (F.col("value") != F.col("neighbour"))
            | (F.col("fingerprint") < F.col("other"))
        )
        .select("fingerprint", "other")
    )
    if not oversized_buckets.isEmpty():
        queries = members.join(oversized_buckets, ["low", "value"], "left_semi").select(
            "fingerprint"
        )
        pairs = pairs.unionByName(
            _find_pairs_by_probing(queries.distinct(), prints, max_distance)
        )
    pair_cols = "fingerprint", "other"
    return pairs.select(
        F.least(*pair_cols).alias("node"), F.greatest(*pair_cols).alias("other")
    ).distinct()


@stores_result
def _assign_canonical_documents(
    prints: DataFrame, max_distance: int, max_holders: int
) -> DataFrame:
    """Map each distinct fingerprint to its group's canonical document, in the ``first`` column."""
    sort_key = F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "text_hash")
    distinct_fingerprints = store(
        prints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = store(
        find_near_duplicate_pairs(
            distinct_fingerprints.select("fingerprint"), max_distance, max_holders
        )
    )
    if edges.isEmpty():
        return distinct_fingerprints
    components = connected_components(edges).toDF("fingerprint", "group")
    group_members = store(components.join(distinct_fingerprints, "fingerprint"))
    canonical_docs = group_members.groupBy("group").agg(F.min("first").alias("leader"))
    assignments = salted_join(group_members.drop("first"), canonical_docs, "group")
    return distinct_fingerprints.join(assignments, "fingerprint", "left").select(
        "fingerprint", F.coalesce("leader", "first").alias("first")
    )


def _segment_masks(max_distance: int) -> Column:
    """Return an array with each segment's bit range [``low``, ``high``) and its ``mask``."""
    n_segments = max_distance // 2 + 1
    return F.array(
        *(
            F.struct(
                F.lit(low).alias("low"),
                F.lit(high).alias("high"),
                F.lit(_to_signed_int64(2**high - 2**low)).cast("bigint").alias("mask"),
            )
            for low, high in pairwise(
                _BITS * i // n_segments for i in range(n_segments + 1)
            )
        )
    )


def _join_neighbouring_values(buckets: DataFrame) -> DataFrame:
    """Join segment values on their one-wildcard variants. At most two values share a variant."""
    wildcard_mask = F.expr("shiftleft(1L, wildcard)")
    variants = buckets.select(
        "low",
        "value",
        F.explode(F.sequence("low", F.col("high") - 1)).alias("wildcard"),
    ).select(
        "low",
        "wildcard",
        F.col("value").bitwiseAND(F.bitwise_not(wildcard_mask)).alias("rest"),
        (F.getbit("value", "wildcard") == 1).alias("is_set"),
    )
    bit_clear, bit_set = (
        variants.where(condition).drop("is_set")
        for condition in ("NOT is_set", "is_set")
    )
    # Force a sort-merge join: the planner estimates one row per value and would broadcast far more.
    return bit_clear.join(bit_set.hint("merge"), ["rest", "wildcard", "low"]).select(
        "low",
        F.col("rest").alias("value"),
        F.col("rest").bitwiseOR(wildcard_mask).alias("neighbour"),
    )


def _find_pairs_by_probing(
    queries: DataFrame, prints: DataFrame, max_distance: int
) -> DataFrame:
    flip_masks = [
        _to_signed_int64(sum(2**bit for bit in bits))
        for distance in range(1, max_distance + 1)
        for bits in combinations(range(_BITS), distance)
    ]
    # Pass the masks as JSON so that Spark receives one literal instead of thousands.
    flip_mask = F.explode(F.from_json(F.lit(str(flip_masks)), "array<bigint>"))
    return (
        queries.withColumn("flip", flip_mask)
        .select(
            "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("other")
        )
        .join(prints.select(F.col("fingerprint").alias("other")), "other", "left_semi")
    )


def _to_signed_int64(value: int) -> int:
    return value - (value >> (_BITS - 1) << _BITS)


def _compute_simhash_batch(shingle_words: int, texts: pa.Array) -> pa.Array:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return pa.array(
        [compute_simhash(text, shingle_words) for text in encoded], pa.int64()
    )
