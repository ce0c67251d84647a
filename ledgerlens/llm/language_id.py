"""Language identification using bit-sliced Bloom filters of character n-grams.

Every language has a Bloom filter of its n-grams. The filters are bit-sliced: a cell holds one
bit per language, so the AND of an n-gram's cells is the mask of all languages that contain it. The
prediction is the language whose bit is set in the most masks, after correcting for false positives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.errors import SchemaError
from ledgerlens.llm.arrays import splitmix64, offsets_to_row_indices, row_sums
from ledgerlens.llm.tables import store
from ledgerlens.llm.words import CharClass, Words, character_kinds, code_points
from ledgerlens.llm.workers import (
    broadcast_arrow_udf,
    prepare_workers,
    struct_array,
    sanitized_text,
    with_struct_fields,
)
from ledgerlens.sources.scratch import scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_BOUNDARY = ord(" ")

# With three probes, this keeps a filter's false positive rate at about 3% or less.
_BITS_PER_NGRAM = 8


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. Bit ``n % 8`` of ``cells[:, n // 8]`` belongs to language ``n``."""

    languages: tuple[str, ...]
    cells: np.ndarray
    orders: tuple[int, ...]
    probes: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        orders: Sequence[int] = (1, 3, 5),
        cell_bits: int = 22,
        probes: int = 3,
        min_relative_frequency: float = 0.3,
    ) -> "LanguageFilters":
        """Build the filters from the n-gram counts of all documents with a non-null ``lang``.

        In a large corpus, text in each language quotes other languages. An n-gram is therefore
        added to a filter only if its frequency in that language is at least
        ``min_relative_frequency`` times its highest frequency in any language. Filters start at
        ``2 ** cell_bits`` bits and double until they can hold every distinct n-gram, however rare,
        of the language that has the most.
        """
        prepare_workers(docs.sparkSession)
        labelled = docs.select(F.col("lang").cast("string"), sanitized_text()).toDF(
            "lang", "text"
        )
        partial_counts = labelled.dropna(subset="lang").mapInArrow(
            partial(_count_ngrams, tuple(orders)),
            "lang string, gram bigint, count bigint",
        )
        with scratch_scope():
            count_sum = F.sum("count").alias("count")
            counts = store(partial_counts.groupBy("lang", "gram").agg(count_sum))
            stats = counts.groupBy("lang").agg(
                F.sum("count").alias("total"), F.count("*").alias("distinct")
            )
            lang_rows = stats.orderBy(F.desc("total"), "lang").take(MAX_LANGUAGES + 1)
            if len(lang_rows) > MAX_LANGUAGES:
                raise SchemaError(
                    f"The column lang holds more than {MAX_LANGUAGES} languages"
                )
            totals = {row.lang: row.total for row in lang_rows}
            required_bits = _BITS_PER_NGRAM * max(
                (row.distinct for row in lang_rows), default=1
            )
            cell_bits = max(cell_bits, (required_bits - 1).bit_length())
            cells = _build_bloom_filters(
                counts, totals, cell_bits, probes, min_relative_frequency
            )
        return cls(tuple(totals), cells, tuple(orders), probes)

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        """The false positive rate of each language's filter, estimated from its fill ratio."""
        fill_ratios = [
            _language_bits(self.cells, n).mean() for n in range(len(self.languages))
        ]
        return np.array(fill_ratios) ** self.probes

    def masks(self, hashes: np.ndarray) -> np.ndarray:
        """Return, for each n-gram hash, a bitmask of the languages that may contain it."""
        base_hash = hashes & 0xFFFFFFFF
        stride = (hashes >> 32 & 0xFFFFFFFF) | 1
        masks = np.full((len(hashes), self.cells.shape[1]), 0xFF, np.uint8)
        for probe in range(self.probes):
            masks &= self.cells.take(
                (base_hash + probe * stride) & (len(self.cells) - 1), axis=0
            )
        return masks

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``lang_pred`` and ``score``."""
        words = Words(texts)
        hashes, word_ids, letter_counts = _hash_ngrams(words.distinct, self.orders)
        masks = self.masks(hashes)

        def sum_per_text(weights: np.ndarray | None) -> np.ndarray:
            word_sums = np.bincount(word_ids, weights, len(words.distinct))
            return row_sums(word_sums[words.codes], words.offsets)

        totals = np.maximum(sum_per_text(None), 1)
        scores = np.full((len(self.languages) + 1, len(texts)), -np.inf)
        for lang_index, fp_rate in enumerate(self.false_positive_rates):
            hit_rate = sum_per_text(_language_bits(masks, lang_index)) / totals
            scores[lang_index] = (hit_rate - fp_rate) / max(1 - fp_rate, 1e-9)
        scores[:-1, row_sums(letter_counts[words.codes], words.offsets) == 0] = -np.inf
        best = np.where(
            np.isinf(scores).all(axis=0), len(self.languages), scores.argmax(axis=0)
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        return struct_array(
            lang_pred=labels.take(best), score=scores.max(axis=0).clip(0, 1)
        )


def identify_languages(docs: DataFrame, model: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the estimated fraction of n-grams found in that language.

    The result depends only on the text, so duplicate rows get identical results. Ties go to the
    language with more training text. The prediction is ``und`` with score 0 if the text is null or
    has no letters, or if the model has no languages.
    """
    return with_struct_fields(docs, _predict_language(docs.sparkSession, model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageFilters,
    languages: Sequence[str] | None = None,
    min_score: float = 0.2,
) -> DataFrame:
    """Filter to rows predicted to be in ``languages`` (default: all the model's languages).

    The score must be at least ``min_score``. Matching rows are returned unchanged.
    """
    allowed = list(model.languages if languages is None else languages)
    prediction = _predict_language(docs.sparkSession, model)
    return docs.where(
        prediction["lang_pred"].isin(allowed) & (prediction["score"] >= min_score)
    )


def _predict_language(spark: SparkSession, model: LanguageFilters) -> Column:
    return broadcast_arrow_udf(spark, model.identify, "lang_pred string, score double")(
        sanitized_text()
    )


def _language_bits(masks: np.ndarray, lang_index: int) -> np.ndarray:
    return masks[:, lang_index // 8] >> (lang_index % 8) & 1


def _hash_ngrams(
    words: pa.Array, orders: Sequence[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the n-grams of each run of letters, lowercased and padded with boundary markers.

    Returns the hashes, the source word index of each hash, and the letter count of each word.
    """
    chars, offsets = code_points(pc.utf8_lower(words))
    classes = character_kinds()[chars]
    letter_counts = row_sums(classes <= CharClass.UPPER, offsets)
    chars = np.insert(
        np.where(classes <= CharClass.MARK, chars, _BOUNDARY), offsets, _BOUNDARY
    )
    word_ids = offsets_to_row_indices(offsets + np.arange(len(offsets)))
    in_word = chars != _BOUNDARY

    hashes, ngram_word_ids = [], []
    rolling_hash = chars.astype(np.uint64)
    is_valid = in_word
    for order in range(1, max(orders) + 1):
        if order > 1:
            rolling_hash = (
                rolling_hash[:-1] * np.uint64(0x100000001B3) + chars[order - 1 :]
            )
            can_extend = is_valid[:-1] & in_word[order - 2 : -1]
            is_valid = in_word[:-1] | in_word[1:] if order == 2 else can_extend
        if order in orders:
            starts = np.flatnonzero(is_valid)
            hashes.append(splitmix64(rolling_hash[starts]).view(np.int64))
            ngram_word_ids.append(word_ids[starts])
    return np.concatenate(hashes), np.concatenate(ngram_word_ids), letter_counts


def _count_ngrams(
    orders: tuple[int, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            words = Words(batch["text"].filter(pc.equal(batch["lang"], language)))
            hashes, word_ids, _ = _hash_ngrams(words.distinct, orders)
            encoded = pa.array(hashes).dictionary_encode()
            counts = np.bincount(
                encoded.indices.to_numpy(), np.bincount(words.codes)[word_ids]
            )
            yield pa.record_batch(
                [
                    pa.repeat(language, len(counts)),
                    encoded.dictionary,
                    counts.astype(np.int64),
                ],
                names=["lang", "gram", "count"],
            )


def _build_bloom_filters(
    counts: DataFrame,
    totals: dict[str, int],
    cell_bits: int,
    probes: int,
    min_relative_frequency: float,
) -> np.ndarray:
    """Compute the filter bits on the executors and collect them packed into 64-bit words."""
    bytes_per_cell = -(-len(totals) // 8)
    cells = np.zeros((2**cell_bits, bytes_per_cell), np.uint8)
    if not totals:
        return cells
    lang_index = F.array_position(F.lit(list(totals)), F.col("lang")).cast("int") - 1
    frequency = (
        F.col("count") / F.lit([float(total) for total in totals.values()])[lang_index]
    )
    stride = F.shiftrightunsigned("gram", 32).bitwiseOR(1)
    cell_index = (F.col("gram").bitwiseAND(0xFFFFFFFF) + F.col("probe") * stride) % len(
        cells
    )
    packed_bits = (
        counts.withColumn(
            "relative", frequency / F.max(frequency).over(Window.partitionBy("gram"))
        )
        .where(F.col("relative") >= min_relative_frequency)
        .withColumn("probe", F.explode(F.lit(list(range(probes)))))
        .select((cell_index * 8 * bytes_per_cell + lang_index).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("place"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
        .toArrow()
    )
    cells.reshape(-1).view("<i8")[packed_bits["place"].to_numpy()] = packed_bits[
        "bits"
    ].to_numpy()
    return cells
