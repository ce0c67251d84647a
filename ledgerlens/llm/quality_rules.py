"""Quality filtering by labelling each line as content or boilerplate.

A linear-chain conditional random field (CRF) labels the lines of a document, so that a short line
between paragraphs is content and one between menus is not. A document is kept if it passes two base
rules (word count and repetition) and enough of its characters are in content lines.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.arrays import sizes_to_offsets, offsets_to_row_indices, row_sums
from ledgerlens.llm.crf import UNKNOWN, ChainModel
from ledgerlens.llm.structure import (
    COUNTS,
    FEATURES,
    TextStructure,
    features,
    counts_by_name,
)
from ledgerlens.llm.tables import sample_labelled_documents
from ledgerlens.llm.workers import (
    broadcast_arrow_udf,
    struct_array,
    sanitized_text,
    with_struct_fields,
)

# Default line feature weights, used before training. Positive weights favour the content label.
RULE_WEIGHTS = {
    "bias": -1.0,
    "length": 4.0,
    "brevity": -1.0,
    "word_length": 0.0,
    "upper_case": -6.0,
    "digits": -6.0,
    "symbols": -10.0,
    "letterless_words": -10.0,
    "cluttered_words": -5.0,
    "sentences": 0.0,
    "stuttered_words": -8.0,
    "repeated_words": -3.0,
    "closed_lines": 1.5,
    "duplicate_lines": -6.0,
}

RULE_MODEL = ChainModel(
    np.array([RULE_WEIGHTS[name] for name in ("bias", *FEATURES)]),
    np.array([[0.0, -1.5], [-1.5, 0.0]]),
)

# The document-level label is a weak signal for lines with fewer words than this.
_MIN_INFORMATIVE_WORDS = 20

_LINES_PER_EXCERPT = 32

_QUALITY_RESULT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, content_share double, "
    "content_lines array<boolean>"
)


@dataclass(frozen=True)
class QualityRules:
    """The line labelling model and the thresholds that a document must meet."""

    labeller: ChainModel = RULE_MODEL
    min_words: int = 20
    max_repeated_percent: int = 30
    min_content_share: float = 0.5

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 2000,
        max_lines: int = 100_000,
    ) -> "QualityRules":
        """Train the labeller on a sample of documents whose ``quality`` is labelled 0 or 1.

        Long lines inherit their document's label, duplicate lines are boilerplate, and short lines
        are left unlabelled. The sample has at most ``max_documents`` documents and ``max_lines``
        lines. If there are no labels, the labeller is unchanged.
        """
        excerpts_udf = broadcast_arrow_udf(
            docs.sparkSession, _extract_excerpts, "array<array<bigint>>"
        )
        sample = (
            sample_labelled_documents(
                docs.select("doc_id", "text"), labels, max_documents
            )
            .select("doc_id", "quality", "row.text")
            .select("doc_id", "quality", F.posexplode(excerpts_udf(sanitized_text())))
            .orderBy(F.xxhash64("doc_id", "pos"))
            .limit(max_lines // _LINES_PER_EXCERPT)
            .toArrow()
        )
        excerpts = sample["col"].combine_chunks()
        counts = excerpts.flatten().to_numpy().reshape(-1, len(COUNTS))
        offsets = sizes_to_offsets(excerpts.value_lengths().to_numpy() // len(COUNTS))
        is_high_quality = (sample["quality"].to_numpy() >= 0.5)[
            offsets_to_row_indices(offsets)
        ]
        line_labels = np.where(
            counts_by_name(counts)["words"] >= _MIN_INFORMATIVE_WORDS,
            is_high_quality,
            UNKNOWN,
        )
        line_labels[counts_by_name(counts)["duplicate_lines"] > 0] = 0
        return replace(
            self,
            labeller=self.labeller.refit(
                _features_with_bias(counts), offsets, line_labels
            ),
        )

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return the statistics, line labels and filter decision for each text."""
        structure = TextStructure(texts)
        line_stats = counts_by_name(structure.line_counts)
        text_stats = counts_by_name(structure.text_counts())
        is_nonblank = line_stats["words"] > 0
        chain_offsets = sizes_to_offsets(is_nonblank)[structure.line_offsets]
        is_content = np.zeros(len(is_nonblank), bool)
        is_content[is_nonblank] = self.labeller.decode(
            _features_with_bias(structure.line_counts[is_nonblank]), chain_offsets
        )
        content_chars = row_sums(
            line_stats["characters"] * is_content, structure.line_offsets
        )
        content_share = content_chars / np.maximum(text_stats["characters"], 1)
        is_repetitive = (
            100 * text_stats["repeated_words"]
            > self.max_repeated_percent * text_stats["words"]
        )
        base_failed = (text_stats["words"] < self.min_words) | is_repetitive
        return struct_array(
            n_words=text_stats["words"],
            word_chars=text_stats["characters"],
            n_symbols=text_stats["markup"],
            n_dup_lines=text_stats["duplicate_lines"],
            n_repeat_words=text_stats["repeated_words"],
            base_failed=base_failed,
            kept=~base_failed & (content_share >= self.min_content_share),
            content_share=content_share,
            content_lines=pa.ListArray.from_arrays(structure.line_offsets, is_content),
        )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add text statistics columns and the ``kept`` flag.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (count of ``#*$%&|<>``);
    - ``n_dup_lines``: nonblank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text;
    - ``base_failed``: whether the text has too few words or too many repeated words;
    - ``content_lines``: a label for each line, false for blank lines;
    - ``content_share``: the fraction of word characters that are in content lines.

    Results depend only on the text, so duplicate rows get identical results. A null or empty text
    has zero counts and is not kept. A text exactly at a threshold passes.
    """
    return with_struct_fields(docs, _evaluate_rules(docs.sparkSession, rules))


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows whose text passes the quality rules, with their columns unchanged."""
    return docs.where(_evaluate_rules(docs.sparkSession, rules)["kept"])


def _evaluate_rules(spark: SparkSession, rules: QualityRules) -> Column:
    return broadcast_arrow_udf(spark, rules.judge, _QUALITY_RESULT_SCHEMA)(
        sanitized_text()
    )


def _features_with_bias(counts: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(counts)), features(counts)])


def _extract_excerpts(texts: pa.Array) -> pa.ListArray:
    """Return the counts for each text's nonblank lines, split into excerpts of bounded length."""
    structure = TextStructure(texts)
    is_nonblank = structure.words.counts > 0
    chain_offsets = sizes_to_offsets(is_nonblank)[structure.line_offsets]
    line_positions = (
        np.arange(chain_offsets[-1])
        - chain_offsets[offsets_to_row_indices(chain_offsets)]
    )
    excerpt_offsets = np.append(
        np.flatnonzero(line_positions % _LINES_PER_EXCERPT == 0), chain_offsets[-1]
    )
    counts = structure.line_counts[is_nonblank].ravel()
    excerpts = pa.ListArray.from_arrays(
        (excerpt_offsets * len(COUNTS)).astype(np.int32), counts
    )
    return pa.ListArray.from_arrays(
        excerpt_offsets.searchsorted(chain_offsets).astype(np.int32), excerpts
    )
