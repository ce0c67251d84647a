"""A quality classifier: a factorization machine over hashed words, structure and metadata.

Pairwise interactions let one feature's effect depend on another: a small number of distinct words
is normal in a short text but not in a long one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerlens.functions.frames import column
from ledgerlens.llm.arrays import (
    to_binary_array,
    to_ragged_bytes,
    sizes_to_offsets,
    offsets_to_row_indices,
)
from ledgerlens.llm.factorization import FactorizationMachine, SparseRows
from ledgerlens.llm.structure import FEATURES, TextStructure, features
from ledgerlens.llm.tables import sample_labelled_documents
from ledgerlens.llm.words import hash_strings
from ledgerlens.llm.workers import (
    broadcast_arrow_udf,
    struct_array,
    sanitized_text,
    with_struct_fields,
)

# Dense features come first: a bias term, the distinct-word ratio and the structure statistics.
_NUM_DENSE_FEATURES = 2 + len(FEATURES)


@dataclass(frozen=True)
class DocumentFeatures:
    """Encodes a text and its ``metadata`` columns as a sparse feature vector.

    Metadata values, including null, are categorical; numeric values are binned on a log scale.
    """

    metadata: Sequence[str] = ()
    word_buckets: int = 2**16
    metadata_buckets: int = 2**12

    @property
    def count(self) -> int:
        """The number of features."""
        return _NUM_DENSE_FEATURES + self.metadata_buckets + self.word_buckets

    def inputs(self, docs: DataFrame) -> list[Column]:
        """Return columns for the sanitized text and the metadata hash buckets."""
        buckets = []
        for name in self.metadata:
            value = column(name)
            if isinstance(docs.select(value).schema[0].dataType, NumericType):
                value = F.signum(value) * F.floor(
                    F.log2(1 + F.abs(value.cast("double")))
                )
            buckets.append(
                F.pmod(F.xxhash64(F.lit(name), value), F.lit(self.metadata_buckets))
            )
        return [
            sanitized_text().alias("text"),
            F.array(*buckets).cast("array<int>").alias("buckets"),
        ]

    def rows(self, texts: pa.Array, buckets: pa.ListArray) -> SparseRows:
        """Build sparse feature vectors, weighting words by L2-normalized sublinear term frequency."""
        structure = TextStructure(texts)
        word_to_bucket = hash_strings(
            pc.utf8_lower(structure.words.distinct)
        ) % np.uint64(self.word_buckets)
        flat_indices = structure.text_of_word.astype(np.int64) * self.word_buckets
        flat_indices += word_to_bucket.astype(np.int64)[structure.words.codes]
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        word_rows, word_cols = np.divmod(flat_indices, self.word_buckets)
        weights = 1 + np.log(counts)
        weights /= np.sqrt(np.bincount(word_rows, weights**2))[word_rows]

        word_counts = np.maximum(np.diff(structure.word_offsets), 1)
        distinct_ratio = np.bincount(word_rows, minlength=len(texts)) / word_counts
        dense = np.column_stack(
            [np.ones(len(texts)), distinct_ratio, features(structure.text_counts())]
        )
        metadata_rows = offsets_to_row_indices(
            sizes_to_offsets(buckets.value_lengths().to_numpy())
        )
        coo_blocks = [
            (*np.indices(dense.shape).reshape(2, -1), dense.ravel()),
            (
                metadata_rows,
                _NUM_DENSE_FEATURES + buckets.flatten().to_numpy(),
                np.ones(len(metadata_rows)),
            ),
            (
                word_rows,
                _NUM_DENSE_FEATURES + self.metadata_buckets + word_cols,
                weights,
            ),
        ]
        row_indices, feature_indices, values = map(np.concatenate, zip(*coo_blocks))
        order = np.argsort(row_indices, kind="stable")
        offsets = sizes_to_offsets(np.bincount(row_indices))
        return SparseRows(
            feature_indices[order].astype("<i4"), values[order].astype("<f4"), offsets
        )

    def packed_rows(self, texts: pa.Array, buckets: pa.ListArray) -> pa.StructArray:
        """Return the feature indices and values serialized as two binary columns."""
        feature_indices, values, offsets = self.rows(texts, buckets)
        return struct_array(
            numbers=to_binary_array(feature_indices, offsets).cast(pa.binary()),
            values=to_binary_array(values, offsets).cast(pa.binary()),
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A feature extractor and the factorization machine trained on its output."""

    features: DocumentFeatures
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        features: DocumentFeatures = DocumentFeatures(),
        max_documents: int = 10_000,
        rank: int = 8,
    ) -> "QualityClassifier":
        """Fit to ``labels.quality`` (0 or 1 per ``doc_id``) on at most ``max_documents`` documents.

        Documents are sampled by id hash, so the model does not depend on partitioning. Null labels
        are ignored, and duplicate labels are averaged. Without labels, every score is 0.5.
        """
        spark = docs.sparkSession
        featurize_udf = broadcast_arrow_udf(
            spark, features.packed_rows, "numbers binary, values binary"
        )
        sample = (
            sample_labelled_documents(
                docs.select("doc_id", *features.inputs(docs)), labels, max_documents
            )
            .select(
                F.xxhash64("doc_id").alias("order"),
                "quality",
                F.inline(F.array(featurize_udf("row.text", "row.buckets"))),
            )
            .toArrow()
            .sort_by("order")
        )
        index_bytes, byte_offsets = to_ragged_bytes(sample["numbers"].combine_chunks())
        value_bytes, _ = to_ragged_bytes(sample["values"].combine_chunks())
        rows = SparseRows(
            index_bytes.view("<i4"), value_bytes.view("<f4"), byte_offsets // 4
        )
        quality = sample["quality"].to_numpy()
        return cls(
            features, FactorizationMachine.fit(rows, quality, features.count, rank)
        )

    def score(self, texts: pa.Array, buckets: pa.ListArray) -> pa.StructArray:
        """Return each document's ``score`` and ``predicted`` label."""
        scores = self.machine.probabilities(self.features.rows(texts, buckets))
        return struct_array(score=scores, predicted=(scores >= 0.5).astype(np.int32))


def score_quality(docs: DataFrame, model: QualityClassifier) -> DataFrame:
    """Add ``score`` (probability of good quality) and ``predicted`` (1 if ``score`` >= 0.5, else 0).

    Every row is scored, with null text treated as empty. Only the text and the model's metadata
    columns are read, so duplicate rows get identical scores.
    """
    score_udf = broadcast_arrow_udf(
        docs.sparkSession, model.score, "score double, predicted int"
    )
    return with_struct_fields(docs, score_udf(*model.features.inputs(docs)))
