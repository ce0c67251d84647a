"""Tokenize documents and split long ones into chunks that fit a training sequence."""

from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.arrays import (
    to_binary_array,
    to_ragged_bytes,
    sizes_to_offsets,
    offsets_to_row_indices,
)
from ledgerlens.llm.token_cache import TokenCache, mark_whitespace_starts
from ledgerlens.llm.workers import broadcast_arrow_udf, struct_array, sanitized_text
from ledgerlens.sources.filesystem import read_text

_WORDS_PER_CALL = 256


class DocumentTokenizer:
    """A ``tokenizers`` wrapper that appends ``eos_id``, and no other special token, to each document.

    Set ``by_word`` if the tokenizer drops whitespace and never merges a letter with a following full
    stop or comma, as with tokenizers that use end-of-word markers. Each distinct word is then
    tokenized once, which is much faster.
    """

    def __init__(self, tokenizer_json: str, eos_id: int, by_word: bool = False):
        self._definition = tokenizer_json
        self._end_id = eos_id
        self._by_word = by_word

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, eos_id: int, by_word: bool = False
    ) -> "DocumentTokenizer":
        """Load a tokenizer file from any file system that Spark can access."""
        return cls(read_text(spark, path), eos_id, by_word)

    def tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the texts as a ragged array of values and offsets."""
        if self._by_word:
            data, offsets = to_ragged_bytes(texts)
            ids, token_offsets = self._cache.ids(
                data, offsets, _mark_word_ends(data), self._encode_words
            )
        else:
            ids_per_text = [self._encode(text).ids for text in texts.to_pylist()]
            ids = np.fromiter(chain.from_iterable(ids_per_text), np.int32)
            token_offsets = sizes_to_offsets(list(map(len, ids_per_text)))
        return np.insert(
            ids, token_offsets[1:], self._end_id
        ), token_offsets + np.arange(len(token_offsets))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> TokenCache:
        return TokenCache()

    def _encode(self, text: str | list[str]):
        return self._tokenizer.encode(
            text, is_pretokenized=isinstance(text, list), add_special_tokens=False
        )

    def _encode_words(self, words: list[str]) -> pa.Array:
        ids = []
        token_counts = np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            encoding = self._encode(words[start : start + _WORDS_PER_CALL])
            ids += encoding.ids
            batch_counts = np.bincount(np.array(encoding.word_ids, np.int64))
            token_counts[start : start + len(batch_counts)] = batch_counts
        return to_binary_array(np.array(ids, np.int32), sizes_to_offsets(token_counts))


def split_into_token_chunks(
    docs: DataFrame, tokenizer: DocumentTokenizer, capacity: int
) -> DataFrame:
    """Split each document into chunks of ``capacity`` tokens; only the last may be shorter.

    Each output row has ``doc_id``, the chunk index ``piece``, the ``start`` and ``length`` of its
    tokens, and their ``ids`` as little-endian unsigned 32-bit integers. Other columns are dropped.
    A null or empty text yields one chunk containing only the EOS token. Every row is processed,
    including those with a null or duplicate id.
    """
    schema = "array<struct<piece int, start bigint, length bigint, ids binary>>"
    chunk_udf = broadcast_arrow_udf(
        docs.sparkSession, partial(_chunk_batch, tokenizer, capacity), schema
    )
    return docs.select("doc_id", F.inline(chunk_udf(sanitized_text())))


def _chunk_batch(
    tokenizer: DocumentTokenizer, capacity: int, texts: pa.Array
) -> pa.ListArray:
    ids, offsets = tokenizer.tokenize(texts)
    chunk_offsets = sizes_to_offsets(-(-np.diff(offsets) // capacity))
    doc_indices = offsets_to_row_indices(chunk_offsets)
    chunk_indices = np.arange(len(doc_indices)) - chunk_offsets[doc_indices]
    token_bounds = np.append(offsets[doc_indices] + chunk_indices * capacity, len(ids))
    chunks = struct_array(
        piece=chunk_indices.astype(np.int32),
        start=chunk_indices * capacity,
        length=np.diff(token_bounds),
        ids=to_binary_array(ids.astype("<u4"), token_bounds).cast(pa.binary()),
    )
    return pa.ListArray.from_arrays(chunk_offsets.astype(np.int32), chunks)


def _mark_word_ends(data: np.ndarray) -> np.ndarray:
    lowercased = data[:-1] | 0x20
    after_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    boundary_mask = mark_whitespace_starts(data)
    boundary_mask[1:] |= after_letter & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    return boundary_mask
