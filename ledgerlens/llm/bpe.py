"""Byte-level BPE encoding and decoding that splits text at guaranteed token boundaries.

If two bytes are never adjacent in any vocabulary token, no merge can join them, so there is always
a token boundary between them. Fragments between boundaries are encoded independently in one batch,
and their tokens are concatenated.
"""

import json
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from ledgerlens.llm.arrays import to_binary_array, to_ragged_bytes, sizes_to_offsets
from ledgerlens.llm.merges import MergeTable, byte_alphabet
from ledgerlens.llm.token_cache import TokenCache, mark_whitespace_starts
from ledgerlens.llm.workers import (
    broadcast_arrow_udf,
    struct_array,
    sanitized_text,
    with_struct_fields,
)
from ledgerlens.sources.filesystem import read_text

# Byte-level pre-tokenization regex, which splits text into words before merges are applied.
WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Beyond the Latin, Greek and Cyrillic blocks, letter classification varies by Unicode version.
_BEYOND_STABLE_BLOCKS = regex.compile(r"[^\x00-\u052f]")


class BytePairCodec:
    """A byte-level BPE tokenizer whose ids and decoded text match the ``tokenizers`` library.

    Special token strings are encoded as special tokens. Truncation and padding are not applied.
    """

    def __init__(self, tokenizer_json: str):
        """Initialize the codec from the contents of a ``tokenizer.json`` file."""
        config = json.loads(tokenizer_json)
        _validate_byte_level_bpe(config)
        vocabulary = config["model"]["vocab"]
        alphabet = byte_alphabet()
        self._merges = MergeTable(vocabulary, config["model"]["merges"])
        self._byte_ids = np.array(
            [vocabulary[character] for character in alphabet], np.int32
        )
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(regex.escape, sorted(self._special, key=len, reverse=True))
        self._special_pattern = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")

        char_to_byte = {ord(character): byte for byte, character in enumerate(alphabet)}
        id_to_bytes = {
            n: t.translate(char_to_byte).encode("latin-1")
            for t, n in vocabulary.items()
        }
        self.joinable = np.zeros((256, 256), bool)
        for pair in {
            pair for token in id_to_bytes.values() for pair in zip(token, token[1:])
        }:
            self.joinable[pair] = True

        # The last entry is an empty placeholder for all out-of-vocabulary ids.
        id_to_bytes |= {
            token_id: content.encode() for content, token_id in self._special.items()
        }
        token_bytes = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)
        ]
        self._spellings = pa.array(token_bytes, pa.large_binary())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BytePairCodec":
        """Load a tokenizer file from any file system accessible to Spark."""
        return cls(read_text(spark, path))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, offsets = to_ragged_bytes(texts)
        ids, ends = self._cache.ids(
            data, offsets, mark_whitespace_starts(data), self._encode_spans
        )
        return pa.ListArray.from_arrays(ends.astype(np.int32), ids)

    def decode(self, tokens: pa.ListArray) -> pa.Array:
        """Decode each list of ids. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        ids = tokens.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        data, byte_offsets = to_ragged_bytes(self._spellings.take(ids))
        offsets = sizes_to_offsets(tokens.value_lengths().fill_null(0).to_numpy())
        texts = to_binary_array(data, byte_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Encode and then decode each text, returning the token ids and the decoded text."""
        tokens = self.encode(texts)
        return struct_array(token_ids=tokens, decoded=self.decode(tokens))

    @cached_property
    def _cache(self) -> TokenCache:
        return TokenCache()

    def _encode_spans(self, spans: list[str]) -> pa.Array:
        if not self._special_pattern.search("".join(spans)):
            return self._encode_ordinary(spans)
        # After splitting, ordinary text is at even indices and special tokens are at odd indices.
        span_parts = list(map(self._special_pattern.split, spans))
        ordinary = iter(
            self._encode_ordinary([part for parts in span_parts for part in parts[::2]])
        )
        encoded = [
            b"".join(
                (
                    self._special[part].to_bytes(4, "little")
                    if idx % 2
                    else next(ordinary).as_py()
                )
                for idx, part in enumerate(parts)
            )
            for parts in span_parts
        ]
        return pa.array(encoded, pa.large_binary())

    def _encode_ordinary(self, texts: list[str]) -> pa.Array:
        split = (
            _pre_tokenize
            if _BEYOND_STABLE_BLOCKS.search("".join(texts))
            else WORD_PATTERN.findall
        )
        words = list(map(split, texts))
        data, starts = to_ragged_bytes(
            pa.array(list(chain.from_iterable(words)), pa.large_string())
        )
        is_boundary = np.ones(len(data), bool)
        is_boundary[1:] = ~self.joinable[data[:-1], data[1:]]
        is_boundary[starts[:-1]] = True
        ids, token_offsets = self._merges.apply(self._byte_ids[data], is_boundary)
        return to_binary_array(
            ids, token_offsets[starts[sizes_to_offsets(list(map(len, words)))]]
        )


def encode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add ``token_ids`` to every row, including duplicates. Null or empty text has no tokens."""
    encode_udf = broadcast_arrow_udf(docs.sparkSession, codec.encode, "array<int>")
    return docs.withColumn("token_ids", encode_udf(sanitized_text()))


def decode(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, skipping nulls and unknown ids."""
    decode_udf = broadcast_arrow_udf(df.sparkSession, codec.decode, "string")
    return df.withColumn("decoded", decode_udf(F.col("token_ids")))


def round_trip(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add both ``token_ids`` and ``decoded`` in a single Python UDF pass."""
    schema = "token_ids array<int>, decoded string"
    round_trip_udf = broadcast_arrow_udf(docs.sparkSession, codec.round_trip, schema)
    return with_struct_fields(docs, round_trip_udf(sanitized_text()))


def _pre_tokenize(text: str) -> list[str]:
    if not _BEYOND_STABLE_BLOCKS.search(text):
        return WORD_PATTERN.findall(text)
    spans = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    return [text[start:end] for _, (start, end) in spans]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    valid_model = model["type"] == "BPE" and not any(map(model.get, unsupported))
    valid_pre_tokenizer = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    valid_special_tokens = not any(
        token["single_word"]
        or token["lstrip"]
        or token["rstrip"]
        or regex.search(r"\s", token["content"])
        for token in config["added_tokens"]
    )
    if config["normalizer"] or not (
        valid_model and valid_pre_tokenizer and valid_special_tokens
    ):
        raise ValueError(
            "Only plain byte-level BPE tokenizers without a normalizer are supported"
        )
