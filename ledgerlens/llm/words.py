"""Word tokenization and character classification for batches of text.

Most words repeat, so character-level work is done once per distinct word in a batch.
"""

import sys
import unicodedata
from enum import IntEnum
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledgerlens.llm.arrays import (
    to_ragged_bytes,
    sizes_to_offsets,
    offsets_to_row_indices,
)

MARKUP_SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".?!…。？！।؟"


class CharClass(IntEnum):
    """A character class. Letters come first; caseless letters are treated as lowercase."""

    LOWER = 0
    UPPER = 1
    MARK = 2
    DIGIT = 3
    SENTENCE_END = 4
    PUNCTUATION = 5
    MARKUP = 6
    OTHER = 7


@cache
def character_kinds() -> np.ndarray:
    """Return a lookup table from code point to ``CharClass``."""
    class_by_prefix = {
        "L": CharClass.LOWER,
        "M": CharClass.MARK,
        "N": CharClass.DIGIT,
        "P": CharClass.PUNCTUATION,
    }

    @cache
    def classify(category: str) -> int:
        return int(
            CharClass.UPPER
            if category == "Lu"
            else class_by_prefix.get(category[0], CharClass.OTHER)
        )

    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    char_classes = np.fromiter(map(classify, categories), np.uint8)
    char_classes[list(map(ord, SENTENCE_ENDS))] = CharClass.SENTENCE_END
    char_classes[list(map(ord, MARKUP_SYMBOLS))] = CharClass.MARKUP
    return char_classes


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of strings as a ragged array."""
    joined = to_ragged_bytes(strings)[0].tobytes().decode()
    points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return points, sizes_to_offsets(pc.utf8_length(strings).to_numpy())


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh64_intdigest, values), np.uint64, len(values))


class Words:
    """Dictionary-encoded words of non-null texts: a ragged array of ``codes`` into ``distinct``."""

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        self.distinct: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.offsets: np.ndarray = sizes_to_offsets(is_word)[
            token_lists.offsets.to_numpy()
        ]
        self.counts: np.ndarray = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each word's source text."""
        return offsets_to_row_indices(self.offsets)
