"""Language-agnostic text structure statistics that distinguish prose from lists and noise."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlens.llm.arrays import splitmix64, offsets_to_row_indices, row_sums
from ledgerlens.llm.words import CharClass, Words, character_kinds, code_points

REPEAT_WINDOW = 8

# Per-line count columns: one per character class, followed by word-level and line-level counts.
COUNTS = (
    *(char_class.name.lower() for char_class in CharClass),
    "letterless_words",
    "cluttered_words",
    "sentences",
    "words",
    "stuttered_words",
    "repeated_words",
    "lines",
    "closed_lines",
    "duplicate_lines",
)

FEATURES = (
    "length",
    "brevity",
    "word_length",
    "upper_case",
    "digits",
    "symbols",
    "letterless_words",
    "cluttered_words",
    "sentences",
    "stuttered_words",
    "repeated_words",
    "closed_lines",
    "duplicate_lines",
)


class TextStructure:
    """The lines and words of a batch of texts, with ``line_counts`` columns in COUNTS order.

    - ``cluttered_words``: words with two or more characters that are neither letters nor digits;
    - ``stuttered_words``: words identical to the previous word;
    - ``repeated_words``: words covered by an 8-gram that occurs more than once in the text;
    - ``closed_lines``: lines that end with terminal punctuation;
    - ``duplicate_lines``: lines identical to an earlier line of the same text.

    All counts are zero for lines without words.
    """

    def __init__(self, texts: pa.Array):
        lines_per_text = pc.split_pattern(texts, "\n")
        lines = lines_per_text.flatten()
        self.line_offsets: np.ndarray = lines_per_text.offsets.to_numpy()
        self.words = words = Words(lines)
        self.word_offsets: np.ndarray = words.offsets[self.line_offsets]
        self.text_of_word = offsets_to_row_indices(self.word_offsets)

        word_stats = _compute_word_stats(words.distinct)
        same_text = np.diff(self.text_of_word, prepend=-1) == 0
        repeats_previous = same_text & (np.diff(words.codes, prepend=-1) == 0)
        is_nonblank = words.counts > 0
        ends_sentence = np.zeros(len(lines), bool)
        ends_sentence[is_nonblank] = word_stats[-1][
            words.codes[words.offsets[1:][is_nonblank] - 1]
        ]
        columns = [
            *(row_sums(values[words.codes], words.offsets) for values in word_stats),
            words.counts,
            row_sums(repeats_previous, words.offsets),
            row_sums(
                _repeated_window_mask(words.codes, self.text_of_word), words.offsets
            ),
            is_nonblank,
            ends_sentence,
            is_nonblank
            & _duplicate_line_mask(lines, offsets_to_row_indices(self.line_offsets)),
        ]
        self.line_counts = np.column_stack(columns).astype(np.int64)

    def text_counts(self) -> np.ndarray:
        """Sum the per-line counts for each text."""
        return row_sums(self.line_counts, self.line_offsets)


def counts_by_name(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Return the count columns by name, plus ``characters``: the number of code points in words."""
    return dict(zip(COUNTS, counts.T)) | {
        "characters": counts[:, : len(CharClass)].sum(axis=1)
    }


def features(counts: np.ndarray) -> np.ndarray:
    """Compute the FEATURES matrix from line or text counts, normalized to roughly unit scale."""
    stats = counts_by_name(counts)
    n_chars, n_words, n_lines = (
        np.maximum(stats[key], 1) for key in ("characters", "words", "lines")
    )
    values = {
        "length": np.log1p(stats["words"]) / 5,
        "brevity": 1 / n_words,
        "word_length": np.log(np.maximum(n_chars / n_words, 1) / 5),
        "upper_case": stats["upper"] / n_chars,
        "digits": stats["digit"] / n_chars,
        "symbols": (stats["markup"] + stats["other"]) / n_chars,
    }
    for name in FEATURES[len(values) :]:
        values[name] = stats[name] / (n_lines if name.endswith("lines") else n_words)
    return np.column_stack([values[name] for name in FEATURES])


def _compute_word_stats(distinct_words: pa.Array) -> list[np.ndarray]:
    """Return the COUNTS columns up to and including ``sentences`` for each distinct word."""
    chars, offsets = code_points(distinct_words)
    char_classes = character_kinds()[chars]
    flat_indices = char_classes.astype(np.int64) * len(
        distinct_words
    ) + offsets_to_row_indices(offsets)
    class_counts = np.bincount(
        flat_indices, minlength=len(CharClass) * len(distinct_words)
    ).reshape(len(CharClass), -1)
    return [
        *class_counts,
        class_counts[: CharClass.MARK].sum(axis=0) == 0,
        class_counts[CharClass.SENTENCE_END :].sum(axis=0) >= 2,
        char_classes[offsets[1:] - 1] == CharClass.SENTENCE_END,
    ]


def _repeated_window_mask(
    word_codes: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    window_hashes, width = splitmix64(word_codes), 1
    while width < REPEAT_WINDOW:
        window_hashes = splitmix64(window_hashes[:-width]) + window_hashes[width:]
        width *= 2
    starts = np.flatnonzero(
        text_indices[: len(window_hashes)] == text_indices[REPEAT_WINDOW - 1 :]
    )
    keys = splitmix64(window_hashes[starts]) + text_indices[starts].astype(np.uint64)
    sorted_keys = np.sort(keys)
    duplicate_keys = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    starts = starts[
        pc.is_in(keys, pa.array(duplicate_keys)).to_numpy(zero_copy_only=False)
    ]
    is_repeated = np.zeros(len(word_codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[starts + offset] = True
    return is_repeated


def _duplicate_line_mask(lines: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    keys = (
        text_indices.astype(np.int64) << 32
        | lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate
