"""Per-line counts and features for a batch of texts. They are purely structural, and so language-agnostic."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from millrace.llm.batches import (
    WHITESPACE,
    Words,
    between,
    build_byte_mask,
    get_bytes_and_offsets,
    expand_counts,
    sum_segments,
)

WINDOW_WORDS = 5

FEATURE_NAMES = (
    "bias",
    "log_words",
    "log_word_length",
    "short_word_share",
    "symbol_share",
    "punctuation_share",
    "digit_share",
    "capital_share",
    "repeated_word_share",
    "doubled_word_share",
    "repeats_earlier_line",
    "ends_sentence",
    "is_first",
    "is_last",
    "share_of_text",
)

# Symbols are the characters that are rare in prose and common in markup and spam.
_SYMBOLS = b"#*$%&|<>"
_CHARACTER_CLASSES = {
    "chars": ~build_byte_mask(WHITESPACE + bytes(range(0x80, 0xC0))),
    "symbols": build_byte_mask(_SYMBOLS),
    "punctuation": build_byte_mask(string.punctuation.encode())
    & ~build_byte_mask(_SYMBOLS),
    "digits": build_byte_mask(string.digits.encode()),
    "capitals": build_byte_mask(string.ascii_uppercase.encode()),
}
_SENTENCE_END_MASK = build_byte_mask(b".?!\"'")


@dataclass(frozen=True)
class Lines:
    """Statistics for the non-blank lines of a batch. Text `i` spans lines `offsets[i]:offsets[i + 1]`.

    `numbers` holds each line's zero-based line number within its text, counting blank lines. Each array in
    `counts` has one value per non-blank line.
    """

    offsets: np.ndarray
    numbers: np.ndarray
    counts: dict[str, np.ndarray]

    @classmethod
    def measure(cls, texts: pa.Array) -> "Lines":
        data, text_offsets = get_bytes_and_offsets(texts)
        words = Words.split(data, text_offsets)
        newline_positions = np.flatnonzero(data == ord("\n"))
        line_offsets = np.union1d(text_offsets, newline_positions + 1)
        line_word_offsets = np.searchsorted(words.first_bytes, line_offsets)
        nonblank_indices = np.flatnonzero(np.diff(line_word_offsets))
        text_line_offsets = np.searchsorted(line_offsets, text_offsets)
        text_indices = np.searchsorted(text_line_offsets, nonblank_indices, "right") - 1

        counts = {
            name: np.add.reduceat(
                mask[data], line_offsets[nonblank_indices], dtype=np.int64
            )
            for name, mask in _CHARACTER_CLASSES.items()
        }
        word_data, word_offsets = get_bytes_and_offsets(words.values)
        counts["words"] = np.diff(line_word_offsets)[nonblank_indices]
        counts["short_words"] = sum_segments(
            np.diff(word_offsets) <= 3, line_word_offsets
        )[nonblank_indices]
        word_ids = words.values.dictionary_encode().indices.to_numpy()
        is_doubled = np.diff(word_ids, prepend=-1) == 0
        is_doubled[line_word_offsets[nonblank_indices]] = False
        counts["doubled_words"] = sum_segments(is_doubled, line_word_offsets)[
            nonblank_indices
        ]
        counts["repeated_words"] = sum_segments(
            _in_repeated_window(word_ids, words.offsets), line_word_offsets
        )[nonblank_indices]
        counts["ends_sentence"] = _SENTENCE_END_MASK[
            word_data[word_offsets[line_word_offsets[nonblank_indices + 1]] - 1]
        ]

        lines = between(
            np.delete(data, newline_positions),
            line_offsets - np.searchsorted(newline_positions, line_offsets),
        )
        line_ids = lines.dictionary_encode().indices.to_numpy()[nonblank_indices]
        counts["repeats_earlier_line"] = np.ones(len(nonblank_indices), bool)
        counts["repeats_earlier_line"][
            np.unique(text_indices * len(lines) + line_ids, return_index=True)[1]
        ] = False
        return cls(
            np.searchsorted(nonblank_indices, text_line_offsets),
            nonblank_indices - text_line_offsets[text_indices],
            counts,
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return sum_segments(values, self.offsets)

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per line and columns in `FEATURE_NAMES` order."""
        counts = self.counts
        lines_per_text = np.diff(self.offsets)
        n_words = counts["words"]
        n_chars = np.maximum(counts["chars"], 1)
        text_indices, positions = expand_counts(lines_per_text)
        columns = {
            "bias": np.ones(len(n_words)),
            "log_words": np.log(n_words),
            "log_word_length": np.log(n_chars / n_words),
            "short_word_share": counts["short_words"] / n_words,
            "symbol_share": counts["symbols"] / n_chars,
            "punctuation_share": counts["punctuation"] / n_chars,
            "digit_share": counts["digits"] / n_chars,
            "capital_share": counts["capitals"] / n_chars,
            "repeated_word_share": counts["repeated_words"] / n_words,
            "doubled_word_share": counts["doubled_words"] / n_words,
            "repeats_earlier_line": counts["repeats_earlier_line"],
            "ends_sentence": counts["ends_sentence"],
            "is_first": positions == 0,
            "is_last": positions == lines_per_text[text_indices] - 1,
            "share_of_text": n_chars / self.per_text(n_chars)[text_indices],
        }
        return np.column_stack([columns[name] for name in FEATURE_NAMES])


def _in_repeated_window(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of words in an n-gram of `WINDOW_WORDS` words that occurs more than once in the same text."""
    text_indices, positions = expand_counts(
        np.maximum(np.diff(offsets) - WINDOW_WORDS + 1, 0)
    )
    starts = offsets[text_indices] + positions
    windows = np.column_stack(
        [
            text_indices.astype(word_ids.dtype),
            *(word_ids[starts + shift] for shift in range(WINDOW_WORDS)),
        ]
    )
    window_keys = between(
        windows.ravel().view(np.uint8),
        np.arange(len(starts) + 1) * (WINDOW_WORDS + 1) * word_ids.itemsize,
    )
    window_ids = window_keys.dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    is_covered = np.zeros(len(word_ids), bool)
    for shift in range(WINDOW_WORDS):
        is_covered[repeated_starts + shift] = True
    return is_covered
