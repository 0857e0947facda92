"""Exact token counts using a `tokenizers` vocabulary, with no shuffle and no token IDs sent to the JVM."""

import json
import os
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from millrace.llm.batches import (
    NON_WHITESPACE_MASK,
    between,
    slice_by_bytes,
    build_byte_mask,
    get_bytes_and_offsets,
    sum_segments,
    make_text_udf,
)
from millrace.llm.frames import column
from millrace.llm.vocabularies import WorkerSingleton, WordCache, read_vocabulary

# `tokenizers` has a memory overhead of several hundred bytes per segment, regardless of segment length.
_ENCODING_BYTES = 512
_SEGMENTS_PER_INPUT = 256

_LETTER_MASK = build_byte_mask(string.ascii_letters.encode())

# Tokenizer pipeline steps that process the text on each side of a word boundary independently.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    text: str = "text",
    batch_bytes: int = 4 * 2**20
) -> DataFrame:
    """Add `n_tokens`, the token count of each text under the `tokenizers` file at `tokenizer_path`.

    Special tokens are not added, and any that appear in the text get the library's default handling. Truncation
    and padding configured in the file are disabled. A null or empty text has 0 tokens.

    Texts are split at word boundaries that no token can span, and the segments are encoded in batches of
    `batch_bytes`, so a long text uses no more tokenizer memory than many short ones. Duplicate segments are
    encoded once. Texts are left whole if splitting is not known to be safe for the tokenizer.

    All input rows are preserved, so empty input gives empty output. An existing `n_tokens` column is overwritten.
    """
    tokenizer_json = read_vocabulary(tokenizer_path).decode()
    counter = WorkerSingleton(
        docs.sparkSession,
        lambda broadcast_json: TokenCounter(broadcast_json, batch_bytes),
        tokenizer_json,
    )
    count_udf = make_text_udf(
        lambda texts: counter.get().count(texts), "bigint", batch_bytes
    )
    return docs.withColumn("n_tokens", count_udf(column(text)))


class TokenCounter:
    """Executor-side implementation of `count_tokens`."""

    def __init__(self, tokenizer_json: str, batch_bytes: int):
        # Each task has one core, so tokenizer threads would only contend for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = is_safe_to_split(json.loads(tokenizer_json))
        added_token_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._ends_word = build_byte_mask(
            string.punctuation.encode()
        ) & ~build_byte_mask(b"_" + added_token_chars.encode())
        self._batch_bytes = batch_bytes
        self._memo = WordCache(pa.int64())

    def count(self, texts: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._may_cut:
            is_boundary[_find_whitespace_boundaries(data)] = True
            is_boundary[_find_punctuation_boundaries(data, self._ends_word)] = True
        boundaries = np.flatnonzero(is_boundary)
        batches = slice_by_bytes(between(data, boundaries), self._batch_bytes)
        token_counts = pa.chunked_array(
            [self._memo.apply(self._encode, batch) for batch in batches], pa.int64()
        )
        return pa.array(
            sum_segments(token_counts.to_numpy(), np.searchsorted(boundaries, offsets))
        )

    def _encode(self, segments: list[bytes]) -> Iterator[int]:
        for batch in slice_by_bytes(
            pa.array(segments, pa.large_binary()), self._batch_bytes, _ENCODING_BYTES
        ):
            texts = [
                segment.decode(errors="replace")
                for segment in batch.to_numpy(zero_copy_only=False)
            ]
            inputs = [
                texts[start : start + _SEGMENTS_PER_INPUT]
                for start in range(0, len(texts), _SEGMENTS_PER_INPUT)
            ]
            encodings = self._tokenizer.encode_batch(
                inputs, is_pretokenized=True, add_special_tokens=False
            )
            for input_segments, encoding in zip(inputs, encodings):
                yield from np.bincount(
                    np.array(encoding.word_ids, np.int64), minlength=len(input_segments)
                ).tolist()


def is_safe_to_split(config: dict) -> bool:
    """Return whether splitting text where a word meets whitespace or punctuation is known to preserve its tokens."""

    def get_steps(component: dict | None, key: str) -> list[dict]:
        return [] if component is None else component.get(key, [component])

    def matches_any(step: dict, known_steps: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(name) == value for name, value in known_step.items())
            for known_step in known_steps
        )

    def is_whitespace_sensitive(added_token: dict) -> bool:
        return (
            added_token["rstrip"]
            or added_token["single_word"]
            or any(map(str.isspace, added_token["content"]))
        )

    pre_tokenizers = get_steps(config["pre_tokenizer"], "pretokenizers")
    return (
        all(
            matches_any(step, _LOCAL_NORMALIZERS)
            for step in get_steps(config["normalizer"], "normalizers")
        )
        and any(matches_any(step, _WORD_PRE_TOKENIZERS) for step in pre_tokenizers[:1])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and not any(map(is_whitespace_sensitive, config["added_tokens"]))
    )


def _find_punctuation_boundaries(
    data: np.ndarray, punctuation_mask: np.ndarray
) -> np.ndarray:
    """Return the positions of bytes in `punctuation_mask` that follow an ASCII letter."""
    positions = np.flatnonzero(punctuation_mask[data[1:]]) + 1
    return positions[_LETTER_MASK[data[positions - 1]]]


def _find_whitespace_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the positions of ASCII whitespace that follows a character known not to be whitespace."""
    positions = np.flatnonzero(~NON_WHITESPACE_MASK[data[3:]] & (data[2:-1] > 0x20)) + 3
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1, E2 or E3.
    return positions[
        (data[positions - 2] != 0xC2)
        & ((data[positions - 3] < 0xE1) | (data[positions - 3] > 0xE3))
    ]
