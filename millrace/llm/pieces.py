"""SentencePiece encoding and decoding for BPE models, matching the reference library's output exactly.

A sequence of pieces is the BPE encoding of a text if and only if every adjacent pair is compatible, meaning that
re-encoding their concatenation yields the same two pieces. The encoder therefore never runs merges over the whole
text. It greedily takes the longest piece compatible with the previous one, and backtracks when there is none
(van Antwerpen and Neubeck, "So many tokens, so little time", 2024).
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from millrace.llm.batches import (
    make_arrow_udf,
    between,
    get_bytes_and_offsets,
    counts_to_offsets,
    make_text_udf,
)
from millrace.llm.vocabularies import WorkerSingleton, WordCache, read_vocabulary

_SPACE_MARKER = "▁"
_BATCH_BYTES = 2 * 2**20
_PAIR_CACHE_SIZE = 2**18
_ID_BYTES = 4


class SentencePieceCodec:
    """Column functions for the SentencePiece model at the path `model`. None of them triggers a shuffle.

    The model must use BPE with byte fallback, add a dummy prefix space and apply no other normalization; otherwise
    a `ValueError` is raised. Null or empty text encodes to just the requested BOS and EOS IDs.
    """

    def __init__(
        self,
        spark: SparkSession,
        model: str,
        *,
        add_begin: bool = False,
        add_end: bool = True,
    ):
        model_factory = partial(
            SentencePieceModel, add_begin=add_begin, add_end=add_end
        )
        self._model = WorkerSingleton(
            spark, model_factory, parse_model_spec(read_vocabulary(model))
        )

    def encode(self, text: Column) -> Column:
        model = self._model
        return make_text_udf(
            lambda texts: model.get().encode(texts), "array<int>", _BATCH_BYTES
        )(text)

    def decode(self, ids: Column) -> Column:
        """Decode token ID arrays. Null arrays are treated as empty, and out-of-vocabulary IDs as the unknown token."""
        model = self._model
        return make_arrow_udf(lambda id_lists: model.get().decode(id_lists), "string")(
            ids
        )

    def round_trip(self, text: Column) -> Column:
        """Return a struct of each text's token `ids` and their `decoded` text, computed in a single Python UDF."""
        model = self._model

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = model.get().encode(texts)
            return pa.StructArray.from_arrays(
                [ids, model.get().decode(ids)], ["ids", "decoded"]
            )

        return make_text_udf(
            encode_and_decode, "struct<ids: array<int>, decoded: string>", _BATCH_BYTES
        )(text)


def parse_model_spec(model_bytes: bytes) -> dict:
    """Parse a model file into a plain dict for `SentencePieceModel`, replacing space markers with spaces."""
    model = ModelProto.FromString(model_bytes)
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    piece_types = ModelProto.SentencePiece
    checks = {
        "is not of the merge type": trainer.model_type != TrainerSpec.BPE,
        "has no byte fallback": not trainer.byte_fallback,
        "rewrites characters": normalizer.precompiled_charsmap
        or model.denormalizer_spec.precompiled_charsmap,
        "drops or moves spaces": normalizer.remove_extra_whitespaces
        or trainer.treat_whitespace_as_suffix,
        "puts no space mark before texts": not (
            normalizer.add_dummy_prefix and normalizer.escape_whitespaces
        ),
        "has user-defined or unused pieces": any(
            p.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for p in model.pieces
        ),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"unsupported SentencePiece model: it {', and '.join(errors)}")
    vocab = list(enumerate(model.pieces))
    return {
        "size": len(vocab),
        "pieces": [
            (p.piece.replace(_SPACE_MARKER, " "), i, p.score)
            for i, p in vocab
            if p.type == piece_types.NORMAL
        ],
        "byte_ids": {
            int(p.piece[1:-1], 16): i for i, p in vocab if p.type == piece_types.BYTE
        },
        "begin_id": trainer.bos_id,
        "end_id": trainer.eos_id,
        "unknown_id": trainer.unk_id,
        "unknown_text": trainer.unk_surface,
    }


def merge(text: str, scores: dict[str, float]) -> list[str]:
    """Apply reference BPE: repeatedly merge the highest-scoring adjacent pair, taking the leftmost on ties."""
    pieces = list(text)
    while candidates := [
        (-scores[a + b], index)
        for index, (a, b) in enumerate(pairwise(pieces))
        if a + b in scores
    ]:
        index = min(candidates)[1]
        pieces[index : index + 2] = [pieces[index] + pieces[index + 1]]
    return pieces


class BacktrackingEncoder:
    """Linear-time BPE encoder that splits a word exactly as `merge` does. Any single character is a valid piece."""

    def __init__(self, scores: dict[str, float]):
        self._matcher = ahocorasick.Automaton()
        self._next_shorter: dict[str, str] = {}
        for piece in (piece for piece in scores if len(piece) > 1):
            self._matcher.add_word(piece, (len(piece) - 1, piece))
            prefixes = (piece[:end] for end in range(len(piece) - 1, 1, -1))
            self._next_shorter[piece] = next(
                (prefix for prefix in prefixes if prefix in scores), piece[0]
            )
        self._matcher.make_automaton()

        @lru_cache(_PAIR_CACHE_SIZE)
        def is_compatible(left: str, right: str) -> bool:
            return merge(left + right, scores) == ([left, right] if left else [right])

        self._compatible = is_compatible

    def split(self, word: str) -> list[str]:
        is_compatible = self._compatible
        next_shorter = self._next_shorter.get
        length = len(word)
        longest_match_at = list(word)
        for last_index, (offset, piece) in self._matcher.iter(word):
            longest_match_at[last_index - offset] = piece
        # Only one sequence of compatible pieces ends at a position, so a position that failed once always fails.
        failed_bitset = bytearray(length // 8 + 1)
        pieces = [""]
        position = 0
        piece = longest_match_at[0]
        while True:
            end = position + len(piece)
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and is_compatible(
                pieces[-1], piece
            ):
                pieces.append(piece)
                if end == length:
                    return pieces[1:]
                position, piece = end, longest_match_at[end]
            else:
                while (piece := next_shorter(piece)) is None:
                    failed_bitset[position >> 3] |= 1 << (position & 7)
                    piece = pieces.pop()
                    position -= len(piece)


class SentencePieceModel:
    """Executor-side implementation of `SentencePieceCodec`."""

    def __init__(self, model: dict, add_begin: bool = False, add_end: bool = True):
        self._splitter = BacktrackingEncoder(
            {piece: score for piece, _, score in model["pieces"]}
        )
        self._piece_ids = {
            piece: np.int32(token_id).tobytes()
            for piece, token_id, _ in model["pieces"]
        }
        self._byte_ids = {
            byte: np.int32(token_id).tobytes()
            for byte, token_id in model["byte_ids"].items()
        }
        self._begin_id = model["begin_id"] if add_begin else None
        self._end_id = model["end_id"] if add_end else None
        self._memo = WordCache(pa.large_binary())

        # A byte pair that appears in no piece is never merged, so split words there (only at character boundaries).
        self._parts_words = np.ones((256, 256), bool)
        self._parts_words[:, 0x80:0xC0] = False
        for byte_pair in {
            pair for piece in self._piece_ids for pair in pairwise(piece.encode())
        }:
            self._parts_words[byte_pair] = False

        # Control tokens decode to empty text. An extra entry after the vocabulary represents an invalid UTF-8 byte.
        self._unknown_id = model["unknown_id"]
        self._size = model["size"]
        token_texts = [b""] * self._size + ["�".encode()]
        token_texts[self._unknown_id] = model["unknown_text"].encode()
        self._opens_word, self._is_high_byte = np.zeros((2, len(token_texts)), bool)
        for piece, token_id, _ in model["pieces"]:
            token_texts[token_id], self._opens_word[token_id] = (
                piece.encode(),
                piece.startswith(" "),
            )
        for byte, token_id in model["byte_ids"].items():
            token_texts[token_id], self._is_high_byte[token_id] = (
                bytes([byte]),
                byte >= 0x80,
            )
        self._texts = pa.array(token_texts, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        marker = _SPACE_MARKER.encode()
        normalized = [
            b" " + text.replace(marker, b" ") if text else b""
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        data, offsets = get_bytes_and_offsets(pa.array(normalized, pa.large_binary()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._parts_words[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        packed_ids, word_offsets = get_bytes_and_offsets(
            self._memo.apply(self._encode_words, between(data, boundaries))
        )
        ids = packed_ids.view(np.int32)
        offsets = word_offsets[np.searchsorted(boundaries, offsets)] // _ID_BYTES
        for special_id, offset_slice in (
            (self._begin_id, np.s_[:-1]),
            (self._end_id, np.s_[1:]),
        ):
            if special_id is not None:
                ids = np.insert(ids, offsets[offset_slice], special_id)
                offsets = offsets + np.arange(len(offsets))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        split = self._splitter.split
        get_piece_id = self._piece_ids.get
        get_byte_id = self._byte_ids.get
        for word in words:
            pieces = split(word.decode(errors="replace"))
            yield b"".join(
                [
                    get_piece_id(piece) or b"".join(map(get_byte_id, piece.encode()))
                    for piece in pieces
                ]
            )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        offsets = counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown_id)
        self._mark_stray_bytes(ids, offsets)
        data, piece_offsets = get_bytes_and_offsets(self._texts.take(ids))
        offsets = piece_offsets[offsets]

        # Strip the dummy prefix space added during encoding from each text's first non-empty piece.
        lengths = np.diff(offsets)
        nonempty_rows = np.flatnonzero(lengths)
        prefixed_rows = nonempty_rows[
            self._opens_word[
                ids[np.searchsorted(piece_offsets, offsets[nonempty_rows], "right") - 1]
            ]
        ]
        lengths[prefixed_rows] -= 1
        return between(
            np.delete(data, offsets[prefixed_rows]), counts_to_offsets(lengths)
        ).cast(pa.string())

    def _mark_stray_bytes(self, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Replace byte tokens that are not part of a valid UTF-8 sequence with the U+FFFD entry, in place."""
        positions = np.flatnonzero(self._is_high_byte[ids])
        run_starts = np.flatnonzero(
            (np.diff(positions, prepend=-2) > 1) | np.isin(positions, offsets)
        )
        byte_runs = np.insert(
            get_bytes_and_offsets(self._texts.take(ids[positions]))[0], run_starts, 0
        ).tobytes()
        sanitized = np.frombuffer(
            byte_runs.decode(errors="surrogateescape").encode(errors="replace"),
            np.uint8,
        )
        ids[positions[sanitized[sanitized != 0] == ord("?")]] = self._size
