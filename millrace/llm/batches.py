"""Helpers for processing Arrow batches of text inside tasks, with memory bounded by byte size rather than row count."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_BYTES = 2**20
WHITESPACE = b" \t\n\v\f\r"


def build_byte_mask(members: bytes) -> np.ndarray:
    """Return a boolean lookup table, indexed by byte value, that is true for the bytes in `members`."""
    return np.isin(np.arange(256), list(members))


NON_WHITESPACE_MASK = ~build_byte_mask(WHITESPACE)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def between(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the segments of `data` between consecutive offsets as a zero-copy Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `counts` with a leading zero."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(counts_to_offsets(values)[offsets])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's segment index and position within that segment, where segment `i` has `counts[i]` items."""
    segment_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - counts_to_offsets(counts)[segment_ids],
    )


def slice_by_bytes(
    texts: pa.Array, limit: int = BATCH_BYTES, row_bytes: int = 0
) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most `limit` bytes, counting `row_bytes` of overhead per text.

    A text that exceeds the limit gets its own slice.
    """
    cumulative_bytes = get_bytes_and_offsets(texts)[1] + row_bytes * np.arange(
        len(texts) + 1
    )
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_bytes, cumulative_bytes[start] + limit, "right"
                )
            )
            - 1,
        )
        yield texts.slice(start, stop - start)
        start = stop


def make_arrow_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Wrap a function on Arrow arrays as a UDF. Only the argument column is sent to the Python worker."""

    def apply(values: pa.Array) -> pa.Array:
        return func(values)

    # Nondeterministic, so the optimizer does not duplicate the call in every filter and column that uses its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    limit: int = BATCH_BYTES,
    row_bytes: int = 0,
) -> Callable[[Column], Column]:
    """Like `make_arrow_udf`, but split each batch of texts with `slice_by_bytes` and call `func` on each slice."""
    return make_arrow_udf(
        lambda texts: pa.concat_arrays(
            [func(chunk) for chunk in slice_by_bytes(texts, limit, row_bytes)]
        ),
        return_type,
    )


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. The words of text `i` are `values[offsets[i]:offsets[i + 1]]`."""

    values: pa.Array
    offsets: np.ndarray
    first_bytes: np.ndarray

    @classmethod
    def split(
        cls,
        data: np.ndarray,
        offsets: np.ndarray,
        word_mask: np.ndarray = NON_WHITESPACE_MASK,
    ) -> "Words":
        """Split each text into maximal runs of the bytes in `word_mask`, given the output of `get_bytes_and_offsets`."""
        in_word = word_mask[data]
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:])
        return cls(
            between(data[in_word], counts_to_offsets(ends + 1 - starts)),
            np.searchsorted(starts, offsets),
            starts,
        )
