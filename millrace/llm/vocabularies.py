"""Utilities for broadcasting tokenizers to executors and caching per-word results."""

import os
from collections.abc import Callable, Iterable
from itertools import islice
from pathlib import Path
from typing import Any, Generic, TypeVar

import pyarrow as pa
from pyspark.sql import SparkSession

T = TypeVar("T")

_WORD_CACHE_SIZE = 700_000


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file. A bare file name is resolved against `$TOKENIZER_DIR`."""
    directory = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    return Path(directory, path).read_bytes()


class WorkerSingleton(Generic[T]):
    """An object built lazily from a broadcast vocabulary, once per Python worker, and reused across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[[Any], T], vocabulary: object
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"vocabulary": vocabulary})

    def get(self) -> T:
        worker_state = self._shared.value
        if "tool" not in worker_state:
            worker_state["tool"] = self._build(worker_state["vocabulary"])
        return worker_state["tool"]


class WordCache:
    """Memoizes per-word results. When full, it retains the oldest entries (half its capacity), which hold the common words."""

    def __init__(self, result_type: pa.DataType):
        self._result_type = result_type
        self._known: dict[bytes, object] = {}

    def apply(
        self, func: Callable[[list[bytes]], Iterable], words: pa.Array
    ) -> pa.Array:
        """Return the result for each word, passing only the distinct cache misses to `func`."""
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known = dict(islice(self._known.items(), _WORD_CACHE_SIZE // 2))
        cache = self._known
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        results = list(map(cache.get, distinct_words))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        for i, result in zip(
            miss_indices, func([distinct_words[i] for i in miss_indices]), strict=True
        ):
            results[i] = cache[distinct_words[i]] = result
        return pa.array(results, self._result_type).take(encoded.indices)
