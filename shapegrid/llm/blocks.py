"""Helpers for processing text in size-bounded blocks within a Spark task."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from shapegrid.functions.arrays import arrow_schema, to_batch, to_numpy

BLOCK_BYTES = 1 << 19
CACHED_BLOCK_BYTES = 1 << 21
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_BYTES = 1 << 26
WORDS_PER_CALL = 512

T = TypeVar("T")
Columns = Sequence[np.ndarray | pa.Array]


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into evenly sized blocks of whole rows, each at most ``block_bytes`` of text plus one row."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
        total_bytes = int(sizes.sum())
        block_ids = (
            (np.cumsum(sizes) - sizes) * -(-total_bytes // block_bytes) // total_bytes
        )
        for start, end in pairwise([*find_run_starts(block_ids), len(batch)]):
            yield batch.slice(start, end - start)
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_text_blocks(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``compute``, which returns the columns of ``schema``, to blocks of rows. ``text`` must not be null."""
    output_schema = arrow_schema(schema)

    def compute_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, block_bytes):
            yield to_batch(compute(block), output_schema)

    compute_blocks.__name__ = compute.__name__
    return df.mapInArrow(compute_blocks, schema)


def cache_per_worker(
    spark: SparkSession, source: Any, build: Callable[[Any], T]
) -> Callable[[], T]:
    """Broadcast plain data of bounded size and return a getter that runs ``build(source)`` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["source"])
        return cache["built"]

    return get_or_build


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def utf8_bytes(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``strings`` and their start offsets, followed by the final end offset."""
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class WordCache:
    """A memory-bounded cache that memoises an expensive per-word function.

    Words and values are stored in Arrow arrays and looked up through sorted hashes, which takes a quarter of the
    memory of a dict. Every hit is compared with the word itself to rule out hash collisions.
    """

    def __init__(
        self, compute: Callable[[list[str]], list | pa.Array], value_type: pa.DataType
    ):
        self._compute = compute
        self._words = pa.array([""])
        self._values = pa.array(compute([""]), value_type)
        self._hashes = np.array([hash("")])
        self._slots = np.zeros(1, np.int32)

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.cast(pa.string()).dictionary_encode()
        unique_words = to_numpy(encoded.dictionary)
        hashes = np.fromiter(map(hash, unique_words), np.int64, len(unique_words))
        # Search in ascending order for CPU cache locality.
        order = np.argsort(hashes)
        slots = np.empty(len(hashes), np.int32)
        slots[order] = self._slots[
            np.searchsorted(self._hashes, hashes[order]) % len(self._slots)
        ]
        misses = np.flatnonzero(
            to_numpy(pc.not_equal(self._words.take(slots), encoded.dictionary))
        )
        slots[misses] = self._add(unique_words[misses].tolist(), hashes[misses])
        values = self._values.take(slots).take(encoded.indices)
        self._shrink()
        return values

    def _add(self, words: list[str], hashes: np.ndarray) -> np.ndarray:
        chunks = (
            words[start : start + WORDS_PER_CALL]
            for start in range(0, len(words), WORDS_PER_CALL)
        )
        computed = [
            pa.array(self._compute(chunk), self._values.type) for chunk in chunks
        ]
        slots = len(self._words) + np.arange(len(words))
        order = np.argsort(hashes)
        insert_positions = np.searchsorted(self._hashes, hashes[order])
        self._hashes, self._slots, self._words, self._values = (
            np.insert(self._hashes, insert_positions, hashes[order]),
            np.insert(self._slots, insert_positions, slots[order]),
            pa.concat_arrays([self._words, pa.array(words, pa.string())]),
            pa.concat_arrays([self._values, *computed]),
        )
        return slots

    def _shrink(self) -> None:
        """Evict the newer half of a full cache, since frequent words tend to be seen first."""
        while (
            len(self._words) > MAX_CACHED_WORDS
            or self._words.nbytes + self._values.nbytes > MAX_CACHED_BYTES
        ):
            new_size = len(self._words) // 2
            self._hashes, self._slots = (
                self._hashes[self._slots < new_size],
                self._slots[self._slots < new_size],
            )
            self._words, self._values = self._words[:new_size], self._values[:new_size]
