"""Vectorized per-word cache that avoids allocating a Python object for each word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chaintrail.llm.arrays import to_binary_array, get_binary_buffers
from chaintrail.llm.words import Words

_SLOTS_PER_WORD = 8


class WordCache:
    """Bounded cache that memoizes a function from words to binary values.

    Frequent words tend to appear early, so a full cache stops adding entries and never evicts.
    Lookups find a candidate entry by hash and verify it by comparing bytes. A word left uncached
    by a slot collision or a full cache is recomputed once per batch that contains it.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_words: int, max_bytes: int
    ):
        self._compute = compute
        self._max_words = max_words
        self._max_bytes = max_bytes
        # Free slots point to entry 0, an empty sentinel that never matches a word.
        self._slots = np.zeros(_SLOTS_PER_WORD * max_words, np.int32)
        self._words = _BinaryBuffer()
        self._values = _BinaryBuffer()
        self._kept, self._kept_bytes = 1, 0

    def get(self, words: Words) -> pa.Array:
        """Return the value for each word, computing it on a cache miss."""
        keys = words.to_arrow()
        slots = (words.hashes() % len(self._slots)).view(np.int64)
        entries = self._slots[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(entries), keys))
        if not len(misses):
            return self._values.take(entries)

        new_keys = keys.take(misses).dictionary_encode()
        values = self._compute(new_keys.dictionary)
        self._words.replace_from(self._kept, new_keys.dictionary)
        self._values.replace_from(self._kept, values)
        cacheable_misses = misses[entries[misses] == 0]
        entries[misses] = self._kept + new_keys.indices.to_numpy()
        if self._kept <= self._max_words and self._kept_bytes < self._max_bytes:
            self._kept += len(values)
            self._kept_bytes += new_keys.dictionary.nbytes + values.nbytes
            self._slots[slots[cacheable_misses]] = entries[cacheable_misses]
        return self._values.take(entries)


class _BinaryBuffer:
    """A list of binary values backed by a growable buffer, initialized with one empty value."""

    def __init__(self):
        self._data = np.empty(0, np.uint8)
        self._bounds = np.zeros(2, np.int64)
        self._count = 1

    def take(self, indices: np.ndarray) -> pa.Array:
        return to_binary_array(self._data, self._bounds[: self._count + 1]).take(
            indices
        )

    def replace_from(self, index: int, values: pa.Array) -> None:
        (data, bounds), start = get_binary_buffers(values), self._bounds[index]
        self._data = _write_to_buffer(self._data, start, data)
        self._bounds = _write_to_buffer(self._bounds, index, start + bounds)
        self._count = index + len(values)


def _write_to_buffer(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    end = start + len(values)
    if end > len(buffer):
        existing = buffer[:start]
        buffer = np.empty(2 * end, buffer.dtype)
        buffer[:start] = existing
    buffer[start:end] = values
    return buffer
