"""A minimal perfect hash function that maps n distinct integer keys to slots 0 to n - 1.

Keys are hashed into a bit array with two bits per key. Keys without a collision set their bit, and
the rest move to the next, smaller level. A key's slot is the rank of its bit, and a lookup visits
fewer than two levels on average (Limasset et al., "Fast and Scalable Minimal Perfect Hashing for
Massive Key Sets", 2017). The function uses about 3.3 bits per key and does not store the keys.
"""

from __future__ import annotations

import numpy as np

from chaintrail.llm.arrays import lengths_to_bounds, mix64

_WORD_DTYPE = np.dtype("<u8")
_WORD_BITS = 64
_BITS_PER_KEY = 2


class PerfectHash:
    """A minimal perfect hash, stored as bit arrays of 64-bit words and a word count per level."""

    def __init__(self, level_words: np.ndarray, words: np.ndarray):
        self._level_words = level_words.astype(np.int64)
        self._words = words
        self._ranks = lengths_to_bounds(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        if len(np.unique(keys)) < len(keys):
            raise ValueError("keys must be distinct")
        levels = []
        while len(keys):
            num_bits = -(-len(keys) * _BITS_PER_KEY // _WORD_BITS) * _WORD_BITS
            positions = _hash_to_positions(keys, len(levels), num_bits)
            has_single_key = np.bincount(positions, minlength=num_bits) == 1
            levels.append(
                np.packbits(has_single_key, bitorder="little").view(_WORD_DTYPE)
            )
            keys = keys[~has_single_key[positions]]
        words = np.concatenate([np.empty(0, _WORD_DTYPE), *levels])
        return cls(np.array([len(level) for level in levels]), words)

    @classmethod
    def from_bytes(cls, content: bytes) -> PerfectHash:
        values = np.frombuffer(content, _WORD_DTYPE)
        return cls(*np.split(values[1:], [int(values[0])]))

    def to_bytes(self) -> bytes:
        header = np.array([len(self._level_words), *self._level_words], _WORD_DTYPE)
        return header.tobytes() + self._words.tobytes()

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, num_words in enumerate(self._level_words.tolist()):
            word_idx, bit_idx = np.divmod(
                _hash_to_positions(keys[pending], level, num_words * _WORD_BITS),
                _WORD_BITS,
            )
            shifted = self._words[level_offset + word_idx] >> bit_idx.astype(np.uint64)
            found = (shifted & 1).astype(bool)
            ranks = self._ranks[level_offset + word_idx + 1] - np.bitwise_count(shifted)
            slots[pending[found]] = ranks[found]
            pending = pending[~found]
            level_offset = level_offset + num_words
            if not len(pending):
                break
        return slots


def _hash_to_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return (mix64(mix64(keys) + np.uint64(level + 1)) % num_bits).astype(np.int64)
