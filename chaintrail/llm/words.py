"""Split batches of text into words without allocating a Python object for each word."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from chaintrail.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    mix64,
    concat_ranges,
)

SPACE = ord(" ")
# Lets the last word be read eight bytes at a time.
_PADDING = b" " * 8
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table of the byte values that match a regular expression."""
    return np.array(
        [bool(re.fullmatch(pattern, bytes([value]))) for value in range(256)]
    )


def make_translation_table(separator_pattern: bytes, lower: bool = False) -> bytes:
    """Build a translation table that maps separators to spaces and optionally lowercases A-Z."""
    table = bytes(range(256))
    return re.sub(separator_pattern, b" ", table.lower() if lower else table)


PUNCTUATION = byte_class(rb"[!-/:-@\[-`{-~]")
CASE_PRESERVING_TABLE = make_translation_table(rb"[\x20\x09-\x0D]")
LOWERCASE_TABLE = make_translation_table(rb"[\x20\x09-\x0D]", lower=True)
# Terms are lowercased runs of ASCII letters, digits and non-ASCII characters.
TERM_TABLE = make_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", lower=True)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each full sliding window of `window_size` consecutive elements."""
    num_windows = max(0, len(hashes) - window_size + 1)
    combined = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        combined *= 0x9E3779B97F4A7C15
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges in one space-delimited buffer."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    # Text `i` spans the word indices `bounds[i]` to `bounds[i + 1]` (exclusive).
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: Sequence[bytes], table: bytes = CASE_PRESERVING_TABLE
    ) -> Words:
        """Split texts using a translation table. In the buffer, one space precedes each text."""
        data = b" ".join([b"", *texts, _PADDING]).translate(table)
        in_word = np.frombuffer(data, np.uint8) != SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts, ends = edges[0::2] + 1, edges[1::2] + 1
        text_starts = lengths_to_bounds(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        return cls(data, starts, ends, np.searchsorted(starts, text_starts))

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def octets(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def single_spaced(self) -> Words:
        """Collapse repeated spaces so that equal word sequences are byte-identical."""
        in_word = self.octets != SPACE
        data = self.octets[1:][in_word[1:] | in_word[:-1]].tobytes() + _PADDING
        offsets = lengths_to_bounds(self.ends - self.starts + 1)
        return Words(data, offsets[:-1], offsets[1:] - 1, self.bounds)

    def cut_at(self, offsets: np.ndarray) -> Words:
        """Split words at the given byte offsets, which must be sorted and strictly inside words."""
        starts = np.sort(np.append(self.starts, offsets), kind="stable")
        ends = np.sort(np.append(self.ends, offsets), kind="stable")
        text_starts = np.append(self.starts, len(self.data))[self.bounds]
        return Words(
            self.data, starts, ends, self.bounds + np.searchsorted(offsets, text_starts)
        )

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return to_binary_array(
            self.data.translate(None, b" "), lengths_to_bounds(self.ends - self.starts)
        )

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `prefix_length` bytes."""
        lengths = (self.ends - self.starts).clip(0, prefix_length)
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            bytes_left = lengths[pending] - offset
            block = (
                blocks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            )
            hashes[pending] = mix64(hashes[pending] + block)
            pending = pending[bytes_left > 8]
        long_words = self._slices(
            self.starts[pending], self.starts[pending] + lengths[pending]
        )
        hashes[pending] = np.fromiter(
            map(xxhash.xxh64_intdigest, long_words), np.uint64
        )
        return hashes + lengths.view(np.uint64)

    def windows(self, window_size: int) -> np.ndarray:
        """Return the start index of each sliding window of `window_size` words within one text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - window_size + 1, 0)
        )

    def phrases(
        self, start_indices: np.ndarray, widths: np.ndarray | int
    ) -> Iterator[bytes]:
        """Iterate over the bytes of the given word spans, including the separators within them."""
        return self._slices(
            self.starts[start_indices], self.ends[start_indices + widths - 1]
        )

    def phrase_classes(
        self, start_indices: np.ndarray, widths: np.ndarray | int, hashes: np.ndarray
    ) -> np.ndarray:
        """Assign the same class id to single-spaced phrases with equal hashes and bytes.

        Sorts by hash so that equal phrases are adjacent, then compares neighbours byte by byte.
        On a hash collision, the phrase bytes are added to the sort key.
        """
        widths = np.broadcast_to(widths, start_indices.shape)

        def equals_next(order: np.ndarray, indices: np.ndarray) -> np.ndarray:
            left, right = (
                self.phrases(start_indices[i], widths[i])
                for i in order[[indices, indices + 1]]
            )
            return np.fromiter(map(operator.eq, left, right), bool)

        order = np.argsort(hashes)
        ties = np.flatnonzero(np.diff(hashes[order]) == 0)
        if not equals_next(order, ties).all():
            keys = list(
                zip(hashes.tolist(), self.phrases(start_indices, widths), strict=True)
            )
            order = np.array(sorted(range(len(keys)), key=keys.__getitem__))
            ties = ties[equals_next(order, ties)]
        is_class_start = np.ones(len(order), bool)
        is_class_start[ties + 1] = False
        class_ids = np.empty(len(order), np.int64)
        class_ids[order] = np.cumsum(is_class_start) - 1
        return class_ids

    def _slices(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        data = self.data
        return (
            data[start:end] for start, end in zip(memoryview(starts), memoryview(ends))
        )
