"""A bit-level language model using logistic context mixing, as in the PAQ compressors.

Each of several hashed contexts predicts the next bit from its zero and one counts in the training
texts. A mixer computes a weighted sum of the predicted logits, selecting a weight set by the bit's
nibble (high or low) and by whether the byte starts a word. An adaptive map then calibrates the
result based on its confidence. The mixer and the map are trained online within each text, using
only bits that are already coded, so the probabilities define a valid code (Mahoney, "Adaptive
Weighing of Context Models for Lossless Data Compression", 2005).

Counts are additive, so all training texts are counted in parallel into a table sized in advance.
Every text starts from the same weights, so its score is independent of the other scored texts.
For speed, texts are processed in vectorized batches and weights are updated once per byte block.

Texts are normalized by lowercasing A-Z, collapsing whitespace and appending an end-of-text marker.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from chaintrail.llm.tasks import (
    MEGABYTE,
    Columns,
    split_batches_by_size,
    map_partitions,
)
from chaintrail.llm.words import LOWERCASE_TABLE, SPACE, encode_utf8

MODEL_BATCH_BYTES = 4 * MEGABYTE

_END_OF_TEXT = b"\n"
_HISTORY_BYTES = 8
_BLOCK_SIZE = 128
# Longer texts are split into segments of this size, each coded from the initial weights.
_SEGMENT_BYTES = 2**14
_BYTES_PER_STEP = 100_000
# A slot counts the 16 nibbles that can follow a context, giving counts for all 15 bit-tree nodes.
_NIBBLES = 16
_SLOTS_PER_CHUNK = 2**11
# By Heaps' law, the number of distinct contexts grows roughly as the square root of the word count.
_SLOTS_PER_ROOT_WORD = 10
_PSEUDO_COUNT = 0.2
# Logits are quantized to 8 bits with this step size.
_LOGIT_UNIT = 0.1
_MIXER_RATE = 0.0015
# Learning rates and clipping bounds for the two coefficients of the adaptive map.
_MAP_RATE = np.array([1e-4, 1e-6], np.float32)
_MAP_RANGE = np.array([[0.5, -0.02], [1.5, 0.02]], np.float32)
# Prevents float32 overflow when multiplying the inverse probabilities of a byte's eight bits.
_MAX_LOGIT = 10.5
_MULTIPLIER = 0x9E3779B97F4A7C15
_CONTEXT_MULTIPLIER = 0xBF58476D1CE4E5B9


@dataclass(frozen=True)
class Contexts:
    """Hashed contexts: the last n bytes for each n in `orders` (at most 8), and the word prefix."""

    orders: tuple[int, ...] = (2, 4, 6)
    # Each context has 2^slot_bits slots of 64 bytes.
    slot_bits: int = 18
    # Caps the size of the table held by each worker (256 MB with four contexts).
    max_slot_bits: int = 20

    def grown_for(self, num_words: int) -> Contexts:
        """Return a copy sized for the vocabulary: twice the slots for four times the words."""
        target_bits = (_SLOTS_PER_ROOT_WORD * math.isqrt(num_words)).bit_length()
        return replace(
            self, slot_bits=max(self.slot_bits, min(target_bits, self.max_slot_bits))
        )

    def __len__(self) -> int:
        return len(self.orders) + 1

    @property
    def table_shape(self) -> tuple[int, int]:
        return len(self), _NIBBLES << self.slot_bits

    def cells(self, segments: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, for each context, the table indices of every byte's high and low nibble."""
        data = segments[:, _HISTORY_BYTES:]
        shift = 60 - self.slot_bits
        slot_mask = (_NIBBLES << self.slot_bits) - _NIBBLES
        values = np.arange(256, dtype=np.uint64)
        # The low nibble uses a different slot, which depends on the high nibble.
        low = (
            ((values >> 4) + 1) * _MULTIPLIER >> shift & slot_mask | values & 15
        ).take(data)
        high = (data >> 4).astype(np.uint64)
        history = np.ndarray(
            data.shape, ">u8", segments, strides=segments.strides
        ).astype(np.uint64)
        for order in (*self.orders, None):
            slot = (
                history & 256**order - 1
                if order
                else _hash_word_prefixes(segments, history)
            )
            slot *= _CONTEXT_MULTIPLIER
            slot >>= shift
            slot &= slot_mask
            yield (slot | high).view(np.int64), np.bitwise_xor(
                slot, low, out=slot
            ).view(np.int64)


@dataclass(frozen=True)
class MixingModel:
    contexts: Contexts
    # Four packed int8 logits per context and cell, one for each bit's actual value in the nibble.
    logits: np.ndarray

    def __setstate__(self, state: dict) -> None:
        # Copy because lookups are random access and NumPy only requests huge pages for its own memory.
        vars(self).update(state, logits=state["logits"].copy())

    def code_lengths(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits and its normalized size in bytes."""
        bits = np.zeros(len(texts))
        sizes = np.zeros(len(texts), np.int64)
        for text_ids, lengths, segments in _iter_segment_batches(texts):
            np.add.at(bits, text_ids, self._code(segments, lengths))
            np.add.at(sizes, text_ids, lengths)
        return bits, sizes

    def _code(self, segments: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        batch_size = len(segments)
        width = segments.shape[1] - _HISTORY_BYTES
        num_inputs = len(self.contexts)

        def split_blocks(values: np.ndarray) -> np.ndarray:
            return values.reshape(batch_size, width // _BLOCK_SIZE, -1).swapaxes(0, 1)

        packed = np.empty(
            (width // _BLOCK_SIZE, batch_size, 2, num_inputs, _BLOCK_SIZE), "<i4"
        )
        for i, nibble_cells in enumerate(self.contexts.cells(segments)):
            for nibble, cells in enumerate(nibble_cells):
                packed[:, :, nibble, i] = split_blocks(
                    self.logits[i].take(cells, mode="wrap")
                )
        # Same layout as the logits: one byte for each bit of a nibble.
        is_word_start = (segments[:, _HISTORY_BYTES - 1 : -1] <= SPACE) * np.int32(
            0x01010101
        )

        mixer = _Mixer(batch_size, num_inputs)
        inv_probs = np.empty((batch_size, width), np.float32)
        blocks = zip(
            packed.view(np.int8),
            split_blocks(is_word_start.view(np.int8)),
            split_blocks(inv_probs),
        )
        for logits, gate, out in blocks:
            out[:] = mixer.code(
                logits.astype(np.float32), gate.astype(np.float32)[:, None]
            )
        inv_probs[np.arange(width) >= lengths[:, None]] = 1
        return np.log(inv_probs).sum(axis=1, dtype=float) / math.log(2)


class _Mixer:
    """Online mixer state for a batch of segments. Logits refer to the observed bit values.

    Mixing and calibration are odd functions, so the opposite bit value would get the negated
    logit. Using the observed bit therefore causes no target leakage.
    """

    def __init__(self, batch_size: int, num_inputs: int):
        # Per segment and nibble: base weights for all bits, and an offset added at word starts.
        self._weights = np.zeros((batch_size, 2, 2, num_inputs), np.float32)
        self._weights[:, :, 0] = 1.1 * _LOGIT_UNIT / num_inputs
        # The adaptive map scales each logit by a gain of intercept + slope * abs(logit).
        self._map = np.tile(np.array([1, 0], np.float32), (batch_size, 2, 1, 1))

    def code(self, logits: np.ndarray, is_word_start: np.ndarray) -> np.ndarray:
        """Compute each byte's inverse probability, then update the weights and the adaptive map.

        `logits` has axes (segment, nibble, input, bit).
        """
        # Keep each of the two terms contiguous so NumPy can work in place without copying.
        mixed, second_term = buffer = np.empty(
            (2, len(logits), 2, logits.shape[-1]), np.float32
        )
        terms = np.matmul(self._weights, logits, out=buffer.transpose(1, 2, 0, 3))
        second_term *= is_word_start
        mixed += second_term
        np.multiply(mixed, np.abs(mixed), out=second_term)
        error = -self._map @ terms
        np.exp(error.clip(-_MAX_LOGIT, _MAX_LOGIT, out=error), out=error)
        inv_probs = error + 1
        error /= inv_probs

        self._map = (self._map + _MAP_RATE * (error @ terms.swapaxes(2, 3))).clip(
            *_MAP_RANGE
        )
        mixed[:] = error[:, :, 0]
        np.multiply(error[:, :, 0], is_word_start, out=second_term)
        self._weights += _MIXER_RATE * _LOGIT_UNIT**2 * (terms @ logits.swapaxes(2, 3))
        products = inv_probs[:, 0, 0] * inv_probs[:, 1, 0]
        return (
            products[:, 0::4]
            * products[:, 1::4]
            * products[:, 2::4]
            * products[:, 3::4]
        )


def train_mixing_model(docs: DataFrame, contexts: Contexts = Contexts()) -> MixingModel:
    """Train on the bit counts of all texts. With empty input, every bit has probability 0.5."""
    partial_counts = map_partitions(
        docs.select("text"),
        lambda batches: _count(batches, contexts),
        "chunk int, counts binary",
    )
    sorted_counts = partial_counts.repartition("chunk").sortWithinPartitions("chunk")
    logits = np.zeros(contexts.table_shape, "<i4")
    for chunk_id, compressed in map_partitions(
        sorted_counts, _sum_chunk_counts, "chunk int, logits binary"
    ).collect():
        _split_into_chunks(logits)[chunk_id] = np.frombuffer(
            zstandard.decompress(compressed), "<i4"
        )
    return MixingModel(contexts, logits)


def _append_terminator(text: bytes) -> bytes:
    text = text.translate(LOWERCASE_TABLE).strip()
    while len(collapsed := text.replace(b"  ", b" ")) < len(text):
        text = collapsed
    return text + _END_OF_TEXT


def _iter_segment_batches(
    texts: Sequence[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Batch segments by length, yielding text indices, lengths and history-prefixed bytes."""
    pending = []
    for text_id, text in enumerate(texts):
        data = _END_OF_TEXT * _HISTORY_BYTES + _append_terminator(text)
        starts = range(0, len(data) - _HISTORY_BYTES, _SEGMENT_BYTES)
        pending += [
            (text_id, data[start : start + _HISTORY_BYTES + _SEGMENT_BYTES])
            for start in starts
        ]
    pending.sort(key=lambda item: len(item[1]))
    while pending:
        width = (
            _HISTORY_BYTES
            + math.ceil((len(pending[-1][1]) - _HISTORY_BYTES) / _BLOCK_SIZE)
            * _BLOCK_SIZE
        )
        batch_size = min(len(pending), _BYTES_PER_STEP // width)
        text_ids, batch = zip(*(pending.pop() for _ in range(batch_size)), strict=True)
        segments = np.frombuffer(
            b"".join(segment.ljust(width) for segment in batch), np.uint8
        )
        lengths = np.array([len(segment) - _HISTORY_BYTES for segment in batch])
        yield np.array(text_ids), lengths, segments.reshape(-1, width)


def _hash_word_prefixes(segments: np.ndarray, history: np.ndarray) -> np.ndarray:
    """For each byte, sum the byte-pair hashes since the start of its word or segment."""
    pair_hashes = history.astype(np.uint16) * np.uint32(_MULTIPLIER >> 32)
    sums = np.cumsum(pair_hashes ^ (pair_hashes >> 15), dtype=np.uint32)
    is_start = segments[:, _HISTORY_BYTES - 1 : -1] <= SPACE
    is_start[:, 0] = True
    starts = np.flatnonzero(is_start)
    sums -= np.repeat(sums[starts], np.diff(starts, append=len(sums)))
    return sums.reshape(history.shape).astype(np.uint64)


def _split_into_chunks(table: np.ndarray) -> np.ndarray:
    return table.reshape(-1, min(table.shape[1], _SLOTS_PER_CHUNK * _NIBBLES))


def _count(batches: Iterator[pa.RecordBatch], contexts: Contexts) -> Iterator[Columns]:
    counts = np.zeros(contexts.table_shape, np.uint32)
    bytes_since_flush = 0

    def flush_counts() -> Columns:
        compressed = [
            zstandard.compress(chunk, 1) for chunk in _split_into_chunks(counts)
        ]
        counts.fill(0)
        return {"chunk": np.arange(len(compressed)), "counts": compressed}

    for batch in split_batches_by_size(batches, MODEL_BATCH_BYTES):
        for _, lengths, segments in _iter_segment_batches(encode_utf8(batch["text"])):
            valid_mask = (
                np.arange(segments.shape[1] - _HISTORY_BYTES) < lengths[:, None]
            ).astype(np.uint32)
            for table, nibble_cells in zip(
                counts, contexts.cells(segments), strict=True
            ):
                for cells in nibble_cells:
                    np.add.at(table, cells.ravel(), valid_mask.ravel())
            bytes_since_flush += segments.size
            # Flush well before a 32-bit count could overflow.
            if bytes_since_flush >= 2**30:
                yield flush_counts()
                bytes_since_flush = 0
    if bytes_since_flush:
        yield flush_counts()


def _sum_chunk_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows = (
        row
        for b in batches
        for row in zip(b["chunk"].to_pylist(), b["counts"], strict=True)
    )
    for chunk_id, group in groupby(rows, key=lambda row: row[0]):
        partials = (
            np.frombuffer(zstandard.decompress(blob.as_py()), np.uint32)
            for _, blob in group
        )
        total = next(partials).astype(np.int64)
        for partial in partials:
            total += partial
        yield {
            "chunk": [chunk_id],
            "logits": [zstandard.compress(_counts_to_logits(total), 1)],
        }


def _counts_to_logits(counts: np.ndarray) -> np.ndarray:
    """Convert nibble counts to a quantized logit per bit, conditioned on the preceding bits."""
    logits = np.empty((len(counts), 4), np.int8)
    for bit in range(4):
        num_suffixes = 2 ** (3 - bit)
        log_counts = np.log(
            counts.reshape(-1, 2, num_suffixes).sum(axis=2) + _PSEUDO_COUNT
        )
        log_odds = np.rint((log_counts - log_counts[:, ::-1]) / _LOGIT_UNIT).clip(
            -127, 127
        )
        logits[:, bit] = np.repeat(log_odds.ravel(), num_suffixes)
    return logits
