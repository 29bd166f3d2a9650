"""Compact encoding of word sequences, to shuffle and compare them without restoring their text.

The words that make up most of a corpus are dictionary-encoded as two-byte codes, and the rest are
stored as literals. The encoding is one-to-one, so the codebook affects size but never equality.

Each task groups the strings for a bucket into one row, a parcel, and compresses it if it holds
enough strings. In a very large corpus nearly every string in a task has a different bucket, so
only the dictionary encoding reduces its size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintrail.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    concat_ranges,
    find_run_bounds,
)
from chaintrail.llm.tasks import MEGABYTE, Columns, map_texts
from chaintrail.llm.words import Words, encode_utf8
from chaintrail.sources.scratch import Scratch

# `records` has one record per string, `codes` one code per word, and `spelt` the literal words.
PARCEL_SCHEMA = (
    "bucket long, compressed boolean, records binary, codes binary, spelt binary"
)

_CODE_DTYPE = np.dtype("<u2")
_BYTE_DTYPE = np.dtype(np.uint8)
_LITERAL_CODE = int(np.iinfo(_CODE_DTYPE).max)
# Together with the number of codes, this limits the codebook to about two megabytes.
_MAX_CODED_WORD_BYTES = 32
_WORD_COUNT_BATCH_BYTES = 8 * MEGABYTE
# Minimum string count at which a parcel is compressed. Smaller ones rely on shuffle compression.
_COMPRESSION_THRESHOLD = 8
# Bytes of encoded strings that a task buffers before flushing them as parcels.
_BUFFER_BYTES = 48 * MEGABYTE


def learn_codebook(texts: DataFrame) -> tuple[pa.Array, int]:
    """Return the words that account for the most bytes in `text`, and the total size of all words.

    Sizes include one space per word. To keep the aggregation's shuffle small, a batch emits a row
    for a word only if it occurs more than once in that batch.
    """

    def sum_word_sizes(batch: pa.RecordBatch) -> Columns:
        vocabulary, word_ids = Words.split(encode_utf8(batch["text"])).vocabulary()
        counts = np.bincount(word_ids)
        lengths = pc.binary_length(vocabulary).to_numpy()
        sizes = counts * (lengths + 1)
        eligible = (counts > 1) & (lengths <= _MAX_CODED_WORD_BYTES)
        return {
            "word": pa.concat_arrays(
                [vocabulary.filter(eligible), pa.nulls(1, vocabulary.type)]
            ),
            "size": np.append(sizes[eligible], sizes[~eligible].sum()),
        }

    with Scratch(texts.sparkSession) as scratch:
        partial_sizes = map_texts(
            texts.select("text"),
            sum_word_sizes,
            "word binary, size long",
            _WORD_COUNT_BATCH_BYTES,
        )
        sizes = scratch.save(
            partial_sizes.groupBy("word").agg(F.sum("size").alias("size"))
        )
        total_bytes = sizes.select(F.sum("size")).first()[0] or 0
        top_words = (
            sizes.dropna()
            .orderBy(F.desc("size"), "word")
            .limit(_LITERAL_CODE)
            .toArrow()
        )
    return top_words["word"].combine_chunks().cast(pa.large_binary()), total_bytes


def pack_strings(
    words: Words,
    starts: np.ndarray,
    widths: np.ndarray,
    records: np.ndarray,
    codebook: pa.Array,
) -> dict[str, pa.Array]:
    """Encode strings into their `records`, `codes` and `spelt` sections.

    String `i` consists of `records[i]` and the `widths[i]` words starting at `starts[i]`.
    """
    word_array = words.to_arrow()
    positions = concat_ranges(starts, widths)
    bounds = lengths_to_bounds(widths)
    codes = (
        pc.index_in(word_array, codebook)
        .fill_null(_LITERAL_CODE)
        .to_numpy()
        .astype(_CODE_DTYPE)[positions]
    )
    literal_idx = np.flatnonzero(codes == _LITERAL_CODE)
    return {
        "records": _split_to_binary(records, np.arange(len(records) + 1)),
        "codes": _split_to_binary(codes, bounds),
        "spelt": _concat_segments(
            word_array.take(positions[literal_idx]),
            np.searchsorted(literal_idx, bounds),
            b" ",
        ),
    }


def encode_parcels(
    batches: Iterable[Columns],
    record_dtype: np.dtype,
    gathered_bytes: int = _BUFFER_BYTES,
) -> Iterator[Columns]:
    """Buffer batches of encoded strings and group them into parcels by `bucket`."""
    buffer = []
    for batch in batches:
        buffer.append(pa.record_batch(batch))
        if sum(buffered.nbytes for buffered in buffer) >= gathered_bytes:
            yield _group_by_bucket(pa.Table.from_batches(buffer), record_dtype)
            buffer.clear()
            pa.default_memory_pool().release_unused()
    if buffer:
        yield _group_by_bucket(pa.Table.from_batches(buffer), record_dtype)


def decode_parcels(
    parcels: pa.Table, record_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records and word ids of all strings. Only equal words share an id."""
    is_compressed = parcels["compressed"].to_numpy()

    def read_sections(name: str, dtype: np.dtype) -> Iterator[bytes]:
        return _decompress_sections(parcels[name].to_numpy(), dtype, is_compressed)

    records = np.frombuffer(
        b"".join(read_sections("records", record_dtype)), record_dtype
    )
    word_ids = np.frombuffer(
        b"".join(read_sections("codes", _CODE_DTYPE)), _CODE_DTYPE
    ).astype(np.int32)
    _, literal_ids = Words.split(
        [b" ".join(read_sections("spelt", _BYTE_DTYPE))]
    ).vocabulary()
    word_ids[word_ids == _LITERAL_CODE] += literal_ids
    return records, word_ids


def _group_by_bucket(strings: pa.Table, record_dtype: np.dtype) -> Columns:
    buckets = strings["bucket"].to_numpy()
    order = np.argsort(buckets, kind="stable")
    bounds = find_run_bounds(buckets[order])
    should_compress = np.diff(bounds) >= _COMPRESSION_THRESHOLD

    def build_sections(
        name: str, dtype: np.dtype, separator: bytes = b""
    ) -> np.ndarray:
        ordered = strings[name].combine_chunks().take(order)
        return _compress_sections(
            _concat_segments(ordered, bounds, separator), dtype, should_compress
        )

    return {
        "bucket": buckets[order[bounds[:-1]]],
        "compressed": should_compress,
        "records": build_sections("records", record_dtype),
        "codes": build_sections("codes", _CODE_DTYPE),
        "spelt": build_sections("spelt", _BYTE_DTYPE, b" "),
    }


def _concat_segments(
    values: pa.Array, bounds: np.ndarray, separator: bytes
) -> pa.Array:
    lists = pa.LargeListArray.from_arrays(bounds, values)
    return pc.binary_join(lists, pa.scalar(separator, values.type))


def _split_to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return to_binary_array(values.tobytes(), bounds * values.itemsize)


def _compress_sections(
    sections: pa.Array, dtype: np.dtype, should_compress: np.ndarray
) -> np.ndarray:
    """Compress the selected sections as byte planes: all first bytes, then all second, etc."""
    payloads = sections.to_numpy(zero_copy_only=False)
    compress = zstandard.ZstdCompressor(3).compress
    for i in np.flatnonzero(should_compress):
        byte_planes = np.frombuffer(payloads[i], np.uint8).reshape(-1, dtype.itemsize).T
        payloads[i] = compress(byte_planes.tobytes())
    return payloads


def _decompress_sections(
    payloads: np.ndarray, dtype: np.dtype, is_compressed: np.ndarray
) -> Iterator[bytes]:
    """Yield the uncompressed sections first, then decompress and yield the rest."""
    yield from payloads[~is_compressed]
    for byte_planes in map(
        zstandard.ZstdDecompressor().decompress, payloads[is_compressed]
    ):
        yield np.frombuffer(byte_planes, np.uint8).reshape(
            dtype.itemsize, -1
        ).T.tobytes()
