"""Exact substring deduplication against earlier documents, using super-k-mer partitioning.

A window is a word n-gram, and its minimiser is the smallest hash of the shorter n-grams within it.
Identical windows have the same minimiser, so partitioning by minimiser co-locates them. Adjacent
windows usually share a minimiser and are shuffled as one string, a super-k-mer, so each word is
shuffled about three times rather than once per window (Deorowicz et al., "KMC 2", 2015). The
strings are packed (see `parcels`). Each bucket sorts its windows and compares them word by word, so
the result is exact.

Two optimizations limit bucket size. A string that the task has already seen in an earlier document
is a known duplicate, so its words are not shuffled. Windows with a very frequent minimiser are
partitioned by their own hash to avoid skew.

See `corpus` for how edge-case rows are handled. "Earlier" means a strictly smaller `doc_id`, so
rows with the same id are not deduplicated against each other, and a row with a null id is neither
trimmed nor used to trim others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintrail.llm.arrays import (
    lengths_to_bounds,
    count_true,
    covered,
    mix64,
    bounds_to_segment_ids,
    reduce_segments,
    concat_ranges,
    find_run_bounds,
)
from chaintrail.llm.corpus import (
    add_unique_key,
    compute_num_partitions,
    get_shuffle_partitions,
    select_texts,
)
from chaintrail.llm.parcels import (
    PARCEL_SCHEMA,
    learn_codebook,
    decode_parcels,
    pack_strings,
    encode_parcels,
)
from chaintrail.llm.tasks import (
    MEGABYTE,
    Columns,
    split_batches_by_size,
    map_buckets,
    map_partitions,
    make_text_udf,
)
from chaintrail.llm.words import Words, encode_utf8, rolling_hashes
from chaintrail.sources.scratch import Scratch

# Source location of a super-k-mer. A `known_repeat` is shuffled without its words.
_ORIGIN_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("words", "<i4"),
        ("known_repeat", "?"),
    ]
)
# Approximate entropy per word of prose.
_BITS_PER_WORD = 11
_CACHE_BYTES = 4 * MEGABYTE
_CELLS_PER_BUCKET = 16
_CELLS_PER_TASK = 1_000_000
_TRIMMED_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class SubstringOptions:
    """Substring deduplication settings. Only `window` affects the result."""

    window: int = 13
    # Defaults to three words, or more if the corpus is so large that many trigrams are frequent.
    minimiser: int | None = None
    # Bytes of input text per bucket and per packed batch.
    bucket_bytes: int = 4 * MEGABYTE

    def __post_init__(self) -> None:
        if (
            not 1
            <= (self.window if self.minimiser is None else self.minimiser)
            <= self.window
        ):
            raise ValueError(
                "the minimiser must have between one word and those of a window"
            )

    def minimiser_for(self, corpus_bytes: int) -> int:
        default_width = max(3, math.ceil(corpus_bytes.bit_length() / _BITS_PER_WORD))
        return self.minimiser or min(self.window, default_width)


def find_duplicate_spans(
    docs: DataFrame, options: SubstringOptions = SubstringOptions()
) -> DataFrame:
    """Return each document's `doc_id`, trimmed `text`, `n_words`, `n_removed` and `removed` spans.

    A word is removed if any window containing it also occurs in an earlier input document.
    `removed` lists half-open ranges of word indices. The remaining words keep their whitespace.
    """
    return _trim_documents(docs, options).select("row.doc_id", "trimmed.*")


def remove_duplicate_spans(
    docs: DataFrame, options: SubstringOptions = SubstringOptions()
) -> DataFrame:
    """Remove duplicate spans, dropping any document whose words are all removed.

    If an `n_chars` column exists, it is recomputed for documents whose text changed.
    """
    is_changed = F.col("trimmed.n_removed") > 0
    text = F.col("trimmed.text")
    updated_row = F.col("row")
    for name, value in {"text": text, "n_chars": F.length(text)}.items():
        if name in docs.columns:
            updated_row = updated_row.withField(
                name, value.cast(docs.schema[name].dataType)
            )
    return (
        _trim_documents(docs, options)
        .filter(~is_changed | (text != ""))
        .select(F.when(is_changed, updated_row).otherwise(F.col("row")).alias("row"))
        .select("row.*")
    )


def _trim_documents(docs: DataFrame, options: SubstringOptions) -> DataFrame:
    spark = docs.sparkSession
    keyed_df = add_unique_key(docs)
    texts_df = select_texts(keyed_df).filter("doc_id IS NOT NULL")
    codebook, corpus_bytes = learn_codebook(texts_df)
    broadcast_state = spark.sparkContext.broadcast(
        (_build_partitioner(texts_df, corpus_bytes, options), codebook)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        cache, batches = _DuplicateStringCache(), split_batches_by_size(
            batches, options.bucket_bytes
        )
        return encode_parcels(
            (
                _pack_super_kmers(batch, *broadcast_state.value, cache)
                for batch in batches
            ),
            _ORIGIN_DTYPE,
        )

    parcels_df = map_partitions(texts_df, pack_partition, PARCEL_SCHEMA)
    spans_df = map_buckets(
        parcels_df,
        lambda bucket: _find_bucket_duplicates(bucket, options.window),
        "key long, start int, end int",
    )
    # The collected list is bounded: a document has at most one span per window.
    spans_by_doc_df = spans_df.groupBy("key").agg(
        F.expr("collect_list((start, end)) AS repeats")
    )
    # Mark the UDF non-deterministic so that a filter on its result does not re-evaluate it.
    trim_udf = make_text_udf(spark, _trim_batch, _TRIMMED_SCHEMA).asNondeterministic()
    return keyed_df.join(spans_by_doc_df, "key", "left").select(
        "row", trim_udf("row.text", "repeats").alias("trimmed")
    )


@dataclass(frozen=True)
class _WindowPartitioner:
    """Assigns windows to buckets. Minimisers are counted in histogram cells, several per bucket."""

    options: SubstringOptions
    buckets: int
    crowded_cells: np.ndarray

    def minimisers(
        self, word_hashes: np.ndarray, window_starts: np.ndarray
    ) -> np.ndarray:
        ngram_hashes = rolling_hashes(word_hashes, self.options.minimiser)
        min_hashes = ngram_hashes.copy()
        for offset in range(1, self.options.window - self.options.minimiser + 1):
            np.minimum(
                min_hashes[:-offset], ngram_hashes[offset:], out=min_hashes[:-offset]
            )
        return min_hashes[window_starts]

    def cells(self, minimisers: np.ndarray) -> np.ndarray:
        return (minimisers % (self.buckets * _CELLS_PER_BUCKET)).astype(np.int64)

    def routes(self, minimisers: np.ndarray, window_hashes: np.ndarray) -> np.ndarray:
        is_skewed = np.isin(self.cells(minimisers), self.crowded_cells)
        return np.where(is_skewed, window_hashes, minimisers)


def _build_partitioner(
    texts_df: DataFrame, corpus_bytes: int, options: SubstringOptions
) -> _WindowPartitioner:
    """Build a window partitioner, detecting skewed cells from approximate counts.

    Every cell above the average bucket load is flagged, and none below half of it. Each task
    reports only cells above half the average bucket load of its own windows, so no cell is
    undercounted by more than half the overall average.
    """
    num_buckets = max(
        compute_num_partitions(corpus_bytes, options.bucket_bytes),
        4 * get_shuffle_partitions(texts_df.sparkSession),
    )
    options = replace(options, minimiser=options.minimiser_for(corpus_bytes))
    partitioner = _WindowPartitioner(options, num_buckets, np.empty(0, np.int64))

    def count_heavy_hitters(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for cells, window_counts in _count_windows_per_cell(batches, partitioner):
            is_heavy = 2 * num_buckets * window_counts > window_counts.sum()
            yield {"cell": cells[is_heavy], "windows": window_counts[is_heavy]}
            yield {"cell": [None], "windows": [window_counts[~is_heavy].sum()]}

    with Scratch(texts_df.sparkSession) as scratch:
        partial_counts_df = map_partitions(
            texts_df.select("text"), count_heavy_hitters, "cell long, windows long"
        )
        cell_counts_df = scratch.save(
            partial_counts_df.groupBy("cell").agg(F.sum("windows").alias("windows"))
        )
        avg_bucket_load = (
            cell_counts_df.select(F.sum("windows")).first()[0] or 0
        ) / num_buckets
        skewed_cells = (
            cell_counts_df.dropna()
            .filter(F.col("windows") > avg_bucket_load / 2)
            .toArrow()
        )
    return replace(partitioner, crowded_cells=skewed_cells["cell"].to_numpy())


def _count_windows_per_cell(
    batches: Iterator[pa.RecordBatch], partitioner: _WindowPartitioner
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield cells and their window counts, flushing whenever `_CELLS_PER_TASK` is exceeded."""
    cells = window_counts = np.empty(0, np.int64)
    for batch in split_batches_by_size(batches, partitioner.options.bucket_bytes):
        words = Words.split(encode_utf8(batch["text"]))
        window_starts = words.windows(partitioner.options.window)
        batch_cells = partitioner.cells(
            partitioner.minimisers(words.hashes(), window_starts)
        )
        runs = find_run_bounds(batch_cells)
        cells, cell_indices = np.unique(
            np.append(cells, batch_cells[runs[:-1]]), return_inverse=True
        )
        window_counts = np.bincount(
            cell_indices, np.append(window_counts, np.diff(runs))
        ).astype(np.int64)
        if len(cells) > _CELLS_PER_TASK:
            yield cells, window_counts
            cells = window_counts = np.empty(0, np.int64)
    yield cells, window_counts


class _DuplicateStringCache:
    """Per-task cache of repeated strings, used to flag those that occur in an earlier document."""

    def __init__(self) -> None:
        self._earliest: dict[bytes, int] = {}
        self._hashes = np.empty(0, np.uint64)

    def find(
        self, words: Words, starts: np.ndarray, origins: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        string_ids = words.phrase_classes(starts, origins["words"], hashes)
        is_duplicate = _occurs_in_earlier_document(string_ids, origins["doc_id"])
        is_candidate = np.isin(hashes, self._hashes)
        # A full cache stops admitting strings and never evicts: the most frequent appear early.
        if sum(map(len, self._earliest)) < _CACHE_BYTES:
            is_candidate |= np.bincount(string_ids)[string_ids] > 1
        indices = np.flatnonzero(is_candidate & ~is_duplicate)
        strings = words.phrases(starts[indices], origins["words"][indices])
        for index, string, doc_id in zip(
            indices, strings, origins["doc_id"][indices].tolist()
        ):
            self._earliest[string] = min(doc_id, self._earliest.get(string, doc_id))
            is_duplicate[index] = self._earliest[string] < doc_id
        self._hashes = np.union1d(self._hashes, hashes[indices])
        return is_duplicate


def _pack_super_kmers(
    batch: pa.RecordBatch,
    partitioner: _WindowPartitioner,
    codebook: pa.Array,
    cache: _DuplicateStringCache,
) -> Columns:
    """Pack a batch's super-k-mers and assign each to a bucket."""
    window_size = partitioner.options.window
    words = Words.split(encode_utf8(batch["text"])).single_spaced()
    word_hashes = words.hashes()
    window_starts = words.windows(window_size)
    window_hashes = rolling_hashes(word_hashes, window_size)[window_starts]
    partition_keys = partitioner.routes(
        partitioner.minimisers(word_hashes, window_starts), window_hashes
    )
    doc_indices = bounds_to_segment_ids(words.bounds)[window_starts]

    runs = find_run_bounds(doc_indices, partition_keys)
    starts = window_starts[runs[:-1]]
    doc_indices = doc_indices[runs[:-1]]
    partition_keys = partition_keys[runs[:-1]]
    origins = np.empty(len(starts), _ORIGIN_DTYPE)
    origins["key"] = batch["key"].to_numpy()[doc_indices]
    origins["doc_id"] = batch["doc_id"].to_numpy()[doc_indices]
    origins["start"] = starts - words.bounds[doc_indices]
    origins["words"] = np.diff(runs) + window_size - 1
    run_hashes = reduce_segments(np.add, window_hashes, runs, np.uint64)
    origins["known_repeat"] = cache.find(words, starts, origins, run_hashes)

    buckets = (
        np.where(origins["known_repeat"], mix64(origins["key"]), partition_keys)
        % partitioner.buckets
    )
    retained = _merge_known_duplicates(origins)
    widths = np.where(origins["known_repeat"], 0, origins["words"])
    packed = pack_strings(
        words, starts[retained], widths[retained], origins[retained], codebook
    )
    return packed | {"bucket": buckets[retained]}


def _merge_known_duplicates(origins: np.ndarray) -> np.ndarray:
    """Merge consecutive known duplicates into the first, in place. Return the retained indices."""
    is_duplicate = origins["known_repeat"]
    keys = origins["key"]
    is_merged = np.zeros(len(origins), bool)
    is_merged[1:] = is_duplicate[1:] & is_duplicate[:-1] & (keys[1:] == keys[:-1])
    retained = np.flatnonzero(~is_merged)
    ends = np.maximum.reduceat(origins["start"] + origins["words"], retained)
    origins["words"][retained] = ends - origins["start"][retained]
    return retained


def _find_bucket_duplicates(parcels: pa.Table, window_size: int) -> Columns:
    """Return the word spans in this bucket whose windows also occur in an earlier document."""
    origins, word_ids = decode_parcels(parcels, _ORIGIN_DTYPE)
    known_spans = origins[origins["known_repeat"]]
    origins = origins[~origins["known_repeat"]]
    string_starts = lengths_to_bounds(origins["words"])[:-1]
    window_counts = origins["words"] - window_size + 1
    window_starts = concat_ranges(string_starts, window_counts)
    string_indices = bounds_to_segment_ids(lengths_to_bounds(window_counts))
    window_ids = _assign_window_ids(
        word_ids,
        window_starts,
        window_size,
        rolling_hashes(mix64(word_ids), window_size)[window_starts],
    )
    is_duplicate = _occurs_in_earlier_document(
        window_ids, origins["doc_id"][string_indices]
    )

    window_starts = window_starts[is_duplicate]
    string_indices = string_indices[is_duplicate]
    runs = find_run_bounds(
        string_indices, window_starts - np.arange(len(window_starts))
    )
    window_starts = window_starts[runs[:-1]]
    string_indices = string_indices[runs[:-1]]
    new_spans = origins[string_indices]
    new_spans["start"] += window_starts - string_starts[string_indices]
    new_spans["words"] = np.diff(runs) + window_size - 1
    spans = np.concatenate([known_spans, new_spans])
    return {
        "key": spans["key"],
        "start": spans["start"],
        "end": spans["start"] + spans["words"],
    }


def _assign_window_ids(
    word_ids: np.ndarray,
    window_starts: np.ndarray,
    window_size: int,
    hashes: np.ndarray,
) -> np.ndarray:
    """Assign ids such that two windows share an id if and only if they are identical.

    Windows are sorted by hash, with a fallback to sorting by word ids on a hash collision.
    """
    _, first_indices, window_ids = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    duplicate_indices = np.flatnonzero(
        first_indices[window_ids] != np.arange(len(window_ids))
    )
    duplicate_starts = window_starts[duplicate_indices]
    first_starts = window_starts[first_indices[window_ids[duplicate_indices]]]
    if all(
        np.array_equal(word_ids[duplicate_starts + i], word_ids[first_starts + i])
        for i in range(window_size)
    ):
        return window_ids
    return np.unique(
        sliding_window_view(word_ids, window_size)[window_starts],
        axis=0,
        return_inverse=True,
    )[1]


def _occurs_in_earlier_document(
    group_ids: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    min_doc_ids = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, np.ascontiguousarray(doc_ids))
    return doc_ids > min_doc_ids[group_ids]


def _trim_batch(column: pa.Array, repeats: pa.ListArray) -> Columns:
    texts = encode_utf8(column)
    words = Words.split(texts)
    doc_offsets = np.repeat(
        words.bounds[:-1], repeats.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        bounds.to_numpy() + doc_offsets for bounds in repeats.flatten().flatten()
    )
    is_removed = covered(len(words), starts, ends)
    doc_indices = bounds_to_segment_ids(words.bounds)

    runs = find_run_bounds(doc_indices, is_removed)
    starts = runs[:-1][is_removed[runs[:-1]]]
    ends = runs[1:][is_removed[runs[:-1]]]
    doc_offsets = words.bounds[doc_indices[starts]]
    removed_spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    n_removed = count_true(is_removed, words.bounds)
    trimmed_texts = _iter_trimmed_texts(texts, words, is_removed)
    texts = [
        trimmed if removed_count else original
        for original, trimmed, removed_count in zip(texts, trimmed_texts, n_removed)
    ]
    return {
        "text": pa.array(texts, pa.large_binary()),
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed": pa.ListArray.from_arrays(
            np.searchsorted(starts, words.bounds), removed_spans
        ),
    }


def _iter_trimmed_texts(
    texts: list[bytes], words: Words, is_removed: np.ndarray
) -> Iterator[bytes]:
    """Yield each text's remaining words, separated by the whitespace that followed them."""
    source = np.frombuffer(b" ".join([b"", *texts]), np.uint8)
    byte_lengths = np.diff(words.starts, append=len(source))
    retained_bytes = source[len(source) - byte_lengths.sum() :][
        np.repeat(~is_removed, byte_lengths)
    ].tobytes()
    offsets = lengths_to_bounds(byte_lengths * ~is_removed)[words.bounds].tolist()
    return (
        retained_bytes[start:end].rstrip() for start, end in zip(offsets, offsets[1:])
    )
