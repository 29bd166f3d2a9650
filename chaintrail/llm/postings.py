"""A positional inverted index over a corpus, with exact phrase and proximity search.

The index is partitioned by document, as in a search engine. Each segment covers a few megabytes of
text and has one row per term, holding that term's sorted positions in the segment. Posting lists
are bounded by the segment size even for frequent terms, and building the index needs no shuffle.

A search reads the posting lists of the query terms and processes each segment independently. A
phrase's rarest term in the segment generates candidate start positions. These are intersected with
the other posting lists, rarest first, each shifted by its term's offset in the phrase. Queries are
broadcast to the executors in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintrail.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    chunks,
    bounds_to_segment_ids,
    concat_ranges,
    find_run_bounds,
)
from chaintrail.llm.corpus import (
    broadcast_if_small,
    compute_num_partitions,
    count_text_bytes,
)
from chaintrail.llm.tasks import (
    MEGABYTE,
    Columns,
    split_batches_by_size,
    map_groups,
    map_partitions,
)
from chaintrail.llm.words import TERM_TABLE, Words, encode_utf8
from chaintrail.sources.scratch import materialize

# A row has either a term and its positions, or the list of its segment's documents.
INDEX_SCHEMA = """
    segment long, term binary, positions binary,
    documents array<struct<key:long,doc_id:long,n_words:long>>
"""
_MATCH_SCHEMA = (
    "key long, doc_id long, item_id string, start long, end long, exact boolean"
)
_POSITION_DTYPE = np.dtype("<u4")
_POSITION_BITS = 32
_SENTINEL_POSITION = 2**_POSITION_BITS - 1
_CANDIDATES_PER_BATCH = 500_000


@dataclass(frozen=True)
class SearchOptions:
    """Indexing and search settings. Only `window` and `slop` affect the result."""

    # Phrase length in words, applied to a query as a sliding window. A shorter query is one phrase.
    window: int = 10
    # Maximum total number of extra words that a match may have between the phrase's words.
    slop: int = 0
    segment_bytes: int = 8 * MEGABYTE
    query_block_bytes: int = 8 * MEGABYTE


def build_index(
    texts: DataFrame, options: SearchOptions = SearchOptions()
) -> DataFrame:
    """Index rows with `key`, `doc_id` and `text`. Write the result to a table before searching."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        first_segment_id = TaskContext.get().partitionId() << 32
        for segment_id, batch in enumerate(
            split_batches_by_size(batches, options.segment_bytes), first_segment_id
        ):
            yield from _index_segment(segment_id, batch)

    return map_partitions(texts, index_partition, INDEX_SCHEMA)


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return the `key`, `doc_id` and `n_words` of every document in an index."""
    return index.select(F.inline("documents"))


def search(
    index: DataFrame, queries: DataFrame, options: SearchOptions = SearchOptions()
) -> DataFrame:
    """Find the phrases of `queries` (`item_id`, `text`) in the documents of a saved index.

    Each row is a half-open word range [`start`, `end`) in a document, merged from overlapping or
    adjacent matches of one query. `exact` matches are merged separately from those that need slop.
    Queries are deduplicated, and those without words match nothing.
    """
    queries = queries.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    ).distinct()
    num_blocks = compute_num_partitions(
        count_text_bytes(queries, per_row=16), options.query_block_bytes
    )
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    block_matches = (
        _search_block(index, queries.filter(block_id == i), options)
        for i in range(num_blocks)
    )
    return reduce(DataFrame.union, block_matches)


def _index_segment(segment_id: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    words = Words.split(encode_utf8(batch["text"]), TERM_TABLE)
    terms, term_ids = words.vocabulary()
    postings = np.sort(
        term_ids.astype(np.int64) << _POSITION_BITS | np.arange(len(words))
    )
    list_bounds = lengths_to_bounds(np.bincount(term_ids)) * _POSITION_DTYPE.itemsize
    yield {
        "segment": np.full(len(terms), segment_id),
        "term": terms,
        "positions": to_binary_array(postings.astype(_POSITION_DTYPE), list_bounds),
        "documents": pa.nulls(len(terms)),
    }
    fields = {"key": batch["key"], "doc_id": batch["doc_id"], "n_words": words.counts}
    documents = pa.ListArray.from_arrays(
        [0, len(batch)], pa.record_batch(fields).to_struct_array()
    )
    yield {
        "segment": [segment_id],
        "term": [None],
        "positions": [None],
        "documents": documents,
    }


@dataclass(frozen=True)
class _Phrases:
    """The phrases of a query block, stored as ranges over a single sequence of term ids."""

    item_ids: pa.Array
    terms: pa.Array
    sequence: np.ndarray
    items: np.ndarray
    firsts: np.ndarray
    widths: np.ndarray

    @classmethod
    def of(cls, queries: pa.Table, window: int) -> _Phrases:
        words = Words.split(encode_utf8(queries["text"]), TERM_TABLE)
        terms, term_ids = words.vocabulary()
        widths = np.minimum(words.counts, window)
        phrase_counts = np.where(widths > 0, words.counts - widths + 1, 0)
        item_idx = bounds_to_segment_ids(lengths_to_bounds(phrase_counts))
        starts = concat_ranges(words.bounds[:-1], phrase_counts)
        item_ids = queries["item_id"].combine_chunks()
        return cls(
            item_ids,
            terms,
            term_ids.astype(np.int64),
            item_idx,
            starts,
            widths[item_idx],
        )


class _Postings:
    """The posting lists of a segment, stored as one sorted array of packed (term id, position)."""

    def __init__(self, rows: pa.Table, num_terms: int):
        rows = rows.sort_by("number")
        lengths = (
            pc.binary_length(rows["positions"]).to_numpy() // _POSITION_DTYPE.itemsize
        )
        self.lengths = np.zeros(num_terms, np.int64)
        self.lengths[rows["number"].to_numpy()] = lengths
        self._bounds = lengths_to_bounds(self.lengths)
        self._positions = np.frombuffer(
            b"".join(rows["positions"].to_pylist()), _POSITION_DTYPE
        )
        entries = (
            bounds_to_segment_ids(self._bounds) << _POSITION_BITS | self._positions
        )
        self._entries = np.append(entries, np.iinfo(np.int64).max)

    def positions(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of the given terms."""
        return self._positions[
            concat_ranges(self._bounds[term_ids], self.lengths[term_ids])
        ].astype(np.int64)

    def seek(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's next occurrence at or after its position, or `_SENTINEL_POSITION`."""
        term_prefixes = term_ids << _POSITION_BITS
        next_entries = self._entries[
            np.searchsorted(self._entries, term_prefixes + positions)
        ]
        return np.minimum(next_entries - term_prefixes, _SENTINEL_POSITION)


def _search_block(
    index: DataFrame, queries: DataFrame, options: SearchOptions
) -> DataFrame:
    spark = index.sparkSession
    phrases = _Phrases.of(queries.toArrow(), options.window)
    term_lookup = pa.table(
        {"term": phrases.terms, "number": np.arange(len(phrases.terms))}
    )
    query_terms = spark.createDataFrame(term_lookup, "term binary, number long")
    posting_lists = index.join(
        broadcast_if_small(query_terms, len(term_lookup)), "term"
    )
    segments = posting_lists.select("segment", "number", "positions").unionByName(
        index.filter("term IS NULL").select("segment", "documents"),
        allowMissingColumns=True,
    )
    broadcast_phrases = spark.sparkContext.broadcast(phrases)
    matches = map_groups(
        segments,
        "segment",
        lambda rows: _search_segment(rows, broadcast_phrases.value, options),
        _MATCH_SCHEMA,
    )
    matches = materialize(matches)
    broadcast_phrases.destroy()
    return matches


def _search_segment(
    rows: pa.Table, phrases: _Phrases, options: SearchOptions
) -> Columns:
    documents = rows["documents"].drop_null()[0].values
    doc_bounds = lengths_to_bounds(documents.field("n_words").to_numpy())
    postings = _Postings(
        rows.select(["number", "positions"]).drop_null(), len(phrases.terms)
    )

    spans = [np.empty((5, 0), np.int64)]
    for phrase_idx, starts, ends in _iter_matches(postings, phrases, options):
        doc_idx = np.searchsorted(doc_bounds, starts, "right") - 1
        is_exact = ends - starts == phrases.widths[phrase_idx]
        matches = np.stack([phrases.items[phrase_idx], is_exact, doc_idx, starts, ends])
        spans.append(_merge_spans(matches[:, ends <= doc_bounds[doc_idx + 1]]))
    item_idx, is_exact, doc_idx, starts, ends = _merge_spans(
        np.concatenate(spans, axis=1)
    )
    return {
        "key": documents.field("key").take(doc_idx),
        "doc_id": documents.field("doc_id").take(doc_idx),
        "item_id": phrases.item_ids.take(item_idx),
        "start": starts - doc_bounds[doc_idx],
        "end": ends - doc_bounds[doc_idx],
        "exact": is_exact.astype(bool),
    }


def _iter_matches(
    postings: _Postings, phrases: _Phrases, options: SearchOptions
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the phrase indices, starts and ends of matches, in bounded batches of candidates."""
    frequencies = postings.lengths[phrases.sequence]
    # Pad shorter phrases to the window size by repeating their last word.
    padded_offsets = (np.minimum(i, phrases.widths - 1) for i in range(options.window))
    min_frequencies = reduce(
        np.minimum, (frequencies[phrases.firsts + offset] for offset in padded_offsets)
    )
    candidate_phrases = np.flatnonzero(min_frequencies)
    for chunk in chunks(
        min_frequencies[candidate_phrases] * (options.slop + 1), _CANDIDATES_PER_BATCH
    ):
        phrase_idx = candidate_phrases[chunk]
        offsets = np.minimum(
            np.arange(options.window), phrases.widths[phrase_idx, None] - 1
        )
        term_ids = phrases.sequence[phrases.firsts[phrase_idx, None] + offsets]
        row_idx, starts = _intersect(postings, term_ids, offsets, options.slop)

        # Verify word order. Greedily taking each word's earliest occurrence never misses a match.
        last_pos = np.where(
            postings.seek(term_ids[row_idx, 0], starts) == starts,
            starts,
            _SENTINEL_POSITION,
        )
        for i in range(1, options.window):
            step = offsets[row_idx, i] - offsets[row_idx, i - 1]
            last_pos = postings.seek(term_ids[row_idx, i], last_pos + step)
        is_match = last_pos - starts <= offsets[row_idx, -1] + options.slop
        yield phrase_idx[row_idx[is_match]], starts[is_match], last_pos[is_match] + 1


def _intersect(
    postings: _Postings, term_ids: np.ndarray, offsets: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Intersect posting lists to find candidate matches.

    Returns the row indices into `term_ids` and the start positions for which every term occurs at
    most `slop` words after its expected offset.
    """
    frequency_order = np.argsort(postings.lengths[term_ids], axis=1)
    term_ids, offsets = (
        np.take_along_axis(a, frequency_order, axis=1).T for a in (term_ids, offsets)
    )
    row_idx = bounds_to_segment_ids(lengths_to_bounds(postings.lengths[term_ids[0]]))
    starts = (
        postings.positions(term_ids[0])
        - offsets[0][row_idx]
        - np.arange(slop + 1)[:, None]
    )
    candidates = np.unique((row_idx << _POSITION_BITS | starts)[starts >= 0])
    row_idx = candidates >> _POSITION_BITS
    starts = candidates & _SENTINEL_POSITION
    for term_id, offset in zip(term_ids[1:], offsets[1:], strict=True):
        expected = starts + offset[row_idx]
        within_slop = postings.seek(term_id[row_idx], expected) <= expected + slop
        row_idx = row_idx[within_slop]
        starts = starts[within_slop]
    return row_idx, starts


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans that share a grouping key.

    Each column is a span. The last two rows hold its start and end, and the others form the key.
    """
    spans = spans[:, np.lexsort(spans[::-1])]
    group_offsets = (
        bounds_to_segment_ids(find_run_bounds(*spans[:-2])) << _POSITION_BITS
    )
    running_max_end = np.maximum.accumulate(group_offsets + spans[-1])
    is_new_span = np.ones(len(group_offsets), bool)
    is_new_span[1:] = (group_offsets + spans[-2])[1:] > running_max_end[:-1]
    merged = spans[:, is_new_span]
    merged[-1] = (running_max_end - group_offsets)[np.roll(is_new_span, -1)]
    return merged
