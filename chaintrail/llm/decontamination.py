"""Benchmark decontamination: detect and drop training documents that contain benchmark text.

Documents are indexed once (see `postings`), then every window of every benchmark item is run as a
phrase query. Matching ignores ASCII case, ASCII punctuation and whitespace differences.

Document edge cases follow the conventions in `corpus`. Items with no words match nothing, and
duplicate items count once. Items with a null id still match, but are omitted from `item_ids`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintrail.llm.corpus import add_unique_key, select_texts, exclude_keys
from chaintrail.llm.postings import (
    SearchOptions,
    build_index,
    get_indexed_documents,
    search,
)
from chaintrail.sources.scratch import Scratch, materialize

# Number of words in the union of the spans, which must be sorted by start position.
_WORDS_IN_SPANS = """
    aggregate(
        spans,
        named_struct('words', 0L, 'reach', 0L),
        (seen, span) -> named_struct(
            'words', seen.words + greatest(span.end - greatest(span.start, seen.reach), 0),
            'reach', greatest(seen.reach, span.end)
        )
    ).words
"""


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, options: SearchOptions = SearchOptions()
) -> DataFrame:
    """Return `doc_id`, `n_words`, the matched `spans` and `item_ids`, and `n_hit` per document.

    Spans are half-open ranges of word positions, and `n_hit` counts the words covered by any span.
    Item ids are strings and are sorted lexicographically.
    """
    with Scratch(docs.sparkSession) as scratch:
        index = scratch.save(build_index(select_texts(add_unique_key(docs)), options))
        matches = search(index, benchmark, options)
        indexed_docs = materialize(get_indexed_documents(index))
    matches_by_doc = matches.groupBy("key").agg(
        F.expr("array_sort(collect_set((start, end, exact))) AS spans"),
        F.expr("array_sort(collect_set(item_id)) AS item_ids"),
    )
    return (
        indexed_docs.join(matches_by_doc, "key", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
        )
        .selectExpr(
            "doc_id", "n_words", "spans", "item_ids", f"{_WORDS_IN_SPANS} AS n_hit"
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, options: SearchOptions = SearchOptions()
) -> DataFrame:
    """Drop documents that match any window of a benchmark item."""
    keyed_docs = add_unique_key(docs)
    with Scratch(docs.sparkSession) as scratch:
        index = scratch.save(build_index(select_texts(keyed_docs), options))
        return exclude_keys(keyed_docs, search(index, benchmark, options))
