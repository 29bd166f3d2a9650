import re

import pytest

from chaintrail.llm.decontamination import drop_contaminated, find_contamination
from chaintrail.llm.postings import SearchOptions
from chaintrail.llm.queries import benchmark_decontamination
from chaintrail.llm.sql import BENCHMARK_HITS
from tests.llm.support import (
    LONG_DOCUMENT,
    EDGE_CASE_DOCUMENTS,
    documents,
    lower_ascii,
    generate_text,
    run_sql,
    build_ngrams,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def items(spark, rows):
    return with_conflicting_columns(
        documents(spark, rows).withColumnRenamed("doc_id", "item_id")
    )


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def find_phrase_matches(words, phrase, slop):
    for start in (position for position, word in enumerate(words) if word == phrase[0]):
        for end in range(start + len(phrase), start + len(phrase) + slop + 1):
            remaining_words = iter(words[start:end])
            if all(word in remaining_words for word in phrase):
                yield range(start, end)
                break


def brute_force_contamination(rows, benchmark, options):
    for doc_id, text in rows:
        words, matched_positions, matched_ids = terms(text), set(), set()
        for item_id, item_text in benchmark:
            ngram_size = min(options.window, len(terms(item_text)))
            for phrase in (
                build_ngrams(terms(item_text), ngram_size) if ngram_size else []
            ):
                for match in find_phrase_matches(words, phrase, options.slop):
                    matched_positions.update(match)
                    matched_ids.add(item_id)
        item_ids = sorted(str(item_id) for item_id in matched_ids - {None})
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_hit": len(matched_positions),
            "item_ids": item_ids,
        }


def assert_matches_brute_force(spark, rows, benchmark, options):
    docs = with_conflicting_columns(documents(spark, rows))
    result_df = find_contamination(docs, items(spark, benchmark), options)
    assert_same_rows(
        result_df.drop("spans"), brute_force_contamination(rows, benchmark, options)
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    benchmark = [
        (10, "TWO, words!"),
        (9, "words"),
        (9, "words"),
        (None, "one"),
        (3, None),
        (4, " ?! "),
        (5, "one two"),
        (6, "again " * 12),
        (7, LONG_DOCUMENT[1][-70:]),
        (8, "école"),
        (11, generate_text(1, 9) + " other"),
        (12, generate_text(1, 10) + " other"),
    ]
    assert_matches_brute_force(
        spark, [*EDGE_CASE_DOCUMENTS, LONG_DOCUMENT], benchmark, SearchOptions()
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_matches_frequent_terms_across_segments_and_query_blocks(spark, slop):
    rows = [(n, generate_text(n, n % 40, vocabulary=5)) for n in range(120)]
    benchmark = [(n, generate_text(500 + n, 3 + n, vocabulary=5)) for n in range(6)]
    options = SearchOptions(
        window=5, slop=slop, segment_bytes=400, query_block_bytes=100
    )
    assert_matches_brute_force(spark, rows, benchmark, options)


def test_spans_distinguish_exact_from_proximity_matches(spark):
    docs = documents(spark, [(1, "a b c d - x x a b x c x x c b a")])
    result_df = find_contamination(
        docs, items(spark, [(1, "a b c d")]), SearchOptions(3, slop=1)
    )
    spans = [tuple(span.values()) for span in collect_rows(result_df)[0]["spans"]]
    assert spans == [(0, 4, True), (6, 10, False)]


@pytest.mark.parametrize(
    "benchmark, clean", [([(1, "b c")], "text != 'a b c'"), ([], "true")]
)
def test_drops_only_contaminated_row_when_ids_are_duplicated(spark, benchmark, clean):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a b c"), (1, "c b"), (None, "c")])
    )
    assert_same_rows(
        drop_contaminated(docs, items(spark, benchmark)), docs.filter(clean)
    )


def test_query_matches_reference_sql(spark, small_dir):
    expected = run_sql(small_dir, BENCHMARK_HITS)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_decontamination(spark, small_dir), expected)
