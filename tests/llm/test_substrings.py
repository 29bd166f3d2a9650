from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from chaintrail.llm import substrings
from chaintrail.llm.corpus import add_unique_key, select_texts
from chaintrail.llm.parcels import learn_codebook, decode_parcels, encode_parcels
from chaintrail.llm.queries import substring_dedup
from chaintrail.llm.sql import WORDS_WITHOUT_REPEATS
from chaintrail.llm.substrings import (
    SubstringOptions,
    find_duplicate_spans,
    remove_duplicate_spans,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    LONG_DOCUMENT,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    run_sql,
    build_ngrams,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def build_codebook(text):
    return pa.array(
        sorted({word.encode() for word in split_words(text)}), pa.large_binary()
    )


def build_shuffle_blocks(batches, partitioner, codebook, cache, **options):
    super_kmers = (
        substrings._pack_super_kmers(batch, partitioner, codebook, cache)
        for batch in batches
    )
    blocks = map(
        pa.table, encode_parcels(super_kmers, substrings._ORIGIN_DTYPE, **options)
    )
    return pa.concat_tables(blocks, promote_options="default")


def round_trip_shuffle_blocks(*args, **options):
    return decode_parcels(
        build_shuffle_blocks(*args, **options), substrings._ORIGIN_DTYPE
    )


def brute_force_dedup(rows, window_size):
    min_doc_ids = {}
    for doc_id, text in rows:
        for window in (
            build_ngrams(split_words(text), window_size) if doc_id is not None else []
        ):
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    for doc_id, text in rows:
        words, removed = split_words(text), set()
        for start, window in enumerate(build_ngrams(words, window_size)):
            if doc_id is not None and min_doc_ids[window] < doc_id:
                removed.update(range(start, start + window_size))
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        yield {
            "doc_id": doc_id,
            "text": [
                word for position, word in enumerate(words) if position not in removed
            ],
            "n_words": len(words),
            "n_removed": len(removed),
            "removed": [(span[0], span[-1] + 1) for span in spans],
        }


def assert_matches_brute_force(spark, rows, options):
    actual = collect_rows(
        find_duplicate_spans(with_conflicting_columns(documents(spark, rows)), options)
    )
    for row in actual:
        row["text"] = split_words(row["text"])
        row["removed"] = [(span["start"], span["end"]) for span in row["removed"]]
    assert_same_rows(actual, brute_force_dedup(rows, options.window))


def make_docs_with_shared_passage(count):
    return [
        (
            n,
            f"{generate_text(n, 15)} {generate_text(-999, 16)} {generate_text(n + count, 15)}",
        )
        for n in range(count)
    ]


def test_handles_edge_cases_and_duplicate_span_at_end_of_long_document(spark):
    suffix = split_words(LONG_DOCUMENT[1])[-13:]
    suffix_rows = [(11, " ".join(suffix)), (12, " ".join(suffix[1:]))]
    assert_matches_brute_force(
        spark, [*EDGE_CASE_DOCUMENTS, LONG_DOCUMENT, *suffix_rows], SubstringOptions()
    )


@pytest.mark.parametrize("window, minimiser", [(13, 3), (6, 1), (5, 5)])
def test_finds_dense_duplicates_across_many_batches(spark, window, minimiser):
    rows = [
        (n, generate_text(n, n % 70, vocabulary=2 if window > 6 else 5))
        for n in range(150)
    ]
    Random(0).shuffle(rows)
    assert_matches_brute_force(
        spark, rows, SubstringOptions(window, minimiser, bucket_bytes=500)
    )


def test_passage_shared_by_all_documents_does_not_skew_buckets(spark):
    rows = make_docs_with_shared_passage(400)
    options = SubstringOptions(bucket_bytes=1_000)
    texts_df = select_texts(add_unique_key(documents(spark, rows)))
    codebook, total_bytes = learn_codebook(texts_df)
    partitioner = substrings._build_partitioner(texts_df, total_bytes, options)
    (batch,) = texts_df.toArrow().combine_chunks().to_batches()
    blocks = build_shuffle_blocks(
        [batch], partitioner, codebook, substrings._DuplicateStringCache()
    ).to_pylist()
    block_sizes = [
        len(block["records"] + block["codes"] + block["spelt"]) for block in blocks
    ]
    assert len(partitioner.crowded_cells) and max(block_sizes) < 2.5 * np.mean(
        block_sizes
    )
    assert_matches_brute_force(spark, rows, options)


def test_duplicates_in_later_task_batches_are_shuffled_only_for_lower_doc_ids():
    partitioner = substrings._WindowPartitioner(
        SubstringOptions(minimiser=3), 1, np.empty(0, np.int64)
    )
    cache = substrings._DuplicateStringCache()

    def count_shuffled_words(*doc_ids):
        batch = pa.record_batch(
            {"key": doc_ids, "doc_id": doc_ids, "text": [generate_text(0, 99)] * 2}
        )
        _, word_ids = round_trip_shuffle_blocks(
            [batch], partitioner, build_codebook(""), cache
        )
        return len(word_ids)

    initial_count = count_shuffled_words(5, 6)
    higher_id_count = count_shuffled_words(7, 8)
    lower_id_count = count_shuffled_words(1, 9)
    assert (higher_id_count, lower_id_count) == (
        0,
        initial_count,
    ) and 99 < initial_count < 4 * 99


@pytest.mark.parametrize("buckets", [1, 40, 2**25])
@pytest.mark.parametrize(
    "known_words", [0, 1_000, 50_000], ids=["spelt", "mixed", "coded"]
)
@pytest.mark.parametrize("gathered", [0, 2**20], ids=["each batch", "all batches"])
def test_shuffle_blocks_round_trip_strings_and_origins(buckets, known_words, gathered):
    texts = {n: generate_text(n % 9, 25 * (n % 9)) for n in range(12)}
    batch = pa.record_batch(
        {"key": [*texts], "doc_id": [*texts], "text": [*texts.values()]}
    )
    partitioner = substrings._WindowPartitioner(
        SubstringOptions(minimiser=3), buckets, np.empty(0, np.int64)
    )
    codebook = build_codebook(generate_text(-1, known_words))
    cache = substrings._DuplicateStringCache()
    batches = [batch[:1], batch[1:11], batch[11:]]
    origins, word_ids = round_trip_shuffle_blocks(
        batches, partitioner, codebook, cache, gathered_bytes=gathered
    )

    spans = origins[~origins["known_repeat"]][["key", "start", "words"]].tolist()
    expected = [
        word
        for key, start, length in spans
        for word in split_words(texts[key])[start : start + length]
    ]
    pairs = set(zip(expected, word_ids, strict=True))
    assert len(pairs) == len(set(expected)) == len(set(word_ids))
    num_windows = sum(
        len(build_ngrams(split_words(text), 13)) for text in texts.values()
    )
    assert (origins["words"] - 12).sum() == num_windows


def test_codebook_ranks_short_repeated_words_by_total_bytes(spark):
    rows = [(1, "a a a  longer\nlonger once"), (2, None), (3, f"{'x' * 33} " * 9)]
    codebook, total_bytes = learn_codebook(documents(spark, rows))
    assert (codebook.to_pylist(), total_bytes) == (
        [b"longer", b"a"],
        3 * 2 + 2 * 7 + 5 + 9 * 34,
    )


def test_distinct_windows_get_distinct_ids_despite_hash_collisions():
    word_ids = np.array([1, 2, 1, 2, 3, 1, 2])
    starts = np.arange(6)
    window_ids = substrings._assign_window_ids(
        word_ids, starts, 2, np.zeros(6, np.uint64)
    )
    assert window_ids.tolist() == [0, 1, 0, 2, 3, 0]


def test_span_removal_preserves_whitespace_and_columns_and_drops_emptied_documents(
    spark,
):
    passage = generate_text(0, 13)
    rows = [
        (1, f" {passage}\n"),
        (2, f"né\n\nb {passage}  c\td"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "-1L AS n_chars"
    )
    expected = [
        (1, f" {passage}\n", -1),
        (2, "né\n\nb c\td", 9),
        (4, None, -1),
        (5, "", -1),
    ]
    extra_columns = dict(zip(CONFLICTING_COLUMNS, CONFLICTING_COLUMNS))
    expected = [
        dict(zip(("doc_id", "text", "n_chars"), row)) | extra_columns
        for row in expected
    ]
    assert_same_rows(remove_duplicate_spans(docs), expected)


def test_substring_dedup_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        substring_dedup(spark, small_dir), run_sql(small_dir, WORDS_WITHOUT_REPEATS)
    )
