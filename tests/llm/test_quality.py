import math
import re
from collections import Counter

import numpy as np
import pytest

from chaintrail.llm.quality import drop_low_quality, fit_log_ratios, evaluate_quality
from chaintrail.llm.queries import quality_rules
from tests.llm.support import (
    LONG_DOCUMENT,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_sample_rows,
    build_ngrams,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows, collect_sorted_values


def expected_statistics(doc_id, text):
    words = split_words(text)
    trigrams = build_ngrams(split_words(text), 3)
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": not base_failed,
        "log_ratio": 0.0,
    }


def test_statistics_for_edge_cases_and_thresholds_with_empty_trusted_set(spark):
    repeated = f"{generate_text(7, 15)} {generate_text(7, 15)} "
    boundary_texts = [
        generate_text(5, 49),
        generate_text(6, 50),
        repeated + generate_text(8, 30),
        repeated + generate_text(8, 29),
    ]
    rows = [*EDGE_CASE_DOCUMENTS, LONG_DOCUMENT, *enumerate(boundary_texts, 20)]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = [expected_statistics(*row) for row in rows]
    assert [row["kept"] for row in expected[-4:]] == [False, True, True, False]
    assert_same_rows(
        evaluate_quality(docs, fit_log_ratios(docs, docs.limit(0))), expected
    )


def test_score_is_mean_log_ratio_of_smoothed_ngram_counts(spark):
    texts = {1: "the cat, the dog " * 9, 2: "buy $$$ now$$$ " * 30, 3: "the cat buy"}

    def extract_ngrams(text):
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        return [*tokens, *zip([None, *tokens], tokens)]

    raw = Counter(sum(map(extract_ngrams, texts.values()), []))
    target = Counter(extract_ngrams(texts[1]))
    scale = target.total() / raw.total()
    expected = [
        np.mean(
            [
                math.log((target[ngram] + 8) / (scale * raw[ngram] + 8))
                for ngram in extract_ngrams(text)
            ]
        )
        for text in texts.values()
    ]
    docs = documents(spark, texts.items())
    trusted_rows = [(1, ""), (1, ""), (None, ""), (9, "")]
    quality_df = evaluate_quality(
        docs, fit_log_ratios(docs, documents(spark, trusted_rows))
    )
    scores = [
        score for _, score in collect_sorted_values(quality_df, "doc_id", "log_ratio")
    ]
    assert scores == pytest.approx(expected)


def test_non_broadcast_filter_drops_low_quality_docs_that_pass_base_rules(
    spark, monkeypatch
):
    monkeypatch.setattr("chaintrail.llm.corpus.BROADCAST_ROWS", 0)
    noisy_rows = [(n, generate_text(n, 200).replace(" ", " | ")) for n in range(30, 34)]
    docs = with_conflicting_columns(
        documents(spark, [(n, generate_text(n, 200)) for n in range(30)] + noisy_rows)
    )
    filtered_df = drop_low_quality(
        docs, fit_log_ratios(docs, docs.filter("doc_id < 15"))
    )
    assert_same_rows(filtered_df, docs.filter("doc_id < 30"))


def test_quality_rules_match_labels_and_retain_unlabelled_prose(spark, small_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(small_dir, "labels")
    }
    for row in collect_rows(quality_rules(spark, small_dir).filter("NOT base_failed")):
        assert row["kept"] == labels.get(
            row["doc_id"], 5 * row["n_symbols"] < row["n_words"]
        )
