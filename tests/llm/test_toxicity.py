"""Tests for toxicity scoring, using synthetic insults and spelling variants."""

import numpy as np
import pyarrow as pa
import pytest

from chaintrail.llm.lexicon import (
    MAX_VOTES,
    Lexicon,
    learn_lexicon,
    extract_normalized_words,
    hash_terms,
)
from chaintrail.llm.queries import toxicity_scores
from chaintrail.llm.toxicity import ToxicityOptions, extract_features, fit_toxicity
from tests.llm.support import (
    LONG_DOCUMENT,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_values


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    def make_insult(n):
        return (
            "blorp grumbo"
            if n % 3
            else f"zork{generate_text(n, 1)} zork{generate_text(n + 1, 1)}"
        )

    rows = [
        (n, f"{generate_text(n, 40, 100)} {'' if n % 4 else make_insult(n)}")
        for n in range(100, 400)
    ]
    labels = [(n, int(n % 4 == 0)) for n, _ in rows]
    labels += [(1, 0), (7, 0), (7, 0), (8, None), (None, 1), (100, 0), (999, 1)]
    docs = with_conflicting_columns(documents(spark, rows + EDGE_CASE_DOCUMENTS))
    return fit_toxicity(docs, make_labels_df(spark, labels), ToxicityOptions(trees=3))


def test_detects_learned_terms_when_obfuscated_by_stem_and_at_end_of_long_document(
    spark, model
):
    suffixes = ["", "BL0RP, grumb0!", "zorkest zorked", "zork!sh blorp"]
    rows = [
        (n, f"{generate_text(n, 40, 100)} {suffix}")
        for n, suffix in enumerate(suffixes)
    ]
    rows += [LONG_DOCUMENT, (11, f"{LONG_DOCUMENT[1]} blorp grumbo")]
    toxic_df = model.score(documents(spark, rows)).filter("score >= 0.5")
    assert collect_sorted_values(toxic_df, "doc_id") == [1, 2, 3, 11]


def test_edge_case_rows_score_below_threshold(spark, model):
    scores = collect_sorted_values(
        model.score(with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))),
        "score",
    )
    assert (
        len(scores) == len(EDGE_CASE_DOCUMENTS)
        and 0 <= min(scores) <= max(scores) < 0.5
    )


def test_filter_drops_toxic_rows_and_leaves_others_unchanged(spark, model):
    toxic_row = (20, f"{generate_text(20, 40, 100)} blorp grumbo")
    docs = with_conflicting_columns(documents(spark, [*EDGE_CASE_DOCUMENTS, toxic_row]))
    assert_same_rows(
        model.drop_toxic(docs),
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS)),
    )


@pytest.mark.parametrize("labels, share", [([], 0.25), ([(4, 0), (5, 0)], 0.125)])
def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, share
):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    scores_df = fit_toxicity(docs, make_labels_df(spark, labels)).score(docs)
    assert set(collect_sorted_values(scores_df, "score")) == {share}


def test_extracts_second_person_capitalization_and_obfuscation_features():
    texts = pa.array(["YOU big 1d!ot!", "idiot", "you", None])
    empty_lexicon = Lexicon(pa.array([], pa.int64()), np.empty(0), (0.0, 0.0))
    features = extract_features(texts, empty_lexicon, np.zeros(4))
    expected = {
        "insults": [1, 1, 0, 0],
        "insults_per_word": [1 / 3, 1, 0, 0],
        "addressed": [1, 0, 0, 0],
        "closeness_to_you": [0.5, 0, 0, 0],
        "capitals": [3 / 14, 0, 0, 0],
        "punctuation": [2 / 14, 0, 0, 0],
        "obfuscated_per_word": [1 / 3, 0, 0, 0],
    }
    assert {name: features[name].tolist() for name in expected} == expected


@pytest.fixture(scope="module")
def lexicon(spark):
    rows = [
        ("zorka zorkb zorkc " + "blorp " * 50, 1),
        (" ".join(f"grum{letter}" for letter in "abcdefghijkl"), 1),
        ("zorka zorkd zorkf zorkg", 0),
        (None, 0),
    ]
    return learn_lexicon(
        spark.createDataFrame(rows, "text string, label int"), 0.1, 4.0, 100
    )


def test_stem_strength_counts_only_distinct_words_per_document(lexicon):
    clean_weight, toxic_weight = lexicon.evidence
    stem_hashes = hash_terms(extract_normalized_words(pa.array(["zork grum blor"])))[1]
    expected = [3 * toxic_weight + 4 * clean_weight, MAX_VOTES * toxic_weight, -np.inf]
    assert lexicon.strength(stem_hashes).tolist() == pytest.approx(expected)


def test_training_features_use_leave_one_out_evidence(lexicon):
    clean_weight, toxic_weight = lexicon.evidence
    texts = [
        "zorka zorkd zorkf zorkg",
        " ".join(f"grum{letter}" for letter in "abcdefghijkl"),
    ]
    features = extract_features(
        pa.array(texts), lexicon, np.array([clean_weight, toxic_weight])
    )
    assert features["suspect_stems"].tolist() == [4, 0]
    assert features["strongest"][0] == pytest.approx(3 * toxic_weight)


def test_held_out_predictions_are_accurate_and_calibrated(spark, large_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(large_dir, "labels")
    }
    held_out_df = toxicity_scores(spark, large_dir).filter("held_out")
    rows = collect_sorted_values(held_out_df, "doc_id", "predicted", "score")
    y_true, y_pred, scores = np.array(
        [(labels[n], *rest) for n, *rest in rows if n in labels]
    ).T
    assert y_pred[y_true == 1].mean() > 0.9 and y_true[y_pred == 1].mean() > 0.9
    assert np.mean((scores - y_true) ** 2) < 0.02
