import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from chaintrail.llm import context_mixing
from chaintrail.llm.context_mixing import Contexts, train_mixing_model
from chaintrail.llm.queries import language_model_scores
from chaintrail.llm.scoring import score_documents
from tests.llm.support import (
    LONG_DOCUMENT,
    EDGE_CASE_DOCUMENTS,
    documents,
    lower_ascii,
    generate_text,
    read_sample_documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows

SMALL_CONTEXTS = Contexts(slot_bits=13)
TRAINING_DOCUMENTS = [(n, generate_text(n, 300)) for n in range(100)]


def baseline(rows, training_rows):
    def tokenize(text):
        return [*split_words(lower_ascii(text)), None]

    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    total = counts.total()
    for doc_id, text in rows:
        freqs = [counts[token] for token in tokenize(text)]
        yield {
            "doc_id": doc_id,
            "n_tokens": len(freqs),
            "n_known": sum(count > 0 for count in freqs),
            "train_tokens": total,
            "base_score": math.fsum(
                math.log10((c + 1) / (total + len(counts) + 1)) for c in freqs
            ),
        }


def bits(model, *texts):
    return model.code_lengths([text.encode() for text in texts])[0]


@pytest.fixture(scope="module")
def model(spark):
    return train_mixing_model(documents(spark, TRAINING_DOCUMENTS), SMALL_CONTEXTS)


@pytest.mark.parametrize("known", [0, 5, 128, 700])
def test_next_byte_probabilities_sum_to_one(model, known):
    prefix = b"\n" * 8 + generate_text(500, 300).encode()[:known]
    lanes = [
        (prefix + bytes([value])).ljust(8 + 768, bytes([value])) for value in range(256)
    ]
    lanes = np.frombuffer(b"".join(lanes), np.uint8).reshape(256, -1)
    bits_before, bits_after = (
        model._code(lanes, np.full(256, length)) for length in (known, known + 1)
    )
    assert np.ptp(bits_before) < 1e-3
    assert np.exp2(bits_before - bits_after).sum() == pytest.approx(1, abs=1e-3)


def test_online_learning_reduces_code_length(model, monkeypatch):
    texts = generate_text(500, 3_000), generate_text(501, 3_000)[::-1].replace("a", "e")
    adaptive_bits = bits(model, *texts)
    monkeypatch.setattr(context_mixing, "_MIXER_RATE", 0.0)
    monkeypatch.setattr(context_mixing, "_MAP_RATE", 0.0)
    assert (adaptive_bits < bits(model, *texts)).all()


def test_online_learning_is_stable_on_long_runs_of_unseen_bytes(model):
    texts = "z" * 40_000, "#% " * 15_000, "\U0001f600" * 10_000
    assert (bits(model, *texts) < [8 * len(text.encode()) for text in texts]).all()


def test_score_ignores_case_and_extra_whitespace(model):
    plain, spaced, empty, blank = bits(model, "ab c", " \tAB \r\n     C\n", "", " \n ")
    assert (spaced, blank) == pytest.approx((plain, empty))


def test_score_is_independent_of_partitioning_and_batch_contents(spark, model):
    retrained_model = train_mixing_model(
        documents(spark, TRAINING_DOCUMENTS[::-1], 5), SMALL_CONTEXTS
    )
    assert np.array_equal(retrained_model.logits, model.logits)
    text = generate_text(500, 100)
    shuffled_text = "".join(Random(0).sample(text, len(text)))
    batch_bits = bits(model, generate_text(1, 9_000), text, "", shuffled_text)
    assert batch_bits[1] == pytest.approx(bits(model, text)[0], rel=1e-6)
    assert batch_bits[3] > 1.3 * batch_bits[1]


def test_context_table_scales_with_training_size_up_to_limit():
    slot_bits = [
        Contexts().grown_for(num_words).slot_bits
        for num_words in (0, 2**27, 2**29, 2**31, 2**50)
    ]
    assert slot_bits == [18, 18, 18, 19, 20]


def test_larger_context_table_compresses_unseen_text_better(spark):
    undersized = Contexts(slot_bits=6)
    training_df = documents(spark, TRAINING_DOCUMENTS)
    configs = (undersized, undersized.grown_for(30_000))
    bits_before, bits_after = (
        bits(train_mixing_model(training_df, c), generate_text(500, 300))[0]
        for c in configs
    )
    assert bits_after < 0.9 * bits_before


def test_scores_edge_cases_when_most_words_use_join_lookup(spark):
    rows = [*EDGE_CASE_DOCUMENTS, LONG_DOCUMENT]
    training_rows = EDGE_CASE_DOCUMENTS[::2] + TRAINING_DOCUMENTS[:5]
    dfs = (
        with_conflicting_columns(documents(spark, dataset))
        for dataset in (rows, training_rows)
    )
    scores = collect_rows(score_documents(*dfs, SMALL_CONTEXTS, frequent_words=50))
    assert all(
        -math.inf < row.pop("score") < 0 < row.pop("bits_per_byte") for row in scores
    )
    assert_same_rows(scores, baseline(rows, training_rows))


def test_empty_training_set_yields_eight_bits_per_byte(spark):
    rows = [(1, " Two  words "), (2, None)]
    scores_df = score_documents(
        documents(spark, rows), documents(spark, []), SMALL_CONTEXTS
    )
    expected = [
        row | {"score": -8 * num_bytes * math.log10(2), "bits_per_byte": 8.0}
        for row, num_bytes in zip(baseline(rows, []), (10, 1))
    ]
    assert collect_rows(scores_df.orderBy("doc_id")) == [
        pytest.approx(row) for row in expected
    ]


def test_language_model_query_fits_on_training_fold_only(spark, small_dir):
    rows = read_sample_documents(small_dir)
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    scores_df = language_model_scores(spark, small_dir)
    expected = baseline(rows, [row for row in rows if row[0] not in held_out_ids])
    expected = [row | {"held_out": row["doc_id"] in held_out_ids} for row in expected]
    assert_same_rows(scores_df.drop("score", "bits_per_byte"), expected)
    assert (
        scores_df.filter("held_out").selectExpr("median(bits_per_byte)").first()[0] < 3
    )
