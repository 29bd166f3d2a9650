import string
import zlib
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer

from chaintrail.llm.perfect_hash import PerfectHash
from chaintrail.llm.queries import TOKENIZER, token_output
from chaintrail.llm.token_store import TokenStore, write_token_store
from chaintrail.llm.tokenizing import Encoder, _CachingTokenizer
from tests.llm.support import (
    LONG_DOCUMENT,
    EDGE_CASE_DOCUMENTS,
    documents,
    library_ids,
    library_tokenizer,
    generate_text,
    read_sample_documents,
    unreliable,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_values

EDGE_CASE_FRAGMENTS = [
    *" \t\n\v\f\r\x00\x1c\xa0.,!?'sStΣİ1̸́",
    "'ll",
    "word",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


def expected_stored_rows(rows):
    start = 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        ids = np.array(library_ids(text, 1), "<u4")
        yield {
            "doc_id": doc_id,
            "start": start,
            "n_tokens": len(ids),
            "ids": ids.tobytes(),
        }
        start += len(ids)


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_cached_encoding_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr("chaintrail.llm.tokenizing._CACHED_WORDS", 20)
    encoder = Encoder.from_file(name, 1)

    @given(st.lists(st.none() | TEXTS, min_size=1, max_size=4))
    @settings(deadline=None, max_examples=300)
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [library_ids(text, 1, name) for text in texts]

    assert_matches_reference()


def capture_tokenizer_inputs(text):
    tokenizer = _CachingTokenizer(library_tokenizer().to_str())
    spy = tokenizer._tokenizer = Mock(wraps=tokenizer._tokenizer)
    assert [*tokenizer.encode([text.encode()])[0], 1] == library_ids(text, 1)
    return [
        input_text
        for call in spy.encode_batch_fast.call_args_list
        for input_text in call.args[0]
    ]


def test_uncached_words_are_batched_into_few_tokenizer_inputs():
    assert (
        0
        < len(capture_tokenizer_inputs(generate_text(1, 5_000, vocabulary=10**9)))
        < 100
    )


def test_word_is_encoded_once_regardless_of_trailing_punctuation():
    inputs = capture_tokenizer_inputs("word word. word), word\" word... word?! word's")
    assert " ".join(inputs).count("word") == 1


@pytest.mark.parametrize(
    "added", [[], ["<extra_0>"], ["e.g."], ["a b"], ["word"]], ids=str
)
def test_digits_punctuation_and_added_tokens_match_full_text_tokenization(added):
    tokenizer = Tokenizer.from_str(library_tokenizer().to_str())
    tokenizer.add_tokens([AddedToken(token, single_word=True) for token in added])
    encoder = Encoder(tokenizer.to_str(), 1)
    fragments = [
        fragment.encode()
        for fragment in (*EDGE_CASE_FRAGMENTS, *added, "0", "100", "⁰", "０")
    ]
    # Include synthetic invalid UTF-8 sequences.
    fragments = st.sampled_from([*fragments, b"\xe2\x82", b"\xff"])
    punctuated_words = st.sampled_from(
        [f"word{char}".encode() for char in string.punctuation]
    )

    @given(st.lists(fragments | punctuated_words, max_size=30).map(b"".join))
    @settings(deadline=None, max_examples=300)
    def assert_matches_reference(text):
        ids, _ = encoder.encode(pa.array([text]))
        expected = tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        assert ids.tolist() == [*expected.ids, 1]

    assert_matches_reference()


@pytest.mark.parametrize("count", [0, 1, 2, 50_000])
def test_perfect_hash_is_minimal_collision_free_and_compact(count):
    keys = np.arange(count) * 2**40 - 2**50
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(count))
    assert 8 * len(serialized) <= 3.5 * count + 1_000


def test_edge_cases_round_trip_by_id_and_raw_files_despite_task_failures(
    spark, tmp_path
):
    rows = [*EDGE_CASE_DOCUMENTS, LONG_DOCUMENT]
    store_dir = tmp_path / "token store 100%"
    docs = with_conflicting_columns(unreliable(documents(spark, rows)))
    write_token_store(docs, str(store_dir), Encoder.from_file(TOKENIZER, 1))
    store = TokenStore.open(str(store_dir))
    expected = list(expected_stored_rows(rows))

    assert_same_rows(
        store.fetch(store.locate(docs).union(store.unkeyed(spark))), expected
    )
    raw_ids = np.concatenate(
        [np.fromfile(shard, "<u2") for shard in sorted(store_dir.glob("shard-*.ids"))]
    )
    assert raw_ids.astype("<u4").tobytes() == b"".join(row["ids"] for row in expected)
    first_text_by_id = {
        doc_id: text for doc_id, text in reversed(rows) if doc_id is not None
    }
    for doc_id, text in first_text_by_id.items():
        assert store.get(doc_id).tolist() == library_ids(text, 1)
    assert all(store.get(doc_id) is None for doc_id in range(100, 600))
    lookup_ids_df = spark.range(9, 5_000).toDF("doc_id")
    assert collect_sorted_values(store.locate(lookup_ids_df), "doc_id") == [9, 10]


def test_token_store_preserves_ids_above_uint16_and_rejects_overwrite(spark, tmp_path):
    docs = documents(spark, [(1, "hello")])
    encoder = Encoder.from_file(TOKENIZER, 70_000)
    store = write_token_store(docs, str(tmp_path), encoder)
    assert store.get(1).tolist() == library_ids("hello", 70_000)
    with pytest.raises(FileExistsError):
        write_token_store(docs, str(tmp_path), encoder)


def test_token_output_matches_full_text_tokenization(spark, small_dir):
    expected = list(expected_stored_rows(read_sample_documents(small_dir)))
    for row in expected:
        row["ids_crc32"] = zlib.crc32(row.pop("ids"))
    assert_same_rows(token_output(spark, small_dir), expected)
