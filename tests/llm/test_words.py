import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from chaintrail.llm.arrays import chunks
from chaintrail.llm.words import Words, rolling_hashes

BYTE_FRAGMENTS = st.sampled_from(
    [b" ", b"\t\n", b"a", b"b", b"\x00", "é".encode(), b"long" * 5]
)
TEXTS = st.lists(st.lists(BYTE_FRAGMENTS, max_size=25).map(b"".join), max_size=5)


@given(TEXTS)
@settings(deadline=None)
def test_word_splitting_matches_builtin_split(texts):
    expected = [text.split() for text in texts]
    for words in (Words.split(texts), Words.split(texts).single_spaced()):
        vocabulary, word_ids = words.vocabulary()
        assert words.counts.tolist() == [len(text) for text in expected]
        assert vocabulary.take(word_ids).to_pylist() == sum(expected, [])
        assert len(set(zip(word_ids, words.hashes()))) == len(vocabulary)
        assert len(set(words.hashes())) == len(vocabulary)


@given(TEXTS, st.booleans())
@settings(deadline=None)
def test_phrase_classes_are_exact_even_if_all_hashes_collide(texts, force_collisions):
    words = Words.split(texts).single_spaced()
    starts = words.windows(2)
    hashes = rolling_hashes(words.hashes(), 2)[starts] * np.uint64(not force_collisions)
    phrase_ids = words.phrase_classes(starts, 2, hashes)
    phrases = list(words.phrases(starts, 2))
    assert (
        len(set(phrase_ids)) == len(set(phrases)) == len(set(zip(phrase_ids, phrases)))
    )


def test_chunks_respect_size_limit_and_cover_all_items():
    slices = chunks(np.array([3, 3, 9, 0, 5, 1, 0]), 6)
    assert [(chunk.start, chunk.stop) for chunk in slices] == [(0, 2), (2, 3), (3, 7)]
