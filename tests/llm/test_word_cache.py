import numpy as np
import pyarrow as pa
import pytest

from chaintrail.llm.word_cache import WordCache
from chaintrail.llm.words import Words
from tests.llm.support import generate_text


class RecordingSuffixCache:
    """WordCache wrapper that maps each word to ``word[1:]`` and records cache misses."""

    def __init__(self, max_words=100_000, max_bytes=2**20):
        self.computed = []
        self.cache = WordCache(self.compute, max_words, max_bytes)

    def compute(self, words):
        self.computed += words.to_pylist()
        return pa.array([word[1:] for word in words.to_pylist()], pa.large_binary())

    def check(self, *texts):
        for text in map(str.encode, texts):
            actual = self.cache.get(Words.split([text]))
            assert actual.to_pylist() == [word[1:] for word in text.split()]


def test_each_word_is_computed_once():
    cache = RecordingSuffixCache()
    cache.check("", "a", "one two one a", "two three", "three a one")
    assert cache.computed == [b"a", b"one", b"two", b"three"]


@pytest.mark.parametrize("bound", [{"max_words": 2}, {"max_bytes": 10}])
def test_full_cache_does_not_evict_or_add_entries(bound):
    cache = RecordingSuffixCache(**bound)
    cache.check("one two", "three one three", "four two three")
    assert cache.computed == [b"one", b"two", b"three", b"four", b"three"]


def test_returns_correct_values_despite_hash_collisions(monkeypatch):
    monkeypatch.setattr(Words, "hashes", lambda words: np.zeros(len(words), np.uint64))
    RecordingSuffixCache().check(*(generate_text(seed, 500) for seed in range(5)))
