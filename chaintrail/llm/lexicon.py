"""A language-agnostic lexicon of abusive terms, learned from labelled texts.

A term is a word or word stem, lowercased and with leetspeak normalized. Its strength is the
log-likelihood ratio of being a toxicity marker versus being neutral, given its votes from toxic and
clean texts. A text contributes one vote per distinct word containing the term, so a stem with many
forms can be learned from a few texts, while repeating a word has no effect.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintrail.llm.arrays import mix64, bounds_to_segment_ids
from chaintrail.llm.tasks import MEGABYTE, Columns, map_texts
from chaintrail.llm.words import TERM_TABLE, Words, encode_utf8

STEM_BYTES = (4, 5, 6)
# Assumed fraction of a true toxicity marker's votes that come from toxic texts.
MARKER_PURITY = 0.9
# Cap on votes per text and term, so that a single long text cannot dominate.
MAX_VOTES = 8

# Map leetspeak digits and symbols to the letters they represent.
_LEET_DIGIT_TABLE = TERM_TABLE.translate(bytes.maketrans(b"013457", b"oieast"))
_LEET_SYMBOL_MAP = {b"@": b"a", b"$": b"s", b"!": b"i"}
_SYMBOL_IN_WORD = re.compile(rb"[@$!](?<=[a-z].)(?=[a-z])")
_VOTE_COUNTS_SCHEMA = "term long, toxic_sum int, clean_sum int, clean_max int"


def extract_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words with leetspeak normalized, for lexicon lookup."""
    lowercased = encode_utf8(pc.utf8_lower(texts))
    normalized = [
        _SYMBOL_IN_WORD.sub(lambda m: _LEET_SYMBOL_MAP[m[0]], text)
        for text in lowercased
    ]
    return Words.split(normalized, _LEET_DIGIT_TABLE)


def hash_terms(words: Words) -> list[np.ndarray]:
    """Return the word hashes, followed by one array of stem hashes per stem length."""
    return [words.hashes(), *(words.hashes(size) ^ (size << 32) for size in STEM_BYTES)]


def iter_term_votes(
    words: Words, terms: list[np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield vote counts and first-occurrence indices for each array from `hash_terms`.

    Each word gets its text's vote count for that term. The indices locate the first occurrence of
    each term in each text.
    """
    text_id_hashes = mix64(bounds_to_segment_ids(words.bounds))
    distinct_word_indices = None
    for hashes in terms:
        _, first_indices, inverse = np.unique(
            hashes ^ text_id_hashes, return_index=True, return_inverse=True
        )
        distinct_word_indices = (
            first_indices if distinct_word_indices is None else distinct_word_indices
        )
        votes = np.bincount(
            inverse[distinct_word_indices], minlength=len(first_indices)
        )
        yield votes.clip(0, MAX_VOTES)[inverse], first_indices


@dataclass(frozen=True)
class Lexicon:
    terms: pa.Array
    strengths: np.ndarray
    # Log-likelihood ratio that one vote adds to a term's strength, as (clean, toxic).
    evidence: tuple[float, float]

    def strength(self, hashes: np.ndarray) -> np.ndarray:
        """Look up each term's strength, returning -inf for terms not in the lexicon."""
        indices = (
            pc.index_in(hashes.view(np.int64), self.terms).fill_null(-1).to_numpy()
        )
        return np.append(self.strengths, -np.inf)[indices]


def learn_lexicon(
    examples: DataFrame, toxic_fraction: float, min_strength: float, max_terms: int
) -> Lexicon:
    """Learn the strongest terms from `examples` (`text`, `label`), given their `toxic_fraction`.

    Also includes terms that would reach `min_strength` if one clean text were excluded, to support
    leave-one-out scoring.
    """
    clean_llr = math.log((1 - MARKER_PURITY) / (1 - toxic_fraction))
    toxic_llr = math.log(MARKER_PURITY / toxic_fraction)
    labelled_texts = examples.select("text", "label")
    vote_counts = map_texts(
        labelled_texts, _aggregate_votes, _VOTE_COUNTS_SCHEMA, 4 * MEGABYTE
    )
    strength = toxic_llr * F.sum("toxic_sum") + clean_llr * F.sum("clean_sum")
    top_terms = (
        vote_counts.groupBy("term")
        .agg(strength.alias("strength"), F.max("clean_max").alias("clean_max"))
        .filter(
            F.col("strength") - min(clean_llr, 0.0) * F.col("clean_max") >= min_strength
        )
        .orderBy(F.desc("strength"), "term")
        .limit(max_terms)
        .toArrow()
    )
    terms = top_terms["term"].combine_chunks()
    strengths = top_terms["strength"].to_numpy()
    return Lexicon(terms, strengths, (clean_llr, toxic_llr))


def _aggregate_votes(batch: pa.RecordBatch) -> Columns:
    words = extract_normalized_words(batch["text"])
    terms = hash_terms(words)
    labels = batch["label"].to_numpy().repeat(words.counts)
    vote_arrays = []
    for hashes, (votes, first_indices) in zip(
        terms, iter_term_votes(words, terms), strict=True
    ):
        toxic_votes = votes[first_indices] * labels[first_indices]
        vote_arrays.append(
            [
                hashes[first_indices].view(np.int64),
                toxic_votes,
                votes[first_indices] - toxic_votes,
            ]
        )
    vote_table = pa.table(
        list(np.concatenate(vote_arrays, axis=1)), ["term", "toxic", "clean"]
    )
    aggregations = [("toxic", "sum"), ("clean", "sum"), ("clean", "max")]
    vote_counts = vote_table.group_by("term", use_threads=False).aggregate(aggregations)
    return dict(zip(vote_counts.column_names, vote_counts.columns, strict=True))
