"""Quality filtering by the likelihood ratio of a trusted sample to the raw corpus.

Unigrams and bigrams of words and punctuation runs are hashed into a fixed number of buckets. Their
counts give two multinomials, one for the trusted documents and one for all documents, as in Xie et
al., "Data Selection for Language Models via Importance Resampling" (2023). A document's score is
the mean log ratio of its n-grams. Selection uses a fixed threshold rather than random sampling.

Fitting takes one scan and shuffles only bucket counts; evaluation takes a second scan. Edge-case
rows follow the conventions in `corpus`: a text without words scores zero and fails the length rule.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintrail.llm.arrays import (
    count_true,
    covered,
    bounds_to_segment_ids,
    reduce_segments,
)
from chaintrail.llm.corpus import broadcast_if_small
from chaintrail.llm.tasks import (
    Columns,
    split_batches_by_size,
    map_partitions,
    make_text_udf,
)
from chaintrail.llm.words import PUNCTUATION, SPACE, Words, encode_utf8, rolling_hashes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
_WHITE_SPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

_QUALITY_RESULT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, log_ratio double
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter."""

    min_words: int = 50
    # Maximum percentage of words covered by trigrams that repeat within the text.
    max_repeat_percent: int = 50
    # The average n-gram must be at least 70% as likely under the trusted model as the raw model.
    min_log_ratio: float = math.log(0.7)


def fit_log_ratios(
    docs: DataFrame, trusted: DataFrame, num_buckets: int = 2**16, prior: float = 8.0
) -> np.ndarray:
    """Compute the log ratio of trusted to raw probability for each hash bucket.

    `trusted` lists the `doc_id` of the target documents; null, duplicate and unknown ids are
    ignored. Raw counts are scaled to the size of the trusted sample, and both are then smoothed
    with a pseudocount of `prior` per bucket. Sparse buckets therefore have ratios near one, and an
    empty sample gives ratios of exactly one.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        raw_counts, target_counts = np.zeros((2, num_buckets), np.int64)
        for batch in split_batches_by_size(batches):
            ngram_buckets, bounds = _hash_ngrams(
                Words.split(encode_utf8(batch["text"])), num_buckets
            )
            is_trusted = np.repeat(
                batch["trusted"].to_numpy(zero_copy_only=False), np.diff(bounds)
            )
            raw_counts += np.bincount(ngram_buckets, minlength=num_buckets)
            target_counts += np.bincount(
                ngram_buckets[is_trusted], minlength=num_buckets
            )
        buckets = np.flatnonzero(raw_counts)
        yield {
            "bucket": buckets,
            "raw": raw_counts[buckets],
            "target": target_counts[buckets],
        }

    trusted_ids = broadcast_if_small(
        trusted.select("doc_id", F.lit(True).alias("listed")).distinct()
    )
    flagged = docs.select("doc_id", "text").join(trusted_ids, "doc_id", "left")
    flagged = flagged.selectExpr("text", "listed IS NOT NULL AS trusted")
    partial_counts = map_partitions(
        flagged, count_ngrams, "bucket long, raw long, target long"
    )
    totals = partial_counts.groupBy("bucket").sum("raw", "target").toArrow()
    buckets, raw_counts, target_counts = (
        column.to_numpy() for column in totals.columns
    )

    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = np.zeros(num_buckets)
    log_ratios[buckets] = np.log((target_counts + prior) / (expected_counts + prior))
    return log_ratios


def evaluate_quality(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's `doc_id`, text statistics, `log_ratio` and `kept` flag.

    `base_failed` marks documents that are too short or too repetitive, regardless of their score.
    """
    quality = _build_quality_column(docs, log_ratios, rules).alias("verdict")
    return docs.select("doc_id", quality).select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return only the documents that `evaluate_quality` marks as `kept`."""
    return docs.filter(_build_quality_column(docs, log_ratios, rules)["kept"])


def _build_quality_column(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules
) -> Column:
    def evaluate_batch(column: pa.Array) -> Columns:
        texts = encode_utf8(column)
        words = Words.split(texts).single_spaced()
        ngram_buckets, bounds = _hash_ngrams(words, len(log_ratios))
        scores = reduce_segments(
            np.add, log_ratios[ngram_buckets], bounds, float
        ) / np.diff(bounds).clip(1)
        repeat_counts = _count_repeated_words(words)
        base_failed = words.counts < rules.min_words
        base_failed |= 100 * repeat_counts > rules.max_repeat_percent * words.counts
        return {
            "n_words": words.counts,
            "word_chars": [_count_word_characters(text) for text in texts],
            "n_symbols": [
                len(text) - len(text.translate(None, SYMBOLS)) for text in texts
            ],
            "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
            "n_repeat_words": repeat_counts,
            "base_failed": base_failed,
            "kept": ~base_failed & (scores >= rules.min_log_ratio),
            "log_ratio": scores,
        }

    return make_text_udf(docs.sparkSession, evaluate_batch, _QUALITY_RESULT_SCHEMA)(
        "text"
    )


def _hash_ngrams(words: Words, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of all n-grams and the bounds of each text within them.

    Each token has two buckets: one for its unigram and one for its bigram with the previous token.
    """
    in_word = words.octets != SPACE
    is_punct = np.frombuffer(words.data.translate(PUNCTUATION.tobytes()), bool)
    tokens = words.cut_at(
        np.flatnonzero((is_punct[1:] != is_punct[:-1]) & in_word[1:] & in_word[:-1]) + 1
    )
    unigrams = tokens.hashes()
    bigrams = np.empty_like(unigrams)
    bigrams[1:] = rolling_hashes(unigrams, 2)
    text_starts = tokens.bounds[:-1][tokens.counts > 0]
    bigrams[text_starts] = ~unigrams[text_starts]
    ngram_buckets = np.column_stack([unigrams, bigrams]).ravel() % num_buckets
    return ngram_buckets.astype(np.int64), 2 * tokens.bounds


def _count_repeated_words(words: Words) -> np.ndarray:
    window_starts = words.windows(REPEAT_WINDOW)
    hashes = rolling_hashes(words.hashes(), REPEAT_WINDOW)[window_starts]
    # Salt each hash with the text index so that identical windows in different texts do not match.
    hashes += bounds_to_segment_ids(words.bounds)[window_starts].astype(np.uint64)
    phrase_ids = words.phrase_classes(window_starts, REPEAT_WINDOW, hashes)
    repeat_starts = window_starts[np.bincount(phrase_ids)[phrase_ids] > 1]
    return count_true(
        covered(len(words), repeat_starts, repeat_starts + REPEAT_WINDOW), words.bounds
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_word_characters(text: bytes) -> int:
    return len(text.translate(None, _WHITE_SPACE_AND_CONTINUATION_BYTES))
