"""Document scoring with the context-mixing model and a unigram baseline.

The baseline is exact, with add-one smoothing over the whole training vocabulary. Counts for a
bounded number of the most frequent words are broadcast. The remaining words are looked up with a
join, which therefore has no skewed keys among the in-vocabulary words.

Tokens are the words with A-Z lower-cased, plus one end token per text. Edge-case rows follow the
conventions in `corpus`: an empty text contains only the end token.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintrail.llm.arrays import lengths_to_bounds, count_true, reduce_segments
from chaintrail.llm.context_mixing import (
    MODEL_BATCH_BYTES,
    Contexts,
    MixingModel,
    train_mixing_model,
)
from chaintrail.llm.tasks import MEGABYTE, Columns, map_texts
from chaintrail.llm.words import LOWERCASE_TABLE, Words, encode_utf8
from chaintrail.sources.scratch import materialize

# Longer words are never broadcast, so limiting the word count also limits the broadcast size.
_MAX_FREQUENT_WORD_BYTES = 32
_PARTIAL_SCORE_SCHEMA = """
    doc_id long, n_words long, frequent_logs double, rare_words array<binary>,
    bits double, n_bytes long
"""


def score_documents(
    docs: DataFrame,
    train_docs: DataFrame,
    contexts: Contexts = Contexts(),
    frequent_words: int = 400_000,
) -> DataFrame:
    """Score `docs` with language models trained on `train_docs`.

    Returns one row per document with `doc_id`, `n_tokens`, `n_known` (in-vocabulary tokens),
    `train_tokens` (training set size), the log10 probabilities `base_score` (unigram) and `score`
    (context mixing), and `bits_per_byte`.
    """
    word_counts = materialize(count_words(train_docs))
    num_words, num_distinct = word_counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    num_end_tokens = train_docs.count()
    train_tokens = num_words + num_end_tokens
    vocab_size = num_distinct + (num_end_tokens > 0)

    mixing_model = train_mixing_model(train_docs, contexts.grown_for(num_words))
    frequent_counts = _collect_frequent_words(word_counts, frequent_words)
    broadcast_models = docs.sparkSession.sparkContext.broadcast(
        (mixing_model, frequent_counts)
    )
    scored = map_texts(
        docs.select("doc_id", "text"),
        lambda batch: _score_batch(batch, *broadcast_models.value),
        _PARTIAL_SCORE_SCHEMA,
        MODEL_BATCH_BYTES,
    )
    scored = materialize(scored.withColumn("key", F.monotonically_increasing_id()))
    broadcast_models.destroy()

    rare_word_stats = (
        scored.select("key", F.explode("rare_words").alias("word"))
        .join(word_counts, "word")
        .groupBy("key")
        .agg(
            F.expr("count(*) AS rare_known"),
            F.expr("sum(log10(count + 1)) AS rare_logs"),
        )
    )
    n_tokens = F.col("n_words") + 1
    n_known = F.expr("n_words - size(rare_words) + coalesce(rare_known, 0)") + int(
        num_end_tokens > 0
    )
    log_count_sum = F.expr("frequent_logs + coalesce(rare_logs, 0)") + math.log10(
        num_end_tokens + 1
    )
    return scored.join(rare_word_stats, "key", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        n_known.alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (log_count_sum - n_tokens * math.log10(train_tokens + vocab_size + 1)).alias(
            "base_score"
        ),
        (-math.log10(2) * F.col("bits")).alias("score"),
        F.expr("bits / n_bytes AS bits_per_byte"),
    )


def count_words(docs: DataFrame) -> DataFrame:
    """Return each lower-cased `word`, as bytes, with its `count` across all texts."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        vocabulary, word_ids = Words.split(
            encode_utf8(batch["text"]), LOWERCASE_TABLE
        ).vocabulary()
        return {"word": vocabulary, "count": np.bincount(word_ids)}

    partial_counts = map_texts(
        docs.select("text"), count_batch, "word binary, count long", 8 * MEGABYTE
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _collect_frequent_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Collect short words, using the lowest frequency cutoff that selects at most `limit`."""
    short_words = word_counts.filter(F.length("word") <= _MAX_FREQUENT_WORD_BYTES)
    # Four histogram buckets per doubling of the count give at most 256 buckets to collect.
    count_bucket = F.floor(4 * F.log2("count"))
    min_bucket, running_total = math.inf, 0
    for bucket, num_words in sorted(
        short_words.groupBy(count_bucket).count().collect(), reverse=True
    ):
        running_total += num_words
        min_bucket = bucket if running_total <= limit else min_bucket
    return short_words.filter(count_bucket >= min_bucket).toArrow().combine_chunks()


def _score_batch(
    batch: pa.RecordBatch, model: MixingModel, frequent_counts: pa.Table
) -> Columns:
    texts = encode_utf8(batch["text"])
    words = Words.split(texts, LOWERCASE_TABLE)
    vocabulary, word_ids = words.vocabulary()
    vocab_idx = pc.index_in(frequent_counts["word"].cast(vocabulary.type), vocabulary)
    log_counts = np.zeros(len(vocabulary) + 1)
    log_counts[vocab_idx.fill_null(-1).to_numpy()] = np.log10(
        frequent_counts["count"].to_numpy() + 1
    )
    log_counts = log_counts[word_ids]
    is_rare = log_counts == 0
    rare_bounds = lengths_to_bounds(count_true(is_rare, words.bounds))
    bits, byte_counts = model.code_lengths(texts)
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "frequent_logs": reduce_segments(np.add, log_counts, words.bounds, float),
        "rare_words": pa.ListArray.from_arrays(
            rare_bounds, vocabulary.take(word_ids[is_rare])
        ),
        "bits": bits,
        "n_bytes": byte_counts,
    }
