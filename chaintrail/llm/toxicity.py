"""Score toxicity using gradient-boosted trees on dense features, with isotonic calibration.

The features are lexicon term densities, the proximity of those terms to second-person words, and
the rates of uppercase letters, punctuation and obfuscated spelling. The lexicon is learned from all
labelled texts (see `lexicon`). Training features are computed leave-one-out and near-duplicates are
removed, so the trees learn how the features behave on unseen text. Calibration uses a holdout set.

A score depends only on the text. Irregular rows are handled as described in `corpus`. Null labels
are ignored, and conflicting labels resolve to toxic. If either class has no examples, every text is
scored with the smoothed fraction of toxic examples.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintrail.llm.arrays import (
    lengths_to_bounds,
    count_true,
    bounds_to_segment_ids,
    reduce_segments,
)
from chaintrail.llm.corpus import (
    broadcast_if_small,
    add_unique_key,
    compute_num_partitions,
    select_texts,
)
from chaintrail.llm.lexicon import (
    Lexicon,
    learn_lexicon,
    extract_normalized_words,
    hash_terms,
    iter_term_votes,
)
from chaintrail.llm.tasks import Columns, map_texts, make_text_udf
from chaintrail.llm.words import (
    LOWERCASE_TABLE,
    PUNCTUATION,
    Words,
    byte_class,
    encode_utf8,
    rolling_hashes,
)
from chaintrail.sources.scratch import Scratch

# Common English insults, matched whether or not they appear in the training data.
INSULTS = "idiot idiots moron morons imbecile stupid dumb loser losers scum jerk bastard pathetic"
# Second-person words in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself du dich dir dein deine tu toi vous votre tú usted ustedes"
)
# Minimum lexicon strength for a term to count towards each tier.
TIER_THRESHOLDS = {"suspect": 4.0, "likely": 8.0, "certain": 14.0}
NEARBY_WORDS = 5

_OBFUSCATED = re.compile(rb"[0-9@$!*](?<=[A-Za-z].)[0-9@$!*]*[A-Za-z]")
_CHARACTER_CLASSES = {
    "capitals": byte_class(rb"[A-Z]"),
    "punctuation": PUNCTUATION,
    "exclamations": byte_class(rb"[!?]"),
}
_MIN_STRENGTH = min(TIER_THRESHOLDS.values())
_SHINGLE_WORDS = 5
_CALIBRATION_FOLDS = 3
_EXAMPLES_PER_TASK = 20_000


@dataclass(frozen=True)
class ToxicityOptions:
    trees: int = 12
    depth: int = 3
    # Approximate cap on the examples used to fit the trees and calibration, sampled by hash.
    max_examples: int = 200_000
    max_terms: int = 100_000


@dataclass(frozen=True)
class ToxicityModel:
    toxic_share: float
    lexicon: Lexicon | None = None
    calibrated_trees: PipelineModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's `doc_id` and `score`, the probability that it is toxic."""
        return self._scored(docs, F.col("doc_id")).toDF("doc_id", "score")

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the documents that score below the threshold."""
        return (
            self._scored(docs, F.struct("*"))
            .filter(F.col("score") < threshold)
            .select("row.*")
        )

    def _scored(self, docs: DataFrame, row: Column) -> DataFrame:
        if self.calibrated_trees is None:
            return docs.select(row.alias("row"), F.lit(self.toxic_share).alias("score"))
        features_df = docs.select(
            row.alias("row"), _feature_vector(docs, self.lexicon, F.lit(0.0))
        )
        return self.calibrated_trees.transform(features_df).select("row", "score")


def fit_toxicity(
    docs: DataFrame, labels_df: DataFrame, options: ToxicityOptions = ToxicityOptions()
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled in `labels_df` (`doc_id`, `toxic` 0 or 1)."""
    with Scratch(docs.sparkSession) as scratch:
        texts_df = select_texts(add_unique_key(docs))
        deduped_df = scratch.save(_deduplicate_examples(texts_df, labels_df))
        num_examples, num_toxic = deduped_df.select(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        prior = (num_toxic + 0.5) / (num_examples + 2)
        if num_toxic in (0, num_examples):
            return ToxicityModel(prior)

        examples_df = texts_df.join(broadcast_if_small(deduped_df, num_examples), "key")
        lexicon = learn_lexicon(examples_df, prior, _MIN_STRENGTH, options.max_terms)
        sample_df = examples_df.filter(
            _assign_fold(
                compute_num_partitions(num_examples, options.max_examples), "sample"
            )
            == 0
        )
        features = _feature_vector(
            docs, lexicon, F.lit(list(lexicon.evidence))[F.col("label")]
        )
        is_holdout = (_assign_fold(_CALIBRATION_FOLDS, "calibration") == 0).alias(
            "calibrates"
        )
        features_df = scratch.save(
            sample_df.select("signature", "label", features, is_holdout)
        )
        return ToxicityModel(
            prior, lexicon, _fit_calibrated_trees(features_df, options)
        )


def extract_features(
    texts: pa.Array, lexicon: Lexicon, own_evidence: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute features per text, subtracting `own_evidence` per term vote for leave-one-out."""
    words = extract_normalized_words(texts)
    bounds = words.bounds
    word_counts = words.counts.clip(1)
    term_hashes = hash_terms(words)
    strengths = np.array([lexicon.strength(hashes) for hashes in term_hashes])
    if own_evidence.any():
        own_votes = np.array(
            [votes for votes, _ in iter_term_votes(words, term_hashes)]
        )
        strengths -= own_votes * np.repeat(own_evidence, words.counts)
    word_hashes = term_hashes[0]
    word_strengths = strengths[0]
    stem_strengths = strengths.max(axis=0)

    matches = {"insults": _in_word_list(word_hashes, INSULTS)}
    for tier, threshold in TIER_THRESHOLDS.items():
        matches |= {
            f"{tier}_words": word_strengths >= threshold,
            f"{tier}_stems": stem_strengths >= threshold,
        }
    counts = {name: count_true(mask, bounds) for name, mask in matches.items()}
    is_abusive = matches["insults"] | matches["likely_stems"]
    distances = _nearest_word_distances(
        is_abusive, _in_word_list(word_hashes, SECOND_PERSON), bounds
    )

    raw_texts = encode_utf8(texts)
    byte_counts = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in raw_texts
        ]
    )
    lengths = byte_counts.sum(axis=1).clip(1)
    return {
        **counts,
        **{f"{name}_per_word": count / word_counts for name, count in counts.items()},
        # Clip to avoid label leakage: the lexicon is incomplete below the lowest tier.
        "strongest": reduce_segments(
            np.maximum, stem_strengths.clip(_MIN_STRENGTH), bounds, float
        ),
        "addressed": count_true(distances <= NEARBY_WORDS, bounds),
        "closeness_to_you": reduce_segments(
            np.maximum, 1 / distances.clip(1), bounds, float
        ),
        **{
            name: byte_counts @ mask / lengths
            for name, mask in _CHARACTER_CLASSES.items()
        },
        "obfuscated_per_word": np.array(
            [len(_OBFUSCATED.findall(text)) for text in raw_texts]
        )
        / word_counts,
    }


def _feature_vector(docs: DataFrame, lexicon: Lexicon, own_evidence: Column) -> Column:
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)

    def featurize(texts: pa.Array, evidence: pa.Array) -> Columns:
        features = extract_features(texts, broadcast_lexicon.value, evidence.to_numpy())
        return {"values": list(np.column_stack(list(features.values())))}

    features_udf = make_text_udf(docs.sparkSession, featurize, "values array<double>")
    values = features_udf(F.make_valid_utf8("text"), own_evidence)["values"]
    return array_to_vector(values).alias("features")


def _in_word_list(hashes: np.ndarray, word_list: str) -> np.ndarray:
    return np.isin(hashes, extract_normalized_words(pa.array([word_list])).hashes())


def _nearest_word_distances(
    source_mask: np.ndarray, target_mask: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return each source word's distance to the nearest target in its text; infinity otherwise."""
    distances = np.full(len(source_mask), np.inf)
    text_indices = bounds_to_segment_ids(bounds)
    sources = np.flatnonzero(source_mask)
    targets = np.flatnonzero(target_mask)
    if len(targets):
        next_indices = np.searchsorted(targets, sources)
        neighbours = targets.take([next_indices - 1, next_indices], mode="clip")
        gaps = np.where(
            text_indices[neighbours] == text_indices[sources],
            abs(neighbours - sources),
            np.inf,
        )
        distances[sources] = gaps.min(axis=0)
    return distances


def _deduplicate_examples(texts_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the `key` of one labelled text per `label` and MinHash `signature`."""

    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        words = Words.split(encode_utf8(batch["text"]), LOWERCASE_TABLE)
        hashes = words.hashes()
        shingle_counts = (words.counts - _SHINGLE_WORDS + 1).clip(0)
        shingles = rolling_hashes(hashes, _SHINGLE_WORDS)[words.windows(_SHINGLE_WORDS)]
        min_hashes = reduce_segments(
            np.minimum, shingles, lengths_to_bounds(shingle_counts), np.uint64
        )
        text_hashes = reduce_segments(np.add, hashes, words.bounds, np.uint64)
        signature = np.where(shingle_counts > 0, min_hashes, text_hashes).view(np.int64)
        return {"key": batch["key"], "label": batch["label"], "signature": signature}

    doc_labels_df = (
        labels_df.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
    )
    labelled_df = texts_df.join(broadcast_if_small(doc_labels_df), "doc_id")
    signatures_df = map_texts(
        labelled_df, compute_signatures, "key long, label int, signature long"
    )
    return signatures_df.groupBy("signature", "label").agg(F.min("key").alias("key"))


def _assign_fold(num_folds: int, salt: str) -> Column:
    return F.pmod(F.xxhash64("signature", F.lit(salt)), F.lit(num_folds))


def _fit_calibrated_trees(
    features_df: DataFrame, options: ToxicityOptions
) -> PipelineModel:
    class_counts = features_df.groupBy("calibrates", "label").count().collect()
    num_partitions = compute_num_partitions(
        sum(row["count"] for row in class_counts), _EXAMPLES_PER_TASK
    )
    # Sort for a deterministic fit, and use few partitions to keep its many small jobs fast.
    partitioned_df = features_df.repartition(num_partitions, "signature").coalesce(
        num_partitions
    )
    train_df = calibration_df = partitioned_df.sortWithinPartitions(
        "signature", "label"
    )
    # Split only if both sets contain both classes; otherwise train and calibrate on all examples.
    if len(class_counts) == 4:
        train_df = train_df.filter("NOT calibrates")
        calibration_df = calibration_df.filter("calibrates")
    gbt = GBTClassifier(
        maxIter=options.trees, maxDepth=options.depth, stepSize=0.3, seed=0
    )
    gbt_model = gbt.fit(train_df).setPredictionCol("")
    calibrator = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="score"
    )
    return PipelineModel(
        [gbt_model, calibrator.fit(gbt_model.transform(calibration_df))]
    )
