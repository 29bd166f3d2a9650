"""Multivariate anomaly detection on changes in the five logged metrics.

A row's features are its metric changes since the previous row in the series. Their covariance is
estimated from the full log, and the anomaly score is the Mahalanobis distance. A hash rate that
rises together with difficulty therefore scores lower than one that rises alone. The covariance is
re-estimated with outliers removed, so that faulty data does not inflate the baseline variance.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintrail.functions.times import MICROS_PER_DAY, epoch_micros
from chaintrail.models.linear import weighted_sum
from chaintrail.operators.timeline import Timeline, known_before, aggregate_over_key
from chaintrail.sources.catalog import read_table
from chaintrail.sources.scratch import materialize
from chaintrail.tables import LOG, METRIC_COLUMNS, READING_KEY, SERIES_KEY

# The 99.9th percentile of chi-squared with five degrees of freedom.
_MAX_INLIER_SQUARED_DISTANCE = 20.52
# Changes of about 1% are never anomalous, even for a nearly constant metric.
_VARIANCE_FLOOR = 1e-4
# Block arrivals are random. This keeps one standard deviation of that noise below a 10% change.
_MINING_NOISE_TOLERANCE = 10


@dataclass(frozen=True)
class BaselineDistribution:
    """The mean and precision (inverse covariance) matrix of the five metric changes."""

    mean: np.ndarray
    precision: np.ndarray

    @classmethod
    def fit(cls, changes_df: DataFrame) -> BaselineDistribution:
        """Estimate the mean and precision matrix in a single aggregation."""
        num_metrics = len(METRIC_COLUMNS)
        pairs = combinations_with_replacement(METRIC_COLUMNS, 2)
        row = changes_df.select(
            *map(F.avg, METRIC_COLUMNS), *(F.covar_pop(a, b) for a, b in pairs)
        ).first()
        moments = np.array([value or 0.0 for value in row])
        covariance = np.zeros((num_metrics, num_metrics))
        covariance[np.triu_indices(num_metrics)] = moments[num_metrics:]
        covariance += np.triu(covariance, 1).T + _VARIANCE_FLOOR * np.eye(num_metrics)
        return cls(moments[:num_metrics], np.linalg.inv(covariance))

    def contributions(self) -> list[Column]:
        """Return each metric's contribution to a row's squared Mahalanobis distance."""
        return [
            (F.col(metric) - float(mean))
            * weighted_sum(METRIC_COLUMNS, weights, -weights @ self.mean)
            for metric, mean, weights in zip(
                METRIC_COLUMNS, self.mean, self.precision, strict=True
            )
        ]


def compute_metric_changes(log: DataFrame) -> DataFrame:
    """Compute each metric's change since its previous non-null value, or zero if undefined.

    Block height uses the deviation of blocks mined from the series' average rate, and the other
    metrics use the log change. Changes after a long time gap are down-weighted.
    """
    day = F.col("day")
    height = F.col("current_blocks")
    levels_df = log.select(
        *READING_KEY,
        (epoch_micros(F.col("scrape_time")) / MICROS_PER_DAY).alias("day"),
        height.cast("double"),
        *(F.log(metric).alias(metric) for metric in METRIC_COLUMNS[1:]),
    )

    def make_observation(metric: str) -> Column:
        return F.when(F.isnotnull(metric), F.struct(day, F.col(metric).alias("level")))

    lagged_df = Timeline.of(log, SERIES_KEY).scan(
        levels_df,
        first=aggregate_over_key(F.min, make_observation("current_blocks")),
        last=aggregate_over_key(F.max, make_observation("current_blocks")),
        **{
            f"{metric}_before": known_before(make_observation(metric))
            for metric in METRIC_COLUMNS
        },
    )

    def compute_change(metric: str) -> Column:
        previous = F.col(f"{metric}_before")
        change = F.col(metric) - previous["level"]
        gap_days = day - previous["day"]
        if metric != "current_blocks":
            return change / F.sqrt(1 + gap_days)
        expected = gap_days * F.expr(
            "try_divide(last.level - first.level, last.day - first.day)"
        )
        noise_margin = _MINING_NOISE_TOLERANCE * F.sqrt(F.abs(expected) + 1)
        residual = (change - expected) / (F.abs(expected) + noise_margin)
        return F.signum(residual) * F.log1p(F.abs(residual))

    return lagged_df.select(
        *READING_KEY, *(compute_change(m).alias(m) for m in METRIC_COLUMNS)
    ).fillna(0.0, METRIC_COLUMNS)


def score_rows(log: DataFrame) -> DataFrame:
    """Return each row's `anomaly_score` (in standard deviations) and its top `main_metric`."""
    changes_df = materialize(compute_metric_changes(log))
    is_inlier = (
        sum(BaselineDistribution.fit(changes_df).contributions())
        <= _MAX_INLIER_SQUARED_DISTANCE
    )
    contributions = BaselineDistribution.fit(
        changes_df.filter(is_inlier)
    ).contributions()
    named_contributions = (
        F.struct(contribution.alias("part"), F.lit(metric).alias("metric"))
        for metric, contribution in zip(METRIC_COLUMNS, contributions, strict=True)
    )
    return changes_df.select(
        *READING_KEY,
        F.sqrt(F.greatest(sum(contributions), F.lit(0.0))).alias("anomaly_score"),
        F.greatest(*named_contributions)["metric"].alias("main_metric"),
    )


def status_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each log row for anomalies, to catch source errors that rule-based checks miss."""
    return score_rows(read_table(spark, data_dir, LOG))
