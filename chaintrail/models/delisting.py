"""Predict which active coins will be delisted within a week.

Miners leave a coin before it is delisted, which shows up as falling difficulty. A logistic
regression is trained on weekly snapshots going back from the cutoff to the start of the log: each
coin active at a snapshot is a training example, labeled by whether it was inactive a week later.
This uses all rows up to the cutoff without leaking any later data into the predictions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintrail.functions.times import MICROS_PER_DAY, hours_interval, micros_between
from chaintrail.models.linear import fit_logistic, sigmoid
from chaintrail.sources.catalog import read_tables
from chaintrail.sources.scratch import Scratch, materialize
from chaintrail.tables import LATEST, LOG, SERIES_KEY

HORIZON_DAYS = 7
# A coin is active at a given time if it was logged within this many preceding days.
ACTIVE_DAYS = 3

FEATURES = ["week_trend", "recent_trend", "steadiness", "drawdown", "earlier_trend"]
_REG_PARAM = 0.02


def _feature_aggregates() -> list[Column]:
    """Return feature aggregates over one week of log difficulty, using each row's `age` in days."""
    age, log_difficulty = F.col("age"), F.col("level")
    trend = F.regr_slope(log_difficulty, -age)
    recent = F.when(age <= ACTIVE_DAYS, log_difficulty)
    latest = F.min_by(log_difficulty, F.when(log_difficulty.isNotNull(), age))
    features = {
        "week_trend": F.tanh(trend * HORIZON_DAYS),
        "recent_trend": F.tanh(F.regr_slope(recent, -age) * HORIZON_DAYS),
        "steadiness": F.signum(trend) * F.regr_r2(log_difficulty, -age),
        "drawdown": F.tanh(F.max(log_difficulty) - latest),
    }
    return [
        F.coalesce(value, F.lit(0.0)).alias(name) for name, value in features.items()
    ]


def build_weekly_features(log: DataFrame, cutoff: Column) -> DataFrame:
    """Compute features for the series active at each weekly snapshot, `weeks` before the cutoff."""
    time = F.col("scrape_time")
    week_micros = HORIZON_DAYS * MICROS_PER_DAY
    return (
        log.filter(time <= cutoff)
        .withColumns(
            {"micros": micros_between(time, cutoff), "level": F.log("difficulty")}
        )
        .selectExpr(
            *SERIES_KEY,
            "level",
            f"micros DIV {week_micros} AS weeks",
            f"micros % {week_micros} / {MICROS_PER_DAY} age",
        )
        .groupBy(*SERIES_KEY, "weeks")
        .agg(*_feature_aggregates(), F.min("age").alias("silence"))
        .filter(F.col("silence") <= ACTIVE_DAYS)
    )


def predict_delisting_risk(log: DataFrame, cutoff: Column) -> DataFrame:
    """Predict the delisting `risk` of each series that is active at `cutoff`.

    Unless the training data has both classes, fall back to a score that rises as difficulty falls.
    """
    weekly = materialize(build_weekly_features(log, cutoff))
    join_keys = [*SERIES_KEY, "weeks"]
    # The previous week's trend distinguishes a sustained decline from a temporary dip.
    previous_week = weekly.selectExpr(
        *SERIES_KEY, "weeks - 1 AS weeks", "week_trend AS earlier_trend"
    )
    active = weekly.join(previous_week, join_keys, "left").fillna(
        {"earlier_trend": 0.0}
    )
    active_next_week = weekly.selectExpr(
        *SERIES_KEY, "weeks + 1 AS weeks", "0 AS label"
    )
    train_df = (
        active.filter("weeks > 0")
        .join(active_next_week, join_keys, "left")
        .fillna({"label": 1})
    )
    with Scratch(log.sparkSession) as scratch:
        risk = fit_logistic(scratch.save(train_df), FEATURES, _REG_PARAM)
    if risk is None:
        risk = sigmoid(-F.col("week_trend"))
    return active.filter("weeks = 0").select(*SERIES_KEY, risk.alias("risk"))


def backtest(log: DataFrame, latest: DataFrame) -> DataFrame:
    """Predict risks as of a week before the log ends and add the actual `delisted` outcome."""
    end_time = log.select(F.max("scrape_time").cast("string")).first()[0]
    cutoff = F.lit(end_time).cast("timestamp_ntz") - hours_interval(24 * HORIZON_DAYS)
    return (
        predict_delisting_risk(log, cutoff)
        .join(latest.selectExpr(*SERIES_KEY, "true AS listed"), SERIES_KEY, "left")
        .selectExpr(*SERIES_KEY, "listed IS NULL AS delisted", "risk")
    )


def delisting_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active coin's risk of being delisted within a week, with the actual outcome."""
    return backtest(*read_tables(spark, data_dir, [LOG, LATEST]).values())
