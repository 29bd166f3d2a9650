"""Forecast each coin's next daily closing difficulty.

A single ridge regression over all coins predicts the next log change from features available at the
end of the day. Difficulty lags hash rate, so changes tend to continue in the same direction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintrail.functions.times import scrape_date
from chaintrail.models.linear import fit_ridge
from chaintrail.operators.daily import daily_series_window
from chaintrail.sources.catalog import read_table
from chaintrail.sources.scratch import materialize
from chaintrail.tables import LOG, SERIES_KEY

FEATURES = ["momentum", "late_move", "pressure"]

# Features saturate beyond this log change so that an outlier cannot dominate a forecast.
_SATURATION = 0.25
_REG_PARAM = 0.001


def build_daily_examples(log: DataFrame) -> DataFrame:
    """Build one example per close that has a previous-day close, using only earlier days' features.

    - `momentum`: the log change per day up to the previous close.
    - `late_move`: the deviation of the previous close from that day's mean.
    - `pressure`: the deviation of that day's last hash rate/difficulty ratio from its running mean.
    """
    window = daily_series_window()
    log_close = F.log("close")
    log_ratio = F.log("hash_rate") - F.log("difficulty")
    elapsed_days = F.datediff("scrape_date", F.lag("scrape_date").over(window))
    features = {
        "momentum": (log_close - F.lag(log_close).over(window)) / elapsed_days,
        "late_move": log_close - F.col("mean_level"),
        "pressure": F.col("last_power") - F.avg("mean_power").over(window),
    }
    return (
        log.filter("difficulty > 0")
        .withColumn("power", log_ratio)
        .groupBy(*SERIES_KEY, scrape_date())
        .agg(
            F.max_by("difficulty", "scrape_time").alias("close"),
            F.avg(F.log("difficulty")).alias("mean_level"),
            F.expr(
                "max_by(power, scrape_time) FILTER (WHERE power IS NOT NULL) AS last_power"
            ),
            F.avg("power").alias("mean_power"),
        )
        .select(
            *SERIES_KEY,
            F.date_add("scrape_date", 1).alias("tomorrow"),
            F.lead("scrape_date").over(window).alias("scrape_date"),
            F.col("close").alias("previous_close"),
            F.lead("close").over(window).alias("close_difficulty"),
            (F.lead(log_close).over(window) - log_close).alias("label"),
            *(F.tanh(features[name] / _SATURATION).alias(name) for name in FEATURES),
        )
        .filter("scrape_date = tomorrow")
        .drop("tomorrow")
        .fillna(0.0, FEATURES)
    )


def backtest(log: DataFrame, test_days: int = 7) -> DataFrame:
    """Forecast the closes of the log's last `test_days` with a model trained on earlier days."""
    last_date = log.select(F.max("scrape_time").cast("date")).first()[0]
    is_test = F.col("scrape_date") > F.date_sub(
        F.lit(last_date).cast("date"), test_days
    )
    examples = materialize(build_daily_examples(log))
    predicted_log_change = fit_ridge(examples.filter(~is_test), FEATURES, _REG_PARAM)
    return examples.filter(is_test).select(
        *SERIES_KEY,
        "scrape_date",
        "previous_close",
        "close_difficulty",
        (F.col("previous_close") * F.exp(predicted_log_change)).alias("forecast"),
    )


def difficulty_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next-day closing difficulty forecasts and actual closes for the log's last week."""
    return backtest(read_table(spark, data_dir, LOG))
