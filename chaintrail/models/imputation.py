"""Impute hash rates that a source does not report.

Finding a block takes a number of hashes proportional to the difficulty, so a hash rate is
difficulty times blocks per second times a constant. Each chain's block rate is estimated from its
block heights, and the constant is learned from the rows that do report a hash rate. It is fitted as
a median in log space, which minimises the absolute log error and is robust to outliers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintrail.functions.times import MICROS_PER_SECOND, epoch_micros
from chaintrail.sources.catalog import read_table
from chaintrail.sources.scratch import materialize
from chaintrail.tables import LOG, READING_KEY, SERIES_KEY

# Hold out about one in this many symbols to measure the error on unseen coins.
HOLDOUT_MODULUS = 5

_BINS_PER_UNIT = 1_000


def is_held_out(symbol: Column) -> Column:
    """Check whether a symbol's code points sum to a multiple of `HOLDOUT_MODULUS`."""
    characters = F.regexp_extract_all(symbol, F.lit("(?s)."), 0)
    code_point_sum = F.aggregate(
        characters, F.lit(0), lambda acc, char: acc + F.ascii(char)
    )
    return code_point_sum % HOLDOUT_MODULUS == 0


def estimate_hash_rates(log: DataFrame) -> DataFrame:
    """Compute `estimated_hash_rate` for each row with a positive difficulty.

    Chains whose block height does not advance fall back to the median ratio of hash rate to
    difficulty. Estimates are null if there are no training rows.
    """
    epoch_seconds = epoch_micros(F.col("scrape_time")) / MICROS_PER_SECOND
    chain_stats = log.groupBy(*SERIES_KEY).agg(
        F.log(F.regr_slope("current_blocks", epoch_seconds)).alias("log_pace"),
        is_held_out(F.col("symbol")).alias("held_out"),
    )
    readings = log.filter("difficulty > 0").join(materialize(chain_stats), SERIES_KEY)

    log_ratio = F.log(
        F.col("hash_rate").cast("double") / F.col("difficulty").cast("double")
    )
    train_df = readings.filter("hash_rate > 0 AND NOT held_out")
    medians = train_df.select(
        _histogram_median(log_ratio - F.col("log_pace")), _histogram_median(log_ratio)
    ).first()
    log_scale_factor, median_log_ratio = (
        F.lit(value).cast("double") for value in medians
    )

    ratio = F.exp(F.coalesce(F.col("log_pace") + log_scale_factor, median_log_ratio))
    estimate = (F.col("difficulty") * ratio).alias("estimated_hash_rate")
    return readings.select(*READING_KEY, "hash_rate", "held_out", estimate)


def _histogram_median(log_value: Column) -> Column:
    """Approximate the median of log values using a histogram with 0.1% bins.

    Logarithms of 38-digit numbers fall into a bounded number of bins, and unlike a quantile sketch,
    the result does not depend on how the rows are partitioned.
    """
    return F.median(F.rint(log_value * _BINS_PER_UNIT)) / _BINS_PER_UNIT


def hash_rate_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hash rates for the log table from difficulty and block rate."""
    return estimate_hash_rates(read_table(spark, data_dir, LOG))
