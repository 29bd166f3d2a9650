"""Approximate log aggregates. Each scans the log once and shuffles only mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintrail.functions.times import scrape_date
from chaintrail.sources.catalog import read_table, read_tables
from chaintrail.tables import CURRENCY, LOG, SERIES_KEY

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Enough counters to keep the frequent-items sketch error below 0.1% of the total row count.
_COUNTERS = 3_000
# Number of groups for pre-merging partial sketches, so that no single task merges them all.
_MERGE_GROUPS = 256


def active_symbols(log: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Estimate daily and trailing-window distinct symbol counts for each date in the log."""
    # Hash the symbol first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("symbol"), _REGISTER_BITS)
    is_same_day = F.col("age") == 0
    return (
        log.groupBy(scrape_date())
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
        .withColumn("age", F.explode(F.lit(list(range(trailing_days)))))
        .groupBy(F.date_add("scrape_date", "age").alias("scrape_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("rows"))).alias("row_count"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "day_symbols"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_symbols"),
        )
        .filter("row_count IS NOT NULL")
    )


def estimate_difficulty_quantiles(log: DataFrame, currency: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of difficulty per algorithm and date."""
    difficulty = F.col("difficulty").cast("double")
    quantiles = F.percentile_approx(
        difficulty, list(_QUANTILES.values()), _RANK_ACCURACY
    )
    return (
        log.filter("difficulty IS NOT NULL")
        .join(
            currency.filter("algo IS NOT NULL").select(*SERIES_KEY, "algo"), SERIES_KEY
        )
        .groupBy("algo", scrape_date())
        .agg(
            F.count("*").alias("row_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def busiest_symbols(log: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Return the symbols whose estimated share of log rows is at least `min_share`.

    The default threshold includes every symbol with a true share of at least 1% and excludes
    every symbol below 0.5%.
    """
    partial_sketch = F.expr(f"approx_top_k_accumulate(symbol, {_COUNTERS})")
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {_COUNTERS})")
    top_k_sql = f"approx_top_k_estimate(sketch, {math.ceil(1 / min_share)})"
    return (
        log.select("symbol", (F.spark_partition_id() % _MERGE_GROUPS).alias("group"))
        .groupBy("group")
        .agg(F.count("*").alias("rows"), partial_sketch.alias("sketch"))
        # Group by a constant so an empty log yields no rows; a global combine would fail on it.
        .groupBy(F.lit("all"))
        .agg(F.sum("rows").alias("rows"), merged_sketch.alias("sketch"))
        .selectExpr(
            f"inline({top_k_sql}) AS (symbol, approx_count)", "rows AS total_rows"
        )
        .filter(F.col("approx_count") >= min_share * F.col("total_rows"))
    )


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct coins changed each day and over the trailing week."""
    return active_symbols(read_table(spark, data_dir, LOG))


def approx_difficulty_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of logged difficulty per algorithm and day."""
    return estimate_difficulty_quantiles(
        *read_tables(spark, data_dir, [LOG, CURRENCY]).values()
    )


def approx_busiest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent coins in the change log, with approximate counts."""
    return busiest_symbols(read_table(spark, data_dir, LOG))
