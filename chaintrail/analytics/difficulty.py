"""Mining difficulty analytics: daily OHLC bars, top movers, feed consensus and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chaintrail.functions.numbers import exceeds_relative_tolerance
from chaintrail.functions.times import MICROS_PER_DAY, epoch_micros, scrape_date
from chaintrail.operators.daily import daily_changes, daily_closes
from chaintrail.operators.sequences import with_lower_median
from chaintrail.operators.slices import salt_skewed_keys
from chaintrail.operators.timeline import Timeline
from chaintrail.sources.catalog import read_table
from chaintrail.tables import FEED_KEY, LOG, SERIES_KEY

# Daily change factors are rounded to this many decimal places before comparison.
_FACTOR_DECIMALS = 9


def compute_daily_ohlc(log: DataFrame) -> DataFrame:
    """Compute open, high, low and close difficulty per series for each day with logged values."""
    return (
        log.filter("difficulty IS NOT NULL")
        .groupBy(*SERIES_KEY, scrape_date())
        .agg(
            F.min_by("difficulty", "scrape_time").alias("open_difficulty"),
            F.max("difficulty").alias("high_difficulty"),
            F.min("difficulty").alias("low_difficulty"),
            F.max_by("difficulty", "scrape_time").alias("close_difficulty"),
            F.count("*").alias("row_count"),
        )
    )


def find_top_movers(log: DataFrame, top_n: int = 3) -> DataFrame:
    """Find the largest relative increases and decreases in closing difficulty per feed and day.

    Spark applies the limit on `place` before the shuffle, so only the top rows are shuffled.
    The limit applies per task, so each feed's series are co-located unless the feed is skewed.
    """
    rounded_factor = F.round("factor", _FACTOR_DECIMALS)
    sort_key = F.when(rounded_factor > 1, -rounded_factor).otherwise(rounded_factor)
    partition_keys = [*FEED_KEY, "scrape_date", "direction"]
    rank = F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy(sort_key, "symbol")
    )
    return (
        daily_changes(log, "difficulty", salt_skewed_keys(log, FEED_KEY, by=["symbol"]))
        .filter(rounded_factor != 1)
        .withColumn("direction", F.when(rounded_factor > 1, "up").otherwise("down"))
        .select(*partition_keys, rank.alias("place"), "symbol", "factor")
        .filter(F.col("place") <= top_n)
    )


def compute_feed_consensus(log: DataFrame, min_feeds: int = 3) -> DataFrame:
    """Compute the median close per symbol and day, and count feeds that deviate by over 10%."""
    group_keys = ["symbol", "scrape_date"]
    # Estimate key sizes from the log: it bounds the number of closes and is cheaper to scan.
    sizing_rows = log.select(
        *SERIES_KEY, scrape_date(), F.col("difficulty").alias("close")
    )
    by_close = Timeline.of(sizing_rows, group_keys, ["close", *FEED_KEY])
    return (
        with_lower_median(
            by_close, by_close.computed_once(daily_closes(log, "difficulty"))
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("feed_count"),
            F.max("median").alias("median_difficulty"),
            F.min("close").alias("low_difficulty"),
            F.max("close").alias("high_difficulty"),
            F.count_if(
                exceeds_relative_tolerance(F.col("close"), F.col("median"), 10)
            ).alias("stray_count"),
        )
        .filter(F.col("feed_count") >= min_feeds)
    )


def fit_growth_trends(log: DataFrame, min_rows: int = 3) -> DataFrame:
    """Fit a least-squares line to log difficulty over time for series that varied by over 0.01%."""
    points = log.filter("difficulty > 0").withColumns(
        {
            "x": epoch_micros(F.col("scrape_time")).cast("double"),
            "y": F.log("difficulty"),
        }
    )
    fits = points.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("row_count"),
        F.min("difficulty").alias("least"),
        F.max("difficulty").alias("greatest"),
        (F.min("x") - F.regr_avgx("y", "x")).alias("start"),
        F.avg("y").alias("level"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_r2("y", "x").alias("r_squared"),
    )
    has_variation = exceeds_relative_tolerance(
        F.col("greatest"), F.col("least"), 10_000
    )
    return fits.filter(has_variation & (F.col("row_count") >= min_rows)).selectExpr(
        *SERIES_KEY,
        "row_count",
        f"slope * {MICROS_PER_DAY} AS daily_growth",
        "exp(level + slope * start) AS start_difficulty",
        "least(r_squared, 1) AS r_squared",
    )


def difficulty_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily open, high, low and close of each coin's difficulty."""
    return compute_daily_ohlc(read_table(spark, data_dir, LOG))


def top_difficulty_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's three largest daily increases and decreases in difficulty."""
    return find_top_movers(read_table(spark, data_dir, LOG))


def feed_consensus_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily median difficulty and outlier feed counts for coins listed by several feeds."""
    return compute_feed_consensus(read_table(spark, data_dir, LOG))


def difficulty_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exponential growth trend of each coin's difficulty."""
    return fit_growth_trends(read_table(spark, data_dir, LOG))
