"""Daily aggregates per series.

Rows are partially aggregated before the shuffle and each series is reduced to one row per day, so
plain window functions over the results are safe regardless of how often a series is logged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chaintrail.functions.times import scrape_date
from chaintrail.tables import SERIES_KEY


def daily_series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by date."""
    return Window.partitionBy(*SERIES_KEY).orderBy("scrape_date")


def daily_closes(log: DataFrame, metric: str) -> DataFrame:
    """Return the last positive value of `metric` per series and `scrape_date` as `close`."""
    close = F.max_by(metric, "scrape_time").alias("close")
    return log.filter(F.col(metric) > 0).groupBy(*SERIES_KEY, scrape_date()).agg(close)


def daily_changes(
    log: DataFrame, metric: str, partition_key: Column | None = None
) -> DataFrame:
    """Compute the ratio (`factor`) and log change (`move`) between closes on consecutive days.

    If `partition_key`, an expression of feed and symbol, is given, series with the same value are
    co-located. Closes are then shuffled and returned as doubles, which is all the ratio needs.
    """
    closes = daily_closes(log, metric)
    window = daily_series_window()
    close = F.col("close").cast("double")
    if partition_key is not None:
        # Set the count explicitly: AQE coalesces by compressed size, which would cause larger sorts.
        num_partitions = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        closes = closes.withColumn("close", close).repartition(
            num_partitions, partition_key
        )
        window = window.partitionBy(*SERIES_KEY, partition_key)
    is_consecutive = F.datediff("scrape_date", F.lag("scrape_date").over(window)) == 1
    return (
        closes.withColumn(
            "factor", F.when(is_consecutive, close / F.lag(close).over(window))
        )
        .filter("factor IS NOT NULL")
        .withColumn("move", F.log("factor"))
    )
