"""Hash rate analytics: time-weighted means, shares, spikes and smoothing.

A hash rate of zero means that the source did not report one, so only positive rates are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintrail.functions.numbers import product_exceeds, negated
from chaintrail.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    dates_between,
    epoch_micros,
    micros_between,
    start_of_day,
)
from chaintrail.operators.daily import daily_closes
from chaintrail.operators.timeline import (
    Timeline,
    following,
    previous,
    running_max,
    running_min,
    running_sum,
    trailing,
)
from chaintrail.sources.catalog import read_table, read_tables
from chaintrail.tables import CURRENCY, FEED_KEY, LOG, SERIES_KEY

# Both lengths are in half-lives. A rate has at most 127 bits, so scaling it by 2^768 cannot
# overflow a double. After 192 half-lives it decays below the precision of the smallest average.
_EPOCH_LENGTH = 768
_LOOKBACK_LENGTH = 192


def get_reported_rates(log: DataFrame) -> DataFrame:
    """Return the series key, scrape time and hash rate of rows with a positive hash rate."""
    return log.filter("hash_rate > 0").select(*SERIES_KEY, "scrape_time", "hash_rate")


def compute_time_weighted_means(log: DataFrame) -> DataFrame:
    """Compute the mean hash rate per series and day, weighted by the time until the next row."""
    start = F.col("scrape_time")
    end = F.col("next_time")
    day = F.col("scrape_date")
    duration = micros_between(
        F.greatest(start, start_of_day(day)), F.least(end, start_of_day(day + 1))
    )
    return (
        Timeline.of(log, SERIES_KEY)
        .scan(log, next_time=following(start))
        .filter("hash_rate > 0")
        .withColumn("rate", F.col("hash_rate").cast("double"))
        .withColumn(
            "scrape_date",
            F.explode(dates_between(start.cast("date"), end.cast("date"))),
        )
        .withColumn("held", duration)
        .groupBy(*SERIES_KEY, day)
        .agg(F.sum("held").alias("covered"), F.expr("sum(rate * held)").alias("work"))
        .filter("covered > 0")
        .select(
            *SERIES_KEY,
            day,
            (F.col("covered") / MICROS_PER_SECOND).alias("covered_seconds"),
            F.try_divide("work", "covered").alias("mean_hash_rate"),
        )
    )


def compute_algorithm_shares(log: DataFrame, currency: DataFrame) -> DataFrame:
    """Compute total closing rate, top coin and Herfindahl index per feed, algorithm and day."""
    algorithms = currency.filter("algo IS NOT NULL").select(*SERIES_KEY, "algo")
    rate, total = F.col("rate"), F.sum("rate")
    return (
        daily_closes(log, "hash_rate")
        .join(algorithms, SERIES_KEY)
        .withColumn("rate", F.col("close").cast("double"))
        .groupBy(*FEED_KEY, "algo", "scrape_date")
        .agg(
            F.count("*").alias("coin_count"),
            total.alias("total_hash_rate"),
            F.min(F.struct(negated(F.col("close")), "symbol"))["symbol"].alias(
                "top_symbol"
            ),
            (F.max(rate) / total).alias("top_share"),
            F.least(F.sum(rate * rate) / (total * total), F.lit(1.0)).alias(
                "concentration"
            ),
        )
    )


def find_spikes(log: DataFrame, baseline_rows: int = 11, factor: int = 3) -> DataFrame:
    """Find rates at least `factor` times above or below the rolling median of preceding rows."""
    rate = F.col("hash_rate")
    baseline = F.col("baseline")
    spike_type = F.when(~product_exceeds(baseline, factor, rate), "surge").when(
        ~product_exceeds(rate, factor, baseline), "collapse"
    )
    median = F.slice(F.sort_array("recent"), (baseline_rows + 1) // 2, 1)
    return (
        Timeline.of(log, SERIES_KEY)
        .scan(get_reported_rates(log), recent=trailing(rate, baseline_rows))
        .filter(F.size("recent") == baseline_rows)
        # Explode the single-element median array so the filter below does not repeat the sort.
        .withColumn("baseline", F.explode(median))
        .select(*SERIES_KEY, "scrape_time", rate, baseline, spike_type.alias("kind"))
        .filter("kind IS NOT NULL")
    )


def smooth(log: DataFrame, half_life_hours: int = 24) -> DataFrame:
    """Add `smoothed`, an exponential moving average (EMA) for irregularly spaced rows.

    The EMA recurrence expands to a sum of rates, each multiplied by its initial weight and a decay
    factor. Scaling the terms to a common reference time turns this into a running sum. To avoid
    overflow, the reference time resets at the start of each epoch (`era`), and rows near the end
    of an epoch are replicated into the next.
    """
    timeline = Timeline.of(log, SERIES_KEY)
    half_life = half_life_hours * MICROS_PER_HOUR
    rate = F.col("rate")
    time_micros = F.col("clock")
    epoch = F.col("era")
    rates = get_reported_rates(log).withColumns(
        {
            "rate": F.col("hash_rate").cast("double"),
            "clock": epoch_micros(F.col("scrape_time")),
        }
    )
    rates = timeline.scan(
        rates,
        clock_before=previous(time_micros),
        least=running_min(rate),
        greatest=running_max(rate),
    )

    def epoch_after(half_lives: int) -> Column:
        return F.floor((time_micros / half_life + half_lives) / _EPOCH_LENGTH)

    weight = -F.expm1((F.col("clock_before") - time_micros) * (math.log(2) / half_life))
    scale = F.pow(2.0, (time_micros - epoch * _EPOCH_LENGTH * half_life) / half_life)
    running_totals = timeline.per("era").scan(
        rates.withColumn(
            "era", F.explode(F.sequence(epoch_after(0), epoch_after(_LOOKBACK_LENGTH)))
        ),
        total=running_sum(rate * F.coalesce(weight, F.lit(1.0)) * scale),
    )
    # Clamp to the running min and max so rounding errors cannot push the average out of range.
    smoothed = F.greatest("least", F.least(F.col("total") / scale, "greatest")).alias(
        "smoothed"
    )
    return running_totals.filter(epoch == epoch_after(0)).select(
        *SERIES_KEY, "scrape_time", "hash_rate", smoothed
    )


def hash_rate_time_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each coin's daily time-weighted mean hash rate."""
    return compute_time_weighted_means(read_table(spark, data_dir, LOG))


def algo_hash_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily concentration of each algorithm's hash rate across its coins."""
    return compute_algorithm_shares(
        *read_tables(spark, data_dir, [LOG, CURRENCY]).values()
    )


def hash_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hash rate spikes and drops relative to each coin's rolling median."""
    return find_spikes(read_table(spark, data_dir, LOG))


def hash_rate_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exponential moving average of each coin's hash rate with a one-day half-life."""
    return smooth(read_table(spark, data_dir, LOG))
