"""Block height and reward analytics: block production, halvings, rollbacks and stalls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintrail.functions.numbers import to_unscaled_decimal
from chaintrail.functions.times import hours_interval, scrape_date
from chaintrail.operators.daily import daily_series_window
from chaintrail.operators.sequences import find_streaks
from chaintrail.operators.timeline import (
    Timeline,
    following,
    last_known,
    max_before,
    previous,
)
from chaintrail.sources.catalog import read_table, read_tables
from chaintrail.tables import LATEST, LOG, READING_KEY, SERIES_KEY


def compute_daily_block_production(log: DataFrame) -> DataFrame:
    """Compute blocks mined and coins issued per series and day.

    Only height above the previous maximum counts, to avoid double counting after a rollback.
    Issuance uses the last known block reward.
    """
    height = F.col("current_blocks")
    new_blocks = F.greatest(height - F.col("peak"), F.lit(0))
    block_reward = F.coalesce(F.col("rate").cast("double"), F.lit(0.0))
    return (
        Timeline.of(log, SERIES_KEY)
        .scan(
            log.filter(height >= 0),
            peak=max_before(height),
            rate=last_known(F.col("reward")),
        )
        .groupBy(*SERIES_KEY, scrape_date())
        .agg(
            F.sum(new_blocks).alias("blocks_mined"),
            F.sum(new_blocks * block_reward).alias("coins_issued"),
        )
        .withColumn("coins_to_date", F.sum("coins_issued").over(daily_series_window()))
    )


def halvings(log: DataFrame) -> DataFrame:
    """Return rows whose positive reward is at most half of the previous positive reward."""
    previous_row = previous(F.struct("scrape_time", "reward", "current_blocks"))
    new_reward = to_unscaled_decimal(F.col("reward"))
    reward_drop = to_unscaled_decimal(F.col("before.reward")) - new_reward
    return (
        Timeline.of(log, SERIES_KEY)
        .scan(log.filter("reward > 0"), before=previous_row)
        .filter(
            (F.col("reward") < F.col("before.reward")) & (new_reward <= reward_drop)
        )
        .select(
            *SERIES_KEY,
            "scrape_time",
            F.col("before.scrape_time").alias("previous_time"),
            F.col("before.reward").alias("old_reward"),
            F.col("reward").alias("new_reward"),
            F.col("before.current_blocks").alias("old_blocks"),
            F.col("current_blocks").alias("new_blocks"),
            (new_reward == reward_drop).alias("exact_half"),
        )
    )


def find_rollbacks(log: DataFrame) -> DataFrame:
    """Return one row per contiguous period with a height below the series' previous maximum."""
    timeline = Timeline.of(log, SERIES_KEY)
    height = F.col("current_blocks")
    scrape_time = F.col("scrape_time")
    is_below_peak = height < F.col("peak")
    heights = timeline.scan(
        log.filter(height.isNotNull()),
        peak=max_before(height),
        next_time=following(scrape_time),
    )
    return (
        timeline.scan(
            heights,
            last_level=last_known(F.when(is_below_peak, None).otherwise(scrape_time)),
        )
        .filter(is_below_peak)
        .groupBy(*SERIES_KEY, "last_level")
        .agg(
            F.min(scrape_time).alias("start_time"),
            F.count("*").alias("row_count"),
            F.max("peak").alias("peak_blocks"),
            F.min(height).alias("low_blocks"),
            F.max_by("next_time", scrape_time).alias("recovered_at"),
        )
        .drop("last_level")
    )


def find_stalled_chains(
    log: DataFrame, latest: DataFrame, min_hours: int = 72
) -> DataFrame:
    """Find periods of at least `min_hours` in which a series' block height did not change.

    An inactive chain produces no new log rows, so its last period is extended to the latest
    snapshot if that snapshot still has the same height.
    """
    heights = log.filter("current_blocks IS NOT NULL").select(
        *READING_KEY, "current_blocks"
    )
    latest_heights = latest.selectExpr(
        *SERIES_KEY, "current_blocks", "scrape_time AS confirmed_at"
    )
    min_end_time = F.col("scrape_time") + hours_interval(min_hours)
    end_time = F.coalesce("next_time", F.greatest("last_time", "confirmed_at"))
    return (
        find_streaks(Timeline.of(log, SERIES_KEY), heights, ["current_blocks"])
        .filter(F.isnull("next_time") | (F.col("next_time") >= min_end_time))
        .join(latest_heights, [*SERIES_KEY, "current_blocks"], "left")
        .filter(end_time >= min_end_time)
        .select(
            *SERIES_KEY,
            F.col("scrape_time").alias("start_time"),
            end_time.alias("end_time"),
            "current_blocks",
            F.isnotnull("next_time").alias("resumed"),
        )
    )


def block_production_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report blocks mined and coins issued per coin and day."""
    return compute_daily_block_production(read_table(spark, data_dir, LOG))


def reward_halvings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report block reward halvings with the block heights before and after each."""
    return halvings(read_table(spark, data_dir, LOG))


def chain_rollbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report block height rollbacks and their recovery times."""
    return find_rollbacks(read_table(spark, data_dir, LOG))


def stalled_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report chains whose block height was unchanged for at least three days."""
    return find_stalled_chains(*read_tables(spark, data_dir, [LOG, LATEST]).values())
