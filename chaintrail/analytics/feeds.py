"""Feed health analytics: polling gaps, stale responses and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintrail.functions.documents import (
    allow_duplicate_keys,
    json_type,
    parse_document,
)
from chaintrail.functions.times import MICROS_PER_SECOND, micros_between, scrape_date
from chaintrail.operators.joins import splittable_join
from chaintrail.operators.parsing import deduplicate_payloads
from chaintrail.operators.sequences import find_streaks, with_lower_median
from chaintrail.operators.status import link_runs
from chaintrail.operators.timeline import Timeline
from chaintrail.plans.payloads import read_payloads
from chaintrail.sources.catalog import read_table
from chaintrail.sources.scratch import materialize
from chaintrail.tables import FEED_KEY, PAYLOADS, RUN_KEY, SCRAPE_RUNS


def find_polling_gaps(runs: DataFrame) -> DataFrame:
    """Find intervals between runs that exceed 1.5 times the feed's lower median interval."""
    start = F.col("previous_time")
    end = F.col("scrape_time")
    timeline = Timeline.of(runs, FEED_KEY)
    intervals = link_runs(runs, timeline).filter(start.isNotNull())
    intervals = intervals.withColumn("micros", micros_between(start, end))
    by_duration = timeline.derived(intervals, FEED_KEY, ["micros", "scrape_time"])
    return (
        with_lower_median(by_duration, intervals)
        .filter("2 * micros > 3 * median")
        .select(
            *FEED_KEY,
            start.alias("gap_start"),
            end.alias("gap_end"),
            (F.col("micros") / MICROS_PER_SECOND).alias("gap_seconds"),
            (F.col("median") / MICROS_PER_SECOND).alias("usual_seconds"),
        )
    )


def find_stale_feed_periods(payloads: DataFrame, min_payloads: int = 3) -> DataFrame:
    """Find streaks of at least `min_payloads` consecutive runs with the same response body.

    Bodies are compared by SHA-256 digest to avoid shuffling them.
    """
    timestamped = payloads.filter("scrape_time IS NOT NULL")
    digests = timestamped.select(
        "payload_id", *RUN_KEY, F.sha2("body", 256).alias("digest")
    )
    timeline = Timeline.of(timestamped, FEED_KEY)
    return (
        find_streaks(
            timeline, timeline.computed_once(deduplicate_payloads(digests)), ["digest"]
        )
        .filter(F.isnotnull("digest") & (F.col("row_count") >= min_payloads))
        .selectExpr(
            *FEED_KEY,
            "scrape_time AS first_time",
            "last_time",
            "row_count AS payload_count",
            "next_time IS NULL AS ongoing",
        )
    )


def profile_payload_keys(payloads: DataFrame) -> DataFrame:
    """Count records and distinct feeds per date, top-level key and JSON type."""
    allow_duplicate_keys(payloads.sparkSession)
    objects = parse_document(F.col("body")).try_cast("array<map<string, variant>>")
    fields = (
        payloads.filter("scrape_time IS NOT NULL")
        .select(*FEED_KEY, scrape_date(), F.explode(objects).alias("object"))
        .filter("object IS NOT NULL")
        .select(*FEED_KEY, "scrape_date", F.posexplode_outer("object"))
        .withColumns({"json_key": F.col("key"), "json_type": json_type(F.col("value"))})
    )
    # Count each object once, using its first field or, for an empty object, its null-key row.
    profile = materialize(
        fields.groupBy("scrape_date", "json_key", "json_type").agg(
            F.count("*").alias("record_count"),
            F.count_distinct("feed_id").alias("feed_count"),
            F.expr("count_if(coalesce(pos, 0) = 0)").alias("objects"),
        )
    )
    daily_totals = profile.groupBy("scrape_date").agg(F.sum("objects").alias("total"))
    return (
        profile.filter("json_key IS NOT NULL")
        .transform(splittable_join, daily_totals, ["scrape_date"])
        .withColumn("share", F.col("record_count") / F.col("total"))
        .drop("objects", "total")
    )


def scrape_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missed polls and outages relative to each feed's median polling interval."""
    return find_polling_gaps(read_table(spark, data_dir, SCRAPE_RUNS))


def frozen_feed_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods in which a feed repeatedly returned the same response."""
    return find_stale_feed_periods(read_table(spark, data_dir, PAYLOADS))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types in the raw payloads by day to detect schema drift."""
    return profile_payload_keys(read_payloads(spark, data_dir))
