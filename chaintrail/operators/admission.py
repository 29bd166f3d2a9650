"""Classify incoming payloads and rows to determine which ones to load."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintrail.operators.joins import splittable_join
from chaintrail.operators.timeline import Timeline, max_before
from chaintrail.tables import FEED_KEY

APPLIED_CONDITION = "outcome IN ('loaded', 'currencies_only')"


class LoadOrder(Enum):
    """The order in which the loaders process a feed's payloads."""

    SCRAPE_TIME = ("scrape_time", "payload_id")
    LANDING_DATE = ("batch_date", "scrape_time", "payload_id")
    LANDING_TIME = ("landed_at", "payload_id")
    # Break ties by scrape time: files often share a modification time, and ids are unordered hashes.
    FILE_TIME = ("landed_at", "scrape_time", "payload_id")


def _with_batch_date(payloads: DataFrame) -> DataFrame:
    return payloads.withColumn("batch_date", F.col("landed_at").cast("date"))


def build_load_queue(payloads: DataFrame, order: LoadOrder) -> Timeline:
    """Build a timeline of each feed's payloads in the given load order."""
    return Timeline.of(_with_batch_date(payloads), FEED_KEY, order.value)


def classify_payloads(
    queue: Timeline, snapshots: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Add the `outcome` that each parsed payload would have if payloads were loaded sequentially.

    The first match applies: 'no_time', 'rejected' (invalid currencies), 'stale' (no newer than an
    applied payload of its feed), 'currencies_only' (invalid metrics), then 'loaded'. A stale
    payload's `staleness` is 'replayed' or 'late'. `watermarks` holds each feed's high watermark
    from earlier loads in `applied_until`.

    No iteration is needed: a stale payload never advances its feed's watermark, so the watermark
    is the running maximum scrape time over all payloads with valid currencies.
    """
    time = F.col("scrape_time")
    watermark = F.col("newest")
    is_valid = F.col("currency_ok")
    outcome = (
        F.when(time.isNull(), "no_time")
        .when(~is_valid, "rejected")
        .when(time <= watermark, "stale")
        .when(~F.col("status_ok"), "currencies_only")
        .otherwise("loaded")
    )
    staleness = F.when(time == watermark, "replayed").when(time < watermark, "late")
    return (
        queue.scan(
            _with_batch_date(snapshots), newest=max_before(F.when(is_valid, time))
        )
        .transform(splittable_join, watermarks, FEED_KEY, "left")
        .withColumn("newest", F.greatest(watermark, "applied_until"))
        .withColumns({"outcome": outcome, "staleness": F.when(is_valid, staleness)})
        .select(*snapshots.columns, "batch_date", "outcome", "staleness")
    )


def with_late_flag(runs: DataFrame) -> DataFrame:
    """Add `late`: whether a run of the same feed was scraped later but landed strictly earlier."""
    time = F.col("scrape_time")
    landing_timeline = Timeline.of(runs, FEED_KEY, ["landed_at", "scrape_time"])
    is_late = F.coalesce(F.col("newest") > time, F.lit(False))
    return landing_timeline.scan(runs, newest=max_before(time)).select(
        *runs.columns, is_late.alias("late")
    )
