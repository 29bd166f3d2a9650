"""Monitor feed health, uptime and duplicate deliveries as payloads and runs land.

Late data is never dropped, so the aggregations have no watermark. Their state is one small row per
feed and period, regardless of the number of payloads.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chaintrail.functions.documents import allow_duplicate_keys, parse_document
from chaintrail.functions.times import (
    MICROS_PER_SECOND,
    hours_interval,
    micros_between,
    scrape_date,
)
from chaintrail.operators.joins import splittable_join
from chaintrail.sources.catalog import stream_table
from chaintrail.sources.store import TableStore, Transaction
from chaintrail.streaming.sink import StoreSink, run_to_completion
from chaintrail.tables import (
    FEED_KEY,
    PAYLOADS,
    RUN_KEY,
    SCRAPE_RUNS,
    Table,
    build_column_types,
)

HEALTH_WINDOW = "6 hours"
LATE_AFTER_SECONDS = 3_600
# Must be at least a day, so that runs on the same date always belong to the same session.
SESSION_GAP_HOURS = 25

FEED_HEALTH = Table(
    "feed_health",
    build_column_types(
        *FEED_KEY,
        window_start="timestamp_ntz",
        payload_count="bigint",
        unreadable_count="bigint",
        empty_count="bigint",
        late_count="bigint",
        max_delay_seconds="double",
    ),
    key=[*FEED_KEY, "window_start"],
)
DAILY_UPTIME = Table(
    "daily_uptime",
    build_column_types(
        *FEED_KEY,
        "scrape_date",
        first_time="timestamp_ntz",
        last_time="timestamp_ntz",
        run_count="bigint",
    ),
    key=[*FEED_KEY, "scrape_date"],
)

# Store bodies separately from their delivery counts, so a redelivery never rewrites a body.
_DEDUP_KEY = [*RUN_KEY, "digest"]
BODIES = Table(
    "distinct_bodies",
    build_column_types(*RUN_KEY, "body", digest="string"),
    key=_DEDUP_KEY,
)
DELIVERIES = Table(
    "deliveries",
    build_column_types(
        *RUN_KEY, "landed_at", "payload_id", digest="string", delivery_count="bigint"
    ),
    key=_DEDUP_KEY,
)
TABLES = (FEED_HEALTH, DAILY_UPTIME, BODIES, DELIVERIES)


def start_feed_health(payloads: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Count each feed's received, unreadable, empty and late payloads per landing window."""
    allow_duplicate_keys(payloads.sparkSession)
    elements = F.array_size(parse_document(F.col("body")).try_cast("array<variant>"))
    delay = micros_between(F.col("scrape_time"), F.col("landed_at")) / MICROS_PER_SECOND
    health_metrics = (
        payloads.select(
            *FEED_KEY, "landed_at", elements.alias("elements"), delay.alias("delay")
        )
        .groupBy(*FEED_KEY, F.window("landed_at", HEALTH_WINDOW))
        .agg(
            F.count("*").alias("payload_count"),
            F.count_if(F.isnull("elements")).alias("unreadable_count"),
            F.count_if(F.col("elements") == 0).alias("empty_count"),
            F.count_if(F.col("delay") > LATE_AFTER_SECONDS).alias("late_count"),
            F.max("delay").alias("max_delay_seconds"),
        )
        .withColumn("window_start", F.col("window.start"))
    )
    return sink.start(
        health_metrics, lambda transaction, df: transaction.upsert(FEED_HEALTH, df)
    )


def start_uptime(runs: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Track each feed's first run, last run and run count per day, for later sessionization.

    A session window would shuffle a whole feed into one task and rewrite all sessions every batch.
    """
    daily_uptime = runs.groupBy(*FEED_KEY, scrape_date()).agg(
        F.min("scrape_time").alias("first_time"),
        F.max("scrape_time").alias("last_time"),
        F.count("*").alias("run_count"),
    )
    return sink.start(
        daily_uptime, lambda transaction, df: transaction.upsert(DAILY_UPTIME, df)
    )


def uptime_sessions(store: TableStore) -> DataFrame:
    """Return each feed's sessions of continuous scraping, including sessions still open."""
    window = Window.partitionBy(*FEED_KEY).orderBy("scrape_date")
    is_new_session = F.col("first_time") > F.lag("last_time").over(
        window
    ) + hours_interval(SESSION_GAP_HOURS)
    return (
        store.read(DAILY_UPTIME)
        .withColumn("session", F.count_if(is_new_session).over(window))
        .groupBy(*FEED_KEY, "session")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("run_count").alias("run_count"),
        )
        .drop("session")
    )


def _merge_deliveries(deliveries: DataFrame) -> DataFrame:
    first_delivery = F.min(F.struct("landed_at", "payload_id")).alias("first")
    return (
        deliveries.groupBy(*_DEDUP_KEY)
        .agg(first_delivery, F.sum("delivery_count").alias("delivery_count"))
        .select(*_DEDUP_KEY, "first.*", "delivery_count")
    )


def _deduplicate_deliveries(transaction: Transaction, batch: DataFrame) -> None:
    digest = F.coalesce(F.sha2("body", 256), F.lit("no body"))
    batch = batch.withColumns({"digest": digest, "delivery_count": F.lit(1)})
    incoming = transaction.scratch.save(_merge_deliveries(batch))
    existing = transaction.store.read_period(DELIVERIES, incoming)

    new_deliveries = incoming.join(existing, _DEDUP_KEY, "left_anti")
    transaction.append(BODIES, batch.join(new_deliveries, "payload_id", "left_semi"))
    prior_deliveries = existing.join(incoming, _DEDUP_KEY, "left_semi")
    transaction.upsert(
        DELIVERIES, _merge_deliveries(incoming.unionByName(prior_deliveries))
    )


def start_dedupe(payloads: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Deduplicate bodies per feed and scrape time, and count the deliveries of each.

    Duplicates are detected by SHA-256 digest, no matter how far apart they arrive.
    """
    return sink.start(
        payloads.filter("scrape_time IS NOT NULL"), _deduplicate_deliveries
    )


def distinct_deliveries(store: TableStore) -> DataFrame:
    """Return the first delivery and delivery count of each distinct payload.

    `conflicting` is true if the run has more than one distinct body.
    """
    deliveries = store.read(DELIVERIES)
    conflicts = deliveries.groupBy(*RUN_KEY).agg(
        (F.count("*") > 1).alias("conflicting")
    )
    return splittable_join(deliveries, conflicts, RUN_KEY).select(
        "payload_id", *RUN_KEY, "landed_at", "delivery_count", "conflicting"
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all payloads and return each feed's health metrics per six-hour window."""
    payloads = stream_table(spark, data_dir, PAYLOADS)
    return run_to_completion(spark, partial(start_feed_health, payloads)).read(
        FEED_HEALTH
    )


def stream_uptime_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all runs and return each feed's uptime sessions."""
    runs = stream_table(spark, data_dir, SCRAPE_RUNS)
    return uptime_sessions(run_to_completion(spark, partial(start_uptime, runs)))


def stream_payload_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all payloads and return the distinct ones with their delivery counts."""
    payloads = stream_table(spark, data_dir, PAYLOADS)
    return distinct_deliveries(
        run_to_completion(spark, partial(start_dedupe, payloads))
    )
