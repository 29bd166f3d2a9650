"""Streaming change log and latest snapshot tables whose contents are independent of arrival order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chaintrail.operators.joins import splittable_join
from chaintrail.operators.parsing import (
    deduplicate_payloads,
    parse_snapshots,
    select_parsed,
    explode_snapshots,
)
from chaintrail.operators.status import (
    build_change_log,
    first_runs,
    latest_runs,
    link_runs,
    links_affected_by,
    filter_by_runs,
)
from chaintrail.sources.catalog import spread, stream_table
from chaintrail.sources.store import Transaction
from chaintrail.streaming.sink import StoreSink, run_to_completion
from chaintrail.tables import (
    FEED_KEY,
    LOG,
    METRIC_COLUMNS,
    PAYLOADS,
    READING_KEY,
    RUN_KEY,
    SERIES_KEY,
    Table,
    build_column_types,
)

_SNAPSHOT_KEY = ["payload_id", *RUN_KEY]
_RECORD_SCHEMA = Table("record", build_column_types("symbol", *METRIC_COLUMNS))

# Valid snapshots are stored in full because a late arrival must be compared with adjacent ones.
SNAPSHOTS = Table(
    "status_snapshots",
    build_column_types(*_SNAPSHOT_KEY, records=f"array<struct<{_RECORD_SCHEMA.ddl}>>"),
    key=PAYLOADS.key,
    dated=True,
)
# High watermark per feed: its latest run, the only stored one needed to process in-order data.
LOG_WATERMARKS = Table("logged_until", build_column_types(*RUN_KEY), key=FEED_KEY)
LIVE_LOG = Table(
    "live_status_log",
    build_column_types(*READING_KEY, *METRIC_COLUMNS),
    key=READING_KEY,
    sort_by=LOG.sort_by,
    dated=True,
)

# Each feed's latest snapshot is tracked separately, as an empty one has no rows in LIVE_LATEST.
LATEST_SNAPSHOTS = Table(
    "newest_snapshots", build_column_types(*_SNAPSHOT_KEY), key=FEED_KEY
)
LIVE_LATEST = Table(
    "live_status_latest",
    build_column_types(*SERIES_KEY, "payload_id", "scrape_time", *METRIC_COLUMNS),
    key=SERIES_KEY,
)
TABLES = (SNAPSHOTS, LOG_WATERMARKS, LIVE_LOG, LATEST_SNAPSHOTS, LIVE_LATEST)


def _parse_valid_snapshots(batch: DataFrame) -> DataFrame:
    records = F.transform("records", lambda record: record.dropFields("name", "algo"))
    parsed = parse_snapshots(spread(batch.filter("scrape_time IS NOT NULL")))
    return select_parsed(
        parsed, F.col("status_ok"), *_SNAPSHOT_KEY, records.alias("records")
    )


def _read_surrounding_runs(transaction: Transaction, feeds: DataFrame) -> DataFrame:
    """Read each given feed's stored runs from `earliest` onwards, plus the preceding run."""

    def read_runs(date_filter: Column, target_feeds: DataFrame) -> DataFrame:
        stored_runs = transaction.store.read(SNAPSHOTS, date_filter).select(*RUN_KEY)
        return transaction.scratch.save(
            splittable_join(stored_runs, target_feeds, FEED_KEY)
        )

    cutoff_day = feeds.selectExpr("unix_date(date(min(earliest))) - 1").first()[0]
    is_recent = F.col("scrape_date") >= F.date_from_unix_date(F.lit(cutoff_day))
    runs = read_runs(is_recent, feeds)
    # Scan older partitions only for feeds with no preceding run within the one-day lookback.
    feeds_with_gaps = splittable_join(
        feeds, runs.filter("scrape_time < earliest"), FEED_KEY, "left_anti"
    )
    if not feeds_with_gaps.isEmpty():
        runs = runs.union(read_runs(~is_recent, feeds_with_gaps))
    subsequent_runs = runs.filter("scrape_time >= earliest").select(*RUN_KEY)
    return subsequent_runs.union(latest_runs(runs.filter("scrape_time < earliest")))


def _recompute_log_rows(transaction: Transaction, batch: DataFrame) -> None:
    """Recompute the change log rows for the batch's runs and their immediate successors."""
    store = transaction.store
    save = transaction.scratch.save
    new_snapshots = transaction.append(
        SNAPSHOTS, _parse_valid_snapshots(batch)
    ).result()
    watermarks = store.read(LOG_WATERMARKS)
    transaction.replace(
        LOG_WATERMARKS, latest_runs(new_snapshots.select(*RUN_KEY).union(watermarks))
    )

    earliest_runs = first_runs(new_snapshots).withColumnRenamed(
        "scrape_time", "earliest"
    )
    feeds = splittable_join(earliest_runs, watermarks, FEED_KEY)
    runs = new_snapshots.select(*RUN_KEY).union(
        feeds.filter("earliest > scrape_time").select(*RUN_KEY)
    )
    late_feeds = feeds.filter("earliest <= scrape_time").drop("scrape_time")
    if has_late_data := not late_feeds.isEmpty():
        runs = runs.union(_read_surrounding_runs(transaction, late_feeds))
    affected_links = save(
        links_affected_by(link_runs(runs.distinct(), save=save), new_snapshots)
    )

    required_runs = affected_links.selectExpr(
        *FEED_KEY, "explode(array(scrape_time, previous_time)) AS scrape_time"
    )
    snapshots = new_snapshots.union(
        filter_by_runs(store.read_period(SNAPSHOTS, required_runs), required_runs)
    )
    readings = explode_snapshots(deduplicate_payloads(snapshots), METRIC_COLUMNS)
    transaction.append(LIVE_LOG, build_change_log(readings, affected_links))
    if has_late_data:
        transaction.delete(LIVE_LOG, affected_links.select(*RUN_KEY))


def _replace_latest(transaction: Transaction, batch: DataFrame) -> None:
    """Replace a feed's rows if the batch has a newer snapshot. The lowest payload ID breaks ties."""
    new_snapshots = transaction.scratch.save(_parse_valid_snapshots(batch))
    candidates = new_snapshots.select(*_SNAPSHOT_KEY).union(
        transaction.store.read(LATEST_SNAPSHOTS)
    )
    sort_key = F.struct("scrape_time", F.bitwise_not("payload_id"), "payload_id")
    latest_per_feed = (
        candidates.groupBy(*FEED_KEY)
        .agg(F.max(sort_key).alias("best"))
        .select(*FEED_KEY, "best.*")
    )
    latest_keys = transaction.replace(LATEST_SNAPSHOTS, latest_per_feed).result()

    snapshot_updates = new_snapshots.join(
        latest_keys, "payload_id", "left_semi"
    ).dropDuplicates(FEED_KEY)
    transaction.append(
        LIVE_LATEST,
        explode_snapshots(snapshot_updates, METRIC_COLUMNS, ids=_SNAPSHOT_KEY),
    )
    transaction.delete(LIVE_LATEST, snapshot_updates.select(*FEED_KEY))


def start_status_log(payloads: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Maintain a change log that applies late-arriving snapshots in event-time order.

    A late snapshot can add or retract log rows of the following snapshot. If a run has multiple
    payloads, the one with the lowest ID is used.
    """
    return sink.start(payloads, _recompute_log_rows)


def start_latest_snapshot(payloads: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Maintain each feed's latest valid snapshot. Older or invalid payloads never overwrite it."""
    return sink.start(payloads, _replace_latest)


def stream_status_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all payloads and return the change log, corrected for late arrivals."""
    payloads = stream_table(spark, data_dir, PAYLOADS)
    return run_to_completion(spark, partial(start_status_log, payloads)).read(LIVE_LOG)


def stream_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all payloads and return each feed's latest valid snapshot."""
    payloads = stream_table(spark, data_dir, PAYLOADS)
    return run_to_completion(spark, partial(start_latest_snapshot, payloads)).read(
        LIVE_LATEST
    )
