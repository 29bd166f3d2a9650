"""Load raw payloads into the four stored tables as one batch, daily increments or a full rebuild.

Payload bodies are archived in a separate commit before parsing. The tables, the ledger and the
quarantine are then updated atomically, so an interrupted job is safe to rerun.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintrail.functions.times import start_of_day
from chaintrail.operators.admission import (
    APPLIED_CONDITION,
    LoadOrder,
    classify_payloads,
    build_load_queue,
)
from chaintrail.operators.joins import splittable_join
from chaintrail.operators.parsing import parse_snapshots, explode_snapshots
from chaintrail.plans.writers import FEED_PROGRESS, TableWriter, create_tables
from chaintrail.sources.archive import archive_payloads, filter_new_payloads
from chaintrail.sources.catalog import (
    read_table,
    read_tables,
    spread,
    union_stored_tables,
)
from chaintrail.sources.scratch import Scratch
from chaintrail.sources.store import TableStore, new_store
from chaintrail.tables import (
    ATTRIBUTE_COLUMNS,
    CURRENCY,
    FEED_KEY,
    HISTORY,
    LATEST,
    LOG,
    METRIC_COLUMNS,
    PAYLOADS,
    RUN_KEY,
    SERIES_KEY,
    Table,
    build_column_types,
)

logger = logging.getLogger(__name__)

LEDGER = Table(
    "payload_ledger",
    build_column_types(
        "payload_id",
        *RUN_KEY,
        batch_date="date",
        outcome="string",
        rows_logged="bigint",
        reason="string",
    ),
    key=PAYLOADS.key,
    dated=True,
)
# Control totals per commit and landing date, used to skip completed dates without a ledger scan.
BATCH_TOTALS = Table(
    "batch_totals",
    build_column_types(batch_date="date", payloads="bigint", checksum="bigint"),
)
QUARANTINE = Table(
    "quarantine",
    build_column_types(*PAYLOADS.columns, reason="string"),
    key=PAYLOADS.key,
)

DEFAULT_DAYS_PER_COMMIT = 7
_MAX_ERRORS_SHOWN = 5


class BadPayloadError(ValueError):
    """A load that was told to fail on faulty payloads found one."""


@dataclass(frozen=True)
class LoadOptions:
    """Options for loading payloads.

    Attributes:
        with_history: maintain `currency_historical`. If False, names and algorithms may be null.
        on_error: 'skip' reports an invalid payload and continues; 'fail' raises and changes no table.
        load_time: the `db_update_time` of all written rows, instead of their `scrape_time`.
    """

    with_history: bool = True
    on_error: Literal["skip", "fail"] = "skip"
    load_time: datetime | None = None

    def __post_init__(self) -> None:
        if self.on_error not in ("skip", "fail"):
            raise ValueError(
                f"on_error must be 'skip' or 'fail', not {self.on_error!r}"
            )
        if self.load_time is not None and self.load_time.tzinfo is None:
            raise ValueError("load_time needs a time zone")


DEFAULT_OPTIONS = LoadOptions()


def apply_payloads(
    writer: TableWriter, payloads: DataFrame, order: LoadOrder, options: LoadOptions
) -> None:
    """Parse payloads once and write the same result as loading them sequentially in `order`."""
    scratch = writer.transaction.scratch
    queue = build_load_queue(payloads, order)
    snapshots = parse_snapshots(spread(payloads), options.with_history)
    snapshots = queue.computed_once(snapshots, scratch.save)
    classified = scratch.save(
        classify_payloads(queue, snapshots, writer.stored(FEED_PROGRESS))
    )

    invalid_df = classified.filter("reason IS NOT NULL")
    if options.on_error == "fail":
        _raise_on_bad_payloads(invalid_df)

    applied = classified.filter(APPLIED_CONDITION)
    loaded = classified.filter("outcome = 'loaded'")
    log_future = None
    if writer.must_write(LATEST, loaded):
        status = explode_snapshots(loaded, METRIC_COLUMNS)
        log_future = writer.apply_status(
            queue.derived(loaded, FEED_KEY), loaded, status
        )
    if writer.must_write(CURRENCY, applied):
        writer.advance(applied)
        currencies = explode_snapshots(applied, ATTRIBUTE_COLUMNS)
        writer.apply_currencies(
            queue.derived(currencies, SERIES_KEY), currencies, options.with_history
        )
    if not (options.with_history or writer.transaction.store.has(HISTORY)):
        writer.add(HISTORY, HISTORY.empty(classified.sparkSession))
    if writer.must_write(QUARANTINE, invalid_df):
        writer.add(QUARANTINE, invalid_df)
    writer.add(BATCH_TOTALS, _batch_totals(classified))
    changes = log_future.result() if log_future else LOG.empty(classified.sparkSession)
    writer.add(LEDGER, _build_ledger_entries(classified, changes))


def _batch_totals(payloads: DataFrame) -> DataFrame:
    return payloads.groupBy(F.expr("CAST(landed_at AS date) AS batch_date")).agg(
        F.expr("count(*) AS payloads"),
        F.expr("bit_xor(xxhash64(payload_id)) AS checksum"),
    )


def _build_ledger_entries(classified: DataFrame, changes: DataFrame) -> DataFrame:
    counts = changes.groupBy(*RUN_KEY).count().withColumn("outcome", F.lit("loaded"))
    return splittable_join(
        classified, counts, [*RUN_KEY, "outcome"], "left"
    ).withColumns(
        {
            "rows_logged": F.coalesce("count", F.lit(0)),
            "reason": F.coalesce(
                F.concat(F.lit("scrape_time: "), "staleness"), "reason"
            ),
        }
    )


def _raise_on_bad_payloads(invalid_df: DataFrame) -> None:
    if (
        errors := invalid_df.select("payload_id", "reason")
        .orderBy("payload_id")
        .take(_MAX_ERRORS_SHOWN)
    ):
        details = "; ".join(
            f"payload {row.payload_id} ({row.reason})" for row in errors
        )
        raise BadPayloadError(
            f"{invalid_df.count()} faulty payloads, starting with {details}"
        )


def load_payloads(
    store: TableStore,
    payloads: DataFrame,
    options: LoadOptions = DEFAULT_OPTIONS,
    order: LoadOrder = LoadOrder.SCRAPE_TIME,
) -> None:
    """Archive and load the payloads that are not yet in the ledger."""
    with Scratch(store.spark) as scratch:
        pending = filter_new_payloads(store, LEDGER, payloads, scratch)
        if store.has(LEDGER) and pending.isEmpty():
            logger.info("no new payloads")
            return
        archive_payloads(store, pending)
        with store.transaction() as transaction:
            apply_payloads(
                TableWriter(transaction, options.load_time), pending, order, options
            )


def find_pending_batches(store: TableStore, payloads: DataFrame) -> DataFrame:
    """Return the payloads for landing dates whose count or checksum differs from the ledger's."""
    if not store.has(BATCH_TOTALS):
        return payloads
    commits_by_date = store.read(BATCH_TOTALS).groupBy("batch_date")
    recorded_totals = commits_by_date.agg(F.sum("payloads"), F.bit_xor("checksum"))
    mismatched = _batch_totals(payloads).subtract(recorded_totals)
    return _filter_by_landing_dates(
        payloads, sorted(row.batch_date for row in mismatched.collect())
    )


def _filter_by_landing_dates(payloads: DataFrame, dates: list[date]) -> DataFrame:
    if not dates:
        return payloads.limit(0)
    landed_at = F.col("landed_at")
    start = start_of_day(F.lit(dates[0]))
    end = start_of_day(F.lit(dates[-1] + timedelta(days=1)))
    in_range = payloads.filter((landed_at >= start) & (landed_at < end))
    return in_range.filter(landed_at.cast("date").isin(dates))


def load_landed_batches(
    store: TableStore,
    payloads: DataFrame,
    options: LoadOptions = DEFAULT_OPTIONS,
    days_per_commit: int = DEFAULT_DAYS_PER_COMMIT,
) -> list[date]:
    """Load pending batches, one per landing date, oldest first, and return their dates.

    A job with a backlog commits up to `days_per_commit` batches together. This affects how much work
    a failure can lose, but not the result: each payload is still classified within its own batch.
    """
    if days_per_commit < 1:
        raise ValueError("days_per_commit must be at least 1")
    candidates = find_pending_batches(store, payloads)
    pending = candidates.join(
        store.read_period(LEDGER, candidates), "payload_id", "left_anti"
    )
    dates = sorted(
        row[0] for row in pending.selectExpr("date(landed_at)").distinct().collect()
    )
    for start in range(0, len(dates), days_per_commit):
        chunk = dates[start : start + days_per_commit]
        logger.info(
            "loading the payloads that landed from %s to %s", chunk[0], chunk[-1]
        )
        load_payloads(
            store,
            _filter_by_landing_dates(payloads, chunk),
            options,
            LoadOrder.LANDING_DATE,
        )
    return dates


def rebuild_tables(
    store: TableStore, archive: DataFrame, options: LoadOptions = DEFAULT_OPTIONS
) -> None:
    """Rebuild the tables from the archive in scrape-time order, including late-arriving payloads.

    Rows that did not come from the archive, such as a store's seed data, are dropped.
    Readers see the previous tables until the single commit at the end.
    """
    with store.transaction() as transaction:
        writer = TableWriter(transaction, options.load_time, afresh=True)
        apply_payloads(writer, archive, LoadOrder.SCRAPE_TIME, options)


def ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all payloads into a copy of the four stored tables and return their union."""
    store = new_store(spark, "ingest")
    create_tables(store, read_tables(spark, data_dir))
    load_payloads(store, read_table(spark, data_dir, PAYLOADS))
    return union_stored_tables(store)


def ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load payloads into empty tables by landing date and return each payload's outcome."""
    store = new_store(spark, "incremental")
    load_landed_batches(store, read_table(spark, data_dir, PAYLOADS))
    return store.read(LEDGER).drop("reason")


def archive_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four tables from the raw payloads alone and return their union."""
    store = new_store(spark, "rebuild")
    rebuild_tables(store, read_table(spark, data_dir, PAYLOADS))
    return union_stored_tables(store)
