"""Load already parsed runs from the staging tables.

Each loader updates its tables in one commit and records every input run, with a reason if the run
was skipped. Recorded runs are not reprocessed, so loads are idempotent.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintrail.operators.status import filter_by_runs
from chaintrail.operators.timeline import Timeline
from chaintrail.operators.validation import rejected_runs
from chaintrail.plans.writers import FEED_PROGRESS, TableWriter, create_tables
from chaintrail.sources.catalog import read_table, read_tables, union_stored_tables
from chaintrail.sources.store import TableStore, new_store
from chaintrail.tables import (
    CURRENCY,
    CURRENCY_STAGING,
    FEED_KEY,
    HISTORY,
    LATEST,
    LOG,
    RUN_KEY,
    SCRAPE_RUNS,
    SERIES_KEY,
    STATUS_STAGING,
    Table,
    build_column_types,
)

# `reason` is null for the runs that were applied.
CURRENCY_RUNS = Table(
    "currency_runs", build_column_types(*RUN_KEY, reason="string"), key=RUN_KEY
)
STATUS_RUNS = Table(
    "status_runs", build_column_types(*RUN_KEY, reason="string"), key=RUN_KEY
)
STALE = "stale"


def load_currencies(
    store: TableStore,
    staged: DataFrame,
    with_history: bool = True,
    load_time: datetime | None = None,
) -> None:
    """Upsert staged runs into `currency`, in time order, and append new versions to the history."""
    new_runs = (
        staged.select(*RUN_KEY)
        .distinct()
        .join(store.read(CURRENCY_RUNS), RUN_KEY, "left_anti")
    )
    classified_runs = new_runs.join(
        rejected_runs(staged, with_history), RUN_KEY, "left"
    )
    with store.transaction() as transaction:
        runs_future = transaction.append(CURRENCY_RUNS, classified_runs)
        series_timeline = Timeline.of(staged, SERIES_KEY)
        valid_df = filter_by_runs(staged, runs_future.result().filter("reason IS NULL"))
        TableWriter(transaction, load_time).apply_currencies(
            series_timeline, valid_df, with_history
        )


def load_status(
    store: TableStore,
    runs: DataFrame,
    staged: DataFrame,
    load_time: datetime | None = None,
) -> None:
    """Append the changes in staged runs to the log, and replace each loaded feed's latest rows.

    A run is skipped if it violates a constraint or is at or before its feed's high-water mark.
    """
    is_stale = F.col("scrape_time") <= F.col("applied_until")
    classified_runs = (
        runs.join(store.read(STATUS_RUNS), RUN_KEY, "left_anti")
        .join(rejected_runs(staged), RUN_KEY, "left")
        .join(store.read(FEED_PROGRESS), FEED_KEY, "left")
        .withColumn("reason", F.coalesce("reason", F.when(is_stale, STALE)))
    )
    with store.transaction() as transaction:
        runs_future = transaction.append(STATUS_RUNS, classified_runs)
        feed_timeline = Timeline.of(runs, FEED_KEY)
        accepted = runs_future.result().filter("reason IS NULL")
        writer = TableWriter(transaction, load_time)
        writer.apply_status(feed_timeline, accepted, staged)
        writer.advance(accepted)


def currency_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all staged currency runs into copies of the dimension and its history, and return both."""
    store = new_store(spark, "currency")
    tables = (CURRENCY, HISTORY)
    create_tables(store, read_tables(spark, data_dir, tables))
    load_currencies(store, read_table(spark, data_dir, CURRENCY_STAGING))
    return union_stored_tables(store, tables)


def currency_load_no_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension after loading all staged currency runs, allowing null attributes."""
    store = new_store(spark, "currency")
    create_tables(store, read_tables(spark, data_dir, [CURRENCY]))
    load_currencies(
        store, read_table(spark, data_dir, CURRENCY_STAGING), with_history=False
    )
    return store.read(CURRENCY)


def status_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all staged status runs into copies of the log and latest snapshot, and return both."""
    store = new_store(spark, "status")
    tables = (LOG, LATEST)
    create_tables(store, read_tables(spark, data_dir, tables))
    runs = read_table(spark, data_dir, SCRAPE_RUNS)
    load_status(store, runs, read_table(spark, data_dir, STATUS_STAGING))
    return union_stored_tables(store, tables)
