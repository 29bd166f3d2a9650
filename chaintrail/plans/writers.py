"""Write operations shared by all loaders: creating tables and applying accepted runs."""

from __future__ import annotations

from concurrent.futures import Future
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintrail.functions.times import as_instant
from chaintrail.operators.currency import (
    get_first_seen_versions,
    new_versions,
    upsert_snapshots,
)
from chaintrail.operators.status import (
    build_change_log,
    latest_runs,
    link_runs,
    replace_feeds,
    filter_by_runs,
)
from chaintrail.operators.timeline import Timeline
from chaintrail.sources.catalog import Tables
from chaintrail.sources.store import TableStore, Transaction
from chaintrail.tables import (
    CURRENCY,
    FEED_KEY,
    HISTORY,
    LATEST,
    LOG,
    RUN_KEY,
    Table,
    build_column_types,
)

# Per-feed high watermark. It avoids scanning the log on each load and covers runs that write no
# log rows, such as empty runs, so that they are not applied twice.
FEED_PROGRESS = Table(
    "feed_progress",
    build_column_types(*FEED_KEY, applied_until="timestamp_ntz"),
    key=FEED_KEY,
)


def update_time(load_time: datetime | None = None) -> Column:
    """Return the `db_update_time` expression for written rows.

    Defaults to each row's `scrape_time`, which keeps loads deterministic.
    """
    return as_instant(F.col("scrape_time")) if load_time is None else F.lit(load_time)


def with_update_time(df: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Add the `db_update_time` column."""
    return df.withColumn("db_update_time", update_time(load_time))


def create_tables(store: TableStore, initial_data: Tables) -> None:
    """Create any tables missing from the store, seeded from `initial_data`."""
    missing = {table: df for table, df in initial_data.items() if not store.has(table)}
    with store.transaction() as transaction:
        for table, df in missing.items():
            transaction.replace(table, df)
        if run_dfs := [
            missing[table].select(*RUN_KEY)
            for table in (LOG, LATEST)
            if table in missing
        ]:
            TableWriter(transaction).advance(reduce(DataFrame.union, run_dfs))


@dataclass(frozen=True)
class TableWriter:
    """Applies accepted runs to the stored tables within one transaction.

    Set `afresh` for a full refresh, which overwrites the committed rows without reading them.
    """

    transaction: Transaction
    load_time: datetime | None = None
    afresh: bool = False

    def apply_currencies(
        self, series_timeline: Timeline, snapshots: DataFrame, with_history: bool
    ) -> None:
        """Upsert the currency dimension and optionally append new versions to the history table."""
        unseen_versions = new_versions(
            self.stored(HISTORY), get_first_seen_versions(snapshots)
        )
        if with_history and self.must_write(HISTORY, unseen_versions):
            self.add(HISTORY, with_update_time(unseen_versions, self.load_time))
        merged = upsert_snapshots(series_timeline, self.stored(CURRENCY), snapshots)
        if self.must_write(CURRENCY, merged.filter("scrape_time IS NOT NULL")):
            existing_update_time = F.when(
                F.isnull("scrape_time"), F.col("db_update_time")
            )
            db_update_time = existing_update_time.otherwise(update_time(self.load_time))
            self.transaction.replace(
                CURRENCY, merged.withColumn("db_update_time", db_update_time)
            )

    def apply_status(
        self, feed_timeline: Timeline, runs: DataFrame, readings: DataFrame
    ) -> Future[DataFrame]:
        """Append changes to the log and replace the latest rows.

        Returns a future for the rows appended to the log.
        """
        links = link_runs(runs, feed_timeline, self.transaction.scratch.save)
        changes = build_change_log(readings, links, self.stored(LATEST))
        write_future = self.add(LOG, with_update_time(changes, self.load_time))
        self.replace_latest(readings, latest_runs(runs))
        return write_future

    def replace_latest(self, readings: DataFrame, runs: DataFrame) -> None:
        """Replace each feed's latest rows with those of its one run in `runs`, even if empty."""
        snapshot = with_update_time(filter_by_runs(readings, runs), self.load_time)
        self.transaction.replace(
            LATEST, replace_feeds(self.stored(LATEST), snapshot, runs)
        )

    def advance(self, runs: DataFrame) -> None:
        """Advance each feed's high watermark to its latest run in `runs`."""
        run_times = runs.select(*FEED_KEY, F.col("scrape_time").alias("applied_until"))
        high_watermark = F.max("applied_until").alias("applied_until")
        progress = (
            run_times.union(self.stored(FEED_PROGRESS))
            .groupBy(*FEED_KEY)
            .agg(high_watermark)
        )
        self.transaction.replace(FEED_PROGRESS, progress)

    def must_write(self, table: Table, changes: DataFrame) -> bool:
        """Return whether this is a full refresh, the table is missing, or there are changes."""
        return (
            self.afresh
            or not self.transaction.store.has(table)
            or not changes.isEmpty()
        )

    def stored(self, table: Table) -> DataFrame:
        """Return the table's committed rows, or an empty DataFrame on a full refresh."""
        store = self.transaction.store
        return table.empty(store.spark) if self.afresh else store.read(table)

    def add(self, table: Table, df: DataFrame) -> Future[DataFrame]:
        """Append `df` to the table, or overwrite the table on a full refresh."""
        write = self.transaction.replace if self.afresh else self.transaction.append
        return write(table, df)
