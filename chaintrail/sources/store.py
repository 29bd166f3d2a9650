"""A Parquet table store with atomic multi-table commits.

    <root>/<table>/load=<commit>-<id>/    Parquet files of one write, optionally partitioned by date
    <root>/_commits/<commit>.json         manifest of the loads that make up each table

Every write goes to a new directory and becomes visible once a commit file references it. Nothing
is overwritten or deleted, so an interrupted job leaves the tables unchanged, retries start clean,
and readers see a consistent snapshot. Each root supports only one writer at a time.
"""

from __future__ import annotations

import bisect
import copy
import json
import logging
import uuid
from collections.abc import Collection, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from chaintrail.functions.times import scrape_date
from chaintrail.operators.joins import splittable_join, prune_by_batch_range
from chaintrail.operators.periods import Period
from chaintrail.sources.files import Folder
from chaintrail.sources.scratch import Scratch, new_folder
from chaintrail.tables import Table

logger = logging.getLogger(__name__)

COMMITS = "_commits"

# Compact a table's small loads once this many are below the size threshold, so frequent small
# commits don't slow down reads. Each tombstoned file adds `SMALL_LOAD_BYTES` to its load's
# threshold, so the cost of clearing tombstones is proportional to the deletes that created them.
MAX_SMALL_LOADS = 16
SMALL_LOAD_BYTES = 64 * 2**20

_CONCURRENT_WRITES = 8
_UNKNOWN_SIZE = -1


@dataclass
class Commit:
    """The contents of a commit file.

    Attributes:
        loads: each table's load directories and their sizes.
        retired: each load's tombstoned files, which a delete has rewritten.
        progress: the id of the last batch applied by each stream.
    """

    loads: dict[str, dict[str, int]] = field(default_factory=dict)
    retired: dict[str, list[str]] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)


def _commit_file(commit_number: int) -> str:
    return f"{COMMITS}/{commit_number:010d}.json"


def _has_hidden_date_partition(table: Table) -> bool:
    return table.dated and "scrape_date" not in table.types


def _reader(spark: SparkSession, table: Table) -> DataFrameReader:
    return spark.read.schema(
        table.ddl + (", scrape_date date" if _has_hidden_date_partition(table) else "")
    )


class TableStore:
    """The tables under one root, as of the latest commit when the store was opened."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self.commit_number = self._newest_commit_number()
        self.commit = Commit()
        if self.commit_number:
            commit_json = self.root.read_text(_commit_file(self.commit_number))
            self.commit = Commit(**json.loads(commit_json))

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written, even if it is empty."""
        return table.name in self.commit.loads

    def read(self, table: Table, date_filter: Column | None = None) -> DataFrame:
        """Read the table's committed rows, or an empty DataFrame if it was never written.

        For a date-partitioned table, a `date_filter` on `scrape_date` prunes partitions.
        """
        if not self.has(table):
            return table.empty(self.spark)
        df = self.read_loads(table, self.commit.loads[table.name])
        return (df if date_filter is None else df.filter(date_filter)).select(
            table.columns
        )

    def read_period(self, table: Table, batch: DataFrame | Period) -> DataFrame:
        """Read the table's committed rows within the `Period` of a batch."""
        if not self.has(table):
            return table.empty(self.spark)
        period = batch if isinstance(batch, Period) else Period.of(batch)
        return self.read(table, period.dates() if table.dated else None).filter(
            period.times()
        )

    def read_loads(self, table: Table, loads: Collection[str]) -> DataFrame:
        """Read committed rows from the given loads, adding `load` and the `file` path within it."""
        base_path = self.root.path(table.name)
        reader = _reader(self.spark, table).option("basePath", base_path)
        load_col, file_col = (
            F.regexp_extract("_metadata.file_path", ".*/(load=[^/]+)/(.*)", idx)
            for idx in (1, 2)
        )
        df = reader.parquet(*(f"{base_path}/{name}" for name in loads))
        df = df.withColumns({"load": load_col, "file": file_col})
        tombstones = [
            name for load in loads for name in self.commit.retired.get(load, [])
        ]
        return df.filter(~F.col("file").isin(tombstones)) if tombstones else df

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction and commit it on exit, unless the block raises."""
        with Scratch(self.spark) as scratch, ThreadPoolExecutor(
            _CONCURRENT_WRITES
        ) as pool:
            transaction = Transaction(self, scratch, pool)
            yield transaction
            commit = transaction.finish()
        if commit != self.commit:
            commit_number = self.commit_number + 1
            self.root.publish(
                _commit_file(commit_number), json.dumps(asdict(commit), indent=1)
            )
            self.commit_number, self.commit = commit_number, commit
            table_names = ", ".join(sorted(table.name for table in transaction.tables))
            logger.info(
                "commit %d at %s wrote %s", commit_number, self.root.uri, table_names
            )
            self._merge_small_loads(transaction.tables)

    def unused_folders(self) -> list[str]:
        """List the load directories that were replaced or never committed.

        They are safe to delete when no writer and no reader of an earlier commit is running.
        """
        return [
            self.root.path(f"{table}/{load}")
            for table, loads in self.commit.loads.items()
            for load in sorted(set(self.root.names_in(table)) - set(loads))
        ]

    def _merge_small_loads(self, tables: Collection[Table]) -> None:
        for table in tables:
            small_loads = [
                load
                for load, size in self.commit.loads[table.name].items()
                if size
                < SMALL_LOAD_BYTES * (1 + len(self.commit.retired.get(load, [])))
            ]
            if len(small_loads) >= MAX_SMALL_LOADS:
                df = self.read_loads(table, small_loads)
                df = df.hint("rebalance", *(["scrape_date"] if table.dated else []))
                with self.transaction() as transaction:
                    transaction.replace(table, df, small_loads)

    def _newest_commit_number(self) -> int:
        """Find the latest commit number by binary search, to avoid listing all commits.

        This relies on commits being numbered consecutively from 1.
        """

        def is_missing(commit_number: int) -> bool:
            return not self.root.exists(_commit_file(commit_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(range(1, upper_bound), True, key=is_missing)


class Transaction:
    """Staged changes to a store. Writes run concurrently and are not visible until committed."""

    def __init__(self, store: TableStore, scratch: Scratch, pool: ThreadPoolExecutor):
        self.store = store
        self.scratch = scratch
        self.tables: set[Table] = set()
        self._pool = pool
        self._commit = copy.deepcopy(store.commit)
        self._writes: list[Future[DataFrame]] = []
        self._reduced: set[Table] = set()

    def append(self, table: Table, df: DataFrame) -> Future[DataFrame]:
        """Append rows. The future resolves to the written rows, for use in dependent changes."""
        load = f"load={self.store.commit_number + 1:010d}-{uuid.uuid4().hex[:12]}"
        path = self.store.root.path(f"{table.name}/{load}")
        self.tables.add(table)
        self._commit.loads.setdefault(table.name, {})[load] = _UNKNOWN_SIZE
        write = inheritable_thread_target(self.store.spark)(self._write)
        self._writes.append(self._pool.submit(write, table, df, path))
        return self._writes[-1]

    def replace(
        self, table: Table, df: DataFrame, loads: Collection[str] | None = None
    ) -> Future[DataFrame]:
        """Replace the whole table, or only the given loads, with `df`."""
        current_loads = self._commit.loads.get(table.name, {})
        for load in list(current_loads) if loads is None else loads:
            del current_loads[load]
            self._commit.retired.pop(load, None)
        self._reduced.add(table)
        return self.append(table, df)

    def delete(self, table: Table, keys: DataFrame) -> None:
        """Delete the committed rows that match a row of `keys` on all of its columns.

        Only files containing matching rows are rewritten. A transaction may delete from each table
        once; rows appended in the same transaction are not affected.
        """
        if table in self._reduced:
            raise ValueError(
                f"this transaction has already removed rows from {table.name}"
            )
        self._reduced.add(table)
        if not self.store.has(table):
            return
        existing = self.store.read_loads(table, self.store.commit.loads[table.name])
        if table.dated and "scrape_time" in keys.columns:
            existing = existing.filter(Period.of(keys).dates())
        candidates = prune_by_batch_range(existing, keys, keys.columns)
        matched = splittable_join(candidates, keys, keys.columns, "left_semi")
        # Safe to collect: at most one row per file, and Spark already listed them to plan the scan.
        files = matched.select("load", "file").distinct().collect()
        for load, name in files:
            self._commit.retired.setdefault(load, []).append(name)
        if files:
            affected = existing.filter(F.col("file").isin([name for _, name in files]))
            self.append(
                table, splittable_join(affected, keys, keys.columns, "left_anti")
            )

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Insert rows, replacing any committed rows with the same key."""
        written = self.append(table, df).result()
        self.delete(table, written.select(*table.key))

    def record_progress(self, stream_id: str, batch_id: int) -> None:
        """Mark a stream's batch as applied, in the same commit as its rows."""
        self._commit.progress[stream_id] = batch_id

    def finish(self) -> Commit:
        """Wait for all writes, raising the first failure, and return the resulting `Commit`."""
        for future in self._writes:
            future.result()
        for table, sizes in self._commit.loads.items():
            new_loads = [load for load, size in sizes.items() if size == _UNKNOWN_SIZE]
            sizes.update(
                {load: self.store.root.size(f"{table}/{load}") for load in new_loads}
            )
        return self._commit

    def _write(self, table: Table, df: DataFrame, path: str) -> DataFrame:
        df = table.conform(df)
        partition_cols = ["scrape_date"] if table.dated else []
        if _has_hidden_date_partition(table):
            # Rebalance so that each task doesn't write a small file for every date.
            df = df.select("*", scrape_date()).hint("rebalance", *partition_cols)
        if sort_cols := [*partition_cols, *table.sort_by]:
            df = df.sortWithinPartitions(*sort_cols)
        df.write.parquet(path, partitionBy=partition_cols)
        return _reader(self.store.spark, table).parquet(path).select(table.columns)


def new_store(spark: SparkSession, label: str) -> TableStore:
    """Create an empty store on shared storage, for jobs run without an explicit root."""
    return TableStore(spark, new_folder(spark, label))
