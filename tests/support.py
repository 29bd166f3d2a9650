"""Test helpers for building small datasets and comparing results."""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from chaintrail.plans.ingest import LEDGER
from chaintrail.sources.files import Folder
from chaintrail.sources.store import TableStore
from chaintrail.tables import INCOMING_TABLES, LOG, STORED_TABLES, Table

START = datetime(2024, 3, 9)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(38,0)": pa.decimal128(38, 0),
    "decimal(38,8)": pa.decimal128(38, 8),
    "decimal(38,18)": pa.decimal128(38, 18),
}


def time_at(hours: float = 0, micros: int = 0) -> datetime:
    return START + timedelta(hours=hours, microseconds=micros)


def instant(timestamp: datetime) -> datetime:
    return timestamp.replace(tzinfo=UTC)


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from dicts. Missing columns are null, and decimals may be strings."""
    rows = list(rows)

    def build_column(name: str, data_type: str) -> pa.Array:
        values = [row.get(name) for row in rows]
        if data_type.startswith("decimal"):
            values = [None if value is None else Decimal(value) for value in values]
        return pa.array(values, ARROW_TYPES[data_type])

    return pa.table(
        {name: build_column(name, data_type) for name, data_type in table.types.items()}
    )


def make_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write_tables(
    data_dir: Path, rows_by_table: Mapping[Table, Iterable[Mapping]]
) -> str:
    """Write all tables as Parquet and return the directory. Unspecified tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for table in (*INCOMING_TABLES, *STORED_TABLES):
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def read_table_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def make_series_log(
    spark: SparkSession, metric: str, values: Iterable, step_hours: float = 1
):
    """Build a status log for one series with the given `metric` values at regular intervals."""
    rows = (
        {
            "feed_id": 1,
            "symbol": "A",
            "scrape_time": time_at(n * step_hours),
            metric: value,
        }
        for n, value in enumerate(values)
    )
    return make_df(spark, LOG, rows)


def make_coin_record(symbol: str | None = "A", **fields) -> dict:
    """Build a payload record with valid defaults, overridden by `fields`."""
    return {
        "symbol": symbol,
        "name": "Acoin",
        "algo": "x",
        "currentBlocks": "1",
        "difficulty": "1.5",
        "reward": "50",
        "networkhashrate": "7",
        "avgHash": 0,
    } | fields


def payload(
    payload_id: int, hour: float | None, body, feed_id: int = 1, landed=None
) -> dict:
    """Build a payload row, serializing the body as JSON unless it is a string or None."""
    return {
        "payload_id": payload_id,
        "feed_id": feed_id,
        "scrape_time": None if hour is None else time_at(hour),
        "landed_at": time_at(landed if landed is not None else hour or 0),
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    }


def collect_rows(result: DataFrame | pa.Table | Iterable[Mapping]) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    rows = result.to_pylist() if isinstance(result, pa.Table) else result
    return [{name: _to_utc(value) for name, value in row.items()} for row in rows]


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Collect the columns as sorted tuples, or as sorted scalars for a single column."""
    rows = sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))),
        key=_row_sort_key,
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, allowing a tolerance only for floats."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    assert {frozenset(row) for row in actual} == {frozenset(row) for row in expected}
    columns = list(actual[0]) if actual else []
    columns.sort(key=lambda name: any(isinstance(row[name], float) for row in actual))
    sorted_actual, sorted_expected = (
        sorted(
            (tuple(row[name] for name in columns) for row in rows), key=_row_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(sorted_actual, sorted_expected, strict=False):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{columns}\n   got {actual_row}\nwanted {expected_row}"
    assert len(sorted_actual) == len(sorted_expected)


def reopen_store(store: TableStore) -> TableStore:
    """Reopen the store from its persisted state, as a new process would."""
    return TableStore(store.spark, store.root.uri)


def assert_store_equals(store: TableStore, reference) -> None:
    """Assert that the stored tables and the ledger match the sequential reference loader."""
    for table in STORED_TABLES:
        assert_same_rows(store.read(table), reference.tables[table.name])
    ledger = collect_sorted_values(
        store.read(LEDGER), "payload_id", "outcome", "rows_logged"
    )
    assert ledger == sorted(reference.ledger)


@contextmanager
def stopped_at_commit(number: int, after: bool = False) -> Iterator[None]:
    """Simulate a crash just before or after the `number`th commit and expect the block to raise."""
    original_publish = Folder.publish
    commit_counter = itertools.count(1)

    def publish_with_failure(folder: Folder, name: str, text: str) -> None:
        should_fail = next(commit_counter) == number
        if after or not should_fail:
            original_publish(folder, name, text)
        if should_fail:
            raise RuntimeError("simulated stop")

    with patch.object(Folder, "publish", publish_with_failure), pytest.raises(
        Exception, match="simulated"
    ):
        yield


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in (*INCOMING_TABLES, *STORED_TABLES):
            path = f"{data_dir}/{table.name}.parquet"
            connection.execute(f"CREATE VIEW {table.name} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_utc(value):
    return (
        value.astimezone(UTC) if isinstance(value, datetime) and value.tzinfo else value
    )


def _row_sort_key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return left == right
