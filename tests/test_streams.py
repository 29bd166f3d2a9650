"""Check that each streaming query matches its batch result after several micro-batches and two restarts."""

import os
from random import Random

import pyarrow.parquet as pq
import pytest

from chaintrail.sources.archive import ARCHIVE
from chaintrail.sources.catalog import read_table, stream_parquet
from chaintrail.sources.store import TableStore
from chaintrail.streaming import monitoring, sql, staged, status
from chaintrail.streaming.ingest import start_ingest
from chaintrail.streaming.sink import StoreSink
from chaintrail.tables import (
    CURRENCY,
    CURRENCY_STAGING,
    HISTORY,
    PAYLOADS,
    SCRAPE_RUNS,
    STATUS_STAGING,
)
from tests.generated import generate_random_tables
from tests.sequential import SequentialLoader
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    assert_store_equals,
    time_at,
    make_coin_record,
    payload,
    run_sql,
    stopped_at_commit,
    collect_sorted_values,
    write_tables,
)

TABLES = generate_random_tables(seed=4)
NUM_BATCHES = 3


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tables"), TABLES)


@pytest.fixture
def sink(tmp_path):
    return StoreSink(str(tmp_path / "store"), str(tmp_path / "checkpoint"))


@pytest.fixture
def land(spark, tmp_path):
    """Return a helper that adds one Parquet file per batch to a table's directory and reads it as a stream."""

    def write_batches(table, *batches):
        table_dir = tmp_path / table.name
        table_dir.mkdir(exist_ok=True)
        for file_index, rows in enumerate(batches, len(list(table_dir.iterdir()))):
            temp_file = tmp_path / "draft"
            pq.write_table(make_arrow_table(table, rows), temp_file)
            os.utime(temp_file, (0, 1_700_000_000 + file_index))
            temp_file.rename(table_dir / f"{file_index}.parquet")
        return stream_parquet(spark, str(table_dir), table, files_per_batch=1)

    return write_batches


@pytest.fixture
def shuffled(land):
    def make_shuffled_stream(table):
        rows = Random(table.name).sample(TABLES[table], len(TABLES[table]))
        return land(
            table, *(rows[offset::NUM_BATCHES] for offset in range(NUM_BATCHES))
        )

    return make_shuffled_stream


@pytest.fixture
def run_with_stops(spark, sink):
    """Return a runner that restarts a query twice: once between commit and checkpoint, and once mid-write."""

    def run(start_query, *inputs):
        with stopped_at_commit(2, after=True):
            start_query(*inputs, sink).awaitTermination()
        with stopped_at_commit(1):
            start_query(*inputs, sink).awaitTermination()
        start_query(*inputs, sink).awaitTermination()
        return TableStore(spark, sink.root)

    return run


def test_ingest(land, run_with_stops):
    rows = sorted(
        TABLES[PAYLOADS], key=lambda row: (row["landed_at"], row["payload_id"])
    )
    store = run_with_stops(
        start_ingest, land(PAYLOADS, rows[:90], rows[90:91], rows[85:])
    )
    assert_store_equals(store, SequentialLoader(rows))
    assert_same_rows(store.read(ARCHIVE).drop("scrape_date"), rows)


def test_ingest_with_new_checkpoint_does_not_duplicate_rows(
    spark, land, sink, tmp_path
):
    rows = [
        payload(1, 1, [make_coin_record(reward=None)]),
        payload(2, 2, [make_coin_record(reward=None)]),
    ]
    start_ingest(land(PAYLOADS, rows[:1]), sink).awaitTermination()
    land(PAYLOADS, rows[1:])
    replay_stream = stream_parquet(spark, str(tmp_path / PAYLOADS.name), PAYLOADS)
    start_ingest(
        replay_stream, StoreSink(sink.root, str(tmp_path / "new"))
    ).awaitTermination()
    assert_store_equals(TableStore(spark, sink.root), SequentialLoader(rows))


def test_status_log(shuffled, run_with_stops, data_dir):
    store = run_with_stops(status.start_status_log, shuffled(PAYLOADS))
    assert_same_rows(
        store.read(status.LIVE_LOG), run_sql(data_dir, sql.STREAM_STATUS_LOG)
    )


def test_late_snapshot_retracts_and_restores_rows_of_next_snapshot(spark, land, sink):
    original = [make_coin_record()]
    changed = [make_coin_record(reward="25")]
    steps = [
        ([payload(1, 1, original), payload(2, 3, changed)], [1, 3]),
        ([payload(9, 2, changed)], [1, 2]),
        ([payload(3, 2, "[{")], [1, 2]),
        ([payload(4, 2, original)], [1, 3]),
    ]
    for rows, expected_hours in steps:
        status.start_status_log(land(PAYLOADS, rows), sink).awaitTermination()
        log_df = TableStore(spark, sink.root).read(status.LIVE_LOG)
        assert collect_sorted_values(log_df, "scrape_time") == [
            time_at(hour) for hour in expected_hours
        ]


def test_latest_snapshot(shuffled, run_with_stops, data_dir):
    store = run_with_stops(status.start_latest_snapshot, shuffled(PAYLOADS))
    assert_same_rows(
        store.read(status.LIVE_LATEST), run_sql(data_dir, sql.STREAM_LATEST_SNAPSHOT)
    )


def test_late_snapshot_does_not_overwrite_newer_empty_snapshot(spark, land, sink):
    batches = (
        [payload(1, 1, [make_coin_record()])],
        [payload(2, 3, [])],
        [payload(3, 2, [make_coin_record()])],
    )
    status.start_latest_snapshot(land(PAYLOADS, *batches), sink).awaitTermination()
    assert TableStore(spark, sink.root).read(status.LIVE_LATEST).isEmpty()


def test_feed_health(shuffled, run_with_stops, data_dir):
    store = run_with_stops(monitoring.start_feed_health, shuffled(PAYLOADS))
    assert_same_rows(
        store.read(monitoring.FEED_HEALTH), run_sql(data_dir, sql.STREAM_FEED_HEALTH)
    )


def test_uptime_sessions(shuffled, run_with_stops, data_dir):
    store = run_with_stops(monitoring.start_uptime, shuffled(SCRAPE_RUNS))
    expected = run_sql(data_dir, sql.STREAM_UPTIME_SESSIONS)
    assert_same_rows(monitoring.uptime_sessions(store), expected)


def test_dedupe(shuffled, run_with_stops, data_dir):
    store = run_with_stops(monitoring.start_dedupe, shuffled(PAYLOADS))
    expected = run_sql(data_dir, sql.STREAM_PAYLOAD_DEDUPE)
    assert_same_rows(monitoring.distinct_deliveries(store), expected)
    expected_bodies = run_sql(
        data_dir, "SELECT DISTINCT feed_id, scrape_time, body FROM payloads"
    )
    assert_same_rows(store.read(monitoring.BODIES).drop("digest"), expected_bodies)


def test_new_versions(spark, shuffled, run_with_stops, data_dir):
    history_df = read_table(spark, data_dir, HISTORY)
    store = run_with_stops(
        staged.start_new_versions, shuffled(CURRENCY_STAGING), history_df
    )
    assert_same_rows(
        store.read(staged.NEW_VERSIONS), run_sql(data_dir, sql.STREAM_NEW_VERSIONS)
    )


def test_enrich(shuffled, run_with_stops, data_dir):
    inputs = shuffled(STATUS_STAGING), shuffled(CURRENCY_STAGING)
    store = run_with_stops(staged.start_enrich, *inputs)
    assert_same_rows(
        store.read(staged.ENRICHED), run_sql(data_dir, sql.STREAM_STATUS_ENRICH)
    )


def test_algo_activity(spark, shuffled, run_with_stops, data_dir):
    currency_df = read_table(spark, data_dir, CURRENCY)
    store = run_with_stops(
        staged.start_algo_activity, shuffled(STATUS_STAGING), currency_df
    )
    assert_same_rows(
        store.read(staged.ALGO_ACTIVITY), run_sql(data_dir, sql.STREAM_ALGO_ACTIVITY)
    )


def test_stream_with_trigger_interval_keeps_running(spark, land, sink):
    scrape_runs = [{"feed_id": 1, "scrape_time": time_at(hour)} for hour in (0, 50, 25)]
    interval_sink = StoreSink(sink.root, sink.checkpoint, interval="100 milliseconds")
    query = monitoring.start_uptime(land(SCRAPE_RUNS), interval_sink)
    try:
        for batch, expected_run_counts in (
            (scrape_runs[:2], [1, 1]),
            (scrape_runs[2:], [3]),
        ):
            land(SCRAPE_RUNS, batch)
            query.processAllAvailable()
            sessions_df = monitoring.uptime_sessions(TableStore(spark, sink.root))
            assert (
                collect_sorted_values(sessions_df, "run_count") == expected_run_counts
            )
    finally:
        query.stop()
