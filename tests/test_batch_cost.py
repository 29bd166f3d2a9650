"""Verify partition pruning by corrupting the date partitions that a batch should not read."""

import pyarrow.parquet as pq
import pytest

from chaintrail.plans.ingest import LEDGER, load_landed_batches
from chaintrail.plans.loaders import load_status
from chaintrail.plans.maintenance import repair_skipped_runs, unplaceable_runs
from chaintrail.plans.writers import FEED_PROGRESS
from chaintrail.sources.catalog import stream_parquet
from chaintrail.streaming.ingest import start_ingest
from chaintrail.streaming.sink import StoreSink
from chaintrail.streaming.status import LIVE_LOG, start_status_log
from chaintrail.tables import (
    CURRENCY,
    HISTORY,
    LATEST,
    LOG,
    PAYLOADS,
    SCRAPE_RUNS,
    STATUS_STAGING,
)
from tests.support import (
    make_arrow_table,
    time_at,
    make_coin_record,
    make_df,
    payload,
    reopen_store,
    collect_sorted_values,
)


def make_daily_payload(day, reward=None, landed=None):
    body = [make_coin_record(reward=str(day if reward is None else reward))]
    return payload(int(10 * day), 24 * day, body, landed=landed and 24 * landed)


MONTH_PAYLOADS = [make_daily_payload(day) for day in range(30)]


def corrupt_partitions_except(tmp_path, *days):
    """Corrupt all date partitions except those for `days` and return a function to restore them."""
    intact_partitions = {f"scrape_date={time_at(24 * day).date()}" for day in days}
    files = tmp_path.glob("store/*/*/scrape_date=*/*.parquet")
    backups = {
        file: file.read_bytes()
        for file in files
        if file.parent.name not in intact_partitions
    }
    assert len(backups) > 20
    for file, content in backups.items():
        file.write_bytes(b"?" * len(content))
    return lambda: [file.write_bytes(content) for file, content in backups.items()]


@pytest.fixture
def stream(spark, store, tmp_path):
    def run_stream(start_query, rows):
        input_dir = tmp_path / "input"
        input_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(PAYLOADS, rows),
            input_dir / f"{rows[0]['payload_id']}.parquet",
        )
        sink = StoreSink(store.root.uri, str(tmp_path / "progress"))
        start_query(
            stream_parquet(spark, str(input_dir), PAYLOADS), sink
        ).awaitTermination()

    return run_stream


def test_loads_prune_old_partitions_and_rewrite_only_changed_tables(
    spark, store, stream, tmp_path
):
    def get_load_dirs(*tables):
        return [reopen_store(store).commit.loads[table.name] for table in tables]

    load_landed_batches(
        store, make_df(spark, PAYLOADS, MONTH_PAYLOADS), days_per_commit=30
    )
    restore = corrupt_partitions_except(tmp_path, 3)
    dimension_dirs = get_load_dirs(CURRENCY, HISTORY)
    payloads_df = make_df(
        spark,
        PAYLOADS,
        [*MONTH_PAYLOADS, make_daily_payload(30), make_daily_payload(3.5, landed=30)],
    )
    assert load_landed_batches(store, payloads_df) == [time_at(24 * 30).date()]
    stream(start_ingest, [make_daily_payload(31)])
    assert get_load_dirs(CURRENCY, HISTORY) == dimension_dirs

    dirs_before = get_load_dirs(CURRENCY, HISTORY, LOG, LATEST, FEED_PROGRESS)
    stream(start_ingest, [make_daily_payload(30.5), payload(999, 24 * 32, "not JSON")])
    assert get_load_dirs(CURRENCY, HISTORY, LOG, LATEST, FEED_PROGRESS) == dirs_before

    restore()
    assert collect_sorted_values(reopen_store(store).read(LOG), "reward") == list(
        range(32)
    )
    expected_outcomes = ["loaded"] * 32 + ["rejected", "stale", "stale"]
    assert (
        collect_sorted_values(reopen_store(store).read(LEDGER), "outcome")
        == expected_outcomes
    )


def test_live_log_reads_only_partitions_needed_for_late_data(store, stream, tmp_path):
    stream(start_status_log, [make_daily_payload(-20, reward=0), *MONTH_PAYLOADS])
    restore = corrupt_partitions_except(tmp_path, 28, 29)
    stream(start_status_log, [make_daily_payload(30)])
    stream(start_status_log, [make_daily_payload(29.5, reward=30)])
    restore()
    stream(start_status_log, [make_daily_payload(-5, reward=0)])
    expected = [(time_at(24 * day), day) for day in range(1, 30)]
    expected = [(time_at(24 * -20), 0), *expected, (time_at(24 * 29.5), 30)]
    assert (
        collect_sorted_values(
            reopen_store(store).read(LIVE_LOG), "scrape_time", "reward"
        )
        == expected
    )


def test_repair_reads_only_affected_partitions_and_reports_unplaceable_runs(
    spark, store, tmp_path
):
    def make_status_row(day, value):
        metrics = dict.fromkeys(STATUS_STAGING.columns[3:], value)
        return {"feed_id": 1, "scrape_time": time_at(24 * day), "symbol": "A"} | metrics

    on_time_rows = [make_status_row(day, day) for day in range(30)]
    late_rows = [make_status_row(4.5, 5), make_status_row(-1, 9)]
    staged_df = make_df(spark, STATUS_STAGING, on_time_rows + late_rows)
    for runs in (on_time_rows, late_rows):
        load_status(store, make_df(spark, SCRAPE_RUNS, runs), staged_df)
    restore = corrupt_partitions_except(tmp_path, 4, 5)
    repairs = collect_sorted_values(
        repair_skipped_runs(store, staged_df), "scrape_time", "action"
    )
    restore()
    assert repairs == [(time_at(24 * 4.5), "insert"), (time_at(24 * 5), "delete")]
    assert collect_sorted_values(store.read(LOG), "reward") == list(range(30))
    assert collect_sorted_values(unplaceable_runs(store), "scrape_time") == [
        time_at(-24)
    ]
