"""Tests for loading staging tables and repairing the status log after late-arriving runs."""

from itertools import product

import pytest

from chaintrail.operators.admission import with_late_flag
from chaintrail.operators.currency import (
    changed_currencies,
    upsert_snapshot,
    upsert_snapshots,
)
from chaintrail.operators.slices import SLICE_ROWS_SETTING
from chaintrail.operators.status import build_change_log, link_runs
from chaintrail.operators.timeline import Timeline
from chaintrail.plans import sql
from chaintrail.plans.backfill import read_status_queue
from chaintrail.plans.loaders import (
    CURRENCY_RUNS,
    STATUS_RUNS,
    load_currencies,
    load_status,
)
from chaintrail.plans.maintenance import repair_log, repair_skipped_runs
from chaintrail.plans.writers import create_tables, with_update_time
from chaintrail.sources.catalog import read_table, read_tables, union_stored_tables
from chaintrail.tables import (
    CURRENCY,
    CURRENCY_STAGING,
    HISTORY,
    LATEST,
    LOG,
    METRIC_COLUMNS,
    SCRAPE_RUNS,
    SERIES_KEY,
    STATUS_STAGING,
)
from tests.generated import generate_random_tables
from tests.support import (
    assert_same_rows,
    time_at,
    make_df,
    run_sql,
    settings,
    stopped_at_commit,
    collect_sorted_values,
    write_tables,
)

EARLY_SCRAPE_FILTER = "scrape_time < TIMESTAMP_NTZ '2024-03-12'"


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tables"), generate_random_tables(seed=3)
    )


@pytest.mark.parametrize("rows_per_chunk", [2, 100])
def test_upsert_handles_all_short_attribute_sequences_with_nulls(spark, rows_per_chunk):
    versions = list(product(["a", "b", None], ["x", "y", None]))
    stored_rows, staged_rows, expected = [], [], []
    for feed_id, (current, *incoming) in enumerate(
        product([None, *versions], *[versions] * 3)
    ):
        series_key = {"feed_id": feed_id, "symbol": "A"}
        updated_at = None
        stored_rows += (
            [series_key | {"name": current[0], "algo": current[1]}] if current else []
        )
        for hour, version in enumerate(incoming):
            name, algo = version
            staged_rows.append(
                series_key | {"scrape_time": time_at(hour), "name": name, "algo": algo}
            )
            if not current or any(
                a and b and a != b for a, b in zip(current, version, strict=True)
            ):
                current, updated_at = version, time_at(hour)
        expected.append((feed_id, *current, updated_at))

    staged_df = make_df(spark, CURRENCY_STAGING, staged_rows)
    timeline = Timeline.of(staged_df, SERIES_KEY)
    with settings(spark, {SLICE_ROWS_SETTING: rows_per_chunk}):
        merged_df = upsert_snapshots(
            timeline, make_df(spark, CURRENCY, stored_rows), staged_df
        )
    assert (
        collect_sorted_values(merged_df, "feed_id", "name", "algo", "scrape_time")
        == expected
    )


def test_upsert_compares_only_selected_attributes(spark):
    def make_currency_df(*versions):
        rows = [
            dict(zip(("symbol", "name", "algo"), version, strict=True))
            for version in versions
        ]
        return make_df(spark, CURRENCY, rows)

    stored_df = make_currency_df("Aax", "Bbx")
    snapshot_df = make_currency_df("Acx", "Bdy")
    merge_options = {"keys": ["symbol"], "attributes": ["algo"]}
    assert collect_sorted_values(
        changed_currencies(stored_df, snapshot_df, **merge_options), "symbol"
    ) == ["B"]
    assert collect_sorted_values(
        upsert_snapshot(stored_df, snapshot_df, **merge_options), "name"
    ) == ["a", "d"]


@pytest.mark.parametrize("with_history", [True, False])
def test_currency_loads_are_incremental_resumable_and_idempotent(
    spark, store, data_dir, with_history
):
    staged_df = read_table(spark, data_dir, CURRENCY_STAGING)
    create_tables(
        store, read_tables(spark, data_dir, [CURRENCY, HISTORY][: 1 + with_history])
    )
    load_currencies(store, staged_df.filter(EARLY_SCRAPE_FILTER), with_history)
    with stopped_at_commit(1):
        load_currencies(store, staged_df, with_history)
    for _ in range(2):
        load_currencies(store, staged_df, with_history)

    if with_history:
        result_df = union_stored_tables(store, [CURRENCY, HISTORY])
        statement = sql.CURRENCY_LOAD
    else:
        result_df = store.read(CURRENCY)
        statement = sql.CURRENCY_LOAD_NO_HISTORY
    assert_same_rows(result_df, run_sql(data_dir, statement))
    assert store.has(HISTORY) == with_history


def test_status_loads_are_incremental_resumable_and_idempotent(spark, store, data_dir):
    runs_df, staged_df = read_tables(
        spark, data_dir, [SCRAPE_RUNS, STATUS_STAGING]
    ).values()
    create_tables(store, read_tables(spark, data_dir))
    load_status(store, runs_df.filter(EARLY_SCRAPE_FILTER), staged_df)
    with stopped_at_commit(1):
        load_status(store, runs_df, staged_df)
    for _ in range(2):
        create_tables(store, read_tables(spark, data_dir))
        load_status(store, runs_df, staged_df)
    assert_same_rows(
        union_stored_tables(store, [LOG, LATEST]), run_sql(data_dir, sql.STATUS_LOAD)
    )


def test_skipped_runs_are_recorded_with_reasons(spark, store):
    def make_row(hour, symbol, **columns):
        return {
            "feed_id": 1,
            "scrape_time": time_at(hour),
            "symbol": symbol,
            "algo": "x",
        } | columns

    rows = [
        make_row(1, "A", name="n"),
        make_row(2, "A"),
        make_row(2, "A"),
        make_row(3, None, name="n"),
    ]
    create_tables(store, {LOG: make_df(spark, LOG, [make_row(1, "A")])})
    load_currencies(store, make_df(spark, CURRENCY_STAGING, rows))
    runs_df = make_df(
        spark, SCRAPE_RUNS, [make_row(hour, None) for hour in (1, 2, 3, 4)]
    )
    load_status(store, runs_df, make_df(spark, STATUS_STAGING, rows))

    def get_skip_reasons(table):
        return [
            reason
            for _, reason in collect_sorted_values(
                store.read(table), "scrape_time", "reason"
            )
        ]

    assert get_skip_reasons(CURRENCY_RUNS) == [
        None,
        "null_name, repeated_symbol",
        "null_symbol",
    ]
    assert get_skip_reasons(STATUS_RUNS) == [
        "stale",
        "repeated_symbol",
        "null_symbol",
        None,
    ]


def test_repair_matches_full_backfill_and_is_idempotent(spark, store, data_dir):
    runs_df, status_df = read_status_queue(spark, data_dir)
    runs_df = with_late_flag(runs_df)
    with store.transaction() as transaction:
        transaction.replace(
            LOG,
            with_update_time(
                build_change_log(status_df, link_runs(runs_df.filter("NOT late")))
            ),
        )

    for expected_actions in ({"insert", "delete"}, set()):
        corrections_df = repair_log(store, runs_df, status_df, runs_df.filter("late"))
        assert set(collect_sorted_values(corrections_df, "action")) == expected_actions
        assert_same_rows(store.read(LOG), run_sql(data_dir, sql.STATUS_BACKFILL))


def test_repair_backfills_runs_skipped_by_loader(spark, store):
    rows = [
        {"feed_id": 1, "scrape_time": time_at(hour), "symbol": "A"}
        | dict.fromkeys(METRIC_COLUMNS, value)
        for hour, value in enumerate([7, 50, 25, 25])
    ]
    staged_df = make_df(spark, STATUS_STAGING, rows)
    for landed_runs in (rows[1::2], rows):
        load_status(store, make_df(spark, SCRAPE_RUNS, landed_runs), staged_df)

    corrections_df = repair_skipped_runs(store, staged_df)
    assert collect_sorted_values(corrections_df, "scrape_time", "action") == [
        (time_at(2), "insert"),
        (time_at(3), "delete"),
    ]
    assert collect_sorted_values(store.read(LOG), "scrape_time") == [
        time_at(1),
        time_at(2),
    ]
