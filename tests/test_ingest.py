"""Payload ingestion tests: examples, parity with the sequential loader, and crash recovery."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest

from chaintrail.plans.ingest import (
    LEDGER,
    QUARANTINE,
    BadPayloadError,
    LoadOptions,
    load_landed_batches,
    load_payloads,
    rebuild_tables,
)
from chaintrail.sources.archive import ARCHIVE
from chaintrail.tables import (
    CURRENCY,
    HISTORY,
    LATEST,
    LOG,
    METRIC_COLUMNS,
    PAYLOADS,
    STORED_TABLES,
)
from tests.generated import generate_random_tables
from tests.sequential import SequentialLoader
from tests.support import (
    assert_same_rows,
    assert_store_equals,
    time_at,
    make_coin_record,
    make_df,
    instant,
    payload,
    reopen_store,
    stopped_at_commit,
    collect_sorted_values,
)

RANDOM_PAYLOADS = generate_random_tables(seed=2)[PAYLOADS] + [
    payload(9_000, None, [make_coin_record()])
]


def by_scrape_time(row):
    return row["scrape_time"] or time_at(), row["payload_id"]


def by_landing_date(row):
    return row["landed_at"].date(), *by_scrape_time(row)


def load(store, *rows, **options):
    load_payloads(store, make_df(store.spark, PAYLOADS, rows), LoadOptions(**options))


def counts(store):
    return [store.read(table).count() for table in STORED_TABLES]


def test_full_snapshot_followed_by_partial_snapshot(store):
    alf_record = make_coin_record(
        "ALF", currentBlocks="655258", difficulty="1.52109832", avgHash="10308452.0000"
    )
    glc_record = make_coin_record(
        "GLC", currentBlocks="300011", difficulty="0.768", networkhashrate="0"
    )
    load(
        store,
        payload(
            1,
            0,
            [alf_record, *(make_coin_record(f"C{n}") for n in range(57)), glc_record],
        ),
    )
    assert counts(store) == [59, 59, 59, 59]

    updated_glc = glc_record | {
        "algo": "y",
        "currentBlocks": 300155,
        "difficulty": 1.234,
        "avgHash": "20.34",
    }
    load(
        store,
        payload(
            2, 24, [alf_record | {"name": "Renamed", "avgHash": 10308452}, updated_glc]
        ),
    )
    assert counts(store) == [59, 61, 60, 2]

    def read_updated_symbols(table):
        return store.read(table).filter("symbol IN ('ALF', 'GLC')")

    assert collect_sorted_values(read_updated_symbols(CURRENCY), "name", "algo") == [
        ("Acoin", "y"),
        ("Renamed", "x"),
    ]
    logged_rows = collect_sorted_values(
        read_updated_symbols(LOG), "symbol", "scrape_time"
    )
    assert logged_rows == [
        ("ALF", time_at(0)),
        ("GLC", time_at(0)),
        ("GLC", time_at(24)),
    ]
    assert collect_sorted_values(
        read_updated_symbols(LATEST), "symbol", "scrape_time", *METRIC_COLUMNS
    ) == [
        ("ALF", time_at(24), 655258, Decimal("1.52109832"), 50, 7, 10308452),
        ("GLC", time_at(24), 300155, Decimal("1.234"), 50, 0, Decimal("20.34")),
    ]


def test_status_log_change_detection(store):
    base = [make_coin_record()]
    changed = [make_coin_record(reward="25")]
    null_reward = [make_coin_record(reward=None)]
    large_hash_rates = [
        [make_coin_record(networkhashrate=f"17751864951198000{digit}")]
        for digit in (0, 1)
    ]
    cases = [
        ([base, base, changed, base], [0, 2, 3]),
        ([null_reward, null_reward, null_reward], [0, 1, 2]),
        ([base, [make_coin_record("B")], base], [0, 2]),
        ([base, [], base], [0, 2]),
        ([base, "[{", base], [0]),
        ([base, [make_coin_record(reward="abc")], base], [0]),
        ([base, [make_coin_record(avgHash="0.0000", reward=5e1)]], [0]),
        (large_hash_rates, [0, 1]),
    ]
    rows = [
        payload(10 * feed_id + hour, hour, body, feed_id)
        for feed_id, (bodies, _) in enumerate(cases)
        for hour, body in enumerate(bodies)
    ]
    load(store, *rows)
    assert collect_sorted_values(
        store.read(LOG).filter("symbol = 'A'"), "feed_id", "scrape_time"
    ) == [
        (feed_id, time_at(hour))
        for feed_id, (_, hours) in enumerate(cases)
        for hour in hours
    ]


def test_every_payload_is_archived_and_recorded_in_ledger(store):
    load(store, payload(1, 5, [make_coin_record()]))
    rows = [
        payload(2, None, [make_coin_record()]),
        payload(3, 6, "<html>"),
        payload(4, 5, [make_coin_record()]),
        payload(5, 4, [make_coin_record()]),
        payload(6, 7, [make_coin_record(name="Other", reward="")]),
        payload(7, 8, [make_coin_record(), make_coin_record()]),
    ]
    load(store, *rows)
    assert collect_sorted_values(
        store.read(LEDGER), "payload_id", "outcome", "reason"
    ) == [
        (1, "loaded", None),
        (2, "no_time", "scrape_time: no_time"),
        (3, "rejected", "body: malformed"),
        (4, "stale", "scrape_time: replayed"),
        (5, "stale", "scrape_time: late"),
        (6, "currencies_only", "reward: bad_number"),
        (7, "rejected", "symbol: repeated"),
    ]
    assert collect_sorted_values(store.read(CURRENCY), "name", "db_update_time") == [
        ("Other", instant(time_at(7)))
    ]
    assert_same_rows(
        store.read(ARCHIVE).filter("payload_id > 1").drop("scrape_date"), rows
    )
    assert_same_rows(store.read(QUARANTINE).drop("reason"), rows[:2] + rows[4:])


def test_fail_mode_archives_bad_payload_and_leaves_tables_unchanged(store):
    with pytest.raises(BadPayloadError, match=r"payload 2 \(reward: bad_number\)"):
        load(
            store,
            payload(1, 0, [make_coin_record()]),
            payload(2, 1, [make_coin_record(reward="?")]),
            on_error="fail",
        )
    assert counts(store) == [0, 0, 0, 0]
    assert store.read(ARCHIVE).count() == 2


def test_load_time_applies_only_to_written_rows(store):
    now = datetime(2030, 1, 1, tzinfo=UTC)
    load(store, payload(1, 0, [make_coin_record("A")]))
    load(
        store,
        payload(2, 1, [make_coin_record("A"), make_coin_record("B")]),
        load_time=now,
    )
    for table in (CURRENCY, HISTORY, LOG):
        assert collect_sorted_values(store.read(table), "db_update_time") == [
            instant(time_at(0)),
            now,
        ]
    assert collect_sorted_values(store.read(LATEST), "db_update_time") == [now, now]


@pytest.mark.parametrize("with_history", [True, False])
def test_retry_after_crash_is_idempotent_and_matches_sequential_loader(
    store, with_history
):
    with stopped_at_commit(2):
        load(store, *RANDOM_PAYLOADS, with_history=with_history)
    store = reopen_store(store)
    assert counts(store) == [0, 0, 0, 0]

    for _ in range(2):
        load(store, *RANDOM_PAYLOADS, with_history=with_history)
        assert store.commit_number == 2
    reference = SequentialLoader(
        sorted(RANDOM_PAYLOADS, key=by_scrape_time), with_history
    )
    assert_store_equals(store, reference)
    assert all(map(store.has, STORED_TABLES))
    assert store.read(ARCHIVE).count() == len(RANDOM_PAYLOADS)


def test_daily_batches_resume_after_crashes_regardless_of_days_per_commit(spark, store):
    payloads_df = make_df(spark, PAYLOADS, RANDOM_PAYLOADS)
    with stopped_at_commit(6):
        load_landed_batches(store, payloads_df, days_per_commit=1)
    with stopped_at_commit(3):
        load_landed_batches(reopen_store(store), payloads_df, days_per_commit=3)
    assert load_landed_batches(reopen_store(store), payloads_df)
    assert load_landed_batches(reopen_store(store), payloads_df) == []

    store = reopen_store(store)
    assert_store_equals(
        store, SequentialLoader(sorted(RANDOM_PAYLOADS, key=by_landing_date))
    )
    assert_same_rows(store.read(ARCHIVE).drop("scrape_date"), RANDOM_PAYLOADS)


def test_loads_new_payloads_for_already_processed_landing_date(spark, store):
    rows = [
        payload(1, 1, [make_coin_record()]),
        payload(2, 2, [make_coin_record(reward="1")]),
    ]
    for landed_rows in (rows[:1], rows):
        assert load_landed_batches(store, make_df(spark, PAYLOADS, landed_rows)) == [
            time_at().date()
        ]
    assert_store_equals(store, SequentialLoader(rows))


def test_rebuild_backfills_late_payloads_atomically(spark, store):
    load_landed_batches(
        store, make_df(spark, PAYLOADS, RANDOM_PAYLOADS), days_per_commit=100
    )
    landing_order_reference = SequentialLoader(
        sorted(RANDOM_PAYLOADS, key=by_landing_date)
    )
    scrape_order_reference = SequentialLoader(
        sorted(RANDOM_PAYLOADS, key=by_scrape_time)
    )
    assert len(landing_order_reference.log) != len(scrape_order_reference.log)

    with stopped_at_commit(1):
        rebuild_tables(store, store.read(ARCHIVE))
    assert_store_equals(reopen_store(store), landing_order_reference)
    rebuild_tables(store, store.read(ARCHIVE))
    assert_store_equals(store, scrape_order_reference)
