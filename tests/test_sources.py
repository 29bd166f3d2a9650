"""Lossless round trips through the archive, landing files and a database. Edge-case bodies are synthetic."""

from datetime import datetime

import pytest
from chaintrail.sources.archive import ARCHIVE, archive_payloads
from chaintrail.sources.landing import read_landing, write_landing
from chaintrail.tables import LOG, PAYLOADS
from tests.support import (
    assert_same_rows,
    time_at,
    make_df,
    instant,
    payload,
    collect_sorted_values,
)

BODIES = ["[]", "a\r\nb\n\n", " ", "﻿[1]", "\x00\U0001f600", "", None]

LOG_ROWS = [
    dict.fromkeys(LOG.columns)
    | {"feed_id": feed_id, "symbol": symbol, "scrape_time": time_at(26.5, n)}
    | {"db_update_time": instant(time_at(26 + n, 999_999))}
    | metrics
    for feed_id in (1, -2)
    for n, (symbol, metrics) in enumerate(
        {
            "A": {},
            "A ": {
                "current_blocks": 2**63 - 1,
                "hash_rate": "9" * 38,
                "reward": "1e-18",
            },
            "a": {"difficulty": "-" + "9" * 20 + "." + "9" * 18, "avg_hash_rate": "0"},
            "\U0001f600" * 10: {"reward": "0"},
        }.items()
    )
]


def test_archive_deduplicates_payloads_and_partitions_by_date(spark, store, tmp_path):
    rows = [payload(n, 12 * n, body) for n, body in enumerate(BODIES)] + [
        payload(9, None, "x")
    ]
    for batch in (rows[:4], rows, rows):
        archive_payloads(store, make_df(spark, PAYLOADS, batch))
    assert store.commit_number == 2
    assert_same_rows(store.read(ARCHIVE).drop("scrape_date"), rows)
    assert list(tmp_path.glob("store/payloads/*/scrape_date=2024-03-10/*.parquet"))


def test_landing_files_round_trip_unchanged(spark, tmp_path):
    landing_dir = tmp_path / "landing zone"
    rows = [
        payload(n, 26 + n, body, feed_id=n % 2 - 1) for n, body in enumerate(BODIES)
    ]
    assert write_landing(make_df(spark, PAYLOADS, rows), str(landing_dir)) == 5
    (landing_dir / "0" / "api_notes.json").write_text("[]")
    (landing_dir / "api_1.json").write_text("[]")

    columns = ["feed_id", "scrape_time", "body"]
    expected = sorted(tuple(row[column] for column in columns) for row in rows[:5])
    assert (
        collect_sorted_values(read_landing(spark, str(landing_dir)), *columns)
        == expected
    )


def test_write_landing_keeps_latest_payload_per_second(spark, tmp_path):
    def make_payload_at(payload_id, scrape_time):
        return payload(payload_id, 0, str(payload_id)) | {"scrape_time": scrape_time}

    rows = [
        make_payload_at(n, datetime(2024, 1, 1, 0, 0, 0, micros))
        for n, micros in ((1, 9), (2, 9), (3, 1))
    ]
    rows += [
        make_payload_at(4, None),
        make_payload_at(5, datetime(1969, 12, 31, 23, 59, 59, 900_000)),
    ]
    assert write_landing(make_df(spark, PAYLOADS, rows), str(tmp_path)) == 1
    assert (tmp_path / "1" / "api_1704067200.json").read_text() == "2"
