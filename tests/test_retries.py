"""Tests for Spark tasks that fail midway and are retried, as on executor loss."""

import pytest
from pyspark import TaskContext

from chaintrail.plans.ingest import load_payloads
from chaintrail.sources.archive import ARCHIVE
from chaintrail.sources.landing import read_landing, write_landing
from chaintrail.tables import PAYLOADS
from tests.sequential import SequentialLoader
from tests.support import (
    assert_same_rows,
    assert_store_equals,
    make_coin_record,
    make_df,
    payload,
    collect_sorted_values,
)

ROWS = [
    payload(hour, hour, [make_coin_record(reward=str(hour // 2))]) for hour in range(30)
]


@pytest.fixture
def unreliable_payloads(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("simulated loss")

    return (
        make_df(spark, PAYLOADS, ROWS)
        .coalesce(2)
        .mapInArrow(fail_first_attempt, PAYLOADS.ddl)
    )


def test_load_does_not_drop_or_duplicate_rows_on_retry(store, unreliable_payloads):
    load_payloads(store, unreliable_payloads)
    assert_store_equals(store, SequentialLoader(ROWS))
    assert_same_rows(store.read(ARCHIVE).drop("scrape_date"), ROWS)


def test_write_landing_is_idempotent(spark, tmp_path, unreliable_payloads):
    for _ in range(2):
        assert write_landing(unreliable_payloads, str(tmp_path)) == len(ROWS)
    bodies = collect_sorted_values(read_landing(spark, str(tmp_path)), "body")
    assert bodies == sorted(row["body"] for row in ROWS)
