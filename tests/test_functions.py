from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chaintrail.functions import numbers, times
from chaintrail.sources.archive import archive_name
from chaintrail.tables import LOG
from tests.support import make_df, instant, collect_rows, settings

MAX_UNSCALED_DECIMAL = 10**38 - 1
EPOCH = datetime(1970, 1, 1)
TIMES = [
    EPOCH,
    datetime(1969, 12, 31, 23, 59, 58, 500_000),
    datetime(2024, 3, 10, 2, 30, 0, 1),
    datetime(2024, 11, 3, 1, 30, 59, 999_999),
    datetime(1, 1, 2),
    datetime(9999, 12, 30, 23, 59, 59, 999_999),
]


def to_scaled_decimal(unscaled: int) -> Decimal:
    return Decimal(f"{unscaled}e-18")


@hypothesis_settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.integers(1, MAX_UNSCALED_DECIMAL // 2), min_size=10, max_size=40))
def test_decimal_comparisons_are_exact_at_38_digit_precision(spark, bases):
    pairs = [(1, MAX_UNSCALED_DECIMAL), (MAX_UNSCALED_DECIMAL, 1)] + [
        (max(1, base + sign * (base // 10 + offset)), base)
        for base in [*bases, MAX_UNSCALED_DECIMAL // 2]
        for sign in (1, -1)
        for offset in (0, 1)
    ]
    rows = [
        {
            "difficulty": to_scaled_decimal(v),
            "reward": to_scaled_decimal(b),
            "hash_rate": v,
        }
        for v, b in pairs
    ]
    result_df = make_df(spark, LOG, rows).select(
        numbers.to_unscaled_decimal(F.col("difficulty")).alias("units"),
        numbers.negated(F.col("hash_rate")).alias("negated"),
        numbers.exceeds_relative_tolerance(
            F.col("difficulty"), F.col("reward"), 10
        ).alias("differs"),
    )
    assert [tuple(row.values()) for row in collect_rows(result_df)] == [
        (value, -value, abs(value - base) > Fraction(base, 10)) for value, base in pairs
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_decimals_format_without_exponent_or_trailing_zeros(spark, ansi):
    values = ["0", "0.5", "1200", "-3", "0.000000000000000001", "100.1", None]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        formatted_col = numbers.strip_trailing_zeros(
            F.col("difficulty").try_cast("string")
        )
        result_df = make_df(
            spark, LOG, [{"difficulty": value} for value in values]
        ).select(formatted_col)
        assert [row[0] for row in result_df.collect()] == values


def test_time_conversions_ignore_session_time_zone(spark):
    scrape_time = F.col("scrape_time")
    result_df = make_df(spark, LOG, [{"scrape_time": value} for value in TIMES]).select(
        times.epoch_micros(scrape_time).alias("micros"),
        times.as_instant(scrape_time).alias("instant"),
        times.as_utc(times.as_instant(scrape_time)).alias("back"),
    )
    assert [tuple(row.values()) for row in collect_rows(result_df)] == [
        ((value - EPOCH) // timedelta(microseconds=1), instant(value), value)
        for value in TIMES
    ]


def test_archive_names_truncate_fractional_seconds(spark):
    values = [datetime(2024, 1, 1, 0, 0, 0, 999_999), TIMES[1], None]
    df = make_df(spark, LOG, [{"scrape_time": value} for value in values])
    names = [row[0] for row in df.select(archive_name(F.col("scrape_time"))).collect()]
    assert names == ["api_1704067200.json", "api_-1.json", None]
