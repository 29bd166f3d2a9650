from random import Random

import pytest
from pyspark.sql import functions as F

from chaintrail.operators import slices
from chaintrail.operators import timeline as scans
from chaintrail.operators.slices import SLICE_ROWS_SETTING
from chaintrail.operators.timeline import Timeline
from chaintrail.tables import LOG, SERIES_KEY
from tests.support import assert_same_rows, time_at, make_df, settings

SERIES_SIZES = {(1, "A"): 300, (1, None): 90, (2, "A"): 21, (2, "B"): 2, (3, ""): 1}


def generate_series_values(size):
    rng = Random(size)
    null_indices = range(size // 3, size // 2)
    return [
        None if index in null_indices else rng.choice([None, *range(-4, 5)])
        for index in range(size)
    ]


def expected_scans(values, index):
    non_nulls = [value for value in values[: index + 1] if value is not None]
    preceding_non_nulls = [value for value in values[:index] if value is not None]
    return {
        "previous": values[index - 1] if index else None,
        "following": values[index + 1] if index + 1 < len(values) else None,
        "count": index + 1,
        "sum": sum(non_nulls) if non_nulls else None,
        "min": min(non_nulls, default=None),
        "max": max(non_nulls, default=None),
        "max_before": max(preceding_non_nulls, default=None),
        "last_known": non_nulls[-1] if non_nulls else None,
        "known_before": preceding_non_nulls[-1] if preceding_non_nulls else None,
        "size": len(values),
        "trailing": [value or 0 for value in values[max(0, index - 5) : index]],
    }


@pytest.mark.parametrize("rows_per_slice", [1, 3, 20, 100, 1_000])
def test_scan_results_are_independent_of_slice_size(spark, rows_per_slice):
    rows, expected = [], []
    for (feed_id, symbol), size in SERIES_SIZES.items():
        values = generate_series_values(size)
        for index, value in enumerate(values):
            key = {
                "feed_id": feed_id,
                "symbol": symbol,
                "scrape_time": time_at(26, index),
            }
            rows.append(key | {"current_blocks": value})
            expected.append(key | expected_scans(values, index))
    log_df = make_df(spark, LOG, rows)
    value = F.col("current_blocks")

    with settings(spark, {SLICE_ROWS_SETTING: rows_per_slice}):
        timeline = Timeline.of(log_df, SERIES_KEY)
    result_df = timeline.scan(
        log_df,
        previous=scans.previous(value),
        following=scans.following(value),
        count=scans.running_count(),
        sum=scans.running_sum(value),
        min=scans.running_min(value),
        max=scans.running_max(value),
        max_before=scans.max_before(value),
        last_known=scans.last_known(value),
        known_before=scans.known_before(value),
        size=scans.aggregate_over_key(F.sum, F.lit(1)),
        trailing=scans.trailing(F.coalesce(value, F.lit(0)), 5),
    )
    assert timeline.has_heavy_keys == (rows_per_slice < 300)
    assert_same_rows(result_df.select(*expected[0]), expected)


@pytest.mark.parametrize("max_slices", [slices.MAX_SLICES, 20])
def test_skewed_key_with_clustered_timestamps_is_sliced_evenly(
    spark, monkeypatch, max_slices
):
    monkeypatch.setattr(slices, "MAX_SLICES", max_slices)
    skewed_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id % 100) AS key",
        "timestamp_micros(if(id < 9, -999999999999999, 0) + id) AS time",
    )
    with settings(spark, {SLICE_ROWS_SETTING: 500}):
        timeline = Timeline.of(skewed_df, ["key"], ["time"])
    numbered_df = timeline.scan(skewed_df, place=scans.running_count())

    slice_sizes_df = numbered_df.groupBy("key", timeline.slices.column).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 2.5 * max(
        500, 90_000 / max_slices
    )
    assert numbered_df.select("key", "place").distinct().count() == 90_000
