"""Compare reports that cannot be expressed in SQL with direct reference computations."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, groupby, pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from chaintrail.analytics import chain, hash_rate, sketches
from chaintrail.analytics.correlation import compute_hash_rate_correlations
from chaintrail.analytics.regimes import regimes
from chaintrail.analytics.sql import HASH_RATE_CORRELATION
from chaintrail.analytics.thinning import (
    iter_retained_indices,
    resolve_last_retained_rate,
    compute_chunk_outcomes,
    summarize_chunk,
    thin,
)
from chaintrail.operators.components import connected_components
from chaintrail.operators.slices import SLICE_ROWS_SETTING
from chaintrail.sources.catalog import read_table
from chaintrail.tables import CURRENCY, LOG
from tests.generated import generate_random_tables
from tests.support import (
    assert_same_rows,
    time_at,
    make_df,
    collect_rows,
    run_sql,
    make_series_log,
    settings,
    read_table_rows,
    collect_sorted_values,
    write_tables,
)

MAX_UNSCALED_DECIMAL = 10**38 - 1


def make_hash_rate_rows(symbol, rates, step_hours):
    return [
        {
            "feed_id": 7,
            "symbol": symbol,
            "scrape_time": time_at(n * step_hours),
            "hash_rate": rate,
        }
        for n, rate in enumerate(rates)
    ]


ROWS = [
    *generate_random_tables(seed=5)[LOG],
    *make_hash_rate_rows("climb", range(1_000, 1_900, 7), 1),
    *make_hash_rate_rows("flat", [5] * 20, 1e-9),
    *make_hash_rate_rows(
        "years", [MAX_UNSCALED_DECIMAL, 1, 1, 10**20, 3] * 30, 24 * 31
    ),
    *make_hash_rate_rows("decades", [MAX_UNSCALED_DECIMAL, 1, 2], -24 * 365 * 30),
    *make_hash_rate_rows("edge", [10**37, 11 * 10**36, 11 * 10**36 + 1], 1),
]


def get_reported_series():
    key_columns = ("feed_id", "symbol", "scrape_time")
    valid_rows = [
        {column: row[column] for column in key_columns}
        | {"hash_rate": int(row["hash_rate"])}
        for row in ROWS
        if int(row["hash_rate"] or 0) > 0
    ]
    valid_rows.sort(key=lambda row: tuple(row.values()))
    return [
        list(rows)
        for _, rows in groupby(valid_rows, lambda row: (row["feed_id"], row["symbol"]))
    ]


@pytest.mark.usefixtures("any_slicing")
def test_thinning_matches_reference(spark):
    expected = []
    for first, *rest in get_reported_series():
        expected.append(first | {"row_count": 1})
        for row in rest:
            if (
                abs(row["hash_rate"] - expected[-1]["hash_rate"]) * 10
                > expected[-1]["hash_rate"]
            ):
                expected.append(row | {"row_count": 0})
            expected[-1]["row_count"] += 1
    assert_same_rows(thin(make_df(spark, LOG, ROWS)), expected)


@hypothesis_settings(max_examples=500, database=None)
@given(st.lists(st.integers(80, 140), min_size=1, max_size=30), st.integers(70, 150))
def test_chunk_outcomes_predict_last_retained_rate_for_any_initial_rate(
    rates, initial_rate
):
    retained_rates = [
        initial_rate,
        *(rates[index] for index in iter_retained_indices(rates, initial_rate)),
    ]
    outcomes = (
        last
        for first, last in compute_chunk_outcomes(rates)
        if abs(first - initial_rate) * 10 > initial_rate
    )
    assert next(outcomes, initial_rate) == retained_rates[-1]


@pytest.mark.parametrize("step", [20, -20])
def test_monotonic_chunk_summary_is_compact_and_resolves_last_retained_rate(
    tmp_path, step
):
    rates = [1_500_000 + step * n for n in range(50_000)]
    summary = summarize_chunk(rates, tmp_path.as_uri())
    assert summary.count("[") < 500
    for initial_rate in (None, 1, 1_400_000, 1_500_000, 1_600_000):
        retained_rates = [
            initial_rate,
            *(rates[index] for index in iter_retained_indices(rates, initial_rate)),
        ]
        assert resolve_last_retained_rate(summary, initial_rate) == retained_rates[-1]


def test_thinning_handles_increasing_series_spanning_multiple_slices(spark):
    rates = [10_000 + n for n in range(6_000)]
    with settings(spark, {SLICE_ROWS_SETTING: 1_500}):
        actual = collect_sorted_values(
            thin(make_series_log(spark, "hash_rate", rates)), "hash_rate"
        )
    assert actual == [10_000, 11_001, 12_102, 13_313, 14_645]


@pytest.mark.usefixtures("any_slicing")
def test_smoothing_matches_reference(spark):
    expected = []
    for rows in get_reported_series():
        ewma = float(rows[0]["hash_rate"])
        previous_time = rows[0]["scrape_time"]
        for row in rows:
            elapsed_days = (row["scrape_time"] - previous_time) / timedelta(days=1)
            previous_time = row["scrape_time"]
            ewma = (
                0.5**elapsed_days * ewma
                - math.expm1(-elapsed_days * math.log(2)) * row["hash_rate"]
            )
            expected.append(row | {"smoothed": ewma})
    assert_same_rows(hash_rate.smooth(make_df(spark, LOG, ROWS)), expected)


def test_regime_segmentation_cost_matches_brute_force_minimum(spark):
    def compute_cost(segments):
        return sum(np.var(levels) * len(levels) + 0.5 for levels in segments)

    rng = Random(6)
    rates = {
        f"S{n}": rng.choices([90, 100, 170, 400, MAX_UNSCALED_DECIMAL], k=1 + n % 9)
        for n in range(30)
    }
    rows = [
        row
        for symbol, values in rates.items()
        for row in make_hash_rate_rows(symbol, values, 48)
    ]
    rows += make_hash_rate_rows("none", [0, None], 24)
    actual = collect_rows(
        regimes(make_df(spark, LOG, rows)).orderBy("symbol", "scrape_date")
    )
    assert {row["symbol"] for row in actual} == set(rates)

    for symbol, daily_rows in groupby(actual, lambda row: row["symbol"]):
        segments = [
            list(group)
            for _, group in groupby(daily_rows, lambda row: row["segment_no"])
        ]
        levels_by_segment = [[row["level"] for row in group] for group in segments]
        levels, split_indices = np.log(np.array(rates[symbol], float)), range(
            1, len(rates[symbol])
        )
        candidate_splits = (
            split
            for size in range(len(levels))
            for split in combinations(split_indices, size)
        )
        assert np.concatenate(levels_by_segment) == pytest.approx(levels)
        assert compute_cost(levels_by_segment) == pytest.approx(
            min(compute_cost(np.split(levels, split)) for split in candidate_splits)
        )
        for segment_no, (segment, segment_levels) in enumerate(
            zip(segments, levels_by_segment, strict=True), 1
        ):
            labels = {(row["segment_no"], row["segment_level"]) for row in segment}
            assert list(labels) == [
                (segment_no, pytest.approx(np.mean(segment_levels)))
            ]


def test_spikes_and_halvings_at_decimal_precision_limits(spark):
    third_of_max = MAX_UNSCALED_DECIMAL // 3
    rates = [third_of_max] * 11 + [
        MAX_UNSCALED_DECIMAL - 1,
        MAX_UNSCALED_DECIMAL,
        third_of_max // 3 + 1,
        third_of_max // 3,
    ]
    result_df = hash_rate.find_spikes(make_series_log(spark, "hash_rate", rates))
    assert collect_sorted_values(result_df, "hash_rate", "kind") == [
        (third_of_max // 3, "collapse"),
        (MAX_UNSCALED_DECIMAL, "surge"),
    ]

    unscaled_rewards = [
        MAX_UNSCALED_DECIMAL,
        MAX_UNSCALED_DECIMAL // 2 + 1,
        MAX_UNSCALED_DECIMAL,
        MAX_UNSCALED_DECIMAL // 2,
        MAX_UNSCALED_DECIMAL - 1,
        MAX_UNSCALED_DECIMAL // 2,
    ]
    result_df = chain.halvings(
        make_series_log(
            spark, "reward", [f"{unscaled}e-18" for unscaled in unscaled_rewards]
        )
    )
    assert collect_sorted_values(result_df, "scrape_time", "exact_half") == [
        (time_at(3), False),
        (time_at(5), True),
    ]


def test_correlations_are_independent_of_block_size(spark, medium_dir):
    log_df = read_table(spark, medium_dir, LOG)
    currency_df = read_table(spark, medium_dir, CURRENCY)
    correlations_df = compute_hash_rate_correlations(
        log_df, currency_df, coins_per_block=3
    )
    assert_same_rows(correlations_df, run_sql(medium_dir, HASH_RATE_CORRELATION))


@pytest.mark.parametrize("nodes_per_task", [1, 7, 1_000_000])
def test_connected_components_of_path_star_and_cycle_graphs(spark, nodes_per_task):
    nodes = [f"n{node_id}" for node_id in Random(7).sample(range(10_000), 500)]
    path = nodes[:300]
    star = nodes[300:480]
    cycle = nodes[480:]
    edges = [
        *pairwise(path),
        *((star[0], node) for node in star[1:]),
        *pairwise(cycle + cycle[:1]),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], ["node", "root"]
    )
    assert collect_sorted_values(
        connected_components(edges_df, nodes_per_task), "node", "root"
    ) == sorted(
        (node, min(component))
        for component in (path, star, cycle)
        for node in component
        if node != min(component)
    )


def test_distinct_symbol_estimates(spark, large_dir):
    symbols_by_date = defaultdict(list)
    for row in read_table_rows(large_dir, LOG):
        symbols_by_date[row["scrape_time"].date()].append(row["symbol"])
    actual = collect_rows(sketches.approx_active_symbols(spark, large_dir))
    assert sorted(row["scrape_date"] for row in actual) == sorted(symbols_by_date)
    for row in actual:
        trailing_week = [
            symbols_by_date[row["scrape_date"] - timedelta(days=days_ago)]
            for days_ago in range(7)
        ]
        assert row["row_count"] == len(trailing_week[0])
        assert row["day_symbols"] == pytest.approx(len(set(trailing_week[0])), rel=0.03)
        assert row["week_symbols"] == pytest.approx(
            len(set().union(*trailing_week)), rel=0.03
        )


def test_distinct_symbol_counts_include_empty_string_and_use_calendar_days(spark):
    rows = [
        {"symbol": s, "scrape_time": time_at(24 * day)}
        for s, day in (("", 0), ("A", 6), ("a", 7))
    ]
    result_df = sketches.active_symbols(make_df(spark, LOG, rows)).orderBy(
        "scrape_date"
    )
    assert [row["week_symbols"] for row in collect_rows(result_df)] == [1, 2, 2]


@pytest.mark.parametrize("kind", ["sample", "awkward"])
def test_quantile_estimates(spark, large_dir, tmp_path, kind):
    data_dir = (
        large_dir
        if kind == "sample"
        else write_tables(tmp_path, generate_random_tables(seed=5))
    )
    groups = run_sql(
        data_dir,
        """SELECT algo, CAST(scrape_time AS DATE) AS day, list_sort(list(difficulty)) AS sorted
           FROM network_status JOIN currency USING (feed_id, symbol)
           WHERE algo IS NOT NULL AND difficulty IS NOT NULL GROUP BY ALL""",
    )
    groups = {(row["algo"], row["day"]): row["sorted"] for row in collect_rows(groups)}
    actual = collect_rows(sketches.approx_difficulty_quantiles(spark, data_dir))
    assert len(actual) == len(groups)
    for row in actual:
        values = groups[row["algo"], row["scrape_date"]]
        assert row["row_count"] == len(values)
        for percentile in (50, 90, 99):
            min_rank = max(1, (percentile - 1) * len(values) // 100)
            max_rank = math.ceil((percentile + 1) * len(values) / 100)
            assert (
                float(values[min_rank - 1])
                <= row[f"p{percentile}"]
                <= float(values[max_rank - 1])
            )


def test_finds_frequent_symbols_when_cardinality_exceeds_sketch_capacity(spark):
    total_rows = 400_000
    log_df = spark.range(total_rows, numPartitions=7).selectExpr(
        """CASE WHEN id % 100 = 1 THEN 'one percent' WHEN id % 250 = 2 THEN 'too rare'
                WHEN id % 3 = 0 THEN '' ELSE CAST(id AS string) END AS symbol"""
    )
    exact_counts = Counter(collect_sorted_values(log_df, "symbol"))
    assert collect_sorted_values(
        sketches.busiest_symbols(log_df), "symbol", "approx_count", "total_rows"
    ) == [
        (
            symbol,
            pytest.approx(exact_counts[symbol], abs=0.002 * total_rows),
            total_rows,
        )
        for symbol in ("", "one percent")
    ]


@pytest.mark.parametrize(
    "report",
    [
        thin,
        hash_rate.smooth,
        regimes,
        sketches.active_symbols,
        sketches.busiest_symbols,
    ],
)
def test_report_returns_no_rows_for_empty_log(spark, report):
    assert collect_rows(report(make_df(spark, LOG, []))) == []
