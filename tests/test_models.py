"""Model tests: accuracy on held-out data, data leakage, and edge-case input."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chaintrail.models import delisting, forecast
from chaintrail.models.anomalies import score_rows
from chaintrail.models.clusters import CLUSTER_FEATURES, cluster_series
from chaintrail.models.imputation import estimate_hash_rates, is_held_out
from chaintrail.sources.catalog import read_table
from chaintrail.tables import LATEST, LOG
from tests.generated import generate_random_tables
from tests.support import (
    assert_same_rows,
    time_at,
    make_df,
    collect_rows,
    run_sql,
    make_series_log,
    collect_sorted_values,
)

DAILY_PAIRS_SQL = """
WITH closes AS (
    SELECT feed_id, symbol, CAST(scrape_time AS DATE) AS scrape_date,
           arg_max(difficulty, scrape_time) AS close_difficulty
    FROM network_status WHERE difficulty > 0 GROUP BY ALL),
pairs AS (
    SELECT t.*, y.close_difficulty AS previous_close
    FROM closes t JOIN closes y USING (feed_id, symbol)
    WHERE t.scrape_date = y.scrape_date + 1)
"""

MODELS = {
    "estimated_hash_rate": estimate_hash_rates,
    "forecast": forecast.backtest,
    "risk": lambda log: delisting.backtest(log, LATEST.empty(log.sparkSession)),
    "cluster_id": cluster_series,
    "anomaly_score": score_rows,
}


@pytest.fixture(scope="module")
def log(spark, medium_dir):
    return read_table(spark, medium_dir, LOG)


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(collect_rows(df))


def perturb_metrics(log, condition, *metrics):
    """Multiply the given metrics by a factor from 2 to 8 in rows matching the condition."""
    factor = F.when(condition, 2 + F.pmod(F.hash("scrape_time"), F.lit(7)))
    perturbed_columns = {
        m: F.coalesce((F.col(m) * factor).cast(LOG.types[m]), m) for m in metrics
    }
    return log.withColumns(perturbed_columns)


def test_imputation_beats_constant_ratio_baseline_on_held_out_coins(log):
    pdf = to_pandas(estimate_hash_rates(log).join(log.drop("hash_rate"), LOG.key))
    assert len(pdf) == log.where("difficulty > 0").count()
    assert list(pdf.held_out) == [
        sum(map(ord, symbol)) % 5 == 0 for symbol in pdf.symbol
    ]

    pdf = pdf.astype({"hash_rate": float, "difficulty": float}).query("hash_rate > 0")
    ratio = pdf.hash_rate / pdf.difficulty
    holdout_mask = pdf.held_out
    baseline_error = (
        np.log(ratio[holdout_mask] / ratio[~holdout_mask].median()).abs().median()
    )
    model_error = (
        np.log(pdf.estimated_hash_rate / pdf.hash_rate)[holdout_mask].abs().median()
    )
    assert model_error < 0.1 * baseline_error


def test_held_out_rates_do_not_leak_into_estimates(log):
    perturbed_df = perturb_metrics(
        log, is_held_out(F.col("symbol")), "hash_rate", "avg_hash_rate"
    )
    perturbed_df = perturbed_df.repartition(5)
    assert_same_rows(
        *(estimate_hash_rates(df).drop("hash_rate") for df in (log, perturbed_df))
    )


def test_holdout_split_uses_symbol_code_points(spark):
    symbols = ["", "A", "B", "\n", "A ", "é", *(chr(0x1F600 + n) for n in range(5))]
    log_df = make_df(
        spark, LOG, [{"symbol": symbol, "difficulty": "1"} for symbol in symbols]
    )
    actual = collect_sorted_values(
        estimate_hash_rates(log_df.fillna(1, "feed_id")), "symbol", "held_out"
    )
    assert actual == sorted(
        (symbol, sum(map(ord, symbol)) % 5 == 0) for symbol in symbols
    )


def test_estimates_are_null_without_training_rows(spark):
    estimates_df = estimate_hash_rates(make_series_log(spark, "difficulty", ["1", "2"]))
    assert collect_sorted_values(estimates_df, "estimated_hash_rate") == [None, None]


def test_forecasts_beat_previous_close_baseline(log, medium_dir):
    result_df = forecast.backtest(log)
    last_week = (
        "scrape_date > (SELECT CAST(max(scrape_time) AS DATE) - 7 FROM network_status)"
    )
    expected = run_sql(medium_dir, f"{DAILY_PAIRS_SQL} FROM pairs WHERE {last_week}")
    assert_same_rows(result_df.drop("forecast"), expected)

    def compute_log_rmse(prediction_col):
        residual = F.log(prediction_col) - F.log("close_difficulty")
        return result_df.select(F.sqrt(F.avg(residual * residual))).first()[0]

    assert compute_log_rmse("forecast") < 0.98 * compute_log_rmse("previous_close")


def test_same_day_and_future_data_do_not_leak_into_forecasts(log):
    result_df = forecast.backtest(log)
    for day in sorted(set(collect_sorted_values(result_df, "scrape_date")))[::4]:
        is_on_or_after_day = F.col("scrape_time").cast("date") >= day
        perturbed_df = perturb_metrics(
            log, is_on_or_after_day, "difficulty", "hash_rate"
        )
        assert_same_rows(
            *(
                df.where(F.col("scrape_date") <= day).drop("close_difficulty")
                for df in (result_df, forecast.backtest(perturbed_df))
            )
        )


def test_delisted_coins_get_higher_risk_scores(spark, large_dir):
    result_df = delisting.delisting_risk(spark, large_dir)
    expected_sql = """
        SELECT DISTINCT feed_id, symbol, l.scrape_time IS NULL AS delisted
        FROM (SELECT *, max(scrape_time) OVER () - scrape_time AS age FROM network_status)
        LEFT JOIN network_status_latest l USING (feed_id, symbol)
        WHERE age BETWEEN INTERVAL 168 HOURS AND INTERVAL 240 HOURS"""
    assert_same_rows(result_df.drop("risk"), run_sql(large_dir, expected_sql))

    pdf = to_pandas(result_df)
    delisted_risks = pdf.risk[pdf.delisted].to_numpy()
    listed_risks = pdf.risk[~pdf.delisted].to_numpy()
    assert pdf.risk.between(0, 1).all()
    assert (delisted_risks[:, None] > listed_risks).mean() > 0.78


def test_rows_after_cutoff_do_not_leak_into_risk_scores(log):
    cutoff = F.lit(
        str(max(collect_sorted_values(log, "scrape_time")) - timedelta(days=7))
    ).cast("timestamp_ntz")
    truncated_df = log.where(F.col("scrape_time") <= cutoff)
    assert_same_rows(
        delisting.predict_delisting_risk(log, cutoff),
        delisting.predict_delisting_risk(truncated_df, cutoff),
    )


def test_active_period_bounds_are_inclusive(spark):
    times = {
        "early": time_at(-72, -1),
        "first": time_at(-72),
        "last": time_at(0),
        "late": time_at(0, 1),
    }
    times["end"] = time_at(168)
    rows = [
        {"feed_id": 1, "symbol": symbol, "scrape_time": time}
        for symbol, time in times.items()
    ]
    assert collect_sorted_values(
        MODELS["risk"](make_df(spark, LOG, rows)), "symbol"
    ) == ["first", "last"]


def test_clustering_converges_with_low_inertia(log, medium_dir):
    result_df = cluster_series(log)
    features_sql = f"""{DAILY_PAIRS_SQL}
        SELECT feed_id, symbol, round(avg(move), 6) drift, round(stddev_pop(move), 6) volatility
        FROM (SELECT *, ln(close_difficulty) - ln(previous_close) AS move FROM pairs)
        GROUP BY ALL HAVING count(*) >= 7"""
    assert_same_rows(result_df.drop("cluster_id"), run_sql(medium_dir, features_sql))

    pdf = to_pandas(result_df)
    scaled_features = pdf[CLUSTER_FEATURES] / pdf[CLUSTER_FEATURES].std(ddof=0)
    centroids = scaled_features.groupby(pdf.cluster_id).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == pdf.cluster_id).mean() >= 0.99
    assert squared_distances.min(axis=1).sum() <= 0.35 * scaled_features.size


def test_injected_anomalies_get_highest_scores(log):
    is_injected = (F.pmod(F.xxhash64(*LOG.key), F.lit(300)) == 0) & (
        F.col("hash_rate") > 0
    )
    perturbed_df = perturb_metrics(
        log.withColumn("planted", is_injected), F.col("planted"), "hash_rate"
    )
    pdf = to_pandas(score_rows(perturbed_df).join(perturbed_df.fillna(False), LOG.key))
    assert len(pdf) == log.count()
    assert (pdf.anomaly_score.rank(pct=True)[pdf.planted] > 0.95).mean() > 0.9
    assert (pdf.main_metric[pdf.planted] == "hash_rate").mean() > 0.9


def make_coin_history(symbol, log_difficulties, seconds_per_block=60):
    """Yield two rows per day: one with the given log difficulty and a noon row with invalid metrics."""
    for day, log_difficulty in enumerate(log_difficulties):
        series_key = {"feed_id": 1, "symbol": symbol}
        yield series_key | {
            "scrape_time": time_at(24 * day),
            "current_blocks": day * 86_400 // seconds_per_block,
            "difficulty": f"{math.exp(log_difficulty):.12f}",
            "hash_rate": int(math.exp(log_difficulty) * 1e12 / seconds_per_block),
        }
        yield series_key | {
            "scrape_time": time_at(24 * day + 12),
            "difficulty": "-1",
            "hash_rate": 0,
        }


def test_imputation_generalizes_to_unseen_block_time(spark):
    block_times = {"A": 600, "B": 30, "C": 60}
    rows = [
        row
        for s, block_time in block_times.items()
        for row in make_coin_history(s, [1, 2, 1], block_time)
    ]
    estimates = collect_rows(
        estimate_hash_rates(make_df(spark, LOG, rows)).where("held_out")
    )
    assert len(estimates) == 3
    for row in estimates:
        assert row["estimated_hash_rate"] == pytest.approx(
            float(row["hash_rate"]), rel=0.001
        )


def test_forecasts_extrapolate_constant_trends(spark):
    trends = {"up": 0.03, "down": -0.02, "": 0.0, "slow": 0.01}
    rows = [
        row
        for s, trend in trends.items()
        for row in make_coin_history(s, trend * np.arange(20))
    ]
    forecasts = collect_rows(forecast.backtest(make_df(spark, LOG, rows)))
    assert len(forecasts) == 7 * len(trends)
    for row in forecasts:
        assert row["forecast"] == pytest.approx(
            float(row["close_difficulty"]), rel=0.003
        )


@pytest.mark.parametrize("warning_sign", [-0.1, 0.1])
def test_risk_model_learns_trend_preceding_past_delistings(spark, warning_sign):
    coins = {f"gone{n}": warning_sign * np.arange(14 + n) for n in range(3)}
    coins |= {f"steady{n}": np.zeros(21) for n in range(3)} | {
        "next": warning_sign * np.arange(21)
    }
    rows = [
        row
        for symbol, levels in coins.items()
        for row in make_coin_history(symbol, levels)
    ]
    cutoff = F.lit(str(time_at(24 * 20))).cast("timestamp_ntz")
    risks = dict(
        collect_sorted_values(
            delisting.predict_delisting_risk(make_df(spark, LOG, rows), cutoff),
            "symbol",
            "risk",
        )
    )
    assert risks.pop("next") > 0.5 > max(risks.values())


@pytest.mark.parametrize("warning_sign", [-0.1, 0.1])
def test_risk_model_trains_on_coins_delisted_months_before_cutoff(spark, warning_sign):
    coins = {f"gone{n}": warning_sign * np.arange(7) for n in range(20)}
    coins |= {
        "steady": np.zeros(91),
        "next": warning_sign * (np.arange(91) - 83).clip(0),
    }
    rows = [
        row
        for symbol, levels in coins.items()
        for row in make_coin_history(symbol, levels)
    ]
    cutoff = F.lit(str(time_at(24 * 90))).cast("timestamp_ntz")
    risks = dict(
        collect_sorted_values(
            delisting.predict_delisting_risk(make_df(spark, LOG, rows), cutoff),
            "symbol",
            "risk",
        )
    )
    assert risks["next"] > 0.5 > risks["steady"]


def test_clustering_recovers_four_synthetic_groups(spark):
    days = np.arange(11)
    rows = [
        row
        for group_id, (drift, amplitude) in enumerate(
            [(0, 0), (0.1, 0), (0, 0.2), (0.1, 0.2)]
        )
        for n in range(5)
        for row in make_coin_history(
            f"{group_id}-{n}", (drift + n / 1_000) * days + amplitude * (days % 2)
        )
    ]
    assignments = collect_sorted_values(
        cluster_series(make_df(spark, LOG, rows)), "symbol", "cluster_id"
    )
    assert sorted(
        cluster_id for _, cluster_id in {(s[0], c) for s, c in assignments}
    ) == [0, 1, 2, 3]


def test_single_metric_change_is_more_anomalous_than_larger_correlated_changes(spark):
    rows = list(make_coin_history("A", np.random.default_rng(0).normal(0, 0.5, 200)))
    rows[-2]["hash_rate"] = int(rows[-2]["hash_rate"] * 1.3)
    top_anomaly = max(
        collect_rows(score_rows(make_df(spark, LOG, rows))),
        key=lambda row: row["anomaly_score"],
    )
    assert top_anomaly["scrape_time"] == rows[-2]["scrape_time"]


@pytest.mark.parametrize("output", MODELS)
def test_outputs_are_finite_for_random_constant_extreme_and_empty_logs(spark, output):
    base_row = {"feed_id": 1, "symbol": "B", "difficulty": "2", "hash_rate": "5"}
    constant_rows = [base_row | {"scrape_time": time_at(24 * day)} for day in range(20)]
    extreme_metrics = [
        {"current_blocks": 2**63 - 1, "difficulty": "9" * 20, "hash_rate": "1"},
        {"current_blocks": -(2**63), "difficulty": "1e-18", "hash_rate": "9" * 38},
    ]
    extreme_rows = [
        row | extreme_metrics[day % 2] for day, row in enumerate(constant_rows[:19])
    ]
    for rows in (generate_random_tables(seed=8)[LOG], constant_rows, extreme_rows):
        values = collect_sorted_values(
            MODELS[output](make_df(spark, LOG, rows)), output
        )
        assert values
        assert all(0 <= value < math.inf for value in values)
    assert collect_rows(MODELS[output](make_df(spark, LOG, []))) == []
