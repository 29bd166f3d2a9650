"""Coin listing analytics: listings and delistings, the current leaderboard and renamed coins."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintrail.functions.numbers import negated
from chaintrail.operators.components import connected_components
from chaintrail.operators.joins import splittable_join
from chaintrail.operators.sequences import with_rank
from chaintrail.operators.status import link_runs, previous_run_rows, filter_by_runs
from chaintrail.operators.timeline import Timeline, following, running_count
from chaintrail.plans.backfill import read_status_queue
from chaintrail.sources.catalog import read_table, read_tables
from chaintrail.tables import (
    CURRENCY,
    FEED_KEY,
    HISTORY,
    LATEST,
    METRIC_COLUMNS,
    READING_KEY,
    RUN_KEY,
    SERIES_KEY,
    VERSION_KEY,
)

# Aggregation levels of the cube, indexed by the grouping ID of (feed_id, algo).
_GRAINS = ["feed_algo", "feed", "algo", "all"]


def count_snapshot_diffs(runs: DataFrame, readings: DataFrame) -> DataFrame:
    """Count each run's added, dropped, changed and unchanged coins relative to the previous run."""
    metrics = F.struct(*METRIC_COLUMNS)
    current_rows = filter_by_runs(readings, runs).select(
        *READING_KEY, metrics.alias("new")
    )
    previous_rows = previous_run_rows(readings, link_runs(runs)).select(
        *READING_KEY, metrics.alias("old")
    )
    metrics_equal = " AND ".join(
        f"new.{metric} = old.{metric}" for metric in METRIC_COLUMNS
    )
    conditions = {
        "added": "old IS NULL",
        "dropped": "new IS NULL",
        "changed": f"old IS NOT NULL AND new IS NOT NULL AND ({metrics_equal}) IS NOT TRUE",
        "unchanged": metrics_equal,
    }
    counts = (
        current_rows.join(previous_rows, READING_KEY, "full")
        .groupBy(*RUN_KEY)
        .agg(
            *(
                F.count_if(F.expr(condition)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    return (
        runs.select(*RUN_KEY).join(counts, RUN_KEY, "left").fillna(0, list(conditions))
    )


def find_listing_periods(runs: DataFrame, readings: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive runs that list a symbol (gaps and islands)."""
    timeline = Timeline.of(runs, FEED_KEY)
    numbered_runs = timeline.scan(
        runs, run_no=running_count(), next_time=following(F.col("scrape_time"))
    )
    listings = readings.select(*READING_KEY).join(
        numbered_runs.select(*RUN_KEY, "run_no", "next_time"), RUN_KEY
    )
    return (
        timeline.derived(readings, SERIES_KEY)
        .scan(listings, sighting_no=running_count())
        .groupBy(*SERIES_KEY, F.expr("run_no - sighting_no").alias("runs_missed"))
        .agg(
            F.min("scrape_time").alias("first_seen"),
            F.max("scrape_time").alias("last_seen"),
            F.count("*").alias("run_count"),
            F.max_by("next_time", "scrape_time").alias("dropped_at"),
        )
        .drop("runs_missed")
    )


def build_leaderboard(latest: DataFrame, currency: DataFrame) -> DataFrame:
    """Join the latest rows to their attributes and rank by hash rate per feed and algorithm."""
    rate = F.col("hash_rate")
    # Treat unreported rates as zero so they sort after all ranked rows.
    coins = latest.join(currency.select(*VERSION_KEY), SERIES_KEY, "left").withColumn(
        "standing", negated(F.greatest(rate, F.lit(0)))
    )
    ranked = with_rank(
        Timeline.of(coins, [*FEED_KEY, "algo"], ["standing", "symbol"]), coins
    )
    hash_rank = F.when(rate > 0, F.col("rank").cast("int"))
    return ranked.select(
        *VERSION_KEY, "scrape_time", *METRIC_COLUMNS, hash_rank.alias("hash_rank")
    )


def count_currencies(currency: DataFrame, latest: DataFrame) -> DataFrame:
    """Count known and listed currencies by feed and algorithm, labelling subtotals in `grain`."""
    return (
        currency.join(
            latest.selectExpr(*SERIES_KEY, "true AS listed"), SERIES_KEY, "left"
        )
        .cube(*FEED_KEY, "algo")
        .agg(
            F.lit(_GRAINS)[F.grouping_id()].alias("grain"),
            F.count("*").alias("known_count"),
            F.count("listed").alias("listed_count"),
            F.count_distinct("symbol").alias("symbol_count"),
        )
        .select(
            "grain", *FEED_KEY, "algo", "known_count", "listed_count", "symbol_count"
        )
    )


def find_identity_groups(history: DataFrame) -> DataFrame:
    """Group symbols into connected components by shared name.

    Each symbol is returned with its group's minimum symbol and size. Name matching ignores
    surrounding spaces and ASCII case. Symbols are linked to the minimum symbol for each name
    rather than pairwise, so a common name produces only one edge per symbol.
    """
    normalized_name = F.translate(
        F.trim("name"), string.ascii_uppercase, string.ascii_lowercase
    )
    names = (
        history.select("symbol", normalized_name.alias("name"))
        .filter("name != ''")
        .distinct()
    )
    roots = names.groupBy("name").agg(F.min("symbol").alias("root"))
    edges = splittable_join(names, roots, ["name"]).selectExpr("symbol AS node", "root")

    members = connected_components(edges.filter("node != root")).toDF(
        "symbol", "group_symbol"
    )
    member_counts = members.groupBy("group_symbol").count()
    return (
        history.select("symbol")
        .distinct()
        .join(members, "symbol", "left")
        .withColumn("group_symbol", F.coalesce("group_symbol", "symbol"))
        .transform(splittable_join, member_counts, ["group_symbol"], "left")
        .selectExpr("symbol", "group_symbol", "1 + coalesce(count, 0) AS group_size")
    )


def snapshot_diff_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coin counts by change type between consecutive accepted snapshots."""
    return count_snapshot_diffs(*read_status_queue(spark, data_dir))


def listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each coin was listed, delisted and relisted."""
    return find_listing_periods(*read_status_queue(spark, data_dir))


def latest_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listed coin's attributes and metrics, ranked by hash rate per algorithm."""
    return build_leaderboard(*read_tables(spark, data_dir, [LATEST, CURRENCY]).values())


def algo_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report known and currently listed currency counts by feed and algorithm, with subtotals."""
    return count_currencies(*read_tables(spark, data_dir, [CURRENCY, LATEST]).values())


def currency_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report symbols that identify the same coin across renames and ticker changes."""
    return find_identity_groups(read_table(spark, data_dir, HISTORY))
