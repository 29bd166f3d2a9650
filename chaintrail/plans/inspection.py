"""Lookup queries and data quality checks for the stored and staging tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintrail.operators.currency import new_versions
from chaintrail.operators.joins import splittable_join
from chaintrail.operators.validation import constraint_violations
from chaintrail.sources.catalog import Tables, read_table, read_tables, union_tables
from chaintrail.tables import (
    CURRENCY,
    CURRENCY_STAGING,
    FEED_KEY,
    HISTORY,
    LATEST,
    LOG,
    METRIC_COLUMNS,
    SERIES_KEY,
    STATUS_STAGING,
)

# The coin that prices are quoted in, which every feed lists.
BASE_SYMBOL = "QZVL"

# Maps each finding to a SQL predicate over the per-series summary that `audit` builds.
_AUDIT_CHECKS = {
    "no_currency": "has_null IS NULL",
    "null_attribute": "has_null",
    "version_missing": "NOT has_null AND unrecorded",
    "never_logged": "listed IS NOT NULL AND logged IS NULL",
    "latest_differs": "listed != logged",
    "log_ahead": "logged_at > snapshot_time",
}


def lookup_symbol(tables: Tables, symbol: str) -> DataFrame:
    """Return the rows from each table that match `symbol` exactly."""
    return union_tables(
        {table: df.filter(F.col("symbol") == symbol) for table, df in tables.items()}
    )


def count_rows(tables: Tables) -> DataFrame:
    """Return the row count of each table as `cnt`."""
    counts = (
        df.selectExpr(f"'{table.name}' AS table_name", "count(*) AS cnt")
        for table, df in tables.items()
    )
    return reduce(DataFrame.union, counts)


def get_latest_log_rows(log: DataFrame) -> DataFrame:
    """Return the latest log row for each series."""
    latest_cols = (
        F.max_by(c, "scrape_time").alias(c) for c in log.columns if c not in SERIES_KEY
    )
    return log.groupBy(*SERIES_KEY).agg(*latest_cols).select(*log.columns)


def audit(tables: Tables) -> DataFrame:
    """Return inconsistencies between the four stored tables, one row per series and `finding`.

    Each table contributes at most one summary row per series, and one aggregation merges them.
    """
    currency = tables[CURRENCY]
    history = tables[HISTORY]
    latest = tables[LATEST]
    metrics = f"struct({', '.join(METRIC_COLUMNS)})"
    latest_log = get_latest_log_rows(tables[LOG])
    summaries = [
        currency.selectExpr(*SERIES_KEY, "name IS NULL OR algo IS NULL AS has_null"),
        new_versions(history, currency).selectExpr(*SERIES_KEY, "true AS unrecorded"),
        history.select(*SERIES_KEY),
        latest.selectExpr(*SERIES_KEY, f"{metrics} AS listed"),
        latest_log.selectExpr(
            *SERIES_KEY, f"{metrics} AS logged", "scrape_time AS logged_at"
        ),
    ]
    merged = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), summaries
    )
    agg_cols = (
        F.max(column).alias(column)
        for column in merged.columns
        if column not in SERIES_KEY
    )
    snapshot_times = latest.groupBy(*FEED_KEY).agg(
        F.max("scrape_time").alias("snapshot_time")
    )
    findings = F.array(
        *(F.when(F.expr(check), finding) for finding, check in _AUDIT_CHECKS.items())
    )
    return (
        merged.groupBy(*SERIES_KEY)
        .agg(*agg_cols)
        .transform(splittable_join, snapshot_times, FEED_KEY, "left")
        .select(*SERIES_KEY, F.explode(F.array_compact(findings)).alias("finding"))
    )


def _read_log(spark: SparkSession, data_dir: str, symbol: str | None) -> DataFrame:
    log = read_table(spark, data_dir, LOG)
    return log if symbol is None else log.filter(F.col("symbol") == symbol)


def symbol_lookup(
    spark: SparkSession, data_dir: str, symbol: str = BASE_SYMBOL
) -> DataFrame:
    """Return all stored rows for one symbol across all feeds."""
    return lookup_symbol(read_tables(spark, data_dir), symbol)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each stored table."""
    return count_rows(read_tables(spark, data_dir))


def symbol_counts(
    spark: SparkSession, data_dir: str, symbol: str | None = None
) -> DataFrame:
    """Count logged changes per feed and symbol, optionally filtered to one symbol."""
    return (
        _read_log(spark, data_dir, symbol)
        .groupBy(*SERIES_KEY)
        .agg(F.count("*").alias("cnt"))
    )


def status_most_recent(
    spark: SparkSession, data_dir: str, symbol: str | None = None
) -> DataFrame:
    """Return the latest log row per feed for one or all symbols, including delisted coins."""
    return get_latest_log_rows(_read_log(spark, data_dir, symbol))


def store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the four stored tables and report their inconsistencies per series."""
    return audit(read_tables(spark, data_dir))


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staged rows that would violate the stored tables' key or length constraints."""
    staged = read_tables(spark, data_dir, [CURRENCY_STAGING, STATUS_STAGING])
    violations = (
        constraint_violations(df).selectExpr(f"'{table.name}' AS table_name", "*")
        for table, df in staged.items()
    )
    return reduce(DataFrame.union, violations)
