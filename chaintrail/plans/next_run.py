"""Dry runs and individual steps of the next load, which applies one run per feed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintrail.operators.currency import (
    changed_currencies,
    merge_actions,
    new_currencies,
    new_versions,
    upsert_snapshot,
)
from chaintrail.operators.joins import splittable_join, prune_by_run_spans
from chaintrail.operators.status import first_runs, latest_runs, filter_by_runs
from chaintrail.operators.validation import accepted_runs
from chaintrail.plans.writers import TableWriter, create_tables, with_update_time
from chaintrail.sources.catalog import Tables, read_table, read_tables
from chaintrail.sources.scratch import Scratch, materialize
from chaintrail.sources.store import new_store
from chaintrail.tables import (
    ATTRIBUTE_COLUMNS,
    CURRENCY,
    CURRENCY_STAGING,
    FEED_KEY,
    HISTORY,
    LATEST,
    LOG,
    METRIC_COLUMNS,
    RUN_KEY,
    SCRAPE_RUNS,
    SERIES_KEY,
    STATUS_STAGING,
    VERSION_KEY,
)


def next_currency_runs(staged: DataFrame) -> DataFrame:
    """Return each feed's earliest staged currency run that passes all constraint checks.

    A feed's later runs are validated only if its first run is rejected. The result is materialized
    so that downstream joins have size statistics and do not recompute the checks.
    """

    def filter_valid_runs(candidates: DataFrame) -> DataFrame:
        return accepted_runs(candidates, prune_by_run_spans(staged, candidates))

    with Scratch(staged.sparkSession) as scratch:
        runs = scratch.save(staged.select(*RUN_KEY).distinct())
        valid_first_runs = scratch.save(filter_valid_runs(first_runs(runs)))
        remaining_runs = splittable_join(runs, valid_first_runs, FEED_KEY, "left_anti")
        return materialize(
            valid_first_runs.union(first_runs(filter_valid_runs(remaining_runs)))
        )


def next_status_runs(
    runs: DataFrame, staged: DataFrame, *tables: DataFrame
) -> DataFrame:
    """Return each feed's earliest valid run that is newer than the feed's rows in `tables`."""
    stored_runs = reduce(DataFrame.union, (table.select(*RUN_KEY) for table in tables))
    high_watermarks = latest_runs(stored_runs).withColumnRenamed(
        "scrape_time", "stored_time"
    )
    candidates = splittable_join(
        accepted_runs(runs, staged), high_watermarks, FEED_KEY, "left"
    )
    return first_runs(
        candidates.filter("stored_time IS NULL OR scrape_time > stored_time")
    )


def preview_currency_merge(
    staged: DataFrame, currency: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the merge `action` for each incoming or stored symbol in feeds with a next run."""
    runs = next_currency_runs(staged)
    known_versions = history.select(*VERSION_KEY, F.lit(False).alias("new_version"))
    incoming = filter_by_runs(prune_by_run_spans(staged, runs), runs)
    snapshot = incoming.join(known_versions, VERSION_KEY, "left").fillna(
        {"new_version": True}
    )
    stored = currency.selectExpr(*VERSION_KEY, "false AS new_version")
    return merge_actions(
        splittable_join(stored, runs, FEED_KEY, "left_semi"), snapshot
    ).selectExpr(
        *SERIES_KEY,
        "action",
        *(f"stored.{column} AS old_{column}" for column in ATTRIBUTE_COLUMNS),
        *(f"merged.{column}" for column in ATTRIBUTE_COLUMNS),
        "coalesce(incoming.new_version, false) AS new_version",
    )


def explain_changes(
    snapshot: DataFrame,
    latest: DataFrame,
    join_keys: Sequence[str] = SERIES_KEY,
    metrics: Sequence[str] = METRIC_COLUMNS,
) -> DataFrame:
    """Return the rows that would be logged, given one snapshot per feed.

    The added `reason` column is 'new', 'changed' or 'null_metric'.
    """
    stored = F.col("stored")
    # False if any metric differs; otherwise null if any metric is null on either side.
    metrics_equal = reduce(
        and_, (stored[metric] == F.col(metric) for metric in metrics)
    )
    reason = F.when(stored.isNull(), "new").when(~metrics_equal, "changed")
    reason = reason.when(metrics_equal.isNull(), "null_metric")
    return (
        snapshot.join(
            latest.select(*join_keys, F.struct(*metrics).alias("stored")),
            list(join_keys),
            "left",
        )
        .select(*snapshot.columns, reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def _next_currency_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = read_table(spark, data_dir, CURRENCY_STAGING)
    return with_update_time(filter_by_runs(staged, next_currency_runs(staged))).select(
        CURRENCY.columns
    )


def currency_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which symbols the next currency load would insert, update or leave unchanged."""
    tables = read_tables(spark, data_dir, [CURRENCY_STAGING, CURRENCY, HISTORY])
    return preview_currency_merge(*tables.values())


def currency_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming rows that the next currency load would apply as updates."""
    stored = read_table(spark, data_dir, CURRENCY)
    return changed_currencies(stored, _next_currency_snapshot(spark, data_dir))


def currency_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the next currency load would insert."""
    stored = read_table(spark, data_dir, CURRENCY)
    return new_currencies(stored, _next_currency_snapshot(spark, data_dir))


def currency_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full dimension table as it would be after the next currency upsert."""
    stored = read_table(spark, data_dir, CURRENCY)
    return upsert_snapshot(stored, _next_currency_snapshot(spark, data_dir))


def currency_history_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions that the next currency load would append to the history table."""
    history = read_table(spark, data_dir, HISTORY)
    return new_versions(history, _next_currency_snapshot(spark, data_dir))


def status_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the next status load would log, with the reason for each."""
    tables = read_tables(spark, data_dir, [SCRAPE_RUNS, STATUS_STAGING, LATEST])
    snapshot = filter_by_runs(
        tables[STATUS_STAGING], next_status_runs(*tables.values())
    )
    return explain_changes(snapshot, tables[LATEST])


def _next_status_load(spark: SparkSession, data_dir: str) -> tuple[Tables, DataFrame]:
    """Return the status tables and the next run that the loader would apply for each feed."""
    tables = read_tables(spark, data_dir, [SCRAPE_RUNS, STATUS_STAGING, LOG, LATEST])
    return tables, next_status_runs(*tables.values())


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the log with the changes from each feed's next run appended."""
    store, (tables, runs) = new_store(spark, "append"), _next_status_load(
        spark, data_dir
    )
    changes = explain_changes(
        filter_by_runs(tables[STATUS_STAGING], runs), tables[LATEST]
    )
    with store.transaction() as transaction:
        transaction.replace(LOG, tables[LOG])
        transaction.append(LOG, with_update_time(changes))
    return store.read(LOG)


def status_latest_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the latest table, replacing each feed's rows with its next run."""
    store, (tables, runs) = new_store(spark, "replace"), _next_status_load(
        spark, data_dir
    )
    create_tables(store, {LATEST: tables[LATEST]})
    with store.transaction() as transaction:
        TableWriter(transaction).replace_latest(tables[STATUS_STAGING], runs)
    return store.read(LATEST)
