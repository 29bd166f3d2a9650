"""Single-pass backfills, equivalent to loading every staged run sequentially into empty tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chaintrail.operators.currency import get_first_seen_versions, get_latest_versions
from chaintrail.operators.status import (
    build_change_log,
    latest_runs,
    link_runs,
    filter_by_runs,
)
from chaintrail.operators.timeline import Timeline
from chaintrail.operators.validation import accepted_rows, accepted_runs
from chaintrail.plans.writers import with_update_time
from chaintrail.sources.catalog import read_table
from chaintrail.sources.scratch import materialize
from chaintrail.tables import (
    CURRENCY,
    CURRENCY_STAGING,
    HISTORY,
    SCRAPE_RUNS,
    SERIES_KEY,
    STATUS_STAGING,
)


def read_status_queue(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the runs that pass the status loader's validation, and all staged status rows.

    The runs are materialized because they are reused and validating them requires a full scan.
    """
    staged = read_table(spark, data_dir, STATUS_STAGING)
    return (
        materialize(accepted_runs(read_table(spark, data_dir, SCRAPE_RUNS), staged)),
        staged,
    )


def status_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the change log of each coin's network status."""
    runs, staged = read_status_queue(spark, data_dir)
    return with_update_time(build_change_log(staged, link_runs(runs)))


def latest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's latest accepted snapshot. Coins missing from it are omitted."""
    staged = read_table(spark, data_dir, STATUS_STAGING)
    runs = accepted_runs(read_table(spark, data_dir, SCRAPE_RUNS), staged)
    return with_update_time(filter_by_runs(staged, latest_runs(runs)))


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's distinct name and algorithm pairs with their first-seen times."""
    valid_df = accepted_rows(read_table(spark, data_dir, CURRENCY_STAGING))
    return with_update_time(get_first_seen_versions(valid_df)).select(HISTORY.columns)


def currency_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's latest name and algorithm with the time they last changed."""
    staged = read_table(spark, data_dir, CURRENCY_STAGING)
    current = get_latest_versions(
        Timeline.of(staged, SERIES_KEY), accepted_rows(staged)
    )
    return with_update_time(current).select(CURRENCY.columns)
