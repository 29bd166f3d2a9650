"""Compute the change log and the latest snapshot for any number of runs at once.

A row is logged unless its feed's previous run has the same symbol with all five metrics equal. The
comparison is not null-safe, so a row with a null metric is always logged. A symbol that reappears
after being absent is also logged.

Runs are passed separately from their rows because an empty run still counts. Rows are joined to
their predecessors on run and symbol, so neither a high-volume feed nor a common symbol causes
data skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintrail.operators.joins import splittable_join
from chaintrail.operators.timeline import Save, Timeline, previous
from chaintrail.sources.scratch import materialize
from chaintrail.tables import FEED_KEY, METRIC_COLUMNS, READING_KEY, RUN_KEY


def link_runs(
    runs: DataFrame, timeline: Timeline | None = None, save: Save = materialize
) -> DataFrame:
    """Return each run's key and the `previous_time` in its feed, which is null for the first run."""
    timeline = timeline or Timeline.of(runs, FEED_KEY)
    links = timeline.scan(runs, previous_time=previous(F.col("scrape_time")))
    return timeline.computed_once(links.select(*RUN_KEY, "previous_time"), save)


def first_runs(runs: DataFrame) -> DataFrame:
    """Return the earliest run for each feed."""
    return runs.groupBy(*FEED_KEY).agg(F.min("scrape_time").alias("scrape_time"))


def latest_runs(runs: DataFrame) -> DataFrame:
    """Return the latest run for each feed."""
    return runs.groupBy(*FEED_KEY).agg(F.max("scrape_time").alias("scrape_time"))


def filter_by_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the rows that belong to one of `runs`."""
    return splittable_join(df, runs.select(*RUN_KEY), RUN_KEY, "left_semi")


def previous_run_rows(
    df: DataFrame, links: DataFrame, latest: DataFrame | None = None
) -> DataFrame:
    """Return the previous run's rows for each linked run, keyed by the later run's time.

    If `latest` is given, it supplies the previous rows for each feed's first run.
    """
    renamed = df.withColumnRenamed("scrape_time", "previous_time")
    prev_df = renamed.join(links, [*FEED_KEY, "previous_time"]).select(
        *READING_KEY, *METRIC_COLUMNS
    )
    if latest is None:
        return prev_df
    stored = splittable_join(
        latest.drop("scrape_time"), links.filter("previous_time IS NULL"), FEED_KEY
    )
    return prev_df.union(stored.select(*READING_KEY, *METRIC_COLUMNS))


def build_change_log(
    df: DataFrame, links: DataFrame, latest: DataFrame | None = None
) -> DataFrame:
    """Return the change log rows that loading the linked runs sequentially would produce."""
    prev_df = previous_run_rows(df, links, latest)
    # Put the timestamp first: sorting is fastest when the leading column has high cardinality.
    join_keys = ["scrape_time", *FEED_KEY, "symbol", *METRIC_COLUMNS]
    return (
        filter_by_runs(df, links)
        .join(prev_df, join_keys, "left_anti")
        .select(*READING_KEY, *METRIC_COLUMNS)
    )


def replace_feeds(
    stored_df: DataFrame, new_df: DataFrame, feeds: DataFrame
) -> DataFrame:
    """Replace all rows of `feeds` in `stored_df` with `new_df`, even if that leaves a feed empty."""
    return splittable_join(stored_df, feeds, FEED_KEY, "left_anti").unionByName(new_df)


def links_affected_by(links: DataFrame, new_runs: DataFrame) -> DataFrame:
    """Return the links whose log rows depend on `new_runs`: those runs and their successors."""
    endpoints = links.withColumn(
        "end", F.explode(F.array("scrape_time", "previous_time"))
    )
    new_keys = new_runs.select(*FEED_KEY, F.col("scrape_time").alias("end")).distinct()
    return (
        endpoints.join(new_keys, [*FEED_KEY, "end"], "left_semi")
        .select(*links.columns)
        .distinct()
    )


def log_corrections(log: DataFrame, df: DataFrame, links: DataFrame) -> DataFrame:
    """Return the rows to 'insert' into or 'delete' from `log` to reconcile the linked runs."""
    expected = build_change_log(df, links).withColumn("surplus", F.lit(-1))
    actual = filter_by_runs(log, links).select(
        *READING_KEY, *METRIC_COLUMNS, F.lit(1).alias("surplus")
    )
    return (
        expected.union(actual)
        .groupBy(*READING_KEY, *METRIC_COLUMNS)
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus != 0")
        .selectExpr(
            *READING_KEY,
            *METRIC_COLUMNS,
            "if(surplus < 0, 'insert', 'delete') AS action",
        )
    )
