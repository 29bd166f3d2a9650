"""History from the sparse change log: validity ranges, point-in-time views and change events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chaintrail.functions.numbers import strip_trailing_zeros
from chaintrail.functions.times import dates_between, start_of_day
from chaintrail.operators.sequences import as_of_join, drop_consecutive_duplicates
from chaintrail.operators.timeline import Timeline, following, previous, running_count
from chaintrail.operators.validation import accepted_rows
from chaintrail.sources.catalog import read_table, read_tables
from chaintrail.tables import (
    ATTRIBUTE_COLUMNS,
    CURRENCY_STAGING,
    HISTORY,
    LATEST,
    LOG,
    METRIC_COLUMNS,
    READING_KEY,
    SERIES_KEY,
)


def build_validity_ranges(log: DataFrame, latest: DataFrame) -> DataFrame:
    """Return each log row with its validity range. Delisted coins have no current row."""
    ranges = Timeline.of(log, SERIES_KEY).scan(
        log, valid_to=following(F.col("scrape_time"))
    )
    return ranges.join(
        latest.selectExpr(*SERIES_KEY, "true AS listed"), SERIES_KEY, "left"
    ).selectExpr(
        *SERIES_KEY,
        "scrape_time AS valid_from",
        "valid_to",
        *METRIC_COLUMNS,
        "valid_to IS NULL AND listed IS NOT NULL AS is_current",
    )


def build_daily_snapshots(log: DataFrame, latest: DataFrame) -> DataFrame:
    """Forward-fill the log to every midnight (`as_of`) until each series was last seen.

    Only the last row at or before each midnight applies, so the log is reduced to those first.
    """
    effective_date = F.expr(
        "date_add(CAST(scrape_time - INTERVAL 1 MICROSECOND AS date), 1)"
    )
    effective_rows = log.groupBy(*SERIES_KEY, effective_date.alias("first_date")).agg(
        *(
            F.max_by(column, "scrape_time").alias(column)
            for column in ("scrape_time", *METRIC_COLUMNS)
        )
    )
    next_effective_date = F.lead("first_date").over(
        Window.partitionBy(*SERIES_KEY).orderBy("first_date")
    )
    last_seen_date = F.greatest("scrape_time", "listed_at").cast("date")
    return (
        effective_rows.join(
            latest.selectExpr(*SERIES_KEY, "scrape_time AS listed_at"),
            SERIES_KEY,
            "left",
        )
        .withColumn(
            "last_date", F.coalesce(F.date_sub(next_effective_date, 1), last_seen_date)
        )
        .withColumn(
            "date", F.explode(dates_between(F.col("first_date"), F.col("last_date")))
        )
        .select(
            *SERIES_KEY,
            start_of_day(F.col("date")).alias("as_of"),
            "scrape_time",
            *METRIC_COLUMNS,
        )
    )


def join_versions_as_of(log: DataFrame, history: DataFrame) -> DataFrame:
    """Join each log row to the latest currency version as of its load time.

    Ties between versions with the same timestamp go to the greatest name, then algorithm.
    """
    max_attributes = F.max(F.struct(*ATTRIBUTE_COLUMNS)).alias("attributes")
    versions = history.groupBy(*SERIES_KEY, "db_update_time").agg(max_attributes)
    return as_of_join(
        log, versions, SERIES_KEY, "db_update_time", "scrape_time"
    ).selectExpr(
        *READING_KEY,
        *METRIC_COLUMNS,
        "version.attributes.*",
        "version.db_update_time AS version_time",
    )


def build_version_ranges(staged: DataFrame) -> DataFrame:
    """Build numbered SCD Type 2 validity ranges for each series' name and algorithm."""
    timeline = Timeline.of(staged, SERIES_KEY)
    changes = drop_consecutive_duplicates(
        timeline, accepted_rows(staged), ATTRIBUTE_COLUMNS
    )
    return timeline.scan(
        changes, version_no=running_count(), valid_to=following(F.col("scrape_time"))
    ).selectExpr(
        *SERIES_KEY,
        "CAST(version_no AS int) AS version_no",
        *ATTRIBUTE_COLUMNS,
        "scrape_time AS valid_from",
        "valid_to",
    )


def extract_change_events(log: DataFrame) -> DataFrame:
    """Return one row per metric that differs (null-safe) from the series' previous row."""

    def build_event(metric: str) -> Column:
        old, new = F.col("before")[metric], F.col(metric)
        direction = (
            F.when(old.isNull(), "from_null")
            .when(new.isNull(), "to_null")
            .when(new > old, "up")
            .otherwise("down")
        )
        change = F.struct(
            F.lit(metric).alias("metric"),
            old.try_cast("string").alias("old"),
            new.try_cast("string").alias("new"),
            direction.alias("direction"),
        )
        return F.when(~old.eqNullSafe(new), change)

    return (
        Timeline.of(log, SERIES_KEY)
        .scan(log, before=previous(F.struct(*METRIC_COLUMNS)))
        .filter("before IS NOT NULL")
        .select(*READING_KEY, F.inline(F.array(*map(build_event, METRIC_COLUMNS))))
        .filter("metric IS NOT NULL")
        .select(
            *READING_KEY,
            "metric",
            strip_trailing_zeros(F.col("old")).alias("old_value"),
            strip_trailing_zeros(F.col("new")).alias("new_value"),
            "direction",
        )
    )


def status_validity_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the change log as validity ranges for point-in-time lookups."""
    return build_validity_ranges(*read_tables(spark, data_dir, [LOG, LATEST]).values())


def status_daily_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each coin's metrics as of every midnight."""
    return build_daily_snapshots(*read_tables(spark, data_dir, [LOG, LATEST]).values())


def status_currency_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every log row with the coin's name and algorithm as of its load time."""
    return join_versions_as_of(*read_tables(spark, data_dir, [LOG, HISTORY]).values())


def currency_version_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the full history of names and algorithms, including reverts to earlier values."""
    return build_version_ranges(read_table(spark, data_dir, CURRENCY_STAGING))


def metric_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each metric change in the log with its old and new values."""
    return extract_change_events(read_table(spark, data_dir, LOG))
