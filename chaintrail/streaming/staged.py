"""Streaming queries on staging tables: new versions, enriched readings and algorithm activity.

Duplicates and join matches can arrive arbitrarily late, so the state grows with the input. It is
stored in Parquet tables instead of the executors' state stores, and each micro-batch reads only
the range of scrape times that it covers.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chaintrail.operators.currency import get_first_seen_versions, new_versions
from chaintrail.operators.joins import splittable_join
from chaintrail.sources.catalog import read_table, stream_table
from chaintrail.sources.store import Transaction
from chaintrail.streaming.sink import StoreSink, run_to_completion
from chaintrail.tables import (
    ATTRIBUTE_COLUMNS,
    CURRENCY,
    CURRENCY_STAGING,
    HISTORY,
    MAX_LENGTHS,
    METRIC_COLUMNS,
    READING_KEY,
    SERIES_KEY,
    STATUS_STAGING,
    VERSION_KEY,
    Table,
    build_column_types,
)

ACTIVITY_WINDOW = "24 hours"
ACTIVITY_SLIDE = "6 hours"

NEW_VERSIONS = Table(
    "new_versions",
    build_column_types(*VERSION_KEY, first_seen="timestamp_ntz", kind="string"),
    key=VERSION_KEY,
)
ENRICHED = Table(
    "enriched_status",
    build_column_types(
        *READING_KEY, *METRIC_COLUMNS, *ATTRIBUTE_COLUMNS, matched="boolean"
    ),
)
SEEN_CURRENCIES = Table("seen_currencies", CURRENCY_STAGING.types)
COUNTED_STATUS = Table("counted_status", STATUS_STAGING.types)
ALGO_ACTIVITY = Table(
    "algo_activity",
    build_column_types(
        window_start="timestamp_ntz",
        algo="string",
        reading_count="bigint",
        unreported_count="bigint",
        max_hash_rate="decimal(38,0)",
    ),
    key=["window_start", "algo"],
)
TABLES = (NEW_VERSIONS, ENRICHED, SEEN_CURRENCIES, COUNTED_STATUS, ALGO_ACTIVITY)


def start_new_versions(
    staged: DataFrame, history: DataFrame, sink: StoreSink
) -> StreamingQuery:
    """Upsert versions missing from `history`, labelled as 'new_symbol' or 'new_version'.

    Rows are validated individually, and a late-arriving row can move `first_seen` earlier.
    """
    length_filter = " AND ".join(
        f"length({column}) <= {max_length}"
        for column, max_length in MAX_LENGTHS.items()
    )
    known_symbols = history.selectExpr(*SERIES_KEY, "'new_version' AS kind").distinct()

    def upsert_new_versions(transaction: Transaction, versions: DataFrame) -> None:
        missing_versions = new_versions(history, transaction.scratch.save(versions))
        labelled_versions = missing_versions.join(
            known_symbols, SERIES_KEY, "left"
        ).fillna({"kind": "new_symbol"})
        transaction.upsert(
            NEW_VERSIONS,
            labelled_versions.withColumnRenamed("scrape_time", "first_seen"),
        )

    return sink.start(
        get_first_seen_versions(staged.filter(length_filter)), upsert_new_versions
    )


def _unseen(df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Project `df` to the columns of `seen_df` and drop seen rows with a null-safe anti join."""
    return splittable_join(
        df.select(seen_df.columns), seen_df, seen_df.columns, "left_anti"
    )


def _enrich(transaction: Transaction, batch: DataFrame) -> None:
    """Join new readings with all currency rows, and existing readings with new currency rows."""
    store = transaction.store
    batch = transaction.scratch.save(batch.distinct())
    existing_readings = store.read_period(ENRICHED, batch).select(
        STATUS_STAGING.columns
    )
    existing_currencies = store.read_period(SEEN_CURRENCIES, batch)
    new_readings = _unseen(batch.filter("side = 'status'"), existing_readings)
    currencies = _unseen(batch.filter("side = 'currency'"), existing_currencies)
    transaction.append(SEEN_CURRENCIES, currencies)

    all_currencies = existing_currencies.union(currencies).withColumn(
        "matched", F.lit(True)
    )
    enriched_readings = new_readings.join(all_currencies, READING_KEY, "left")
    transaction.append(ENRICHED, enriched_readings.fillna({"matched": False}))
    if store.has(ENRICHED):
        late_matches = existing_readings.join(currencies, READING_KEY).distinct()
        pending_write = transaction.append(
            ENRICHED, late_matches.withColumn("matched", F.lit(True))
        )
        transaction.delete(
            ENRICHED,
            pending_write.result().selectExpr(*READING_KEY, "false AS matched"),
        )


def start_enrich(
    status: DataFrame, currencies: DataFrame, sink: StoreSink
) -> StreamingQuery:
    """Enrich each reading with the currency name and algorithm from the same run.

    Unmatched readings are written immediately and replaced when a matching currency row arrives.
    """
    combined_stream = status.withColumn("side", F.lit("status")).unionByName(
        currencies.withColumn("side", F.lit("currency")), allowMissingColumns=True
    )
    return sink.start(combined_stream.filter("symbol IS NOT NULL"), _enrich)


def _merge_activity(activity: DataFrame) -> DataFrame:
    return activity.groupBy(*ALGO_ACTIVITY.key).agg(
        F.sum("reading_count").alias("reading_count"),
        F.sum("unreported_count").alias("unreported_count"),
        F.max("max_hash_rate").alias("max_hash_rate"),
    )


def _compute_windowed_activity(readings: DataFrame, currency: DataFrame) -> DataFrame:
    """Pre-aggregate by series and slide interval, then join and expand into sliding windows."""
    return (
        readings.groupBy(
            *SERIES_KEY, F.window("scrape_time", ACTIVITY_SLIDE).alias("step")
        )
        .agg(
            F.count("*").alias("reading_count"),
            F.expr("count_if(hash_rate IS NULL OR hash_rate = 0)").alias(
                "unreported_count"
            ),
            F.max("hash_rate").alias("max_hash_rate"),
        )
        .join(currency.select(*SERIES_KEY, "algo"), SERIES_KEY, "left")
        .withColumn(
            "window_start",
            F.window("step.start", ACTIVITY_WINDOW, ACTIVITY_SLIDE).start,
        )
        .select(ALGO_ACTIVITY.columns)
    )


def start_algo_activity(
    status: DataFrame, currency: DataFrame, sink: StoreSink
) -> StreamingQuery:
    """Count deduplicated readings and unreported hash rates per algorithm in sliding windows."""

    def update_activity(transaction: Transaction, batch: DataFrame) -> None:
        store = transaction.store
        new_readings = _unseen(
            batch.distinct(), store.read_period(COUNTED_STATUS, batch)
        )
        batch_activity = _merge_activity(
            _compute_windowed_activity(
                transaction.append(COUNTED_STATUS, new_readings).result(), currency
            )
        )
        transaction.replace(
            ALGO_ACTIVITY,
            _merge_activity(batch_activity.unionByName(store.read(ALGO_ACTIVITY))),
        )

    return sink.start(status.filter("symbol IS NOT NULL"), update_activity)


def stream_new_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staged rows and return the coins, renames and algorithm changes not in the history."""
    staged = stream_table(spark, data_dir, CURRENCY_STAGING)
    history = read_table(spark, data_dir, HISTORY)
    return run_to_completion(spark, partial(start_new_versions, staged, history)).read(
        NEW_VERSIONS
    )


def stream_status_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both staging tables and return each reading with its run's name and algorithm."""
    status = stream_table(spark, data_dir, STATUS_STAGING)
    currencies = stream_table(spark, data_dir, CURRENCY_STAGING)
    return run_to_completion(spark, partial(start_enrich, status, currencies)).read(
        ENRICHED
    )


def stream_algo_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all staged readings and return activity per algorithm in one-day sliding windows."""
    status = stream_table(spark, data_dir, STATUS_STAGING)
    currency = read_table(spark, data_dir, CURRENCY)
    return run_to_completion(
        spark, partial(start_algo_activity, status, currency)
    ).read(ALGO_ACTIVITY)
