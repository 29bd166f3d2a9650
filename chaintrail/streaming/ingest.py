"""Incrementally update the four stored tables as payloads land."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chaintrail.operators.admission import LoadOrder
from chaintrail.plans.folders import record_unrecognized_files
from chaintrail.plans.ingest import (
    LEDGER,
    LoadOptions,
    apply_payloads,
    find_pending_batches,
)
from chaintrail.plans.writers import TableWriter
from chaintrail.sources.archive import archive_payloads, filter_new_payloads
from chaintrail.sources.catalog import union_stored_tables, stream_table
from chaintrail.sources.landing import Landing
from chaintrail.sources.store import TableStore, Transaction
from chaintrail.streaming.sink import StoreSink, run_to_completion
from chaintrail.tables import PAYLOADS


def start_ingest(
    payloads: DataFrame, sink: StoreSink, with_history: bool = True
) -> StreamingQuery:
    """Archive every payload, and load those that are valid and newer than their feed's latest.

    Invalid, replayed and late payloads are recorded in the ledger and never fail the stream. Within
    a micro-batch, payloads are applied in landing order, so batch size doesn't affect the result.
    """
    return sink.start(payloads, partial(_load, with_history), prepare=_archive_batch)


def start_landing_ingest(
    spark: SparkSession,
    landing: Landing,
    sink: StoreSink,
    with_history: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Ingest raw files from a landing zone, with the same semantics as `start_ingest`.

    Each micro-batch includes all pending files that landed no later than its newest file. Files
    with the same modification time are therefore never split across batches. Empty files, and files
    completed after Spark first listed them, are picked up by the next batch.
    """

    def prepare(store: TableStore, batch: DataFrame) -> DataFrame:
        cutoff = F.lit(batch.selectExpr("string(max(landed_at))").first()[0]).cast(
            "timestamp_ntz"
        )
        files, unrecognized = landing.scan(spark)
        record_unrecognized_files(store, unrecognized)
        eligible = files.filter(
            (F.col("landed_at") <= cutoff) | (F.col("body_bytes") == 0)
        )
        return _archive_batch(store, find_pending_batches(store, eligible))

    return sink.start(
        landing.stream(spark, files_per_batch), partial(_load, with_history), prepare
    )


def _archive_batch(store: TableStore, batch: DataFrame) -> DataFrame:
    archive_payloads(store, batch)
    return batch


def _load(with_history: bool, transaction: Transaction, batch: DataFrame) -> None:
    order = (
        LoadOrder.FILE_TIME if "file_name" in batch.columns else LoadOrder.LANDING_TIME
    )
    pending = filter_new_payloads(transaction.store, LEDGER, batch, transaction.scratch)
    apply_payloads(
        TableWriter(transaction), pending, order, LoadOptions(with_history, "skip")
    )


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all payloads into an empty store and return the union of the four tables."""
    payloads = stream_table(spark, data_dir, PAYLOADS)
    return union_stored_tables(
        run_to_completion(spark, partial(start_ingest, payloads))
    )
