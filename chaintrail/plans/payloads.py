"""Individual raw payload processing steps: archiving, exploding, projecting and validating."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintrail.functions.documents import (
    allow_duplicate_keys,
    json_type,
    may_hold_inexact_number,
    parse_document,
    quote_numbers,
    unquote_numbers,
)
from chaintrail.operators.parsing import (
    TEXT_COLUMNS,
    parse_snapshots,
    project_records,
    select_parsed,
)
from chaintrail.operators.validation import find_payload_errors
from chaintrail.plans.ingest import QUARANTINE
from chaintrail.sources.archive import (
    ARCHIVE,
    EXTENSION,
    PREFIX,
    archive_name,
    archive_payloads,
    filter_new_payloads,
)
from chaintrail.sources.catalog import read_table, spread
from chaintrail.sources.store import TableStore, new_store
from chaintrail.tables import METRIC_COLUMNS, PAYLOADS, RUN_KEY


def explode_payloads(payloads: DataFrame) -> DataFrame:
    """Explode each JSON array into one JSON string per element, preserving numeric precision."""
    allow_duplicate_keys(payloads.sparkSession)
    body = F.col("body")
    element_type = F.col("json_type")
    needs_quoting = F.col("protect")
    # Quote numbers that would lose precision as doubles. The marker prefix is random so that it
    # cannot collide with the input.
    marker = uuid.uuid4().hex
    # Copy elements as text, which is several times faster than serializing their variants.
    elements = F.arrays_zip(
        F.col("document").try_cast("array<variant>").alias("value"),
        F.from_json(body, "array<string>").alias("copy"),
    )
    element_text = F.col("element.copy")
    record = (
        F.when(element_type.isin("string", "null"), F.to_json("element.value"))
        .when(~needs_quoting, element_text)
        .when(element_type == "number", F.replace(element_text, F.lit(marker)))
        .otherwise(unquote_numbers(element_text, marker))
    )
    return (
        payloads.withColumn("document", parse_document(body))
        .withColumn("protect", F.isnotnull("document") & may_hold_inexact_number(body))
        .withColumn(
            "body", F.when(needs_quoting, quote_numbers(body, marker)).otherwise(body)
        )
        .select(
            "payload_id",
            *RUN_KEY,
            needs_quoting,
            F.posexplode(elements).alias("pos", "element"),
        )
        .withColumn("json_type", json_type(F.col("element.value")))
        .withColumn("record", record)
        .withColumn(
            "key_count", F.array_size(F.array_distinct(F.json_object_keys("record")))
        )
        .select("payload_id", *RUN_KEY, "pos", element_type, "key_count", "record")
    )


def quarantine_payloads(store: TableStore, payloads: DataFrame) -> DataFrame:
    """Set aside the faulty payloads that are not in quarantine yet, and return them as written."""
    with store.transaction() as transaction:
        new_payloads = filter_new_payloads(
            store, QUARANTINE, payloads, transaction.scratch
        )
        invalid_payloads = select_parsed(
            parse_snapshots(new_payloads), F.isnotnull("reason"), *QUARANTINE.columns
        )
        write_future = transaction.append(QUARANTINE, invalid_payloads)
    return write_future.result()


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payloads in `data_dir`, distributed across all cores for parallel parsing."""
    return spread(read_table(spark, data_dir, PAYLOADS))


def payload_archive(
    spark: SparkSession, data_dir: str, prefix: str = PREFIX, extension: str = EXTENSION
) -> DataFrame:
    """Archive all payloads, then read them back and list each with its body size and SHA-256."""
    store = new_store(spark, "archive")
    archive_payloads(store, read_table(spark, data_dir, PAYLOADS))
    return store.read(ARCHIVE).select(
        "payload_id",
        *RUN_KEY,
        "scrape_date",
        archive_name(F.col("scrape_time"), prefix, extension).alias("archive_name"),
        F.octet_length("body").cast("bigint").alias("body_bytes"),
        F.sha2("body", 256).alias("body_sha256"),
    )


def payload_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per array element of each payload, for ad hoc queries on any field."""
    return explode_payloads(read_payloads(spark, data_dir))


def currency_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each payload's symbols, names and algorithms without cleaning or deduplication."""
    return project_records(read_payloads(spark, data_dir), TEXT_COLUMNS)


def status_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each payload's network metrics as rows with exact numeric types."""
    return project_records(read_payloads(spark, data_dir), ["symbol", *METRIC_COLUMNS])


def payload_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the faulty payloads and report each fault, down to the record and field."""
    store = new_store(spark, "quarantine")
    return find_payload_errors(
        quarantine_payloads(store, read_payloads(spark, data_dir))
    )
