"""Ingest raw scraper files from landing folders and record the outcome of every file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintrail.plans.ingest import DEFAULT_OPTIONS, LEDGER, LoadOptions, load_payloads
from chaintrail.sources.archive import filter_new_payloads
from chaintrail.sources.landing import Landing
from chaintrail.sources.scratch import Scratch, temporary_tables
from chaintrail.sources.store import TableStore
from chaintrail.tables import RUN_KEY, Table, build_column_types

FILE_LEDGER = Table(
    "file_ledger",
    build_column_types("payload_id", "feed_id", file_name="string")
    | build_column_types(
        "scrape_time", body_bytes="bigint", outcome="string", rows_logged="bigint"
    ),
    key=RUN_KEY,
    dated=True,
)
UNRECOGNIZED_FILES = Table(
    "stray_files", build_column_types(path="string", reason="string"), key=["path"]
)


def load_folders(
    store: TableStore, landing: Landing, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Archive and load new files in filename order, and return the full file ledger.

    Files are identified by feed, name and size, so a copied folder is not reloaded, while a file
    that was read when partially written is reprocessed and replaces its ledger row. `outcome` is
    'empty_file' or the payload's outcome. Non-payload files are recorded in `stray_files`.
    """
    with temporary_tables(store.spark), Scratch(store.spark) as scratch:
        files, unrecognized_files = landing.scan(store.spark)
        files = files.withColumn("payload_id", F.xxhash64(*RUN_KEY, "body_bytes"))
        record_unrecognized_files(store, unrecognized_files)
        # Read each file only once so the parsed content matches the archived content.
        new_files = scratch.save(
            filter_new_payloads(store, FILE_LEDGER, files, scratch)
        )
        if not (store.has(FILE_LEDGER) and new_files.isEmpty()):
            load_payloads(store, new_files, options)
            _record_files(store, new_files)
    return store.read(FILE_LEDGER).drop("payload_id")


def record_unrecognized_files(store: TableStore, files: DataFrame) -> None:
    """Append files that `Landing.scan` did not recognize to `stray_files`, skipping known paths."""
    new_files = files.join(store.read(UNRECOGNIZED_FILES), "path", "left_anti")
    if not new_files.isEmpty():
        with store.transaction() as transaction:
            transaction.append(UNRECOGNIZED_FILES, new_files)


def _record_files(store: TableStore, files: DataFrame) -> None:
    """Upsert each file's load outcome into the file ledger.

    If a job fails before this step, the next one sees the files as new but already loaded.
    """
    load_results = store.read_period(LEDGER, files).select(
        "payload_id", "outcome", "rows_logged"
    )
    outcome = F.expr("if(body_bytes = 0, 'empty_file', outcome)")
    with store.transaction() as transaction:
        entries = files.join(load_results, "payload_id").withColumn("outcome", outcome)
        transaction.upsert(FILE_LEDGER, entries)
