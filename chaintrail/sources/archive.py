"""Raw archive of all responses, valid or not, stored unmodified and partitioned by scrape date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintrail.functions.times import epoch_seconds, scrape_date
from chaintrail.operators.joins import prune_by_batch_range
from chaintrail.sources.scratch import Scratch
from chaintrail.sources.store import TableStore
from chaintrail.tables import PAYLOADS, Table, build_column_types

PREFIX, EXTENSION = "api", "json"

# Uses the same name as the input table, so any payload reader can also read an archive.
ARCHIVE = Table(
    PAYLOADS.name,
    build_column_types(*PAYLOADS.columns, "scrape_date"),
    key=PAYLOADS.key,
    dated=True,
)


def filter_new_payloads(
    store: TableStore, table: Table, payloads: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the payloads whose ID is not already in `table`.

    IDs are first compared, without the bodies, against stored IDs for the same scrape dates.
    Bodies go through a join only if duplicates are found, and then only for payloads within the
    `landed_at` range of the new ones.
    """
    if not store.has(table):
        return payloads
    incoming_ids = payloads.select("payload_id", "scrape_time", "landed_at")
    duplicate_ids = incoming_ids.join(
        store.read_period(table, incoming_ids), "payload_id", "left_semi"
    )
    if duplicate_ids.isEmpty():
        return payloads
    duplicate_ids = scratch.save(duplicate_ids.select("payload_id"))
    new_ids = incoming_ids.join(duplicate_ids, "payload_id", "left_anti")
    candidates = prune_by_batch_range(payloads, new_ids, ["landed_at"])
    return scratch.save(candidates.join(duplicate_ids, "payload_id", "left_anti"))


def archive_payloads(store: TableStore, payloads: DataFrame) -> None:
    """Append payloads to the archive, skipping any that are already archived."""
    with store.transaction() as transaction:
        payloads = filter_new_payloads(store, ARCHIVE, payloads, transaction.scratch)
        if not (store.has(ARCHIVE) and payloads.isEmpty()):
            transaction.append(
                ARCHIVE, payloads.select(*PAYLOADS.columns, scrape_date())
            )


def archive_name(
    scrape_time: Column, prefix: str = PREFIX, extension: str = EXTENSION
) -> Column:
    """Build a response's file name from `scrape_time`: '<prefix>_<epoch seconds>.<extension>'."""
    return F.concat(
        F.lit(f"{prefix}_"),
        epoch_seconds(scrape_time).cast("string"),
        F.lit(f".{extension}"),
    )
