"""Upsert currency snapshots into the dimension table and its history.

A stored row is overwritten when its name or its algorithm *differs* in the SQL sense: both values
are non-null and unequal. A change to or from null alone triggers no update. Rows are never deleted.

The first functions merge one snapshot per feed; the rest apply any number of snapshots in a single
batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintrail.operators.sequences import chunks, drop_consecutive_duplicates
from chaintrail.operators.timeline import Timeline
from chaintrail.tables import ATTRIBUTE_COLUMNS, SERIES_KEY, VERSION_KEY


def differs(
    stored: Column, incoming: Column, attributes: Sequence[str] = ATTRIBUTE_COLUMNS
) -> Column:
    """Check whether any attribute differs between two structs. A null result counts as false."""
    return reduce(or_, (stored[column] != incoming[column] for column in attributes))


def changed_currencies(
    stored: DataFrame,
    snapshot: DataFrame,
    keys: list[str] = SERIES_KEY,
    attributes: Sequence[str] = ATTRIBUTE_COLUMNS,
) -> DataFrame:
    """Return the snapshot rows that update a stored row."""
    joined = snapshot.join(
        stored.select(*keys, F.struct(*attributes).alias("stored")), keys
    )
    return joined.filter(
        differs(F.col("stored"), F.struct(*attributes), attributes)
    ).drop("stored")


def new_currencies(
    stored: DataFrame, snapshot: DataFrame, keys: list[str] = SERIES_KEY
) -> DataFrame:
    """Return the snapshot rows whose symbol is not yet stored for their feed."""
    return snapshot.join(stored, keys, "left_anti")


def new_versions(
    history: DataFrame, versions: DataFrame, keys: list[str] = VERSION_KEY
) -> DataFrame:
    """Return the versions that are not yet in the history table."""
    return versions.join(history, keys, "left_anti")


def merge_actions(
    stored: DataFrame,
    snapshot: DataFrame,
    keys: list[str] = SERIES_KEY,
    attributes: Sequence[str] = ATTRIBUTE_COLUMNS,
) -> DataFrame:
    """Assign each key on either side a merge action: 'insert', 'update', 'keep' or 'absent'.

    The `stored`, `incoming` and `merged` columns are structs of the stored table's non-key columns.
    """
    value_struct = F.struct(
        *(column for column in stored.columns if column not in keys)
    )
    old, new = F.col("stored"), F.col("incoming")
    action = (
        F.when(old.isNull(), "insert")
        .when(new.isNull(), "absent")
        .when(differs(old, new, attributes), "update")
        .otherwise("keep")
    )
    return (
        stored.select(*keys, value_struct.alias("stored"))
        .join(snapshot.select(*keys, value_struct.alias("incoming")), keys, "full")
        .withColumn("action", action)
        .withColumn(
            "merged",
            F.when(F.col("action").isin("insert", "update"), new).otherwise(old),
        )
    )


def upsert_snapshot(
    stored: DataFrame,
    snapshot: DataFrame,
    keys: list[str] = SERIES_KEY,
    attributes: Sequence[str] = ATTRIBUTE_COLUMNS,
) -> DataFrame:
    """Upsert one snapshot per feed into the dimension. Both must have the same columns."""
    return merge_actions(stored, snapshot, keys, attributes).select(*keys, "merged.*")


def get_first_seen_versions(df: DataFrame) -> DataFrame:
    """Return each distinct version with its earliest `scrape_time`."""
    return df.groupBy(*VERSION_KEY).agg(F.min("scrape_time").alias("scrape_time"))


def get_latest_versions(timeline: Timeline, df: DataFrame) -> DataFrame:
    """Return each series' latest version with the `scrape_time` at which it took effect."""
    latest = F.max(F.struct("scrape_time", *ATTRIBUTE_COLUMNS)).alias("last")
    changes = drop_consecutive_duplicates(timeline, df, ATTRIBUTE_COLUMNS)
    return changes.groupBy(*SERIES_KEY).agg(latest).select(*SERIES_KEY, "last.*")


def upsert_snapshots(
    timeline: Timeline, stored: DataFrame, updates: DataFrame
) -> DataFrame:
    """Upsert all snapshots in `updates` into the dimension in time order.

    `scrape_time` comes from the snapshot that last wrote the row. It is null if none did, in which
    case the stored `db_update_time` still applies.

    With nulls, a row's effect depends on the currently stored row rather than the preceding
    snapshot, so this is a sequential fold. Consecutive duplicates are no-ops and are dropped first.
    The remaining rows are folded in bounded chunks, each reduced to its few possible results.
    """
    by_chunk = chunks(
        timeline,
        drop_consecutive_duplicates(timeline, updates, ATTRIBUTE_COLUMNS),
        ATTRIBUTE_COLUMNS,
    )
    summary = F.struct(
        "first_place", _candidate_merge_results(F.col("rows")).alias("outcomes")
    )
    by_series = by_chunk.groupBy(*SERIES_KEY).agg(
        F.sort_array(F.collect_list(summary)).alias("chunks")
    )

    null_time = F.lit(None).cast("timestamp_ntz").alias("scrape_time")
    initial = stored.select(
        *SERIES_KEY,
        "db_update_time",
        F.struct(null_time, *ATTRIBUTE_COLUMNS).alias("row"),
    )
    merged_row = F.aggregate("chunks.outcomes", F.col("row"), _merge_chunk)
    return (
        initial.join(by_series, SERIES_KEY, "full")
        .withColumn("row", F.coalesce(merged_row, "row"))
        .select(*SERIES_KEY, "row.*", "db_update_time")
    )


def _should_overwrite(stored: Column, incoming: Column) -> Column:
    return stored.isNull() | differs(stored, incoming)


def _merge(stored: Column, incoming: Column) -> Column:
    return F.when(_should_overwrite(stored, incoming), incoming).otherwise(stored)


def _candidate_merge_results(rows: Column) -> Column:
    """Pair each row that could be a chunk's first write with the resulting final row.

    For any stored row, the first write is the chunk's first row or the first occurrence of one of
    its first two distinct names or algorithms, since a stored value cannot equal both.
    """

    def find_candidate_positions(values: Column) -> Column:
        first_two_distinct = F.slice(F.array_distinct(F.array_compact(values)), 1, 2)
        return F.transform(
            first_two_distinct,
            lambda value: F.array_position(values, value).cast("int"),
        )

    def merge_from(position: Column) -> Column:
        first_row = F.element_at(rows, position)
        result = F.aggregate(F.slice(rows, position, F.size(rows)), first_row, _merge)
        return F.struct(first_row.alias("first"), result.alias("result"))

    positions = F.concat(
        F.array(F.lit(1)),
        *(find_candidate_positions(rows[column]) for column in ATTRIBUTE_COLUMNS),
    )
    return F.transform(F.sort_array(F.array_distinct(positions)), merge_from)


def _merge_chunk(stored: Column, outcomes: Column) -> Column:
    applicable = F.filter(
        outcomes, lambda outcome: _should_overwrite(stored, outcome["first"])
    )
    return F.coalesce(F.get(applicable, 0)["result"], stored)
