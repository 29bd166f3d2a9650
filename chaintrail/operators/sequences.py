"""Skew-tolerant streak detection, ranking, medians, chunking and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintrail.operators.slices import get_rows_per_slice
from chaintrail.operators.timeline import (
    Timeline,
    following,
    last_known,
    aggregate_over_key,
    previous,
    running_count,
)


def _is_streak_start(value: Column) -> Column:
    return ~value.eqNullSafe(F.col("value_before"))


def drop_consecutive_duplicates(
    timeline: Timeline, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Drop rows that match the previous row on `columns`, using null-safe equality."""
    value = F.struct(*columns)
    lagged = timeline.scan(df, value_before=previous(value))
    return lagged.filter(_is_streak_start(value)).drop("value_before")


def find_streaks(
    timeline: Timeline, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the first row of each streak of consecutive rows with equal `columns`.

    Adds the streak's `row_count`, its `last_time`, and `next_time`, which is the start of the next
    streak or null for a key's last streak.
    """
    value = F.struct(*columns)
    time = F.col(timeline.order[0])
    streak_starts = timeline.scan(
        df,
        value_before=previous(value),
        time_before=previous(time),
        place=running_count(),
        key_rows=aggregate_over_key(F.sum, F.lit(1)),
        key_end=aggregate_over_key(F.max, time),
    ).filter(_is_streak_start(value))
    next_streak = following(F.struct(time.alias("time"), "time_before", "place"))
    return timeline.scan(streak_starts, successor=next_streak).selectExpr(
        *df.columns,
        "coalesce(successor.place, key_rows + 1) - place AS row_count",
        "coalesce(successor.time_before, key_end) AS last_time",
        "successor.time AS next_time",
    )


def with_rank(timeline: Timeline, df: DataFrame) -> DataFrame:
    """Add `rank` within each key by the first order column, with gaps after ties as in SQL RANK."""
    value = F.struct(timeline.order[0])
    numbered = timeline.scan(df, value_before=previous(value), place=running_count())
    ranked = timeline.scan(
        numbered, rank=last_known(F.when(_is_streak_start(value), F.col("place")))
    )
    return ranked.select(*df.columns, "rank")


def with_lower_median(timeline: Timeline, df: DataFrame) -> DataFrame:
    """Add `median`: the exact lower median of the first order column within each key."""
    numbered = timeline.scan(
        df, place=running_count(), key_rows=aggregate_over_key(F.sum, F.lit(1))
    )
    median_value = F.when(
        F.expr("place = (key_rows + 1) DIV 2"), F.col(timeline.order[0])
    )
    return timeline.scan(
        numbered, median=aggregate_over_key(F.max, median_value)
    ).select(*df.columns, "median")


def chunks(timeline: Timeline, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Group each key's rows into sorted arrays of bounded size for sequential processing.

    The `rows` array holds the order columns and `columns`, starting at row number `first_place`
    within the key. `key_rows` is the key's total row count. A non-skewed key has a single chunk.
    """
    chunk_size = get_rows_per_slice(df.sparkSession)
    return (
        timeline.scan(
            df, place=running_count(), key_rows=aggregate_over_key(F.sum, F.lit(1))
        )
        .groupBy(
            *timeline.keys,
            F.expr(f"place - (place - 1) % {chunk_size}").alias("first_place"),
        )
        .agg(
            F.sort_array(F.collect_list(F.struct(*timeline.order, *columns))).alias(
                "rows"
            ),
            F.max("key_rows").alias("key_rows"),
        )
    )


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_column: str,
    tie_breaker: str,
) -> DataFrame:
    """Add `version`: the key's latest row in `versions` at or before `time_column`, as a struct.

    Both sides are unioned and forward-filled in one ordered pass, so the cost does not grow with
    the number of versions per key. `versions` must have one row per key and timestamp.
    `tie_breaker` is a non-null column of `df` that distinguishes rows with equal key and timestamp.
    """
    version_struct = F.struct(
        *(name for name in versions.columns if name not in keys)
    ).alias("announced")
    combined = df.unionByName(
        versions.select(*keys, time_column, version_struct), allowMissingColumns=True
    )
    # Versions have a null tie breaker, so they sort before rows with the same timestamp.
    timeline = Timeline.of(combined, keys, [time_column, tie_breaker])
    filled = timeline.scan(combined, version=last_known(F.col("announced")))
    return filled.filter("announced IS NULL").select(*df.columns, "version")
