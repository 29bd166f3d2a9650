"""Skew-aware window functions that stay parallel when one key holds a large share of the rows.

A standard window sends all rows of a key to one task. A `Timeline` first counts the rows per key.
If no key is skewed, it uses standard windows. Otherwise it splits the skewed (heavy) keys into
consecutive slices of similar size and evaluates each function in three steps:

1. within each slice, using a standard window;
2. across a key's slices, using one summary row per slice;
3. per row, combining the slice-local result with the value carried in from other slices.

Slice boundaries affect only performance, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chaintrail.operators.slices import Slices, find_slices
from chaintrail.sources.scratch import materialize

BY_SCRAPE_TIME = ("scrape_time",)

Aggregate = Callable[[Column], Column]
Save = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Scan:
    """A window function that can be evaluated slice by slice.

    Attributes:
        own: computes the local result over the rows of one slice.
        handover: computes the summary that other slices need, evaluated at the slice's last row.
        carry: computes the value carried into a slice from its key's ordered slice summaries.
        combine: computes the final result from the local value, carried value and slice window.
    """

    own: Callable[[WindowSpec], Column]
    handover: Callable[[WindowSpec], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column, WindowSpec], Column]


def _frame_up_to(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _prefix_scan(
    value: Column,
    aggregate: Aggregate,
    merge: Callable[[Column, Column], Column],
    end: int = 0,
) -> Scan:
    return Scan(
        own=lambda window: aggregate(value).over(_frame_up_to(window, end)),
        handover=lambda window: aggregate(value).over(_frame_up_to(window, 0)),
        carry=lambda summary, key_window: aggregate(summary).over(
            _frame_up_to(key_window, -1)
        ),
        combine=lambda local, carried, _: merge(local, carried),
    )


def running_sum(value: Column) -> Scan:
    """Compute the cumulative sum up to and including each row."""
    return _prefix_scan(
        value, F.sum, lambda local, carried: F.coalesce(local + carried, local, carried)
    )


def running_count() -> Scan:
    """Compute the 1-based row number within each key."""
    return running_sum(F.lit(1))


def running_min(value: Column) -> Scan:
    """Compute the minimum up to and including each row."""
    return _prefix_scan(value, F.min, F.least)


def running_max(value: Column) -> Scan:
    """Compute the maximum up to and including each row."""
    return _prefix_scan(value, F.max, F.greatest)


def max_before(value: Column) -> Scan:
    """Compute the maximum over all preceding rows."""
    return _prefix_scan(value, F.max, F.greatest, end=-1)


def last_known(value: Column) -> Scan:
    """Forward-fill with the last non-null value up to and including each row."""
    return _prefix_scan(
        value, lambda column: F.last(column, ignorenulls=True), F.coalesce
    )


def known_before(value: Column) -> Scan:
    """Get the last non-null value among the preceding rows."""
    return _prefix_scan(
        value, lambda column: F.last(column, ignorenulls=True), F.coalesce, end=-1
    )


def aggregate_over_key(aggregate: Aggregate, value: Column) -> Scan:
    """Apply `F.sum`, `F.min` or `F.max` over all rows of each key."""

    def aggregate_all(column: Column, window: WindowSpec) -> Column:
        return aggregate(column).over(_frame_up_to(window, Window.unboundedFollowing))

    return Scan(
        own=lambda window: aggregate_all(value, window),
        handover=lambda window: aggregate_all(value, window),
        carry=aggregate_all,
        combine=lambda local, carried, _: F.coalesce(carried, local),
    )


def previous(value: Column) -> Scan:
    """Get the value from the previous row, like `F.lag`."""
    return Scan(
        own=lambda window: F.lag(value).over(window),
        handover=lambda _: value,
        carry=lambda summary, key_window: F.lag(summary).over(key_window),
        combine=lambda local, carried, window: F.when(
            _is_first(window), carried
        ).otherwise(local),
    )


def following(value: Column) -> Scan:
    """Get the value from the next row, like `F.lead`."""
    return Scan(
        own=lambda window: F.lead(value).over(window),
        handover=lambda window: F.first(value).over(_frame_up_to(window, 0)),
        carry=lambda summary, key_window: F.lead(summary).over(key_window),
        combine=lambda local, carried, window: F.when(
            _is_last(window), carried
        ).otherwise(local),
    )


def trailing(value: Column, count: int) -> Scan:
    """Collect the `count` preceding values into an array, oldest first. Values must not be null."""

    def take_last(values: Column) -> Column:
        return F.slice(values, F.greatest(F.size(values) - count + 1, F.lit(1)), count)

    def collect_preceding(column: Column, window: WindowSpec) -> Column:
        return F.collect_list(column).over(window.rowsBetween(-count, -1))

    return Scan(
        own=lambda window: collect_preceding(value, window),
        handover=lambda window: F.collect_list(value).over(
            window.rowsBetween(1 - count, 0)
        ),
        carry=lambda summary, key_window: take_last(
            F.flatten(collect_preceding(summary, key_window))
        ),
        combine=lambda local, carried, _: F.coalesce(
            take_last(F.concat(carried, local)), local
        ),
    )


def _is_first(window: WindowSpec) -> Column:
    return F.row_number().over(window) == 1


def _is_last(window: WindowSpec) -> Column:
    return F.lead(F.lit(True)).over(window).isNull()


@dataclass(frozen=True)
class Timeline:
    """A skew-aware window over `keys`, ascending by `order`, which must be unique within a key."""

    keys: Sequence[str]
    order: Sequence[str]
    slices: Slices | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str] = BY_SCRAPE_TIME
    ) -> Timeline:
        """Detect the skewed keys of `df`, reading only the key columns, and compute their slices.

        The result is valid for `df` and any subset of it, so prefer building it from the base
        table, before joins that would otherwise run twice.
        """
        return cls(keys, order, find_slices(df, keys, order))

    @property
    def has_heavy_keys(self) -> bool:
        return self.slices is not None

    def derived(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[str] = BY_SCRAPE_TIME
    ) -> Timeline:
        """Build a timeline like `of`, for keys no larger than this timeline's largest key.

        For example, a series has no more rows than its feed has runs. `df` therefore only needs
        to be counted if this timeline has skewed keys.
        """
        return (
            self.of(df, keys, order)
            if self.has_heavy_keys
            else Timeline(keys, order, None)
        )

    def per(self, period: str) -> Timeline:
        """Return a copy that is also partitioned by the calendar column `period`."""
        return replace(self, keys=[*self.keys, period])

    def computed_once(self, df: DataFrame, save: Save = materialize) -> DataFrame:
        """Materialize `df` if there are skewed keys, since sliced scans read their input twice."""
        return save(df) if self.has_heavy_keys else df

    def scan(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per scan.

        With skewed keys, the result also has a helper column that lets a subsequent scan avoid a
        shuffle, so callers should select their output columns explicitly.
        """
        if self.slices is None:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return df.withColumns(
                {name: scan.own(window) for name, scan in scans.items()}
            )

        partition_cols = [*self.keys, self.slices.column]
        if self.slices.column not in df.columns:
            df = self.slices.assign(df).repartition(*partition_cols)
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        key_window = Window.partitionBy(*self.keys).orderBy(self.slices.column)

        summaries = {name: scan.handover(window) for name, scan in scans.items()}
        carry_cols = (
            scan.carry(F.col(name), key_window).alias(name)
            for name, scan in scans.items()
        )
        carry_df = (
            df.filter(self.slices.is_heavy)
            .withColumns(summaries | {"ends_slice": _is_last(window)})
            .filter("ends_slice")
            .select(F.struct(*partition_cols, *carry_cols).alias("carried"))
        )
        join_cond = [
            F.col(column).eqNullSafe(F.col("carried")[column])
            for column in partition_cols
        ]
        results = {
            name: scan.combine(scan.own(window), F.col("carried")[name], window)
            for name, scan in scans.items()
        }
        # Safe to broadcast: `carry_df` has one row per skewed key and slice, at most 2 * MAX_SLICES.
        return (
            df.join(F.broadcast(carry_df), join_cond, "left")
            .withColumns(results)
            .drop("carried")
        )
