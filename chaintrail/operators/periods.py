"""A batch's scrape time ranges, as filters for predicate pushdown and partition pruning."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """One (min, max) timestamp span for each group of consecutive dates in a batch.

    A very late row in a recent batch therefore adds only its own date, not every date in between.
    """

    spans: tuple[tuple[str, str], ...]
    has_null: bool

    @classmethod
    def of(cls, batch: DataFrame) -> Period:
        """Build a period from a batch's `scrape_time`. Collects one row per date to the driver."""
        daily_bounds = batch.groupBy(
            F.expr("unix_date(CAST(scrape_time AS date))")
        ).agg(F.expr("string(min(scrape_time))"), F.expr("string(max(scrape_time))"))
        bounds_by_day = {
            day: (start, end) for day, start, end in daily_bounds.collect()
        }
        has_null = bounds_by_day.pop(None, None) is not None
        spans = []
        for day, (start, end) in sorted(bounds_by_day.items()):
            spans.append((spans.pop()[0] if day - 1 in bounds_by_day else start, end))
        return cls(tuple(spans), has_null)

    def times(self) -> Column:
        """Return a `scrape_time` filter for this period that can use Parquet statistics."""
        return self._covers("scrape_time", "timestamp_ntz")

    def dates(self) -> Column:
        """Return a `scrape_date` filter for this period that prunes date partitions."""
        return self._covers("scrape_date", "date")

    def _covers(self, column: str, data_type: str) -> Column:
        predicates = [
            f"{column} >= CAST('{start}' AS {data_type}) AND {column} <= CAST('{end}' AS {data_type})"
            for start, end in self.spans
        ]
        return F.expr(
            " OR ".join(
                [*predicates, f"{column} IS NULL" if self.has_null else "false"]
            )
        )
