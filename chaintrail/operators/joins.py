"""Skew-tolerant joins and helpers that prune a large table before joining it to a batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintrail.tables import FEED_KEY

# Maximum number of time spans to broadcast: a few megabytes regardless of the number of feeds.
MAX_SPANS = 65_536


def splittable_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join that lets Spark split skewed keys in `rows`.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come straight from a
    shuffle and nothing relies on the output partitioning. A plain join to a per-key aggregate
    reuses the aggregate's partitioning, so one task would get the whole key. Null-safe equality
    gives the join its own partitioning. Spark still broadcasts `other` if it is small enough.
    """
    key_aliases = {key: f"other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(other.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def prune_by_batch_range(
    stored: DataFrame, batch: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Filter `stored` to rows that could match `batch`, based on the min/max of `columns`.

    The bounds are literals, so predicate pushdown can skip older files for a batch of recent rows.
    """
    ranges = batch.selectExpr(
        *(
            f"(string(min({c})), string(max({c})), count({c}) < count(*)) AS {c}"
            for c in columns
        )
    ).first()
    types = dict(batch.dtypes)
    for column, (min_value, max_value, has_null) in zip(columns, ranges, strict=True):
        bounds = (F.lit(value).cast(types[column]) for value in (min_value, max_value))
        in_range = F.col(column).between(*bounds)
        stored = stored.filter(in_range | F.isnull(column) if has_null else in_range)
    return stored


def prune_by_run_spans(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter `rows` to those that could belong to one of `runs`, without shuffling `rows`.

    Feeds are hashed into a bounded number of buckets. Each bucket keeps the rows between its first
    and last run in `runs`, plus rows with a null timestamp. The result may therefore include other
    runs, but never a partial run.
    """
    bucket = F.pmod(F.xxhash64(*FEED_KEY), F.lit(MAX_SPANS))
    time = F.col("scrape_time")
    spans = runs.groupBy(bucket.alias("feed_group")).agg(
        F.min(time).alias("span_start"), F.max(time).alias("span_end")
    )
    in_span = time.between(F.col("span_start"), F.col("span_end")) | time.isNull()
    return rows.join(
        F.broadcast(spans), (bucket == F.col("feed_group")) & in_span, "left_semi"
    )
