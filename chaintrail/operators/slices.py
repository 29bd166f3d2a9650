"""Detect skewed keys and range-partition their rows into evenly sized slices."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

SLICE_ROWS_SETTING = "spark.chaintrail.sliceRows"
DEFAULT_SLICE_ROWS = 50_000

# Caps both the number of skewed keys and the number of slices. At the cap, slices grow instead,
# and neither a slice nor an unsliced key holds much more than 1 / MAX_SLICES of the rows.
MAX_SLICES = 10_000

# Partitions stay balanced as long as no unsalted key exceeds this fraction of a partition.
_MAX_PARTITION_SHARE = 0.25

_SAMPLES_PER_SLICE = 16
_JSON_TIMES = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the target slice size, which is also the row count above which a key is skewed."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


@dataclass(frozen=True)
class Slices:
    """Range boundaries for the rows of skewed keys, sorted by key and then by the order columns.

    Attributes:
        is_heavy: whether a row belongs to a skewed key.
        position: the key and order columns.
        levels: the boundaries as a binary search tree, one array per level, from the root down.
    """

    is_heavy: Column
    position: Sequence[str]
    levels: Sequence[Column]

    @property
    def column(self) -> str:
        return "_".join(["slice_by", *self.position])

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `column`: the number of boundaries at or before a row, or null for non-skewed keys."""
        slice_id = F.col(self.column)
        df = df.withColumn(self.column, F.when(self.is_heavy, 0))
        for boundaries in self.levels:
            branch = F.when(
                F.get(boundaries, slice_id) <= F.struct(*self.position), 1
            ).otherwise(0)
            df = df.withColumn(self.column, 2 * slice_id + branch)
        return df


def find_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Slices | None:
    """Compute slices for the skewed keys of `df`, or return None if no key is skewed.

    Boundaries are sample quantiles, so slices stay balanced even when rows cluster in time. The
    sampling and limits only bound what is collected to the driver; every row is still processed.
    """
    threshold = get_rows_per_slice(df.sparkSession)
    key_hash = f"xxhash64({', '.join(keys)})"
    pushdown_cols = [
        name for name, dtype in df.select(*keys).dtypes if dtype in ("bigint", "string")
    ]
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("rows_of_key"))
    sizes = key_counts.selectExpr(
        f"{key_hash} AS key",
        f"struct({', '.join(pushdown_cols)}) AS plain",
        "rows_of_key AS size",
    )
    skewed_keys = (
        sizes.filter(f"size > {threshold}")
        .orderBy(F.desc("size"))
        .limit(MAX_SLICES)
        .collect()
    )
    if not skewed_keys:
        return None

    is_skewed = F.expr(
        f"{key_hash} IN ({', '.join(f'{row.key}L' for row in skewed_keys)})"
    )
    # The hash identifies composite keys, but only single-column predicates allow data skipping.
    for name in pushdown_cols:
        values = {row.plain[name] for row in skewed_keys}
        in_values = F.col(name).isin(sorted(values - {None}))
        is_skewed &= in_values | F.isnull(name) if None in values else in_values
    positions = df.filter(is_skewed).select(*keys, *order_by)
    boundaries = _sample_boundaries(
        positions, sum(row.size for row in skewed_keys), threshold
    )

    def build_level(stride: int) -> Column:
        json_array = f"[{','.join(boundaries[stride - 1 :: 2 * stride])}]"
        return F.from_json(F.lit(json_array), ArrayType(positions.schema), _JSON_TIMES)

    levels = [
        build_level(1 << power)
        for power in reversed(range(len(boundaries).bit_length()))
    ]
    return Slices(is_skewed, positions.columns, levels)


def salt_skewed_keys(df: DataFrame, keys: Sequence[str], by: Sequence[str]) -> Column:
    """Return a partitioning hash of `keys`, salted with the `by` columns for skewed keys only.

    A key is skewed if it exceeds the slice size or fills a large share of an average shuffle
    partition. Only the key columns of `df` are read.
    """
    spark, key = df.sparkSession, F.xxhash64(*keys)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sizes = df.groupBy(*keys).agg(F.count("*").alias("size"))
    max_key_rows = sizes.select(
        F.sum("size") / num_partitions * _MAX_PARTITION_SHARE
    ).scalar()
    skewed = sizes.filter(
        F.col("size") > F.least(max_key_rows, F.lit(get_rows_per_slice(spark)))
    )
    top_keys = (
        skewed.orderBy(F.desc("size"))
        .limit(MAX_SLICES)
        .select(key.alias("key"))
        .collect()
    )
    return F.when(
        key.isin([row.key for row in top_keys]), F.xxhash64(*keys, *by)
    ).otherwise(key)


def _sample_boundaries(
    positions: DataFrame, row_count: int, rows_per_slice: int
) -> list[str]:
    """Sample evenly spaced boundaries in ascending order, as JSON to support any column type."""
    num_slices = min(math.ceil(row_count / rows_per_slice), MAX_SLICES)
    sample = (
        positions.sample(min(1.0, _SAMPLES_PER_SLICE * num_slices / row_count), seed=0)
        .orderBy(*positions.columns)
        .limit(2 * _SAMPLES_PER_SLICE * num_slices)
        .select(F.to_json(F.struct("*"), _JSON_TIMES).alias("text"))
        .collect()
    )
    step = max(1, math.ceil(len(sample) / num_slices))
    return [row.text for row in sample[step::step]]
