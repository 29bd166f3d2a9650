"""Change point detection by optimal partitioning of each coin's daily log hash rate.

Uses the dynamic programming method of Jackson et al., "An algorithm for optimal partitioning of
data on an interval" (2005). Spark aggregates the log to one value per series and day, so series
length is bounded by the number of days. Series of equal length are solved together as one matrix.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintrail.functions.workers import register_module_by_value
from chaintrail.operators.daily import daily_closes
from chaintrail.sources.catalog import read_table
from chaintrail.tables import LOG, SERIES_KEY

register_module_by_value(__name__)


def regimes(log: DataFrame, segment_cost: float = 0.5) -> DataFrame:
    """Return each day's log hash rate (`level`) with its segment number and segment mean.

    The segmentation minimises the sum of squared errors plus a `segment_cost` penalty per segment.
    """

    @F.arrow_udf("array<struct<segment_no: int, segment_level: double>>")
    def segment_series(levels: pa.Array) -> pa.Array:
        return _segment_series_batch(levels, segment_cost)

    daily_level = F.struct("scrape_date", F.log("close").alias("level"))
    return (
        daily_closes(log, "hash_rate")
        .groupBy(*SERIES_KEY)
        .agg(F.sort_array(F.collect_list(daily_level)).alias("days"))
        .withColumn("segments", segment_series("days.level"))
        .select(*SERIES_KEY, F.inline(F.arrays_zip("days", "segments")))
        .select(*SERIES_KEY, "days.*", "segments.*")
    )


def find_segment_starts(levels: np.ndarray, segment_cost: float) -> np.ndarray:
    """Return a boolean mask of optimal segment starts for a matrix with one series per row."""
    num_series, length = levels.shape
    row_indices = np.arange(num_series)
    prefix_sums = np.pad(np.cumsum(levels - levels[:, :1], axis=1), ((0, 0), (1, 0)))
    # The sum of squared levels is constant across segmentations, so it is omitted from the cost.
    min_costs = np.zeros((num_series, length + 1))
    last_start = np.zeros((num_series, length + 1), dtype=int)
    for end in range(1, length + 1):
        explained_sum_sq = (
            prefix_sums[:, [end]] - prefix_sums[:, :end]
        ) ** 2 / np.arange(end, 0, -1)
        costs = min_costs[:, :end] + segment_cost - explained_sum_sq
        last_start[:, end] = costs.argmin(axis=1)
        min_costs[:, end] = costs[row_indices, last_start[:, end]]

    is_start = np.zeros((num_series, length), dtype=bool)
    position = np.full(num_series, length)
    while position.any():
        position = last_start[row_indices, position]
        is_start[row_indices, position] = True
    return is_start


def _segment_series_batch(batch: pa.ListArray, segment_cost: float) -> pa.ListArray:
    levels = batch.flatten().to_numpy()
    lengths = batch.value_lengths().to_numpy()
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    is_start = np.zeros(len(levels), dtype=bool)
    segment_numbers = np.zeros(len(levels), dtype=np.int32)
    for length in np.unique(lengths):
        indices = offsets[:-1][lengths == length, None] + np.arange(length)
        is_start[indices] = find_segment_starts(levels[indices], segment_cost)
        segment_numbers[indices] = is_start[indices].cumsum(axis=1)
    segment_ids = is_start.cumsum() - 1
    means = np.bincount(segment_ids, levels) / np.bincount(segment_ids)
    structs = pa.StructArray.from_arrays(
        [segment_numbers, means[segment_ids]], ["segment_no", "segment_level"]
    )
    return pa.ListArray.from_arrays(offsets, structs)


def hash_rate_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each coin's history segmented into periods of stable hash rate."""
    return regimes(read_table(spark, data_dir, LOG))
