"""Seeded two-pass external shuffle of a corpus, written out as shards.

The first pass partitions rows into buckets that fit in memory, using a seeded hash of the row key.
The second shuffles each bucket with Fisher-Yates and writes it. The concatenated buckets form a
uniform permutation, which is split into shards whose row counts differ by at most one. Rows cross
the network once, and duplicate texts are distributed like any other rows.

See `corpus` for how edge-case rows are handled. The order depends only on the documents and the
options, unless ids are null or duplicated, in which case it also depends on the input order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintrail.llm.arrays import lengths_to_bounds, mix64
from chaintrail.llm.corpus import (
    add_unique_key,
    compute_num_partitions,
    count_text_bytes,
)
from chaintrail.llm.tasks import MEGABYTE, Columns, map_buckets

# Estimated size of a row, excluding its text.
_ROW_BYTES = 256


@dataclass(frozen=True)
class ShuffleOptions:
    shards: int = 8
    seed: int = 0
    bucket_bytes: int = 16 * MEGABYTE
    # Preserves parallelism on small corpora.
    min_buckets: int = 256


def shuffle_documents(
    docs: DataFrame, options: ShuffleOptions = ShuffleOptions()
) -> DataFrame:
    """Return each document as a `row` struct with its `shard` and consecutive per-shard `slot`."""
    keyed_df = add_unique_key(docs)
    total_bytes = count_text_bytes(docs, _ROW_BYTES)
    num_buckets = max(
        options.min_buckets, compute_num_partitions(total_bytes, options.bucket_bytes)
    )
    bucket_col = F.pmod(F.xxhash64(F.lit(options.seed), "key"), F.lit(num_buckets))
    bucketed_df = keyed_df.withColumn("bucket", bucket_col)

    bucket_counts = bucketed_df.groupBy("bucket").count().toArrow()
    bucket_sizes = np.zeros(num_buckets, np.int64)
    bucket_sizes[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    shard_starts = np.arange(options.shards) * bucket_sizes.sum() // options.shards
    bucket_starts = docs.sparkSession.sparkContext.broadcast(
        lengths_to_bounds(bucket_sizes)
    )

    def shuffle_bucket(group: pa.Table) -> Columns:
        bucket_id = group["bucket"][0].as_py()
        # Sorting first makes the result independent of the order in which rows arrive.
        order = fisher_yates(
            np.argsort(group["key"].to_numpy()).tolist(), options.seed, bucket_id
        )
        positions = bucket_starts.value[bucket_id] + np.arange(len(group))
        shards = np.searchsorted(shard_starts, positions, "right") - 1
        slots = positions - shard_starts[shards]
        return {"shard": shards, "slot": slots, "row": group["row"].take(order)}

    schema = (
        f"shard int, slot long, {keyed_df.select('row').schema.toNullable().toDDL()}"
    )
    return map_buckets(bucketed_df, shuffle_bucket, schema)


def write_shards(
    docs: DataFrame, path: str, options: ShuffleOptions = ShuffleOptions()
) -> DataFrame:
    """Write `shuffle_documents` output to a new directory, partitioned by shard, and read it back.

    Each file is sorted by slot, so reading the files sequentially yields a random order.
    """
    shuffled_df = shuffle_documents(docs, options).sortWithinPartitions("shard", "slot")
    shuffled_df.write.partitionBy("shard").parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(shuffled_df.schema).parquet(path)


def fisher_yates(items: list, seed: int, stream: int) -> list:
    """Shuffle a list in place, using a counter-based RNG so the result is always reproducible."""
    initial_state = mix64(mix64(np.array([seed])) + np.uint64(stream + 1))
    upper_bounds = np.arange(1, len(items) + 1, dtype=np.uint64)
    swap_indices = (
        mix64(initial_state + upper_bounds * 0x9E3779B97F4A7C15) % upper_bounds
    ).tolist()
    for i in range(len(items) - 1, 0, -1):
        j = swap_indices[i]
        items[i], items[j] = items[j], items[i]
    return items
