"""Corpus table helpers and the row-handling conventions shared by all operators.

A documents table has at least `doc_id` and `text`. Unless an operator documents otherwise:

- null text is treated as empty, and text is never truncated;
- invalid UTF-8 bytes are treated as letters, or as U+FFFD in character-level operations;
- every row is a separate document, even if its `doc_id` is null or duplicated;
- empty input produces an empty result with the usual schema;
- other columns are never read, regardless of name. Filters pass them through unchanged.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintrail.sources.catalog import spread
from chaintrail.sources.scratch import materialize

# Maximum row count for broadcasting a narrow DataFrame (a few numeric columns).
BROADCAST_ROWS = 1_000_000


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<table>.parquet` from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use all cores."""
    return spread(read(spark, data_dir, "documents"))


def assign_fold(id_col: str, num_folds: int) -> Column:
    """Assign a fold reproducibly across systems: CRC-32 of the id string modulo `num_folds`."""
    return F.crc32(F.col(id_col).cast("string")) % num_folds


def add_unique_key(docs: DataFrame) -> DataFrame:
    """Wrap each document in a `row` struct and add a unique `key`, stable across task retries.

    The key is `doc_id` if that column is unique and non-null. Otherwise a surrogate key is generated
    and materialized once. Either way, joining on the key causes no skew or row fan-out.
    """
    wrapped_docs = docs.select(F.struct("*").alias("row"))
    if docs.select(F.count("*") == F.count_distinct("doc_id")).first()[0]:
        return wrapped_docs.withColumn("key", F.col("row.doc_id").cast("long"))
    return materialize(wrapped_docs.withColumn("key", F.monotonically_increasing_id()))


def select_texts(keyed_docs: DataFrame) -> DataFrame:
    """Select `key`, `doc_id` and `text` from the output of `add_unique_key`."""
    return keyed_docs.selectExpr(
        "key", "bigint(row.doc_id) AS doc_id", "string(row.text) AS text"
    )


def exclude_keys(keyed_docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join `add_unique_key` output with materialized `keys`; return the original columns."""
    return keyed_docs.join(
        broadcast_if_small(keys.select("key")), "key", "left_anti"
    ).select("row.*")


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Broadcast a small, narrow DataFrame to avoid shuffling the texts. Larger ones get no hint."""
    row_count = df.count() if row_count is None else row_count
    return F.broadcast(df) if row_count <= BROADCAST_ROWS else df


def count_text_bytes(docs: DataFrame, per_row: int = 0) -> int:
    """Return the total UTF-8 size of all texts, plus `per_row` bytes of overhead for each row."""
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + per_row
    return docs.select(F.sum(row_bytes)).first()[0] or 0


def compute_num_partitions(total_size: int, partition_size: int) -> int:
    """Return the partition count, at least one, for a target average size of `partition_size`."""
    return max(1, math.ceil(total_size / partition_size))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
