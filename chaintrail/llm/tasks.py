"""Helpers for running NumPy code on executors over size-bounded Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import chaintrail
from chaintrail.llm.arrays import chunks
from chaintrail.llm.corpus import get_shuffle_partitions
from chaintrail.sources.files import OwnedFolder
from chaintrail.sources.scratch import shared_folder

# Maps column names to values that can be converted to Arrow arrays.
Columns = Mapping[str, object]

MEGABYTE = 2**20
# Working memory is roughly 20x a batch's text size. A text over this limit gets its own batch.
BATCH_BYTES = MEGABYTE

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Map each partition's batches to any number of output batches matching `schema`."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to batches bounded by the byte size of their `text` column."""
    return map_partitions(
        df,
        lambda batches: map(func, split_batches_by_size(batches, batch_bytes)),
        schema,
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by `key` and apply `func` to each group. The caller must bound the group size."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def apply(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return df.groupBy(key).applyInArrow(apply, schema)


def map_buckets(
    df: DataFrame, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Run `map_groups` on a zero-based `bucket`, partitioned round-robin to balance task load."""
    bucketed_df = df.withColumn("bucket", F.col("bucket").cast("int"))
    partitioned_df = bucketed_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "bucket"
    )
    return map_groups(partitioned_df, "bucket", func, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[..., Columns], schema: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps a text column and any extra columns to one struct per row."""
    arrow_schema = _prepare_arrow_task(spark, schema)

    def evaluate(*columns: pa.Array) -> pa.Array:
        slices = chunks(_get_text_sizes(columns[0]), BATCH_BYTES)
        results = (func(*(column[chunk] for column in columns)) for chunk in slices)
        return pa.concat_arrays(
            [
                _to_record_batch(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )

    return F.arrow_udf(evaluate, schema)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most `max_bytes` of `text`, or a single oversized row."""
    for batch in batches:
        for chunk in chunks(_get_text_sizes(batch["text"]), max_bytes):
            yield batch[chunk]


def _get_text_sizes(texts: pa.Array):
    return pc.binary_length(texts).fill_null(0).to_numpy()


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    def to_array(values, data_type: pa.DataType) -> pa.Array:
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        if not isinstance(values, pa.Array):
            return pa.array(values, data_type)
        return values.cast(options=pc.CastOptions(data_type, allow_invalid_utf8=True))

    return pa.record_batch(
        [to_array(columns[f.name], f.type) for f in arrow_schema], schema=arrow_schema
    )


def _prepare_arrow_task(spark: SparkSession, schema: str) -> pa.Schema:
    _distribute_library(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


def _distribute_library(spark: SparkSession) -> None:
    """Make this package importable on executors so that workers keep their caches across tasks."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(chaintrail.__file__).parent
    zip_buffer = io.BytesIO()
    # A package that is not a directory was loaded from an archive, which Spark already distributes.
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        folder = OwnedFolder(spark, shared_folder(spark), "code")
        archive_name = "chaintrail-sources.zip"
        folder.publish(archive_name, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(folder.path(archive_name))
    _contexts_with_library.add(spark.sparkContext)
