"""Intermediate tables in the cluster's shared folder, `spark.checkpoint.dir`.

A written table cuts lineage, outlives lost executors, can be read a few columns at a time and
gives the planner its true size.
"""

from __future__ import annotations

import itertools
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from chaintrail.sources.files import OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# The directory of the current thread's innermost `temporary_tables` block.
_active_scratch_folder: ContextVar[str | None] = ContextVar(
    "block_folder", default=None
)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chaintrail-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique directory URI on shared storage."""
    return _new_owned_folder(spark, label).uri


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables and `new_folder` directories on exit, even on error.

    Any lazy DataFrame that reads them must be written elsewhere or collected inside the block.
    """
    folder = _new_owned_folder(spark, "job")
    token = _active_scratch_folder.set(folder.uri)
    try:
        yield
    finally:
        _active_scratch_folder.reset(token)
        folder.remove()


def _new_owned_folder(spark: SparkSession, label: str) -> OwnedFolder:
    return OwnedFolder(
        spark, _active_scratch_folder.get() or shared_folder(spark), label
    )


class Scratch:
    """Storage for a job's intermediate tables. As a context manager, it deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = _new_owned_folder(spark, "scratch")
        self._numbers = itertools.count()

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as Parquet and return a DataFrame that reads them back."""
        path = self._folder.path(f"table-{next(self._numbers)}")
        rows.write.parquet(path, compression="zstd")
        return self._spark.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows for later lazy reads. Outside `temporary_tables`, files are not deleted."""
    return Scratch(rows.sparkSession).save(rows)
