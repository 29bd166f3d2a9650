"""List and read large numbers of small files on the executors, using Arrow file systems.

Spark's file source holds every file's status on the driver, and launches a task per directory and
per 32 files. This module stores the listing as a table and sizes tasks by the bytes they read.
"""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Callable, Collection, Iterator
from functools import cache, reduce
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintrail.functions.workers import register_module_by_value
from chaintrail.sources.files import URI_PATTERN
from chaintrail.sources.scratch import Scratch

register_module_by_value(__name__)
logger = logging.getLogger(__name__)

# Target input size per task, with `_OPEN_COST_BYTES` added to the size of each file.
_TASK_BYTES = 32 * 2**20
_OPEN_COST_BYTES = 4096
# Adjacent files are similar and compress well together, so they are partitioned in bundles.
_BUNDLE_BYTES = 2**19
_FOLDERS_PER_TASK = 2_000
_BATCH_ROWS = 10_000

# File names that Spark's file source ignores.
_HIDDEN_FILE_PATTERN = re.compile(
    r"(?!_metadata|_common_metadata)(\..*|_[^=]*|.*\._COPYING_)", re.DOTALL
)

_ENTRY_DDL = (
    "kind string, path string, size bigint, modified_millis bigint, bundle string"
)
_ENTRY_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "path": pa.string(),
        "size": pa.int64(),
        "modified_millis": pa.int64(),
        "bundle": pa.string(),
    }
)

_FileSystemFactory = Callable[[str], tuple[FileSystem, str]]


def list_files(
    spark: SparkSession, folders: Collection[str], scratch: Scratch
) -> DataFrame | None:
    """Recursively list the `path`, `size`, `modified_millis` and `bundle` of non-hidden files.

    `folders` must be fully qualified URIs. Each directory level is repartitioned across tasks.
    Return None if Arrow cannot list a directory: it is missing, a glob, or only Hadoop can read it.
    """
    paths = pa.array(sorted(set(folders)), pa.string())
    roots = spark.createDataFrame(pa.table({"path": paths}))
    levels, pending, num_dirs = [], roots, len(paths)
    while num_dirs or not levels:
        pending = pending.repartition(
            _task_count(spark, num_dirs, num_dirs / _FOLDERS_PER_TASK)
        )
        level = scratch.save(pending.mapInArrow(_list_folders, _ENTRY_DDL))
        num_dirs, failed_path = level.selectExpr(
            "count_if(kind = 'folder')", "min(path) FILTER (WHERE kind = 'failed')"
        ).first()
        if failed_path:
            logger.info("the executors cannot list %s through Arrow", failed_path)
            return None
        levels.append(level)
        pending = (
            level.filter("kind = 'folder'")
            .select("path")
            .join(roots, "path", "left_anti")
        )
    return reduce(DataFrame.union, levels).filter("kind = 'file'").drop("kind")


def with_content(files: DataFrame) -> DataFrame:
    """Add a `content` column to a listing. A file is opened only if the query uses its content."""
    count, size = files.selectExpr("count(*)", "coalesce(sum(size), 0)").first()
    tasks = _task_count(
        files.sparkSession, count, (size + count * _OPEN_COST_BYTES) / _TASK_BYTES
    )
    read_udf = F.arrow_udf(_read_files, "binary")
    return files.repartition(tasks, "bundle").withColumn(
        "content", read_udf("path", "size")
    )


def _task_count(spark: SparkSession, num_items: int, estimate: float) -> int:
    return max(
        1,
        min(num_items, max(spark.sparkContext.defaultParallelism, math.ceil(estimate))),
    )


def _resolve_uri(fs_factory: _FileSystemFactory, uri: str) -> tuple[FileSystem, str]:
    origin, path = URI_PATTERN.fullmatch(uri).groups()
    file_system, base_path = fs_factory(f"{origin}/")
    return file_system, base_path.rstrip("/") + path


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs_factory = cache(FileSystem.from_uri)
    folders = (folder for batch in batches for folder in batch["path"].to_pylist())
    entries = (entry for folder in folders for entry in _entries(fs_factory, folder))
    while rows := list(islice(entries, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)


def _entries(fs_factory: _FileSystemFactory, folder: str) -> Iterator[dict]:
    try:
        file_system, fs_path = _resolve_uri(fs_factory, folder)
        infos = {
            info.base_name: info
            for info in file_system.get_file_info(FileSelector(fs_path))
        }
    except (OSError, ValueError, pa.ArrowException):
        yield {"kind": "failed", "path": folder}
        return
    cumulative_bytes = 0
    for name in sorted(
        name for name in infos if not _HIDDEN_FILE_PATTERN.fullmatch(name)
    ):
        info, path = infos[name], f"{folder.rstrip('/')}/{name}"
        if info.type == FileType.Directory:
            yield {"kind": "folder", "path": path}
        elif info.type == FileType.File:
            cumulative_bytes += info.size + _OPEN_COST_BYTES
            yield {
                "kind": "file",
                "path": path,
                "size": info.size,
                "modified_millis": info.mtime_ns // 10**6,
                "bundle": f"{folder}/{cumulative_bytes // _BUNDLE_BYTES}",
            }


def _read_files(paths: pa.Array, sizes: pa.Array) -> pa.Array:
    """Read file contents. A file listed as empty is returned empty, even if written to since."""
    fs_factory = cache(FileSystem.from_uri)

    def read_file(uri: str) -> bytes:
        file_system, fs_path = _resolve_uri(fs_factory, uri)
        with file_system.open_input_file(fs_path) as file:
            return file.read()

    files = zip(paths.to_pylist(), sizes.to_pylist(), strict=True)
    return pa.array(
        [read_file(path) if size else b"" for path, size in files], pa.binary()
    )
