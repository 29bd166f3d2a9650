"""Read and write the scraper's layout: one `<prefix>_<epoch seconds>.<extension>` file per run."""

from __future__ import annotations

import logging
import posixpath
import re
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintrail.functions.times import (
    MICROS_PER_SECOND,
    as_utc,
    epoch_micros,
    from_epoch_micros,
)
from chaintrail.functions.workers import register_module_by_value
from chaintrail.sources.archive import EXTENSION, PREFIX, archive_name
from chaintrail.sources.catalog import file_stream_options
from chaintrail.sources.files import Folder, qualify_paths
from chaintrail.sources.listing import list_files, with_content
from chaintrail.sources.scratch import Scratch, materialize
from chaintrail.tables import FEED_KEY, RUN_KEY

register_module_by_value(__name__)
logger = logging.getLogger(__name__)

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


@dataclass(frozen=True)
class Landing:
    """The landing zone where scrapers write raw files.

    Attributes:
        source: a root with one `<feed_id>` directory per feed, or a mapping of flat directories
            to feed ids.
    """

    source: str | Mapping[str, int]
    prefix: str = PREFIX
    extension: str = EXTENSION

    def scan(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Split all non-hidden files into payloads and unrecognized files.

        Payloads include `file_name` and `body_bytes`. The payload id depends on file size and
        modification time, so a partially written file is picked up again once it is complete.
        Empty files use their scrape time as `landed_at`. Unrecognized files have a `path` and a
        rejection `reason`.
        """
        payloads, classified = self._scan_on_executors(
            spark
        ) or self._scan_through_hadoop(spark)
        unrecognized = classified.filter("reason IS NOT NULL").select("path", "reason")
        if sample := unrecognized.first():
            logger.warning(
                "%d files are no payloads, such as %s (%s)",
                unrecognized.count(),
                *sample,
            )
        return payloads, unrecognized

    def stream(
        self, spark: SparkSession, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream payloads from a single root or directory, oldest file first.

        Spark processes each path once and skips empty files, so writers should rename completed
        files into place. `start_landing_ingest` does not rely on this.
        """
        (folder,) = self._folders
        options = file_stream_options(files_per_batch) | {"recursiveFileLookup": True}
        return self._read(
            spark.readStream.load(folder, "binaryFile", _FILE_SCHEMA, **options)
        )

    @property
    def _folders(self) -> list[str]:
        return [self.source] if isinstance(self.source, str) else list(self.source)

    def _scan_on_executors(
        self, spark: SparkSession
    ) -> tuple[DataFrame, DataFrame] | None:
        """Return payloads and all files with their `reason`. Bodies are read after all shuffles."""
        with Scratch(spark) as scratch:
            listing = list_files(spark, qualify_paths(spark, self._folders), scratch)
            if listing is None:
                return None
            listing = materialize(_with_rejection_reason(self._identify(listing)))
        size = F.col("size")
        modified_at = from_epoch_micros(F.col("modified_millis") * 1000)
        files = with_content(listing.filter("reason IS NULL")).withColumns(
            {
                "landed_at": F.when(size > 0, modified_at).otherwise(
                    F.col("scrape_time")
                ),
                "body": F.col("content").cast("string"),
                "body_bytes": size,
            }
        )
        return _files_to_payloads(files), listing

    def _scan_through_hadoop(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Scan sources that only Spark can open. This holds the file listing on the driver."""
        files = spark.read.load(
            self._folders, "binaryFile", _FILE_SCHEMA, recursiveFileLookup=True
        )
        # Spark lists empty files, but its scans skip them.
        non_empty = files.select(
            _normalize_uri("_metadata.file_path"), F.lit(True).alias("filled")
        )
        listing = spark.createDataFrame(
            pa.table({"uri": pa.array(files.inputFiles(), pa.string())})
        )
        parsed = self._identify(
            listing.select(_normalize_uri("uri")).join(non_empty, "path", "left")
        )
        skipped = materialize(
            _with_rejection_reason(parsed).filter(
                "filled IS NULL OR reason IS NOT NULL"
            )
        )
        empty_files = skipped.filter("reason IS NULL").selectExpr(
            "*", "scrape_time AS landed_at", "'' AS body", "0L AS body_bytes"
        )
        return self._read(files).union(_files_to_payloads(empty_files)), skipped

    def _read(self, files: DataFrame) -> DataFrame:
        # Use `_metadata` so that filters on these columns prune files without opening them.
        with_metadata = files.select(
            _normalize_uri("_metadata.file_path"),
            as_utc(F.col("_metadata.file_modification_time")).alias("landed_at"),
            F.col("_metadata.file_size").alias("body_bytes"),
            F.col("content").cast("string").alias("body"),
        )
        return _files_to_payloads(self._identify(with_metadata).dropna(subset=RUN_KEY))

    def _identify(self, files: DataFrame) -> DataFrame:
        """Derive `feed_id` and `scrape_time` from `path`, using null where it does not match."""
        name_pattern = (
            rf"/{re.escape(self.prefix)}_(\d{{1,12}})\.{re.escape(self.extension)}\z"
        )
        seconds = F.regexp_extract("path", name_pattern, 1).try_cast("bigint")
        files = files.withColumn(
            "scrape_time", from_epoch_micros(seconds * MICROS_PER_SECOND)
        )
        if isinstance(self.source, str):
            parent_name = F.regexp_extract("path", r"/(-?\d+)/[^/]*\z", 1)
            return files.withColumn("feed_id", parent_name.try_cast("bigint"))
        spark = files.sparkSession
        folders = qualify_paths(spark, self.source)
        feed_lookup = pa.table(
            {"folder": folders, "feed_id": list(self.source.values())}
        )
        feed_lookup = spark.createDataFrame(
            feed_lookup, "folder string, feed_id bigint"
        )
        files = files.withColumn("folder", F.regexp_replace("path", r"/[^/]*\z", ""))
        return files.join(feed_lookup, "folder", "left")


def read_landing(
    spark: SparkSession,
    root: str,
    feed_id: int | None = None,
    prefix: str = PREFIX,
    extension: str = EXTENSION,
) -> DataFrame:
    """Read payloads with `Landing.scan`. Given a `feed_id`, `root` is its flat directory."""
    return Landing(
        root if feed_id is None else {root: feed_id}, prefix, extension
    ).scan(spark)[0]


def stream_landing(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream payloads from a root with one directory per feed and default file names."""
    return Landing(root).stream(spark, files_per_batch)


def write_landing(
    payloads: DataFrame, root: str, prefix: str = PREFIX, extension: str = EXTENSION
) -> int:
    """Write non-empty payloads as raw files, one directory per feed, and return the file count."""
    files = payloads_to_files(payloads.filter(F.col("body") != ""), prefix, extension)
    return write_files(
        files.withColumn("path", F.concat_ws("/", *FEED_KEY, "name")), root
    )


def payloads_to_files(
    payloads: DataFrame, prefix: str = PREFIX, extension: str = EXTENSION
) -> DataFrame:
    """Return the `feed_id`, `name` and `body` of the files a scraper would have written.

    Payloads with a null or pre-1970 scrape time are dropped. The rest are deduplicated per feed and
    second, keeping the latest and breaking ties by highest id.
    """
    scrape_time = F.col("scrape_time")
    return (
        payloads.filter(epoch_micros(scrape_time) >= 0)
        .groupBy(*FEED_KEY, archive_name(scrape_time, prefix, extension).alias("name"))
        .agg(F.max_by("body", F.struct(scrape_time, "payload_id")).alias("body"))
    )


def write_files(files: DataFrame, root: str) -> int:
    """Write each `body` to its `path` under `root` on the executors. Nulls become empty files."""
    write_partition = partial(
        _write_files, Folder(files.sparkSession, root).create().escaped_uri
    )
    contents = files.selectExpr("path", "binary(coalesce(body, '')) AS body")
    return contents.mapInArrow(write_partition, "path string").count()


def _normalize_uri(uri_col: str) -> Column:
    """Normalize a URI column by decoding percent escapes and dropping an empty authority."""
    decoded = F.url_decode(F.replace(F.col(uri_col), F.lit("+"), F.lit("%2B")))
    return F.replace(decoded, F.lit(":///"), F.lit(":/")).alias("path")


def _with_rejection_reason(files: DataFrame) -> DataFrame:
    """Add a rejection `reason` to files with parsed paths. It is null for payload files."""
    reason = F.when(F.isnull("scrape_time"), "bad_name").when(
        F.isnull("feed_id"), "no_feed"
    )
    return files.withColumn("reason", reason)


def _files_to_payloads(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "xxhash64(feed_id, scrape_time, body_bytes, landed_at) AS payload_id",
        *RUN_KEY,
        "landed_at",
        "body",
        "substring_index(path, '/', -1) AS file_name",
        "body_bytes",
    )


def _write_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write to temporary files and rename them, so a retried task never exposes a partial file."""
    file_system, base_path = FileSystem.from_uri(root)
    for batch in batches:
        for path, body in zip(batch["path"].to_pylist(), batch["body"]):
            parent_dir = f"{base_path}/{posixpath.dirname(path)}"
            temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
            file_system.create_dir(parent_dir)
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(body.as_buffer())
            file_system.move(temp_path, f"{base_path}/{path}")
        yield batch.select(["path"])
