"""Read tables by name from a data directory.

A data directory either contains one `<table>.parquet` file or directory per table, or is the root
of a `TableStore`, so every report can also run on the output of the ingest jobs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from chaintrail.sources.files import Folder
from chaintrail.sources.store import COMMITS, TableStore
from chaintrail.tables import STORED_TABLES, Table

Tables = Mapping[Table, DataFrame]


def table_path(data_dir: str, table: Table) -> str:
    """Return the path of a table in a plain data directory."""
    return f"{data_dir}/{table.name}.parquet"


def read_tables(
    spark: SparkSession, data_dir: str, tables: Sequence[Table] = STORED_TABLES
) -> Tables:
    """Read tables with their declared schemas. A store's tables all come from the same commit."""
    if not Folder(spark, data_dir).exists(COMMITS):
        return {
            t: spark.read.schema(t.ddl).parquet(table_path(data_dir, t)) for t in tables
        }
    store = TableStore(spark, data_dir)
    if missing := [table.name for table in tables if not store.has(table)]:
        raise FileNotFoundError(f"the store at {data_dir} lacks {', '.join(missing)}")
    return {table: store.read(table) for table in tables}


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a single table from a data directory."""
    return read_tables(spark, data_dir, [table])[table]


def file_stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Build file source options. By default Spark ignores files a week older than the newest."""
    options = {"maxFileAge": "36500d"}
    return (
        options | {"maxFilesPerTrigger": str(files_per_batch)}
        if files_per_batch
        else options
    )


def stream_parquet(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a single Parquet file, or the files that land in a directory, oldest first."""
    reader = spark.readStream.schema(table.ddl).options(
        **file_stream_options(files_per_batch)
    )
    parent, _, name = Folder(spark, path).uri.rpartition("/")
    # The file source requires a directory or a glob, so match a single file with a glob.
    return reader.parquet(
        f"{parent}/{{{name}}}" if Folder(spark, parent).is_file(name) else path
    )


def stream_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from a plain data directory as a stream."""
    return stream_parquet(spark, table_path(data_dir, table), table)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer splits than cores, so expensive per-row work uses all cores.

    Large inputs already have enough splits and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def union_tables(tables: Tables) -> DataFrame:
    """Union tables, tagging rows with their `table_name` and filling missing columns with null."""
    types = {name: dtype for table in tables for name, dtype in table.types.items()}
    columns = sorted(types, key=lambda name: name == "db_update_time")

    def align_schema(table: Table) -> DataFrame:
        exprs = (
            c if c in table.types else f"CAST(NULL AS {types[c]}) AS {c}"
            for c in columns
        )
        return tables[table].selectExpr(f"'{table.name}' AS table_name", *exprs)

    return reduce(DataFrame.union, map(align_schema, tables))


def union_stored_tables(
    store: TableStore, tables: Sequence[Table] = STORED_TABLES
) -> DataFrame:
    """Read tables from a store and combine them with `union_tables`."""
    return union_tables({table: store.read(table) for table in tables})
