"""Run a document pipeline in which each stage reads the persisted output of the previous one."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from chaintrail.llm.corpus import read
from chaintrail.sources.files import Folder, OwnedFolder
from chaintrail.sources.scratch import Scratch, temporary_tables

# (name, transform), where the transform takes the session, current documents and data directory.
Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


@dataclass(frozen=True)
class FinishedStage:
    """A completed stage's input and output Parquet paths and its output row count."""

    name: str
    source: str
    result: str
    rows: int


def apply_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str
) -> DataFrame:
    """Run the stages on the documents in `data_dir` and return the final output.

    A stage's input and intermediate tables are deleted once its output is saved, so the shared
    directory holds at most two outputs at a time, and only the final one after the run.
    """
    docs = read(spark, data_dir, "documents")
    previous_scratch = Scratch(spark)
    for _, transform in stages:
        current_scratch = Scratch(spark)
        with previous_scratch, temporary_tables(spark):
            docs = current_scratch.save(transform(spark, docs, data_dir))
        previous_scratch = current_scratch
    return docs


def write_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> list[FinishedStage]:
    """Checkpoint each stage under `output_dir`. An interrupted run resumes after completed stages.

    Each attempt writes to a new directory, recorded in a `<name>.json` marker on completion.
    Raises ValueError if a completed stage read a different input path. Changes to a table's
    contents or a stage's logic are not detected and require a new `output_dir`.
    """
    folder = Folder(spark, output_dir).create()
    finished_stages = []
    source_path = Folder(spark, data_dir).path("documents.parquet")
    for name, transform in stages:
        marker = f"{name}.json"
        if not folder.exists(marker):
            result_path = OwnedFolder(spark, folder.uri, name).uri
            with temporary_tables(spark):
                docs = transform(spark, spark.read.parquet(source_path), data_dir)
                docs.write.parquet(result_path, compression="zstd")
            row_count = spark.read.parquet(result_path).count()
            folder.publish(
                marker,
                json.dumps(
                    asdict(FinishedStage(name, source_path, result_path, row_count))
                ),
            )
        record = FinishedStage(**json.loads(folder.read_text(marker)))
        if record.source != source_path:
            raise ValueError(
                f"{folder.path(marker)} was made from {record.source}, not {source_path}"
            )
        finished_stages.append(record)
        source_path = record.result
    return finished_stages
