"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the document schema.
Quality filtering and document deduplication run before substring deduplication, so a passage is
never lost because it first occurred in a low-quality or near-duplicate document. See
`chaintrail.llm.corpus` for the handling of null, empty, duplicate and very long rows; each operator
documents its own additional edge cases.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintrail.llm.corpus import read
from chaintrail.llm.decontamination import drop_contaminated
from chaintrail.llm.packing import pack_documents
from chaintrail.llm.quality import drop_low_quality, fit_log_ratios
from chaintrail.llm.queries import PACKING_END_ID, TOKENIZER, read_trusted_doc_ids
from chaintrail.llm.simhash import drop_near_duplicates
from chaintrail.llm.stages import apply_stages, write_stages
from chaintrail.llm.substrings import remove_duplicate_spans
from chaintrail.llm.tokenizing import Encoder
from chaintrail.session import build_session
from chaintrail.sources.catalog import spread


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are short, repetitive or dissimilar to the trusted set."""
    docs = spread(docs)
    return drop_low_quality(
        docs, fit_log_ratios(docs, read_trusted_doc_ids(spark, sf_dir))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash, keeping the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(spread(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that occur in an earlier document, and drop any documents left empty."""
    return remove_duplicate_spans(spread(docs))


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with text from a benchmark item."""
    return drop_contaminated(spread(docs), read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents, returning each chunk's token IDs, checksum and position."""
    chunks = pack_documents(spread(docs), Encoder.from_file(TOKENIZER, PACKING_END_ID))
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_quotes),
    ("harmonic_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each stage's output."""
    return apply_stages(spark, STAGES, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Write each stage's output and print its row count. Rerun to resume after an interruption."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("--data", required=True, help="a folder of <table>.parquet")
    parser.add_argument(
        "--output", required=True, help="the folder for the stages' results"
    )
    args = parser.parse_args(argv)
    for stage in write_stages(
        build_session("corpus pipeline"), STAGES, args.data, args.output
    ):
        print(f"{stage.name}: {stage.rows} rows in {stage.result}")


if __name__ == "__main__":
    main()
