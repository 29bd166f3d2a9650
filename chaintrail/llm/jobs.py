"""Jobs that write operator output: cleaned documents, sequences, token files and shards.

Each job takes the documents, a data directory containing `labels` and `benchmark`, and a new output
directory. The output of a filter job can be used as the input of the next job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from chaintrail.llm.corpus import read
from chaintrail.llm.decontamination import drop_contaminated
from chaintrail.llm.packing import PackingOptions, assemble_sequences, pack_documents
from chaintrail.llm.quality import drop_low_quality, fit_log_ratios
from chaintrail.llm.queries import (
    PACKING_END_ID,
    STORE_END_ID,
    TOKENIZER,
    read_trusted_doc_ids,
)
from chaintrail.llm.sharding import write_shards
from chaintrail.llm.simhash import drop_near_duplicates
from chaintrail.llm.substrings import remove_duplicate_spans
from chaintrail.llm.token_store import write_token_store
from chaintrail.llm.tokenizing import Encoder
from chaintrail.llm.toxicity import fit_toxicity


def filter_quality(docs: DataFrame, data_dir: str, output: str) -> None:
    """Write the documents that pass the quality rules."""
    trusted_ids = read_trusted_doc_ids(docs.sparkSession, data_dir)
    _write(drop_low_quality(docs, fit_log_ratios(docs, trusted_ids)), output)


def filter_toxicity(docs: DataFrame, data_dir: str, output: str) -> None:
    """Train a toxicity model on all labels and write the documents classified as non-toxic."""
    model = fit_toxicity(docs, read(docs.sparkSession, data_dir, "labels"))
    _write(model.drop_toxic(docs), output)


def filter_duplicates(docs: DataFrame, data_dir: str, output: str) -> None:
    """Deduplicate the documents, writing one per near-duplicate cluster."""
    _write(drop_near_duplicates(docs), output)


def filter_passages(docs: DataFrame, data_dir: str, output: str) -> None:
    """Remove passages that appear in an earlier document and write the result."""
    _write(remove_duplicate_spans(docs), output)


def filter_benchmark(docs: DataFrame, data_dir: str, output: str) -> None:
    """Write the documents that have no benchmark contamination."""
    _write(
        drop_contaminated(docs, read(docs.sparkSession, data_dir, "benchmark")), output
    )


def make_sequences(docs: DataFrame, data_dir: str, output: str) -> None:
    """Write packed, padded training sequences with their segment lengths."""
    options = PackingOptions()
    segments = pack_documents(
        docs, Encoder.from_file(TOKENIZER, PACKING_END_ID), options
    )
    _write(assemble_sequences(segments, options.capacity), output)


def make_token_store(docs: DataFrame, data_dir: str, output: str) -> None:
    """Write token ids as raw shards, indexed by document id."""
    write_token_store(docs, output, Encoder.from_file(TOKENIZER, STORE_END_ID))


def make_shards(docs: DataFrame, data_dir: str, output: str) -> None:
    """Shuffle the documents with a fixed seed and write shards with equal row counts."""
    write_shards(docs, output)


def _write(df: DataFrame, output: str) -> None:
    df.write.parquet(output, compression="zstd")


JOBS = (
    filter_quality,
    filter_toxicity,
    filter_duplicates,
    filter_passages,
    filter_benchmark,
    make_sequences,
    make_token_store,
    make_shards,
)
