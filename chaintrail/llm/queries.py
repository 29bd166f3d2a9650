"""Queries that run each operator on a full table in a data directory, with production settings.

To keep results compact, texts and ids are reduced to checksums that another system can verify.
Rows with a null id are never held out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintrail.llm.corpus import assign_fold, read, read_documents
from chaintrail.llm.decontamination import find_contamination
from chaintrail.llm.packing import split_documents, place_pieces
from chaintrail.llm.quality import fit_log_ratios, evaluate_quality
from chaintrail.llm.scoring import score_documents
from chaintrail.llm.sharding import write_shards
from chaintrail.llm.simhash import group_near_duplicates
from chaintrail.llm.style_tree import extract_main_text
from chaintrail.llm.substrings import find_duplicate_spans
from chaintrail.llm.token_store import TokenStore, write_token_store
from chaintrail.llm.tokenizing import Encoder
from chaintrail.llm.toxicity import fit_toxicity
from chaintrail.sources.catalog import spread
from chaintrail.sources.scratch import new_folder

TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 1
PACKING_END_ID = 2


def read_trusted_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of the documents labelled as high quality."""
    return read(spark, data_dir, "labels").filter("quality = 1").select("doc_id")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's statistics and filter result, with the trusted set as the target."""
    docs = read_documents(spark, data_dir)
    return evaluate_quality(
        docs, fit_log_ratios(docs, read_trusted_doc_ids(spark, data_dir))
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page and add its character count."""
    extracted = extract_main_text(spread(read(spark, data_dir, "pages")))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-gram benchmark matches, and summarise the matched items."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows that occur in an earlier document and checksum the remaining text."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return find_duplicate_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read each one back by id."""
    docs = read(spark, data_dir, "documents")
    path = new_folder(spark, "tokens")
    write_token_store(docs, path, Encoder.from_file(TOKENIZER, STORE_END_ID))
    store = TokenStore.open(path)
    stored = store.fetch(store.locate(docs).union(store.unkeyed(spark)))
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's fingerprint and group, linking pairs within Hamming distance 2."""
    groups = group_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out labels for a fifth of the ids for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = assign_fold("doc_id", 5).eqNullSafe(0)
    model = fit_toxicity(docs, read(spark, data_dir, "labels").filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's log probability, holding out a seventh of the ids from training."""
    docs = read_documents(spark, data_dir)
    held_out = assign_fold("doc_id", 7).eqNullSafe(2)
    scores = score_documents(docs, docs.filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def harmonic_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of 4,096 tokens and return the position of each piece."""
    encoder = Encoder.from_file(TOKENIZER, PACKING_END_ID)
    pieces = split_documents(read_documents(spark, data_dir), encoder)
    return place_pieces(
        pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents, write eight shards of equal row counts, and return the assignments."""
    shards = write_shards(
        read(spark, data_dir, "documents"), new_folder(spark, "shards")
    )
    return shards.selectExpr(
        "row.doc_id",
        "octet_length(coalesce(row.text, '')) + 1L AS size",
        "crc32(coalesce(row.text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


QUERIES = (
    quality_rules,
    html_extraction,
    benchmark_decontamination,
    substring_dedup,
    token_output,
    simhash_dedup,
    toxicity_scores,
    language_model_scores,
    harmonic_packing,
    shuffled_shards,
)
