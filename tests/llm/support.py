"""Small test corpora and helpers. All text is synthetic."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import cache
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chaintrail.llm.queries import TOKENIZER

Document = tuple[int | None, str | None]

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "key row bucket shard slot start length kept score label fingerprint verdict trimmed repeats "
    "features n_words count listed ids offset"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 2_000) -> str:
    rng = Random(seed)
    digits_to_letters = str.maketrans("0123456789", "bacodefugi")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(num_words)
    )


EDGE_CASE_DOCUMENTS: list[Document] = [
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r "),
    (4, "One"),
    (5, "two WORDS"),
    (6, "ÉCOLE école\xa0no-break \U0001f600 nul\x00byte \x1c İ é " + "x" * 300),
    (7, generate_text(1, 60)),
    (7, generate_text(1, 60)),
    (7, generate_text(2, 70)),
    (None, generate_text(1, 60)),
    (None, None),
    (-(2**63), generate_text(2, 70).replace(" ", "\n  ", 9)),
    (2**63 - 1, generate_text(1, 80)),
    (8, "again " * 200),
    (9, "a line\na line\n\n \n \nA line\na line #*$%&|<> <|endoftext|> it's 12.5!?"),
]
# Exceeds every default batch size that the operators use for row-wise processing.
LONG_DOCUMENT: Document = (10, generate_text(3, 250_000))


def documents(
    spark: SparkSession, rows: Iterable[Document], num_partitions: int = 2
) -> DataFrame:
    rows = list(rows)
    ids = [doc_id for doc_id, _ in rows]
    texts = [text for _, text in rows]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).coalesce(num_partitions)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def unreliable(rows: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it emits its output."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("simulated loss")

    return rows.mapInArrow(fail_first_attempt, rows.schema)


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


@cache
def library_tokenizer(name: str = TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@cache
def library_ids(text: str | None, end_id: int, name: str = TOKENIZER) -> list[int]:
    return [
        *library_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_sample_documents(data_dir: str) -> list[Document]:
    return [
        (row["doc_id"], row["text"]) for row in read_sample_rows(data_dir, "documents")
    ]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))
