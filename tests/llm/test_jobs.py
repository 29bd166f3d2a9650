"""Tests for the CLI jobs, using synthetic documents."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chaintrail.llm import __main__ as command_line
from chaintrail.llm.token_store import TokenStore
from tests.llm.support import library_ids, generate_text

TEXTS = {
    1: generate_text(1, 80),
    2: generate_text(1, 80),
    3: generate_text(3, 80),
    4: "too short",
}


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    tables = {
        "documents": {"doc_id": [*TEXTS], "text": [*TEXTS.values()]},
        "labels": {"doc_id": [1, 3], "quality": [1, 1], "toxic": [0, 0]},
        "benchmark": {"item_id": [1], "text": [generate_text(3, 12)]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    monkeypatch.setattr(command_line, "build_session", lambda _: spark)

    def run_job(job, *args):
        command_line.main(
            [job, "--data", str(tmp_path), "--output", f"{tmp_path}/out", *args]
        )
        return f"{tmp_path}/out"

    return run_job


@pytest.mark.parametrize(
    "job, kept",
    [
        ("filter_quality", [1, 2, 3]),
        ("filter_toxicity", [1, 2, 3, 4]),
        ("filter_duplicates", [1, 3, 4]),
        ("filter_passages", [1, 3, 4]),
        ("filter_benchmark", [1, 2, 4]),
    ],
)
def test_filter_job_writes_retained_documents(run, job, kept):
    output_rows = pq.read_table(run(job)).sort_by("doc_id").to_pylist()
    assert output_rows == [{"doc_id": n, "text": TEXTS[n]} for n in kept]


def test_sequences_contain_all_token_ids_followed_by_padding(run):
    actual_ids = []
    for row in pq.read_table(run("make_sequences")).to_pylist():
        ids, padding = np.split(np.frombuffer(row["ids"], "<u4"), [sum(row["lengths"])])
        assert len(ids) + len(padding) == 4096 and not padding.any()
        actual_ids += ids.tolist()
    assert sorted(actual_ids) == sorted(
        n for text in TEXTS.values() for n in library_ids(text, 2)
    )


def test_token_store_persists_after_job_completes(run):
    assert TokenStore.open(run("make_token_store")).get(3).tolist() == library_ids(
        TEXTS[3], 1
    )


def test_documents_option_overrides_default_input(run, tmp_path):
    pq.write_table(
        pa.table({"doc_id": [8, 9], "text": ["a", None]}), tmp_path / "other.parquet"
    )
    shards = pq.read_table(
        run("make_shards", "--documents", f"{tmp_path}/other.parquet")
    )
    assert sorted(row["doc_id"] for row in shards["row"].to_pylist()) == [8, 9]
