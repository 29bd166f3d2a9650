"""End-to-end tests for the pipeline and queries. The injected documents are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from chaintrail.llm import __main__ as command_line
from chaintrail.llm.queries import QUERIES
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    library_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_values


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    clean = {n: generate_text(n, 200) for n in range(100, 130)}
    injected = {
        200: generate_text(200, 600).replace(" ", " | "),
        201: clean[100].replace(" ", "  "),
        202: f"{generate_text(202, 80)} {generate_text(101, 60)}",
        203: f"{generate_text(203, 80)} {generate_text(999, 10)}",
    }
    benchmark = pa.table({"item_id": [1], "text": [generate_text(999, 30)]})
    labels = pa.table({"doc_id": list(clean), "quality": [1] * len(clean)})
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")
    pq.write_table(labels, tmp_path / "labels.parquet")
    invalid_utf8_df = documents(
        spark, [(1_000, f"{generate_text(1_000, 80)} {generate_text(102, 20)}")]
    ).selectExpr("doc_id", "concat(CAST(X'FFC3' AS string), text) AS text")
    docs = documents(spark, [*(clean | injected).items(), *EDGE_CASE_DOCUMENTS]).union(
        invalid_utf8_df
    )
    docs = with_conflicting_columns(docs)

    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], str(tmp_path)).write.parquet(str(tmp_path / name))
        results.append(spark.read.parquet(str(tmp_path / name)))
    *filtered_dfs, pieces_df = (
        df.filter("doc_id BETWEEN 100 AND 999") for df in results[1:]
    )

    assert all(df.dtypes == docs.dtypes for df in filtered_dfs)
    assert collect_sorted_values(
        results[-2].filter("NOT is_valid_utf8(text)"), "doc_id"
    ) == [1_000]
    trimmed = {202: generate_text(202, 80)}
    assert [
        dict(collect_sorted_values(df, "doc_id", "text")) for df in filtered_dfs
    ] == [
        clean | {n: injected[n] for n in (201, 202, 203)},
        clean | {n: injected[n] for n in (202, 203)},
        clean | trimmed | {203: injected[203]},
        clean | trimmed,
    ]
    token_counts = collect_sorted_values(
        pieces_df.groupBy("doc_id").sum("length"), "doc_id", "sum(length)"
    )
    assert token_counts == [
        (n, len(library_ids(text, 2))) for n, text in (clean | trimmed).items()
    ]


def test_pipeline_packs_most_of_sample_corpus(spark, small_dir):
    assert (
        120
        < len(
            set(collect_sorted_values(corpus_pipeline.run(spark, small_dir), "doc_id"))
        )
        < 200
    )


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda q: q.__name__
)
def test_empty_input_returns_empty_result(spark, small_dir, tmp_path, query):
    for table in ("documents", "pages", "labels", "benchmark"):
        schema = pq.read_schema(f"{small_dir}/{table}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    assert query(spark, str(tmp_path)).collect() == []


def test_cli_writes_query_result(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda _: spark)
    command_line.main(
        ["quality_rules", "--data", small_dir, "--output", f"{tmp_path}/verdicts"]
    )
    assert pq.read_table(tmp_path / "verdicts").num_rows == 200
