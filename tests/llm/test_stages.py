import pytest

from chaintrail.llm.stages import apply_stages, write_stages
from chaintrail.sources import scratch
from tests.llm.support import documents
from tests.support import collect_sorted_values


def make_filter_stage(condition):
    return lambda spark, docs, data_dir: scratch.materialize(docs).filter(condition)


def failing(spark, docs, data_dir):
    return docs.filter("raise_error('stopped') IS NULL")


EVEN = ("even", make_filter_stage("doc_id % 2 = 0"))
SMALL = ("small", make_filter_stage("doc_id < 5"))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("data")
    documents(spark, [(n, "text") for n in range(10)]).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    return str(input_dir)


def test_only_final_output_remains_in_scratch_directory(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    assert collect_sorted_values(
        apply_stages(spark, [EVEN, SMALL], data_dir), "doc_id"
    ) == [0, 2, 4]
    assert len(list(tmp_path.rglob("_SUCCESS"))) == 1


def test_failed_run_resumes_after_last_completed_stage(spark, data_dir, tmp_path):
    with pytest.raises(Exception, match="stopped"):
        write_stages(spark, [EVEN, ("small", failing)], data_dir, str(tmp_path))
    completed = write_stages(spark, [("even", failing), SMALL], data_dir, str(tmp_path))
    assert [(stage.name, stage.rows) for stage in completed] == [
        ("even", 5),
        ("small", 3),
    ]
    assert collect_sorted_values(
        spark.read.parquet(completed[-1].result), "doc_id"
    ) == [0, 2, 4]

    with pytest.raises(ValueError, match="was made from"):
        write_stages(spark, [SMALL], data_dir, str(tmp_path))
