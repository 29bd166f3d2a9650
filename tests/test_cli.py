import json

import pytest

from chaintrail import cli
from chaintrail.plans import sql
from chaintrail.plans.ingest import LEDGER, QUARANTINE
from chaintrail.plans.maintenance import COMPACT_LOG
from chaintrail.sources.catalog import union_stored_tables
from chaintrail.streaming import sql as streaming_sql
from chaintrail.tables import CURRENCY, HISTORY, LATEST, LOG
from tests.support import (
    assert_same_rows,
    make_coin_record,
    reopen_store,
    run_sql,
    collect_sorted_values,
)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def root(store):
    return ["--root", store.root.uri]


def test_end_to_end_from_landing_files_to_report(spark, run, store, root, tmp_path):
    def write_landing_file(epoch_seconds, reward):
        file = tmp_path / "landing" / "7" / f"api_{epoch_seconds}.json"
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(json.dumps([make_coin_record(reward=reward)], indent=1))

    source_args = ["--input", tmp_path / "landing", "--format", "files", *root]
    write_landing_file(1_704_067_200, "50")
    assert run("catch-up", *source_args) == 0
    write_landing_file(1_704_067_100, "100")
    write_landing_file(1_704_067_300, "25")
    assert run("stream", *source_args, "--checkpoint", tmp_path / "checkpoint") == 0
    assert collect_sorted_values(reopen_store(store).read(LEDGER), "outcome") == [
        "loaded",
        "loaded",
        "stale",
    ]

    assert run("rebuild", "--data", store.root.uri, *root) == 0
    output_path = str(tmp_path / "halvings")
    assert (
        run(
            "report",
            "reward_halvings",
            "--data",
            store.root.uri,
            "--output",
            output_path,
        )
        == 0
    )
    assert collect_sorted_values(spark.read.parquet(output_path), "new_reward") == [
        25,
        50,
    ]


def test_ingest_fails_on_or_skips_invalid_payloads(run, store, root, small_dir, capsys):
    command = [
        "ingest",
        "--input",
        f"{small_dir}/payloads.parquet",
        "--start-from",
        small_dir,
    ]
    assert run(*command, *root, "--on-error", "fail") == 1
    assert "faulty payloads" in capsys.readouterr().err
    assert run(*command, *root) == 0
    assert_same_rows(
        union_stored_tables(reopen_store(store)), run_sql(small_dir, sql.INGEST_BATCH)
    )


def test_staged_loads_match_reference_sql(run, store, root, small_dir):
    for command in ("load-currencies", "load-status"):
        assert run(command, "--data", small_dir, "--start-from", small_dir, *root) == 0
    assert run("repair", "--data", small_dir, *root) == 0
    assert run("list-unused", *root) == 0
    tables_by_statement = {
        sql.CURRENCY_LOAD: [CURRENCY, HISTORY],
        sql.STATUS_LOAD: [LOG, LATEST],
    }
    for statement, tables in tables_by_statement.items():
        assert_same_rows(
            union_stored_tables(reopen_store(store), tables),
            run_sql(small_dir, statement),
        )


def test_maintenance_commands(run, store, root, small_dir, tmp_path, capsys):
    source_args = ["--input", f"{small_dir}/payloads.parquet", *root]
    assert run("archive", *source_args) == 0
    assert run("validate", *source_args) == 0
    assert run("unpack", "--data", store.root.uri, "--target", tmp_path / "files") == 0
    assert run("compact-log", "--data", small_dir, *root) == 0
    assert run("export", "--data", small_dir) == 0

    stdout = capsys.readouterr().out
    assert all(
        text in stdout for text in ("no_time", "files written", "network_status_latest")
    )
    assert not reopen_store(store).read(QUARANTINE).isEmpty()
    assert_same_rows(
        reopen_store(store).read(COMPACT_LOG), run_sql(small_dir, sql.LOG_COMPACTION)
    )


def test_watch_and_show(spark, run, root, small_dir, tmp_path):
    checkpoint_args = ["--checkpoint", tmp_path / "checkpoint"]
    output_path = str(tmp_path / "output")
    assert run("show", "new_versions", *root) == 1
    assert (
        run("watch", "new-versions", "--data", small_dir, *root, *checkpoint_args) == 0
    )
    assert run("show", "new_versions", *root, "--output", output_path) == 0
    expected = run_sql(small_dir, streaming_sql.STREAM_NEW_VERSIONS)
    assert_same_rows(spark.read.parquet(output_path), expected)


def test_symbol_option_is_accepted_only_by_supported_reports(run, small_dir, capsys):
    assert run("report", "symbol_counts", "--data", small_dir, "--symbol", "QZVL") == 0
    assert "QZVL" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run("report", "table_counts", "--data", small_dir, "--symbol", "QZVL")
