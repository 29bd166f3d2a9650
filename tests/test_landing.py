"""Verify that raw files load without data loss. The truncated and misnamed files are synthetic."""

import json
import os

import pytest

from chaintrail.plans.folders import UNRECOGNIZED_FILES, load_folders
from chaintrail.plans.ingest import LEDGER, load_landed_batches
from chaintrail.sources.archive import ARCHIVE
from chaintrail.sources.landing import Landing, read_landing, stream_landing
from chaintrail.streaming.ingest import start_ingest, start_landing_ingest
from chaintrail.streaming.sink import StoreSink
from chaintrail.tables import LOG
from tests.support import (
    time_at,
    make_coin_record,
    instant,
    reopen_store,
    stopped_at_commit,
    collect_sorted_values,
)


def body(reward) -> str:
    return json.dumps([make_coin_record(reward=str(reward))])


def to_epoch_seconds(hour: int) -> int:
    return int(instant(time_at(hour)).timestamp())


def write_landing_file(folder, hour, text, modified=100, name="api_{}.json"):
    file = folder / name.format(to_epoch_seconds(hour))
    folder.mkdir(parents=True, exist_ok=True)
    file.write_text(text)
    os.utime(file, (0, to_epoch_seconds(modified)))


@pytest.fixture
def load(request, spark, store, tmp_path):
    root = str(tmp_path / "landing")
    sink = StoreSink(store.root.uri, str(tmp_path / "progress"))
    loaders = {
        "catch-up": lambda: load_landed_batches(
            reopen_store(store), read_landing(spark, root)
        ),
        "one batch": lambda: start_ingest(
            stream_landing(spark, root), sink
        ).awaitTermination(),
        "small batches": lambda: start_landing_ingest(
            spark, Landing(root), sink, files_per_batch=12
        ).awaitTermination(),
    }
    return loaders[request.param]


@pytest.mark.parametrize(
    "load", ["catch-up", "one batch", "small batches"], indirect=True
)
def test_loads_all_files_with_identical_modification_times(load, store, tmp_path):
    for hour in range(24):
        write_landing_file(tmp_path / "landing" / "7", hour, body(hour))
    load()
    assert (
        collect_sorted_values(reopen_store(store).read(LEDGER), "outcome")
        == ["loaded"] * 24
    )
    assert collect_sorted_values(reopen_store(store).read(LOG), "reward") == list(
        range(24)
    )


@pytest.mark.parametrize("load", ["catch-up", "small batches"], indirect=True)
def test_empty_file_is_recorded_and_partial_file_loads_once_complete(
    load, store, tmp_path
):
    feed_dir = tmp_path / "landing" / "7"
    write_landing_file(feed_dir, 0, "", modified=0)
    write_landing_file(feed_dir, 1, body(1)[:20], modified=1)
    load()
    assert collect_sorted_values(
        reopen_store(store).read(LEDGER), "scrape_time", "outcome"
    ) == [
        (time_at(0), "rejected"),
        (time_at(1), "rejected"),
    ]
    write_landing_file(feed_dir, 1, body(1), modified=1)
    write_landing_file(feed_dir, 2, body(2), modified=2)
    load()
    assert collect_sorted_values(reopen_store(store).read(LOG), "reward") == [1, 2]
    assert collect_sorted_values(reopen_store(store).read(ARCHIVE), "body") == [
        "",
        body(1)[:20],
        body(1),
        body(2),
    ]


def test_flat_folder_requires_feed_id_and_logs_when_missing(spark, tmp_path, caplog):
    write_landing_file(tmp_path / "data", 0, "[]")
    assert read_landing(spark, str(tmp_path / "data")).count() == 0
    assert "no_feed" in caplog.text
    payloads_df = read_landing(spark, str(tmp_path / "data"), feed_id=5)
    assert collect_sorted_values(payloads_df, "feed_id", "scrape_time", "body") == [
        (5, time_at(0), "[]")
    ]


def test_flat_folder_load_tracks_every_file_after_crash_and_ignores_recopied_files(
    store, tmp_path
):
    feed1_dir = tmp_path / "é 1+1" / "data"
    feed2_dir = tmp_path / "9"
    name_template = "raw.v1_{}.txt"
    landing = Landing(
        {str(feed1_dir): 1, str(feed2_dir): 2}, prefix="raw.v1", extension="txt"
    )
    for hour, text in enumerate([body(5), "", body(5), body("?"), body(6)[:20]]):
        write_landing_file(feed1_dir, hour, text, modified=-hour, name=name_template)
    write_landing_file(feed2_dir, 0, "[]", name=name_template)
    write_landing_file(feed2_dir, 1, "[]")
    write_landing_file(feed2_dir / "3", 2, "[]", name=name_template)

    with stopped_at_commit(4):
        load_folders(store, landing)
    columns = ("feed_id", "scrape_time", "body_bytes", "outcome", "rows_logged")
    body_size = len(body(5))
    expected = [
        (1, time_at(0), body_size, "loaded", 1),
        (1, time_at(1), 0, "empty_file", 0),
        (1, time_at(2), body_size, "loaded", 0),
        (1, time_at(3), body_size, "currencies_only", 0),
        (1, time_at(4), 20, "rejected", 0),
        (2, time_at(0), 2, "loaded", 0),
    ]
    store = reopen_store(store)
    assert collect_sorted_values(load_folders(store, landing), *columns) == expected
    assert collect_sorted_values(store.read(UNRECOGNIZED_FILES), "reason") == [
        "bad_name",
        "no_feed",
    ]

    write_landing_file(feed1_dir, 4, body(6), name=name_template)
    expected[4] = (1, time_at(4), body_size, "loaded", 1)
    assert collect_sorted_values(load_folders(store, landing), *columns) == expected

    commit_number_before = store.commit_number
    write_landing_file(feed1_dir, 0, body(5), modified=999, name=name_template)
    load_folders(store, landing)
    assert store.commit_number == commit_number_before
