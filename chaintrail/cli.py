"""Load coin network snapshots into tables, keep them current, and report on them."""

from __future__ import annotations

import inspect
import logging
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chaintrail.operators.validation import find_payload_errors
from chaintrail.plans import folders, ingest, loaders, maintenance
from chaintrail.plans.export import database_export
from chaintrail.plans.importing import import_tables
from chaintrail.plans.payloads import quarantine_payloads
from chaintrail.plans.writers import FEED_PROGRESS, create_tables
from chaintrail.reports import REPORTS
from chaintrail.session import build_session
from chaintrail.sources.archive import ARCHIVE, EXTENSION, PREFIX, archive_payloads
from chaintrail.sources.catalog import (
    read_table,
    read_tables,
    stream_parquet,
    table_path,
)
from chaintrail.sources.database import Database
from chaintrail.sources.landing import Landing, write_landing
from chaintrail.sources.scratch import temporary_tables
from chaintrail.sources.store import TableStore
from chaintrail.streaming import monitoring, staged, status
from chaintrail.streaming.ingest import start_ingest, start_landing_ingest
from chaintrail.streaming.sink import StoreSink
from chaintrail.tables import (
    CURRENCY,
    CURRENCY_STAGING,
    HISTORY,
    INCOMING_TABLES,
    LATEST,
    LOG,
    PAYLOADS,
    SCRAPE_RUNS,
    STATUS_STAGING,
    STORED_TABLES,
    Table,
)

PASSWORD_ENV_VAR = "CHAINTRAIL_DB_PASSWORD"

# Start function and inputs per live view. Incoming tables are streamed; stored tables are static.
LIVE_VIEWS = {
    "status-log": (status.start_status_log, [PAYLOADS]),
    "latest-snapshot": (status.start_latest_snapshot, [PAYLOADS]),
    "payload-dedupe": (monitoring.start_dedupe, [PAYLOADS]),
    "feed-health": (monitoring.start_feed_health, [PAYLOADS]),
    "uptime": (monitoring.start_uptime, [SCRAPE_RUNS]),
    "new-versions": (staged.start_new_versions, [CURRENCY_STAGING, HISTORY]),
    "status-enrich": (staged.start_enrich, [STATUS_STAGING, CURRENCY_STAGING]),
    "algo-activity": (staged.start_algo_activity, [STATUS_STAGING, CURRENCY]),
}

# Every table that a command can write to a store.
STORE_TABLES = (
    *STORED_TABLES,
    ARCHIVE,
    FEED_PROGRESS,
    ingest.LEDGER,
    ingest.BATCH_TOTALS,
    ingest.QUARANTINE,
    folders.FILE_LEDGER,
    folders.UNRECOGNIZED_FILES,
    loaders.CURRENCY_RUNS,
    loaders.STATUS_RUNS,
    maintenance.REPAIRS,
    maintenance.COMPACT_LOG,
    *status.TABLES,
    *monitoring.TABLES,
    *staged.TABLES,
)
STORE_READERS: dict[str, Callable[[TableStore], DataFrame]] = {
    **{table.name: partial(TableStore.read, table=table) for table in STORE_TABLES},
    "uptime_sessions": monitoring.uptime_sessions,
    "distinct_deliveries": monitoring.distinct_deliveries,
    "unplaceable_runs": maintenance.unplaceable_runs,
}

_ARGUMENTS = {
    "--input": {"required": True, "help": "where the payloads are"},
    "--format": {
        "choices": ["parquet", "files"],
        "default": "parquet",
        "help": "a payload table, or the scraper's <feed_id>/api_<seconds>.json files",
    },
    "--feed-id": {
        "type": int,
        "help": "the feed of a flat folder, or of tables that name none",
    },
    "--prefix": {"default": PREFIX, "help": "how the names of raw files begin"},
    "--extension": {"default": EXTENSION, "help": "how the names of raw files end"},
    "--folder": {
        "required": True,
        "action": "append",
        "nargs": 2,
        "metavar": ("FEED_ID", "PATH"),
    },
    "--table": {
        "action": "append",
        "nargs": 2,
        "metavar": ("STORED_TABLE", "NAME_IN_DATABASE"),
    },
    "--root": {"required": True, "help": "the root of the store"},
    "--data": {
        "required": True,
        "help": "a folder of <table>.parquet, or the root of a store",
    },
    "--start-from": {
        "help": "a data folder whose rows fill the tables that the store lacks"
    },
    "--no-history": {
        "dest": "with_history",
        "action": "store_false",
        "help": "keep no versions",
    },
    "--on-error": {
        "choices": ["skip", "fail"],
        "default": "skip",
        "help": "for faulty payloads",
    },
    "--stamp-now": {
        "action": "store_true",
        "help": "stamp rows with the clock, not scrape_time",
    },
    "--days-per-commit": {"type": int, "default": ingest.DEFAULT_DAYS_PER_COMMIT},
    "--checkpoint": {"required": True, "help": "where the stream keeps its progress"},
    "--interval": {
        "help": "keep running, looking for input this often, such as '1 minute'"
    },
    "--files-per-batch": {
        "type": int,
        "help": "the most files that a micro-batch takes",
    },
    "--output": {
        "help": "a new folder for the result as Parquet; otherwise it is shown"
    },
    "--target": {"required": True, "help": "the folder for the raw files"},
    "--symbol": {"help": "the symbol, for the reports that take one"},
    "--url": {"help": f"a JDBC address; the password comes from {PASSWORD_ENV_VAR}"},
    "--user": {"help": "the database user"},
    "report": {
        "choices": list(REPORTS),
        "metavar": "REPORT",
        "help": ", ".join(REPORTS),
    },
    "table": {
        "choices": list(STORE_READERS),
        "metavar": "TABLE",
        "help": ", ".join(STORE_READERS),
    },
    "view": {"choices": list(LIVE_VIEWS)},
}


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Archive payloads and load them into the stored tables."""
    store = _open_store(spark, args)
    with temporary_tables(spark):
        ingest.load_payloads(
            store, _read_payloads(store, args), _build_load_options(args)
        )


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Load newly landed payloads, in batches by landing date."""
    store = _open_store(spark, args)
    with temporary_tables(spark):
        payloads_df = _read_payloads(store, args)
        ingest.load_landed_batches(
            store, payloads_df, _build_load_options(args), args.days_per_commit
        )


def _load_folders(spark: SparkSession, args: Namespace) -> None:
    """Load raw files from flat scraper folders and report each file's load status."""
    landing = Landing(
        {path: int(feed_id) for feed_id, path in args.folder},
        args.prefix,
        args.extension,
    )
    _write_or_show(
        folders.load_folders(
            _open_store(spark, args), landing, _build_load_options(args)
        ),
        args,
    )


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a store's tables from scratch using only the payloads in --data."""
    store = TableStore(spark, args.root)
    ingest.rebuild_tables(
        store, read_table(spark, args.data, PAYLOADS), _build_load_options(args)
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Stream payloads into the stored tables as they arrive."""
    _open_store(spark, args)
    sink = StoreSink(args.root, args.checkpoint, args.interval)
    max_files = args.files_per_batch
    if args.format == "files":
        query = start_landing_ingest(
            spark, _build_landing(args), sink, args.with_history, max_files
        )
    else:
        payloads_df = stream_parquet(spark, args.input, PAYLOADS, max_files)
        query = start_ingest(payloads_df, sink, args.with_history)
    query.awaitTermination()


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Run the streaming query that maintains a live view."""

    def read_source(table: Table) -> DataFrame:
        if table in INCOMING_TABLES:
            return stream_parquet(
                spark, table_path(args.data, table), table, args.files_per_batch
            )
        return read_table(spark, args.data, table)

    start_query, tables = LIVE_VIEWS[args.view]
    sink = StoreSink(args.root, args.checkpoint, args.interval)
    start_query(*map(read_source, tables), sink).awaitTermination()


def _load_currencies(spark: SparkSession, args: Namespace) -> None:
    """Load staged currency runs."""
    store = _open_store(
        spark, args, [CURRENCY, HISTORY] if args.with_history else [CURRENCY]
    )
    staging_df = read_table(spark, args.data, CURRENCY_STAGING)
    loaders.load_currencies(store, staging_df, args.with_history, _get_load_time(args))


def _load_status(spark: SparkSession, args: Namespace) -> None:
    """Load staged status runs."""
    runs_df, staging_df = read_tables(
        spark, args.data, [SCRAPE_RUNS, STATUS_STAGING]
    ).values()
    loaders.load_status(
        _open_store(spark, args, [LOG, LATEST]),
        runs_df,
        staging_df,
        _get_load_time(args),
    )


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Archive payloads without loading them."""
    store = TableStore(spark, args.root)
    with temporary_tables(spark):
        archive_payloads(store, _read_payloads(store, args))


def _unpack(spark: SparkSession, args: Namespace) -> None:
    """Write a data folder's payloads as one raw file per run."""
    payloads_df = read_table(spark, args.data, PAYLOADS)
    print(
        write_landing(payloads_df, args.target, args.prefix, args.extension),
        "files written",
    )


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Quarantine faulty payloads, and report the problems of the newly found ones."""
    store = TableStore(spark, args.root)
    with temporary_tables(spark):
        quarantined_df = quarantine_payloads(store, _read_payloads(store, args))
        _write_or_show(find_payload_errors(quarantined_df), args)


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Backfill the log with late-arriving runs that load-status skipped."""
    staging_df = read_table(spark, args.data, STATUS_STAGING)
    _write_or_show(
        maintenance.repair_skipped_runs(TableStore(spark, args.root), staging_df), args
    )


def _list_unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders in a store that are no longer referenced by any table."""
    for folder in TableStore(spark, args.root).unused_folders():
        print(folder)


def _compact_log(spark: SparkSession, args: Namespace) -> None:
    """Write a deduplicated copy of the log."""
    maintenance.compact_log(
        TableStore(spark, args.root), read_table(spark, args.data, LOG)
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the stored tables to a database and summarize the exported data."""
    with temporary_tables(spark):
        _write_or_show(
            database_export(spark, args.data, _get_database(spark, args)), args
        )


def _import(spark: SparkSession, args: Namespace) -> None:
    """Create a store's four tables by importing them from a database."""
    store = TableStore(spark, args.root)
    table_names = dict(args.table or [])
    import_tables(_get_database(spark, args), store, table_names, args.feed_id)


def _show(spark: SparkSession, args: Namespace) -> None:
    """Read one table from a store, such as the ledger or a live view."""
    store = TableStore(spark, args.root)
    if not store.commit_number:
        raise FileNotFoundError(f"there is no store at {args.root}")
    _write_or_show(STORE_READERS[args.table](store), args)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run a report."""
    report_kwargs = {} if args.symbol is None else {"symbol": args.symbol}
    with temporary_tables(spark):
        _write_or_show(REPORTS[args.report](spark, args.data, **report_kwargs), args)


_FILE_NAME_ARGS = ["--prefix", "--extension"]
_PAYLOAD_SOURCE_ARGS = ["--input", "--format", "--feed-id", *_FILE_NAME_ARGS]
_LOAD_ARGS = ["--no-history", "--on-error", "--stamp-now"]
_STREAMING_ARGS = ["--root", "--checkpoint", "--interval", "--files-per-batch"]
_COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], None], list[str]]] = {
    "ingest": (_ingest, [*_PAYLOAD_SOURCE_ARGS, "--root", "--start-from", *_LOAD_ARGS]),
    "catch-up": (
        _catch_up,
        [
            *_PAYLOAD_SOURCE_ARGS,
            "--root",
            "--start-from",
            *_LOAD_ARGS,
            "--days-per-commit",
        ],
    ),
    "load-folders": (
        _load_folders,
        [
            "--folder",
            *_FILE_NAME_ARGS,
            "--root",
            "--start-from",
            *_LOAD_ARGS,
            "--output",
        ],
    ),
    "rebuild": (_rebuild, ["--data", "--root", *_LOAD_ARGS]),
    "stream": (
        _stream,
        [*_PAYLOAD_SOURCE_ARGS, *_STREAMING_ARGS, "--start-from", "--no-history"],
    ),
    "watch": (_watch, ["view", "--data", *_STREAMING_ARGS]),
    "load-currencies": (
        _load_currencies,
        ["--data", "--root", "--start-from", "--no-history", "--stamp-now"],
    ),
    "load-status": (_load_status, ["--data", "--root", "--start-from", "--stamp-now"]),
    "archive": (_archive, [*_PAYLOAD_SOURCE_ARGS, "--root"]),
    "unpack": (_unpack, ["--data", "--target", *_FILE_NAME_ARGS]),
    "validate": (_validate, [*_PAYLOAD_SOURCE_ARGS, "--root", "--output"]),
    "repair": (_repair, ["--data", "--root", "--output"]),
    "list-unused": (_list_unused, ["--root"]),
    "compact-log": (_compact_log, ["--data", "--root"]),
    "export": (_export, ["--data", "--url", "--user", "--output"]),
    "import": (_import, ["--url", "--user", "--table", "--feed-id", "--root"]),
    "show": (_show, ["table", "--root", "--output"]),
    "report": (_report, ["report", "--data", "--symbol", "--output"]),
}


def _open_store(
    spark: SparkSession, args: Namespace, tables: Sequence[Table] = STORED_TABLES
) -> TableStore:
    store = TableStore(spark, args.root)
    if args.start_from:
        create_tables(store, read_tables(spark, args.start_from, tables))
    return store


def _build_landing(args: Namespace) -> Landing:
    source = args.input if args.feed_id is None else {args.input: args.feed_id}
    return Landing(source, args.prefix, args.extension)


def _read_payloads(store: TableStore, args: Namespace) -> DataFrame:
    if args.format == "parquet":
        return store.spark.read.schema(PAYLOADS.ddl).parquet(args.input)
    payloads_df, unrecognized_files = _build_landing(args).scan(store.spark)
    folders.record_unrecognized_files(store, unrecognized_files)
    return payloads_df


def _get_database(spark: SparkSession, args: Namespace) -> Database | None:
    credentials = {"user": args.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    properties = {name: value for name, value in credentials.items() if value}
    return Database(spark, args.url, properties) if args.url else None


def _get_load_time(args: Namespace) -> datetime | None:
    return datetime.now(UTC) if args.stamp_now else None


def _build_load_options(args: Namespace) -> ingest.LoadOptions:
    return ingest.LoadOptions(args.with_history, args.on_error, _get_load_time(args))


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments, setting `run` to the selected command's handler."""
    parser = ArgumentParser(prog="chaintrail", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    has_symbol = getattr(args, "symbol", None) is not None
    if (
        has_symbol
        and "symbol" not in inspect.signature(REPORTS[args.report]).parameters
    ):
        parser.error(f"{args.report} takes no --symbol")
    if args.command == "import" and not args.url:
        parser.error("import needs --url")
    return args


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("chaintrail").setLevel(logging.INFO)
    try:
        args.run(build_session(f"chaintrail {args.command}"), args)
    except (ingest.BadPayloadError, FileNotFoundError) as error:
        print(f"chaintrail: {error}", file=sys.stderr)
        return 1
    return 0
