"""Run a corpus job or an operator's per-document report on a data directory."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from chaintrail.llm.jobs import JOBS
from chaintrail.llm.queries import QUERIES
from chaintrail.session import build_session
from chaintrail.sources.catalog import spread
from chaintrail.sources.scratch import temporary_tables


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments; the `run` attribute holds the selected job or report."""
    parser = ArgumentParser(prog="python -m chaintrail.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="COMMAND")
    for run in (*JOBS, *QUERIES):
        subparser = subparsers.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        subparser.add_argument(
            "--data", required=True, help="a folder of <table>.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        if run in JOBS:
            subparser.add_argument(
                "--documents", help="a table to take instead of that in --data"
            )
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    spark = build_session(f"chaintrail {args.name}")
    with temporary_tables(spark):
        if args.run in JOBS:
            docs = spark.read.parquet(
                args.documents or f"{args.data}/documents.parquet"
            )
            args.run(spread(docs), args.data, args.output)
        else:
            args.run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
