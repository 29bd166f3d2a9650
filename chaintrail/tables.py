"""The data model: keys, column types and table definitions shared across jobs.

A *feed* is one polled source, a *run* is one poll of a feed, and a *series* is one symbol of one
feed. All times are UTC. Text is never trimmed, case-folded or normalised.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

FEED_KEY = ["feed_id"]
RUN_KEY = ["feed_id", "scrape_time"]
SERIES_KEY = ["feed_id", "symbol"]
READING_KEY = ["feed_id", "scrape_time", "symbol"]
ATTRIBUTE_COLUMNS = ["name", "algo"]
VERSION_KEY = SERIES_KEY + ATTRIBUTE_COLUMNS
METRIC_COLUMNS = [
    "current_blocks",
    "difficulty",
    "reward",
    "hash_rate",
    "avg_hash_rate",
]

# Maximum lengths of the string columns, in code points.
MAX_LENGTHS = {"symbol": 10, "name": 255, "algo": 255}

COLUMN_TYPES = {
    "payload_id": "bigint",
    "feed_id": "bigint",
    "scrape_time": "timestamp_ntz",
    "scrape_date": "date",
    "landed_at": "timestamp_ntz",
    "body": "string",
    "symbol": "string",
    "name": "string",
    "algo": "string",
    "current_blocks": "bigint",
    "difficulty": "decimal(38,18)",
    "reward": "decimal(38,18)",
    "hash_rate": "decimal(38,0)",
    "avg_hash_rate": "decimal(38,8)",
    "db_update_time": "timestamp",
}


def build_column_types(*shared_columns: str, **extra_types: str) -> dict[str, str]:
    """Map column names to types: shared columns first, followed by table-specific ones."""
    return {name: COLUMN_TYPES[name] for name in shared_columns} | extra_types


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, schema, key and storage layout.

    Files are sorted by `sort_by`, so that Parquet statistics enable data skipping for filters on
    those columns. A `dated` table is partitioned by the UTC date of `scrape_time`.
    """

    name: str
    types: Mapping[str, str]
    key: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    dated: bool = False

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(f"CAST({c} AS {dtype}) AS {c}" for c, dtype in self.types.items())
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema. LIMIT 0 lets the optimizer eliminate joins."""
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {c}" for c, dtype in self.types.items()
        )
        return spark.sql(f"SELECT {null_columns} LIMIT 0")


PAYLOADS = Table(
    "payloads",
    build_column_types("payload_id", *RUN_KEY, "landed_at", "body"),
    key=["payload_id"],
)
SCRAPE_RUNS = Table(
    "scrape_runs", build_column_types(*RUN_KEY, "landed_at"), key=RUN_KEY
)
CURRENCY_STAGING = Table(
    "currency_staging", build_column_types(*READING_KEY, *ATTRIBUTE_COLUMNS)
)
STATUS_STAGING = Table(
    "status_staging", build_column_types(*READING_KEY, *METRIC_COLUMNS)
)

CURRENCY = Table(
    "currency",
    build_column_types(*VERSION_KEY, "db_update_time"),
    key=SERIES_KEY,
    sort_by=["symbol"],
)
HISTORY = Table(
    "currency_historical", CURRENCY.types, key=VERSION_KEY, sort_by=["symbol"]
)
LOG = Table(
    "network_status",
    build_column_types(*READING_KEY, *METRIC_COLUMNS, "db_update_time"),
    key=READING_KEY,
    sort_by=["symbol", "feed_id", "scrape_time"],
    dated=True,
)
LATEST = Table("network_status_latest", LOG.types, key=SERIES_KEY, sort_by=["symbol"])

INCOMING_TABLES = (PAYLOADS, SCRAPE_RUNS, CURRENCY_STAGING, STATUS_STAGING)
STORED_TABLES = (CURRENCY, HISTORY, LOG, LATEST)
