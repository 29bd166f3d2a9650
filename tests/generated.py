"""Generators for small random test tables with many edge cases. All data is synthetic.

Values are sampled from short lists, so ties, duplicates, reverts and boundary values are common.
"""

from __future__ import annotations

import json
from random import Random

from chaintrail.operators.parsing import JSON_KEYS
from chaintrail.tables import (
    CURRENCY,
    CURRENCY_STAGING,
    HISTORY,
    LATEST,
    LOG,
    PAYLOADS,
    SCRAPE_RUNS,
    STATUS_STAGING,
    Table,
)
from tests.support import time_at, instant

FEEDS = [1, 2, 3, -4, 10_000_000_005]
SYMBOLS = ["QZVL", "qzvl", "A", "A ", "", "￮", "\U0001f600" * 10]
NAMES = ["Acoin", " acoin ", "Bcoin", "Café", "Café", "CAFÉ", "", " ", "n" * 255]
ALGOS = ["x", "X", "y"]
METRIC_VALUES = {
    "current_blocks": [None, -1, 0, 5, 6, 7, 7, 7, 900],
    "difficulty": [
        None,
        "-2",
        "0",
        "1",
        "1.1",
        "1.100000000000000001",
        "0.9",
        "1200",
        "1e-8",
    ],
    "reward": [None, "0", "50", "25", "25.000000000000000001", "12.5", "-3"],
    "hash_rate": [
        None,
        "0",
        "-5",
        "100",
        "110",
        "111",
        "300",
        "99",
        "18446744073709551617",
    ],
    "avg_hash_rate": [None, "0", "10.5", "1000"],
}
INVALID_BODIES = [
    None,
    "",
    "null",
    "{}",
    "[{",
    "<html></html>",
    "[1]",
    '[{"symbol": "A"}]',
]


def generate_random_tables(seed: int) -> dict[Table, list[dict]]:
    """Generate stored tables up to the start time, and incoming data beginning just before it."""
    rng = Random(seed)
    tables = {table: [] for table in (CURRENCY, HISTORY, LOG, LATEST)}
    for feed_id in FEEDS[:-1]:
        for symbol in SYMBOLS:
            for table, rows in _generate_stored_series(rng).items():
                tables[table] += [
                    row | {"feed_id": feed_id, "symbol": symbol} for row in rows
                ]

    tables |= {SCRAPE_RUNS: [], CURRENCY_STAGING: [], STATUS_STAGING: [], PAYLOADS: []}
    for feed_id in FEEDS[1:]:
        latest_by_symbol = {
            row["symbol"]: row for row in tables[LATEST] if row["feed_id"] == feed_id
        }
        for run, records in _generate_runs(rng, feed_id, latest_by_symbol):
            tables[SCRAPE_RUNS] += [run] * (rng.random() < 0.95)
            for table in (CURRENCY_STAGING, STATUS_STAGING):
                tables[table] += [
                    record | run for record in _corrupt_records(rng, records)
                ]
            tables[PAYLOADS] += _generate_payloads(
                rng, run, records, tables[PAYLOADS][-1:]
            )
    payload_ids = rng.sample(range(-50, 5_000), len(tables[PAYLOADS]))
    for payload_id, row in zip(payload_ids, tables[PAYLOADS], strict=True):
        row["payload_id"] = payload_id
    return tables


def _mutate_metrics(rng: Random, values: dict, mutation_rate: float) -> dict:
    return {
        metric: (
            rng.choice(choices)
            if metric not in values or rng.random() < mutation_rate
            else values[metric]
        )
        for metric, choices in METRIC_VALUES.items()
    }


def _generate_stored_series(rng: Random) -> dict[Table, list[dict]]:
    log = []
    metrics = {}
    mutation_rate = rng.choice([0.1, 0.6])
    for hour in sorted(
        rng.sample(range(-24 * 20, 0, 6), rng.choice([0, 1, 5, 70, 80]))
    ):
        metrics = _mutate_metrics(rng, metrics, mutation_rate)
        scrape_time = time_at(hour, rng.choice([0, 0, 1, -1]))
        update_time = instant(time_at(hour - hour % 48))
        log.append(
            metrics | {"scrape_time": scrape_time, "db_update_time": update_time}
        )
    audit_fields = {"db_update_time": instant(time_at(-1))}
    versions = {(rng.choice(NAMES), rng.choice(ALGOS)) for _ in range(rng.randrange(4))}
    history = [
        {
            "name": name,
            "algo": algo,
            "db_update_time": instant(time_at(-96 * rng.randrange(5))),
        }
        for name, algo in sorted(versions)
    ]
    attributes = {
        "name": rng.choice([*NAMES[:2], None]),
        "algo": rng.choice(["x", "x", None]),
    }
    latest = _mutate_metrics(rng, metrics, 0.1) | {
        "scrape_time": time_at(rng.choice([-30, -12]))
    }
    return {
        LOG: log,
        HISTORY: history,
        CURRENCY: [rng.choice([attributes, *history[:1]]) | audit_fields]
        * (rng.random() < 0.9),
        LATEST: [latest | audit_fields] * (rng.random() < 0.8),
    }


def _generate_runs(rng: Random, feed_id: int, latest_by_symbol: dict):
    state = {
        symbol: {"name": "Acoin", "algo": "x"} | latest_by_symbol.get(symbol, {})
        for symbol in SYMBOLS
    }
    hour = -20
    for _ in range(45):
        hour += rng.choice([0.5, 1, 1, 1, 1.5, 6, 25])
        for symbol, record in state.items():
            record.update(_mutate_metrics(rng, record, 0.06), symbol=symbol)
            if rng.random() < 0.15:
                record.update(name=rng.choice(NAMES[:3]), algo=rng.choice(ALGOS))
        timestamps = {
            "scrape_time": time_at(hour, rng.choice([0, 0, 1])),
            "landed_at": time_at(round(hour + rng.choice([1, 1, 1, 2, 30]))),
        }
        sample_fraction = rng.choice([0, 0.8, 0.8, 0.8, 1, 1, 1, 1])
        sampled_records = [
            dict(record) for record in state.values() if rng.random() < sample_fraction
        ]
        yield timestamps | {"feed_id": feed_id}, sampled_records


def _corrupt_records(rng: Random, records: list[dict]) -> list[dict]:
    if not records or rng.random() < 0.7:
        return records
    corruptions = [{"symbol": None}, {"symbol": "s" * 11}, {"algo": "a" * 256}]
    corruption = rng.choice(corruptions + [{"name": None}, {"algo": None}] * 3)
    return rng.choice(
        [[*records, records[0]], *[[records[0] | corruption, *records[1:]]] * 4]
    )


def _generate_payloads(
    rng: Random, run: dict, records: list[dict], previous_payloads: list[dict]
) -> list[dict]:
    def generate_body() -> str | None:
        if rng.random() < 0.08:
            return rng.choice(INVALID_BODIES)
        if previous_payloads and rng.random() < 0.35:
            return previous_payloads[0]["body"]
        payload_records = _corrupt_records(rng, records)
        json_records = [
            {key: record[column] for column, key in JSON_KEYS.items()}
            for record in payload_records
        ]
        for json_record in json_records:
            json_record["adjustedratio"] = rng.choice(
                [1, 2.5, "2.5", "1e1", "n/a", None]
            )
            json_record["exchange"] = rng.choice(["", "Mart", 4])
        if json_records and rng.random() < 0.1:
            json_records[-1]["reward"] = "n/a"
        return json.dumps(json_records)

    bodies = [generate_body() for _ in range(rng.choice([1, 1, 1, 2, 3]))]
    return [run | {"body": text} for text in bodies]
