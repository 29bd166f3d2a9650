"""Plain Python reference loader that processes one payload at a time, used to verify the jobs."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterable
from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation

from tests.support import instant

MAX_LENGTHS = {"symbol": 10, "name": 255, "algo": 255}
# Maps each metric column to its JSON key and decimal scale.
METRICS = {
    "current_blocks": ("currentBlocks", 0),
    "difficulty": ("difficulty", 18),
    "reward": ("reward", 18),
    "hash_rate": ("networkhashrate", 0),
    "avg_hash_rate": ("avgHash", 8),
}


class RawJsonNumber(str):
    """The original text of an unquoted JSON number."""


def _reject_json_constant(constant: str):
    raise ValueError(constant)


def decode(body: str | None):
    return json.loads(
        body or "",
        parse_int=RawJsonNumber,
        parse_float=RawJsonNumber,
        parse_constant=_reject_json_constant,
    )


def number(metric: str, raw) -> int | Decimal | None:
    """Parse a raw metric into its stored type, or return None if it is not a valid number."""
    scale = METRICS[metric][1]
    pattern = r"-?[0-9]+" + (r"(\.[0-9]+)?([eE][+-]?[0-9]+)?" if scale else "")
    if not isinstance(raw, str) or not re.fullmatch(pattern, raw):
        return None
    if metric == "current_blocks":
        return int(raw) if -(2**63) <= int(raw) < 2**63 else None
    try:
        return Decimal(raw).quantize(
            Decimal(f"1e-{scale}"), ROUND_HALF_UP, Context(prec=38)
        )
    except InvalidOperation:
        return None


def find_validation_errors(body: str | None) -> list[tuple[int, str, str, str]]:
    """Return (position, field, error type, blocked loads) for each validation error."""
    try:
        records = decode(body)
    except ValueError:
        return [(-1, "body", "malformed", "both")]
    if not isinstance(records, list):
        return [(-1, "body", "not_array", "both")]

    errors, seen_symbols = [], set()
    for pos, record in enumerate(records):
        if not isinstance(record, dict):
            errors.append((pos, "record", "not_object", "both"))
            continue
        for key, max_length in MAX_LENGTHS.items():
            value = record.get(key)
            if key not in record:
                errors.append((pos, key, "missing_key", "both"))
            elif type(value) is not str:
                errors.append(
                    (pos, key, "null_value" if value is None else "not_text", "both")
                )
            elif len(value) > max_length:
                errors.append((pos, key, "too_long", "both"))
            elif key == "symbol":
                errors += [(pos, key, "repeated", "both")] * (value in seen_symbols)
                seen_symbols.add(value)
        for metric, (key, _) in METRICS.items():
            if key not in record:
                errors.append((pos, key, "missing_key", "status"))
            elif record[key] is not None and number(metric, record[key]) is None:
                errors.append((pos, key, "bad_number", "status"))
    return errors


class SequentialLoader:
    """Build the four expected tables and the ledger by loading payloads in the given order."""

    def __init__(self, payloads: Iterable[dict], with_history: bool = True):
        self.with_history = with_history
        self.currency = {}
        self.history = {}
        self.applied_until = {}
        self.latest = defaultdict(dict)
        self.log, self.ledger = [], []
        for payload in payloads:
            rows_before = len(self.log)
            outcome = self._load(
                payload["feed_id"], payload["scrape_time"], payload["body"]
            )
            self.ledger.append(
                (payload["payload_id"], outcome, len(self.log) - rows_before)
            )

    @property
    def tables(self) -> dict[str, list[dict]]:
        return {
            "currency": list(self.currency.values()),
            "currency_historical": list(self.history.values()),
            "network_status": self.log,
            "network_status_latest": [
                r for rows in self.latest.values() for r in rows.values()
            ],
        }

    def _load(self, feed_id, scrape_time, body) -> str:
        if scrape_time is None:
            return "no_time"
        blocked_loads = {
            blocked_load
            for _, field, error_type, blocked_load in find_validation_errors(body)
            if self.with_history or field == "symbol" or error_type != "null_value"
        }
        if "both" in blocked_loads:
            return "rejected"
        if feed_id in self.applied_until and scrape_time <= self.applied_until[feed_id]:
            return "stale"
        self.applied_until[feed_id] = scrape_time
        for record in decode(body):
            self._load_currency(feed_id, scrape_time, record)
        if blocked_loads:
            return "currencies_only"
        self._load_status(feed_id, scrape_time, decode(body))
        return "loaded"

    def _load_currency(self, feed_id, scrape_time, record) -> None:
        row = {key: record[key] for key in MAX_LENGTHS}
        version_key = (feed_id, *row.values())
        row |= {"feed_id": feed_id, "db_update_time": instant(scrape_time)}
        stored = self.currency.setdefault(version_key[:2], row)
        if any(len({stored[key], row[key]} - {None}) == 2 for key in ("name", "algo")):
            self.currency[version_key[:2]] = row
        if self.with_history:
            self.history.setdefault(version_key, row)

    def _load_status(self, feed_id, scrape_time, records) -> None:
        previous, self.latest[feed_id] = self.latest[feed_id], {}
        for record in records:
            symbol = record["symbol"]
            row = {
                metric: number(metric, record[key])
                for metric, (key, _) in METRICS.items()
            }
            unchanged = (
                None not in row.values()
                and row.items() <= previous.get(symbol, {}).items()
            )
            row |= {"feed_id": feed_id, "symbol": symbol}
            row |= {"scrape_time": scrape_time, "db_update_time": instant(scrape_time)}
            self.latest[feed_id][symbol] = row
            if not unchanged:
                self.log.append(row)
