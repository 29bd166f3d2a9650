"""Parse raw payloads into typed records and validation errors.

Parsing operates on each payload row independently, so it needs no shuffle and supports streaming.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import cache, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintrail.functions.documents import (
    allow_duplicate_keys,
    json_string,
    parse_document,
    quote_numbers,
)
from chaintrail.functions.numbers import exact_decimal, exact_integer
from chaintrail.tables import (
    ATTRIBUTE_COLUMNS,
    COLUMN_TYPES,
    MAX_LENGTHS,
    METRIC_COLUMNS,
    RUN_KEY,
)

# Maps each column to its source JSON key.
JSON_KEYS = {
    "symbol": "symbol",
    "name": "name",
    "algo": "algo",
    "current_blocks": "currentBlocks",
    "difficulty": "difficulty",
    "reward": "reward",
    "hash_rate": "networkhashrate",
    "avg_hash_rate": "avgHash",
}
TEXT_COLUMNS = ["symbol", *ATTRIBUTE_COLUMNS]
INTEGER_METRICS = ["current_blocks", "hash_rate"]


def with_records(payloads: DataFrame, columns: Iterable[str] = JSON_KEYS) -> DataFrame:
    """Parse `columns` from each `body` and add the results and validation errors.

    - `document`: the parsed JSON value, or null.
    - `body_fault`: 'malformed', 'not_array' or null. If set, `records` and `faults` are null.
    - `records`: the typed columns for each array element, null where parsing fails.
    - `faults`: the `record`-level and per-column error codes for each element, null where valid.
    """
    allow_duplicate_keys(payloads.sparkSession)
    for step in _parsing_steps(tuple(columns)):
        payloads = payloads.withColumns(step)
    return payloads.drop("fields")


@cache
def _parsing_steps(columns: Sequence[str]) -> list[dict[str, Column]]:
    """Build the parsing expressions. Cached, as this is slower than parsing a typical micro-batch."""
    schema = f"array<struct<{', '.join(f'{JSON_KEYS[column]}: variant' for column in columns)}>>"

    def needs_reparse(fields: Column) -> Column:
        lossy_checks = (
            _may_be_lossy(c, fields[JSON_KEYS[c]])
            for c in columns
            if c in METRIC_COLUMNS
        )
        return reduce(or_, lossy_checks, F.lit(False))

    def parse_record(fields: Column, exact_fields: Column) -> Column:
        values = (
            _parse_value(c, fields[JSON_KEYS[c]], exact_fields[JSON_KEYS[c]]).alias(c)
            for c in columns
        )
        return F.struct(*values)

    def validate_record(fields: Column, values: Column) -> Column:
        errors = {c: _field_error(c, fields[JSON_KEYS[c]], values[c]) for c in columns}
        return F.struct(
            F.when(fields.isNull(), "not_object").alias("record"),
            *(
                F.when(fields.isNotNull(), error).alias(c)
                for c, error in errors.items()
            ),
        )

    body, document = F.col("body"), F.col("document")
    reparsed = F.try_parse_json(quote_numbers(body)).try_cast(schema)
    exact_records = F.when(F.exists("fields", needs_reparse), reparsed).otherwise(
        F.col("fields")
    )
    body_error = F.when(document.isNull(), "malformed").when(
        F.isnull("fields"), "not_array"
    )
    return [
        {"document": parse_document(body)},
        {"fields": document.try_cast(schema)},
        {"records": F.zip_with("fields", exact_records, parse_record)},
        {
            "faults": F.zip_with("fields", "records", validate_record),
            "body_fault": body_error,
        },
    ]


def _may_be_lossy(metric: str, raw: Column) -> Column:
    """Check whether a metric is an unquoted number that may have lost information in parsing.

    Spark parses numbers with an exponent or over 38 digits as doubles, and drops the fractional
    part of `12.0`. The few bodies with such numbers are reparsed with the numbers quoted.
    """
    data_type = F.schema_of_variant(raw)
    return (
        data_type.rlike("^(DOUBLE|DECIMAL)")
        if metric in INTEGER_METRICS
        else data_type == "DOUBLE"
    )


def _parse_value(column: str, raw: Column, exact_value: Column) -> Column:
    if column in TEXT_COLUMNS:
        return json_string(raw)
    convert = exact_integer if column in INTEGER_METRICS else exact_decimal
    return convert(exact_value.cast("string"), COLUMN_TYPES[column])


def _field_error(column: str, raw: Column, value: Column) -> Column:
    parse_error = F.when(raw.isNull(), "missing_key")
    if column in METRIC_COLUMNS:
        return F.when(
            value.isNull(), parse_error.when(~F.is_variant_null(raw), "bad_number")
        )
    parse_error = parse_error.when(F.is_variant_null(raw), "null_value").otherwise(
        "not_text"
    )
    return F.when(value.isNull(), parse_error).when(
        F.length(value) > MAX_LENGTHS[column], "too_long"
    )


def project_records(payloads: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode payloads in which all `columns` parse into one row per record, with its index `pos`.

    No cleaning is applied: null, over-length and duplicate values are preserved.
    """

    def is_parseable(errors: Column) -> Column:
        checks = (
            errors[c].isNull() | errors[c].isin("null_value", "too_long")
            for c in columns
        )
        return reduce(and_, checks, errors["record"].isNull())

    records = F.when(F.forall("faults", is_parseable), F.col("records"))
    return (
        with_records(payloads, columns)
        .select("payload_id", *RUN_KEY, F.posexplode(records).alias("pos", "record"))
        .select(
            "payload_id", *RUN_KEY, "pos", *(f"record.{column}" for column in columns)
        )
    )


def currency_fault(with_history: bool = True) -> Column:
    """Return the error that prevents loading a payload's currencies, or null if they are valid.

    Apply after `with_records`. If `with_history` is false, null names and algorithms are allowed.
    """

    def get_record_errors(errors: Column) -> Iterable[Column]:
        yield _format_error("record", errors["record"])
        yield _format_error("symbol", errors["symbol"])
        for column in ATTRIBUTE_COLUMNS:
            error = errors[column]
            yield _format_error(
                column, F.when(F.lit(with_history) | (error != "null_value"), error)
            )

    symbols = F.col("records.symbol")
    return F.coalesce(
        _format_error("body", F.col("body_fault")),
        _first_error(get_record_errors),
        F.when(F.size(F.array_distinct(symbols)) < F.size(symbols), "symbol: repeated"),
    )


def _first_metric_error() -> Column:
    return _first_error(
        lambda errors: (_format_error(JSON_KEYS[m], errors[m]) for m in METRIC_COLUMNS)
    )


def _format_error(field: str, error: Column) -> Column:
    return F.concat(F.lit(f"{field}: "), error)


def _first_error(get_errors: Callable[[Column], Iterable[Column]]) -> Column:
    record_errors = F.transform(
        "faults", lambda errors: F.coalesce(*get_errors(errors))
    )
    return F.get(F.array_compact(record_errors), 0)


def parse_snapshots(payloads: DataFrame, with_history: bool = True) -> DataFrame:
    """Parse each payload into one compact row with its typed `records` and any error `reason`.

    `currency_ok` and `status_ok` are separate because invalid metrics don't block the currency load.
    `body` is retained only for payloads with an error, so they can be quarantined.
    """
    return (
        with_records(payloads)
        .withColumn("currency_fault", currency_fault(with_history))
        .withColumn("fault", F.coalesce("currency_fault", _first_metric_error()))
        .selectExpr(
            "payload_id",
            *RUN_KEY,
            "landed_at",
            "currency_fault IS NULL AS currency_ok",
            "fault IS NULL AS status_ok",
            "if(scrape_time IS NULL, 'scrape_time: no_time', fault) AS reason",
            "if(currency_fault IS NULL, records, NULL) AS records",
            "if(fault IS NULL AND scrape_time IS NOT NULL, NULL, body) AS body",
        )
    )


def select_parsed(
    parsed: DataFrame, condition: Column, *columns: str | Column
) -> DataFrame:
    """Filter on parsed columns and select `columns` without parsing twice.

    Predicate pushdown would duplicate the parsing expressions inside a plain `where` filter.
    """
    return parsed.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def explode_snapshots(
    snapshots: DataFrame, columns: Sequence[str], ids: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Explode each snapshot into one row per record with its `ids`, the symbol and `columns`."""
    field_arrays = (
        F.col(f"records.{column}").alias(column) for column in ("symbol", *columns)
    )
    return snapshots.select(*ids, *field_arrays).select(
        *ids, F.inline(F.arrays_zip("symbol", *columns))
    )


def deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Deduplicate payloads by feed and scrape time, keeping the lowest `payload_id`."""
    value_struct = F.struct(
        *(column for column in payloads.columns if column not in RUN_KEY)
    )
    first_payload = F.min_by(value_struct, "payload_id").alias("first")
    return payloads.groupBy(*RUN_KEY).agg(first_payload).select(*RUN_KEY, "first.*")
