"""Validate payloads and staged runs before loading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaintrail.operators.joins import splittable_join
from chaintrail.operators.parsing import JSON_KEYS, with_records
from chaintrail.tables import (
    ATTRIBUTE_COLUMNS,
    MAX_LENGTHS,
    METRIC_COLUMNS,
    READING_KEY,
    RUN_KEY,
)


def find_payload_errors(payloads: DataFrame) -> DataFrame:
    """Return one row per error: the record's `pos`, the `field` and the loads it blocks (`stops`).

    Payload-level errors have `pos` -1. Only the first error of each field is reported.
    """
    records = with_records(payloads).select(
        "payload_id",
        "feed_id",
        F.when(F.isnull("scrape_time"), "no_time").alias("time_fault"),
        "body_fault",
        F.posexplode_outer(F.arrays_zip("records", "faults")).alias("pos", "element"),
    )
    records = records.select("*", "element.records.symbol", "element.faults").drop(
        "element"
    )

    pos = F.col("pos")
    is_first_row = F.coalesce(pos, F.lit(0)) == 0
    # A window partition never spans more than one payload.
    is_duplicate = (
        F.row_number().over(Window.partitionBy("payload_id", "symbol").orderBy(pos)) > 1
    )
    field_errors = {key: F.col("faults")[column] for column, key in JSON_KEYS.items()}
    field_errors["record"] = F.col("faults.record")
    field_errors["symbol"] = F.coalesce(
        field_errors["symbol"],
        F.when(F.col("repeated") & F.isnotnull("symbol"), "repeated"),
    )

    def build_error(position: Column, field: str, error: Column) -> Column:
        blocked_loads = (
            "status"
            if field in (JSON_KEYS[metric] for metric in METRIC_COLUMNS)
            else "both"
        )
        return F.struct(
            position.alias("pos"),
            F.lit(field).alias("field"),
            error.alias("problem"),
            F.lit(blocked_loads).alias("stops"),
        )

    errors = F.array(
        build_error(
            F.lit(-1), "scrape_time", F.when(is_first_row, F.col("time_fault"))
        ),
        build_error(F.lit(-1), "body", F.when(is_first_row, F.col("body_fault"))),
        *(build_error(pos, field, error) for field, error in field_errors.items()),
    )
    return (
        records.withColumn("repeated", is_duplicate)
        .select("payload_id", "feed_id", F.inline(errors))
        .filter("problem IS NOT NULL")
    )


def constraint_violations(staged: DataFrame, with_history: bool = True) -> DataFrame:
    """Return each key or length violation (`problem`) and its `row_count`, per run and symbol.

    Names and algorithms are checked if `staged` has them. They are part of the history table's key,
    so they are nullable only when history is disabled.
    """
    checks = {
        "null_symbol": "count_if(symbol IS NULL)",
        "long_symbol": f"count_if(length(symbol) > {MAX_LENGTHS['symbol']})",
        "repeated_symbol": "if(count(symbol) > 1, count(symbol), 0)",
    }
    for column in (column for column in ATTRIBUTE_COLUMNS if column in staged.columns):
        checks[f"long_{column}"] = f"count_if(length({column}) > {MAX_LENGTHS[column]})"
        if with_history:
            checks[f"null_{column}"] = f"count_if({column} IS NULL)"
    return (
        staged.groupBy(*READING_KEY)
        .agg(
            *(
                F.expr(count_expr).alias(check_name)
                for check_name, count_expr in checks.items()
            )
        )
        .unpivot(READING_KEY, list(checks), "problem", "row_count")
        .filter("row_count > 0")
    )


def rejected_runs(staged: DataFrame, with_history: bool = True) -> DataFrame:
    """Return the runs that violate a constraint, with their violations listed in `reason`."""
    reason = F.concat_ws(", ", F.sort_array(F.collect_set("problem")))
    return (
        constraint_violations(staged, with_history)
        .groupBy(*RUN_KEY)
        .agg(reason.alias("reason"))
    )


def accepted_rows(staged: DataFrame, with_history: bool = True) -> DataFrame:
    """Return the staged rows of runs with no violations. One invalid row rejects its whole run."""
    return splittable_join(
        staged, rejected_runs(staged, with_history), RUN_KEY, "left_anti"
    )


def accepted_runs(runs: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the runs with no constraint violations, including runs with no staged rows."""
    return runs.join(rejected_runs(staged), RUN_KEY, "left_anti")
