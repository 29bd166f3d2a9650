"""Price and profitability metrics, read from the raw archive because the loaders ignore them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chaintrail.functions.documents import json_string, quote_numbers
from chaintrail.functions.numbers import parse_finite_double
from chaintrail.functions.times import micros_between
from chaintrail.operators.parsing import (
    TEXT_COLUMNS,
    currency_fault,
    deduplicate_payloads,
    select_parsed,
    with_records,
)
from chaintrail.operators.timeline import (
    Timeline,
    following,
    aggregate_over_key,
    previous,
)
from chaintrail.plans.payloads import read_payloads
from chaintrail.sources.scratch import materialize
from chaintrail.tables import FEED_KEY, RUN_KEY

# Maps each output column to its source JSON key.
QUOTE_KEYS = {
    "price": "price",
    "ratio": "ratio",
    "adjusted_ratio": "adjustedratio",
    "avg_profit": "avgProfit",
    "min_block_time": "minBlockTime",
}
_MARKET_KEYS = [*FEED_KEY, "algo"]
_MARKET_SNAPSHOT_KEYS = [*_MARKET_KEYS, "scrape_time"]


def quotes(payloads: DataFrame) -> DataFrame:
    """Extract market metrics for each record in each run's first valid payload.

    `profit_rank` ranks a snapshot's coins by `adjusted_ratio`. Its window spans one payload.
    """
    rank = F.rank().over(
        Window.partitionBy(*RUN_KEY).orderBy(F.desc_nulls_last("adjusted_ratio"))
    )
    records = _extract_market_records(payloads, list(QUOTE_KEYS)).drop("algo")
    return records.withColumn(
        "profit_rank", F.when(F.isnotnull("adjusted_ratio"), rank)
    )


def backtest_coin_switching(payloads: DataFrame) -> DataFrame:
    """Backtest always mining the coin with the highest quoted profit, per feed and algorithm.

    Candidates are a snapshot's coins with a positive profit. The top candidate is mined until the
    next snapshot with candidates and earns its profit in that snapshot, or zero if it is no longer
    a candidate. Profits are time-weighted: `quoted_profit` is the expected profit at selection,
    `earned_profit` is the realised profit, and `spread_profit` is the equal-weight baseline
    across all candidates.
    """
    candidates = materialize(
        _extract_market_records(payloads, ["adjusted_ratio"])
        .selectExpr(*_MARKET_SNAPSHOT_KEYS, "symbol", "adjusted_ratio AS profit")
        .filter("profit > 0")
    )
    snapshots = candidates.groupBy(*_MARKET_SNAPSHOT_KEYS).agg(
        F.expr("count(*) AS coins"), F.expr("min((-profit, symbol)).symbol AS pick")
    )
    scrape_time = F.col("scrape_time")
    timeline = Timeline.of(snapshots, _MARKET_KEYS)
    periods = timeline.scan(
        timeline.computed_once(snapshots),
        next_time=following(scrape_time),
        earlier_pick=previous(F.col("pick")),
        opened=aggregate_over_key(F.min, scrape_time),
        closed=aggregate_over_key(F.max, scrape_time),
    ).filter("next_time IS NOT NULL")

    next_profits = candidates.selectExpr(
        *_MARKET_KEYS, "scrape_time AS next_time", "symbol", "profit AS earned"
    )
    total_duration = micros_between(F.col("opened"), F.col("closed"))
    return (
        candidates.join(periods, _MARKET_SNAPSHOT_KEYS)
        .join(next_profits, [*_MARKET_KEYS, "next_time", "symbol"], "left")
        .fillna({"earned": 0.0})
        .withColumn(
            "weight", micros_between(scrape_time, F.col("next_time")) / total_duration
        )
        .groupBy(*_MARKET_KEYS)
        .agg(
            F.expr("count_if(symbol = pick) AS period_count"),
            F.expr("count_if(symbol = pick AND pick != earlier_pick) AS switch_count"),
            F.expr(
                "sum(weight * profit) FILTER (WHERE symbol = pick) AS quoted_profit"
            ),
            F.expr(
                "sum(weight * earned) FILTER (WHERE symbol = pick) AS earned_profit"
            ),
            F.expr("sum(weight * earned / coins) AS spread_profit"),
        )
    )


def _extract_market_records(payloads: DataFrame, metrics: Sequence[str]) -> DataFrame:
    json_keys = [QUOTE_KEYS[metric] for metric in metrics]
    string_schema = f"array<struct<{', '.join(f'{key}: string' for key in json_keys)}>>"

    def has_overflow(raw_metrics: Column) -> Column:
        return F.array_contains(
            F.array(*(raw_metrics[key] for key in json_keys)), "Infinity"
        )

    def build_quote(attributes: Column, raw_metrics: Column) -> Column:
        return F.struct(
            attributes["symbol"].alias("symbol"),
            attributes["algo"].alias("algo"),
            F.nullif(json_string(attributes["exchange"]), F.lit("")).alias("exchange"),
            *(
                parse_finite_double(raw_metrics[QUOTE_KEYS[metric]]).alias(metric)
                for metric in metrics
            ),
        )

    document = F.col("document")
    attributes = document.try_cast(
        "array<struct<symbol: string, algo: string, exchange: variant>>"
    )
    reparsed = F.try_parse_json(quote_numbers(F.col("body"))).try_cast(string_schema)
    raw_metrics = F.when(F.exists("texts", has_overflow), reparsed).otherwise(
        F.col("texts")
    )
    parsed = with_records(payloads.filter("scrape_time IS NOT NULL"), TEXT_COLUMNS)
    snapshots = select_parsed(
        parsed.withColumn("texts", document.try_cast(string_schema)),
        currency_fault().isNull(),
        "payload_id",
        *RUN_KEY,
        F.zip_with(attributes, raw_metrics, build_quote).alias("quotes"),
    )
    return deduplicate_payloads(snapshots).select(*RUN_KEY, F.inline("quotes"))


def market_quote_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prices and profit metrics from the raw payloads, ranking coins per snapshot."""
    return quotes(read_payloads(spark, data_dir))


def mining_switch_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report backtest results for profit switching against mining all coins equally."""
    return backtest_coin_switching(read_payloads(spark, data_dir))
