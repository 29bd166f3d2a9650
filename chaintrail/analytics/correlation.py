"""Pairwise correlation of daily hash rate changes between coins.

The result is a correlation matrix per feed and algorithm, so its size is quadratic in the number
of coins that one feed lists for one algorithm. Its upper triangle is computed in parallel in tiles
of bounded size, and the pairs are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintrail.operators.daily import daily_changes, daily_series_window
from chaintrail.operators.joins import splittable_join
from chaintrail.sources.catalog import read_tables
from chaintrail.sources.scratch import materialize
from chaintrail.tables import CURRENCY, FEED_KEY, LOG, SERIES_KEY

_GROUP_KEYS = [*FEED_KEY, "algo"]
_TILE_KEYS = [*_GROUP_KEYS, "block_a", "block_b"]

# Correlation is not meaningful for log changes with a standard deviation below this threshold.
_MIN_DEVIATION = 1e-6


def compute_hash_rate_correlations(
    log: DataFrame, currency: DataFrame, min_days: int = 10, coins_per_block: int = 128
) -> DataFrame:
    """Compute pairwise Pearson correlations of daily hash rate log changes on overlapping days."""
    coins = currency.filter("algo IS NOT NULL").select(*SERIES_KEY, "algo")
    block_counts = coins.groupBy(*_GROUP_KEYS).agg(
        F.ceil(F.count("*") / coins_per_block).alias("blocks")
    )
    vectors = _build_log_change_vectors(log, min_days).join(
        splittable_join(coins, block_counts, _GROUP_KEYS), SERIES_KEY
    )
    vectors = materialize(vectors)

    stddev_a = F.stddev_pop("move_a")
    stddev_b = F.stddev_pop("move_b")
    correlation = F.try_divide(F.covar_pop("move_a", "move_b"), stddev_a * stddev_b)
    return (
        _replicate_to_tiles(
            vectors, "a", "explode(sequence(block_a, blocks - 1)) AS block_b"
        )
        .hint("merge")
        .join(
            _replicate_to_tiles(
                vectors, "b", "explode(sequence(0, block_b)) AS block_a"
            ),
            _TILE_KEYS,
        )
        .filter("block_a < block_b OR symbol_a < symbol_b")
        .select("*", F.posexplode("moves_a").alias("day", "move_a"))
        .withColumn(
            "move_b", F.get("moves_b", F.col("day") + F.datediff("start_a", "start_b"))
        )
        .filter("move_a IS NOT NULL AND move_b IS NOT NULL")
        .groupBy(*_TILE_KEYS, "symbol_a", "symbol_b")
        .agg(
            F.count("*").alias("day_count"),
            F.least(stddev_a, stddev_b).alias("deviation"),
            F.greatest(F.lit(-1.0), F.least(correlation, F.lit(1.0))).alias(
                "correlation"
            ),
        )
        .filter(
            (F.col("day_count") >= min_days) & (F.col("deviation") >= _MIN_DEVIATION)
        )
        .selectExpr(
            *FEED_KEY,
            "least(symbol_a, symbol_b) AS symbol_a",
            "greatest(symbol_a, symbol_b) AS symbol_b",
            "algo",
            "day_count",
            "correlation",
        )
    )


def _build_log_change_vectors(log: DataFrame, min_days: int) -> DataFrame:
    """Collect each series' daily log changes from `start` into `moves`, padding gaps with null."""
    gap_days = (
        F.datediff("scrape_date", F.lag("scrape_date").over(daily_series_window())) - 1
    )
    padding = F.array_repeat(F.lit(None).cast("double"), F.coalesce(gap_days, F.lit(0)))
    sorted_changes = F.sort_array(F.collect_list(F.struct("scrape_date", "padded")))
    return (
        daily_changes(log, "hash_rate")
        .withColumn("padded", F.concat(padding, F.array("move")))
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("days"),
            F.min("scrape_date").alias("start"),
            F.flatten(sorted_changes["padded"]).alias("moves"),
        )
        .filter(F.col("days") >= min_days)
    )


def _replicate_to_tiles(
    vectors: DataFrame, side: str, other_blocks_expr: str
) -> DataFrame:
    """Replicate each series to every tile in its block's row or column of the upper triangle."""
    tiled = vectors.selectExpr(
        *_GROUP_KEYS,
        *(f"{column} AS {column}_{side}" for column in ("symbol", "start", "moves")),
        f"pmod(xxhash64(symbol), blocks) AS block_{side}",
        "blocks",
    )
    tiled = tiled.selectExpr("* EXCEPT (blocks)", other_blocks_expr)
    # Tiles are small but expensive to compute, so set the partition count to stop AQE coalescing.
    num_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tiled.repartition(num_partitions, *_TILE_KEYS)


def hash_rate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report correlations of daily hash rate changes between coins, per feed and algorithm."""
    return compute_hash_rate_correlations(
        *read_tables(spark, data_dir, [LOG, CURRENCY]).values()
    )
