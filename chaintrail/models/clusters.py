"""Cluster coins by the drift and volatility of their difficulty using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintrail.models.linear import assemble_features
from chaintrail.operators.daily import daily_changes
from chaintrail.sources.catalog import read_table
from chaintrail.sources.scratch import materialize
from chaintrail.tables import LOG, SERIES_KEY

CLUSTER_FEATURES = ["drift", "volatility"]
_DECIMALS = 6
_MAX_ITERATIONS = 200


def compute_series_features(log: DataFrame, min_observations: int = 7) -> DataFrame:
    """Compute the mean and standard deviation of each series' daily log changes in difficulty."""
    return (
        daily_changes(log, "difficulty")
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("moves"),
            F.round(F.avg("move"), _DECIMALS).alias("drift"),
            F.round(F.stddev_pop("move"), _DECIMALS).alias("volatility"),
        )
        .filter(F.col("moves") >= min_observations)
        .drop("moves")
    )


def cluster_series(log: DataFrame, clusters: int = 4, seed: int = 0) -> DataFrame:
    """Return each series' features and `cluster_id`, scaling to unit variance before clustering."""
    features_df = materialize(compute_series_features(log))
    stddevs = features_df.select(
        *(F.stddev_pop(name) for name in CLUSTER_FEATURES)
    ).first()
    scaled_columns = {
        f"scaled_{name}": F.col(name) / std
        for name, std in zip(CLUSTER_FEATURES, stddevs, strict=True)
        if std
    }
    if not scaled_columns:
        return features_df.withColumn("cluster_id", F.lit(0))
    assembled_df = assemble_features(
        features_df.withColumns(scaled_columns), list(scaled_columns)
    )
    kmeans = KMeans(
        k=clusters, seed=seed, maxIter=_MAX_ITERATIONS, predictionCol="cluster_id"
    )
    return (
        kmeans.fit(assembled_df)
        .transform(assembled_df)
        .select(*features_df.columns, "cluster_id")
    )


def series_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group coins into four clusters by difficulty drift and volatility."""
    return cluster_series(read_table(spark, data_dir, LOG))
