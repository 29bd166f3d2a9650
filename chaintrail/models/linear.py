"""Fit linear models with MLlib and apply them as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# MLlib cannot standardise a label that varies by no more than rounding errors.
_MIN_LABEL_STDDEV = 1e-6


def assemble_features(df: DataFrame, feature_columns: Sequence[str]) -> DataFrame:
    """Add the `features` vector that MLlib expects."""
    return VectorAssembler(
        inputCols=list(feature_columns), outputCol="features"
    ).transform(df)


def weighted_sum(
    columns: Sequence[str], weights: Sequence[float], intercept: float = 0.0
) -> Column:
    """Return the weighted sum of `columns` plus `intercept`."""
    terms = (
        F.col(column) * float(weight)
        for column, weight in zip(columns, weights, strict=True)
    )
    return sum(terms, F.lit(float(intercept)))


def _has_label_variance(train_df: DataFrame) -> bool:
    return bool(train_df.select(F.stddev_pop("label") > _MIN_LABEL_STDDEV).first()[0])


def fit_ridge(
    train_df: DataFrame, feature_columns: Sequence[str], reg_param: float
) -> Column:
    """Fit a no-intercept ridge model and return its prediction, or zero if `label` is constant."""
    if not _has_label_variance(train_df):
        return F.lit(0.0)
    regression = LinearRegression(
        regParam=reg_param, fitIntercept=False, solver="normal"
    )
    model = regression.fit(assemble_features(train_df, feature_columns))
    return weighted_sum(feature_columns, model.coefficients.toArray())


def fit_logistic(
    train_df: DataFrame, feature_columns: Sequence[str], reg_param: float
) -> Column | None:
    """Fit a logistic regression and return P(`label` = 1), or None unless both classes occur."""
    if not _has_label_variance(train_df):
        return None
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=reg_param, tol=1e-3
    )
    model = regression.fit(assemble_features(train_df, feature_columns))
    return sigmoid(
        weighted_sum(feature_columns, model.coefficients.toArray(), model.intercept)
    )


def sigmoid(score: Column) -> Column:
    """Convert a log-odds score to a probability."""
    return 1 / (1 + F.exp(-score))
