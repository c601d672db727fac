"""Helpers for building Spark ML estimator input and scoring fitted models as column expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, coalesce, col, explode, lit, when

_PRIOR_WEIGHT = 1e-9
_COEFFICIENT_DECIMALS = 6


def null_if_out_of_range(column: str, low: float, high: float) -> Column:
    """Return the column's value, or null if it is outside the instrument's valid range."""
    return when(col(column).between(low, high), col(column))


def with_missing_flag(value: Column) -> list[Column]:
    """Return the zero-filled value and a missing indicator, so a linear model can learn the best imputed value."""
    return [coalesce(value, lit(0.0)), value.isNull()]


def feature_array(features: Sequence[Column]) -> Column:
    """Assemble numeric and boolean features into an array of doubles, which unlike a vector can be a grouping key."""
    return array(*(feature.cast("double") for feature in features))


def linear_score(
    features: Sequence[Column], coefficients: Sequence[float], intercept: float
) -> Column:
    """Build a native expression for a fitted linear model, so scoring avoids creating a vector per row.

    Coefficients are rounded because their last digits depend on the summation order across tasks during
    training. This keeps predictions reproducible when retraining on the same rows.
    """
    bias, *weights = (
        round(float(value), _COEFFICIENT_DECIMALS)
        for value in (intercept, *coefficients)
    )
    terms = (
        weight * feature.cast("double")
        for weight, feature in zip(weights, features, strict=True)
    )
    return sum(terms, lit(bias))


def build_training_set(
    examples_df: DataFrame, labels: Sequence[float], n_features: int
) -> DataFrame:
    """Convert (features, label, weight) rows with array features into estimator input.

    Adds a row with negligible weight for each of `labels`, so that fitting produces a model with all
    classes even when the training data is missing a class or is empty.
    """
    prior_df = examples_df.sparkSession.range(1, numPartitions=1).select(
        array_repeat(lit(0.0), n_features).alias("features"),
        explode(lit([float(label) for label in labels])).alias("label"),
        lit(_PRIOR_WEIGHT).alias("weight"),
    )
    return examples_df.unionByName(prior_df).withColumn(
        "features", array_to_vector("features")
    )
