"""Estimate fire radiative power from temperatures and pixel size.

Power is approximately proportional to the pixel's area and to the difference between the eighth powers of
its fire and background temperatures (Kaufman et al., 1998), so the model is linear in their logarithms.
"""

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exp, least, lit, log, percentile_approx

from embergrid.models.features import (
    feature_array,
    linear_score,
    null_if_out_of_range,
    build_training_set,
    with_missing_flag,
)

TYPICAL_BACKGROUND_KELVIN = 295.0

# Keeps predictions finite for any readings; e^14 MW is far beyond the strongest fire on record.
_MAX_LOG_POWER = 14.0


@dataclass(frozen=True)
class PowerModel:
    """Linear regression model for log fire radiative power."""

    regression: LinearRegressionModel

    @classmethod
    def train(cls, detections_df: DataFrame) -> "PowerModel":
        """Fit on all detections with positive power, in a single pass using the normal equations."""
        features = _build_features()
        examples_df = detections_df.filter("frp > 0").select(
            feature_array(features).alias("features"),
            log("frp").alias("label"),
            lit(1.0).alias("weight"),
        )
        estimator = LinearRegression(solver="normal", weightCol="weight", regParam=1e-6)
        return cls(
            estimator.fit(build_training_set(examples_df, [0.0, 1.0], len(features)))
        )

    @classmethod
    def load(cls, path: str) -> "PowerModel":
        """Load a model written by `save`."""
        return cls(LinearRegressionModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a new directory, so later deliveries can be scored without retraining."""
        self.regression.save(path)

    def score(self, detections_df: DataFrame) -> DataFrame:
        """Add `predicted_frp`, computed without `frp`, and `filled_frp`, which imputes null `frp` with it."""
        log_power = linear_score(
            _build_features(),
            self.regression.coefficients.toArray(),
            self.regression.intercept,
        )
        scored_df = detections_df.withColumn(
            "predicted_frp", exp(least(log_power, lit(_MAX_LOG_POWER)))
        )
        return scored_df.withColumn("filled_frp", coalesce("frp", "predicted_frp"))


def compute_holdout_error(scored_df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and a training-median baseline on rows with positive power."""
    median = (
        training_df.filter("frp > 0").agg(percentile_approx("frp", 0.5, 1000)).scalar()
    )
    return (
        scored_df.filter("frp > 0")
        .withColumn("median", median)
        .selectExpr(
            "count(*) AS n_rows",
            "avg(abs(frp - predicted_frp)) AS model_error",
            "avg(abs(frp - median)) AS baseline_error",
        )
    )


def _build_features() -> list[Column]:
    def to_radiance(kelvin: Column) -> Column:
        return F.pow(kelvin / TYPICAL_BACKGROUND_KELVIN, 8)

    background_kelvin = coalesce(
        null_if_out_of_range("bright_t31", 200, 420), lit(TYPICAL_BACKGROUND_KELVIN)
    )
    excess_radiance = to_radiance(
        null_if_out_of_range("brightness", 250, 550)
    ) - to_radiance(background_kelvin)
    log_features = map(
        log,
        (
            excess_radiance,
            null_if_out_of_range("scan", 0.1, 10),
            null_if_out_of_range("track", 0.1, 10),
        ),
    )
    return [feature for value in log_features for feature in with_missing_flag(value)]
