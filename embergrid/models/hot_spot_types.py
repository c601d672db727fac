"""Classify detections into the four hot-spot types using radiometry and the location's history in prior years."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    exp,
    expr,
    floor,
    greatest,
    log2,
    upper,
)

from embergrid.functions.geo import grid_cell
from embergrid.functions.names import HOT_SPOT_LABELS, STATIC_TYPES
from embergrid.models.features import (
    feature_array,
    linear_score,
    null_if_out_of_range,
    build_training_set,
    with_missing_flag,
)
from embergrid.operators.joins import lookup_join
from embergrid.plans.observations import assign_grid_cells
from embergrid.schemas import CELL_KEYS
from embergrid.sources.tables import write_parquet
from embergrid.sources.workspace import materialize

PLACE_GRID = 16


@dataclass(frozen=True)
class TypeClassifier:
    """Multinomial logistic regression with a lookup of the first year each static type was seen per grid cell."""

    regression: LogisticRegressionModel
    places: DataFrame

    @classmethod
    def train(cls, detections_df: DataFrame) -> "TypeClassifier":
        """Fit on all detections with a known type, using balanced class weights.

        Readings are binned and identical examples aggregated into counts, so the solver iterates over a
        bounded table rather than over every detection.
        """
        labelled_df = detections_df.filter(col("type").isin(*HOT_SPOT_LABELS))
        first_years = (
            expr(f"min(if(type = {code}, year(acq_date), NULL)) AS since_{code}")
            for code in STATIC_TYPES
        )
        static_df = assign_grid_cells(
            labelled_df.filter(col("type").isin(*STATIC_TYPES)), PLACE_GRID
        )
        first_seen_df = materialize(static_df.groupBy(*CELL_KEYS).agg(*first_years))
        bin_counts_df = materialize(
            _add_feature_bins(labelled_df, first_seen_df)
            .groupBy("type", *_bin_expressions())
            .count()
        )
        class_sizes_df = bin_counts_df.groupBy("type").agg(
            F.sum("count").alias("class_size")
        )
        features = _build_features()
        examples_df = bin_counts_df.join(class_sizes_df, "type").select(
            feature_array(features).alias("features"),
            col("type").alias("label"),
            expr("count / class_size AS weight"),
        )
        estimator = LogisticRegression(
            family="multinomial",
            weightCol="weight",
            regParam=1e-3,
            maxIter=25,
            tol=1e-4,
        )
        return cls(
            estimator.fit(
                build_training_set(examples_df, list(HOT_SPOT_LABELS), len(features))
            ),
            first_seen_df,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TypeClassifier":
        """Load a classifier written by `save`."""
        return cls(
            LogisticRegressionModel.load(f"{path}/regression"),
            spark.read.parquet(f"{path}/places"),
        )

    def save(self, path: str) -> None:
        """Save the classifier to a new directory, so later deliveries can be scored without retraining."""
        self.regression.save(f"{path}/regression")
        write_parquet(self.places, f"{path}/places")

    def score(self, detections_df: DataFrame) -> DataFrame:
        """Add `predicted_type` and its `probability` to every detection. The `type` column is not read."""
        features = {
            f"feature_{index}": feature
            for index, feature in enumerate(_build_features())
        }
        class_params = zip(
            self.regression.coefficientMatrix.toArray(),
            self.regression.interceptVector,
            strict=True,
        )
        feature_columns = list(map(col, features))
        scores = {
            f"score_{code}": linear_score(feature_columns, *params)
            for code, params in enumerate(class_params)
        }
        max_score = greatest(*scores)
        return (
            _add_feature_bins(detections_df, self.places)
            .withColumns(features)
            .withColumns(scores)
            .select(
                *detections_df.columns,
                (array_position(array(*scores), max_score) - 1)
                .cast("int")
                .alias("predicted_type"),
                (1 / sum(exp(col(score) - max_score) for score in scores)).alias(
                    "probability"
                ),
            )
        )


def compute_confusion_matrix(scored_df: DataFrame) -> DataFrame:
    """Count scored detections by actual and predicted type."""
    return scored_df.groupBy("type", "predicted_type").agg(
        count("*").alias("n_detections")
    )


def _bin_expressions() -> dict[str, Column]:
    power_density = null_if_out_of_range("frp", 0.1, 1e5) / (
        null_if_out_of_range("scan", 0.5, 6) * null_if_out_of_range("track", 0.5, 3)
    )
    return {
        "fire_kelvin_bin": floor(
            (null_if_out_of_range("brightness", 250, 550) - 320) / 8
        ),
        "background_kelvin_bin": floor(
            (null_if_out_of_range("bright_t31", 200, 420) - 290) / 3
        ),
        "power_density_bin": floor(log2(power_density) - 4),
        "confidence_bin": floor((null_if_out_of_range("confidence", 0, 100) - 60) / 15),
        "at_night": upper("daynight").eqNullSafe("N"),
        **{
            f"seen_{code}": expr(f"coalesce(since_{code} < year(acq_date), false)")
            for code in STATIC_TYPES
        },
    }


def _add_feature_bins(detections_df: DataFrame, first_seen_df: DataFrame) -> DataFrame:
    return lookup_join(
        detections_df.withColumns(grid_cell(PLACE_GRID)),
        first_seen_df,
        CELL_KEYS,
        "left",
    ).withColumns(_bin_expressions())


def _build_features() -> list[Column]:
    bin_columns = (
        "fire_kelvin_bin",
        "background_kelvin_bin",
        "power_density_bin",
        "confidence_bin",
    )
    flag_columns = ("at_night", *(f"seen_{code}" for code in STATIC_TYPES))
    return [
        feature for name in bin_columns for feature in with_missing_flag(col(name))
    ] + list(map(col, flag_columns))
