"""Jobs that train models on the years before `HELD_OUT_YEAR` and evaluate them on the remaining data.

Each job saves its model and evaluation metrics to `output_dir`, which defaults to a new directory in the
shared workspace, and logs the metrics.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from embergrid.events.linking import EVENT_KEY_COLUMNS
from embergrid.functions.times import acquisition_timestamp
from embergrid.functions.validity import has_acquisition_time
from embergrid.models import (
    early_warning,
    fire_power,
    forecast,
    hot_spot_types,
    regimes,
    risk,
)
from embergrid.plans.observations import read_fires, read_valid_detections
from embergrid.schemas import CELL_KEYS
from embergrid.sources.dataset import read_table
from embergrid.sources.tables import write_and_reload
from embergrid.sources.workspace import materialize, create_workspace_path

HELD_OUT_YEAR = 2023

_HELD_OUT_START_DATE = date(HELD_OUT_YEAR, 1, 1)
_DETECTION_KEYS = ("country", "acq_timestamp", "latitude", "longitude")

log = logging.getLogger(__name__)


def _report_evaluation(evaluation: DataFrame, output_dir: str) -> None:
    rows = write_and_reload(evaluation, f"{output_dir}/evaluation").collect()
    log.info(
        "held-out results, saved in %s: %s", output_dir, [row.asDict() for row in rows]
    )


def hot_spot_type_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify holdout detections, including those of missing or unknown type, and report the confusion matrix."""
    output_dir = output_dir or create_workspace_path(spark, "type-classifier")
    detections = read_table(spark, data_dir, "detections").filter(
        has_acquisition_time()
    )
    is_holdout = col("acq_date") >= _HELD_OUT_START_DATE
    classifier = hot_spot_types.TypeClassifier.train(detections.filter(~is_holdout))
    classifier.save(f"{output_dir}/model")
    scored = classifier.score(
        detections.filter(is_holdout).withColumn(
            "acq_timestamp", acquisition_timestamp()
        )
    )
    _report_evaluation(hot_spot_types.compute_confusion_matrix(scored), output_dir)
    return scored.select(*_DETECTION_KEYS, "type", "predicted_type", "probability")


def fire_power_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing fire radiative power, and score the holdout detections to measure prediction error."""
    output_dir = output_dir or create_workspace_path(spark, "power-model")
    detections = read_valid_detections(spark, data_dir)
    is_holdout = col("acq_date") >= _HELD_OUT_START_DATE
    model = fire_power.PowerModel.train(detections.filter(~is_holdout))
    model.save(f"{output_dir}/model")
    scored = model.score(detections.filter(is_holdout | isnull("frp")))
    _report_evaluation(
        fire_power.compute_holdout_error(scored, detections.filter(~is_holdout)),
        output_dir,
    )
    return scored.select(*_DETECTION_KEYS, "frp", "predicted_frp", "filled_frp")


def monthly_fire_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return forecast and actual monthly vegetation fire counts per country for the holdout year."""
    forecasts = forecast.forecast_year(read_fires(spark, data_dir), HELD_OUT_YEAR)
    _report_evaluation(
        forecast.held_out_error(forecasts),
        output_dir or create_workspace_path(spark, "forecast"),
    )
    return forecasts.drop("baseline_fires")


def regional_fire_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the predicted fire probability and actual outcome per one-degree cell and month of the holdout year."""
    output_dir = output_dir or create_workspace_path(spark, "risk-model")
    examples = materialize(
        risk.build_cell_month_examples(read_fires(spark, data_dir), HELD_OUT_YEAR)
    )
    model = risk.RiskModel.train(examples.filter(col("year") < HELD_OUT_YEAR))
    model.save(f"{output_dir}/model")
    scored = model.score(examples.filter(col("year") == HELD_OUT_YEAR))
    _report_evaluation(model.ranking_quality(scored, "year"), output_dir)
    return scored.select(*CELL_KEYS, "month", "burned", "risk")


def large_fire_early_warning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the first-day risk of growing large and the actual outcome for each fire starting in the holdout years."""
    output_dir = output_dir or create_workspace_path(spark, "growth-model")
    examples = materialize(
        early_warning.build_fire_start_examples(read_fires(spark, data_dir))
    )
    model = early_warning.GrowthModel.train(
        early_warning.filter_finalized_before(examples, _HELD_OUT_START_DATE)
    )
    model.save(f"{output_dir}/model")
    scored = model.score(examples.filter(col("start_date") >= _HELD_OUT_START_DATE))
    _report_evaluation(
        model.ranking_quality(scored.withColumn("since", lit(HELD_OUT_YEAR)), "since"),
        output_dir,
    )
    return scored.select(*EVENT_KEY_COLUMNS, "grew_large", "risk")


def fire_regime_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster one-degree cells into six regimes by fire seasonality, and write each regime's mean profile."""
    output_dir = output_dir or create_workspace_path(spark, "regimes")
    clustered = regimes.assign_regimes(
        regimes.build_seasonal_profiles(read_fires(spark, data_dir))
    )
    return regimes.with_distances(
        clustered,
        write_and_reload(
            regimes.mean_profiles(clustered), f"{output_dir}/mean_profiles"
        ),
    )
