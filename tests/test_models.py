"""Tests for the models: holdout accuracy, no leakage from the holdout period, and scoring with a saved model."""

from collections import Counter
from datetime import date
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from embergrid.models import queries, regimes
from embergrid.models.early_warning import GrowthModel, build_fire_start_examples
from embergrid.models.fire_power import PowerModel
from embergrid.models.hot_spot_types import TypeClassifier
from embergrid.models.risk import RiskModel, build_cell_month_examples
from embergrid.plans.observations import read_fires
from tests.brute_force import (
    get_cell,
    events,
    group_by,
    is_valid,
    filter_geolocated_rows,
    node_of,
)
from tests.builders import make_detection, make_df, read_rows, write_dataset

HOLDOUT_START_DATE = date(2023, 1, 1)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_curve(rows: list, label_col: str) -> float:
    positive, negative = (
        np.sort([row.risk for row in rows if row[label_col] == label])
        for label in (True, False)
    )
    concordance = np.searchsorted(negative, positive, "left") + np.searchsorted(
        negative, positive, "right"
    )
    return concordance.mean() / 2 / len(negative)


def write_modified_dataset(
    data_dir: str, output_dir, start_date: date, **overrides
) -> str:
    """Write a copy of the detections, applying `overrides` to rows on or after `start_date`."""
    rows = read_rows(data_dir, "detections")
    return write_dataset(
        output_dir,
        detections=[
            row | overrides if is_on_or_after(row, start_date) else row for row in rows
        ],
    )


def is_on_or_after(row: dict, start_date: date = HOLDOUT_START_DATE) -> bool:
    return row["acq_date"] is not None and row["acq_date"] >= start_date


def test_type_classifier(spark, medium_data, tmp_path):
    scored = to_pandas(
        queries.hot_spot_type_classifier(spark, medium_data, f"{tmp_path}/out")
    )
    recalls = [
        (scored[scored.type == code].predicted_type == code).mean() for code in range(4)
    ]
    assert min(recalls) > 0.8 and scored.probability.between(0.25, 1).all()
    assert pd.read_parquet(tmp_path / "out" / "evaluation").n_detections.sum() == len(
        scored
    )

    relabelled_dir = write_modified_dataset(
        medium_data, tmp_path / "data", HOLDOUT_START_DATE, type=3
    )
    rescored = to_pandas(queries.hot_spot_type_classifier(spark, relabelled_dir))
    assert Counter(rescored.predicted_type) == Counter(scored.predicted_type)
    assert sorted(rescored.probability) == pytest.approx(
        sorted(scored.probability), abs=1e-9
    )

    loaded_model = TypeClassifier.load(spark, f"{tmp_path}/out/model")
    typical_row, null_features_row = loaded_model.score(
        make_df(spark, [make_detection(type=None), {"country": "Ardale"}])
    ).collect()
    assert (
        typical_row.predicted_type == 0 and null_features_row.predicted_type in range(4)
    )


def test_power_imputation(spark, medium_data, tmp_path):
    valid_rows = [row for row in read_rows(medium_data, "detections") if is_valid(row)]
    scored = to_pandas(
        queries.fire_power_imputation(spark, medium_data, f"{tmp_path}/out")
    )
    assert len(scored) == sum(
        row["frp"] is None or is_on_or_after(row) for row in valid_rows
    )
    assert scored.filled_frp.equals(scored.frp.fillna(scored.predicted_frp))
    holdout = scored[scored.frp > 0]
    median = np.median(
        [
            row["frp"]
            for row in valid_rows
            if not is_on_or_after(row) and (row["frp"] or 0) > 0
        ]
    )
    errors = (holdout.frp - holdout.predicted_frp).abs().mean(), (
        holdout.frp - median
    ).abs().mean()
    assert errors[0] < 0.3 * errors[1]
    metrics = pd.read_parquet(tmp_path / "out" / "evaluation").iloc[0]
    assert (metrics.model_error, metrics.baseline_error) == pytest.approx(
        errors, rel=0.01
    )

    modified_dir = write_modified_dataset(
        medium_data, tmp_path / "data", HOLDOUT_START_DATE, frp=1e4
    )
    rescored = to_pandas(queries.fire_power_imputation(spark, modified_dir))
    assert sorted(rescored.predicted_frp) == pytest.approx(
        sorted(scored.predicted_frp), rel=1e-9
    )

    edge_case_rows = [
        {"country": "Ardale"},
        make_detection(brightness=1e300, scan=-1.0),
        make_detection(bright_t31=400.0),
    ]
    predictions = to_pandas(
        PowerModel.load(f"{tmp_path}/out/model").score(make_df(spark, edge_case_rows))
    ).predicted_frp
    assert predictions.between(1, 1000).all()


def test_monthly_forecast(spark, medium_data, tmp_path):
    fire_rows = [
        row
        for row in read_rows(medium_data, "detections")
        if is_valid(row) and row["type"] == 0
    ]
    history = group_by(
        (row for row in fire_rows if not is_on_or_after(row)),
        lambda row: row["country"],
    )
    baseline = {
        name: len(rows) / 12 / len({row["acq_date"].year for row in rows})
        for name, rows in history.items()
    }
    actual = Counter(
        (row["country"], row["acq_date"].month)
        for row in fire_rows
        if row["acq_date"].year == 2023
    )

    forecasts = sorted(
        queries.monthly_fire_forecast(spark, medium_data, f"{tmp_path}/out").collect()
    )
    assert [tuple(row[:3]) for row in forecasts] == [
        (c, m, actual[c, m]) for c in sorted(history) for m in range(1, 13)
    ]
    model_error = sum(abs(row.actual_fires - row.forecast_fires) for row in forecasts)
    baseline_error = sum(
        abs(row.actual_fires - baseline[row.country]) for row in forecasts
    )
    assert model_error < 0.75 * baseline_error
    metrics = pd.read_parquet(tmp_path / "out" / "evaluation").iloc[0]
    assert tuple(metrics) == pytest.approx((model_error, baseline_error))

    modified_dir = write_modified_dataset(
        medium_data, tmp_path / "data", HOLDOUT_START_DATE, type=2
    )
    rescored = sorted(queries.monthly_fire_forecast(spark, modified_dir).collect())
    assert [row.forecast_fires for row in rescored] == pytest.approx(
        [row.forecast_fires for row in forecasts], rel=1e-9
    )


def test_regional_risk(spark, medium_data, tmp_path):
    fire_rows = filter_geolocated_rows(read_rows(medium_data, "detections"), 0)
    cells = sorted({get_cell(row, 1) for row in fire_rows if not is_on_or_after(row)})
    burned_cell_months = {
        (*get_cell(row, 1), row["acq_date"].month)
        for row in fire_rows
        if row["acq_date"].year == 2023
    }

    rows = sorted(
        queries.regional_fire_risk(spark, medium_data, f"{tmp_path}/out").collect()
    )
    assert [row[:4] for row in rows] == [
        (*c, m, (*c, m) in burned_cell_months) for c in cells for m in range(1, 13)
    ]
    auc = area_under_curve(rows, "burned")
    assert auc > 0.7
    assert pd.read_parquet(tmp_path / "out" / "evaluation").auc.item() == pytest.approx(
        auc
    )

    modified_dir = write_modified_dataset(
        medium_data, tmp_path / "data", date(2023, 6, 1), latitude=1.5
    )
    examples_df = build_cell_month_examples(
        read_fires(spark, modified_dir), 2023
    ).where("year = 2023 AND month <= 6")
    rescored = sorted(
        RiskModel.load(f"{tmp_path}/out/model").score(examples_df).collect()
    )
    assert [row.risk for row in rescored] == pytest.approx(
        [row.risk for row in rows if row.month <= 6], abs=1e-9
    )


def test_large_fire_early_warning(spark, medium_data, tmp_path):
    rows = sorted(
        queries.large_fire_early_warning(
            spark, medium_data, f"{tmp_path}/out"
        ).collect()
    )
    all_events = events(
        map(node_of, filter_geolocated_rows(read_rows(medium_data, "detections"), 0))
    )
    expected = [
        (*min(event), len({node[1:] for node in event}) >= 10) for event in all_events
    ]
    assert [row[:4] for row in rows] == sorted(
        event for event in expected if event[0] >= HOLDOUT_START_DATE
    )
    auc = area_under_curve(rows, "grew_large")
    assert auc > 0.7
    assert pd.read_parquet(tmp_path / "out" / "evaluation").auc.item() == pytest.approx(
        auc
    )

    as_of_date = next(row.start_date for row in rows if row.grew_large)
    examples_df = build_fire_start_examples(
        read_fires(spark, medium_data).where(f"acq_date <= '{as_of_date}'")
    )
    as_of_scores = {
        row[:3]: row.risk
        for row in GrowthModel.load(f"{tmp_path}/out/model")
        .score(examples_df)
        .collect()
    }
    assert all(
        as_of_scores[row[:3]] == pytest.approx(row.risk)
        for row in rows
        if row.start_date <= as_of_date
    )


def test_assign_regimes_raises_on_empty_cluster(spark, medium_data):
    with patch.object(regimes, "KMeans") as mock_kmeans, pytest.raises(
        RuntimeError, match="without cells"
    ):
        mock_kmeans().fit().summary.clusterSizes = [9, 9, 9, 9, 9, 0]
        regimes.assign_regimes(
            regimes.build_seasonal_profiles(read_fires(spark, medium_data))
        )


def test_fire_regimes(spark, medium_data, tmp_path):
    rows_by_cell = group_by(
        filter_geolocated_rows(read_rows(medium_data, "detections"), 0),
        lambda row: get_cell(row, 1),
    )
    eligible_cells = sorted(
        cell for cell, rows in rows_by_cell.items() if len(rows) >= 10
    )
    counts = np.array(
        [
            np.bincount(
                [row["acq_date"].month - 1 for row in rows_by_cell[c]], minlength=12
            )
            for c in eligible_cells
        ]
    )
    profiles = counts / counts.sum(axis=1, keepdims=True)

    rows = sorted(
        queries.fire_regime_clusters(spark, medium_data, str(tmp_path)).collect()
    )
    assert [row[:4] for row in rows] == [
        (*c, n.sum(), n.argmax() + 1)
        for c, n in zip(eligible_cells, counts, strict=True)
    ]
    labels = np.array([row.regime for row in rows])
    assert set(labels) == set(range(6))
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(6)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(eligible_cells)), labels]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (assigned_distances**2).sum() <= 0.75 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    saved_profiles = pd.read_parquet(tmp_path / "mean_profiles").sort_values("regime")
    assert np.stack(saved_profiles.mean_profile) == pytest.approx(centroids)


@pytest.mark.parametrize(
    ("query", "column", "highest"),
    [
        (queries.hot_spot_type_classifier, "probability", 1),
        (queries.fire_power_imputation, "predicted_frp", 1e7),
        (queries.monthly_fire_forecast, "forecast_fires", 1e4),
        (queries.regional_fire_risk, "risk", 1),
        (queries.large_fire_early_warning, "risk", 1),
        (queries.fire_regime_clusters, "distance", 2),
    ],
)
def test_model_outputs_are_bounded_on_edge_cases_and_minimal_history(
    spark, awkward_data, tmp_path, query, column, highest
):
    minimal_dir = write_dataset(
        tmp_path,
        detections=[
            make_detection(),
            *[make_detection(acq_date=HOLDOUT_START_DATE)] * 10,
        ],
    )
    for data_dir in (awkward_data, minimal_dir):
        values = to_pandas(query(spark, data_dir))[column]
        assert len(values) and values.between(0, highest).all()
