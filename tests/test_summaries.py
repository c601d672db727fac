"""Tests for sketches and stratified sampling against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from embergrid.summaries import queries
from embergrid.summaries.sampling import stratified_sample
from tests.brute_force import get_cell, group_by, is_valid, filter_geolocated_rows
from tests.builders import read_rows, to_sorted_tuples
from tests.comparison import assert_same_rows, physical_plan


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_cells_are_within_tolerance_at_every_grouping_level(
    spark, data_dir
):
    fire_rows = filter_geolocated_rows(read_rows(data_dir, "detections"), 0)
    group_cell_pairs = [
        ((country, year), get_cell(row, 64))
        for row in fire_rows
        for country in (row["country"], None)
        for year in (row["acq_date"].year, None)
    ]
    groups = group_by(group_cell_pairs, lambda pair: pair[0])
    actual = queries.approx_distinct_fire_cells(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for country, year, n_fires, estimate in actual:
        assert n_fires == len(groups[country, year])
        assert estimate == pytest.approx(
            len(set(groups[country, year])), rel=0.05, abs=3
        )


def test_approx_power_quantiles_are_within_rank_tolerance(spark, data_dir):
    rows_with_frp = [
        row
        for row in read_rows(data_dir, "detections")
        if is_valid(row) and row["frp"] is not None
    ]
    groups = group_by(rows_with_frp, lambda row: (row["country"], row["type"]))
    groups |= group_by(rows_with_frp, lambda row: (None, row["type"]))
    actual = queries.approx_power_quantiles(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for country, type_code, n, *estimates in actual:
        values = sorted(row["frp"] for row in groups[country, type_code])
        assert n == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.002 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n <= max_rank + tolerance
            )


def test_busiest_cells_are_exact(spark, data_dir):
    counts = Counter(
        get_cell(row, 4)
        for row in filter_geolocated_rows(read_rows(data_dir, "detections"))
    )
    total = counts.total()
    expected = sorted(
        (*cell, count, total) for cell, count in counts.items() if 1000 * count >= total
    )
    assert to_sorted_tuples(queries.approx_busiest_cells(spark, data_dir)) == expected


def test_map_sample_is_uniform_subset_of_each_stratum_with_weights(spark, data_dir):
    def get_stratum_key(row):
        return row["country"], row["type"]

    def to_multiset(rows):
        return Counter((row["latitude"], row["longitude"], row["frp"]) for row in rows)

    strata = group_by(
        filter_geolocated_rows(read_rows(data_dir, "detections")), get_stratum_key
    )
    samples = group_by(
        queries.stratified_map_sample(spark, data_dir).collect(), get_stratum_key
    )
    assert samples.keys() == strata.keys()
    for key, rows in strata.items():
        sampled_rows = samples[key]
        assert len(sampled_rows) == min(len(rows), 200) and to_multiset(
            sampled_rows
        ) <= to_multiset(rows)
        assert {(row.stratum_rows, row.weight) for row in sampled_rows} == {
            (len(rows), len(rows) / len(sampled_rows))
        }
        all_latitudes, sampled_latitudes = (
            sorted(row["latitude"] for row in group) for group in (rows, sampled_rows)
        )
        for latitude in sampled_latitudes:
            population_cdf = bisect_right(all_latitudes, latitude) / len(rows)
            assert bisect_right(sampled_latitudes, latitude) / len(
                sampled_rows
            ) == pytest.approx(population_cdf, abs=0.2)


def test_duplicates_are_sampled_proportionally_regardless_of_partitioning(spark):
    df = spark.range(60_000).selectExpr(
        "nullif(id % 20, 0) AS stratum", "if(id % 3 = 0, -1, id) AS value"
    )
    sample_df = stratified_sample(df, ["stratum"])
    assert sample_df.count() == 20 * 200
    assert sample_df.filter("value = -1").count() == pytest.approx(
        20 * 200 / 3, rel=0.1
    )
    assert_same_rows(sample_df, stratified_sample(df.repartition(5), ["stratum"]))
    assert "WindowGroupLimit" in physical_plan(sample_df)
