"""Compare the skew-aware operators with plain Spark and Python, using thresholds low enough to cover every code path."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, repeat, spark_partition_id

from embergrid.operators import union_find
from embergrid.operators.graphs import connected_components, trace_to_roots
from embergrid.operators.joins import (
    find_hot_keys,
    fits_broadcast,
    lookup_join,
    salted_join,
)
from embergrid.operators.ordered import (
    number_rows,
    with_running_total,
    range_partition_and_sort,
    with_lag_and_lead,
)
from embergrid.operators.quantiles import exact_percentile, rank_values
from embergrid.schemas import LONG, build_schema
from embergrid.session import session_settings
from tests import brute_force
from tests.builders import make_df, to_sorted_tuples
from tests.comparison import assert_same_rows, physical_plan


@pytest.fixture
def skewed(spark):
    """Return 3000 rows in eight partitions: a third have the key 'hot' and the same value, and some keys are null."""
    return spark.range(3000, numPartitions=8).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 10 != 1 THEN string(id % 101) END AS key",
        "double(if(id % 3 = 0, 5, hash(id) % 40)) AS value",
    )


def get_max_partition_size(df) -> int:
    return max(
        Counter(row[0] for row in df.select(spark_partition_id()).collect()).values()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right_df = spark.sql(
        "SELECT * FROM VALUES ('hot', 1), ('hot', 2), ('7', 3), (NULL, 4) AS t(key, tag)"
    )
    hot_keys = find_hot_keys(skewed, ["key"], rows_per_task=100)
    assert hot_keys
    assert_same_rows(
        salted_join(skewed, right_df, hot_keys, how), skewed.join(right_df, "key", how)
    )


def test_salted_join_distributes_exact_duplicates(spark, skewed):
    duplicates_df = skewed.filter("key = 'hot'").drop("id")
    hot_keys = find_hot_keys(duplicates_df, ["key"], rows_per_task=20)
    assert (
        get_max_partition_size(
            salted_join(duplicates_df, spark.sql("SELECT 'hot' AS key"), hot_keys)
        )
        <= 500
    )
    with pytest.raises(ValueError, match="full"):
        salted_join(duplicates_df, duplicates_df, hot_keys, "full")


def test_salted_join_matches_and_distributes_struct_keys_with_nulls_and_signed_zeros(
    spark,
):
    left_df = spark.range(4000, numPartitions=8).selectExpr(
        "struct(array(0D, -0D, NULL, 1D)[int(id % 4)] AS x) AS key"
    )
    right_df = spark.sql("SELECT struct(x) AS key FROM VALUES (-0D), (NULL) AS t(x)")
    joined_df = salted_join(
        left_df, right_df, find_hot_keys(left_df, ["key"], rows_per_task=20)
    )
    assert joined_df.count() == 3000 and get_max_partition_size(joined_df) <= 1000
    with pytest.raises(TypeError, match="key"):
        lookup_join(left_df, spark.sql("SELECT struct(0 AS x) AS key"), ["key"])


def test_lookup_join_broadcasts_only_within_size_threshold(spark, skewed):
    lookup_df = skewed.select("key", repeat("key", 100).alias("text")).distinct()
    assert fits_broadcast(lookup_df, 100_000) and not fits_broadcast(lookup_df, 10_000)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        broadcast_df, shuffled_df = (
            lookup_join(skewed, lookup_df, ["key"], max_broadcast_bytes=size)
            for size in (100_000, 10_000)
        )
        assert "Broadcast" in physical_plan(
            broadcast_df
        ) and "Broadcast" not in physical_plan(shuffled_df)
        assert_same_rows(broadcast_df, shuffled_df)


def test_range_partitioning_splits_exact_duplicates(skewed):
    assert (
        get_max_partition_size(
            range_partition_and_sort(skewed.drop("id"), ["key", "value"])
        )
        < 700
    )


def test_row_numbers_and_running_totals_match_window_functions(skewed, many_slices):
    order_by = [desc("value"), "id"]
    window = Window.partitionBy("key")
    row_number = F.row_number().over(window.orderBy(*order_by)).cast("long")
    assert_same_rows(
        number_rows(skewed, ["key"], order_by),
        skewed.withColumn("position", row_number),
    )
    totals = {"total_before": F.sum("id").over(window.orderBy(*order_by)) - col("id")}
    totals["group_total"] = F.sum("id").over(window)
    assert_same_rows(
        with_running_total(skewed, ["key"], order_by, "id"), skewed.withColumns(totals)
    )


def test_lag_and_lead_match_with_and_without_hot_keys(skewed, many_slices):
    hot_keys, no_hot_keys = (
        find_hot_keys(skewed, ["key"], rows_per_task)
        for rows_per_task in (100, 100_000)
    )
    assert hot_keys and not no_hot_keys
    assert_same_rows(
        *(
            with_lag_and_lead(skewed, keys, ["value", "id"], ["id"], ["value"])
            for keys in (hot_keys, no_hot_keys)
        )
    )


def test_exact_percentiles_match_numpy(skewed, many_slices):
    fractions = [0.0, 0.25, 0.5, 0.99, 1.0]
    ranked_df = rank_values(skewed, ["key"], "value")
    actual = (
        ranked_df.groupBy("key")
        .agg(*(exact_percentile("value", fraction) for fraction in fractions))
        .collect()
    )
    groups = brute_force.group_by(skewed.collect(), lambda row: row.key)
    assert len(actual) == len(groups)
    for key, *percentiles in actual:
        assert percentiles == pytest.approx(
            np.quantile([row.value for row in groups[key]], fractions)
        )


def label_connected_components(edges) -> list[tuple[int, int]]:
    adjacency = brute_force.group_by(
        [*edges, *(edge[::-1] for edge in edges)], lambda edge: edge[0]
    )
    components = brute_force.find_connected_components(
        adjacency, lambda vertex: [b for _, b in adjacency[vertex]]
    )
    return sorted(
        (vertex, min(component)) for component in components for vertex in component
    )


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1))
def test_union_find_labels_components_by_min_vertex(edges):
    batch = pa.record_batch(
        dict(zip("ab", map(list, zip(*edges, strict=True)), strict=True))
    )
    (labels,) = union_find.label_edges(iter([batch]))
    assert [
        tuple(row.values()) for row in labels.to_pylist()
    ] == label_connected_components(edges)


@pytest.mark.parametrize("edges_per_task", [40, 10_000])
def test_connected_components_on_long_chain_star_and_small_components(
    spark, edges_per_task
):
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(-200, 200), 400)),
        *((1500, leaf) for leaf in range(1000, 1200)),
    ]
    edges += [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(90)]
    edges_df = make_df(
        spark,
        [{"a": a, "b": b} for a, b in edges + edges[:50]],
        build_schema(a=LONG, b=LONG),
    )
    assert to_sorted_tuples(
        connected_components(edges_df, edges_per_task)
    ) == label_connected_components(edges)


def test_trace_to_roots_follows_deep_chain(spark):
    parents_df = spark.range(150).selectExpr(
        "id AS node", "if(id % 100 = 0, NULL, id - 1) AS parent"
    )
    assert to_sorted_tuples(trace_to_roots(parents_df)) == [
        (node, node // 100 * 100, node % 100) for node in range(150)
    ]


def test_trace_to_roots_on_forest_with_varying_depths(spark):
    rng, parents, expected = random.Random(1), [], []
    for node in range(400):
        parent = (
            None if node % 150 == 0 else max(0, node - rng.choice([1, 1, 2, 3, 20]))
        )
        parents.append((node, parent))
        expected.append(
            (node, node, 0)
            if parent is None
            else (node, expected[parent][1], expected[parent][2] + 1)
        )
    assert (
        to_sorted_tuples(
            trace_to_roots(spark.createDataFrame(parents, "node long, parent long"))
        )
        == expected
    )
