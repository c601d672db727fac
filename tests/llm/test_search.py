"""Tests for exact top-k search against SQL and brute-force Python references."""

import math
import random

import pytest
from pyspark.sql.functions import col

from embergrid.llm import queries
from embergrid.llm.documents import read_corpus_table
from embergrid.llm.search import quantise, top_k_inner_products
from tests.llm.corpora import query_sorted_rows, to_sorted_rows, with_clashing_columns


def make_vectors_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )


def brute_force_top_k(query_rows, rows, k):
    results = []
    for query_id, query in query_rows:
        candidates = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(candidates[:k], 1)
        ]
    return sorted(results)


def test_query_matches_sql(spark, medium_data):
    expected = query_sorted_rows(
        queries.EXACT_TOP_K_SQL,
        embeddings=read_corpus_table(spark, medium_data, "embeddings"),
    )
    assert to_sorted_rows(queries.exact_top_k(spark, medium_data)) == expected != []


@pytest.mark.parametrize(
    "tile_rows, fan_in, k", [(1000, 32, 5), (7, 2, 5), (16, 3, 500)]
)
def test_breaks_ties_by_id_across_tiles_and_merges(spark, tile_rows, fan_in, k):
    rng = random.Random(k)
    rows = [
        (i, [rng.randint(-1, 1) for _ in range(rng.choice([0, 2, 3, 3]))])
        for i in range(-40, 80)
    ]
    actual = top_k_inner_products(
        make_vectors_df(spark, rows[::6]),
        make_vectors_df(spark, rows),
        k,
        tile_rows,
        fan_in,
    )
    assert to_sorted_rows(actual) == brute_force_top_k(rows[::6], rows, k)


def test_scores_beyond_double_precision(spark):
    vectors = make_vectors_df(
        spark, [(0, [2**31, 1]), (1, [2**30, 1]), (2, [2**30, 2]), (3, [-(2**62), 0])]
    )
    expected = [(0, 1, 2, 2**61 + 2), (0, 2, 1, 2**61 + 1), (0, 3, 3, 1 - 2**63)]
    assert (
        to_sorted_rows(top_k_inner_products(vectors.filter("vec_id = 0"), vectors, 5))
        == expected
    )


def test_handles_nulls_duplicates_and_empty_tables(spark):
    vectors = make_vectors_df(
        spark,
        [
            (1, [1, 2]),
            (1, [1, 2]),
            (2, [3, None]),
            (2, [1, 9]),
            (3, None),
            (None, [9, 9]),
        ],
    )
    assert to_sorted_rows(top_k_inner_products(vectors, vectors, 5)) == [
        (1, 1, 2, 3),
        (2, 1, 1, 3),
    ]
    assert to_sorted_rows(top_k_inner_products(vectors.limit(0), vectors, 5)) == []
    assert to_sorted_rows(top_k_inner_products(vectors, vectors.limit(0), 5)) == []


def test_quantise_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [
        [0.5, -0.001, 0.003],
        [],
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf, 0.0],
    ]
    embeddings = spark.createDataFrame(
        [(row,) for row in rows], "embedding array<float>"
    )
    assert [
        row[0] for row in embeddings.select(quantise(col("embedding"))).collect()
    ] == [[128, -1, 0], [], *[None] * 5]
