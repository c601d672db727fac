"""Exact top-k inner product search using tiled matrix multiplication, partial selection and a tree merge.

Queries are hash-partitioned into blocks and candidates into shards, both of bounded size. Each (block, shard)
pair forms a tile, which keeps only the top k candidates per query. These partial results are merged level
by level, so that no task ever holds more than one tile or `fan_in` result lists per query.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from embergrid.llm.arrays import lengths_to_offsets
from embergrid.session import get_shuffle_partitions

TILE_ROWS = 32_768
TILE_COMPONENTS = 2 << 20
FAN_IN = 32

_MIN_SHARD_ROWS = 1024
_SCORES_PER_BATCH = 2 << 20
_INT64_INFO = np.iinfo(np.int64)
_EXCLUDED_SCORE = _INT64_INFO.min


def quantise(vector: Column, scale: int = 256) -> Column:
    """Map each component x to floor(scale * x). Return null for a null vector or any null or non-finite component."""
    is_valid = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(is_valid, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    tile_rows: int = TILE_ROWS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return the k candidates with the highest inner product for each query, as (query_id, rank, vec_id, score).

    Both inputs need `vec_id` and an integer `vector`; other columns are ignored. Ties go to the smaller id,
    and a query never matches its own id. Rows with a null id or vector are dropped. Rows are deduplicated by id,
    keeping the greatest vector. Missing and null components are treated as zero. Scores are exact, but
    clamped to the 64-bit range.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    n_partitions = get_shuffle_partitions(queries.sparkSession)
    queries = _select_valid_vectors(queries)
    candidates = _select_valid_vectors(candidates)
    (n_queries, query_dim), (n_candidates, candidate_dim) = _get_count_and_dimension(
        queries
    ), _get_count_and_dimension(candidates)
    rows_per_tile = max(
        1, min(tile_rows, TILE_COMPONENTS // max(query_dim, candidate_dim, 1))
    )
    n_blocks = max(1, math.ceil(n_queries / rows_per_tile))
    n_shards = max(
        1,
        math.ceil(n_candidates / rows_per_tile),
        min(n_partitions // n_blocks, n_candidates // _MIN_SHARD_ROWS),
    )

    def group_by_tile(
        vectors: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        deduplicated = vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))
        bucketed = deduplicated.withColumn(
            bucket_col, pmod(xxhash64("vec_id"), lit(n_buckets))
        )
        replicated = bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1).cast("long")))
        )
        return replicated.repartition(n_partitions, "block", "shard").groupBy(
            "block", "shard"
        )

    top_k_lists = (
        group_by_tile(queries, "block", n_blocks, "shard", n_shards)
        .cogroup(group_by_tile(candidates, "shard", n_shards, "block", n_blocks))
        .applyInArrow(
            partial(_search_shard, k),
            "query_id long, shard long, best array<struct<loss long, vec_id long>>",
        )
    )
    while n_shards > 1:
        merged = F.slice(sort_array(flatten(collect_list("best"))), 1, k)
        top_k_lists = top_k_lists.groupBy(
            "query_id", expr(f"shard div {fan_in}").alias("shard")
        ).agg(merged.alias("best"))
        n_shards = math.ceil(n_shards / fan_in)
    ranked = top_k_lists.select("query_id", posexplode("best").alias("place", "hit"))
    return ranked.selectExpr(
        "query_id", "place + 1 AS rank", "hit.vec_id", "-hit.loss AS score"
    )


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    ).dropna()


def _get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    return tuple(
        vectors.agg(count("*"), zeroifnull(F.max(array_size("vector")))).first()
    )


def _search_shard(k: int, queries: pa.Table, shard: pa.Table) -> pa.Table:
    """Return each query's top k hits in one shard. `loss` is the negated score, so the best hit sorts first."""
    shard = shard.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    query_matrix, candidate_matrix = _cast_for_exact_matmul(
        _to_matrix(queries["vector"]), _to_matrix(shard["vector"])
    )
    k = min(k, len(candidate_ids))
    batch_size = max(1, _SCORES_PER_BATCH // max(len(candidate_ids), 1))
    top_idx, scores = np.empty((2, len(query_ids), k), np.int64)
    for start in range(0, len(query_ids) if k else 0, batch_size):
        batch_slice = slice(start, start + batch_size)
        products = query_matrix[batch_slice] @ candidate_matrix.T
        products = (
            products.clip(-_INT64_INFO.max, _INT64_INFO.max)
            if products.dtype == object
            else products
        ).astype(np.int64)
        self_idx = np.minimum(
            np.searchsorted(candidate_ids, query_ids[batch_slice]),
            len(candidate_ids) - 1,
        )
        self_match_rows = np.flatnonzero(
            candidate_ids[self_idx] == query_ids[batch_slice]
        )
        products[self_match_rows, self_idx[self_match_rows]] = _EXCLUDED_SCORE
        top_idx[batch_slice] = _top_k_indices(products, k)
        scores[batch_slice] = np.take_along_axis(products, top_idx[batch_slice], axis=1)
    is_valid = scores != _EXCLUDED_SCORE
    hits = pa.StructArray.from_arrays(
        [-scores[is_valid], candidate_ids[top_idx[is_valid]]], ["loss", "vec_id"]
    )
    hits_per_query = pa.ListArray.from_arrays(
        lengths_to_offsets(is_valid.sum(axis=1)), hits
    )
    return pa.table(
        {"query_id": query_ids, "shard": queries["shard"], "best": hits_per_query}
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's k highest scores, best first, with ties going to the lower index.

    Only entries at or above the k-th highest score are sorted.
    """
    row_idx, col_idx = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, [-k]])
    order = np.lexsort((~scores[row_idx, col_idx], row_idx))
    return col_idx[order][
        np.searchsorted(row_idx, np.arange(len(scores)))[:, None] + np.arange(k)
    ]


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    value_mask = np.arange(lengths.max(initial=0)) < lengths[:, None]
    matrix = np.zeros(value_mask.shape, np.int64)
    matrix[value_mask] = vectors.flatten().fill_null(0).to_numpy()
    return matrix


def _cast_for_exact_matmul(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast to float64 for speed if no partial sum can exceed 2^53, and otherwise to arbitrary-precision integers."""
    dim = min(left.shape[1], right.shape[1])
    left, right = left[:, :dim], right[:, :dim]
    float_matrices = left.astype(np.float64), right.astype(np.float64)
    if (
        dim * math.prod(np.abs(matrix).max(initial=0) for matrix in float_matrices)
        < 2**53
    ):
        return float_matrices
    return left.astype(object), right.astype(object)
