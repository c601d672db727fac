"""Tests that shards are ordered, balanced by byte size, and deterministic."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from embergrid.llm.shards import shard_by_doc_id

N_ROWS = 20_000
CORPORA = {
    "long texts in one range of ids": ("id", "repeat('x', if(id < 500, 4000, 10))"),
    "a third are one row": ("if(id % 3 = 0, 5, id)", "repeat('x', 50)"),
    "a third have no id": ("if(id % 3 = 0, NULL, id - 9000)", "repeat('x', 50)"),
    "no text at all": ("id", "string(NULL)"),
}


def collect_shard_stats(docs):
    agg_exprs = (
        F.min("doc_id").alias("first"),
        F.max("doc_id").alias("last"),
        count("*").alias("rows"),
    )
    size_expr = expr("sum(ifnull(length(text), 0) + 1) AS size")
    shards = shard_by_doc_id(docs, min_shard_bytes=100).withColumn(
        "shard", spark_partition_id()
    )
    return sorted(shards.groupBy("shard").agg(*agg_exprs, size_expr).collect())


@pytest.mark.parametrize("corpus", CORPORA)
def test_shards_are_ordered_balanced_and_deterministic(spark, corpus):
    docs = (
        spark.range(N_ROWS, numPartitions=24)
        .selectExpr(*CORPORA[corpus])
        .toDF("doc_id", "text")
    )
    shards = collect_shard_stats(docs)
    sizes = [shard.size for shard in shards]
    assert sum(shard.rows for shard in shards) == N_ROWS
    assert all(
        previous.last is None or previous.last <= current.first
        for previous, current in pairwise(shards)
    )
    assert len(shards) == 8
    assert max(sizes) < 1.25 * sum(sizes) / 8
    assert collect_shard_stats(docs) == shards


def test_boundaries_are_parsed_once_and_searched_without_python_udfs(spark):
    docs = spark.range(1000).selectExpr("id AS doc_id", "'text' AS text")
    plan = (
        shard_by_doc_id(docs, min_shard_bytes=100)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(node in plan for node in ("from_json", "Python", "Arrow"))
