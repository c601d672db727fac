"""Range partitioning of a corpus by document id into shards with roughly equal amounts of text.

Spark's built-in range partitioning balances rows rather than bytes, needs an extra scan of all texts for sampling,
and samples differently on every run. This module uses a deterministic hash-based sample weighted by size.
"""

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from embergrid.session import get_shuffle_partitions
from embergrid.sources.workspace import materialize_as_table

MIN_SHARD_BYTES = 2 << 20
MAX_SHARD_BYTES = 128 << 20

_SAMPLES_PER_SHARD = 400
_MAX_SAMPLES = 4_000_000


def shard_by_doc_id(
    docs: DataFrame, min_shard_bytes: int = MIN_SHARD_BYTES
) -> DataFrame:
    """Return all rows as (doc_id, text), sorted by id within and across partitions, nulls first.

    The range key includes the input partition id, so a hot `doc_id` can span several shards.
    """
    keyed_docs = docs.select(
        col("doc_id").cast("long"), "text", spark_partition_id().alias("split")
    )
    row_bytes = zeroifnull(octet_length("text")) + 1
    key_sizes = materialize_as_table(
        keyed_docs.groupBy("doc_id", "split").agg(F.sum(row_bytes).alias("bytes"))
    )
    total_bytes = key_sizes.agg(F.sum("bytes")).first()[0] or 0
    target_parallelism = min(
        get_shuffle_partitions(docs.sparkSession), total_bytes // min_shard_bytes
    )
    n_shards = max(1, target_parallelism, math.ceil(total_bytes / MAX_SHARD_BYTES))
    boundaries = _compute_shard_boundaries(
        key_sizes,
        n_shards,
        total_bytes / min(n_shards * _SAMPLES_PER_SHARD, _MAX_SAMPLES),
    )
    shard_id = _count_boundaries_below(struct("doc_id", "split"), boundaries)
    sharded = keyed_docs.withColumn("shard", shard_id).repartitionById(
        n_shards, "shard"
    )
    return sharded.select("doc_id", "text").sortWithinPartitions("doc_id", "text")


def _compute_shard_boundaries(
    key_sizes: DataFrame, n_shards: int, bytes_per_sample: float
) -> list[dict]:
    """Return the upper bound of each shard but the last, weighting sampled keys by max(bytes, `bytes_per_sample`)."""
    sample = key_sizes.filter(
        (xxhash64("doc_id", "split") / 2.0**64 + 0.5) * bytes_per_sample <= col("bytes")
    ).toArrow()
    sample = sample.sort_by(
        [("doc_id", "ascending"), ("split", "ascending")], null_placement="at_start"
    )
    cumulative_bytes = np.cumsum(
        np.maximum(sample["bytes"].to_numpy(), bytes_per_sample)
    )
    boundaries = sample.take(
        np.searchsorted(
            cumulative_bytes,
            np.arange(1, n_shards) / n_shards * cumulative_bytes.max(initial=0),
        )
    )
    return boundaries.drop_columns("bytes").to_pylist()


def _count_boundaries_below(key: Column, boundaries: list[dict]) -> Column:
    """Count the sorted boundaries that are less than `key`, using binary search over a single constant array."""
    boundary_array = from_json(
        lit(json.dumps(boundaries)), "array<struct<doc_id: bigint, split: int>>"
    )
    steps = lit(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]
    ).cast("array<int>")
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(boundary_array, acc + step - 1) < key, acc + step
        ).otherwise(acc),
    )
