"""Deterministic stratified sampling without replacement."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    count,
    element_at,
    explode,
    isnull,
    least,
    lit,
    log,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

SAMPLE_SIZE = 200


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Sample `size` rows from each stratum, or all rows if it has fewer, and add `stratum_rows` and `weight`.

    Each row gets a pseudo-random exponential sort key, and the rows with the smallest keys are selected.
    Keys are hashed from row values, so the result is independent of input order and partitioning.
    Duplicate rows are counted first, and only their `size` smallest keys are generated, already sorted
    (Renyi's representation), so each duplicate has the same selection probability however many there are.
    """
    columns = df.columns
    n_copies = col("_copies")

    def exponential_spacing(k: Column) -> Column:
        """Return the gap between order statistics `k - 1` and `k`, with `n_copies - k + 1` duplicates remaining."""
        random_bits = shiftrightunsigned(xxhash64("_identity", k, lit(seed)), 12)
        return -log((random_bits + 0.5) / 2**52) / (n_copies - k + 1)

    def append_next_key(acc: Column, k: Column) -> Column:
        return array_append(acc, element_at(acc, -1) + exponential_spacing(k))

    initial_keys = array(exponential_spacing(lit(1).cast("long")))
    remaining_indices = sequence(lit(2).cast("long"), least(n_copies, lit(size)))
    sort_keys = when(
        least(n_copies, lit(size)) > 1,
        aggregate(remaining_indices, initial_keys, append_next_key),
    ).otherwise(initial_keys)
    rank = row_number().over(Window.partitionBy(*strata).orderBy("_time", "_identity"))
    sampled_df = (
        df.groupBy(*columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_identity", xxhash64(*columns, *map(isnull, columns)))
        .withColumn("_time", explode(sort_keys))
        .withColumn("_place", rank)
        .filter(col("_place") <= size)
    )
    stratum_key = struct(*strata).alias("_stratum")
    stratum_counts = df.groupBy(stratum_key).agg(count("*").alias("stratum_rows"))
    weight = col("stratum_rows") / least("stratum_rows", lit(size))
    return (
        sampled_df.select("*", stratum_key)
        .join(stratum_counts, "_stratum")
        .select(*columns, "stratum_rows", weight.alias("weight"))
    )
