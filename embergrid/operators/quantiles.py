"""Exact order statistics from value counts, without collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from embergrid.operators.ordered import with_running_total


def rank_values(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggs: Column
) -> DataFrame:
    """Return one row per group and non-null value, with cumulative counts in ascending value order.

    `n_rows` is the value's frequency, `total_before` counts the rows with smaller values, and `group_total`
    counts all of the group's non-null rows. `aggs` are computed per group and value.
    """
    counts_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("n_rows"), *aggs)
    )
    return with_running_total(counts_df, keys, [value_col], "n_rows")


def exact_percentile(value_col: str, quantile: float) -> Column:
    """Return an aggregate expression for the linearly interpolated percentile over the output of `rank_values`."""
    rank = quantile * (col("group_total") - 1)

    def value_at(index: Column) -> Column:
        return F.max(when(col("total_before") <= index, col(value_col).cast("double")))

    lower = value_at(floor(rank))
    upper = value_at(ceil(rank))
    return lower + (upper - lower) * F.max(rank - floor(rank))
