"""Projections that avoid re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_once(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns that are evaluated once per row, however often downstream filters reference them.

    Predicate pushdown through a regular projection inlines the projected expression at every
    reference. Spark does not do this for the output of a generator.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(struct_col)))
