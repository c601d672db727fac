"""Validate raw detections against schema constraints and documented value ranges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    stddev_samp,
    struct,
)

from embergrid import schemas
from embergrid.functions.names import HOT_SPOT_LABELS, SATELLITES
from embergrid.functions.numbers import snap_to_zero
from embergrid.functions.times import is_valid_hhmm
from embergrid.functions.validity import has_valid_position

NUMERIC_COLUMNS = [
    field.name
    for field in schemas.RAW_FIELDS
    if field.dataType in (schemas.DOUBLE, schemas.INT)
]


def blocking_rules() -> dict[str, Column]:
    """Return predicates for violations that fail a strict load, keyed by rule name."""
    return {
        "missing_date": isnull("acq_date"),
        "missing_confidence": isnull("confidence"),
        "missing_type": isnull("type"),
        "bad_time": ~is_valid_hhmm("acq_time"),
    }


def advisory_rules() -> dict[str, Column]:
    """Return predicates for violations that do not block a load, keyed by rule name."""

    def is_false_or_null(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    return {
        "bad_position": ~has_valid_position(),
        "confidence_range": ~col("confidence").between(0, 100),
        "unknown_type": ~col("type").isin(*HOT_SPOT_LABELS),
        "bad_footprint": is_false_or_null(expr("scan > 0 AND track > 0")),
        "negative_frp": col("frp") < 0,
        "bad_satellite": is_false_or_null(col("satellite").isin(*SATELLITES)),
        "bad_daynight": is_false_or_null(col("daynight").isin("D", "N")),
    }


def count_rule_violations(detections_df: DataFrame) -> DataFrame:
    """Count violations per country and rule, evaluating all rules in a single pass."""
    violation_counts = [
        struct(
            lit(rule).alias("rule"),
            count_if(violated).alias("n_violations"),
            lit(blocking).alias("blocking"),
        )
        for blocking, rules in ((True, blocking_rules()), (False, advisory_rules()))
        for rule, violated in rules.items()
    ]
    return (
        detections_df.groupBy("country")
        .agg(count("*").alias("n_rows"), array(*violation_counts).alias("rules"))
        .select("country", "n_rows", inline("rules"))
        .select("country", "rule", "n_violations", "n_rows", "blocking")
    )


def profile_columns(detections_df: DataFrame) -> DataFrame:
    """Compute each numeric column's null count, exact distinct count, min, max, mean and standard deviation per year.

    Only the distinct counts require shuffling the raw values, so they are computed in a separate pass.
    """
    year = F.year("acq_date").cast("long").alias("acq_year")
    values = [col(name).cast("double") for name in NUMERIC_COLUMNS]
    distinct_counts_df = (
        detections_df.select(year, posexplode(array(*values)))
        .distinct()
        .groupBy(
            col("acq_year").alias("year"),
            get(lit(NUMERIC_COLUMNS), col("pos")).alias("name"),
        )
        .agg(count("col").alias("n_distinct"))
    )
    statistics = [
        struct(
            lit(name).alias("column_name"),
            count_if(value.isNull()).alias("n_null"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            snap_to_zero(avg(value)).alias("mean_value"),
            snap_to_zero(stddev_samp(value)).alias("stddev_value"),
        )
        for name, value in zip(NUMERIC_COLUMNS, values, strict=True)
    ]
    count_cols = ("n_rows", "n_null", "n_distinct")
    stat_cols = ("min_value", "max_value", "mean_value", "stddev_value")
    return (
        detections_df.groupBy(year)
        .agg(count("*").alias("n_rows"), array(*statistics).alias("columns"))
        .select("acq_year", "n_rows", inline("columns"))
        .join(distinct_counts_df, expr("acq_year <=> year AND column_name = name"))
        .select("acq_year", "column_name", *count_cols, *stat_cols)
    )
