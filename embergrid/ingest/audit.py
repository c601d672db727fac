"""Data quality checks that run on the download archive before loading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    bit_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    size,
    split,
    when,
)

from embergrid import schemas
from embergrid.functions.fields import (
    is_date,
    is_integer,
    is_plain_decimal,
    split_fields,
)
from embergrid.ingest.parsing import parse_lines
from embergrid.operators.joins import lookup_join
from embergrid.operators.projection import with_columns_once
from embergrid.sources.raw_csv import extract_country_from_path, is_csv_path
from embergrid.sources.workspace import materialize

# Bit flags for the types a value is compatible with. A column gets the first type whose flag is set for all values.
_FITS_INTEGER, _FITS_DOUBLE, _FITS_DATE = 1, 2, 4


def count_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count CSV files, lines and bytes per country, plus the files and lines skipped by the extension filter."""
    file_sizes = lines.groupBy("file_id").agg(
        count("*").alias("n_lines"),
        F.sum(octet_length("line_text") + 1).alias("n_bytes"),
    )
    is_csv = is_csv_path()
    return (
        files.join(file_sizes, "file_id", "left")
        .groupBy(extract_country_from_path().alias("country"))
        .agg(
            count_if(is_csv).alias("csv_files"),
            count_if(~is_csv).alias("skipped_files"),
            F.sum(when(is_csv, col("n_lines"))).alias("csv_lines"),
            F.sum(when(~is_csv, col("n_lines"))).alias("skipped_lines"),
            F.sum(when(is_csv, col("n_bytes"))).alias("csv_bytes"),
        )
        .fillna(0)
    )


def infer_column_types(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each CSV file, falling back to string on any incompatible value."""
    files_with_header = files.filter(is_csv_path() & col("header_line").isNotNull())
    headers = files_with_header.select(
        "file_id", "header_line", size(split_fields("header_line")).alias("n_fields")
    )
    value = col("value")
    value_type_mask = (
        when(value == "", None)
        .when(is_integer("value"), _FITS_INTEGER | _FITS_DOUBLE)
        .when(is_plain_decimal("value"), _FITS_DOUBLE)
        .when(is_date("value"), _FITS_DATE)
        .otherwise(0)
    )
    column_stats = (
        with_columns_once(
            lookup_join(lines, headers, ["file_id"]),
            {"fields": split_fields("line_text")},
        )
        .filter("size(fields) = n_fields AND line_text != header_line")
        .select("file_id", posexplode("fields").alias("index", "value"))
        .groupBy("file_id", "index")
        .agg(
            bit_and(value_type_mask).alias("fits"),
            count_if(value != "").alias("n_values"),
            count_if(value == "").alias("n_empty"),
        )
    )
    column_type_mask = col("fits")
    inferred_type = (
        when(column_type_mask.bitwiseAND(_FITS_INTEGER) > 0, "integer")
        .when(column_type_mask.bitwiseAND(_FITS_DOUBLE) > 0, "double")
        .when(column_type_mask.bitwiseAND(_FITS_DATE) > 0, "date")
        .otherwise("string")
    )
    columns = files_with_header.select(
        "file_id",
        "file_path",
        posexplode(split_fields("header_line")).alias("index", "name"),
    )
    return (
        columns.join(column_stats, ["file_id", "index"], "left")
        .fillna(0)
        .select(
            "file_path",
            (col("index") + 1).alias("position"),
            col("name").alias("column_name"),
            inferred_type.alias("inferred_type"),
            "n_values",
            "n_empty",
        )
    )


def find_invalid_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the CSV lines that fail validation, each with its first rejection reason."""
    parsed = parse_lines(files.filter(is_csv_path()), lines, "file_id")
    return parsed.filter("reason IS NOT NULL").select(
        "line_id", "file_path", "reason", "line_text"
    )


def detect_header_drift(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Report missing, extra and reordered columns for CSV files whose header differs from the expected schema."""
    expected_header = ",".join(schemas.RAW_FIELDS.names)
    expected = split(lit(expected_header), ",")
    actual = coalesce(split_fields("header_line"), array().cast("array<string>"))
    drifted_files = files.filter(
        is_csv_path() & ~col("header_line").eqNullSafe(expected_header)
    )
    return drifted_files.join(
        lines.groupBy("file_id").count(), "file_id", "left"
    ).select(
        "file_path",
        array_join(array_except(expected, actual), ",").alias("missing_columns"),
        array_join(array_except(actual, expected), ",").alias("extra_columns"),
        (array_intersect(actual, expected) != array_intersect(expected, actual)).alias(
            "reordered"
        ),
        coalesce("count", lit(0)).alias("n_lines"),
    )


def compare_redownloads(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each redownload (`.csv.1`, `.csv.2`) with its original as multisets of lines.

    Both sides are counted by line text in one aggregation, which avoids join fan-out on duplicate lines.
    """
    original_path = regexp_extract("file_path", r"(?s)\A(.*\.csv)\.[0-9]+\z", 1)
    originals = files.selectExpr(
        "file_path AS original_path",
        "file_id AS original_id",
        "header_line AS first_header",
    )
    file_pairs = materialize(
        files.withColumn("original_path", original_path)
        .join(originals, "original_path")
        .selectExpr(
            "file_id AS repeat_id",
            "original_id",
            "file_path",
            "original_path",
            "header_line <=> first_header AS agree",
        )
    )
    pair_file_ids = file_pairs.select(
        "repeat_id", explode(array("original_id", "repeat_id")).alias("file_id")
    )
    diff_counts = (
        lookup_join(lines, pair_file_ids, ["file_id"])
        .groupBy("repeat_id", "line_text")
        .agg(
            expr("count_if(file_id != repeat_id) AS before"),
            expr("count_if(file_id = repeat_id) AS after"),
        )
        .withColumn("same", least("before", "after"))
        .groupBy("repeat_id")
        .agg(
            F.sum("same").alias("n_same"),
            expr("sum(after - same) AS n_added"),
            expr("sum(before - same) AS n_removed"),
        )
    )
    is_identical = expr("agree AND n_added = 0 AND n_removed = 0")
    comparison = file_pairs.join(diff_counts, "repeat_id", "left").fillna(0)
    return comparison.select(
        "file_path",
        "original_path",
        "n_same",
        "n_added",
        "n_removed",
        is_identical.alias("identical"),
    )
