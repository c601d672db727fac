"""Parse raw CSV lines into typed columns, resolving fields by name against each file's header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    expr,
    lit,
    size,
    when,
)

from embergrid import schemas
from embergrid.functions.fields import (
    are_plain_decimals,
    is_date,
    is_int32,
    split_fields,
)
from embergrid.functions.times import is_valid_hhmm
from embergrid.operators.joins import lookup_join
from embergrid.operators.projection import with_columns_once
from embergrid.sources.raw_csv import extract_country_from_path

_DECIMAL_FIELDS = [
    field.name for field in schemas.RAW_FIELDS if field.dataType == schemas.DOUBLE
]


def parse_lines(files: DataFrame, lines: DataFrame, join_key: str) -> DataFrame:
    """Return each line with its file path, header, parsed detection columns and rejection `reason` (null if valid).

    `files` must have `join_key`, file_path and header_line; `lines` must have `join_key` and line_text.
    Field positions are resolved once per file, so files with reordered or extra columns load correctly.
    Empty and missing fields become null. Values are neither trimmed nor range-checked.
    """
    header = split_fields("header_line")
    layouts = files.select(
        *dict.fromkeys([join_key, "file_path", "header_line"]),
        extract_country_from_path().alias("country"),
        coalesce(array_size(header), lit(0)).alias("n_fields"),
        *(
            (array_position(header, name) - 1).cast("int").alias(f"{name}_at")
            for name in schemas.RAW_FIELDS.names
        ),
    )
    split_lines = with_columns_once(
        lookup_join(lines, layouts, [join_key]), {"fields": split_fields("line_text")}
    )
    raw_columns = {
        name: expr(f"nullif(get(fields, {name}_at), '')")
        for name in schemas.RAW_FIELDS.names
    }
    validated = with_columns_once(
        with_columns_once(split_lines, raw_columns), {"reason": _rejection_reason()}
    )
    typed_columns = (
        col(field.name).try_cast(field.dataType) for field in schemas.DETECTIONS
    )
    return validated.select(
        *dict.fromkeys([*lines.columns, "file_path", "header_line"]),
        *typed_columns,
        "reason",
    )


def _rejection_reason() -> Column:
    line = col("line_text")
    return (
        when(line == "", "empty")
        .when(line == col("header_line"), "header")
        .when(size("fields") != col("n_fields"), "field_count")
        .when(~are_plain_decimals(*_DECIMAL_FIELDS), "bad_number")
        .when(~is_date("acq_date"), "bad_date")
        .when(
            ~(is_int32("acq_time") & is_valid_hhmm("try_cast(acq_time AS INT)")),
            "bad_time",
        )
        .when(~is_int32("confidence"), "bad_confidence")
        .when(~is_int32("type"), "bad_type")
    )
