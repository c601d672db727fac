"""Strict validation of raw CSV fields.

Spark's casts accept values that the archive format does not ('1e3', ' 7', 'NaN', '2021-3-4'), so
fields are also matched against regular expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, split

INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
DECIMAL_LIST_PATTERN = r"\A(?:-?[0-9]++(?:\.[0-9]++)?+(?:,|\z))*+\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def split_fields(line_col: str) -> Column:
    """Split a line on commas, keeping empty fields. Does not handle quoting or trim whitespace."""
    return split(line_col, ",", -1)


def is_integer(col_name: str) -> Column:
    """Check that a field consists of digits with an optional leading minus sign."""
    return col(col_name).rlike(INTEGER_PATTERN)


def is_plain_decimal(col_name: str) -> Column:
    """Check that a field is an integer, optionally followed by a decimal point and digits."""
    return col(col_name).rlike(DECIMAL_PATTERN)


def are_plain_decimals(*col_names: str) -> Column:
    """Check that every non-null field is a plain decimal, using a single regex match."""
    return concat_ws(",", *col_names).rlike(DECIMAL_LIST_PATTERN)


def is_int32(col_name: str) -> Column:
    """Check that a field is a 32-bit integer. False for null."""
    return is_integer(col_name) & col(col_name).try_cast("int").isNotNull()


def is_date(col_name: str) -> Column:
    """Check that a field is a valid date in yyyy-MM-dd format. False for null."""
    return (
        col(col_name).rlike(DATE_PATTERN) & col(col_name).try_cast("date").isNotNull()
    )
