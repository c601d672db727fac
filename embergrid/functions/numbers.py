"""Unit conversions and small arithmetic helpers."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, when

FREEZING_POINT_KELVIN = 273.15
ZERO_TOLERANCE = 1e-9


def kelvin_to_celsius(kelvin_col: str) -> Column:
    """Convert a temperature from kelvin to degrees Celsius."""
    return col(kelvin_col) - FREEZING_POINT_KELVIN


def kelvin_to_fahrenheit(kelvin_col: str) -> Column:
    """Convert a temperature from kelvin to degrees Fahrenheit."""
    return kelvin_to_celsius(kelvin_col) * 9 / 5 + 32


def snap_to_zero(value: Column) -> Column:
    """Replace values within `ZERO_TOLERANCE` of zero with 0.0 to remove floating-point error."""
    return when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)


def to_wide_decimal(count: Column | str) -> Column:
    """Cast a count to decimal so that squares and their sums stay exact beyond 64 bits."""
    return (col(count) if isinstance(count, str) else count).cast("decimal(18,0)")


def ceil_div(count: Column, divisor: int) -> Column:
    """Divide a non-negative count by `divisor` and round up, using only integer arithmetic."""
    return call_function("div", count + (divisor - 1), lit(divisor))


def share_of_group(count_col: str, *group_keys: str) -> Column:
    """Return each row's fraction of its group total. Intended for aggregated data with few rows per group."""
    return col(count_col) / F.sum(count_col).over(Window.partitionBy(*group_keys))
