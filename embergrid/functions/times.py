"""Acquisition time expressions. Calculations are epoch-based and independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    expr,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    year,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
MINUTES_PER_DAY = 1440
MONTHS = range(1, 13)


def is_valid_hhmm(hhmm_col: str) -> Column:
    """Check that an integer is a valid HHMM time (5 is 00:05). False for null."""
    return expr(
        f"{hhmm_col} IS NOT NULL AND {hhmm_col} >= 0 AND {hhmm_col} <= 2359 AND {hhmm_col} % 100 < 60"
    )


def split_hhmm(hhmm_col: str) -> tuple[Column, Column]:
    """Split an HHMM integer into hour and minute."""
    return expr(f"{hhmm_col} DIV 100"), expr(f"{hhmm_col} % 100")


def minute_of_day(hhmm_col: str) -> Column:
    """Convert an HHMM integer to minutes since midnight."""
    hour, minute = split_hhmm(hhmm_col)
    return hour * 60 + minute


def acquisition_timestamp(
    date_col: str = "acq_date", hhmm_col: str = "acq_time"
) -> Column:
    """Combine a UTC date and an HHMM time into a timestamp."""
    midnight_seconds = unix_date(date_col).cast("long") * SECONDS_PER_DAY
    return timestamp_seconds(midnight_seconds + minute_of_day(hhmm_col) * 60)


def utc_date_sql(timestamp_col: str) -> str:
    """Build SQL for the UTC date of a timestamp, for use in stored views."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp_col}) / {SECONDS_PER_DAY}) AS INT))"


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(utc_date_sql(timestamp_col))


def utc_hhmm(timestamp_col: str) -> Column:
    """Return the UTC time of day of a timestamp as an HHMM integer."""
    minutes = pmod(floor(unix_seconds(timestamp_col) / 60), lit(MINUTES_PER_DAY))
    return (floor(minutes / 60) * 100 + minutes % 60).cast("int")


def year_and_month(date_col: Column | str) -> dict[str, Column]:
    """Derive the `year` and `month` partition columns from a date."""
    return {"year": year(date_col), "month": F.month(date_col)}


def year_month_and_day(date_col: Column | str) -> dict[str, Column]:
    """Derive the `year`, `month` and `day` partition columns from a date."""
    return {**year_and_month(date_col), "day": dayofmonth(date_col)}


def count_by_month(date_col: str = "acq_date") -> Column:
    """Aggregate a group into an array of twelve row counts, one per calendar month."""
    return expr(
        f"array({', '.join(f'count_if(month({date_col}) = {month})' for month in MONTHS)})"
    )


def solar_hour(hhmm_col: str = "acq_time", longitude_col: str = "longitude") -> Column:
    """Return the local solar hour (0 to 23), offsetting UTC by four minutes per degree of longitude."""
    solar_minute = pmod(
        minute_of_day(hhmm_col) + floor(4 * col(longitude_col)), lit(MINUTES_PER_DAY)
    )
    return floor(solar_minute / 60).cast("int")
