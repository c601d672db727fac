"""Validation predicates for raw detections. Each evaluates to true or false, never null."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from embergrid.functions.names import VEGETATION_FIRE
from embergrid.functions.times import is_valid_hhmm


def has_acquisition_time() -> Column:
    """Check that a detection has a date and a valid HHMM time."""
    return col("acq_date").isNotNull() & is_valid_hhmm("acq_time")


def is_valid() -> Column:
    """Check that a detection has the fields required for an observation: time, confidence and type."""
    return has_acquisition_time() & expr("confidence IS NOT NULL AND type IS NOT NULL")


def is_fire() -> Column:
    """Check that a detection is a valid vegetation fire."""
    return is_valid() & (col("type") == VEGETATION_FIRE)


def has_valid_position() -> Column:
    """Check that latitude and longitude are non-null and in range."""
    return expr(
        "latitude IS NOT NULL AND latitude >= -90 AND latitude <= 90"
        " AND longitude IS NOT NULL AND longitude >= -180 AND longitude <= 180"
    )
