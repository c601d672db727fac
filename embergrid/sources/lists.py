"""Readers for small, manually maintained reference data: selection lists and the population lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, trim

from embergrid import schemas
from embergrid.sources.raw_csv import STRICT_CSV_OPTIONS


def read_year_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file with one year per line. Blank lines become null; other non-integer values raise an error."""
    return spark.read.text(path).select(
        nullif(trim("value"), lit("")).cast("int").alias("year")
    )


def read_country_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file with one country directory name per line, exactly as written. Empty lines become null."""
    return spark.read.text(path).select(nullif(col("value"), lit("")).alias("country"))


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the population lookup without trimming or normalizing names.

    The read fails on a header that does not match the schema or a value of the wrong type, rather than
    silently loading misaligned columns.
    """
    return spark.read.schema(schemas.LOOKUP).options(**STRICT_CSV_OPTIONS).csv(path)
