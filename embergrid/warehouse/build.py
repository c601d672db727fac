"""Build the warehouse: lookup table, country dimension, staging view and fact table, in that order."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from embergrid import schemas
from embergrid.operators.ordered import range_partition_and_sort
from embergrid.plans.facts import (
    LAND_AREA_COLUMNS,
    join_dimension,
    filter_by_years,
    staging_expressions,
)
from embergrid.sources.catalog import (
    create_database,
    qualified_name,
    read_rebuilt,
    rebuild_table,
    recover_external,
)
from embergrid.sources.observation_table import EXTERNAL_TABLE
from embergrid.warehouse.aliases import read_aliases

LOOKUP_TABLE = "population_lookup"
LAND_AREA_TABLE = "land_area"
COUNTRY_TABLE = "country_profile"
STAGING_VIEW = "staging_observations"
FACT_TABLE = "fact_observations"


def load_lookup(lookup_df: DataFrame, database: str) -> DataFrame:
    """Overwrite the database's lookup table with the given rows, without transforming them."""
    return rebuild_table(
        lookup_df.select(*schemas.LOOKUP.names), database, LOOKUP_TABLE
    )


def build_dimension(
    lookup_df: DataFrame, database: str, wide: bool = False
) -> DataFrame:
    """Rebuild the land-area dimension or, with `wide`, the country profile that adds population and density."""
    table_name, columns = (
        (COUNTRY_TABLE, schemas.LOOKUP.names)
        if wide
        else (LAND_AREA_TABLE, LAND_AREA_COLUMNS)
    )
    return rebuild_table(lookup_df.select(*columns), database, table_name)


def create_staging_view(
    spark: SparkSession,
    source_database: str,
    target_database: str,
    source_table: str = EXTERNAL_TABLE,
) -> DataFrame:
    """Create the staging view over a registered observation table, using the target database's country aliases.

    The view is not materialized. Any interrupted write to the source table is completed first, so the
    view is never created over a partial write.
    """
    recover_external(spark, source_database, source_table)
    create_database(spark, target_database)
    columns = ", ".join(staging_expressions(read_aliases(spark, target_database)))
    view = qualified_name(target_database, STAGING_VIEW)
    source = qualified_name(source_database, source_table)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM {source}")
    return spark.table(view)


def rebuild_fact(
    fact_df: DataFrame, database: str, clustered: bool = False
) -> DataFrame:
    """Overwrite the fact table, partitioned by year.

    With `clustered`, rows are also sorted by country across and within files, so single-country
    chart queries can use Parquet statistics for data skipping.
    """
    output_df = (
        range_partition_and_sort(fact_df, ["acq_year", "country", "acq_timestamp"])
        if clustered
        else fact_df
    )
    return rebuild_table(output_df, database, FACT_TABLE, ["acq_year"])


def build_warehouse(
    lookup_df: DataFrame,
    source_database: str,
    target_database: str,
    clustered: bool = False,
    wide: bool = False,
) -> DataFrame:
    """Rebuild the dimension, the staging view and the fact table, and return the fact table.

    Each observation file already holds a single month, so no shuffle is needed unless `clustered` is set.
    """
    dimension_df = build_dimension(lookup_df, target_database, wide)
    staging_df = create_staging_view(
        lookup_df.sparkSession, source_database, target_database
    )
    return rebuild_fact(
        join_dimension(staging_df, dimension_df), target_database, clustered
    )


def read_facts(
    spark: SparkSession, database: str, years: Collection[int] | None
) -> DataFrame:
    """Read the given years from the stored fact table. Reads without a year filter are rejected."""
    filtered_df = filter_by_years(read_rebuilt(spark, database, FACT_TABLE), years)
    return filtered_df.withColumn("acq_year", filtered_df["acq_year"].cast("long"))
