"""Deduplicate sightings reported by multiple countries, assigning each to one so global totals count it once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    isnull,
    size,
    struct,
)

from embergrid.functions.validity import has_valid_position
from embergrid.operators.joins import lookup_join, disable_broadcast
from embergrid.operators.nearby import find_nearest_in_group
from embergrid.sources.observation_table import append_observations
from embergrid.sources.tables import write_and_reload
from embergrid.sources.workspace import materialize, materialize_as_table

SIGHTING_KEYS = ("satellite", "acq_timestamp", "latitude", "longitude")
TIE_TOLERANCE_KM = 1e-6


def resolve_owner_countries(observations_df: DataFrame) -> DataFrame:
    """Return `n_countries`, `owner` and the owner's `nearest_km` for each sighting reported by multiple countries.

    No border geometry is available, so a country's territory is inferred from the sightings that only it reports.
    The owner is the country with the nearest such sighting. Distances within a millimetre count as a tie, as do
    countries with no exclusive sightings. Ties are broken by country name in ascending order.
    """
    valid_df = observations_df.filter(
        has_valid_position() & col("satellite").isNotNull()
    )
    grouped_df = valid_df.groupBy(*SIGHTING_KEYS).agg(
        collect_set("country").alias("countries")
    )
    sightings_df = materialize_as_table(
        grouped_df.withColumn("disputed", size("countries") > 1), split_by="disputed"
    )
    exclusive_df, candidates_df = (
        sightings_df.filter(condition).select(
            *SIGHTING_KEYS, explode("countries").alias("country")
        )
        for condition in ("NOT disputed", "disputed")
    )
    candidates_df = materialize(candidates_df)
    distances_df = materialize(
        find_nearest_in_group(candidates_df, exclusive_df, "country")
    )
    nearest_candidates = F.filter(
        "claims",
        lambda x: isnull("least")
        | (x["nearest_km"] <= col("least") + TIE_TOLERANCE_KM),
    )
    return (
        lookup_join(
            candidates_df, distances_df, ["country", "latitude", "longitude"], "left"
        )
        .groupBy(*SIGHTING_KEYS)
        .agg(
            collect_list(struct("country", "nearest_km")).alias("claims"),
            F.min("nearest_km").alias("least"),
        )
        .withColumn("winner", array_min(nearest_candidates))
        .selectExpr(
            *SIGHTING_KEYS,
            "size(claims) AS n_countries",
            "winner.country AS owner",
            "winner.nearest_km"
        )
    )


def write_border_deduplicated(
    observations_df: DataFrame, table_path: str, removed_path: str
) -> DataFrame:
    """Append observations to a table, diverting rows owned by another country to `removed_path` with their `owner`.

    Returns the result of `resolve_owner_countries` plus `n_removed`, the number of rows removed per sighting.
    """
    owners_df = materialize(resolve_owner_countries(observations_df))
    with_owner_df = lookup_join(
        observations_df,
        owners_df.select(*SIGHTING_KEYS, "owner"),
        SIGHTING_KEYS,
        "left",
    )
    removed_df = write_and_reload(
        with_owner_df.filter("owner != country"), removed_path, ["year"]
    )
    append_observations(
        with_owner_df.filter("owner IS NULL OR owner = country").drop("owner"),
        table_path,
    )
    removed_counts_df = removed_df.groupBy(*SIGHTING_KEYS).agg(
        count("*").alias("n_removed")
    )
    return owners_df.join(disable_broadcast(removed_counts_df), list(SIGHTING_KEYS))
