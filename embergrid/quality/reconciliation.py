"""Reconcile detections with the fact table: rows rejected, unmatched, duplicated by join fan-out or loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    levenshtein,
    posexplode,
    sort_array,
    struct,
    year,
)

from embergrid.functions.names import country_name, normalise_place_name
from embergrid.functions.validity import is_valid
from embergrid.sources.workspace import materialize

MAX_EDIT_DISTANCE = 2


def reconcile_load(detections_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Reconcile row counts per country and year: n_fact = n_raw - n_invalid - n_unmatched + n_multiplied."""
    location_counts_df = lookup_df.groupBy("location").agg(
        count("*").alias("n_listings")
    )
    return (
        detections_df.groupBy(
            "country", year("acq_date").cast("long").alias("acq_year")
        )
        .agg(count("*").alias("n_raw"), count_if(is_valid()).alias("n_valid"))
        .join(location_counts_df, country_name() == col("location"), "left")
        .fillna({"n_listings": 0})
        .selectExpr(
            "country",
            "acq_year",
            "n_raw",
            "n_raw - n_valid AS n_invalid",
            "if(n_listings = 0, n_valid, 0) AS n_unmatched",
            "n_valid * greatest(n_listings - 1, 0) AS n_multiplied",
            "n_valid * n_listings AS n_fact",
        )
    )


def find_unmatched_countries(
    valid_df: DataFrame, lookup_df: DataFrame, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Return countries with no matching location, with their detection count and closest fuzzy match, if any."""
    locations_df = lookup_df.select("location").dropna().distinct()
    unmatched_df = materialize(
        valid_df.groupBy(country_name().alias("country"))
        .agg(count("*").alias("n_lost"))
        .join(locations_df, col("country") == col("location"), "left_anti")
    )
    distance = levenshtein(
        normalise_place_name("country"), normalise_place_name("location")
    ).alias("distance")
    suggestions_df = (
        _with_deletion_variants(unmatched_df.select("country"), "country", max_edits)
        .join(_with_deletion_variants(locations_df, "location", max_edits), "variant")
        .select("country", distance, col("location").alias("suggested_location"))
        .filter(col("distance") <= max_edits)
        .groupBy("country")
        .agg(F.min(struct("distance", "suggested_location")).alias("best"))
    )
    return unmatched_df.join(suggestions_df, "country", "left").select(
        *unmatched_df.columns, "best.suggested_location", "best.distance"
    )


def count_cross_border_duplicates(valid_df: DataFrame) -> DataFrame:
    """Count the detections shared by each country pair per year, which global totals double-count.

    Detections are pre-aggregated by the set of countries that report them. The number of countries
    bounds the size of that set, and pairs are generated once per set rather than once per detection.
    """
    detection_keys = ["satellite", "acq_timestamp", "latitude", "longitude"]
    return (
        valid_df.dropna(subset=detection_keys)
        .groupBy("acq_year", *detection_keys)
        .agg(sort_array(collect_set("country")).alias("countries"))
        .filter("size(countries) > 1")
        .groupBy("acq_year", "countries")
        .count()
        .select("*", posexplode("countries").alias("index", "country_a"))
        .withColumn(
            "country_b", expr("explode(slice(countries, index + 2, size(countries)))")
        )
        .groupBy("country_a", "country_b", "acq_year")
        .agg(F.sum("count").alias("n_shared"))
    )


def _with_deletion_variants(df: DataFrame, name_col: str, max_edits: int) -> DataFrame:
    """Explode each normalised name into every `variant` with up to `max_edits` characters deleted.

    Two names within that edit distance always share a variant, so an equi-join finds all candidates.
    """
    variants_df = df.withColumn("variant", normalise_place_name(name_col))
    deletions_sql = "transform(sequence(0, length(variant)), i -> concat(left(variant, i), substr(variant, i + 2)))"
    for _ in range(max_edits):
        variants_df = variants_df.withColumn(
            "variant", expr(f"explode(array_distinct({deletions_sql}))")
        )
    return variants_df
