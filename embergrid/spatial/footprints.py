"""Compute the ground area covered by fire pixel footprints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, cos, count, expr, radians, when

from embergrid.functions.geo import KM_PER_DEGREE
from embergrid.functions.validity import has_valid_position
from embergrid.operators.coverage import compute_union_area

# Several times the widest real pixel. Larger pixels are still included, but their processing is spread across tasks.
OVERSIZED_KM = 20.0


def compute_footprint_area(
    fires_df: DataFrame, keys: Sequence[str] = ("country", "acq_year")
) -> DataFrame:
    """Compute the summed pixel area and the union area, which counts overlaps once, for each group.

    Each pixel is a rectangle centred on the fire, `track` km north to south and `scan` km east to west.
    """
    pixels_df = fires_df.filter(has_valid_position()).filter("scan > 0 AND track > 0")
    latitude = col("latitude")
    longitude = col("longitude")
    half_height = col("track") / (2 * KM_PER_DEGREE)
    half_width = col("scan") / (2 * KM_PER_DEGREE * cos(radians(latitude)))
    spans_all_longitudes = half_width >= 180
    bounding_boxes_df = pixels_df.select(
        *keys,
        (latitude - half_height).alias("south"),
        (latitude + half_height).alias("north"),
        when(spans_all_longitudes, -180.0)
        .otherwise(longitude - half_width)
        .alias("west"),
        when(spans_all_longitudes, 180.0)
        .otherwise(longitude + half_width)
        .alias("east"),
        ((col("scan") > OVERSIZED_KM) | (col("track") > OVERSIZED_KM)).alias(
            "oversized"
        ),
    )
    totals_df = pixels_df.groupBy(*keys).agg(
        count("*").alias("n_fires"), expr("sum(scan * track) AS summed_area_km2")
    )
    union_area_df = compute_union_area(bounding_boxes_df, keys, col("oversized"))
    return totals_df.join(
        union_area_df.withColumnRenamed("union_km2", "distinct_area_km2"), list(keys)
    )
