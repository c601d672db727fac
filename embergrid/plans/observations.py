"""Convert raw detections to observations with one filter and one projection, without shuffles or Python UDFs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    concat,
    lit,
    raise_error,
    struct,
    to_json,
    when,
    year,
)

from embergrid import schemas
from embergrid.functions.geo import grid_cell
from embergrid.functions.times import (
    acquisition_timestamp,
    utc_date,
    utc_hhmm,
    year_and_month,
)
from embergrid.functions.validity import has_valid_position, is_fire, is_valid
from embergrid.operators.ordered import number_rows
from embergrid.sources.dataset import read_table


def filter_valid_detections(detections_df: DataFrame) -> DataFrame:
    """Return valid detections with `acq_timestamp` and `acq_year` added. Does not deduplicate."""
    return _with_acquisition_time(detections_df.filter(is_valid()))


def filter_vegetation_fires(detections_df: DataFrame) -> DataFrame:
    """Return valid vegetation fires with `acq_timestamp` and `acq_year` added. Does not deduplicate."""
    return _with_acquisition_time(detections_df.filter(is_fire()))


def read_valid_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid detections from a data directory."""
    return filter_valid_detections(read_table(spark, data_dir, "detections"))


def read_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the vegetation fires from a data directory."""
    return filter_vegetation_fires(read_table(spark, data_dir, "detections"))


def assign_grid_cells(
    df: DataFrame, cells_per_degree: int, wrap: bool = False
) -> DataFrame:
    """Filter to rows with valid coordinates and add `cell_y` and `cell_x`."""
    return df.filter(has_valid_position()).withColumns(
        grid_cell(cells_per_degree, wrap)
    )


def as_observations(detections_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Project detections to the observation schema, followed by `extra_columns`, without validation."""
    enriched_df = detections_df.withColumns(
        {"acq_timestamp": acquisition_timestamp(), **year_and_month("acq_date")}
    )
    return enriched_df.select(*schemas.OBSERVATIONS.names, *extra_columns)


def observations(
    detections_df: DataFrame, *extra_columns: str, strict: bool = False
) -> DataFrame:
    """Convert valid detections to observations. Invalid rows are dropped, or fail the job if `strict` is set."""
    predicate = is_valid()
    if strict:
        row_json = to_json(
            struct("country", "acq_date", "acq_time", "confidence", "type")
        )
        predicate = when(predicate, True).otherwise(
            raise_error(concat(lit("invalid detection: "), row_json))
        )
    return as_observations(detections_df.filter(predicate), *extra_columns)


def as_detections(observations_df: DataFrame) -> DataFrame:
    """Convert stored observations back to the raw detection schema, so that every analysis can run on them."""
    df = observations_df.withColumns(
        {"acq_date": utc_date("acq_timestamp"), "acq_time": utc_hhmm("acq_timestamp")}
    )
    return df.select(*schemas.DETECTIONS.names)


def number_by_acquisition_time(df: DataFrame) -> DataFrame:
    """Number each country's observations from 1 by time, then coordinates, without a single-task sort per country."""
    sort_cols = ["acq_timestamp", "latitude", "longitude"]
    numbered_df = number_rows(
        df.select("country", *sort_cols),
        ["country"],
        [asc_nulls_last(c) for c in sort_cols],
    )
    return numbered_df.select("country", "position", *sort_cols)


def deduplicate_messages(feed_df: DataFrame) -> DataFrame:
    """Deduplicate the feed on `message_id`. Replayed messages are identical, so any copy can be kept."""
    return feed_df.dropDuplicates(["message_id"])


def _with_acquisition_time(detections_df: DataFrame) -> DataFrame:
    return detections_df.withColumns(
        {
            "acq_timestamp": acquisition_timestamp(),
            "acq_year": year("acq_date").cast("long"),
        }
    )
