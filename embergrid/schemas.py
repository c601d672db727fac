"""Schemas of the input and output tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The fields of a yearly download, in the expected header order.
RAW_FIELDS = build_schema(
    latitude=DOUBLE,
    longitude=DOUBLE,
    brightness=DOUBLE,
    scan=DOUBLE,
    track=DOUBLE,
    acq_date=DATE,
    acq_time=INT,
    satellite=STRING,
    instrument=STRING,
    confidence=INT,
    version=DOUBLE,
    bright_t31=DOUBLE,
    frp=DOUBLE,
    daynight=STRING,
    type=INT,
)
DETECTIONS = build_schema(RAW_FIELDS, country=STRING)
FEED = build_schema(build_schema(message_id=LONG, received_at=TIMESTAMP), DETECTIONS)

ARCHIVE_FILES = build_schema(
    file_id=LONG, file_path=STRING, header_line=STRING, fetched_at=TIMESTAMP
)
ARCHIVE_LINES = build_schema(line_id=LONG, file_id=LONG, line_text=STRING)
SELECTED_YEARS = build_schema(year=INT)
SELECTED_COUNTRIES = build_schema(country=STRING)
LOOKUP = build_schema(
    location=STRING,
    density_km2=DOUBLE,
    density_mi2=DOUBLE,
    population=LONG,
    land_area_km2=DOUBLE,
    land_area_mi2=DOUBLE,
)

OBSERVATIONS = build_schema(
    latitude=DOUBLE,
    longitude=DOUBLE,
    brightness=DOUBLE,
    scan=DOUBLE,
    track=DOUBLE,
    acq_timestamp=TIMESTAMP,
    satellite=STRING,
    instrument=STRING,
    confidence=INT,
    version=DOUBLE,
    bright_t31=DOUBLE,
    frp=DOUBLE,
    daynight=STRING,
    type=INT,
    country=STRING,
    year=INT,
    month=INT,
)
REQUIRED_OBSERVATION_COLUMNS = ("confidence", "type")

STAGED = build_schema(
    acq_timestamp=TIMESTAMP,
    acq_year=LONG,
    country=STRING,
    observation_type=LONG,
    observation_type_description=STRING,
    brightness_kelvin=DOUBLE,
    area_km2=DOUBLE,
)
FACTS = build_schema(STAGED, location=STRING, land_area_km2=DOUBLE)

# Natural key of an observed pixel, compared with null-safe equality.
PIXEL_KEYS = ("country", "satellite", "acq_timestamp", "latitude", "longitude")

# Sort key for messages about the same pixel; the highest value is the latest message.
ARRIVAL_ORDER = ("received_at", "message_id")

MONTH_KEYS = ("year", "month")
DAY_KEYS = (*MONTH_KEYS, "day")
CELL_KEYS = ("cell_y", "cell_x")
