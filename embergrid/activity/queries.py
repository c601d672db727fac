"""Fire activity queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from embergrid.activity import power, seasons
from embergrid.plans.observations import read_fires, read_valid_detections


def daily_rolling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily vegetation fires per country, including zero-count days, with 7-day and year-to-date totals."""
    return seasons.compute_rolling_activity(read_fires(spark, data_dir))


def monthly_fire_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each country's monthly fire count against the same month in its other years."""
    return seasons.score_monthly_anomalies(read_fires(spark, data_dir))


def fire_season_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, peak and end of each country's fire seasons, to track changes in timing and length."""
    return seasons.compute_season_timing(read_fires(spark, data_dir))


def extreme_fire_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's runs of consecutive days with extreme fire counts, for emergency planning."""
    return seasons.find_extreme_spells(read_fires(spark, data_dir))


def solar_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return detection counts and mean fire power per country, hot-spot type and local solar hour."""
    return power.aggregate_by_solar_hour(read_valid_detections(spark, data_dir))


def strongest_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten detections by fire power per country and year, with timestamps and coordinates."""
    return power.rank_strongest_detections(read_valid_detections(spark, data_dir))


def fire_power_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each year's global fire power that comes from the strongest detections."""
    return power.compute_power_concentration(read_fires(spark, data_dir))
