"""Data quality reports over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from embergrid.plans.observations import (
    deduplicate_messages,
    read_valid_detections,
    filter_valid_detections,
)
from embergrid.quality import profiling, reconciliation, timeliness
from embergrid.sources.dataset import read_table, read_tables


def detection_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw detections that violate each schema constraint and documented value range, per country."""
    return profiling.count_rule_violations(read_table(spark, data_dir, "detections"))


def detection_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric column per year to detect missing data and drift between downloads."""
    return profiling.profile_columns(read_table(spark, data_dir, "detections"))


def unmatched_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List countries dropped from the fact table because they have no lookup match, with a suggested location."""
    detections_df, lookup_df = read_tables(
        spark, data_dir, "detections", "population_lookup"
    )
    return reconciliation.find_unmatched_countries(
        filter_valid_detections(detections_df), lookup_df
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between the raw detections and the fact table."""
    return reconciliation.reconcile_load(
        *read_tables(spark, data_dir, "detections", "population_lookup")
    )


def cross_border_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections that appear in more than one country's files, per year and country pair."""
    return reconciliation.count_cross_border_duplicates(
        read_valid_detections(spark, data_dir)
    )


def satellite_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each satellite's outages, which distort yearly trends."""
    return timeliness.find_coverage_gaps(read_valid_detections(spark, data_dir))


def outage_adjusted_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly fire counts adjusted for satellite outages, to avoid spurious trends."""
    return timeliness.adjust_for_outages(read_valid_detections(spark, data_dir))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's delivery lag and latest acquisition time per country and delivery week."""
    return timeliness.compute_freshness(
        deduplicate_messages(
            filter_valid_detections(read_table(spark, data_dir, "detection_feed"))
        )
    )
