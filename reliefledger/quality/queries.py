"""Entry points that run the data quality audits on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reliefledger.plans.bootstrap import QUERY_RUN_TIME, create_scratch_warehouse
from reliefledger.plans.dimensions import seed_locations
from reliefledger.plans.loads import load_updates
from reliefledger.quality import feed, projects, runs, widths
from reliefledger.sources import page_runs
from reliefledger.sources.landed import (
    LOCATION_LIST,
    RUN_LOG,
    STORED_PROJECTS,
    read_feed_pages,
    read_table,
    read_updates,
    read_records_with_all_fields,
)


def audit_page_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify fetch runs as complete or incomplete, and report where each incomplete run should resume."""
    return page_runs.audit_runs(read_feed_pages(spark, data_dir))


def audit_paging_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the projects that unstable pagination returned on more than one page, per fetch run."""
    return feed.find_paging_overlaps(read_feed_pages(spark, data_dir))


def report_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields the feed sends, which a load would skip and which are missing from entire pages."""
    return feed.detect_schema_drift(read_feed_pages(spark, data_dir))


def check_load_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the landed records against the key, width and range rules without loading them."""
    return feed.count_load_violations(read_records_with_all_fields(spark, data_dir))


def report_cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that cleaning nullifies, sets to zero or truncates, per field."""
    return feed.count_cleaning_outcomes(read_records_with_all_fields(spark, data_dir))


def report_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the project keys where distinct worksheet numbers collide after truncation."""
    return feed.find_key_collisions(read_records_with_all_fields(spark, data_dir))


def reconcile_feed_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the landed records with the project table, per disaster."""
    return feed.reconcile(
        read_records_with_all_fields(spark, data_dir),
        read_table(spark, data_dir, STORED_PROJECTS),
    )


def run_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each streak of consecutive failed runs and its time to recovery."""
    return runs.find_failure_streaks(read_table(spark, data_dir, RUN_LOG))


def profile_project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the project table."""
    return projects.profile_columns(read_table(spark, data_dir, STORED_PROJECTS))


def unmatched_dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the states and dates that reports drop when joining to the dimension tables."""
    stored_projects = read_table(spark, data_dir, STORED_PROJECTS)
    locations = read_table(spark, data_dir, LOCATION_LIST)
    return projects.find_unmatched_dimension_values(
        stored_projects, locations, QUERY_RUN_TIME
    )


def size_label_versus_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the source's size labels against the computed amount bands."""
    return projects.crosstab_size_labels_and_bands(
        read_table(spark, data_dir, STORED_PROJECTS)
    )


def inconsistent_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the projects with inconsistent amounts or dates."""
    return projects.find_inconsistencies(read_table(spark, data_dir, STORED_PROJECTS))


def duplicate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate claims filed by the same applicant under different worksheet numbers."""
    return projects.find_duplicate_claims(read_table(spark, data_dir, STORED_PROJECTS))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-cost outliers within each incident type and work category."""
    return projects.find_cost_outliers(read_table(spark, data_dir, STORED_PROJECTS))


def report_width_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the updated projects and the locations as is, and count the strings that exceed their column widths."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    load_updates(warehouse, read_updates(spark, data_dir))
    with warehouse.release() as release:
        seed_locations(release, read_table(spark, data_dir, LOCATION_LIST))
    return widths.count_warehouse_width_violations(release, QUERY_RUN_TIME)
