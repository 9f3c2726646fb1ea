"""Entry points that run the warehouse jobs on a data directory. Each uses its own scratch warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reliefledger.plans import (
    consolidation,
    control,
    dimensions,
    drills,
    etl,
    exports,
    facts,
    incremental,
    loads,
    lookups,
    records,
)
from reliefledger.plans.bootstrap import (
    QUERY_RUN_TIME,
    bootstrap,
    describe_tables,
    generate_scratch_database_name,
    create_scratch_warehouse,
)
from reliefledger.schemas import DIM_LOCATION, ETL_CONTROL, PROJECTS
from reliefledger.sources import page_runs
from reliefledger.sources.landed import (
    LOCATION_LIST,
    PROJECT_UPDATES,
    RUN_LOG,
    STORED_PROJECTS,
    read_feed_pages,
    read_feed_records,
    read_table,
    read_updates,
)
from reliefledger.storage.scratch import create_scratch_folder

# Non-key columns supplied by a partial update of status and funding.
FUNDING_COLUMNS = (
    "project_status",
    "project_amount",
    "federal_share_obligated",
    "total_obligated",
)
# The first and last day of the fiscal year 2023.
LOOKUP_DAYS = (date(2022, 10, 1), date(2023, 9, 30))


def seed_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the location dimension twice from the location list; the second run is a no-op."""
    warehouse = create_scratch_warehouse(spark)
    for _ in range(2):
        with warehouse.release() as release:
            dimensions.seed_locations(
                release, read_table(spark, data_dir, LOCATION_LIST)
            )
    return warehouse.read(DIM_LOCATION)


def build_dim_disaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one canonical record per disaster, with the number of projects that conflict with it."""
    return dimensions.rebuild_disaster_dimension(
        create_scratch_warehouse(spark, data_dir)
    )


def scan_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each fetch run's pagination to the end and return its records as strings."""
    return page_runs.read_reachable_records(read_feed_pages(spark, data_dir))


def clean_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw landed records to typed rows with a validity flag."""
    return records.clean_landed(read_feed_records(spark, data_dir))


def load_projects_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw pages into the project table and return it."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    loads.load_pages(warehouse, read_feed_pages(spark, data_dir))
    return warehouse.read(PROJECTS)


def load_landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw landed records, quarantining the invalid ones, and return the project table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    loads.load_landed(warehouse, read_feed_records(spark, data_dir))
    return warehouse.read(PROJECTS)


def upsert_project_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the typed updates, keeping the last one received per key, and return the project table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    loads.load_updates(warehouse, read_updates(spark, data_dir))
    return warehouse.read(PROJECTS)


def consolidate_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pages, landed records and typed updates by arrival time, recording which feed last wrote each project."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    feeds = (
        read(spark, data_dir)
        for read in (read_feed_pages, read_feed_records, read_updates)
    )
    consolidation.consolidate(warehouse, *feeds)
    return warehouse.read(consolidation.CONSOLIDATED_PROJECTS)


def lookup_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and update the projects, then look up the most frequent disaster and state, and fiscal year 2023."""
    warehouse = create_scratch_warehouse(spark)
    loads.overwrite_projects(warehouse, read_table(spark, data_dir, STORED_PROJECTS))
    loads.load_updates(warehouse, read_updates(spark, data_dir))
    projects = warehouse.read(PROJECTS)
    disaster, state = (
        lookups.most_frequent_value(projects, name)
        for name in ("disaster_number", "state_abbreviation")
    )
    return lookups.run_project_lookups(
        warehouse.snapshot(), disaster, state, LOOKUP_DAYS
    )


def upsert_supplied_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only the status and funding columns of the typed updates, and return the project table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    loads.load_columns(
        warehouse, read_updates(spark, data_dir), FUNDING_COLUMNS, QUERY_RUN_TIME
    )
    return warehouse.read(PROJECTS)


def insert_new_projects_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the projects that are not stored yet, and return the updates that supplied them."""
    updates = read_table(spark, data_dir, PROJECT_UPDATES)
    return loads.insert_new_projects(
        create_scratch_warehouse(spark, data_dir), updates, QUERY_RUN_TIME
    )


def incremental_load_since_last_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge only the revisions made since the last run, and return the outcome for each project."""
    warehouse = create_scratch_warehouse(spark, data_dir, with_control=True)
    updates = read_updates(spark, data_dir)
    return incremental.load_since_last_run(
        warehouse, updates, QUERY_RUN_TIME, control.ETL_PROCESS
    )


def fact_disaster_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the project counts and funding per disaster and state."""
    return facts.rebuild_metrics(
        create_scratch_warehouse(spark, data_dir), QUERY_RUN_TIME
    )


def fact_project_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the project-level fact table, with each project's amount band and large-project flag."""
    return facts.rebuild_samples(
        create_scratch_warehouse(spark, data_dir), QUERY_RUN_TIME
    )


def refresh_fact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh both fact tables before and after merging the updates.

    A single over-length description rejects the refresh of both tables.
    """
    return drills.run_refresh_drill(
        create_scratch_warehouse(spark, data_dir),
        read_updates(spark, data_dir),
        QUERY_RUN_TIME,
    )


def incremental_metrics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the metrics fact table from the updates, and label each group."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    facts.rebuild_metrics(warehouse, QUERY_RUN_TIME)
    updates = read_updates(spark, data_dir)
    merged = loads.merge_updates(warehouse.read(PROJECTS), updates)
    return incremental.refresh_changed_metrics(
        warehouse, merged, updates, QUERY_RUN_TIME
    )


def record_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the run log to the control table and return it."""
    warehouse = create_scratch_warehouse(spark, data_dir, with_control=True)
    control.record_outcomes(warehouse, read_table(spark, data_dir, RUN_LOG))
    return warehouse.read(ETL_CONTROL)


def run_full_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ETL job on the raw pages and summarise the resulting warehouse."""
    warehouse = create_scratch_warehouse(spark, data_dir, with_control=True)
    return etl.run_etl(
        warehouse, read_feed_pages(spark, data_dir), QUERY_RUN_TIME
    ).summary()


def restart_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kill the ETL job between fact table writes, restart it, and report the warehouse state after each attempt."""
    warehouse = create_scratch_warehouse(spark, data_dir, with_control=True)
    return drills.run_restart_drill(
        warehouse, read_feed_pages(spark, data_dir), QUERY_RUN_TIME
    )
