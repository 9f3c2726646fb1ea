"""Warehouse initialization, either empty or from existing files."""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from reliefledger.plans.control import seed_control
from reliefledger.plans.dimensions import seed_calendar, seed_locations
from reliefledger.schemas import ETL_CONTROL, PROJECTS, WAREHOUSE_TABLES
from reliefledger.sources.landed import STORED_PROJECTS, table_path
from reliefledger.storage.scratch import create_scratch_folder
from reliefledger.storage.warehouse import Release, Snapshot, Warehouse

# Run timestamp for the built-in queries, fixed so that their results are reproducible.
QUERY_RUN_TIME = datetime(2024, 1, 1)


def create_tables(release: Release) -> None:
    """Drop and recreate the six warehouse tables."""
    for table in WAREHOUSE_TABLES:
        release.create(table)


def bootstrap(
    warehouse: Warehouse,
    locations_df: DataFrame,
    run_time: datetime,
    database: str | None = None,
) -> None:
    """Recreate the six tables, seed the dimensions and the control row, and register the tables in the catalog."""
    with warehouse.release() as release:
        create_tables(release)
        seed_locations(release, locations_df)
        seed_calendar(release, run_time)
        seed_control(release, run_time)
    warehouse.open_by_name(database)


def describe_tables(snapshot: Snapshot) -> DataFrame:
    """Return one row per table with its column count and row count."""

    def describe_table(name: str) -> DataFrame:
        df = snapshot.read(name)
        return df.agg(
            lit(name).alias("table_name"),
            lit(len(df.columns)).alias("column_count"),
            count("*").alias("row_count"),
        )

    return reduce(DataFrame.union, map(describe_table, snapshot.table_names))


def generate_scratch_database_name() -> str:
    """Generate a unique database name so that a trial run never overwrites a real warehouse's catalog entries."""
    return f"reliefledger_trial_{uuid.uuid4().hex}"


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str | None = None, *, with_control: bool = False
) -> Warehouse:
    """Create a warehouse in shared scratch space, for running a job without affecting a real warehouse.

    Tables start empty, except that the stored projects and, if ``with_control`` is set, the control
    table are initialized from ``data_dir``. The source files are never modified.
    """
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    with warehouse.release() as release:
        create_tables(release)
        if data_dir:
            release.adopt(PROJECTS, table_path(data_dir, STORED_PROJECTS))
        if with_control:
            release.adopt(ETL_CONTROL, table_path(data_dir, ETL_CONTROL))
    return warehouse
