"""Drills that use real data to demonstrate read consistency across job failures, restarts and refreshes."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import count, lit

from reliefledger.frames import single_row
from reliefledger.functions.money import sum_or_zero
from reliefledger.plans.bootstrap import bootstrap
from reliefledger.plans.control import ETL_PROCESS
from reliefledger.plans.etl import control_stats, run_etl, table_stats
from reliefledger.plans.facts import refresh_facts, write_metrics, write_samples
from reliefledger.plans.loads import load_updates, overwrite_projects
from reliefledger.schemas import (
    BIGINT,
    FACT_DISASTER_METRICS,
    FACT_PROJECT_SAMPLES,
    MONEY_TOTAL,
    PROJECTS,
    WAREHOUSE_TABLES,
    Table,
)
from reliefledger.storage.files import OwnedFolder
from reliefledger.storage.warehouse import Warehouse

_FUNDING_COLUMN_BY_TABLE = {
    PROJECTS: "project_amount",
    FACT_DISASTER_METRICS: "total_funding",
    FACT_PROJECT_SAMPLES: "project_amount",
}


class InjectedFailure(RuntimeError):
    """Raised by a drill to simulate a job failure."""


class FailingWarehouse(Warehouse):
    """Warehouse wrapper that injects a failure on writes to a given table."""

    def __init__(self, warehouse: Warehouse, failing_table: Table):
        super().__init__(warehouse.spark, warehouse.root)
        self._failing = failing_table

    def new_folder(self, table_name: str, release_number: int) -> OwnedFolder:
        if table_name == self._failing.name:
            raise InjectedFailure(f"Writing {table_name} was made to fail")
        return super().new_folder(table_name, release_number)


def run_restart_drill(
    warehouse: Warehouse, pages: DataFrame, run_time: datetime
) -> DataFrame:
    """Fail the job between its two fact table writes, rerun it, and return warehouse stats for each attempt."""
    with warehouse.release() as release:
        write_metrics(release, run_time)
        write_samples(release, run_time)

    def summarize_attempt(attempt: int) -> DataFrame:
        snapshot = warehouse.snapshot()
        stats = control_stats(snapshot, ETL_PROCESS) | table_stats(snapshot)
        return single_row(warehouse.spark, attempt=lit(attempt), **stats)

    with suppress(InjectedFailure):
        run_etl(FailingWarehouse(warehouse, FACT_PROJECT_SAMPLES), pages, run_time)
    after_failure = summarize_attempt(1)
    run_etl(warehouse, pages, run_time)
    return after_failure.union(summarize_attempt(2))


def run_refresh_drill(
    warehouse: Warehouse, updates: DataFrame, run_time: datetime
) -> DataFrame:
    """Refresh the fact tables before and after merging updates, and summarize what readers see each time."""
    before_merge = _refresh_and_summarize(warehouse, 1, run_time)
    load_updates(warehouse, updates)
    return before_merge.union(_refresh_and_summarize(warehouse, 2, run_time))


def run_catalog_drill(
    warehouse: Warehouse,
    database: str,
    locations: DataFrame,
    projects: DataFrame,
    updates: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Return stats for the six catalog tables, queried from a new session after each of three stages.

    Stage 1 bootstraps the warehouse. Stage 2 loads the projects and refreshes the facts. Stage 3 merges the updates,
    refreshes the facts and expires superseded data. A rejected refresh leaves both fact tables unchanged.
    """
    bootstrap(warehouse, locations, run_time, database)
    stats = _collect_catalog_stats(warehouse.spark.newSession(), warehouse.root, 1)

    overwrite_projects(warehouse, projects)
    refresh_facts(warehouse, run_time)
    stats += _collect_catalog_stats(warehouse.spark.newSession(), warehouse.root, 2)

    load_updates(warehouse, updates)
    refresh_facts(warehouse, run_time)
    warehouse.expire()
    stats += _collect_catalog_stats(warehouse.spark.newSession(), warehouse.root, 3)

    schema = f"stage int, table_name string, column_count int, row_count long, funding {MONEY_TOTAL.simpleString()}"
    return warehouse.spark.createDataFrame(stats, schema)


def _collect_catalog_stats(spark: SparkSession, root: str, stage: int) -> list[Row]:
    """Return one stats row per table, collected eagerly because the underlying files may be deleted later."""
    Warehouse(spark, root).open_by_name()

    def summarize_table(table: Table) -> DataFrame:
        df = spark.sql(f"SELECT * FROM {table.name}")
        funding = (
            sum_or_zero(_FUNDING_COLUMN_BY_TABLE[table])
            if table in _FUNDING_COLUMN_BY_TABLE
            else lit(None)
        )
        return df.agg(
            lit(stage), lit(table.name), lit(len(df.columns)), count("*"), funding
        )

    return reduce(DataFrame.union, map(summarize_table, WAREHOUSE_TABLES)).collect()


def _refresh_and_summarize(
    warehouse: Warehouse, refresh_no: int, run_time: datetime
) -> DataFrame:
    refresh_result = refresh_facts(warehouse, run_time)
    snapshot = warehouse.snapshot()

    def summarize_fact(
        fact_table: Table, candidate_rows: int, amount_col: str
    ) -> DataFrame:
        return snapshot.read(fact_table).agg(
            lit(refresh_no).alias("refresh_no"),
            lit(fact_table.name).alias("table_name"),
            lit(candidate_rows).cast(BIGINT).alias("candidate_rows"),
            lit(refresh_result.violations).cast(BIGINT).alias("violations"),
            lit(refresh_result.published).alias("published"),
            count("*").alias("visible_rows"),
            sum_or_zero(amount_col).alias("visible_funding"),
        )

    metrics_summary = summarize_fact(
        FACT_DISASTER_METRICS, refresh_result.metrics_rows, "total_funding"
    )
    return metrics_summary.union(
        summarize_fact(
            FACT_PROJECT_SAMPLES, refresh_result.sample_rows, "project_amount"
        )
    )
