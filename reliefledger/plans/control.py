"""ETL control table: one row per process with its last run time, status and row count."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from reliefledger.frames import single_row, frame_from_strings
from reliefledger.functions.dates import add_days, time_literal
from reliefledger.operators.conform import apply_defaults, cast_to_schema
from reliefledger.operators.keys import max_key, with_unique_keys
from reliefledger.schemas import BIGINT, ETL_CONTROL
from reliefledger.storage.warehouse import Release, Warehouse

# A new warehouse lists SEEDED_PROCESS as idle. The ETL job records its runs under ETL_PROCESS.
SEEDED_PROCESS = "public_assistance_projects"
ETL_PROCESS = "public_assistance_etl"

COMPLETED = "COMPLETED"
FAILED = "FAILED"


def filter_finished_runs(run_log: DataFrame) -> DataFrame:
    """Return log entries for completed or failed runs, excluding runs that were killed."""
    return run_log.filter(col("outcome").isin(COMPLETED, FAILED))


def get_control_row(control: DataFrame, process: str) -> DataFrame:
    return control.filter(col("process_name") == process)


def build_missing_control_rows(
    control: DataFrame, processes: DataFrame, run_time: datetime
) -> DataFrame:
    """Build idle control rows for processes that have none, with the last run set to a day before ``run_time``."""
    missing_processes = (
        processes.select("process_name")
        .distinct()
        .join(control, "process_name", "left_anti")
    )
    new_rows = missing_processes.withColumn(
        "last_run_timestamp", add_days(time_literal(run_time), -1)
    )
    new_rows = with_unique_keys(
        new_rows, ETL_CONTROL.serial, max_key(control, ETL_CONTROL.serial)
    )
    return cast_to_schema(apply_defaults(new_rows, ETL_CONTROL, run_time), ETL_CONTROL)


def seed_control(
    release: Release, run_time: datetime, process: str = SEEDED_PROCESS
) -> None:
    processes = frame_from_strings(release.spark, "process_name", [process])
    release.append(
        ETL_CONTROL,
        build_missing_control_rows(release.read(ETL_CONTROL), processes, run_time),
    )


def apply_outcomes(control: DataFrame, run_log: DataFrame) -> DataFrame:
    """Return the control table with the run log applied, as if entries were processed in entry_id order.

    Every finished run updates the status and timestamp. A successful run also updates the row count,
    unless it creates the process's row, which is initialized with defaults. Only the first, last and
    last successful entry per process are needed, so hot keys are partially aggregated before the shuffle.
    """
    success_id = when(col("outcome") == COMPLETED, col("entry_id"))
    run_summary = (
        filter_finished_runs(run_log)
        .groupBy("process_name")
        .agg(
            F.min("entry_id").alias("first_id"),
            max_by(struct("outcome", "ended_at"), "entry_id").alias("last_run"),
            F.max(success_id).alias("success_id"),
            max_by("table_rows", success_id).alias("success_rows"),
        )
    )
    joined = with_unique_keys(
        control.join(run_summary, "process_name", "full"),
        "new_id",
        max_key(control, "control_id"),
    )

    is_new = isnull("control_id")
    should_update_count = isnotnull("success_id") & ~(
        is_new & (col("success_id") == col("first_id"))
    )
    current_values = {
        name: when(is_new, ETL_CONTROL.field(name).default).otherwise(col(name))
        for name in ("last_offset", "records_processed")
    }
    updated_values = {
        "control_id": coalesce("control_id", "new_id"),
        "last_run_timestamp": coalesce("last_run.ended_at", "last_run_timestamp"),
        "last_offset": current_values["last_offset"],
        "records_processed": when(should_update_count, col("success_rows")).otherwise(
            current_values["records_processed"]
        ),
        "status": coalesce("last_run.outcome", "status"),
    }
    return joined.withColumns(updated_values).select(*ETL_CONTROL.columns)


def record_outcomes(warehouse: Warehouse, run_log: DataFrame) -> None:
    """Upsert a log of run outcomes into the control table."""
    with warehouse.release() as release:
        release.replace(ETL_CONTROL, apply_outcomes(release.read(ETL_CONTROL), run_log))


def record_run(
    warehouse: Warehouse,
    process: str,
    outcome: str,
    run_time: datetime,
    table_rows: int | None = None,
) -> None:
    """Upsert the outcome of a single run, leaving other processes unchanged."""
    entry = single_row(
        warehouse.spark,
        entry_id=lit(1),
        process_name=lit(process),
        ended_at=time_literal(run_time),
        outcome=lit(outcome),
        table_rows=lit(table_rows).cast(BIGINT),
    )
    record_outcomes(warehouse, entry)
