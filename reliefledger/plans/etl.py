"""Scheduled ETL job: load the feed, rebuild the fact tables and record the run status."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from reliefledger.frames import row_count, single_row
from reliefledger.functions.money import sum_or_zero
from reliefledger.plans.control import (
    COMPLETED,
    ETL_PROCESS,
    FAILED,
    get_control_row,
    record_run,
)
from reliefledger.plans.facts import RefreshResult, refresh_facts
from reliefledger.plans.loads import PageLoadResult, load_pages
from reliefledger.schemas import (
    BIGINT,
    ETL_CONTROL,
    FACT_DISASTER_METRICS,
    FACT_PROJECT_SAMPLES,
    PROJECTS,
)
from reliefledger.sources.remote_feed import RemoteFeed, land_run, resume_run
from reliefledger.storage.warehouse import Snapshot, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EtlResult:
    """Result of an ETL run, including a snapshot of the tables after it finished."""

    process: str
    status: str
    load: PageLoadResult
    refresh: RefreshResult
    tables: Snapshot

    def summary(self) -> DataFrame:
        """Return a single row with the load counts and stats for the published tables."""
        return single_row(
            self.tables.spark,
            records_loaded=lit(self.load.submitted).cast(BIGINT),
            stopped_runs=lit(sum(self.load.stopped_runs.values())).cast(BIGINT),
            **table_stats(self.tables),
            **control_stats(self.tables, self.process),
        )


def run_etl(
    warehouse: Warehouse,
    pages: DataFrame,
    run_time: datetime,
    process: str = ETL_PROCESS,
    *,
    require_whole_feed: bool = False,
) -> EtlResult:
    """Run the ETL job on landed pages.

    The load is published before the fact tables are built. If a description exceeds its length limit,
    the refresh is rejected and the run is recorded as FAILED, but the load is not rolled back. An
    incomplete fetch run is partially loaded and fails the job only if ``require_whole_feed`` is set.
    Every step is idempotent, so rerun the job to recover from any failure.
    """
    with recording_failure(warehouse, process, run_time):
        load_result = load_pages(warehouse, pages)
        refresh_result = refresh_facts(warehouse, run_time)
        succeeded = refresh_result.published and not (
            require_whole_feed and load_result.stopped_runs
        )
        status = COMPLETED if succeeded else FAILED
        record_run(warehouse, process, status, run_time, load_result.table_rows)
    log.info("%s ended as %s", process, status)
    return EtlResult(process, status, load_result, refresh_result, warehouse.snapshot())


def fetch_and_run_etl(
    warehouse: Warehouse,
    feed: RemoteFeed,
    landing_dir: str,
    run_time: datetime,
    process: str = ETL_PROCESS,
    *,
    resume: int | None = None,
) -> EtlResult:
    """Fetch the feed, or continue fetch run ``resume``, then run the ETL job. An incomplete fetch fails the job."""
    spark = warehouse.spark
    with recording_failure(warehouse, process, run_time):
        pages = (
            land_run(spark, feed, landing_dir)
            if resume is None
            else resume_run(spark, feed, landing_dir, resume)
        )
    return run_etl(warehouse, pages, run_time, process, require_whole_feed=True)


@contextmanager
def recording_failure(
    warehouse: Warehouse, process: str, run_time: datetime
) -> Iterator[None]:
    """If the block raises an exception, record the run as FAILED and re-raise."""
    try:
        yield
    except Exception:
        try:
            record_run(warehouse, process, FAILED, run_time)
        except Exception:
            log.exception("The failure of %s could not be recorded", process)
        raise


def table_stats(snapshot: Snapshot) -> dict[str, Column]:
    metrics = snapshot.read(FACT_DISASTER_METRICS)
    return {
        "project_rows": row_count(snapshot.read(PROJECTS)),
        "metrics_rows": row_count(metrics),
        "sample_rows": row_count(snapshot.read(FACT_PROJECT_SAMPLES)),
        "total_funding": metrics.agg(sum_or_zero("total_funding")).scalar(),
    }


def control_stats(snapshot: Snapshot, process: str) -> dict[str, Column]:
    control_row = get_control_row(snapshot.read(ETL_CONTROL), process)
    return {
        name: control_row.select(name).scalar()
        for name in ("status", "records_processed")
    }
