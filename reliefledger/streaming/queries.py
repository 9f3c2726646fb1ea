"""Streaming queries over a data directory. Each runs to completion in a scratch warehouse and returns its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reliefledger.plans.bootstrap import create_scratch_warehouse
from reliefledger.sources.landed import (
    FEED_PAGES,
    FEED_RECORDS,
    LOCATION_LIST,
    PROJECT_UPDATES,
    read_table,
    stream_table,
)
from reliefledger.streaming import bursts, metrics, monitors, projects, routing


def stream_pages_into_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean records from incoming pages and upsert them into an empty project table."""
    job = projects.ingest_pages(
        create_scratch_warehouse(spark), stream_table(spark, data_dir, FEED_PAGES)
    )
    return job.catch_up().read(projects.PAGED_PROJECTS.table).drop("position")


def stream_upsert_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into the live project table, handling duplicate and out-of-order updates."""
    job = projects.upsert_updates(
        create_scratch_warehouse(spark, data_dir),
        stream_table(spark, data_dir, PROJECT_UPDATES),
    )
    return job.catch_up().read(projects.LIVE_PROJECTS.table)


def stream_disaster_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain funding metrics per disaster and state as projects change."""
    job = metrics.track_metrics(
        create_scratch_warehouse(spark, data_dir),
        stream_table(spark, data_dir, PROJECT_UPDATES),
    )
    return job.catch_up().read(metrics.LIVE_METRICS).drop(*metrics.SUPPORT_COLUMNS)


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate updates so that each project revision is emitted once."""
    job = routing.drop_redeliveries(
        create_scratch_warehouse(spark), stream_table(spark, data_dir, PROJECT_UPDATES)
    )
    return job.catch_up().read(routing.REVISIONS)


def stream_late_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count revisions by event date and route late arrivals to a side table."""
    job = routing.route_late_revisions(
        create_scratch_warehouse(spark), stream_table(spark, data_dir, PROJECT_UPDATES)
    )
    return job.catch_up().read(routing.REVISION_DAYS.table)


def stream_large_project_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise one alert per project whose updated amount crosses the large-project threshold."""
    updates = stream_table(spark, data_dir, PROJECT_UPDATES)
    job = routing.alert_on_large_projects(
        create_scratch_warehouse(spark, data_dir), updates
    )
    return job.catch_up().read(routing.LARGE_PROJECT_ALERTS.table)


def stream_ingest_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly volume and data quality metrics for raw records."""
    job = monitors.monitor_ingest(
        create_scratch_warehouse(spark), stream_table(spark, data_dir, FEED_RECORDS)
    )
    return job.catch_up().read(monitors.INGEST_HOURS.table)


def stream_regional_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count updates per region over a seven-day sliding window."""
    updates = stream_table(spark, data_dir, PROJECT_UPDATES)
    locations = read_table(spark, data_dir, LOCATION_LIST)
    job = monitors.monitor_regions(create_scratch_warehouse(spark), updates, locations)
    return job.catch_up().read(monitors.REGIONAL_WEEKS.table)


def stream_update_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each disaster's updates into bursts."""
    job = bursts.track_bursts(
        create_scratch_warehouse(spark), stream_table(spark, data_dir, PROJECT_UPDATES)
    )
    return job.catch_up().read(bursts.UPDATE_BURSTS)
