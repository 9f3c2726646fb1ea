"""Registry of streaming job factories by name. Each takes a warehouse and the input data directory."""

from __future__ import annotations

from collections.abc import Callable

from reliefledger.schemas import Table
from reliefledger.sources.landed import (
    FEED_PAGES,
    FEED_RECORDS,
    LOCATION_LIST,
    PROJECT_UPDATES,
    read_table,
    stream_table,
)
from reliefledger.storage.warehouse import Warehouse
from reliefledger.streaming import bursts, metrics, monitors, projects, routing
from reliefledger.streaming.runner import StreamJob


def _make_job_factory(
    job: Callable[..., StreamJob], source_table: Table, *lookup_tables: Table
) -> Callable[[Warehouse, str], StreamJob]:
    def create_job(warehouse: Warehouse, data_dir: str) -> StreamJob:
        lookups = [
            read_table(warehouse.spark, data_dir, table) for table in lookup_tables
        ]
        return job(
            warehouse, stream_table(warehouse.spark, data_dir, source_table), *lookups
        )

    return create_job


STREAMS = {
    "ingest_pages": _make_job_factory(projects.ingest_pages, FEED_PAGES),
    "upsert_updates": _make_job_factory(projects.upsert_updates, PROJECT_UPDATES),
    "track_metrics": _make_job_factory(metrics.track_metrics, PROJECT_UPDATES),
    "drop_redeliveries": _make_job_factory(routing.drop_redeliveries, PROJECT_UPDATES),
    "route_late_revisions": _make_job_factory(
        routing.route_late_revisions, PROJECT_UPDATES
    ),
    "alert_on_large_projects": _make_job_factory(
        routing.alert_on_large_projects, PROJECT_UPDATES
    ),
    "monitor_ingest": _make_job_factory(monitors.monitor_ingest, FEED_RECORDS),
    "monitor_regions": _make_job_factory(
        monitors.monitor_regions, PROJECT_UPDATES, LOCATION_LIST
    ),
    "track_bursts": _make_job_factory(bursts.track_bursts, PROJECT_UPDATES),
}
