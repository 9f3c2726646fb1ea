"""Tests for streaming jobs with out-of-order micro-batches, restarts, crashes and replays."""

import shutil
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from reliefledger.plans.loads import load_updates, merge_updates
from reliefledger.sources.landed import (
    FEED_PAGES,
    FEED_RECORDS,
    PROJECT_UPDATES,
    read_table,
)
from reliefledger.streaming import bursts, metrics, monitors, projects, routing
from reliefledger.streaming.runner import StreamJob
from tests.builders import RECEIVED_AT, make_df, project, update, write_rows

# Stream name -> (source table, sink table, reference SQL query for the sink's expected final rows).
CASES = {
    "ingest_pages": (
        FEED_PAGES,
        projects.PAGED_PROJECTS.table,
        "stream_pages_into_projects",
    ),
    "upsert_updates": (
        PROJECT_UPDATES,
        projects.LIVE_PROJECTS.table,
        "stream_upsert_projects",
    ),
    "track_metrics": (PROJECT_UPDATES, metrics.LIVE_METRICS, "stream_disaster_metrics"),
    "drop_redeliveries": (
        PROJECT_UPDATES,
        routing.REVISIONS,
        "stream_drop_redeliveries",
    ),
    "route_late_revisions": (
        PROJECT_UPDATES,
        routing.REVISION_DAYS.table,
        "stream_late_revisions",
    ),
    "alert_on_large_projects": (
        PROJECT_UPDATES,
        routing.LARGE_PROJECT_ALERTS.table,
        "stream_large_project_alerts",
    ),
    "monitor_ingest": (
        FEED_RECORDS,
        monitors.INGEST_HOURS.table,
        "stream_ingest_monitor",
    ),
    "monitor_regions": (
        PROJECT_UPDATES,
        monitors.REGIONAL_WEEKS.table,
        "stream_regional_activity",
    ),
    "track_bursts": (PROJECT_UPDATES, bursts.UPDATE_BURSTS, "stream_update_bursts"),
}


class CrashAfterPublishJob(StreamJob):
    """Simulate a crash after a micro-batch is published but before Spark commits it to the checkpoint."""

    def _publish(self, batch_df, batch_id):
        super()._publish(batch_df, batch_id)
        raise RuntimeError("died after publishing")


@pytest.fixture
def land(tmp_path):
    """Provide a helper that appends a Parquet file to a source table and returns the temporary data directory."""

    def append_rows(table, rows):
        table_dir = tmp_path / "data" / f"{table.name}.parquet"
        write_rows(table_dir / f"{len(list(table_dir.glob('*')))}.parquet", table, rows)
        return str(table_dir.parent)

    return append_rows


def test_late_update_changes_only_its_own_burst(spark):
    def at_hour(hour):
        return RECEIVED_AT + timedelta(hours=hour)

    burst_intervals = [(1, 0, 1), (1, 3, 4), (1, 6, 7), (2, 0, 9)]
    stored_bursts = [
        dict(
            zip(bursts.UPDATE_BURSTS.columns, (key, at_hour(start), at_hour(end), 9, 5))
        )
        for key, start, end in burst_intervals
    ]
    updates_df = make_df(
        spark,
        PROJECT_UPDATES,
        [
            update(1, 1, received_at=at_hour(-0.5)),
            update(2, 1, received_at=at_hour(20)),
        ],
    )
    changed_df = bursts.compute_changed_bursts(
        make_df(spark, bursts.UPDATE_BURSTS, stored_bursts), updates_df
    )
    assert sorted(changed_df.collect()) == [
        (1, at_hour(-0.5), at_hour(1), 10, 5, [at_hour(0)]),
        (1, at_hour(20), at_hour(20), 1, 0, []),
    ]


def test_dst_gap_in_session_time_zone_does_not_merge_bursts(spark):
    updates_df = make_df(
        spark,
        PROJECT_UPDATES,
        [update(hour, 1, received_at=f"2023-03-12 0{hour}:10") for hour in (2, 3)],
    )
    assert (
        bursts.compute_changed_bursts(
            make_df(spark, bursts.UPDATE_BURSTS, []), updates_df
        ).count()
        == 2
    )
