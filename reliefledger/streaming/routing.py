"""Streaming jobs that route selected updates to dedicated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, min_by

from reliefledger.functions.money import is_large_project
from reliefledger.operators.merge import filter_matching_rows
from reliefledger.operators.skew import filter_by_keys
from reliefledger.schemas import (
    BIGINT,
    DATE,
    INT,
    MONEY,
    PROJECT_KEY,
    PROJECTS,
    TIMESTAMP,
    Field,
    Table,
)
from reliefledger.sources.landed import PROJECT_UPDATES
from reliefledger.storage.warehouse import Release, Warehouse
from reliefledger.streaming.live_table import LiveTable
from reliefledger.streaming.runner import StreamJob, deduplicate_stream

REVISION_KEY = (*PROJECT_KEY, "hash_value", "last_refresh")
# An update is late if it is received more than this many days after its event date (last_refresh).
ALLOWED_LATENESS_DAYS = 2

REVISIONS = Table(
    "project_revisions",
    tuple(
        map(
            PROJECT_UPDATES.field,
            (
                *REVISION_KEY,
                "update_id",
                "received_at",
                "project_status",
                "project_amount",
            ),
        )
    ),
    key=REVISION_KEY,
)

LATE_UPDATES = Table(
    "late_updates",
    (
        *map(PROJECT_UPDATES.field, ("update_id", "received_at", *REVISION_KEY)),
        Field("delay_days", INT),
    ),
    key=("update_id",),
)

# Snapshot of project amounts taken when the stream first starts. Alerts are evaluated against it.
ALERT_BASELINE = Table(
    "alert_baseline", tuple(map(PROJECTS.field, (*PROJECT_KEY, "project_amount")))
)


def _aggregate_revision_days(rows: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in ("updates", "on_time", "late")]
    return rows.groupBy("refresh_date").agg(
        *sum_exprs, F.max("max_delay_days").alias("max_delay_days")
    )


REVISION_DAYS = LiveTable(
    Table(
        "revision_days",
        (
            Field("refresh_date", DATE),
            Field("updates", BIGINT),
            Field("on_time", BIGINT),
            Field("late", BIGINT),
            Field("max_delay_days", INT),
        ),
        key=("refresh_date",),
    ),
    _aggregate_revision_days,
)


def _aggregate_alerts(rows: DataFrame) -> DataFrame:
    first_update_exprs = [
        min_by(name, "update_id").alias(name)
        for name in ("stored_amount", "received_at", "alert_amount")
    ]
    return rows.groupBy(*PROJECT_KEY).agg(
        *first_update_exprs,
        F.min("update_id").alias("update_id"),
        F.max("peak_amount").alias("peak_amount"),
    )


LARGE_PROJECT_ALERTS = LiveTable(
    Table(
        "large_project_alerts",
        (
            *map(PROJECTS.field, PROJECT_KEY),
            Field("stored_amount", MONEY),
            Field("update_id", BIGINT),
            Field("received_at", TIMESTAMP),
            Field("alert_amount", MONEY),
            Field("peak_amount", MONEY),
        ),
        key=PROJECT_KEY,
    ),
    _aggregate_alerts,
)


def drop_redeliveries(warehouse: Warehouse, updates: DataFrame) -> StreamJob:
    """Append each project revision once, regardless of how often or how late it is redelivered."""
    warehouse.create_missing(REVISIONS)
    deduplicated_df = deduplicate_stream(
        updates.select(*REVISIONS.columns), REVISION_KEY
    )
    return StreamJob(
        warehouse,
        "drop_redeliveries",
        deduplicated_df,
        lambda release, batch_df: release.append(REVISIONS, batch_df),
        stateful=True,
    )


def route_late_revisions(
    warehouse: Warehouse, updates: DataFrame, grace_days: int = ALLOWED_LATENESS_DAYS
) -> StreamJob:
    """Count updates by event date and append each late update once to a side table.

    Lateness is measured from last_refresh to received_at. An update without last_refresh is neither late nor on time.
    """
    is_late = col("delay_days") > grace_days

    def apply_batch(release: Release, batch_df: DataFrame) -> None:
        daily_df = batch_df.groupBy(
            col("last_refresh").cast("date").alias("refresh_date")
        ).agg(
            count("*").alias("updates"),
            count_if(~is_late).alias("on_time"),
            count_if(is_late).alias("late"),
            F.max("delay_days").alias("max_delay_days"),
        )
        REVISION_DAYS.apply(release, daily_df)
        release.append(LATE_UPDATES, batch_df.filter(is_late))

    warehouse.create_missing(REVISION_DAYS.table, LATE_UPDATES)
    with_delay_df = updates.withColumn(
        "delay_days", datediff("received_at", "last_refresh")
    )
    deduplicated_df = deduplicate_stream(
        with_delay_df.select(*LATE_UPDATES.columns), LATE_UPDATES.columns
    )
    return StreamJob(
        warehouse, "route_late_revisions", deduplicated_df, apply_batch, stateful=True
    )


def alert_on_large_projects(warehouse: Warehouse, updates: DataFrame) -> StreamJob:
    """Maintain one alert per project whose updated amount crosses the large-project threshold.

    The alert records the first qualifying update by update_id and the peak amount so far, and is never retracted.
    Projects that are already large in the baseline do not raise an alert.
    """

    def apply_batch(release: Release, batch_df: DataFrame) -> None:
        pruned_df = filter_by_keys(
            release.read(ALERT_BASELINE), batch_df, "disaster_number"
        )
        baseline_df = filter_matching_rows(pruned_df, batch_df, PROJECT_KEY)
        candidates_df = _aggregate_alerts(batch_df).join(
            baseline_df, list(PROJECT_KEY), "left"
        )
        stored_amount = col("project_amount")
        alerts_df = candidates_df.filter(
            stored_amount.isNull() | ~is_large_project(stored_amount)
        )
        LARGE_PROJECT_ALERTS.apply(
            release, alerts_df.withColumn("stored_amount", stored_amount)
        )

    if not warehouse.snapshot().has(ALERT_BASELINE):
        with warehouse.release() as release:
            release.branch(ALERT_BASELINE, PROJECTS)
            release.create(LARGE_PROJECT_ALERTS.table)
    amount = col("project_amount")
    alert_columns = {
        "stored_amount": lit(None).cast(MONEY),
        "alert_amount": amount,
        "peak_amount": amount,
    }
    large_updates_df = (
        updates.filter(is_large_project(amount))
        .withColumns(alert_columns)
        .select(*LARGE_PROJECT_ALERTS.table.columns)
    )
    return StreamJob(
        warehouse, "alert_on_large_projects", large_updates_df, apply_batch
    )
