"""Incremental jobs that process only the data changed since their last run."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from reliefledger.functions.dates import as_utc, time_literal
from reliefledger.operators.constraints import require_columns
from reliefledger.operators.keys import max_key, with_unique_keys
from reliefledger.operators.merge import filter_matching_rows
from reliefledger.operators.ranking import last_per_key
from reliefledger.operators.skew import null_safe_join, filter_by_keys
from reliefledger.plans.control import COMPLETED, get_control_row, record_run
from reliefledger.plans.facts import GROUP_KEY, aggregate_disaster_metrics
from reliefledger.plans.loads import Batch, upsert_batch
from reliefledger.schemas import (
    ETL_CONTROL,
    FACT_DISASTER_METRICS,
    PROJECT_KEY,
    PROJECTS,
    RECORD,
)
from reliefledger.storage.scratch import materialize
from reliefledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Tracked separately: the scheduled job updates its timestamp even on failure, so it is not a safe watermark.
INCREMENTAL_PROCESS = "public_assistance_incremental"

MEASURES = [
    name
    for name in FACT_DISASTER_METRICS.columns
    if name not in ("fact_key", *GROUP_KEY, "last_updated")
]


def get_newer_revisions(
    projects: DataFrame, updates: DataFrame, watermark: datetime | None
) -> DataFrame:
    """Return each project's latest revision after ``watermark``, if it is newer than the stored row.

    The ``action`` column marks each row as inserted or updated. Ties on last_refresh are broken by update_id.
    """
    require_columns(updates, [*PROJECT_KEY, "update_id", "last_refresh"])
    last_refresh = col("last_refresh")
    eligible = updates.filter(
        last_refresh.isNotNull()
        if watermark is None
        else last_refresh > time_literal(watermark)
    )
    latest_revisions = last_per_key(
        eligible, PROJECT_KEY, ["last_refresh", "update_id"]
    )
    affected_projects = filter_matching_rows(projects, eligible, PROJECT_KEY)
    stored = affected_projects.select(
        *PROJECT_KEY, struct("last_refresh").alias("stored")
    )
    is_newer = coalesce(last_refresh > col("stored.last_refresh"), lit(True))
    action = when(isnull("stored"), "inserted").otherwise("updated")
    newer_revisions = latest_revisions.join(stored, list(PROJECT_KEY), "left").filter(
        is_newer
    )
    return newer_revisions.withColumn("action", action).drop("stored")


def load_since_last_run(
    warehouse: Warehouse,
    updates: DataFrame,
    run_time: datetime,
    process: str = INCREMENTAL_PROCESS,
) -> DataFrame:
    """Merge the revisions made since the process last ran, and return the table with each row's action.

    The watermark advances only after the table is published and is unchanged on failure. A run that
    crashes between the two steps is therefore safely reprocessed in full rather than skipped.
    """
    with warehouse.release() as release:
        last_run = get_control_row(release.read(ETL_CONTROL), process).first()
        watermark = last_run.last_run_timestamp if last_run else None
        projects = release.read(PROJECTS)
        revisions = materialize(
            get_newer_revisions(projects, updates, watermark), "revisions"
        )
        table_rows = upsert_batch(release, Batch.inspect(revisions, ["update_id"]))
    new_watermark = max(as_utc(run_time), watermark or datetime.min)
    record_run(warehouse, process, COMPLETED, new_watermark, table_rows)
    log.info("Moved the mark of %s from %s to %s", process, watermark, new_watermark)

    merged = release.read(PROJECTS).join(
        revisions.select(*PROJECT_KEY, "action"), list(PROJECT_KEY), "left"
    )
    return merged.select(
        *RECORD.columns, coalesce("action", lit("kept")).alias("action")
    )


def diff_metrics(old_fact: DataFrame, new_metrics: DataFrame) -> DataFrame:
    """Return the changed groups with their ``change_type`` and a ``new`` struct of measures (null for deletes)."""
    old = old_fact.select(*GROUP_KEY, struct(*MEASURES).alias("old"))
    new = new_metrics.select(*GROUP_KEY, struct(*MEASURES).alias("new"))
    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    changed_groups = null_safe_join(old, new, GROUP_KEY, "full").filter(
        "old IS DISTINCT FROM new"
    )
    return changed_groups.select(*GROUP_KEY, "new", change_type.alias("change_type"))


def refresh_changed_metrics(
    warehouse: Warehouse, projects: DataFrame, updates: DataFrame, run_time: datetime
) -> DataFrame:
    """Incrementally refresh the metrics fact table from ``projects``, which must already include ``updates``.

    A project can move between states but never between disasters, so only the disasters in ``updates``
    are re-aggregated. Groups with unchanged measures keep their surrogate key and timestamp.
    Returns every group in the old or new fact table, with its new measures and change_type.
    """
    with warehouse.release() as release:
        fact = release.read(FACT_DISASTER_METRICS)
        affected_disasters = materialize(
            updates.select("disaster_number").distinct(), "touched-disasters"
        )
        recomputed = filter_by_keys(
            aggregate_disaster_metrics(projects), affected_disasters, "disaster_number"
        )
        changes = materialize(
            diff_metrics(
                filter_by_keys(fact, affected_disasters, "disaster_number"), recomputed
            ),
            "changes",
        )

        is_changed = isnotnull("change_type")
        merged = null_safe_join(fact, changes, GROUP_KEY, "full").withColumns(
            {
                **{
                    name: when(is_changed, col(f"new.{name}")).otherwise(col(name))
                    for name in MEASURES
                },
                "last_updated": when(is_changed, time_literal(run_time)).otherwise(
                    col("last_updated")
                ),
                "change_type": coalesce("change_type", lit("unchanged")),
            }
        )
        new_fact = with_unique_keys(
            merged.filter("change_type != 'delete'"),
            "new_key",
            max_key(fact, "fact_key"),
        )
        release.replace(
            FACT_DISASTER_METRICS,
            new_fact.withColumn("fact_key", coalesce("fact_key", "new_key")),
        )
    return merged.select(*GROUP_KEY, *MEASURES, "change_type")
