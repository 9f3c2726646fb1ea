"""Incrementally maintain metrics per disaster and state as projects are added or change amount or group.

Each accepted update is appended to a ledger along with a retraction of the version it replaces. Sums and counts are
updated from the micro-batch's entries alone. For the minimum date and maximum amount, the table also counts the
projects with that value, and a group is recomputed from the ledger only when the last of them is retracted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from reliefledger.functions.money import SIZE_LABELS, divide_to_cents
from reliefledger.operators.ranking import last_per_key
from reliefledger.operators.skew import (
    broadcast_if_small,
    null_safe_join,
    filter_by_keys,
)
from reliefledger.schemas import (
    BIGINT,
    BOOLEAN,
    FACT_DISASTER_METRICS,
    PROJECT_KEY,
    PROJECTS,
    Field,
    Table,
)
from reliefledger.storage.scratch import staged
from reliefledger.storage.warehouse import Release, Warehouse
from reliefledger.streaming.live_table import replace_rows_by_key
from reliefledger.streaming.runner import StreamJob

GROUP_KEY = FACT_DISASTER_METRICS.key
_INPUT_COLUMNS = (
    *PROJECT_KEY,
    "state_abbreviation",
    "declaration_date",
    "project_amount",
    "project_size",
)

# Initialized from the project table, so the initial rows have null update_id and is_withdrawal.
METRIC_LEDGER = Table(
    "metric_ledger",
    (
        *map(PROJECTS.field, _INPUT_COLUMNS),
        Field("update_id", BIGINT),
        Field("is_withdrawal", BOOLEAN),
    ),
    sort_by=("disaster_number",),
)

# Counts of projects with a non-null amount, the minimum date and the maximum amount, respectively.
SUPPORT_COLUMNS = ("funded_projects", "earliest_projects", "costliest_projects")

LIVE_METRICS = Table(
    "live_disaster_metrics",
    (
        *(
            field
            for field in FACT_DISASTER_METRICS.fields
            if field.name not in ("fact_key", "last_updated")
        ),
        *(Field(name, BIGINT) for name in SUPPORT_COLUMNS),
    ),
    key=GROUP_KEY,
)

_SIZE_COUNTS = {f"{label.lower()}_projects": label for label in SIZE_LABELS}
_EXTREMES = (
    ("declaration_date", "earliest_projects", F.min),
    ("max_project_amount", "costliest_projects", F.max),
)


def track_metrics(warehouse: Warehouse, updates: DataFrame) -> StreamJob:
    """Keep ``LIVE_METRICS`` up to date using each project's highest ``update_id``, regardless of arrival order."""
    if not warehouse.snapshot().has(LIVE_METRICS):
        with warehouse.release() as release:
            release.branch(METRIC_LEDGER, PROJECTS)
            release.replace(
                LIVE_METRICS, recompute_metrics(release.read(METRIC_LEDGER))
            )
    entries = updates.select(
        *_INPUT_COLUMNS, "update_id", lit(False).alias("is_withdrawal")
    )
    return StreamJob(warehouse, "track_metrics", entries, _apply_batch)


def recompute_metrics(entries: DataFrame) -> DataFrame:
    """Recompute each group's metrics from all of its ledger entries."""
    return _aggregate_deltas(_to_metric_deltas(entries))


def _apply_batch(release: Release, batch: DataFrame) -> None:
    spark = release.spark
    with (
        staged(
            spark, last_per_key(batch, PROJECT_KEY, ["update_id"]), "latest"
        ) as latest,
        staged(
            spark, _build_ledger_entries(release.read(METRIC_LEDGER), latest), "entries"
        ) as entries,
    ):
        if not (count := release.append(METRIC_LEDGER, entries).rows):
            return
        group_keys = broadcast_if_small(entries.select(*GROUP_KEY).distinct(), count)
        existing = null_safe_join(
            release.read(LIVE_METRICS), group_keys, GROUP_KEY, "left_semi"
        )
        deltas = _to_metric_deltas(entries).unionByName(
            existing.withColumn("is_standing", lit(True)), True
        )
        with staged(spark, _aggregate_deltas(deltas), "groups") as updated:
            current, stale_keys = updated.filter("NOT lost_extreme"), updated.filter(
                "lost_extreme"
            ).select(*GROUP_KEY)
            if stale_count := stale_keys.count():
                candidates = filter_by_keys(
                    release.read(METRIC_LEDGER), stale_keys, "disaster_number"
                )
                group_entries = null_safe_join(
                    candidates,
                    broadcast_if_small(stale_keys, stale_count),
                    GROUP_KEY,
                    "left_semi",
                )
                current = current.unionByName(recompute_metrics(group_entries))
            replace_rows_by_key(release, LIVE_METRICS, group_keys, current)


def _build_ledger_entries(ledger: DataFrame, latest: DataFrame) -> DataFrame:
    """Return each update that is newer than its project's current version, plus a retraction of that version."""
    keys = broadcast_if_small(latest.select(*PROJECT_KEY), latest.count())
    versions = filter_by_keys(ledger, latest, "disaster_number").join(
        keys, list(PROJECT_KEY), "left_semi"
    )
    current = last_per_key(versions, PROJECT_KEY, ["update_id"]).withColumn(
        "is_withdrawal", lit(True)
    )
    entry = struct(*METRIC_LEDGER.columns)
    new = latest.select(*PROJECT_KEY, entry.alias("new"))
    old = current.select(*PROJECT_KEY, entry.alias("old"))
    accepted = new.join(old, list(PROJECT_KEY), "left").filter(
        "old.update_id IS NULL OR new.update_id > old.update_id"
    )
    return accepted.select(inline(array_compact(array("new", "old"))))


def _to_metric_deltas(entries: DataFrame) -> DataFrame:
    """Convert each ledger entry to the metric deltas for one project, negated for a retraction."""
    sign = when(col("is_withdrawal"), -1).otherwise(1)
    amount = col("project_amount")
    return entries.select(
        *GROUP_KEY,
        "declaration_date",
        amount.alias("max_project_amount"),
        when(sign > 0, amount).otherwise(-amount).alias("total_funding"),
        *(
            sign.alias(name)
            for name in ("total_projects", "earliest_projects", "costliest_projects")
        ),
        when(amount.isNotNull(), sign).otherwise(0).alias("funded_projects"),
        *(
            when(col("project_size") == size, sign).otherwise(0).alias(name)
            for name, size in _SIZE_COUNTS.items()
        ),
        lit(False).alias("is_standing"),
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    """Aggregate deltas per group, dropping groups with no remaining projects.

    ``lost_extreme`` flags groups whose stored min or max was retracted and not superseded by a more extreme value.
    """
    funded_count = F.sum("funded_projects")
    total_funding = F.sum("total_funding")
    groups = deltas.groupBy(*GROUP_KEY).agg(
        *(
            F.sum(name).alias(name)
            for name in ("total_projects", "funded_projects", *_SIZE_COUNTS)
        ),
        when(funded_count > 0, total_funding).alias("total_funding"),
        divide_to_cents(total_funding, funded_count).alias("avg_project_amount"),
        lit(False).alias("lost_extreme"),
    )
    for value_col, count_col, agg_func in _EXTREMES:
        by_value = deltas.filter(isnotnull(value_col)).groupBy(*GROUP_KEY, value_col)
        value_counts = by_value.agg(
            F.sum(count_col).alias(count_col), F.max("is_standing").alias("is_standing")
        )
        candidates = value_counts.filter((col(count_col) > 0) | col("is_standing"))
        extremes = candidates.groupBy(*GROUP_KEY).agg(
            agg_func(struct(value_col, count_col)).alias("best")
        )
        groups = null_safe_join(
            groups, extremes.select(*GROUP_KEY, "best.*"), GROUP_KEY, "left"
        )
        groups = groups.withColumn(
            "lost_extreme", col("lost_extreme") | col(count_col).eqNullSafe(0)
        )
    return groups.filter("total_projects > 0")
