"""Sessionize each disaster's updates into bursts to detect when its metrics have stabilized.

Spark's session windows would sort all of a disaster's updates in one task, require a watermark and keep
each burst's projects as a single set in state. Instead, each micro-batch's time intervals are merged with
the existing bursts of the same disasters, and a membership table tracks which projects each burst has
already counted. Members are recounted only when a late update merges two bursts.

Time is bucketed into slots the length of the session gap, so a slot never spans two bursts. Window
functions process one row per slot and joins use the slot as a key, so both are bounded by elapsed time
regardless of how many updates a disaster has.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    size,
)

from reliefledger.functions.dates import duration_literal, time_literal
from reliefledger.operators.skew import broadcast_if_small, filter_by_keys
from reliefledger.schemas import BIGINT, PROJECT_KEY, PROJECTS, TIMESTAMP, Field, Table
from reliefledger.storage.scratch import staged
from reliefledger.storage.warehouse import Release, Warehouse
from reliefledger.streaming.live_table import replace_rows_by_key
from reliefledger.streaming.runner import StreamJob, deduplicate_stream

# An inactivity gap longer than this ends a burst.
MAX_GAP = timedelta(minutes=30)

BURST_KEY = ("disaster_number", "burst_start")

UPDATE_BURSTS = Table(
    "update_bursts",
    (
        Field("disaster_number", BIGINT),
        Field("burst_start", TIMESTAMP),
        Field("burst_end", TIMESTAMP),
        Field("updates", BIGINT),
        Field("projects", BIGINT),
    ),
    key=BURST_KEY,
    sort_by=BURST_KEY,
)

# One row per project and burst. It stores a slot the project was updated in, so it stays valid as bursts grow or merge.
BURST_MEMBERS = Table(
    "burst_members",
    (*map(PROJECTS.field, PROJECT_KEY), Field("slot", BIGINT)),
    sort_by=("disaster_number", "slot"),
)

_ARRIVAL_COLUMNS = ("update_id", "received_at", *PROJECT_KEY)
_SLOT_KEY = ["disaster_number", "slot"]


def track_bursts(warehouse: Warehouse, updates: DataFrame) -> StreamJob:
    """Keep the bursts table up to date. Late updates are still counted and can merge two bursts."""
    warehouse.create_missing(UPDATE_BURSTS, BURST_MEMBERS)
    deduplicated = deduplicate_stream(
        updates.select(*_ARRIVAL_COLUMNS), _ARRIVAL_COLUMNS
    )
    return StreamJob(
        warehouse, "track_bursts", deduplicated, _apply_batch, stateful=True
    )


def compute_changed_bursts(bursts: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return the bursts containing new arrivals, with the start times of superseded bursts in ``replaces``.

    ``updates`` includes the new arrivals, while ``projects`` is only the sum of the previous counts.
    """
    gap = duration_literal(MAX_GAP)
    slots = arrivals.groupBy("disaster_number", _time_slot("received_at")).agg(
        F.min("received_at").alias("burst_start"),
        F.max("received_at").alias("burst_end"),
        count("*").alias("updates"),
    )
    bounds = slots.groupBy("disaster_number").agg(
        F.min("burst_start").alias("first"), F.max("burst_end").alias("last")
    )
    is_within_gap = (col("burst_end") >= col("first") - gap) & (
        col("burst_start") <= col("last") + gap
    )
    candidates = (
        filter_by_keys(bursts, arrivals, "disaster_number")
        .join(bounds, "disaster_number")
        .filter(is_within_gap)
    )
    intervals = candidates.withColumn("replaces", col("burst_start")).unionByName(
        slots, allowMissingColumns=True
    )

    window = Window.partitionBy("disaster_number").orderBy("burst_start")
    latest_end = F.max("burst_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("opens", col("burst_start") - latest_end > gap)
        .withColumn("burst_no", count_if("opens").over(window))
        .groupBy("disaster_number", "burst_no")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("updates").alias("updates"),
            coalesce(F.sum("projects"), lit(0)).alias("projects"),
            collect_list("replaces").alias("replaces"),
            count("slot").alias("new_slots"),
        )
        .filter("new_slots > 0")
        .drop("burst_no", "new_slots")
    )


def _apply_batch(release: Release, arrivals: DataFrame) -> None:
    if not (arrival_count := arrivals.count()):
        return
    with staged(
        release.spark,
        compute_changed_bursts(release.read(UPDATE_BURSTS), arrivals),
        "bursts",
    ) as changed:
        project_keys = broadcast_if_small(
            arrivals.select(*PROJECT_KEY).distinct(), arrival_count
        )
        known_members = _read_candidate_members(release, changed).join(
            project_keys, list(PROJECT_KEY), "left_semi"
        )
        project_slots = known_members.withColumn("is_known", lit(True)).unionByName(
            arrivals.select(
                *PROJECT_KEY, _time_slot("received_at"), lit(False).alias("is_known")
            )
        )
        per_project = _join_to_bursts(project_slots, changed).groupBy(
            *BURST_KEY, "pw_number"
        )
        memberships = per_project.agg(
            F.min("slot").alias("slot"), F.max("is_known").alias("is_known")
        )

        with staged(
            release.spark, memberships.filter("NOT is_known"), "members"
        ) as new_members:
            release.append(BURST_MEMBERS, new_members)
            updated = changed.join(
                new_members.groupBy(*BURST_KEY).count(), list(BURST_KEY), "left"
            )
            updated = updated.withColumn(
                "projects", col("projects") + coalesce("count", lit(0))
            )
            if not (merged := changed.filter(size("replaces") > 1)).isEmpty():
                members = _join_to_bursts(
                    _read_candidate_members(release, merged), merged
                )
                recounts = members.groupBy(*BURST_KEY).agg(
                    count_distinct("pw_number").alias("recount")
                )
                updated = updated.join(recounts, list(BURST_KEY), "left")
                updated = updated.withColumn(
                    "projects", coalesce("recount", "projects")
                )
            # Each arrival affects at most two existing bursts: the previous one and the next one.
            replaced_keys = changed.select(
                "disaster_number", explode("replaces").alias("burst_start")
            )
            replace_rows_by_key(
                release,
                UPDATE_BURSTS,
                broadcast_if_small(replaced_keys, 2 * arrival_count),
                updated,
            )


def _read_candidate_members(release: Release, bursts: DataFrame) -> DataFrame:
    """Read the members that may belong to the bursts. Both filters are pushed down to the scan."""
    first_slot = bursts.agg(F.min(_time_slot("burst_start"))).first()[0]
    return filter_by_keys(
        release.read(BURST_MEMBERS), bursts, "disaster_number"
    ).filter(col("slot") >= first_slot)


def _join_to_bursts(df: DataFrame, bursts: DataFrame) -> DataFrame:
    """Inner join each row to the burst that covers its slot, adding ``burst_start``."""
    slots = bursts.select(
        *BURST_KEY,
        explode(sequence(_time_slot("burst_start"), _time_slot("burst_end"))).alias(
            "slot"
        ),
    )
    return df.join(broadcast_if_small(slots, slots.count()), _SLOT_KEY)


def _time_slot(column: str) -> Column:
    return call_function(
        "div", col(column) - time_literal(datetime.min), duration_literal(MAX_GAP)
    ).alias("slot")
