"""Analyses of each project's timeline: its stored row followed by its updates in update_id order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    sort_array,
    struct,
)

from reliefledger.frames import row_count
from reliefledger.functions.money import zero_if_null, safe_divide, sum_or_zero
from reliefledger.operators.merge import filter_matching_rows
from reliefledger.operators.ordered import SlicedWindow
from reliefledger.operators.ranking import last_per_key
from reliefledger.schemas import MONEY_TOTAL, PROJECT_KEY, PROJECTS, RECORD
from reliefledger.storage.warehouse import Warehouse

PROJECT_HISTORY = "project_history"

VALUE_COLUMNS = [name for name in RECORD.columns if name not in PROJECT_KEY]
# A change to any of these columns creates a new version of the project.
VERSIONED_COLUMNS = ("project_amount", "project_status", "state_abbreviation")


def build_timeline(
    projects: DataFrame, updates: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union the stored rows with the deduplicated updates, nesting ``columns`` in a ``record`` struct.

    Stored rows have a null update_id, which sorts first. ``copies`` is the number of times an update was delivered.
    """
    deduped = updates.groupBy(*PROJECT_KEY, "update_id", "received_at", *columns).agg(
        count("*").alias("copies")
    )
    combined = deduped.unionByName(
        projects.select(*PROJECT_KEY, *columns), allowMissingColumns=True
    )
    return combined.select(
        *PROJECT_KEY,
        "update_id",
        "received_at",
        "copies",
        struct(*columns).alias("record"),
    )


def timeline_window(updates: DataFrame) -> SlicedWindow:
    """Return a skew-aware timeline window that splits projects with too many updates for one task."""
    return SlicedWindow.fit(updates, PROJECT_KEY, ["update_id"])


def with_previous_record(
    projects: DataFrame, updates: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the timeline's updates, each with its project's ``previous`` record (null if there is none)."""
    records = build_timeline(
        filter_matching_rows(projects, updates, PROJECT_KEY), updates, columns
    )
    return (
        timeline_window(updates)
        .apply(records, before={"previous": col("record")})
        .filter(isnotnull("update_id"))
    )


def build_scd2_versions(
    projects: DataFrame, updates: DataFrame, columns: Sequence[str] = VERSIONED_COLUMNS
) -> DataFrame:
    """Build a Type 2 slowly changing dimension with a new project version for each change to ``columns``."""
    window = timeline_window(updates)
    records = window.apply(
        build_timeline(projects, updates, columns), before={"previous": col("record")}
    )
    changed_records = records.filter("record IS DISTINCT FROM previous")
    versions = window.apply(
        changed_records,
        sums={"version_no": lit(1)},
        after={"valid_to": col("received_at")},
    )
    return versions.select(
        *PROJECT_KEY,
        col("version_no").cast("int"),
        "record.*",
        col("received_at").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def rebuild_history(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Overwrite the history table with versions built from the project table and the updates, and return it."""
    with warehouse.release() as release:
        release.replace(
            PROJECT_HISTORY, build_scd2_versions(release.read(PROJECTS), updates)
        )
    return release.read(PROJECT_HISTORY)


def compute_daily_merge_stats(projects: DataFrame, updates: DataFrame) -> DataFrame:
    """Count duplicate, inserted, changed and unchanged rows per load date, along with the table's row count."""
    records = with_previous_record(projects, updates, VALUE_COLUMNS)
    is_unchanged = col("record") == col("previous")
    stats = records.groupBy(col("received_at").cast("date").alias("load_date")).agg(
        F.sum("copies").alias("submitted"),
        F.sum(col("copies") - 1).alias("repeated"),
        count_if(isnull("previous")).alias("inserted"),
        count_if(~is_unchanged).alias("changed"),
        count_if(is_unchanged).alias("unchanged"),
    )
    # The unpartitioned window is safe because its input has only one row per day.
    return stats.withColumn(
        "table_rows",
        row_count(projects) + F.sum("inserted").over(Window.orderBy("load_date")),
    )


def compute_status_transitions(projects: DataFrame, updates: DataFrame) -> DataFrame:
    """Count transitions between each pair of statuses and sum the associated changes in project amount.

    Records with a null status are skipped, so they neither create nor mask a transition.
    """
    has_status = isnotnull("project_status")
    records = with_previous_record(
        projects.filter(has_status),
        updates.filter(has_status),
        ["project_status", "project_amount"],
    )
    old_status = col("previous.project_status")
    new_status = col("record.project_status")
    per_project = (
        records.filter(old_status != new_status)
        .groupBy(
            *PROJECT_KEY, old_status.alias("from_status"), new_status.alias("to_status")
        )
        .agg(
            count("*").alias("transitions"),
            F.sum(col("record.project_amount") - col("previous.project_amount")).alias(
                "amount_change"
            ),
        )
    )
    totals = per_project.groupBy("from_status", "to_status").agg(
        F.sum("transitions").alias("transitions"),
        count("*").alias("projects"),
        sum_or_zero("amount_change").alias("amount_change"),
    )
    share = safe_divide(
        col("transitions"), F.sum("transitions").over(Window.partitionBy("from_status"))
    )
    return totals.select(
        "from_status",
        "to_status",
        "transitions",
        "projects",
        share.alias("share"),
        "amount_change",
    )


def compute_daily_funding(projects: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each state's project count and funding as of the end of each load date.

    Uses running totals of daily per-state deltas instead of rebuilding a snapshot for each day.
    Each window partition has at most one row per day, so its size is bounded by the number of days.
    """
    movements = _daily_movements(projects, updates)
    state_window = Window.partitionBy("state_abbreviation").orderBy(
        asc_nulls_first("day")
    )
    balances = movements.select(
        "state_abbreviation",
        "day",
        lead("day").over(state_window).alias("next_day"),
        F.sum("projects").over(state_window).alias("projects"),
        F.sum("funding").over(state_window).cast(MONEY_TOTAL).alias("funding"),
    )
    load_days = updates.agg(
        sort_array(collect_set(col("received_at").cast("date")))
    ).scalar()
    # Forward-fill each balance until the state's next movement. The opening balance applies from the first load date.
    start = coalesce(array_position("load_days", col("day")), lit(1))
    end = coalesce(
        array_position("load_days", col("next_day")), array_size("load_days") + 1
    )
    effective_dates = F.slice("load_days", start.cast("int"), (end - start).cast("int"))
    return (
        balances.filter("projects > 0")
        .withColumn("load_days", load_days)
        .select(
            explode(effective_dates).alias("as_of_date"),
            "state_abbreviation",
            "projects",
            "funding",
        )
    )


def _daily_movements(projects: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the net change in project count and funding per state and day. Stored rows have a null ``day``."""
    state_amount = struct(
        "state_abbreviation", zero_if_null("project_amount").alias("amount")
    ).alias("standing")
    dated = updates.select(
        *PROJECT_KEY,
        state_amount,
        "update_id",
        col("received_at").cast("date").alias("day"),
    )
    latest_per_day = last_per_key(dated, [*PROJECT_KEY, "day"], ["update_id"])
    records = latest_per_day.unionByName(
        projects.select(*PROJECT_KEY, state_amount), allowMissingColumns=True
    )

    prior_days_window = (
        Window.partitionBy(*PROJECT_KEY)
        .orderBy(asc_nulls_first("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_previous = records.withColumn(
        "holder", F.max(struct("update_id", "standing")).over(prior_days_window)
    )
    # Drop out-of-order updates: one received after an update with a higher id never takes effect.
    effective = with_previous.filter(
        coalesce(col("update_id") > col("holder.update_id"), lit(True))
    )

    addition = struct(lit(1).alias("sign"), "standing")
    retraction = struct(lit(-1).alias("sign"), col("holder.standing").alias("standing"))
    return (
        effective.select("day", inline(array(addition, retraction)))
        .filter(isnotnull("standing"))
        .groupBy("day", "standing.state_abbreviation")
        .agg(
            F.sum("sign").alias("projects"),
            F.sum(col("sign") * col("standing.amount")).alias("funding"),
        )
    )
