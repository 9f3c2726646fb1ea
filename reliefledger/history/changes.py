"""Duplicate and change detection within a batch of updates and against the project table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from reliefledger.functions.fingerprint import row_fingerprint
from reliefledger.history.timeline import VALUE_COLUMNS, with_previous_record
from reliefledger.operators.merge import filter_matching_rows
from reliefledger.operators.ranking import last_per_key
from reliefledger.operators.skew import HotKeys, with_group_aggregates
from reliefledger.schemas import BIGINT, PROJECT_KEY, RECORD


def fingerprint_updates(updates: DataFrame) -> DataFrame:
    """Return each update's content fingerprint, with the first update id and update count for that fingerprint.

    The fingerprint covers all 25 fields, so duplicates are detected without relying on the source hash.
    """
    fingerprints = updates.select(
        "update_id", *PROJECT_KEY, row_fingerprint(RECORD.columns).alias("fingerprint")
    )
    aggregates = {"first_update_id": F.min("update_id"), "deliveries": count("*")}
    # Identical content implies the same project key, so hot keys can be found without computing fingerprints.
    hot_keys = HotKeys.find(updates, PROJECT_KEY)
    return with_group_aggregates(
        fingerprints.distinct(), [*PROJECT_KEY, "fingerprint"], aggregates, hot_keys
    )


def check_hash_reliability(projects: DataFrame, updates: DataFrame) -> DataFrame:
    """Report, per load date, how reliably the source hash distinguishes changed records from redeliveries.

    Each distinct update is compared with its project's previous record, excluding the hash and revision time.
    ``missed_changes`` have different content but the same hash, so hash-based change detection would drop them.
    ``empty_revisions`` have the same content but a different hash. ``unhashed`` have a null hash on either side.
    """
    records = with_previous_record(
        projects, updates, [name for name in VALUE_COLUMNS if name != "last_refresh"]
    )
    same_hash = col("record.hash_value") == col("previous.hash_value")
    same_content = col("record").dropFields("hash_value") == col("previous").dropFields(
        "hash_value"
    )
    return (
        records.filter(isnotnull("previous"))
        .groupBy(col("received_at").cast("date").alias("load_date"))
        .agg(
            count("*").alias("compared"),
            count_if(same_hash == same_content).alias("hash_agrees"),
            count_if(same_hash & ~same_content).alias("missed_changes"),
            count_if(~same_hash & same_content).alias("empty_revisions"),
            count_if(same_hash.isNull()).alias("unhashed"),
        )
    )


def compute_net_changes(projects: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the projects that the merge would insert or update, with the names of the changed columns."""
    latest = last_per_key(updates, PROJECT_KEY, ["update_id"]).alias("new")
    stored = (
        filter_matching_rows(projects, updates, PROJECT_KEY)
        .withColumn("is_stored", lit(True))
        .alias("old")
    )
    changed_columns = [
        expr(f"IF(old.{name} <=> new.{name}, NULL, '{name}')")
        for name in sorted(VALUE_COLUMNS)
    ]
    changes = latest.join(stored, list(PROJECT_KEY), "left").select(
        *PROJECT_KEY,
        when(col("is_stored"), "update").otherwise("insert").alias("change_type"),
        when(col("is_stored"), concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        col("old.project_amount").alias("old_amount"),
        col("new.project_amount").alias("new_amount"),
    )
    return changes.filter("changed_columns IS DISTINCT FROM ''")


def find_stale_overwrites(projects: DataFrame, updates: DataFrame) -> DataFrame:
    """Return projects whose last-arriving update is an older revision than one already seen.

    If the newest revision is the stored row, its update id is null.
    """
    revision = struct("last_refresh", "update_id", "project_amount")
    candidates = updates.groupBy(*PROJECT_KEY).agg(
        max_by(revision, "update_id").alias("winner"), F.max(revision).alias("newest")
    )
    stored = filter_matching_rows(projects, updates, PROJECT_KEY).withColumn(
        "update_id", lit(None).cast(BIGINT)
    )
    return (
        candidates.join(
            stored.select(*PROJECT_KEY, revision.alias("stored")),
            list(PROJECT_KEY),
            "left",
        )
        .withColumn("newest", greatest("newest", "stored"))
        .filter("winner.last_refresh < newest.last_refresh")
        .selectExpr(
            *PROJECT_KEY,
            "winner.update_id AS winner_update_id",
            "winner.last_refresh AS winner_refresh",
            "winner.project_amount AS winner_amount",
            "newest.update_id AS newest_update_id",
            "newest.last_refresh AS newest_refresh",
            "newest.project_amount AS newest_amount",
        )
    )
