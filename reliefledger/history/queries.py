"""Built-in change history queries that run on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reliefledger.history import changes, timeline
from reliefledger.history.funding_bridge import build_funding_bridge
from reliefledger.plans.bootstrap import create_scratch_warehouse
from reliefledger.sources.landed import PROJECT_UPDATES, STORED_PROJECTS, read_table


def fingerprint_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each update's content to detect duplicate deliveries."""
    return changes.fingerprint_updates(read_table(spark, data_dir, PROJECT_UPDATES))


def audit_source_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per load date, that the source hash changes if and only if the record's content changes."""
    return changes.check_hash_reliability(*_read_projects_and_updates(spark, data_dir))


def project_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the net inserts and updates, with the names of the changed columns."""
    return changes.compute_net_changes(*_read_projects_and_updates(spark, data_dir))


def explain_funding_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down funding changes per disaster and state into new projects, transfers, repricing and null amounts."""
    return build_funding_bridge(*_read_projects_and_updates(spark, data_dir))


def stale_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find projects where the last-arriving update would overwrite a newer revision."""
    return changes.find_stale_overwrites(*_read_projects_and_updates(spark, data_dir))


def daily_merge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count submitted, inserted, changed and unchanged rows per load date."""
    return timeline.compute_daily_merge_stats(
        *_read_projects_and_updates(spark, data_dir)
    )


def project_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 version for each change to a project's amount, status or state."""
    return timeline.rebuild_history(
        create_scratch_warehouse(spark, data_dir),
        read_table(spark, data_dir, PROJECT_UPDATES),
    )


def daily_funding_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each state's project count and funding as of the end of each load date."""
    return timeline.compute_daily_funding(*_read_projects_and_updates(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions and sum the associated changes in project amount."""
    return timeline.compute_status_transitions(
        *_read_projects_and_updates(spark, data_dir)
    )


def _read_projects_and_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, STORED_PROJECTS), read_table(
        spark, data_dir, PROJECT_UPDATES
    )
