"""Reliability metrics for job runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, when

from reliefledger.functions.dates import seconds_between
from reliefledger.operators.ordered import SlicedWindow
from reliefledger.plans.control import COMPLETED, FAILED, filter_finished_runs


def find_failure_streaks(run_log: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive failed runs of a process, with its time to recovery.

    Failures are grouped by the next successful run. Entries are ordered by entry_id, so clock skew can
    produce a negative outage duration. An ongoing outage has a null duration.
    """
    runs = filter_finished_runs(run_log)
    success = when(col("outcome") == COMPLETED, struct("entry_id", "ended_at"))
    streaks = (
        SlicedWindow.fit(runs, ["process_name"], ["entry_id"])
        .apply(runs, after={"recovery": success})
        .filter(col("outcome") == FAILED)
        .groupBy("process_name", "recovery")
        .agg(
            F.min("entry_id").alias("first_entry_id"),
            min_by("ended_at", "entry_id").alias("failed_at"),
            count("*").alias("failures"),
        )
    )
    recovered_at = col("recovery.ended_at")
    outage_columns = {
        "recovered_at": recovered_at,
        "outage_seconds": seconds_between(col("failed_at"), recovered_at),
    }
    return streaks.withColumns(outage_columns).drop("recovery")
