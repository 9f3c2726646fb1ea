"""Trace each fetch run's pagination from offset 0 to its end offset.

A run is read at offsets 0, 100, 200 and so on. It ends at the first missing or failed page, which
yields no records, or after the first page with fewer than 100 records. The end offset is the minimum
offset with a stop reason, so it is computed by aggregation and no run has to fit in a single task.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    try_add,
    when,
)

from reliefledger.operators.skew import (
    HotKeys,
    broadcast_if_small,
    with_group_aggregates,
)
from reliefledger.schemas import RECORD
from reliefledger.sources.envelopes import (
    PAGE_SIZE,
    count_page_records,
    parse_pages,
    explode_pages,
)
from reliefledger.storage.scratch import materialize

log = logging.getLogger(__name__)

# Stop reasons indicating that the run reached the end of the feed.
NORMAL_STOP_REASONS = ("empty", "short")


@dataclass(frozen=True)
class RunCoverage:
    """Pagination results: the number of records read and the number of incomplete runs per stop reason.

    ``pages`` holds the summaries of the pages that are read. ``exceptions`` lists each offset with a skipped
    page, along with the ID of the page read at that offset, if any.
    """

    records: int
    stopped_runs: dict[str, int]
    pages: DataFrame
    exceptions: DataFrame

    def keep_read(self, df: DataFrame) -> DataFrame:
        """Filter out rows from skipped pages. Avoids a shuffle when ``exceptions`` is small, as in a healthy feed."""
        is_skipped = expr(
            "run_id = _run_id AND page_offset = _offset AND page_id IS DISTINCT FROM _read_page_id"
        )
        return df.join(self.exceptions, is_skipped, "left_anti")


def trace_pagination(
    summaries: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per run and offset, indicating whether the page is read and whether pagination ends there.

    ``summaries`` has one row per page: page_id, run_id, page_offset, problem, record_count and any ``extra_columns``
    to pass through. It is materialized to avoid recomputation. If an offset was fetched more than once, such as in
    a resumed run, the latest page is used.
    """
    page_columns = ["page_id", "problem", "record_count", *extra_columns]
    summaries = materialize(
        summaries.select("run_id", "page_offset", *page_columns), "page-summaries"
    )
    offset = col("page_offset")
    # Also emit the next offset and offset 0 for each page, to detect missing pages.
    expected_offsets = array_distinct(
        array(offset, try_add(offset, lit(PAGE_SIZE)), lit(0))
    )
    is_fetched_offset = col("offset") == offset
    offsets = (
        summaries.withColumn("offset", explode(expected_offsets))
        .groupBy("run_id", "offset")
        .agg(
            F.max(when(is_fetched_offset, struct(*page_columns))).alias("page"),
            count_if(is_fetched_offset).alias("fetches"),
        )
        .select("run_id", col("offset").alias("page_offset"), "fetches", "page.*")
    )
    stop_reason = (
        when(isnull("page_id"), "missing")
        .when(isnotnull("problem"), col("problem"))
        .when(col("record_count") == 0, "empty")
        .when(col("record_count") < PAGE_SIZE, "short")
    )
    is_valid_offset = (offset >= 0) & (offset % PAGE_SIZE == 0)
    end_offset = F.min(when(is_valid_offset & isnotnull(stop_reason), offset))
    with_end_offset = with_group_aggregates(
        offsets,
        ["run_id"],
        {"end_offset": end_offset},
        HotKeys.find(summaries, ["run_id"]),
    )

    end_reason = when(offset == col("end_offset"), stop_reason)
    is_read = (is_valid_offset & (offset < col("end_offset"))) | end_reason.eqNullSafe(
        "short"
    )
    return with_end_offset.withColumns(
        {"end_reason": end_reason, "is_read": is_read}
    ).drop("end_offset")


def compute_run_coverage(
    summaries: DataFrame, extra_columns: Sequence[str] = ()
) -> RunCoverage:
    """Compute coverage from a single pagination trace, and log a warning if any runs stopped early."""
    has_skipped_page = expr("fetches > 1 OR (record_count > 0 AND NOT is_read)")
    trace = materialize(trace_pagination(summaries, extra_columns), "walk")
    reason_stats = (
        trace.groupBy("end_reason")
        .agg(
            count("*").alias("runs"),
            F.sum(when(col("is_read"), col("record_count")).otherwise(0)).alias(
                "records"
            ),
            count_if(has_skipped_page).alias("exceptions"),
        )
        .collect()
    )
    stopped_runs = {
        row.end_reason: row.runs
        for row in reason_stats
        if row.end_reason not in (None, *NORMAL_STOP_REASONS)
    }
    if stopped_runs:
        log.warning(
            "Fetch runs that stopped early, by reason: %s",
            dict(sorted(stopped_runs.items())),
        )
    exceptions = trace.filter(has_skipped_page).selectExpr(
        "run_id AS _run_id",
        "page_offset AS _offset",
        "IF(is_read, page_id, NULL) AS _read_page_id",
    )
    exceptions = broadcast_if_small(
        exceptions, sum(row.exceptions for row in reason_stats)
    )
    return RunCoverage(
        sum(row.records for row in reason_stats),
        stopped_runs,
        trace.filter("is_read"),
        exceptions,
    )


def audit_runs(pages: DataFrame) -> DataFrame:
    """Return one row per run with its page and record counts, stop reason and, if incomplete, resume offset."""
    is_read = col("is_read")
    runs = (
        trace_pagination(count_page_records(pages))
        .groupBy("run_id")
        .agg(
            F.sum("fetches").alias("pages_fetched"),
            count_if(is_read).alias("pages_read"),
            F.sum(when(is_read, col("record_count")).otherwise(0)).alias(
                "records_read"
            ),
            F.max("end_reason").alias("end_reason"),
            F.max(when(isnotnull("end_reason"), col("page_offset"))).alias(
                "end_offset"
            ),
        )
    )
    is_complete = col("end_reason").isin(*NORMAL_STOP_REASONS)
    resume_offset = when(~is_complete, col("end_offset"))
    return runs.withColumns(
        {"is_complete": is_complete, "resume_offset": resume_offset}
    ).drop("end_offset")


def read_reachable_records(pages: DataFrame) -> DataFrame:
    """Return the records reachable by pagination as raw strings, with their page position and feed offset.

    Each body is parsed once. Pagination tracing then reads only the first row of each page and no record fields.
    """
    parsed_pages = parse_pages(pages).select(
        "page_id", "run_id", "page_offset", "problem", "record_count", "records"
    )
    page_records = materialize(explode_pages(parsed_pages), "page-records")
    coverage = compute_run_coverage(
        page_records.filter("position IS NULL OR position = 0")
    )
    records = coverage.keep_read(page_records).filter(isnotnull("position"))
    feed_offset = col("page_offset") + col("position")
    return records.select(
        "page_id",
        "position",
        "run_id",
        feed_offset.alias("feed_offset"),
        *RECORD.columns,
    )
