"""Consolidation of all three feeds into one project table, applying records in arrival order."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, lit

from reliefledger.plans.loads import Batch, landed_batch, page_batch, upsert_batch
from reliefledger.schemas import (
    ABSENT_FIELDS,
    BIGINT,
    PROJECTS,
    RECORD,
    TEXT,
    TIMESTAMP,
    Field,
)
from reliefledger.sources.landed import FEED_PAGES, FEED_RECORDS, PROJECT_UPDATES
from reliefledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

CONSOLIDATED_PROJECTS = replace(
    PROJECTS,
    name="consolidated_projects",
    fields=(
        *PROJECTS.fields,
        Field("last_feed", TEXT),
        Field("last_arrived_at", TIMESTAMP),
    ),
)

_ARRIVAL_ORDER = ("last_arrived_at", "feed_rank", "number", "position")


@dataclass(frozen=True)
class ConsolidationResult:
    """Counts of records applied per feed, runs stopped early by reason, newly quarantined records and table rows."""

    submitted: dict[str, int]
    stopped_runs: dict[str, int]
    quarantined: int
    table_rows: int


def consolidate(
    warehouse: Warehouse,
    pages_df: DataFrame,
    landed_df: DataFrame,
    updates_df: DataFrame,
) -> ConsolidationResult:
    """Write ``CONSOLIDATED_PROJECTS``: the project table with all three feeds upserted and no rows deleted.

    Each feed is cleaned, validated and reported on as in its standalone load. Records are applied by arrival time,
    with ties broken by feed (pages, then landed records, then updates) and then by each feed's own order. A field
    omitted from a page or file keeps the latest value supplied by any feed. ``last_feed`` and ``last_arrived_at``
    describe a project's latest feed record, and are null if it has none.
    """
    updates_batch = Batch.inspect(updates_df, ["update_id"])
    with (
        warehouse.release() as release,
        page_batch(release, pages_df) as (pages_batch, stopped_runs, _),
        landed_batch(release, landed_df) as (records_batch, quarantined, _),
    ):
        feed_batches = {
            FEED_PAGES.name: pages_batch,
            FEED_RECORDS.name: records_batch,
            PROJECT_UPDATES.name: updates_batch,
        }
        normalized_batches = [
            _normalize_batch(batch, name, rank)
            for rank, (name, batch) in enumerate(feed_batches.items())
        ]
        combined_batch = Batch(
            reduce(DataFrame.union, (batch.records for batch in normalized_batches)),
            _ARRIVAL_ORDER,
            sum(batch.count for batch in normalized_batches),
            sorted(
                {
                    name
                    for batch in normalized_batches
                    for name in batch.sometimes_absent
                }
            ),
        )
        release.branch(CONSOLIDATED_PROJECTS, PROJECTS)
        table_rows = upsert_batch(release, combined_batch, CONSOLIDATED_PROJECTS)
    submitted = {name: batch.count for name, batch in feed_batches.items()}
    log.info(
        "Submitted per feed: %s; set aside: %d; the table has %d rows",
        submitted,
        quarantined,
        table_rows,
    )
    return ConsolidationResult(submitted, stopped_runs, quarantined, table_rows)


def _normalize_batch(batch: Batch, feed_name: str, feed_rank: int) -> Batch:
    """Conform a batch to all 25 fields plus the ``_ARRIVAL_ORDER`` columns, marking missing columns absent on every record."""
    columns = batch.records.columns
    missing_cols = [name for name in RECORD.columns if name not in columns]
    absent_fields = (
        coalesce(ABSENT_FIELDS, array()) if ABSENT_FIELDS in columns else array()
    )
    is_paged = feed_name == FEED_PAGES.name
    records = batch.records.select(
        *(
            (lit(None) if f.name in missing_cols else col(f.name))
            .cast(f.type)
            .alias(f.name)
            for f in RECORD.fields
        ),
        concat(absent_fields, lit(missing_cols))
        .cast("array<string>")
        .alias(ABSENT_FIELDS),
        lit(feed_name).alias("last_feed"),
        col("fetched_at" if is_paged else "received_at").alias("last_arrived_at"),
        lit(feed_rank).alias("feed_rank"),
        col(batch.order[0]).cast(BIGINT).alias("number"),
        (col("position") if is_paged else lit(0)).alias("position"),
    )
    return Batch(
        records, _ARRIVAL_ORDER, batch.count, [*batch.sometimes_absent, *missing_cols]
    )
