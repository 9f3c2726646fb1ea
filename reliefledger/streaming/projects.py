"""Streaming jobs that upsert into project tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, struct, when

from reliefledger.operators.conform import add_null_audit_columns
from reliefledger.operators.constraints import violated_rules
from reliefledger.operators.ranking import last_per_key
from reliefledger.operators.skew import repartition_small_scan
from reliefledger.plans.loads import Batch, upsert_batch
from reliefledger.plans.records import clean_and_validate, load_rules
from reliefledger.schemas import BIGINT, INT, PROJECT_KEY, PROJECTS, RECORD, Field
from reliefledger.sources.envelopes import parse_pages, explode_pages
from reliefledger.storage.scratch import staged
from reliefledger.storage.warehouse import Release, Warehouse
from reliefledger.streaming.live_table import LiveTable
from reliefledger.streaming.runner import StreamJob

QUARANTINED_PAGES = "quarantined_pages"
QUARANTINED_PAGE_RECORDS = "quarantined_page_records"


def _make_latest_record_table(
    name: str, fields: Sequence[Field], order_fields: Sequence[Field]
) -> LiveTable:
    """Define a project table that stores ``order_fields``, so an out-of-order record cannot overwrite a newer one."""
    table = replace(PROJECTS, name=name, fields=(*fields, *order_fields))
    return LiveTable(
        table,
        lambda df: last_per_key(
            df, PROJECT_KEY, [field.name for field in order_fields]
        ),
    )


_LAST_UPDATE_ID = Field("last_update_id", BIGINT)

LIVE_PROJECTS = _make_latest_record_table(
    "live_projects", PROJECTS.fields, [_LAST_UPDATE_ID]
)
PAGED_PROJECTS = _make_latest_record_table(
    "paged_projects", RECORD.fields, [Field("page_id", BIGINT), Field("position", INT)]
)


def upsert_updates(
    warehouse: Warehouse, updates: DataFrame, target: LiveTable = LIVE_PROJECTS
) -> StreamJob:
    """Upsert typed updates into a live copy of the project table. The highest update_id wins, in any arrival order."""
    if not warehouse.snapshot().has(target.table):
        with warehouse.release() as release:
            release.branch(target.table, PROJECTS)
    source_df = add_null_audit_columns(updates).withColumnRenamed(
        "update_id", _LAST_UPDATE_ID.name
    )
    return StreamJob(
        warehouse,
        "upsert_updates",
        source_df.select(*target.table.columns),
        target.apply,
    )


def promote_live_projects(
    warehouse: Warehouse, live_table: LiveTable = LIVE_PROJECTS
) -> None:
    """Upsert the rows written by the stream into the project table, preserving projects from other loads."""
    with warehouse.release() as release:
        streamed_df = release.read(live_table.table).filter(
            isnotnull(_LAST_UPDATE_ID.name)
        )
        upsert_batch(release, Batch.inspect(streamed_df, [_LAST_UPDATE_ID.name]))


def ingest_pages(
    warehouse: Warehouse, pages: DataFrame, target: LiveTable = PAGED_PROJECTS
) -> StreamJob:
    """Clean and upsert records from incoming pages, keeping the latest by page_id, then array position.

    Pages can arrive out of order, so unlike in the batch load each is processed independently: bad pages
    and invalid records are quarantined without stopping the load, and missing fields are always treated as null.
    """

    def apply_batch(release: Release, batch_df: DataFrame) -> None:
        with staged(
            release.spark,
            _validate_page_records(repartition_small_scan(batch_df)),
            "page-records",
        ) as staged_df:
            bad_pages_df = staged_df.filter(isnotnull("problem")).select(
                "bad_page.*", "problem"
            )
            records_df = staged_df.filter(isnotnull("position"))
            invalid_df = records_df.filter("NOT is_valid").select(
                "page_id", "position", "rejected.*"
            )
            release.append(QUARANTINED_PAGES, bad_pages_df)
            release.append(QUARANTINED_PAGE_RECORDS, invalid_df)
            target.apply(release, records_df.filter("is_valid"))

    warehouse.create_missing(target.table)
    return StreamJob(warehouse, "ingest_pages", pages, apply_batch)


def _validate_page_records(pages: DataFrame) -> DataFrame:
    """Return cleaned, validated records plus a row per empty page. Raw text is kept only for quarantined rows."""
    parsed_df = parse_pages(pages).withColumn(
        "bad_page", when(isnotnull("problem"), struct(*pages.columns))
    )
    exploded_df = explode_pages(
        parsed_df.select("page_id", "problem", "bad_page", "records")
    )
    cleaned_df = clean_and_validate(
        exploded_df.withColumn("raw", struct(*RECORD.columns))
    )
    rejected_record = when(
        ~col("is_valid"), col("raw").withField("reasons", violated_rules(load_rules()))
    )
    return cleaned_df.withColumn("rejected", rejected_record).drop("raw")
