"""Load the project table from raw pages, landed text records or typed updates.

Each load is published atomically as one release, so readers never see a partial load. Loads are
idempotent and never delete rows.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    isnotnull,
    lit,
    map_filter,
    map_from_arrays,
    map_values,
    struct,
    transform,
    when,
)

from reliefledger.operators.conform import (
    apply_defaults,
    add_null_audit_columns,
    column_defaults,
    cluster_and_sort,
)
from reliefledger.operators.constraints import (
    violated_rules,
    enforce_write_constraints,
    null_rules,
    require_columns,
    require_no_violations,
    write_constraints,
)
from reliefledger.operators.merge import find_rows_to_insert, is_large_batch, upsert
from reliefledger.plans.records import clean_and_validate, load_rules, to_stored_columns
from reliefledger.schemas import (
    ABSENT_FIELDS,
    PROJECT_KEY,
    PROJECTS,
    RECORD,
    STORED_NAMES,
    TEXT,
    Field,
    Table,
)
from reliefledger.session import (
    CLEANING_SETTINGS,
    LARGE_MERGE_SETTINGS,
    filled_settings,
)
from reliefledger.sources.envelopes import (
    distinct_field_names,
    parse_pages,
    explode_pages,
)
from reliefledger.sources.page_runs import compute_run_coverage
from reliefledger.storage.scratch import materialize, staged
from reliefledger.storage.warehouse import Release, Warehouse

log = logging.getLogger(__name__)

QUARANTINED_RECORDS = "quarantined_records"

# Unknown fields found in the pages of the latest load, sorted by name.
SKIPPED_FIELDS = Table(
    "skipped_fields", (Field("field_name", TEXT),), key=("field_name",)
)


@dataclass(frozen=True)
class PageLoadResult:
    """Counts of applied records (including duplicates), stopped runs by reason, skipped fields and table rows."""

    submitted: int
    stopped_runs: dict[str, int]
    skipped_fields: int
    table_rows: int


@dataclass(frozen=True)
class RecordLoadResult:
    """Newly quarantined record count, skipped column names and table row count."""

    quarantined: int
    skipped_fields: list[str]
    table_rows: int


@dataclass(frozen=True)
class UpdateLoadResult:
    """Submitted row count (including duplicates) and table row count."""

    submitted: int
    table_rows: int


@dataclass(frozen=True)
class Batch:
    """Valid records with their arrival-order columns, row count and the fields missing from some records."""

    records: DataFrame
    order: Sequence[str]
    count: int | None = None
    sometimes_absent: Sequence[str] = ()

    @classmethod
    def inspect(cls, records: DataFrame, order: Sequence[str]) -> Batch:
        """Count and validate the records in one pass, raising an error if a key is missing or null."""
        require_columns(records, [*PROJECT_KEY, *order])
        rules = null_rules(RECORD)
        columns = records.columns if ABSENT_FIELDS in records.columns else []
        stats = records.agg(
            F.count("*").alias("rows"),
            array(
                *(
                    F.max(when(array_contains(ABSENT_FIELDS, name), name))
                    for name in columns
                )
            ).alias("absent"),
            *(count_if(is_violated).alias(rule) for rule, is_violated in rules.items()),
        ).first()
        require_no_violations({rule: stats[rule] for rule in rules})
        return cls(records, order, stats.rows, [name for name in stats.absent if name])

    def merge_into(
        self,
        projects: DataFrame,
        table: Table = PROJECTS,
        defaults: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Return ``projects`` with this batch upserted. Fields missing from a record keep their previous value.

        Audit timestamps are set to null on merged rows, unless ``defaults`` is given for the omitted columns
        of new rows. All shuffled rows are re-clustered and sorted to match the table layout.
        """
        return upsert(
            projects,
            add_null_audit_columns(self.records) if defaults is None else self.records,
            PROJECT_KEY,
            self.order,
            supplied_when=_field_presence_conditions(self.sometimes_absent),
            defaults=defaults,
            change_count=self.count,
            arrange=lambda df: cluster_and_sort(df, table),
        )


def load_pages(warehouse: Warehouse, pages: DataFrame) -> PageLoadResult:
    """Load the pages covered by each fetch run, ordered by page_id and then array position.

    Pages load atomically: one invalid record stops its run at that page, just as a bad page does.
    A field missing from every record on a page keeps its stored value. A field missing from only
    some of a page's records is null in those records.
    """
    with warehouse.release() as release, page_batch(release, pages) as (
        batch,
        stopped_runs,
        skipped_count,
    ):
        table_rows = upsert_batch(release, batch)
    log.info(
        "Loaded %d records from pages; the project table has %d rows",
        batch.count,
        table_rows,
    )
    return PageLoadResult(batch.count, stopped_runs, skipped_count, table_rows)


def load_landed(warehouse: Warehouse, landed: DataFrame) -> RecordLoadResult:
    """Load text records in ingest_seq order. Invalid records are quarantined unchanged, with rejection reasons.

    A field whose column is missing from ``landed`` or from a record's source file keeps its stored value.
    """
    with warehouse.release() as release, landed_batch(release, landed) as (
        batch,
        quarantined_count,
        skipped_fields,
    ):
        table_rows = upsert_batch(release, batch)
    log.info(
        "Set aside %d invalid records; the project table has %d rows",
        quarantined_count,
        table_rows,
    )
    return RecordLoadResult(quarantined_count, skipped_fields, table_rows)


def merge_updates(projects: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows ``load_updates`` would produce, without counting the updates or clustering the result."""
    presence_conditions = _field_presence_conditions(
        updates.columns if ABSENT_FIELDS in updates.columns else []
    )
    return upsert(
        projects,
        add_null_audit_columns(updates),
        PROJECT_KEY,
        ["update_id"],
        supplied_when=presence_conditions,
    )


def load_updates(warehouse: Warehouse, updates: DataFrame) -> UpdateLoadResult:
    """Upsert typed updates without cleaning them. Fields missing from an update's source file are left unchanged."""
    return _load_typed_updates(warehouse, updates)


def load_columns(
    warehouse: Warehouse, updates: DataFrame, columns: Sequence[str], run_time: datetime
) -> UpdateLoadResult:
    """Upsert only ``columns``. Other columns keep their values in existing rows and get table defaults in new rows."""
    selected_columns = {"update_id", ABSENT_FIELDS, *PROJECT_KEY, *columns}
    changes = updates.select(
        *(name for name in updates.columns if name in selected_columns)
    )
    return _load_typed_updates(warehouse, changes, column_defaults(PROJECTS, run_time))


def insert_new_projects(
    warehouse: Warehouse, updates: DataFrame, run_time: datetime
) -> DataFrame:
    """Append the first update for each project not already in the table, and return those updates."""
    require_columns(updates, ["update_id", *RECORD.columns])
    candidates = updates.select("update_id", *RECORD.columns)
    with warehouse.release() as release:
        new_rows = materialize(
            find_rows_to_insert(
                release.read(PROJECTS), candidates, PROJECT_KEY, ["update_id"]
            ),
            "added",
        )
        projects = cluster_and_sort(
            apply_defaults(new_rows, PROJECTS, run_time), PROJECTS
        )
        write_result = release.append(
            PROJECTS, projects, watch=write_constraints(PROJECTS)
        )
        enforce_write_constraints(PROJECTS, write_result.violations)
    log.info("Added %d projects", write_result.rows)
    return new_rows


def overwrite_projects(warehouse: Warehouse, projects: DataFrame | None = None) -> int:
    """Overwrite the project table and return its row count. If ``projects`` is None, re-cluster the existing rows."""
    with warehouse.release() as release:
        return write_projects(
            release,
            cluster_and_sort(
                release.read(PROJECTS) if projects is None else projects, PROJECTS
            ),
        )


def write_projects(
    release: Release, projects: DataFrame, table: Table = PROJECTS
) -> int:
    """Write a project table and return its row count. Null keys fail the release; length violations are reported."""
    write_result = release.replace(table, projects, watch=write_constraints(table))
    enforce_write_constraints(table, write_result.violations)
    return write_result.rows


def upsert_batch(
    release: Release,
    batch: Batch,
    table: Table = PROJECTS,
    defaults: Mapping[str, Column] | None = None,
) -> int:
    """Upsert the batch into a project table and return the table's row count."""
    with filled_settings(
        release.spark, LARGE_MERGE_SETTINGS if is_large_batch(batch.count) else {}
    ):
        return write_projects(
            release, batch.merge_into(release.read(table), table, defaults), table
        )


@contextmanager
def page_batch(
    release: Release, pages: DataFrame
) -> Iterator[tuple[Batch, dict[str, int], int]]:
    """Yield the batch of records covered by the fetch runs, stopped run counts by reason, and the unknown field count.

    Pages are parsed and cleaned once. One summary row per page is then used to compute run coverage,
    the counts and ``SKIPPED_FIELDS``, which is written as part of the release.
    """
    with _stage_cleaned_records(
        _extract_page_records(pages), "page-records"
    ) as records:
        coverage = compute_run_coverage(
            _summarize_pages(records), [ABSENT_FIELDS, "unknown_fields"]
        )
        # Map all unknown fields to null so that at most the 25 known names are collected to the driver.
        absent_or_unknown = concat(
            ABSENT_FIELDS, transform("unknown_fields", lambda _: lit(None))
        )
        field_names = {
            row[0]
            for row in coverage.pages.select(explode(absent_or_unknown))
            .distinct()
            .collect()
        }
        release.create(SKIPPED_FIELDS)
        skipped_count = (
            _report_skipped_fields(release, coverage.pages)
            if None in field_names
            else 0
        )
        covered_records = coverage.keep_read(records).filter(isnotnull("position"))
        yield Batch(
            covered_records,
            ["page_id", "position"],
            coverage.records,
            sorted(field_names - {None}),
        ), coverage.stopped_runs, skipped_count


@contextmanager
def landed_batch(
    release: Release, landed: DataFrame
) -> Iterator[tuple[Batch, int, list[str]]]:
    """Scan the input once and yield the valid batch, the newly quarantined record count and the unknown columns."""
    with_raw_record = landed.withColumn(
        "_landed", struct("*").dropFields(ABSENT_FIELDS)
    )
    records, skipped_fields = to_stored_columns(
        with_raw_record, ["ingest_seq", "received_at", "_landed"]
    )
    quarantine_record = col("_landed").withField(
        "reasons", violated_rules(load_rules(records.columns))
    )
    validated = clean_and_validate(records).withColumn(
        "_landed", when(~col("is_valid"), quarantine_record)
    )
    with _stage_cleaned_records(validated, "landed-records") as cleaned:
        invalid = cleaned.filter("NOT is_valid").select("_landed.*")
        if release.has(QUARANTINED_RECORDS):
            invalid = invalid.join(
                release.read(QUARANTINED_RECORDS), "ingest_seq", "left_anti"
            )
        quarantined_count = release.append(QUARANTINED_RECORDS, invalid).rows
        yield Batch.inspect(
            cleaned.filter("is_valid").drop("_landed"), ["ingest_seq"]
        ), quarantined_count, skipped_fields


@contextmanager
def _stage_cleaned_records(records: DataFrame, label: str) -> Iterator[DataFrame]:
    with ExitStack() as stack:
        with filled_settings(records.sparkSession, CLEANING_SETTINGS):
            staged_records = stack.enter_context(
                staged(records.sparkSession, records, label)
            )
        yield staged_records


def _field_presence_conditions(field_names: Sequence[str]) -> dict[str, Column]:
    return {
        name: ~array_contains(ABSENT_FIELDS, name).eqNullSafe(True)
        for name in field_names
    }


def _load_typed_updates(
    warehouse: Warehouse,
    updates: DataFrame,
    defaults: Mapping[str, Column] | None = None,
) -> UpdateLoadResult:
    batch = Batch.inspect(updates, ["update_id"])
    with warehouse.release() as release:
        table_rows = upsert_batch(release, batch, defaults=defaults)
    log.info(
        "Merged %d updates; the project table has %d rows", batch.count, table_rows
    )
    return UpdateLoadResult(batch.count, table_rows)


def _extract_page_records(pages: DataFrame) -> DataFrame:
    """Return cleaned records tagged with their page's absent fields. A page's first record lists its unknown fields."""
    column_mapping = map_from_arrays(
        lit(list(STORED_NAMES)), lit(list(STORED_NAMES.values()))
    )
    absent_fields = map_values(
        map_filter(
            column_mapping, lambda feed_name, _: ~array_contains("_named", feed_name)
        )
    )
    schema_drift_columns = absent_fields.alias(ABSENT_FIELDS), array_except(
        "_named", lit(list(STORED_NAMES))
    ).alias("unknown_fields")
    parsed_pages = parse_pages(pages).withColumn(
        "_named", distinct_field_names("records")
    )
    page_columns = [
        "page_id",
        "run_id",
        "page_offset",
        "fetched_at",
        "problem",
        "record_count",
        *schema_drift_columns,
    ]
    records = clean_and_validate(
        explode_pages(parsed_pages.select(*page_columns, "records"))
    )
    return records.withColumn(
        "unknown_fields", when(col("position") == 0, col("unknown_fields"))
    )


def _summarize_pages(records: DataFrame) -> DataFrame:
    """Return one summary row per page, flagging the whole page if any of its records is invalid."""
    problem = coalesce(
        "problem", when(isnotnull("position") & ~col("is_valid"), "invalid_record")
    )
    return (
        records.filter("position IS NULL OR position = 0 OR NOT is_valid")
        .groupBy("page_id", "run_id", "page_offset", "record_count")
        .agg(
            F.max(problem).alias("problem"),
            *(F.max(name).alias(name) for name in (ABSENT_FIELDS, "unknown_fields")),
        )
    )


def _report_skipped_fields(release: Release, pages: DataFrame) -> int:
    field_names = (
        pages.select(explode("unknown_fields").alias("field_name"))
        .distinct()
        .orderBy("field_name")
    )
    count = release.replace(SKIPPED_FIELDS, field_names).rows
    log.warning(
        "%s has no column for %d fields, which are listed in %s",
        PROJECTS.name,
        count,
        SKIPPED_FIELDS.name,
    )
    return count
