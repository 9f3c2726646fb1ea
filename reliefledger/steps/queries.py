"""Queries that run individual steps on a data directory. None of them writes to a warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from reliefledger.frames import row_count, single_row
from reliefledger.functions import dates, fingerprint, money
from reliefledger.operators import cleaning, conform, constraints, keys
from reliefledger.plans import control, dimensions, facts, loads, records
from reliefledger.plans.bootstrap import QUERY_RUN_TIME
from reliefledger.schemas import (
    ABSENT_FIELDS,
    ETL_CONTROL,
    PROJECT_KEY,
    PROJECTS,
    RECORD,
    STORED_NAMES,
)
from reliefledger.sources import envelopes
from reliefledger.sources.landed import (
    PROJECT_UPDATES,
    RUN_LOG,
    STORED_PROJECTS,
    read_feed_pages,
    read_feed_records,
    read_table,
    read_records_with_all_fields,
)


def unnest_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every parseable page into records with string fields, even if its run never reaches that page."""
    unnested = envelopes.explode_records(
        envelopes.parse_pages(read_feed_pages(spark, data_dir))
    )
    return unnested.select("page_id", "position", *RECORD.columns)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the landed records' fields to their stored column names, passing other columns through."""
    return cleaning.rename_columns(
        read_feed_records(spark, data_dir), STORED_NAMES
    ).drop(ABSENT_FIELDS)


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select only the ingest sequence and the project table's columns from the renamed records."""
    conformed, _ = records.to_stored_columns(read_feed_records(spark, data_dir))
    return conformed.drop(ABSENT_FIELDS)


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the four timestamp fields of every landed record."""
    parsed = cleaning.coerce_timestamps(
        _read_renamed_records(spark, data_dir), records.TIME_FIELDS
    )
    return parsed.select("ingest_seq", *records.TIME_FIELDS)


def coerce_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the four amount fields of every landed record."""
    parsed = cleaning.coerce_amounts(
        _read_renamed_records(spark, data_dir), records.AMOUNT_FIELDS
    )
    return parsed.select("ingest_seq", *records.AMOUNT_FIELDS)


def nullify_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value sentinels in the landed records with null."""
    return cleaning.nullify_sentinels(conform_columns(spark, data_dir))


def truncate_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate strings in the landed records to their column widths."""
    return cleaning.truncate_strings(
        conform_columns(spark, data_dir), records.TRUNCATION_WIDTHS
    )


def cast_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the valid landed records to the project table's schema."""
    valid = records.clean_landed(read_feed_records(spark, data_dir)).filter("is_valid")
    return conform.cast_to_schema(conform.add_null_audit_columns(valid), PROJECTS)


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add null audit timestamps to the typed updates, as a load does."""
    return conform.add_null_audit_columns(read_table(spark, data_dir, PROJECT_UPDATES))


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill columns omitted from the typed updates with their defaults, as a plain insert does."""
    return conform.apply_defaults(
        read_table(spark, data_dir, PROJECT_UPDATES), PROJECTS, QUERY_RUN_TIME
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the typed updates that violate each key, not-null and length constraint of the project table."""
    return constraints.check_constraints(
        read_table(spark, data_dir, PROJECT_UPDATES), PROJECTS
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys, starting at 1, in project key order."""
    return keys.with_consecutive_keys(
        _projects(spark, data_dir).select(*PROJECT_KEY), "project_id", PROJECT_KEY
    )


def row_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each stored project's 25 fields for comparison with the fingerprints of updates."""
    return _derive_project_columns(
        spark, data_dir, fingerprint=fingerprint.row_fingerprint(RECORD.columns)
    )


def filter_funded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projects with a non-null amount."""
    return facts.filter_funded_projects(_projects(spark, data_dir)).select(
        *PROJECT_KEY, "project_amount"
    )


def large_project_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the funded projects whose amount exceeds the large-project threshold."""
    flag = money.is_large_project(col("project_amount"))
    return filter_funded(spark, data_dir).withColumn("is_large_project", flag)


def amount_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each funded project an amount category."""
    return filter_funded(spark, data_dir).withColumn(
        "amount_category", money.amount_category(col("project_amount"))
    )


def funding_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the date and funding measures per disaster and state."""
    return (
        _projects(spark, data_dir)
        .groupBy(*facts.GROUP_KEY)
        .agg(*facts.funding_measures())
    )


def size_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the projects of each size label per disaster and state."""
    return (
        _projects(spark, data_dir).groupBy(*facts.GROUP_KEY).agg(*facts.size_measures())
    )


def table_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the project table's rows with and without the updates merged in."""
    projects = _projects(spark, data_dir)
    merged = loads.merge_updates(projects, read_table(spark, data_dir, PROJECT_UPDATES))
    return single_row(
        spark, stored_rows=row_count(projects), merged_rows=row_count(merged)
    )


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that loading the updates would submit and the rows each fact table would receive."""
    updates = read_table(spark, data_dir, PROJECT_UPDATES)
    merged = loads.merge_updates(_projects(spark, data_dir), updates)
    groups = merged.groupBy(*facts.GROUP_KEY).agg(
        count("project_amount").alias("funded")
    )
    counts = groups.agg(
        count("*").alias("metrics_rows"),
        money.zero_if_null(F.sum("funded")).alias("sample_rows"),
    )
    return counts.select(row_count(updates).alias("submitted"), "*")


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one row per state and day, from the state's first declaration to its last."""
    date_ranges = (
        _projects(spark, data_dir)
        .groupBy("state_abbreviation")
        .agg(*_declaration_date_range())
    )
    return dimensions.date_spine(date_ranges)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension covering every project's declaration date."""
    return dimensions.derive_calendar_columns(
        dimensions.date_spine(
            _projects(spark, data_dir).agg(*_declaration_date_range())
        )
    )


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the date key from each project's declaration date."""
    return _derive_project_columns(
        spark, data_dir, date_key=dates.date_key(_declaration_date())
    )


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the year, month, day and quarter from each project's declaration date."""
    return _derive_project_columns(
        spark, data_dir, **dates.calendar_parts(_declaration_date())
    )


def calendar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the month and weekday names from each project's declaration date."""
    return _derive_project_columns(
        spark, data_dir, **dates.calendar_names(_declaration_date())
    )


def weekday_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the day of week and a weekend flag from each project's declaration date."""
    return _derive_project_columns(
        spark, data_dir, **dates.weekday_flags(_declaration_date())
    )


def iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the ISO week from each project's declaration date."""
    return _derive_project_columns(
        spark, data_dir, week_of_year=dates.iso_week(_declaration_date())
    )


def time_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seed timestamp and calendar end date for a warehouse initialized at each logged run's end."""
    ended_at = col("ended_at")
    return read_table(spark, data_dir, RUN_LOG).select(
        "entry_id",
        dates.add_days(ended_at, -1).alias("seeded_last_run"),
        dates.add_years(ended_at.cast("date"), dimensions.CALENDAR_YEARS_AHEAD).alias(
            "calendar_end"
        ),
    )


def control_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the idle control rows that seeding would add for logged processes missing from the control table."""
    existing = read_table(spark, data_dir, ETL_CONTROL)
    run_log = read_table(spark, data_dir, RUN_LOG)
    return control.build_missing_control_rows(existing, run_log, QUERY_RUN_TIME).drop(
        ETL_CONTROL.serial
    )


def _projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STORED_PROJECTS)


def _read_renamed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.rename_columns(
        read_records_with_all_fields(spark, data_dir), STORED_NAMES
    )


def _derive_project_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return (
        _projects(spark, data_dir).withColumns(columns).select(*PROJECT_KEY, *columns)
    )


def _declaration_date() -> Column:
    return col("declaration_date").cast("date")


def _declaration_date_range() -> list[Column]:
    return [
        F.min(_declaration_date()).alias("first_day"),
        F.max(_declaration_date()).alias("last_day"),
    ]
