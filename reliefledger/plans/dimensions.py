"""Build the location, date and disaster dimensions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    explode,
    grouping,
    isnotnull,
    min_by,
    sequence,
    struct,
    unix_date,
    when,
)

from reliefledger.frames import single_row
from reliefledger.functions import dates
from reliefledger.operators.constraints import (
    enforce_write_constraints,
    write_constraints,
)
from reliefledger.operators.keys import max_key, with_consecutive_keys
from reliefledger.operators.merge import find_rows_to_insert
from reliefledger.operators.ranking import first_per_key
from reliefledger.schemas import DIM_DATE, DIM_LOCATION, PROJECTS
from reliefledger.storage.warehouse import Release, Warehouse

# The date dimension spans from CALENDAR_START to CALENDAR_YEARS_AHEAD years after the run date.
CALENDAR_START = date(2000, 1, 1)
CALENDAR_YEARS_AHEAD = 2

DIM_DISASTER = "dim_disaster"

# Label shown in reports for locations missing from the location list.
UNKNOWN_PLACE = "Unknown"


def find_new_locations(dimension: DataFrame, location_list: DataFrame) -> DataFrame:
    """Return locations missing from the dimension, with surrogate keys continuing from its max key in list order."""
    new_locations = find_rows_to_insert(
        dimension, location_list, DIM_LOCATION.key, ["list_pos"]
    )
    last_key = max_key(dimension, DIM_LOCATION.serial)
    return with_consecutive_keys(
        new_locations, DIM_LOCATION.serial, ["list_pos"], last_key
    ).select(*DIM_LOCATION.columns)


def seed_locations(release: Release, location_list: DataFrame) -> int:
    """Append missing locations to the dimension and return the number added. Length violations are reported."""
    new_locations = find_new_locations(release.read(DIM_LOCATION), location_list)
    write_result = release.append(
        DIM_LOCATION, new_locations, watch=write_constraints(DIM_LOCATION)
    )
    enforce_write_constraints(DIM_LOCATION, write_result.violations)
    return write_result.rows


def deduplicate_locations_by_state(
    locations: DataFrame, order: str = "list_pos"
) -> DataFrame:
    """Return the first location per state code, renaming the join key to match the project table.

    A state code can appear under two countries, so joining the full list would duplicate its projects.
    """
    return first_per_key(locations, ["state"], [order]).withColumnRenamed(
        "state", "state_abbreviation"
    )


def date_spine(
    date_ranges: DataFrame, start_col: str = "first_day", end_col: str = "last_day"
) -> DataFrame:
    """Explode each inclusive date range into one ``full_date`` row per day. Reversed ranges produce no rows."""
    epoch_days = when(
        col(start_col) <= col(end_col),
        sequence(unix_date(start_col), unix_date(end_col)),
    )
    exploded = date_ranges.withColumn("full_date", explode(epoch_days))
    return exploded.withColumn("full_date", date_from_unix_date("full_date")).drop(
        start_col, end_col
    )


def derive_calendar_columns(dates_df: DataFrame) -> DataFrame:
    """Derive the date dimension columns from ``full_date``."""
    day = col("full_date")
    attributes = {
        "date_key": dates.date_key(day),
        **dates.calendar_parts(day),
        **dates.calendar_names(day),
        **dates.weekday_flags(day),
        "week_of_year": dates.iso_week(day),
    }
    return dates_df.withColumns(attributes).select(*DIM_DATE.columns)


def calendar_date_range(run_time: datetime) -> tuple[Column, Column]:
    """Return the start and end dates of the date dimension for a run at ``run_time``."""
    last_day = dates.add_years(
        dates.date_literal(dates.as_utc(run_time).date()), CALENDAR_YEARS_AHEAD
    )
    return dates.date_literal(CALENDAR_START), last_day


def build_calendar(spark: SparkSession, run_time: datetime) -> DataFrame:
    first_day, last_day = calendar_date_range(run_time)
    return derive_calendar_columns(
        date_spine(single_row(spark, first_day=first_day, last_day=last_day))
    )


def seed_calendar(release: Release, run_time: datetime) -> int:
    """Append missing dates to the date dimension and return the number added. Later runs extend the range."""
    new_dates = build_calendar(release.spark, run_time).join(
        release.read(DIM_DATE), list(DIM_DATE.key), "left_anti"
    )
    return release.append(DIM_DATE, new_dates).rows


def resolve_disasters_by_majority(projects: DataFrame) -> DataFrame:
    """Return each disaster's most frequent incident type and declaration date, with counts of conflicting projects.

    Ties resolve to the alphabetically first type and the earliest date. Nulls count as neither votes nor conflicts.
    """
    value_counts = projects.groupingSets(
        [
            ["disaster_number", name]
            for name in ("incident_type", "declaration_date", "state_abbreviation")
        ],
        "disaster_number",
        "incident_type",
        "declaration_date",
        "state_abbreviation",
    ).agg(
        count("*").alias("votes"),
        (grouping("state_abbreviation") == 0).alias("by_state"),
    )

    def most_frequent_value(col_name: str) -> Column:
        return min_by(
            col_name, when(isnotnull(col_name), struct(-col("votes"), col_name))
        ).alias(col_name)

    def count_conflicts(col_name: str) -> Column:
        non_null_votes = when(isnotnull(col_name), col("votes")).otherwise(0)
        return F.sum(non_null_votes) - F.max(non_null_votes)

    return value_counts.groupBy("disaster_number").agg(
        most_frequent_value("incident_type"),
        most_frequent_value("declaration_date"),
        count_conflicts("incident_type").alias("type_conflicts"),
        count_conflicts("declaration_date").alias("date_conflicts"),
        F.sum(when(col("by_state"), col("votes"))).alias("projects"),
        count("state_abbreviation").alias("states"),
    )


def rebuild_disaster_dimension(warehouse: Warehouse) -> DataFrame:
    """Rebuild the disaster dimension from the project table and return it."""
    with warehouse.release() as release:
        release.replace(
            DIM_DISASTER, resolve_disasters_by_majority(release.read(PROJECTS))
        )
    return release.read(DIM_DISASTER)
