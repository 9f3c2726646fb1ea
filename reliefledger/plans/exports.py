"""Warehouse exports for downstream consumers. Each export fully overwrites the previous one."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    quarter,
    when,
    year,
)

from reliefledger.frames import single_row
from reliefledger.functions.dates import date_key
from reliefledger.functions.money import amount_category, sum_or_null
from reliefledger.operators.constraints import require_no_violations
from reliefledger.operators.skew import broadcast_if_small
from reliefledger.plans.dimensions import (
    calendar_date_range,
    seed_calendar,
    seed_locations,
    deduplicate_locations_by_state,
)
from reliefledger.plans.facts import filter_funded_projects
from reliefledger.schemas import DIM_DATE, DIM_LOCATION, PROJECT_KEY
from reliefledger.storage.warehouse import Snapshot, Warehouse

PROJECTS_BY_YEAR = "projects_by_year"
FACT_PROJECTS = "fact_projects"


def publish_by_year(export_warehouse: Warehouse, projects: DataFrame) -> DataFrame:
    """Write the projects partitioned by declaration year and return a manifest of the output.

    The rebalance hint splits large years across tasks and coalesces small ones. Sorting each file
    lets lookups by state and disaster skip most row groups within a year partition.
    """
    rebalanced = projects.withColumn("declaration_year", year("declaration_date")).hint(
        "rebalance", "declaration_year"
    )
    sorted_projects = rebalanced.sortWithinPartitions(
        "declaration_year", "state_abbreviation", "disaster_number"
    )
    with export_warehouse.release() as release:
        release.replace(
            PROJECTS_BY_YEAR, sorted_projects, partition_by=["declaration_year"]
        )
    return (
        release.read(PROJECTS_BY_YEAR)
        .groupBy("declaration_year", "state_abbreviation")
        .agg(
            count("*").alias("projects"),
            F.min("disaster_number").alias("min_disaster"),
            F.max("disaster_number").alias("max_disaster"),
            sum_or_null("project_amount").alias("funding"),
        )
    )


def build_star_fact(
    projects: DataFrame, locations: DataFrame, run_time: datetime
) -> DataFrame:
    """Return funded projects with their dimension keys, which are null where a dimension has no match.

    Date keys are derived directly from the date, so only the location dimension needs a join.
    """
    declaration_date = col("declaration_date").cast("date")
    calendar_date = when(
        declaration_date.between(*calendar_date_range(run_time)), declaration_date
    )
    return (
        filter_funded_projects(projects)
        .join(locations, "state_abbreviation", "left")
        .select(
            *PROJECT_KEY,
            "location_key",
            "region",
            "division",
            date_key(calendar_date).alias("date_key"),
            year(calendar_date).alias("year"),
            quarter(calendar_date).alias("quarter"),
            "project_amount",
            amount_category(col("project_amount")).alias("amount_category"),
        )
    )


def export_star_schema(
    export_warehouse: Warehouse,
    projects: DataFrame,
    location_list: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Write a star schema for a dashboard tool and return its fact table. Orphan foreign keys fail the export."""
    with export_warehouse.release() as release:
        release.create(DIM_LOCATION)
        release.create(DIM_DATE)
        location_count = seed_locations(release, location_list)
        seed_calendar(release, run_time)
        locations = broadcast_if_small(
            deduplicate_locations_by_state(release.read(DIM_LOCATION), "location_key"),
            location_count,
        )
        release.replace(FACT_PROJECTS, build_star_fact(projects, locations, run_time))
        require_no_violations(count_orphan_keys(release))
    return release.read(FACT_PROJECTS)


def count_orphan_keys(snapshot: Snapshot) -> dict[str, int]:
    """For each dimension, count the fact rows whose non-null foreign key has no match."""
    fact = snapshot.read(FACT_PROJECTS)

    def count_orphans(key: str, dimension: DataFrame) -> Column:
        unmatched = (
            fact.filter(isnotnull(key))
            .groupBy(key)
            .count()
            .join(dimension, key, "left_anti")
        )
        return unmatched.agg(coalesce(F.sum("count"), lit(0))).scalar()

    counts = single_row(
        snapshot.spark,
        unknown_location_key=count_orphans("location_key", snapshot.read(DIM_LOCATION)),
        unknown_date_key=count_orphans("date_key", snapshot.read(DIM_DATE)),
    )
    return counts.first().asDict()
