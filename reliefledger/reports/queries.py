"""Entry points for running each report against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reliefledger.plans.bootstrap import QUERY_RUN_TIME, create_scratch_warehouse
from reliefledger.plans.dimensions import CALENDAR_START, seed_calendar, seed_locations
from reliefledger.plans.facts import write_metrics, write_samples
from reliefledger.reports import applicants, estimates, obligations, spending
from reliefledger.sources.landed import (
    LOCATION_LIST,
    PROJECT_UPDATES,
    STORED_PROJECTS,
    read_table,
)


def cost_share_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of cost, federal share and mitigation totals over incident type, year and damage category."""
    return spending.build_cost_cube(_projects(spark, data_dir))


def damage_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each disaster's funding by damage category and amount band."""
    return spending.compute_category_mix(_projects(spark, data_dir))


def largest_projects_per_disaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each disaster's ten most expensive projects."""
    return spending.find_largest_projects(_projects(spark, data_dir))


def rank_projects_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all projects by amount, with the cumulative share of funding at each rank."""
    return spending.rank_by_amount(_projects(spark, data_dir))


def monthly_obligation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum obligated funding by month and incident type over the calendar's completed years."""
    return obligations.compute_monthly_trend(
        _projects(spark, data_dir), CALENDAR_START.year, QUERY_RUN_TIME.year - 1
    )


def obligation_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of the days from declaration to first obligation, by state and damage category."""
    return obligations.compute_wait_percentiles(_projects(spark, data_dir))


def cumulative_obligation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each disaster's cumulative obligations by month since its declaration."""
    return obligations.compute_obligation_curve(_projects(spark, data_dir))


def daily_obligation_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the projects awaiting a first obligation on each calendar day through the run date."""
    return obligations.compute_daily_backlog(
        _projects(spark, data_dir), CALENDAR_START, QUERY_RUN_TIME.date()
    )


def applicant_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each applicant's projects across disasters."""
    return applicants.summarize_portfolios(_projects(spark, data_dir))


def funding_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of each disaster's funding among its applicants."""
    return applicants.compute_funding_concentration(_projects(spark, data_dir))


def frequent_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applicants that account for more than 1 in 500 projects."""
    return applicants.find_frequent_applicants(_projects(spark, data_dir))


def resolve_applicant_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link IDs that belong to the same applicant across the two ID systems."""
    return applicants.resolve_entities(_projects(spark, data_dir))


def work_claimed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find damage categories that applicants frequently claim together."""
    return applicants.find_frequent_category_sets(_projects(spark, data_dir))


def approx_distinct_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct applicant count by state and year."""
    return estimates.estimate_distinct_applicants(_projects(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of project cost by incident type and damage category."""
    return estimates.estimate_amount_quantiles(_projects(spark, data_dir))


def approx_rolling_updated_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of updated projects per load date and over a rolling 30-day window."""
    return estimates.estimate_rolling_distinct_projects(
        read_table(spark, data_dir, PROJECT_UPDATES)
    )


def _projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STORED_PROJECTS)
