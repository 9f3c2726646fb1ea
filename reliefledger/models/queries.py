"""Entry points that run each model against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reliefledger.models import county_index, disaster_models, project_models
from reliefledger.operators.skew import repartition_small_scan
from reliefledger.plans.bootstrap import QUERY_RUN_TIME
from reliefledger.sources.landed import STORED_PROJECTS, read_table


def predict_project_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the expected cost of each project."""
    return project_models.predict_amounts(
        repartition_small_scan(_projects(spark, data_dir))
    )


def classify_damage_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each project's damage category from its title."""
    return project_models.predict_categories(
        repartition_small_scan(_projects(spark, data_dir))
    )


def predict_slow_obligation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each project's risk of a slow first obligation, treating last year's projects as still open."""
    return project_models.predict_delay_risk(
        repartition_small_scan(_projects(spark, data_dir)), QUERY_RUN_TIME.year - 1
    )


def forecast_disaster_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each disaster's cost from its first 180 days, treating the last two years as still open."""
    return disaster_models.forecast_costs(
        _projects(spark, data_dir), QUERY_RUN_TIME.year - 2
    )


def cluster_disasters_by_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group disasters into five clusters by their mix of damage categories."""
    return disaster_models.cluster_by_damage(_projects(spark, data_dir))


def adjusted_county_cost_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a project cost index per county, adjusted for its mix of disasters and damage categories."""
    return county_index.county_cost_index(_projects(spark, data_dir))


def _projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STORED_PROJECTS)
