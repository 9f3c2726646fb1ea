"""Build the two fact tables, both derived solely from the project table."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull

from reliefledger.functions.money import (
    SIZE_LABELS,
    amount_category,
    is_large_project,
    mean_to_cents,
)
from reliefledger.functions.text import exceeds_length
from reliefledger.operators.conform import apply_defaults, cast_to_schema
from reliefledger.operators.constraints import ConstraintError, require_no_violations
from reliefledger.operators.keys import with_unique_keys
from reliefledger.schemas import (
    FACT_DISASTER_METRICS,
    FACT_PROJECT_SAMPLES,
    MONEY,
    PROJECTS,
    Table,
)
from reliefledger.storage.warehouse import Release, Warehouse, Written

log = logging.getLogger(__name__)

GROUP_KEY = FACT_DISASTER_METRICS.key
# The only column with a shorter max length in a fact table than in the project table.
CATEGORY_WIDTH = FACT_PROJECT_SAMPLES.widths["damage_category"]


@dataclass(frozen=True)
class RefreshResult:
    """Row counts and length violation count for a fact refresh. Any violation prevents publishing."""

    metrics_rows: int
    sample_rows: int
    violations: int

    @property
    def published(self) -> bool:
        return self.violations == 0


def funding_measures() -> list[Column]:
    """Return date, count and funding aggregates. Null amounts count toward total_projects but not funding measures."""
    return [
        F.min("declaration_date").alias("declaration_date"),
        count("*").alias("total_projects"),
        F.sum("project_amount").cast(MONEY).alias("total_funding"),
        mean_to_cents("project_amount").alias("avg_project_amount"),
        F.max("project_amount").alias("max_project_amount"),
    ]


def size_measures() -> list[Column]:
    """Return counts per source size label. Labels must match exactly, so the counts may not sum to the total."""
    return [
        count_if(col("project_size") == label).alias(f"{label.lower()}_projects")
        for label in SIZE_LABELS
    ]


def aggregate_disaster_metrics(projects: DataFrame) -> DataFrame:
    """Aggregate project counts and funding by disaster and state, including null states."""
    return projects.groupBy(*GROUP_KEY).agg(*funding_measures(), *size_measures())


def filter_funded_projects(projects: DataFrame) -> DataFrame:
    """Return projects with a non-null amount, including zero and negative amounts."""
    return projects.filter(isnotnull("project_amount"))


def build_metrics_fact(projects: DataFrame, run_time: datetime) -> DataFrame:
    return _conform_to_fact(
        aggregate_disaster_metrics(projects), FACT_DISASTER_METRICS, run_time
    )


def build_samples_fact(projects: DataFrame, run_time: datetime) -> DataFrame:
    """Return all funded projects with amount category and large-project flag. Despite the name, nothing is sampled."""
    amount = col("project_amount")
    derived_columns = {
        "damage_category": col("damage_category_descrip"),
        "is_large_project": is_large_project(amount),
        "amount_category": amount_category(amount),
    }
    return _conform_to_fact(
        filter_funded_projects(projects).withColumns(derived_columns),
        FACT_PROJECT_SAMPLES,
        run_time,
    )


def write_metrics(release: Release, run_time: datetime) -> Written:
    write_result = release.replace(
        FACT_DISASTER_METRICS, build_metrics_fact(release.read(PROJECTS), run_time)
    )
    log.info("Wrote %d rows of %s", write_result.rows, FACT_DISASTER_METRICS.name)
    return write_result


def write_samples(release: Release, run_time: datetime) -> Written:
    """Write the per-project fact table, counting damage_category length violations in the same pass."""
    checks = {
        "damage_category_too_long": exceeds_length(
            col("damage_category"), CATEGORY_WIDTH
        )
    }
    write_result = release.replace(
        FACT_PROJECT_SAMPLES,
        build_samples_fact(release.read(PROJECTS), run_time),
        watch=checks,
    )
    log.info("Wrote %d rows of %s", write_result.rows, FACT_PROJECT_SAMPLES.name)
    return write_result


def refresh_facts(warehouse: Warehouse, run_time: datetime) -> RefreshResult:
    """Rebuild both fact tables from the same version of the project table and publish them atomically."""
    try:
        with warehouse.release() as release:
            metrics_result = write_metrics(release, run_time)
            samples_result = write_samples(release, run_time)
            require_no_violations(samples_result.violations)
    except ConstraintError as exc:
        log.error("Both facts stay as they were: %s", exc)
    return RefreshResult(
        metrics_result.rows,
        samples_result.rows,
        sum(samples_result.violations.values()),
    )


def rebuild_metrics(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Rebuild only the metrics fact table and return it."""
    with warehouse.release() as release:
        write_metrics(release, run_time)
    return release.read(FACT_DISASTER_METRICS)


def rebuild_samples(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Rebuild only the per-project fact table. Its rows are returned for inspection even if the write is rejected."""
    try:
        with warehouse.release() as release:
            require_no_violations(write_samples(release, run_time).violations)
    except ConstraintError as exc:
        log.error("%s stays as it was: %s", FACT_PROJECT_SAMPLES.name, exc)
        return build_samples_fact(warehouse.read(PROJECTS), run_time)
    return release.read(FACT_PROJECT_SAMPLES)


def _conform_to_fact(df: DataFrame, fact_table: Table, run_time: datetime) -> DataFrame:
    return cast_to_schema(
        apply_defaults(with_unique_keys(df, fact_table.serial), fact_table, run_time),
        fact_table,
    )
