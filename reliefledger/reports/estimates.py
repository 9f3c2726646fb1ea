"""Approximate aggregates from mergeable sketches. Only fixed-size sketches are shuffled, never the underlying rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sequence,
    when,
    xxhash64,
    year,
)

from reliefledger.functions.money import from_cents, to_cents
from reliefledger.plans.facts import filter_funded_projects
from reliefledger.schemas import PROJECT_KEY, WORK_CATEGORY_KEY

# 2**14 HyperLogLog registers give a standard error of 0.8 percent, so a 5 percent error is six standard errors.
DISTINCT_SKETCH_BITS = 14
# A KLL sketch of this size has a normalised rank error below 0.02 percent, with 99 percent confidence.
QUANTILE_SKETCH_SIZE = 16_384
QUANTILES = {"p50_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99}


def estimate_distinct_applicants(projects: DataFrame) -> DataFrame:
    """Estimate distinct applicants over a cube of state and year, counting each applicant once in every total.

    ``rolled_up`` is the grouping ID: 2 if the state is rolled up, plus 1 if the year is.
    """
    dimensions = ["state_abbreviation", "declaration_year"]
    by_state_year = (
        projects.filter(isnotnull("applicant_id"))
        .groupBy(
            "state_abbreviation", year("declaration_date").alias("declaration_year")
        )
        .agg(
            count("*").alias("projects"),
            _distinct_sketch("applicant_id").alias("sketch"),
        )
    )
    cube = by_state_year.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("projects").alias("projects"),
        _merged_estimate(col("sketch")).alias("applicants"),
    )
    return cube.select("rolled_up", *dimensions, "projects", "applicants")


def estimate_amount_quantiles(projects: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 project amounts per incident type and work category.

    The sketch stores integer cents, so every estimate is an amount that actually occurs in its group.
    """
    cents = to_cents(col("project_amount"))
    groups = (
        filter_funded_projects(projects)
        .groupBy(*WORK_CATEGORY_KEY)
        .agg(
            count("*").alias("projects"),
            kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("sketch"),
            F.max("project_amount").alias("max_amount"),
        )
    )
    estimates = [
        from_cents(kll_sketch_get_quantile_bigint("sketch", lit(probability))).alias(
            name
        )
        for name, probability in QUANTILES.items()
    ]
    return groups.select(*WORK_CATEGORY_KEY, "projects", *estimates, "max_amount")


def estimate_rolling_distinct_projects(updates: DataFrame) -> DataFrame:
    """Estimate the distinct projects received on each load date and over its trailing 30-day window."""
    daily_sketches = updates.groupBy(col("received_at").cast("date").alias("day")).agg(
        count("*").alias("submitted"), _distinct_sketch(*PROJECT_KEY).alias("sketch")
    )
    is_load_date = col("age") == 0
    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(29))))
        .groupBy(date_add("day", col("age")).alias("load_date"))
        .agg(
            F.max(when(is_load_date, col("submitted"))).alias("submitted"),
            F.max(when(is_load_date, hll_sketch_estimate("sketch"))).alias(
                "projects_today"
            ),
            _merged_estimate(col("sketch")).alias("projects_30_days"),
        )
        .filter(isnotnull("submitted"))
    )


def _distinct_sketch(*columns: str) -> Column:
    """Build an HLL sketch. Values are hashed first because the sketch takes one column and ignores empty strings."""
    return hll_sketch_agg(xxhash64(*columns), DISTINCT_SKETCH_BITS)


def _merged_estimate(sketch: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch))
