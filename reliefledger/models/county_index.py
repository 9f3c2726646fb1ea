"""County-level project cost index, adjusted for each county's mix of incident types and work categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    exp,
    expr,
    lit,
    log,
    struct,
)

from reliefledger.operators.skew import broadcast_if_small, null_safe_join
from reliefledger.schemas import COUNTY_KEY, WORK_CATEGORY_KEY
from reliefledger.storage.scratch import materialize

BACKFIT_ITERATIONS = 10


def county_cost_index(
    projects: DataFrame, sweeps: int = BACKFIT_ITERATIONS
) -> DataFrame:
    """Compute raw and adjusted cost indices per county, where 1 is the geometric mean of all positive amounts.

    Backfitting decomposes the log amount into a work category effect and a county effect. Each of the
    ``sweeps`` iterations refits the category effects and then the county effects on the other's residuals.
    Iterations need only a count and a mean per county and category, so the projects are scanned once.
    County effects are materialized in each iteration to truncate lineage and keep the plan size constant.
    """
    valid_projects = projects.filter(col("project_amount") > 0).dropna(
        subset=list(COUNTY_KEY)
    )
    group_stats = materialize(
        valid_projects.groupBy(*COUNTY_KEY, *WORK_CATEGORY_KEY).agg(
            count("*").alias("projects"), F.sum(log("project_amount")).alias("log_sum")
        ),
        "county-kinds",
    )
    distinct_counts = (
        count_distinct(struct(*keys)) for keys in (WORK_CATEGORY_KEY, COUNTY_KEY)
    )
    overall_mean, category_count, county_count = group_stats.agg(
        F.sum("log_sum") / F.sum("projects"), *distinct_counts
    ).first()
    group_stats = group_stats.withColumn(
        "log_sum", col("log_sum") - col("projects") * (overall_mean or 0.0)
    )

    with_county_effect = group_stats.withColumn("effect", lit(0.0))
    for _ in range(sweeps):
        category_effects = broadcast_if_small(
            _refit_effects(with_county_effect, WORK_CATEGORY_KEY), category_count
        )
        county_effects = materialize(
            _refit_effects(
                null_safe_join(group_stats, category_effects, WORK_CATEGORY_KEY),
                COUNTY_KEY,
            ),
            "county-effects",
        )
        with_county_effect = null_safe_join(
            group_stats, broadcast_if_small(county_effects, county_count), COUNTY_KEY
        )
    return with_county_effect.groupBy(*COUNTY_KEY).agg(
        F.sum("projects").alias("projects"),
        exp(F.sum("log_sum") / F.sum("projects")).alias("raw_index"),
        exp(F.max("effect")).alias("adjusted_index"),
    )


def _refit_effects(group_stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean residual per group after subtracting the other factor's ``effect``."""
    return group_stats.groupBy(*keys).agg(
        expr("sum(log_sum - projects * effect) / sum(projects) AS effect")
    )
