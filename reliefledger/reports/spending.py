"""Funding reports by incident type, damage category and project."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, grouping_id, when, year

from reliefledger.functions.money import (
    SIZE_LABELS,
    amount_category,
    safe_divide,
    sum_or_zero,
)
from reliefledger.operators.ordered import SlicedWindow
from reliefledger.operators.ranking import top_n_per_group
from reliefledger.operators.skew import (
    HotKeys,
    salted_lookup_join,
    with_group_aggregates,
)
from reliefledger.plans.facts import filter_funded_projects
from reliefledger.schemas import MONEY_TOTAL, PROJECT_KEY


def build_cost_cube(projects: DataFrame) -> DataFrame:
    """Build a cube of cost, federal share and mitigation totals over incident type, year and damage category.

    ``rolled_up`` is the grouping ID (bit values 4, 2 and 1, respectively), which distinguishes subtotals from nulls.
    """
    dimensions = ["incident_type", "declaration_year", "damage_category_code"]
    measures = {
        "funding": "project_amount",
        "federal_funding": "federal_share_obligated",
        "mitigation_funding": "mitigation_amount",
    }
    # Pre-aggregate to the finest grain, because the cube expands each input row into eight.
    pre_aggregated = (
        projects.withColumn("declaration_year", year("declaration_date"))
        .groupBy(*dimensions)
        .agg(
            count("*").alias("projects"),
            *(F.sum(amount).alias(name) for name, amount in measures.items()),
        )
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("projects").alias("projects"),
        *(sum_or_zero(name).alias(name) for name in measures),
    )
    federal_ratio = safe_divide(col("federal_funding"), col("funding"))
    return cube.select(
        "rolled_up",
        *dimensions,
        "projects",
        *measures,
        federal_ratio.alias("federal_ratio"),
    )


def compute_category_mix(projects: DataFrame) -> DataFrame:
    """Sum funding by disaster and damage category, with a column per amount band and the share of the disaster total."""
    amount = col("project_amount")
    band_sums = [
        sum_or_zero(when(amount_category(amount) == band, amount)).alias(
            f"{band.lower()}_funding"
        )
        for band in SIZE_LABELS
    ]
    category_totals = (
        filter_funded_projects(projects)
        .groupBy(
            "disaster_number", col("damage_category_descrip").alias("damage_category")
        )
        .agg(
            count("*").alias("projects"),
            sum_or_zero(amount).alias("funding"),
            *band_sums,
        )
    )
    hot_keys = HotKeys.find(projects, ["disaster_number"])
    with_totals = with_group_aggregates(
        category_totals, ["disaster_number"], {"whole": F.sum("funding")}, hot_keys
    )
    return with_totals.withColumn(
        "share_of_disaster", safe_divide(col("funding"), col("whole"))
    ).drop("whole")


def find_largest_projects(projects: DataFrame, n: int = 10) -> DataFrame:
    """Return each disaster's top ``n`` projects by amount, breaking ties by worksheet number in lexicographic order."""
    top_projects = top_n_per_group(
        filter_funded_projects(projects),
        ["disaster_number"],
        [desc("project_amount"), "pw_number"],
        n,
    )
    output_columns = [
        "pw_number",
        "application_title",
        "applicant_id",
        "state_abbreviation",
        "project_amount",
    ]
    return top_projects.select("disaster_number", "place", *output_columns)


def rank_by_amount(projects: DataFrame) -> DataFrame:
    """Globally rank projects with a positive amount, and compute the cumulative funding at each rank.

    Ties share a rank and leave a gap, as in SQL ``RANK``. Only the distinct amounts are sorted, in range partitions.
    """
    positive_projects = projects.filter(col("project_amount") > 0).select(
        *PROJECT_KEY, "project_amount"
    )
    sort_key = -col("project_amount")
    amounts = positive_projects.groupBy("project_amount").agg(
        count("*").alias("ties"), sort_key.alias("descending")
    )
    funding = col("project_amount") * col("ties")
    running_totals = SlicedWindow.fit(
        positive_projects.select(sort_key.alias("descending")), [], ["descending"]
    ).apply(
        amounts,
        sums={"at_least": col("ties"), "cumulative": funding},
        totals={"all_funding": funding},
    )
    ranks = running_totals.select(
        "project_amount",
        (col("at_least") - col("ties") + 1).alias("amount_rank"),
        col("cumulative").cast(MONEY_TOTAL).alias("cumulative_funding"),
        safe_divide(col("cumulative"), col("all_funding")).alias("cumulative_share"),
    )
    return salted_lookup_join(positive_projects, ranks, ["project_amount"])
