"""Applicant-level funding reports."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from reliefledger.frames import row_count
from reliefledger.functions.money import is_large_project, safe_divide, sum_or_zero
from reliefledger.operators.components import find_component_roots
from reliefledger.operators.ordered import SlicedWindow
from reliefledger.operators.skew import HotKeys, with_group_aggregates
from reliefledger.schemas import MONEY_TOTAL
from reliefledger.storage.scratch import materialize


def summarize_portfolios(projects: DataFrame) -> DataFrame:
    """Return each applicant's project counts, funding, date range and top-funded work category across disasters."""
    with_applicant = projects.filter(isnotnull("applicant_id"))
    category = col("damage_category_code")
    by_category = with_applicant.groupBy("applicant_id", category).agg(
        count_if(is_large_project(col("project_amount"))).alias("large_projects"),
        sum_or_zero("project_amount").alias("funding"),
        sum_or_zero("federal_share_obligated").alias("federal_funding"),
        F.min("declaration_date").alias("first_declared"),
        F.max("declaration_date").alias("last_declared"),
    )
    totals = by_category.groupBy("applicant_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("large_projects", "funding", "federal_funding")
        ),
        F.min("first_declared").alias("first_declared"),
        F.max("last_declared").alias("last_declared"),
        min_by(
            category, when(category.isNotNull(), struct(-col("funding"), category))
        ).alias("main_category"),
    )
    counts = with_applicant.groupBy("applicant_id").agg(
        count("*").alias("projects"),
        count_distinct("disaster_number").alias("disasters"),
    )
    return counts.join(totals, "applicant_id")


def compute_funding_concentration(projects: DataFrame) -> DataFrame:
    """Measure each disaster's funding concentration across applicants, using positive amounts only.

    The Gini coefficient is computed from ranks to avoid a self-join. The total at descending rank p of n
    is the larger in n - p pairs and the smaller in p - 1, so it has weight (n + 1 - 2p) in the sum of
    pairwise differences.
    """
    eligible = projects.filter(isnotnull("applicant_id") & (col("project_amount") > 0))
    totals = eligible.groupBy("disaster_number", "applicant_id").agg(
        F.sum("project_amount").alias("total")
    )
    totals = totals.withColumn("descending", -col("total"))
    hot_keys = HotKeys.find(eligible, ["disaster_number"])
    window = SlicedWindow.fit(
        totals, ["disaster_number"], ["descending", "applicant_id"], hot_keys
    )

    total = col("total")
    rank = col("place")
    applicant_count = count("*")
    funding = F.sum("total")
    pairwise_diff_sum = funding * (applicant_count + 1) - F.sum(total * rank) * 2
    return (
        window.apply(totals, sums={"place": lit(1)})
        .groupBy("disaster_number")
        .agg(
            applicant_count.alias("applicants"),
            funding.cast(MONEY_TOTAL).alias("funding"),
            min_by("applicant_id", rank).alias("top_applicant_id"),
            safe_divide(F.sum(when(rank <= 5, total)), funding).alias("top_five_share"),
            safe_divide(pairwise_diff_sum, funding * applicant_count).alias("gini"),
        )
    )


def find_frequent_applicants(
    projects: DataFrame, min_share: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Find applicants that account for more than ``min_share`` of the projects with a non-null applicant ID.

    Partial aggregation before the shuffle makes exact counts cheap, so no sketch is needed.
    """
    with_applicant = projects.filter(isnotnull("applicant_id"))
    counts = with_applicant.groupBy("applicant_id").agg(
        count("*").alias("estimated_projects")
    )
    return counts.withColumn("total_projects", row_count(with_applicant)).filter(
        col("estimated_projects") * min_share.denominator
        > col("total_projects") * min_share.numerator
    )


def resolve_entities(projects: DataFrame) -> DataFrame:
    """Map each applicant ID to its entity, with the entity's ID count, project count and total funding.

    An entity is a connected component of applicant IDs linked by a shared ``gm_applicant_id``. Its
    smallest applicant ID becomes the entity ID.
    """
    id_pairs = materialize(
        projects.filter(isnotnull("applicant_id"))
        .groupBy("applicant_id", "gm_applicant_id")
        .agg(
            count("*").alias("projects"), sum_or_zero("project_amount").alias("funding")
        ),
        "applicant-ids",
    )
    # Linking each ID to the smallest with the same gm_applicant_id yields the same components as linking all pairs.
    with_gm_id = id_pairs.select("applicant_id", "gm_applicant_id").filter(
        isnotnull("gm_applicant_id")
    )
    edges = with_group_aggregates(
        with_gm_id, ["gm_applicant_id"], {"first_id": F.min("applicant_id")}
    )
    roots = find_component_roots(edges, "applicant_id", "first_id").withColumnRenamed(
        "node", "applicant_id"
    )

    members = (
        id_pairs.groupBy("applicant_id")
        .agg(F.sum("projects").alias("projects"), F.sum("funding").alias("funding"))
        .join(roots, "applicant_id", "left")
        .withColumn("entity_id", coalesce("root", "applicant_id"))
    )
    aggregates = {
        "entity_size": count("*"),
        "entity_projects": F.sum("projects"),
        "entity_funding": F.sum("funding"),
    }
    hot_keys = HotKeys.find(roots.withColumnRenamed("root", "entity_id"), ["entity_id"])
    return with_group_aggregates(members, ["entity_id"], aggregates, hot_keys).select(
        "applicant_id", "entity_id", *aggregates
    )


def find_frequent_category_sets(
    projects: DataFrame, min_support: Fraction = Fraction(2, 100)
) -> DataFrame:
    """Find the sets of work categories that occur in at least ``min_support`` of all claims.

    A claim is the set of categories that one applicant filed for one disaster. Categories with too few
    projects to be frequent are pruned first, so rare values cannot inflate a high-volume applicant's basket.
    """
    claim_key = ["disaster_number", "applicant_id"]
    category = col("damage_category_code")
    eligible = projects.filter(isnotnull("applicant_id") & category.isNotNull())
    claim_count = max(eligible.select(*claim_key).distinct().count(), 1)
    min_claims = math.ceil(min_support * claim_count)
    candidates = (
        eligible.groupBy(category)
        .count()
        .filter(col("count") >= min_claims)
        .agg(collect_list(category))
        .scalar()
    )
    items = collect_set(when(array_contains(candidates, category), category)).alias(
        "items"
    )
    baskets = materialize(
        eligible.groupBy(*claim_key).agg(items).select("items"), "claims"
    )

    # Subtract half a claim so floating-point error cannot exclude an itemset exactly at the support threshold.
    model = FPGrowth(minSupport=(min_claims - 0.5) / claim_count).fit(baskets)
    return model.freqItemsets.select(
        array_join(sort_array("items"), ",").alias("categories"),
        array_size("items").alias("set_size"),
        col("freq").alias("claims"),
        (col("freq") / claim_count).alias("support"),
    )
