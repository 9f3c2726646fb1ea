"""Data quality checks for issues that the project table's constraints do not catch."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from reliefledger.frames import frame_from_strings
from reliefledger.functions.money import (
    amount_category,
    zero_if_null,
    safe_divide,
    sum_or_zero,
)
from reliefledger.functions.text import normalise_title
from reliefledger.operators.constraints import violates_any_rule, violated_rules
from reliefledger.operators.quantiles import exact_quantiles
from reliefledger.operators.skew import (
    HotKeys,
    salted_lookup_join,
    with_group_aggregates,
)
from reliefledger.plans.dimensions import calendar_date_range
from reliefledger.plans.facts import filter_funded_projects
from reliefledger.schemas import DIM_DATE, DIM_LOCATION, PROJECT_KEY, WORK_CATEGORY_KEY
from reliefledger.storage.scratch import materialize

# Outlier threshold in interquartile ranges above the upper quartile, and the minimum peer group size.
OUTLIER_IQR_MULTIPLIER = 3
MIN_PEERS = 20


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count, exact distinct count, top value frequency and string lengths.

    Columns of the same type are aggregated together, so each column is read once and no value is cast.
    """
    columns_by_type = defaultdict(list)
    for name, dtype in df.dtypes:
        columns_by_type[dtype].append(name)

    counts = frame_from_strings(df.sparkSession, "column_name", df.columns)
    for dtype, names in columns_by_type.items():
        value_counts = (
            df.unpivot([], names, "column_name", "value")
            .groupBy("column_name", "value")
            .count()
        )
        length = F.length("value") if dtype == "string" else lit(None).cast("int")
        value_stats = value_counts.select(
            "column_name",
            "count",
            isnull("value").alias("is_null"),
            length.alias("length"),
        )
        counts = counts.unionByName(value_stats, allowMissingColumns=True)

    count, is_null = col("count"), col("is_null")
    return counts.groupBy("column_name").agg(
        zero_if_null(F.sum(count)).alias("row_count"),
        zero_if_null(F.sum(when(is_null, count))).alias("nulls"),
        count_if(~is_null).alias("distinct_values"),
        zero_if_null(F.max(when(~is_null, count))).alias("top_count"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
    )


def find_unmatched_dimension_values(
    projects: DataFrame, location_list: DataFrame, run_time: datetime
) -> DataFrame:
    """Find states and dates missing from the dimensions, with the projects and funding an inner join would drop."""
    measures = [
        F.count("*").alias("projects"),
        sum_or_zero("project_amount").alias("funding"),
    ]
    states = projects.groupBy(col("state_abbreviation").alias("missing_value")).agg(
        *measures
    )
    unmatched_states = states.join(
        location_list, states["missing_value"] == location_list["state"], "left_anti"
    )

    day = col("declaration_date").cast("date")
    unmatched_projects = projects.filter(
        day.isNull() | ~day.between(*calendar_date_range(run_time))
    )
    unmatched_dates = unmatched_projects.groupBy(
        day.cast("string").alias("missing_value")
    ).agg(*measures)
    return unmatched_states.select(
        lit(DIM_LOCATION.name).alias("dimension"), "*"
    ).union(unmatched_dates.select(lit(DIM_DATE.name).alias("dimension"), "*"))


def crosstab_size_labels_and_bands(projects: DataFrame) -> DataFrame:
    """Cross-tabulate the source's size labels against the computed amount bands.

    Mismatches explain why the two fact tables report different counts by size.
    """
    cells = (
        filter_funded_projects(projects)
        .groupBy(
            "project_size",
            amount_category(col("project_amount")).alias("amount_category"),
        )
        .agg(
            F.count("*").alias("projects"),
            F.min("project_amount").alias("min_amount"),
            F.max("project_amount").alias("max_amount"),
        )
    )
    share = safe_divide(
        col("projects"), F.sum("projects").over(Window.partitionBy("project_size"))
    )
    return cells.withColumns(
        {
            "share_of_label": share,
            "agrees": equal_null("project_size", "amount_category"),
        }
    )


def consistency_rules() -> dict[str, Column]:
    amount = col("project_amount")
    first_obligation_date = col("first_obligation_date")
    return {
        "negative_amount": amount < 0,
        "grant_above_cost": (amount >= 0) & (col("federal_share_obligated") > amount),
        "obligated_before_declared": first_obligation_date < col("declaration_date"),
        "obligations_reversed": col("last_obligation_date") < first_obligation_date,
        "obligated_without_date": (col("total_obligated") > 0)
        & first_obligation_date.isNull(),
    }


def find_inconsistencies(projects: DataFrame) -> DataFrame:
    """Check amounts and dates for consistency, returning one row per project and violated rule."""
    rules = consistency_rules()
    return projects.filter(violates_any_rule(rules)).select(
        *PROJECT_KEY,
        explode(violated_rules(rules)).alias("rule"),
        "state_abbreviation",
        "project_amount",
    )


def find_duplicate_claims(projects: DataFrame) -> DataFrame:
    """Find projects with the same disaster, applicant, positive amount and title, normalising case and whitespace.

    In each group, the first worksheet number is treated as the original and the others are flagged ``is_extra``.
    """
    claim_key = ["disaster_number", "applicant_id", "project_amount"]
    eligible = projects.filter(isnotnull("applicant_id") & (col("project_amount") > 0))
    normalised = eligible.select(
        *claim_key,
        "pw_number",
        normalise_title(col("application_title")).alias("title"),
    )
    aggregates = {
        "first_pw_number": F.min("pw_number"),
        "group_size": count_if(col("title") != ""),
    }
    # A hot key is still hot without the title, so hot key detection can skip reading that column.
    grouped = with_group_aggregates(
        normalised, [*claim_key, "title"], aggregates, HotKeys.find(eligible, claim_key)
    )
    is_extra = col("pw_number") != col("first_pw_number")
    return grouped.filter("group_size > 1").select(
        *PROJECT_KEY,
        "applicant_id",
        "project_amount",
        *aggregates,
        is_extra.alias("is_extra"),
    )


def find_cost_outliers(
    projects: DataFrame,
    min_peers: int = MIN_PEERS,
    iqr_multiplier: int = OUTLIER_IQR_MULTIPLIER,
) -> DataFrame:
    """Find projects whose cost exceeds the upper IQR fence of their peer group.

    Peers are projects with a positive amount and the same incident type and work category.
    """
    eligible = projects.filter(col("project_amount") > 0).select(
        *PROJECT_KEY, *WORK_CATEGORY_KEY, "project_amount"
    )
    hot_keys = HotKeys.find(eligible, WORK_CATEGORY_KEY)
    probabilities = {"lower_quartile": Fraction(1, 4), "upper_quartile": Fraction(3, 4)}
    quartiles = (
        exact_quantiles(
            eligible, WORK_CATEGORY_KEY, "project_amount", probabilities, hot_keys
        )
        .withColumnRenamed("group_rows", "peers")
        .filter(col("peers") >= min_peers)
    )
    upper_quartile = col("upper_quartile")
    upper_fence = (
        upper_quartile + (upper_quartile - col("lower_quartile")) * iqr_multiplier
    )
    # Materializing gives the quartiles a known size, so Spark can broadcast them and avoid shuffling the projects.
    joined = salted_lookup_join(
        eligible, materialize(quartiles, "quartiles"), WORK_CATEGORY_KEY, hot=hot_keys
    )
    return joined.filter(col("project_amount") > upper_fence)
