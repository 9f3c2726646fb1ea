"""Reports on how quickly funding is obligated after a disaster is declared.

Projects are pre-aggregated by day or month, so every window in this module is bounded by the date range.
"""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    expr,
    inline,
    isnotnull,
    lag,
    lit,
    map_from_entries,
    sequence,
    struct,
    trunc,
    try_element_at,
    when,
)

from reliefledger.frames import single_row
from reliefledger.functions.dates import date_literal, month_index
from reliefledger.functions.money import zero_if_null, safe_divide, sum_or_zero
from reliefledger.operators.quantiles import quantile, compute_value_ranks
from reliefledger.plans.dimensions import date_spine
from reliefledger.schemas import MONEY_TOTAL


def compute_monthly_trend(
    projects: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Sum obligated funding by incident type and month of first obligation, including months with no activity.

    ``trailing_year`` is a rolling sum of up to twelve months. ``growth`` is the year-over-year change, and is null
    unless the prior-year amount is positive. Neither uses data from before ``first_year``.
    """
    first_month = date_literal(date(first_year, 1, 1))
    last_month = date_literal(date(last_year, 12, 1))
    month_start = trunc(col("first_obligation_date").cast("date"), "month")
    monthly_totals = (
        projects.filter(month_start.between(first_month, last_month))
        .groupBy("incident_type", month_start.alias("month_start"))
        .agg(
            struct(
                count("*").alias("projects"),
                F.sum("total_obligated").alias("obligated"),
            ).alias("figures")
        )
    )
    totals_by_type = monthly_totals.groupBy("incident_type").agg(
        map_from_entries(collect_list(struct("month_start", "figures"))).alias(
            "by_month"
        )
    )
    metrics = try_element_at("by_month", col("month_start"))
    month_spine = explode(sequence(first_month, last_month, expr("INTERVAL 1 MONTH")))
    monthly_series = totals_by_type.withColumn("month_start", month_spine).select(
        "incident_type",
        "month_start",
        zero_if_null(metrics["projects"]).alias("projects"),
        zero_if_null(metrics["obligated"]).cast(MONEY_TOTAL).alias("obligated"),
    )
    month_window = Window.partitionBy("incident_type").orderBy("month_start")
    prior_year_amount = lag("obligated", 12).over(month_window)
    return monthly_series.withColumns(
        {
            "trailing_year": F.sum("obligated").over(
                month_window.rowsBetween(-11, Window.currentRow)
            ),
            "growth": when(
                prior_year_amount > 0,
                safe_divide(col("obligated"), prior_year_amount) - 1,
            ),
        }
    )


def compute_wait_percentiles(projects: DataFrame) -> DataFrame:
    """Compute exact statistics for the days from declaration to first obligation, by state and damage category.

    Excludes projects that are missing either date or were obligated before the declaration.
    """
    group_keys = ("state_abbreviation", "damage_category_code")
    waits = projects.withColumn(
        "days", datediff("first_obligation_date", "declaration_date")
    ).filter("days >= 0")
    return (
        compute_value_ranks(waits, group_keys, "days")
        .groupBy(*group_keys)
        .agg(
            F.sum("copies").alias("projects"),
            safe_divide(F.sum(col("days") * col("copies")), F.sum("copies")).alias(
                "mean_days"
            ),
            quantile("days", Fraction(1, 2)).alias("median_days"),
            quantile("days", Fraction(9, 10)).alias("p90_days"),
            F.max("days").alias("max_days"),
        )
    )


def compute_obligation_curve(projects: DataFrame) -> DataFrame:
    """Compute each disaster's obligations and cumulative share by calendar month since its earliest declaration."""
    monthly_totals = projects.groupBy(
        "disaster_number", month_index("first_obligation_date").alias("month")
    ).agg(
        F.min("declaration_date").alias("declared"),
        count("*").alias("projects"),
        sum_or_zero("total_obligated").alias("obligated"),
    )
    disaster_window = Window.partitionBy("disaster_number")
    # Projects with no obligation yet count toward the earliest declaration date, so filter them out afterwards.
    months_after = col("month") - month_index(F.min("declared").over(disaster_window))
    obligated_months = monthly_totals.withColumn("months_after", months_after).filter(
        isnotnull("months_after")
    )
    cumulative = F.sum("obligated").over(disaster_window.orderBy("months_after"))
    return obligated_months.select(
        "disaster_number",
        "months_after",
        "projects",
        "obligated",
        cumulative.alias("cumulative_obligated"),
        safe_divide(cumulative, F.sum("obligated").over(disaster_window)).alias(
            "cumulative_share"
        ),
    )


def compute_daily_backlog(
    projects: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute the daily count, cost, inflow and outflow of projects that are declared but not yet obligated.

    Each project emits a +1 event at declaration and a -1 event at first obligation. The backlog is their running sum.
    """
    declared = col("declaration_date").cast("date")
    obligated = col("first_obligation_date").cast("date")
    events = array(
        struct(declared.alias("full_date"), lit(1).alias("step")),
        struct(obligated.alias("full_date"), lit(-1).alias("step")),
    )
    backlog_projects = projects.filter(
        declared.isNotNull() & (obligated.isNull() | (obligated > declared))
    )
    date_range = single_row(
        projects.sparkSession,
        first_day=date_literal(first_day),
        last_day=date_literal(last_day),
    )
    step = col("step")
    daily_changes = (
        backlog_projects.select(inline(events), "project_amount")
        .filter(col("full_date") <= date_literal(last_day))
        .unionByName(date_spine(date_range), allowMissingColumns=True)
        .groupBy("full_date")
        .agg(
            count_if(step == 1).alias("entered"),
            count_if(step == -1).alias("cleared"),
            sum_or_zero(
                when(step == 1, col("project_amount")).otherwise(-col("project_amount"))
            ).alias("net"),
        )
    )
    running_window = Window.orderBy("full_date")
    return daily_changes.select(
        "full_date",
        F.sum(col("entered") - col("cleared"))
        .over(running_window)
        .alias("waiting_projects"),
        F.sum("net").over(running_window).alias("waiting_amount"),
        "entered",
        "cleared",
    ).filter(col("full_date") >= date_literal(first_day))
