"""Tests comparing sketch-based estimates with exact results."""

import math
from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from reliefledger.reports import queries
from reliefledger.reports.applicants import find_frequent_category_sets
from reliefledger.reports.estimates import QUANTILES, estimate_amount_quantiles
from reliefledger.schemas import PROJECTS
from tests.builders import collect_column_by_key, make_df, project
from tests.comparing import run_duckdb


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def is_close_count(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_distinct_applicants_within_tolerance(spark, folder):
    _, exact = run_duckdb(
        folder,
        """SELECT grouping(state_abbreviation, declared), state_abbreviation, declared,
                  count(*), count(DISTINCT applicant_id)
           FROM (SELECT *, year(declaration_date) AS declared FROM stored_projects WHERE applicant_id IS NOT NULL)
           GROUP BY CUBE (state_abbreviation, declared)""",
    )
    estimates = {
        tuple(row[:4]): row.applicants
        for row in queries.approx_distinct_applicants(spark, folder).collect()
    }
    assert len(estimates) == len(exact)
    assert all(is_close_count(estimates[row[:4]], row[4]) for row in exact)


def test_approx_rolling_project_counts_within_tolerance(spark, folder):
    _, exact = run_duckdb(
        folder,
        """SELECT today, count(*) FILTER (received_at::DATE = today),
                  count(DISTINCT (disaster_number, pw_number)) FILTER (received_at::DATE = today),
                  count(DISTINCT (disaster_number, pw_number))
           FROM (SELECT DISTINCT received_at::DATE AS today FROM project_updates)
           JOIN project_updates ON received_at::DATE BETWEEN today - 29 AND today
           GROUP BY today""",
    )
    estimates = {
        tuple(row[:2]): row[2:]
        for row in queries.approx_rolling_updated_projects(spark, folder).collect()
    }
    assert len(estimates) == len(exact)
    assert all(all(map(is_close_count, estimates[row[:2]], row[2:])) for row in exact)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, folder):
    _, exact = run_duckdb(
        folder,
        """SELECT incident_type, damage_category_code, list(project_amount ORDER BY project_amount)
           FROM stored_projects WHERE project_amount IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        tuple(row[:2]): row
        for row in queries.approx_amount_quantiles(spark, folder).collect()
    }
    assert len(estimates) == len(exact)
    for *group_key, amounts in exact:
        row, tolerance = estimates[tuple(group_key)], len(amounts) / 1000 + 1
        assert (row.projects, row.max_amount) == (len(amounts), amounts[-1])
        for name, probability in QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= math.ceil(probability * len(amounts))
                <= max_rank + tolerance
            )


def test_approx_quantiles_handle_group_larger_than_sketch_and_amounts_beyond_double_precision(
    spark,
):
    row_count = 2_000_000
    min_amount = Decimal("9999999999000000.01")
    projects_df = spark.range(row_count).selectExpr(
        "'a' AS incident_type",
        "'b' AS damage_category_code",
        f"{min_amount} + id * 0.02 AS project_amount",
    )
    row = estimate_amount_quantiles(projects_df).first()
    for name, probability in QUANTILES.items():
        rank = (row[name] - min_amount) / Decimal("0.02") + 1
        assert rank == int(rank)
        assert abs(int(rank) - probability * row_count) <= row_count / 1000


def test_category_set_at_min_support_is_frequent(spark):
    codes = ["on"] * 7 + ["under"] * 6 + ["common"] * 337
    rows = [
        project(n, applicant_id=str(n), damage_category_code=code)
        for n, code in enumerate(codes)
    ]
    assert collect_column_by_key(
        find_frequent_category_sets(make_df(spark, PROJECTS, rows)),
        "claims",
        "categories",
    ) == {"on": 7, "common": 337}
