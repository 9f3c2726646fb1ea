"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from reliefledger.catalog import QUERIES
from reliefledger.models.county_index import county_cost_index
from reliefledger.operators.merge import upsert
from reliefledger.operators.skew import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    filter_by_keys,
)
from reliefledger.plans.facts import aggregate_disaster_metrics, build_samples_fact
from reliefledger.plans.loads import merge_updates
from reliefledger.plans.records import clean_landed
from reliefledger.sources.envelopes import parse_pages, explode_records
from reliefledger.sources.landed import (
    FEED_PAGES,
    FEED_RECORDS,
    PROJECT_UPDATES,
    STORED_PROJECTS,
    read_table,
)
from tests.builders import RUN_TIME
from tests.comparing import get_physical_plan


@pytest.fixture
def projects(spark, data_dir):
    return read_table(spark, data_dir, STORED_PROJECTS)


def test_cleaning_avoids_shuffles_and_python_udfs(spark, data_dir):
    assert not re.search(
        "Exchange|Python",
        get_physical_plan(clean_landed(read_table(spark, data_dir, FEED_RECORDS))),
    )


def test_page_json_is_parsed_once(spark, data_dir):
    assert (
        get_physical_plan(
            explode_records(parse_pages(read_table(spark, data_dir, FEED_PAGES)))
        ).count("parseJson")
        == 1
    )


def test_scan_feed_pages_does_not_reparse_json(spark, data_dir):
    assert "parseJson" not in get_physical_plan(
        QUERIES["scan_feed_pages"](spark, data_dir)
    )


def test_county_index_plan_does_not_grow_with_iterations(projects):
    plan = get_physical_plan(county_cost_index(projects, sweeps=3))
    assert (plan.count("FileScan"), plan.count("Join")) == (2, 1)


def test_disaster_metrics_use_column_pruning_and_partial_aggregation(projects):
    plan = get_physical_plan(aggregate_disaster_metrics(projects))
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan
    assert len(re.findall(r"\w+:", re.search("ReadSchema: (.*)", plan)[1])) == 5


def test_samples_fact_avoids_shuffle(projects):
    plan = get_physical_plan(build_samples_fact(projects, RUN_TIME))
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(project_amount)]" in plan


def test_upsert_drops_superseded_updates_before_shuffle(spark, data_dir, projects):
    plan = get_physical_plan(
        merge_updates(projects, read_table(spark, data_dir, PROJECT_UPDATES))
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_small_full_row_upsert_uses_single_shuffle_of_changes(spark):
    target_df, changes_df = (
        spark.range(row_count).selectExpr("id % 7 AS key", "id AS arrival")
        for row_count in (7, 20)
    )
    merged_df = upsert(target_df, changes_df, ["key"], ["arrival"], change_count=20)
    assert get_physical_plan(merged_df).count("Exchange hashpartitioning") == 1
    assert sorted(row.arrival for row in merged_df.collect()) == list(range(13, 20))


@pytest.mark.parametrize(
    "name", ["largest_projects_per_disaster", "check_load_constraints"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, name):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_physical_plan(QUERIES[name](spark, data_dir)),
    )


def test_small_key_filter_is_pushed_down_to_scan(spark, projects):
    affected_keys_df = spark.range(3).withColumnRenamed("id", "disaster_number")
    plan = get_physical_plan(
        filter_by_keys(
            aggregate_disaster_metrics(projects), affected_keys_df, "disaster_number"
        )
    )
    assert "PushedFilters: [In(disaster_number" in plan


@pytest.mark.parametrize(
    ("row_count", "is_broadcast"),
    [(MAX_BROADCAST_ROWS, True), (MAX_BROADCAST_ROWS + 1, False)],
)
def test_only_small_tables_are_broadcast(spark, settings, row_count, is_broadcast):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = spark.range(10).join(
        broadcast_if_small(spark.range(row_count), row_count), "id"
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
