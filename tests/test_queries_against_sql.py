"""Check that every query with a SQL equivalent matches DuckDB on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from reliefledger.catalog import QUERIES
from reliefledger.operators.ranking import last_per_key
from reliefledger.schemas import PROJECT_KEY
from reliefledger.sql_checks import sql_files
from tests.comparing import assert_matches_sql, get_physical_plan

QUERIES_WITH_SQL = [name for name in QUERIES if name in sql_files()]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, since a single query on such small tables leaves most cores idle."""
    dataset_dirs = {"sample": data_dir, "awkward": awkward_dir, "empty": empty_dir}

    def run_comparison(name, tables):
        result_df = QUERIES[name](spark.newSession(), dataset_dirs[tables])
        assert_matches_sql(name, result_df, dataset_dirs[tables])
        return result_df

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["tables"]): pool.submit(run_comparison, **case)
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_sql(comparisons, name, tables):
    result_df = comparisons[name, tables].result()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_queries_without_sql_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_stored_project_fingerprint_matches_source_update(spark, awkward_dir, tmp_path):
    QUERIES["upsert_project_updates"](spark, awkward_dir).write.parquet(
        str(tmp_path / "stored_projects.parquet")
    )
    stored_df = QUERIES["row_fingerprint"](spark, str(tmp_path))
    latest_df = last_per_key(
        QUERIES["fingerprint_records"](spark, awkward_dir), PROJECT_KEY, ["update_id"]
    )
    assert (
        set()
        < set(latest_df.select(*stored_df.columns).collect())
        <= set(stored_df.collect())
    )
