"""Tests for reading input files with missing columns through the catalog queries and the CLI."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from reliefledger.catalog import QUERIES
from reliefledger.plans.loads import load_landed, load_updates
from reliefledger.sources.landed import (
    FEED_PAGES,
    FEED_RECORDS,
    PROJECT_UPDATES,
    STORED_PROJECTS,
)
from tests.builders import (
    make_arrow_table,
    collect_by_key,
    collect_column_by_key,
    make_landed_record,
    project,
    update,
    write_rows,
)

DECLARATION_DATE = datetime(2019, 3, 3)
STORED_ROWS = [
    project(number, project_amount=5, county="Old", declaration_date=DECLARATION_DATE)
    for number in (1, 2, 3)
]


@pytest.fixture
def deliver(tmp_path):
    """Provide a helper that adds a file to an input table, omitting given columns, and returns the data directory."""
    write_rows(tmp_path / "stored_projects.parquet", STORED_PROJECTS, STORED_ROWS)

    def write_input_file(table, rows, *omitted_columns):
        table_dir = tmp_path / f"{table.name}.parquet"
        table_dir.mkdir(exist_ok=True)
        file_path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table(table, rows).drop_columns(omitted_columns), file_path
        )
        return str(tmp_path)

    return write_input_file


def collect_project_values(df):
    return {
        key: (row.project_amount, row.county, row.declaration_date)
        for key, row in collect_by_key(df).items()
    }


def test_landed_records_without_amount_column_preserve_stored_amounts(spark, deliver):
    input_dir = deliver(
        FEED_RECORDS,
        [make_landed_record(1, county="New"), make_landed_record(2, pwNumber="4")],
        "projectAmount",
    )
    assert collect_column_by_key(
        QUERIES["load_landed_records"](spark, input_dir), "project_amount"
    ) == {"1": 5, "2": 5, "3": 5, "4": None}
    assert "project_amount" not in QUERIES["conform_columns"](spark, input_dir).columns
    assert (
        QUERIES["clean_feed_records"](spark, input_dir)
        .filter("is_valid AND project_amount IS NULL")
        .count()
        == 2
    )
    assert QUERIES["report_cleaning_losses"](spark, input_dir).count() > 0


@pytest.mark.parametrize("name", ["upsert_project_updates", "upsert_supplied_columns"])
def test_partial_updates_preserve_omitted_columns(spark, deliver, name):
    input_dir = deliver(
        PROJECT_UPDATES,
        [update(1, 1, project_status="New")],
        "county",
        "project_amount",
    )
    row = collect_by_key(QUERIES[name](spark, input_dir))["1"]
    assert (row.county, row.project_amount, row.project_status) == ("Old", 5, "New")


def test_each_landed_file_updates_only_columns_in_its_schema(spark, deliver):
    deliver(
        FEED_RECORDS,
        [make_landed_record(2, county="Second"), make_landed_record(3, pwNumber="2")],
        "projectAmount",
        "declarationDate",
    )
    input_dir = deliver(
        FEED_RECORDS,
        [make_landed_record(1, projectAmount="7"), make_landed_record(4, pwNumber="3")],
        "county",
    )
    expected = {
        "1": (7, "Second", None),
        "2": (5, None, DECLARATION_DATE),
        "3": (0, "Old", None),
    }
    assert (
        collect_project_values(QUERIES["load_landed_records"](spark, input_dir))
        == expected
    )


def test_column_missing_from_one_feed_keeps_value_from_another(spark, deliver):
    deliver(FEED_PAGES, [])
    deliver(
        FEED_RECORDS,
        [make_landed_record(1, county="Landed", projectAmount="7")],
        "declarationDate",
    )
    input_dir = deliver(
        PROJECT_UPDATES, [update(1, 1, project_amount=9)], "county", "declaration_date"
    )
    merged_df = QUERIES["consolidate_feeds"](spark, input_dir)
    assert collect_project_values(merged_df)["1"] == (9, "Landed", DECLARATION_DATE)
    assert collect_column_by_key(merged_df, "last_feed") == {
        "1": "project_updates",
        "2": None,
        "3": None,
    }
