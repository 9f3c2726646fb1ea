"""Helpers for comparing Spark results with DuckDB results and with each other."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb

from reliefledger.schemas import MONEY, RECORD
from reliefledger.sql_checks import read_check_sql

# Columns with more than one valid value. They are excluded from the comparison and checked by other tests.
NONDETERMINISTIC_COLUMNS = {
    "fact_disaster_metrics": ["fact_key"],
    "fact_project_samples": ["project_id"],
    "record_run_outcomes": ["control_id"],
    "fingerprint_records": ["fingerprint"],
    "stream_drop_redeliveries": [
        "update_id",
        "received_at",
        "project_status",
        "project_amount",
    ],
}
# Queries that return JSON numbers as strings, which each engine formats differently.
RAW_JSON_QUERIES = ("scan_feed_pages", "unnest_envelope")


def connect(data_dir):
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def run_duckdb(data_dir, sql):
    """Run a query over the input tables in ``data_dir`` and return its column names and rows."""
    with connect(data_dir) as connection:
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def assert_matches_sql(query_name, result_df, data_dir):
    columns, expected = run_duckdb(data_dir, read_check_sql(query_name))
    result_df = result_df.drop(*NONDETERMINISTIC_COLUMNS.get(query_name, []))
    assert result_df.columns == columns
    actual = result_df.collect()
    if query_name in RAW_JSON_QUERIES:
        actual, expected = (
            _normalize_amounts(rows, columns) for rows in (actual, expected)
        )
    assert_same_rows(actual, expected)


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order. Floats are compared with a tolerance, all other values exactly."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"\n{actual_row}\n{expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row):
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [(value is not None, type(value).__name__, value) for value in floats_last]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def _normalize_amounts(rows, columns):
    def normalize(text):
        try:
            return repr(float(text))
        except (TypeError, ValueError):
            return text

    amount_columns = RECORD.columns_of(MONEY)
    return [
        [
            normalize(value) if name in amount_columns else value
            for name, value in zip(columns, row)
        ]
        for row in rows
    ]
