"""Tests for batch cleaning, schema conformance and validation."""

from datetime import datetime

import pytest
from pyspark.errors import ArithmeticException

from reliefledger.operators import cleaning, conform
from reliefledger.operators.constraints import check_constraints
from reliefledger.plans.records import clean_landed, to_stored_columns
from reliefledger.schemas import DIM_LOCATION, ETL_CONTROL, MONEY, TEXT, Field, Table
from reliefledger.sources.landed import FEED_RECORDS, read_feed_records
from tests.builders import RUN_TIME, collect_column_by_key, make_df, make_landed_record


def test_rename_is_case_sensitive_and_preserves_unmapped_columns(spark):
    df = spark.sql("SELECT 1 AS hash, 2 AS PWNUMBER, 3 AS extra")
    renamed_df = cleaning.rename_columns(
        df, {"hash": "hash_value", "pwNumber": "pw_number"}
    )
    assert renamed_df.columns == ["hash_value", "PWNUMBER", "extra"]


def test_coercion_does_not_add_missing_columns(spark):
    df = spark.sql("SELECT '5' AS present")
    assert cleaning.coerce_amounts(df, ["present", "absent"]).first().asDict() == {
        "present": 5
    }


def test_sentinels_and_nan_become_null(spark):
    df = spark.sql("SELECT 'nan' AS a, 'NaN' AS b, DOUBLE('NaN') AS c, 0D AS d, 0 AS e")
    assert tuple(cleaning.nullify_sentinels(df).first()) == (None, "NaN", None, 0.0, 0)


def test_strings_are_truncated_by_code_point(spark):
    df = spark.sql("SELECT 'a😀é漢z' AS cut, 'a😀é漢z' AS whole")
    assert tuple(cleaning.truncate_strings(df, {"cut": 4}).first()) == (
        "a😀é漢",
        "a😀é漢z",
    )


def test_unknown_columns_are_dropped_and_reported_in_order(spark, awkward_dir, caplog):
    records_df, dropped_columns = to_stored_columns(
        read_feed_records(spark, awkward_dir)
    )
    assert dropped_columns == ["intakeChannel", "received_at"]
    assert not set(dropped_columns) & set(records_df.columns)
    assert "intakeChannel, received_at" in caplog.text


def test_defaults_fill_missing_columns_but_not_explicit_nulls(spark):
    df = spark.sql("SELECT 'p' AS process_name, CAST(NULL AS BIGINT) AS last_offset")
    actual = conform.apply_defaults(df, ETL_CONTROL, RUN_TIME).first().asDict()
    assert actual == {
        "process_name": "p",
        "last_offset": None,
        "records_processed": 0,
        "status": "IDLE",
    }


def test_existing_audit_timestamps_are_preserved(spark):
    df = conform.add_null_audit_columns(
        spark.sql("SELECT TIMESTAMP_NTZ '2020-01-01' AS created_at")
    )
    assert df.first().asDict() == {
        "created_at": datetime(2020, 1, 1),
        "updated_at": None,
    }


def test_cast_converts_values_and_raises_on_overflow(spark):
    table = Table("t", (Field("name", TEXT), Field("amount", MONEY)))
    assert tuple(
        map(
            str,
            conform.cast_to_schema(
                spark.sql("SELECT 2.675 amount, 7 name"), table
            ).first(),
        )
    ) == (
        "7",
        "2.68",
    )
    with pytest.raises(ArithmeticException):
        conform.cast_to_schema(
            spark.sql("SELECT 10000000000000000 amount, 7 name"), table
        ).collect()


def test_each_load_rule_violation_marks_record_invalid(spark):
    cases = [
        {},
        {"hash": "h" * 64, "damageCategoryDescrip": "d" * 300, "projectAmount": "junk"},
        {"hash": "h" * 65},
        {"pwNumber": ""},
        {"disasterNumber": "1.0"},
        {"mitigationAmount": "1e16"},
    ]
    cleaned_df = clean_landed(
        make_df(
            spark,
            FEED_RECORDS,
            [
                make_landed_record(seq, **overrides)
                for seq, overrides in enumerate(cases)
            ],
        )
    )
    assert collect_column_by_key(cleaned_df, "is_valid", "ingest_seq") == {
        0: True,
        1: True,
        2: False,
        3: False,
        4: False,
        5: False,
    }


def test_constraint_violations_are_counted_per_rule(spark):
    rows = [
        (1, "A", "X"),
        (1, "A", "X"),
        (2, "A", "X"),
        (3, None, "X"),
        (4, None, "X"),
        (5, "s" * 21, "X"),
    ]
    df = make_df(
        spark, DIM_LOCATION, [dict(zip(DIM_LOCATION.columns, row)) for row in rows]
    )
    violations = collect_column_by_key(
        check_constraints(df, DIM_LOCATION).filter("violations > 0"),
        "violations",
        "rule",
    )
    assert violations == {
        "null_state": 2,
        "state_too_long": 1,
        "repeated_key": 2,
        "repeated_serial": 1,
    }
