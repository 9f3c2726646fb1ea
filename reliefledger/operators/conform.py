"""Transformations that conform a batch to its target table's schema."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from reliefledger.functions.dates import time_literal
from reliefledger.schemas import (
    ABSENT_FIELDS,
    AUDIT_COLUMNS,
    RUN_TIME,
    TIMESTAMP,
    Table,
)


def conform_columns(
    df: DataFrame, table: Table, keep_cols: Iterable[str] = ()
) -> tuple[DataFrame, list[str]]:
    """Drop columns not in the table schema or ``keep_cols``. Return the result and the sorted dropped names."""
    dropped_cols = sorted(set(df.columns) - {*table.columns, *keep_cols})
    return df.drop(*dropped_cols), dropped_cols


def add_missing_columns(df: DataFrame, table: Table) -> DataFrame:
    """Add missing table columns as null, for callers that do not distinguish missing from null."""
    missing_fields = [field for field in table.fields if field.name not in df.columns]
    return df.withColumns(
        {field.name: lit(None).cast(field.type) for field in missing_fields}
    ).drop(ABSENT_FIELDS)


def add_null_audit_columns(df: DataFrame) -> DataFrame:
    """Add any missing audit timestamp columns as null.

    Audit timestamps mark manually entered rows, so a row ingested from the source has none
    and clears those of the row it replaces.
    """
    return df.withColumns(
        {
            name: lit(None).cast(TIMESTAMP)
            for name in AUDIT_COLUMNS
            if name not in df.columns
        }
    )


def cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the table's columns in schema order. In ANSI mode, an invalid cast raises an error."""
    return df.selectExpr(
        *(
            f"CAST({f.name} AS {f.type.simpleString()}) AS {f.name}"
            for f in table.fields
        )
    )


def cluster_and_sort(df: DataFrame, table: Table) -> DataFrame:
    """Range-partition by ``cluster_by`` (or the key) and sort each partition by key. A hot value spans many ranges."""
    return df.repartitionByRange(
        *map(expr, table.cluster_by or table.key)
    ).sortWithinPartitions(*table.key)


def column_defaults(table: Table, run_time: datetime) -> dict[str, Column]:
    """Return the table's declared defaults as column expressions."""
    return {
        field.name: (
            time_literal(run_time)
            if field.default is RUN_TIME
            else lit(field.default).cast(field.type)
        )
        for field in table.fields
        if field.default is not None
    }


def apply_defaults(df: DataFrame, table: Table, run_time: datetime) -> DataFrame:
    """Add missing columns that have a default value. Explicit nulls in the batch are preserved."""
    defaults = column_defaults(table, run_time)
    return df.withColumns(
        {name: value for name, value in defaults.items() if name not in df.columns}
    )
