"""Cleaning transformations that convert raw string records to typed records.

Each is a projection, so chaining them runs in a single pass with no shuffle. Columns missing from the
input are skipped rather than added, because an upsert treats a missing column differently from a null one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnan, substring, when

from reliefledger.functions.parsing import parse_amount, parse_integer, parse_timestamp
from reliefledger.functions.text import is_null_sentinel


def rename_columns(rows: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by exact, case-sensitive match. Unmapped columns are unchanged."""
    return rows.toDF(*(column_mapping.get(name, name) for name in rows.columns))


def coerce_integers(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Parse the named columns as integers. Invalid values become null."""
    return _convert_columns(rows, names, parse_integer)


def coerce_timestamps(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Parse the named columns as UTC timestamps. Invalid values become null."""
    return _convert_columns(rows, names, parse_timestamp)


def coerce_amounts(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Parse monetary amounts to cent precision. Invalid or missing values become 0; overflows become null."""
    return _convert_columns(rows, names, parse_amount)


def nullify_sentinels(rows: DataFrame) -> DataFrame:
    """Replace sentinel values in string columns and NaN in floating-point columns with null."""
    string_cols = [name for name, dtype in rows.dtypes if dtype == "string"]
    float_cols = [name for name, dtype in rows.dtypes if dtype in ("float", "double")]
    rows = _convert_columns(
        rows, string_cols, lambda text: when(~is_null_sentinel(text), text)
    )
    return _convert_columns(
        rows, float_cols, lambda number: when(~isnan(number), number)
    )


def truncate_strings(rows: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Truncate string columns to their maximum widths, measured in code points."""
    return rows.withColumns(
        {
            name: substring(name, 1, widths[name])
            for name in rows.columns
            if name in widths
        }
    )


def _convert_columns(
    rows: DataFrame, names: Iterable[str], convert: Callable[[Column], Column]
) -> DataFrame:
    target_cols = set(names)
    return rows.withColumns(
        {
            name: convert(rows[f"`{name}`"])
            for name in rows.columns
            if name in target_cols
        }
    )
