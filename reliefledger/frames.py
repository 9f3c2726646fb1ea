"""Helpers that build small DataFrames from literals and scalar subqueries without starting a Python worker."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, explode, lit


def empty_frame(spark: SparkSession, schema_ddl: str) -> DataFrame:
    """Return an empty DataFrame with the given DDL schema. The optimizer prunes it from joins and unions."""
    return spark.sql(
        f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema_ddl}>>)) LIMIT 0"
    )


def single_row(spark: SparkSession, **values: Column) -> DataFrame:
    """Return a single-row DataFrame of literals or scalar subqueries."""
    return spark.range(1, numPartitions=1).select(
        *(value.alias(name) for name, value in values.items())
    )


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery."""
    return df.agg(count("*")).scalar()


def frame_from_strings(
    spark: SparkSession, column_name: str, values: Iterable[str]
) -> DataFrame:
    """Return a single-column DataFrame with one row per string. Intended for small lists."""
    return single_row(spark, **{column_name: explode(lit(list(values)))})
