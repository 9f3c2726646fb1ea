"""Surrogate key generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, monotonically_increasing_id

from reliefledger.operators.ordered import SlicedWindow


def max_key(df: DataFrame, key_col: str) -> Column:
    """Return a scalar subquery for the maximum existing key, with a lower bound of 0."""
    return df.agg(greatest(F.max(key_col), lit(0))).scalar()


def with_unique_keys(df: DataFrame, key_col: str, after: Column | int = 0) -> DataFrame:
    """Assign unique keys greater than ``after`` without a shuffle. The keys may have gaps.

    The keys depend on the partitioning, so write them out before anything references them.
    """
    return df.withColumn(key_col, monotonically_increasing_id() + 1 + after)


def with_consecutive_keys(
    df: DataFrame, key_col: str, order: Sequence[str], after: Column | int = 0
) -> DataFrame:
    """Assign consecutive keys starting at ``after + 1``, sorted by ``order``, which must have no ties."""
    numbered_df = SlicedWindow.fit(df, [], order).apply(df, sums={key_col: lit(1)})
    return numbered_df.withColumn(key_col, col(key_col) + after)
