"""The first few rows of each group.

A filter on ``row_number`` is planned as a group limit that also runs before the shuffle. Each map
task therefore sends at most ``limit`` rows of a group, however many rows the group has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, row_number


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    place: str = "place",
) -> DataFrame:
    """The first ``limit`` rows of each group, numbered from 1 in the column ``place``."""
    numbered = rows.withColumn(
        place, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return numbered.filter(col(place) <= limit)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """The row of each key that comes first in ``order``."""
    return top_n_per_group(rows, keys, order, 1, "_place").drop("_place")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """The row of each key that comes last in ``order``, where null comes before every value."""
    return first_per_key(rows, keys, [desc_nulls_last(name) for name in order])
