"""Project lookups by disaster, state or declaration date.

Each predicate is pushed down to the Parquet reader. The project table's layout keeps each file's value range narrow
for all three, so the reader can skip files based on their statistics.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, min_by, struct

from reliefledger.functions.dates import date_literal
from reliefledger.schemas import DAY_COLUMN, PROJECTS
from reliefledger.storage.warehouse import Snapshot


def find_projects(snapshot: Snapshot, *predicates: Column) -> DataFrame:
    """Return the rows of the project table that match all predicates."""
    return reduce(
        DataFrame.where, predicates, snapshot.read(PROJECTS, with_day=True)
    ).drop(DAY_COLUMN)


def for_disaster(disaster_number: int | None) -> Column:
    return col("disaster_number") == lit(disaster_number)


def in_state(state: str | None) -> Column:
    """Build a case- and whitespace-sensitive state predicate. None matches no rows."""
    return col("state_abbreviation") == lit(state)


def declared_between(start_date: date, end_date: date) -> Column:
    """Build an inclusive range predicate on the declaration date. Null dates never match.

    Adopted files have no ``DAY_COLUMN`` value, so they cannot be pruned on that column.
    """
    bounds = (date_literal(start_date), date_literal(end_date))
    stored_day = col(DAY_COLUMN)
    return (stored_day.isNull() | stored_day.between(*bounds)) & col(
        "declaration_date"
    ).cast("date").between(*bounds)


def run_project_lookups(
    snapshot: Snapshot,
    disaster_number: int | None,
    state: str | None,
    date_range: tuple[date, date],
) -> DataFrame:
    """Union the results of the disaster, state and date lookups, labelled by the ``lookup`` column."""
    predicates = {
        "disaster": for_disaster(disaster_number),
        "state": in_state(state),
        "date": declared_between(*date_range),
    }
    results = (
        find_projects(snapshot, predicate).select(lit(name).alias("lookup"), "*")
        for name, predicate in predicates.items()
    )
    return reduce(DataFrame.union, results)


def most_frequent_value(projects: DataFrame, column: str) -> object:
    """Return the most frequent non-null value, or None if there is none. Ties resolve to the smallest value."""
    counts = projects.filter(isnotnull(column)).groupBy(column).count()
    return counts.agg(min_by(column, struct(-col("count"), column))).first()[0]
