"""Uniqueness, not-null and length constraints, which Parquet does not enforce.

A rule set maps each rule name to an expression that is true for rows that violate the rule.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    when,
)

from reliefledger.functions.text import exceeds_length
from reliefledger.schemas import Table

log = logging.getLogger(__name__)


class ConstraintError(ValueError):
    """Raised when rows violate a constraint. No part of the batch is published."""

    def __init__(self, violations: Mapping[str, int]):
        super().__init__(
            ", ".join(
                f"{count} rows break {rule}"
                for rule, count in violations.items()
                if count
            )
        )
        self.violations = violations


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"The input lacks these columns: {', '.join(missing)}")


def require_no_violations(violations: Mapping[str, int]) -> None:
    if any(violations.values()):
        raise ConstraintError(violations)


def null_rules(table: Table) -> dict[str, Column]:
    return {
        f"null_{field.name}": isnull(field.name)
        for field in table.fields
        if field.required
    }


def width_rules(table: Table) -> dict[str, Column]:
    return {
        f"{name}_too_long": exceeds_length(col(name), width)
        for name, width in table.widths.items()
    }


def write_constraints(table: Table) -> dict[str, Column]:
    """Return the rules to observe during a write. Pass the violation counts to ``enforce_write_constraints``."""
    return null_rules(table) | width_rules(table)


def enforce_write_constraints(table: Table, violations: Mapping[str, int]) -> None:
    """Raise on nulls in required columns. Overlong strings are stored unchanged and only log a warning."""
    require_no_violations({rule: violations[rule] for rule in null_rules(table)})
    if width_violations := {
        rule: violations[rule] for rule in width_rules(table) if violations[rule]
    }:
        log.warning(
            "%s holds texts that exceed their width: %s", table.name, width_violations
        )


def violated_rules(rules: Mapping[str, Column]) -> Column:
    """Return an array naming the rules that a row violates. A rule that evaluates to null is not violated."""
    return array_compact(
        array(*(when(is_violated, name) for name, is_violated in rules.items()))
    )


def violates_any_rule(rules: Mapping[str, Column]) -> Column:
    """Return a non-null boolean column that is true if the row violates any rule."""
    return coalesce(reduce(or_, rules.values()), lit(False))


def check_constraints(df: DataFrame, table: Table) -> DataFrame:
    """Count the rows that violate each table constraint and return (rule, violations).

    ``repeated_key`` counts duplicates beyond the first row of each natural key, and ``repeated_serial``
    does the same for the surrogate key. As in SQL, keys containing a null never conflict.
    """
    rules = write_constraints(table)
    violation_counts = df.agg(
        *(count_if(is_violated).alias(name) for name, is_violated in rules.items())
    )
    unique_keys = {
        "repeated_key": list(table.key),
        "repeated_serial": [table.serial] if table.serial else [],
    }
    violation_counts = violation_counts.withColumns(
        {name: _count_duplicates(df, key) for name, key in unique_keys.items() if key}
    )
    return violation_counts.unpivot([], violation_counts.columns, "rule", "violations")


def _count_duplicates(df: DataFrame, key: list[str]) -> Column:
    key_counts = df.dropna(subset=key).groupBy(*key).count()
    return key_counts.agg(coalesce(F.sum(col("count") - 1), lit(0))).scalar()
