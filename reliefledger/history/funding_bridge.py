"""Reconcile funding before and after a load, by disaster and state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from reliefledger.functions.money import zero_if_null, sum_or_zero
from reliefledger.operators.merge import filter_matching_rows
from reliefledger.operators.ranking import last_per_key
from reliefledger.schemas import PROJECT_KEY

MOVEMENTS = (
    "opening",
    "added",
    "moved_in",
    "moved_out",
    "filled",
    "blanked",
    "raised",
    "lowered",
)


def build_funding_bridge(projects: DataFrame, updates: DataFrame) -> DataFrame:
    """Return ``opening`` funding, movements and ``closing`` funding per disaster and state.

    Covers every group present before or after the merge. A new project counts as ``added``. A project that changes
    state counts as ``moved_out`` and ``moved_in`` at its old amount. The signed change to a stored amount is then
    attributed to the new state: as ``filled`` if it was null, ``blanked`` if it becomes null, and otherwise as
    ``raised`` or ``lowered``. Null amounts count as 0, and a null state forms its own group.

    Only projects with updates are joined. The rest are just aggregated.
    """
    state_amount = struct(
        col("state_abbreviation").alias("state"), col("project_amount").alias("amount")
    )
    before = filter_matching_rows(projects, updates, PROJECT_KEY).select(
        *PROJECT_KEY, state_amount.alias("old")
    )
    after = last_per_key(updates, PROJECT_KEY, ["update_id"]).select(
        *PROJECT_KEY, state_amount.alias("new")
    )

    amount_change = zero_if_null("new.amount") - zero_if_null("old.amount")
    movement_type = (
        when(isnull("old"), "added")
        .when(isnull("old.amount"), "filled")
        .when(isnull("new.amount"), "blanked")
        .when(amount_change > 0, "raised")
        .otherwise("lowered")
    )
    state_changed = expr("old IS NOT NULL AND old.state IS DISTINCT FROM new.state")
    entries = array(
        _movement_entry("new.state", movement_type, amount_change),
        when(
            state_changed,
            _movement_entry("old.state", lit("moved_out"), col("old.amount")),
        ),
        when(
            state_changed,
            _movement_entry("new.state", lit("moved_in"), col("old.amount")),
        ),
    )
    deltas = after.join(before, list(PROJECT_KEY), "left").select(
        "disaster_number", inline(array_compact(entries))
    )
    ledger = deltas.union(
        projects.select(
            "disaster_number", "state_abbreviation", lit("opening"), "project_amount"
        )
    )

    movement = col("movement")
    amount = col("amount")
    return ledger.groupBy("disaster_number", "state_abbreviation").agg(
        *(
            sum_or_zero(when(movement == name, amount)).alias(name)
            for name in MOVEMENTS
        ),
        sum_or_zero(when(movement == "moved_out", -amount).otherwise(amount)).alias(
            "closing"
        ),
    )


def _movement_entry(state_col: str, movement: Column, amount: Column) -> Column:
    return struct(
        col(state_col).alias("state_abbreviation"),
        movement.alias("movement"),
        amount.alias("amount"),
    )
