"""Key-based merges of a batch into a table: upsert and insert-if-absent.

DataFrames are unordered, so each merge takes the columns that define arrival order. Rows that tie
on those columns must be exact duplicates. Keys are compared exactly and must not be null.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    isnull,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from reliefledger.operators.constraints import require_columns
from reliefledger.operators.ranking import first_per_key, last_per_key
from reliefledger.operators.skew import MAX_BROADCAST_ROWS

# Each Bloom filter block has 512 bits. This many keys per block gives a false positive rate of about 1%.
KEYS_PER_BLOOM_BLOCK = 50
# Maximum number of blocks to broadcast (32 MB of bits). Beyond this limit, each block holds more keys.
MAX_FILTER_BLOCKS = 500_000


def is_large_batch(change_count: int | None) -> bool:
    """Return True if the batch is known to be too large to broadcast its keys."""
    return change_count is not None and change_count > MAX_BROADCAST_ROWS


def filter_matching_rows(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows whose keys appear in ``changes``.

    Applied before an outer join from ``changes``, this lets Spark broadcast the changed keys if they are
    small enough, which avoids shuffling the target. Otherwise both joins share one shuffle.
    """
    return target.join(changes.select(*keys).distinct(), list(keys), "left_semi")


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    supplied_when: Mapping[str, Column] | None = None,
    defaults: Mapping[str, Column] | None = None,
    change_count: int | None = None,
    arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return ``target`` with ``changes`` upserted, as if applied one at a time in arrival order.

    The latest change wins, including its nulls, and no rows are deleted. A column missing from ``changes``
    keeps its value in existing rows and takes its ``defaults`` entry, or null, in new rows.
    ``supplied_when`` applies the same rule per row: it maps a column to the condition under which
    a change supplies it. If ``change_count`` is given, unmatched target rows skip the shuffle: all of them
    when the changed keys can be broadcast, and otherwise those excluded by a Bloom filter on the keys.
    ``arrange`` is then applied to all shuffled rows.
    """
    require_columns(changes, [*keys, *order])
    if is_large_batch(change_count):
        candidates, unmatched_df = _split_by_bloom_filter(
            target, changes, keys, change_count
        )
        merged_df = upsert(
            candidates,
            changes,
            keys,
            order,
            supplied_when=supplied_when,
            defaults=defaults,
        )
        return unmatched_df.union(arrange(merged_df))
    can_broadcast = change_count is not None
    # The count includes duplicates, so the keys can be broadcast without a shuffle to deduplicate them.
    changed_keys = (
        broadcast(changes.select(*keys))
        if can_broadcast
        else changes.select(*keys).distinct()
    )
    matched_df, unmatched_df = (
        target.join(changed_keys, list(keys), how).select(*target.columns)
        for how in ("left_semi", "left_anti")
    )
    if not supplied_when and set(target.columns) <= set(changes.columns):
        latest_changes = last_per_key(changes, keys, order).select(*target.columns)
        return (
            unmatched_df.union(arrange(latest_changes))
            if can_broadcast
            else arrange(unmatched_df.union(latest_changes))
        )
    merged_df = _upsert_columns(
        matched_df if can_broadcast else target,
        changes,
        keys,
        order,
        supplied_when or {},
        defaults or {},
    )
    return (
        unmatched_df.union(arrange(merged_df)) if can_broadcast else arrange(merged_df)
    )


def find_rows_to_insert(
    target: DataFrame, candidates: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the earliest candidate row for each key that is not already in the target."""
    require_columns(candidates, [*keys, *order])
    existing_df = filter_matching_rows(target, candidates, keys)
    return (
        first_per_key(candidates, keys, order)
        .join(existing_df, list(keys), "left_anti")
        .select(*candidates.columns)
    )


def _split_by_bloom_filter(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], change_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split the target into possible matches and definite non-matches without shuffling it.

    The changed keys are aggregated into a split-block Bloom filter, where each key sets one bit per word of its block.
    There are no false negatives, and false positives only add work to the merge.
    """
    # Cast to common key types, since equal values of different types can hash differently.
    key_schema = target.select(*keys).union(changes.select(*keys)).schema
    key_hash = xxhash64(
        *(col(key.name).cast(key.dataType) for key in key_schema)
    ).alias("_hash")
    block_index = pmod(
        "_hash",
        lit(min(math.ceil(change_count / KEYS_PER_BLOOM_BLOCK), MAX_FILTER_BLOCKS)),
    )
    bit_masks = {
        f"_word{n}": expr(f"shiftleft(1L, INT(shiftright(_hash, {58 - 6 * n}) & 63))")
        for n in range(8)
    }
    words = (bit_or(mask).alias(word) for word, mask in bit_masks.items())
    bloom_filter = broadcast(
        changes.select(key_hash).groupBy(block_index.alias("_block")).agg(*words)
    )

    join_conditions = [
        block_index == col("_block"),
        *(col(word).bitwiseAND(mask) != 0 for word, mask in bit_masks.items()),
    ]
    hashed_df = target.select("*", key_hash)
    return tuple(
        hashed_df.join(bloom_filter, join_conditions, how).select(*target.columns)
        for how in ("left_semi", "left_anti")
    )


def _upsert_columns(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    supplied_when: Mapping[str, Column],
    defaults: Mapping[str, Column],
) -> DataFrame:
    value_cols = [name for name in target.columns if name not in keys]
    conditional_cols = [name for name in value_cols if name in supplied_when]
    unconditional_cols = [
        name
        for name in value_cols
        if name in changes.columns and name not in conditional_cols
    ]

    # Wrap values in structs to distinguish an explicit null from a value that was not supplied.
    arrival_order = struct(*order)
    latest_changes = changes.groupBy(*keys).agg(
        max_by(struct(*unconditional_cols), arrival_order).alias("_change"),
        *(
            max_by(struct(name), when(supplied_when[name], arrival_order)).alias(
                f"_new_{name}"
            )
            for name in conditional_cols
        ),
    )

    def merge_column(name: str) -> Column:
        value = col(name)
        if name in defaults:
            value = when(isnull("_stored"), defaults[name]).otherwise(value)
        if name in unconditional_cols or name in conditional_cols:
            struct_col = "_change" if name in unconditional_cols else f"_new_{name}"
            value = when(isnull(struct_col), value).otherwise(
                col(f"{struct_col}.{name}")
            )
        return value.alias(name)

    joined_df = target.withColumn("_stored", lit(True)).join(
        latest_changes, list(keys), "full"
    )
    return joined_df.select(*(merge_column(name) for name in target.columns))
