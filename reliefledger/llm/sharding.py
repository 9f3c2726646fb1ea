"""Hilbert curve sharding, which enables data skipping for filters on any of several metadata columns."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from reliefledger.llm.rows import columns_except, with_running_sums
from reliefledger.operators.skew import broadcast_if_small
from reliefledger.storage.scratch import materialize

SHARD_COLUMNS = ("curve_index", "shard", "slot")
# Each dimension's quantile boundaries are sent to every task, so their count is capped at 2**MAX_BITS.
MAX_BITS = 16


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    *,
    ties: Sequence[str] = ("doc_id",),
    size: Column | None = None,
    bits: int = 10,
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard`` and ``slot``, the zero-based row number within the shard.

    Each dimension is quantised into 2**``bits`` equal-frequency bins, with nulls first. Rows are sorted by the
    Hilbert index of their bins, then by ``ties``, and split into ``num_shards`` contiguous ranges whose row counts
    differ by at most one. If ``size`` is given, shards are balanced by total size instead, each differing from
    the mean by less than the largest row. Sizes that are null or less than 1 count as 1.

    A skewed cell can span several shards. Rows that tie on all sort keys get adjacent slots in arbitrary order.
    If there are fewer rows than shards, some shards are empty. Empty input produces empty output.
    Existing columns named like the three output columns are overwritten; all others are preserved.
    """
    if (
        num_shards < 1
        or not dimensions
        or not 1 <= bits <= min(MAX_BITS, 63 // len(dimensions))
    ):
        raise ValueError(
            f"Sharding needs a shard, a dimension, and 1 to {MAX_BITS} bits each but at most 63 in all"
        )
    dimension_boundaries = [
        _compute_quantile_boundaries(df, name, bits) for name in dimensions
    ]

    @arrow_udf("long")
    def curve_index(values: pa.Array) -> pa.Array:
        coordinates = [
            _quantise(column, boundaries)
            for column, boundaries in zip(values.flatten(), dimension_boundaries)
        ]
        return pa.array(hilbert_index(np.stack(coordinates), bits))

    indexed_df = df.select(
        struct(*columns_except(df, SHARD_COLUMNS)).alias("row"),
        curve_index(struct(*dimensions)).alias("curve_index"),
        struct(*ties, monotonically_increasing_id()).alias("tie"),
        (lit(1) if size is None else greatest(size, lit(1))).cast("long").alias("size"),
    )
    indexed_df = materialize(indexed_df, "located")
    total_size = indexed_df.agg(F.sum("size")).first()[0] or 1
    cumulative_df = with_running_sums(
        indexed_df, [], ["curve_index", "tie"], {"rank": lit(1), "reached": col("size")}
    )
    shard = expr(
        f"CAST(CAST(reached - size AS DECIMAL(28)) * {int(num_shards)} DIV {total_size} AS INT)"
    )
    sharded_df = cumulative_df.withColumn("shard", shard)
    shard_starts = sharded_df.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    joined_df = sharded_df.join(
        broadcast_if_small(materialize(shard_starts, "shard-starts"), num_shards),
        "shard",
    )
    return joined_df.select(
        "row.*", "curve_index", "shard", (col("rank") - col("first_rank")).alias("slot")
    )


def write_shards(
    sharded_df: DataFrame, path: str, dimensions: Sequence[str]
) -> DataFrame:
    """Write Parquet partitioned by shard and sorted by slot, and return a manifest of the output.

    The manifest has each shard's row count and ``min_`` and ``max_`` columns for every dimension. Parquet stores
    the same statistics per row group, which Spark uses for data skipping. ``path`` must not already exist.
    """
    sharded_df.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)
    min_max_columns = [
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    ]
    written_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
    return written_df.groupBy("shard").agg(count("*").alias("rows"), *min_max_columns)


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each point in ``coordinates``, which has shape (dimensions, points).

    This is a vectorised version of the transform in Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = coordinates.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask

    # The interleaved bits are the Gray code of the index.
    index = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = (index << 1) | ((index ^ (axis >> level)) & 1)
    return index


def _compute_quantile_boundaries(df: DataFrame, dimension: str, bits: int) -> pa.Table:
    """Return the minimum value of each non-empty quantile bin. Values are binned by their mid-rank percentile."""
    value_counts = materialize(
        df.groupBy(col(dimension).alias("value")).count(), "value-counts"
    )
    total_rows = value_counts.agg(F.sum("count")).first()[0] or 1
    cumulative_df = with_running_sums(
        value_counts, [], ["value"], {"reached": col("count")}
    ).filter(isnotnull("value"))
    bin_id = floor((col("reached") - col("count") / 2) / total_rows * 2**bits)
    return (
        cumulative_df.groupBy(bin_id.alias("level"))
        .agg(F.min("value").alias("start"))
        .toArrow()
        .sort_by("level")
    )


def _quantise(values: pa.Array, boundaries: pa.Table) -> np.ndarray:
    non_null_values = values.drop_null().to_numpy(zero_copy_only=False)
    boundary_indices = (
        np.searchsorted(boundaries["start"].to_numpy(), non_null_values, side="right")
        - 1
    )
    bin_ids = np.zeros(len(values), np.int64)
    bin_ids[values.is_valid().to_numpy(zero_copy_only=False)] = boundaries[
        "level"
    ].to_numpy()[boundary_indices]
    return bin_ids
