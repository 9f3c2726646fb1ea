"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from reliefledger.operators.ordered import SlicedWindow
from reliefledger.operators.skew import HotKeys, broadcast_if_small
from reliefledger.storage.scratch import materialize

# Split a skewed group once its row count exceeds both the per-task average and this threshold.
MIN_SPLIT_ROWS = 250
# Overhead added to each text's size when sampling, so the byte budget also bounds the row count.
_BYTES_PER_EXAMPLE = 64


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns except those in ``names``, matched case-insensitively."""
    excluded = {name.lower() for name in names}
    return [
        col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudo-random number in the open interval (0, 1) that is stable across retries."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / 2**52


def with_running_sums(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], sums: Mapping[str, Column]
) -> DataFrame:
    """Add running sums per group, including the current row. Skewed groups are split across multiple tasks.

    ``df`` is scanned several times, so it should be materialized.
    """
    hot_keys = HotKeys.find(df, keys, MIN_SPLIT_ROWS)
    return SlicedWindow.fit(df, keys, order, hot_keys).apply(df, sums=sums)


def sample_training_texts(
    df: DataFrame,
    text: Column | str,
    label: Column | str,
    max_bytes: int,
    max_rows: int,
) -> DataFrame:
    """Materialize a deterministic, stratified sample of distinct, untruncated texts as (text, label, draw, weight).

    ``max_bytes`` is split evenly across labels, and each label may exceed its budget by its last text. The sample
    is capped at ``max_rows`` regardless of the number of labels. ``draw`` is a uniform value for splitting the
    sample, and ``weight`` is the number of input rows each text represents. Rows with a null text or label are dropped.
    """
    examples = df.select(text, label).toDF("text", "label").dropna()
    ranked_df = examples.withColumns(
        {
            "rank": deterministic_uniform("text"),
            "size": octet_length("text") + _BYTES_PER_EXAMPLE,
        }
    )
    aggregations = [
        F.sum("size").alias("total"),
        count("*").alias("rows"),
        F.min("rank").alias("first"),
    ]
    label_stats = materialize(ranked_df.groupBy("label").agg(*aggregations), "labels")
    label_count = label_stats.count()
    bytes_per_label = max_bytes / max(label_count, 1)

    # Downsample first so each label's window partition holds about twice its budget, regardless of input size.
    downsampled_df = (
        ranked_df.join(broadcast_if_small(label_stats, label_count), "label")
        .filter(col("rank") <= greatest("first", 2 * bytes_per_label / col("total")))
        .distinct()
    )
    label_window = Window.partitionBy("label")
    cumulative_window = label_window.orderBy("rank", "text").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_df = downsampled_df.withColumn(
        "before", F.sum("size").over(cumulative_window) - col("size")
    )
    sample_df = (
        cumulative_df.filter(col("before") < bytes_per_label)
        .orderBy("before", "rank", "label")
        .limit(max_rows)
    )
    weight = col("rows") / count("*").over(label_window)
    draw = deterministic_uniform(lit("draw"), "text")
    return materialize(
        sample_df.select("text", "label", draw.alias("draw"), weight.alias("weight")),
        "sample",
    )
