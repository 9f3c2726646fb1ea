"""Data skew handling: hot key detection and salted joins."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    expr,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

# Buckets below this row count are not worth splitting, however small the rest of the data is.
MIN_HOT_ROWS = 5_000
# Keys are counted by hash bucket. Using many buckets per task limits collisions between cold and hot keys.
BUCKETS_PER_TASK = 16
# Split each task's worth of hot rows into this many parts, since hash partitioning distributes parts unevenly.
PARTS_PER_TASK = 8
# Maximum row count for broadcasting a narrow lookup table.
MAX_BROADCAST_ROWS = 500_000
# Maximum number of values to inline in an IN filter before falling back to a join.
MAX_FILTER_VALUES = 10_000


@dataclass(frozen=True)
class HotKeys:
    """The hash buckets of ``keys`` that each contain more rows than the average shuffle partition.

    This only affects partitioning. Results are the same whichever buckets are marked hot, so skew can be
    measured on a cheaper proxy for the data, such as the table it was derived from.
    """

    keys: tuple[str, ...]
    bucket_count: int
    # Maps each hot bucket to the number of parts to split it into.
    parts: Mapping[int, int]
    rows: int

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], min_rows: int = MIN_HOT_ROWS
    ) -> HotKeys:
        """Detect hot buckets in one pass over the key columns. Only the per-bucket counts are shuffled."""
        partition_count = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        bucket_count = partition_count * BUCKETS_PER_TASK
        bucket_sizes = dict(
            df.groupBy(_hash_bucket(keys, bucket_count)).count().collect()
        )
        rows_per_partition = sum(bucket_sizes.values()) / partition_count
        hot_buckets = {
            bucket: size
            for bucket, size in bucket_sizes.items()
            if size > max(rows_per_partition, min_rows)
        }
        parts = {
            bucket: math.ceil(PARTS_PER_TASK * size / rows_per_partition)
            for bucket, size in hot_buckets.items()
        }
        return cls(tuple(keys), bucket_count, parts, sum(hot_buckets.values()))

    def __bool__(self) -> bool:
        return bool(self.parts)

    @property
    def is_hot(self) -> Column:
        return _hash_bucket(self.keys, self.bucket_count).isin(*self.parts)

    @property
    def part_count(self) -> Column:
        """The number of parts for the row's bucket, or 1 if the bucket is not hot."""
        part_counts_json = json.dumps(
            [self.parts.get(bucket, 1) for bucket in range(self.bucket_count)]
        )
        return get(
            from_json(lit(part_counts_json), "array<int>"),
            _hash_bucket(self.keys, self.bucket_count),
        )


def _hash_bucket(keys: Sequence[str], bucket_count: int) -> Column:
    return pmod(key_hash(keys), lit(bucket_count)).cast("int")


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns. With no keys, all rows get the same hash."""
    return xxhash64(lit(0), *keys)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, matching ``groupBy`` semantics. Each join key appears once in the output."""
    right = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    joined_df = left.join(
        right, expr(" AND ".join(f"{key} <=> _right_{key}" for key in keys)), how
    )
    if how == "full":
        joined_df = joined_df.withColumns(
            {key: coalesce(key, f"_right_{key}") for key in keys}
        )
    return joined_df.drop(*(f"_right_{key}" for key in keys))


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform a null-safe, many-to-one join against a lookup table with one row per key.

    Rows with a hot key are salted by a hash of their contents, and the matching lookup row is replicated
    for each salt. ``how`` must be a join type that drops unmatched lookup rows. ``hot`` may be computed
    on a subset of the join keys only if the lookup table has few rows for each value of that subset.
    """
    hot = HotKeys.find(df, keys) if hot is None else hot
    if not hot:
        return null_safe_join(df, lookup_df, keys, how)
    salt_count = hot.part_count
    salted_df = df.withColumn("_salt", pmod(F.hash(*df.columns), salt_count))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return null_safe_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add group-level aggregates to every row.

    A window needs only one shuffle but processes each group in a single task, so it is used only when no
    group is hot. Otherwise groups are aggregated map-side and joined back with a salted join. ``hot`` may be
    computed on a subset of the keys as a cheap pre-check: if it shows skew, it is recomputed on all the keys.
    """
    if hot is None or (hot and hot.keys != tuple(keys)):
        hot = HotKeys.find(df, keys)
    if not hot:
        return df.withColumns(
            {
                name: value.over(Window.partitionBy(*keys))
                for name, value in aggregates.items()
            }
        )
    aggregated_df = df.groupBy(*keys).agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
    return salted_lookup_join(df, aggregated_df, keys, hot=hot)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few row groups to use more than half of them.

    This is worthwhile before expensive per-row work such as parsing. Large inputs are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    partition_ids = df.select(spark_partition_id())
    if (
        partition_ids.rdd.getNumPartitions() > parallelism
        or partition_ids.distinct().count() * 2 > parallelism
    ):
        return df
    return df.repartition(parallelism)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the limit. Larger tables rely on AQE skew join handling."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, max_values: int = MAX_FILTER_VALUES
) -> DataFrame:
    """Keep the rows whose integer ``key`` appears in ``keys_df``.

    Small key sets use an IN filter, which can skip files and row groups. Larger sets use a semi join.
    """
    distinct_keys = keys_df.select(key).dropna().distinct()
    key_literals = [str(int(row[key])) for row in distinct_keys.take(max_values + 1)]
    if len(key_literals) > max_values:
        return df.join(distinct_keys, key, "left_semi").select(*df.columns)
    return (
        df.filter(f"{key} IN ({', '.join(key_literals)})")
        if key_literals
        else df.limit(0)
    )
