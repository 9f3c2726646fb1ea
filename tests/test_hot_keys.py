"""Tests that skew-handling operators split hot keys across partitions without changing results."""

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, spark_partition_id

from reliefledger.operators.components import find_component_roots
from reliefledger.operators.keys import with_consecutive_keys, with_unique_keys
from reliefledger.operators.ordered import SlicedWindow
from reliefledger.operators.quantiles import exact_quantiles
from reliefledger.operators.skew import (
    HotKeys,
    salted_lookup_join,
    filter_by_keys,
    repartition_small_scan,
    with_group_aggregates,
)
from tests.comparing import assert_same_rows, get_physical_plan

ROW_COUNT = 3_000


@pytest.fixture(scope="module")
def entries():
    """Return (key, seq, value) rows with long runs of null values. The null and 'hot' keys each hold about a third."""
    rng = random.Random(5)
    return [
        (
            rng.choice([None, "hot", f"cold{rng.randrange(300)}"]),
            seq,
            None if 500 < seq < 1500 else rng.choice([None, rng.randrange(-9, 99)]),
        )
        for seq in rng.sample(range(ROW_COUNT), ROW_COUNT)
    ]


@pytest.fixture(scope="module")
def rows(spark, entries):
    return spark.createDataFrame(entries, "key string, seq bigint, value bigint")


@pytest.fixture(scope="module")
def hot(rows):
    return HotKeys.find(rows, ["key"], min_rows=100)


def group_entries(entries):
    groups = defaultdict(list)
    for entry in sorted(entries, key=lambda entry: entry[1]):
        groups[entry[0]].append(entry)
    return groups


def reference_window_results(entries):
    for group in group_entries(entries).values():
        for key, seq, value in group:
            preceding = [
                other
                for _, other_seq, other in group
                if other_seq < seq and other is not None
            ]
            following = [
                other
                for _, other_seq, other in group
                if other_seq > seq and other is not None
            ]
            running_sum = sum(preceding) + (value or 0)
            yield key, seq, value, running_sum, running_sum + sum(following), (
                preceding or [None]
            )[-1], (following or [None])[0]


def apply_window_aggregates(window, rows):
    value = col("value")
    return window.apply(
        rows,
        sums={"s": value},
        totals={"t": value},
        before={"b": value},
        after={"a": value},
    )


def test_detects_hot_keys(rows, hot):
    assert {None, "hot"} <= {row.key for row in rows.filter(hot.is_hot).collect()}
    assert hot.rows < 0.75 * ROW_COUNT
    assert not HotKeys.find(rows, ["seq"], min_rows=100)


def test_sliced_window_limits_partition_size(rows, hot):
    window = SlicedWindow.fit(rows, ["key"], ["seq"], hot)
    max_slice_rows = (
        window.cuts.with_slice(rows)
        .groupBy("key", "_slice")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_rows < ROW_COUNT / 16


def test_sliced_and_unsliced_windows_match_reference(rows, hot, entries):
    expected = list(reference_window_results(entries))
    assert_same_rows(
        apply_window_aggregates(
            SlicedWindow.fit(rows, ["key"], ["seq"], hot), rows
        ).collect(),
        expected,
    )
    assert_same_rows(
        apply_window_aggregates(SlicedWindow(("key",), ("seq",)), rows).collect(),
        expected,
    )


@pytest.mark.parametrize("fitted_on", ["seq > 2900", "false"])
def test_window_fitted_on_subset_matches_reference(rows, hot, entries, fitted_on):
    window = SlicedWindow.fit(rows.filter(fitted_on), ["key"], ["seq"], hot)
    assert_same_rows(
        apply_window_aggregates(window, rows).collect(),
        reference_window_results(entries),
    )


def test_salted_join_matches_each_row_once(spark, rows, hot, entries):
    names = {None: "none", "hot": "Hot", "cold7": "Seven", "unused": "Unused"}
    lookup_df = spark.createDataFrame(list(names.items()), "key string, name string")
    joined_df = salted_lookup_join(rows, lookup_df, ["key"], "left", hot)
    assert_same_rows(
        joined_df.collect(), [(*entry, names.get(entry[0])) for entry in entries]
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, rows, hot, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    joined_df = salted_lookup_join(
        rows, spark.sql("SELECT 'hot' AS key"), ["key"], hot=hot
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


def test_hot_key_prefix_does_not_replicate_small_groups(rows, hot):
    assert "Generate" not in get_physical_plan(
        with_group_aggregates(rows, ["key", "seq"], {"size": count("*")}, hot)
    )


def test_salting_keeps_replication_low_with_multiple_hot_keys(spark):
    rows = spark.range(100_000).selectExpr("IF(id < 90000, id % 6, id) AS key")
    hot = HotKeys.find(rows, ["key"])
    assert len(hot.parts) == 6
    assert rows.distinct().agg(avg(hot.part_count)).first()[0] < 1.6


@pytest.mark.parametrize("min_rows", [100, ROW_COUNT])
def test_group_aggregates_are_added_to_every_row(rows, entries, min_rows):
    aggregates = {"first": F.min("seq"), "size": count("*")}
    result_df = with_group_aggregates(
        rows, ["key"], aggregates, HotKeys.find(rows, ["key"], min_rows)
    )
    groups = group_entries(entries).values()
    assert_same_rows(
        result_df.collect(),
        [(*entry, group[0][1], len(group)) for group in groups for entry in group],
    )


@pytest.mark.parametrize(
    ("wanted", "max_values"), [([], 5), ([3, 3, None, -4, 500], 5), (range(50), 5)]
)
def test_filter_by_keys_using_predicate_or_join(
    spark, rows, entries, wanted, max_values
):
    keys_df = spark.createDataFrame([(value,) for value in wanted], "value bigint")
    filtered_df = filter_by_keys(rows, keys_df, "value", max_values)
    assert_same_rows(
        filtered_df.collect(),
        [entry for entry in entries if entry[2] is not None and entry[2] in wanted],
    )


def test_repartitions_only_scans_with_fewer_partitions_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        repartition_small_scan(
            spark.range(1000, numPartitions=1)
        ).rdd.getNumPartitions()
        == cores
    )
    partitioned_df = spark.range(1000, numPartitions=cores)
    assert repartition_small_scan(partitioned_df) is partitioned_df


@pytest.mark.parametrize("tasks", ["8", "4000"])
def test_consecutive_keys_follow_sort_order_regardless_of_partition_count(
    spark, settings, tasks
):
    settings({"spark.sql.shuffle.partitions": tasks})
    df = spark.range(20_000).selectExpr(
        "IF(id % 3 = 0, 5, id % 11) AS major", "concat('\"é', id) AS minor"
    )
    numbered_rows = with_consecutive_keys(
        df, "number", ["major", "minor"], after=100
    ).collect()
    assert [row.number for row in sorted(numbered_rows)] == list(range(101, 20_101))


def test_unique_keys_exceed_previous_max_key(rows):
    keys = [row.id for row in with_unique_keys(rows, "id", after=40).collect()]
    assert len(set(keys)) == ROW_COUNT
    assert min(keys) > 40


def test_exact_quantiles_match_sort_based_reference(spark):
    rng = random.Random(6)
    groups = {
        None: [rng.randrange(-(10**9), 10**12) for _ in range(1001)],
        "one band": [10**17 + rng.randrange(500) for _ in range(400)],
        "ties": [rng.choice([0, 0, 1, 500]) for _ in range(20)],
        "single": [7],
    }
    amounts = {
        key: sorted(Decimal(cents) / 100 for cents in group)
        for key, group in groups.items()
    }
    pairs = [(key, amount) for key, group in amounts.items() for amount in group]
    probabilities = {"low": Fraction(1, 4), "high": Fraction(9, 10), "top": Fraction(1)}
    quantiles_df = exact_quantiles(
        spark.createDataFrame(pairs, "key string, amount decimal(18,2)"),
        ["key"],
        "amount",
        probabilities,
    )
    expected = [
        (
            key,
            *(
                group[math.ceil(probability * len(group)) - 1]
                for probability in probabilities.values()
            ),
            len(group),
        )
        for key, group in amounts.items()
    ]
    assert_same_rows(quantiles_df.collect(), expected)


def test_connected_components_handle_long_chains_and_large_stars(spark):
    nodes = [f"n{number}" for number in random.Random(8).sample(range(9_000), 9_000)]
    chain = nodes[:600]
    star = nodes[600:8_990]
    cycle = nodes[8_990:8_999]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(cycle * 2, cycle[1:] + cycle),
        (nodes[-1], nodes[-1]),
    ]
    roots_df = find_component_roots(
        spark.createDataFrame(edges, "a string, b string"), "a", "b"
    )
    expected = [
        (node, root)
        for root, *members in map(sorted, (chain, star, cycle))
        for node in members
    ]
    assert_same_rows(roots_df.collect(), expected)
