"""Tests comparing keyed merges with a reference implementation that applies changes sequentially."""

import random
from functools import partial

import pytest
from pyspark.sql.functions import col, lit

from reliefledger.operators.merge import find_rows_to_insert, upsert
from tests.comparing import assert_same_rows

TARGET_ROWS = [(key, f"a{key}", f"b{key}") for key in range(10)]


@pytest.fixture(scope="module")
def change_rows():
    rng = random.Random(3)
    return [
        (
            seq,
            rng.randrange(5, 20),
            rng.choice([None, f"x{seq}"]),
            rng.choice([None, f"y{seq}"]),
            rng.random() < 0.3,
        )
        for seq in range(40)
    ]


@pytest.fixture
def target(spark):
    return spark.createDataFrame(TARGET_ROWS, "key int, a string, b string")


@pytest.fixture
def changes(spark, change_rows):
    duplicated_rows = random.Random(4).sample(change_rows * 2, len(change_rows) * 2)
    return spark.createDataFrame(
        duplicated_rows, "seq int, key int, a string, b string, has_b boolean"
    )


def reference_merge(change_rows, should_update_b, default_b=None):
    rows_by_key = {row[0]: row for row in TARGET_ROWS}
    for _, key, a, b, has_b in change_rows:
        fallback_b = rows_by_key[key][2] if key in rows_by_key else default_b
        rows_by_key[key] = (key, a, b if should_update_b(has_b) else fallback_b)
    return rows_by_key.values()


@pytest.fixture(params=[None, 80], ids=["shuffled", "broadcast"])
def merge(request, target):
    return partial(
        upsert, target, keys=["key"], order=["seq"], change_count=request.param
    )


def test_upsert_applies_latest_change_including_nulls(merge, changes, change_rows):
    assert_same_rows(
        merge(changes).collect(), reference_merge(change_rows, lambda _: True)
    )


def test_missing_column_keeps_existing_value_or_uses_default(
    merge, changes, change_rows
):
    merged_df = merge(changes.drop("b"), defaults={"a": lit("no"), "b": lit("new")})
    assert_same_rows(
        merged_df.collect(), reference_merge(change_rows, lambda _: False, "new")
    )


def test_column_is_updated_only_when_supplied(merge, changes, change_rows):
    merged_df = merge(changes, supplied_when={"b": col("has_b")})
    assert_same_rows(merged_df.collect(), reference_merge(change_rows, bool))


def test_incremental_and_replayed_upserts_match_single_upsert(
    target, changes, change_rows
):
    for batch_filter in ("seq < 15", "seq >= 15", "true", "false"):
        target = upsert(target, changes.filter(batch_filter), ["key"], ["seq"])
    assert_same_rows(target.collect(), reference_merge(change_rows, lambda _: True))


def test_insert_skips_existing_keys_and_keeps_earliest_change(
    target, changes, change_rows
):
    earliest_by_key = {
        row[1]: row for row in reversed(change_rows) if row[1] >= len(TARGET_ROWS)
    }
    assert_same_rows(
        find_rows_to_insert(target, changes, ["key"], ["seq"]).collect(),
        earliest_by_key.values(),
    )


def test_upsert_raises_on_missing_key_column(target, changes):
    with pytest.raises(ValueError, match="lacks these columns: key"):
        upsert(target, changes.drop("key"), ["key"], ["seq"])
