"""Tests for merging batches with too many keys to broadcast. All data is synthetic."""

import pytest
from pyspark.sql.functions import expr, lit

from reliefledger.operators import merge
from reliefledger.plans.loads import load_updates, overwrite_projects
from tests.comparing import assert_same_rows


@pytest.fixture(autouse=True)
def every_batch_is_large(monkeypatch):
    monkeypatch.setattr(merge, "MAX_BROADCAST_ROWS", 0)


@pytest.mark.parametrize("omitted", [[], ["b"]], ids=["whole rows", "some columns"])
def test_upsert_shuffles_few_unmatched_target_rows(spark, omitted):
    target_df = spark.range(20_000).selectExpr("id AS key", "'old' AS a", "'old' AS b")
    changes_df = spark.range(0, 20_000, 10).selectExpr(
        "id AS seq", "id AS key", "'new' AS a", "'new' AS b"
    )

    def mark_shuffled(df):
        return df.withColumn("b", lit("shuffled"))

    merged_rows = merge.upsert(
        target_df,
        changes_df.drop(*omitted),
        ["key"],
        ["seq"],
        change_count=2_000,
        arrange=mark_shuffled,
    ).collect()
    assert sorted(row[:2] for row in merged_rows) == [
        (key, "old" if key % 10 else "new") for key in range(20_000)
    ]
    assert 2_000 <= sum(row.b == "shuffled" for row in merged_rows) < 2_400


@pytest.mark.parametrize(
    "max_blocks", [1, 1000], ids=["overfull filter", "roomy filter"]
)
@pytest.mark.parametrize(
    "supplies_b", [None, "seq % 3 = 0"], ids=["whole rows", "some columns"]
)
def test_prefiltered_upsert_matches_full_shuffle(
    spark, monkeypatch, max_blocks, supplies_b
):
    monkeypatch.setattr(merge, "MAX_FILTER_BLOCKS", max_blocks)
    # Both sides have duplicate and null keys, and the changes use a narrower key type.
    target_df = spark.range(1500).selectExpr(
        "nullif(id % 1400, 7) AS key", "STRING(id % 2) AS part", "id AS a", "id AS b"
    )
    changes_df = spark.range(900).selectExpr(
        "id AS seq",
        "INT(nullif(id % 600, 1) * 3) AS key",
        "STRING(id % 4) AS part",
        "-id AS a",
        "-id AS b",
    )
    options = (
        {"supplied_when": {"b": expr(supplies_b)}, "defaults": {"b": lit(0)}}
        if supplies_b
        else {}
    )
    prefiltered_df, full_shuffle_df = (
        merge.upsert(
            target_df,
            changes_df,
            ["key", "part"],
            ["seq"],
            change_count=count,
            **options,
        )
        for count in (900, None)
    )
    assert prefiltered_df.dtypes == full_shuffle_df.dtypes
    assert_same_rows(prefiltered_df.collect(), full_shuffle_df.collect())
