"""Tests for Hilbert curve sharding."""

import itertools
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from reliefledger.llm.queries import hilbert_shards
from reliefledger.llm.sharding import assign_shards, hilbert_index, write_shards
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_df,
    read_rows,
    make_documents_with_invalid_ids,
    with_conflicting_columns,
)


def assert_balanced_contiguous_shards(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in (sorted_rows := sorted(rows, key=lambda row: (row.shard, row.slot))):
        slots_by_shard[row.shard].append(row.slot)
    counts = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert [row.curve_index for row in sorted_rows] == sorted(
        row.curve_index for row in rows
    )


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_assigns_all_documents_to_balanced_shards(spark, corpus_dir):
    rows = hilbert_shards(spark, corpus_dir).collect()
    texts = {
        row["doc_id"]: (row["text"] or "").encode() for row in read_rows(corpus_dir)
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows([(*row[:4], row.grown_shard) for row in rows], expected)
    assert_balanced_contiguous_shards(rows, 40)


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    grid_exprs = "exp(id % 80) AS skewed", "date_add('2020-01-01', INT(id / 80)) AS day"
    docs_df = spark.range(6400).selectExpr("id AS doc_id", *grid_exprs)
    manifest_df = write_shards(
        assign_shards(docs_df, ["skewed", "day"], 64),
        str(tmp_path / "shards"),
        ["skewed", "day"],
    )
    assert manifest_df.filter("exp(33) BETWEEN min_skewed AND max_skewed").count() == 8
    assert (
        manifest_df.filter("DATE '2020-02-02' BETWEEN min_day AND max_day").count() == 8
    )
    assert [
        row.slot
        for row in spark.read.parquet(str(tmp_path / "shards/shard=7")).collect()
    ] == list(range(100))


def test_skewed_cell_is_split_across_balanced_shards(spark):
    docs_df = spark.range(9000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, NULL, id % 97) AS kind", "id % 50 AS bytes"
    )
    sharded_df = assign_shards(docs_df, ["kind"], 12, size=col("bytes") + 1)
    shard_stats = (
        sharded_df.groupBy("shard")
        .agg(F.sum(col("bytes") + 1).alias("size"), count("kind"))
        .collect()
    )
    assert all(abs(row["size"] - 9000 * 25.5 / 12) < 50 for row in shard_stats)
    assert sum(row[2] == 0 for row in shard_stats) >= 3


def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark):
    docs_df = with_conflicting_columns(
        make_df(spark, make_documents_with_invalid_ids())
    ).withColumn("nothing", lit(None).cast("string"))
    sharded_df = assign_shards(docs_df, ["n_chars", "nothing"], 3)
    assert_balanced_contiguous_shards(sharded_df.collect(), 3)
    assert_same_rows(
        *(
            df.drop("curve_index", "shard", "slot").collect()
            for df in (sharded_df, docs_df)
        )
    )


def test_rejects_index_wider_than_63_bits(spark):
    with pytest.raises(ValueError, match="63"):
        assign_shards(make_df(spark, []), ["lang"] * 7, 2)
