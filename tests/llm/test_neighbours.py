"""Tests for nearest-neighbour search, checked against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from reliefledger.llm.kd_tree import PointIndex
from reliefledger.llm.neighbours import (
    ProjectedSearch,
    chi_square_quantile,
    nearest_neighbours,
)
from reliefledger.llm.queries import nearest_embeddings
from tests.llm.corpus import make_df, read_rows, with_conflicting_columns


def make_embeddings_df(spark, embeddings):
    return make_df(
        spark,
        [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in embeddings],
        "embeddings",
    )


def generate_clustered_vectors(count, dimensions=32):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((count // 50, dimensions))
    return (
        centres[rng.integers(len(centres), size=count)]
        + rng.normal(0, 0.1, (count, dimensions))
    ).astype(np.float32)


def assert_recall_against_brute_force(rows, embeddings, k=5):
    valid_vectors = {
        key: np.array(v, float)
        for key, v in embeddings
        if v and None not in v and np.isfinite(v).all() and any(v)
    }
    ids = list(valid_vectors)
    unit_vectors = np.array(
        [vector / np.linalg.norm(vector) for vector in valid_vectors.values()]
    )
    query_indices = [index for index, vec_id in enumerate(ids) if vec_id % 50 == 0]
    hits = 0
    for index in query_indices:
        similarities = dict(zip(ids, (unit_vectors * unit_vectors[index]).sum(axis=1)))
        del similarities[ids[index]]
        neighbours = sorted(row[1:] for row in rows if row.query_id == ids[index])
        assert [rank for rank, _, _ in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(neighbours, key=lambda row: (-row[2], row[1]))
        assert all(
            math.isclose(score, similarities[vec_id], abs_tol=1e-14)
            for _, vec_id, score in neighbours
        )
        hits += len(
            {vec_id for _, vec_id, _ in neighbours}
            & set(sorted(similarities, key=lambda key: (-similarities[key], key))[:k])
        )
    assert len(rows) == k * len(query_indices)
    assert hits >= 0.9 * len(rows)


def test_recall_and_exact_scores(spark, corpus_dir):
    embeddings = [
        (row["vec_id"], row["embedding"]) for row in read_rows(corpus_dir, "embeddings")
    ]
    assert_recall_against_brute_force(
        nearest_embeddings(spark, corpus_dir).collect(), embeddings
    )


@pytest.mark.parametrize(
    "vectors",
    [
        generate_clustered_vectors(3000),
        np.random.default_rng(4).standard_normal((3000, 48), np.float32),
    ],
)
def test_recall_with_many_cells_query_blocks_and_duplicate_vectors(spark, vectors):
    embeddings = [
        (i, vectors[0 if i % 3 == 0 else i].tolist()) for i in range(len(vectors))
    ]
    embeddings_df = make_embeddings_df(spark, embeddings)
    rows = nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id % 50 = 0"),
        5,
        shard_rows=200,
        block_queries=8,
    ).collect()
    assert_recall_against_brute_force(rows, embeddings)
    assert sorted(row.vec_id for row in rows if row.query_id == 1500) == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_point_index_yields_batches_in_distance_order():
    points = np.random.default_rng(5).standard_normal((2000, 4)).round(1)
    batches = list(
        PointIndex(points, leaf_rows=16, first_batch=4).nearest_first(points[7] + 0.01)
    )
    assert sorted(np.concatenate([indices for indices, _, _ in batches])) == list(
        range(2000)
    )
    previous_frontier = 0.0
    for indices, distances, frontier in batches:
        assert distances == pytest.approx(
            ((points[indices] - points[7] - 0.01) ** 2).sum(axis=1)
        )
        assert ((previous_frontier <= distances) & (distances <= frontier)).all()
        previous_frontier = frontier


def test_early_termination_skips_most_rows_of_clustered_data(monkeypatch):
    batch_sizes = []
    original_nearest_first = PointIndex.nearest_first

    def spy_nearest_first(index, point):
        for batch in original_nearest_first(index, point):
            batch_sizes.append(len(batch[0]))
            yield batch

    monkeypatch.setattr(PointIndex, "nearest_first", spy_nearest_first)
    shard = pa.table(
        {
            "id": range(8000),
            "vector": generate_clustered_vectors(8000).tolist(),
            "floor": [-1.0] * 8000,
        }
    )
    search = ProjectedSearch(
        5,
        np.random.default_rng(0).standard_normal((32, 12)),
        chi_square_quantile(0.97, 12),
    )
    assert len(search.run(shard, shard[:20])) == 100
    assert sum(batch_sizes) < 0.05 * 20 * 8000


@pytest.mark.parametrize(
    ("probability", "degrees", "tabled"),
    [(0.95, 1, 3.841), (0.5, 2, 1.386), (0.99, 12, 26.217)],
)
def test_chi_square_quantiles(probability, degrees, tabled):
    assert chi_square_quantile(probability, degrees) == pytest.approx(tabled, abs=1e-3)


def test_handles_few_candidates_duplicate_rows_null_ids_short_vectors_and_extra_columns(
    spark,
):
    embeddings = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [3.0]),
        (2, [3.0]),
        (1, [-2.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    embeddings_df = with_conflicting_columns(make_embeddings_df(spark, embeddings))
    neighbours_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id = 0"), 5
    )
    assert sorted(neighbours_df.collect()) == [(0, 1, 2, 1.0), (0, 2, 1, -1.0)]
