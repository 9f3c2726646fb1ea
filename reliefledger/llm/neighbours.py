"""Approximate nearest neighbour search with 2-stable random projections, based on SRS (Sun et al., 2014).

Unit vectors are projected onto a few Gaussian directions, so the ratio of projected to original squared distance
follows a chi-square distribution. Each query reads candidates from a kd-tree in order of projected distance and
scores them exactly. The search terminates early once the next candidate is so far away that any vector closer
than the current k-th best would, with high probability, already have been seen.

The top levels of the tree are fitted on a sample and partition the rows into cells; each task builds the subtree
for its cell. A query searches its own cell first, then only the cells not pruned by the early termination test.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    arrow_udf,
    col,
    desc,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from reliefledger.llm.kd_tree import KdTree, PointIndex
from reliefledger.llm.rows import deterministic_uniform
from reliefledger.operators.ranking import top_n_per_group
from reliefledger.storage.scratch import materialize

PROJECTIONS = 12
# Minimum probability of finding each true neighbour.
SUCCESS_PROBABILITY = 0.97

# Approximate upper limits on the number of rows and queries in one search call.
SHARD_ROWS = 2**13
BLOCK_QUERIES = 2**10
# The top-level tree has at most 2**MAX_TOP_DEPTH cells and is fitted on about SAMPLE_ROWS_PER_CELL rows per cell.
MAX_TOP_DEPTH = 12
SAMPLE_ROWS_PER_CELL = 64

# Floating-point tolerance on squared distances, so that exact duplicates and ties are not pruned.
_EPSILON = 1e-12


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    projections: int = PROJECTIONS,
    success_probability: float = SUCCESS_PROBABILITY,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
    seed: int = 0,
    vector: str = "embedding",
    vec_id: str = "vec_id",
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's approximate top ``k`` rows by cosine similarity.

    Every row is indexed, and ``score`` is the exact cosine similarity in double precision. Ties go to the smaller
    id, and a query never matches its own id. Rows with a null id are dropped, as are vectors that are null, zero or
    contain a null or non-finite component. Identical rows are deduplicated; distinct vectors that share an id all
    represent that id. Shorter vectors are zero-padded and other columns are ignored. A query with fewer than ``k``
    candidates returns all of them, so an empty table returns no rows.
    """
    valid_vectors, valid_queries = (
        materialize(_select_valid_vectors(df, vec_id, vector), "vectors")
        for df in (vectors, queries)
    )
    num_dims = (
        valid_vectors.union(valid_queries).agg(F.max(size("vector"))).first()[0] or 1
    )
    directions = np.random.default_rng(seed).standard_normal((num_dims, projections))
    search = ProjectedSearch(
        k, directions, chi_square_quantile(success_probability, projections)
    )
    index = _ShardedIndex.build(valid_vectors, search, shard_rows, block_queries)

    assigned_queries = index.place(valid_queries).withColumn("floor", lit(-1.0))
    local_neighbours = materialize(index.visit(assigned_queries), "home-neighbours")
    min_scores = local_neighbours.groupBy(col("query_id").alias("id")).agg(
        F.min("score").alias("floor"), F.count("*").alias("n")
    )
    bounded_queries = (
        assigned_queries.drop("floor")
        .join(min_scores.filter(col("n") >= k).drop("n"), "id", "left")
        .fillna({"floor": -1.0})
    )
    candidates = local_neighbours.union(
        index.visit(index.other_shards(bounded_queries))
    )
    ranked = top_n_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the chi-square quantile (inverse CDF), computed by bisection on the series expansion of the CDF."""
    if not 0 < probability < 1:
        raise ValueError("The probability must lie strictly between 0 and 1")
    low, high = 0.0, 4.0 * degrees_of_freedom + 200
    shapes = [degrees_of_freedom / 2 + term for term in range(int(high))]
    while high - low > 1e-9:
        half_mid = (low + high) / 4
        cdf = sum(
            math.exp(shape * math.log(half_mid) - half_mid - math.lgamma(shape + 1))
            for shape in shapes
        )
        low, high = (2 * half_mid, high) if cdf < probability else (low, 2 * half_mid)
    return high


@dataclass(frozen=True)
class ProjectedSearch:
    """Top-k search within one shard. ``stretch`` is the chi-square quantile for the early termination test."""

    k: int
    directions: np.ndarray
    stretch: float

    def unit(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """L2-normalize the vectors into matrix rows. Prescaling by a power of two avoids overflow and underflow."""
        num_dims = len(self.directions)
        matrix = np.zeros((len(vectors), num_dims))
        matrix[
            np.arange(num_dims) < np.asarray(pc.list_value_length(vectors))[:, None]
        ] = pc.list_flatten(vectors)
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    def project(self, vectors: pa.Array) -> np.ndarray:
        return np.einsum("ij,jk->ik", self.unit(vectors), self.directions)

    def reach(self, min_score: float) -> float:
        """Return the squared projected search radius, beyond which a score above ``min_score`` is unlikely."""
        return (
            self.stretch * max(2 - 2 * min_score, 0.0) + _EPSILON
            if min_score > -1
            else math.inf
        )

    def run(self, shard: pa.Table, queries: pa.Table) -> pa.Table:
        """Return the shard's top-k rows for each query, excluding scores below the query's ``floor`` column."""
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(shard) and len(queries):
            ids = shard["id"].to_numpy()
            unit_vectors = self.unit(shard["vector"])
            index = PointIndex(unit_vectors @ self.directions)
            for query_id, query, min_score in zip(
                queries["id"].to_pylist(),
                self.unit(queries["vector"]),
                queries["floor"].to_pylist(),
            ):
                batches = index.nearest_first(query @ self.directions)
                top_ids, scores = self._verify(
                    batches, ids, unit_vectors, query_id, query, min_score
                )
                results.append((np.full(len(top_ids), query_id), top_ids, scores))
        return pa.table(
            dict(
                zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*results)))
            )
        )

    def _verify(
        self,
        batches: Iterator[tuple],
        ids: np.ndarray,
        unit_vectors: np.ndarray,
        query_id: int,
        query: np.ndarray,
        min_score: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        top_ids = np.empty(0, np.int64)
        top_scores = np.empty(0)
        for indices, distances, next_distance in batches:
            indices = indices[
                (distances <= self.reach(min_score)) & (ids[indices] != query_id)
            ]
            scores = np.einsum(
                "ij,j->i", unit_vectors.take(indices, axis=0), query
            ).clip(-1, 1)
            is_eligible = scores >= min_score
            top_ids = np.append(top_ids, ids[indices[is_eligible]])
            top_scores = np.append(top_scores, scores[is_eligible])
            order = np.lexsort((top_ids, -top_scores))[: self.k]
            top_ids = top_ids[order]
            top_scores = top_scores[order]
            if len(top_ids) == self.k:
                min_score = top_scores[-1]
            if next_distance > self.reach(min_score):
                break
        return top_ids, top_scores


@dataclass(frozen=True)
class _ShardedIndex:
    """Rows partitioned by top-level tree ``cell``. Large cells are hash-partitioned by id into ``parts`` shards."""

    search: ProjectedSearch
    top: KdTree
    parts: np.ndarray
    rows: DataFrame
    block_queries: int

    @classmethod
    def build(
        cls, df: DataFrame, search: ProjectedSearch, shard_rows: int, block_queries: int
    ) -> _ShardedIndex:
        @arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            return pa.array(search.project(vectors).tolist(), pa.list_(pa.float64()))

        row_count = df.count()
        depth = min(MAX_TOP_DEPTH, (row_count // shard_rows).bit_length())
        sample_df = df.filter(
            deterministic_uniform("id", "vector") * row_count
            < SAMPLE_ROWS_PER_CELL << depth
        ).select(project("vector"))
        points = np.asarray(pc.list_flatten(sample_df.toArrow()[0])).reshape(
            -1, search.directions.shape[1]
        )
        top_tree = KdTree.build(points, depth)
        with_cell = materialize(
            df.withColumn("cell", _assign_cell(search, top_tree)), "indexed"
        )
        shard_counts = _count_splits_per_cell(with_cell, top_tree, shard_rows)
        return cls(
            search,
            top_tree,
            shard_counts,
            with_cell.withColumn("part", _assign_split(shard_counts)),
            block_queries,
        )

    def place(self, queries: DataFrame) -> DataFrame:
        """Add the ``cell`` and ``part`` where each query would be indexed."""
        with_cell = queries.withColumn("cell", _assign_cell(self.search, self.top))
        return materialize(
            with_cell.withColumn("part", _assign_split(self.parts)), "queries"
        )

    def other_shards(self, assigned_queries: DataFrame) -> DataFrame:
        """Fan out each query to every other shard whose cell is within the search radius for its ``floor`` score."""
        search, top_tree = self.search, self.top

        @arrow_udf("array<int>")
        def find_cells_in_radius(vectors: pa.Array, min_scores: pa.Array) -> pa.Array:
            points = zip(search.project(vectors), min_scores.to_pylist())
            cells = [
                np.flatnonzero(top_tree.gaps(point) <= search.reach(min_score))
                for point, min_score in points
            ]
            return pa.array(cells, pa.list_(pa.int32()))

        queries = assigned_queries.withColumn("home", struct("cell", "part"))
        query_cells = queries.withColumn(
            "cell", explode(find_cells_in_radius("vector", "floor"))
        )
        query_shards = query_cells.withColumn("part", _explode_splits(self.parts))
        return materialize(
            query_shards.filter(struct("cell", "part") != col("home")).drop("home"),
            "visits",
        )

    def visit(self, assigned_queries: DataFrame) -> DataFrame:
        """Search each shard for its assigned queries. A shard with many queries is replicated per query block."""
        search = self.search

        def search_shard(shard: pa.Table, queries: pa.Table) -> pa.Table:
            return search.run(shard, queries)

        block_counts = _count_splits_per_cell(
            assigned_queries, self.top, self.block_queries * np.maximum(self.parts, 1)
        )
        shard_groups = self.rows.withColumn(
            "block", _explode_splits(block_counts)
        ).groupBy("cell", "part", "block")
        query_groups = assigned_queries.withColumn(
            "block", _assign_split(block_counts, salt=1)
        ).groupBy("cell", "part", "block")
        return shard_groups.cogroup(query_groups).applyInArrow(
            search_shard, "query_id long, vec_id long, score double"
        )


def _select_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    vectors = df.select(
        col(vec_id).cast("long").alias("id"), col(vector).alias("vector")
    )
    # NaN sorts above infinity, so the min and max are enough to check that all components are finite.
    max_abs = greatest(F.abs(array_min("vector")), F.abs(array_max("vector")))
    has_no_nulls = size(array_compact("vector")) == size("vector")
    return vectors.filter(
        isnotnull("id") & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    ).distinct()


def _assign_cell(search: ProjectedSearch, top_tree: KdTree) -> Column:
    @arrow_udf("int")
    def find_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(top_tree.leaves_of(search.project(vectors)), pa.int32())

    return find_cell("vector")


def _count_splits_per_cell(
    df: DataFrame, top_tree: KdTree, rows_per_split: np.ndarray | int
) -> np.ndarray:
    """Return the number of splits needed for each cell, or 0 for an empty cell."""
    cell_sizes = dict(df.groupBy("cell").count().collect())
    return np.ceil(
        np.array([cell_sizes.get(cell, 0) for cell in range(top_tree.leaf_count)])
        / rows_per_split
    ).astype(np.int32)


def _assign_split(split_counts: np.ndarray, salt: int = 0) -> Column:
    return pmod(
        xxhash64(lit(salt), "id"), greatest(get(lit(split_counts), "cell"), lit(1))
    ).cast("int")


def _explode_splits(split_counts: np.ndarray) -> Column:
    count = get(lit(split_counts), "cell")
    return explode(when(count > 0, sequence(lit(0), count - 1)))
