"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

Both steps reconnect nodes to their minimum neighbour. Long chains shrink geometrically and the edge
count never grows, so even a giant component converges in a few iterations of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from reliefledger.operators.skew import MIN_HOT_ROWS, HotKeys, with_group_aggregates
from reliefledger.storage.scratch import materialize


def find_component_roots(
    pairs: DataFrame, src_col: str, dst_col: str, min_hot_rows: int = MIN_HOT_ROWS
) -> DataFrame:
    """Return (node, root) for every connected non-root node. The root is the component's minimum node."""
    non_self_pairs = pairs.filter(col(src_col) != col(dst_col))
    edges = _materialize_edges(
        non_self_pairs.select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("other"),
        )
    )
    while not _is_star_forest(edges):
        # Large-star never increases a node's number of smaller neighbours, so both steps can share one hot-key scan.
        hot = HotKeys.find(_symmetrize_edges(edges), ["node"], min_hot_rows)
        edges = _materialize_edges(_small_star(_large_star(edges, hot), hot))
    return edges.withColumnRenamed("other", "root")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate and materialize the edges (larger node to smaller) to truncate lineage between iterations."""
    return materialize(edges.distinct(), "links")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), count("*").alias("degree"))
    )
    return node_stats.filter("least < node AND degree > 1").count() == 0


def _large_star(edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], {"least": F.min("other")}, hot
    )
    return edges_with_min.filter("other > node").selectExpr(
        "other AS node", "least(node, least) AS other"
    )


def _small_star(edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges_with_min = with_group_aggregates(
        edges, ["node"], {"least": F.min("other")}, hot
    )
    return edges_with_min.selectExpr(
        "IF(other = least, node, other) AS node", "least AS other"
    )
