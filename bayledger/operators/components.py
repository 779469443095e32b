"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The iteration count grows logarithmically with component size, so long chains converge quickly. Neighbours are
only aggregated with ``min``, never collected in one task, so high-degree nodes do not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayledger.operators.skew import with_group_aggregates
from bayledger.sources.scratch import materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``least``: the minimum of each edge's node and all of that node's neighbours."""
    return with_group_aggregates(
        edges, "node", "neighbour", F.min, {"least": F.least("node", "neighbour")}
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        F.col("neighbour") > F.col("node")
    )
    return larger_neighbours.select("neighbour", "least").toDF("node", "neighbour")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum. Edges are directed from larger to smaller."""
    relinked = (
        _with_min_neighbour(edges)
        .select(F.explode(F.array("node", "neighbour")), "least")
        .toDF("node", "neighbour")
    )
    return relinked.filter(F.col("node") != F.col("neighbour")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple outgoing edges, or both an outgoing and an incoming edge."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("edges"), F.min("neighbour").alias("least"))
    )
    return degrees.filter(
        (F.col("edges") > 1) & (F.col("least") < F.col("node"))
    ).isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, its component's minimum node, given a two-column edge list without nulls.

    Roots and nodes with only self-loops are omitted.
    """
    src, dst = map(F.col, edge_list.columns)
    directed_edges = edge_list.filter(src != dst).select(
        F.greatest(src, dst), F.least(src, dst)
    )
    edges = materialize(directed_edges.toDF("node", "neighbour").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("neighbour", "root")
