"""Approximate nearest neighbours of every point, at a cost linear in the number of points.

Initial candidates are points that are close together in a few locality-preserving orderings. They are refined with
NN-Descent (Dong, Charikar and Li, 2011), which assumes that a neighbour's neighbour is likely to be a neighbour too.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayledger.functions.vectors import (
    dot,
    elementwise,
    euclidean_distance,
    vector_literal,
)
from bayledger.operators.numbering import with_row_number_by_sort
from bayledger.operators.ranking import top_per_key
from bayledger.sources.scratch import materialize

NUM_ORDERINGS = 6
PLANES_PER_ORDERING = 32
# Stop once an iteration reduces the total neighbour distance by no more than this fraction.
MIN_GAIN = 0.01


def _random_hyperplane_hash(centroid: np.ndarray, rng: np.random.Generator) -> Column:
    """Compute one bit per random hyperplane through the centroid. Points sharing a long prefix lie in a narrow cone."""
    normals = F.array(
        *map(vector_literal, rng.standard_normal((PLANES_PER_ORDERING, len(centroid))))
    )
    sign_bits = F.transform(
        normals, lambda normal: (dot("centred", normal) > 0).cast("bigint")
    )
    return F.aggregate(
        sign_bits, F.lit(0).cast("bigint"), lambda acc, bit: acc * 2 + bit
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.unionByName(
        pairs.withColumns({"point": F.col("peer"), "peer": F.col("point")})
    )


def _top_k_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    """Keep each point's ``k`` nearest neighbours. Break ties by hash so identical points do not all pick the same ones."""
    return top_per_key(
        pairs, ["point"], ["distance", F.xxhash64("point", "peer"), "peer"], k
    )


def _initial_candidates(
    points: DataFrame, dimensions: int, max_offset: int, seed: int
) -> DataFrame:
    """Return pairs of points that are at most ``max_offset`` positions apart in any ordering."""
    centroid = np.nan_to_num(
        np.array(
            points.agg(elementwise("avg", "vector", dimensions)).first()[0], dtype=float
        )
    )
    rng = np.random.default_rng(seed)
    hashes = F.array(
        *(_random_hyperplane_hash(centroid, rng) for _ in range(NUM_ORDERINGS))
    )
    centred = F.zip_with(
        "vector", vector_literal(centroid), lambda value, mean: value - mean
    )
    hashed = points.withColumn("centred", centred).select(
        "point",
        dot("centred", "centred").alias("radius"),
        F.posexplode(hashes).alias("ordering", "code"),
    )
    ranked = with_row_number_by_sort(
        materialize(hashed), ["code", "radius", "point"], "place", ["ordering"]
    )
    next_positions = F.explode(
        F.sequence(F.col("place") + 1, F.col("place") + max_offset)
    ).alias("place")
    peers = ranked.select(F.col("point").alias("peer"), "ordering", next_positions)
    return _symmetrize_pairs(
        ranked.join(peers, ["ordering", "place"]).select("point", "peer")
    )


def _two_hop_candidates(graph: DataFrame, k: int) -> DataFrame:
    """Return each point's neighbours, its ``k`` nearest reverse neighbours, and the neighbours of both."""
    edges = graph.select("point", "peer")
    reverse_edges = _top_k_neighbours(
        graph.select(
            F.col("peer").alias("point"), F.col("point").alias("peer"), "distance"
        ),
        k,
    )
    one_hop = edges.unionByName(reverse_edges.select("point", "peer"))
    two_hop = (
        one_hop.toDF("point", "via")
        .join(edges.toDF("via", "peer"), "via")
        .select("point", "peer")
    )
    return one_hop.unionByName(two_hop).filter(F.col("point") != F.col("peer"))


def nearest_neighbours(
    points: DataFrame, dimensions: int, k: int, seed: int = 0
) -> DataFrame:
    """Find ``k`` approximate neighbours of each unique ``point`` by ``vector``, with ``position`` and exact ``distance``."""
    points = materialize(points.select("point", "vector"))
    num_candidates = 2 * k

    def build_graph(candidates: DataFrame) -> tuple[DataFrame, float]:
        distances = (
            candidates.distinct()
            .join(points.toDF("peer", "peer_vector"), "peer")
            .join(points, "point")
            .select(
                "point",
                "peer",
                euclidean_distance("vector", "peer_vector", dimensions).alias(
                    "distance"
                ),
            )
        )
        nearest = materialize(_top_k_neighbours(distances, num_candidates))
        return (
            nearest,
            nearest.filter(F.col("position") <= k).agg(F.sum("distance")).first()[0]
            or 0.0,
        )

    graph, total_distance = build_graph(
        _initial_candidates(points, dimensions, num_candidates, seed)
    )
    previous_distance = float("inf")
    while total_distance < previous_distance * (1 - MIN_GAIN):
        previous_distance = total_distance
        graph, total_distance = build_graph(_two_hop_candidates(graph, num_candidates))
    return graph.filter(F.col("position") <= k)
