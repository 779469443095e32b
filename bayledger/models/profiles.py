"""Daily occupancy profiles of zones: nearest neighbours, clustering, and hourly deviations from expected demand."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bayledger.functions.vectors import (
    dot,
    elementwise,
    euclidean_distance,
    vector_literal,
)
from bayledger.operators.neighbours import nearest_neighbours
from bayledger.reports.occupancy import zone_hour_counts
from bayledger.sources.scratch import materialize

HOURS = 24
_MAX_K_MEANS_PASSES = 10_000


def hourly_counts(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per zone with timestamped events; ``events`` and ``occupied`` are arrays indexed by hour of day."""

    def counts_by_hour(count_field: str) -> Column:
        hours_of_day = F.sequence(F.lit(0), F.lit(HOURS - 1))
        return F.transform(
            hours_of_day, lambda hour: F.zeroifnull(F.col("cells")[hour][count_field])
        )

    # The collected map is bounded at 24 entries per zone.
    counts_map = F.map_from_entries(
        F.collect_list(
            F.struct("hour_of_day", F.struct("total_events", "occupied_events"))
        )
    )
    return (
        zone_hour_counts(facts, zones)
        .groupBy("zone_name")
        .agg(
            counts_map.alias("cells"),
            (F.sum("occupied_events") / F.sum("total_events")).alias("overall_rate"),
        )
        .withColumns(
            {
                "events": counts_by_hour("total_events"),
                "occupied": counts_by_hour("occupied_events"),
            }
        )
        .drop("cells")
    )


def daily_profiles(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone's ``profile`` of occupancy rates by hour of day, using its overall rate for hours with no events."""

    def occupancy_rate(occupied: Column, events: Column) -> Column:
        return F.coalesce(F.try_divide(occupied, events), "overall_rate")

    return hourly_counts(facts, zones).select(
        "zone_name", F.zip_with("occupied", "events", occupancy_rate).alias("profile")
    )


def find_similar_zones(
    profiles: DataFrame, num_neighbours: int = 5, seed: int = 0
) -> DataFrame:
    """Find each zone's approximate nearest neighbours by profile. The reported distances are exact."""
    points = profiles.select(
        F.col("zone_name").alias("point"), F.col("profile").alias("vector")
    )
    neighbours = nearest_neighbours(points, HOURS, num_neighbours, seed)
    return neighbours.select(
        F.col("point").alias("zone_name"),
        "position",
        F.col("peer").alias("peer_zone"),
        "distance",
    )


def _fit_best_kmeans(
    profiles: DataFrame, num_clusters: int, num_runs: int, seed: int
) -> DataFrame:
    """Assign clusters using the lowest-cost of several converged k-means runs, skipping runs with an empty cluster."""
    profiles = profiles.withColumn("features", array_to_vector(F.col("profile")))
    valid_models = []
    for attempt in range(10 * num_runs):
        k_means = KMeans(
            k=num_clusters,
            predictionCol="group",
            tol=0.0,
            maxIter=_MAX_K_MEANS_PASSES,
            seed=seed + attempt,
        )
        model = k_means.fit(profiles)
        if model.summary.numIter >= _MAX_K_MEANS_PASSES:
            raise RuntimeError(
                f"k-means did not settle in {_MAX_K_MEANS_PASSES} passes"
            )
        if all(model.summary.clusterSizes):
            valid_models.append(model)
        if len(valid_models) == num_runs:
            break
    if not valid_models:
        raise RuntimeError(f"k-means found no {num_clusters} non-empty groups")
    return min(valid_models, key=lambda model: model.summary.trainingCost).transform(
        profiles
    )


def cluster_zones(
    profiles: DataFrame, num_clusters: int = 4, num_runs: int = 2, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Cluster zones by profile and return the assignments and the centroids.

    Assignments hold each zone's ``cluster`` and ``distance`` to its centroid. Clusters are numbered from 1, ordered by
    their minimum zone name.
    """
    profiles = materialize(profiles)
    if (
        profiles.select("profile").distinct().limit(num_clusters + 1).count()
        <= num_clusters
    ):
        clustered = profiles.withColumn("group", F.col("profile"))
    else:
        clustered = _fit_best_kmeans(profiles, num_clusters, num_runs, seed)
    centroids = materialize(
        clustered.groupBy("group")
        .agg(
            F.min("zone_name").alias("first_zone"),
            F.count("*").alias("zones"),
            elementwise("avg", "profile", HOURS).alias("centre"),
        )
        .withColumn("cluster", F.row_number().over(Window.orderBy("first_zone")))
    )
    distance = euclidean_distance("profile", "centre", HOURS).alias("distance")
    # There are at most ``num_clusters`` centroids, so they can be broadcast.
    assignments = clustered.join(F.broadcast(centroids), "group").select(
        "zone_name", "cluster", distance
    )
    return assignments, centroids.select("cluster", "zones", "centre")


def expected_demand(
    facts: DataFrame,
    zones: DataFrame,
    tolerance: float = 1e-10,
    max_iterations: int = 10_000,
) -> DataFrame:
    """Compare occupied events per zone and hour with those expected from a multiplicative zone and hour model.

    The factors are estimated by iterative proportional fitting, with a pseudocount of 0.5 occupied events per cell to
    keep them positive. Given the hour factors, each zone factor depends only on that zone's row. Each iteration is
    therefore one aggregation that does not shuffle the zones, and only the 24 hour factors are kept between iterations.
    """
    counts = materialize(
        hourly_counts(facts, zones)
        .withColumn("exposure", F.transform("events", lambda n: n + 1.0))
        .withColumn("observed", F.transform("occupied", lambda n: n + 0.5))
    )

    def compute_expected(hour_factors: np.ndarray) -> DataFrame:
        factors = vector_literal(hour_factors)
        zone_factor = dot("observed", vector_literal(np.ones(HOURS))) / dot(
            "exposure", factors
        )
        expected = F.zip_with(
            "exposure",
            factors,
            lambda exposure, factor: exposure * factor * F.col("zone_factor"),
        )
        return counts.withColumn("zone_factor", zone_factor).withColumn(
            "expected", expected
        )

    def sum_by_hour(df: DataFrame, column: str) -> np.ndarray:
        return np.array(
            df.agg(elementwise("sum", column, HOURS)).first()[0], dtype=float
        )

    hour_factors = np.ones(HOURS)
    if not counts.isEmpty():
        observed = sum_by_hour(counts, "observed")
        for _ in range(max_iterations):
            scaling_ratios = observed / sum_by_hour(
                compute_expected(hour_factors), "expected"
            )
            hour_factors *= scaling_ratios
            if np.abs(scaling_ratios - 1).max() <= tolerance:
                break
        else:
            raise RuntimeError(
                f"the demand factors did not settle in {max_iterations} passes"
            )

    exploded_hours = F.posexplode(
        F.arrays_zip("events", "occupied", "observed", "expected")
    )
    zone_hours = compute_expected(hour_factors).select(
        "zone_name", exploded_hours.alias("hour_of_day", "cell")
    )
    return zone_hours.select(
        "zone_name",
        "hour_of_day",
        F.col("cell.events").alias("total_events"),
        F.col("cell.occupied").alias("occupied_events"),
        F.col("cell.expected").alias("expected_occupied"),
        (F.col("cell.observed") / F.col("cell.expected")).alias("demand_ratio"),
    )
