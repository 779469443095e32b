"""Clean and compare the weekly capacity releases that follow the initial snapshot."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bayledger.functions.text import normalize_zone_name
from bayledger.operators.components import connected_components
from bayledger.operators.skew import with_group_aggregates
from bayledger.sources.scratch import materialize
from bayledger.star.zones import UNKNOWN_ZONE, clean_zones

# Columns compared between releases, mapped to their names in the diff output.
_COMPARED_COLUMNS = {
    "total_capacity": "capacity",
    "community_num": "community_num",
    "parking_area": "parking_area",
}


def clean_releases(releases: DataFrame) -> DataFrame:
    """Clean each release independently and drop zones with a null name."""
    return clean_zones(releases, ["release_date"]).filter(
        F.col("zone_name").isNotNull()
    )


def zones_in_latest_release(dim_zones: DataFrame, releases: DataFrame) -> DataFrame:
    """Return the dimension rows whose zone name appears in the latest release."""
    latest_date = releases.agg(F.max("release_date")).scalar()
    return dim_zones.join(
        clean_releases(releases.filter(F.col("release_date") == latest_date)),
        "zone_name",
        "left_semi",
    )


def diff_releases(raw_zones: DataFrame, releases: DataFrame) -> DataFrame:
    """Return the zones added, removed or changed in each release relative to the previous snapshot.

    The initial snapshot is undated and is identified by a null ``release_date``.
    """
    snapshots = clean_releases(
        releases.unionByName(raw_zones, allowMissingColumns=True)
    )
    values = F.struct(*_COMPARED_COLUMNS)
    previous_date = F.lag("release_date").over(Window.orderBy("release_date"))
    release_dates = (
        releases.select("release_date").distinct().withColumn("older", previous_date)
    )
    old = (
        snapshots.select(
            F.col("release_date").alias("listed_on"), "zone_name", values.alias("old")
        )
        # Safe to broadcast: there is only one row per release date.
        .join(F.broadcast(release_dates), F.col("listed_on").eqNullSafe(F.col("older")))
    )
    new = snapshots.dropna(subset="release_date").select(
        "release_date", "zone_name", values.alias("new")
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    diff_cols = (
        F.col(side)[column].alias(f"{side}_{name}")
        for column, name in _COMPARED_COLUMNS.items()
        for side in ("old", "new")
    )
    return (
        old.join(new, ["release_date", "zone_name"], "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            "release_date", "zone_name", change_type.alias("change_type"), *diff_cols
        )
    )


def build_zone_lineage(raw_zones: DataFrame, releases: DataFrame) -> DataFrame:
    """Group all historical zone names into lineages: connected components linked by shared community numbers."""
    number = F.col("community_num")
    name_number_pairs = materialize(
        releases.unionByName(raw_zones, allowMissingColumns=True)
        .select(
            normalize_zone_name("community_name_en").alias("zone_name"),
            F.when(number > 0, number).alias("number"),
        )
        .filter(F.col("zone_name") != UNKNOWN_ZONE.upper())
        .distinct()
    )
    # Linking each name to the minimum name for its number yields the same components as linking all pairs.
    edges = with_group_aggregates(
        name_number_pairs.dropna(),
        "number",
        "zone_name",
        F.min,
        {"anchor": F.col("zone_name")},
    )
    components = connected_components(edges.select("zone_name", "anchor"))
    # Attribute each number to its minimum name so that it is counted only once per lineage.
    anchors = (
        name_number_pairs.dropna()
        .groupBy("number")
        .agg(F.min("zone_name").alias("zone_name"))
    )
    members = (
        anchors.unionByName(
            name_number_pairs.select("zone_name"), allowMissingColumns=True
        )
        .groupBy("zone_name")
        .agg(F.count("number").alias("anchored"))
        .join(components.withColumnRenamed("node", "zone_name"), "zone_name", "left")
        .withColumn("lineage_name", F.coalesce("root", "zone_name"))
    )
    count_exprs = {"names": F.lit(1), "numbers": F.col("anchored")}
    lineages = with_group_aggregates(
        members, "lineage_name", "zone_name", F.sum, count_exprs
    )
    return lineages.select("zone_name", "lineage_name", *count_exprs)
