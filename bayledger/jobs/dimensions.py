"""Apply weekly capacity releases to the stored zone tables.

Each release writes a complete new table version, so a failed write leaves the previous version in effect.
Releases may arrive out of order or more than once: each zone ends up with the same values and the same history.
"""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayledger.jobs.load import REJECTED_ZONES_SCHEMA, rejected_zones
from bayledger.schemas import DIM_ZONES, with_optional_columns
from bayledger.sources import files
from bayledger.sources.scratch import materialize
from bayledger.sources.tables import BatchTable, Table
from bayledger.sources.warehouse import WarehouseVersion, Warehouse
from bayledger.star.constraints import ZONE_CONSTRAINTS
from bayledger.star.releases import clean_releases
from bayledger.star.zones import assign_zone_id

CAPACITY_HISTORY_SCHEMA = {
    "zone_name": "string",
    "version": "int",
    "total_capacity": "int",
    "valid_from": "date",
    "valid_to": "date",
    "is_current": "boolean",
}


def dimension_versions(spark: SparkSession, folder: str) -> BatchTable:
    """Return the versioned zone dimension under ``folder``, maintained with ``upsert_zones``."""
    return BatchTable(
        spark, f"{folder}/dim_zone_versions", DIM_ZONES | {"last_release": "date"}
    )


def rejected_listings(version: WarehouseVersion) -> Table:
    """Return the table of zones quarantined from later capacity releases, with their rejection reasons."""
    return version.table(
        "rejected_listings",
        REJECTED_ZONES_SCHEMA | {"release_date": "date"},
        "release_date",
    )


def initialize_dimension(table: BatchTable, dim: DataFrame) -> None:
    """Write the initial version of the dimension, before any release is applied."""
    table.write(0, dim.withColumn("last_release", F.lit(None)))


def _iter_releases_by_date(
    releases: DataFrame, cleaned: DataFrame
) -> Iterator[tuple[date, DataFrame]]:
    """Yield each release date in order with its rows from ``cleaned``, which may be empty."""
    for release_date in sorted(
        row.release_date for row in releases.select("release_date").distinct().collect()
    ):
        yield release_date, cleaned.filter(F.col("release_date") == release_date)


def upsert_zones(
    dim: DataFrame, release: DataFrame, release_date: date, max_reserved_id: int = 0
) -> DataFrame:
    """Upsert a release into the zone dimension (SCD Type 1), preserving existing surrogate keys.

    Zones that are absent from the release or were already updated by a later one are unchanged.
    New zones get keys above both the dimension's maximum and ``max_reserved_id``.
    """
    incoming = release.withColumn("last_release", F.lit(release_date))
    outdated = dim.filter(
        F.col("last_release").isNull() | (F.col("last_release") <= release_date)
    )
    updated = incoming.join(outdated.select("zone_name", "zone_id"), "zone_name")
    max_zone_id = F.greatest(dim.agg(F.max("zone_id")).scalar(), F.lit(max_reserved_id))
    inserted = assign_zone_id(
        incoming.join(dim, "zone_name", "left_anti"), after=max_zone_id
    )
    unchanged = dim.join(updated.select("zone_name"), "zone_name", "left_anti")
    return unchanged.unionByName(updated.select(*dim.columns)).unionByName(
        inserted.select(*dim.columns)
    )


def upsert_releases(
    table: BatchTable, releases: DataFrame, max_reserved_id: int = 0
) -> None:
    """Upsert materialized ``clean_releases`` output in date order, writing one dimension version per release."""
    for release_date, release in _iter_releases_by_date(releases, releases):
        table.write_next(
            upsert_zones(table.read_last(), release, release_date, max_reserved_id)
        )


def update_published_zones(warehouse: Warehouse, releases: DataFrame) -> None:
    """Apply releases to the published ``dim_zones``, quarantining zones that violate a constraint."""
    version = warehouse.current()
    dim_versions = dimension_versions(warehouse.spark, version.folder)
    cleaned = materialize(clean_releases(releases))
    if not dim_versions.batches():
        initialize_dimension(dim_versions, version.zone_files.read())
    rejected = cleaned.filter(ZONE_CONSTRAINTS.violated()).withColumn(
        "reason", ZONE_CONSTRAINTS.reason()
    )
    rejected_listings(version).replace_partitions(
        with_optional_columns(rejected, REJECTED_ZONES_SCHEMA)
    )
    max_quarantined_id = (
        rejected_zones(version).read().agg(F.max("zone_id")).first()[0] or 0
    )
    upsert_releases(
        dim_versions, cleaned.filter(~ZONE_CONSTRAINTS.violated()), max_quarantined_id
    )
    zones = dim_versions.read_last().select(*DIM_ZONES)
    if not zones.exceptAll(version.zone_files.read()).isEmpty():
        version.zone_files.rewrite(zones)
    warehouse.refresh()


class CapacityHistory:
    """SCD Type 2 history of zone capacities. Releases are also stored, for replay when one arrives late."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.lists = f"{folder}/capacity_lists"
        self.versions = BatchTable(
            spark, f"{folder}/capacity_history", CAPACITY_HISTORY_SCHEMA
        )

    def apply(self, releases: DataFrame) -> None:
        """Apply each release in date order: roll the history back to before it, then replay it and any later ones."""
        for release_date, release in _iter_releases_by_date(
            releases, materialize(clean_releases(releases))
        ):
            self._list_of(release_date).write_next(release)
            history = extend_history(
                _roll_back_history(self.read(), release_date), release, release_date
            )
            for stored_date in map(
                date.fromisoformat, files.list_child_names(self.spark, self.lists)
            ):
                if stored_date > release_date and self._list_of(stored_date).batches():
                    history = extend_history(
                        materialize(history),
                        self._list_of(stored_date).read_last(),
                        stored_date,
                    )
            self.versions.write_next(history)

    def read(self) -> DataFrame:
        return self.versions.read_last()

    def _list_of(self, release_date: date) -> BatchTable:
        return BatchTable(
            self.spark,
            f"{self.lists}/{release_date}",
            {"zone_name": "string", "total_capacity": "int"},
        )


def _roll_back_history(history: DataFrame, cutoff: date) -> DataFrame:
    valid_to = F.when(F.col("valid_to") < cutoff, F.col("valid_to"))
    return history.filter(F.col("valid_from") < cutoff).withColumns(
        {"valid_to": valid_to, "is_current": valid_to.isNull()}
    )


def extend_history(
    history: DataFrame, release: DataFrame, release_date: date
) -> DataFrame:
    """Expire current versions with no match in the release, and insert a version for each new or changed capacity."""
    join_keys = ["zone_name", "total_capacity"]
    incoming = release.select(*join_keys)
    superseded = F.col("is_current") & F.col("confirmed").isNull()
    existing = history.join(
        incoming.withColumn("confirmed", F.lit(True)), join_keys, "left"
    ).select(
        *join_keys,
        "version",
        "valid_from",
        F.when(superseded, release_date).otherwise(F.col("valid_to")).alias("valid_to"),
    )
    latest_versions = history.groupBy("zone_name").agg(
        F.max("version").alias("version")
    )
    inserted = (
        incoming.join(history.filter("is_current"), join_keys, "left_anti")
        .join(latest_versions, "zone_name", "left")
        .withColumns(
            {"version": F.zeroifnull("version") + 1, "valid_from": F.lit(release_date)}
        )
    )
    return existing.unionByName(inserted, allowMissingColumns=True).withColumn(
        "is_current", F.col("valid_to").isNull()
    )
