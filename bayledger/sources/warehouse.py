"""Star schema storage: Parquet tables under one root directory, registered in a catalog database for SQL access.

A full load writes a new version of all tables alongside the current one and publishes it once complete. Readers
therefore never see a partial load, and a load that fails at any point leaves the warehouse unchanged.
"""

import hashlib
import re
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayledger.functions.times import event_date
from bayledger.schemas import (
    DIM_ZONES,
    FACT_OCCUPANCY,
    Schema,
    to_ddl,
    with_optional_columns,
)
from bayledger.sources import files
from bayledger.sources.scratch import scratch_folder
from bayledger.sources.tables import BatchTable, Table

ZONES = "dim_zones"
FACTS = "fact_occupancy"

# Partition columns of the fact table. SQL can filter on them like regular columns.
_FACT_PARTITION_SCHEMA = {"load_batch": "int", "event_date": "date"}
# Sort order within each fact file. Low-cardinality columns come first so that filters on any of them can skip pages.
FACT_LAYOUT = ("event_date", "peak_hour_flag", "occupancy_status", "zone_id", "id")
# Lineage columns, stored alongside the declared columns to trace each fact back to its source delivery.
_FACT_LINEAGE = {
    "parking_lot_section": "string",
    "received_date": "date",
    "file_name": "string",
    "line_no": "bigint",
    "time_format": "int",
}
_STAR_SCHEMAS = {ZONES: DIM_ZONES, FACTS: FACT_OCCUPANCY | _FACT_PARTITION_SCHEMA}

_PUBLISHED_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class WarehouseVersion:
    """The tables from one full load and its appends: the two star schema tables, quarantine, audit and ledger."""

    spark: SparkSession
    number: int
    folder: str

    def table(self, name: str, schema: Schema, *partition_by: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", schema, partition_by)

    @property
    def zone_files(self) -> Table:
        return self.table(ZONES, DIM_ZONES)

    @property
    def fact_files(self) -> Table:
        return self.table(
            FACTS,
            FACT_OCCUPANCY | _FACT_LINEAGE | _FACT_PARTITION_SCHEMA,
            *_FACT_PARTITION_SCHEMA,
        )

    @property
    def archived_totals(self) -> BatchTable:
        """Aggregates of archived facts, retained for reports and subsequent appends."""
        key_schema = {
            "zone_id": "int",
            "hour_of_day": "int",
            "peak_hour_flag": "smallint",
        }
        metric_schema = dict.fromkeys(
            ("total_events", "occupied_events", "last_id"), "bigint"
        )
        return BatchTable(
            self.spark, f"{self.folder}/archived_totals", key_schema | metric_schema
        )

    def write_facts(self, facts: DataFrame, batch_id: int = 0) -> None:
        """Write one load batch, overwriting any previous attempt. Other batches' files are left untouched.

        No shuffle is needed: facts with IDs are range-partitioned by source order, so each task holds only a few dates.
        """
        lineage_df = with_optional_columns(
            facts, _FACT_LINEAGE | {"received_at": "timestamp_ntz"}
        )
        output_df = lineage_df.withColumns(
            {
                "received_date": F.col("received_at").cast("date"),
                "event_date": event_date(),
            }
        )
        self.fact_files.finish_rewrite()
        self.fact_files.partition(batch_id).replace(
            output_df.sortWithinPartitions(*FACT_LAYOUT)
        )

    def last_id_before(self, batch_id: int) -> int:
        """Return the max fact ID in earlier batches or the archive, or 0. Stops at the latest non-empty batch."""
        totals = self.archived_totals
        max_archived_id = (
            totals.read_all().agg(F.max("last_id")).first()[0]
            if totals.batches()
            else 0
        )
        self.fact_files.finish_rewrite()
        earlier_batches = [
            number
            for number in map(int, self.fact_files.partition_values())
            if number < batch_id
        ]
        for number in sorted(earlier_batches, reverse=True):
            if (
                last_id := self.fact_files.partition(number)
                .read()
                .agg(F.max("id"))
                .first()[0]
            ):
                return max(last_id, max_archived_id)
        return max_archived_id


class Warehouse:
    """Manages the warehouse versions under ``root`` and the catalog database that points to the current one.

    Initialization creates the database and registers both tables if they are missing from the catalog, so a new
    session can reopen an existing warehouse. The default database name is derived from the root path.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.database = (
            database or f"parking_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        if not re.fullmatch(r"\w+", self.database, re.ASCII):
            raise ValueError(f"not a valid database name: {self.database!r}")
        self._create_database()
        self._create_tables(self.current())
        if self._edition_numbers():
            self.refresh()

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch space."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def qualified(self, name: str) -> str:
        """Return the database-qualified name of a table or view."""
        return f"{self.database}.{name}"

    def read(self, name: str) -> DataFrame:
        """Read a table or view from the warehouse database."""
        return self.spark.table(self.qualified(name))

    def zones(self) -> DataFrame:
        return self.read(ZONES)

    def facts(self) -> DataFrame:
        return self.read(FACTS).select(*FACT_OCCUPANCY)

    def edition(self, number: int) -> WarehouseVersion:
        return WarehouseVersion(self.spark, number, f"{self.root}/editions/{number}")

    def current(self) -> WarehouseVersion:
        """Return the latest published version, or the empty version 0 before the first load."""
        for version in map(self.edition, reversed(self._edition_numbers())):
            if files.exists(self.spark, f"{version.folder}/{_PUBLISHED_MARKER}"):
                return version
        return self.edition(0)

    def draft(self) -> WarehouseVersion:
        """Create an empty version that is not visible to readers until published."""
        version = self.edition(max(self._edition_numbers(), default=0) + 1)
        files.make_folder(self.spark, version.folder)
        return version

    def publish(self, version: WarehouseVersion) -> None:
        """Switch the zones and then the facts to a completed version, unless a newer one is already published."""
        files.make_folder(self.spark, f"{version.folder}/{_PUBLISHED_MARKER}")
        self.refresh()

    def refresh(self) -> None:
        """Point the catalog tables at the current version's latest state, including loads by other applications."""
        version = self.current()
        for name, table in ((ZONES, version.zone_files), (FACTS, version.fact_files)):
            table.finish_rewrite()
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} SET LOCATION {_quote_sql_string(table.path)}"
            )

    def reset(self) -> None:
        """Drop the fact table, then the zone dimension, and recreate both as empty tables."""
        for name in reversed(_STAR_SCHEMAS):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        empty_version = self.draft()
        self._create_tables(empty_version)
        self.publish(empty_version)

    def _edition_numbers(self) -> list[int]:
        return sorted(
            int(name)
            for name in files.list_child_names(self.spark, f"{self.root}/editions")
            if name.isdecimal()
        )

    def _create_database(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {_quote_sql_string(self.root)}"
        )
        location = unquote(self.spark.catalog.getDatabase(self.database).locationUri)
        if files.qualify_path(self.spark, location) != self.root:
            raise ValueError(f"database {self.database} already exists at {location}")

    def _create_tables(self, version: WarehouseVersion) -> None:
        for name, schema in _STAR_SCHEMAS.items():
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({to_ddl(schema)}) USING parquet "
                f"LOCATION {_quote_sql_string(f'{version.folder}/{name}')}"
            )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
