"""Read the raw Parquet tables in the landing folder with their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bayledger import schemas

TABLES = {
    "sensor_events": schemas.SENSOR_EVENTS,
    "sensor_resends": schemas.SENSOR_EVENTS,
    "raw_zones": schemas.RAW_ZONES,
    "zone_releases": schemas.ZONE_RELEASES,
    "section_lookup": schemas.SECTION_LOOKUP,
    "sensor_csv_lines": schemas.CSV_LINES,
    "zone_csv_lines": schemas.CSV_LINES,
    "dashboard_selections": schemas.SELECTIONS,
}


def read_parquet(spark: SparkSession, path: str, schema: schemas.Schema) -> DataFrame:
    """Read a Parquet file or folder with an explicit schema, avoiding a job to infer it from the footers."""
    return spark.read.schema(schemas.to_ddl(schema)).parquet(path)


@dataclass(frozen=True)
class LandedTables:
    """A landing folder with one ``<table>.parquet`` file or folder per raw table."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_parquet(self.spark, f"{self.folder}/{name}.parquet", TABLES[name])

    @property
    def events(self) -> DataFrame:
        return self.table("sensor_events")

    @property
    def resends(self) -> DataFrame:
        return self.table("sensor_resends")

    @property
    def raw_zones(self) -> DataFrame:
        return self.table("raw_zones")

    @property
    def releases(self) -> DataFrame:
        return self.table("zone_releases")

    @property
    def lookup(self) -> DataFrame:
        return self.table("section_lookup")

    @property
    def sensor_lines(self) -> DataFrame:
        return self.table("sensor_csv_lines")

    @property
    def zone_lines(self) -> DataFrame:
        return self.table("zone_csv_lines")

    @property
    def selections(self) -> DataFrame:
        return self.table("dashboard_selections")
