"""Shared inputs for the predefined queries."""

from pyspark.sql import DataFrame

from bayledger.jobs.load import full_refresh
from bayledger.sources.landed import LandedTables
from bayledger.sources.scratch import scratch_folder
from bayledger.sources.text_files import write_lines_as_files
from bayledger.sources.warehouse import Warehouse
from bayledger.star.facts import derive_fact_columns, with_surrogate_keys
from bayledger.star.lookup import build_section_zone_map
from bayledger.star.zones import build_dim_zones, clean_zones


class Inputs(LandedTables):
    """The landed tables and the datasets commonly derived from them."""

    @property
    def facts(self) -> DataFrame:
        """Facts without ids or zone keys. Reports need neither, and omitting them avoids shuffling all events."""
        return derive_fact_columns(self.events)

    @property
    def clean_zones(self) -> DataFrame:
        return clean_zones(self.raw_zones)

    @property
    def dim(self) -> DataFrame:
        return build_dim_zones(self.raw_zones)

    @property
    def zones(self) -> DataFrame:
        """The section-to-zone mapping without surrogate keys, for joining to ``facts``."""
        return build_section_zone_map(self.lookup, self.clean_zones)

    def loaded_warehouse(self) -> Warehouse:
        """Create a scratch warehouse and populate it with a full refresh."""
        warehouse = Warehouse.in_scratch(self.spark)
        full_refresh(warehouse, self.events, self.raw_zones, self.lookup)
        return warehouse

    def unscreened_warehouse(self) -> Warehouse:
        """Create a scratch warehouse with all zones and events, including rows that violate constraints."""
        warehouse = Warehouse.in_scratch(self.spark)
        draft = warehouse.draft()
        draft.zone_files.replace(self.dim)
        draft.write_facts(
            with_surrogate_keys(
                self.facts, build_section_zone_map(self.lookup, draft.zone_files.read())
            )
        )
        warehouse.publish(draft)
        return warehouse


def write_landing_folder(lines_df: DataFrame) -> str:
    """Recreate the source files from ``lines_df`` in a scratch folder and return its path."""
    folder = scratch_folder(lines_df.sparkSession, "landing")
    write_lines_as_files(lines_df, folder)
    return folder
