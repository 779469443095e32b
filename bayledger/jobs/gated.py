"""Load with a quality gate per delivery. A delivery is the events received from one section on one day.

A delivery is loaded only if it passes every quality check and constraint. Otherwise all its rows are quarantined.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayledger.concurrency import run_concurrently
from bayledger.jobs.load import validate_zones, resolve_zone_ids, write_zones
from bayledger.operators.joins import join_groups, join_null_safe
from bayledger.schemas import SENSOR_EVENTS
from bayledger.sources.tables import Table
from bayledger.sources.warehouse import WarehouseVersion, Warehouse
from bayledger.star import quality
from bayledger.star.constraints import FACT_CONSTRAINTS
from bayledger.star.facts import derive_fact_columns, with_surrogate_keys
from bayledger.star.lookup import SECTION

DELIVERY_KEY_SCHEMA = {SECTION: "string", "received_date": "date"}
CHECK_COLUMNS = (*quality.CHECKS, "constraint_rows")


def delivery_checks(version: WarehouseVersion) -> Table:
    """Return the table of check results for each delivery in a gated load."""
    count_schema = dict.fromkeys(("total_rows", *CHECK_COLUMNS), "bigint")
    return version.table(
        "delivery_checks", DELIVERY_KEY_SCHEMA | count_schema | {"passed": "boolean"}
    )


def quarantined_deliveries(version: WarehouseVersion) -> Table:
    """Return the table of all raw events from failed deliveries."""
    return version.table("held_deliveries", SENSOR_EVENTS | {"received_date": "date"})


def check_deliveries(facts: DataFrame, sections: DataFrame) -> DataFrame:
    """Return one row of check results per delivery. Its events share a section, so either all or none have a zone."""
    checks = {
        "invalid_status": quality.has_invalid_status(),
        "constraint_rows": FACT_CONSTRAINTS.violated(),
    }
    return (
        quality.count_violations(facts, list(DELIVERY_KEY_SCHEMA), checks)
        .join(sections, SECTION, "left")
        .withColumn(
            "null_zones",
            F.when(F.col("zone_id").isNull(), F.col("total_rows")).otherwise(0),
        )
        .withColumn("passed", quality.all_zero(CHECK_COLUMNS))
    )


def run_gated_load(
    warehouse: Warehouse, events: DataFrame, raw_zones: DataFrame, lookup: DataFrame
) -> None:
    """Rebuild the star schema from the deliveries that pass all checks, and quarantine the rest."""
    draft = warehouse.draft()
    zones = validate_zones(raw_zones)
    sections = resolve_zone_ids(lookup, zones.accepted)
    dated_events = events.withColumn("received_date", F.col("received_at").cast("date"))
    delivery_checks(draft).replace(
        check_deliveries(derive_fact_columns(dated_events), sections)
    )

    failed_keys = (
        delivery_checks(draft)
        .read()
        .filter(~F.col("passed"))
        .select(*DELIVERY_KEY_SCHEMA)
    )
    quarantined = join_groups(
        dated_events, failed_keys, list(DELIVERY_KEY_SCHEMA), "src_order", "left_semi"
    )
    accepted = join_groups(
        dated_events, failed_keys, list(DELIVERY_KEY_SCHEMA), "src_order", "left_anti"
    )
    write_zones(draft, zones)
    run_concurrently(
        warehouse.spark,
        lambda: draft.write_facts(
            with_surrogate_keys(derive_fact_columns(accepted), sections)
        ),
        lambda: quarantined_deliveries(draft).replace(quarantined),
    )
    warehouse.publish(draft)


def build_delivery_report(version: WarehouseVersion) -> DataFrame:
    """Return each delivery's check results with its row count in the fact table."""
    loaded_counts = (
        version.fact_files.read()
        .groupBy(*DELIVERY_KEY_SCHEMA)
        .agg(F.count("*").alias("loaded_rows"))
    )
    return join_null_safe(
        delivery_checks(version).read(),
        loaded_counts,
        list(DELIVERY_KEY_SCHEMA),
        "left",
    ).fillna({"loaded_rows": 0})
