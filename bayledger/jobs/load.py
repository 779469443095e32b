"""Full load: validate raw zones and events and write them as a star schema.

Rows that violate a constraint go to quarantine tables with a rejection reason. Everything is validated and written
to a draft warehouse version before it replaces the published tables.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from bayledger.concurrency import run_concurrently
from bayledger.functions.parsing import DEFAULT_TIME_FORMATS
from bayledger.schemas import DIM_ZONES, SENSOR_EVENTS, with_optional_columns
from bayledger.sources.csv_reader import (
    LINE_LINEAGE_SCHEMA,
    read_events_csv,
    read_zones_csv,
)
from bayledger.sources.scratch import materialize
from bayledger.sources.tables import Table
from bayledger.sources.warehouse import WarehouseVersion, Warehouse
from bayledger.star import quality, zones
from bayledger.star.constraints import (
    FACT_CONSTRAINTS,
    ZONE_CONSTRAINTS,
    star_violations,
)
from bayledger.star.facts import (
    FACT_COLUMN_RENAMES,
    derive_fact_columns,
    with_surrogate_keys,
)
from bayledger.star.lookup import (
    SECTION,
    require_unique_sections,
    build_section_zone_map,
    warn_of_missing_targets,
)

log = logging.getLogger(__name__)

_CSV_METADATA_SCHEMA = LINE_LINEAGE_SCHEMA | {"problem": "string"}
_REJECTION_METADATA_SCHEMA = LINE_LINEAGE_SCHEMA | {"reason": "string"}

REJECTED_ZONES_SCHEMA = {"src_order": "bigint"} | DIM_ZONES | _REJECTION_METADATA_SCHEMA
REJECTED_EVENTS_SCHEMA = {
    FACT_COLUMN_RENAMES.get(name, name): sql_type
    for name, sql_type in SENSOR_EVENTS.items()
} | _REJECTION_METADATA_SCHEMA
QUALITY_RESULT_SCHEMA = dict.fromkeys(quality.CHECKS, "bigint") | {"passed": "boolean"}
FILE_LEDGER_SCHEMA = {"file_name": "string"} | dict.fromkeys(
    (
        "rows_read",
        "rows_loaded",
        "rows_quarantined",
        "null_zones",
        "first_id",
        "last_id",
    ),
    "bigint",
)


class LoadRejectedError(Exception):
    """Raised when a load is rejected, leaving the star schema unchanged. ``findings`` holds the failed checks."""

    def __init__(self, findings: list[Row]) -> None:
        super().__init__(
            "load refused: " + "; ".join(str(finding.asDict()) for finding in findings)
        )
        self.findings = findings


def rejected_zones(version: WarehouseVersion) -> Table:
    """Return the table of quarantined zones, with their rejection reasons."""
    return version.table("rejected_zones", REJECTED_ZONES_SCHEMA)


def rejected_events(version: WarehouseVersion) -> Table:
    """Return the table of quarantined events and their rejection reasons, partitioned by load batch."""
    return version.table(
        "rejected_events", REJECTED_EVENTS_SCHEMA | {"load_batch": "int"}, "load_batch"
    )


def quality_results(version: WarehouseVersion) -> Table:
    """Return the table of quality check results for the full load."""
    return version.table("load_verdict", QUALITY_RESULT_SCHEMA)


def load_audit(version: WarehouseVersion) -> Table:
    """Return the audit table that counts the rows read, quarantined and loaded by the full load."""
    return version.table("load_audit", {"stage": "string", "row_count": "bigint"})


def file_ledger(version: WarehouseVersion) -> Table:
    """Return the table of sensor files already ingested by the full load or by an append."""
    return version.table(
        "file_ledger", FILE_LEDGER_SCHEMA | {"load_batch": "int"}, "load_batch"
    )


@dataclass(frozen=True)
class ValidatedSource:
    """A source's input rows, and their split into accepted rows and rejected rows with a ``reason``."""

    read: DataFrame
    accepted: DataFrame
    rejected: DataFrame


def validate_events(events: DataFrame) -> ValidatedSource:
    """Split events into accepted facts, without surrogate keys yet, and rejected rows with their raw values."""
    df = with_optional_columns(
        events, _CSV_METADATA_SCHEMA | {"received_at": "timestamp_ntz"}
    ).withColumnsRenamed(FACT_COLUMN_RENAMES)
    is_rejected = F.col("problem").isNotNull() | FACT_CONSTRAINTS.violated()
    rejected = df.filter(is_rejected).withColumn(
        "reason", F.coalesce("problem", FACT_CONSTRAINTS.reason())
    )
    return ValidatedSource(
        events, derive_fact_columns(df.filter(~is_rejected)), rejected
    )


def validate_zones(raw_zones: DataFrame) -> ValidatedSource:
    """Clean zones, assign surrogate keys and split them into accepted and rejected rows.

    Malformed lines are rejected before cleaning. Zones that violate a constraint still consume a key.
    """
    df = with_optional_columns(raw_zones, _CSV_METADATA_SCHEMA)
    is_well_formed = F.col("problem").isNull()
    is_invalid = ZONE_CONSTRAINTS.violated()
    keyed = materialize(
        zones.assign_zone_id(zones.clean_zones(df.filter(is_well_formed)))
    )
    zones.warn_of_unreadable_load_times(keyed)
    malformed = zones.parse_load_timestamps(
        zones.rename_zone_columns(df.filter(~is_well_formed))
    )
    rejected = keyed.filter(is_invalid).unionByName(malformed, allowMissingColumns=True)
    reason = F.coalesce("problem", ZONE_CONSTRAINTS.reason())
    return ValidatedSource(
        raw_zones, keyed.filter(~is_invalid), rejected.withColumn("reason", reason)
    )


@dataclass(frozen=True)
class PreparedLoad:
    """Validated sources, and the ``zone_id`` of every section that maps to an accepted zone."""

    zones: ValidatedSource
    events: ValidatedSource
    sections: DataFrame


def resolve_zone_ids(lookup: DataFrame, dim: DataFrame) -> DataFrame:
    """Validate the lookup against the zone dimension, and return the ``zone_id`` of every matched section."""
    sections, *_ = run_concurrently(
        lookup.sparkSession,
        lambda: materialize(
            build_section_zone_map(lookup, dim).select(SECTION, "zone_id")
        ),
        lambda: require_unique_sections(lookup),
        lambda: warn_of_missing_targets(lookup, dim),
    )
    return sections


def prepare_load(
    events: DataFrame, raw_zones: DataFrame, lookup: DataFrame
) -> PreparedLoad:
    """Validate both sources and the lookup without modifying the warehouse."""
    validated_zones = validate_zones(raw_zones)
    return PreparedLoad(
        validated_zones,
        validate_events(events),
        resolve_zone_ids(lookup, validated_zones.accepted),
    )


def record_quality_result(version: WarehouseVersion, load: PreparedLoad) -> Row:
    """Run the advisory quality checks on the accepted facts, then store, log and return the result."""
    results_table = quality_results(version)
    results_table.replace(quality.quality_verdict(load.events.accepted, load.sections))
    quality_result = results_table.read().first()
    log.log(
        logging.INFO if quality_result.passed else logging.WARNING,
        "quality checks: %s",
        quality_result.asDict(),
    )
    return quality_result


def write_zones(version: WarehouseVersion, validated: ValidatedSource) -> None:
    """Write accepted zones to the dimension and rejected zones to the quarantine table."""
    run_concurrently(
        version.spark,
        lambda: version.zone_files.replace(validated.accepted),
        lambda: rejected_zones(version).replace(validated.rejected),
    )


def write_events(
    version: WarehouseVersion,
    validated: ValidatedSource,
    sections: DataFrame,
    batch: int = 0,
) -> None:
    """Write one load batch to the fact and quarantine tables. Fact ids continue from earlier batches."""
    # Only the arrival date is stored, so drop the time of day early to shuffle less data when assigning ids.
    accepted = validated.accepted.withColumn(
        "received_at", F.col("received_at").cast("date")
    )
    facts = with_surrogate_keys(accepted, sections, after=version.last_id_before(batch))
    run_concurrently(
        version.spark,
        lambda: version.write_facts(facts, batch),
        lambda: rejected_events(version).partition(batch).replace(validated.rejected),
    )


def record_files(version: WarehouseVersion, files: DataFrame, batch: int = 0) -> None:
    """Record a load batch's per-file row counts and id ranges in the ledger. Empty files also get an entry."""
    facts, rejected = (
        table.partition(batch).read()
        for table in (version.fact_files, rejected_events(version))
    )
    loaded_stats = facts.groupBy("file_name").agg(
        F.count("*").alias("rows_loaded"),
        F.count_if(F.col("zone_id").isNull()).alias("null_zones"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )
    # The batch's partition is moved into the ledger as a whole, so it exists only if the batch has completed.
    file_ledger(version).replace_partitions(
        files.join(loaded_stats, "file_name", "left")
        .join(
            rejected.groupBy("file_name").agg(F.count("*").alias("rows_quarantined")),
            "file_name",
            "left",
        )
        .fillna(0, subset=["rows_loaded", "rows_quarantined", "null_zones"])
        .withColumns(
            {
                "rows_read": F.col("rows_loaded") + F.col("rows_quarantined"),
                "load_batch": F.lit(batch),
            }
        )
    )


def record_row_counts(
    version: WarehouseVersion, events: DataFrame, raw_zones: DataFrame
) -> None:
    """Write the load audit. Quarantined and loaded rows are counted from the stored tables to expose data loss."""
    stages = {
        "zones_read": raw_zones,
        "zones_quarantined": rejected_zones(version).read(),
        "zones_loaded": version.zone_files.read(),
        "events_read": events,
        "events_quarantined": rejected_events(version).read(),
        "events_loaded": version.fact_files.read(),
    }
    load_audit(version).replace(quality.stage_row_counts(stages))


def write_load(
    draft: WarehouseVersion, load: PreparedLoad, strict: bool = False
) -> Row:
    """Run the quality checks and write the zones, then write the facts and the audit. Return the quality result.

    With ``strict``, a failed check raises ``LoadRejectedError`` before any facts are written.
    """
    quality_result, _ = run_concurrently(
        draft.spark,
        lambda: record_quality_result(draft, load),
        lambda: write_zones(draft, load.zones),
    )
    if strict and not quality_result.passed:
        raise LoadRejectedError([quality_result])
    write_events(draft, load.events, load.sections)
    record_row_counts(draft, load.events.read, load.zones.read)
    return quality_result


def full_refresh(
    warehouse: Warehouse,
    events: DataFrame,
    raw_zones: DataFrame,
    lookup: DataFrame,
    strict: bool = False,
) -> Row:
    """Rebuild the warehouse from raw events and zones, and return the quality result."""
    draft = warehouse.draft()
    quality_result = write_load(draft, prepare_load(events, raw_zones, lookup), strict)
    warehouse.publish(draft)
    return quality_result


def load_parsed_files(
    warehouse: Warehouse,
    events: DataFrame,
    raw_zones: DataFrame,
    lookup: DataFrame,
    strict: bool = False,
) -> Row:
    """Run a full refresh from materialized ``read_events_csv`` output.

    The source files are recorded in the ledger, so a later append from the same folder loads only new files.
    """
    draft = warehouse.draft()
    quality_result = write_load(draft, prepare_load(events, raw_zones, lookup), strict)
    record_files(draft, events.select("file_name").distinct())
    warehouse.publish(draft)
    return quality_result


def load_csv_folders(
    warehouse: Warehouse,
    events_folder: str,
    zones_folder: str,
    lookup: DataFrame,
    strict: bool = False,
    time_formats: Sequence[str] = DEFAULT_TIME_FORMATS,
) -> Row:
    """Run a full refresh from sensor and capacity CSV files, ordered by file name and line number."""
    events, raw_zones = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            read_events_csv(warehouse.spark, events_folder, time_formats)
        ),
        lambda: materialize(read_zones_csv(warehouse.spark, zones_folder)),
    )
    return load_parsed_files(warehouse, events, raw_zones, lookup, strict)


def reload_or_fail(warehouse: Warehouse, dim: DataFrame, facts: DataFrame) -> None:
    """Overwrite both tables with already transformed rows.

    Nothing is quarantined: any constraint violation raises ``LoadRejectedError``.
    """
    violations = star_violations(dim, facts).filter(F.col("violations") > 0).collect()
    if violations:
        raise LoadRejectedError(violations)
    draft = warehouse.draft()
    draft.zone_files.replace(dim)
    draft.write_facts(facts)
    warehouse.publish(draft)
