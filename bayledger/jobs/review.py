"""Support for manual review: previews, dry-run row counts, and a full load that writes review artifacts."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from bayledger.concurrency import run_concurrently
from bayledger.jobs.load import prepare_load, write_load
from bayledger.reports.occupancy import peak_comparison, zone_occupancy
from bayledger.schemas import DIM_ZONES, FACT_VALUES
from bayledger.sources.scratch import materialize
from bayledger.sources.tables import store_all
from bayledger.sources.warehouse import Warehouse
from bayledger.star import zones
from bayledger.star.constraints import FACT_CONSTRAINTS, ZONE_CONSTRAINTS
from bayledger.star.facts import derive_fact_columns
from bayledger.star.lookup import SECTION, lookup_status, build_section_zone_map
from bayledger.star.quality import count_row_violations, stage_row_counts

log = logging.getLogger(__name__)


def preview(
    df: DataFrame, limit: int = 5, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the first rows in source order with a 1-based ``position``. Each partition emits at most ``limit`` rows."""
    position = F.row_number().over(Window.orderBy("src_order")).alias("position")
    return (
        df.orderBy("src_order").limit(limit).select(position, *(columns or df.columns))
    )


def build_source_previews(
    events: DataFrame, raw_zones: DataFrame, lookup: DataFrame
) -> dict[str, DataFrame]:
    """Build previews of both sources and of the derived zones and facts. The fact preview includes the zone name."""
    dim = materialize(zones.assign_zone_id(zones.clean_zones(raw_zones)))
    sections = build_section_zone_map(lookup, dim).select(
        SECTION, "zone_id", "zone_name"
    )
    # Fact ids follow source order, so preview positions can serve as ids without numbering the remaining events.
    facts = derive_fact_columns(preview(events)).join(sections, SECTION, "left")
    fact_id = F.col("position").cast("bigint").alias("id")
    return {
        "raw_events": preview(events),
        "raw_zones": preview(raw_zones),
        "dim_zones": preview(dim, 10, ["src_order", *DIM_ZONES]),
        "fact_occupancy": facts.select(
            "position", "src_order", fact_id, *FACT_VALUES, "zone_name"
        ),
    }


def write_previews(
    previews: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Log each preview's column names, write it under ``folder`` and return the stored previews."""
    for name, df in previews.items():
        log.info("columns of %s: %s", name, ", ".join(df.drop("position").columns))
    stored = store_all({f"preview_{name}": df for name, df in previews.items()}, folder)
    return dict(zip(previews, stored.values()))


def dry_run_counts(
    events: DataFrame, raw_zones: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Count the rows a full load would have at each stage. The events are scanned once and nothing is written."""
    known_zones = zones.drop_unknown_zones(zones.rename_zone_columns(raw_zones))
    cleaned_zones = zones.clean_zones(raw_zones)
    valid_zones = cleaned_zones.filter(~ZONE_CONSTRAINTS.violated())
    facts = derive_fact_columns(events).withColumn(
        "refused", FACT_CONSTRAINTS.violated()
    )
    total = F.col("total_events")
    is_rejected = F.col("refused")
    stages = {
        "events_read": total,
        "events_quarantined": F.when(is_rejected, total),
        "events_loaded": F.when(~is_rejected, total),
        "events_with_zone": F.when(~is_rejected, total - F.col("null_zones")),
    }
    event_counts = count_row_violations(
        facts, build_section_zone_map(lookup, valid_zones), ["refused"]
    ).agg(
        *(
            F.zeroifnull(F.sum(row_count)).alias(stage)
            for stage, row_count in stages.items()
        )
    )
    zone_counts = stage_row_counts(
        {
            "zones_read": raw_zones,
            "zones_known": known_zones,
            "zones_positive": zones.keep_positive_capacity(known_zones),
            "zones_clean": cleaned_zones,
            "zones_quarantined": cleaned_zones.filter(ZONE_CONSTRAINTS.violated()),
            "zones_loaded": valid_zones,
        }
    )
    return zone_counts.unionByName(
        event_counts.unpivot([], list(stages), "stage", "row_count")
    )


def run_load_with_review(
    warehouse: Warehouse, events: DataFrame, raw_zones: DataFrame, lookup: DataFrame
) -> Row:
    """Run a full load and write previews, the lookup status and two reports to the new version's ``review`` folder."""
    draft = warehouse.draft()
    folder = f"{draft.folder}/review"
    load, _ = run_concurrently(
        warehouse.spark,
        lambda: prepare_load(events, raw_zones, lookup),
        lambda: write_previews(
            build_source_previews(events, raw_zones, lookup), folder
        ),
    )
    store_all({"lookup_status": lookup_status(lookup, load.zones.accepted)}, folder)
    quality_result = write_load(draft, load)
    warehouse.publish(draft)
    facts, dim = warehouse.facts(), warehouse.zones()
    store_all(
        {
            "zone_occupancy": zone_occupancy(facts, dim),
            "peak_comparison": peak_comparison(facts),
        },
        folder,
    )
    return quality_result
