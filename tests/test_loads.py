"""Tests for warehouse state after successful, rejected, repeated and interrupted loads."""

import pytest

from bayledger.jobs import gated, load, review
from bayledger.jobs.append import append_new_files
from bayledger.jobs.resumable import run_resumable_load
from bayledger.reports import occupancy
from bayledger.sources.warehouse import Warehouse
from bayledger.star.constraints import FACT_CONSTRAINTS, ZONE_CONSTRAINTS
from bayledger.star.facts import build_fact_occupancy
from tests import rows
from tests.comparison import assert_same_rows, collect_tuples
from tests.failures import Crash, crash_after_write
from tests.rows import list_data_files


def get_sources(data):
    return data.events, data.raw_zones, data.lookup


def make_clean_sources(spark, event_count):
    return (
        rows.events(spark, *[{}] * event_count),
        rows.raw_zones(spark, ("North", 10)),
        rows.lookup(spark, A="NORTH"),
    )


@pytest.fixture(scope="module")
def loaded(awkward):
    """Return a loaded warehouse. It is shared between tests, so treat it as read-only."""
    return awkward.loaded_warehouse()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "the city's warehouse"))


def test_loaded_and_quarantined_counts_reconcile_with_input(loaded, awkward):
    audit = dict(collect_tuples(load.load_audit(loaded.current()).read()))
    assert (
        audit["events_loaded"] + audit["events_quarantined"]
        == audit["events_read"]
        == awkward.events.count()
    )
    assert audit["zones_loaded"] + audit["zones_quarantined"] == awkward.dim.count()
    assert audit["events_loaded"] == loaded.facts().count()
    quarantined = load.rejected_events(loaded.current()).read()
    assert audit["events_quarantined"] == quarantined.filter("reason <> ''").count() > 0
    assert ("zone_name:not_null",) in collect_tuples(
        load.rejected_zones(loaded.current()).read(), "reason"
    )


def test_warehouse_reopens_but_rejects_name_reuse_at_another_path(
    spark, loaded, tmp_path
):
    assert_same_rows(Warehouse(spark, loaded.root, "reopened").facts(), loaded.facts())
    with pytest.raises(ValueError, match="already exists"):
        Warehouse(spark, str(tmp_path), "reopened")


def test_rejected_loads_leave_tables_unchanged(spark, warehouse, awkward):
    events, raw_zones, lookup = make_clean_sources(spark, 3)
    assert load.full_refresh(warehouse, events, raw_zones, lookup, strict=True).passed
    before = collect_tuples(warehouse.zones()), sorted(
        collect_tuples(warehouse.facts())
    )

    with pytest.raises(load.LoadRejectedError, match="duplicate_readings"):
        load.full_refresh(warehouse, *get_sources(awkward), strict=True)
    with pytest.raises(ValueError, match="more than once"):
        load.full_refresh(warehouse, awkward.events, raw_zones, lookup.union(lookup))
    with pytest.raises(load.LoadRejectedError) as exc_info:
        load.reload_or_fail(
            warehouse,
            awkward.dim,
            build_fact_occupancy(awkward.events, awkward.lookup, awkward.dim),
        )
    assert ("fact_occupancy", "spot_id", "not_null") in {
        finding[:3] for finding in exc_info.value.findings
    }
    assert (
        collect_tuples(warehouse.zones()),
        sorted(collect_tuples(warehouse.facts())),
    ) == before


def test_crashed_reload_preserves_published_tables(spark, warehouse, awkward):
    load.full_refresh(warehouse, *make_clean_sources(spark, 3))
    with pytest.raises(Crash), crash_after_write("fact_occupancy"):
        load.full_refresh(warehouse, *get_sources(awkward))
    for reader in (warehouse, Warehouse(spark, warehouse.root, "opened_after_crash")):
        assert collect_tuples(
            occupancy.zone_occupancy(reader.facts(), reader.zones())
        ) == [("NORTH", 10, 3, 3, 100.0)]
        assert load.quality_results(reader.current()).read().first().passed


def test_valid_reload_replaces_both_tables(spark, warehouse, loaded):
    existing_reader = Warehouse(spark, warehouse.root, "opened_before_offer")
    load.reload_or_fail(warehouse, loaded.zones(), loaded.facts())
    existing_reader.refresh()
    for reader in (warehouse, existing_reader):
        assert_same_rows(reader.zones(), loaded.zones())
        assert_same_rows(reader.facts(), loaded.facts())


def test_invalid_row_quarantines_entire_delivery(spark, warehouse):
    events = rows.events(
        spark, {}, {"occupancy_status": "?"}, {"parking_lot_section": "B"}
    )
    gated.run_gated_load(
        warehouse,
        events,
        rows.raw_zones(spark, ("North", 10)),
        rows.lookup(spark, A="NORTH", B="NORTH"),
    )
    assert sorted(
        collect_tuples(
            gated.quarantined_deliveries(warehouse.current()).read(), "src_order"
        )
    ) == [(0,), (1,)]
    assert collect_tuples(
        warehouse.current().fact_files.read(), "id", "parking_lot_section"
    ) == [(1, "B")]


def test_reviewed_load_writes_review_tables(spark, warehouse):
    review.run_load_with_review(warehouse, *make_clean_sources(spark, 7))
    preview_counts = {
        "preview_raw_events": 5,
        "preview_fact_occupancy": 5,
        "preview_dim_zones": 1,
    }
    expected_counts = preview_counts | {"lookup_status": 1, "peak_comparison": 1}
    review_dir = f"{warehouse.current().folder}/review"
    assert {
        name: spark.read.parquet(f"{review_dir}/{name}").count()
        for name in expected_counts
    } == expected_counts


def test_resumable_load_keeps_completed_chunks_and_is_idempotent(
    warehouse, loaded, awkward, tmp_path
):
    assert not run_resumable_load(
        warehouse, *get_sources(awkward), "march", chunks=3, max_chunks=1
    )
    first_chunk_files = list_data_files(tmp_path)
    assert 0 < warehouse.edition(1).fact_files.read().count() < loaded.facts().count()
    assert warehouse.facts().isEmpty() and warehouse.zones().isEmpty()
    assert run_resumable_load(warehouse, *get_sources(awkward), "march")
    all_files = list_data_files(tmp_path)
    assert first_chunk_files < all_files
    assert_same_rows(warehouse.facts(), loaded.facts())
    assert run_resumable_load(warehouse, *get_sources(awkward), "march")
    assert list_data_files(tmp_path) == all_files


@pytest.mark.parametrize(
    ("table", "nth"),
    [
        ("rejected_zones", 1),
        ("fact_occupancy", 1),
        ("fact_occupancy", 2),
        ("load_audit", 1),
    ],
)
def test_load_resumed_after_crash_matches_uninterrupted_load(
    warehouse, loaded, awkward, table, nth
):
    with pytest.raises(Crash), crash_after_write(table, nth):
        run_resumable_load(warehouse, *get_sources(awkward), "march", chunks=2)
    assert run_resumable_load(warehouse, *get_sources(awkward), "march", chunks=2)
    assert_same_rows(warehouse.facts(), loaded.facts())
    assert_same_rows(
        load.load_audit(warehouse.current()).read(),
        load.load_audit(loaded.current()).read(),
    )


def test_append_is_exactly_once_across_crashes_reruns_and_refreshes(
    spark, warehouse, tmp_path
):
    events, raw_zones, lookup = make_clean_sources(spark, 2)
    load.full_refresh(warehouse, events, raw_zones, lookup)
    initial_files = list_data_files(tmp_path)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for spot_id, name in enumerate(("a[1].csv", "b.csv", "c.csv"), 10):
        (landing_dir / name).write_text(
            f"Timestamp,Parking_Spot_ID\n2025-03-17 08:00:00,{spot_id}\n,{spot_id}\n"
        )

    with pytest.raises(Crash), crash_after_write("fact_occupancy"):
        append_new_files(warehouse, str(landing_dir), lookup)
    assert append_new_files(warehouse, str(landing_dir), lookup, files_per_batch=2) == 3
    assert sorted(collect_tuples(warehouse.facts(), "id", "spot_id")) == [
        (1, 1),
        (2, 1),
        (3, 10),
        (4, 11),
        (5, 12),
    ]
    assert load.rejected_events(warehouse.current()).read().count() == 3

    all_files = list_data_files(tmp_path)
    assert append_new_files(warehouse, str(landing_dir), lookup) == 0
    assert initial_files < all_files == list_data_files(tmp_path)

    load.full_refresh(warehouse, events, raw_zones, lookup)
    assert append_new_files(warehouse, str(landing_dir), lookup) == 3


def test_ids_stay_sequential_after_batch_with_no_valid_rows(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, spot_id in (("a.csv", 7), ("b.csv", ""), ("c.csv", 9)):
        (landing_dir / name).write_text(
            f"Timestamp,Parking_Spot_ID\n2025-03-17 08:00:00,{spot_id}\n"
        )
    assert (
        append_new_files(
            warehouse, str(landing_dir), rows.lookup(spark), files_per_batch=1
        )
        == 3
    )
    assert sorted(collect_tuples(warehouse.facts(), "id", "spot_id")) == [
        (1, 7),
        (2, 9),
    ]


def test_append_rejects_duplicate_file_names(spark, warehouse, tmp_path):
    for day in ("monday", "tuesday"):
        (tmp_path / "landing" / day).mkdir(parents=True)
        (tmp_path / "landing" / day / "readings.csv").write_text("Timestamp\n")
    with pytest.raises(ValueError, match="readings.csv"):
        append_new_files(warehouse, str(tmp_path / "landing"), rows.lookup(spark))
