"""Tests for file I/O and table storage. The malformed lines are synthetic."""

import csv
import gzip
from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from bayledger.concurrency import run_concurrently
from bayledger.schemas import CSV_LINES
from bayledger.sources import files
from bayledger.sources.csv_export import read_csv, write_csv
from bayledger.sources.csv_reader import (
    read_events_csv,
    read_lookup_csv,
    read_zones_csv,
)
from bayledger.sources.hourly_log import HourlyLog, collect_distinct_hours
from bayledger.sources.scratch import materialize, scratch_folder, temporary_tables
from bayledger.sources.tables import BatchTable, KeyedTable, Table, store
from bayledger.sources.text_files import write_lines_as_files
from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.comparison import assert_same_rows, collect_tuples
from tests.failures import Crash, crash_before_move
from tests.rows import NOON, make_dataframe

TEXTS = st.none() | st.text() | st.text('",\\\r\n\t #')


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    header = "Vehicle_Type,Note,Parking_Spot_ID"
    lines = [
        header,
        '"Van, ""big""",x,2.5',
        "",
        header,
        "NA",
        "Car,x,1,extra",
        " Car ,,one",
    ]
    (tmp_path / "a b+c.csv").write_text("\r\n".join(lines), encoding="utf-8-sig")
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(b"Parking_Spot_ID,Vehicle_Type\n7,SUV\n")
    )
    events = read_events_csv(spark, str(tmp_path)).orderBy("src_order")
    assert collect_tuples(
        events,
        "file_name",
        "line_no",
        "vehicle_type",
        "parking_spot_id",
        "problem",
        "raw_line",
    ) == [
        ("a b+c.csv", 2, 'Van, "big"', 3, None, None),
        ("a b+c.csv", 5, None, None, None, None),
        ("a b+c.csv", 6, None, None, "too_wide", "Car,x,1,extra"),
        ("a b+c.csv", 7, " Car ", None, "bad_value", " Car ,,one"),
        ("b.csv.gz", 2, "SUV", 7, None, None),
    ]


def test_same_named_files_in_different_folders_use_their_own_headers(spark, tmp_path):
    csv_by_folder = {
        "monday": "Parking_Spot_ID,Parking_Duration\n1,30",
        "tuesday": "Parking_Duration,Parking_Spot_ID\n60,2",
    }
    for folder, text in csv_by_folder.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "readings.csv").write_text(text)
    events = read_events_csv(spark, str(tmp_path)).orderBy("src_order")
    assert collect_tuples(events, "line_no", "parking_spot_id", "parking_duration") == [
        (2, 1, 30),
        (2, 2, 60),
    ]


def test_unclosed_quote_is_flagged_but_quote_inside_field_is_valid(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'Parking_Spot_ID,Vehicle_Type\n1,"two\nlines"\n2,20" wheels\n3,"Van"x\n'
    )
    events = read_events_csv(spark, str(tmp_path)).orderBy("line_no")
    assert [problem for (problem,) in collect_tuples(events, "problem")] == [
        "bad_value",
        "bad_value",
        None,
        "bad_value",
    ]


def test_line_numbers_are_correct_across_input_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    for name, num_lines in (("a.csv", 3000), ("b.csv", 700)):
        body = (f"حي,{line_no}" for line_no in range(2, num_lines + 1))
        (tmp_path / name).write_text(
            "\n".join(["community_name_ar,community_num", *body]), encoding="utf-8"
        )
    zones = read_zones_csv(spark, str(tmp_path)).orderBy("src_order")
    expected = [
        (line_no, line_no, "حي") for line_no in (*range(2, 3001), *range(2, 701))
    ]
    assert (
        collect_tuples(zones, "line_no", "community_num", "community_name_ar")
        == expected
    )


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    text = 'a "b", ' * 50_000
    with open(tmp_path / "long.csv", "w", newline="") as file:
        csv.writer(file).writerows([["Vehicle_Type", "Parking_Spot_ID"], [text, 1]])
    assert collect_tuples(
        read_events_csv(spark, str(tmp_path)), "vehicle_type", "parking_spot_id"
    ) == [(text, 1)]


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(TEXTS, st.none() | st.floats(), st.none() | st.datetimes()),
        min_size=30,
    )
)
@example(
    [
        (text, -0.0, datetime(2025, 3, 9, 2, 30, 0, 1))
        for text in [*EDGE_CASE_TEXTS, '""', '"', "\r", "a\rb", "\0", " "]
    ]
)
def test_csv_export_round_trips_all_values(spark, tmp_path, values):
    schema = {
        "id": "bigint",
        "text": "string",
        "number": "double",
        "time": "timestamp_ntz",
        "last": "string",
    }
    df = make_dataframe(
        spark, schema, [(n, *row, row[0]) for n, row in enumerate(values)]
    )
    write_csv(df, str(tmp_path / "export"))
    assert_same_rows(read_csv(spark, str(tmp_path / "export"), df.schema), df)


def test_csv_export_preserves_sort_order_across_part_files(spark, tmp_path, many_tasks):
    write_csv(spark.range(500).repartition(5).orderBy("id"), str(tmp_path / "export"))
    parts = sorted((tmp_path / "export").glob("*.csv"))
    assert len(parts) > 1
    ids = [
        int(row["id"])
        for part in parts
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    assert ids == list(range(500))


def test_uncommitted_batch_is_ignored_and_can_be_rewritten(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), {"id": "bigint"})
    table.write(0, spark.range(2))
    table.write(1, spark.range(2, 9))
    (tmp_path / "batch=1" / "_SUCCESS").unlink()
    assert table.read_all().count() == table.read_last().count() == 2
    table.write(1, spark.range(2, 3))
    assert sorted(collect_tuples(table.read_all())) == [(0,), (1,), (2,)]


def test_compaction_preserves_upsert_results(spark, tmp_path):
    schema = {"key": "int", "value": "int"}
    table = KeyedTable(
        BatchTable(spark, str(tmp_path), schema), ["key"], compact_every=2
    )
    expected = {}
    for batch_id in range(6):
        changes = {None: batch_id, batch_id % 4: batch_id}
        table.upsert(batch_id, make_dataframe(spark, schema, changes.items()))
        expected |= changes
        assert sorted(collect_tuples(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
    assert all(
        "batch=4" in file or "batch=5" in file for file in table.read().inputFiles()
    )


def test_scratch_folder_on_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch_folder(configured_session, "rows").startswith(
        "hdfs:///shared/bayledger-app/rows-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "rows")


def test_temporary_tables_removes_only_intermediates_created_in_context(
    spark, tmp_path
):
    existing_df = materialize(spark.range(1))
    with temporary_tables(spark):
        temp_dfs = [
            materialize(existing_df),
            *run_concurrently(spark, lambda: materialize(existing_df)),
        ]
        stored_df = store(temp_dfs[0], str(tmp_path / "kept"))
    assert not any(
        files.exists(spark, file) for df in temp_dfs for file in df.inputFiles()
    )
    assert existing_df.count() == stored_df.count() == 1


def test_run_concurrently_waits_for_all_actions_before_raising(spark, tmp_path):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: store(spark.range(1), str(tmp_path / "slow"))
        )
    assert (tmp_path / "slow" / "_SUCCESS").exists()


def test_embedded_newline_is_flagged_and_preserved_in_raw_line(spark, tmp_path):
    write_lines_as_files(
        make_dataframe(
            spark,
            CSV_LINES,
            [("a", 1, "Vehicle_Type"), ("a", 2, '"two\r\nlines"'), ("a", 3, "Van")],
        ),
        str(tmp_path),
    )
    events = read_events_csv(spark, str(tmp_path)).orderBy("line_no")
    assert collect_tuples(events, "line_no", "problem", "raw_line") == [
        (2, "bad_value", '"two\r\nlines"'),
        (3, None, None),
    ]


def test_incomplete_lookup_entries_are_dropped_and_logged(spark, tmp_path, caplog):
    (tmp_path / "lookup.csv").write_text(
        "parking_lot_section,zone_name\nA,NORTH\nB\n,SOUTH\n"
    )
    assert collect_tuples(read_lookup_csv(spark, str(tmp_path / "lookup.csv"))) == [
        ("A", "NORTH")
    ]
    assert "2 lookup entries lack a section or a target" in caplog.text


@pytest.mark.parametrize(
    ("partition_by", "nth"),
    [*((["key"], nth) for nth in range(1, 7)), ([], 3), ([], 4)],
)
def test_rewrite_rolls_back_or_completes_after_crash_at_any_rename(
    spark, tmp_path, partition_by, nth
):
    schema = {"value": "int", "key": "int"}
    table = Table(spark, str(tmp_path / "table"), schema, partition_by)
    table.replace(make_dataframe(spark, schema, [(1, 1), (2, 2)]))
    with pytest.raises(Crash), crash_before_move(nth):
        table.rewrite(table.read().selectExpr("value * 10 AS value", "key"))
    assert sorted(collect_tuples(table.read())) == (
        [(1, 1), (2, 2)] if nth == 1 else [(10, 1), (20, 2)]
    )


@pytest.mark.parametrize(("write", "kind"), [(store, "parquet"), (write_csv, "csv")])
def test_overwrite_preserves_old_output_on_failure_and_backs_it_up_on_success(
    spark, tmp_path, write, kind
):
    def read_ids(path):
        return sorted(
            collect_tuples(spark.read.load(str(path), kind, "id bigint", header=True))
        )

    output_dir = tmp_path / "a result"
    write(spark.range(2), str(output_dir))
    (output_dir / "_notes.txt").write_text("keep")
    with pytest.raises(SparkRuntimeException):
        write(spark.range(1).filter("raise_error('stop') IS NULL"), str(output_dir))
    assert read_ids(output_dir) == [(0,), (1,)]
    write(spark.range(7, 8), f"{output_dir}/")
    (backup_dir,) = tmp_path.glob(f"{files.REPLACED_FOLDER}/a result/*/old")
    assert read_ids(output_dir) == [(7,)] and read_ids(backup_dir) == [(0,), (1,)]
    assert (backup_dir / "_notes.txt").read_text() == "keep"


def test_replaced_partitions_are_retained_but_excluded_from_reads(spark, tmp_path):
    schema = {"value": "int", "key": "int"}
    table = Table(spark, str(tmp_path / "table"), schema, ["key"])
    table.replace(make_dataframe(spark, schema, [(1, 1), (2, 2), (3, 3)]))
    original_contents = {file.read_bytes() for file in tmp_path.rglob("*.parquet")}
    table.partition(1).replace(make_dataframe(spark, schema, [(10, 1)]))
    table.replace_partitions(make_dataframe(spark, schema, [(20, 2), (40, None)]))
    assert sorted(collect_tuples(table.read())) == [
        (3, 3),
        (10, 1),
        (20, 2),
        (40, None),
    ]
    assert original_contents < {
        file.read_bytes() for file in tmp_path.rglob("*.parquet")
    }


def test_compaction_preserves_hourly_log_totals(spark, tmp_path):
    schema = {"time": "timestamp_ntz", "total": "bigint"}
    pre_epoch = datetime(1969, 12, 31, 23, 30)
    log = HourlyLog(spark, str(tmp_path), schema, "time", ["total"], max_parts=2)
    log.append(0, make_dataframe(spark, schema, [(NOON + timedelta(hours=1), 7)]))
    for batch_id in range(1, 7):
        changes = make_dataframe(
            spark,
            schema,
            [(NOON, 1), (None, 2), (pre_epoch, 1 if batch_id % 2 else -1)],
        )
        log.append(batch_id, changes, collect_distinct_hours(changes, "time"))
        expected = {NOON: batch_id, None: 2 * batch_id} | (
            {pre_epoch: 1} if batch_id % 2 else {}
        )
        assert (
            dict(
                collect_tuples(
                    log.read(batch_id + 1, collect_distinct_hours(changes, "time"))
                )
            )
            == expected
        )
    assert (
        dict(collect_tuples(log.read(7)))[NOON + timedelta(hours=1)] == 7
        and len(log.read(7).inputFiles()) <= 6
    )
