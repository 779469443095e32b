"""End-to-end CLI tests, from CSV input files to reports and exports."""

import csv
from datetime import date

import pytest

from bayledger.cli import main
from bayledger.plans import sql
from bayledger.plans.catalog import QUERIES
from bayledger.schemas import ZONE_RELEASES
from tests import rows
from tests.comparison import assert_same_table, run_sql, collect_tuples

FILES = {
    "zones.csv": "community_name_en,park_spaces_count\nUnknown,1\nNorth,10\nSouth,20\n",
    "lookup.csv": "zone_name,parking_lot_section\nNORTH,A\nSOUTH,B\n",
    "events/monday.csv": (
        "Timestamp,Parking_Spot_ID,Parking_Lot_Section,Occupancy_Status\n"
        "03.03.2025 08:00,1,A,Occupied\n03.03.2025 12:00,1,A,Vacant\n03.03.2025 12:00,2,Z,Vacant\n"
    ),
}


@pytest.fixture(autouse=True)
def active_session(spark, monkeypatch):
    """Pin the active Spark session so that commands do not pick up one left by an earlier test."""
    monkeypatch.setattr(
        "pyspark.sql.SparkSession.getActiveSession", staticmethod(lambda: spark)
    )


@pytest.fixture
def run(spark, tmp_path):
    """Yield a function that runs a command on a temporary warehouse, adding sensor feed arguments as needed."""
    (tmp_path / "events").mkdir()
    for name, text in FILES.items():
        (tmp_path / name).write_text(text)
    feed_args = [
        f"--events={tmp_path}/events",
        f"--lookup={tmp_path}/lookup.csv",
        "--time-pattern=dd.MM.yyyy HH:mm",
    ]
    default_args = {
        "load": [*feed_args, f"--zones={tmp_path}/zones.csv"],
        "append": feed_args,
        "stream": feed_args[1:2],
    }
    yield lambda command, *args: main(
        [
            command,
            f"--warehouse={tmp_path}/warehouse",
            *default_args.get(command, []),
            *args,
        ]
    )
    spark.catalog.setCurrentDatabase("default")


def test_load_append_query_and_export(spark, run, tmp_path, capsys):
    assert run("load") == 0
    assert "NORTH" in capsys.readouterr().out

    tuesday_csv = "Parking_Lot_Section,Parking_Spot_ID,Occupancy_Status,Timestamp\nB,3,Occupied,04.03.2025 08:30\n"
    (tmp_path / "events" / "tuesday.csv").write_text(tuesday_csv)
    assert run("append") == 0

    assert run("sql", "SELECT * FROM vw_peak_comparison", f"--out={tmp_path}/out") == 0
    periods = sorted(collect_tuples(spark.read.parquet(f"{tmp_path}/out/result")))
    assert periods == [("Off-peak", 2, 0.0), ("Peak hours", 2, 100.0)]

    assert run("dashboard", "--zone=NORTH", f"--out={tmp_path}/out") == 0
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/out/kpi")) == [
        (2, 1, 1, 50.0, None, 1)
    ]

    assert run("export", f"--to={tmp_path}/exports") == 0
    (part_file,) = (tmp_path / "exports" / "zone_occupancy_summary").glob("*.csv")
    records = list(csv.reader(part_file.read_text().splitlines()))
    assert records[1:] == [
        ["SOUTH", "20", "1", "1", "100.0"],
        ["NORTH", "10", "2", "1", "50.0"],
    ]


def test_gated_load_reports_status_of_each_delivery(spark, run, small_dir, tmp_path):
    assert (
        run("load-tables", f"--data={small_dir}", "--gated", f"--out={tmp_path}/out")
        == 0
    )
    report = spark.read.parquet(f"{tmp_path}/out/deliveries")
    assert_same_table(
        report.toArrow(), run_sql(sql.statement("etl_gated_deliveries"), small_dir)
    )


@pytest.mark.parametrize("options", ["", "--reviewed", "--load-id=march --chunks=2"])
def test_report_after_load_tables_matches_reference_sql(
    spark, run, small_dir, tmp_path, options
):
    assert run("load-tables", f"--data={small_dir}", *options.split()) == 0
    assert (
        run("report", "zone_occupancy", "peak_comparison", f"--out={tmp_path}/out") == 0
    )
    report = spark.read.parquet(f"{tmp_path}/out/zone_occupancy")
    assert_same_table(
        report.toArrow(), run_sql(sql.statement("etl_full_refresh"), small_dir)
    )


def test_resends_are_matched_and_merged(spark, tmp_path):
    events_path = f"{tmp_path}/events"
    resends_path = f"{tmp_path}/resends"
    out_arg = f"--out={tmp_path}/out"
    rows.events(spark, {}, {}).write.parquet(events_path)
    rows.events(spark, {"occupancy_status": "Vacant"}).write.parquet(resends_path)
    inbox_args = f"--inbox={events_path}", f"--inbox={resends_path}"
    assert (
        main(
            [
                "stream",
                "resend_matches",
                *inbox_args,
                f"--folder={tmp_path}/live",
                out_arg,
            ]
        )
        == 0
    )
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/out/resend_matches"), "outcome"
    ) == [("correction",)]
    assert (
        main(
            [
                "correct",
                f"--folder={tmp_path}/store",
                f"--start-from={events_path}",
                f"--resends={resends_path}",
                out_arg,
            ]
        )
        == 0
    )
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/out/daily_summary"),
        "total_events",
        "occupied_change",
    ) == [(2, -1)]


@pytest.mark.parametrize(
    "arguments",
    [
        "dashboard",
        "stream facts --inbox=a --folder=b",
        "stream resend_matches --inbox=a --folder=b",
    ],
)
def test_missing_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments.split())


def test_rejected_load_returns_nonzero_exit_code(run):
    assert run("load", "--strict") == 1


def test_queries_can_be_listed_and_run(spark, small_dir, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    assert main(["query", "peak_comparison", f"--data={small_dir}"]) == 0
    assert "Peak hours" in capsys.readouterr().out
