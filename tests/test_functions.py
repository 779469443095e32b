import sys
from datetime import datetime
from fractions import Fraction
from math import floor

import numpy as np
import pytest
from pyspark.sql import functions as F

from bayledger.functions import occupancy, parsing, rounding, times
from bayledger.functions.text import WHITE_SPACE, normalize_zone_name
from tests.comparison import collect_tuples
from tests.rows import make_dataframe

# This wall-clock time falls in a DST gap, so it does not exist in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 0, 1)


def assert_maps(spark, column_fn, sql_type, cases):
    df = make_dataframe(spark, {"value": sql_type}, [(value,) for value in cases])
    assert dict(collect_tuples(df.select("value", column_fn(F.col("value"))))) == cases


def test_whitespace_matches_python_isspace():
    assert WHITE_SPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )


def test_normalize_zone_name_trims_and_uppercases(spark):
    cases = {
        f"{WHITE_SPACE}old  mill{WHITE_SPACE}": "OLD  MILL",
        "Straße": "STRASSE",
        " ": "",
        None: None,
    }
    assert_maps(spark, normalize_zone_name, "string", cases)


def test_occupancy_status_requires_exact_match(spark):
    assert_maps(
        spark,
        occupancy.is_occupied,
        "string",
        {"Occupied": 1, "Vacant": 0, "occupied": 0, None: 0},
    )
    assert_maps(
        spark,
        occupancy.is_valid_status,
        "string",
        {"Vacant": True, "Vacant ": False, None: False},
    )


def test_peak_hour_ranges_include_entire_last_hour(spark):
    flag_by_time = {
        "06:59:59": 0,
        "07:00": 1,
        "09:59:59": 1,
        "10:00": 0,
        "16:59:59": 0,
        "17:00": 1,
        "19:59:59": 1,
        "20:00": 0,
    }
    cases = {
        datetime.fromisoformat(f"2025-03-08 {time}"): flag
        for time, flag in flag_by_time.items()
    } | {None: 0}
    assert_maps(spark, occupancy.peak_hour_flag, "timestamp_ntz", cases)


def test_half_up_and_half_even_rounding_on_small_fractions(spark):
    numerator = F.col("part")
    denominator = F.col("id")
    pairs = spark.range(1, 401).withColumn(
        "part", F.explode(F.sequence(F.lit(0), denominator))
    )
    results = pairs.select(
        numerator,
        denominator,
        rounding.pct_half_up(numerator, denominator),
        rounding.round_half_even(numerator / denominator * 100),
    )
    for k, n, half_up, half_even in results.collect():
        assert half_up == floor(Fraction(1000 * k, n) + Fraction(1, 2)) / 10
        assert half_even == np.round(k / n * 100, 1)


def test_timestamp_arithmetic_ignores_session_time_zone(spark):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 5)
    max_timestamp = datetime(9999, 12, 31, 23, 59, 59, 999999)
    round_trip_cases = {
        ts: ts for ts in (DST_GAP_TIMESTAMP, pre_epoch, max_timestamp, None)
    }
    assert_maps(
        spark,
        lambda ts: times.from_micros(times.to_micros(ts)),
        "timestamp_ntz",
        round_trip_cases,
    )
    hour_start_cases = {
        DST_GAP_TIMESTAMP: datetime(2025, 3, 9, 2),
        pre_epoch: datetime(1969, 12, 31, 23),
    }
    assert_maps(spark, times.hour_start, "timestamp_ntz", hour_start_cases)
    assert_maps(
        spark,
        times.day_of_week,
        "timestamp_ntz",
        {DST_GAP_TIMESTAMP: "Sunday", pre_epoch: "Wednesday", None: None},
    )


# The malformed inputs are synthetic.
@pytest.mark.parametrize(
    ("sql_type", "readable", "unreadable"),
    [
        (
            "int",
            {"2.5": 3, "-2.5": -3, "2.49": 2, "007": 7, "2147483647.4": 2**31 - 1},
            ["2147483647.5", "+1", "1e3", " 1"],
        ),
        (
            "bigint",
            {"9223372036854775807": 2**63 - 1, "-9223372036854775808": -(2**63)},
            ["9223372036854775808", "٥"],
        ),
        (
            "double",
            {"-0.25": -0.25, "3": 3.0},
            ["NaN", "Infinity", "1d", "1\n", ".5", "9" * 400],
        ),
        (
            "timestamp_ntz",
            {"2025-03-09 02:30:00.000001": DST_GAP_TIMESTAMP},
            [
                "46:40.0",
                "2025-02-30 00:00:00",
                "2025-03-09",
                "2025-03-09T02:30:00",
                "2025-03-09 02:30:00.1234567",
            ],
        ),
    ],
)
def test_conversions_are_strict(spark, sql_type, readable, unreadable):
    assert_maps(
        spark,
        lambda text: parsing.parse_as(text, sql_type),
        "string",
        readable | dict.fromkeys(unreadable),
    )


def test_parse_timestamp_with_custom_pattern(spark):
    cases = {
        "09/03/2025 2:30": datetime(2025, 3, 9, 2, 30),
        "31/02/2025 2:30": None,
        "soon": None,
    }
    assert_maps(
        spark,
        lambda text: parsing.parse_timestamp(text, "dd/MM/yyyy H:mm"),
        "string",
        cases,
    )


def test_uses_first_fully_matching_time_format(spark):
    formats = ["iso", "iso-t", "d/M/yyyy H:mm", "M/d/yyyy H:mm"]
    format_positions = {
        "2025-03-09 02:30:00.5": 1,
        "2025-03-09T02:30:00": 2,
        "3/4/2025 0:05": 3,
        "03/17/2025 23:59": 4,
    }
    invalid_inputs = [
        "13/13/2025 1:00",
        "001/2/2025 1:00",
        "1/2/25 1:00",
        "1/2/2025 24:00",
        "1/2/2025 1:5",
        "1/2/2025 1:00 ",
    ]
    assert_maps(
        spark,
        lambda text: parsing.match_time_format(text, formats),
        "string",
        format_positions | dict.fromkeys(invalid_inputs),
    )
    timestamp_cases = {
        "3/4/2025 0:05": datetime(2025, 4, 3, 0, 5),
        "3/17/2025 0:05": datetime(2025, 3, 17, 0, 5),
    }
    assert_maps(
        spark,
        lambda text: parsing.parse_as(text, "timestamp_ntz", formats),
        "string",
        timestamp_cases,
    )
