"""Small synthetic landing tables with a high density of edge cases.

One hot spot id produces a third of the events and one reading has many duplicates. Timestamps fall on and around every
boundary, source order has large gaps and differs from arrival order, and strings contain values that break naive CSV handling.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from bayledger.schemas import ZONE_VALUES
from bayledger.sources.csv_reader import EVENT_LAYOUT
from bayledger.sources.landed import TABLES
from tests.rows import make_arrow_table

START = datetime(2025, 3, 1)
TICK = timedelta(microseconds=1)
NAN, INFINITY = float("nan"), float("inf")

ZONE_NAMES = [
    "North",
    "South",
    "Old Mill",
    "Große Straße",
    "Quay, Upper",
    "Dock 🚢",
    "Hill",
    "Dale",
    "Mews",
    "L" * 101,
]
LOOKUP = {
    "A": "NORTH",
    "A2": "north",
    "B": "SOUTH",
    "C": "OLD MILL",
    "D": "große straße",
    "E": "QUAY, UPPER",
    "F": "DOCK 🚢",
    "G": " HILL",
    "H": "DAEL",
    "I": "L" * 101,
    "J": "NEW TOWN",
    "": "MEWS",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " padded ",
    'a "b", c',
    "two\nlines",
    "cr\r\nlf\r",
    "NA",
    "#x\\",
    "🚗" * 20,
    "y" * 51,
]


def _choose_with_edge_cases(
    rng: random.Random,
    typical_values: list,
    edge_cases: list,
    edge_case_rate: float = 0.08,
):
    return rng.choice(edge_cases if rng.random() < edge_case_rate else typical_values)


def _source_positions(rng: random.Random, count: int) -> list[int]:
    positions, position = [], -(2**45)
    for _ in range(count):
        position += _choose_with_edge_cases(rng, [1, 100, 2**17], [2**21, 2**43])
        positions.append(position)
    return positions


def _with_src_order(rng: random.Random, rows: list[dict]) -> list[dict]:
    return [
        row | {"src_order": position}
        for row, position in zip(rows, _source_positions(rng, len(rows)))
    ]


def _generate_message(
    rng: random.Random, spot_id: int, section: str, event_time: datetime, occupied: bool
) -> dict:
    two_hours = timedelta(hours=2)
    edge_case_delays = [
        two_hours,
        two_hours + TICK,
        -two_hours,
        -3 * two_hours,
        40 * two_hours,
    ]
    edge_case_temperatures = [
        None,
        NAN,
        -0.0,
        -0.1,
        -50.0,
        60.0,
        60.1,
        -INFINITY,
        1e300,
    ]
    delay = _choose_with_edge_cases(rng, [timedelta(seconds=3)], edge_case_delays, 0.2)
    return {
        "received_at": event_time + delay,
        "event_timestamp": _choose_with_edge_cases(
            rng,
            [event_time],
            [None, datetime(2000, 1, 1), datetime(1969, 12, 31, 23, 30)],
            0.03,
        ),
        "parking_lot_section": _choose_with_edge_cases(
            rng, [section], [None, "a", "Z", *LOOKUP]
        ),
        "parking_spot_id": _choose_with_edge_cases(rng, [spot_id], [None], 0.02),
        "occupancy_status": _choose_with_edge_cases(
            rng,
            ["Occupied" if occupied else "Vacant"],
            ["occupied", "Vacant ", *EDGE_CASE_TEXTS],
        ),
        "vehicle_type": _choose_with_edge_cases(
            rng, ["Car", "Car", "Van", None], EDGE_CASE_TEXTS
        ),
        "payment_amount": _choose_with_edge_cases(
            rng, [0.0, 2.5, 4.0, 7.25], [None, NAN, INFINITY, -3.0, -0.0], 0.2
        ),
        "parking_duration": _choose_with_edge_cases(
            rng, [30, 60, 240], [None, 0, -5, 1440, 1441, 2**31 - 1], 0.2
        ),
        "weather_temperature": _choose_with_edge_cases(
            rng, [12.5, 20.0], edge_case_temperatures, 0.2
        ),
        "nearby_traffic_level": _choose_with_edge_cases(
            rng, ["Low", "High"], EDGE_CASE_TEXTS
        ),
    }


def _generate_events(rng: random.Random) -> list[dict]:
    short_intervals = [
        timedelta(seconds=seconds) for seconds in (0, 60, 300, 600, 1200)
    ]
    long_intervals = [
        timedelta(minutes=minutes) for minutes in (0, 30, 60, 150, 240, 720, 1440)
    ]
    spots = [
        (417, "A", 500, short_intervals),
        (2**40, "A", 90, long_intervals),
        (-1, "A2", 90, long_intervals),
    ]
    spots += [
        (spot_id, section, 60, long_intervals) for spot_id, section in enumerate(LOOKUP)
    ]
    rows = []
    for spot_id, section, message_count, intervals in spots:
        event_time = START + timedelta(days=7 * (intervals is short_intervals))
        occupied = True
        for _ in range(message_count):
            event_time += rng.choice(intervals)
            occupied ^= rng.random() < (0.3 if occupied else 0.6)
            rows.append(
                _generate_message(
                    rng,
                    spot_id,
                    section,
                    event_time
                    + _choose_with_edge_cases(rng, [timedelta(0)], [TICK, -TICK], 0.2),
                    occupied,
                )
            )
    duplicate_time = datetime(2025, 3, 9, 2, 30)
    for i in range(150):
        arrival = {"received_at": duplicate_time + timedelta(minutes=50 * i)}
        rows.append(
            _generate_message(rng, 417, "A", duplicate_time, i % 3 > 0) | arrival
        )
    rows.sort(
        key=lambda row: row["received_at"]
        + timedelta(days=_choose_with_edge_cases(rng, [0], [-2, 1]))
    )
    # Timestamp conversion edge cases: a date in the Julian-Gregorian cutover gap, and arrivals before the Unix epoch.
    for row in rows[::300]:
        row["event_timestamp"] = datetime(1582, 10, 10)
    pre_epoch_times = dict.fromkeys(
        ("event_timestamp", "received_at"), datetime(1969, 12, 31, 10)
    )
    for row in rows[1:5]:
        row.update(
            pre_epoch_times, parking_lot_section="A", occupancy_status="Occupied"
        )
    return _with_src_order(rng, rows)


def _generate_resends(rng: random.Random, events: list[dict]) -> list[dict]:
    resend_window = timedelta(hours=72)
    corrections = [
        {"occupancy_status": "Vacant"},
        {"payment_amount": None},
        {"parking_lot_section": "Y"},
    ]
    overrides = [{}, {}, *corrections, {"parking_spot_id": 99}]
    delays = [
        timedelta(0),
        -TICK,
        timedelta(minutes=70),
        resend_window,
        resend_window + TICK,
    ]
    rows = [
        event
        | rng.choice(overrides)
        | {"received_at": event["received_at"] + rng.choice(delays)}
        for event in rng.choices(events, k=300)
    ]
    rows = _with_src_order(rng, rows)
    return rows + rng.sample(rows, 20)


def _generate_zone_list(rng: random.Random, names: list[str]) -> list[dict]:
    load_timestamps = [
        "2025-02-01 06:00:00",
        "2025-03-09 02:30:00.25",
        "2025-02-30 06:00:00",
        "46:40.0",
        "2025-02-01",
        None,
    ]
    name_variants = [f"\t{name.lower()}\xa0" for name in rng.sample(names, 4)]
    raw_names = [*names, *name_variants, "Unknown", "unknown", None, None, " "]
    rows = [
        {
            "community_name_ar": "حي",
            "community_name_en": name,
            "community_num": _choose_with_edge_cases(
                rng, [100 + i], [None, 0, -1, 101, 104, 2**40], 0.2
            ),
            "parking_area": _choose_with_edge_cases(
                rng, ["AREA 1"], [None, "area 1", "🚗" * 100, "z" * 101], 0.2
            ),
            "park_spaces_count": _choose_with_edge_cases(
                rng, [10 + i], [None, 0, -4, 7, 2**31 - 1], 0.25 * (i > 1)
            ),
            "load_timestamp": rng.choice(load_timestamps),
        }
        for i, name in enumerate(raw_names)
    ]
    rng.shuffle(rows)
    return rows


def _format_csv_field(rng: random.Random, value: object) -> str:
    corrupt_values = [
        "N/A",
        "nan",
        "",
        "1e3",
        " 5",
        "2.5",
        "-2.5",
        "9" * 20,
        "9" * 400,
        "2025-03-01 24:00:00",
        "٥",
    ]
    text = (
        _choose_with_edge_cases(
            rng, ["" if value is None else str(value)], corrupt_values, 0.04
        )
        .replace("\r", " ")
        .replace("\n", " ")
    )
    return (
        '"' + text.replace('"', '""') + '"'
        if set(text) & set('",') or rng.random() < 0.1
        else text
    )


def _generate_csv_files(
    rng: random.Random, rows: list[dict], header_names: dict[str, str]
) -> list[dict]:
    """Generate CSV line records with file names that need escaping, per-file headers and gaps in line numbers."""
    file_names = ["b.csv", "B 1+1=2%.csv", "_é[1]*.csv", "a/b:c.csv", "007"]
    header_record = {"line_no": 1, "line_text": ",".join(header_names.values())}
    records = [
        header_record | {"file_name": file_name}
        for file_name in ("header only.csv", "")
    ]
    for file_index, file_name in enumerate(file_names):
        columns = rng.sample(
            [*header_names, "note"], len(header_names) + 1 - (file_index == 2)
        )
        header = ",".join(header_names.get(column, column) for column in columns)
        lines = ["\N{ZERO WIDTH NO-BREAK SPACE}" * (file_index % 2) + header]
        for row in rows[file_index :: len(file_names)]:
            fields = [_format_csv_field(rng, row.get(column)) for column in columns]
            edge_case_lines = [
                "",
                header,
                ",".join(fields[:3]),
                ",".join([*fields, ""]),
                lines[-1],
            ]
            lines.append(
                _choose_with_edge_cases(rng, [",".join(fields)], edge_case_lines)
            )
        step = 1 + 6 * (file_index == 3)
        for n, line in enumerate(lines, start=1):
            records.append(
                {"file_name": file_name, "line_no": n * step, "line_text": line}
            )
    return records


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    events = _generate_events(rng)
    releases = [
        row | {"release_date": day}
        for day in (date(2025, 3, 10), date(2025, 3, 3), date(2025, 3, 17))
        for row in _generate_zone_list(
            rng, [name for name in [*ZONE_NAMES, "New Town"] if rng.random() < 0.8]
        )
    ]
    releases.append(
        {
            "release_date": date(2025, 3, 5),
            "community_name_en": "Unknown",
            "park_spaces_count": 3,
        }
    )
    dirty_zone_names = ["NORTH", None, "NORTH", "south"]
    selections = [
        (None, "All"),
        (None, "Vacant"),
        ([], "All"),
        ([None], "All"),
        (dirty_zone_names, "Occupied"),
    ]
    tables = {
        "sensor_events": events,
        "sensor_resends": _generate_resends(rng, events),
        "raw_zones": _with_src_order(rng, _generate_zone_list(rng, ZONE_NAMES)),
        "zone_releases": _with_src_order(rng, releases),
        "section_lookup": [
            {"parking_lot_section": section, "zone_name": name}
            for section, name in LOOKUP.items()
        ],
        "sensor_csv_lines": _generate_csv_files(
            rng, rng.sample(events, 400), dict(EVENT_LAYOUT.header_names)
        ),
        "zone_csv_lines": _generate_csv_files(
            rng,
            _generate_zone_list(rng, ZONE_NAMES * 2),
            {name: name for name in ZONE_VALUES},
        ),
        "dashboard_selections": [
            {"selection_id": selection_id, "zone_names": names, "status_filter": status}
            for selection_id, (names, status) in enumerate(selections)
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def write(tables: dict[str, list[dict]], folder: Path) -> str:
    """Write every landing table as Parquet, empty if no rows are given, and return the folder path."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
