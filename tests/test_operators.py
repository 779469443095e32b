"""Tests that compare the distributed operators with brute-force Python implementations."""

import random
from itertools import product
from math import ceil

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bayledger.functions.times import HOUR
from bayledger.operators.components import connected_components
from bayledger.operators.edit_distance import (
    find_candidate_pairs,
    join_within_two_edits,
)
from bayledger.operators.joins import join_dimension, join_groups
from bayledger.operators.lookback import with_lookback_min
from bayledger.operators.neighbours import nearest_neighbours
from bayledger.operators.numbering import (
    with_row_number_from_ranges,
    with_row_number,
    with_row_number_by_sort,
    compute_order_ranges,
    with_preceding_max,
)
from bayledger.operators.quantiles import exact_quantiles
from bayledger.operators.ranges import (
    compute_range_boundaries,
    range_filters,
    with_range_number,
)
from bayledger.operators.skew import find_hot_keys, with_group_aggregates
from bayledger.operators.timeline import (
    Timeline,
    sum_overlapping_spans,
    with_trailing_count,
)
from bayledger.settings import HOT_KEY_ROWS_CONF
from tests.brute_force import edit_distance
from tests.comparison import collect_tuples
from tests.costs import measured
from tests.rows import make_dataframe

pytestmark = pytest.mark.usefixtures("many_tasks")
hypothesis_settings = settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)

LONGS = st.integers(-(2**63), 2**63 - 1) | st.integers(-(2**21), 2**21)
# Timestamps on or adjacent to quarter-hour boundaries, within a few hours of the Unix epoch.
INSTANTS = st.builds(
    lambda quarter, offset: quarter * HOUR // 4 + offset,
    st.integers(-8, 12),
    st.integers(-1, 1),
)
KEYS = st.integers(0, 1)


def bigint_schema(*names):
    return dict.fromkeys(names, "bigint")


def make_timeline_with_hot_key(df, first_by=None):
    """Build a timeline that treats key 0 as a hot key, sliced by hour, and key 1 as a regular key."""
    return Timeline(df, "key", [0], first_by)


def test_find_hot_keys_returns_only_keys_that_cause_skew(spark):
    df = spark.range(9000).selectExpr(
        "CASE WHEN id < 3000 THEN -1 WHEN id < 3200 THEN -2 ELSE id END AS key"
    )
    assert {key: load.rows for key, load in find_hot_keys(df, "key").items()} == {
        -1: 3000
    }
    assert (
        find_hot_keys(df.filter("key = -1").limit(100), "key")
        == find_hot_keys(df.limit(0), "key")
        == {}
    )


def test_group_aggregates_add_group_total_to_every_row(spark):
    rows = [(n, n if n % 3 else -1) for n in range(300)]
    totals = with_group_aggregates(
        make_dataframe(spark, bigint_schema("id", "key"), rows),
        "key",
        "id",
        F.sum,
        {"total": F.col("id")},
    )
    assert sorted(collect_tuples(totals, "id", "total")) == [
        (n, sum(m for m, k in rows if k == key)) for n, key in rows
    ]


@pytest.mark.parametrize(
    ("join", "on", "match_nulls"),
    [(join_dimension, "key", False), (join_groups, ["key"], True)],
)
def test_salted_join_distributes_hot_key_without_dropping_or_duplicating_rows(
    spark, join, on, match_nulls
):
    rows = [(n, (7, None, n)[n % 3]) for n in range(9000)]
    values = {7: 70, None: 0, 8: 80}
    lookup_df = make_dataframe(spark, bigint_schema("key", "value"), values.items())
    joined = join(
        make_dataframe(spark, bigint_schema("id", "key"), rows),
        lookup_df,
        on,
        "id",
        "left",
    )
    actual = sorted(
        collect_tuples(joined.select("id", "value", F.spark_partition_id()))
    )
    expected = [
        (n, values.get(key) if match_nulls or key is not None else None)
        for n, key in rows
    ]
    assert [row[:2] for row in actual] == expected
    assert len({partition_id for _, value, partition_id in actual if value == 70}) > 4


@hypothesis_settings
@given(st.lists(LONGS, unique=True, min_size=20))
def test_row_numbers_are_consecutive_for_sparse_sort_keys(spark, sort_keys):
    df = make_dataframe(
        spark, bigint_schema("order"), [(sort_key,) for sort_key in sort_keys]
    )
    assert sorted(
        collect_tuples(with_row_number(df, "order", "n"), "n", "order")
    ) == list(enumerate(sorted(sort_keys), 1))


@hypothesis_settings
@given(
    st.lists(
        st.tuples(LONGS, KEYS, st.integers(0, 50)),
        unique_by=lambda row: row[0],
        min_size=20,
    )
)
def test_preceding_max_matches_brute_force(spark, configure, rows):
    # Set the threshold so that only the more frequent key is hot.
    configure(HOT_KEY_ROWS_CONF, str((len(rows) - 1) // 2))
    result = with_preceding_max(
        make_dataframe(spark, bigint_schema("order", "key", "value"), rows),
        "value",
        "order",
        "top",
        "key",
    )
    expected = {
        order: max((v for o, k, v in rows if k == key and o < order), default=None)
        for order, key, _ in rows
    }
    assert dict(collect_tuples(result, "order", "top")) == expected


def test_row_number_by_sort_handles_skewed_sort_key(spark):
    rows = [(n, n % 3 or None, 5 if n % 2 else n) for n in range(900)]
    numbered = with_row_number_by_sort(
        make_dataframe(spark, bigint_schema("id", "key", "value"), rows),
        [F.desc("value"), "id"],
        "n",
        ["key"],
    )
    expected = {}
    for key in (None, 1, 2):
        group = sorted((-value, id_) for id_, k, value in rows if k == key)
        expected |= {id_: n for n, (_, id_) in enumerate(group, 1)}
    assert dict(collect_tuples(numbered, "id", "n")) == expected


@hypothesis_settings
@given(st.lists(LONGS, min_size=5))
def test_every_row_matches_exactly_one_range_filter(spark, values):
    df = make_dataframe(spark, bigint_schema("value"), [(value,) for value in values])
    filters = range_filters(
        F.col("value"), compute_range_boundaries(df, F.col("value"), 4)
    )
    assert all(sum(row) == 1 for row in df.select(*filters).collect())


@hypothesis_settings
@given(st.sets(st.tuples(KEYS, INSTANTS), min_size=40))
def test_until_next_deduplicates_and_finds_next_timestamp(spark, points):
    expected = {
        (key, ts, 1, min((t for k, t in points if k == key and t > ts), default=None))
        for key, ts in points
    }
    duplicated_df = make_dataframe(
        spark,
        bigint_schema("key", "start", "copy"),
        [(*point, copy) for point in points for copy in (2, 1, 3)],
    )
    assert sorted(
        collect_tuples(make_timeline_with_hot_key(duplicated_df, "copy").until_next())
    ) == sorted(expected)


@hypothesis_settings
@given(
    st.dictionaries(st.tuples(KEYS, INSTANTS), st.booleans(), min_size=40),
    st.sampled_from([None, HOUR // 4, HOUR]),
)
def test_runs_merge_across_hour_boundaries(spark, states, max_gap):
    expected = []
    for (key, ts), state in sorted(states.items()):
        run = expected[-1] if expected and expected[-1]["key"] == key else None
        if (
            run
            and run["state"] == state
            and (max_gap is None or ts - run["end"] <= max_gap)
        ):
            run.update(end=ts, readings=run["readings"] + 1)
            continue
        if run:
            run.update(next_start=ts, next_state=state)
        next_run_defaults = {"next_start": None, "next_state": None}
        expected.append(
            dict(
                key=key,
                state=state,
                start=ts,
                end=ts,
                readings=1,
                tag=ts % 2 or None,
                **next_run_defaults,
            )
        )

    schema = bigint_schema("key", "start", "end", "readings", "tag") | {
        "state": "boolean"
    }
    spans = make_dataframe(
        spark,
        schema,
        [
            (key, ts, ts, 1, ts % 2 or None, state)
            for (key, ts), state in states.items()
        ],
    )
    runs = (
        make_timeline_with_hot_key(spans).runs(max_gap, ["tag"]).orderBy("key", "start")
    )
    assert [run.asDict() for run in runs.collect()] == expected


@hypothesis_settings
@given(st.dictionaries(st.tuples(KEYS, INSTANTS), st.booleans(), min_size=40))
def test_trailing_count_window_bounds_are_inclusive(spark, flags):
    window_length = HOUR // 4
    df = make_dataframe(
        spark,
        bigint_schema("key", "at") | {"flag": "boolean"},
        [(*point, flag) for point, flag in flags.items()],
    )
    result = with_trailing_count(
        df, "key", F.col("at"), F.col("flag"), window_length, "n"
    )
    assert sorted(collect_tuples(result, "key", "at", "n")) == [
        (
            key,
            ts,
            sum(
                flag
                for (k, t), flag in flags.items()
                if k == key and ts - window_length <= t <= ts
            ),
        )
        for key, ts in sorted(flags)
    ]


@hypothesis_settings
@given(
    st.lists(
        st.tuples(INSTANTS, INSTANTS).filter(lambda span: span[0] < span[1]),
        min_size=10,
    )
)
def test_sum_overlapping_spans_counts_active_spans_per_interval(spark, spans):
    df = make_dataframe(
        spark, bigint_schema("key", "start", "end"), [(0, *span) for span in spans]
    )
    intervals = collect_tuples(
        sum_overlapping_spans(df, ["key"], {"level": F.lit(1)}), "start", "end", "level"
    )
    for start, end, level in intervals:
        assert {sum(s <= ts < e for s, e in spans) for ts in (start, end - 1)} == {
            level
        }
    assert sum((end - start) * level for start, end, level in intervals) == sum(
        end - start for start, end in spans
    )


@pytest.mark.parametrize(
    "hot_above", [0, 1 / 3, 1], ids=["all hot", "some hot", "none hot"]
)
@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.none() | KEYS, LONGS | st.integers(10**9, 10**9 + 5)), min_size=40
    )
)
def test_quantiles_are_exact(spark, configure, hot_above, rows):
    configure(HOT_KEY_ROWS_CONF, str(int(len(rows) * hot_above)))
    result = exact_quantiles(
        make_dataframe(spark, bigint_schema("key", "value"), rows),
        ["key"],
        "value",
        {"p50": 50, "p99": 99},
    )
    groups = {key: sorted(value for k, value in rows if k == key) for key, _ in rows}
    expected = {
        (key, *(v[ceil(len(v) * p / 100) - 1] for p in (50, 99)))
        for key, v in groups.items()
    }
    assert set(collect_tuples(result)) == expected


@hypothesis_settings
@given(
    st.lists(st.tuples(KEYS, INSTANTS), min_size=20),
    st.lists(st.tuples(KEYS, INSTANTS, st.integers(0, 99)), min_size=20),
)
def test_lookback_window_bounds_are_inclusive(spark, probes, points):
    lookback = 5 * HOUR // 4
    probes_df = make_dataframe(
        spark,
        bigint_schema("id", "key", "at"),
        [(n, *probe) for n, probe in enumerate(probes)],
    )
    points_df = make_dataframe(spark, bigint_schema("key", "at", "value"), points)
    actual = dict(
        collect_tuples(
            with_lookback_min(probes_df, "id", points_df, ["key"], lookback),
            "id",
            "value",
        )
    )
    for n, (key, ts) in enumerate(probes):
        assert actual.get(n) == min(
            (v for k, t, v in points if k == key and ts - lookback <= t <= ts),
            default=None,
        )


def test_connected_components_handle_long_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((350, node) for node in range(300, 400)),
        (500, 500),
    ]
    expected = dict.fromkeys(range(1, 200), 0) | dict.fromkeys(range(301, 400), 300)
    assert sorted(
        collect_tuples(
            connected_components(make_dataframe(spark, bigint_schema("a", "b"), edges))
        )
    ) == sorted(expected.items())


def test_edit_distance_join_matches_brute_force(spark):
    rng, alphabet = random.Random(2), "abé🚗"
    originals = {
        "".join(rng.choices(alphabet, k=length))
        for length in range(26)
        for _ in range(3)
    }
    probes = set()
    for text, num_edits in product(sorted(originals), (1, 2, 2, 3)):
        for _ in range(num_edits):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        probes.add(text)
    join_inputs = [
        make_dataframe(spark, {name: "string"}, zip(texts))
        for name, texts in (("p", probes), ("o", originals))
    ]
    expected = [
        (p, o, distance)
        for p, o in product(probes, originals)
        if (distance := edit_distance(p, o)) <= 2
    ]
    assert sorted(
        collect_tuples(join_within_two_edits(join_inputs[0], "p", join_inputs[1], "o"))
    ) == sorted(expected)


@pytest.mark.parametrize("size", [1, 3, 3000])
def test_approximate_nearest_neighbours_are_within_tolerance(spark, size):
    vectors = np.random.default_rng(3).random((size, 24))
    vectors[: size // 3] = vectors[0]
    points = make_dataframe(
        spark,
        {"point": "bigint", "vector": "array<double>"},
        enumerate(vectors.tolist()),
    )
    actual = collect_tuples(
        nearest_neighbours(points, 24, 5), "point", "peer", "position", "distance"
    )
    assert (
        len({row[:2] for row in actual if row[0] != row[1]})
        == len(actual)
        == size * min(5, size - 1)
    )

    distances = [np.linalg.norm(vectors - vector, axis=1) for vector in vectors]
    assert all(
        distance == pytest.approx(distances[point][neighbour])
        for point, neighbour, _, distance in actual
    )
    num_within_tolerance = sum(
        distance <= 1.2 * np.sort(distances[point])[rank] + 1e-9
        for point, _, rank, distance in actual
    )
    assert num_within_tolerance >= 0.95 * len(actual)


def test_salt_count_is_proportional_to_key_frequency(spark):
    df = spark.range(6400).selectExpr(
        "CASE WHEN id < 3200 THEN -1 WHEN id < 3600 THEN -2 ELSE id END AS key"
    )
    assert find_hot_keys(df, "key") == {-1: (3200, 16), -2: (400, 2)}


def test_row_number_from_ranges_returns_sorted_balanced_partitions(spark):
    df = spark.range(5000).select((F.xxhash64("id") % 10**9).alias("order"))
    numbered = with_row_number_from_ranges(
        df, "order", "number", compute_order_ranges(df, "order")
    )
    actual = collect_tuples(numbered.withColumn("task", F.spark_partition_id()))
    assert actual == sorted(actual) and [row[1] for row in actual] == list(
        range(1, 5001)
    )
    assert max(np.bincount([row[2] for row in actual])) < 700


def test_timeline_uses_minute_slices_for_extremely_hot_key(spark, monkeypatch):
    monkeypatch.setattr("bayledger.operators.timeline._MAX_ROWS_FOR_HOURS", 500)
    starts = sorted(random.Random(1).sample(range(-HOUR, HOUR), 1000))
    timeline = Timeline.of(
        make_dataframe(
            spark, bigint_schema("key", "start"), [(0, start) for start in starts]
        ),
        "key",
    )
    assert timeline.slice_length == HOUR // 60
    assert sorted(collect_tuples(timeline.until_next(), "start", "end")) == list(
        zip(starts, [*starts[1:], None])
    )


def test_lookback_avoids_task_skew_for_hot_key_within_one_hour(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key")
    df = spark.range(30_000).select(
        "id", key, F.pmod(F.xxhash64("id"), F.lit(HOUR)).alias("at")
    )
    with measured(spark) as metrics:
        result = with_lookback_min(
            df, "id", df.withColumnRenamed("id", "value"), ["key"], 72 * HOUR
        )
        assert result.filter("value <= id").count() == 30_000
    assert all(
        max(row_counts) <= 2 * np.median(row_counts)
        for row_counts in metrics.task_rows
        if sum(row_counts) > 5000
    )


def test_candidate_pairs_stay_selective_with_long_common_prefix(spark):
    rng = random.Random(4)
    names = sorted(
        {
            "MUNICIPAL MULTI-STOREY GARAGE "
            + "".join(rng.choices("ABCDEFGHIJKLMNOPRSTU", k=8))
            for _ in range(1000)
        }
    )
    targets = [name[:-3] + "?" + name[-2:] for name in names[::10]]
    join_args = (
        make_dataframe(spark, {"p": "string"}, zip(targets)),
        "p",
        make_dataframe(spark, {"o": "string"}, zip(names)),
        "o",
    )
    candidates = set(collect_tuples(find_candidate_pairs(*join_args)))
    assert set(zip(targets, names[::10])) <= candidates and len(candidates) < 5 * len(
        targets
    )


@pytest.mark.parametrize("count", [0, 5, 20_000])
def test_range_numbers_are_correct_and_filterable_for_any_boundary_count(spark, count):
    boundaries = [divmod(2 * step, 3) for step in range(count)]
    result = with_range_number(
        spark.range(60),
        [F.floor(F.col("id") / 3), F.col("id") % 3],
        boundaries,
        "range",
    )
    assert sorted(collect_tuples(result.filter("range >= 0"))) == [
        (n, min(count, n // 2 + 1)) for n in range(60)
    ]
