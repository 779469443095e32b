from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from bayledger.llm import queries
from bayledger.llm.mixing import mix_sources, temperature_weights
from bayledger.llm.pfair import (
    last_slot_by_backlog,
    schedule_pfair_period,
    build_schedule,
)
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    check_and_collect,
    make_documents,
    make_documents_with_ids,
)
from tests.rows import make_dataframe


def make_corpus(spark, source_sizes):
    return make_dataframe(
        spark,
        DOCUMENTS_SCHEMA,
        [
            {"doc_id": i, "source": source}
            for i, source in enumerate(Counter(source_sizes).elements())
        ],
    )


def assert_proportional_to_weights(sources, weights):
    slot_counts = Counter()
    for num_slots, source in enumerate(sources, 1):
        slot_counts[source] += 1
        assert all(
            abs(slot_counts[name] - Fraction(num_slots * weight, sum(weights.values())))
            < 1
            for name, weight in weights.items()
        )


@settings(deadline=None)
@given(st.lists(st.integers(0, 30), min_size=1, max_size=8))
def test_absolute_lag_stays_below_one_block(weights):
    assert_proportional_to_weights(
        [source for source, _ in schedule_pfair_period(weights)] * 2,
        dict(enumerate(weights)),
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=8))
def test_schedule_can_resume_from_any_slot(weights):
    full_schedule = schedule_pfair_period(weights)
    for start in range(len(full_schedule)):
        backlogs = last_slot_by_backlog(weights, range(start)).items()
        assert (
            schedule_pfair_period(weights, range(start, len(full_schedule)), backlogs)
            == full_schedule[start:]
        )


def test_distributed_schedule_matches_sequential_schedule(spark):
    weights = [701, 1, 1, 2, 3, 5, 40, 97, 150]
    schedule = (
        build_schedule(spark, weights, sum(weights), at_once=7)
        .orderBy("offset")
        .collect()
    )
    assert [tuple(row) for row in schedule] == [
        (*entry, offset) for offset, entry in enumerate(schedule_pfair_period(weights))
    ]


def test_mix_is_on_target_until_a_source_is_exhausted(spark, many_tasks):
    weights = {"web": 7, "books": 3, "code": 1, None: 2}
    docs = make_corpus(
        spark, {"web": 3000, "books": 299, "code": 400, "wiki": 150, None: 150}
    )
    rows = sorted(
        mix_sources(docs, weights, block_size=3).collect(), key=lambda row: row.position
    )
    on_target = [row for row in rows if row.on_target]
    assert (
        len(rows)
        == len({row.position for row in rows})
        == len({row.doc_id for row in rows})
        == 3999
    )
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert (
        on_target == rows[: len(on_target)]
        and sum(row.source == "books" for row in on_target) == 299
    )
    source_by_slot = {
        row.slot: row.source if row.source in weights else None for row in on_target
    }
    assert list(source_by_slot) == list(range(len(source_by_slot)))
    assert_proportional_to_weights(source_by_slot.values(), weights)


def test_order_depends_only_on_seed(spark, configure):
    docs = make_corpus(spark, {"a": 300, "b": 100})
    weights = {"a": 1, "b": 1}
    baseline = sorted(mix_sources(docs, weights).collect())
    configure("spark.sql.shuffle.partitions", "3")
    assert (
        sorted(mix_sources(docs.repartition(7), {"b": 5, "a": 5}).collect()) == baseline
    )
    assert sorted(mix_sources(docs, weights, seed=1).collect()) != baseline


def test_temperature_upweights_small_sources_within_available_data(spark):
    docs = make_corpus(spark, {"a": 1800, "b": 200, None: 200})
    assert dict(temperature_weights(docs, used_share=0.25, parts=200).collect()) == {
        "a": 120,
        "b": 40,
        None: 40,
    }
    assert dict(temperature_weights(docs, used_share=10 / 11, parts=200).collect()) == {
        "a": 160,
        "b": 20,
        None: 20,
    }


def test_smallest_sources_get_individual_weights(spark):
    docs = make_corpus(spark, {"a": 1800, "b": 200, "c": 90, None: 110})
    weights = temperature_weights(docs, used_share=10 / 11, parts=200)
    assert dict(weights.collect()) == {"a": 160, "b": 20, "c": 9, None: 11}


def test_downsamples_dominant_source_and_preserves_small_sources(spark):
    small_sources = {f"small{i}": 8 for i in range(1000)}
    mixed = corpus_pipeline.mix_to_target(
        spark, make_corpus(spark, small_sources | {"hot": 4000}), ""
    )
    source_counts = Counter(row.source for row in mixed.collect())
    assert (source_counts.pop("hot"), source_counts.total()) == (
        pytest.approx(1600, abs=8),
        8000,
    )


def test_many_skewed_sources_all_meet_their_deadlines(spark, many_tasks):
    docs = make_corpus(
        spark, {f"small{i}": 1 + i % 13 for i in range(1000)} | {"hot": 3500, None: 2}
    )
    weights_df = temperature_weights(docs)
    weights = dict(weights_df.collect())
    rows = mix_sources(docs, weights_df).collect()
    total_weight = sum(weights.values())
    assert (
        len(weights) == 1002
        and len(rows) == len({row.position for row in rows}) == docs.count()
    )
    for row in rows:
        assert (
            row.release == row.block * total_weight // weights[row.source] <= row.slot
        )
        assert (
            row.slot
            < row.deadline
            == -(-(row.block + 1) * total_weight // weights[row.source])
        )
        assert row.on_target or row.source == "hot"
    assert {row.slot for row in rows} >= set(range(total_weight))


def test_single_document_source_does_not_truncate_mix(spark):
    docs = make_corpus(spark, {"a": 3000, "b": 1000, "stray": 1})
    mixed = mix_sources(docs, temperature_weights(docs, parts=400), block_size=1)
    assert mixed.filter("on_target").count() == pytest.approx(3200, rel=0.01)


def test_query_assigns_position_to_every_document(spark, small_dir):
    mixed = queries.source_mix(spark, small_dir).filter(F.col("position").isNotNull())
    assert_same_rows(
        mixed.select("doc_id", "source"),
        queries.read_table(spark, small_dir).select("doc_id", "source"),
    )


def test_handles_edge_case_rows_weights_and_empty_input(spark):
    docs = make_documents_with_ids(
        spark, (1, "x" * 10**6), (1, "x" * 10**6), (None, None)
    ).withColumn("slot", F.lit("old"))
    assert check_and_collect(mix_sources(docs, {None: 1}), "position", "on_target") == [
        (0, True),
        (1, True),
        (2, True),
    ]
    assert (
        check_and_collect(mix_sources(docs, {"absent": 1}), "position", "on_target")
        == [(None, False)] * 3
    )
    assert (
        mix_sources(
            make_documents(spark, []), temperature_weights(make_documents(spark, []))
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs, {"a": -1})
