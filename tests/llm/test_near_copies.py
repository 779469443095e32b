from itertools import combinations

import numpy as np
import pytest

from bayledger.llm import near_copies, queries, setsketch, statements
from bayledger.llm.near_copies import drop_near_duplicates, mark_near_duplicates
from bayledger.llm.shingles import Similarity
from tests.comparison import assert_same_table, collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    check_and_collect,
    make_documents,
    apply_random_edits,
    prose,
    run_sql,
    make_documents_with_ids,
)


def brute_force_near_dedup(texts, threshold_percent):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)) if words}
        for words in tokenized
    ]
    component_ids = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= threshold_percent * len(left | right):
            low, high = sorted((component_ids[left_id], component_ids[right_id]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (i, len(shingles), component_ids[i], component_ids[i] == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def elements(seed, count):
    return np.random.default_rng(seed).integers(0, 2**64, count, dtype=np.uint64)


def test_merged_sketches_equal_sketch_of_union():
    first = elements(1, 700)
    second = elements(2, 1)
    empty = elements(3, 0)
    sketches = setsketch.sketch_sets([first, second, empty], 180)
    assert (
        setsketch.merge(*sketches[:2])
        == setsketch.sketch_sets([np.concatenate([second, first, first])], 180)[0]
    ).all()
    assert sketches[1].all() and not sketches[2].any()


@pytest.mark.parametrize(("shared", "own"), [(17, 3), (850, 150), (200, 200)])
def test_registers_match_independently_with_jaccard_probability(shared, own):
    unions = [elements(seed, shared + own) for seed in range(300)]
    matches = setsketch.sketch_sets(
        [union[: shared + own // 2] for union in unions], 180
    ) == setsketch.sketch_sets(
        [np.delete(union, np.s_[shared : shared + own // 2]) for union in unions], 180
    )
    similarity = shared / (shared + own)
    assert matches.mean() == pytest.approx(similarity, abs=0.01)
    assert matches.reshape(-1, 6).all(axis=1).mean() == pytest.approx(
        similarity**6, abs=0.02
    )


def test_likelihood_estimate_is_accurate_and_prunes_only_dissimilar_pairs():
    pool = elements(1, 2000)
    sets = [
        pool[:1000],
        pool[:1000],
        pool[80:1080],
        pool[333:1333],
        pool[:500],
        pool[1000:],
    ]
    query_sketch, *candidates = setsketch.sketch_sets(sets, 1024)
    comparison = setsketch.SketchComparison(
        query_sketch,
        1000,
        np.array(candidates),
        np.array([len(members) for members in sets[1:]]),
    )
    assert comparison.estimate() == pytest.approx([1, 0.852, 0.5, 0.5, 0], abs=0.05)
    assert comparison.may_reach(0.85, 1e-6).tolist() == [
        True,
        True,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize("percent", [40, 80, 85, 100])
def test_banding_meets_false_negative_bound(percent):
    num_bands, rows_per_band = Similarity(percent).banding()
    assert (1 - (percent / 100) ** rows_per_band) ** num_bands <= 1e-6


def test_query_matches_reference_sql(spark, medium):
    assert_same_table(
        queries.near_duplicates(spark, medium.folder).toArrow(),
        run_sql(statements.NEAR_DUPLICATES, medium.folder),
    )


def test_splitting_large_group_into_blocks_preserves_components(spark, many_tasks):
    base = prose("base", 150)
    chain = [prose("chain", 200)]
    words = [f"w{i}" for i in range(24)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], step, 2))
    variants = [apply_random_edits(base, i, 1 + i % 4) for i in range(150)]
    outlier_near_duplicates = [
        apply_random_edits(text, "again", 1) for text in variants[3::4]
    ]
    threshold_texts = [" ".join(words), " ".join(words[:21]), " ".join(words[4:])]
    short_texts = ["A b", "a  B", "a b c", "É", "é"]
    long_texts = [
        prose("long", 30_000),
        apply_random_edits(prose("long", 30_000), 1, 100),
    ]
    texts = [
        *outlier_near_duplicates,
        *variants,
        *[base] * 120,
        *chain[::-1],
        *threshold_texts,
        *short_texts,
        *EDGE_CASE_TEXTS * 2,
        *long_texts,
    ]
    marked = mark_near_duplicates(
        make_documents(spark, texts), Similarity(85), block_bytes=150_000
    )
    assert sorted(
        collect_tuples(marked, "doc_id", "n_shingles", "component_id", "kept")
    ) == brute_force_near_dedup(texts, 85)


def test_pages_sharing_a_template_are_not_compared_across_blocks(spark, monkeypatch):
    template = prose("template", 160)
    search_inputs = []
    original_search = near_copies._search
    monkeypatch.setattr(
        near_copies,
        "_search",
        lambda df, config: search_inputs.append(df) or original_search(df, config),
    )
    texts = [f"{template} {prose(page, 20)}" for page in range(600)]
    marked = mark_near_duplicates(
        make_documents(spark, texts), Similarity(85), block_bytes=150_000
    )
    assert marked.filter("kept").count() == 600
    assert [df.isEmpty() for df in search_inputs] == [False, True]


def test_handles_nulls_and_duplicate_ids(spark):
    text = prose(1, 200)
    docs = make_documents_with_ids(
        spark,
        (None, text),
        (7, apply_random_edits(text, 1, 1)),
        (3, text),
        (3, text),
        (3, "other"),
        (None, "alone"),
        (9, None),
    )
    expected = [(3, 3, True)] * 3 + [
        (7, 3, False),
        (9, 9, True),
        (None, 3, False),
        (None, None, True),
    ]
    assert (
        check_and_collect(
            mark_near_duplicates(docs, Similarity()), "doc_id", "component_id", "kept"
        )
        == expected
    )
    assert check_and_collect(drop_near_duplicates(docs, Similarity()), "doc_id") == [
        (3,),
        (3,),
        (9,),
        (None,),
    ]
