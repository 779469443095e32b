from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from bayledger.llm import queries, statements
from bayledger.llm.crf import ChainModel, fit_crf
from bayledger.llm.quality import PRIOR, fit_line_model, score_quality
from tests.comparison import assert_same_table
from tests.llm.samples import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    check_and_collect,
    make_documents,
    make_document_rows,
    prose,
    run_sql,
    make_documents_with_ids,
    write_tables,
)
from tests.rows import make_dataframe


def menu(seed, words):
    """Generate synthetic navigation menu lines."""
    return prose(seed, words).replace(" ", " | ").replace(".", "")


def score(model, features, labels):
    return features[np.array(labels) == 1].sum(axis=0) @ model.weights + sum(
        model.transitions[a][b] for a, b in pairwise(labels)
    )


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = ChainModel(
        tuple(rng.normal(size=3)), tuple(map(tuple, rng.normal(size=(2, 2))))
    )
    features = rng.normal(size=(14, 3))
    boundaries = np.array([0, 1, 1, 6, 14])
    decoded = model.decode(features, boundaries)
    for start, stop in pairwise(boundaries):
        best_labels = max(
            product((0, 1), repeat=stop - start),
            key=lambda labels: score(model, features[start:stop], labels),
        )
        assert tuple(decoded[start:stop]) == best_labels


def test_training_recovers_true_model_parameters():
    rng = np.random.default_rng(1)
    true_model = ChainModel((1.5, -1.0), ((1.0, 0.0), (0.0, 1.0)))
    features = rng.normal(size=(1000, 4, 2))
    label_sequences = list(product((0, 1), repeat=4))
    potentials = np.exp(
        [
            [score(true_model, chain, labels) for labels in label_sequences]
            for chain in features
        ]
    )
    labels = np.array(
        [label_sequences[rng.choice(16, p=row / row.sum())] for row in potentials]
    )
    fitted = fit_crf(features, labels, ChainModel((0.0, 0.0), ((0.0, 0.0), (0.0, 0.0))))
    assert fitted.weights == pytest.approx(true_model.weights, abs=0.15)
    assert (np.array(fitted.transitions) * [[1, -1], [-1, 1]]).sum() == pytest.approx(
        2, abs=0.3
    )


@pytest.mark.parametrize("tables", ["sample", "odd", "blank", "empty"])
def test_counts_and_base_rules_match_reference_sql(spark, small_dir, tmp_path, tables):
    half_repeated = f"{prose(1, 15)} {prose(2, 30)} {prose(1, 15)}"
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "b c",
        "a b",
        "c",
        "a b c",
        "<#*$%&|>",
        "l\nl \nl\n \n \nl",
        half_repeated,
    ]
    texts = {
        "odd": [*edge_cases, prose(3, 49), prose(4, 50), prose(5, 3000) * 2],
        "blank": [None, " "],
        "empty": [],
    }
    folder = (
        small_dir
        if tables == "sample"
        else write_tables(
            tmp_path, documents=make_document_rows(texts[tables]), labels=[]
        )
    )
    result = queries.document_quality(spark, folder).toArrow()
    assert_same_table(
        result.drop(["kept", "content_share"]),
        run_sql(statements.DOCUMENT_COUNTS, folder),
    )
    assert not any(row["kept"] and row["base_failed"] for row in result.to_pylist())


def test_accuracy_on_held_out_documents(spark, medium):
    docs, labels = (
        queries.read_table(spark, medium.folder, name)
        for name in ("documents", "labels")
    )
    model = fit_line_model(docs, labels.filter("doc_id % 2 = 0"))
    held_out = (
        score_quality(docs.join(labels.filter("doc_id % 2 = 1"), "doc_id"), model)
        .filter("not base_failed")
        .collect()
    )
    assert model != PRIOR and sum(row.quality == 0 for row in held_out) >= 5
    assert sum(row.kept == row.quality for row in held_out) >= 0.99 * len(held_out)


def test_content_share_determines_whether_document_is_kept(spark):
    body = prose(1, 100) + "\n"
    mostly_content, mostly_boilerplate = score_quality(
        make_documents(
            spark, [f"{menu(2, 10)}\n{body}{menu(3, 10)}", body + menu(4, 200)]
        )
    ).collect()
    assert (
        mostly_content.kept,
        mostly_content.content,
        len(mostly_content.boilerplate_spans),
    ) == (True, body, 2)
    assert (
        mostly_boilerplate.kept,
        mostly_boilerplate.base_failed,
        mostly_boilerplate.content,
    ) == (False, False, body)


def test_ambiguous_line_gets_label_of_adjacent_lines(spark):
    line = "12 more"
    rows = score_quality(
        make_documents(
            spark,
            [
                f"{make_text(1, 20)}\n{line}\n{make_text(2, 20)}"
                for make_text in (prose, menu)
            ],
        )
    ).collect()
    assert [line in row.content for row in rows] == [True, False]


def test_handles_edge_case_rows_and_labels(spark):
    docs = make_documents_with_ids(
        spark,
        (1, prose(1, 60)),
        (1, prose(1, 60)),
        (2, None),
        (None, prose(2, 200_000)),
    )
    assert (
        fit_line_model(
            docs,
            make_dataframe(
                spark, LABELS_SCHEMA, [(1, 1), (1, 1), (2, 0), (None, 0), (1, None)]
            ),
        )
        == PRIOR
    )
    scored = score_quality(docs.withColumn("kept", F.lit("no")))
    assert check_and_collect(scored, "doc_id", "n_words", "kept") == [
        (1, 60, True),
        (1, 60, True),
        (2, 0, False),
        (None, 200_000, True),
    ]
