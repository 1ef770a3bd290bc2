"""Tests for the CRF against exhaustive label enumeration, and for the quality classifier on synthetic text."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from loadwarden.llm import crf
from loadwarden.llm.quality import (
    QualityModel,
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from tests.llm import plain
from tests.llm.plain import documents

WORDS = "the a of and to in river stone garden window morning quiet walked across under bright old letter".split()


def sentence(seed) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choices(WORDS, k=rng.randrange(8, 20))).capitalize() + "."


def junk(seed) -> str:
    return "!! ".join(sentence(seed).upper().split()) + " $$$"


def generate_multiline_text(make_line, seed: int, num_lines: int = 4) -> str:
    return "\n".join(
        make_line(100 * seed + line_index) for line_index in range(num_lines)
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_multiline_text(sentence if doc_id % 3 else junk, doc_id)
        for doc_id in range(150)
    ]
    edge_case_labels = [(None, 1), (150, 0), (151, None), (1, 1), (2, 7)]
    labels_df = labels(
        spark,
        [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(150)] + edge_case_labels,
    )
    return fit_quality_model(documents(spark, [*texts, None, "unlabelled"]), labels_df)


def test_marginals_likelihood_and_gradient_agree_with_enumeration():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 1, 6, 9])
    features = rng.normal(size=(9, 2))
    weights = rng.normal(size=crf.weight_count(2))
    true_labels = rng.integers(0, 2, 9)
    sample_weights = rng.random(3)
    scores = crf.item_scores(weights, features, offsets)
    transitions = weights[-4:].reshape(2, 2)
    expected_marginals, expected_loss = [], 0
    for (start, end), sample_weight in zip(pairwise(offsets), sample_weights):
        paths = np.array(list(product((0, 1), repeat=end - start)))
        probabilities = np.exp(
            paths @ scores[start:end]
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        probabilities /= probabilities.sum()
        expected_marginals += list(probabilities @ paths)
        expected_loss -= sample_weight * np.log(
            probabilities[(paths == true_labels[start:end]).all(axis=1)][0]
        )

    def evaluate_objective(params):
        return crf.loss_and_gradient(
            params, features, offsets, true_labels, sample_weights
        )

    assert crf.marginals(weights, features, offsets) == pytest.approx(
        expected_marginals
    )
    assert evaluate_objective(weights)[0] == pytest.approx(expected_loss)
    numerical_gradient = [
        (evaluate_objective(weights + step)[0] - evaluate_objective(weights - step)[0])
        / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert evaluate_objective(weights)[1] == pytest.approx(numerical_gradient, abs=1e-5)


def test_lines_are_labelled_individually_and_weighted_by_length(spark, model):
    good_text = generate_multiline_text(sentence, 900, 6)
    bad_text = generate_multiline_text(junk, 901, 2)
    scored = sorted(
        score_quality(
            documents(
                spark, [good_text, bad_text, f"{good_text}\n\n{bad_text}\n{good_text}"]
            ),
            model,
        ).collect()
    )
    assert [row.bad_lines for row in scored] == [[], [0, 1], [7, 8]]
    good_length, bad_length = (
        len("".join(text.split())) for text in (good_text * 2, bad_text)
    )
    assert [row.score for row in scored] == pytest.approx(
        [1, 0, good_length / (good_length + bad_length)], abs=0.05
    )


def test_edge_case_scores_depend_only_on_full_document_text(spark, model):
    good_text = generate_multiline_text(sentence, 900)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, good_text),
        (4, good_text),
        (None, good_text),
    ]
    rows.append(
        (
            5,
            generate_multiline_text(sentence, 1, 2000)
            + "\n"
            + generate_multiline_text(junk, 100, 6000),
        )
    )
    docs = plain.with_conflicting_columns(documents(spark, rows)).coalesce(1)
    scores = [
        row.score
        for row in score_quality(
            docs.selectExpr("*", "'old' AS score"), model
        ).collect()
    ]
    assert (
        scores[:3] == [0, 0, 0]
        and scores[3:6] == pytest.approx([scores[3]] * 3)
        and 0.1 < scores[6] < 0.3
    )
    filtered = filter_by_quality(docs, QualityModel.from_json(model.to_json()))
    assert (
        filtered.columns == docs.columns
        and filtered.count() == 3
        and plain.preserves_conflicting_columns(filtered)
    )
    assert score_quality(docs.limit(0), model).collect() == []


def test_training_sample_respects_document_and_line_limits(spark, monkeypatch):
    sample_sizes = []
    monkeypatch.setattr(
        crf,
        "fit",
        lambda features, offsets, targets: sample_sizes.append(len(features))
        or np.zeros(1),
    )
    docs = documents(
        spark, [generate_multiline_text(sentence, doc_id) for doc_id in range(50)]
    )
    labels_df = labels(spark, [(doc_id, 1) for doc_id in range(50)])
    fit_quality_model(docs, labels_df, max_documents=10)
    fit_quality_model(docs, labels_df, max_lines=30)
    assert sample_sizes == [40, 28]


def test_model_fitted_without_labels_keeps_all_non_blank_documents(spark):
    docs = documents(spark, [generate_multiline_text(junk, 1), "word"])
    assert (
        filter_by_quality(docs, fit_quality_model(docs, labels(spark, []))).count() == 2
    )
