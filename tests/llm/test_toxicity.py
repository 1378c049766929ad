"""Tests for toxicity scoring. All insults are synthetic nonsense words."""

import random

import numpy as np
import pytest

from strongroom.llm import jobs, ordinal
from strongroom.llm.toxicity import TrainingConfig, train_severity_model, score_severity
from strongroom.operators.frames import create_local_frame
from strongroom.sources.tables import read_table
from tests.helpers import row_multiset
from tests.llm.corpus import documents, generate_text

INSULTS = {0: "", 1: "snorkle", 3: "blargon", 7: "quixxit"}


def make_grades_df(spark, rows):
    return create_local_frame(spark, rows, "doc_id bigint, grade int")


def test_loss_gradient_matches_finite_differences():
    ranks = np.array([0, 1, 2, 3, 1])
    point = np.array([0.3, -1, 2, 0.5, 4, -1, 0.2, 1.5])

    def loss(params):
        probabilities = -np.diff(
            ordinal.exceedance_probabilities(params[:5], params[5:]),
            prepend=1.0,
            append=0.0,
        )
        return -np.log(probabilities[np.arange(5), ranks]).sum()

    numerical_gradient = [
        (loss(point + step) - loss(point - step)) / 2e-6 for step in 1e-6 * np.eye(8)
    ]
    analytic_gradient = np.concatenate(
        ordinal.loss_gradient(point[:5], point[5:], ranks)
    )
    assert list(analytic_gradient) == pytest.approx(numerical_gradient, abs=1e-6)


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    dense = rng.random((8_000, 3)) * (rng.random((8_000, 3)) < 0.5)
    ranks = np.searchsorted([0.5, 2, 4], dense @ [4, 0, 1.5] + rng.logistic(size=8_000))
    features = ordinal.SparseRows(
        dense.shape, *np.nonzero(dense), dense[np.nonzero(dense)]
    )
    fitted = np.concatenate(ordinal.fit(features, ranks, penalty=0))
    assert list(fitted) == pytest.approx([4, 0, 1.5, 0.5, 2, 4], abs=0.2)


def test_model_learns_four_grades_and_generalizes_to_unseen_word_forms(spark):
    rng = random.Random(0)
    grades = [(n, rng.choices(list(INSULTS), [40, 6, 2, 1])[0]) for n in range(2_500)]
    rows = [
        (n, f"{generate_text(n, 30)} {INSULTS[grade]}{generate_text(-n, 1)}")
        for n, grade in grades
    ]
    model = train_severity_model(documents(spark, rows), make_grades_df(spark, grades))
    assert list(model.grades) == list(INSULTS) and all(np.diff(model.thresholds) > 0)

    unseen_rows = [
        (grade, f"{word.upper()}ish, {generate_text('new', 30)}")
        for grade, word in INSULTS.items()
    ]
    scored_rows = sorted(score_severity(documents(spark, unseen_rows), model).collect())
    assert [(row.grade, row.toxic) for row in scored_rows] == [
        (g, g > 0) for g in INSULTS
    ]
    assert [row.severity for row in scored_rows] == pytest.approx(
        list(INSULTS), abs=0.5
    )


@pytest.mark.parametrize(
    ("grades", "grade"),
    [([], 0), ([(None, 2), (1, None), (9, 1)], 0), ([(1, 0), (1, 2)], 2)],
)
def test_prediction_is_constant_with_fewer_than_two_grades(spark, grades, grade):
    docs = documents(spark, [(1, "some text"), (1, "some text"), (None, None), (2, "")])
    scored_df = score_severity(
        docs, train_severity_model(docs, make_grades_df(spark, grades))
    )
    assert row_multiset(scored_df, "severity", "grade", "toxic") == {
        (grade, grade, grade > 0): 4
    }


def test_training_sample_is_bounded_with_duplicate_ids(spark):
    docs = documents(spark, [(n % 2, f"{INSULTS[n % 2]} {n}") for n in range(200)])
    grades_df = make_grades_df(spark, [(0, 0), (1, 1)])
    assert len(train_severity_model(docs, grades_df).terms) > 0
    assert (
        len(
            train_severity_model(docs, grades_df, TrainingConfig(max_examples=10)).terms
        )
        == 0
    )


def test_holdout_recall_and_precision_on_sample(spark, large_folder):
    docs = read_table(spark, large_folder, "documents")
    grades_df = jobs.severity_grades(read_table(spark, large_folder, "labels"))
    model = train_severity_model(docs, grades_df.filter("doc_id % 4 != 0"))
    holdout_df = grades_df.filter("doc_id % 4 = 0").selectExpr(
        "doc_id", "grade > 0 AS truth"
    )
    scored_df = score_severity(docs.join(holdout_df, "doc_id"), model).join(
        holdout_df, "doc_id"
    )
    confusion_matrix = row_multiset(scored_df, "truth", "toxic")
    assert confusion_matrix[True, True] > 0.85 * (
        confusion_matrix[True, True] + confusion_matrix[True, False]
    )
    assert confusion_matrix[True, True] > 0.93 * (
        confusion_matrix[True, True] + confusion_matrix[False, True]
    )
