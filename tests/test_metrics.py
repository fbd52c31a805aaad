"""Metric arithmetic: known confusion matrices, class edge cases, zero cells."""

from __future__ import annotations

import pytest

from creditlab.operators import metrics

# Held-out confusion matrices of three credit classifiers (rows actual 0/1, columns predicted
# 0/1) with their known ratios: accuracy, precision 0, precision 1, recall 0, recall 1.
GOLDEN = {
    "logistic_regression": ([[27, 51], [31, 193]], 0.7284768211920529, 0.46551724137931033, 0.7909836065573771,
                            0.34615384615384615, 0.8616071428571429),
    "decision_tree": ([[34, 44], [44, 180]], 0.7086092715231788, 0.4358974358974359, 0.8035714285714286,
                      0.4358974358974359, 0.8035714285714286),
    "random_forest": ([[15, 63], [21, 203]], 0.7218543046357616, 0.4166666666666667, 0.7631578947368421,
                      0.19230769230769232, 0.90625),
}


def _pairs(spark, rows):
    return spark.createDataFrame(rows, "model string, prediction double, label double")


def _expand(model, matrix):
    rows = []
    for actual in (0, 1):
        for predicted in (0, 1):
            rows += [(model, float(predicted), float(actual))] * matrix[actual][predicted]
    return rows


@pytest.fixture(scope="module")
def golden_report(spark):
    rows = [r for model, (matrix, *_) in GOLDEN.items() for r in _expand(model, matrix)]
    cells = metrics.cell_counts(_pairs(spark, rows), ["model"])
    return {(r["model"], r["metric"], r["label"], r["prediction"]): r["value"]
            for r in metrics.evaluation_report(cells, ["model"]).collect()}


@pytest.mark.parametrize("model", list(GOLDEN))
def test_known_ratios(golden_report, model):
    matrix, acc, p0, p1, r0, r1 = GOLDEN[model]
    assert golden_report[(model, "accuracy", None, None)] == pytest.approx(acc, abs=1e-15)
    assert golden_report[(model, "precision", 0.0, None)] == pytest.approx(p0, abs=1e-15)
    assert golden_report[(model, "precision", 1.0, None)] == pytest.approx(p1, abs=1e-15)
    assert golden_report[(model, "recall", 0.0, None)] == pytest.approx(r0, abs=1e-15)
    assert golden_report[(model, "recall", 1.0, None)] == pytest.approx(r1, abs=1e-15)
    for a in (0, 1):
        for p in (0, 1):
            assert golden_report[(model, "confusion", float(a), float(p))] == matrix[a][p]


def test_predicted_only_class(spark):
    """(prediction, label) = (1,0), (1,1), (2,1), (1,1): class 2 is predicted, never actual."""
    pairs = _pairs(spark, [("m", 1.0, 0.0), ("m", 1.0, 1.0), ("m", 2.0, 1.0), ("m", 1.0, 1.0)])
    cells = metrics.cell_counts(pairs, ["model"])
    acc = metrics.accuracy(cells, ["model"]).first()
    assert acc["accuracy"] == 0.5 and acc["n"] == 4
    rates = {r["label"]: (r["precision"], r["recall"]) for r in metrics.per_label_rates(cells, ["model"]).collect()}
    assert rates == {0.0: (0.0, 0.0), 1.0: (pytest.approx(2 / 3), pytest.approx(2 / 3))}
    matrix = {(r["label"], r["prediction"]): r["n"] for r in metrics.confusion(cells, ["model"]).collect()}
    assert len(matrix) == 9 and sum(matrix.values()) == 4
    assert matrix[(1.0, 2.0)] == 1 and matrix[(2.0, 2.0)] == 0


def test_single_class_is_never_predicted(spark):
    pairs = _pairs(spark, [("m", 1.0, 1.0), ("m", 1.0, 0.0), ("n", 0.0, 0.0)])
    cells = metrics.cell_counts(pairs, ["model"])
    rates = {(r["model"], r["label"]): r["precision"] for r in metrics.per_label_rates(cells, ["model"]).collect()}
    assert rates[("m", 0.0)] == 0.0
    assert rates[("n", 0.0)] == 1.0


def test_report_without_groups(spark):
    pairs = _pairs(spark, [("x", 1.0, 1.0), ("x", 0.0, 1.0)]).drop("model")
    report = metrics.evaluation_report(metrics.cell_counts(pairs, []), []).collect()
    confusion = [r for r in report if r["metric"] == "confusion"]
    assert sum(r["value"] for r in confusion) == 2 and len(confusion) == 4
