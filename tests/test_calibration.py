"""Calibrated scores, the scorecard and feature sets against independent solutions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlab.operators.prepare import CREDIT_SPEC, prepare_dataset
from creditlab.plans import calibration, decisions, model_review, preparation
from test_models import newton_logistic, pair_auc


def pooled(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct scores and their values of the closest non-decreasing function."""
    distinct, at = np.unique(scores, return_inverse=True)
    blocks: list[list[float]] = []  # sum of labels, pairs, distinct scores
    for i in range(len(distinct)):
        blocks.append([labels[at == i].sum(), (at == i).sum(), 1])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return distinct, np.concatenate([[total / n] * size for total, n, size in blocks])


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_probabilities_equal_pooled_violators(spark, request, scratch, folder):
    folder = request.getfixturevalue(folder)
    found = calibration.calibrated_scores(spark, folder, f"{scratch}/out").collect()
    split = preparation.train_test_split(spark, folder).where("split = 'train'").select("application_id")
    pairs = decisions.labelled_decisions(spark, folder).join(split, "application_id").where("score IS NOT NULL AND NOT isnan(score)").collect()
    assert len(found) == spark.read.parquet(f"{folder}/decision_log.parquet").count()
    for version in {(r.model, r.model_version) for r in found}:
        mine = [r for r in found if (r.model, r.model_version) == version]
        known = [r for r in pairs if (r.model, r.model_version) == version]
        scored = [r for r in mine if r.score is not None and not math.isnan(r.score)]
        assert all(r.probability is None for r in mine if r not in scored or not known)
        if known:
            curve = pooled(np.array([r.score for r in known]), np.array([r.label for r in known]))
            wanted = np.interp([r.score for r in scored], *curve)
            assert [r.probability for r in scored] == pytest.approx(wanted.tolist(), abs=1e-9)
    report = spark.read.parquet(f"{scratch}/out/report")
    assert report.where("n > 0 AND error_before IS NOT NULL").count() == report.count() > 0


def test_points_add_up_to_the_log_odds(spark, small_dir, scratch):
    """Points of each train row minimise the penalised loss: its gradient is zero."""
    card = model_review.credit_scorecard(spark, small_dir, f"{scratch}/card").collect()
    train = model_review.labelled_train_rows(spark, small_dir)
    values = model_review.usable_values(spark, small_dir)
    rows = train.select("creditability", *(value.alias(name) for name, value in values.items())).collect()
    (base,) = [r for r in card if r.attribute == "base"]
    assert (base.n, base.bad_rate) == (len(rows), pytest.approx(np.mean([r.creditability == 0 for r in rows])))
    points = np.zeros((len(rows), len(values)))
    for j, name in enumerate(sorted(values)):
        groups = [r for r in card if r.attribute == name]
        assert sum(r.n for r in groups) == len(rows)
        for i, row in enumerate(rows):
            (points[i, j],) = [
                r.points for r in groups
                if (row[name] is None and r.from_value is None) or (None not in (row[name], r.from_value) and r.from_value <= row[name] <= r.to_value)
            ]
    odds = (points.sum(axis=1) + base.points) * math.log(2) / 20
    residual = 1 / (1 + np.exp(-odds)) - np.array([r.creditability for r in rows])
    assert abs(residual.mean()) < 1e-5
    # With evidence e and weight w, points are proportional to w * e: mean(residual * w * e) = -0.01 * w^2 * var(e).
    parts = points * math.log(2) / 20
    assert (residual[:, None] * parts).mean(axis=0) == pytest.approx(-0.01 * parts.var(axis=0, ddof=1), abs=1e-5)


def test_feature_sets_equal_independent_fits(spark, small_dir):
    found = {r.feature_set: r for r in model_review.feature_set_comparison(spark, small_dir).collect()}
    applications, codes = (spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("loan_applications", "code_book"))
    spec = model_review.EVERY_ATTRIBUTE
    data = prepare_dataset(applications, codes, spec).orderBy("application_id").toPandas()
    assert len({r.n_test for r in found.values()}) == 1 and found["standard"].n_test == (data.split == "test").sum()
    train, fit, held = (data.split == "train").to_numpy(), (data.inner == "fit").to_numpy(), (data.inner == "validation").to_numpy()
    test, y = ~train, data.label.to_numpy(float)

    def encoded(names: tuple[str, ...]) -> np.ndarray:
        """Indicators of each code up to the largest of the train rows, which has none, then the measures."""
        columns = [data[name] == code for name in names for code in range(data[name][train].max())]
        return np.column_stack([*columns, *(data[name] for name in spec.numeric)]).astype(float)

    raw = data[list(CREDIT_SPEC.predictors)].to_numpy(float)
    axes = np.linalg.eigh(np.cov(raw[train], rowvar=False))[1][:, ::-1][:, :3]
    sets = {"standard": encoded(CREDIT_SPEC.categorical), "all_attributes": encoded(spec.categorical), "components": raw @ axes}
    for name, x in sets.items():
        w, b = newton_logistic(x[fit], y[fit], found[name].reg_param)
        assert found[name].validation_auc == pytest.approx(pair_auc(x[held] @ w + b, y[held]), abs=2e-3)
        w, b = newton_logistic(x[train], y[train], found[name].reg_param)
        odds = x[test] @ w + b
        assert found[name].auc == pytest.approx(pair_auc(odds, y[test]), abs=2e-3)
        assert found[name].accuracy == pytest.approx(((odds > 0) == y[test]).mean(), abs=2 / test.sum())
