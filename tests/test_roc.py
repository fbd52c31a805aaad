"""Exact AUC, the ROC curve and binned AUC against brute-force pair counting."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from creditlab.operators import roc
from creditlab.plans import decisions


def brute_auc(rows):
    pos = [s for g, s, y in rows if y == 1 and s is not None]
    neg = [s for g, s, y in rows if y != 1 and s is not None]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def scored(spark):
    rng = random.Random(7)
    rows = []
    for group in ("a", "b", "c"):
        for _ in range(400):
            y = 1 if rng.random() < 0.6 else 0
            # Few distinct values so that ties are common; some nulls that must be ignored.
            s = None if rng.random() < 0.03 else round(rng.random() * 0.7 + 0.3 * y, 1 if group == "a" else 3)
            rows.append((group, s, y))
    rows += [("only_pos", 0.5, 1), ("only_pos", 0.7, 1)]
    return rows, spark.createDataFrame(rows, "g string, score double, label int")


@pytest.mark.parametrize("bins", [1, 3, 64])
def test_exact_auc_matches_pair_count(scored, bins):
    rows, df = scored
    got = {r["g"]: r for r in roc.exact_auc(df, ["g"], bins=bins).collect()}
    for group in ("a", "b", "c", "only_pos"):
        expected = brute_auc([r for r in rows if r[0] == group])
        if expected is None:
            assert got[group]["auc"] is None
        else:
            assert got[group]["auc"] == pytest.approx(expected, abs=1e-12)
        assert got[group]["n"] == sum(1 for r in rows if r[0] == group and r[1] is not None)


def test_roc_curve_area_equals_auc(scored):
    rows, df = scored
    points = roc.roc_points(df, ["g"], bins=5).collect()
    aucs = {r["g"]: r["auc"] for r in roc.exact_auc(df, ["g"]).collect()}
    for group in ("a", "b", "c"):
        curve = sorted(((p["fpr"], p["tpr"]) for p in points if p["g"] == group))
        curve = [(0.0, 0.0), *curve]
        area = sum((x1 - x0) * (y0 + y1) / 2 for (x0, y0), (x1, y1) in zip(curve, curve[1:]))
        assert area == pytest.approx(aucs[group], abs=1e-12)


def test_binned_auc_close_to_exact(scored):
    rows, df = scored
    exact = {r["g"]: r["auc"] for r in roc.exact_auc(df, ["g"]).collect()}
    binned = {r["g"]: r["auc"] for r in roc.binned_auc(df, ["g"], bins=1000).collect()}
    for group in ("a", "b", "c"):
        assert abs(binned[group] - exact[group]) <= 0.01


def test_binned_auc_of_narrow_and_wide_scores(spark):
    """A model with few scores close together has bins of its own beside one with many spread ones."""
    wide = spark.range(200_000).selectExpr("'wide' as g", "id / 200000D as score", "int(pmod(hash(id), 200000) < id) as label")
    narrow = spark.range(100).selectExpr("'narrow' as g", "0.5 + id / 1e7D as score", "int(id >= 50) as label")
    pairs = wide.union(narrow)
    exact = {r["g"]: r["auc"] for r in roc.exact_auc(pairs, ["g"]).collect()}
    binned = {r["g"]: (r["n"], r["auc"]) for r in roc.binned_auc(pairs, ["g"], bins=1000).collect()}
    assert exact["narrow"] == 1.0 and binned["narrow"] == (100, 1.0)
    assert binned["wide"][0] == 200_000 and abs(binned["wide"][1] - exact["wide"]) < 0.001


def test_counts_beyond_the_product_range(spark):
    """Four billion pairs of each label, given as counts: their product exceeds 64 bits."""
    rows = [("a", 0.2, 0, 4_000_000_000), ("a", 0.8, 1, 4_000_000_000)]
    df = spark.createDataFrame(rows, "g string, score double, label int, n long")
    assert roc.exact_auc(df, ["g"], weight="n").first()["auc"] == 1.0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_auc_bounds_equal_those_of_redraws(spark, small_dir, scale):
    """Applications are redrawn with replacement, each with all its decisions."""
    folder = os.path.join(os.path.dirname(small_dir), scale)
    found = {r.model: r for r in decisions.auc_confidence_intervals(spark, folder).collect()}
    exact = {r.model: r for r in decisions.area_under_roc(spark, folder).collect()}
    pairs = decisions.labelled_decisions(spark, folder).where("score IS NOT NULL").toPandas()
    draw = np.random.default_rng(5)
    for model, mine in pairs.groupby("model"):
        assert (found[model].n, found[model].auc) == (exact[model].n, pytest.approx(exact[model].auc))
        unit = np.unique(mine.application_id, return_inverse=True)[1]
        rank, good = np.unique(mine.score, return_inverse=True)[1], (mine.label == 1).to_numpy()
        aucs = []
        for _ in range(4_000):
            weight = np.bincount(draw.integers(0, unit.max() + 1, unit.max() + 1), minlength=unit.max() + 1)[unit]
            pos = np.bincount(rank, weight * good, rank.max() + 1)
            neg = np.bincount(rank, weight * ~good, rank.max() + 1)
            aucs.append((pos * (np.cumsum(neg) - neg / 2)).sum() / (pos.sum() * neg.sum()))
        low, high = np.quantile(aucs, [0.025, 0.975])
        assert abs(found[model].low - low) < 0.1 * (high - low) and abs(found[model].high - high) < 0.1 * (high - low)


def test_auc_bounds_of_one_label_are_null(spark):
    pairs = spark.createDataFrame([("a", 1, 0.5, 1), ("a", 2, 0.7, 1)], "g string, unit int, score double, label int")
    (row,) = roc.auc_interval(pairs, ["g"], "unit").collect()
    assert tuple(row) == ("a", 2, None, None, None)


def test_cheapest_threshold_by_trying_each(spark):
    rng = random.Random(8)
    rows = [(group, rng.choice([None, *range(9)]), rng.randrange(2)) for group in "ab" for _ in range(60)]
    rows += [("bad only", 3, 0), ("bad only", 4, 0), ("good only", 3, 1), ("good only", 4, 1)]
    pairs = spark.createDataFrame([(g, None if s is None else s / 10, y) for g, s, y in rows], "g string, score double, label int")
    found = {r["g"]: tuple(r)[1:] for r in roc.cheapest_threshold(pairs, ["g"], 3, 2, bins=4).collect()}
    for group in {g for g, *_ in rows}:
        scored = [(s / 10, y) for g, s, y in rows if g == group and s is not None]

        def cost(accepted):
            return sum((3 if accepted(s) else 0) if y == 0 else (0 if accepted(s) else 2) for s, y in scored)

        tried = [(cost(lambda s: s >= t), t) for t in sorted({s for s, _ in scored})]
        least, threshold = min([*tried, (cost(lambda s: False), float("inf"))])
        refused = sum(s < threshold for s, _ in scored)
        assert found[group] == (
            len(scored), None if threshold == float("inf") else threshold, refused, least, cost(lambda s: s > 0.5))
