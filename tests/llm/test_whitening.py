"""Whitened vectors equal those from the covariance matrix that NumPy computes."""

from __future__ import annotations

import math

import numpy as np

from creditlab.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def rows(spark, vectors):
    table = spark.createDataFrame([(i, None if each is None else [None if x is None else float(x) for x in each], 0) for i, each in enumerate(vectors)], SCHEMA)
    return table.selectExpr("*", "1 as component", "2 as n").repartition(3)


def test_components_equal_numpy(spark):
    draw = np.random.default_rng(1)
    given = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6)) + 40).astype(np.float32)
    odd = [None, [], [1.0, 2.0], [1.0] * 9, [math.nan] * 6, [math.inf] * 6, [None] * 6]
    found = whitening.whiten(rows(spark, [*given, *odd]), components=4).collect()
    whole = np.floor(64 * given.astype(float))
    variances, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    white = (whole - whole.mean(0)) @ axes[:, :-5:-1] / np.sqrt(variances[:-5:-1])
    values = np.zeros((300, 4))
    for row in found:
        values[row.vec_id, row.component - 1] = row.whitened
        moved = 300 * whole[row.vec_id].astype(int) - whole.sum(0).astype(int)
        assert row.n == 300 and row.deviation == (moved * moved).sum() and row.identity_error < 1e-9
        assert math.isclose(row.explained, variances[-row.component] / variances.sum(), rel_tol=1e-9)
    assert len(found) == 300 * 4
    assert np.allclose(values * np.sign(values[0]), white * np.sign(white[0]), atol=1e-7)


def test_components_without_variance_are_left_out(spark):
    draw = np.random.default_rng(2).normal(size=(50, 2))
    assert {row.component for row in whitening.whiten(rows(spark, np.c_[draw, draw[:, :1], np.ones(50)])).collect()} == {1, 2}
    assert whitening.whiten(rows(spark, [[1.0, 2.0]] * 9)).count() == 0
    assert whitening.whiten(rows(spark, [None])).count() == 0
    assert whitening.whiten(rows(spark, [[1.0]]).where("false")).count() == 0


def test_squares_are_exact_beyond_64_bits():
    entries = np.array([[1 << 31, -(1 << 31) + 1], [3, 1 << 30]] * 5)
    a, b = ([int(x) for x in column] for column in entries.T)
    assert whitening.pair_squares(entries) == [sum(x * x for x in a), sum((x + y) ** 2 for x, y in zip(a, b)), sum(y * y for y in b)]


def test_huge_entries_have_a_result(spark):
    found = whitening.whiten(rows(spark, [[3e38, 1.0], [-3e38, 2.0], [0.0, 4.0], [5.0, 9.0]])).collect()
    assert found and all(math.isfinite(row.whitened) for row in found)
