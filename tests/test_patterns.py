"""Patterns that mark bad rows, against counting every combination of items one by one."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from creditlab.operators.patterns import marking_patterns

CODES = {"housing": [1, 2, 3], "purpose": [0, 1, 2, 10], "savings": [1, 2], "telephone": [1, 2]}
SCHEMA = "bad boolean, housing int, purpose int, savings int, telephone int"


def _rows(n, seed):
    """Made-up applications: unlisted codes, nulls, and more bad ones where two codes meet."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        housing, purpose, savings, telephone = (
            rng.choice([*listed, listed[0], None, 99]) for listed in CODES.values()
        )
        risk = 0.9 if (housing, savings) == (1, 2) else 0.5 if purpose == 10 else 0.2
        rows.append((rng.random() < risk, housing, purpose, savings, telephone))
    return rows


def _by_counting(rows, min_share, lift):
    items = [(i + 1, name, code) for i, (name, listed) in enumerate(CODES.items()) for code in listed]
    n_bad = sum(r[0] for r in rows)
    counts = {(): (len(rows), n_bad)}
    for size in range(1, len(CODES) + 1):
        for pattern in combinations(items, size):
            held = [r[0] for r in rows if all(r[place] == code for place, _, code in pattern)]
            if held:
                counts[pattern] = (len(held), sum(held))
    found = {}
    for pattern, (n, bad) in counts.items():
        if not pattern or bad < min_share * n_bad:
            continue
        parts = [counts[part] for size in range(len(pattern)) for part in combinations(pattern, size)]
        part_rate = max(b / a for a, b in parts)
        if bad / n >= lift * part_rate:
            found[" & ".join(sorted(f"{name}={code}" for _, name, code in pattern))] = (n, bad, bad / n, part_rate)
    return found


@pytest.mark.parametrize("n,seed,min_share,lift", [(900, 1, 0.051, 1.1), (900, 2, 0.013, 1.03), (40, 3, 0.051, 1.1), (3, 5, 0.051, 1.1)])
def test_equals_counting_every_combination(spark, n, seed, min_share, lift):
    rows = _rows(n, seed)
    got = marking_patterns(spark.createDataFrame(rows, SCHEMA).repartition(5), CODES, "bad", min_share, lift).collect()
    expected = _by_counting(rows, min_share, lift)
    assert {r["pattern"]: tuple(r)[1:] for r in got} == expected
    assert len(got) == len(expected)
    if n == 900:
        assert "housing=1 & savings=2" in expected


def test_no_patterns_without_bad_rows(spark):
    good = spark.createDataFrame([(False, 1, 1, 1, 1)] * 3, SCHEMA)
    assert marking_patterns(good, CODES, "bad").count() == 0
    assert marking_patterns(good.limit(0), CODES, "bad").count() == 0
