"""Property test: exact AUC equals brute-force pair counting on arbitrary small inputs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from creditlab.operators import roc

pair = st.tuples(
    st.sampled_from(["m1", "m2"]),
    st.one_of(st.none(), st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.5, 0.75, 1.0]), st.floats(0, 1, width=32)),
    st.integers(0, 1),
)


def brute(rows, group):
    pos = [s for g, s, y in rows if g == group and y == 1 and s is not None]
    neg = [s for g, s, y in rows if g == group and y == 0 and s is not None]
    if not pos or not neg:
        return None
    return sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(pair, min_size=1, max_size=40), bins=st.integers(1, 6))
def test_exact_auc_property(spark, rows, bins):
    df = spark.createDataFrame(rows, "g string, score double, label int")
    got = {r["g"]: r["auc"] for r in roc.exact_auc(df, ["g"], bins=bins).collect()}
    for group in {g for g, s, _ in rows if s is not None}:
        expected = brute(rows, group)
        if expected is None:
            assert got[group] is None
        else:
            assert abs(got[group] - expected) < 1e-12
