"""Property checks of the metric operators against plain-Python brute force.

The (group, score, label) rows are generated, made up for the tests.
"""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from txrisk.functions.scores import DEFAULT_GRID
from txrisk.operators import metrics as m

scores = st.sampled_from([0.0, 0.05, 0.1, 0.1000001, 0.35, 0.5, 0.5, 0.72, 0.9, 0.95, 1.0])
rows = st.lists(st.tuples(st.sampled_from(["a", "b"]), scores, st.sampled_from([0, 1])), min_size=1, max_size=40)


def brute_pr_auc(pairs):
    pos = sum(y for _, y in pairs)
    if pos == 0:
        return 0.0
    pts = []
    for s in sorted({s for s, _ in pairs}, reverse=True):
        tp = sum(1 for x, y in pairs if x >= s and y == 1)
        fp = sum(1 for x, y in pairs if x >= s and y == 0)
        pts.append((tp / pos, tp / (tp + fp)))
    area, prev = 0.0, (0.0, pts[0][1])
    for r, p in pts:
        area += (r - prev[0]) * (p + prev[1]) / 2
        prev = (r, p)
    return area


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_pr_auc_and_sweep_match_brute_force(spark, data):
    df = spark.createDataFrame(data, "g string, score double, label int")
    auc = {r["g"]: r["pr_auc"] for r in m.pr_auc(df, "g").collect()}
    small = m.precision_recall_points(df, "g", buckets=4)
    for g in {g for g, _, _ in data}:
        pairs = [(s, y) for gg, s, y in data if gg == g]
        assert auc[g] == pytest.approx(brute_pr_auc(pairs), abs=1e-12)
        for r in small.where(small.g == g).collect():
            assert r["tp"] == sum(1 for s, y in pairs if s >= r["score"] and y == 1)
            assert r["fp"] == sum(1 for s, y in pairs if s >= r["score"] and y == 0)
    sweep = m.threshold_sweep(df, "g").collect()
    for r in sweep:
        pairs = [(s, y) for gg, s, y in data if gg == r["g"]]
        t = r["threshold"]
        assert t in DEFAULT_GRID
        assert r["tp"] == sum(1 for s, y in pairs if s >= t and y == 1)
        assert r["fp"] == sum(1 for s, y in pairs if s >= t and y == 0)
        assert r["tn"] == sum(1 for s, y in pairs if s < t and y == 0)
        assert r["fn"] == sum(1 for s, y in pairs if s < t and y == 1)
