"""Fraud patterns against SQL, and score statistics against plain computations on one machine."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.support import assert_same, duck
from txrisk.operators.timeline import Nearest, with_each_nearest
from txrisk.plans import fraud_patterns as fp
from txrisk.plans import score_statistics as st

JOBS = [
    (fp.common_point_of_compromise_job, fp.COMMON_POINT_OF_COMPROMISE_SQL, "terminal_id"),
    (fp.card_testing_runs_job, fp.CARD_TESTING_RUNS_SQL, "first_transaction_id"),
]


@pytest.mark.parametrize("job,sql,key", JOBS, ids=["common_point_of_compromise", "card_testing_runs"])
def test_patterns_match_duckdb(spark, sf001, odd_dir, job, sql, key):
    for data_dir in (sf001, odd_dir):
        assert assert_same(job(spark, data_dir), duck(data_dir), sql, key=[key]) > 0


def test_a_compromised_terminal_gets_the_blame(spark):
    # Made-up payments: all victims used terminal 7 before their fraud, and terminal 1, as everybody did.
    start, rows = datetime(2026, 3, 2), []
    for customer in range(60):
        victim = customer < 12
        for hour, terminal in enumerate([1, 100 + customer % 20, *([7] if victim else [])]):
            rows.append((customer, terminal, start + timedelta(hours=hour), 0))
        rows.append((customer, 50, start + timedelta(days=1), int(victim)))
    tx = spark.createDataFrame(rows, "customer_id long, terminal_id long, tx_datetime timestamp, tx_fraud int")
    found = sorted(fp.common_point_of_compromise(spark, tx).collect(), key=lambda row: -row["blame"])
    assert (found[0]["terminal_id"], found[0]["victims"]) == (7, 12)
    assert sum(row["blame"] for row in found) == pytest.approx(12)


def plain_calibration(scores, labels, wanted):
    """Pool neighbours whose means fall, then interpolate between the fitted scores."""
    points, index = np.unique(scores, return_inverse=True)
    blocks = []
    for total, n in zip(np.bincount(index, labels), np.bincount(index)):
        blocks.append([total, n, 1])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            total, n, size = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + size]
    return np.interp(wanted, points, np.repeat([total / n for total, n, _ in blocks], [size for *_, size in blocks]))


def test_calibration_equals_pooling_on_one_machine(spark):
    rng, start = np.random.default_rng(5), datetime(2026, 3, 2)
    scores = np.round(rng.uniform(size=600) ** 2, 2)
    labels = (rng.uniform(size=600) < scores).astype(int)
    rows = [(i, "a", float(scores[i]), start + timedelta(hours=i), None if i % 50 == 0 else int(labels[i])) for i in range(600)]
    rows.append((1000, "new version", 0.5, start, 1))
    frame = spark.createDataFrame(rows, "score_id long, model_version string, fraud_score double, tx_datetime timestamp, tx_fraud int")
    found = {row["score_id"]: row["calibrated_score"] for row in st.calibrate_scores(spark, frame).collect()}
    new = [i for i in range(600) if i >= 599 - 7 * 24]
    fit = [i for i in range(600) if i < new[0] and i % 50]
    assert found.pop(1000) is None
    assert sorted(found) == new
    assert [found[i] for i in new] == pytest.approx(plain_calibration(scores[fit], labels[fit], scores[new]))


def test_calibrated_scores_of_the_log(spark, sf001):
    rows = st.calibrate_scores_job(spark, sf001).orderBy("model_version", "fraud_score").collect()
    assert len({row["score_id"] for row in rows}) == len(rows) > 0
    for before, row in zip(rows, rows[1:]):
        assert 0 <= row["calibrated_score"] <= 1
        assert before["model_version"] != row["model_version"] or before["calibrated_score"] <= row["calibrated_score"] + 1e-12


def test_intervals_match_plain_resampling(spark):
    rng = np.random.default_rng(6)
    labels = (rng.uniform(size=400) < 0.15).astype(int)
    scores = np.clip(rng.normal(0.3 + 0.3 * labels, 0.2), 0, 1).round(3)
    rows = [("a", float(score), int(label)) for score, label in zip(scores, labels)] + [("no fraud", 0.7, 0)]
    frame = spark.createDataFrame(rows, "model_version string, fraud_score double, label int")
    found = {(row["model_version"], row["metric"]): row for row in st.metric_intervals(spark, frame).collect()}
    assert st.metric_intervals(spark, frame.repartition(3)).count() == len(found) == 6
    assert all(found["no fraud", name]["lower"] is None for name in ("recall", "fpr", "pr_auc"))

    drawn = {"recall": [], "fpr": [], "pr_auc": []}
    for _ in range(3000):
        pick = rng.integers(0, 400, 400)
        score, fraud = scores[pick], labels[pick] == 1
        drawn["recall"].append((score[fraud] >= 0.5).mean())
        drawn["fpr"].append((score[~fraud] >= 0.5).mean())
        levels, index = np.unique(-score, return_inverse=True)
        counts = [np.bincount(index, which, len(levels))[None] for which in (fraud, ~fraud)]
        drawn["pr_auc"].append(st.area_under_curve(*counts)[0])
    for name, values in drawn.items():
        row = found["a", name]
        assert np.percentile(values, 0.5) <= row["lower"] <= np.percentile(values, 5)
        assert np.percentile(values, 95) <= row["upper"] <= np.percentile(values, 99.5)
        assert row["lower"] <= row["estimate"] <= row["upper"]


def test_neighbours_in_both_directions_from_one_move_of_the_rows(spark):
    rows = spark.createDataFrame([(1, t * 10**11, t, t % 5 == 0) for t in range(40)], "k int, at long, id long, hit boolean")
    wanted = {"before": Nearest("hit"), "after": Nearest("hit", ["k"], later=True)}
    found = with_each_nearest(rows, ["k"], "at", ["id"], wanted)
    for row in found.collect():
        assert row["before"]["id"] == row["id"] // 5 * 5
        assert (row["after"] and row["after"]["id"]) == (-(-row["id"] // 5) * 5 if row["id"] <= 35 else None)
