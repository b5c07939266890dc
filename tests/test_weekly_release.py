"""Weekly releases: the gate's decisions, reruns, and weeks that can't train a model."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from txrisk.plans import weekly_release as wr


def curve_area(rows):
    """Trapezoidal area under the precision-recall curve of (score, label) pairs, score by score."""
    positives = sum(label for _, label in rows)
    area, recall, precision = 0.0, 0.0, None
    for score in sorted({s for s, _ in rows}, reverse=True):
        flagged = [label for s, label in rows if s >= score]
        now = (sum(flagged) / positives, sum(flagged) / len(flagged))
        area += (now[0] - recall) * (now[1] + (now[1] if precision is None else precision)) / 2
        recall, precision = now
    return area


@pytest.fixture(scope="module")
def released(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("releases"))
    return out, wr.release_retrained_model_job(spark, sf001, out).orderBy("as_of").collect()


def test_each_week_is_judged_against_the_model_released_before(released):
    _, rows = released
    assert len(rows) == 3 and [b.as_of - a.as_of for a, b in zip(rows, rows[1:])] == [timedelta(weeks=1)] * 2
    service = None
    for row in rows:
        assert row.service_as_of == service
        assert row.released == (service is None or row.candidate_pr_auc > row.service_pr_auc)
        assert (row.service_pr_auc is None) == (service is None)
        assert 0 < row.fraud_rows < row.test_rows
        service = row.as_of if row.released else service


def test_a_rerun_replaces_its_decision_and_short_history_keeps_the_service(spark, sf001, released):
    out, rows = released
    again = wr.release_retrained_model_job(spark, sf001, out, [rows[1].as_of]).collect()
    assert again == [rows[1]]
    assert wr.releases(spark, out).count() == 3
    early = datetime(2026, 1, 12, 23, 59, 59, 999999)
    (row,) = wr.release_retrained_model_job(spark, sf001, out, [early]).collect()
    assert row.test_rows > 0 and not row.released
    assert (row.candidate_pr_auc, row.candidate_recall, row.candidate_fpr, row.service_as_of) == (None,) * 4
    before = wr.releases(spark, out).where(F.col("as_of") == F.lit(rows[0].as_of)).first()
    assert before.released and wr.model_in_service(spark, out, rows[0].as_of) is None
