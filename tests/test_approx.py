"""Approximate reports stay within their stated error bounds."""

import math

import pytest

from tests.support import duck
from txrisk.plans import features as fj
from txrisk.plans import raw_reports as rr
from txrisk.plans import score_reports as sr


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_daily_distinct_estimates(spark, request, which):
    data = request.getfixturevalue(which)
    exact = {r[0]: r for r in duck(data).sql(rr.DAILY_DISTINCT_CUSTOMERS_EXACT_SQL).fetchall()}
    for r in rr.approx_daily_distinct_customers_job(spark, data).collect():
        e = exact[r["tx_date"]]
        assert r["rows"] == e[1]
        assert abs(r["est_customers"] - e[2]) <= max(1, 0.05 * e[2])
        assert abs(r["est_terminals"] - e[3]) <= max(1, 0.05 * e[3])


def _in_band(values, p, v):
    n = len(values)
    target = math.ceil(p * n)
    lo, hi = max(1, target - 0.001 * n), min(n, target + 0.001 * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(lo <= k <= hi for k in ranks) or (values[int(lo) - 1] <= v <= values[int(math.ceil(hi)) - 1])


def test_amount_quantiles(spark, sf001):
    con = duck(sf001)
    rows = con.sql(
        "SELECT tx_fraud, tx_amount FROM payments QUALIFY row_number() OVER (PARTITION BY transaction_id "
        "ORDER BY received_at) = 1 AND tx_datetime IS NOT NULL AND tx_amount IS NOT NULL AND tx_fraud IS NOT NULL"
    ).fetchall()
    by = {}
    for y, a in rows:
        by.setdefault(y, []).append(a)
    for r in rr.approx_amount_quantiles_by_label_job(spark, sf001).collect():
        vals = sorted(by[r["tx_fraud"]])
        assert r["n"] == len(vals)
        assert _in_band(vals, r["p"], r["value"])


def test_score_quantiles(spark, sf001):
    con = duck(sf001)
    rows = con.sql(
        "WITH su AS (SELECT * FROM score_log QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY scored_at) = 1) "
        "SELECT model_version, probability[2] FROM su WHERE probability IS NOT NULL AND len(probability) >= 2 "
        "AND CAST(probability[2] AS VARCHAR) NOT IN ('nan', '-nan')"
    ).fetchall()
    by = {}
    for v, s in rows:
        by.setdefault(v, []).append(s)
    out = sr.approx_score_quantiles_job(spark, sf001).collect()
    assert len(out) == 4 * len(by)
    for r in out:
        assert _in_band(sorted(by[r["model_version"]]), r["p"], r["value"])


def test_unique_terminals_estimate_is_exact(spark, sf001):
    est = {r[0]: r[1] for r in fj.approx_unique_terminals_24h_job(spark, sf001).collect()}
    exact = {r[0]: r[3] for r in duck(sf001).sql(fj.UNIQUE_TERMINALS_SQL).fetchall()}
    assert est == exact
