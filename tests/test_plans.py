"""Physical plans keep the properties the jobs are designed for."""

import re

import pytest

from txrisk.operators import splits as sp
from txrisk.plans import feature_table as ft
from txrisk.plans import features as fj
from txrisk.plans import raw_reports as rr
from txrisk.plans import score_reports as sr
from txrisk.sources.scores import load_score_log, scored_rows
from txrisk.sources.tables import table_path


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    fj.velocity_counts_job,
    fj.unique_terminals_job,
    fj.previous_transaction_job,
    fj.customer_daily_stats_job,
    rr.daily_fraud_summary_job,
    rr.raw_quality_report_job,
    sr.pr_auc_job,
    sr.threshold_sweep_job,
    ft.standardize_features_job,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("job", [fj.velocity_counts_job, fj.unique_terminals_job, fj.previous_transaction_job])
def test_no_window_over_a_whole_customer(spark, sf001, job):
    """Raw rows are windowed per (customer, time bucket); only bucket summaries per customer."""
    plan = plan_of(job(spark, sf001))
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[([^\]]*)\]", plan)
    assert windows
    for keys, order in windows:
        names = [k.split("#")[0].strip() for k in keys.split(",")]
        if names[:1] == ["customer_id"] and "_bucket" not in names:
            assert order.strip().startswith("_bucket"), (keys, order)


def test_split_filters_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = spark.read.parquet(table_path(sf001, "tx_features"))
    b = sp.split_bounds(df)
    plan = plan_of(sp.take_split(df, b, "validation").select("transaction_id"))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "GreaterThanOrEqual(tx_datetime" in scan and "LessThan(tx_datetime" in scan
    assert "ReadSchema: struct<transaction_id:bigint,tx_datetime:timestamp>" in scan


def test_top_k_limits_before_the_shuffle(spark, sf001):
    plan = plan_of(sr.riskiest_scores(scored_rows(load_score_log(spark, sf001))))
    assert plan.count("WindowGroupLimit") >= 2


def test_reports_prune_columns(spark, sf001):
    plan = plan_of(rr.hourly_fraud_profile_job(spark, sf001))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "customer_id" not in scan and "terminal_id" not in scan
