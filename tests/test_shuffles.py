"""How often the look-back jobs send their rows over the network."""

import pytest

from txrisk.plans import features as fj
from txrisk.plans.workspace import tasks_for
from txrisk.sources.payments import dedupe_transactions_job, load_payments
from txrisk.sources.tables import table_path


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_features_take_one_shuffle_of_the_rows(spark, sf0001):
    """The others move one row for each customer and week, for the time since the previous transaction."""
    stored = load_payments(spark, sf0001).dropDuplicates(["transaction_id"]).where("tx_datetime is not null").localCheckpoint()
    assert shuffles(fj.build_feature_table(None, transactions=stored)) <= 4


# By transaction for its first copy, and by customer and week.
ONE_LOOK_BACK = [
    fj.approx_unique_terminals_24h_job,
    fj.unique_terminals_job,
    fj.burst_transactions_job,
    fj.terminal_diversity_job,
]


@pytest.mark.parametrize("job", ONE_LOOK_BACK, ids=[j.__name__ for j in ONE_LOOK_BACK])
def test_window_jobs_take_two_shuffles(spark, sf0001, job):
    assert shuffles(job(spark, sf0001)) == 2


def test_copies_are_combined_after_the_shuffle(spark, sf0001):
    """So that no task has to keep all transactions of a file in memory."""
    plan = dedupe_transactions_job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange ") :]


def test_timelines_of_a_large_table_get_enough_tasks(spark, sf0001, monkeypatch):
    """Small partitions stay apart, as their rows need much more memory than room in files."""
    stored = spark.read.parquet(table_path(sf0001, "payments"))
    assert tasks_for(stored) is None and tasks_for(stored, rows_each=100) == 1 + stored.count() // 100
    monkeypatch.setattr(fj, "tasks_for", lambda stored: 37)
    tx = stored.where("tx_datetime is not null").dropDuplicates(["transaction_id"])
    plan = fj.build_feature_table(None, transactions=tx)._jdf.queryExecution().executedPlan().toString()
    assert "37), REPARTITION_BY_NUM" in plan
