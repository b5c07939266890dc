"""Patterns across many transactions: where cards were compromised, and how stolen ones are tested.

Both jobs count each transaction once, by its first received copy, and need its time.
The ``*_SQL`` constants state the same results in plain SQL (DuckDB dialect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.time import MICROS_PER_DAY, MICROS_PER_MINUTE, micros
from txrisk.operators.timeline import Nearest, previous_and_next, with_each_nearest
from txrisk.plans.features import TIMED_TRANSACTIONS_SQL, WINDOW_INPUT
from txrisk.plans.workspace import materialize
from txrisk.sources.payments import load_payments, timed_transactions

BLAME_ROUNDS = 10


def common_point_of_compromise(spark: SparkSession, tx: DataFrame, rounds: int = BLAME_ROUNDS) -> DataFrame:
    """Terminals that best explain which customers became fraud victims.

    A victim's suspects are the terminals it used up to its first fraud. Each victim
    spreads one unit of blame over its suspects, at first evenly. In every round it
    spreads the unit anew, in proportion to each suspect's blame so far by user. So
    blame gathers at terminals that many victims, but few others, have in common.
    Returns terminal_id, users, victims (who suspect it) and blame.
    """
    tx = tx.select("customer_id", "terminal_id", "tx_datetime", "tx_fraud")
    first_fraud = tx.where("tx_fraud = 1").groupBy("customer_id").agg(F.min("tx_datetime").alias("fraud_at"))
    used = tx.where("terminal_id is not null").groupBy("customer_id", "terminal_id").agg(F.min("tx_datetime").alias("used_at"))
    used = materialize(spark, used, "common_point_of_compromise", "used")
    links = used.join(first_fraud, "customer_id").where("used_at <= fraud_at").select("customer_id", "terminal_id")
    links = materialize(spark, links, "common_point_of_compromise", "links")
    victims = links.groupBy("terminal_id").agg(F.count("*").alias("victims"))
    terminals = used.groupBy("terminal_id").agg(F.count("*").alias("users")).join(victims, "terminal_id")
    terminals = materialize(spark, terminals, "common_point_of_compromise", "terminals")

    weights = terminals.select("terminal_id", F.lit(1.0).alias("weight"))
    for _ in range(rounds + 1):
        weighted = links.join(weights, "terminal_id")
        of_victim = weighted.groupBy("customer_id").agg(F.sum("weight").alias("all_weights"))
        shares = weighted.join(of_victim, "customer_id").groupBy("terminal_id").agg(F.sum(F.col("weight") / F.col("all_weights")).alias("blame"))
        blame = materialize(spark, terminals.join(shares, "terminal_id"), "common_point_of_compromise", "blame")
        weights = blame.select("terminal_id", (F.col("blame") / F.col("users")).alias("weight"))
    return blame.select("terminal_id", "users", "victims", "blame")


def common_point_of_compromise_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspected terminals of all fraud victims, with the blame each gathers."""
    return common_point_of_compromise(spark, timed_transactions(load_payments(spark, data_dir), [*WINDOW_INPUT, "tx_fraud"]))


def card_testing_runs(
    spark: SparkSession,
    tx: DataFrame,
    small_below: float = 10.0,
    gap_minutes: int = 5,
    least_payments: int = 3,
    follow_hours: int = 24,
) -> DataFrame:
    """Runs of small payments in quick succession, each with the customer's next larger payment.

    A run is a longest stretch of payments below ``small_below``, each at most
    ``gap_minutes`` after the one before, that counts at least ``least_payments``. The larger
    payment is left null if it came more than ``follow_hours`` after the run. Payments
    without a usable amount don't interrupt a run.
    """
    amount = F.col("tx_amount")
    rows = tx.where(amount.isNotNull() & ~F.isnan(amount) & (amount >= 0)).select(
        "transaction_id", "customer_id", "terminal_id", "tx_amount", micros("tx_datetime").alias("at"), (amount < small_below).alias("small")
    )
    rows = materialize(spark, rows, "card_testing_runs", "rows")
    order = {"key": ["customer_id"], "ts": "at", "tie": ["transaction_id"]}
    rows = previous_and_next(rows, **order, carry=["small"], want_next=False)
    goes_on = F.col("prev.small") & (F.col("at") - F.col("prev.at") <= gap_minutes * MICROS_PER_MINUTE)
    rows = rows.withColumn("starts", F.col("small") & ~F.coalesce(goes_on, F.lit(False))).drop("prev")
    rows = materialize(spark, rows, "card_testing_runs", "starts")
    rows = with_each_nearest(rows, **order, wanted={"start": Nearest("starts"), "larger": Nearest("not small", ["tx_amount"], later=True)})

    runs = rows.where("small").groupBy("customer_id", "start").agg(
        F.max("at").alias("end"),
        F.count("*").alias("payments"),
        F.count_distinct("terminal_id").alias("terminals"),
        (F.sum(F.round(amount * 100).cast("bigint")) / 100.0).alias("amount_sum"),
        F.min("larger").alias("larger"),
    )
    soon = F.col("larger.at") - F.col("end") <= follow_hours * (MICROS_PER_DAY // 24)
    return runs.where(F.col("payments") >= least_payments).select(
        F.col("start.transaction_id").alias("first_transaction_id"),
        "customer_id",
        F.timestamp_micros("start.at").alias("started_at"),
        F.timestamp_micros("end").alias("ended_at"),
        "payments",
        "terminals",
        "amount_sum",
        F.when(soon, F.col("larger.transaction_id")).alias("next_transaction_id"),
        F.when(soon, F.col("larger.tx_amount")).alias("next_amount"),
    )


def card_testing_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card-testing runs in the raw feed."""
    return card_testing_runs(spark, timed_transactions(load_payments(spark, data_dir), WINDOW_INPUT))


def _blame_round_sql(number: int) -> str:
    return f"""b{number} AS (
  SELECT terminal_id, sum(weight / all_weights) AS blame FROM (
    SELECT terminal_id, blame / users AS weight, sum(blame / users) OVER (PARTITION BY customer_id) AS all_weights
    FROM links JOIN b{number - 1} USING (terminal_id) JOIN users USING (terminal_id))
  GROUP BY 1)"""


COMMON_POINT_OF_COMPROMISE_SQL = f"""
WITH {TIMED_TRANSACTIONS_SQL},
fraud AS (SELECT customer_id, min(us) AS fraud_us FROM t WHERE tx_fraud = 1 GROUP BY 1),
links AS MATERIALIZED (SELECT DISTINCT customer_id, terminal_id FROM t JOIN fraud USING (customer_id)
          WHERE terminal_id IS NOT NULL AND us <= fraud_us),
users AS MATERIALIZED (SELECT terminal_id, count(DISTINCT customer_id) AS users FROM t GROUP BY 1),
b0 AS (SELECT terminal_id, sum(1 / suspects) AS blame
       FROM links JOIN (SELECT customer_id, count(*) AS suspects FROM links GROUP BY 1) USING (customer_id) GROUP BY 1),
{", ".join(_blame_round_sql(number) for number in range(1, BLAME_ROUNDS + 1))}
SELECT terminal_id, users, victims, blame
FROM b{BLAME_ROUNDS} JOIN users USING (terminal_id) JOIN (SELECT terminal_id, count(*) AS victims FROM links GROUP BY 1) USING (terminal_id)
"""

CARD_TESTING_RUNS_SQL = f"""
WITH {TIMED_TRANSACTIONS_SQL},
r AS (SELECT *, tx_amount < 10 AS small, row_number() OVER w AS place,
        coalesce(lag(tx_amount) OVER w < 10 AND us - lag(us) OVER w <= 300000000, false) AS goes_on
      FROM t WHERE tx_amount >= 0 AND CAST(tx_amount AS VARCHAR) <> 'nan'
      WINDOW w AS (PARTITION BY customer_id ORDER BY us, transaction_id)),
g AS (SELECT *, sum(CASE WHEN small AND goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY customer_id ORDER BY place) AS run,
        min(CASE WHEN NOT small THEN place END) OVER (PARTITION BY customer_id ORDER BY place
          ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS larger
      FROM r),
runs AS (SELECT customer_id, first(transaction_id ORDER BY place) AS first_transaction_id, min(tx_datetime) AS started_at,
           max(tx_datetime) AS ended_at, max(us) AS end_us, count(*) AS payments, count(DISTINCT terminal_id) AS terminals,
           sum(CAST(tx_amount AS DECIMAL(18,2)))::DOUBLE AS amount_sum, min(larger) AS larger
         FROM g WHERE small GROUP BY customer_id, run HAVING count(*) >= 3)
SELECT first_transaction_id, runs.customer_id, started_at, ended_at, payments, terminals, amount_sum,
  g.transaction_id AS next_transaction_id, g.tx_amount AS next_amount
FROM runs LEFT JOIN g ON g.customer_id = runs.customer_id AND g.place = runs.larger AND g.us - end_us <= 86400000000
"""
