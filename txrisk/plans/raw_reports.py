"""Reports over the raw transaction feed and its profile tables.

Jobs take ``(spark, data_dir)`` and return a DataFrame. Unless a report says
otherwise, it counts each transaction once (first-received copy) and only
transactions with a known time. ``*_SQL`` constants state the same results in
DuckDB SQL for checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import reports
from txrisk.plans.features import TIMED_TRANSACTIONS_SQL
from txrisk.sources.payments import load_payments, timed_transactions
from txrisk.sources.scores import load_score_log
from txrisk.sources.tables import load


def _timed(spark: SparkSession, data_dir: str, columns) -> DataFrame:
    return timed_transactions(load_payments(spark, data_dir), columns)


def daily_fraud_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume, customers, spend, fraud count and fraud share."""
    tx = _timed(spark, data_dir, ["transaction_id", "tx_datetime", "customer_id", "tx_amount", "tx_fraud"])
    return reports.daily_fraud_summary(tx)


def hourly_fraud_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud share and volume by UTC hour of day."""
    tx = _timed(spark, data_dir, ["transaction_id", "tx_datetime", "tx_amount", "tx_fraud"])
    return reports.hourly_fraud_profile(tx)


def terminal_fraud_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per terminal volume, customers, fraud and registry category and country."""
    tx = _timed(spark, data_dir, ["transaction_id", "tx_datetime", "customer_id", "terminal_id", "tx_fraud"])
    return reports.terminal_fraud_summary(tx, load(spark, data_dir, "terminals"))


def customer_activity_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer activity: rows, days, terminals, spend, fraud and time range."""
    tx = _timed(
        spark, data_dir, ["transaction_id", "tx_datetime", "customer_id", "terminal_id", "tx_amount", "tx_fraud"]
    )
    return reports.customer_activity_summary(tx)


def late_arrival_report_job(spark: SparkSession, data_dir: str, bound_seconds: float = 3600.0) -> DataFrame:
    """Per day, transactions received later than ``bound_seconds`` after they happened."""
    tx = _timed(spark, data_dir, ["transaction_id", "tx_datetime", "received_at", "tx_fraud"])
    return reports.late_arrival_report(tx, bound_seconds)


def cardholder_spend_vs_profile_job(spark: SparkSession, data_dir: str, feed_days: float = 56.0) -> DataFrame:
    """Each cardholder's observed spend and frequency against their profile."""
    tx = _timed(spark, data_dir, ["transaction_id", "tx_datetime", "customer_id", "tx_amount"])
    return reports.cardholder_spend_vs_profile(tx, load(spark, data_dir, "cardholders"), feed_days)


def orphan_references_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dangling customer, terminal and transaction references."""
    return reports.orphan_references(
        load_payments(spark, data_dir),
        load(spark, data_dir, "cardholders"),
        load(spark, data_dir, "terminals"),
        load_score_log(spark, data_dir),
    )


def raw_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: nulls and suspect values, over every delivered row."""
    return reports.raw_quality_report(load_payments(spark, data_dir), load(spark, data_dir, "terminals"))


def approx_daily_distinct_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, exact rows and estimated distinct customers and terminals."""
    tx = _timed(spark, data_dir, ["transaction_id", "tx_datetime", "customer_id", "terminal_id"])
    return reports.approx_daily_distinct(tx)


def approx_amount_quantiles_by_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount quantiles of fraudulent and legitimate transactions."""
    tx = _timed(spark, data_dir, ["transaction_id", "tx_datetime", "tx_amount", "tx_fraud"]).where(
        F.col("tx_amount").isNotNull() & F.col("tx_fraud").isNotNull()
    )
    return reports.approx_quantiles(tx, "tx_fraud", "tx_amount")


DAILY_FRAUD_SUMMARY_SQL = f"""
WITH {TIMED_TRANSACTIONS_SQL}
SELECT CAST(tx_datetime AS DATE) AS tx_date, count(*) AS rows, count(DISTINCT customer_id) AS customers,
  coalesce(sum(tx_amount), 0.0) AS amount_sum, count(*) FILTER (WHERE tx_fraud = 1) AS fraud_rows,
  count(tx_fraud) AS labelled_rows,
  CASE WHEN count(tx_fraud) > 0 THEN (count(*) FILTER (WHERE tx_fraud = 1)) / count(tx_fraud) END AS fraud_share,
  coalesce(sum(tx_amount) FILTER (WHERE tx_fraud = 1), 0.0) AS fraud_amount
FROM t GROUP BY 1
"""

HOURLY_FRAUD_PROFILE_SQL = f"""
WITH {TIMED_TRANSACTIONS_SQL}
SELECT CAST(hour(tx_datetime) AS INTEGER) AS hour, count(*) AS rows, count(tx_fraud) AS labelled_rows,
  count(*) FILTER (WHERE tx_fraud = 1) AS fraud_rows,
  CASE WHEN count(tx_fraud) > 0 THEN (count(*) FILTER (WHERE tx_fraud = 1)) / count(tx_fraud) END AS fraud_share,
  avg(tx_amount) AS mean_amount
FROM t GROUP BY 1
"""

TERMINAL_FRAUD_SUMMARY_SQL = f"""
WITH {TIMED_TRANSACTIONS_SQL}
SELECT t.terminal_id, count(*) AS rows, count(DISTINCT customer_id) AS customers,
  count(*) FILTER (WHERE tx_fraud = 1) AS fraud_rows,
  CASE WHEN count(tx_fraud) > 0 THEN (count(*) FILTER (WHERE tx_fraud = 1)) / count(tx_fraud) END AS fraud_share,
  min(tx_datetime) AS first_tx, max(tx_datetime) AS last_tx,
  any_value(r.merchant_category) AS merchant_category, any_value(r.country) AS country
FROM t LEFT JOIN terminals r ON r.terminal_id = t.terminal_id
WHERE t.terminal_id IS NOT NULL GROUP BY t.terminal_id
"""

CUSTOMER_ACTIVITY_SUMMARY_SQL = f"""
WITH {TIMED_TRANSACTIONS_SQL}
SELECT customer_id, count(*) AS rows, count(DISTINCT CAST(tx_datetime AS DATE)) AS active_days,
  count(DISTINCT terminal_id) AS terminals, coalesce(sum(tx_amount), 0.0) AS amount_sum,
  max(tx_amount) AS max_amount, count(*) FILTER (WHERE tx_fraud = 1) AS fraud_rows,
  min(tx_datetime) AS first_tx, max(tx_datetime) AS last_tx
FROM t GROUP BY customer_id
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH {TIMED_TRANSACTIONS_SQL},
d AS (SELECT *, (epoch_us(received_at) - us) / 1e6 AS delay FROM t)
SELECT CAST(tx_datetime AS DATE) AS tx_date, count(*) AS rows,
  count(*) FILTER (WHERE delay > 3600) AS late_rows,
  (count(*) FILTER (WHERE delay > 3600)) / count(*) AS late_share,
  max(delay) AS max_delay_seconds,
  count(*) FILTER (WHERE delay > 3600 AND tx_fraud = 1) AS late_fraud_rows
FROM d GROUP BY 1
"""

CARDHOLDER_SPEND_VS_PROFILE_SQL = f"""
WITH {TIMED_TRANSACTIONS_SQL},
o AS (SELECT customer_id, count(*) AS n, avg(tx_amount) AS m FROM t GROUP BY customer_id)
SELECT c.customer_id, lower(regexp_replace(c.segment, '^\\s+|\\s+$', '', 'g')) AS segment, coalesce(o.n, 0) AS observed_rows,
  o.m AS observed_mean, coalesce(o.n, 0) / 56.0 AS observed_per_day, c.mean_amount AS profile_mean,
  CASE WHEN c.std_amount <> 0 AND o.m IS NOT NULL THEN (o.m - c.mean_amount) / c.std_amount END AS amount_z
FROM cardholders c LEFT JOIN o ON o.customer_id = c.customer_id
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'unknown_customer' AS kind, transaction_id AS source_id, customer_id AS ref_id
FROM payments WHERE customer_id NOT IN (SELECT customer_id FROM cardholders)
UNION ALL
SELECT 'unknown_terminal', transaction_id, terminal_id
FROM payments WHERE terminal_id IS NOT NULL AND terminal_id NOT IN (SELECT terminal_id FROM terminals)
UNION ALL
SELECT 'unknown_transaction', score_id, transaction_id
FROM score_log WHERE transaction_id NOT IN (SELECT transaction_id FROM payments)
"""

RAW_QUALITY_REPORT_SQL = """
WITH ids AS (SELECT transaction_id, count(*) AS n FROM payments GROUP BY transaction_id),
p AS (SELECT * FROM payments),
s AS (
  SELECT count(*) AS rows,
    count(*) FILTER (WHERE tx_amount <= 0) AS s_amount,
    count(*) FILTER (WHERE tx_fraud NOT IN (0, 1)) AS s_fraud,
    count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(tx_datetime)) / 1e6 > 3600) AS s_time,
    (SELECT coalesce(sum(n), 0) FROM ids WHERE n > 1) AS s_id,
    count(*) FILTER (WHERE terminal_id IS NOT NULL AND terminal_id NOT IN (SELECT terminal_id FROM terminals))
      AS s_term,
    count(*) FILTER (WHERE transaction_id IS NULL) AS n_transaction_id,
    count(*) FILTER (WHERE tx_datetime IS NULL) AS n_tx_datetime,
    count(*) FILTER (WHERE customer_id IS NULL) AS n_customer_id,
    count(*) FILTER (WHERE terminal_id IS NULL) AS n_terminal_id,
    count(*) FILTER (WHERE tx_amount IS NULL) AS n_tx_amount,
    count(*) FILTER (WHERE tx_time_seconds IS NULL) AS n_tx_time_seconds,
    count(*) FILTER (WHERE tx_time_days IS NULL) AS n_tx_time_days,
    count(*) FILTER (WHERE tx_fraud IS NULL) AS n_tx_fraud,
    count(*) FILTER (WHERE tx_fraud_scenario IS NULL) AS n_tx_fraud_scenario,
    count(*) FILTER (WHERE received_at IS NULL) AS n_received_at
  FROM p
)
SELECT 'transaction_id' AS column_name, rows, n_transaction_id AS null_count, s_id AS suspect_count FROM s
UNION ALL SELECT 'tx_datetime', rows, n_tx_datetime, s_time FROM s
UNION ALL SELECT 'customer_id', rows, n_customer_id, 0 FROM s
UNION ALL SELECT 'terminal_id', rows, n_terminal_id, s_term FROM s
UNION ALL SELECT 'tx_amount', rows, n_tx_amount, s_amount FROM s
UNION ALL SELECT 'tx_time_seconds', rows, n_tx_time_seconds, 0 FROM s
UNION ALL SELECT 'tx_time_days', rows, n_tx_time_days, 0 FROM s
UNION ALL SELECT 'tx_fraud', rows, n_tx_fraud, s_fraud FROM s
UNION ALL SELECT 'tx_fraud_scenario', rows, n_tx_fraud_scenario, 0 FROM s
UNION ALL SELECT 'received_at', rows, n_received_at, 0 FROM s
"""

DEDUPE_TRANSACTIONS_SQL = """
SELECT transaction_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_time_seconds, tx_time_days,
  tx_fraud, tx_fraud_scenario, received_at, copies, last_received_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) AS rn,
    count(*) OVER (PARTITION BY transaction_id) AS copies,
    max(received_at) OVER (PARTITION BY transaction_id) AS last_received_at
  FROM payments)
WHERE rn = 1
"""

# Exact distinct counts; the estimates must lie within the report's error bound of these.
DAILY_DISTINCT_CUSTOMERS_EXACT_SQL = f"""
WITH {TIMED_TRANSACTIONS_SQL}
SELECT CAST(tx_datetime AS DATE) AS tx_date, count(*) AS rows,
  count(DISTINCT customer_id) AS est_customers, count(DISTINCT terminal_id) AS est_terminals
FROM t GROUP BY 1
"""


def terminal_compromise_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily alert list of terminals whose trailing 28-day fraud share exceeds 20% (5+ labelled rows)."""
    tx = _timed(spark, data_dir, ["transaction_id", "tx_datetime", "terminal_id", "tx_fraud"])
    return reports.terminal_compromise_alerts(tx)


TERMINAL_COMPROMISE_ALERTS_SQL = f"""
WITH {TIMED_TRANSACTIONS_SQL},
d AS (SELECT terminal_id, CAST(tx_datetime AS DATE) AS tx_date, count(*) AS n, count(tx_fraud) AS l,
        count(*) FILTER (WHERE tx_fraud = 1) AS f
      FROM t WHERE terminal_id IS NOT NULL GROUP BY 1, 2),
w AS (SELECT terminal_id, tx_date,
        sum(n) OVER win AS rows_window, sum(l) OVER win AS labelled_window, sum(f) OVER win AS fraud_rows_window
      FROM d WINDOW win AS (PARTITION BY terminal_id ORDER BY tx_date
                            RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW))
SELECT terminal_id, tx_date, CAST(rows_window AS BIGINT) AS rows_window,
  CAST(labelled_window AS BIGINT) AS labelled_window, CAST(fraud_rows_window AS BIGINT) AS fraud_rows_window,
  CASE WHEN labelled_window > 0 THEN fraud_rows_window / labelled_window END AS fraud_share_window,
  labelled_window >= 5 AND coalesce(fraud_rows_window / nullif(labelled_window, 0) > 0.2, false) AS alert
FROM w
"""
