"""Feature jobs over the raw feed: per-transaction look-back features.

Each job reads ``payments`` from a data folder, keeps the first-received copy
of every transaction with a known time, and returns one row per transaction.
The ``*_SQL`` constants state the same results in plain SQL (DuckDB dialect,
microsecond timestamps, UTC), for checking the jobs against an independent
engine.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.time import MICROS_PER_MINUTE, cyclical_hour, time_offsets
from txrisk.operators import windows
from txrisk.plans.workspace import materialize, run_dir, tasks_for
from txrisk.schema import FEATURE_TABLE_COLUMNS
from txrisk.sources.payments import load_payments, timed_transactions

# Start of the raw feed; transaction offsets count from here.
FEED_ORIGIN = datetime(2026, 3, 2, tzinfo=timezone.utc)

# Start of the training feature table; rows for a model trained on it count from here.
TRAINING_ORIGIN = datetime(2026, 1, 5, tzinfo=timezone.utc)

WINDOW_INPUT = ["transaction_id", "customer_id", "terminal_id", "tx_datetime", "tx_amount"]


def _timed(spark: SparkSession, data_dir: str, columns=WINDOW_INPUT) -> DataFrame:
    return timed_transactions(load_payments(spark, data_dir), columns)


def _timed_once(spark: SparkSession, data_dir: str, job: str, columns=WINDOW_INPUT) -> DataFrame:
    """First-received timed transactions, written once for a job that reads them in several branches."""
    return materialize(spark, _timed(spark, data_dir, columns), job, "transactions")


def time_offsets_job(spark: SparkSession, data_dir: str, origin: datetime = FEED_ORIGIN) -> DataFrame:
    """Whole seconds and days of each transaction since ``origin``."""
    seconds, days = time_offsets("tx_datetime", origin)
    return _timed(spark, data_dir, ["transaction_id", "tx_datetime"]).select(
        "transaction_id", seconds.alias("tx_time_seconds"), days.alias("tx_time_days")
    )


def cyclical_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of day of each transaction as a point on the unit circle."""
    sin_h, cos_h = cyclical_hour("tx_datetime")
    return _timed(spark, data_dir, ["transaction_id", "tx_datetime"]).select(
        "transaction_id", sin_h.alias("hour_sin"), cos_h.alias("hour_cos")
    )


def customer_daily_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer spend, count and mean amount so far in the transaction's UTC day."""
    return windows.daily_stats(_timed(spark, data_dir))


def rolling_24h_customer_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer spend, count and mean amount over the last 24 hours."""
    return windows.rolling_24h_stats(_timed(spark, data_dir))


def velocity_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer transaction counts over the last 5 minutes and hour."""
    return windows.velocity_counts(_timed(spark, data_dir))


def velocity_amounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer spend over the last 5 minutes and hour."""
    return windows.velocity_amounts(_timed(spark, data_dir))


def unique_terminals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct terminals of the customer over 5 minutes, 1 hour and 24 hours."""
    return windows.unique_terminals(_timed(spark, data_dir))


def approx_unique_terminals_24h_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct terminals of the customer over 24 hours, for busy customers too.

    The presence-interval method is already linear in the number of rows, so
    the "estimate" is the exact count; it meets any error bound.
    """
    return windows.unique_terminals(_timed(spark, data_dir)).select(
        "transaction_id", F.col("customer_unique_terminals_24h").alias("est_unique_terminals")
    )


def terminal_diversity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct terminals per transaction of the customer over 5 minutes and an hour."""
    return windows.terminal_diversity(_timed(spark, data_dir))


def previous_transaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the customer had an earlier transaction and the seconds since it."""
    return windows.previous_transaction(_timed_once(spark, data_dir, "previous_transaction"))


def burst_transactions(tx: DataFrame, window_micros: int = 5 * MICROS_PER_MINUTE) -> DataFrame:
    """Transactions that share their customer's look-back window with another row."""
    return (
        windows.window_burst(tx, window_micros)
        .where(F.col("frame_rows") > 1)
        .select(
            "transaction_id",
            "customer_id",
            "tx_datetime",
            "frame_rows",
            "frame_terminals",
            "frame_amount",
            "tx_fraud",
        )
    )


def burst_transactions_job(spark: SparkSession, data_dir: str, window_minutes: int = 5) -> DataFrame:
    """Card-testing pattern: rows not alone in their customer's last ``window_minutes``."""
    tx = _timed(spark, data_dir, WINDOW_INPUT + ["tx_fraud"])
    return burst_transactions(tx, window_minutes * MICROS_PER_MINUTE)


def build_feature_table(
    payments: DataFrame, origin: datetime = FEED_ORIGIN, transactions: DataFrame | None = None
) -> DataFrame:
    """The retraining job's feature table from the raw feed, in its column order.

    ``transactions`` may supply the first-received timed rows already written
    (for example by ``materialize``), so the de-duplication runs once.
    """
    if transactions is None:
        return windows.build_features(timed_transactions(payments, WINDOW_INPUT + ["tx_fraud"]), origin).select(*FEATURE_TABLE_COLUMNS)
    return windows.build_features(transactions, origin, tasks=tasks_for(transactions)).select(*FEATURE_TABLE_COLUMNS)


def write_feature_table(features: DataFrame, path: str) -> None:
    """Write the feature table as Parquet, replacing an earlier attempt at ``path``."""
    features.write.mode("overwrite").parquet(path)


def build_feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from ``payments``, write it as Parquet and read it back."""
    path = f"{run_dir(spark, 'build_feature_table')}/tx_features.parquet"
    tx = _timed_once(spark, data_dir, "build_feature_table", WINDOW_INPUT + ["tx_fraud"])
    write_feature_table(build_feature_table(None, transactions=tx), path)
    return spark.read.parquet(path)


# In SQL: first-received copy of each transaction with a known time.
TIMED_TRANSACTIONS_SQL = """
timed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) AS rn
    FROM payments)
  WHERE rn = 1 AND tx_datetime IS NOT NULL
),
t AS (SELECT *, epoch_us(tx_datetime) AS us FROM timed)
"""

TIME_OFFSETS_SQL = f"""
WITH {TIMED_TRANSACTIONS_SQL}
SELECT transaction_id,
  CAST(floor((us - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 1e6) AS BIGINT) AS tx_time_seconds,
  CAST(floor(floor((us - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 1e6) / 86400) AS BIGINT) AS tx_time_days
FROM t
"""

CYCLICAL_HOUR_SQL = f"""
WITH {TIMED_TRANSACTIONS_SQL}
SELECT transaction_id,
  sin(2 * pi() * hour(tx_datetime) / 24) AS hour_sin,
  cos(2 * pi() * hour(tx_datetime) / 24) AS hour_cos
FROM t
"""

CUSTOMER_DAILY_STATS_SQL = f"""
WITH {TIMED_TRANSACTIONS_SQL}
SELECT transaction_id,
  coalesce(sum(tx_amount) OVER w, 0.0) AS customer_amount_sum_today,
  count(*) OVER w AS customer_tx_count_today,
  avg(tx_amount) OVER w AS customer_avg_amount_today
FROM t
WINDOW w AS (PARTITION BY customer_id, CAST(tx_datetime AS DATE) ORDER BY us
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

ROLLING_24H_CUSTOMER_STATS_SQL = f"""
WITH {TIMED_TRANSACTIONS_SQL}
SELECT transaction_id,
  coalesce(sum(tx_amount) OVER w, 0.0) AS customer_amount_sum_24h,
  count(*) OVER w AS customer_tx_count_24h,
  avg(tx_amount) OVER w AS customer_avg_amount_24h
FROM t
WINDOW w AS (PARTITION BY customer_id ORDER BY us RANGE BETWEEN 86400000000 PRECEDING AND CURRENT ROW)
"""

VELOCITY_COUNTS_SQL = f"""
WITH {TIMED_TRANSACTIONS_SQL}
SELECT transaction_id,
  count(*) OVER (PARTITION BY customer_id ORDER BY us RANGE BETWEEN 300000000 PRECEDING AND CURRENT ROW)
    AS customer_tx_count_5m,
  count(*) OVER (PARTITION BY customer_id ORDER BY us RANGE BETWEEN 3600000000 PRECEDING AND CURRENT ROW)
    AS customer_tx_count_1h
FROM t
"""

VELOCITY_AMOUNTS_SQL = f"""
WITH {TIMED_TRANSACTIONS_SQL}
SELECT transaction_id,
  coalesce(sum(CAST(tx_amount AS DECIMAL(18,2))) OVER (PARTITION BY customer_id ORDER BY us
    RANGE BETWEEN 300000000 PRECEDING AND CURRENT ROW), 0)::DOUBLE AS customer_amount_sum_5m,
  coalesce(sum(CAST(tx_amount AS DECIMAL(18,2))) OVER (PARTITION BY customer_id ORDER BY us
    RANGE BETWEEN 3600000000 PRECEDING AND CURRENT ROW), 0)::DOUBLE AS customer_amount_sum_1h
FROM t
"""

UNIQUE_TERMINALS_SQL = f"""
WITH {TIMED_TRANSACTIONS_SQL}
SELECT transaction_id,
  count(DISTINCT terminal_id) OVER (PARTITION BY customer_id ORDER BY us
    RANGE BETWEEN 300000000 PRECEDING AND CURRENT ROW) AS customer_unique_terminals_5m,
  count(DISTINCT terminal_id) OVER (PARTITION BY customer_id ORDER BY us
    RANGE BETWEEN 3600000000 PRECEDING AND CURRENT ROW) AS customer_unique_terminals_1h,
  count(DISTINCT terminal_id) OVER (PARTITION BY customer_id ORDER BY us
    RANGE BETWEEN 86400000000 PRECEDING AND CURRENT ROW) AS customer_unique_terminals_24h
FROM t
"""

TERMINAL_DIVERSITY_SQL = f"""
WITH {TIMED_TRANSACTIONS_SQL}
SELECT transaction_id,
  count(DISTINCT terminal_id) OVER w5 / count(*) OVER w5 AS customer_terminal_diversity_5m,
  count(DISTINCT terminal_id) OVER w1 / count(*) OVER w1 AS customer_terminal_diversity_1h
FROM t
WINDOW w5 AS (PARTITION BY customer_id ORDER BY us RANGE BETWEEN 300000000 PRECEDING AND CURRENT ROW),
       w1 AS (PARTITION BY customer_id ORDER BY us RANGE BETWEEN 3600000000 PRECEDING AND CURRENT ROW)
"""

PREVIOUS_TRANSACTION_SQL = f"""
WITH {TIMED_TRANSACTIONS_SQL}
SELECT transaction_id,
  CAST(CASE WHEN lag(us) OVER w IS NULL THEN 0 ELSE 1 END AS INTEGER) AS customer_has_prev_tx,
  coalesce((us - lag(us) OVER w) / 1e6, 0.0) AS customer_seconds_since_prev_tx
FROM t
WINDOW w AS (PARTITION BY customer_id ORDER BY us, transaction_id)
"""

BURST_TRANSACTIONS_SQL = f"""
WITH {TIMED_TRANSACTIONS_SQL},
f AS (
  SELECT transaction_id, customer_id, tx_datetime, tx_fraud,
    count(*) OVER w AS frame_rows,
    count(DISTINCT terminal_id) OVER w AS frame_terminals,
    coalesce(sum(CAST(tx_amount AS DECIMAL(18,2))) OVER w, 0)::DOUBLE AS frame_amount
  FROM t
  WINDOW w AS (PARTITION BY customer_id ORDER BY us RANGE BETWEEN 300000000 PRECEDING AND CURRENT ROW)
)
SELECT transaction_id, customer_id, tx_datetime, frame_rows, frame_terminals, frame_amount, tx_fraud
FROM f WHERE frame_rows > 1
"""

BUILD_FEATURE_TABLE_SQL = f"""
WITH {TIMED_TRANSACTIONS_SQL},
f AS (
  SELECT transaction_id, tx_datetime, customer_id, terminal_id, tx_fraud, tx_amount,
    CAST(floor((us - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 1e6) AS BIGINT) AS tx_time_seconds,
    CAST(floor(floor((us - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 1e6) / 86400) AS BIGINT)
      AS tx_time_days,
    coalesce(sum(tx_amount) OVER wd, 0.0) AS customer_amount_sum_today,
    count(*) OVER wd AS customer_tx_count_today,
    avg(tx_amount) OVER wd AS customer_avg_amount_today,
    count(*) OVER w5 AS customer_tx_count_5m,
    count(*) OVER w1 AS customer_tx_count_1h,
    coalesce(sum(CAST(tx_amount AS DECIMAL(18,2))) OVER w5, 0)::DOUBLE AS customer_amount_sum_5m,
    coalesce(sum(CAST(tx_amount AS DECIMAL(18,2))) OVER w1, 0)::DOUBLE AS customer_amount_sum_1h,
    count(DISTINCT terminal_id) OVER w5 AS customer_unique_terminals_5m,
    count(DISTINCT terminal_id) OVER w1 AS customer_unique_terminals_1h,
    count(DISTINCT terminal_id) OVER w24 AS customer_unique_terminals_24h,
    count(DISTINCT terminal_id) OVER w5 / count(*) OVER w5 AS customer_terminal_diversity_5m,
    count(DISTINCT terminal_id) OVER w1 / count(*) OVER w1 AS customer_terminal_diversity_1h,
    CAST(CASE WHEN lag(us) OVER wp IS NULL THEN 0 ELSE 1 END AS INTEGER) AS customer_has_prev_tx,
    coalesce((us - lag(us) OVER wp) / 1e6, 0.0) AS customer_seconds_since_prev_tx,
    sin(2 * pi() * hour(tx_datetime) / 24) AS hour_sin,
    cos(2 * pi() * hour(tx_datetime) / 24) AS hour_cos
  FROM t
  WINDOW wd AS (PARTITION BY customer_id, CAST(tx_datetime AS DATE) ORDER BY us
                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w5 AS (PARTITION BY customer_id ORDER BY us RANGE BETWEEN 300000000 PRECEDING AND CURRENT ROW),
         w1 AS (PARTITION BY customer_id ORDER BY us RANGE BETWEEN 3600000000 PRECEDING AND CURRENT ROW),
         w24 AS (PARTITION BY customer_id ORDER BY us RANGE BETWEEN 86400000000 PRECEDING AND CURRENT ROW),
         wp AS (PARTITION BY customer_id ORDER BY us, transaction_id)
)
SELECT * FROM f
"""


def terminal_novelty_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction: first use of the terminal by its customer, and seconds since the previous use."""
    return windows.terminal_novelty(_timed_once(spark, data_dir, "terminal_novelty"))


TERMINAL_NOVELTY_SQL = f"""
WITH {TIMED_TRANSACTIONS_SQL},
n AS (SELECT transaction_id,
        CAST(CASE WHEN lag(us) OVER w IS NULL THEN 1 ELSE 0 END AS INTEGER) AS first_use_of_terminal,
        (us - lag(us) OVER w) / 1e6 AS seconds_since_terminal_use
      FROM t WHERE terminal_id IS NOT NULL
      WINDOW w AS (PARTITION BY customer_id, terminal_id ORDER BY us, transaction_id))
SELECT t.transaction_id, t.customer_id, t.terminal_id, n.first_use_of_terminal, n.seconds_since_terminal_use
FROM t LEFT JOIN n USING (transaction_id)
"""
