"""Streaming jobs over a data folder: each runs its stream over the files present, then returns its table.

With ``out``, a job keeps its table and checkpoint in that folder, and a later
run goes on with the files that are new. Otherwise it starts in a fresh folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk.plans.training import retrain
from txrisk.plans.workspace import materialize, run_dir
from txrisk.sources.payments import load_payments
from txrisk.sources.scores import transaction_labels
from txrisk.sources.tables import table_path
from txrisk.streaming import jobs, live
from txrisk.plans.feature_table import scan_feature_table


def _arriving(data_dir: str, table: str) -> str:
    """A pattern that only the table matches: file streams take a single file by pattern alone, and a folder too."""
    return f"{data_dir}/{table}[.]parquet"


def stream_ingest_transactions_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "stream_ingest_transactions")
    return jobs.stream_ingest_transactions(
        spark, _arriving(data_dir, "payments"), f"{out}/table", f"{out}/checkpoint"
    )


def stream_hourly_volume_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "stream_hourly_volume")
    return jobs.stream_hourly_volume(
        spark, _arriving(data_dir, "payments"), f"{out}/state", f"{out}/checkpoint"
    ).select("window_start", "rows", "amount_sum", "fraud_rows", "late_dropped")


def stream_policy_monitor_job(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    out = run_dir(spark, "stream_policy_monitor")
    # Labels are written once as a two-column table: every micro-batch joins its
    # few scores against that table instead of de-duplicating the feed again.
    labels = materialize(
        spark,
        transaction_labels(load_payments(spark, data_dir)).select("transaction_id", "label"),
        "stream_policy_monitor",
        "labels",
    )
    return jobs.stream_policy_monitor(
        spark, _arriving(data_dir, "score_log"), labels, f"{out}/state", f"{out}/checkpoint", threshold
    )


def stream_velocity_features_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "stream_velocity_features")
    return live.stream_velocity_features(
        spark, _arriving(data_dir, "payments"), f"{out}/state", f"{out}/checkpoint"
    )


def stream_score_and_flag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bundle on the feature table, then score the raw transaction stream with it."""
    out = run_dir(spark, "stream_score_and_flag")
    path = table_path(data_dir, "tx_features")
    retrain(spark, scan_feature_table(spark, path), path, f"{out}/bundle", None)
    return live.stream_score_and_flag(
        spark, _arriving(data_dir, "payments"), f"{out}/bundle", f"{out}/state", f"{out}/checkpoint"
    )


STREAM_HOURLY_VOLUME_SQL = """
WITH pf AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) = 1),
w AS (SELECT *, time_bucket(INTERVAL 1 HOUR, tx_datetime) AS window_start FROM pf WHERE tx_datetime IS NOT NULL),
f AS (SELECT *, received_at < window_start + INTERVAL 3 HOUR AS on_time FROM w)
SELECT window_start, count(*) FILTER (WHERE on_time) AS rows,
  coalesce(sum(tx_amount) FILTER (WHERE on_time), 0.0) AS amount_sum,
  count(*) FILTER (WHERE on_time AND tx_fraud = 1) AS fraud_rows,
  count(*) FILTER (WHERE NOT on_time) AS late_dropped
FROM f GROUP BY 1 HAVING count(*) FILTER (WHERE on_time) > 0
"""

STREAM_POLICY_MONITOR_SQL = """
WITH su AS (SELECT * FROM score_log QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY scored_at) = 1),
sc AS (SELECT *, probability[2] AS fraud_score FROM su
       WHERE probability IS NOT NULL AND len(probability) >= 2 AND probability[2] IS NOT NULL
         AND CAST(probability[2] AS VARCHAR) NOT IN ('nan', '-nan')),
pf AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) = 1),
ls AS (SELECT sc.*, pf.tx_fraud AS label FROM sc JOIN pf USING (transaction_id) WHERE pf.tx_fraud IN (0, 1)),
c AS (SELECT model_version, CAST(scored_at AS DATE) AS score_date,
        count(*) FILTER (WHERE fraud_score >= 0.5 AND label = 1) AS tp,
        count(*) FILTER (WHERE fraud_score >= 0.5 AND label = 0) AS fp,
        count(*) FILTER (WHERE fraud_score < 0.5 AND label = 0) AS tn,
        count(*) FILTER (WHERE fraud_score < 0.5 AND label = 1) AS fn
      FROM ls GROUP BY 1, 2)
SELECT *, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
  CASE WHEN fp + tn > 0 THEN fp / (fp + tn) END AS fpr FROM c
"""

STREAM_INGEST_TRANSACTIONS_SQL = """
SELECT transaction_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_time_seconds, tx_time_days,
  tx_fraud, tx_fraud_scenario, received_at
FROM payments QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) = 1
"""
