"""Monitoring jobs over the model score log.

Each score event counts once per ``score_id``; its fraud score is element 1
(zero-based) of the probability pair, and events without a usable score are
left out. Label-based reports join the first-received payment of the scored
transaction and keep 0/1 labels only. Reports are per ``model_version``.
``*_SQL`` constants state the same results in DuckDB SQL for checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.scores import DEFAULT_FPR_BUDGETS, fraud_score
from txrisk.functions.time import MICROS_PER_DAY, micros, utc_date
from txrisk.operators import metrics as m
from txrisk.operators.reports import approx_quantiles
from txrisk.plans.workspace import materialize
from txrisk.sources.payments import first_received, load_payments
from txrisk.sources.scores import load_labelled_scores, load_score_log, scored_rows

V = "model_version"
S = "fraud_score"


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_labelled_scores(spark, data_dir)


def _labelled_once(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Labelled scores written once, for jobs that read them in several branches."""
    return materialize(spark, _labelled(spark, data_dir), job, "labelled_scores")


def extract_fraud_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud probability of every logged score row (repeats kept)."""
    return load_score_log(spark, data_dir).select(
        "score_id", "transaction_id", V, fraud_score("probability").alias(S)
    )


def apply_threshold(labelled: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Each labelled score with ``prediction`` 1.0 where the score reaches ``threshold``."""
    return labelled.select(
        "score_id",
        V,
        S,
        "label",
        F.when(F.col(S) >= F.lit(float(threshold)), F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def apply_threshold_job(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Flag labelled scores at ``threshold``."""
    return apply_threshold(_labelled(spark, data_dir), threshold)


def confusion_counts_job(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """tp, fp, tn and fn per model version at ``threshold``."""
    return m.confusion_counts(_labelled(spark, data_dir), V, threshold, score=S)


def recall_by_label_job(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Unweighted fraud recall per model version at ``threshold``."""
    return m.with_rates(m.confusion_counts(_labelled(spark, data_dir), V, threshold, score=S)).select(V, "recall")


def false_positive_rate_job(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Unweighted false-positive rate per model version at ``threshold``."""
    return m.with_rates(m.confusion_counts(_labelled(spark, data_dir), V, threshold, score=S)).select(V, "fpr")


def pr_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact PR-AUC per model version."""
    return m.pr_auc(_labelled(spark, data_dir), V, score=S)


def pr_auc_binned_job(spark: SparkSession, data_dir: str, num_bins: int = 1000) -> DataFrame:
    """PR-AUC per model version from a curve down-sampled to about ``num_bins`` points."""
    return m.pr_auc_binned(_labelled_once(spark, data_dir, "pr_auc_binned"), V, score=S, num_bins=num_bins)


def precision_recall_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points per model version, one per distinct score."""
    return m.precision_recall_curve(_labelled(spark, data_dir), V, score=S)


def threshold_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, recall and fpr per model version at each grid threshold."""
    return m.threshold_sweep(_labelled(spark, data_dir), V, score=S).select(
        V, "threshold", "tp", "fp", "tn", "fn", "recall", "fpr"
    )


def select_threshold_job(spark: SparkSession, data_dir: str, max_fpr: float = 0.05) -> DataFrame:
    """Lowest grid threshold within the false-positive budget, per model version."""
    return m.select_threshold(m.threshold_sweep(_labelled(spark, data_dir), V, score=S), V, max_fpr)


def thresholds_for_fpr_budgets_job(spark: SparkSession, data_dir: str, budgets=DEFAULT_FPR_BUDGETS) -> DataFrame:
    """Lowest grid threshold per model version for each false-positive budget."""
    return m.thresholds_for_budgets(m.threshold_sweep(_labelled(spark, data_dir), V, score=S), V, budgets)


def evaluate_holdout(labelled: DataFrame, threshold: float = 0.5, days: int = 7) -> DataFrame:
    """Per model version: rows, recall, fpr and PR-AUC over its last ``days`` of transactions."""
    t = micros("tx_datetime")
    latest = labelled.groupBy(V).agg(F.max(t).alias("_latest"))
    holdout = labelled.join(latest, V, "inner").where(t >= F.col("_latest") - F.lit(days * MICROS_PER_DAY))
    counts = m.with_rates(m.confusion_counts(holdout, V, threshold, score=S))
    rows = counts.select(V, (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).alias("rows"), "recall", "fpr")
    return rows.join(m.pr_auc(holdout, V, score=S), V, "inner")


def evaluate_holdout_job(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Holdout recall, fpr and PR-AUC per model version at a frozen threshold."""
    return evaluate_holdout(_labelled_once(spark, data_dir, "evaluate_holdout"), threshold)


def compare_model_versions(labelled: DataFrame) -> DataFrame:
    """Per model version: volume, fraud rows, PR-AUC, recall and fpr at 0.5, mean score, time range."""
    base = labelled.groupBy(V).agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.count_if(F.col("label") == 1).cast("bigint").alias("fraud_rows"),
        F.avg(S).alias("mean_score"),
        F.min("scored_at").alias("first_scored_at"),
        F.max("scored_at").alias("last_scored_at"),
    )
    half = m.with_rates(m.confusion_counts(labelled, V, 0.5, score=S)).select(
        V, F.col("recall").alias("recall_at_half"), F.col("fpr").alias("fpr_at_half")
    )
    return (
        base.join(m.pr_auc(labelled, V, score=S), V, "inner")
        .join(half, V, "inner")
        .select(
            V,
            "scored_rows",
            "fraud_rows",
            "pr_auc",
            "recall_at_half",
            "fpr_at_half",
            "mean_score",
            "first_scored_at",
            "last_scored_at",
        )
    )


def compare_model_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side-by-side quality of the logged model versions."""
    return compare_model_versions(_labelled_once(spark, data_dir, "compare_model_versions"))


def score_calibration_job(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Observed fraud share against mean score in equal-width score bins, per model version."""
    return m.calibration_bins(_labelled(spark, data_dir), V, bins, score=S)


def score_drift_by_day(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per model version and UTC day: rows, mean score, share flagged and largest score."""
    return scores.groupBy(V, utc_date("scored_at").alias("score_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(S).alias("mean_score"),
        F.avg(F.when(F.col(S) >= F.lit(float(threshold)), F.lit(1.0)).otherwise(F.lit(0.0))).alias(
            "flagged_share"
        ),
        F.max(S).alias("max_score"),
    )


def score_drift_by_day_job(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Daily score level of each model version (labels play no part)."""
    return score_drift_by_day(scored_rows(load_score_log(spark, data_dir)), threshold)


def riskiest_scores(scores: DataFrame, k: int = 20) -> DataFrame:
    """Per model version and UTC day, the ``k`` highest scores and their ranks."""
    return m.top_k(
        scores.withColumn("score_date", utc_date("scored_at")),
        [V, "score_date"],
        [F.col(S).desc(), F.col("transaction_id").asc(), F.col("score_id").asc()],
        k,
    )


def top_risky_transactions(scores: DataFrame, payments: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-scored transactions of each model version and UTC day, with amount and customer.

    The ranking is written once, so that only payments it names are de-duplicated.
    """
    ranked = materialize(scores.sparkSession, riskiest_scores(scores, k), "top_risky_transactions", "ranked")
    named = payments.join(ranked.select("transaction_id"), "transaction_id", "left_semi")
    pay = first_received(named, ["transaction_id", "customer_id", "tx_amount"]).select(
        "transaction_id", "customer_id", "tx_amount"
    )
    return ranked.join(pay, "transaction_id", "left").select(
        V, "score_date", F.col("rank").cast("int").alias("rank"), "score_id", "transaction_id", S, "customer_id", "tx_amount"
    )


def top_risky_transactions_job(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Analyst review list: top ``k`` scores per model version and day."""
    return top_risky_transactions(scored_rows(load_score_log(spark, data_dir)), load_payments(spark, data_dir), k)


def approx_score_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fraud-score quantiles per model version."""
    q = approx_quantiles(scored_rows(load_score_log(spark, data_dir)), V, S)
    return q.select(V, "p", "value")


# In SQL: unique usable scores joined to first-received 0/1 labels.
LABELLED_SCORES_SQL = """
su AS (SELECT * FROM score_log QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY scored_at) = 1),
sc AS (SELECT *, probability[2] AS fraud_score FROM su
       WHERE probability IS NOT NULL AND len(probability) >= 2 AND probability[2] IS NOT NULL
         AND CAST(probability[2] AS VARCHAR) NOT IN ('nan', '-nan')),
pf AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) = 1),
ls AS (SELECT sc.score_id, sc.transaction_id, sc.model_version, sc.scored_at, sc.fraud_score,
              pf.tx_fraud AS label, pf.tx_datetime
       FROM sc JOIN pf USING (transaction_id) WHERE pf.tx_fraud IN (0, 1))
"""

EXTRACT_FRAUD_SCORE_SQL = """
SELECT score_id, transaction_id, model_version,
  CASE WHEN len(probability) >= 2 THEN probability[2] END AS fraud_score FROM score_log
"""

APPLY_THRESHOLD_SQL = f"""
WITH {LABELLED_SCORES_SQL}
SELECT score_id, model_version, fraud_score, label,
  CASE WHEN fraud_score >= 0.5 THEN 1.0 ELSE 0.0 END::DOUBLE AS prediction FROM ls
"""

CONFUSION_COUNTS_SQL = f"""
WITH {LABELLED_SCORES_SQL}
SELECT model_version,
  count(*) FILTER (WHERE fraud_score >= 0.5 AND label = 1) AS tp,
  count(*) FILTER (WHERE fraud_score >= 0.5 AND label = 0) AS fp,
  count(*) FILTER (WHERE fraud_score < 0.5 AND label = 0) AS tn,
  count(*) FILTER (WHERE fraud_score < 0.5 AND label = 1) AS fn
FROM ls GROUP BY 1
"""

RECALL_BY_LABEL_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL})
SELECT model_version, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c
"""

FALSE_POSITIVE_RATE_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL})
SELECT model_version, CASE WHEN fp + tn > 0 THEN fp / (fp + tn) END AS fpr FROM c
"""

PR_CURVE_SQL = """
pts AS (SELECT model_version, fraud_score, count(*) FILTER (WHERE label = 1) AS tp1,
               count(*) FILTER (WHERE label = 0) AS fp1 FROM ls GROUP BY 1, 2),
cum AS (SELECT *, sum(tp1) OVER w AS tp, sum(fp1) OVER w AS fp,
               sum(tp1) OVER (PARTITION BY model_version) AS pos
        FROM pts WINDOW w AS (PARTITION BY model_version ORDER BY fraud_score DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
pr AS (SELECT *, tp / (tp + fp) AS prec,
              lag(tp / (tp + fp)) OVER (PARTITION BY model_version ORDER BY fraud_score DESC) AS prev_prec
       FROM cum)
"""

PR_AUC_SQL = f"""
WITH {LABELLED_SCORES_SQL}, {PR_CURVE_SQL}
SELECT model_version,
  coalesce(sum(CASE WHEN pos > 0 THEN tp1 / pos * (prec + coalesce(prev_prec, prec)) / 2 END), 0.0) AS pr_auc
FROM pr GROUP BY 1
"""

PRECISION_RECALL_CURVE_SQL = f"""
WITH {LABELLED_SCORES_SQL}, {PR_CURVE_SQL}
SELECT model_version, fraud_score, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
  CASE WHEN pos > 0 THEN tp / pos END AS recall, tp / (tp + fp) AS precision
FROM pr
"""

GRID_SQL = "g AS (SELECT (10 + 5 * i) / 100.0 AS threshold FROM range(17) r(i))"

THRESHOLD_SWEEP_SQL = f"""
WITH {LABELLED_SCORES_SQL}, {GRID_SQL},
c AS (SELECT model_version, threshold,
        count(*) FILTER (WHERE fraud_score >= threshold AND label = 1) AS tp,
        count(*) FILTER (WHERE fraud_score >= threshold AND label = 0) AS fp,
        count(*) FILTER (WHERE fraud_score < threshold AND label = 0) AS tn,
        count(*) FILTER (WHERE fraud_score < threshold AND label = 1) AS fn
      FROM ls, g GROUP BY 1, 2)
SELECT model_version, threshold::DOUBLE AS threshold, tp, fp, tn, fn,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
  CASE WHEN fp + tn > 0 THEN fp / (fp + tn) END AS fpr
FROM c
"""

SELECT_THRESHOLD_SQL = f"""
WITH s AS ({THRESHOLD_SWEEP_SQL}),
ok AS (SELECT * FROM s WHERE tp + fn > 0 AND fp + tn > 0 AND fpr <= 0.05),
best AS (SELECT model_version, min(threshold) AS threshold FROM ok GROUP BY 1),
v AS (SELECT DISTINCT model_version FROM s)
SELECT v.model_version, best.threshold, ok.recall, ok.fpr
FROM v LEFT JOIN best USING (model_version)
LEFT JOIN ok ON ok.model_version = v.model_version AND ok.threshold = best.threshold
"""

THRESHOLDS_FOR_FPR_BUDGETS_SQL = f"""
WITH s AS ({THRESHOLD_SWEEP_SQL}),
bud AS (SELECT * FROM (VALUES (0.01), (0.02), (0.05), (0.10)) v(max_fpr)),
ok AS (SELECT s.*, bud.max_fpr FROM s, bud WHERE tp + fn > 0 AND fp + tn > 0 AND fpr <= bud.max_fpr),
best AS (SELECT model_version, max_fpr, min(threshold) AS threshold FROM ok GROUP BY 1, 2),
v AS (SELECT DISTINCT model_version, bud.max_fpr FROM s, bud)
SELECT v.model_version, v.max_fpr::DOUBLE AS max_fpr, best.threshold, ok.recall, ok.fpr
FROM v LEFT JOIN best USING (model_version, max_fpr)
LEFT JOIN ok ON ok.model_version = v.model_version AND ok.max_fpr = v.max_fpr AND ok.threshold = best.threshold
"""

EVALUATE_HOLDOUT_SQL = f"""
WITH {LABELLED_SCORES_SQL.replace("ls AS (", "all_ls AS (")},
ls AS (SELECT a.* FROM all_ls a JOIN (SELECT model_version, max(tx_datetime) AS mx FROM all_ls GROUP BY 1) m
       USING (model_version) WHERE a.tx_datetime >= m.mx - INTERVAL 7 DAY),
{PR_CURVE_SQL},
auc AS (SELECT model_version,
          coalesce(sum(CASE WHEN pos > 0 THEN tp1 / pos * (prec + coalesce(prev_prec, prec)) / 2 END), 0.0) AS pr_auc
        FROM pr GROUP BY 1),
c AS (SELECT model_version, count(*) AS rows,
        count(*) FILTER (WHERE fraud_score >= 0.5 AND label = 1) AS tp,
        count(*) FILTER (WHERE label = 1) AS p,
        count(*) FILTER (WHERE fraud_score >= 0.5 AND label = 0) AS fp,
        count(*) FILTER (WHERE label = 0) AS n
      FROM ls GROUP BY 1)
SELECT model_version, rows, CASE WHEN p > 0 THEN tp / p END AS recall, CASE WHEN n > 0 THEN fp / n END AS fpr, pr_auc
FROM c JOIN auc USING (model_version)
"""

COMPARE_MODEL_VERSIONS_SQL = f"""
WITH {LABELLED_SCORES_SQL}, {PR_CURVE_SQL},
auc AS (SELECT model_version,
          coalesce(sum(CASE WHEN pos > 0 THEN tp1 / pos * (prec + coalesce(prev_prec, prec)) / 2 END), 0.0) AS pr_auc
        FROM pr GROUP BY 1),
b AS (SELECT model_version, count(*) AS scored_rows, count(*) FILTER (WHERE label = 1) AS fraud_rows,
        count(*) FILTER (WHERE fraud_score >= 0.5 AND label = 1) AS tp,
        count(*) FILTER (WHERE fraud_score >= 0.5 AND label = 0) AS fp,
        count(*) FILTER (WHERE label = 0) AS neg,
        avg(fraud_score) AS mean_score, min(scored_at) AS first_scored_at, max(scored_at) AS last_scored_at
      FROM ls GROUP BY 1)
SELECT model_version, scored_rows, fraud_rows, pr_auc,
  CASE WHEN fraud_rows > 0 THEN tp / fraud_rows END AS recall_at_half,
  CASE WHEN neg > 0 THEN fp / neg END AS fpr_at_half, mean_score, first_scored_at, last_scored_at
FROM b JOIN auc USING (model_version)
"""

SCORE_CALIBRATION_SQL = f"""
WITH {LABELLED_SCORES_SQL}
SELECT model_version, CAST(least(floor(10 * fraud_score), 9) AS INTEGER) AS bin, count(*) AS rows,
  count(*) FILTER (WHERE label = 1) AS fraud_rows,
  (count(*) FILTER (WHERE label = 1)) / count(*) AS observed_rate, avg(fraud_score) AS mean_score
FROM ls GROUP BY 1, 2
"""

SCORE_DRIFT_BY_DAY_SQL = f"""
WITH {LABELLED_SCORES_SQL}
SELECT model_version, CAST(scored_at AS DATE) AS score_date, count(*) AS rows, avg(fraud_score) AS mean_score,
  avg(CASE WHEN fraud_score >= 0.5 THEN 1.0 ELSE 0.0 END)::DOUBLE AS flagged_share, max(fraud_score) AS max_score
FROM sc GROUP BY 1, 2
"""

TOP_RISKY_TRANSACTIONS_SQL = f"""
WITH {LABELLED_SCORES_SQL},
r AS (SELECT *, CAST(scored_at AS DATE) AS score_date,
        row_number() OVER (PARTITION BY model_version, CAST(scored_at AS DATE)
                           ORDER BY fraud_score DESC, transaction_id, score_id) AS rank FROM sc)
SELECT model_version, score_date, CAST(rank AS INTEGER) AS rank, score_id, r.transaction_id, fraud_score,
  pf.customer_id, pf.tx_amount
FROM r LEFT JOIN pf USING (transaction_id) WHERE rank <= 20
"""


def fraud_scenario_recall(scores: DataFrame, payments: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per model version and fraud scenario: fraud rows scored, rows flagged and recall at ``threshold``."""
    labels = (
        first_received(payments, ["transaction_id", "tx_fraud", "tx_fraud_scenario"])
        .where(F.col("tx_fraud") == 1)
        .select("transaction_id", "tx_fraud_scenario")
    )
    fraud = scored_rows(scores).select("score_id", "transaction_id", V, S).join(labels, "transaction_id", "inner")
    flagged = F.col(S) >= F.lit(float(threshold))
    return (
        fraud.groupBy(V, "tx_fraud_scenario")
        .agg(F.count(F.lit(1)).alias("fraud_rows"), F.count_if(flagged).cast("bigint").alias("flagged_rows"))
        .withColumn("recall", F.col("flagged_rows") / F.col("fraud_rows"))
    )


def fraud_scenario_recall_job(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Which kinds of fraud each model version catches at ``threshold``."""
    return fraud_scenario_recall(load_score_log(spark, data_dir), load_payments(spark, data_dir), threshold)


FRAUD_SCENARIO_RECALL_SQL = f"""
WITH {LABELLED_SCORES_SQL}
SELECT sc.model_version, pf.tx_fraud_scenario, count(*) AS fraud_rows,
  count(*) FILTER (WHERE sc.fraud_score >= 0.5) AS flagged_rows,
  (count(*) FILTER (WHERE sc.fraud_score >= 0.5)) / count(*) AS recall
FROM sc JOIN pf USING (transaction_id) WHERE pf.tx_fraud = 1
GROUP BY 1, 2
"""
