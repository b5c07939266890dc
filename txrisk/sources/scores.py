"""The model score log and its join to transaction labels.

Score events may be logged twice; an event counts once per ``score_id``. The
fraud score is element 1 (zero-based) of the class-probability pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.scores import fraud_score, usable_score
from txrisk.sources.payments import first_received, load_payments
from txrisk.sources.tables import load

SCORE_COLUMNS = ["score_id", "transaction_id", "model_version", "scored_at", "probability"]


def load_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "score_log").select(*SCORE_COLUMNS)


def unique_scores(score_log: DataFrame) -> DataFrame:
    """One row per ``score_id``; rows sharing a ``score_id`` are copies."""
    return score_log.dropDuplicates(["score_id"])


def scored_rows(score_log: DataFrame) -> DataFrame:
    """Unique score events with a usable fraud score (probability present, element 1 not NaN)."""
    return (
        unique_scores(score_log)
        .withColumn("fraud_score", fraud_score("probability"))
        .where(usable_score(F.col("fraud_score")))
    )


def transaction_labels(payments: DataFrame) -> DataFrame:
    """``transaction_id`` and 0/1 ``label`` from the first-received copy of each transaction."""
    return (
        first_received(payments, ["transaction_id", "tx_datetime", "tx_fraud"])
        .where(F.col("tx_fraud").isin(0, 1))
        .select("transaction_id", "tx_datetime", F.col("tx_fraud").alias("label"))
    )


def labelled_scores(score_log: DataFrame, payments: DataFrame) -> DataFrame:
    """Usable score events joined to the 0/1 label of their transaction.

    Columns: score_id, transaction_id, model_version, scored_at, fraud_score,
    label, tx_datetime. A score of an unknown or unlabelled transaction is left out.
    """
    scores = scored_rows(score_log).select(
        "score_id", "transaction_id", "model_version", "scored_at", "fraud_score"
    )
    return scores.join(transaction_labels(payments), "transaction_id", "inner")


def load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_scores(load_score_log(spark, data_dir), load_payments(spark, data_dir))
