"""What logged scores are worth: intervals of their metrics, and scores turned into fraud probabilities."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.time import MICROS_PER_DAY, micros
from txrisk.operators import metrics as m
from txrisk.plans.workspace import materialize
from txrisk.sources.payments import first_received, load_payments
from txrisk.sources.scores import load_labelled_scores, load_score_log, scored_rows

SAMPLES = 2000
SAMPLES_AT_ONCE = 100
BINS_PER_DECADE = 5000
NEWEST_DAYS = 7


def area_under_curve(fraud: np.ndarray, legitimate: np.ndarray) -> np.ndarray:
    """Area under the precision-recall curve of each row of counts, by falling score."""
    found, all_flagged = np.cumsum(fraud, axis=1), np.cumsum(fraud + legitimate, axis=1)
    precision = found / np.maximum(all_flagged, 1)
    before = np.concatenate([precision[:, :1], precision[:, :-1]], axis=1)
    # The curve starts at the precision of its first point.
    nothing = np.concatenate([np.ones((len(fraud), 1), bool), all_flagged[:, :-1] == 0], axis=1)
    before = np.where(nothing, precision, before)
    return (fraud * (precision + before) / 2).sum(axis=1) / np.maximum(found[:, -1], 1)


def resampled_metrics(cells: pd.DataFrame, samples: int, seed: int) -> pd.DataFrame:
    """Recall, false-positive rate and PR-AUC of samples with replacement, drawn from counts of equal rows.

    ``cells`` has bin (rising with the score), label, flagged and n. Samples without a
    fraud row or without a legitimate row are left out.
    """
    cells = cells.sort_values(["bin", "label", "flagged"], ascending=False)
    n, fraud, flagged = cells["n"].to_numpy(), cells["label"].to_numpy() == 1, cells["flagged"].to_numpy()
    drawn = np.random.default_rng(seed).multinomial(n.sum(), n / n.sum(), samples) if samples else n[None]
    frauds = drawn[:, fraud].sum(axis=1)
    both = (frauds > 0) & (frauds < n.sum())
    drawn, frauds = drawn[both], frauds[both]
    starts = np.flatnonzero(cells["bin"].diff().ne(0))
    area = area_under_curve(np.add.reduceat(drawn * fraud, starts, axis=1), np.add.reduceat(drawn * ~fraud, starts, axis=1))
    return pd.DataFrame({
        "recall": drawn[:, fraud & flagged].sum(axis=1) / frauds,
        "fpr": drawn[:, ~fraud & flagged].sum(axis=1) / (n.sum() - frauds),
        "pr_auc": area,
    })


def metric_intervals(spark: SparkSession, scores: DataFrame, threshold: float = 0.5, samples: int = SAMPLES) -> DataFrame:
    """Recall, false-positive rate and PR-AUC of each model version with a 95 % bootstrap interval.

    ``scores`` has model_version, fraud_score and a 0/1 label. Rows are first counted in
    fine bins of the score, so the cost of a sample doesn't grow with the rows. Bins
    are a twentieth of a percent wide, relative to the score or, above one half, to its distance
    from one. What binning moves the area by is added back to its interval. The
    draws depend on the version's name and counts alone, so a rerun gives the same values.
    """
    score = F.col("fraud_score")
    low, high = F.log10(F.when(score > 0, score)), -F.log10(F.when(score < 1, 1 - score))
    bin_of = F.when(score < 0.5, F.coalesce(low, F.lit(-400.0))).otherwise(F.coalesce(high, F.lit(400.0)))
    cells = scores.groupBy(
        "model_version", F.round(bin_of * BINS_PER_DECADE).cast("long").alias("bin"), "label", (score >= threshold).alias("flagged")
    ).agg(F.count("*").alias("n"))
    cells = materialize(spark, cells, "metric_intervals", "cells")
    # Part 0 is the rows as they are.
    parts = F.explode(F.sequence(F.lit(0), F.lit(-(-samples // SAMPLES_AT_ONCE)))).alias("part")

    def resample(rows: pd.DataFrame) -> pd.DataFrame:
        version, part = rows["model_version"].iloc[0], int(rows["part"].iloc[0])
        found = resampled_metrics(rows, SAMPLES_AT_ONCE if part else 0, zlib.crc32(f"{version}/{part}".encode()))
        return found.assign(model_version=version, part=part)[["model_version", "part", "recall", "fpr", "pr_auc"]]

    schema = "model_version string, part int, recall double, fpr double, pr_auc double"
    drawn = cells.select("*", parts).groupBy("model_version", "part").applyInPandas(resample, schema)
    names = ("recall", "fpr", "pr_auc")
    ends = drawn.groupBy("model_version").agg(
        F.max(F.when(F.col("part") == 0, F.col("pr_auc"))).alias("binned"),
        *[F.percentile(F.when(F.col("part") > 0, F.col(name)), F.array(F.lit(0.025), F.lit(0.975))).alias(f"{name}_ends") for name in names],
    )
    flagged, n = F.col("flagged"), F.col("n")
    counts = cells.groupBy("model_version").agg(*[
        F.sum(F.when(condition, n).otherwise(0)).alias(name)
        for name, condition in {
            "tp": (F.col("label") == 1) & flagged, "fn": (F.col("label") == 1) & ~flagged,
            "fp": (F.col("label") == 0) & flagged, "tn": (F.col("label") == 0) & ~flagged,
        }.items()
    ])
    found = m.with_rates(counts).join(m.pr_auc(scores, "model_version", "fraud_score", "label"), "model_version").join(ends, "model_version", "left")
    moved = {"pr_auc": F.col("pr_auc") - F.col("binned")}
    rows = [
        F.struct(
            F.lit(name).alias("metric"),
            F.col(name).alias("estimate"),
            *[
                F.when(F.col("binned").isNotNull(), F.least(F.greatest(F.col(f"{name}_ends")[i] + moved.get(name, F.lit(0.0)), F.lit(0.0)), F.lit(1.0))).alias(end)
                for i, end in enumerate(("lower", "upper"))
            ],
        )
        for name in names
    ]
    return found.select("model_version", F.explode(F.array(*rows)).alias("row")).select("model_version", "row.*")


def metric_confidence_intervals_job(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Intervals of each model version's metrics over its labelled scores."""
    scores = load_labelled_scores(spark, data_dir).select("model_version", "fraud_score", "label")
    return metric_intervals(spark, materialize(spark, scores, "metric_intervals", "scores"), threshold)


def calibrate_scores(spark: SparkSession, scores: DataFrame, newest_days: int = NEWEST_DAYS) -> DataFrame:
    """Fraud probability of each model version's newest scores, learned from its earlier labelled ones.

    ``scores`` has score_id, model_version, fraud_score, tx_datetime and tx_fraud, and is
    read several times. The calibration never falls as the score rises (isotonic
    regression); it is linear between the scores it was fitted on. It is null for a version without
    earlier labelled scores.
    """
    latest = scores.groupBy("model_version").agg(F.max(micros("tx_datetime")).alias("latest")).collect()
    results = scores.limit(0).select("score_id", "model_version", "fraud_score", F.lit(None).cast("double").alias("calibrated_score"))
    for version, last in latest:
        rows, new = scores.where(F.col("model_version") == version), micros("tx_datetime") >= last - newest_days * MICROS_PER_DAY
        fit = rows.where(~new & F.col("tx_fraud").isin(0, 1)).groupBy("fraud_score")
        fit = fit.agg(F.avg("tx_fraud").alias("share"), F.count("*").cast("double").alias("rows")).persist()
        found = rows.where(new).select("score_id", "model_version", "fraud_score")
        if fit.isEmpty():
            found = found.withColumn("calibrated_score", F.lit(None).cast("double"))
        else:
            regression = IsotonicRegression(featuresCol="fraud_score", labelCol="share", weightCol="rows", predictionCol="calibrated_score")
            found = regression.fit(fit).transform(found)
        fit.unpersist()
        results = results.unionByName(found)
    return results


def calibrate_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated scores of the newest week of every model version."""
    payments = first_received(load_payments(spark, data_dir), ["transaction_id", "tx_datetime", "tx_fraud"]).where("tx_datetime is not null")
    scores = scored_rows(load_score_log(spark, data_dir)).select("score_id", "transaction_id", "model_version", "fraud_score")
    scores = scores.join(payments, "transaction_id").drop("transaction_id", "received_at")
    return calibrate_scores(spark, materialize(spark, scores, "calibrate_scores", "scores"))
