"""Metric operators: hand-worked cases, MLlib agreement and monotonicity."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.functions.scores import DEFAULT_GRID, flag
from txrisk.operators import metrics as m

# Made-up (score, label) pairs.
ROWS = [(0.9, 1), (0.8, 0), (0.7, 1), (0.7, 0), (0.4, 1), (0.3, 0), (0.2, 0), (0.05, 0)]


@pytest.fixture
def scored(spark):
    return spark.createDataFrame([("v", s, y) for s, y in ROWS], "g string, score double, label int")


def test_grid_is_exact():
    assert DEFAULT_GRID[0] == 0.1 and DEFAULT_GRID[8] == 0.5 and DEFAULT_GRID[-1] == 0.9
    assert len(DEFAULT_GRID) == 17


def test_pr_auc_examples(spark, scored):
    assert m.pr_auc(scored, "g").collect()[0]["pr_auc"] == pytest.approx(0.683333, abs=1e-6)
    tie = spark.createDataFrame([("v", 0.9, 1), ("v", 0.9, 0), ("v", 0.1, 1)], "g string, score double, label int")
    assert m.pr_auc(tie, "g").collect()[0]["pr_auc"] == pytest.approx(0.541667, abs=1e-6)


def test_pr_auc_without_positives_is_zero(spark):
    df = spark.createDataFrame([("v", 0.3, 0), ("v", 0.6, 0)], "g string, score double, label int")
    assert m.pr_auc(df, "g").collect()[0]["pr_auc"] == 0.0


def test_recall_and_fpr_at_half(scored):
    r = m.with_rates(m.confusion_counts(scored, "g", 0.5)).collect()[0]
    assert (r["tp"], r["fp"], r["tn"], r["fn"]) == (2, 2, 3, 1)
    assert r["recall"] == pytest.approx(2 / 3) and r["fpr"] == pytest.approx(2 / 5)


def test_threshold_selection_examples(scored):
    sweep = m.threshold_sweep(scored, "g")
    low = m.select_threshold(sweep, "g", 0.05).collect()[0]
    assert low["threshold"] == 0.85 and low["recall"] == pytest.approx(1 / 3)
    wide = m.select_threshold(sweep, "g", 0.4).collect()[0]
    assert wide["threshold"] == 0.35 and wide["recall"] == 1.0


def test_no_feasible_threshold_gives_nulls(spark):
    df = spark.createDataFrame([("v", 0.95, 0), ("v", 0.95, 0), ("v", 0.95, 1)], "g string, score double, label int")
    r = m.select_threshold(m.threshold_sweep(df, "g"), "g", 0.05).collect()[0]
    assert (r["threshold"], r["recall"], r["fpr"]) == (None, None, None)


def test_score_on_threshold_is_flagged_nan_never(spark):
    df = spark.createDataFrame([(0.5,), (float("nan"),), (0.49,)], "s double")
    assert [r[0] for r in df.select(flag("s", 0.5)).collect()] == [1.0, 0.0, 0.0]


def test_sweep_rates_never_rise(spark, sf001):
    from txrisk.sources.scores import load_labelled_scores

    ls = load_labelled_scores(spark, sf001)
    rows = m.threshold_sweep(ls, "model_version", score="fraud_score").collect()
    by_v = {}
    for r in rows:
        by_v.setdefault(r["model_version"], []).append(r)
    for rs in by_v.values():
        rs.sort(key=lambda r: r["threshold"])
        for a, b in zip(rs, rs[1:]):
            assert b["recall"] <= a["recall"] and b["fpr"] <= a["fpr"]
            assert a["tp"] + a["fp"] + a["tn"] + a["fn"] == b["tp"] + b["fp"] + b["tn"] + b["fn"]


def test_exact_area_matches_mllib_unbinned(spark, sf001):
    from txrisk.sources.scores import load_labelled_scores

    ls = load_labelled_scores(spark, sf001).where(F.col("model_version") == "rf-2026.03.30")
    ours = m.pr_auc(ls, "model_version", score="fraud_score").collect()[0]["pr_auc"]
    to_vec = F.udf(lambda s: Vectors.dense([1.0 - s, s]), VectorUDT())
    ev = BinaryClassificationEvaluator(
        rawPredictionCol="raw", labelCol="label", metricName="areaUnderPR", numBins=0
    )
    theirs = ev.evaluate(ls.select(to_vec("fraud_score").alias("raw"), F.col("label").cast("double")))
    assert ours == pytest.approx(theirs, abs=1e-12)


def test_small_buckets_keep_the_curve_exact(spark, scored):
    a = m.pr_auc(scored, "g").collect()[0]["pr_auc"]
    pts = m.precision_recall_points(scored, "g", buckets=3).collect()
    pts2 = m.precision_recall_points(scored, "g").collect()
    key = lambda r: r["score"]
    assert [(r["tp"], r["fp"]) for r in sorted(pts, key=key)] == [(r["tp"], r["fp"]) for r in sorted(pts2, key=key)]
    assert a == pytest.approx(0.683333, abs=1e-6)


def test_top_k_ranks_with_ties(spark):
    df = spark.createDataFrame(
        [("v", 1, 0.9, 11), ("v", 2, 0.9, 10), ("v", 3, 0.5, 12), ("v", 4, 0.1, 13)],
        T.StructType(
            [
                T.StructField("g", T.StringType()),
                T.StructField("score_id", T.LongType()),
                T.StructField("s", T.DoubleType()),
                T.StructField("transaction_id", T.LongType()),
            ]
        ),
    )
    out = m.top_k(df, ["g"], [F.col("s").desc(), F.col("transaction_id"), F.col("score_id")], 2).collect()
    assert [(r["rank"], r["score_id"]) for r in sorted(out, key=lambda r: r["rank"])] == [(1, 2), (2, 1)]


def test_binned_area_close_to_mllib_default(spark, sf001):
    from txrisk.sources.scores import load_labelled_scores

    ls = load_labelled_scores(spark, sf001).where(F.col("model_version") == "rf-2026.03.30")
    ours = m.pr_auc_binned(ls, "model_version", score="fraud_score").collect()[0]["pr_auc"]
    exact = m.pr_auc(ls, "model_version", score="fraud_score").collect()[0]["pr_auc"]
    to_vec = F.udf(lambda s: Vectors.dense([1.0 - s, s]), VectorUDT())
    ev = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label", metricName="areaUnderPR")
    theirs = ev.evaluate(ls.select(to_vec("fraud_score").alias("raw"), F.col("label").cast("double")))
    assert ours == pytest.approx(theirs, abs=5e-3)
    assert ours == pytest.approx(exact, abs=2e-2)
