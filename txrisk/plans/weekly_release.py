"""Weekly retraining with a gate: a new model goes into service only if it beats the one in service.

Under the output folder, ``runs`` and ``bundles`` keep every candidate's run
record, model and policy, and ``releases`` keeps one decision per as_of. The model
in service at a moment is the latest released one before it, so that a decision
that runs again compares with the same model as the first time.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, time, timedelta, timezone

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.functions.time import instant_micros, timestamp_lit, to_utc
from txrisk.operators import feature_checks as fc
from txrisk.operators import metrics as m
from txrisk.operators import splits as sp
from txrisk.operators.model import dealt_evenly
from txrisk.plans import training
from txrisk.plans.feature_table import scan_feature_table
from txrisk.plans.scoring import apply_bundle, load_bundle
from txrisk.plans.workspace import run_dir
from txrisk.schema import LABEL_COLUMN, RATIO_COLUMNS, TIME_COLUMN
from txrisk.sources.tables import table_path

log = logging.getLogger(__name__)

DECISION_COLUMNS = {
    "as_of": T.TimestampType(),
    "test_rows": T.LongType(),
    "fraud_rows": T.LongType(),
    "candidate_pr_auc": T.DoubleType(),
    "candidate_recall": T.DoubleType(),
    "candidate_fpr": T.DoubleType(),
    "service_as_of": T.TimestampType(),
    "service_pr_auc": T.DoubleType(),
    "service_recall": T.DoubleType(),
    "service_fpr": T.DoubleType(),
    "released": T.BooleanType(),
}
# A stored decision also names the candidate's bundle; its partition is its as_of in microseconds.
RELEASE_SCHEMA = T.StructType(
    [T.StructField(name, kind) for name, kind in DECISION_COLUMNS.items()]
    + [T.StructField("bundle_path", T.StringType()), T.StructField("as_of_micros", T.LongType())]
)


def releases(spark: SparkSession, root: str) -> DataFrame:
    """All decisions kept under ``root``; empty before the first one."""
    try:
        return spark.read.schema(RELEASE_SCHEMA).parquet(f"{root}/releases")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RELEASE_SCHEMA)


def model_in_service(spark: SparkSession, root: str, moment: datetime) -> tuple[str, datetime] | None:
    """Bundle path and as_of of the model last released with an as_of before ``moment``, if any."""
    last = (
        releases(spark, root)
        .where(F.col("released") & (F.col("as_of_micros") < instant_micros(moment)))
        .orderBy(F.col("as_of_micros").desc())
        .select("bundle_path", "as_of_micros")
        .first()
    )
    if last is None:
        return None
    return last["bundle_path"], datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=last["as_of_micros"])


def holdout_metrics(spark: SparkSession, rows: DataFrame, bundle: str) -> dict:
    """PR-AUC of a stored model on labelled rows, with recall and false-positive rate at its own threshold."""
    model, policy = load_bundle(spark, bundle)
    scored = (
        apply_bundle(model, policy, dealt_evenly(rows))
        .select(F.lit(1).alias("all"), F.col("fraud_score").alias("score"), F.col(LABEL_COLUMN).alias("label"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        rates = m.with_rates(m.confusion_counts(scored, "all", policy["threshold"])).first()
        return {"pr_auc": m.pr_auc(scored, "all").first()["pr_auc"], "recall": rates["recall"], "fpr": rates["fpr"]}
    finally:
        scored.unpersist()


def newest_week(features: DataFrame, as_of: datetime, config: training.RetrainConfig) -> DataFrame:
    """The test split of a run at ``as_of``: its rows with a 0/1 label and complete model inputs."""
    known = features.where(F.col(TIME_COLUMN) <= timestamp_lit(as_of))
    try:
        bounds = sp.split_bounds(known, config.validation_days, config.test_days)
    except sp.EmptySplitError:
        return known.limit(0)
    rows = sp.take_split(known, bounds, "test").where(F.col(LABEL_COLUMN).isin(0, 1))
    with_ratios = fc.add_relative_features(rows)
    return with_ratios.where(fc.complete_inputs(with_ratios)).drop(*RATIO_COLUMNS)


def decide_release(
    spark: SparkSession,
    features: DataFrame,
    input_path: str,
    root: str,
    as_of: datetime,
    config: training.RetrainConfig | None = None,
) -> dict:
    """Train a candidate at ``as_of``, compare it with the model in service and store the decision.

    Both are measured on the candidate's test split. The candidate is released if no
    model is in service or its PR-AUC is higher. When the rows up to ``as_of`` can't
    train a model, the metrics are null and the model in service stays.
    """
    config = config or training.RetrainConfig()
    as_of = to_utc(as_of)
    rows = newest_week(features, as_of, config)
    counts = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL_COLUMN) == 1).alias("fraud")).first()
    service = model_in_service(spark, root, as_of)
    decision = dict.fromkeys(RELEASE_SCHEMA.fieldNames()) | {
        "as_of": as_of,
        "as_of_micros": instant_micros(as_of),
        "test_rows": counts["n"],
        "fraud_rows": counts["fraud"],
        "service_as_of": service and service[1],
        "released": False,
    }
    try:
        run = training.daily_retrain(spark, features, input_path, root, as_of, config).first()
    except (sp.EmptySplitError, training.NoFeasibleThresholdError) as err:
        log.warning("no candidate for %s: %s", as_of, err)
    else:
        decision |= {
            "candidate_pr_auc": run["test_pr_auc"],
            "candidate_recall": run["test_recall_at_selected_threshold"],
            "candidate_fpr": run["test_fpr_at_selected_threshold"],
            "bundle_path": training.committed_run(spark, root, as_of.date().isoformat()).first()["bundle_path"],
            "released": True,
        }
        if service:
            found = holdout_metrics(spark, rows, service[0])
            decision |= {f"service_{name}": value for name, value in found.items()}
            decision["released"] = run["test_pr_auc"] > found["pr_auc"]
    (
        spark.createDataFrame([tuple(decision[name] for name in RELEASE_SCHEMA.fieldNames())], RELEASE_SCHEMA)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("as_of_micros")
        .parquet(f"{root}/releases")
    )
    return decision


def weekly_as_ofs(features: DataFrame, weeks: int = 3) -> list[datetime]:
    """The end of the table's latest UTC day and of the days whole weeks before it, oldest first."""
    latest = sp.split_bounds(features).as_datetimes()["max_datetime"].date()
    end = datetime.combine(latest, time(), timezone.utc) + timedelta(days=1, microseconds=-1)
    return [end - timedelta(weeks=i) for i in reversed(range(weeks))]


def release_retrained_model_job(
    spark: SparkSession, data_dir: str, out: str | None = None, as_ofs: Sequence[datetime] | None = None
) -> DataFrame:
    """One release decision per as_of, oldest first; by default the table's last three weeks.

    Models and decisions gather in ``out``, where the next run finds the model in
    service; without it, in a fresh folder. An as_of that runs again replaces its decision.
    """
    root = out or run_dir(spark, "release_retrained_model")
    path = table_path(data_dir, "tx_features")
    features = scan_feature_table(spark, path)
    moments = sorted(to_utc(a) for a in as_ofs) if as_ofs is not None else weekly_as_ofs(features)
    for as_of in moments:
        decide_release(spark, features, path, root, as_of)
    return releases(spark, root).where(F.col("as_of_micros").isin([instant_micros(a) for a in moments])).select(*DECISION_COLUMNS)
