"""Reports on the feature table against features rebuilt from raw transactions: agreement and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.ratios import RATIO_DEFINITIONS, add_relative_features
from txrisk.operators.drift import largest_share_gap, value_counts
from txrisk.plans.feature_table import scan_feature_table
from txrisk.plans.features import BUILD_FEATURE_TABLE_SQL, TRAINING_ORIGIN, WINDOW_INPUT, build_feature_table
from txrisk.plans.workspace import materialize
from txrisk.schema import FEATURE_COLUMNS, FEATURE_TABLE_COLUMNS, MODEL_INPUTS
from txrisk.sources.payments import read_payments, timed_transactions
from txrisk.sources.tables import table_path

# The delivered table rounds amounts to cents.
ROUNDING_TOLERANCE = 0.006

COMPARED_COLUMNS = [c for c in FEATURE_TABLE_COLUMNS if c in FEATURE_COLUMNS]


def rebuilt_features(spark: SparkSession, data_dir: str, table: str, job: str) -> DataFrame:
    """Features of a raw transaction table, with time offsets that continue the training table's."""
    payments = read_payments(spark, table_path(data_dir, table))
    tx = materialize(spark, timed_transactions(payments, WINDOW_INPUT + ["tx_fraud"]), job, "transactions")
    return build_feature_table(None, TRAINING_ORIGIN, transactions=tx)


def delivered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with one row per transaction; rows equal in id are copies."""
    return scan_feature_table(spark, table_path(data_dir, "tx_features")).dropDuplicates(["transaction_id"])


def reconcile_features(delivered: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Per feature column, how many shared transactions agree, lack the delivered value or differ.

    Both tables hold a transaction once. One join and one aggregate compare all columns;
    transactions on one side only are counted on every row.
    """
    d = delivered.select("transaction_id", F.lit(True).alias("in_d"), F.struct(*COMPARED_COLUMNS).alias("d"))
    r = rebuilt.select("transaction_id", F.lit(True).alias("in_r"), F.struct(*COMPARED_COLUMNS).alias("r"))
    both = F.col("in_d").isNotNull() & F.col("in_r").isNotNull()
    totals = []
    for c in COMPARED_COLUMNS:
        old, new = F.col(f"d.{c}").cast("double"), F.col(f"r.{c}").cast("double")
        equal = old.eqNullSafe(new) | F.coalesce(F.abs(old - new) <= ROUNDING_TOLERANCE, F.lit(False))
        missing = old.isNull() & new.isNotNull()
        totals.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count_if(both & equal).alias("equal_rows"),
                F.count_if(both & missing).alias("missing_rows"),
                F.count_if(both & ~equal & ~missing).alias("different_rows"),
            )
        )
    return (
        d.join(r, "transaction_id", "full_outer")
        .agg(
            F.array(*totals).alias("columns"),
            F.count_if(F.col("in_r").isNull()).alias("delivered_only"),
            F.count_if(F.col("in_d").isNull()).alias("rebuilt_only"),
        )
        .select(F.inline("columns"), "delivered_only", "rebuilt_only")
    )


def reconcile_feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the delivered feature table against features rebuilt from the same period's raw feed."""
    rebuilt = rebuilt_features(spark, data_dir, "payments_history", "reconcile_feature_table")
    return reconcile_features(delivered_features(spark, data_dir), rebuilt)


def feature_drift(spark: SparkSession, training: DataFrame, live: DataFrame, job: str) -> DataFrame:
    """Per model input, rows with a value on each side and the largest gap between the two distributions.

    The gap (Kolmogorov-Smirnov statistic) is null where a side has no value.
    """
    counts = value_counts(add_relative_features(training), add_relative_features(live), MODEL_INPUTS)
    gaps = largest_share_gap(counts, lambda df: materialize(spark, df, job, "value_counts"))
    names = spark.createDataFrame(list(enumerate(MODEL_INPUTS)), "slot int, feature_name string")
    return names.join(gaps, "slot", "left").select(
        "feature_name",
        F.coalesce("n_first", F.lit(0).cast("bigint")).alias("train_rows"),
        F.coalesce("n_second", F.lit(0).cast("bigint")).alias("live_rows"),
        "ks_statistic",
    )


def feature_drift_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the model inputs of live transactions have moved from those the model was trained on."""
    live = materialize(spark, rebuilt_features(spark, data_dir, "payments", "feature_drift_report").select(*FEATURE_COLUMNS), "feature_drift_report", "live", "zstd")
    return feature_drift(spark, delivered_features(spark, data_dir), live, "feature_drift_report")


# The SQL of the feature builder counts time from 2026-03-02, 56 days after the training table's origin.
_CONTINUED_OFFSETS_SQL = """SELECT * REPLACE (tx_time_seconds + 56 * 86400 AS tx_time_seconds,
  tx_time_days + 56 AS tx_time_days)"""
_DELIVERED_SQL = "SELECT * FROM tx_features QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1"


def _is_nan_sql(value: str) -> str:
    return f"coalesce(CAST({value} AS VARCHAR) IN ('nan', '-nan'), false)"


def _comparison_sql(column: str) -> str:
    d, r = f"CAST(d.{column} AS DOUBLE)", f"CAST(r.{column} AS DOUBLE)"
    return f"""SELECT '{column}' AS column_name,
  CASE WHEN {d} IS NULL AND {r} IS NULL THEN 'equal' WHEN {d} IS NULL THEN 'missing' WHEN {r} IS NULL THEN 'different'
       WHEN {_is_nan_sql(d)} OR {_is_nan_sql(r)}
         THEN CASE WHEN {_is_nan_sql(d)} AND {_is_nan_sql(r)} THEN 'equal' ELSE 'different' END
       WHEN {d} = {r} OR (isfinite({d}) AND isfinite({r}) AND abs({d} - {r}) <= 0.006) THEN 'equal'
       ELSE 'different' END AS outcome
FROM d JOIN r USING (transaction_id)"""


RECONCILE_FEATURE_TABLE_SQL = f"""
WITH r AS MATERIALIZED ({_CONTINUED_OFFSETS_SQL} FROM ({BUILD_FEATURE_TABLE_SQL.replace("payments", "payments_history")})),
d AS MATERIALIZED ({_DELIVERED_SQL}),
o AS ({" UNION ALL ".join(_comparison_sql(c) for c in COMPARED_COLUMNS)})
SELECT column_name, count(*) FILTER (WHERE outcome = 'equal') AS equal_rows,
  count(*) FILTER (WHERE outcome = 'missing') AS missing_rows,
  count(*) FILTER (WHERE outcome = 'different') AS different_rows,
  (SELECT count(*) FROM d ANTI JOIN r USING (transaction_id)) AS delivered_only,
  (SELECT count(*) FROM r ANTI JOIN d USING (transaction_id)) AS rebuilt_only
FROM o GROUP BY column_name
"""

_RATIOS_SQL = ", ".join(f"{n} / nullif({d} + 1.0, 0) AS {name}" for name, n, d in RATIO_DEFINITIONS)
_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature_name, live, round(CAST({c} AS DOUBLE), 6) AS v FROM s "
    f"WHERE {c} IS NOT NULL AND NOT {_is_nan_sql(c)}"
    for c in MODEL_INPUTS
)

FEATURE_DRIFT_REPORT_SQL = f"""
WITH l AS ({_CONTINUED_OFFSETS_SQL} FROM ({BUILD_FEATURE_TABLE_SQL})),
d AS ({_DELIVERED_SQL}),
b AS (SELECT 0 AS live, {", ".join(FEATURE_COLUMNS)} FROM d UNION ALL SELECT 1, {", ".join(FEATURE_COLUMNS)} FROM l),
s AS MATERIALIZED (SELECT *, {_RATIOS_SQL} FROM b),
v AS ({_VALUES_SQL}),
c AS (SELECT feature_name, v, count(*) FILTER (WHERE live = 0) AS t, count(*) FILTER (WHERE live = 1) AS l
      FROM v GROUP BY ALL),
r AS (SELECT feature_name, t, l, sum(t) OVER w AS rt, sum(l) OVER w AS rl,
        sum(t) OVER (PARTITION BY feature_name) AS nt, sum(l) OVER (PARTITION BY feature_name) AS nl
      FROM c WINDOW w AS (PARTITION BY feature_name ORDER BY v))
SELECT feature_name, CAST(max(nt) AS BIGINT) AS train_rows, CAST(max(nl) AS BIGINT) AS live_rows,
  max(abs(rt / nullif(nt, 0) - rl / nullif(nl, 0))) AS ks_statistic
FROM r GROUP BY feature_name
"""
