"""Jobs over the feature table the retraining job reads.

The feature table holds one row per transaction of the training period with
the 19 upstream feature columns. These jobs read it, check it, split it by
time, weigh its classes and prepare the 23 model inputs. ``*_SQL`` constants
state the same results in DuckDB SQL for checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.ratios import add_relative_features
from txrisk.operators import feature_checks as fc
from txrisk.operators import splits as sp
from txrisk.schema import MODEL_INPUTS, REQUIRED_COLUMNS
from txrisk.sources.tables import table_path


def scan_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature table from any Parquet path; fail naming every absent required column."""
    return fc.require_columns(spark.read.parquet(path))


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_feature_table(spark, table_path(data_dir, "tx_features"))


def scan_feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row and column of the feature table, after the required-column check."""
    return _features(spark, data_dir)


def validate_feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per required column: presence, type, nulls, NaN, infinities and bad codes."""
    return fc.validate_feature_table(spark.read.parquet(table_path(data_dir, "tx_features")))


def quarantine_invalid_feature_rows(features: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write rows fit for training and quarantined rows (with reason) to separate tables."""
    clean, quarantined = fc.split_quarantine(features)
    clean.write.mode("overwrite").parquet(clean_path)
    quarantined.write.mode("overwrite").parquet(quarantine_path)


def quarantine_invalid_feature_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feature table into clean and quarantined tables; return the quarantine."""
    from txrisk.plans.workspace import run_dir

    out = run_dir(spark, "quarantine_invalid_feature_rows")
    quarantine_invalid_feature_rows(_features(spark, data_dir), f"{out}/clean", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def relative_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four ratio features of every feature row (repeats kept)."""
    return add_relative_features(_features(spark, data_dir)).select("transaction_id", *MODEL_INPUTS[:4])


def split_bounds_job(spark: SparkSession, data_dir: str, validation_days: int = 7, test_days: int = 7) -> DataFrame:
    """Latest time and the validation and test start times, as one row."""
    df = _features(spark, data_dir)
    return sp.bounds_frame(spark, sp.split_bounds(df, validation_days, test_days))


def time_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature row tagged train, validation or test by time."""
    df = _features(spark, data_dir)
    b = sp.split_bounds(df)
    return df.select("transaction_id", "tx_datetime", sp.split_of(b).alias("split"))


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _features(spark, data_dir)
    return sp.take_split(df, sp.split_bounds(df), "train")


def class_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All, fraudulent and legitimate rows of the training split."""
    return sp.class_counts(_train(spark, data_dir))


def class_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the training split; fails naming an empty class."""
    w = sp.class_weights(_train(spark, data_dir))
    return spark.range(1).select(
        F.lit(w.weight_for_legit).alias("weight_for_legit"), F.lit(w.weight_for_fraud).alias("weight_for_fraud")
    )


def attach_class_weight_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training row with the weight of its class."""
    train = _train(spark, data_dir)
    return sp.attach_class_weight(train, sp.class_weights(train)).select(
        "transaction_id", "tx_fraud", "class_weight"
    )


def split_class_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, fraud rows, fraud share and time range of each split."""
    df = _features(spark, data_dir)
    return sp.split_class_summary(df, sp.split_bounds(df))


def assemble_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 23 model inputs of every complete feature row, in model order."""
    return fc.assemble_inputs(_features(spark, data_dir))


def standardize_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of the 23 inputs with training-split statistics, for every complete row."""
    df = _features(spark, data_dir)
    b = sp.split_bounds(df)
    assembled = fc.assemble_inputs(df.withColumn("split", sp.split_of(b)), keep=("transaction_id", "split"))
    return fc.standardize(assembled, F.col("split") == "train")


def feature_summary_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model input, null/NaN/infinity counts and finite statistics on the training split."""
    return fc.feature_summary_stats(add_relative_features(_train(spark, data_dir)))


# In SQL: the four ratios, null where the divisor is zero.
RATIOS_SQL = """
CASE WHEN customer_avg_amount_today + 1.0 <> 0 THEN tx_amount / (customer_avg_amount_today + 1.0) END
  AS ratio_amount_to_avg_today,
CASE WHEN customer_amount_sum_today + 1.0 <> 0 THEN customer_amount_sum_5m / (customer_amount_sum_today + 1.0) END
  AS ratio_amount_5m_to_today,
CASE WHEN customer_tx_count_today + 1.0 <> 0 THEN customer_tx_count_1h / (customer_tx_count_today + 1.0) END
  AS ratio_count_1h_to_today,
CASE WHEN customer_tx_count_5m + 1.0 <> 0 THEN customer_unique_terminals_5m / (customer_tx_count_5m + 1.0) END
  AS ratio_terminals_per_tx_5m
"""

RELATIVE_FEATURES_SQL = f"SELECT transaction_id, {RATIOS_SQL} FROM tx_features"

BOUNDS_SQL = """
b AS (SELECT max(tx_datetime) AS max_datetime,
             max(tx_datetime) - INTERVAL 7 DAY AS test_start,
             max(tx_datetime) - INTERVAL 14 DAY AS validation_start FROM tx_features)
"""

SPLIT_BOUNDS_SQL = f"WITH {BOUNDS_SQL} SELECT max_datetime, validation_start, test_start FROM b"

TIME_SPLIT_SQL = f"""
WITH {BOUNDS_SQL}
SELECT transaction_id, tx_datetime,
  CASE WHEN tx_datetime < validation_start THEN 'train' WHEN tx_datetime < test_start THEN 'validation'
       WHEN tx_datetime IS NOT NULL THEN 'test' END AS split
FROM tx_features, b
"""

CLASS_COUNTS_SQL = f"""
WITH {BOUNDS_SQL}
SELECT count(*) AS total_rows, count(*) FILTER (WHERE tx_fraud = 1) AS fraud_rows,
  count(*) - count(*) FILTER (WHERE tx_fraud = 1) AS legit_rows
FROM tx_features, b WHERE tx_datetime < validation_start
"""

CLASS_WEIGHTS_SQL = f"""
WITH c AS ({CLASS_COUNTS_SQL})
SELECT total_rows / (2.0 * legit_rows) AS weight_for_legit, total_rows / (2.0 * fraud_rows) AS weight_for_fraud
FROM c
"""

ATTACH_CLASS_WEIGHT_SQL = f"""
WITH {BOUNDS_SQL}, c AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE tx_fraud = 1) AS f FROM tx_features, b
  WHERE tx_datetime < validation_start)
SELECT transaction_id, tx_fraud, CASE WHEN tx_fraud = 1 THEN n / (2.0 * f) ELSE n / (2.0 * (n - f)) END
  AS class_weight
FROM tx_features, b, c WHERE tx_datetime < validation_start
"""

SPLIT_CLASS_SUMMARY_SQL = f"""
WITH {BOUNDS_SQL},
s AS (SELECT * FROM (VALUES ('train'), ('validation'), ('test')) v(split)),
t AS (SELECT tx_features.*, CASE WHEN tx_datetime < validation_start THEN 'train'
        WHEN tx_datetime < test_start THEN 'validation' WHEN tx_datetime IS NOT NULL THEN 'test' END AS split
      FROM tx_features, b)
SELECT s.split, count(t.split) AS rows, count(*) FILTER (WHERE t.tx_fraud = 1) AS fraud_rows,
  CASE WHEN count(t.split) > 0 THEN (count(*) FILTER (WHERE t.tx_fraud = 1)) / count(t.split) END AS fraud_share,
  min(t.tx_datetime) AS first_datetime, max(t.tx_datetime) AS last_datetime
FROM s LEFT JOIN t ON t.split = s.split GROUP BY s.split
"""

def _isnan(expr: str) -> str:
    """NaN test in DuckDB SQL through the value's text form, which reads NaN stored in Parquet reliably."""
    return f"(CAST({expr} AS VARCHAR) IN ('nan', '-nan'))"


_SLOTS = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in MODEL_INPUTS)
_COMPLETE = " AND ".join(f"{c} IS NOT NULL AND NOT {_isnan(c)}" for c in MODEL_INPUTS)

ASSEMBLE_FEATURES_SQL = f"""
WITH r AS (SELECT *, {RATIOS_SQL} FROM tx_features),
a AS (SELECT transaction_id, {_SLOTS} FROM r)
SELECT * FROM a WHERE {_COMPLETE}
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH {BOUNDS_SQL},
r AS (SELECT *, {RATIOS_SQL},
        CASE WHEN tx_datetime < validation_start THEN 'train' WHEN tx_datetime < test_start THEN 'validation'
             WHEN tx_datetime IS NOT NULL THEN 'test' END AS split FROM tx_features, b),
a AS (SELECT transaction_id, split, {_SLOTS} FROM r),
k AS (SELECT * FROM a WHERE {_COMPLETE}),
st AS (SELECT {", ".join(f"avg({c}) AS mu_{c}, stddev_samp({c}) AS sd_{c}" for c in MODEL_INPUTS)}
       FROM k WHERE split = 'train')
SELECT transaction_id, split,
  {", ".join(f"CASE WHEN sd_{c} = 0 THEN 0.0 ELSE ({c} - mu_{c}) / sd_{c} END AS {c}" for c in MODEL_INPUTS)}
FROM k, st
"""

FEATURE_SUMMARY_STATS_SQL = f"""
WITH {BOUNDS_SQL},
r AS (SELECT *, {RATIOS_SQL} FROM tx_features, b WHERE tx_datetime < validation_start),
long AS ({" UNION ALL ".join(f"SELECT '{c}' AS slot, {i} AS position, CAST({c} AS DOUBLE) AS v FROM r"
                            for i, c in enumerate(MODEL_INPUTS))}),
f AS (SELECT *, CASE WHEN NOT {_isnan("v")} AND NOT isinf(v) THEN v END AS fv FROM long)
SELECT slot, CAST(position AS INTEGER) AS position,
  count(*) FILTER (WHERE v IS NULL) AS null_count,
  count(*) FILTER (WHERE {_isnan("v")}) AS nan_count,
  count(*) FILTER (WHERE isinf(v)) AS inf_count,
  count(fv) AS n, avg(fv) AS mean,
  CASE WHEN count(fv) >= 2 THEN stddev_samp(fv) END AS stddev, min(fv) AS min_value, max(fv) AS max_value
FROM f GROUP BY slot, position
"""

_QUARANTINE_NULL = " OR ".join(f"{c} IS NULL" for c in MODEL_INPUTS)
_QUARANTINE_NAN = " OR ".join(_isnan(f"CAST({c} AS DOUBLE)") for c in MODEL_INPUTS)

QUARANTINE_INVALID_FEATURE_ROWS_SQL = f"""
WITH r AS (SELECT *, {RATIOS_SQL} FROM tx_features),
q AS (SELECT * EXCLUDE ({", ".join(MODEL_INPUTS[:4])}),
  CASE WHEN tx_datetime IS NULL THEN 'null_time'
       WHEN tx_fraud IS NULL OR tx_fraud NOT IN (0, 1) THEN 'bad_label'
       WHEN {_QUARANTINE_NULL} THEN 'null_input'
       WHEN {_QUARANTINE_NAN} THEN 'nan_input' END AS reason
  FROM r)
SELECT * FROM q WHERE reason IS NOT NULL
"""


# Spark's simple type names of the DuckDB types the feature table is stored with.
_SPARK_TYPE_SQL = """CASE typeof({c})
  WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float' WHEN 'BIGINT' THEN 'bigint'
  WHEN 'INTEGER' THEN 'int' WHEN 'SMALLINT' THEN 'smallint' WHEN 'BOOLEAN' THEN 'boolean'
  WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
  WHEN 'VARCHAR' THEN 'string' ELSE lower(typeof({c})) END"""


def _validate_part(c: str) -> str:
    code = "count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN (0, 1))" if c in ("tx_fraud", "customer_has_prev_tx") else "0"
    return (
        f"SELECT '{c}' AS column_name, true AS present, any_value({_SPARK_TYPE_SQL.format(c=c)}) AS spark_type, "
        f"count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
        f"count(*) FILTER (WHERE {_isnan(f'CAST({c} AS VARCHAR)')}) AS nan_count, "
        f"count(*) FILTER (WHERE typeof({c}) IN ('DOUBLE', 'FLOAT') AND isinf(TRY_CAST({c} AS DOUBLE))) AS infinite_count, "
        f"CAST({code.format(c=c)} AS BIGINT) AS bad_code_count FROM tx_features"
    )


VALIDATE_FEATURE_TABLE_SQL = "\nUNION ALL\n".join(_validate_part(c) for c in REQUIRED_COLUMNS)
