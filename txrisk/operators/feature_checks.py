"""Checks of a feature table against the retraining job's input contract."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.functions.ratios import add_relative_features
from txrisk.schema import BINARY_CODE_COLUMNS, MODEL_INPUTS, REQUIRED_COLUMNS

log = logging.getLogger(__name__)

FLOAT_TYPES = (T.DoubleType, T.FloatType)


class MissingColumnsError(ValueError):
    """Raised when required columns are absent; ``missing`` lists every one."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__("missing required columns: " + ", ".join(missing))


def missing_required(df: DataFrame, required=REQUIRED_COLUMNS) -> list[str]:
    """Required names absent from ``df`` (exact, case-sensitive)."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    missing = missing_required(df, required)
    if missing:
        raise MissingColumnsError(missing)
    return df


def _is_float(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, FLOAT_TYPES)


def _nan(df: DataFrame, c: str) -> Column:
    return F.isnan(F.col(c)) if _is_float(df, c) else F.lit(False)


def _inf(df: DataFrame, c: str) -> Column:
    if not _is_float(df, c):
        return F.lit(False)
    return F.col(c).isin(float("inf"), float("-inf"))


def validate_feature_table(df: DataFrame, fail: bool = True) -> DataFrame:
    """Per required column: presence, type and counts of nulls, NaN, infinities and bad 0/1 codes.

    With ``fail``, the report is computed and logged first, then the check
    raises ``MissingColumnsError`` naming every absent column.
    """
    present = [c for c in REQUIRED_COLUMNS if c in df.columns]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in present:
        aggs += [
            F.count_if(F.col(c).isNull()).cast("bigint").alias(f"null_{c}"),
            F.count_if(_nan(df, c)).cast("bigint").alias(f"nan_{c}"),
            F.count_if(_inf(df, c)).cast("bigint").alias(f"inf_{c}"),
            (
                F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(0, 1)).cast("bigint")
                if c in BINARY_CODE_COLUMNS
                else F.lit(0).cast("bigint")
            ).alias(f"bad_{c}"),
        ]
    wide = df.agg(*aggs)
    null_long = F.lit(None).cast("bigint")
    entries = []
    for c in REQUIRED_COLUMNS:
        ok = c in df.columns
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(ok).alias("present"),
                F.lit(df.schema[c].dataType.simpleString() if ok else None).cast("string").alias("spark_type"),
                (F.col("_rows") if ok else null_long).alias("rows"),
                (F.col(f"null_{c}") if ok else null_long).alias("null_count"),
                (F.col(f"nan_{c}") if ok else null_long).alias("nan_count"),
                (F.col(f"inf_{c}") if ok else null_long).alias("infinite_count"),
                (F.col(f"bad_{c}") if ok else null_long).alias("bad_code_count"),
            )
        )
    report = wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    missing = missing_required(df)
    if missing and fail:
        for row in report.collect():
            log.error("feature table check: %s", row.asDict())
        raise MissingColumnsError(missing)
    return report


# Reasons a feature row is unfit for training, in the order they are tested.
QUARANTINE_REASONS = ["null_time", "bad_label", "null_input", "nan_input"]


def quarantine_reason(df_with_ratios: DataFrame) -> Column:
    """First applicable reason, or null for a clean row. Infinity is not a reason."""
    cols = MODEL_INPUTS
    any_null = F.lit(False)
    any_nan = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
        any_nan = any_nan | F.isnan(F.col(c).cast("double"))
    label = F.col("tx_fraud")
    return (
        F.when(F.col("tx_datetime").isNull(), F.lit("null_time"))
        .when(label.isNull() | ~label.isin(0, 1), F.lit("bad_label"))
        .when(any_null, F.lit("null_input"))
        .when(any_nan, F.lit("nan_input"))
    )


def tag_quarantine(features: DataFrame) -> DataFrame:
    """The feature table with a ``reason`` column (null for clean rows), columns unchanged."""
    cols = features.columns
    with_ratios = add_relative_features(features)
    return with_ratios.select(*cols, quarantine_reason(with_ratios).alias("reason"))


def split_quarantine(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, quarantined rows with ``reason``); together exactly the input."""
    tagged = tag_quarantine(features)
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return clean, quarantined


def model_input_values(df: DataFrame) -> list[Column]:
    """The 23 model inputs as doubles, in model order, named by slot."""
    return [F.col(c).cast("double").alias(c) for c in MODEL_INPUTS]


def complete_inputs(df_with_ratios: DataFrame) -> Column:
    """True when none of the 23 inputs is null or NaN (infinities are kept)."""
    ok = F.lit(True)
    for c in MODEL_INPUTS:
        v = F.col(c).cast("double")
        ok = ok & v.isNotNull() & ~F.isnan(v)
    return ok


def assemble_inputs(features: DataFrame, keep=("transaction_id",)) -> DataFrame:
    """The 23 model inputs per row as doubles; rows with a null or NaN input are dropped."""
    with_ratios = add_relative_features(features)
    return with_ratios.where(complete_inputs(with_ratios)).select(*keep, *model_input_values(with_ratios))


def feature_summary_stats(train_with_ratios: DataFrame) -> DataFrame:
    """Per model input: nulls, NaN, infinities, finite count, mean, sample stddev, min and max."""
    aggs = []
    for c in MODEL_INPUTS:
        v = F.col(c).cast("double")
        finite = F.when(~F.isnan(v) & ~v.isin(float("inf"), float("-inf")), v)
        aggs += [
            F.count_if(v.isNull()).cast("bigint").alias(f"null_{c}"),
            F.count_if(F.isnan(v)).cast("bigint").alias(f"nan_{c}"),
            F.count_if(v.isin(float("inf"), float("-inf"))).cast("bigint").alias(f"inf_{c}"),
            F.count(finite).alias(f"n_{c}"),
            F.avg(finite).alias(f"mean_{c}"),
            F.stddev_samp(finite).alias(f"sd_{c}"),
            F.min(finite).alias(f"min_{c}"),
            F.max(finite).alias(f"max_{c}"),
        ]
    wide = train_with_ratios.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("slot"),
            F.lit(i).alias("position"),
            F.col(f"null_{c}").alias("null_count"),
            F.col(f"nan_{c}").alias("nan_count"),
            F.col(f"inf_{c}").alias("inf_count"),
            F.col(f"n_{c}").alias("n"),
            F.col(f"mean_{c}").alias("mean"),
            F.when(F.col(f"n_{c}") >= 2, F.col(f"sd_{c}")).alias("stddev"),
            F.col(f"min_{c}").alias("min_value"),
            F.col(f"max_{c}").alias("max_value"),
        )
        for i, c in enumerate(MODEL_INPUTS)
    ]
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def standardize(assembled: DataFrame, train_filter: Column, keep=("transaction_id", "split")) -> DataFrame:
    """z-scores of the 23 inputs with training means and sample standard deviations.

    Statistics come from one aggregate over the rows where ``train_filter``
    holds; the statistics are collected and applied as literals, so scaling is
    a plain projection. A constant column gives 0.0; non-finite
    statistics propagate.
    """
    stats = (
        assembled.where(train_filter)
        .agg(
            *[F.avg(c).alias(f"mu_{c}") for c in MODEL_INPUTS],
            *[F.stddev_samp(c).alias(f"sd_{c}") for c in MODEL_INPUTS],
            *[(F.min(c) == F.max(c)).alias(f"constant_{c}") for c in MODEL_INPUTS],
        )
        .collect()[0]
    )

    def lit(v):
        return F.lit(None).cast("double") if v is None else F.lit(float(v))

    z = []
    for c in MODEL_INPUTS:
        mu, sd = stats[f"mu_{c}"], stats[f"sd_{c}"]
        if sd is not None and stats[f"constant_{c}"]:  # rounding can leave sd just above 0
            z.append(F.lit(0.0).alias(c))
        else:
            z.append(((F.col(c) - lit(mu)) / lit(sd)).alias(c))
    return assembled.select(*keep, *z)
