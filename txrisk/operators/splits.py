"""Time-based train / validation / test splits and balanced class weights.

Bounds hang from the latest transaction time in the table, not from the clock:
``test_start = max(t) - test_days`` and ``validation_start = test_start -
validation_days``. A row on a bound joins the later split; a null time joins
none. Bounds are collected as integer microseconds (one row) and applied as
timestamp literals, so Parquet scans receive them as pushed filters.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.time import MICROS_PER_DAY, micros

SPLITS = ("train", "validation", "test")


class EmptySplitError(ValueError):
    """Raised when a split or a class needed for training is empty."""


@dataclass(frozen=True)
class SplitBounds:
    max_micros: int
    validation_start_micros: int
    test_start_micros: int

    @staticmethod
    def _lit(us: int) -> Column:
        return F.timestamp_micros(F.lit(us))

    @property
    def validation_start(self) -> Column:
        return self._lit(self.validation_start_micros)

    @property
    def test_start(self) -> Column:
        return self._lit(self.test_start_micros)

    @property
    def max_datetime(self) -> Column:
        return self._lit(self.max_micros)

    def as_datetimes(self) -> dict[str, datetime]:
        def dt(us: int) -> datetime:
            return datetime.fromtimestamp(us / 1e6, tz=timezone.utc)

        return {
            "max_datetime": dt(self.max_micros),
            "validation_start": dt(self.validation_start_micros),
            "test_start": dt(self.test_start_micros),
        }


def split_bounds(
    df: DataFrame, validation_days: int = 7, test_days: int = 7, time_col: str = "tx_datetime"
) -> SplitBounds:
    """Compute the split bounds from the latest non-null time; fail when there is none."""
    latest = df.agg(F.max(micros(time_col)).alias("m")).collect()[0]["m"]
    if latest is None:
        raise EmptySplitError("no transaction time: the table is empty or every time is null")
    test_start = latest - test_days * MICROS_PER_DAY
    return SplitBounds(latest, test_start - validation_days * MICROS_PER_DAY, test_start)


def bounds_frame(spark: SparkSession, bounds: SplitBounds) -> DataFrame:
    """The bounds as a one-row table: max_datetime, validation_start, test_start."""
    return spark.range(1).select(
        bounds.max_datetime.alias("max_datetime"),
        bounds.validation_start.alias("validation_start"),
        bounds.test_start.alias("test_start"),
    )


def split_of(bounds: SplitBounds, time_col: str = "tx_datetime") -> Column:
    """'train', 'validation' or 'test' by time; null for a null time."""
    t = F.col(time_col)
    return (
        F.when(t < bounds.validation_start, F.lit("train"))
        .when(t < bounds.test_start, F.lit("validation"))
        .when(t.isNotNull(), F.lit("test"))
    )


def split_filter(bounds: SplitBounds, split: str, time_col: str = "tx_datetime") -> Column:
    t = F.col(time_col)
    if split == "train":
        return t < bounds.validation_start
    if split == "validation":
        return (t >= bounds.validation_start) & (t < bounds.test_start)
    if split == "test":
        return t >= bounds.test_start
    raise ValueError(f"unknown split {split!r}")


def take_split(df: DataFrame, bounds: SplitBounds, split: str, time_col: str = "tx_datetime") -> DataFrame:
    return df.where(split_filter(bounds, split, time_col))


def class_counts(train: DataFrame, positive_label: int = 1, label_col: str = "tx_fraud") -> DataFrame:
    """One row: total, fraudulent and legitimate rows. Any label other than positive is legitimate."""
    return train.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(label_col) == positive_label).cast("bigint").alias("fraud_rows"),
    ).select("total_rows", "fraud_rows", (F.col("total_rows") - F.col("fraud_rows")).alias("legit_rows"))


@dataclass(frozen=True)
class ClassWeights:
    total_rows: int
    fraud_rows: int
    legit_rows: int

    @property
    def weight_for_legit(self) -> float:
        return self.total_rows / (2.0 * self.legit_rows)

    @property
    def weight_for_fraud(self) -> float:
        return self.total_rows / (2.0 * self.fraud_rows)


def class_weights(train: DataFrame, positive_label: int = 1, label_col: str = "tx_fraud") -> ClassWeights:
    """Balanced weights ``total / (2 * class rows)``; fail naming an empty class."""
    row = class_counts(train, positive_label, label_col).collect()[0]
    if row["total_rows"] == 0:
        raise EmptySplitError("the training split is empty")
    if row["fraud_rows"] == 0:
        raise EmptySplitError("the training split has no fraudulent rows")
    if row["legit_rows"] == 0:
        raise EmptySplitError("the training split has no legitimate rows")
    return ClassWeights(row["total_rows"], row["fraud_rows"], row["legit_rows"])


def weight_column(weights: ClassWeights, positive_label: int = 1, label_col: str = "tx_fraud") -> Column:
    return (
        F.when(F.col(label_col) == positive_label, F.lit(weights.weight_for_fraud))
        .otherwise(F.lit(weights.weight_for_legit))
        .alias("class_weight")
    )


def attach_class_weight(
    train: DataFrame, weights: ClassWeights, positive_label: int = 1, label_col: str = "tx_fraud"
) -> DataFrame:
    """Give each training row its class weight (legitimate for any label other than positive)."""
    return train.withColumn("class_weight", weight_column(weights, positive_label, label_col))


def split_class_summary(df: DataFrame, bounds: SplitBounds, time_col: str = "tx_datetime") -> DataFrame:
    """Rows, fraud rows, fraud share and time range of each split: always three rows."""
    tagged = df.select(split_of(bounds, time_col).alias("_split"), F.col(time_col).alias("_t"), "tx_fraud")
    aggs = []
    for s in SPLITS:
        inside = F.col("_split") == s
        aggs += [
            F.count_if(inside).cast("bigint").alias(f"rows_{s}"),
            F.count_if(inside & (F.col("tx_fraud") == 1)).cast("bigint").alias(f"fraud_{s}"),
            F.min(F.when(inside, F.col("_t"))).alias(f"first_{s}"),
            F.max(F.when(inside, F.col("_t"))).alias(f"last_{s}"),
        ]
    wide = tagged.agg(*aggs)
    entries = [
        F.struct(
            F.lit(s).alias("split"),
            F.col(f"rows_{s}").alias("rows"),
            F.col(f"fraud_{s}").alias("fraud_rows"),
            F.when(F.col(f"rows_{s}") > 0, F.col(f"fraud_{s}") / F.col(f"rows_{s}")).alias("fraud_share"),
            F.col(f"first_{s}").alias("first_datetime"),
            F.col(f"last_{s}").alias("last_datetime"),
        )
        for s in SPLITS
    ]
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
