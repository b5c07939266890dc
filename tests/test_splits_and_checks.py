"""Splits, class weights, ratios and the feature-table checks on small built tables.

Rows built inside these tests are made up for the tests.
"""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from txrisk.functions.ratios import add_relative_features
from txrisk.operators import feature_checks as fc
from txrisk.operators import splits as sp
from txrisk.plans.feature_table import scan_feature_table
from txrisk.schema import FEATURE_TABLE_COLUMNS, MODEL_INPUTS, REQUIRED_COLUMNS
from txrisk.sources.tables import table_path


def utc(*a):
    return datetime(*a, tzinfo=timezone.utc)


def test_ratio_examples(spark):
    df = spark.createDataFrame(
        [(100.0, 49.0, 172.0, 343.0, 3, 7, 2, 3), (5.0, -1.0, 1.0, -1.0, 1, -1, 1, -1)],
        "tx_amount double, customer_avg_amount_today double, customer_amount_sum_5m double, "
        "customer_amount_sum_today double, customer_tx_count_1h bigint, customer_tx_count_today bigint, "
        "customer_unique_terminals_5m bigint, customer_tx_count_5m bigint",
    )
    rows = add_relative_features(df).select(*MODEL_INPUTS[:4]).collect()
    assert tuple(rows[0]) == (2.0, 0.5, 0.375, 0.5)
    assert tuple(rows[1]) == (None, None, None, None)


def test_ratio_requires_inputs(spark):
    with pytest.raises(ValueError, match="tx_amount"):
        add_relative_features(spark.range(1))


def test_bounds_and_split_tags(spark):
    latest = utc(2024, 1, 30, 12)
    rows = [
        (1, latest),
        (2, utc(2024, 1, 23, 12)),
        (3, utc(2024, 1, 23, 11, 59, 59)),
        (4, utc(2024, 1, 16, 12)),
        (5, utc(2024, 1, 16, 11, 59, 59)),
        (6, None),
    ]
    df = spark.createDataFrame(rows, "transaction_id bigint, tx_datetime timestamp")
    b = sp.split_bounds(df)
    d = b.as_datetimes()
    assert d["validation_start"] == utc(2024, 1, 16, 12)
    assert d["test_start"] == utc(2024, 1, 23, 12)
    tags = {r[0]: r[1] for r in df.select("transaction_id", sp.split_of(b)).collect()}
    assert tags == {1: "test", 2: "test", 3: "validation", 4: "validation", 5: "train", 6: None}


def test_bounds_fail_without_times(spark):
    df = spark.createDataFrame([(1, None)], "transaction_id bigint, tx_datetime timestamp")
    with pytest.raises(ValueError):
        sp.split_bounds(df)


def test_balanced_weights(spark):
    df = spark.createDataFrame([(0,)] * 8 + [(1,)] * 2, "tx_fraud int")
    w = sp.class_weights(df)
    assert (w.weight_for_legit, w.weight_for_fraud) == (0.625, 2.5)
    assert w.legit_rows * w.weight_for_legit == w.fraud_rows * w.weight_for_fraud == w.total_rows / 2


def test_weights_count_any_other_label_as_legitimate(spark):
    df = spark.createDataFrame([(0,), (None,), (-1,), (1,)], "tx_fraud int")
    c = sp.class_counts(df).collect()[0]
    assert (c["total_rows"], c["fraud_rows"], c["legit_rows"]) == (4, 1, 3)


def test_missing_class_fails(spark):
    df = spark.createDataFrame([(0,), (0,)], "tx_fraud int")
    with pytest.raises(sp.EmptySplitError, match="fraud"):
        sp.class_weights(df)


def test_split_summary_always_three_rows(spark):
    df = spark.createDataFrame([(1, utc(2024, 1, 30), 1)], "transaction_id bigint, tx_datetime timestamp, tx_fraud int")
    out = {r["split"]: r for r in sp.split_class_summary(df, sp.split_bounds(df)).collect()}
    assert set(out) == {"train", "validation", "test"}
    assert out["train"]["rows"] == 0 and out["train"]["fraud_share"] is None
    assert out["test"]["rows"] == 1 and out["test"]["fraud_share"] == 1.0


def test_scan_names_every_missing_column(spark, tmp_path, sf001):
    df = spark.read.parquet(table_path(sf001, "tx_features")).drop("hour_sin", "tx_fraud")
    path = str(tmp_path / "partial.parquet")
    df.write.parquet(path)
    with pytest.raises(fc.MissingColumnsError) as err:
        scan_feature_table(spark, path)
    assert err.value.missing == ["tx_fraud", "hour_sin"]


def test_validation_report_then_failure(spark, sf001):
    df = spark.read.parquet(table_path(sf001, "tx_features"))
    report = fc.validate_feature_table(df).collect()
    assert [r["column_name"] for r in report] == REQUIRED_COLUMNS
    assert all(r["present"] for r in report)
    with pytest.raises(fc.MissingColumnsError, match="hour_cos"):
        fc.validate_feature_table(df.drop("hour_cos"))
    partial = fc.validate_feature_table(df.drop("hour_cos"), fail=False).collect()
    absent = [r for r in partial if r["column_name"] == "hour_cos"][0]
    assert not absent["present"] and absent["rows"] is None and absent["spark_type"] is None


def test_quarantine_partitions_the_input(spark, odd_dir):
    df = spark.read.parquet(table_path(odd_dir, "tx_features"))
    clean, quarantined = fc.split_quarantine(df)
    assert clean.count() + quarantined.count() == df.count()
    assert set(clean.columns) == set(df.columns)
    reasons = {r[0] for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= set(fc.QUARANTINE_REASONS)


def test_constant_feature_scales_to_zero(spark):
    cols = {c: F.lit(1.0) for c in MODEL_INPUTS}
    base = spark.range(5).withColumns(cols).withColumn("tx_amount", F.col("id").cast("double"))
    z = fc.standardize(base.withColumn("split", F.lit("train")).withColumnRenamed("id", "transaction_id"),
                       F.col("split") == "train").collect()
    assert all(r["hour_sin"] == 0.0 for r in z)
    assert sorted(r["tx_amount"] for r in z)[2] == 0.0


def test_nan_and_null_inputs_are_dropped_infinity_kept(spark, sf001):
    df = spark.read.parquet(table_path(sf001, "tx_features"))
    assembled = fc.assemble_inputs(df)
    assert assembled.columns == ["transaction_id", *MODEL_INPUTS]
    bad = assembled.where(" OR ".join(f"isnan({c}) OR {c} IS NULL" for c in MODEL_INPUTS)).count()
    assert bad == 0
    inf = assembled.where(F.col("customer_terminal_diversity_5m") == float("inf")).count()
    raw_inf = df.where(F.col("customer_terminal_diversity_5m") == float("inf")).count()
    assert inf == raw_inf


def test_feature_table_layout_matches_columns():
    assert len(FEATURE_TABLE_COLUMNS) == 24 and len(MODEL_INPUTS) == 23
    assert all(c in FEATURE_TABLE_COLUMNS for c in REQUIRED_COLUMNS)


def test_split_property_every_timed_row_in_exactly_one(spark, sf001):
    df = spark.read.parquet(table_path(sf001, "tx_features"))
    b = sp.split_bounds(df)
    total = df.where(F.col("tx_datetime").isNotNull()).count()
    parts = sum(sp.take_split(df, b, s).count() for s in sp.SPLITS)
    assert parts == total
    assert b.test_start_micros - b.validation_start_micros == 7 * 86_400_000_000
    assert b.max_micros - b.test_start_micros == int(timedelta(days=7).total_seconds() * 1e6)
