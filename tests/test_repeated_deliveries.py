"""Late copies, folder tables, differing files and constant columns."""

import pytest
from pyspark.sql import functions as F

from txrisk.operators.feature_checks import standardize
from txrisk.plans import stream_jobs
from txrisk.schema import MODEL_INPUTS


@pytest.fixture(scope="module")
def feed(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/payments.parquet")


def test_stream_reads_a_table_of_part_files(spark, feed, tmp_path):
    feed.repartition(3).write.parquet(f"{tmp_path}/payments.parquet")
    table = stream_jobs.stream_ingest_transactions_job(spark, str(tmp_path))
    assert table.count() == feed.select("transaction_id").distinct().count()


@pytest.mark.parametrize("value", [0.1, 0.397])
def test_constant_columns_standardise_to_zero(spark, value):
    rows = spark.range(0, 1000, 1, 7).select("id", *[F.lit(value).alias(c) for c in MODEL_INPUTS])
    result = standardize(rows, F.lit(True), keep=("id",))
    assert result.where(" or ".join(f"{c} != 0" for c in MODEL_INPUTS)).count() == 0
