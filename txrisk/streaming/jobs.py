"""Streaming jobs: ingestion, hourly volume, policy monitoring, velocity features, live scoring.

Each job reads its source as a file stream with a declared schema, keeps a
checkpoint so a restart resumes where it stopped, and runs until the files
present are processed (``availableNow``); scheduled repeatedly or with a
processing-time trigger it follows a live feed. Outputs are exactly-once:
either a ledger replaced per micro-batch or Spark's own state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.scores import fraud_score, usable_score
from txrisk.functions.time import MICROS_PER_HOUR, micros, utc_date
from txrisk.schema import PAYMENTS_SCHEMA, SCORE_LOG_SCHEMA
from txrisk.streaming.ledger import Ledger


def _run(query_builder, checkpoint: str):
    writer = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    q = writer.start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return q


def _reader(spark: SparkSession, schema, max_files: int | None, pattern: str | None):
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader


def read_payment_stream(
    spark: SparkSession, source: str, max_files: int | None = None, pattern: str | None = None
) -> DataFrame:
    """Raw transaction files arriving in folder ``source`` (optionally only names matching ``pattern``)."""
    return _reader(spark, PAYMENTS_SCHEMA, max_files, pattern).parquet(source)


def stream_ingest_transactions(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files: int | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Stream raw files into ``table``: one row per transaction, the first received copy."""
    ledger = Ledger(spark, table)

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = ledger.fresh(batch, batch_id).persist()
        try:
            ledger.commit(fresh, batch_id)
        finally:
            fresh.unpersist()

    _run(read_payment_stream(spark, source, max_files, pattern).writeStream.foreachBatch(merge), checkpoint)
    return ledger.read()


def stream_hourly_volume(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    close_after_hours: float = 2.0,
    max_files: int | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Hourly counts, spend and fraud of the first-received copies, closing each hour late.

    A row counts in its UTC hour window only if it was received before the
    window end plus ``close_after_hours``; otherwise it is counted as dropped.
    Each micro-batch stores its fresh ids and its partial window totals under
    its batch id, so a replay replaces rather than adds.
    """
    ids = Ledger(spark, f"{out}/ids")
    parts_path = f"{out}/parts"
    close_us = int(close_after_hours * MICROS_PER_HOUR)

    def merge(batch: DataFrame, batch_id: int) -> None:
        cols = ["transaction_id", "tx_datetime", "tx_amount", "tx_fraud", "received_at"]
        fresh = ids.fresh(batch.select(*cols), batch_id).persist()
        try:
            ids.commit(fresh.select("transaction_id", "tx_datetime", "received_at"), batch_id)
            start = F.floor(micros("tx_datetime") / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR)
            on_time = micros("received_at") < start + F.lit(MICROS_PER_HOUR + close_us)
            parts = (
                fresh.where(F.col("tx_datetime").isNotNull())
                .groupBy(start.alias("_start"))
                .agg(
                    F.count_if(on_time).cast("bigint").alias("rows"),
                    F.sum(F.when(on_time, F.col("tx_amount"))).alias("amount_sum"),
                    F.count_if(on_time & (F.col("tx_fraud") == 1)).cast("bigint").alias("fraud_rows"),
                    F.count_if(~on_time).cast("bigint").alias("late_dropped"),
                )
                .withColumn("_batch", F.lit(int(batch_id)).cast("bigint"))
            )
            (
                parts.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("_batch")
                .parquet(parts_path)
            )
        finally:
            fresh.unpersist()

    _run(read_payment_stream(spark, source, max_files, pattern).writeStream.foreachBatch(merge), checkpoint)
    return hourly_volume_result(spark, out)


def hourly_volume_result(spark: SparkSession, out: str) -> DataFrame:
    """Final hourly totals from the stored per-batch partials."""
    parts = spark.read.parquet(f"{out}/parts")
    return (
        parts.groupBy("_start")
        .agg(
            F.sum("rows").alias("rows"),
            F.coalesce(F.sum("amount_sum"), F.lit(0.0)).alias("amount_sum"),
            F.sum("fraud_rows").alias("fraud_rows"),
            F.sum("late_dropped").alias("late_dropped"),
        )
        .where(F.col("rows") > 0)
        .select(
            F.timestamp_micros(F.col("_start")).alias("window_start"),
            F.col("rows").cast("bigint").alias("rows"),
            "amount_sum",
            F.col("fraud_rows").cast("bigint").alias("fraud_rows"),
            F.col("late_dropped").cast("bigint").alias("late_dropped"),
        )
    )


def stream_policy_monitor(
    spark: SparkSession,
    score_source: str,
    labels: DataFrame,
    out: str,
    checkpoint: str,
    threshold: float = 0.5,
    max_files: int | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Running daily confusion counts of each model version, from the score stream.

    A stream-static join attaches 0/1 labels; ``dropDuplicates`` on
    ``score_id`` (state kept in the checkpoint) counts a repeated score once;
    a streaming aggregation keeps the per-(version, day) counts. Each trigger
    rewrites the complete result table, so restarts never double count.
    """
    scores = _reader(spark, SCORE_LOG_SCHEMA, max_files, pattern).parquet(score_source).dropDuplicates(["score_id"])
    scored = scores.withColumn("fraud_score", fraud_score("probability")).where(usable_score(F.col("fraud_score")))
    joined = scored.join(labels, "transaction_id", "inner")
    flagged = F.col("fraud_score") >= F.lit(float(threshold))
    pos = F.col("label") == 1
    counts = joined.groupBy("model_version", utc_date("scored_at").alias("score_date")).agg(
        F.count_if(flagged & pos).cast("bigint").alias("tp"),
        F.count_if(flagged & ~pos).cast("bigint").alias("fp"),
        F.count_if(~flagged & ~pos).cast("bigint").alias("tn"),
        F.count_if(~flagged & pos).cast("bigint").alias("fn"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/counts")

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return policy_monitor_result(spark, out)


def policy_monitor_result(spark: SparkSession, out: str) -> DataFrame:
    c = spark.read.parquet(f"{out}/counts")
    return c.select(
        "model_version",
        "score_date",
        "tp",
        "fp",
        "tn",
        "fn",
        F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).alias("recall"),
        F.when(F.col("fp") + F.col("tn") > 0, F.col("fp") / (F.col("fp") + F.col("tn"))).alias("fpr"),
    )
