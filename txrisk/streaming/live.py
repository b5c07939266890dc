"""Live per-customer features and scoring on the transaction stream.

Each micro-batch keeps the first-received copy of new transactions (a
``Ledger``), then computes their features with the same exact operators as the
batch feature job, over the new rows plus the stored history they can see:
earlier rows of the same customers within the 24-hour look-back, and each
customer's latest earlier row for the time-since-previous feature. Features
are those known when a transaction arrives; results of each batch replace that
batch's partition, so replays never duplicate.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from txrisk.functions.time import MICROS_PER_DAY, micros
from txrisk.operators import windows
from txrisk.plans.features import TRAINING_ORIGIN
from txrisk.plans.scoring import apply_bundle, load_bundle
from txrisk.plans.training import load_time_origin
from txrisk.streaming.jobs import _run, read_payment_stream
from txrisk.streaming.ledger import Ledger
from txrisk.streaming.segments import Segments

LIVE_COLUMNS = ["transaction_id", "customer_id", "terminal_id", "tx_datetime", "tx_amount", "tx_fraud", "received_at"]


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("_batch", F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_batch")
        .parquet(path)
    )


def latest_rows(rows: DataFrame) -> DataFrame:
    """Each customer's latest transaction, the one with the largest id on equal times."""
    others = [c for c in LIVE_COLUMNS if c != "customer_id"]
    latest = F.max_by(F.struct(*others), F.struct("tx_datetime", "transaction_id"))
    return rows.groupBy("customer_id").agg(latest.alias("_r")).select("customer_id", "_r.*").select(*LIVE_COLUMNS)


class LastSeen:
    """Each customer's latest timed transaction.

    A micro-batch writes only the customers that it has rows of. Older batches are
    merged to one row per customer, so what a batch reads follows the number
    of customers, not of transactions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.segments = Segments(spark, path, "customer_id", latest_rows)

    def before(self, batch_id: int, customers: DataFrame) -> DataFrame | None:
        """The latest rows of ``customers`` in the batches before ``batch_id``; None for the first batch."""
        rows = self.segments.before(batch_id)
        return None if rows is None else latest_rows(rows.join(customers, "customer_id", "left_semi"))

    def commit(self, fresh: DataFrame, batch_id: int) -> None:
        self.segments.commit(latest_rows(fresh.where(F.col("tx_datetime").isNotNull())), batch_id)


def with_history(
    ledger: Ledger,
    last_seen: LastSeen,
    fresh: DataFrame,
    batch_id: int,
    lookback_micros: int = MICROS_PER_DAY,
) -> DataFrame:
    """``fresh`` plus the stored rows its features can depend on, flagged by ``_new``.

    Those are the same customers' earlier rows within the look-back (read from
    the ledger's date partitions of the look-back only) and each customer's
    latest earlier row (from ``LastSeen``),
    which the time-since-previous feature needs when the gap is longer. Only for
    customers with a row that arrives after later ones, the latest row before
    the look-back is searched in the whole ledger.
    """
    timed = fresh.where(F.col("tx_datetime").isNotNull())
    new = timed.withColumn("_new", F.lit(True))
    stored = ledger.stored()
    if stored is None:
        return new
    lo = timed.agg(F.min(micros("tx_datetime")).alias("lo")).collect()[0]["lo"]
    if lo is None:
        return new
    start = lo - lookback_micros
    first_day = F.date_from_unix_date(F.lit(start // MICROS_PER_DAY).cast("int"))
    customers = timed.select("customer_id").distinct()
    recent = (
        stored.where((F.col("_batch") < batch_id) & (F.col("_date") >= first_day))
        .where(micros("tx_datetime") >= F.lit(start))
        .select(*LIVE_COLUMNS)
        .join(customers, "customer_id", "left_semi")
    )
    parts = [recent]
    latest = last_seen.before(batch_id, customers)
    if latest is not None:
        parts.append(latest)
        first = timed.groupBy("customer_id").agg(F.min("tx_datetime").alias("first"))
        late = latest.join(first, "customer_id").where("tx_datetime > first").select("customer_id").persist()
        if not late.isEmpty():
            before = stored.where((F.col("_batch") < batch_id) & (F.col("_date") <= first_day) & (micros("tx_datetime") < F.lit(start)))
            row = F.struct("tx_datetime", "transaction_id", *[c for c in LIVE_COLUMNS if c not in ("tx_datetime", "transaction_id", "customer_id")])
            before = before.join(late, "customer_id", "left_semi").groupBy("customer_id").agg(F.max(row).alias("row"))
            parts.append(before.select("customer_id", "row.*").select(*LIVE_COLUMNS))
    history = parts[0]
    for p in parts[1:]:
        history = history.unionByName(p)
    history = history.dropDuplicates(["transaction_id"]).withColumn("_new", F.lit(False))
    return new.unionByName(history.select(*new.columns))


def stream_velocity_features(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    max_files: int | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """5-minute, 1-hour and 24-hour velocity and terminal features of each arriving transaction."""
    ledger = Ledger(spark, f"{out}/seen")
    last_seen = LastSeen(spark, f"{out}/last_seen")
    feats = f"{out}/features"

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = ledger.fresh(batch.select(*LIVE_COLUMNS), batch_id).persist()
        try:
            tx = with_history(ledger, last_seen, fresh, batch_id)
            w = windows.with_window_totals(tx, windows.SPANS, terminal_spans=windows.SPANS)
            result = w.where("_new").select(
                "transaction_id",
                "customer_id",
                "tx_datetime",
                F.col("rows_5m").alias("customer_tx_count_5m"),
                F.col("rows_1h").alias("customer_tx_count_1h"),
                (F.col("cents_5m") / F.lit(100.0)).alias("customer_amount_sum_5m"),
                (F.col("cents_1h") / F.lit(100.0)).alias("customer_amount_sum_1h"),
                F.col("rows_24h").alias("customer_tx_count_24h"),
                (F.col("cents_24h") / F.lit(100.0)).alias("customer_amount_sum_24h"),
                F.col("terminals_5m").alias("customer_unique_terminals_5m"),
                F.col("terminals_1h").alias("customer_unique_terminals_1h"),
                F.col("terminals_24h").alias("customer_unique_terminals_24h"),
                (F.col("terminals_5m") / F.col("rows_5m")).alias("customer_terminal_diversity_5m"),
                (F.col("terminals_1h") / F.col("rows_1h")).alias("customer_terminal_diversity_1h"),
            )
            _write_batch(result, feats, batch_id)
            last_seen.commit(fresh, batch_id)
            ledger.commit(fresh, batch_id)
        finally:
            fresh.unpersist()

    _run(read_payment_stream(spark, source, max_files, pattern).writeStream.foreachBatch(merge), checkpoint)
    return spark.read.parquet(feats).drop("_batch")


def _score_and_flag_writer(
    spark: SparkSession,
    source: str,
    bundle_path: str,
    out: str,
    origin: datetime | None,
    max_files: int | None,
    pattern: str | None,
):
    model, policy = load_bundle(spark, bundle_path)
    origin = origin or load_time_origin(spark, bundle_path) or TRAINING_ORIGIN
    ledger = Ledger(spark, f"{out}/seen")
    last_seen = LastSeen(spark, f"{out}/last_seen")
    features_path = f"{out}/features"
    flagged = f"{out}/flagged"

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = ledger.fresh(batch.select(*LIVE_COLUMNS), batch_id).persist()
        try:
            tx = with_history(ledger, last_seen, fresh, batch_id)
            new = windows.build_features(tx.drop("received_at"), origin, carry=["_new"]).where("_new").drop("_new")
            # The batch's features are stored first: the scoring plan then starts
            # from a plain scan, and the features stay available for audit.
            _write_batch(new, features_path, batch_id)
            stored = spark.read.parquet(features_path).where(F.col("_batch") == batch_id).drop("_batch")
            scored = apply_bundle(model, policy, stored).select(
                "transaction_id", "customer_id", "tx_datetime", "fraud_score", "prediction"
            )
            _write_batch(scored, flagged, batch_id)
            last_seen.commit(fresh, batch_id)
            ledger.commit(fresh, batch_id)
        finally:
            fresh.unpersist()

    return read_payment_stream(spark, source, max_files, pattern).writeStream.foreachBatch(merge)


def stream_score_and_flag(
    spark: SparkSession,
    source: str,
    bundle_path: str,
    out: str,
    checkpoint: str,
    origin: datetime | None = None,
    max_files: int | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Score each arriving transaction with a saved bundle and flag it by the bundle's policy.

    Time offsets count from ``origin``, by default the one stored with the bundle.
    Processes the files present and returns the flagged table; ``start_score_and_flag``
    runs the same stream continuously.
    """
    _run(_score_and_flag_writer(spark, source, bundle_path, out, origin, max_files, pattern), checkpoint)
    return spark.read.parquet(f"{out}/flagged").drop("_batch")


def start_score_and_flag(
    spark: SparkSession,
    source: str,
    bundle_path: str,
    out: str,
    checkpoint: str,
    interval: str = "5 seconds",
    origin: datetime | None = None,
    pattern: str | None = None,
) -> StreamingQuery:
    """Start live scoring with a processing-time trigger; returns the running query."""
    writer = _score_and_flag_writer(spark, source, bundle_path, out, origin, None, pattern)
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=interval).start()
