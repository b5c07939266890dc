"""Batch ingestion and streaming jobs: reruns, restarts and replays leave exact results.

Feeds are the test tables re-cut into arrival-ordered files; the bundle policy
and the mistyped copy of the feed are made up for the tests.
"""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same, duck
from txrisk.plans.stream_jobs import STREAM_HOURLY_VOLUME_SQL, STREAM_INGEST_TRANSACTIONS_SQL, STREAM_POLICY_MONITOR_SQL
from txrisk.sources.scores import transaction_labels
from txrisk.sources.tables import table_path
from txrisk.streaming import jobs
from txrisk.streaming.ledger import Ledger


def arrival_files(src: str, out_dir: str, order: str, parts: int) -> list[str]:
    """Write the table's rows as ``parts`` files in arrival order (as a feed would deliver them)."""
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, sort_keys=[(order, "ascending")]))
    os.makedirs(out_dir, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), p)
        paths.append(p)
    return paths


def test_stream_ingest_survives_restart(spark, sf001, tmp_path):
    feed = str(tmp_path / "feed")
    staged = arrival_files(table_path(sf001, "payments"), str(tmp_path / "staged"), "received_at", 4)
    os.makedirs(feed)
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    for p in staged[:2]:
        os.link(p, os.path.join(feed, os.path.basename(p)))
    jobs.stream_ingest_transactions(spark, feed, table, ckpt, max_files=1)
    for p in staged[2:]:
        os.link(p, os.path.join(feed, os.path.basename(p)))
    result = jobs.stream_ingest_transactions(spark, feed, table, ckpt, max_files=1)
    assert_same(result, duck(sf001), STREAM_INGEST_TRANSACTIONS_SQL)


def test_replayed_batch_is_not_duplicated(spark, sf001, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    rows = spark.read.parquet(table_path(sf001, "payments"))
    first = rows.where(F.col("received_at") < F.lit("2026-04-01"))
    second = rows.where(F.col("received_at") >= F.lit("2026-04-01"))
    ledger.commit(ledger.fresh(first, 0), 0)
    ledger.commit(ledger.fresh(second, 1), 1)
    ledger.commit(ledger.fresh(second, 1), 1)
    stored = ledger.read()
    assert stored.count() == stored.select("transaction_id").distinct().count() == rows.select("transaction_id").distinct().count()


def test_stream_hourly_volume_matches_sql_after_restart(spark, sf001, tmp_path):
    staged = arrival_files(table_path(sf001, "payments"), str(tmp_path / "staged"), "received_at", 3)
    feed = str(tmp_path / "feed")
    os.makedirs(feed)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.link(staged[0], os.path.join(feed, "a.parquet"))
    jobs.stream_hourly_volume(spark, feed, out, ckpt, max_files=1)
    for i, p in enumerate(staged[1:]):
        os.link(p, os.path.join(feed, f"b{i}.parquet"))
    result = jobs.stream_hourly_volume(spark, feed, out, ckpt, max_files=1)
    assert_same(result, duck(sf001), STREAM_HOURLY_VOLUME_SQL)


def test_stream_policy_monitor_matches_sql_after_restart(spark, sf001, tmp_path):
    staged = arrival_files(table_path(sf001, "score_log"), str(tmp_path / "staged"), "scored_at", 3)
    feed = str(tmp_path / "feed")
    os.makedirs(feed)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    labels = transaction_labels(spark.read.parquet(table_path(sf001, "payments"))).select("transaction_id", "label")
    os.link(staged[0], os.path.join(feed, "a.parquet"))
    jobs.stream_policy_monitor(spark, feed, labels, out, ckpt, max_files=1)
    for i, p in enumerate(staged[1:]):
        os.link(p, os.path.join(feed, f"b{i}.parquet"))
    result = jobs.stream_policy_monitor(spark, feed, labels, out, ckpt, max_files=1)
    assert_same(result, duck(sf001), STREAM_POLICY_MONITOR_SQL)


def test_stream_velocity_features_equal_batch_in_order(spark, sf001, tmp_path):
    from txrisk.plans.features import ROLLING_24H_CUSTOMER_STATS_SQL, UNIQUE_TERMINALS_SQL, VELOCITY_COUNTS_SQL
    from txrisk.streaming import live

    staged = arrival_files(table_path(sf001, "payments"), str(tmp_path / "staged"), "tx_datetime", 4)
    feed = str(tmp_path / "feed")
    os.makedirs(feed)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.link(staged[0], os.path.join(feed, "a.parquet"))
    live.stream_velocity_features(spark, feed, out, ckpt, max_files=1)
    for i, p in enumerate(staged[1:]):
        os.link(p, os.path.join(feed, f"b{i}.parquet"))
    result = live.stream_velocity_features(spark, feed, out, ckpt, max_files=1)
    con = duck(sf001)
    assert_same(result.select("transaction_id", "customer_tx_count_5m", "customer_tx_count_1h"), con, VELOCITY_COUNTS_SQL)
    rolling = result.select(
        "transaction_id", F.col("customer_amount_sum_24h"), F.col("customer_tx_count_24h")
    )
    assert_same(
        rolling,
        con,
        f"SELECT transaction_id, customer_amount_sum_24h, customer_tx_count_24h FROM ({ROLLING_24H_CUSTOMER_STATS_SQL}) r",
    )
    assert_same(
        result.select(
            "transaction_id",
            "customer_unique_terminals_5m",
            "customer_unique_terminals_1h",
            "customer_unique_terminals_24h",
        ),
        con,
        UNIQUE_TERMINALS_SQL,
    )
