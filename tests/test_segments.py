"""Merged segments of micro-batches: complete at every batch, few to open, safe to run again."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from txrisk.streaming.ledger import Ledger
from txrisk.streaming.live import LIVE_COLUMNS, LastSeen
from txrisk.streaming.segments import Segments


@pytest.mark.parametrize("fanout", [2, 3, 8])
def test_segments_cover_each_earlier_batch_once(fanout):
    segments = Segments(None, "ids", "id", fanout=fanout)
    written = set()
    for batch in range(700):
        covered = []
        for path in segments.paths_before(batch):
            assert path in written
            first, last = path.removeprefix("ids/batches-").split("-to-")
            covered += range(int(first), int(last) + 1)
        assert covered == list(range(batch))
        size = 1
        while (batch + 1) % size == 0:
            written.add(segments._path(batch + 1 - size, size))
            size *= fanout
    # Over 700 batches, a batch never opens more than fanout - 1 segments of each size.
    sizes = next(k for k in range(1, 12) if fanout**k > 700)
    assert max(len(segments.paths_before(batch)) for batch in range(700)) <= (fanout - 1) * sizes


def made_up(spark, rows):
    """Rows of (id, customer, hour)."""
    start = datetime(2026, 3, 2)
    schema = "transaction_id long, customer_id long, terminal_id long, tx_datetime timestamp, tx_amount double, tx_fraud int, received_at timestamp"
    return spark.createDataFrame(
        [(i, c, 1, None if h is None else start + timedelta(hours=h), 5.0, 0, start) for i, c, h in rows], schema
    ).select(*LIVE_COLUMNS)


def test_ids_and_latest_rows_after_merges_and_a_replay(spark, tmp_path):
    ledger, last_seen = Ledger(spark, f"{tmp_path}/seen"), LastSeen(spark, f"{tmp_path}/last")
    ledger.ids.fanout = last_seen.segments.fanout = 2
    batches = [
        [(1, 1, 5), (2, 2, 1)],
        [(2, 2, 1), (3, 1, 4)],
        [(4, 3, None), (1, 1, 5)],
        [(5, 1, 5), (9, 2, 0)],
        [(5, 1, 5), (6, 2, 7), (4, 3, None)],
    ]
    seen, latest = set(), {}
    customers = spark.createDataFrame([(1,), (2,), (3,)], "customer_id long")
    for number, rows in enumerate(batches):
        batch = made_up(spark, rows)
        for attempt in range(2 if number in (1, 3) else 1):
            fresh = ledger.fresh(batch, number).persist()
            assert {r.transaction_id for r in fresh.collect()} == {i for i, *_ in rows} - seen, (number, attempt)
            last_seen.commit(fresh, number)
            ledger.commit(fresh, number)
            fresh.unpersist()
        for i, customer, hour in rows:
            if i not in seen and hour is not None:
                latest[customer] = max(latest.get(customer, (-1, -1)), (hour, i))
        seen |= {i for i, *_ in rows}
        found = last_seen.before(number + 1, customers).select("customer_id", "transaction_id").collect()
        assert {r[0]: r[1] for r in found} == {customer: i for customer, (_, i) in latest.items()}
    assert sorted(r.transaction_id for r in ledger.read().select("transaction_id").collect()) == sorted(seen)
    assert ledger.read().where(F.col("tx_datetime").isNull()).count() == 1


def test_a_batch_writes_one_file_for_each_date(spark, tmp_path):
    """However many tasks its rows come from."""
    rows = spark.range(0, 400, numPartitions=8).selectExpr(
        "id as transaction_id", "timestamp_seconds(1767225600 + id % 4 * 86400) as tx_datetime", "timestamp_seconds(1767571200) as received_at"
    )
    Ledger(spark, f"{tmp_path}/ledger").commit(rows, 0)
    dates = list((tmp_path / "ledger").glob("_date=*"))
    assert len(dates) == 4
    assert all(len(list(date.glob("_batch=0/*.parquet"))) == 1 for date in dates)
