"""Look-back window features: hand-worked edges and a brute-force comparison."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import types as T

from txrisk.functions.time import MICROS_PER_MINUTE
from txrisk.operators import windows

SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("terminal_id", T.LongType()),
        T.StructField("tx_datetime", T.TimestampType()),
        T.StructField("tx_amount", T.DoubleType()),
    ]
)


def ts(s: str) -> datetime:
    return datetime.fromisoformat(s).replace(tzinfo=timezone.utc)


# Made-up transactions of one customer; the last two share an instant.
EDGE_ROWS = [
    (1, 7, 1, ts("2024-01-01 10:00:00"), 10.0),
    (2, 7, 2, ts("2024-01-01 10:05:00"), 20.0),
    (3, 7, 2, ts("2024-01-01 10:05:01"), 30.0),
    (4, 7, 3, ts("2024-01-01 11:00:00"), 40.0),
    (5, 7, 1, ts("2024-01-02 00:00:00"), 50.0),
    (6, 7, 4, ts("2024-01-02 09:00:00"), 60.0),
    (7, 7, 5, ts("2024-01-02 09:00:00"), 70.0),
]

# count 5m, sum 5m, terminals 5m, count 1h, terminals 24h, sum today, seconds since previous
EDGE_EXPECTED = {
    1: (1, 10.0, 1, 1, 1, 10.0, 0.0),
    2: (2, 30.0, 2, 2, 2, 30.0, 300.0),
    3: (2, 50.0, 1, 3, 2, 60.0, 1.0),
    4: (1, 40.0, 1, 4, 3, 100.0, 3299.0),
    5: (1, 50.0, 1, 1, 3, 50.0, 46800.0),
    6: (2, 130.0, 2, 2, 5, 180.0, 32400.0),
    7: (2, 130.0, 2, 2, 5, 180.0, 0.0),
}


@pytest.mark.parametrize("bucket_minutes", [1, 60, 24 * 60 * 7])
def test_hand_worked_edges(spark, bucket_minutes):
    tx = spark.createDataFrame(EDGE_ROWS, SCHEMA)
    b = bucket_minutes * MICROS_PER_MINUTE
    feats = windows.build_features(tx.withColumn("tx_fraud", tx.customer_id * 0), ts("2024-01-01 00:00:00"), b)
    got = {
        r["transaction_id"]: (
            r["customer_tx_count_5m"],
            r["customer_amount_sum_5m"],
            r["customer_unique_terminals_5m"],
            r["customer_tx_count_1h"],
            r["customer_unique_terminals_24h"],
            r["customer_amount_sum_today"],
            r["customer_seconds_since_prev_tx"],
        )
        for r in feats.collect()
    }
    assert got == EDGE_EXPECTED


def brute_force(rows):
    """Frame-by-frame features over plain Python lists."""
    out = {}
    for tid, cust, term, t, amt in rows:
        mine = [r for r in rows if r[1] == cust and r[3] <= t]

        def frame(d):
            return [r for r in mine if r[3] >= t - d]

        res = {}
        for name, d in (("5m", timedelta(minutes=5)), ("1h", timedelta(hours=1)), ("24h", timedelta(hours=24))):
            f = frame(d)
            res[f"rows_{name}"] = len(f)
            res[f"sum_{name}"] = round(sum(r[4] for r in f if r[4] is not None), 2)
            res[f"terms_{name}"] = len({r[2] for r in f if r[2] is not None})
        today = [r for r in mine if r[3].date() == t.date()]
        amounts = [r[4] for r in today if r[4] is not None]
        res["rows_today"] = len(today)
        res["sum_today"] = round(sum(amounts), 2)
        res["avg_today"] = (sum(amounts) / len(amounts)) if amounts else None
        earlier = [r for r in rows if r[1] == cust and (r[3], r[0]) < (t, tid)]
        prev = max(earlier, key=lambda r: (r[3], r[0])) if earlier else None
        res["has_prev"] = 1 if prev else 0
        res["gap"] = (t - prev[3]).total_seconds() if prev else 0.0
        out[tid] = res
    return out


def random_rows(seed: int, n: int = 120):
    """Made-up timelines: two busy customers, ties, null terminals and null or negative amounts."""
    rng = random.Random(seed)
    base = ts("2024-03-01 00:00:00")
    rows = []
    t = base
    for i in range(n):
        t = t + timedelta(seconds=rng.choice([0, 0, 1, 30, 90, 299, 300, 301, 600, 3599, 3600, 3601, 20000]))
        cust = rng.choice([1, 1, 1, 2, 2, 3])
        term = rng.choice([None, 10, 11, 12, 13])
        amt = rng.choice([None, 0.0, -5.25, 1.01, 19.99, 250.5])
        micro = rng.choice([0, 0, 1, 999_999])
        rows.append((1000 + i, cust, term, t + timedelta(microseconds=micro), amt))
    return rows


@pytest.mark.parametrize("seed,bucket_minutes", [(1, 1), (2, 7), (3, 60), (4, 24 * 60)])
def test_matches_brute_force(spark, seed, bucket_minutes):
    rows = random_rows(seed)
    tx = spark.createDataFrame(rows, SCHEMA)
    b = bucket_minutes * MICROS_PER_MINUTE
    w = windows.customer_window_totals(
        tx, {"5m": windows.SPANS["5m"], "1h": windows.SPANS["1h"], "24h": windows.SPANS["24h"]},
        terminal_spans=windows.SPANS, today=True, bucket_micros=b,
    )
    prev = {r["transaction_id"]: r for r in windows.previous_transaction(tx, b).collect()}
    want = brute_force(rows)
    for r in w.collect():
        e = want[r["transaction_id"]]
        for name in ("5m", "1h", "24h"):
            assert r[f"rows_{name}"] == e[f"rows_{name}"]
            assert r[f"cents_{name}"] / 100.0 == pytest.approx(e[f"sum_{name}"], abs=1e-9)
            assert r[f"terminals_{name}"] == e[f"terms_{name}"]
        assert r["rows_today"] == e["rows_today"]
        assert r["cents_today"] / 100.0 == pytest.approx(e["sum_today"], abs=1e-9)
        p = prev[r["transaction_id"]]
        assert p["customer_has_prev_tx"] == e["has_prev"]
        assert p["customer_seconds_since_prev_tx"] == pytest.approx(e["gap"], abs=1e-9)


def test_later_rows_never_change_earlier_features(spark):
    rows = random_rows(9)
    cut = rows[len(rows) // 2][3]
    early = [r for r in rows if r[3] < cut]
    origin = ts("2024-03-01 00:00:00")

    def feats(rs):
        df = spark.createDataFrame(rs, SCHEMA)
        out = windows.build_features(df.withColumn("tx_fraud", df.customer_id * 0), origin)
        return {r["transaction_id"]: r.asDict() for r in out.collect()}

    full = feats(rows)
    part = feats(early)
    for tid, vals in part.items():
        assert full[tid] == vals
