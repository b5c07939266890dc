"""Live features of a transaction that arrives after later ones of its customer."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from txrisk.operators import windows
from txrisk.streaming.ledger import Ledger
from txrisk.streaming.live import LIVE_COLUMNS, LastSeen, with_history

SCHEMA = "transaction_id long, customer_id long, terminal_id long, tx_datetime timestamp, tx_amount double, tx_fraud int, received_at timestamp"


def made_up(spark, *rows):
    """Rows of (id, customer, day)."""
    start = datetime(2026, 3, 2)
    return spark.createDataFrame([(i, customer, 1, start + timedelta(days=day), 5.0, 0, start + timedelta(days=30)) for i, customer, day in rows], SCHEMA)


def test_a_late_row_finds_a_predecessor_of_any_age(spark, tmp_path):
    ledger, last_seen = Ledger(spark, f"{tmp_path}/seen"), LastSeen(spark, f"{tmp_path}/last_seen")
    batches = [made_up(spark, (1, 7, 0), (2, 7, 1), (3, 7, 20), (4, 8, 2)), made_up(spark, (5, 7, 9), (6, 8, 12), (7, 9, 12))]
    for number, batch in enumerate(batches):
        batch = batch.select(*LIVE_COLUMNS)
        tx = with_history(ledger, last_seen, batch, number)
        found = windows.previous_transaction(tx).join(tx.where("_new").select("transaction_id"), "transaction_id")
        days = {row[0]: row[1] for row in found.select("transaction_id", F.col("customer_seconds_since_prev_tx") / 86_400).collect()}
        last_seen.commit(batch, number)
        ledger.commit(batch, number)
    assert days == {5: 8.0, 6: 10.0, 7: 0.0}
