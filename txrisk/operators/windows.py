"""Per-customer look-back features of the fraud model, computed from raw transactions.

For a transaction of customer c at time t, ``W(d)`` is c's transactions with
time in ``[t - d, t]`` at microsecond precision: closed at both ends, so the
row itself and rows at the same instant count, and later rows never do. The
"today" frame is c's rows on the same UTC date with time at or before t.

All features are exact. A total over W(d) is the running total up to t minus the
running total before t - d, and both only ever grow by the next row. Amounts are
summed as integer cents, so sums are exact to the cent. For distinct terminals, a use of
terminal k at time u keeps k present in windows ending in ``[u, u + d]``. Where such
intervals overlap they form one, which arrives with its first use and leaves d after its
last. The distinct count at t is the arrivals so far minus those that have left.
No frame is evaluated row by row, so a busy customer costs the same per row as a quiet one.

Each customer's timeline is cut into buckets, which also get the rows just before them
that their own rows look back to. So one shuffle brings together all that a
transaction sees, and no task has to hold a whole customer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from txrisk.functions.time import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    cyclical_hour,
    micros,
    time_offsets,
)
from txrisk.operators.timeline import DEFAULT_BUCKET_MICROS, previous_and_next, time_bucket

# Look-back spans of the model's velocity features.
SPANS = {"5m": 5 * MICROS_PER_MINUTE, "1h": MICROS_PER_HOUR, "24h": MICROS_PER_DAY}


def with_window_totals(
    tx: DataFrame,
    spans: Mapping[str, int] | None = None,
    terminal_spans: Mapping[str, int] | None = None,
    today: bool = False,
    previous: bool = False,
    bucket_micros: int = DEFAULT_BUCKET_MICROS,
    tasks: int | None = None,
) -> DataFrame:
    """Add exact look-back totals to each transaction.

    ``tx`` holds one row per transaction with ``customer_id``, ``tx_datetime``
    (non-null), ``tx_amount`` and, when ``terminal_spans`` is given,
    ``terminal_id``. Its columns stay, and these are added:

    * per span s of ``spans``: ``rows_s`` (rows in W(s)), ``cents_s`` (sum of
      non-null amounts in cents) and ``amounts_s`` (rows with an amount);
    * per span s of ``terminal_spans``: ``terminals_s``, distinct non-null terminals in W(s);
    * with ``today``: ``rows_today``, ``cents_today`` and ``amounts_today``;
    * with ``previous``: ``customer_has_prev_tx``, whether the customer had an earlier
      transaction by (time, id), and ``customer_seconds_since_prev_tx``. This reads ``tx`` twice.

    The timelines are dealt over ``tasks`` tasks; without it, Spark chooses by the size of their rows.
    """
    spans = dict(spans or {})
    terminal_spans = dict(terminal_spans or {})
    reach = max([*spans.values(), *terminal_spans.values(), MICROS_PER_DAY if today else 0])
    ts, bucket = F.col("_ts"), ["customer_id", "_bucket"]

    # A row also goes to the later buckets whose rows can look back to it.
    own = time_bucket(ts, bucket_micros)
    timed = tx.where("customer_id is not null").withColumn("_ts", micros("tx_datetime"))
    rows = timed.withColumn("_bucket", F.explode(F.sequence(own, time_bucket(ts + reach, bucket_micros))))
    rows = rows.repartition(tasks, *bucket) if tasks else rows.repartition(*bucket)
    added = {}

    along = Window.partitionBy(*bucket).orderBy("_ts")
    upto_now = along.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    measures = {
        "rows": F.lit(1).cast("bigint"),
        "cents": F.round(F.col("tx_amount") * 100).cast("bigint"),
        "amounts": F.col("tx_amount").isNotNull().cast("bigint"),
    }

    def total(value: Column, frame: WindowSpec) -> Column:
        return F.coalesce(F.sum(value).over(frame), F.lit(0).cast("bigint"))

    def before(span: int) -> WindowSpec:
        return along.rangeBetween(Window.unboundedPreceding, -span - 1)

    for name, span in spans.items():
        added |= {f"{m}_{name}": total(value, upto_now) - total(value, before(span)) for m, value in measures.items()}
    if terminal_spans:
        uses = Window.partitionBy(*bucket, "terminal_id").orderBy("_ts")
        rows = rows.withColumns({"_since": ts - F.lag("_ts").over(uses), "_until": F.lead("_ts").over(uses) - ts})
        for name, span in terminal_spans.items():
            arrives, leaves = (
                (F.col("terminal_id").isNotNull() & (F.col(gap).isNull() | (F.col(gap) > span))).cast("bigint") for gap in ("_since", "_until")
            )
            added[f"terminals_{name}"] = total(arrives, upto_now) - total(leaves, before(span))
    if today:
        day = Window.partitionBy(*bucket, time_bucket(ts, MICROS_PER_DAY)).orderBy("_ts")
        so_far = day.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        rows = rows.withColumns({f"{m}_today": total(value, so_far) for m, value in measures.items()})
    if previous:
        rows = rows.withColumn("_previous", F.lag("_ts").over(Window.partitionBy(*bucket).orderBy("_ts", "transaction_id")))
    rows = rows.withColumns(added).where(F.col("_bucket") == own)
    if previous:
        # The first row of a bucket may follow one from long before.
        latest = timed.groupBy("customer_id", own.alias("_bucket")).agg(F.max("_ts").alias("_latest"))
        earlier = F.lag("_latest").over(Window.partitionBy("customer_id").orderBy("_bucket"))
        rows = rows.join(latest.select(*bucket, earlier.alias("_earlier")), bucket)
        gap = (ts - F.coalesce("_previous", "_earlier")) / F.lit(float(MICROS_PER_SECOND))
        rows = rows.withColumns(
            {"customer_has_prev_tx": gap.isNotNull().cast("int"), "customer_seconds_since_prev_tx": F.coalesce(gap, F.lit(0.0))}
        )
    return rows.drop("_ts", "_bucket", "_since", "_until", "_previous", "_earlier")


def customer_window_totals(
    tx: DataFrame,
    spans: Mapping[str, int] | None = None,
    terminal_spans: Mapping[str, int] | None = None,
    today: bool = False,
    bucket_micros: int = DEFAULT_BUCKET_MICROS,
) -> DataFrame:
    """``transaction_id`` and the totals that ``with_window_totals`` adds."""
    columns = ["transaction_id", "customer_id", "tx_datetime", "tx_amount", *(["terminal_id"] if terminal_spans else [])]
    return with_window_totals(tx.select(*columns), spans, terminal_spans, today, bucket_micros=bucket_micros).drop(*columns[1:])


def _money(cents: str):
    return (F.col(cents).cast("double") / F.lit(100.0)).alias(cents)


def _mean(cents: str, amounts: str):
    return F.when(F.col(amounts) > 0, F.col(cents).cast("double") / F.lit(100.0) / F.col(amounts))


def velocity_counts(tx: DataFrame, bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Transactions of the customer in the last 5 minutes and the last hour."""
    w = customer_window_totals(tx, {"5m": SPANS["5m"], "1h": SPANS["1h"]}, bucket_micros=bucket_micros)
    return w.select(
        "transaction_id",
        F.col("rows_5m").alias("customer_tx_count_5m"),
        F.col("rows_1h").alias("customer_tx_count_1h"),
    )


def velocity_amounts(tx: DataFrame, bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Amount the customer spent in the last 5 minutes and the last hour, exact to the cent."""
    w = customer_window_totals(tx, {"5m": SPANS["5m"], "1h": SPANS["1h"]}, bucket_micros=bucket_micros)
    return w.select(
        "transaction_id",
        (F.col("cents_5m") / F.lit(100.0)).alias("customer_amount_sum_5m"),
        (F.col("cents_1h") / F.lit(100.0)).alias("customer_amount_sum_1h"),
    )


def rolling_24h_stats(tx: DataFrame, bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Spend, count and mean amount of the customer in the last 24 hours."""
    w = customer_window_totals(tx, {"24h": SPANS["24h"]}, bucket_micros=bucket_micros)
    return w.select(
        "transaction_id",
        (F.col("cents_24h") / F.lit(100.0)).alias("customer_amount_sum_24h"),
        F.col("rows_24h").alias("customer_tx_count_24h"),
        _mean("cents_24h", "amounts_24h").alias("customer_avg_amount_24h"),
    )


def daily_stats(tx: DataFrame, bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Spend, count and mean amount of the customer so far in the same UTC day."""
    w = customer_window_totals(tx, today=True, bucket_micros=bucket_micros)
    return w.select(
        "transaction_id",
        (F.col("cents_today") / F.lit(100.0)).alias("customer_amount_sum_today"),
        F.col("rows_today").alias("customer_tx_count_today"),
        _mean("cents_today", "amounts_today").alias("customer_avg_amount_today"),
    )


def unique_terminals(tx: DataFrame, bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Exact distinct non-null terminals of the customer in the last 5 minutes, hour and 24 hours."""
    w = customer_window_totals(tx, terminal_spans=SPANS, bucket_micros=bucket_micros)
    return w.select(
        "transaction_id",
        F.col("terminals_5m").alias("customer_unique_terminals_5m"),
        F.col("terminals_1h").alias("customer_unique_terminals_1h"),
        F.col("terminals_24h").alias("customer_unique_terminals_24h"),
    )


def terminal_diversity(tx: DataFrame, bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Distinct terminals per transaction of the customer in the last 5 minutes and hour."""
    short = {"5m": SPANS["5m"], "1h": SPANS["1h"]}
    w = customer_window_totals(tx, short, terminal_spans=short, bucket_micros=bucket_micros)
    return w.select(
        "transaction_id",
        (F.col("terminals_5m") / F.col("rows_5m")).alias("customer_terminal_diversity_5m"),
        (F.col("terminals_1h") / F.col("rows_1h")).alias("customer_terminal_diversity_1h"),
    )


def previous_transaction(tx: DataFrame, bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Whether the customer had an earlier transaction, by (time, id), and seconds since it."""
    rows = with_window_totals(tx.select("transaction_id", "customer_id", "tx_datetime"), previous=True, bucket_micros=bucket_micros)
    return rows.drop("customer_id", "tx_datetime")


def window_burst(
    tx: DataFrame, window_micros: int = SPANS["5m"], bucket_micros: int = DEFAULT_BUCKET_MICROS
) -> DataFrame:
    """Add rows, distinct terminals and spend in each transaction's look-back window."""
    span = {"w": window_micros}
    w = with_window_totals(tx, span, terminal_spans=span, bucket_micros=bucket_micros)
    return w.select(
        *tx.columns,
        F.col("rows_w").alias("frame_rows"),
        F.col("terminals_w").alias("frame_terminals"),
        (F.col("cents_w") / F.lit(100.0)).alias("frame_amount"),
    )


def build_features(
    tx: DataFrame, origin, bucket_micros: int = DEFAULT_BUCKET_MICROS, carry: Sequence[str] = (), tasks: int | None = None
) -> DataFrame:
    """Every per-transaction model feature from de-duplicated, timed transactions, and their columns ``carry``.

    One pass along the timelines gives all of them together.
    """
    short = {"5m": SPANS["5m"], "1h": SPANS["1h"]}
    w = with_window_totals(tx, short, terminal_spans=SPANS, today=True, previous=True, bucket_micros=bucket_micros, tasks=tasks)
    return w.select("transaction_id", "tx_datetime", "customer_id", "terminal_id", "tx_fraud", *carry, *feature_columns(origin))


def feature_columns(origin) -> list[Column]:
    """The model's feature columns, from a transaction's look-back totals and its gap to the one before."""
    seconds, days = time_offsets("tx_datetime", origin)
    sin_h, cos_h = cyclical_hour("tx_datetime")
    return [
        F.col("tx_amount"),
        seconds.alias("tx_time_seconds"),
        days.alias("tx_time_days"),
        (F.col("cents_today") / F.lit(100.0)).alias("customer_amount_sum_today"),
        F.col("rows_today").alias("customer_tx_count_today"),
        _mean("cents_today", "amounts_today").alias("customer_avg_amount_today"),
        F.col("rows_5m").alias("customer_tx_count_5m"),
        F.col("rows_1h").alias("customer_tx_count_1h"),
        (F.col("cents_5m") / F.lit(100.0)).alias("customer_amount_sum_5m"),
        (F.col("cents_1h") / F.lit(100.0)).alias("customer_amount_sum_1h"),
        F.col("terminals_5m").alias("customer_unique_terminals_5m"),
        F.col("terminals_1h").alias("customer_unique_terminals_1h"),
        F.col("terminals_24h").alias("customer_unique_terminals_24h"),
        (F.col("terminals_5m") / F.col("rows_5m")).alias("customer_terminal_diversity_5m"),
        (F.col("terminals_1h") / F.col("rows_1h")).alias("customer_terminal_diversity_1h"),
        F.col("customer_has_prev_tx"),
        F.col("customer_seconds_since_prev_tx"),
        sin_h.alias("hour_sin"),
        cos_h.alias("hour_cos"),
    ]


def terminal_novelty(tx: DataFrame, bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Whether each transaction is its customer's first use of the terminal, and seconds since the last use.

    Uses are ordered per (customer, terminal) by (time, id), with the bucketed
    neighbour lookup, so a busy customer at one terminal is still split over
    tasks. Rows without a terminal get nulls.
    """
    base = tx.where(F.col("terminal_id").isNotNull()).select(
        "transaction_id", "customer_id", "terminal_id", micros("tx_datetime").alias("_ts")
    )
    nb = previous_and_next(
        base, ["customer_id", "terminal_id"], "_ts", tie=["transaction_id"], bucket_micros=bucket_micros,
        want_next=False,
    ).select(
        "transaction_id",
        F.when(F.col("prev").isNull(), F.lit(1)).otherwise(F.lit(0)).cast("int").alias("first_use_of_terminal"),
        ((F.col("_ts") - F.col("prev._ts")) / F.lit(float(MICROS_PER_SECOND))).alias("seconds_since_terminal_use"),
    )
    return tx.select("transaction_id", "customer_id", "terminal_id").join(nb, "transaction_id", "left")
