"""Exact look-back totals and neighbour lookups along per-key timelines.

Spark's sliding range frames re-aggregate the whole frame for every row, and a
window partitioned only by customer puts a customer's whole history in one
task. Both break down for a busy account holding a large share of all rows.
The two primitives here stay exact and linear, and split every key's timeline
into time buckets so that no task has to hold a whole customer:

* ``prefix_totals``: for probe points, the totals of event measures at or
  before the probe time. A look-back window ``[t - d, t]`` is the difference
  of the prefix at ``t`` and at ``t - d - 1`` microseconds. Within a bucket, a
  running range frame (which Spark evaluates incrementally) gives the local
  prefix. A small per-(key, bucket) summary gives each bucket's offset: the
  total of all earlier buckets.
* ``previous_and_next``: for each row, the previous and next row of its key in
  time order. A lag/lead within each bucket, with the first and last row of
  the neighbouring non-empty buckets from the same kind of summary.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.time import MICROS_PER_DAY

# Default timeline bucket: a week of event time per (key, bucket) group. Most customers pay a few
# times a day, so shorter buckets would hold about one row, and their summary as many as the table.
DEFAULT_BUCKET_MICROS = 7 * MICROS_PER_DAY


def time_bucket(ts: Column, bucket_micros: int) -> Column:
    return F.floor(ts / F.lit(bucket_micros)).cast("bigint")


def prefix_totals(
    events: DataFrame,
    probes: DataFrame,
    key: str,
    ts: str,
    measures: Sequence[str],
    bucket_micros: int = DEFAULT_BUCKET_MICROS,
) -> DataFrame:
    """Totals of ``measures`` over each key's events with time at or before each probe.

    ``events`` has ``key``, ``ts`` (bigint microseconds) and the numeric
    measure columns; ``probes`` has ``key``, ``ts`` and any payload columns.
    Returns one row per probe: its payload columns plus one total per measure.
    Ties count: an event at exactly the probe time is included.
    """
    payload = [c for c in probes.columns if c not in (key, ts)]
    ev = events.select(
        F.col(key), F.col(ts), *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in measures]
    ).withColumn("_is_probe", F.lit(False))
    pr = probes.select(F.col(key), F.col(ts), *[F.col(c) for c in payload]).withColumns(
        {m: F.lit(0).cast(events.schema[m].dataType) for m in measures}
    ).withColumn("_is_probe", F.lit(True))
    timeline = ev.unionByName(pr, allowMissingColumns=True).withColumn(
        "_bucket", time_bucket(F.col(ts), bucket_micros)
    )

    # Local prefix within the bucket: a running range frame includes timestamp ties.
    upto = (
        Window.partitionBy(key, "_bucket")
        .orderBy(F.col(ts))
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = timeline.select(
        key,
        "_bucket",
        "_is_probe",
        *payload,
        *measures,
        *[F.sum(m).over(upto).alias(f"_run_{m}") for m in measures],
    )

    # Offsets: total of every earlier bucket of the key. The window output is
    # already partitioned by (key, bucket), so the bucket totals need no new
    # shuffle; the summary has one row per non-empty (key, bucket), probe-only
    # buckets included, and only it moves to be ordered per key.
    totals = local.groupBy(key, "_bucket").agg(*[F.sum(m).alias(m) for m in measures])
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        key,
        "_bucket",
        *[F.coalesce(F.sum(m).over(earlier), F.lit(0)).alias(f"_off_{m}") for m in measures],
    )

    probes_at = local.where(F.col("_is_probe"))
    joined = probes_at.join(offsets, [key, "_bucket"], "inner")
    return joined.select(
        *payload, *[(F.col(f"_off_{m}") + F.col(f"_run_{m}")).alias(m) for m in measures]
    )


def previous_and_next(
    df: DataFrame,
    key: Sequence[str],
    ts: str,
    tie: Sequence[str] = (),
    carry: Sequence[str] = (),
    bucket_micros: int = DEFAULT_BUCKET_MICROS,
    want_next: bool = True,
) -> DataFrame:
    """Add ``prev`` and ``next`` structs: neighbouring rows of the same key.

    Rows of each key are ordered by ``ts`` (bigint microseconds) then ``tie``.
    The structs hold ``ts``, the tie columns and ``carry`` columns of the
    neighbour, and are null at either end of a key's timeline.
    """
    key = list(key)
    fields = [ts, *tie, *carry]
    order = [F.col(ts), *[F.col(c) for c in tie]]
    row = F.struct(*[F.col(c) for c in fields])
    base = df.withColumn("_bucket", time_bucket(F.col(ts), bucket_micros))

    within = Window.partitionBy(*key, "_bucket").orderBy(*order)
    d = base.withColumn("_prev_in", F.lag(row).over(within))
    if want_next:
        d = d.withColumn("_next_in", F.lead(row).over(within))

    # First and last row of every non-empty bucket, then those of its neighbours.
    summary = base.groupBy(*key, "_bucket").agg(
        F.min(row).alias("_first"), F.max(row).alias("_last")
    )
    by_bucket = Window.partitionBy(*key).orderBy("_bucket")
    cols = [*key, "_bucket", F.lag("_last").over(by_bucket).alias("_prev_bucket")]
    if want_next:
        cols.append(F.lead("_first").over(by_bucket).alias("_next_bucket"))
    edges = summary.select(*cols)

    d = d.join(edges, [*key, "_bucket"], "inner")
    d = d.withColumn("prev", F.coalesce("_prev_in", "_prev_bucket"))
    drop = ["_bucket", "_prev_in", "_prev_bucket"]
    if want_next:
        d = d.withColumn("next", F.coalesce("_next_in", "_next_bucket"))
        drop += ["_next_in", "_next_bucket"]
    return d.drop(*drop)


def with_nearest(
    df: DataFrame,
    key: Sequence[str],
    ts: str,
    tie: Sequence[str],
    where: str,
    name: str,
    carry: Sequence[str] = (),
    later: bool = False,
    bucket_micros: int = DEFAULT_BUCKET_MICROS,
) -> DataFrame:
    """Add ``name``: the nearest row of the same key at or before each row for which ``where`` holds.

    With ``later`` it is the nearest at or after. Rows of each key are ordered by ``ts``
    (bigint microseconds) then ``tie``. The struct holds ``ts``, the tie columns
    and ``carry`` columns, and is null where there is no such row.
    """
    return with_each_nearest(df, key, ts, tie, {name: Nearest(where, carry, later)}, bucket_micros)


class Nearest(NamedTuple):
    """What ``with_each_nearest`` looks for: rows for which ``where`` holds, at or before each row or, with ``later``, at or after."""

    where: str
    carry: Sequence[str] = ()
    later: bool = False


def with_each_nearest(
    df: DataFrame, key: Sequence[str], ts: str, tie: Sequence[str], wanted: Mapping[str, Nearest], bucket_micros: int = DEFAULT_BUCKET_MICROS
) -> DataFrame:
    """Add a column as ``with_nearest`` does for every name of ``wanted``, moving the rows once for all of them."""
    key = list(key)

    def in_order(columns: Sequence[str], later: bool) -> list[Column]:
        return [F.col(c).desc() if later else F.col(c).asc() for c in columns]

    marked = {f"_marked_{name}": F.when(F.expr(w.where), F.struct(ts, *tie, *w.carry)) for name, w in wanted.items()}
    base = df.withColumns({"_bucket": time_bucket(F.col(ts), bucket_micros), **marked})

    # The nearest such row of every bucket that comes before, in its direction.
    of_bucket = base.groupBy(*key, "_bucket").agg(*[(F.min if w.later else F.max)(f"_marked_{name}").alias(f"_nearest_{name}") for name, w in wanted.items()])
    found, beyond = {}, [*key, "_bucket"]
    for name, w in wanted.items():
        so_far = Window.partitionBy(*key, "_bucket").orderBy(*in_order([ts, *tie], w.later)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        before = Window.partitionBy(*key).orderBy(*in_order(["_bucket"], w.later)).rowsBetween(Window.unboundedPreceding, -1)
        found[name] = F.last(f"_marked_{name}", ignorenulls=True).over(so_far)
        beyond.append(F.last(f"_nearest_{name}", ignorenulls=True).over(before).alias(f"_beyond_{name}"))
    rows = base.withColumns(found).drop(*marked).join(of_bucket.select(*beyond), [*key, "_bucket"])
    return rows.withColumns({name: F.coalesce(name, f"_beyond_{name}") for name in wanted}).drop("_bucket", *[f"_beyond_{name}" for name in wanted])
