"""Comparing the distribution of many numeric columns between two tables, exactly.

The two-sample Kolmogorov-Smirnov statistic needs the running share of each
side over all values in order. Most columns have nearly as many distinct values as
rows, so rows are first counted in narrow ranges of values. The gap at the ends of
ranges is then known, and only ranges in which it could be larger are counted value by
value. These counts are laid out in value order over partitions; a running total within
each partition, plus the totals of the partitions before it, gives the running share,
so that no task orders a whole column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDING_DECIMALS = 6
# Ranges of values in which a value doubles.
RANGES_PER_DOUBLING = 1024


def value_range(value: str) -> Column:
    """A number for the range that holds a value; it never falls as values rise."""
    size = F.floor(F.log2(F.abs(value)) * RANGES_PER_DOUBLING).cast("double")
    # Rounded values are 0 or at least a millionth, so the shift keeps the number of a positive value positive.
    return F.when(F.col(value) == 0, F.lit(0.0)).otherwise(F.signum(value) * (size + RANGES_PER_DOUBLING * 64))


def value_counts(first: DataFrame, second: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of either side per column position and value, as far as the largest gap depends on them.

    Columns are ``slot``, ``value``, ``n_first`` and ``n_second``. A ``value`` has its range and the number
    itself, or null for a whole range in which the gap can't be largest. Nulls and NaN are
    left out; infinities stay, as the largest and smallest values. Both tables are read twice.
    """

    def values(df: DataFrame, side: int) -> DataFrame:
        cells = F.array(*[F.round(F.col(c).cast("double"), ROUNDING_DECIMALS) for c in columns])
        return df.select(
            F.posexplode(cells).alias("slot", "value"),
            F.lit(1 - side).cast("bigint").alias("in_first"),
            F.lit(side).cast("bigint").alias("in_second"),
        ).where(F.col("value").isNotNull() & ~F.isnan("value"))

    totals = [F.sum("in_first").alias("n_first"), F.sum("in_second").alias("n_second")]
    cells = values(first, 0).unionByName(values(second, 1)).withColumn("range", value_range("value"))
    ranges = open_ranges(cells.groupBy("slot", "range").agg(*totals))
    whole = ranges.where(~F.col("open")).select("slot", F.struct("range", F.lit(None).cast("double").alias("value")).alias("value"), "n_first", "n_second")
    # There are at most some thousand ranges for each column, however many rows there are.
    looked_into = F.broadcast(ranges.where("open").select("slot", "range"))
    single = cells.join(looked_into, ["slot", "range"], "left_semi").groupBy("slot", "range", "value").agg(*totals)
    return whole.unionByName(single.select("slot", F.struct("range", "value").alias("value"), "n_first", "n_second"))


def open_ranges(counts: DataFrame) -> DataFrame:
    """Add ``open``: whether the gap inside a range can be larger than at the end of every range."""
    along, whole = Window.partitionBy("slot").orderBy("range"), Window.partitionBy("slot")
    shares = {f"to_{side}": F.try_divide(F.sum(f"n_{side}").over(along), F.sum(f"n_{side}").over(whole)) for side in ("first", "second")}
    shares |= {f"from_{side}": F.try_divide(F.sum(f"n_{side}").over(along) - F.col(f"n_{side}"), F.sum(f"n_{side}").over(whole)) for side in ("first", "second")}
    known = counts.withColumns(shares).withColumn("largest", F.max(F.abs(F.col("to_first") - F.col("to_second"))).over(whole))
    most = F.greatest(F.col("to_first") - F.col("from_second"), F.col("to_second") - F.col("from_first"))
    return known.select(*counts.columns, F.coalesce(most > F.col("largest"), F.lit(False)).alias("open"))


def largest_share_gap(counts: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Per ``slot`` of ``value_counts``: ``n_first``, ``n_second`` and the ``ks_statistic``.

    ``store`` writes a table and reads it back. It fixes which partition holds which
    values, so that a task that is repeated can't see another layout.
    """
    ordered = store(counts.repartitionByRange("slot", "value").withColumn("part", F.spark_partition_id()))
    # One row per slot and partition, so the windows over these stay small.
    parts = ordered.groupBy("slot", "part").agg(F.sum("n_first").alias("p1"), F.sum("n_second").alias("p2"))
    before = Window.partitionBy("slot").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("slot")
    offsets = parts.select(
        "slot",
        "part",
        F.coalesce(F.sum("p1").over(before), F.lit(0)).alias("before_first"),
        F.coalesce(F.sum("p2").over(before), F.lit(0)).alias("before_second"),
        F.sum("p1").over(whole).alias("all_first"),
        F.sum("p2").over(whole).alias("all_second"),
    )
    so_far = Window.partitionBy("slot", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = ordered.select(
        "slot", "part", F.sum("n_first").over(so_far).alias("r1"), F.sum("n_second").over(so_far).alias("r2")
    )
    share_first = F.try_divide(F.col("r1") + F.col("before_first"), F.col("all_first"))
    share_second = F.try_divide(F.col("r2") + F.col("before_second"), F.col("all_second"))
    return (
        running.join(offsets, ["slot", "part"])
        .groupBy("slot")
        .agg(
            F.max("all_first").alias("n_first"),
            F.max("all_second").alias("n_second"),
            F.max(F.abs(share_first - share_second)).alias("ks_statistic"),
        )
    )
