"""Classification metrics over scored, labelled rows, per group (e.g. model version).

Inputs are DataFrames with one or more group columns, a double ``score`` and an
integer 0/1 ``label``. Flagging means ``score >= threshold``.

The precision-recall curve and its area are exact. Rows are first reduced to
one row per (group, distinct score). Counts "at or above s" are running sums
in descending score order; to keep any one task from holding a whole group,
the running sums run within fine score buckets, and each bucket adds the totals
of all higher buckets from a per-(group, bucket) summary whose size is bounded
by groups x buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.scores import DEFAULT_FPR_BUDGETS, DEFAULT_GRID

# Score buckets of the exact curve: scores in [0, 1] fall into 2^20 equal bins.
CURVE_BUCKETS = 1 << 20


def _groups(group: str | Sequence[str]) -> list[str]:
    return [group] if isinstance(group, str) else list(group)


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den)


def confusion_counts(df: DataFrame, group, threshold: float = 0.5, score="score", label="label") -> DataFrame:
    """Per group: tp, fp, tn, fn at ``score >= threshold``."""
    g = _groups(group)
    flagged = F.col(score) >= F.lit(float(threshold))
    pos = F.col(label) == 1
    return df.groupBy(*g).agg(
        F.count_if(flagged & pos).cast("bigint").alias("tp"),
        F.count_if(flagged & ~pos).cast("bigint").alias("fp"),
        F.count_if(~flagged & ~pos).cast("bigint").alias("tn"),
        F.count_if(~flagged & pos).cast("bigint").alias("fn"),
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Add recall = tp / (tp + fn) and fpr = fp / (fp + tn), null when undefined."""
    return counts.withColumns(
        {
            "recall": _ratio(F.col("tp"), F.col("tp") + F.col("fn")),
            "fpr": _ratio(F.col("fp"), F.col("fp") + F.col("tn")),
        }
    )


def threshold_sweep(
    df: DataFrame, group, grid: Sequence[float] = DEFAULT_GRID, score="score", label="label"
) -> DataFrame:
    """Per group and grid threshold: tp, fp, tn, fn, recall and fpr in one pass over the rows.

    Each row is reduced to how many grid thresholds it reaches; a grouped count
    of (group, label, reached) has at most groups x 2 x (len(grid) + 1) rows,
    from which every threshold's counts follow.
    """
    g = _groups(group)
    grid = [float(t) for t in grid]
    reached = sum(F.when(F.col(score) >= F.lit(t), F.lit(1)).otherwise(F.lit(0)) for t in grid)
    hist = df.groupBy(*g, F.col(label).alias("_label"), reached.alias("_reached")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    steps = hist.select(
        *g,
        "_label",
        "_reached",
        "_n",
        F.posexplode(F.array(*[F.lit(t) for t in grid])).alias("_i", "threshold"),
    )
    flagged = F.col("_reached") > F.col("_i")
    pos = F.col("_label") == 1

    def total(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("bigint")

    counts = steps.groupBy(*g, "threshold").agg(
        total(flagged & pos).alias("tp"),
        total(flagged & ~pos).alias("fp"),
        total(~flagged & ~pos).alias("tn"),
        total(~flagged & pos).alias("fn"),
    )
    return with_rates(counts)


def select_threshold(sweep: DataFrame, group, max_fpr: float = 0.05) -> DataFrame:
    """Per group: the lowest threshold with fpr <= max_fpr, and recall and fpr there.

    All three are null when no threshold qualifies or a class is absent.
    """
    g = _groups(group)
    both = (F.col("tp") + F.col("fn") > 0) & (F.col("fp") + F.col("tn") > 0)
    ok = both & (F.col("fpr") <= F.lit(float(max_fpr)))
    best = sweep.groupBy(*g).agg(
        F.min_by(F.when(ok, F.struct("threshold", "recall", "fpr")), F.when(ok, F.col("threshold"))).alias("_b")
    )
    return best.select(*g, F.col("_b.threshold"), F.col("_b.recall"), F.col("_b.fpr"))


def thresholds_for_budgets(
    sweep: DataFrame, group, budgets: Sequence[float] = DEFAULT_FPR_BUDGETS
) -> DataFrame:
    """Per group and false-positive budget: the lowest qualifying threshold, recall and fpr."""
    g = _groups(group)
    both = (F.col("tp") + F.col("fn") > 0) & (F.col("fp") + F.col("tn") > 0)
    expanded = sweep.select("*", F.explode(F.array(*[F.lit(float(b)) for b in budgets])).alias("max_fpr"))
    ok = both & (F.col("fpr") <= F.col("max_fpr"))
    best = expanded.groupBy(*g, "max_fpr").agg(
        F.min_by(F.when(ok, F.struct("threshold", "recall", "fpr")), F.when(ok, F.col("threshold"))).alias("_b")
    )
    return best.select(*g, "max_fpr", F.col("_b.threshold"), F.col("_b.recall"), F.col("_b.fpr"))


def precision_recall_points(
    df: DataFrame, group, score="score", label="label", buckets: int = CURVE_BUCKETS
) -> DataFrame:
    """One row per (group, distinct score): tp and fp at or above it, recall, precision.

    Also carries ``_own_tp``/``_own_fp`` (rows at exactly that score) and
    ``_positives`` for the area computation.
    """
    g = _groups(group)
    pos = F.col(label) == 1
    points = df.groupBy(*g, F.col(score).alias("score")).agg(
        F.count_if(pos).cast("bigint").alias("_own_tp"),
        F.count_if(~pos).cast("bigint").alias("_own_fp"),
    )
    bucket = F.least(
        F.greatest(F.floor(F.col("score") * F.lit(buckets)), F.lit(0)), F.lit(buckets - 1)
    ).cast("bigint")
    points = points.withColumn("_bucket", bucket)

    summary = points.groupBy(*g, "_bucket").agg(
        F.sum("_own_tp").alias("_btp"), F.sum("_own_fp").alias("_bfp")
    )
    higher = Window.partitionBy(*g).orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(*g)
    offsets = summary.select(
        *g,
        "_bucket",
        F.coalesce(F.sum("_btp").over(higher), F.lit(0)).alias("_off_tp"),
        F.coalesce(F.sum("_bfp").over(higher), F.lit(0)).alias("_off_fp"),
        F.sum("_btp").over(everything).alias("_positives"),
    )
    at_or_above = (
        Window.partitionBy(*g, "_bucket")
        .orderBy(F.col("score").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = points.select(
        *g,
        "score",
        "_bucket",
        "_own_tp",
        "_own_fp",
        F.sum("_own_tp").over(at_or_above).alias("_run_tp"),
        F.sum("_own_fp").over(at_or_above).alias("_run_fp"),
    )
    curve = local.join(offsets, [*g, "_bucket"], "inner").select(
        *g,
        "score",
        (F.col("_off_tp") + F.col("_run_tp")).alias("tp"),
        (F.col("_off_fp") + F.col("_run_fp")).alias("fp"),
        "_own_tp",
        "_own_fp",
        "_positives",
    )
    return curve.withColumns(
        {
            "recall": _ratio(F.col("tp"), F.col("_positives")),
            "precision": F.col("tp") / (F.col("tp") + F.col("fp")),
        }
    )


def precision_recall_curve(df: DataFrame, group, score="score", label="label") -> DataFrame:
    """Per group and distinct score: tp, fp, recall and precision at ``score >= s``."""
    g = _groups(group)
    pts = precision_recall_points(df, group, score, label)
    return pts.select(*g, F.col("score").alias("fraud_score"), "tp", "fp", "recall", "precision")


def pr_auc(df: DataFrame, group, score="score", label="label") -> DataFrame:
    """Per group: exact trapezoidal area under the precision-recall curve.

    The curve has one point per distinct score, from high to low, and starts at
    (recall 0, precision of the first point). A group without positives gets 0.0.
    """
    g = _groups(group)
    pts = precision_recall_points(df, group, score, label)
    prev_tp = F.col("tp") - F.col("_own_tp")
    prev_fp = F.col("fp") - F.col("_own_fp")
    first = (prev_tp + prev_fp) == 0
    prev_precision = F.when(first, F.col("precision")).otherwise(prev_tp / (prev_tp + prev_fp))
    width = F.col("_own_tp") / F.col("_positives")
    piece = F.when(F.col("_positives") > 0, width * (F.col("precision") + prev_precision) / F.lit(2.0))
    return pts.groupBy(*g).agg(F.coalesce(F.sum(piece), F.lit(0.0)).alias("pr_auc"))


def pr_auc_binned(df: DataFrame, group, score="score", label="label", num_bins: int = 1000) -> DataFrame:
    """Per group: PR-AUC from a curve down-sampled to about ``num_bins`` points.

    Consecutive distinct scores (from high to low) are merged into chunks of
    ``floor(points / num_bins)`` when that is at least 2, as the tuning
    evaluator does; each chunk's point uses its counts at its lowest score.
    """
    g = _groups(group)
    pts = precision_recall_points(df, group, score, label)
    # Rank of each distinct score from the top, from the same bucketed running counts.
    ones = pts.select(*g, "score", F.lit(1).alias("_lbl"))
    ranks = precision_recall_points(ones, group, "score", "_lbl").select(
        *g, "score", F.col("tp").alias("_rank")
    )
    n_points = pts.groupBy(*g).agg(F.count(F.lit(1)).alias("_points"))
    grouping = F.floor(F.col("_points") / F.lit(num_bins))
    chunked = (
        pts.join(ranks, [*g, "score"], "inner")
        .join(n_points, g, "inner")
        .withColumn(
            "_chunk",
            F.when(grouping >= 2, F.floor((F.col("_rank") - 1) / grouping)).otherwise(F.col("_rank") - 1),
        )
    )
    chunks = chunked.groupBy(*g, "_chunk").agg(
        F.max("tp").alias("tp"), F.max("fp").alias("fp"), F.max("_positives").alias("_positives")
    )
    order = Window.partitionBy(*g).orderBy("_chunk")
    chunks = chunks.withColumns(
        {
            "_prev_tp": F.coalesce(F.lag("tp").over(order), F.lit(0)),
            "_prev_fp": F.coalesce(F.lag("fp").over(order), F.lit(0)),
        }
    )
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    prev_precision = F.when(
        (F.col("_prev_tp") + F.col("_prev_fp")) == 0, precision
    ).otherwise(F.col("_prev_tp") / (F.col("_prev_tp") + F.col("_prev_fp")))
    width = (F.col("tp") - F.col("_prev_tp")) / F.col("_positives")
    piece = F.when(F.col("_positives") > 0, width * (precision + prev_precision) / F.lit(2.0))
    return chunks.groupBy(*g).agg(F.coalesce(F.sum(piece), F.lit(0.0)).alias("pr_auc"))


def calibration_bins(df: DataFrame, group, bins: int = 10, score="score", label="label") -> DataFrame:
    """Per group and equal-width score bin: rows, fraud rows, observed rate, mean score."""
    g = _groups(group)
    b = F.least(F.floor(F.col(score) * F.lit(bins)), F.lit(bins - 1)).cast("int")
    return (
        df.groupBy(*g, b.alias("bin"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(label) == 1).cast("bigint").alias("fraud_rows"),
            F.avg(score).alias("mean_score"),
        )
        .select(*g, "bin", "rows", "fraud_rows", (F.col("fraud_rows") / F.col("rows")).alias("observed_rate"), "mean_score")
    )


def top_k(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each partition in ``order``, with ``rank`` 1..k.

    A ``row_number() <= k`` filter lets Spark apply a per-partition group limit
    before the shuffle, so only k candidates per map task and group move.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
