"""Fraud score extraction and decision rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default threshold grid of the threshold search: (10 + 5 i) / 100 for i = 0..16,
# that is 0.10, 0.15, ..., 0.90 exactly.
DEFAULT_GRID = [(10 + 5 * i) / 100.0 for i in range(17)]

# Default false-positive budgets for the budget report.
DEFAULT_FPR_BUDGETS = [0.01, 0.02, 0.05, 0.10]


def element(col: Column | str, index: int = 1) -> Column:
    """Element ``index`` (zero-based) of an array column; null when absent or too short."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_element_at(c, F.lit(index + 1))


def fraud_score(col: Column | str = "probability", index: int = 1) -> Column:
    """Fraud probability: element 1 of the class-probability pair."""
    return element(col, index).cast("double")


def usable_score(score: Column) -> Column:
    """True for a score that can be ranked: not null and not NaN."""
    return score.isNotNull() & ~F.isnan(score)


def flag(score: Column | str, threshold: float | Column) -> Column:
    """1.0 where the score reaches the threshold (``>=``), else 0.0; NaN is never flagged."""
    s = F.col(score) if isinstance(score, str) else score
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.when(usable_score(s) & (s >= t), F.lit(1.0)).otherwise(F.lit(0.0))
