"""The four ratio features the fraud model takes as its first inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each ratio: (name, numerator column, denominator column); the denominator gets + 1.0.
RATIO_DEFINITIONS = [
    ("ratio_amount_to_avg_today", "tx_amount", "customer_avg_amount_today"),
    ("ratio_amount_5m_to_today", "customer_amount_sum_5m", "customer_amount_sum_today"),
    ("ratio_count_1h_to_today", "customer_tx_count_1h", "customer_tx_count_today"),
    ("ratio_terminals_per_tx_5m", "customer_unique_terminals_5m", "customer_tx_count_5m"),
]

RATIO_INPUT_COLUMNS = sorted({c for _, n, d in RATIO_DEFINITIONS for c in (n, d)})


def ratio(numerator: str, denominator: str) -> Column:
    """``numerator / (denominator + 1.0)``; null when an operand is null or the divisor is 0.

    ``try_divide`` keeps ANSI mode from failing on a -1 "no history" sentinel;
    IEEE rules still apply to infinities and NaN in the inputs.
    """
    return F.try_divide(F.col(numerator).cast("double"), F.col(denominator).cast("double") + F.lit(1.0))


def ratio_columns() -> dict[str, Column]:
    return {name: ratio(n, d) for name, n, d in RATIO_DEFINITIONS}


def ratio_sql() -> str:
    """The ratios as a SQL select list over ``__THIS__``, for a ``SQLTransformer`` stage."""
    parts = [
        f"try_divide(CAST({n} AS DOUBLE), CAST({d} AS DOUBLE) + 1.0) AS {name}"
        for name, n, d in RATIO_DEFINITIONS
    ]
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def add_relative_features(df: DataFrame) -> DataFrame:
    """Add the four ratio columns, failing early when an input column is missing."""
    missing = [c for c in RATIO_INPUT_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns for the ratio features: {', '.join(missing)}")
    return df.withColumns(ratio_columns())
