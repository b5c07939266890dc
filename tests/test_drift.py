"""The gap between two distributions, found without counting every value."""

import numpy as np
from pyspark.sql import functions as F

from txrisk.operators.drift import largest_share_gap, value_counts


def plain_gap(a, b):
    at = np.union1d(a, b)
    return np.abs(np.searchsorted(np.sort(a), at, "right") / len(a) - np.searchsorted(np.sort(b), at, "right") / len(b)).max()


def test_only_values_near_the_largest_gap_are_counted_singly(spark):
    draw = np.random.default_rng(5)
    a = {"x": draw.normal(0, 50, 20_000), "y": draw.exponential(3, 20_000)}
    b = {"x": draw.normal(9, 50, 15_000), "y": draw.exponential(3.1, 15_000)}
    a["x"][:3], b["x"][:3] = [np.inf, -np.inf, 0], [0, 0, -np.inf]
    a, b = ({c: np.round(v, 6) for c, v in side.items()} for side in (a, b))
    tables = [spark.createDataFrame([tuple(map(float, row)) for row in zip(*side.values())], "x double, y double") for side in (a, b)]
    counts = value_counts(*tables, ["x", "y"]).localCheckpoint()
    found = {row["slot"]: row for row in largest_share_gap(counts, lambda df: df.localCheckpoint()).collect()}
    for slot, column in enumerate("xy"):
        assert (found[slot]["n_first"], found[slot]["n_second"]) == (20_000, 15_000)
        assert abs(found[slot]["ks_statistic"] - plain_gap(a[column], b[column])) < 1e-12
    assert counts.where(F.col("value.value").isNotNull()).count() < 35_000
