"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.plans.workspace import materialize


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Relink each node's neighbours to the smallest of them and itself.

    ``larger``: move the links of larger neighbours; otherwise those of smaller ones.
    """
    if larger:
        links = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = links.groupBy("high").agg(F.min("low").alias("smallest")).select("high", F.least("high", "smallest").alias("smallest"))
    joined = links.join(smallest, "high")
    if larger:
        moved = joined.where("low > high").select(F.col("low").alias("high"), F.col("smallest").alias("low"))
    else:
        moved = joined.where("low > smallest").select(F.col("low").alias("high"), F.col("smallest").alias("low")).union(smallest)
    return moved.distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, directly or not.

    ``links`` has the columns a and b. Nodes that are their component's smallest
    aren't listed. The number of passes grows with the logarithm of the longest chain.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    before = None
    while True:
        links = materialize(spark, _star(_star(links, larger=True), larger=False), "components", "links")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
        if now == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = now


def joined_components(spark: SparkSession, groups: DataFrame, links: DataFrame) -> DataFrame:
    """The components ``groups`` after more links (a, b) between their nodes, found among the components that these touch."""
    for end in ("a", "b"):
        of_end = groups.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}"))
        links = links.join(of_end, end, "left").withColumn(end, F.coalesce(f"of_{end}", end)).drop(f"of_{end}")
    links = materialize(spark, links.where("a != b").distinct(), "components", "between")
    if links.isEmpty():
        return groups
    joined = connected_components(spark, links)
    moved = joined.select(F.col("node").alias("component"), F.col("component").alias("joined"))
    return groups.join(moved, "component", "left").select("node", F.coalesce("joined", "component").alias("component")).union(joined)
