"""Mixing sources to target weights through a tree of budgets.

Documents are leaves' contents in a tree such as domain, language, source. The
token budget flows from the root down, at each node by its children's weights.
A child that has too few tokens for its share takes what it has, and the rest
goes to its siblings; only what a whole subtree can't fill reaches the
siblings of its parent. Each leaf then takes documents in a seeded random order,
pass after pass over its documents (epochs), until its budget is filled.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.plans.workspace import materialize

BYTES_PER_TOKEN = 4
BUCKETS = 1024


class Level(NamedTuple):
    """One level of the tree: the value that tells its nodes apart, and their weight among siblings."""

    value: Column
    weight: Column


def estimated_tokens(text_col: str = "text") -> Column:
    """Tokens at four UTF-8 bytes each, at least 1; a null text counts as empty."""
    size = F.coalesce(F.octet_length(text_col), F.lit(0))
    return F.greatest(F.ceil(size / BYTES_PER_TOKEN), F.lit(1)).cast("long")


def _share(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget among its nodes by weight, none above its capacity.

    In order of capacity per weight, ``level`` is what a unit of weight would
    get if all nodes before were full. It rises over nodes that end up full and
    falls afterwards, so its maximum is the level all others are filled to.
    """
    siblings = Window.partitionBy("parent")
    ordered = siblings.orderBy(F.col("capacity") / F.col("weight"), "node")
    before = F.coalesce(F.sum("capacity").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weights = F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))
    levels = nodes.withColumn("level", (F.col("budget") - before) / weights)
    filled = F.col("weight") * F.max("level").over(siblings)
    return levels.select("node", F.least(F.col("capacity").cast("double"), filled).alias("budget"))


def leaf_budgets(leaves: DataFrame, depth: int, share: float, epochs: int) -> DataFrame:
    """Tokens for every leaf. ``leaves``: path (array), weights (array, by level) and tokens."""
    leaves = leaves.where(F.forall("weights", lambda w: w > 0))
    budgets = leaves.agg((F.sum("tokens") * share).alias("budget")).select(F.array().cast("array<string>").alias("node"), "budget")
    for level in range(1, depth + 1):
        nodes = leaves.groupBy(F.slice("path", 1, level).alias("node")).agg(
            (F.sum("tokens") * epochs).alias("capacity"), F.max(F.element_at("weights", level)).alias("weight")
        )
        parents = budgets.withColumnRenamed("node", "parent")
        budgets = _share(nodes.withColumn("parent", F.slice("node", 1, level - 1)).join(parents, "parent"))
    return budgets.withColumnRenamed("node", "path")


def mix(
    spark: SparkSession,
    docs: DataFrame,
    levels: Sequence[Level],
    share: float,
    epochs: int = 1,
    seed: int = 17,
    tokens: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with ``copies``: how often each document is in the mix (0: not chosen).

    ``share`` is the mix's size in tokens over that of the input. ``epochs`` is
    how often a document may be used at most. A leaf's last document may pass its
    budget, so a leaf with any budget is never empty. Nodes with a weight of null,
    0 or less get nothing. A null value is a node of its own. Rows that share an id
    (or, without one, a text) are chosen together. A column ``copies`` in ``docs``
    is replaced.
    """
    tokens = estimated_tokens(text_col) if tokens is None else tokens
    key = F.when(F.col(id_col).isNotNull(), F.xxhash64(F.col(id_col))).otherwise(F.xxhash64(F.col(text_col)))
    path = F.array(*(level.value.cast("string") for level in levels))
    weights = F.array(*(F.coalesce(level.weight.cast("double"), F.lit(0.0)) for level in levels))
    sizes = materialize(spark, docs.select(key.alias("key"), path.alias("path"), weights.alias("weights"), tokens.alias("tokens")), "mixing", "sizes")

    leaves = sizes.groupBy("path").agg(F.max("weights").alias("weights"), F.sum("tokens").alias("tokens"))
    budgets = leaf_budgets(leaves, len(levels), share, epochs).join(leaves.select("path", "tokens"), "path")
    full = F.floor(F.col("budget") / F.col("tokens"))
    budgets = materialize(spark, budgets.select("path", full.alias("full"), (F.col("budget") - full * F.col("tokens")).alias("rest")), "mixing", "budgets")

    # The last epoch's order is a hash of key and epoch. Its highest bits deal a leaf's
    # documents into buckets, so that rows are only summed one by one in the bucket where
    # the budget ends.
    place = F.xxhash64("key", F.lit(seed) + F.col("full"))
    placed = sizes.join(budgets, "path").where("rest > 0").select("path", "rest", "tokens", place.alias("place"))
    placed = placed.groupBy("path", "rest", "place").agg(F.sum("tokens").alias("tokens"))
    bucket = F.floor(F.col("place") / F.lit(2**64 // BUCKETS))
    before = Window.partitionBy("path").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        placed.groupBy("path", bucket.alias("bucket"))
        .agg(F.sum("tokens").alias("held"))
        .withColumn("before", F.coalesce(F.sum("held").over(before), F.lit(0)))
    )
    running = Window.partitionBy("path", "bucket").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        placed.withColumn("bucket", bucket)
        .join(ends, ["path", "bucket"])
        .where("before < rest and before + held >= rest")
        .withColumn("sum", F.col("before") + F.coalesce(F.sum("tokens").over(running), F.lit(0)))
        .where("sum < rest")
        .groupBy("path")
        .agg(F.max("place").alias("last"))
    )
    plan = materialize(spark, budgets.join(last, "path", "left"), "mixing", "plan")

    rows = docs.select(F.struct("*").alias("doc"), key.alias("key"), path.alias("path")).join(plan, "path", "left")
    # Without a last place, a budget left over by rounding takes every document or none.
    in_last = F.when(F.col("last").isNotNull(), place <= F.col("last")).otherwise(F.lit(False))
    copies = F.coalesce(F.col("full") + in_last.cast("long"), F.lit(0)).cast("int")
    return rows.select(*(F.col("doc").getField(c).alias(c) for c in docs.columns if c != "copies"), copies.alias("copies"))


def production_levels() -> list[Level]:
    """Long and short documents, then languages, then sources with equal weights."""
    lang = F.col("lang")
    long_form = F.coalesce(F.octet_length("text"), F.lit(0)) >= 2000
    return [
        Level(F.when(long_form, "long").otherwise("short"), F.when(long_form, 0.7).otherwise(0.3)),
        Level(lang, F.when(lang == "en", 0.5).when(lang.isin("de", "fr", "es"), 0.15).otherwise(0.05)),
        Level(F.col("source"), F.lit(1.0)),
    ]


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of a mix as large as the corpus, small sources used up to four times.

    Returns doc_id, lang, source, tokens and copies for every chosen document.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    mixed = mix(spark, docs, production_levels(), share=1.0, epochs=4)
    return mixed.where("copies > 0").select("doc_id", "lang", "source", estimated_tokens().alias("tokens"), "copies")
