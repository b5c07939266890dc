"""Groups of near-duplicate documents.

A document is its set of word shingles; two are linked if their sets overlap
enough. Each set is sketched by its smallest hash values. Linked documents share
most of their sketch, so it is enough to look documents up by a few of their
retained values, the rarest ones. The union of two sketches then estimates the
overlap, and pairs that may pass are compared on their full sets.

Large groups of copies would make too many pairs. So all documents with a value
are first compared with the most central one among them. The documents around
one central document are a family. Only where this leaves a family in several
groups are its members compared with each other, in blocks of bounded size.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.llm.components import connected_components, joined_components
from txrisk.plans.workspace import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RETAINED = 32
DEVIATIONS = 6
BLOCK_SHINGLES = 1_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_hashes = _WordHashes()


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words, A-Z in lower case; fewer words make one run."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.int64)
    found = np.array([_hashes[word] for word in words], np.uint64)
    size = min(size, len(found))
    runs = np.full(len(found) - size + 1, size, np.uint64)
    for i in range(size):
        runs = (runs ^ found[i : i + len(runs)]) * MIX
        runs ^= runs >> np.uint64(29)
    return np.unique((runs * MIX).view(np.int64))


def _required(retained: Column, similarity: float) -> Column:
    """Retained values that two linked documents share, all but surely.

    Of the smallest values of both sets together, a share of ``similarity`` is in
    both; six standard deviations are allowed for chance.
    """
    slack = DEVIATIONS * math.sqrt(similarity * (1 - similarity) / RETAINED)
    return F.greatest(F.floor(retained * (similarity - slack)), F.lit(1))


def _sketches(spark: SparkSession, docs: DataFrame, size: int) -> DataFrame:
    @F.pandas_udf("n_shingles long, same binary, retained array<bigint>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        sets = [shingles(text, size) for text in texts]
        return pd.DataFrame({
            "n_shingles": [len(found) for found in sets],
            "same": [hashlib.blake2b(found.tobytes(), digest_size=16).digest() for found in sets],
            "retained": [found[:RETAINED] for found in sets],
        })

    return materialize(spark, docs.select("id", sketch("text").alias("s")).select("id", "s.*"), "near_duplicates", "sketches")


def _inverted_lists(nodes: DataFrame, similarity: float) -> DataFrame:
    """Nodes by the rarest of their retained values: value, node and how many of its values no other node has.

    Two nodes that share enough values share one of these, whichever those are.
    """
    entries = nodes.select("node", F.size("retained").alias("size"), F.explode("retained").alias("value"))
    common = entries.groupBy("value").agg(F.count("*").alias("nodes")).where("nodes > 1")
    by_node = Window.partitionBy("node")
    spare = F.col("size") - _required(F.col("size"), similarity)
    ranked = entries.join(common, "value").select(
        "value",
        "node",
        (F.col("size") - F.count("*").over(by_node)).alias("own"),
        F.row_number().over(by_node.orderBy("nodes", "value")).alias("rank"),
        spare.alias("spare"),
    )
    return ranked.where("own + rank <= spare + 1").select("value", "node", "own")


def _confirmed(spark: SparkSession, pairs: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full sets overlap enough: first by the union of both sketches, then in full."""
    left = nodes.select(F.col("node").alias("a"), F.col("retained").alias("of_a"))
    right = nodes.select(F.col("node").alias("b"), F.col("retained").alias("of_b"))
    smallest = F.slice(F.array_sort(F.array_union("of_a", "of_b")), 1, RETAINED)
    in_both = F.size(F.array_intersect(smallest, F.array_intersect("of_a", "of_b")))
    likely = pairs.join(left, "a").join(right, "b").where(in_both >= _required(F.size(smallest), similarity)).select("a", "b")
    likely = materialize(spark, likely, "near_duplicates", "likely")

    full = F.pandas_udf(lambda texts: texts.map(lambda text: shingles(text, size)), "array<bigint>")
    wanted = likely.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = materialize(spark, docs.join(wanted, "id").select("id", full("text").alias("words")), "near_duplicates", "sets")
    of_a, of_b = (sets.select(F.col("id").alias(x), F.col("words").alias(f"of_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    percent = round(100 * similarity)
    enough = 100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared)
    return materialize(spark, likely.join(of_a, "a").join(of_b, "b").where(enough).select("a", "b"), "near_duplicates", "links")


def _with_central(lists: DataFrame) -> DataFrame:
    """Each node with the node of its list that has the fewest values of its own."""
    central = lists.groupBy("value").agg(F.min(F.struct("own", "node"))["node"].alias("b"))
    return lists.join(central, "value").where("node != b").select(F.col("node").alias("a"), "b").distinct()


def links_between(sets: list[np.ndarray], groups: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between sets of different groups, one for each set and group it reaches.

    Sets of the largest group are not looked up: links to them are found from the other end.
    """
    sizes = np.array([len(found) for found in sets])
    starts = np.cumsum(sizes) - sizes
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    labels, counts = np.unique(groups, return_counts=True)
    links = []
    for i in np.flatnonzero(groups != labels[counts.argmax()]):
        own = np.zeros(len(values), bool)
        own[codes[starts[i] : starts[i] + sizes[i]]] = True
        shared = np.add.reduceat(own[codes], starts, dtype=np.int64)
        near = np.flatnonzero((100 * shared >= percent * (sizes + sizes[i] - shared)) & (groups != groups[i]))
        links += [(i, near[first]) for first in np.unique(groups[near], return_index=True)[1]]
    return links


def _across_groups(families: DataFrame, groups: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """Links within families between nodes that are still in different groups."""
    members = families.select("b", F.col("a").alias("node")).union(families.select("b", F.col("b").alias("node")).distinct())
    members = members.join(nodes.select("node", "n_shingles"), "node").join(groups, "node", "left")
    members = members.select("b", "node", "n_shingles", F.coalesce("component", "node").alias("group"))
    blocks = F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")
    split = members.groupBy("b").agg(F.min("group").alias("least"), F.max("group").alias("most"), F.count("*").alias("n"), blocks)
    split = split.where("least != most and n > 2").select("b", "blocks")

    # A family of several blocks is compared two blocks at a time.
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = members.join(split, "b").select("b", "node", "group", "blocks", block.alias("block"), other.alias("other"))
    placed = placed.where("blocks = 1 or block != other").select(
        "b", F.col("node").alias("id"), "group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        links = links_between([shingles(text, size) for text in rows["text"]], rows["group"].to_numpy(), round(100 * similarity))
        ids = rows["id"].to_numpy()
        return pd.DataFrame([(ids[i], ids[j]) for i, j in links], columns=["a", "b"])

    return docs.join(placed, "id").groupBy("b", "low", "high").applyInPandas(compare, "a long, b long")


def near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document: n_shingles, component_id (smallest id reachable by links) and kept (it is that document).

    ``similarity`` is the least size of the intersection over that of the union, in
    whole percents. Documents without words are linked with nothing. Rows that
    share an id count as one document with several texts. Rows without an id are kept
    and linked with nothing.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = _sketches(spark, docs, shingle_words)
    linkable = sketches.where("id is not null and n_shingles > 0")
    # Equal sets are one node, named after its smallest id.
    same = materialize(spark, linkable.groupBy("same").agg(F.min("id").alias("node")), "near_duplicates", "same")
    nodes = linkable.join(same, "same").where("id = node").select("node", "n_shingles", "retained")

    lists = materialize(spark, _inverted_lists(nodes, similarity), "near_duplicates", "lists")
    families = materialize(spark, _with_central(lists), "near_duplicates", "families")
    links = _confirmed(spark, families, nodes, docs, shingle_words, similarity)
    groups = connected_components(spark, links)
    rest = _across_groups(families, groups, nodes, docs, shingle_words, similarity)
    # An id with several texts can belong to several nodes, which are then one.
    shared_ids = linkable.join(same, "same").where("id != node").groupBy("id").agg(F.min("node").alias("a"), F.max("node").alias("b"))
    groups = joined_components(spark, groups, rest.union(shared_ids.select("a", "b")))

    component = same.join(groups, "node", "left").select("same", F.coalesce("component", "node").alias("component_id"))
    result = sketches.join(component, "same", "left").select(
        "id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")
    )
    kept = F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))
    return result.select(F.col("id").alias(id_col), "n_shingles", "component_id", kept.alias("kept"))


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=3, similarity=0.85)
