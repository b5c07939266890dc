"""Allow and block lists for web addresses.

Rules sit in a tree: first a host's labels from the right (org, example, www),
then the segments of the path. Following an address down the tree passes every
rule that fits it, and the last one passed is the longest, so a narrow allow rule
overrides a broad block rule and the other way round.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any, NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_RULES = 500_000


class Rule(NamedTuple):
    """``host`` and its subdomains, where the path starts with ``path``; ``action`` is allow or block."""

    action: str
    host: str
    path: str = "/"


RULES = [
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path, both empty without a ``://``.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the
    end, with any port; the path runs on to ``?``, ``#`` or the end.
    """
    url = F.coalesce(url, F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, parts, 2)


class _Node(dict):
    """Children by label or segment; ``rules``: by the start of the next segment."""

    def __init__(self) -> None:
        super().__init__()
        self.paths: _Node | None = None
        self.rules: dict[str, Rule] = {}


def build_tree(rules: Iterable[Rule]) -> Any:
    """The tree of all rules. Of two rules for the same host and path, block wins."""
    root = _Node()
    for rule in rules:
        node = root
        for label in reversed(rule.host.lower().split(".")):
            node = node.setdefault(label, _Node())
        node.paths = node.paths or _Node()
        node = node.paths
        *segments, start = rule.path.split("/")
        for segment in segments:
            node = node.setdefault(segment, _Node())
        if start not in node.rules or rule.action == "block":
            node.rules[start] = rule
    return root


def _longest_in_path(node: _Node, segments: list[str]) -> Rule | None:
    best = None
    for segment in segments:
        fitting = [start for start in node.rules if segment.startswith(start)]
        if fitting:
            best = node.rules[max(fitting, key=len)]
        node = node.get(segment)
        if node is None:
            break
    return best


def longest_match(tree: Any, host: str, path: str) -> Rule | None:
    """The rule with the longest host that fits and, for that host, the longest path."""
    best, node, segments = None, tree, path.split("/")
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        if node.paths is not None:
            best = _longest_in_path(node.paths, segments) or best
    return best


def _match_by_tree(spark: SparkSession, urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    tree = spark.sparkContext.broadcast(build_tree(rules))

    @F.pandas_udf("action string, host string, path string")
    def match(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [longest_match(tree.value, host, path) for host, path in zip(hosts, paths, strict=True)]
        return pd.DataFrame([rule or (None, None, None) for rule in found], columns=["action", "host", "path"])

    return urls.withColumn("match", match("host", "path"))


def _match_by_join(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The same for any number of rules: each address meets the rules of its host's suffixes."""
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    addresses = urls.select("host", "path").distinct()
    rule = F.struct(F.length("rule.host"), F.length("rule.path"), F.col("rule.action") == "block", F.col("rule"))
    matches = (
        addresses.withColumn("suffix", F.explode(suffixes))
        .join(rules.select(F.struct("action", F.lower("host").alias("host"), "path").alias("rule")), F.col("suffix") == F.col("rule.host"))
        .where(F.col("path").startswith(F.col("rule.path")))
        .groupBy("host", "path")
        .agg(F.max(rule)["rule"].alias("match"))
    )
    return urls.join(matches, ["host", "path"], "left")


def judge_urls(
    spark: SparkSession,
    pages: DataFrame,
    rules: Sequence[Rule] | DataFrame,
    default: str = "allow",
    id_col: str = "page_id",
    url_col: str = "url",
    max_broadcast: int = MAX_BROADCAST_RULES,
) -> DataFrame:
    """Per page: host, path, the rule that decides (such as ``example.net/en/``, or null) and the verdict.

    ``rules`` may be a table with the columns action, host and path. Up to
    ``max_broadcast`` rules go to every executor as a tree; more are joined.
    Addresses that no rule fits, null ones included, get ``default``.
    """
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    if isinstance(rules, DataFrame):
        first = rules.select("action", "host", "path").limit(max_broadcast + 1).collect()
        small = len(first) <= max_broadcast
        judged = _match_by_tree(spark, urls, [Rule(*row) for row in first]) if small else _match_by_join(urls, rules)
    else:
        judged = _match_by_tree(spark, urls, rules)
    return judged.select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.concat("match.host", "match.path").alias("rule"),
        F.coalesce("match.action", F.lit(default)).alias("verdict"),
    )


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge_urls(spark, spark.read.parquet(f"{data_dir}/pages.parquet"), RULES)
