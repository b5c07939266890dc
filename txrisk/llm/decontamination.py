"""Documents that contain a benchmark's test items, in whole or in shuffled parts.

A document and a test item that share a run of words are tiled: the longest
common stretch is marked in both, then the longest in what is unmarked, and so on.
The share of the item's words under tiles tells how much of it the document
gives away, also where its sentences come in another order.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Scripts written without spaces (Thai to Tibetan, Burmese, Khmer, kana and Han); each of their letters counts as a word.
SPACELESS = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORD = re.compile(rf"[{SPACELESS}]|[^\W{SPACELESS}]+")
SEED_WORDS = 5
MIN_COVERAGE = 0.6
BLOCK_BYTES = 32 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
UNKNOWN = -1
LEAKS = "array<struct<item_id:bigint,coverage:double,tiles:array<struct<item_word:int,text_word:int,words:int>>>>"


class Items(NamedTuple):
    """A block of test items: numbered words, each item's words, and by length of the seeds, all of them and where each occurs."""

    numbers: dict[str, int]
    words: dict[int, np.ndarray]
    seeds: dict[int, np.ndarray]
    places: dict[int, dict[int, list[tuple[int, int]]]]


def seed_hashes(words: np.ndarray, size: int = SEED_WORDS) -> np.ndarray:
    """Karp-Rabin hash of each run of ``size`` words, modulo 2^64; 0 where a word is unknown."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    runs = len(words) - size + 1
    hashes, known = np.zeros(runs, np.uint64), np.ones(runs, bool)
    for i in range(size):
        part = words[i : i + runs]
        hashes = hashes * BASE + part.astype(np.uint64) + np.uint64(1)
        known &= part != UNKNOWN
    return np.where(known, hashes, np.uint64(0))


def index_items(items: list[tuple[int, str]], size: int = SEED_WORDS) -> Items:
    """Number the words of all items and list their seeds.

    An item of under ``size`` words is a single seed. One word alone gives nothing away and has none.
    """
    numbers: dict[str, int] = {}
    words, places = {}, defaultdict(lambda: defaultdict(list))
    for key, (_, text) in enumerate(items):
        found = WORD.findall(text.lower())
        words[key] = np.array([numbers.setdefault(word, len(numbers)) for word in found], np.int64)
        length = min(size, len(found))
        for at, seed in enumerate(seed_hashes(words[key], length).tolist() if length > 1 else []):
            places[length][seed].append((key, at))
    seeds = {length: np.array(sorted(of_length.keys() - {0}), np.uint64) for length, of_length in places.items()}
    return Items(numbers, words, seeds, {length: dict(of_length) for length, of_length in places.items()})


def stretches(places: dict[int, np.ndarray], size: int = SEED_WORDS) -> np.ndarray:
    """Longest common stretches, as rows (place in the item, place in the text, words).

    ``places`` has, by place in the item, the sorted places in the text with the same
    seed. Seeds that follow each other in both lie on one diagonal, and only
    the diagonals of one place of the item are held at a time.
    """
    found = []
    diagonals, since = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for place in sorted(places.keys() | {place + 1 for place in places}):
        now = places[place] - place if place in places else diagonals[:0]
        ended, started = np.ones(len(diagonals), bool), np.full(len(now), place)
        if len(diagonals) and len(now):
            at = np.searchsorted(diagonals, now).clip(max=len(diagonals) - 1)
            goes_on = diagonals[at] == now
            started[goes_on] = since[at[goes_on]]
            ended[at[goes_on]] = False
        first = since[ended]
        found.append(np.stack((first, first + diagonals[ended], place - first + size - 1), axis=1))
        diagonals, since = now, started
    return np.concatenate(found)


def _without(rest: np.ndarray, side: int, first: int, words: int, size: int) -> np.ndarray:
    """What is left of stretches when ``words`` words from ``first`` on are marked in the item (side 0) or text (side 1)."""
    length = rest[:, 2]
    start = (first - rest[:, side]).clip(0, length)
    end = (first + words - rest[:, side]).clip(0, length)
    before = np.stack((rest[:, 0], rest[:, 1], start), axis=1)
    after = np.stack((rest[:, 0] + end, rest[:, 1] + end, length - end), axis=1)
    parts = np.concatenate((before, after))
    return parts[parts[:, 2] >= size]


def tile(places: dict[int, np.ndarray], size: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiles (place in the item, place in the text, words) from the places of shared seeds.

    The longest common stretch is taken first, the one further left in the item and
    text on ties. What a tile leaves of another stretch competes again if it is
    still ``size`` words long.
    """
    rest, tiles = stretches(places, size), []
    while len(rest):
        longest = rest[rest[:, 2] == rest[:, 2].max()]
        longest = longest[longest[:, 0] == longest[:, 0].min()]
        a, b, words = longest[longest[:, 1].argmin()].tolist()
        tiles.append((a, b, words))
        rest = _without(_without(rest, 0, a, words, size), 1, b, words, size)
    return tiles


def leaks(items: Items, text: str | None, min_coverage: float = MIN_COVERAGE) -> list[tuple[int, float, list[tuple[int, int, int]]]]:
    """Items of which the text covers at least ``min_coverage``, with coverage and tiles."""
    found = WORD.findall((text or "").lower())
    number = items.numbers.get
    words = np.fromiter(map(number, found, repeat(UNKNOWN)), np.int64, len(found))
    matches = defaultdict(dict)
    for size, seeds in items.seeds.items():
        hashes = seed_hashes(words, size)
        shared = np.flatnonzero(hashes)
        nearest = np.searchsorted(seeds, hashes[shared]).clip(max=len(seeds) - 1)
        shared = shared[seeds[nearest] == hashes[shared]]
        # Places in the text by seed, each list shared by all items with that seed.
        shared = shared[np.argsort(hashes[shared], kind="stable")]
        kinds, starts = np.unique(hashes[shared], return_index=True)
        for seed, at in zip(kinds.tolist(), np.split(shared, starts[1:]), strict=False):
            for item, place in items.places[size][seed]:
                matches[item, size][place] = at
    result = []
    for (item, size), places in matches.items():
        wanted = min_coverage * len(items.words[item])
        # No tiling covers more of the item than its shared seeds together do.
        if size + np.diff(sorted(places)).clip(max=size).sum() < wanted:
            continue
        tiles = tile(places, size)
        coverage = sum(words for *_, words in tiles) / len(items.words[item])
        if coverage >= min_coverage:
            result.append((item, coverage, sorted(tiles)))
    return result


def leaked_items(spark: SparkSession, benchmark: DataFrame, text: Column, min_coverage: float = MIN_COVERAGE, block_bytes: int = BLOCK_BYTES) -> Column:
    """The test items that a text contains, as an array of item_id, coverage and tiles.

    ``benchmark`` has the columns item_id and text. It is sent to all executors, in blocks of
    about ``block_bytes`` of text, so all of it must fit into a worker. Items of two to four
    words are found as a whole. Null texts, and items of one word, match nothing.
    """
    items = benchmark.select("item_id", "text").dropna(subset=["text"])
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found.append(_leaks_of_block(spark, [tuple(row) for row in rows], min_coverage)(text))
    return F.concat(*found)


def _leaks_of_block(spark: SparkSession, rows: list[tuple[int, str]], min_coverage: float):
    ids = [item for item, _ in rows]
    shared = spark.sparkContext.broadcast(index_items(rows))

    @F.pandas_udf(LEAKS)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[(ids[item], *rest) for item, *rest in leaks(shared.value, text, min_coverage)] for text in texts], dtype=object)

    return find


def find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each document and test item it contains, with coverage and number of tiles."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = leaked_items(spark, spark.read.parquet(f"{data_dir}/benchmark.parquet"), F.col("text"))
    leaked = docs.select("doc_id", F.explode(found).alias("leak"))
    return leaked.select("doc_id", "leak.item_id", "leak.coverage", F.size("leak.tiles").alias("tiles"))
