"""Passages that occur more than once in a corpus, removed to the byte.

A byte goes if it lies in a string of ``length`` bytes that also starts
anywhere else. Sorting all positions of a corpus to find these strings would
write many times its size. Instead, each such string is named after its anchor:
the short piece in it with the smallest hash. Equal strings have equal anchors at
the same place, so only text around anchors that occur twice has to be compared:
first as a whole and, where a repeat begins or ends, by building a suffix order
column by column. All texts around an anchor are lined up, and in each round one
more symbol of every text is put before what is already sorted, which updates the
order and the common prefixes of neighbours.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.plans.workspace import materialize

LENGTH = 200
PIECE = 32
SEGMENT = 1 << 20
# Texts sorted together in one task. Anchors with more are compared by hashes instead.
MOST_SORTED = 20_000
OUTSIDE = 256
ANCHOR = ["anchor", "around", "first", "last", "before"]
BASE = 0x5851F42D4C957F2D
BYTE_VALUES = np.random.default_rng(11).integers(0, 1 << 63, 256, np.uint64)


def _powers(base: int) -> np.ndarray:
    steps = np.full(SEGMENT + LENGTH * 8, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_tables: list[np.ndarray] = []


class Hashes:
    """Hash of any stretch of a segment of text in constant time: a polynomial modulo 2^64."""

    def __init__(self, segment: bytes) -> None:
        if not _tables:
            _tables.extend((_powers(BASE), _powers(pow(BASE, -1, 1 << 64))))
        values = BYTE_VALUES[np.frombuffer(segment, np.uint8)]
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * _tables[0][: len(values)], dtype=np.uint64)))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the stretches from start to end (exclusive), well mixed."""
        found = (self.sums[end] - self.sums[start]) * _tables[1][start]
        found = (found ^ (found >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        return found ^ (found >> np.uint64(29))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from running minima of blocks in both directions."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def segments(text: bytes, length: int) -> Iterator[tuple[int, bytes]]:
    """Parts of a long text in which every string of ``length`` bytes starts exactly once."""
    for start in range(0, max(0, len(text) - length + 1), SEGMENT):
        yield start, text[start : start + SEGMENT + length - 1]


def anchors(text: bytes, length: int = LENGTH) -> dict[str, np.ndarray]:
    """Strings of ``length`` bytes grouped by their anchor.

    For each group: hashes of the anchor and of all the text the strings cover,
    where the first and last of them start, and how far the first lies before the anchor.
    """
    parts = []
    for offset, segment in segments(text, length):
        hashes = Hashes(segment)
        places = np.arange(len(segment) - PIECE + 1)
        pieces = hashes.of(places, places + PIECE)
        # The place in the low bits breaks ties to the left.
        keyed = (pieces & ~np.uint64((1 << 22) - 1)) | places.astype(np.uint64)
        chosen = (_smallest(keyed, length - PIECE + 1) & np.uint64((1 << 22) - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
        last = np.concatenate((first[1:] - 1, [len(chosen) - 1]))
        at = chosen[first]
        around = hashes.of(first, last + length) + (at - first).astype(np.uint64)
        parts.append((pieces[at].view(np.int64), around.view(np.int64), first + offset, last + offset, at - first))
    columns = [np.concatenate(column) for column in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * len(ANCHOR)
    return dict(zip(ANCHOR, columns, strict=True))


def repeated_columns(symbols: np.ndarray, length: int, starts: int) -> np.ndarray:
    """Which strings of ``length`` columns occur in two rows at the same column.

    ``symbols`` has a row for each text, OUTSIDE where it has none. Columns are added
    from the last to the first. ``order`` is the rows sorted by what follows, and
    ``common`` how many symbols each has in common with the one before. Returns a row
    of flags for the first ``starts`` columns of each text.
    """
    rows, columns = symbols.shape
    repeated = np.zeros((rows, starts), bool)
    order, common = np.arange(rows), np.zeros(rows + 1, np.int32)
    ranges = np.empty(2 * (rows - 1), np.int64)
    for column in range(columns - 1, -1, -1):
        added = symbols[order, column]
        moved = np.argsort(added, kind="stable")
        added = added[moved]
        # Two rows that become neighbours share the least that any between them shared.
        ranges[::2], ranges[1::2] = moved[:-1] + 1, moved[1:] + 1
        shared = np.minimum.reduceat(common, ranges)[::2] if rows > 1 else common[:0]
        common[1:-1] = np.where((added[1:] == added[:-1]) & (added[1:] != OUTSIDE), shared + 1, 0)
        order = order[moved]
        if column < starts:
            repeated[order, column] = np.maximum(common[:-1], common[1:]) >= length
    return repeated


def _repeats_in_batch(batch: pd.DataFrame, length: int) -> pd.DataFrame:
    """Ranges of repeated starts for texts (row, first, before, text) around anchors.

    ``before`` is how far the text starts before its anchor.
    """
    starts = length - PIECE + 1
    symbols = np.full((len(batch), starts - 1 + length), OUTSIDE, np.uint16)
    for i, (text, before) in enumerate(zip(batch["text"], batch["before"], strict=True)):
        at = starts - 1 - before
        symbols[i, at : at + len(text)] = np.frombuffer(text, np.uint8)
    repeated = np.pad(repeated_columns(symbols, length, starts).astype(np.int8), ((0, 0), (1, 1)))
    edges = np.diff(repeated, axis=1)
    (row, first), (_, after) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    offset = (batch["first"].to_numpy() - (starts - 1 - batch["before"].to_numpy()))[row]
    return pd.DataFrame({"row": batch["row"].to_numpy()[row], "first": first + offset, "last": after - 1 + offset})


def _cut(text: bytes, first: np.ndarray, last: np.ndarray, length: int) -> tuple[int, int, bytes]:
    """Bytes removed, number of runs removed, and what is left, for repeats that start from first to last."""
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, last + length, -1)
    repeated = np.cumsum(change[:-1]) > 0
    runs = int(np.count_nonzero(np.diff(repeated.astype(np.int8), prepend=0) == 1))
    return int(repeated.sum()), runs, np.frombuffer(text, np.uint8)[~repeated].tobytes()


def repeated_starts(spark: SparkSession, docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """For each row of ``docs`` (row, text) with repeats: the ranges ``first`` to ``last`` where repeated strings start."""

    @F.pandas_udf(", ".join(f"{name} array<bigint>" for name in ANCHOR))
    def find(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([anchors(text.encode(), length) for text in texts], columns=ANCHOR)

    found = docs.where(F.octet_length("text") >= length).select("row", find("text").alias("a"))
    found = materialize(spark, found.select("row", "a.*"), "repeated_text", "anchors")
    places = found.select("row", F.inline(F.arrays_zip(*ANCHOR)))

    # Text around an anchor: how often it occurs, and one place where it does.
    around = places.groupBy("anchor", "around").agg(F.count("*").alias("times"), F.min(F.struct("row", "first", "last", "before")).alias("place"))
    several = around.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("times").alias("all")).where("all > 1")
    around = materialize(spark, around.join(several, "anchor").select("anchor", "around", "times", "kinds", "place.*"), "repeated_text", "around")

    whole = places.join(around.where("times > 1").select("anchor", "around"), ["anchor", "around"]).select("row", "first", "last")

    # Where text around an anchor differs, a part of it can still be the same.
    partly = around.where("kinds > 1").withColumn("many", F.col("kinds") > MOST_SORTED)
    wanted = partly.groupBy("row").agg(F.collect_list(F.struct("anchor", "many", "first", "last", "before")).alias("p"))
    texts = materialize(spark, docs.join(wanted, "row").select("row", F.explode(_stretches(length)("text", "p")).alias("s")).select("row", "s.*"), "repeated_text", "stretches", "zstd")
    return whole.union(_by_order(texts.where("not many"), length)).union(_by_hash(texts.where("many"), length))


def _stretches(length: int):
    """Cuts the text around each anchor out of a document."""

    @F.pandas_udf("array<struct<anchor:bigint,many:boolean,first:bigint,before:int,text:binary>>")
    def cut(texts: pd.Series, places: pd.Series) -> pd.Series:
        def around(text: bytes, places: list[dict]) -> list[tuple]:
            return [(p["anchor"], p["many"], p["first"], p["before"], text[p["first"] : p["last"] + length]) for p in places]

        return pd.Series([around(text.encode(), found) for text, found in zip(texts, places, strict=True)], dtype=object)

    return cut


def _by_order(texts: DataFrame, length: int) -> DataFrame:
    """Repeated starts by sorting all texts around an anchor column by column."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in batches:
            batch = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            last = batch["anchor"] == batch["anchor"].iloc[-1]  # may go on in the next batch
            waiting = batch[last]
            if not last.all():
                yield _repeats_in_batch(batch[~last], length)
        if waiting is not None:
            yield _repeats_in_batch(waiting, length)

    return texts.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(find, "row long, first long, last long")


def _by_hash(texts: DataFrame, length: int) -> DataFrame:
    """The same by counting hashes of all strings, for anchors with too many texts for one task."""

    @F.pandas_udf("array<bigint>")
    def hashes(texts: pd.Series) -> pd.Series:
        def strings(text: bytes) -> np.ndarray:
            starts = np.arange(len(text) - length + 1)
            return Hashes(text).of(starts, starts + length).view(np.int64)

        return texts.map(strings)

    strings = texts.select("row", "first", F.posexplode(hashes("text")).alias("at", "hash"))
    twice = strings.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    start = F.col("first") + F.col("at")
    return strings.join(twice, "hash").select("row", start.alias("first"), start.alias("last"))


def remove_repeats(spark: SparkSession, docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: n_bytes, n_removed, n_spans (runs removed) and ``kept``, the remaining bytes.

    Texts are UTF-8; a null counts as empty. Repeats are judged on the input, across
    and within documents, never over a document's end. Every row is a document of its
    own, also where ids are null or repeat.
    """
    # Numbers of rows can change when a lost task reads its rows again, so they are written first.
    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    docs = materialize(spark, docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), text), "repeated_text", "documents", "zstd")
    ranges = repeated_starts(spark, docs, length).groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("r"))

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        rows = [
            (0, 0, text.encode()) if first is None else _cut(text.encode(), first, last, length)
            for text, first, last in zip(texts, firsts, lasts, strict=True)
        ]
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])

    result = docs.join(ranges, "row", "left").select(
        F.col("id").alias(id_col), F.octet_length("text").cast("long").alias("n_bytes"), cut("text", "r.first", "r.last").alias("c")
    )
    return result.select(id_col, "n_bytes", "c.*")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated strings of 200 bytes, as a checksum."""
    cleaned = remove_repeats(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
