"""Fingerprints of documents that can be added to and compared.

A document is a bag of paragraphs. Each paragraph hashes to a wide vector of +1
and -1, and the fingerprint is the sum of these vectors modulo 2^32. So it does
not depend on the order of paragraphs, one can be added or taken out without
reading the rest, and the distance of two fingerprints tells how many
paragraphs two documents don't share.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANES = 256
# Prose often comes as one long line, so a paragraph also ends where a sentence does.
PARAGRAPH_END = re.compile(r"\n+|(?<=[.!?])\s+")
# Longer paragraphs are cut into pieces of these lengths.
SHORTEST_PIECE, LONGEST_PIECE = 30, 120
RANGE_BYTES = 32 << 20
MAX_RANGES = 10_000


def paragraphs(text: str) -> list[str]:
    """Non-empty paragraphs without the white space around them; long ones come in pieces."""
    parts = [part for part in map(str.strip, PARAGRAPH_END.split(text)) if part]
    if max(map(len, parts), default=0) <= LONGEST_PIECE:
        return parts
    return [piece for piece in map(str.strip, _pieces(parts)) if piece]


def _pieces(parts: list[str]) -> Iterator[str]:
    """Cut long parts where a hash of the last eight characters is smallest.

    So the places follow from the text around them, and pieces away from an edit stay the same.
    """
    text = "".join(parts)
    marks = np.frombuffer(text.encode("utf-32-le"), np.uint32) * np.uint32(0x9E3779B1)
    for reach in (1, 2, 4):
        marks[reach:] = marks[reach:] * np.uint32(0x85EBCA6B) + marks[:-reach]
    start = 0
    for part in parts:
        end = start + len(part)
        while end - start > LONGEST_PIECE:
            cut = start + SHORTEST_PIECE + int(marks[start + SHORTEST_PIECE : start + LONGEST_PIECE].argmin())
            yield text[start:cut]
            start = cut
        yield text[start:end]
        start = end


def fingerprint(parts: list[str]) -> np.ndarray:
    """Sum of the paragraphs' vectors, as LANES unsigned 32-bit numbers; zeros for none."""
    digests = b"".join(hashlib.blake2b(part.encode(), digest_size=LANES // 8).digest() for part in parts)
    ones = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(len(parts), LANES).sum(axis=0, dtype=np.int64)
    return (2 * ones - len(parts)).astype(np.uint32)


def edit(print_: np.ndarray, removed: list[str], inserted: list[str]) -> np.ndarray:
    """The fingerprint after paragraphs are taken out and put in."""
    return print_ - fingerprint(removed) + fingerprint(inserted)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common paragraphs: 1 for equal fingerprints, about 0 for unrelated ones.

    The mean square of a fingerprint's lanes estimates its number of paragraphs,
    and that of a difference the number of those not shared.
    """
    x, y, apart = (v.astype(np.int32).astype(np.float64) for v in (a, b, a - b))
    total = x @ x + y @ y
    return 1.0 if not apart.any() else float(max(0.0, 1 - apart @ apart / total))


def encode(print_: np.ndarray) -> str:
    """The fingerprint in hexadecimal."""
    return print_.astype(">u4").tobytes().hex()


def _with_neighbours(docs: DataFrame) -> DataFrame:
    """Sort (id, text) by falling id into ranges; the row after a range's last one is its guest.

    The bounds of the ranges are ids of the table, so a bound is the first row of
    its range and the guest of the range above. The highest id is also the guest of
    the lowest range. Texts are shuffled once.
    """
    size = docs.agg(F.sum(F.octet_length("text")), F.max("id")).first()
    ranges = int(min(MAX_RANGES, 1 + (size[0] or 0) // RANGE_BYTES))
    cuts = docs.agg(F.percentile_approx("id", [i / ranges for i in range(1, ranges)] or [1.0], 100 * ranges)).first()[0] or []
    bounds = np.array(sorted({*cuts, size[1]}) if size[1] is not None else [0], np.int64)

    @F.pandas_udf("array<struct<range int, guest boolean>>")
    def places(ids: pd.Series) -> pd.Series:
        known = ids.to_numpy()
        at = np.minimum(np.searchsorted(bounds, known), len(bounds) - 1)
        first = bounds[at] == known
        return pd.Series([[(r, False), ((r + 1) % len(bounds), True)] if f else [(r, False)] for r, f in zip(at.tolist(), first, strict=True)])

    placed = docs.select("id", "text", F.explode(places(F.coalesce("id", F.lit(-(2**63))))).alias("place")).select("id", "text", "place.*")
    return placed.repartitionById(len(bounds), F.col("range")).sortWithinPartitions("range", "guest", F.desc_nulls_last("id"), "text")


RESULT = "id string, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare each row with the next one; guests only serve as the next row."""
    names = [column.split()[0] for column in RESULT.split(", ")]
    last = None
    for batch in batches:
        rows = []
        for id_, text, guest in zip(batch["id"], batch["text"], batch["guest"], strict=True):
            parts = paragraphs(text)
            print_ = fingerprint(parts)
            if last is not None:
                rows.append(_compared(last, text, print_))
            last = None if guest else (id_, text, parts, print_)
        yield pd.DataFrame(rows, columns=names)
    if last is not None:  # only where no row has an id, so that there is no first one
        yield pd.DataFrame([_compared(last, "", fingerprint([]))], columns=names)


def _compared(row: tuple, next_text: str, next_print: np.ndarray) -> tuple:
    id_, text, parts, print_ = row
    third = len(text) // 3
    edited = text[: len(text) - third] + next_text[:third]
    new_parts = paragraphs(edited)
    # Paragraphs before the edit are the same, so only the rest is hashed.
    same = next((i for i, (a, b) in enumerate(zip(parts, new_parts, strict=False)) if a != b), min(len(parts), len(new_parts)))
    edited_print = edit(print_, parts[same:], new_parts[same:])
    digest = hashlib.sha256(edited.encode()).hexdigest()
    return id_, len(text), digest, encode(print_), encode(edited_print), likeness(print_, edited_print), likeness(print_, next_print)


def compare_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they change when the last third of a text is replaced.

    The new ending is the beginning of the next document by falling id; the
    last takes that of the first. A null text counts as empty. Rows without an id
    come last. Rows that share an id follow each other in order of their text.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = _with_neighbours(docs).select(F.col("id").cast("string"), "text", "guest")  # pandas would round long ids beside nulls
    compared = rows.mapInPandas(_compare, RESULT)
    return compared.select(F.col("id").cast("long").alias("doc_id"), *compared.columns[1:])
