"""Short codes for vectors: each quarter of a vector is replaced by the nearest of 256 learned entries.

Components are turned into integers, so all distances and means are exact and do
not depend on how the rows are spread over tasks. Every part's distances to a few
fixed pivots are computed once. In each round the entries' distances to the same
pivots then bound how near an entry can be (triangle inequality). Entries are tried
in the order of these bounds, and those that can't win are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.plans.workspace import materialize

PARTS = 4
ENTRIES = 256
ROUNDS = 4
PIVOTS = 4
SCALE = 1024
LARGEST = 2**26
AT_ONCE = 2048
TRIED_AT_ONCE = 4
# Far more than rounding can add to a difference of two distances between components below LARGEST.
SLACK = 1e-4


def _distances(parts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every part (rows) to every pivot (columns)."""
    return np.sqrt(np.stack([((parts - pivot) ** 2).sum(axis=1) for pivot in pivots], axis=1).astype(float))


def choose_pivots(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Entries far from each other: each is the one farthest from those chosen before."""
    chosen = [0]
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(_distances(entries, entries[chosen]).min(axis=1).argmax()))
    return entries[chosen]


def nearest(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry, the lowest one of equally near ones, and the squared distance to it."""
    of_entries = _distances(entries, pivots)
    bounds = np.zeros((len(parts), len(entries)))
    for pivot in range(len(pivots)):
        np.maximum(bounds, np.abs(to_pivots[:, pivot, None] - of_entries[:, pivot]), out=bounds)
    order = np.argsort(bounds, axis=1)
    bounds = np.maximum(np.take_along_axis(bounds, order, axis=1) - SLACK, 0) ** 2
    best, error = np.full(len(parts), len(entries)), np.full(len(parts), np.iinfo(np.int64).max)
    rows = np.arange(len(parts))
    for start in range(0, len(entries), TRIED_AT_ONCE):
        rows = rows[bounds[rows, start] <= error[rows]]
        if not len(rows):
            break
        tried = order[rows, start : start + TRIED_AT_ONCE]
        found = ((parts[rows, None] - entries[tried]) ** 2).sum(axis=2)
        least = found.min(axis=1)
        index = np.where(found == least[:, None], tried, len(entries)).min(axis=1)
        better = (least < error[rows]) | ((least == error[rows]) & (index < best[rows]))
        best[rows[better]], error[rows[better]] = index[better], least[better]
    return best, error


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has only finite components of a size that exact sums can hold."""
    fits = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / SCALE))
    return vectors.where(F.col("vector").isNotNull() & (F.size("vector") > 0) & F.coalesce(fits, F.lit(False)))


def _integers(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as integers by row, part and position; zeros fill up the last part."""
    found = np.zeros((len(vectors), width * PARTS), np.int64)
    if len(vectors):
        rows = np.floor(np.stack(list(vectors)).astype(float) * SCALE)
        found[:, : rows.shape[1]] = rows
    return found.reshape(len(vectors), PARTS, width)


def _assigned(batch: pd.DataFrame, codebooks: np.ndarray, pivots: np.ndarray) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of a batch with their integer parts, and index and error of the nearest entry by row and part."""
    for start in range(0, len(batch), AT_ONCE):
        rows = batch.iloc[start : start + AT_ONCE]
        parts = np.stack(list(rows["parts"])).astype(np.int64).reshape(len(rows), PARTS, -1)
        to_pivots = np.stack(list(rows["to_pivots"])).reshape(len(rows), PARTS, -1)
        found = [nearest(parts[:, p], to_pivots[:, p], codebooks[p], pivots[p]) for p in range(PARTS)]
        yield rows, parts, np.stack([index for index, _ in found], axis=1), np.stack([error for _, error in found], axis=1)


def _updated(prepared: DataFrame, codebooks: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry is the floored mean of its parts; unused entries stay."""
    width = codebooks.shape[2]

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((PARTS, codebooks.shape[1], width + 1), np.int64)
        for batch in batches:
            for _, parts, index, _ in _assigned(batch, codebooks, pivots):
                for p in range(PARTS):
                    np.add.at(sums[p], index[:, p], np.concatenate([parts[:, p], np.ones((len(parts), 1), np.int64)], axis=1))
        part, entry = np.nonzero(sums[:, :, -1])
        yield pd.DataFrame({"part": part, "entry": entry} | {f"s{i}": sums[part, entry, i] for i in range(width + 1)})

    names = [f"s{i}" for i in range(width + 1)]
    partial = prepared.mapInPandas(add_up, ", ".join(f"{name} long" for name in ["part", "entry", *names]))
    updated = codebooks.copy()
    # At most one row for each entry comes back.
    for part, entry, *sums, count in partial.groupBy("part", "entry").agg(*[F.sum(name) for name in names]).collect():
        updated[part, entry] = np.array(sums) // count
    return updated


def encode(
    spark: SparkSession, vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = ()
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors and the codebooks behind them (part, entry, position).

    The codes' columns are ``id_col``, those of ``keep``, code (entry index of each
    part in order) and error (squared distances summed over the parts). The
    entries start as the vectors of the smallest ids. Rows are left out if the vector
    is null or empty, has null or non-finite components or ones of 65,536 or more, or
    has another length than the vector with the smallest id. Rows that share an id
    are coded one by one.
    """
    rows = _usable(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.struct(F.lit(1), *keep).alias("kept")))
    order = [F.col("id").asc_nulls_last(), "vector"]
    length = rows.orderBy(*order).select(F.size("vector")).first()
    length = length[0] if length else PARTS
    width = -(-length // PARTS)
    rows = rows.where(F.size("vector") == length)
    first = rows.orderBy(*order).limit(ENTRIES).toPandas()["vector"]
    codebooks = np.ascontiguousarray(_integers(first, width).transpose(1, 0, 2))
    pivots = np.stack([choose_pivots(entries) for entries in codebooks]) if len(first) else codebooks

    @F.pandas_udf("parts array<int>, to_pivots array<double>")
    def prepare(column: pd.Series) -> pd.DataFrame:
        parts = _integers(column, width)
        to_pivots = np.stack([_distances(parts[:, p], pivots[p]) for p in range(PARTS)], axis=1)
        return pd.DataFrame({"parts": list(parts.reshape(len(parts), -1)), "to_pivots": list(to_pivots.reshape(len(parts), -1))})

    prepared = rows.select("id", "kept", prepare("vector").alias("p")).select("id", "kept", "p.*")
    prepared = materialize(spark, prepared, "vector_codes", "prepared")
    for _ in range(ROUNDS if len(first) else 0):
        codebooks = _updated(prepared.select("parts", "to_pivots"), codebooks, pivots)

    @F.pandas_udf("code array<int>, error long")
    def assign(parts: pd.Series, to_pivots: pd.Series) -> pd.DataFrame:
        found = [(index, error) for _, _, index, error in _assigned(pd.DataFrame({"parts": parts, "to_pivots": to_pivots}), codebooks, pivots)]
        return pd.DataFrame({
            "code": [row for index, _ in found for row in index],
            "error": np.concatenate([error.sum(axis=1) for _, error in found]) if found else [],
        })

    coded = prepared.select("id", "kept", assign("parts", "to_pivots").alias("found"))
    return coded.select(F.col("id").alias(id_col), *[F.col(f"kept.{name}").alias(name) for name in keep], "found.*"), codebooks


def code_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, the error of its label's embeddings together, and a digest of the codebooks."""
    import hashlib

    codes, codebooks = encode(spark, spark.read.parquet(f"{data_dir}/embeddings.parquet"), keep=("label",))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    codes = materialize(spark, codes, "vector_codes", "codes")
    of_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    two_digits = F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0"))
    return codes.join(of_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.array_join(two_digits, "").alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
