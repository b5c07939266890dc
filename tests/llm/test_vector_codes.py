"""Vector codes against plain clustering in which every entry is compared."""

import numpy as np
import pytest

from txrisk.llm.vector_codes import choose_pivots, encode, nearest, _distances

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain(vectors):
    parts = np.floor(np.array(vectors, float) * 1024).astype(np.int64).reshape(len(vectors), 4, -1)
    books = parts[:256].transpose(1, 0, 2).copy()
    for again in range(5):
        distances = ((parts[:, :, None] - books[None]) ** 2).sum(-1)
        index = distances.argmin(axis=2)
        if again == 4:
            return index, distances.min(axis=2).sum(axis=1), books
        for part in range(4):
            for entry in set(index[:, part]):
                books[part, entry] = parts[index[:, part] == entry, part].sum(axis=0) // (index[:, part] == entry).sum()


@pytest.mark.parametrize("rows,width", [(700, 16), (3, 4)])
def test_codes_equal_plain_clustering(spark, rows, width):
    rng = np.random.default_rng(rows)
    vectors = np.round(rng.normal(size=(rows, width)), 1).astype(np.float32)
    vectors[rows // 2 :] = vectors[: rows - rows // 2]
    odd = [(-5, None, 1, "x"), (-4, [float("nan")] * width, 1, "x"), (-3, [None] * width, 1, "x"), (-2, [float("inf")] * width, None, "x"), (-1, [], 1, "x")]
    frame = spark.createDataFrame([(i, v.tolist(), i % 3, "x") for i, v in enumerate(vectors)] + odd, SCHEMA)
    codes, books = encode(spark, frame.repartition(5), keep=("label",))
    index, error, want = plain(vectors)
    found = sorted(codes.collect())
    assert np.array_equal(books, want)
    assert [(row["vec_id"], row["code"], row["error"]) for row in found] == [(i, index[i].tolist(), error[i]) for i in range(rows)]


def test_without_rows(spark):
    codes, _ = encode(spark, spark.createDataFrame([], SCHEMA))
    assert codes.count() == 0


def test_bounds_only_skip_entries_that_cannot_win():
    rng = np.random.default_rng(1)
    parts, entries = rng.integers(-(2**25), 2**25, (300, 6)), rng.integers(-(2**25), 2**25, (40, 6))
    entries[7] = entries[3] = parts[0]
    pivots = choose_pivots(entries)
    index, error = nearest(parts, _distances(parts, pivots), entries, pivots)
    distances = ((parts[:, None] - entries[None]) ** 2).sum(-1)
    assert np.array_equal(index, distances.argmin(1)) and np.array_equal(error, distances.min(1)) and index[0] == 3
