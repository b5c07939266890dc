"""Scores against the same model kept in plain dictionaries."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from txrisk.llm.ngram_scores import UNSEEN, RisingSequence, Successors, _messages, _score_shard, score_texts


@pytest.mark.parametrize("top,length", [(5, 1000), (2**50, 700), (10**6, 3), (0, 4), (10**9, 0)])
def test_rising_sequence_gives_back_its_numbers(top, length):
    values = np.sort(np.random.default_rng(length).integers(0, top + 1, length))
    index = np.random.default_rng(1).permutation(length)
    assert np.array_equal(RisingSequence(values)[index], values[index])


def test_successors_are_found_in_their_context_only():
    rng = np.random.default_rng(2)
    pairs = np.unique(rng.integers(0, 60, (800, 2)), axis=0)
    pairs = pairs[pairs[:, 0] % 7 != 3]
    chance = rng.uniform(1e-6, 1, len(pairs))
    every = np.stack(np.meshgrid(np.arange(60), np.arange(60)), -1).reshape(-1, 2)
    known = dict(zip(map(tuple, pairs.tolist()), np.log10(chance)))
    found = Successors(60, pairs[:, 0], pairs[:, 1], chance).find(every[:, 0], every[:, 1])
    want = np.array([known.get(pair, np.nan) for pair in map(tuple, every.tolist())])
    assert np.allclose(found, want, atol=1e-3, equal_nan=True)


def test_a_pair_in_many_messages_is_looked_up_once(monkeypatch):
    asked, find = [], Successors.find

    def record(model, first, second):
        asked.extend(zip(first.tolist(), second.tolist()))
        return find(model, first, second)

    monkeypatch.setattr(Successors, "find", record)
    texts = pa.array(["a b c a b"])
    messages = pd.concat([_messages(np.array([i]), np.array([i != 3]), texts, 1, {}) for i in range(9)])
    found = _score_shard(messages, 1)
    assert len(asked) == len(set(asked)) == 5
    assert found.loc[found["kind"] == "text", "score"].nunique() == 1


def plain_scores(texts, learned):
    split = {i: [*(text or "").encode().lower().split(), b""] for i, text in texts.items()}
    count, pairs = Counter(), Counter()
    for i in learned:
        count.update(split[i])
        pairs.update(zip([b"", *split[i]], split[i]))
    total = sum(count.values())

    def base(word):
        return math.log10((count[word] + 0.1) / (total + 0.1 * (len(count) + 1)))

    def score(before, word):
        if pairs[before, word]:
            return math.log10((1 - UNSEEN) * pairs[before, word] / count[before])
        return base(word) + (math.log10(UNSEEN) if count[before] else 0)

    return {
        i: (i in learned, len(words), sum(count[word] > 0 for word in words), total, sum(map(base, words)), sum(map(score, [b"", *words], words)))
        for i, words in split.items()
    }


@pytest.mark.parametrize("shard_bytes", [10**9, 3000])
def test_scores_equal_plain_counting(spark, shard_bytes):
    pick = random.Random(4)
    words = ["the", "The", "of", "é", "x\x1cy", *(f"w{i}" for i in range(60))]
    texts = {i: pick.choice([" ", "\n\t", "\x0b"]).join(pick.choices(words, [40, 9, 9, *[1] * 62], k=pick.randint(1, 90))) for i in range(80)}
    texts |= {80: None, 81: "", 82: " \n ", 83: "the " * 5000, 84: texts[3], 85: "never seen before"}
    rows = spark.createDataFrame([(i, text, "x") for i, text in texts.items()], "doc_id long, text string, word string").repartition(3)
    scores = score_texts(spark, rows, F.col("doc_id") % 5 != 0, shard_bytes=shard_bytes)
    want = plain_scores(texts, {i for i in texts if i % 5})
    found = {row["doc_id"]: tuple(row)[1:] for row in scores.collect()}
    assert found.keys() == want.keys()
    for i, row in found.items():
        assert row[:4] == want[i][:4]
        assert row[4] == pytest.approx(want[i][4], abs=1e-6)
        assert row[5] == pytest.approx(want[i][5], abs=3e-4 * row[1])


def test_without_rows_or_ids(spark):
    schema = "doc_id long, text string"
    assert score_texts(spark, spark.createDataFrame([], schema), F.lit(True)).count() == 0
    (row,) = score_texts(spark, spark.createDataFrame([(None, "a b"), (None, "a")], schema), F.lit(None).cast("boolean")).collect()
    assert (row["doc_id"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (None, 5, 0, 0)
