"""How likely each text is under a language model learned from the corpus itself.

The model knows how often words follow each other. Word pairs are dealt into shards
by their first word, both the pairs to learn from and those to score, so no task
needs the whole model. Each shard keeps its pairs as a trie of two levels: rising
sequences in Elias-Fano form lead from a word to its successors and on to their
probabilities. Only words that follow a known word for the first time are looked up
once more, in a table of all words.
"""

from __future__ import annotations

import math
import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.plans.workspace import materialize

# Share of a known word's probability that is left to successors never seen after it.
UNSEEN = 0.4
SMOOTHING = 0.1
QUANTA = 2048
SHARD_BYTES = 16_000_000
TEXT_AT_ONCE = 4_000_000
PAIRS_AT_ONCE = 100_000
SAMPLE = 2000
NO_ID = -(2**63)
END = np.uint64(xxhash.xxh64_intdigest(b""))
MESSAGE = {"words": np.uint64, "counts": np.int64, "first": np.int32, "second": np.int32, "doc": np.int32, "times": np.int32, "ids": np.int64, "learned": np.bool_}
FOUND = "kind string, doc_id long, learned boolean, word long, n long, known long, base double, score double"


def _mapped(values: np.ndarray) -> np.ndarray:
    """The same values in a memory-mapped scratch file that vanishes with the array."""
    if not values.size:
        return values
    with tempfile.TemporaryFile() as file:
        file.write(np.ascontiguousarray(values).data)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


class RisingSequence:
    """Elias-Fano form of numbers that never fall, with access by index.

    The low bytes are kept as they are. The high parts are a bitmap with a one for each
    number, moved on by as many zeros as the high part has risen.
    """

    def __init__(self, values: np.ndarray) -> None:
        values = np.asarray(values, np.uint64)
        spacing = int(values[-1]) // len(values) if len(values) else 0
        low_bytes = -(-spacing.bit_length() // 8)
        self.shifts = np.arange(low_bytes, dtype=np.uint64) * np.uint64(8)
        self.low = _mapped((values[:, None] >> self.shifts).astype(np.uint8))
        places = (values >> np.uint64(8 * low_bytes)).astype(np.int64) + np.arange(len(values))
        bits = np.zeros(-(-(int(places[-1]) + 1 if len(values) else 1) // 64) * 64, np.uint8)
        bits[places] = 1
        self.high = _mapped(np.packbits(bits, bitorder="little").view(np.uint64))
        self.ones_before = np.cumsum(np.bitwise_count(self.high), dtype=np.int64) - np.bitwise_count(self.high)

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.ones_before, index, "right") - 1
        bits, left, place = self.high[at], index - self.ones_before[at], at * 64
        for step in (32, 16, 8, 4, 2, 1):
            ones = np.bitwise_count(bits & np.uint64(2**step - 1))
            further = left >= ones
            left = left - np.where(further, ones, 0)
            place = place + np.where(further, step, 0)
            bits = np.where(further, bits >> np.uint64(step), bits)
        high = (place - index).astype(np.uint64) << np.uint64(8 * len(self.shifts))
        return (high + (self.low[index].astype(np.uint64) << self.shifts).sum(axis=1, dtype=np.uint64)).astype(np.int64)


class Successors:
    """The words seen after each word, with the probability of each, quantised.

    Successors are numbered relative to their context: each context's numbers go on from
    the last one of the context before, so that one rising sequence holds them all.
    """

    def __init__(self, words: int, first: np.ndarray, second: np.ndarray, chance: np.ndarray) -> None:
        """``first`` and ``second``: the known pairs in order, as numbers below ``words``."""
        ends = np.searchsorted(first, np.arange(words), "right")
        self.pointers = RisingSequence(np.concatenate([[0], ends]))
        last = np.where(np.diff(ends, prepend=0) > 0, second[ends - 1] + 1, 0) if len(first) else np.zeros(words, np.int64)
        self.numbers = RisingSequence(second + (np.cumsum(last) - last)[first])
        self.codes = _mapped(np.round(-np.log10(chance) * QUANTA).astype(np.uint16))

    def find(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """log10 of the probability of each pair; NaN for pairs never seen."""
        low, end = self.pointers[first], self.pointers[first + 1]
        found = np.full(len(first), np.nan)
        rows = np.flatnonzero(low < end)
        low, end, second = low[rows], end[rows], second[rows]
        # The context before ends with the highest number below this context's own.
        wanted = second + np.where(low > 0, self.numbers[np.maximum(low - 1, 0)] + 1, 0)
        high = end.copy()
        active = np.arange(len(rows))
        while len(active):
            middle = (low[active] + high[active]) // 2
            below = self.numbers[middle] < wanted[active]
            low[active[below]] = middle[below] + 1
            high[active[~below]] = middle[~below]
            active = active[low[active] < high[active]]
        inside = np.flatnonzero(low < end)
        hit = inside[self.numbers[low[inside]] == wanted[inside]]
        found[rows[hit]] = -self.codes[low[hit]].astype(float) / QUANTA
        return found


def _totals(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of ``times`` of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[starts], np.add.reduceat(times[order], starts) if len(starts) else times[:0]


def _messages(ids: np.ndarray, learned: np.ndarray, texts: pa.Array, shards: int, parts: dict[int, int]) -> pd.DataFrame:
    """The word pairs of some texts by shard: which pair is in which text how often."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words, doc = split.flatten(), pc.list_parent_indices(split)
    real = pc.greater(pc.binary_length(words), 0)
    words, doc = words.filter(real).dictionary_encode(), doc.filter(real).to_numpy()
    hashes = np.array([*map(xxhash.xxh64_intdigest, words.dictionary.to_pylist()), END], np.uint64)
    # Every text is followed by an end, which also stands before the first word of the next.
    tokens = np.full(len(doc) + len(ids), len(hashes) - 1, np.int64)
    tokens[np.arange(len(doc)) + doc] = words.indices.to_numpy()
    doc_of = np.repeat(np.arange(len(ids)), np.bincount(doc, minlength=len(ids)) + 1)
    counts = np.bincount(tokens, learned[doc_of], len(hashes)).astype(np.int64)
    first = np.concatenate([[len(hashes) - 1], tokens[:-1]])
    pairs, times = np.unique((first * len(hashes) + tokens) * len(ids) + doc_of, return_counts=True)
    pairs, doc = np.divmod(pairs, len(ids))
    first, second = np.divmod(pairs, len(hashes))

    # Successors of frequent words are spread over several shards. Each is told the word's count by a pair that occurs no times.
    spread = np.array([parts.get(word, 1) for word in hashes.tolist()])
    frequent = np.flatnonzero(spread > 1)
    home = (hashes % np.uint64(shards)).astype(np.int64)
    shard = (home[first] + (hashes[second] >> np.uint64(32)).astype(np.int64) % spread[first]) % shards
    told = np.repeat(frequent, spread[frequent])
    which = np.concatenate([np.arange(n) for n in spread[frequent]]) if len(frequent) else told
    first, second, doc, times = (np.concatenate(both) for both in ((first, told), (second, told), (doc, 0 * told), (times, 0 * told)))
    shard = np.concatenate([shard, (home[told] + which) % shards])

    packed = zstandard.ZstdCompressor().compress
    order = np.argsort(shard, kind="stable")
    rows = []
    for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
        known, index = np.unique(np.concatenate([first[part], second[part]]), return_inverse=True)
        own = np.zeros(len(known), bool)
        own[index[: len(part)]] = True
        docs, doc_index = np.unique(doc[part], return_inverse=True)
        # A word that only follows others here counts in its own shard; -1 marks it.
        message = hashes[known], np.where(own, counts[known], -1), index[: len(part)], index[len(part) :], doc_index, times[part], ids[docs], learned[docs]
        rows.append((shard[part[0]], *(packed(values.astype(kind)) for values, kind in zip(message, MESSAGE.values(), strict=True))))
    return pd.DataFrame(rows, columns=["shard", *MESSAGE])


def _score_shard(messages: pd.DataFrame, shards: int) -> pd.DataFrame:
    """Sums for each text over the pairs of one shard, the successors still to be looked up, and the counts of the shard's words."""
    unpacked = zstandard.ZstdDecompressor().decompress
    words = np.unique(np.concatenate([np.frombuffer(unpacked(packed), np.uint64) for packed in messages["words"]]))

    def parts() -> Iterator[tuple[dict[str, np.ndarray], np.ndarray]]:
        """Each message with the numbers of its words. Messages stay packed in between, as they take much less memory so."""
        for row in messages[[*MESSAGE]].itertuples(index=False):
            part = {name: np.frombuffer(unpacked(packed), kind) for packed, (name, kind) in zip(row, MESSAGE.items(), strict=True)}
            yield part, np.searchsorted(words, part["words"])

    counts, own = np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    keys, times = [], []
    for part, number in parts():
        counts[number] += np.maximum(part["counts"], 0)
        own[number[part["counts"] >= 0]] = True
        pair = (number[part["first"]] << 32) | number[part["second"]]
        pair, n = _totals(pair, part["times"] * part["learned"][part["doc"]].astype(np.int64))
        keys.append(pair)
        times.append(n)
    pairs, times = _totals(np.concatenate(keys), np.concatenate(times))
    del keys, pair, n
    seen = times > 0
    first, second = pairs[seen] >> 32, pairs[seen] & (2**32 - 1)
    model = Successors(len(words), first, second, (1 - UNSEEN) * times[seen] / counts[first])
    del first, second, times, seen

    # Most pairs are in many messages; each is looked up once.
    blocks = np.array_split(pairs, 1 + len(pairs) // PAIRS_AT_ONCE)
    chances = np.concatenate([model.find(block >> 32, block & (2**32 - 1)) for block in blocks])

    found = [pd.DataFrame({"kind": "word", "word": words.view(np.int64), "n": counts})[own & (counts > 0) & (messages["shard"].iloc[0] == words % np.uint64(shards))]]
    for part, number in parts():
        first, second, doc, n = number[part["first"]], number[part["second"]], part["doc"], part["times"].astype(np.int64)
        pair = (first << 32) | second
        starts = np.flatnonzero(np.diff(pair, prepend=-1))
        score = np.repeat(chances[np.searchsorted(pairs, pair[starts])], np.diff(starts, append=len(pair)))
        new = np.isnan(score)
        score[new] = np.where(counts[first[new]] > 0, math.log10(UNSEEN), 0)
        sums = (n, n * (counts[first] > 0), n * np.log10(counts[first] + SMOOTHING), n * score)
        n_tokens, known, base, score = (np.bincount(doc, values, len(part["ids"])) for values in sums)
        found.append(pd.DataFrame({"kind": "text", "doc_id": part["ids"], "learned": part["learned"], "n": n_tokens.astype(int), "known": known.astype(int), "base": base, "score": score}))
        new &= n > 0
        pair, n = _totals((doc[new].astype(np.int64) << 32) | second[new], n[new])
        found.append(pd.DataFrame({"kind": "new", "doc_id": part["ids"][pair >> 32], "word": words.view(np.int64)[pair & (2**32 - 1)], "n": n}))
    names = [column.split()[0] for column in FOUND.split(", ")]
    return pd.concat(found).reindex(columns=names).astype({"doc_id": "Int64", "learned": "boolean", "word": "Int64", "n": "Int64", "known": "Int64"})


def _frequent_words(docs: DataFrame, texts: int, shards: int) -> dict[int, int]:
    """Words that begin more pairs than half a shard should hold, judged by about SAMPLE texts, and the shards to spread each over.

    They only even out the work; results are the same with any others.
    """
    sample = docs.sample(min(1.0, SAMPLE / max(texts, 1)), seed=3)
    split = F.split(F.translate(F.lower("text"), "\t\n\v\f\r", "     "), " +")
    words = sample.select(F.explode(F.concat(split, F.array(F.lit("")))).alias("word")).groupBy("word").count()
    total = words.agg(F.sum("count")).first()[0] or 0
    frequent = words.where(F.col("count") * 2 * shards > total).collect()
    return {xxhash.xxh64_intdigest(row["word"].encode()): min(shards, math.ceil(2 * shards * row["count"] / total)) for row in frequent}


def score_texts(spark: SparkSession, docs: DataFrame, learned: Column, id_col: str = "doc_id", text_col: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Score every text under a model learned from the rows where ``learned`` holds.

    Words are what ASCII white space separates, with A-Z in lower case; each text ends with
    one more token. Returns ``id_col``, learned, n_tokens, n_known (tokens that occur in
    the learned texts), train_tokens (all tokens of those), base_score and score: log10 of the
    text's probability by how frequent its words are, and by what follows what. A null
    text is empty. Each shard gets the pairs of about ``shard_bytes`` of text. Rows that share an id, or have none, count as one document of several texts.
    """
    docs = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
        F.coalesce(learned, F.lit(False)).alias("learned"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    size, texts = docs.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    shards = 1 + (size or 0) // shard_bytes
    parts = _frequent_words(docs.select("text"), texts, shards)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // TEXT_AT_ONCE
            for rows in np.split(np.arange(len(ends)), np.flatnonzero(np.diff(ends)) + 1):
                some = batch.slice(rows[0], len(rows)) if len(rows) else batch.slice(0, 0)
                if some.num_rows:
                    messages = _messages(some["id"].to_numpy(), some["learned"].to_numpy(zero_copy_only=False), some["text"], shards, parts)
                    yield pa.RecordBatch.from_pandas(messages, preserve_index=False)

    messages = docs.mapInArrow(deal, "shard long, " + ", ".join(f"{name} binary" for name in MESSAGE))
    found = messages.groupBy("shard").applyInPandas(lambda rows: _score_shard(rows, shards), FOUND)
    found = materialize(spark, found, "ngram_scores", "found")

    words = found.where("kind = 'word'").select("word", F.col("n").alias("count"))
    tokens, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    scale = math.log10(tokens + SMOOTHING * (distinct + 1))
    looked_up = F.col("n") * (F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING) - scale)
    new = found.where("kind = 'new'").join(words, "word", "left").groupBy("doc_id").agg(F.sum(looked_up).alias("new"))
    sums = [F.sum(name).alias(name) for name in ("n", "known", "base", "score")]
    of_text = found.where("kind = 'text'").groupBy("doc_id").agg(F.max("learned").alias("learned"), *sums)
    return of_text.join(new, "doc_id", "left").select(
        F.nullif("doc_id", F.lit(NO_ID)).alias(id_col),
        "learned",
        F.col("n").alias("n_tokens"),
        F.col("known").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n") * scale).alias("base_score"),
        (F.col("score") + F.coalesce("new", F.lit(0.0))).alias("score"),
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents under a model learned from nine tenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scores = score_texts(spark, docs, F.crc32(F.col("doc_id").cast("string")) % 10 != 0)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
