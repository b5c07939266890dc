"""The language of a text, by how well each language's word pieces can spell it.

All languages share one public vocabulary of word pieces and differ in how
likely each piece is. A word can be cut into pieces in many ways; its
probability in a language is the sum over all of them. Texts are scored word by
word, and words seen before are looked up.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TRAIN_DOCUMENTS = 400
ROUNDS = 3
SMOOTHING = 0.1
WORD_START = "▁"
LONGEST_WORD = 40
CACHED_WORDS = 600_000
WORDS_AT_ONCE = 4096
LETTERS_AT_ONCE = 1_000_000
UNKNOWN = 1e-8
SMALLEST = 1e-300
UNDETERMINED = "und"
# Texts that all repeat a few words tell little about what is usual in their language.
LEAST_SURPRISE = 1.0


def lower_letters(text: Column) -> Column:
    """The text's words of letters in lower case, with one space between them."""
    return F.lower(F.regexp_replace(text, r"[^\p{L}]+", " "))


def words_of(letters: str) -> list[str]:
    """Words of a text that ``lower_letters`` prepared; one of more than 40 letters counts as several."""
    words = letters.split()
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    return [word[i : i + LONGEST_WORD] for word in words for i in range(0, len(word), LONGEST_WORD)]


def vocabulary(path: str | None = None) -> list[str]:
    """Pieces of the public vocabulary at ``path`` (default: piece_bpe_32k.model in TOKENIZER_DIR) that hold lower-case letters."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return [p for p in pieces if p == WORD_START or (p == p.lower() and p.removeprefix(WORD_START).isalpha())]


class PieceTree:
    """Word pieces as a tree of their beginnings, walked for many words at once.

    Node 0 is outside the tree. ``first`` leads from a letter to its node, and
    ``step`` from a node and the next letter to the longer beginning.
    """

    def __init__(self, pieces: list[str]) -> None:
        beginnings = sorted({piece[:n] for piece in pieces for n in range(1, len(piece) + 1)}, key=lambda b: (len(b), b))
        self.node = {beginning: i for i, beginning in enumerate(beginnings, 1)}
        self.longest = max(map(len, pieces), default=1)
        following = dict.fromkeys(b[-1] for b in beginnings if len(b) > 1)
        letters = {letter: i for i, letter in enumerate(following | dict.fromkeys(b for b in beginnings if len(b) == 1), 1)}
        self.letter = np.zeros(0x110000, np.int32)
        self.letter[[ord(letter) for letter in letters]] = list(letters.values())
        self.first = np.zeros(len(letters) + 1, np.int32)
        self.step = np.zeros((len(beginnings) + 1, len(following) + 1), np.int32)
        for beginning, node in self.node.items():
            if len(beginning) == 1:
                self.first[letters[beginning]] = node
            else:
                self.step[self.node[beginning[:-1]], letters[beginning[-1]]] = node

    def chances(self, of_pieces: dict[str, tuple[float, ...]], languages: int) -> np.ndarray:
        """Probabilities by node: 0 for beginnings that aren't pieces, and UNKNOWN for other single letters."""
        table = np.zeros((len(self.node) + 1, languages))
        table[[0, *(node for beginning, node in self.node.items() if len(beginning) == 1)]] = UNKNOWN
        table[[self.node[piece] for piece in of_pieces]] = list(of_pieces.values())
        return table

    def cuts(self, words: list[str]) -> tuple[np.ndarray, list[tuple[int, int, np.ndarray, np.ndarray]]]:
        """The words' lengths, and every place of a piece in them: start, end, words and their nodes, by rising start."""
        marked = np.array([WORD_START + word for word in words])
        letters = self.letter[marked.view(np.uint32).reshape(len(words), -1)]
        lengths = np.char.str_len(marked)
        following = np.where(letters < self.step.shape[1], letters, 0)
        found = []
        for start in range(letters.shape[1]):
            rows = np.flatnonzero(lengths > start)
            nodes = self.first[letters[rows, start]]
            found.append((start, start + 1, rows, nodes))
            for end in range(start + 2, min(start + self.longest, letters.shape[1]) + 1):
                nodes = self.step[nodes, following[rows, end - 1]]
                inside = np.flatnonzero(nodes)
                if not len(inside):
                    break
                rows, nodes = rows[inside], nodes[inside]
                found.append((start, end, rows, nodes))
        return lengths, found


def sum_over_cuts(lengths: np.ndarray, cuts: list, chance: np.ndarray) -> np.ndarray:
    """Forward algorithm: by position, word and language, the probability of the letters so far over all ways to cut them."""
    sums = np.zeros((lengths.max() + 1, len(lengths), chance.shape[1]))
    sums[0] = 1
    for start, end, rows, nodes in cuts:
        sums[end, rows] += sums[start, rows] * chance[nodes]
    return sums


def _in_blocks(words: list[str]) -> Iterator[list[str]]:
    """Blocks of words of similar length."""
    words = sorted(words, key=len)
    return (words[i : i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE))


def fit_pieces(words: Counter[str], tree: PieceTree, pieces: list[str], rounds: int = ROUNDS) -> np.ndarray:
    """Expectation-maximisation: the pieces' probabilities that best explain one language's words."""
    blocks = [(np.array([words[word] for word in block]), *tree.cuts(block)) for block in _in_blocks(list(words))]
    nodes_of_pieces = [tree.node[piece] for piece in pieces]
    fitted = np.full(len(pieces), 1 / len(pieces))
    for _ in range(rounds):
        chance = tree.chances({piece: (p,) for piece, p in zip(pieces, fitted, strict=True)}, 1)
        counts = np.zeros(len(chance))
        for times, lengths, cuts in blocks:
            before = sum_over_cuts(lengths, cuts, chance)[:, :, 0]
            after = np.zeros_like(before)
            every_word = np.arange(len(lengths))
            after[lengths, every_word] = times / np.maximum(before[lengths, every_word], SMALLEST)
            for start, end, rows, nodes in reversed(cuts):
                share = chance[nodes, 0] * after[end, rows]
                after[start, rows] += share
                counts += np.bincount(nodes, before[start, rows] * share, len(counts))
        fitted = counts[nodes_of_pieces] + SMOOTHING
        fitted /= fitted.sum()
    return fitted


class Model(NamedTuple):
    """Languages in order, the tree of word pieces, each node's probability in each language, and how surprising usual text is.

    Surprise is the mean of -log(probability) per letter.
    """

    languages: list[str]
    tree: PieceTree
    chance: np.ndarray
    surprise: np.ndarray


def model_of(languages: list[str], pieces: dict[str, tuple[float, ...]], surprise: Sequence[float] = ()) -> Model:
    """A model from the pieces' probabilities in each language and the surprise of usual text."""
    tree = PieceTree(list(pieces))
    return Model(languages, tree, tree.chances(pieces, len(languages)), np.array(surprise or [1.0] * len(languages)))


def usual_surprise(words: Counter[str], model: Model) -> float:
    """Mean of -log(probability) per letter of these words under a model of one language."""
    total = sum(-(word_scores(model, block)[:, 0] @ [words[word] for word in block]) for block in _in_blocks(list(words)))
    return max(LEAST_SURPRISE, total / max(1, sum(times * (len(word) + 1) for word, times in words.items())))


def train(spark: SparkSession, labelled: DataFrame, vocabulary_path: str | None = None, documents: int = TRAIN_DOCUMENTS) -> Model:
    """Fit the pieces of every value of ``lang`` on about ``documents`` random texts each.

    ``labelled`` has the columns text and lang; rows with a null in either are left out.
    """
    labelled = labelled.select("text", "lang").dropna()
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return model_of([], {})
    pieces = vocabulary(vocabulary_path)
    sample = labelled.sampleBy("lang", {lang: min(1.0, documents / n) for lang, n in sizes.items()}, seed=5)

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        words = Counter(word for letters in group["letters"] for word in words_of(letters))
        lang, fitted = group["lang"].iloc[0], fit_pieces(words, PieceTree(pieces), pieces)
        surprise = usual_surprise(words, model_of([lang], {piece: (p,) for piece, p in zip(pieces, fitted, strict=True)}))
        return pd.DataFrame({"lang": lang, "piece": pieces, "chance": fitted, "surprise": surprise})

    letters = sample.select("lang", lower_letters(F.col("text")).alias("letters"))
    fitted = letters.groupBy("lang").applyInPandas(fit, "lang string, piece string, chance double, surprise double").toPandas()
    table = fitted.pivot(index="piece", columns="lang", values="chance")
    # A piece that no language uses more than by smoothing tells nothing.
    table = table[table.gt(2 * table.min()).any(axis=1) | (table.index.str.len() == 1)]
    surprise = fitted.groupby("lang")["surprise"].first()[table.columns].tolist()
    return model_of(list(table.columns), dict(zip(table.index, table.itertuples(index=False, name=None), strict=True)), surprise)


def word_scores(model: Model, words: list[str]) -> np.ndarray:
    """Log-probability of each word in each language, summed over all ways to cut it."""
    lengths, cuts = model.tree.cuts(words)
    return np.log(np.maximum(sum_over_cuts(lengths, cuts, model.chance)[lengths, np.arange(len(words))], SMALLEST))


class Scorer:
    """Scores texts under a model and remembers about CACHED_WORDS words."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.scores = np.zeros((CACHED_WORDS, len(self.model.languages)))

    def _learn(self, words: set[str]) -> None:
        new = words.difference(self.index)
        if len(self.index) + len(new) > CACHED_WORDS:
            self.forget()
            new = words
        for block in _in_blocks(list(new)):
            known = len(self.index)
            self.scores[known : known + len(block)] = word_scores(self.model, block)
            self.index.update(zip(block, range(known, known + len(block)), strict=True))

    def _parts(self, texts: pd.Series) -> Iterator[list[tuple[int, list[str]]]]:
        """Words with their text's number, in lists of about a million letters; long texts come in parts."""
        part, size = [], 0
        for number, letters in enumerate(texts):
            words = words_of(letters or "")
            for i in range(0, len(words), CACHED_WORDS // 4):
                part.append((number, words[i : i + CACHED_WORDS // 4]))
                size += len(letters)
                if size > LETTERS_AT_ONCE:
                    yield part
                    part, size = [], 0
        yield part

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """Each text's likeliest language, its probability among all, and the text's surprise in it (usual text: 1)."""
        if not self.model.languages:
            return pd.DataFrame({"lang": UNDETERMINED, "score": 0.0, "surprise": 0.0}, index=range(len(texts)))
        scores, letters = np.zeros((len(texts), len(self.model.languages))), np.zeros(len(texts))
        for part in self._parts(texts):
            self._learn(set().union(*(words for _, words in part)))
            for number, words in part:
                rows = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
                scores[number] += self.scores[rows].sum(axis=0)
                letters[number] += sum(map(len, words)) + len(words)
        best, known = scores.argmax(axis=1), letters > 0
        surprise = -scores.max(axis=1) / np.maximum(letters, 1) / self.model.surprise[best]
        share = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        lang = np.where(known, np.array(self.model.languages, object)[best], UNDETERMINED)
        return pd.DataFrame({"lang": lang, "score": np.where(known, share, 0.0), "surprise": surprise})


def language_of(spark: SparkSession, model: Model, text: Column) -> Column:
    """A struct of the predicted language, its probability and the text's surprise in it, where usual text has 1.

    A text that is null or has no letter gets ``und``, 0 and 0. The probability only compares the
    learned languages with each other; text in any other language stands out by its surprise.
    """
    shared = spark.sparkContext.broadcast(model)

    # The words that a scorer remembers are given up with its task; worker processes live on.
    @F.pandas_udf("lang string, score double, surprise double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from map(Scorer(shared.value).predict, batches)

    return predict(lower_letters(text))


def held_out(id_col: str = "doc_id") -> Column:
    """A third of all documents, never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that aren't held out.

    With nothing to learn from, every text is ``und``.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = train(spark, docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language_of(spark, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
