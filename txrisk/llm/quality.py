"""A quality classifier for graded ratings.

Grades are ordered: toxic (0), poor (1), good (2). One set of weights over a
text's words and marks gives it a single score, and thresholds on that score
part the grades. From this follow the expected grade and the probability of
reaching a grade, by which documents are selected.
"""

from __future__ import annotations

import re
import zlib
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TRAIN_DOCUMENTS = 8000
BUCKETS = 1 << 18
TOKEN = re.compile(r"\w+|[^\w\s]+")
PASSES = 12
RATE = 0.3
SHRINK = 1e-3
DEVIATIONS = 4
GRADES = 3
GOOD = 2


class Model(NamedTuple):
    """Weights of the hashed tokens, and rising thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray


def features(text: str | None) -> np.ndarray:
    """Buckets of the distinct words (in lower case) and runs of marks in a text."""
    tokens = set(TOKEN.findall((text or "").lower()))
    return np.unique(np.fromiter((zlib.crc32(token.encode()) for token in tokens), np.int64, len(tokens)) % BUCKETS).astype(np.int32)


def _at_least(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Probability of each grade from 1 on, or of a higher one."""
    return 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -30, 30)))


def telling(texts: list[np.ndarray], grades: np.ndarray) -> np.ndarray:
    """Buckets whose share of texts differs between grades by more than DEVIATIONS standard errors.

    Rare and evenly spread words would only be learned by heart.
    """
    def texts_with(chosen: np.ndarray) -> np.ndarray:
        words = [words for words, use in zip(texts, chosen, strict=True) if use]
        return np.bincount(np.concatenate(words), minlength=BUCKETS) if words else np.zeros(BUCKETS)

    found = np.zeros(BUCKETS, bool)
    total = texts_with(grades >= 0)
    share = total / max(len(texts), 1)
    for grade in range(1, GRADES):
        high = (grades >= grade).sum()
        low = len(texts) - high
        if high and low:
            above = texts_with(grades >= grade)
            error = np.sqrt(share * (1 - share) * (1 / high + 1 / low)) + 1e-9
            found |= np.abs(above / high - (total - above) / low) > DEVIATIONS * error
    return found


def fit(texts: list[np.ndarray], grades: np.ndarray, passes: int = PASSES) -> Model:
    """Maximum likelihood by stochastic gradient steps that shrink with use (Adagrad).

    A grade's probability is the difference of two neighbouring tails. Its
    gradient by the score is one minus the sum of both tails.
    """
    used_words = telling(texts, grades)
    texts = [words[used_words[words]] for words in texts]
    shares = np.array([(grades >= g).sum() / max(len(grades), 1) for g in range(1, GRADES)]).clip(0.01, 0.99)
    weights, thresholds = np.zeros(BUCKETS), -np.log(shares / (1 - shares))
    thresholds = np.maximum.accumulate(thresholds + 1e-3 * np.arange(GRADES - 1))
    used, used_thresholds = np.full(BUCKETS, 1e-3), np.full(GRADES - 1, 1.0)
    order = np.random.default_rng(3)
    for _ in range(passes):
        for i in order.permutation(len(texts)):
            words, grade = texts[i], grades[i]
            tails = np.concatenate(([1.0], _at_least(np.array([weights[words].sum()]), thresholds)[0], [0.0]))
            up, down = tails[grade], tails[grade + 1]
            slope = 1 - up - down - SHRINK * weights[words]
            used[words] += slope**2
            weights[words] += RATE * slope / np.sqrt(used[words])
            by_threshold = np.zeros(GRADES + 1)
            gap = max(up - down, 1e-9)
            by_threshold[grade], by_threshold[grade + 1] = -up * (1 - up) / gap, down * (1 - down) / gap
            step = by_threshold[1:-1].clip(-1, 1)
            used_thresholds += step**2
            thresholds = np.maximum.accumulate(thresholds + RATE * step / np.sqrt(used_thresholds))
    return Model(weights.astype(np.float32), thresholds)


def tails(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """For each text the probability of at least grade 1, 2 and on."""
    scores = np.array([model.weights[words].sum() for words in texts], float)
    return _at_least(scores, model.thresholds)


def grade_of(quality: Column, toxic: Column) -> Column:
    """Toxic texts are the lowest grade, whatever their quality; null where a rating is missing."""
    return F.when(toxic == 1, 0).when((toxic == 0) & quality.isNotNull(), 1 + quality)


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAIN_DOCUMENTS) -> Model:
    """Fit on at most ``documents`` rated texts, chosen by a hash of their id.

    ``docs`` has the columns doc_id and text; ``labels`` doc_id, quality and toxic.
    Without ratings all texts get the same score.
    """
    rated = labels.select("doc_id", grade_of(F.col("quality"), F.col("toxic")).alias("grade")).dropna()
    sample = rated.orderBy(F.xxhash64("doc_id"), "grade").limit(documents)
    buckets = F.pandas_udf(lambda texts: texts.map(features), "array<int>")
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", buckets("text").alias("words"), "grade")
    fitted = rows.toPandas().sort_values("doc_id")
    return fit([np.asarray(words) for words in fitted["words"]], fitted["grade"].to_numpy(int))


def graded(spark: SparkSession, model: Model, text: Column) -> Column:
    """A struct: the expected grade, and the probability of at least poor and of good."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("expected_grade double, p_poor_or_better double, p_good double")
    def grade(texts: pd.Series) -> pd.DataFrame:
        found = tails(shared.value, [features(text) for text in texts])
        return pd.DataFrame({"expected_grade": found.sum(axis=1), "p_poor_or_better": found[:, 0], "p_good": found[:, 1]})

    return grade(text)


def grade_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grades of all documents; ``kept`` are those that are more likely good than not.

    A null or empty text is graded by the thresholds alone, and not kept.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    found = docs.select("doc_id", (F.coalesce(F.length("text"), F.lit(0)) > 0).alias("any"), graded(spark, model, F.col("text")).alias("grade"))
    return found.select("doc_id", "grade.*", (F.col("any") & (F.col("grade.p_good") >= 0.5)).alias("kept"))
