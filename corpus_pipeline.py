"""From raw documents to training shards: filter by language, drop near duplicates and benchmark leaks, mix, shard.

Each stage takes the documents that the one before kept, and all but the last
return them with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm import decontamination, language, mixing, sharding
from txrisk.llm.near_duplicates import near_duplicates
from txrisk.plans.workspace import materialize

MIN_LANGUAGE_SCORE = 0.5
# Per letter, against usual text of the likeliest language. Text of other languages has over 3.
MAX_SURPRISE = 3.0
MIX_SHARE = 0.9


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language is unclear or was never learned.

    Languages are learned from the documents' own labels. Without any label there is
    nothing to tell languages apart, and all documents with a letter stay.
    """
    model = language.train(spark, docs.where(~language.held_out()))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.language_of(spark, model, F.col("text"))
    return docs.where((found["score"] >= MIN_LANGUAGE_SCORE) & (found["surprise"] <= MAX_SURPRISE))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; those without an id stay."""
    dropped = near_duplicates(spark, docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that give away an item of the benchmark table."""
    leaks = decontamination.leaked_items(spark, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), F.col("text"))
    return docs.where(F.size(leaks) == 0)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents with nine tenths of all tokens, as near to the target weights as they allow."""
    # The mix counts copies in a column of that name, which documents may have too.
    renamed = docs.withColumnRenamed("copies", "own_copies")
    mixed = mixing.mix(spark, renamed, mixing.production_levels(), share=MIX_SHARE).where("copies > 0")
    return mixed.drop("copies").withColumnRenamed("own_copies", "copies").select(docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``virtual_slot``; columns of these names are replaced."""
    slot_map, _ = sharding.even_slot_map(spark, docs)
    return docs.withColumns({"shard": sharding.shard_of(slot_map), "virtual_slot": sharding.slot_of()})


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), "corpus_pipeline", name)
    return docs
