"""Every stage of the text pipeline on small made-up documents: what it drops, what it keeps, and the columns."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as cp

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {
    "en": "the of and to in is that with for his they this have from one had word but what some".split(),
    "de": "der die und das nicht von sie ist des sich mit dem dass er es ein ich auf eine auch".split(),
}
ITEM = "who was the first person to swim across the wide cold lake before breakfast on a sunday"


def prose(language: str, seed: int, words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS[language], k=words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, prose("en" if i % 2 else "de", i), "en" if i % 2 else "de", f"source {i % 3}", 1) for i in range(120)]
    rows += [(200, rows[7][1], "en", "source 1", 1), (201, f"{rows[8][1]} ende", None, None, None)]
    rows += [(202, "12 34 !", "en", "source 1", 7), (203, None, None, None, None), (204, f"{prose('en', 999)} {ITEM}.", "en", "source 2", 1)]
    rows += [(205, "kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan", None, "source 2", 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def dropped(before, after):
    assert after.columns == before.columns
    return {row["doc_id"] for row in before.collect()} - {row["doc_id"] for row in after.collect()}


def test_documents_without_a_learned_language_go(spark, folder, docs):
    assert dropped(docs, cp.keep_known_languages(spark, docs, folder)) == {202, 203, 205}


def test_one_document_of_each_group_stays(spark, folder, docs):
    assert dropped(docs, cp.drop_near_duplicates(spark, docs, folder)) == {200, 201}


def test_documents_with_benchmark_items_go(spark, folder, docs):
    assert dropped(docs, cp.drop_benchmark_leaks(spark, docs, folder)) == {204}


def test_mixing_keeps_most_of_the_tokens(spark, folder, docs):
    gone = dropped(docs, cp.mix_sources(spark, docs, folder))
    assert 0 < len(gone) < 60
    own = cp.mix_sources(spark, docs.withColumn("copies", F.lit(7)), folder)
    assert [row["copies"] for row in own.select("copies").distinct().collect()] == [7]


def test_shards_hold_all_documents(spark, folder, docs):
    sharded = cp.assign_shards(spark, docs, folder)
    assert sharded.columns == [*docs.columns, "shard", "virtual_slot"]
    assert sharded.where("shard is not null").count() == docs.count()


def test_the_whole_pipeline(spark, folder, docs):
    kept = {row["doc_id"] for row in cp.run(spark, folder).collect()}
    assert kept and kept <= {row["doc_id"] for row in docs.collect()} - {200, 201, 202, 203, 204, 205}
