"""Language identification on documents it has not seen."""

import pytest
from pyspark.sql import functions as F

from starlens.llm import language
from starlens.llm.jobs import identify_languages


@pytest.mark.parametrize("part", ["sf0.01", "odd"])
def test_held_out_accuracy(spark, data_dir, part):
    got = identify_languages(spark, f"{data_dir}/{part}")
    docs = spark.read.parquet(f"{data_dir}/{part}/documents.parquet").select("doc_id", "lang", "text")
    right = got.where("held_out").join(docs.where("lang is not null and text is not null"), "doc_id")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97
    assert got.where("score < 0 or score > 1").isEmpty()


def test_texts_without_letters_and_untrained_model(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "123 !?"), (4, "abc"), (5, "é" * 100_000)], "doc_id long, text string")
    empty = language.train(docs.select("text", F.lit(None).cast("string").alias("lang")))
    assert {r[0].lang_pred for r in docs.select(language.identify(docs, empty)).collect()} == {"und"}
    model = language.train(docs.select("text", F.when(F.col("text").contains("abc"), "x").otherwise("y").alias("lang")))
    got = {r.doc_id: r.p.lang_pred for r in docs.select("doc_id", language.identify(docs, model).alias("p")).collect()}
    assert got == {1: "und", 2: "und", 3: "und", 4: "x", 5: "y"}
