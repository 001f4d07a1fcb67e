"""All operators on tables with odd rows, clashing column names, or no rows; all texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from starlens.llm import chat, clustering, decontaminate, language, main_text
from starlens.llm import toxicity, whitening

# Names that operators give to columns of their own, in results or on the way.
CLASHING = (
    "at at_word bands class_id cluster component distance end found group_size hash host identity items keep_id kept kind known "
    "labels lang_pred length loss n n_words node offset p pieces place rank row score secret sequence_id sketch slot span spans "
    "start starts template text_key text_sha256 tree weight whole windows words x"
).split()


def _texts():
    r = random.Random(1)
    plain = [" ".join(r.choice(["red", "blue", "green", "all", "rights", "reserved"]) + r.choice(["", "s"]) for _ in range(30)) for _ in range(6)]
    odd = [None, "", " \n", "…¡", "😀 é", "password: hunter2x9 ip 10.0.0.1", "long words " * 20_000, "x" * 150_000]
    return [*plain, *odd, *odd, plain[0], plain[0], plain[1].upper()]


def _identify(docs):
    return docs.select("doc_id", language.identify(docs, language.train(docs)).alias("found"))


def _toxicity(docs):
    labelled = docs.withColumn("toxic", F.coalesce(F.col("text").contains("red"), F.lit(False)).cast("int"))
    return docs.select("doc_id", toxicity.rate_toxicity(docs, toxicity.train(labelled, ["toxic"])).alias("p"))


def _benchmark(docs):
    return decontaminate.benchmark_hits(docs, docs.withColumn("item_id", F.lit(1)).where("doc_id in (1, 8)"))


def _same_with_clashing_columns(rows, operator):
    """The operator's rows, after comparing them with those for a wider and otherwise divided table."""
    wide = rows.select("*", *[F.lit("own").alias(c) for c in CLASHING if c not in rows.columns]).repartition(3)
    plain, clashing = (sorted(map(str, operator(r).collect())) for r in (rows, wide))
    assert plain == clashing
    assert operator(wide.limit(0)).count() == 0
    return plain


def test_conversations(spark):
    texts = _texts()[3:16]
    rows = [(c, t, r, x) for c in (1, None) for t, (r, x) in enumerate(zip(["user", "assistant"] * 6 + [None], texts))]
    rows += [rows[0], (2, None, "assistant", "text"), (3, 0, "user", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").coalesce(1)
    assert len(_same_with_clashing_columns(turns, lambda t: chat.digest_conversations(chat.format_turns(t)))) == 4


def test_pages(spark):
    html = [None, "", "plain", "<p>open <b>tags", "<div>" * 3000 + "deep", "<p>a &amp; b</p>" * 5000, "</div></p><!--", "<p>same</p>", "<p>same</p>"]
    rows = [(i, u, h) for i, h in enumerate(html) for u in (None, "", "http://host.example/a")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    assert len(_same_with_clashing_columns(pages, main_text.extract_text)) == len(rows)


def test_vectors(spark):
    r = random.Random(2)
    vectors = [[r.gauss(0, 1) for _ in range(64)] for _ in range(50)]
    vectors += [vectors[0], vectors[0], None, [None] * 64, [float("nan")] * 64, [float("inf")] * 64]
    rows = [*enumerate(vectors), (0, vectors[0]), (None, vectors[1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").coalesce(1)
    assert len(_same_with_clashing_columns(table, clustering.cluster_vectors)) == 54
    # Sums of floats differ in the last digits between partitions, so only whole results are compared.
    exact = ("vec_id", "component", "n", "deviation")
    assert len(_same_with_clashing_columns(table, lambda t: whitening.whiten_vectors(t).select(*exact))) == 4 * 54
