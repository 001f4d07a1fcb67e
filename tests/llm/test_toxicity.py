"""The toxicity chain on labelled documents it has not seen."""

import numpy as np
from pyspark.sql import functions as F

from starlens.llm import toxicity
from starlens.llm.toxicity import rate_toxicity, train


def test_held_out_documents(spark, data_dir):
    part = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{part}/labels.parquet")
    rows = spark.read.parquet(f"{part}/documents.parquet").select("doc_id", "text").join(labels, "doc_id")
    rows = rows.withColumn("low_quality", 1 - F.col("quality"))
    chain = train(rows.where("doc_id % 3 > 0"), ["low_quality", "toxic"])
    held_out = rows.where("doc_id % 3 = 0")
    got = held_out.select("toxic", "low_quality", rate_toxicity(held_out, chain).alias("p")).collect()
    for category, threshold in zip(chain.categories, chain.thresholds):
        want = np.array([r[category] for r in got], bool)
        said = np.array([r.p[category] >= threshold for r in got])
        assert (want & said).sum() / want.sum() > 0.85 and (want & said).sum() / said.sum() > 0.85


def test_odd_rows(spark):
    """Null, empty and very long texts, null labels, and a category without positive rows."""
    rows = [(None, 0, 0), ("", 0, 0), ("bad " * 50_000, 1, 0), ("good", None, None), ("bad", 1, 0)] * 4
    docs = spark.createDataFrame(rows, "text string, toxic int, never int")
    chain = train(docs, ["toxic", "never"])
    assert all(r.p.never < 0.2 for r in docs.select(rate_toxicity(docs, chain).alias("p")).collect())
    empty = train(docs.limit(0), ["toxic", "never"])
    assert docs.select(rate_toxicity(docs, empty)).count() == len(rows)


def test_equal_texts_share_a_fold_and_count_once_in_the_sample(spark, monkeypatch):
    """A third of the rows are copies; made-up texts. Models must not depend on how rows are partitioned."""
    rows = [(f"text {i} {'bad' if i % 3 == 0 else 'good'} words", int(i % 3 == 0), "own", 1) for i in range(400)] + [("copied bad text", 1, "", 1)] * 200
    docs = spark.createDataFrame(rows, "text string, toxic int, _n string, _hash int")
    sizes, fit = [], toxicity._fit
    monkeypatch.setattr(toxicity, "_fit", lambda x, y, n: sizes.append((len(x), n.max())) or fit(x, y, n))
    first, second = (train(docs.repartition(n, "toxic", "text"), ["toxic"]) for n in (2, 5))
    assert first.place == second.place and (first.weights[0] == second.weights[0]).all()
    assert sizes[0] == (401, 200) and sorted(n for _, n in sizes[1:6]) == [1, 200, 200, 200, 200]
    train(docs, ["toxic"], max_rows=100)
    assert 40 < sizes[12][0] < 100  # a sixth of the 401 different texts
