"""Choosing review versions, on made-up rows by hand."""

import datetime as dt

from starlens.operators.reviews import clean_reviews, kept_versions, review_quarantine

SCHEMA = "review_id string, user_id string, business_id string, stars double, date timestamp, text string"
D1, D2 = dt.datetime(2015, 1, 1), dt.datetime(2015, 1, 2)
ROWS = [
    ("date", "u", "b", 1.0, D2, "a"), ("date", "u", "b", 5.0, D1, "z"),
    ("stars", "u", "b", 2.0, D1, "z"), ("stars", "u", "b", 3.0, D1, "a"), ("stars", "u", "b", None, D1, "zz"),
    ("text", "early", "b", 3.0, D1, "aa"), ("text", " late ", "b", 3.0, D1, "ab"), ("text", "early", "b", 3.0, D1, None),
    ("repeat", "u", "b", 4.0, None, None), ("repeat", "u", "b", 4.0, None, None),
    ("invalid", "u", "b", 9.0, D2, "a"), ("invalid", "u", "b", 4.0, D1, "b"),
    ("empty", "u", "b", 4.0, D1, ""), ("empty", "  ", "b", 4.0, D1, "x"),
]


def test_versions_by_date_then_stars_then_text(spark):
    reviews = spark.createDataFrame(ROWS, SCHEMA).repartition(5)
    clean = {r.review_id: (r.user_id, r.stars, r.date) for r in clean_reviews(reviews).collect()}
    assert clean == {"date": ("u", 1.0, D2), "stars": ("u", 3.0, D1), "text": ("late", 3.0, D1), "repeat": ("u", 4.0, None)}
    assert {(r.review_id, r.reason) for r in review_quarantine(reviews).collect()} == {("invalid", "bad_stars"), ("empty", "empty_id")}
    with_text = kept_versions(reviews, extra=("text",)).drop("text")
    assert sorted(map(str, with_text.collect())) == sorted(map(str, kept_versions(reviews).collect()))
    assert {r.review_id: r.text for r in kept_versions(reviews, extra=("text",)).collect()}["text"] == "ab"


def test_settled_versions_leave_texts_out_of_the_shuffle(spark, tmp_path):
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(f"{tmp_path}/reviews")
    plan = clean_reviews(spark.read.parquet(f"{tmp_path}/reviews"))._jdf.queryExecution().executedPlan().toString()
    exchanged = [line for line in plan.splitlines() if "Aggregate" in line and "partial_max" in line and "text" in line]
    assert exchanged and any("xxhash64(text" in line for line in exchanged)
