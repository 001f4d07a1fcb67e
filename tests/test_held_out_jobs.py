"""Jobs that learn from held-out ratings, on made-up ratings."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from starlens.operators.core import dense_core
from starlens.plans import  review_jobs
from starlens.sources.tables import RATING_LINES_SCHEMA, REVIEWS_SCHEMA


def _lines(spark, folder, files, part=0):
    names = RATING_LINES_SCHEMA.fieldNames()
    rows = [tuple({"file": f, "line_no": n, "line": x}[c] for c in names) for f, own in files.items() for n, x in enumerate(own, 1)]
    spark.createDataFrame(rows, RATING_LINES_SCHEMA).coalesce(1).write.parquet(f"{folder}/rating_lines.parquet/part={part}")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Stars follow the user's and the business's taste; one bad line, two new users."""
    folder, r = tmp_path_factory.mktemp("ratings"), random.Random(2)

    def line(u, b):
        return f"u{u},b{b},{min(5, max(1, 1 + u % 3 + b % 3 + r.randint(-1, 1)))}"

    train = [line(r.randrange(40), r.randrange(25)) for _ in range(700)]
    test = [line(r.randrange(40), r.randrange(25)) for _ in range(80)] + ["new,b1,3", "new,other,3", "u1,b1"]
    _lines(spark, folder, {"train/a.csv": train, "test/a.csv": test})
    return str(folder)


def _by_pair(df, *columns):
    return {(r.user_id, r.business_id): tuple(r[c] for c in columns) for r in df.collect()}


def _reviews(spark, folder, rows):
    fields = [{"review_id": i, "user_id": u, "business_id": b, "stars": s, "text": "", "date": d} for i, u, b, s, d in rows]
    spark.createDataFrame([tuple(f.get(c) for c in REVIEWS_SCHEMA.fieldNames()) for f in fields], REVIEWS_SCHEMA).write.parquet(f"{folder}/reviews.parquet")
    return str(folder)


def test_dense_core(spark, tmp_path):
    r = random.Random(6)
    rows = [(f"r{n}", f"u{int(r.random() ** 2 * 40)}", f"b{int(r.random() ** 2 * 30)}", 3.0, dt.datetime(2015, 1, 1)) for n in range(320)]
    core = {(u, b) for _, u, b, *_ in rows}
    while True:
        kept = {(u, b) for u, b in core if sum(x == u for x, _ in core) >= 5 and sum(y == b for _, y in core) >= 5}
        if kept == core:
            break
        core = kept
    got = review_jobs.dense_core_job(spark, _reviews(spark, tmp_path, rows), f"{tmp_path}/core").collect()
    assert 0 < len(got) < len(rows) and {x.review_id for x in got} == {i for i, u, b, *_ in rows if (u, b) in core}
    for x in got:
        assert (x.user_degree, x.business_degree) == (sum(u == x.user_id for u, _ in core), sum(b == x.business_id for _, b in core))
    assert dense_core(spark.createDataFrame([("u", "b")], "user_id string, business_id string")).count() == 0
