"""The steps of the rating jobs against hand-computed rows; all lines are made up for the tests."""

import hashlib
import math

import pytest
from starlens.operators import ids
from starlens.plans import model_jobs
from starlens.sources.tables import RATING_LINES_SCHEMA

LINES = {
    "train/b.csv": ["user_id,business_id,stars", "u2,B,4", "u1,A,5", "u1,A,1", "", "u3,A"],
    "train/a.csv": ["user_id,business_id,stars", "u3,C,2", "U1,B,3.0", "u2,B,x"],
    "test/a.csv": ["user_id,business_id,stars", "u9,B,1", "u1,Z,2", "u1,A,3", "u9,B,5", "u2,A,4,"],
}
TRAIN = [("u3", "C", 2.0), ("U1", "B", 3.0), ("u2", "B", 4.0), ("u1", "A", 5.0), ("u1", "A", 1.0)]  # by file and line
TEST = [("u9", "B", 1.0), ("u1", "Z", 2.0), ("u1", "A", 3.0), ("u9", "B", 5.0)]


def _bucket(salt, user, item):
    return int(hashlib.md5(f"{salt}:1:{user}:{item}".encode()).hexdigest()[:8], 16) % 10000


def _store(spark, folder, lines):
    rows = [(name, n, line) for name, own in lines.items() for n, line in enumerate(own, 1)]
    rows = [tuple(dict(file=f, line_no=n, line=x)[c] for c in RATING_LINES_SCHEMA.fieldNames()) for f, n, x in rows]
    spark.createDataFrame(rows, RATING_LINES_SCHEMA).repartition(3).write.parquet(f"{folder}/rating_lines.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return _store(spark, tmp_path_factory.mktemp("lines"), LINES)


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_factor_predictions_are_dot_products_of_warm_pairs(spark, tmp_path):
    train = [f"u{i % 7},b{i % 5},{1 + (i * i) % 5}" for i in range(60)]
    test = ["u1,b3,4", "u1,b3,5", "u2,b4,1", "new,b1,3", "u3,new,2"]
    tables = _store(spark, tmp_path, {"train/a.csv": train, "test/a.csv": test})
    factors = {(r.kind, r.key): r.factors for r in model_jobs.train_als_factors(spark, tables).collect()}
    got = {(r.user_id, r.business_id): r.prediction for r in model_jobs.als_cf_job(spark, tables).collect()}
    assert set(got) == {("u1", "b3"), ("u2", "b4")}
    for (user, item), prediction in got.items():
        dot = sum(a * b for a, b in zip(factors["user", user], factors["business", item]))
        assert math.isclose(prediction, dot, rel_tol=1e-4)
