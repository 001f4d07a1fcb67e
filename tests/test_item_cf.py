import pytest
from pyspark.sql import functions as F

from starlens.operators.evaluate import error_histogram, evaluation_report, prediction_errors, rmse
from starlens.operators.predict import neighbor_evidence
from starlens.plans.item_cf import item_cf_parts, run_item_cf, run_user_cf
from tests.fixtures import F2_SYMMETRIC, F2_TEST, F2_TRAIN, F2_TRIANGULAR, frame, plan_metric


def _preds(df):
    return {(r.user_id, r.business_id): (r.prediction, r.source) for r in df.collect()}


@pytest.mark.parametrize("target_rows", [5_000_000, 1])
def test_f2_triangular(spark, target_rows):
    parts = item_cf_parts(
        frame(spark, F2_TRAIN), frame(spark, F2_TEST), k=2, fraction=1.0, target_rows=target_rows
    )
    got = _preds(parts.predictions)
    assert set(got) == set(F2_TRIANGULAR)
    for key, (p, src) in F2_TRIANGULAR.items():
        assert got[key][1] == src, key
        assert got[key][0] == pytest.approx(p, abs=1e-9), key
    sims = {(r.item_a, r.item_b): (r.similarity, r.n_co) for r in parts.similarity.collect()}
    assert sims == {
        ("A", "B"): (pytest.approx(0.5), 2), ("A", "C"): (pytest.approx(0.25), 1),
        ("A", "D"): (0.0, 1), ("B", "C"): (pytest.approx(-0.25), 1), ("C", "D"): (0.0, 1),
    }
    slots = {(r.item_a, r.item_b): r.slots for r in parts.neighbors.collect()}
    assert slots == {("A", "B"): 2, ("A", "C"): 0, ("B", "C"): 1, ("C", "D"): 1}


def test_f2_symmetric(spark):
    parts = item_cf_parts(
        frame(spark, F2_TRAIN), frame(spark, F2_TEST), k=2, fraction=1.0, strategy="symmetric"
    )
    got = _preds(parts.predictions)
    for key, (p, src) in F2_SYMMETRIC.items():
        assert got[key][1] == src, key
        assert got[key][0] == pytest.approx(p, abs=1e-9), key
    neigh = {}
    for r in parts.neighbors.collect():
        neigh.setdefault(r.item_a, set()).add(r.item_b)
    assert neigh == {
        "A": {"B", "C"}, "B": {"A", "E"}, "C": {"A", "D"}, "D": {"A", "C"}, "E": {"B", "C"},
    }


@pytest.mark.parametrize(
    "strategy,mse,hist",
    [("triangular", 3.926173, [3, 2, 1, 1, 1]), ("symmetric", 2.631173, [2, 5, 0, 0, 1])],
)
def test_f2_scores(spark, strategy, mse, hist):
    test = frame(spark, F2_TEST)
    preds = run_item_cf(frame(spark, F2_TRAIN), test, k=2, fraction=1.0, strategy=strategy)
    errors = prediction_errors(test, preds)
    r = rmse(errors).first()
    assert r.n_scored == 8
    assert r.mse == pytest.approx(mse, abs=1e-6)
    h = [row.n for row in error_histogram(errors).orderBy("bucket").collect()]
    assert h == hist
    rep = evaluation_report(test, preds).first()
    assert (rep.n_test, rep.n_scored) == (8, 8)
    assert [rep[f"n_bucket_{i}"] for i in range(5)] == hist


def test_repeated_test_row_scored_once(spark):
    test = frame(spark, F2_TEST + [F2_TEST[0]])
    preds = run_item_cf(frame(spark, F2_TRAIN), test, k=2, fraction=1.0)
    assert preds.count() == 8
    assert prediction_errors(test, preds).count() == 9


def test_empty_histogram_has_five_rows(spark):
    empty = frame(spark, [])
    preds = empty.select("user_id", "business_id", F.col("stars").alias("prediction"))
    errors = prediction_errors(empty, preds)
    rows = error_histogram(errors).collect()
    assert [r.n for r in rows] == [0] * 5
    r = rmse(errors).first()
    assert r.n_scored == 0 and r.rmse is None


def test_user_cf_is_item_cf_transposed(spark):
    train = frame(spark, F2_TRAIN)
    test = frame(spark, F2_TEST)
    swapped = lambda df: df.select(
        F.col("business_id").alias("user_id"), F.col("user_id").alias("business_id"), "stars"
    )
    a = _preds(run_user_cf(train, test, fraction=1.0))
    b = {
        (i, u): v
        for (u, i), v in _preds(run_item_cf(swapped(train), swapped(test), fraction=1.0)).items()
    }
    assert set(a) == set(b)
    for key in a:
        assert a[key][0] == pytest.approx(b[key][0])
        assert a[key][1] == b[key][1].replace("item_mean", "user_mean")


def test_evidence_of_popular_items_and_active_users_stays_small(spark):
    # "hub" has 300 requests and 300 neighbours; "fan" has 300 requests and 300 ratings.
    requests = [(f"u{n}", "hub") for n in range(300)] + [("fan", f"i{n}") for n in range(300)]
    cells = [(f"u{n}", f"i{n}", 1, 0.5) for n in range(300)] + [("fan", f"j{n}", 2, 1.0) for n in range(300)]
    edges = [("hub", f"i{n}", 0.5, 2) for n in range(300)] + [(f"i{n}", f"j{n}", -0.5, 1) for n in range(300)]
    found = neighbor_evidence(
        spark.createDataFrame(requests, "user_id string, business_id string"),
        spark.createDataFrame(edges, "item string, neighbor string, w double, slots int"),
        spark.createDataFrame(cells, "user_id string, business_id string, cnt long, sum_dev double"),
    )
    want = {(u, i): (1, 1.0, 0.5) if i == "hub" else (2, 1.0, -0.5) for u, i in requests}
    assert {(r.user_id, r.business_id): tuple(r)[2:] for r in found.collect()} == want
    assert max(plan_metric(found, "numOutputRows")) < 2000
