"""The similarity graph as a query of its own equals the one inside the item-based job."""

import pytest

from starlens.operators.similarity import item_similarity
from tests.fixtures import plan_metric


def test_pairs_are_shuffled_once(spark):
    cells = spark.createDataFrame([("u", f"i{n:03}", 1, float(n % 5 - 2)) for n in range(200)], "user_id string, business_id string, cnt long, sum_dev double")
    norms = spark.createDataFrame([(f"i{n:03}", float(n % 5)) for n in range(200)], "business_id string, norm double")
    found = item_similarity(cells, norms)
    rows = {(r.item_a, r.item_b): r.similarity for r in found.collect()}
    assert len(rows) == 199 * 100 and rows["i001", "i003"] == -1 / 3 and rows["i000", "i003"] == 0
    assert sum(plan_metric(found, "shuffleRecordsWritten")) < 1.5 * len(rows)


def test_products_that_cancel_give_exactly_zero(spark):
    cells = [("u", "a", 1, 1.0), ("u", "b", 1, 3.0), ("v", "a", 1, 3.0), ("v", "b", 1, -1.0)]
    norms = [("a", 7.1), ("b", 11.3)]
    found = item_similarity(spark.createDataFrame(cells, "user_id string, business_id string, cnt long, sum_dev double"), spark.createDataFrame(norms, "business_id string, norm double"))
    assert [tuple(r) for r in found.collect()] == [("a", "b", 0.0, 2)]
