"""The most active users and businesses, with ties at the end of the list."""

import pytest

from starlens.plans.review_jobs import _top_keys


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 9])
def test_top_keys_break_ties_by_key(spark, n):
    counts = {"a": 1, "b": 3, "c": 2, "d": 2, "e": 2, "f": 5}
    rows = spark.createDataFrame([(k,) for k, times in counts.items() for _ in range(times)], "user_id string")
    want = sorted(counts, key=lambda k: (-counts[k], k))[:n]
    assert sorted(r["user_id"] for r in _top_keys(rows, "user_id", n).collect()) == sorted(want)
