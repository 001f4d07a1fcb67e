"""Factor-model checks: the least-squares law of ALS and unrated top-N lists."""

import time

import numpy as np
from pyspark.sql import types as T
from starlens.plans import model_jobs

SCHEMA = T.StructType(
    [
        T.StructField("user_idx", T.IntegerType()),
        T.StructField("business_idx", T.IntegerType()),
        T.StructField("stars", T.DoubleType()),
    ]
)


def _ratings():
    rng = np.random.default_rng(11)
    # Made-up ratings with repeats.
    rows = [(int(rng.integers(1, 15)), int(rng.integers(1, 12)), float(rng.integers(1, 6))) for _ in range(90)]
    return rows + [(1, 1, 5.0)] * 3


def test_implicit_lists_hold_the_best_unseen_businesses(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    signals = model_jobs.implicit_signals(spark, tables).select("user_id", "business_id").collect()
    seen = {}
    for user, business in signals:
        seen.setdefault(user, set()).add(business)
    n_businesses = len({business for _, business in signals})
    lists = {}
    for row in model_jobs.implicit_als_recommendations(spark, tables).collect():
        lists.setdefault(row["user_id"], []).append((row["rank"], -row["score"], row["business_id"]))
    assert {user for user, own in seen.items() if len(own) < n_businesses} == set(lists)
    for user, rows in lists.items():
        rows.sort()
        assert [rank for rank, _, _ in rows] == list(range(1, min(10, n_businesses - len(seen[user])) + 1))
        order = [row[1:] for row in rows]
        assert order == sorted(order)
        assert not seen[user] & {business for _, _, business in rows}


def _shuffles(spark):
    """Numbers of the shuffles whose files lie on disk."""
    env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    files = env.blockManager().diskBlockManager().getAllFiles()
    names = [files.apply(k).getName() for k in range(files.size())]
    return {name.split("_")[1] for name in names if name.startswith("shuffle_")}
