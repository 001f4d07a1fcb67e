"""Nearest items against the plain pair join, for every way an item's users may be dealt."""

import random

import pytest
from pyspark.sql import functions as F

from starlens.operators import neighbors as nb
from starlens.operators import nearest, stats
from starlens.operators.similarity import full_similarity, item_similarity
from starlens.session import checkpoint


@pytest.mark.parametrize("users_per_part", [50_000, 7])
def test_same_as_pair_join(spark, users_per_part):
    r = random.Random(3)
    rows = [(f"u{r.randrange(60)}", f"b{int(r.random() ** 2 * 40)}", float(r.randint(1, 5))) for _ in range(900)]
    rows += [("u0", f"b{i}", 3.0) for i in range(40)] + [(None, "b1", 2.0), (None, "b2", 4.0)]
    ratings = spark.createDataFrame(rows, "user_id string, business_id string, stars double")
    cells = checkpoint(stats.user_item_sums(ratings, stats.item_means(ratings)))
    norms = checkpoint(nb.number_items(stats.item_norms(ratings)))
    some = norms.where(F.col("number") % 3 != 0).select("business_id")

    def listed(top):
        return [(*x[:2], round(x.similarity, 9) + 0.0, *x[3:]) for x in top.orderBy("item_a", "rank").collect()]

    got = nb.top_k_symmetric(nearest.nearest_items(cells, norms, 5, users_per_part=users_per_part), 5)
    assert listed(got) == listed(nb.top_k_symmetric(full_similarity(cells, norms), 5))
    got = nb.top_k_triangular(nearest.nearest_items(cells, norms, 3, some, False, users_per_part=users_per_part), 3)
    assert listed(got) == listed(nb.top_k_triangular(item_similarity(cells, norms, some), 3))


def test_pairs_are_not_shuffled_one_by_one(spark):
    """Only the best partners of an item leave its block."""
    ratings = spark.range(40).crossJoin(spark.range(50).withColumnRenamed("id", "i")).select(
        F.col("id").cast("string").alias("user_id"), F.col("i").cast("string").alias("business_id"), F.pmod(F.xxhash64("id", "i"), F.lit(5)).cast("double").alias("stars")
    )
    cells = checkpoint(stats.user_item_sums(ratings, stats.item_means(ratings)))
    found = nearest.nearest_items(cells, nb.number_items(stats.item_norms(ratings)), 2)
    assert found.count() == 50 * 2
