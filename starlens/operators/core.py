"""The dense core of a rating matrix: users and items with enough ratings among each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.session import checkpoint


def dense_core(ratings: DataFrame, k: int = 5, user: str = "user_id", item: str = "business_id") -> DataFrame:
    """The rows of ``ratings`` in its largest part in which every user has ``k`` items and every item ``k`` users.

    Adds ``user_degree`` and ``business_degree``, the distinct partners within
    the core. Users and items with fewer than ``k`` partners are dropped in turn until
    none is left; rounds work on distinct pairs, and each is checkpointed.
    """
    pairs = checkpoint(ratings.select(user, item).distinct())
    left = pairs.count()
    while True:
        for key in (user, item):
            enough = pairs.groupBy(key).count().where(F.col("count") >= k).select(key)
            pairs = pairs.join(enough, key, "left_semi")
        pairs = checkpoint(pairs)
        before, left = left, pairs.count()
        if left == before:
            break
    core = ratings.join(pairs, [user, item], "left_semi")
    for key, name in ((user, "user_degree"), (item, "business_degree")):
        core = core.join(pairs.groupBy(key).agg(F.count(F.lit(1)).alias(name)), key)
    return core
