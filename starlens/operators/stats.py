"""Per-item statistics: means, the global mean, centring and norms.

The functions take a ``user`` and an ``item`` column name, so the same code
serves item-based CF (items are businesses) and user-based CF (roles swapped).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.columns import pair_bucket


def sample_ratings(
    ratings: DataFrame,
    fraction: float = 0.6,
    seed: int = 1,
    salt: str = "sample",
    user: str = "user_id",
    item: str = "business_id",
) -> DataFrame:
    """Reproducible sample: rows whose pair bucket lies below ``fraction * 10000``.

    All rows of one user-item pair share a bucket, so they are kept or dropped
    together, independent of partitioning and row order.
    """
    if fraction >= 1.0:
        return ratings
    limit = int(round(fraction * 10000))
    return ratings.where(pair_bucket(salt, F.col(user), F.col(item), seed) < limit)


def engine_sample(ratings: DataFrame, fraction: float = 0.6, seed: int = 1) -> DataFrame:
    """Spark's own seeded Bernoulli sample (depends on partitioning, like RDD.sample)."""
    return ratings.sample(withReplacement=False, fraction=fraction, seed=seed)


def item_means(ratings: DataFrame, item: str = "business_id") -> DataFrame:
    """``item, n_ratings, item_mean`` over all rows (repeats count)."""
    return ratings.groupBy(item).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("stars").alias("item_mean")
    )


def global_mean(ratings: DataFrame) -> DataFrame:
    """One row: ``n_ratings`` and ``global_mean`` (mean of all rows, null if none)."""
    return ratings.agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("stars").alias("global_mean")
    )


def center_ratings(ratings: DataFrame, means: DataFrame, item: str = "business_id") -> DataFrame:
    """Adds ``deviation = stars - item_mean`` to every rating row."""
    return ratings.join(means.select(item, "item_mean"), item).withColumn(
        "deviation", F.col("stars") - F.col("item_mean")
    )


def item_norms(ratings: DataFrame, item: str = "business_id") -> DataFrame:
    """``item, norm``: L2 norm of an item's deviations from its mean over all its rows.

    The squared norm is the variance times the number of rows, so no mean has
    to be joined, and equal ratings give exactly 0.
    """
    return ratings.groupBy(item).agg(F.sqrt(F.var_pop("stars") * F.count("stars")).alias("norm"))


def item_request_counts(test: DataFrame, item: str = "business_id") -> DataFrame:
    """``item, n_requests``: test rows per requested item, repeats included."""
    return test.groupBy(item).agg(F.count(F.lit(1)).alias("n_requests"))


def request_pairs(test: DataFrame, user: str = "user_id", item: str = "business_id") -> DataFrame:
    """Distinct user-item pairs to predict, with ``n_rows`` test rows per pair."""
    return test.groupBy(user, item).agg(F.count(F.lit(1)).alias("n_rows"))


def user_item_sums(
    ratings: DataFrame, means: DataFrame, user: str = "user_id", item: str = "business_id"
) -> DataFrame:
    """Collapse a user's repeated rows of one item: ``cnt`` rows, ``sum_dev`` deviations from its mean.

    Sums over row pairs factor through these totals, so later pair joins run
    on distinct user-item cells instead of raw rows. The means are joined last:
    nothing groups by item afterwards, so a popular item's rows can be split.
    """
    sums = ratings.groupBy(user, item).agg(F.count(F.lit(1)).alias("cnt"), F.sum("stars").alias("_sum"))
    return sums.join(means.select(item, "item_mean"), item).select(
        user, item, "cnt", (F.col("_sum") - F.col("cnt") * F.col("item_mean")).alias("sum_dev")
    )
