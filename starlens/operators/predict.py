"""Neighbourhood predictions with mean fallbacks.

For a request (u, i), the evidence E is every sample row (u, j) whose item j
is a retained neighbour of i. With ``D = sum slots * |w|`` over E the
prediction is ``m(i) + sum slots * w * d(u, j) / D``; ``m(i)`` when D is 0;
and, with no evidence at all, ``m(i)`` if i has sample rows, else the global
mean. Predictions are never clamped to the star range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.operators.skew import salted_join


def neighbor_evidence(
    requests: DataFrame,
    edges: DataFrame,
    cells: DataFrame,
    user: str = "user_id",
    item: str = "business_id",
    target_rows: int = 5_000_000,
) -> DataFrame:
    """Per request with evidence: ``n_evidence``, ``weight_sum`` (D) and ``num``.

    Evidence is what the user's sample cells and the item's retained edges have in
    common. Each request is compared with the shorter of these two lists, and the
    matches are looked up in the other: a popular item may have as many edges as requests,
    and a very active user as many cells as requests. ``cells`` carries ``cnt`` rows and
    ``sum_dev`` per user-item, so each sample row of the neighbour counts once.
    """
    e = edges.select(
        F.col("item").alias("_i"), F.col("neighbor").alias("_j"), "w", "slots"
    )
    c = cells.select(
        F.col(user).alias("_u"), F.col(item).alias("_j"), "cnt", "sum_dev"
    )
    req = (
        requests.select(F.col(user).alias("_u"), F.col(item).alias("_i"))
        .join(c.groupBy("_u").agg(F.count(F.lit(1)).alias("_cells")), "_u")
        .join(e.groupBy("_i").agg(F.count(F.lit(1)).alias("_edges")), "_i")
    )
    few_cells = F.col("_cells") <= F.col("_edges")
    by_user = salted_join(req.where(few_cells).select("_u", "_i"), c, ["_u"], target_rows=target_rows)
    by_item = salted_join(req.where(~few_cells).select("_u", "_i"), e, ["_i"], target_rows=target_rows)
    ev = by_user.join(e, ["_i", "_j"]).unionByName(by_item.join(c, ["_u", "_j"]))
    sw = F.col("slots") * F.col("w")
    return ev.groupBy("_u", "_i").agg(
        F.sum("cnt").alias("n_evidence"),
        F.sum(F.abs(sw) * F.col("cnt")).alias("weight_sum"),
        F.sum(sw * F.col("sum_dev")).alias("num"),
    ).select(
        F.col("_u").alias(user), F.col("_i").alias(item), "n_evidence", "weight_sum", "num"
    )


def predict_with_fallback(
    requests: DataFrame,
    evidence: DataFrame,
    means: DataFrame,
    overall: Column,
    user: str = "user_id",
    item: str = "business_id",
    mean_source: str = "item_mean",
) -> DataFrame:
    """One prediction per request: neighbours, zero weight, item mean or global mean.

    ``overall`` is the global mean as a scalar column (a scalar subquery), so
    no join is needed to attach it. The result has ``prediction, source``
    plus ``n_evidence`` and ``weight_sum`` (null without evidence).
    """
    m = F.col("item_mean")
    has_ev = F.col("n_evidence").isNotNull()
    source = (
        F.when(has_ev & (F.col("weight_sum") == 0), F.lit("zero_weight"))
        .when(has_ev, F.lit("neighbors"))
        .when(m.isNotNull(), F.lit(mean_source))
        .otherwise(F.lit("global_mean"))
    )
    pred = (
        F.when(has_ev & (F.col("weight_sum") == 0), m)
        .when(has_ev, m + F.col("num") / F.col("weight_sum"))
        .when(m.isNotNull(), m)
        .otherwise(overall)
    )
    return (
        requests.select(user, item)
        .join(evidence, [user, item], "left")
        .join(means.select(item, "item_mean"), item, "left")
        .select(
            user,
            item,
            pred.cast("double").alias("prediction"),
            source.alias("source"),
            "n_evidence",
            "weight_sum",
        )
    )


def fallback_predictions(
    cold: DataFrame,
    means: DataFrame,
    overall: Column,
    user: str = "user_id",
    item: str = "business_id",
    mean_source: str = "item_mean",
) -> DataFrame:
    """Mean fallback for requests without evidence: item mean, else global mean."""
    m = F.col("item_mean")
    return (
        cold.select(user, item)
        .join(means.select(item, "item_mean"), item, "left")
        .select(
            user,
            item,
            F.coalesce(m, overall).cast("double").alias("prediction"),
            F.when(m.isNotNull(), F.lit(mean_source)).otherwise(F.lit("global_mean")).alias("source"),
        )
    )
