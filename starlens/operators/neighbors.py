"""Per-item top-k neighbourhoods.

Both strategies rank an item's partners by similarity rounded to 9 places,
descending, with the partner's order as tie-break. ``row_number() <= k``
lets Spark insert a partial per-partition top-k before the shuffle, so even
an item with millions of partners sends only k rows per map task.

Items may be called by numbers that keep their order while pairs are compared,
since there are far more pairs than kept neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.columns import round9
from starlens.operators.ids import dense_rank_by


def number_items(norms: DataFrame, item: str = "business_id") -> DataFrame:
    """``norms`` with a ``number`` for each item, in the order of the items."""
    return dense_rank_by(norms, [F.col(item)], "number")


def name_items(pairs: DataFrame, numbered: DataFrame, item: str = "business_id") -> DataFrame:
    """``pairs`` with the items' IDs in place of their numbers in ``item_a`` and ``item_b``."""
    named = pairs
    for side in ("item_a", "item_b"):
        ids = numbered.select(F.col("number").alias(side), F.col(item).alias(f"_{side}"))
        named = named.join(ids, side).drop(side).withColumnRenamed(f"_{side}", side)
    return named.select(*pairs.columns)


def top_k_triangular(sim: DataFrame, k: int = 2) -> DataFrame:
    """The lower item's k best higher partners, with repeated-pair slot counts.

    ``slots = max(0, min(n_co, k - n_co of better-ranked pairs))``: a pair with
    several co-raters fills several of the k slots, and every kept pair holds
    at least one rank, so rows beyond rank k can never get a slot.
    """
    w = Window.partitionBy("item_a").orderBy(F.desc("_w9"), F.asc("item_b"))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        sim.withColumn("_w9", round9(F.col("similarity")))
        .withColumn("rank", F.row_number().over(running))
        .withColumn("_cum", F.sum("n_co").over(running))
        .where(F.col("rank") <= k)
    )
    earlier = F.col("_cum") - F.col("n_co")
    slots = F.greatest(F.lit(0), F.least(F.col("n_co"), F.lit(k) - earlier)).cast("int")
    return ranked.select(
        "item_a", "item_b", "similarity", "n_co", F.col("rank").cast("int"), slots.alias("slots")
    )


def top_k_symmetric(sim_full: DataFrame, k: int = 50) -> DataFrame:
    """Each item's own k most similar partners from a both-directions edge list."""
    w = Window.partitionBy("item_a").orderBy(F.desc("_w9"), F.asc("item_b"))
    return (
        sim_full.withColumn("_w9", round9(F.col("similarity")))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("item_a", "item_b", "similarity", F.col("rank").cast("int"))
    )


def triangular_edges(neighbors: DataFrame) -> DataFrame:
    """Retained triangular edges (slots > 0) in both directions: ``item, neighbor, w, slots``."""
    kept = neighbors.where(F.col("slots") > 0)
    fwd = kept.select(
        F.col("item_a").alias("item"), F.col("item_b").alias("neighbor"),
        F.col("similarity").alias("w"), "slots",
    )
    back = kept.select(
        F.col("item_b").alias("item"), F.col("item_a").alias("neighbor"),
        F.col("similarity").alias("w"), "slots",
    )
    return fwd.unionByName(back)


def symmetric_edges(neighbors: DataFrame) -> DataFrame:
    """Symmetric neighbourhood as ``item, neighbor, w, slots`` with one slot each."""
    return neighbors.select(
        F.col("item_a").alias("item"), F.col("item_b").alias("neighbor"),
        F.col("similarity").alias("w"), F.lit(1).alias("slots"),
    )
