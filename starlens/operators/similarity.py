"""Centred-cosine item similarity from co-ratings.

For items a and b, ``dot(a, b)`` sums d(u,a)·d(u,b) over every pair of rows
of a and b by the same user (repeated rows multiply), ``n_co`` counts those row
pairs, and ``similarity = dot / (N(a)·N(b))``, or 0 when that product is 0.
Missing ratings count as zero deviation, so this is neither co-rater Pearson
correlation nor user-centred cosine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.skew import salted_join


def co_rating_pairs(
    cells: DataFrame,
    right_cells: DataFrame | None = None,
    user: str = "user_id",
    item: str = "business_id",
    target_rows: int = 5_000_000,
) -> DataFrame:
    """``item_a, item_b, n_co, dot`` for pairs a < b co-rated by some user.

    ``cells`` holds ``user, item, cnt, sum_dev`` (see ``user_item_sums``);
    ``right_cells`` restricts the higher item b (all cells when omitted). The
    self-join on the user runs through :func:`salted_join`, so a very active
    user's pairs are spread over many tasks, and the sums are combined
    map-side before the shuffle on the pair. If the cells have a ``norm``, the
    product of both items' norms is returned as ``norms``.
    """
    right_cells = cells if right_cells is None else right_cells
    normed = "norm" in cells.columns
    a = cells.select(
        F.col(user).alias("_u"),
        F.col(item).alias("item_a"),
        F.col("cnt").alias("cnt_a"),
        F.col("sum_dev").alias("sd_a"),
        *([F.col("norm").alias("norm_a")] if normed else []),
    )
    b = right_cells.select(
        F.col(user).alias("_u"),
        F.col(item).alias("item_b"),
        F.col("cnt").alias("cnt_b"),
        F.col("sum_dev").alias("sd_b"),
        *([F.col("norm").alias("norm_b")] if normed else []),
    )
    pairs = salted_join(a, b, ["_u"], F.col("item_a") < F.col("item_b"), target_rows=target_rows)
    return pairs.groupBy("item_a", "item_b").agg(
        F.sum(F.col("cnt_a") * F.col("cnt_b")).alias("n_co"),
        F.sum(F.col("sd_a") * F.col("sd_b")).alias("dot"),
        *([F.max(F.col("norm_a") * F.col("norm_b")).alias("norms")] if normed else []),
    )


def cells_with_norms(cells: DataFrame, norms: DataFrame, item: str = "business_id") -> DataFrame:
    """``cells`` with the ``norm`` of their item; a ``number`` in ``norms`` takes the place of the item's ID."""
    rows = cells.join(norms, item)
    return rows.drop(item).withColumnRenamed("number", item) if "number" in norms.columns else rows


def item_similarity(
    cells: DataFrame,
    norms: DataFrame,
    right_items: DataFrame | None = None,
    user: str = "user_id",
    item: str = "business_id",
    target_rows: int = 5_000_000,
) -> DataFrame:
    """``item_a, item_b, similarity, n_co`` of co-rated pairs a < b; ``right_items`` restricts b.

    The norms come with the cells. There are many more pairs than cells, so
    pairs are shuffled only once, to be summed.
    """
    right = None if right_items is None else cells_with_norms(cells.join(right_items, item, "left_semi"), norms, item)
    dots = co_rating_pairs(cells_with_norms(cells, norms, item), right, user, item, target_rows)
    similarity = F.when(F.col("norms") == 0, F.lit(0.0)).otherwise(F.col("dot") / F.col("norms"))
    return dots.select("item_a", "item_b", similarity.alias("similarity"), "n_co")


def mirror_pairs(sim: DataFrame) -> DataFrame:
    """Both directions of an upper-triangular edge list (same columns)."""
    others = [c for c in sim.columns if c not in ("item_a", "item_b")]
    flipped = sim.select(
        F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"), *others
    )
    return sim.unionByName(flipped)


def full_similarity(
    cells: DataFrame,
    norms: DataFrame,
    user: str = "user_id",
    item: str = "business_id",
    target_rows: int = 5_000_000,
) -> DataFrame:
    """Similarity of every co-rated ordered pair (a, b), a != b, both directions.

    Only the upper triangle is computed; the lower one is its mirror image.
    """
    return mirror_pairs(item_similarity(cells, norms, None, user, item, target_rows))
