"""Each item's most similar partners, found from whole user lists instead of single pairs.

The row pairs of common users far outnumber the ratings. So they are never
shuffled: a user's list of ratings is sent once to each block of items that
it touches, and the pairs of a block are summed and ranked where they arise. A list goes to
a block once however many of its items lie there, so that even a very active user's
ratings are copied no more often than there are blocks. An item with very many users is dealt into
parts by user, whose sums are added afterwards.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.similarity import cells_with_norms

CELLS_PER_BLOCK = 250_000
USERS_PER_PART = 50_000
PAIRS_AT_ONCE = 2_000_000
CANCELLED = 1e-14  # what rounding may leave of products that cancel; cosines of ratings are 0 or larger


def nearest_items(
    cells: DataFrame,
    norms: DataFrame,
    k: int,
    right_items: DataFrame | None = None,
    both: bool = True,
    user: str = "user_id",
    item: str = "business_id",
    users_per_part: int = USERS_PER_PART,
) -> DataFrame:
    """``item_a, item_b, similarity, n_co`` with at least the ``k`` best partners of every item.

    Best are the largest similarities to nine places, then the smallest items. ``norms`` has a ``number`` for
    each item (see ``number_items``), by which the result calls them. With ``both`` every other item can be a
    partner, else only higher ones; ``right_items`` restricts partners further. ``cells`` are read
    several times and should be checkpointed.
    """
    blocks = max(2 * cells.sparkSession.sparkContext.defaultParallelism, cells.count() // CELLS_PER_BLOCK)
    parts = cells.groupBy(item).agg(F.ceil(F.count(F.lit(1)) / users_per_part).alias("_parts"))
    about = norms.join(parts, item)
    if right_items is not None:
        about = about.join(right_items.select(item, F.lit(True).alias("_right")), item, "left")
    else:
        about = about.withColumn("_right", F.lit(True))
    number, share = F.col(item).cast("long"), F.pmod(F.xxhash64(user), F.col("_parts"))
    entry = F.struct(
        number.cast("int").alias("item"),
        F.when(F.col("norm") > 0, F.col("sum_dev") / F.col("norm")).otherwise(0.0).alias("value"),
        F.col("cnt").cast("int").alias("cnt"),
        F.coalesce("_right", F.lit(False)).alias("right"),
        # Parts of an item have negative numbers and a block of their own.
        F.when(F.col("_parts") == 1, number % blocks).otherwise(-1 - (number * (1 << 20) + share)).alias("block"),
    )
    lists = cells_with_norms(cells.where(F.col(user).isNotNull()), about, item).groupBy(user).agg(F.sort_array(F.collect_list(entry)).alias("_all"))
    lists = lists.where(F.size("_all") > 1).select("_all", F.explode(F.array_distinct("_all.block")).alias("block"))
    own = F.filter("_all", lambda x: x["block"] == F.col("block"))
    lists = lists.select("block", own.alias("_own"), F.filter("_all", lambda x: x["right"]).alias("_all"))
    fields = [F.col(f"_{side}.{name}").alias(f"{side}_{name}") for side in ("own", "all") for name in ("item", "value", "cnt")]
    found = lists.select("block", *fields).groupBy("block").applyInArrow(
        _block_pairs(k, both), "item_a long, item_b long, similarity double, n_co long"
    )
    sums = found.repartition("item_a").groupBy("item_a", "item_b").agg(F.sum("similarity").alias("_sum"), F.sum("n_co").alias("n_co"))
    similarity = F.when(F.abs("_sum") < CANCELLED, 0.0).otherwise(F.col("_sum"))
    return sums.select("item_a", "item_b", similarity.alias("similarity"), "n_co")


def _block_pairs(k: int, both: bool) -> Callable[[tuple, pa.Table], pa.Table]:
    """Sums over the pairs of a block's own items with all partners: the ``k`` best, or all for a part of an item."""

    def best(pair: np.ndarray, similarity: np.ndarray, n_co: np.ndarray, whole: bool) -> tuple[np.ndarray, ...]:
        """Columns of the result for pairs in order; of whole items only the ``k`` best each."""
        item_a, item_b = pair >> 32, pair & 0xFFFFFFFF
        if whole:
            rounded = np.sign(similarity) * np.floor(np.abs(similarity) * 1e9 + 0.5)
            order = np.lexsort((-rounded, item_a))  # stable, so that equal ones stay in the order of item_b
            firsts = np.flatnonzero(np.diff(item_a, prepend=-1))
            rank = np.arange(len(pair)) - np.repeat(firsts, np.diff(firsts, append=len(pair)))
            kept = order[rank < k]
            item_a, item_b, similarity, n_co = item_a[kept], item_b[kept], similarity[kept], n_co[kept]
        return item_a, item_b, similarity, n_co

    def work(key: tuple, rows: pa.Table) -> pa.Table:
        lists = {name: rows.column(name).chunks for name in rows.column_names if name != "block"}
        flat = {name: pa.concat_arrays([c.flatten() for c in x]).to_numpy() for name, x in lists.items()}
        size, own_size = (np.concatenate([np.diff(c.offsets.to_numpy()) for c in lists[f"{s}_item"]]).astype(np.int64) for s in ("all", "own"))
        order = np.argsort(flat["own_item"], kind="stable")
        item, value, count = (flat[f"own_{name}"][order] for name in ("item", "value", "cnt"))
        row = np.repeat(np.arange(len(size)), own_size)[order]
        start, n = (np.cumsum(size) - size)[row], size[row]
        # Handle about PAIRS_AT_ONCE pairs at once, and all those of an item together.
        edges = np.flatnonzero(np.diff(item, prepend=-1))
        turn = (np.cumsum(n) - n)[edges] // PAIRS_AT_ONCE
        cuts = [*edges[np.flatnonzero(np.diff(turn, prepend=-1))], len(item)]
        found = []
        for a, b in zip(cuts, cuts[1:]):
            own = np.repeat(np.arange(a, b), n[a:b])
            other = np.arange(len(own)) + np.repeat(start[a:b] - (np.cumsum(n[a:b]) - n[a:b]), n[a:b])
            left, right = item[own].astype(np.int64), flat["all_item"][other]
            wanted = (left != right) if both else (left < right)
            own, other, pair = own[wanted], other[wanted], (left[wanted] << 32) | right[wanted]
            if len(pair):
                by_pair = np.argsort(pair, kind="stable")
                own, other, pair = own[by_pair], other[by_pair], pair[by_pair]
                firsts = np.flatnonzero(np.diff(pair, prepend=-1))
                products = np.add.reduceat(value[own] * flat["all_value"][other], firsts)
                counts = np.add.reduceat(count[own].astype(np.int64) * flat["all_cnt"][other], firsts)
                found.append(best(pair[firsts], products, counts, key[0].as_py() >= 0))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, t) for t in ("i8", "i8", "f8", "i8")]
        return pa.table(dict(zip(("item_a", "item_b", "similarity", "n_co"), columns)))

    return work
