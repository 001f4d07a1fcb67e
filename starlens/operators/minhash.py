"""Similar item pairs by reviewer-set overlap: MinHash with banded LSH.

Each item's reviewer set R(i) is summarised by ``bands * rows`` MinHash
values: the minimum over its reviewers of a seeded 64-bit hash, one per hash
function. Two items agree on one MinHash value with probability equal to
their Jaccard similarity J, so they share at least one band (all ``rows``
values of the band equal) with probability ``1 - (1 - J^rows)^bands``.
With 80 bands of 3 rows a pair with J = 0.4 is found with probability
0.995, while a pair with J = 0.1 becomes a candidate with probability 0.08.

Candidates are then checked exactly: their common reviewers are counted by
joins with the item-reviewer cells, so every returned pair carries its true
J and no pair below the threshold is returned.

All steps are aggregations and joins: the MinHash values of an item are minima
of one aggregation, combined map-side, so a reviewer is never copied per hash.
Candidate pairs come from a self-join on the band and its values (salted, so one
crowded bucket spreads over many tasks), and the exact check from joins on
(item, reviewer).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.skew import salted_join
from starlens.session import checkpoint

BANDS, ROWS = 80, 3


def minhash_signatures(cells: DataFrame, item: str, member: str, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``item, band, key``: one bucket key per item and band."""
    hashes = [F.min(F.xxhash64(F.col(member), F.lit(k))).alias(f"_{k}") for k in range(bands * rows)]
    keys = [F.xxhash64(*[f"_{k}" for k in range(at, at + rows)]) for at in range(0, bands * rows, rows)]
    return cells.groupBy(item).agg(*hashes).select(item, F.posexplode(F.array(*keys)).alias("band", "key"))


def candidate_pairs(signatures: DataFrame, item: str) -> DataFrame:
    """Distinct ``a, b`` (a < b) sharing at least one band bucket."""
    left = signatures.select("band", "key", F.col(item).alias("a"))
    right = signatures.select("band", "key", F.col(item).alias("b"))
    pairs = salted_join(left, right, ["band", "key"], condition=F.col("a") < F.col("b"))
    return pairs.select("a", "b").distinct()


def exact_jaccard(pairs: DataFrame, cells: DataFrame, sizes: DataFrame, item: str, member: str) -> DataFrame:
    """``a, b, jaccard`` with the exact Jaccard similarity of each pair."""
    ca = cells.select(F.col(item).alias("a"), F.col(member).alias("_m"))
    cb = cells.select(F.col(item).alias("b"), F.col(member).alias("_m"))
    common = (
        salted_join(pairs, ca, ["a"])
        .join(cb, ["b", "_m"])
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("_common"))
    )
    sa = sizes.select(F.col(item).alias("a"), F.col("size").alias("_na"))
    sb = sizes.select(F.col(item).alias("b"), F.col("size").alias("_nb"))
    full = pairs.join(common, ["a", "b"], "left").join(sa, "a").join(sb, "b")
    inter = F.coalesce(F.col("_common"), F.lit(0))
    return full.select(
        "a", "b", (inter / (F.col("_na") + F.col("_nb") - inter)).cast("double").alias("jaccard")
    )


def similar_items(
    memberships: DataFrame,
    item: str,
    member: str,
    threshold: float = 0.4,
    min_size: int = 5,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """Item pairs ``a < b`` with Jaccard similarity of their member sets >= ``threshold``.

    ``memberships`` holds ``item, member`` rows (repeats allowed); items with
    fewer than ``min_size`` distinct members are left out.
    """
    cells = checkpoint(memberships.select(item, member).distinct())
    sizes = cells.groupBy(item).agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= min_size)
    cells = cells.join(sizes.select(item), item, "left_semi")
    signatures = checkpoint(minhash_signatures(cells, item, member, bands, rows))
    pairs = checkpoint(candidate_pairs(signatures, item))
    return exact_jaccard(pairs, cells, sizes, item, member).where(F.col("jaccard") >= threshold)
