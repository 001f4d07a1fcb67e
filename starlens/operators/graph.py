"""The friendship graph: edges, connected components and PageRank.

Both iterative algorithms keep the graph as DataFrames and run one small
loop of Spark jobs on the driver; only a convergence number comes back per
round. Each round's state is checkpointed to the shared checkpoint folder,
so the plan stays short and a lost executor recomputes one round at most.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.session import checkpoint


def directed_friend_links(users: DataFrame) -> DataFrame:
    """``src, dst``: distinct links from a user to a known, different friend."""
    known = users.select(F.col("user_id").alias("dst"))
    links = (
        users.where(F.col("friends").isNotNull())
        .select(F.col("user_id").alias("src"), F.explode("friends").alias("dst"))
        .where(F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    )
    return links.join(known, "dst", "left_semi").select("src", "dst").distinct()


def friend_edges(users: DataFrame) -> DataFrame:
    """Undirected edges ``user_a < user_b`` between known users, with ``mutual``.

    Every directed link is turned into its ordered pair and counted; a pair
    listed from both sides counts 2 and is mutual.
    """
    links = directed_friend_links(users)
    lo = F.least("src", "dst")
    hi = F.greatest("src", "dst")
    return links.groupBy(lo.alias("user_a"), hi.alias("user_b")).agg(
        (F.count(F.lit(1)) == 2).alias("mutual")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbour-or-self."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    # Orient each edge from the larger to the smaller end.
    down = edges.select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).where(F.col("u") != F.col("v"))
    m = down.groupBy("u").agg(F.min("v").alias("m"))
    linked = down.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.unionByName(m.select("u", F.col("m").alias("v")))


def _canonical(edges: DataFrame) -> DataFrame:
    """Distinct undirected edges as ``u < v``, self loops dropped."""
    return (
        edges.where(F.col("u") != F.col("v"))
        .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
        .distinct()
    )


def _are_stars(edges: DataFrame) -> bool:
    """Whether every ``v`` has one ``u``, and no ``u`` is the ``v`` of another edge."""
    ends = edges.select(F.col("v").alias("node"), F.lit(1).alias("above"), F.lit(0).alias("below")).unionByName(
        edges.select(F.col("u").alias("node"), F.lit(0).alias("above"), F.lit(1).alias("below"))
    )
    nodes = ends.groupBy("node").agg(F.sum("above").alias("above"), F.max("below").alias("below"))
    return nodes.where("above > 1 or (above = 1 and below = 1)").isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node of each node's connected component.

    Alternates large-star and small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", SoCC 2014) until the graph consists
    of stars around each component's minimum, found in O(log n) rounds.
    ``nodes`` has ``node``; ``edges`` has ``u, v``. Work per round is joins
    and aggregations keyed by node, so a node of huge degree is combined
    map-side rather than sent to one task.
    """
    e = checkpoint(_canonical(edges))
    while not _are_stars(e):
        e = checkpoint(_canonical(_small_star(_large_star(e))))
    root = e.select(F.col("v").alias("node"), F.col("u").alias("component"))
    return (
        nodes.select("node")
        .join(root, "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )


def pagerank(
    nodes: DataFrame,
    links: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    checkpoint_every: int = 1,
) -> DataFrame:
    """``node, rank`` by power iteration on ``links (src, dst)``, ranks summing to 1.

    Dangling nodes spread their rank evenly over all nodes. Each iteration is
    one join of the links with the current ranks and one aggregation by
    destination; the dangling mass and the change are single-row
    aggregates. Stops when the L1 change falls below ``tol``.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    out = links.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    node_ids = checkpoint(
        nodes.select("node").join(out.withColumnRenamed("src", "node"), "node", "left")
        .select("node", F.coalesce("outdeg", F.lit(0)).alias("outdeg"))
    )
    weighted = checkpoint(
        links.join(out, "src").select("src", "dst", (F.lit(1.0) / F.col("outdeg")).alias("share"))
    )
    rank = checkpoint(node_ids.select("node", "outdeg", F.lit(1.0 / n).alias("rank")))
    dangling = rank.where(F.col("outdeg") == 0).agg(F.sum("rank")).first()[0] or 0.0
    base = (1.0 - damping) / n
    held = None
    for it in count(1):
        contrib = (
            weighted.join(rank.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("share") * F.col("rank")).alias("_in"))
        )
        # The carried plan uses the previous ranks once, so it grows linearly
        # between checkpoints.
        new = node_ids.join(contrib, "node", "left").select(
            "node",
            "outdeg",
            (
                F.lit(base)
                + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + F.lit(dangling / n))
            ).alias("rank"),
        )
        # Cut the lineage every few rounds in the shared checkpoint folder;
        # in between, keep the round in executor storage so the one action
        # below (change and dangling mass together) does not recompute it.
        new = checkpoint(new) if it % checkpoint_every == 0 else new.persist()
        old = rank.select("node", F.col("rank").alias("_old"))
        delta, dangling = new.join(old, "node").agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))),
            F.coalesce(F.sum(F.when(F.col("outdeg") == 0, F.col("rank"))), F.lit(0.0)),
        ).first()
        if held is not None:
            held.unpersist()
        held = new if it % checkpoint_every else None
        rank = new
        if delta < tol:
            break
    return rank.select("node", "rank")
