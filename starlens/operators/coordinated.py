"""Groups of accounts that rate the same businesses at the same time.

Two users are linked when they rated at least ``least`` of the same businesses, each
within a given time of the other. Comparing all raters of a popular business with
each other would be quadratic. It is not needed: linked users also share something
rare. Each business is cut into time slots, and the slots of a user are put in
order of their number of raters. The rarest slot that two linked users share is followed by
slots of at least ``least - 1`` other businesses in both lists. So only slots up
to that point propose pairs, which leaves out the popular ones of nearly every user.
Proposed pairs are then settled by the times of their ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.operators.graph import connected_components
from starlens.operators.skew import salted_join
from starlens.session import checkpoint

U, I = "user_id", "business_id"


def _proposed_pairs(rated: DataFrame, width: int, least: int) -> DataFrame:
    """``user_a < user_b``: a superset of the linked users, from the rarer time slots of their ratings.

    A rating belongs to its own slot and the next one, so ratings at most ``width`` apart share one.
    """
    slot = F.floor(F.col("at") / F.lit(width))
    slots = rated.select(U, I, F.explode(F.array(slot, slot + 1)).alias("slot")).distinct()
    raters = slots.groupBy(I, "slot").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ranked = checkpoint(slots.join(raters, [I, "slot"]).select(U, F.struct("n", I, "slot").alias("place")))
    most_popular = ranked.groupBy(U, F.col(f"place.{I}").alias(I)).agg(F.max("place").alias("upto"))
    nth = F.row_number().over(Window.partitionBy(U).orderBy(F.desc("upto")))
    upto = most_popular.withColumn("_nth", nth).where(F.col("_nth") == least).select(U, "upto")
    rare = checkpoint(ranked.join(upto, U).where("place <= upto").select(U, "place"))
    pairs = salted_join(
        rare.withColumnRenamed(U, "user_a"), rare.withColumnRenamed(U, "user_b"), ["place"], F.col("user_a") < F.col("user_b")
    )
    return pairs.select("user_a", "user_b").distinct()


def shared_businesses(ratings: DataFrame, hours: int = 72, least: int = 5) -> DataFrame:
    """``user_a < user_b, business_id``: what linked users share; one row per pair and business.

    Ratings without a user, business or date link nobody; repeated ones change nothing.
    """
    width = hours * 3_600_000_000
    rated = ratings.select(U, I, F.unix_micros("date").alias("at")).dropna().distinct()
    rated = checkpoint(rated)
    # Start from the user with fewer ratings, so that a very active one is only looked up.
    activity = rated.groupBy(U).agg(F.count(F.lit(1)).alias("n"))
    pairs = _proposed_pairs(rated, width, least)
    for side in ("a", "b"):
        pairs = pairs.join(activity.select(F.col(U).alias(f"user_{side}"), F.col("n").alias(f"n_{side}")), f"user_{side}")
    fewer = F.col("n_a") <= F.col("n_b")
    pairs = checkpoint(
        pairs.select(
            F.when(fewer, F.col("user_a")).otherwise(F.col("user_b")).alias(U),
            F.when(fewer, F.col("user_b")).otherwise(F.col("user_a")).alias("other"),
        )
    )
    slot = F.floor(F.col("at") / F.lit(width))
    theirs = rated.select(F.col(U).alias("other"), I, F.col("at").alias("other_at"), slot.alias("slot"))
    own = salted_join(pairs, rated, [U]).withColumn("slot", F.explode(F.array(slot - 1, slot, slot + 1)))
    near = own.join(theirs, ["other", I, "slot"]).where(F.abs(F.col("at") - F.col("other_at")) <= width)
    shared = checkpoint(near.select(F.least(U, "other").alias("user_a"), F.greatest(U, "other").alias("user_b"), I).distinct())
    links = shared.groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    return shared.join(links, ["user_a", "user_b"], "left_semi")


def coordinated_groups(ratings: DataFrame, hours: int = 72, least: int = 5, members: int = 3) -> DataFrame:
    """``user_id, group_id, group_size, n_partners, n_businesses`` of every user in a group.

    A group is a connected component of linked users with at least ``members`` of them,
    named by its smallest user.
    """
    shared = checkpoint(shared_businesses(ratings, hours, least))
    both_ways = shared.select(F.col("user_a").alias(U), F.col("user_b").alias("partner"), I).unionByName(
        shared.select(F.col("user_b").alias(U), F.col("user_a").alias("partner"), I)
    )
    partners = both_ways.select(U, "partner").distinct().groupBy(U).agg(F.count(F.lit(1)).alias("n_partners"))
    businesses = both_ways.select(U, I).distinct().groupBy(U).agg(F.count(F.lit(1)).alias("n_businesses"))
    edges = shared.select(F.col("user_a").alias("u"), F.col("user_b").alias("v"))
    found = checkpoint(connected_components(partners.select(F.col(U).alias("node")), edges))
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") >= members)
    groups = found.join(sizes, "component").select(F.col("node").alias(U), F.col("component").alias("group_id"), "group_size")
    return groups.join(partners, U).join(businesses, U).select(U, "group_id", "group_size", "n_partners", "n_businesses")
