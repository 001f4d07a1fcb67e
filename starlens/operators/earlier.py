"""What was known just before an event: sums over strictly earlier events of the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.operators.skew import salted_join
from starlens.session import checkpoint

YEAR = 365 * 86_400_000_000  # microseconds

U, I = "user_id", "business_id"


def totals_before(events: DataFrame, keys: list[str], at: str, values: list[str], span: int = YEAR) -> DataFrame:
    """``keys, at`` of every instant with events, and the sums of ``values`` over earlier events of the same keys.

    ``at`` is a time in microseconds; events without one count nowhere. Events of
    one instant are not earlier than each other. Running sums are taken over the spans of a
    key and over the instants of a span, so that no task gets all events of a frequent key.
    The events are shuffled once, by key and span.
    """
    place = F.floor(F.col(at) / F.lit(span)).alias("_span")
    dealt = events.where(F.col(at).isNotNull()).select(*keys, place, at, *values).repartition(*keys, "_span")
    instants = dealt.groupBy(*keys, "_span", at).agg(*[F.sum(v).alias(v) for v in values])
    spans = dealt.groupBy(*keys, "_span").agg(*[F.sum(v).alias(v) for v in values])
    earlier_spans = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    same_span = Window.partitionBy(*keys, "_span").orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(*keys, "_span", *[F.sum(v).over(earlier_spans).alias(f"_{v}") for v in values])
    instants = instants.select(*keys, "_span", at, *[F.sum(v).over(same_span).alias(v) for v in values])
    zero = F.lit(0)
    return instants.join(spans, [*keys, "_span"]).select(
        *keys, at, *[(F.coalesce(v, zero) + F.coalesce(f"_{v}", zero)).alias(v) for v in values]
    )


def common_businesses(rated: DataFrame, friends: DataFrame) -> DataFrame:
    """``user_id, friend, business_id`` for every business that two friends both reviewed, in both directions.

    ``rated`` holds each user's businesses once. Of two friends, the one with
    fewer businesses has them looked up among the other's.
    """
    counts = rated.groupBy(U).agg(F.count(F.lit(1)).alias("n"))
    pairs = friends.select("user_a", "user_b")
    for side in ("user_a", "user_b"):
        pairs = pairs.join(counts.select(F.col(U).alias(side), F.col("n").alias(f"n_{side}")), side)
    ends = F.struct(F.col("n_user_a").alias("n"), F.col("user_a").alias("id")), F.struct(F.col("n_user_b").alias("n"), F.col("user_b").alias("id"))
    pairs = pairs.select(F.least(*ends)["id"].alias(U), F.greatest(*ends)["id"].alias("friend"))
    common = salted_join(rated, pairs, [U]).join(rated.withColumnRenamed(U, "friend"), ["friend", I])
    return common.select(U, "friend", I).unionByName(common.select(F.col("friend").alias(U), F.col(U).alias("friend"), I))


def review_features(clean: DataFrame, checkin_times: DataFrame, friends: DataFrame) -> DataFrame:
    """Every clean review with what was known of its business, its user and the user's friends before it.

    ``clean`` holds one row per review, ``checkin_times`` one per check-in and
    ``friends`` one per friendship (``user_a``, ``user_b``). Counts are 0 and means null
    where nothing is earlier. Only friends' reviews of businesses that the user
    reviewed too are summed.
    """
    reviews = checkpoint(clean.select("review_id", U, I, "stars", F.unix_micros("date").alias("at")))
    rated = reviews.select(U, I, "at", "stars", F.lit(1).alias("n"))
    checkins = checkin_times.select(
        I, F.unix_micros("checkin_time").alias("at"), F.lit(0.0).alias("stars"), F.lit(0).alias("n"), F.lit(1).alias("checkins")
    )
    of_business = rated.drop(U).withColumn("checkins", F.lit(0)).unionByName(checkins)

    of_friends = common_businesses(rated.select(U, I).distinct(), friends)
    of_friends = of_friends.join(rated.withColumnRenamed(U, "friend"), ["friend", I]).drop("friend")
    asked = rated.select(U, I, "at", F.lit(0.0).alias("stars"), F.lit(0).alias("n"))

    found = reviews
    for name, events, keys in (
        ("business", of_business, [I]),
        ("user", rated.drop(I), [U]),
        ("friends", of_friends.unionByName(asked), [U, I]),
    ):
        values = [c for c in events.columns if c not in (*keys, "at")]
        known = totals_before(events, keys, "at", values)
        known = known.select(*keys, "at", *[F.col(v).alias(f"{name}_{v}") for v in values])
        found = found.join(known, [*keys, "at"], "left")

    def figures(name: str) -> list:
        n = F.coalesce(f"{name}_n", F.lit(0)).cast("bigint")
        return [n.alias(f"{name}_n"), F.when(n > 0, F.col(f"{name}_stars") / n).alias(f"{name}_mean")]

    checkins_before = F.coalesce("business_checkins", F.lit(0)).cast("bigint").alias("business_checkins")
    return found.select("review_id", "stars", *figures("business"), checkins_before, *figures("user"), *figures("friends"))
