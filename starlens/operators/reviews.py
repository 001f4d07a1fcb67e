"""Cleaning the raw review dump.

A review may arrive several times: as exact repeats and as edited versions
with a later date. One version per ``review_id`` is kept (latest date, then
higher stars, then greater text; nulls lowest) and validated. Choosing the
version is a ``max`` over an ordering struct per review ID, which Spark combines
map-side before the shuffle, so repeats never need a separate ``distinct`` pass.
Texts only cross the network for the few reviews whose versions they decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.columns import strip_ws
from starlens.operators.prefilter import likely_matches

QUARANTINE_REASONS = ("empty_id", "null_stars", "bad_stars")


def kept_versions(reviews: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``review_id``: the version with the latest date, then higher
    stars, then greater text (code-point order), nulls lowest in both.

    Returns ``review_id, user_id, business_id, stars, date`` plus ``extra``.
    Unless the text is asked for, versions are first compared by date and stars.
    A digest of each tells whether different ones are left; only these are
    compared by their texts.
    """
    if "text" in extra:
        return _greatest_versions(reviews, extra)
    columns = ["user_id", "business_id", *extra]
    digest = F.xxhash64("text", *columns)
    best = reviews.groupBy("review_id").agg(
        F.max(F.struct("date", "stars", digest.alias("_digest"), *columns)).alias("_v"),
        F.max(F.struct("date", "stars", F.bitwise_not(digest).alias("_digest"))).alias("_other"),
    )
    tied = F.col("_v._digest") != F.bitwise_not(F.col("_other._digest"))
    settled = best.where(~tied).select("review_id", *[F.col(f"_v.{c}").alias(c) for c in ("user_id", "business_id", "stars", "date", *extra)])
    open_ids = best.where(tied).select("review_id")
    versions = likely_matches(reviews.select("review_id", "date", "stars", "text", *columns), open_ids, "review_id")
    return settled.unionByName(_greatest_versions(versions.join(open_ids, "review_id", "left_semi"), extra))


def _greatest_versions(reviews: DataFrame, extra: tuple[str, ...]) -> DataFrame:
    """The same by a struct whose fields are compared from left to right, nulls first.

    The fields after the text only make the choice deterministic between rows that differ elsewhere.
    """
    rest = [c for c in extra if c != "text"]
    order = F.struct("date", "stars", "text", "user_id", "business_id", *rest)
    best = reviews.groupBy("review_id").agg(F.max(order).alias("_v"))
    cols = ["user_id", "business_id", "stars", "date", *extra]
    return best.select("review_id", *[F.col(f"_v.{c}").alias(c) for c in cols])


def invalid_reason(user: Column, business: Column, stars: Column) -> Column:
    """First failing check of a kept version, or null when it is valid."""
    empty = (F.coalesce(strip_ws(user), F.lit("")) == "") | (
        F.coalesce(strip_ws(business), F.lit("")) == ""
    )
    bad = F.isnan(stars) | (stars < 1.0) | (stars > 5.0)
    return (
        F.when(empty, F.lit("empty_id"))
        .when(stars.isNull(), F.lit("null_stars"))
        .when(bad, F.lit("bad_stars"))
    )


def classify_versions(reviews: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Kept versions with ``reason`` (null when valid)."""
    kept = kept_versions(reviews, extra)
    return kept.withColumn(
        "reason", invalid_reason(F.col("user_id"), F.col("business_id"), F.col("stars"))
    )


def clean_reviews(reviews: DataFrame, with_text: bool = False) -> DataFrame:
    """Valid kept versions: ``review_id, user_id, business_id, stars, date`` (IDs trimmed).

    ``with_text`` adds the kept version's ``text``.
    """
    extra = ("text",) if with_text else ()
    c = classify_versions(reviews, extra).where(F.col("reason").isNull())
    return c.select(
        "review_id",
        strip_ws(F.col("user_id")).alias("user_id"),
        strip_ws(F.col("business_id")).alias("business_id"),
        "stars",
        "date",
        *extra,
    )


def review_quarantine(reviews: DataFrame) -> DataFrame:
    """Kept versions that fail validation, with the reason, as delivered."""
    return (
        classify_versions(reviews)
        .where(F.col("reason").isNotNull())
        .select("review_id", "reason", "user_id", "business_id", "stars", "date")
    )


def review_edit_history(reviews: DataFrame) -> DataFrame:
    """Reviews delivered in two or more distinct versions.

    Exact repeats are removed first (a shuffle on all columns, combined
    map-side), then one ``groupBy(review_id)`` takes the version count, the
    date span and the first and last versions by their ordering structs.
    """
    distinct = reviews.dropDuplicates()
    last = F.struct("date", "stars", "text", "user_id", "business_id", "useful", "funny", "cool")
    # Earliest version: smallest date, then lower stars, then smaller text,
    # nulls lowest; min over a struct puts null fields first, as required.
    first = F.struct("date", "stars", "text", "user_id", "business_id", "useful", "funny", "cool")
    agg = distinct.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min(first).alias("_first"),
        F.max(last).alias("_last"),
    )
    return agg.where(F.col("n_versions") >= 2).select(
        "review_id",
        F.col("n_versions").cast("bigint"),
        "first_date",
        "last_date",
        F.col("_first.stars").alias("first_stars"),
        F.col("_last.stars").alias("last_stars"),
    )


def latest_rating_per_pair(clean: DataFrame) -> DataFrame:
    """One row per user-business pair: its latest review (then greater review ID)."""
    order = F.struct("date", "review_id", "stars")
    agg = clean.groupBy("user_id", "business_id").agg(
        F.max(order).alias("_v"), F.count(F.lit(1)).alias("n_reviews")
    )
    return agg.select(
        "user_id",
        "business_id",
        F.col("_v.review_id").alias("review_id"),
        F.col("_v.stars").alias("stars"),
        F.col("_v.date").alias("date"),
        F.col("n_reviews").cast("bigint"),
    )
