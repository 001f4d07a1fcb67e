"""Business, check-in and tip tables: normalisation and explosion.

All functions are narrow row transforms or single aggregations built from
built-in expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.columns import city_key, strip_ws

# A check-in time token: 'YYYY-MM-DD HH:MM:SS'.
CHECKIN_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def normalize_locations(businesses: DataFrame) -> DataFrame:
    """``business_id, city_key, state, postal_code, latitude, longitude`` per business.

    city_key: trimmed, inner white space collapsed, lower-cased. state:
    trimmed and upper-cased. postal_code: null when empty after trimming.
    Coordinates: both null when either is null or both are exactly 0.
    """
    pc = strip_ws(F.col("postal_code"))
    lat, lon = F.col("latitude"), F.col("longitude")
    bad = lat.isNull() | lon.isNull() | ((lat == 0.0) & (lon == 0.0))
    return businesses.select(
        "business_id",
        city_key(F.col("city")).alias("city_key"),
        F.upper(strip_ws(F.col("state"))).alias("state"),
        F.when(pc == "", F.lit(None).cast("string")).otherwise(pc).alias("postal_code"),
        F.when(bad, F.lit(None).cast("double")).otherwise(lat).alias("latitude"),
        F.when(bad, F.lit(None).cast("double")).otherwise(lon).alias("longitude"),
    )


def business_categories(businesses: DataFrame) -> DataFrame:
    """``business_id, category``: one row per distinct trimmed, non-empty token."""
    return (
        businesses.where(F.col("categories").isNotNull())
        .select("business_id", F.explode(F.split(F.col("categories"), ",")).alias("_tok"))
        .select("business_id", strip_ws(F.col("_tok")).alias("category"))
        .where(F.col("category") != "")
        .distinct()
    )


def explode_checkins(checkins: DataFrame) -> DataFrame:
    """``business_id, checkin_time``: one row per valid time token (UTC).

    The packed string is split and exploded inside the task that read it, so
    a business with tens of thousands of check-ins never moves as one value.
    Times are parsed from their parts with ``make_timestamp`` in UTC, so the
    session time zone cannot shift them and a malformed token (a valid
    pattern with an impossible date) becomes null and is dropped.
    """
    t = (
        checkins.select("business_id", F.explode(F.split(F.col("date"), ",")).alias("_raw"))
        .select("business_id", strip_ws(F.col("_raw")).alias("_t"))
        .where(F.col("_t").rlike(CHECKIN_TIME))
    )

    def part(start: int, length: int):
        return F.substring(F.col("_t"), start, length).cast("int")

    # make_timestamp reads a seconds value of 60 as the next minute; such a
    # token is not a valid time, so it is rejected first.
    ts = F.when(
        part(18, 2) < 60,
        F.try_make_timestamp(
            part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
            F.substring(F.col("_t"), 18, 2).cast("decimal(16,6)"), F.lit("UTC"),
        ),
    )
    return t.select("business_id", ts.alias("checkin_time")).where(
        F.col("checkin_time").isNotNull()
    )


def dedupe_tips(tips: DataFrame) -> DataFrame:
    """Distinct tip rows (all five columns, nulls equal) with ``n_copies``."""
    cols = ["user_id", "business_id", "text", "date", "compliment_count"]
    return tips.groupBy(*cols).agg(F.count(F.lit(1)).cast("bigint").alias("n_copies"))
