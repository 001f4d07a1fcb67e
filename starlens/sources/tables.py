"""Fixed schemas of the project's tables and a reader that applies them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# The lines of the review dump's files have the same columns.
REVIEW_DUMP_LINES_SCHEMA = RATING_LINES_SCHEMA

REVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("useful", T.LongType()),
        T.StructField("funny", T.LongType()),
        T.StructField("cool", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("date", T.TimestampType()),
    ]
)

BUSINESSES_SCHEMA = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("is_open", T.IntegerType()),
        T.StructField("categories", T.StringType()),
    ]
)

USERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("member_since", T.TimestampType()),
        T.StructField("useful", T.LongType()),
        T.StructField("fans", T.LongType()),
        T.StructField("elite", T.ArrayType(T.IntegerType())),
        T.StructField("friends", T.ArrayType(T.StringType())),
    ]
)

CHECKINS_SCHEMA = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("date", T.StringType()),
    ]
)

TIPS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("compliment_count", T.LongType()),
    ]
)

APP_RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("date", T.TimestampType()),
    ]
)

SCHEMAS = {
    "rating_lines": RATING_LINES_SCHEMA,
    "review_dump_lines": REVIEW_DUMP_LINES_SCHEMA,
    "reviews": REVIEWS_SCHEMA,
    "businesses": BUSINESSES_SCHEMA,
    "users": USERS_SCHEMA,
    "checkins": CHECKINS_SCHEMA,
    "tips": TIPS_SCHEMA,
    "app_ratings": APP_RATINGS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the project's Parquet tables with its fixed schema.

    Only the schema's columns are requested, so the scan never reads the
    wide columns (such as business hours) that no job uses.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
