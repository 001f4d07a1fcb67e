"""Jobs that decide what models may learn from, and predict where ratings are missing.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame; its
other outputs go to ``out_dir``, by default a new folder of the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators import business as biz
from starlens.operators import graph
from starlens.operators.content import business_features, fit_feature_weights
from starlens.operators.coordinated import coordinated_groups
from starlens.operators.earlier import review_features
from starlens.operators.reviews import clean_reviews
from starlens.plans import outputs
from starlens.plans.rating_jobs import _lines, _split
from starlens.session import checkpoint, run_dir
from starlens.sources import rating_lines as rl
from starlens.sources.tables import read_table

U, I = "user_id", "business_id"


def coordinated_raters_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Members of groups of accounts that rate the same businesses within three days of each other.

    Writes the app ratings of all other users as ``train`` and those of the members, with
    their group, as ``held_back``.
    """
    ratings = read_table(spark, tables_dir, "app_ratings")
    base = (out_dir or run_dir(spark, "coordinated_raters_job")).rstrip("/")
    members = spark.read.parquet(outputs.write_table(coordinated_groups(ratings), f"{base}/members"))
    outputs.write_table(ratings.join(members, U, "left_anti"), f"{base}/train")
    outputs.write_table(ratings.join(members.select(U, "group_id"), U), f"{base}/held_back")
    return members


def review_feature_table_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each clean review's stars beside what was known just before it: a training table without leaks.

    Written to ``out_dir``; a rerun replaces it.
    """
    features = review_features(
        clean_reviews(read_table(spark, tables_dir, "reviews")),
        biz.explode_checkins(read_table(spark, tables_dir, "checkins")),
        graph.friend_edges(read_table(spark, tables_dir, "users")),
    )
    return spark.read.parquet(outputs.write_table(features, out_dir or run_dir(spark, "review_feature_table_job")))


def new_business_predictions_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, on_bad: str = "drop"
) -> DataFrame:
    """Predictions for test pairs whose business has no train ratings, from its categories and city.

    A business without either, or one missing from the business table, gets the mean of all train
    ratings; without train ratings there is no prediction. Writes the sorted ``predictions``,
    the line ``quarantine``, and as ``report`` the test error beside that of the mean alone.
    """
    _, train, test = _split(spark, tables_dir, on_bad)
    mean = train.agg(F.avg("stars")).first()[0]
    asked = test.join(train.select(I).distinct(), I, "left_anti")
    features = checkpoint(business_features(read_table(spark, tables_dir, "businesses")))
    pairs = asked.select(U, I).distinct().join(features, I, "left")
    pairs = pairs.withColumn("features", F.coalesce("features", F.array().cast("array<string>")))
    if mean is None:
        pairs = pairs.withColumn("weight_sum", F.lit(None).cast("double"))
    else:
        pairs = fit_feature_weights(train, features, mean).transform(pairs)
    prediction = F.lit(mean).cast("double") + F.col("weight_sum")
    result = checkpoint(pairs.select(U, I, F.size("features").cast("bigint").alias("n_features"), prediction.alias("prediction")))
    base = (out_dir or run_dir(spark, "new_business_predictions_job")).rstrip("/")
    outputs.write_predictions(result, f"{base}/predictions")
    outputs.write_table(rl.rating_line_quarantine(_lines(spark, tables_dir)), f"{base}/quarantine")
    errors = {"rmse": F.col("prediction"), "mean_rmse": F.lit(mean).cast("double")}
    report = asked.join(result, [U, I]).agg(
        F.count(F.lit(1)).alias("n_test"), *[F.sqrt(F.avg((F.col("stars") - p) ** 2)).alias(n) for n, p in errors.items()]
    )
    outputs.write_table(report, f"{base}/report")
    return result
