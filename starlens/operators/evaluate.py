"""Scoring predictions against held-out ratings.

Every test row is scored once against the prediction of its user-item pair,
so a pair repeated m times in the test file contributes m errors, not m².
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.columns import round9

BUCKET_LABELS = (">=0 and <1", ">=1 and <2", ">=2 and <3", ">=3 and <4", ">=4")


def prediction_errors(
    test: DataFrame,
    predictions: DataFrame,
    user: str = "user_id",
    item: str = "business_id",
) -> DataFrame:
    """Test rows with a prediction: adds ``prediction, error, abs_error``."""
    p = predictions.select(user, item, "prediction")
    return (
        test.join(p, [user, item])
        .withColumn("error", F.col("stars") - F.col("prediction"))
        .withColumn("abs_error", F.abs(F.col("error")))
    )


def _bucket(abs_error) -> F.Column:
    return F.least(F.floor(round9(abs_error)), F.lit(4)).cast("int")


def rmse(errors: DataFrame) -> DataFrame:
    """One row: ``n_scored, mse, rmse`` (mse and rmse null with no rows)."""
    mse = F.avg(F.col("error") * F.col("error"))
    return errors.agg(F.count(F.lit(1)).alias("n_scored"), mse.alias("mse")).withColumn(
        "rmse", F.sqrt("mse")
    )


def error_histogram(errors: DataFrame) -> DataFrame:
    """Exactly five rows ``bucket, label, n`` over |error| rounded to 9 places.

    One aggregation counts all buckets; ``stack`` turns the counts into rows,
    so empty buckets report 0 without a join.
    """
    b = _bucket(F.col("abs_error"))
    counts = errors.agg(*[F.count_if(b == i).alias(f"n{i}") for i in range(5)])
    args = ", ".join(f"{i}, '{BUCKET_LABELS[i]}', n{i}" for i in range(5))
    return counts.selectExpr(f"stack(5, {args}) as (bucket, label, n)").select(
        F.col("bucket").cast("int"), "label", F.col("n").cast("bigint")
    )


def evaluation_report(
    test: DataFrame,
    predictions: DataFrame,
    user: str = "user_id",
    item: str = "business_id",
) -> DataFrame:
    """One row: ``n_test, n_scored, mse, rmse, n_bucket_0 .. n_bucket_4``."""
    p = predictions.select(user, item, "prediction")
    err = F.col("stars") - F.col("prediction")
    b = _bucket(F.abs(err))
    scored = F.col("prediction").isNotNull()
    return (
        test.join(p, [user, item], "left")
        .agg(
            F.count(F.lit(1)).alias("n_test"),
            F.count_if(scored).alias("n_scored"),
            F.avg(F.when(scored, err * err)).alias("mse"),
            *[F.count_if(scored & (b == i)).alias(f"n_bucket_{i}") for i in range(5)],
        )
        .select(
            F.col("n_test").cast("bigint"),
            F.col("n_scored").cast("bigint"),
            "mse",
            F.sqrt("mse").alias("rmse"),
            *[F.col(f"n_bucket_{i}").cast("bigint") for i in range(5)],
        )
    )


def rmse_by(errors: DataFrame, group: str) -> DataFrame:
    """``group, n_scored, rmse`` per value of ``group``."""
    return errors.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
    )


def rmse_by_source(
    test: DataFrame, predictions: DataFrame, user: str = "user_id", item: str = "business_id"
) -> DataFrame:
    """Error broken down by how each prediction was made."""
    p = predictions.select(user, item, "prediction", "source")
    errors = test.join(p, [user, item]).withColumn("error", F.col("stars") - F.col("prediction"))
    return rmse_by(errors, "source")
