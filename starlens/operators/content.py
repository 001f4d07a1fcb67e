"""Ratings explained by what a business is: one weight per category and city."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.business import business_categories, normalize_locations

I = "business_id"
MAX_FEATURES = (1 << 31) - 1  # Spark's largest vocabulary: no feature is left out


def business_features(businesses: DataFrame) -> DataFrame:
    """``business_id, features``: the categories and the city of each business that has any, told apart by a prefix."""
    categories = business_categories(businesses).select(I, F.concat(F.lit("category:"), "category").alias("feature"))
    cities = normalize_locations(businesses).where("city_key != ''").select(I, F.concat(F.lit("city:"), "city_key").alias("feature"))
    return categories.unionByName(cities).groupBy(I).agg(F.collect_set("feature").alias("features"))


def fit_feature_weights(train: DataFrame, features: DataFrame, mean: float, reg: float = 10.0) -> PipelineModel:
    """The weights with the least squared error over the rows of ``train`` plus ``reg`` times their squares.

    The model adds ``weight_sum`` to rows with ``features``; unknown features weigh 0.
    Rows of a business differ only in their stars, so its mean stands for them, weighted by their
    number. The penalty enters as one row per feature that asks for a weight of 0, which
    makes this an ordinary least squares problem with a single solution.
    """
    rated = train.groupBy(I).agg(F.avg(F.col("stars") - F.lit(mean)).alias("label"), F.count(F.lit(1)).cast("double").alias("rows"))
    rated = rated.join(features, I).select("features", "label", "rows")
    # A feature that no business has keeps the vocabulary from being empty.
    nothing = train.sparkSession.range(1).select(F.lit("none").alias("feature"))
    names = rated.select(F.explode("features").alias("feature")).distinct().unionByName(nothing)
    pull = names.select(F.array("feature").alias("features"), F.lit(0.0).alias("label"), F.lit(reg).alias("rows"))
    rows = rated.unionByName(pull).persist()
    try:
        vocabulary = CountVectorizer(inputCol="features", outputCol="_vector", vocabSize=MAX_FEATURES).fit(rows)
        regression = LinearRegression(
            featuresCol="_vector", labelCol="label", weightCol="rows", predictionCol="weight_sum",
            fitIntercept=False, standardization=False, maxIter=1000, tol=1e-12,
        )
        return PipelineModel([vocabulary, regression.fit(vocabulary.transform(rows))])
    finally:
        rows.unpersist()
