"""Small hand-computed inputs shared by the tests (all made up for the tests)."""

from pyspark.sql import types as T

RATING_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
    ]
)

# Hand-computed item-CF case: five items A-E rated by users u1-u10.
F2_TRAIN = [
    ("u1", "A", 5.0), ("u2", "A", 3.0), ("u3", "A", 5.0), ("u4", "A", 3.0),
    ("u1", "B", 4.0), ("u2", "B", 2.0), ("u5", "B", 4.0), ("u6", "B", 2.0),
    ("u3", "C", 5.0), ("u5", "C", 1.0), ("u7", "C", 5.0), ("u8", "C", 1.0),
    ("u4", "D", 5.0), ("u7", "D", 5.0),
    ("u6", "E", 1.0), ("u8", "E", 3.0), ("u9", "E", 1.0), ("u10", "E", 3.0),
]
F2_TEST = [
    ("u1", "C", 5.0), ("u1", "Z", 3.0), ("u3", "B", 4.0), ("u5", "A", 5.0),
    ("u7", "A", 5.0), ("u8", "D", 1.0), ("u9", "B", 1.0), ("u99", "A", 3.0),
]
# Expected (prediction, source) per strategy.
F2_TRIANGULAR = {
    ("u1", "C"): (2.0, "neighbors"), ("u1", "Z"): (58 / 18, "global_mean"),
    ("u3", "B"): (3.4, "neighbors"), ("u5", "A"): (5.0, "neighbors"),
    ("u7", "A"): (4.0, "item_mean"), ("u8", "D"): (5.0, "zero_weight"),
    ("u9", "B"): (3.0, "item_mean"), ("u99", "A"): (4.0, "item_mean"),
}
F2_SYMMETRIC = {
    ("u1", "C"): (4.0, "neighbors"), ("u1", "Z"): (58 / 18, "global_mean"),
    ("u3", "B"): (4.0, "neighbors"), ("u5", "A"): (4.0, "neighbors"),
    ("u7", "A"): (6.0, "neighbors"), ("u8", "D"): (5.0, "zero_weight"),
    ("u9", "B"): (2.0, "neighbors"), ("u99", "A"): (4.0, "item_mean"),
}


def frame(spark, rows):
    return spark.createDataFrame(rows, RATING_SCHEMA)


def plan_metric(df, name):
    """The values of a metric, such as ``numOutputRows``, of every step of the executed plan of ``df``."""
    df.collect()
    found, steps = [], [df._jdf.queryExecution().executedPlan()]
    while steps:
        step = steps.pop()
        if step.nodeName() == "AdaptiveSparkPlan":
            steps.append(step.executedPlan())
        elif step.nodeName().endswith("QueryStage"):
            steps.append(step.plan())
        if step.metrics().contains(name):
            found.append(step.metrics().apply(name).value())
        children = step.children()
        steps += [children.apply(i) for i in range(children.size())]
    return found
