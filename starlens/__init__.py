"""starlens: rating prediction by collaborative filtering on Spark DataFrames.

The library turns raw rating files and a local-business review dump into
typed rating tables, predicts held-out ratings with item-based (and
user-based) neighbourhood models or ALS matrix factorisation, and scores the
predictions. Every step is a function from DataFrames to DataFrames, so
Catalyst plans the whole job and the work runs on the executors.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
