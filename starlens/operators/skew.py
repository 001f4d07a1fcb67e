"""Skew-safe equi-joins.

A join key that holds a large share of the rows (one very active user, one
very popular business) would put all of its output into one task. The join
here counts both sides' rows per key and deals the rows of a hot key on each
side into parts, so that every pair of parts gives a bounded number of output
rows. Each pair of parts is joined on its own; the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hot_key_parts(heavy: DataFrame, light: DataFrame, keys: list[str], target_rows: int) -> DataFrame:
    """``keys, _heavy_parts, _light_parts`` for keys with over ``target_rows`` output rows.

    A key's output is ``n_heavy * n_light`` rows. Parts hold at most the square
    root of ``target_rows`` rows on either side, however large the key is.
    """
    side = float(target_rows) ** 0.5
    h = heavy.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nh"))
    lt = light.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nl"))
    return (
        h.join(lt, keys)
        .where(F.col("_nh").cast("double") * F.col("_nl") > target_rows)
        .select(*keys, F.ceil(F.col("_nh") / side).alias("_heavy_parts"), F.ceil(F.col("_nl") / side).alias("_light_parts"))
    )


def salted_join(
    heavy: DataFrame,
    light: DataFrame,
    keys: list[str],
    condition: Column | None = None,
    target_rows: int = 5_000_000,
) -> DataFrame:
    """Inner join of ``heavy`` and ``light`` on ``keys`` that splits hot keys on both sides.

    ``condition`` is an extra residual predicate over the joined columns (the
    two sides must not share column names other than ``keys``). Rows of other
    keys are not copied.
    """
    hot = hot_key_parts(heavy, light, keys, target_rows)

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        # The part follows from the row's own values, which keeps retries stable.
        row_hash = F.xxhash64(*[F.col(c) for c in rows.columns])
        parts = {c: F.coalesce(F.col(c), F.lit(1)) for c in (own, other)}
        return (
            rows.join(hot, keys, "left")
            .withColumn(f"{own}_no", F.pmod(row_hash, parts[own]))
            .withColumn(f"{other}_no", F.explode(F.sequence(F.lit(0).cast("long"), parts[other] - 1)))
            .drop(own, other)
        )

    numbers = ["_heavy_parts_no", "_light_parts_no"]
    joined = dealt(heavy, "_heavy_parts", "_light_parts").join(
        dealt(light, "_light_parts", "_heavy_parts"), keys + numbers
    ).drop(*numbers)
    return joined.where(condition) if condition is not None else joined
