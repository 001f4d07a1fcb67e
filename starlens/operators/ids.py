"""Dense integer IDs for string keys, without a single-partition window.

Keys are ordered by an order struct, range-partitioned on it and sorted
within each partition. Within a partition, ``monotonically_increasing_id``
then runs in sort order, and adding the row counts of the earlier partitions
(one small row per partition) gives a gap-free global rank from 1. The
numbered table is checkpointed so every later use sees the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.session import checkpoint

_LOW_BITS = (1 << 33) - 1


def dense_rank_by(df: DataFrame, order: list[Column], name: str = "idx", partitions: int | None = None) -> DataFrame:
    """Adds ``name`` = 1-based rank of each row under ``order`` (which must be unique)."""
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranked = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    ranked = checkpoint(ranked)
    part = F.shiftright(F.col("_mono"), 33)
    local = F.col("_mono").bitwiseAND(F.lit(_LOW_BITS))
    sizes = ranked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running count is tiny, whatever the data size.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    return (
        ranked.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + 1).cast("int"))
        .drop("_mono", "_part", "_offset")
    )


def first_seen_index(
    rows: DataFrame,
    key: str,
    order_cols: list[str],
    group_col: str | None = None,
) -> DataFrame:
    """``key, idx``: keys numbered 1, 2, ... by their first row under ``order_cols``.

    ``group_col`` (smaller first) puts whole groups before others: with 0 for
    train rows and 1 for test rows, keys seen in train come first.
    """
    fields = ([group_col] if group_col else []) + order_cols
    firsts = rows.groupBy(key).agg(F.min(F.struct(*fields)).alias("_first"))
    order = [F.col(f"_first.{c}") for c in fields] + [F.col(key)]
    return dense_rank_by(firsts, order).select(key, "idx")


def build_id_index(ratings: DataFrame) -> DataFrame:
    """``kind, key, idx`` for users and businesses of valid ratings.

    Rows are ordered by file then line number; keys found in train rows are
    numbered first, by their first train row, then test-only keys by their
    first test row. Users and businesses are numbered separately.
    """
    r = ratings.withColumn("_grp", F.when(F.col("set") == "train", 0).otherwise(1))
    out = []
    for kind, col in (("user", "user_id"), ("business", "business_id")):
        idx = first_seen_index(r.select(col, "_grp", "file", "line_no"), col, ["file", "line_no"], "_grp")
        out.append(idx.select(F.lit(kind).alias("kind"), F.col(col).alias("key"), "idx"))
    return out[0].unionByName(out[1])


def encode_ids(df: DataFrame, index: DataFrame, cols: dict[str, tuple[str, str]]) -> DataFrame:
    """Replace string ID columns by dense IDs.

    ``cols`` maps a column to ``(kind, new_name)``; rows whose key is missing
    from the index are dropped (inner join).
    """
    out = df
    for col, (kind, new) in cols.items():
        m = index.where(F.col("kind") == kind).select(F.col("key").alias(col), F.col("idx").alias(new))
        out = out.join(m, col).drop(col)
    return out


def decode_ids(df: DataFrame, index: DataFrame, cols: dict[str, tuple[str, str]]) -> DataFrame:
    """Inverse of :func:`encode_ids`: ``cols`` maps a dense column to ``(kind, name)``."""
    out = df
    for col, (kind, new) in cols.items():
        m = index.where(F.col("kind") == kind).select(F.col("idx").alias(col), F.col("key").alias(new))
        out = out.join(m, col).drop(col)
    return out
