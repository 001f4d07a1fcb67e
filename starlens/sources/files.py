"""Readers for the raw files: rating CSV folders and the review JSON dump.

``read_rating_files`` turns a folder with ``train/`` and ``test/`` CSV files
into the ``file, line_no, line`` rows that :mod:`starlens.sources.rating_lines`
parses. Large files are split across tasks; a line's number in its file is
recovered without reading any file in one task: each row knows its file, the
start offset of the split it came from and its position inside that split,
and a small table of line counts per split (one row per split) turns that
into the number of lines before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.session import latest_version
from starlens.sources.tables import REVIEWS_SCHEMA

_LOW_BITS = (1 << 33) - 1


def read_rating_files(spark: SparkSession, root: str, folders: tuple[str, ...] = ("train", "test")) -> DataFrame:
    """``file, line_no, line`` for every line of the CSV files under ``root/<folder>/``.

    ``file`` is the path below ``root`` (such as ``train/part-1.csv``) and
    ``line_no`` counts from 1 within each file.
    """
    base = root.rstrip("/")
    # A folder of committed versions counts as its last one.
    paths = [latest_version(spark, f"{base}/{f}") or f"{base}/{f}" for f in folders]
    numbered = numbered_lines(spark, paths)
    # The file name below the root: the path after "<root>/".
    rel = F.regexp_extract(F.col("_path"), r"/((?:" + "|".join(folders) + r")/.*)$", 1)
    return numbered.select(rel.alias("file"), "line_no", "line")


def read_folder_lines(spark: SparkSession, folder: str, side: str) -> DataFrame:
    """``file, line_no, line`` of all files in ``folder``; ``file`` is ``<side>/<file name>``."""
    numbered = numbered_lines(spark, [latest_version(spark, folder) or folder])
    name = F.regexp_extract("_path", "[^/]*$", 0)
    return numbered.select(F.concat(F.lit(f"{side}/"), name).alias("file"), "line_no", "line")


def numbered_lines(spark: SparkSession, paths: list[str], across_files: bool = False) -> DataFrame:
    """``_path, line_no, line`` of text files; lines count from 1 per file, or on through files in name order."""
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .text(paths)
        .select(
            F.col("value").alias("line"),
            F.input_file_name().alias("_path"),
            F.input_file_block_start().alias("_block"),
            F.monotonically_increasing_id().alias("_mono"),
        )
    )
    # Rows of one split are contiguous within one task, so their position
    # in the split is their distance from the split's first row.
    part = F.shiftright(F.col("_mono"), 33)
    local = F.col("_mono").bitwiseAND(F.lit(_LOW_BITS))
    rows = raw.withColumn("_part", part).withColumn("_local", local)
    blocks = rows.groupBy("_path", "_block", "_part").agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    # One row per split, whatever the number of lines.
    before = Window.orderBy("_path", "_block") if across_files else Window.partitionBy("_path").orderBy("_block")
    offsets = blocks.select(
        "_path", "_block", "_part", "_first",
        (F.sum("_n").over(before) - F.col("_n")).alias("_before"),
    )
    numbered = rows.join(offsets, ["_path", "_block", "_part"])
    line_no = F.col("_before") + F.col("_local") - F.col("_first") + 1
    return numbered.select("_path", line_no.cast("bigint").alias("line_no"), "line")


def read_reviews_json(spark: SparkSession, path: str) -> DataFrame:
    """The review dump (JSON Lines) with the fixed review schema."""
    return spark.read.schema(REVIEWS_SCHEMA).json(path)
