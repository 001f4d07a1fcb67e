"""Parse the raw lines of the train and test rating CSV files.

Each input row is one line of a rating file (``file``, ``line_no``, ``line``).
A line is split at commas with double-quote handling and its fields are
trimmed. Blank lines and header lines are skipped; every other line is either
a valid rating or a bad line with a reason. Train files live under ``train/``
and test files under ``test/``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.columns import raw_csv_fields, strip_ws, unquote_field
from starlens.sources.tables import read_table

HEADER = ("user_id", "business_id", "stars")
# A finite decimal number such as 4, 4.0, -1 or .5 (no exponent, no NaN).
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

BAD_REASONS = ("field_count", "empty_id", "bad_stars")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind`` (blank, header, valid or a bad reason) and the parsed fields."""
    line = F.coalesce(F.col("line"), F.lit(""))
    raw = F.col("_raw")
    # Only the first three fields are needed, so they are unquoted one by one
    # instead of mapping a lambda over the array (which would leave generated
    # code). They are produced by a one-row ``inline``: a filter on ``kind``
    # cannot be pushed below it, so each line is split and trimmed once rather
    # than once per condition that reads a field.
    fields = F.struct(
        F.size(raw).alias("_n"),
        *[unquote_field(F.get(raw, i)).alias(f"_f{i}") for i in range(3)],
        (strip_ws(line) == "").alias("_blank"),
    )
    split = lines.withColumn("_raw", raw_csv_fields(line)).select(
        *lines.columns, F.inline(F.array(fields))
    )
    n, f0, f1, f2 = (F.col(c) for c in ("_n", "_f0", "_f1", "_f2"))
    header = (n == 3) & (f0 == HEADER[0]) & (f1 == HEADER[1]) & (f2 == HEADER[2])
    kind: Column = (
        F.when(F.col("_blank"), "blank")
        .when(header, "header")
        .when(n != 3, "field_count")
        .when((f0 == "") | (f1 == ""), "empty_id")
        .when(~f2.rlike(_DECIMAL) | (F.abs(f2.try_cast("double")) == float("inf")), "bad_stars")
        .otherwise("valid")
    )
    valid = F.col("kind") == "valid"
    return (
        split.withColumn("kind", kind)
        .withColumn("user_id", F.when(valid, f0))
        .withColumn("business_id", F.when(valid, f1))
        .withColumn("stars", F.when(valid, f2.cast("double")))
        .withColumn(
            "set", F.when(F.col("file").startswith("train/"), "train").otherwise("test")
        )
        .drop("_n", "_f0", "_f1", "_f2", "_blank")
    )


def parse_rating_lines(lines: DataFrame, on_bad: str = "fail") -> DataFrame:
    """Typed ratings from rating-file lines.

    Returns ``file, line_no, user_id, business_id, stars, set`` for every valid
    line, repeats kept. With ``on_bad="fail"`` the job raises as soon as a task
    meets a bad line; with ``on_bad="drop"`` bad lines are left out (see
    :func:`rating_line_quarantine` for where they go).
    """
    if on_bad not in ("fail", "drop"):
        raise ValueError("on_bad must be 'fail' or 'drop'")
    c = classify_lines(lines)
    bad = F.col("kind").isin(*BAD_REASONS)
    if on_bad == "fail":
        keep = F.when(
            bad,
            F.raise_error(
                F.concat(
                    F.lit("bad rating line "),
                    F.col("file"),
                    F.lit(":"),
                    F.col("line_no").cast("string"),
                    F.lit(" ("),
                    F.col("kind"),
                    F.lit(")"),
                )
            ).cast("boolean"),
        ).otherwise(F.col("kind") == "valid")
    else:
        keep = F.col("kind") == "valid"
    return c.where(keep).select("file", "line_no", "user_id", "business_id", "stars", "set")


def rating_line_quarantine(lines: DataFrame) -> DataFrame:
    """Bad lines with the reason each was rejected: ``file, line_no, line, reason``."""
    c = classify_lines(lines)
    return c.where(F.col("kind").isin(*BAD_REASONS)).select(
        "file", "line_no", "line", F.col("kind").alias("reason")
    )


def rating_file_summary(lines: DataFrame) -> DataFrame:
    """Per-file validation counts: lines, headers, blanks, valid and bad by reason."""
    c = classify_lines(lines)

    def n(cond: Column) -> Column:
        return F.count_if(cond).cast("bigint")

    k = F.col("kind")
    return c.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        n(k == "header").alias("n_header"),
        n(k == "blank").alias("n_blank"),
        n(k == "valid").alias("n_valid"),
        n(k.isin(*BAD_REASONS)).alias("n_bad"),
        n(k == "field_count").alias("n_bad_field_count"),
        n(k == "empty_id").alias("n_bad_empty_id"),
        n(k == "bad_stars").alias("n_bad_stars"),
    )


def train_rows(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("set") == "train")


def test_rows(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("set") == "test")


def load_ratings(spark: SparkSession, tables_dir: str, on_bad: str = "drop") -> DataFrame:
    """Valid ratings of the ``rating_lines`` table under ``tables_dir``."""
    return parse_rating_lines(read_table(spark, tables_dir, "rating_lines"), on_bad=on_bad)
