"""Job outputs: sorted headerless prediction files, reports and quarantine tables.

Each output is written as a new committed version (see ``starlens.session``),
so a rerun replaces what readers see and a stopped run is never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.session import commit_version, latest_version, new_version_folder, write_version
from starlens.sources.files import numbered_lines


def write_predictions(
    predictions: DataFrame,
    out_dir: str,
    by: tuple[str, ...] = ("user_id", "business_id"),
) -> str:
    """Write ``user,business,prediction`` lines, no header, globally sorted by ``by``.

    ``orderBy`` range-partitions the rows, so part files read in name order
    are sorted across the whole output. Fields that contain a comma are
    quoted by the CSV writer. Returns the version folder.
    """
    cols = list(by) + ["prediction"]
    return write_version(predictions.select(*cols).orderBy(*by), out_dir, "csv", header="false", escape='"')


def read_predictions(spark: SparkSession, folder: str, by: tuple[str, ...] = ("user_id", "business_id")) -> DataFrame:
    """Read written prediction lines back with ``line_no`` from 1 in file order.

    A line's number is its place in the files, so unsorted files would show.
    """
    schema = ", ".join(f"{c} string" for c in by) + ", prediction double"
    lines = numbered_lines(spark, [folder], across_files=True)
    return lines.select("line_no", F.from_csv("line", schema, {"escape": '"'}).alias("_row")).select("line_no", "_row.*")


def write_table(df: DataFrame, out_dir: str, **options) -> str:
    """Write ``df`` as a new committed Parquet version under ``out_dir``."""
    return write_version(df, out_dir, "parquet", **options)


def read_table_version(spark: SparkSession, out_dir: str) -> DataFrame:
    folder = latest_version(spark, out_dir)
    if folder is None:
        raise FileNotFoundError(f"no committed version under {out_dir}")
    return spark.read.parquet(folder)


def write_csv(df: DataFrame, out_dir: str, header: bool = True) -> str:
    """Write ``df`` as CSV files (with a header line by default) as a new committed version."""
    whole = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    return write_version(df, out_dir, "csv", header="true" if header else "false", **whole)


def save_model(spark: SparkSession, model, out_dir: str) -> str:
    """Save a fitted Spark ML model as a new committed version under ``out_dir``."""
    folder = new_version_folder(out_dir)
    model.save(folder)
    commit_version(spark, folder)
    return folder


def load_model(spark: SparkSession, out_dir: str):
    """Load the newest committed ALS model saved by :func:`save_model`."""
    from pyspark.ml.recommendation import ALSModel

    folder = latest_version(spark, out_dir)
    if folder is None:
        raise FileNotFoundError(f"no committed model under {out_dir}")
    return ALSModel.load(folder)
