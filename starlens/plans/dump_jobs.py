"""Jobs from raw files: the review dump's JSON lines and folders of rating CSV files.

``review_dump_to_predictions_job`` is the whole way from the dump to the
predictions of both models. The other jobs are its parts, for users who start
from clean reviews or from rating files of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.plans import model_jobs, outputs, rating_jobs, review_jobs
from starlens.plans.item_cf import item_cf_parts
from starlens.session import checkpoint, latest_version, run_dir
from starlens.sources import rating_lines as rl
from starlens.sources.files import read_folder_lines
from starlens.sources.review_lines import classify_review_lines
from starlens.sources.tables import read_table

U, I = "user_id", "business_id"


def ingest_review_json_dump(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean reviews from the dump's lines (the ``review_dump_lines`` table).

    Under ``out_dir``, by default a new folder of the run, it writes the
    unreadable lines (``unreadable``), the invalid reviews with their reason
    (``quarantine``) and the clean table (``clean``), which it returns.
    """
    base = (out_dir or run_dir(spark, "ingest_review_json_dump")).rstrip("/")
    parsed = classify_review_lines(read_table(spark, tables_dir, "review_dump_lines"))
    outputs.write_table(parsed.where("not readable").select("file", "line_no", "line"), f"{base}/unreadable")
    return review_jobs.write_clean_reviews(parsed.where("readable"), base)


def predict_rating_folders(
    spark: SparkSession, train_dir: str, test_dir: str, out_dir: str | None = None, on_bad: str = "fail"
) -> DataFrame:
    """The item-based job over all CSV files in a train and a test folder.

    A bad line fails the job; with ``on_bad="drop"`` bad lines go to the
    quarantine. Outputs are those of :func:`rating_jobs.item_cf_job`.
    """
    lines = read_folder_lines(spark, train_dir, "train").unionByName(read_folder_lines(spark, test_dir, "test"))
    ratings = checkpoint(rl.parse_rating_lines(lines, on_bad=on_bad))
    test = rl.test_rows(ratings)
    parts = item_cf_parts(rl.train_rows(ratings), test)
    return rating_jobs.finish_job(parts.predictions, test, lines, out_dir)


def _written_ratings(spark: SparkSession, base: str) -> DataFrame:
    """The train and test ratings that ``write_rating_files`` wrote under ``base``."""
    sides = []
    for side in ("train", "test"):
        folder = latest_version(spark, f"{base}/{side}")
        # IDs may hold line breaks, so a record may take several lines.
        rows = (
            spark.read.schema("user_id string, business_id string, stars double")
            .csv(folder, header=True, escape='"', multiLine=True)
        )
        sides.append(
            rows.select("*", F.lit(side).alias("set"), F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("line_no"))
        )
    return checkpoint(sides[0].unionByName(sides[1]))


def review_dump_to_predictions_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """From the raw review dump to the predictions of both models for every test pair.

    Ingests the dump, keeps the reviews between the most active users and
    businesses, writes train and test rating files and predicts from those.
    The outputs of each step lie in folders of their own under ``out_dir``, by
    default a new folder of the run. ``als_prediction`` is null where the user
    or the business has no train rating.
    """
    base = (out_dir or run_dir(spark, "review_dump_to_predictions")).rstrip("/")
    clean = ingest_review_json_dump(spark, tables_dir, f"{base}/reviews")
    review_jobs.write_rating_files(review_jobs.active_subset(clean), f"{base}/ratings")
    ratings = _written_ratings(spark, f"{base}/ratings")
    test = rl.test_rows(ratings)
    parts = item_cf_parts(rl.train_rows(ratings), test)
    item_cf = rating_jobs.finish_job(parts.predictions, test, None, f"{base}/item_cf")
    factors = model_jobs.finish_als_job(model_jobs.predict_by_factors(ratings), test, None, f"{base}/als")
    return item_cf.withColumnRenamed("prediction", "item_cf_prediction").join(
        factors.withColumnRenamed("prediction", "als_prediction"), [U, I], "left"
    ).select(U, I, "item_cf_prediction", "source", "als_prediction")
