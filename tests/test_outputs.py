"""Written outputs, reruns and the mended edge cases of the rating jobs (all input is made up here)."""

import math

import pytest
from pyspark.sql import functions as F

from starlens.operators import stats
from starlens.operators.skew import salted_join
from starlens.plans import outputs, review_jobs
from starlens.session import latest_version
from starlens.sources.files import read_rating_files
from starlens.sources.rating_lines import classify_lines


def test_last_commit_wins_within_a_second(spark, tmp_path):
    for n in range(5):
        outputs.write_table(spark.range(n), f"{tmp_path}/t")
        assert outputs.read_table_version(spark, f"{tmp_path}/t").count() == n
    assert latest_version(spark, f"{tmp_path}/none") is None


def test_rating_folders_hold_one_run_after_two(spark, data_dir, tmp_path):
    for _ in range(2):
        rows = review_jobs.review_dump_to_rating_files_job(spark, f"{data_dir}/sf0.001", str(tmp_path))
    lines = read_rating_files(spark, str(tmp_path))
    assert lines.where("line not like 'user_id,%'").count() == rows.count()


def test_fields_are_trimmed_inside_quotes_and_stars_are_finite(spark):
    long = "x" * 20_000
    lines = ['" u1 ",b,4', '" ",b,4', 'u,b," 4 "', f"u,b,{'9' * 400}", f'"{long}""{long}",b,4']
    rows = spark.createDataFrame([("train/a.csv", i, x) for i, x in enumerate(lines)], "file string, line_no long, line string")
    got = {r.line_no: r for r in classify_lines(rows).collect()}
    assert [got[i].kind for i in range(5)] == ["valid", "empty_id", "valid", "bad_stars", "valid"]
    assert got[0].user_id == "u1" and got[2].stars == 4 and got[4].user_id == f'{long}"{long}'


def test_norms(spark):
    rows = [("u", "same", 3.7)] * 6 + [("u", "b", 1.0), ("v", "b", 4.0)]
    norms = dict(stats.item_norms(spark.createDataFrame(rows, "user_id string, business_id string, stars double")).collect())
    assert norms["same"] == 0 and math.isclose(norms["b"], math.sqrt(4.5))


@pytest.mark.parametrize("target_rows", [10, 10_000_000])
def test_split_join_equals_plain_join(spark, target_rows):
    a = spark.range(300).select(F.when(F.col("id") < 200, 0).otherwise(F.col("id")).alias("k"), F.col("id").alias("x"))
    b = spark.range(250).select(F.when(F.col("id") < 50, 0).otherwise(F.col("id")).alias("k"), F.col("id").alias("y"))
    got = salted_join(a, b, ["k"], F.col("x") != F.col("y"), target_rows)
    want = a.join(b, "k").where("x != y")
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
