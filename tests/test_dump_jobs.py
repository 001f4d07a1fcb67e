"""Jobs from the raw review dump and from rating folders. All reviews and ratings are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from starlens.plans import dump_jobs, outputs, review_jobs
from starlens.session import latest_version
from starlens.sources.tables import REVIEWS_SCHEMA
from tests.fixtures import F2_TEST, F2_TRAIN

REVIEW = {"review_id": "r1", "user_id": "u1", "business_id": "b1", "stars": 4, "text": "ok", "date": "2016-03-09 10:20:30"}
LINES = "file string, line_no long, line string"


def without(name):
    return {key: value for key, value in REVIEW.items() if key != name}


READABLE = [
    json.dumps(REVIEW),
    json.dumps(REVIEW | {"stars": 4.5, "unknown": [1, {"a": 2}]}, indent=None),
    "  " + json.dumps(REVIEW | {"user_id": None, "text": 'a "quoted" é'}) + " ",
    json.dumps(without("stars")),
    json.dumps(without("business_id")),
]
UNREADABLE = [
    json.dumps(REVIEW)[:-5],
    json.dumps(REVIEW) + " more",
    json.dumps(REVIEW) + "," + json.dumps(REVIEW),
    json.dumps(REVIEW) + "]",
    json.dumps([REVIEW]),
    "5",
    json.dumps(without("review_id")),
    json.dumps(without("date")),
    json.dumps(REVIEW | {"review_id": 7}),
    json.dumps(REVIEW | {"user_id": 7}),
    json.dumps(REVIEW | {"stars": "five"}),
    json.dumps(REVIEW | {"stars": "5"}),
    json.dumps(REVIEW | {"date": "unknown"}),
    json.dumps(REVIEW | {"date": "2016-02-30 10:20:30"}),
    json.dumps(REVIEW | {"date": "2016-03-09"}),
]


def test_dump_gives_the_rows_of_the_table_job(spark, tmp_path, data_dir):
    reviews = spark.read.schema(REVIEWS_SCHEMA).parquet(f"{data_dir}/sf0.001/reviews.parquet")
    text = F.date_format("date", "yyyy-MM-dd HH:mm:ss")
    # The test's own dump: dates to the second and no values that JSON lacks.
    reviews = reviews.withColumn("date", F.date_trunc("second", "date")).where("stars is null or not isnan(stars)")
    lines = reviews.select(
        F.lit("review/a.json").alias("file"), F.monotonically_increasing_id().alias("line_no"),
        F.to_json(F.struct(*[c for c in reviews.columns if c != "date"], text.alias("date"))).alias("line"),
    )
    broken = spark.createDataFrame([("review/b.json", 1, '{"review_id": "cut')], LINES)
    lines.unionByName(broken).write.parquet(f"{tmp_path}/review_dump_lines.parquet")
    reviews.write.parquet(f"{tmp_path}/reviews.parquet")

    got = dump_jobs.ingest_review_json_dump(spark, str(tmp_path), f"{tmp_path}/out")
    want = review_jobs.clean_reviews_job(spark, str(tmp_path), f"{tmp_path}/table")
    assert got.count() > 100 and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    unreadable = outputs.read_table_version(spark, f"{tmp_path}/out/unreadable").collect()
    assert [(r.file, r.line_no) for r in unreadable] == [("review/b.json", 1)]


def test_ids_pass_through_rating_files(spark, tmp_path):
    ids = ['a"b', '"', "c,d", "e\nf", "g\r\nh", "\\", 'i\\"', "é 中", "#k", "user_id", "\x01l"]
    rows = spark.createDataFrame([(f"r{i}-{j}", u, b, 4.0) for i, u in enumerate(ids) for j, b in enumerate(ids)],
                                 "review_id string, user_id string, business_id string, stars double")
    review_jobs.write_rating_files(rows, str(tmp_path))
    read = dump_jobs._written_ratings(spark, str(tmp_path))
    assert sorted((r.user_id, r.business_id) for r in read.collect()) == sorted((u, b) for u in ids for b in ids)


def write_folder(folder, ratings, files):
    folder.mkdir()
    for n in range(files):
        lines = ["user_id,business_id,stars", *[",".join(map(str, r)) for r in ratings[n::files]]]
        (folder / f"{n}.csv").write_text("\n".join(lines) + "\n")


def test_rating_folders(spark, tmp_path):
    results = []
    for files in (1, 3):  # the number of files doesn't matter
        train, test = tmp_path / f"in{files}", tmp_path / f"ask{files}"
        write_folder(train, F2_TRAIN, files)
        write_folder(test, F2_TEST, files)
        found = dump_jobs.predict_rating_folders(spark, str(train), str(test), f"{tmp_path}/out{files}")
        results.append(sorted(map(tuple, found.collect())))
    assert results[0] == results[1] and [r[:2] for r in results[0]] == sorted(r[:2] for r in F2_TEST)
    written = outputs.read_predictions(spark, latest_version(spark, f"{tmp_path}/out3/predictions"))
    assert [(r.user_id, r.business_id) for r in written.orderBy("line_no").collect()] == sorted(r[:2] for r in F2_TEST)

    (tmp_path / "in1" / "bad.csv").write_text("u1,A\n")
    with pytest.raises(Exception, match="bad rating line train/bad.csv:1"):
        dump_jobs.predict_rating_folders(spark, str(tmp_path / "in1"), str(tmp_path / "ask1"))
    dump_jobs.predict_rating_folders(spark, str(tmp_path / "in1"), str(tmp_path / "ask1"), f"{tmp_path}/bad", on_bad="drop")
    assert outputs.read_table_version(spark, f"{tmp_path}/bad/quarantine").count() == 1
