"""Raw-file readers: line numbers of split CSV files and the JSON dump."""

import json
import os
import tempfile

from starlens.sources.files import read_rating_files, read_reviews_json


def test_line_numbers_survive_file_splits(spark):
    root = tempfile.mkdtemp(prefix="rating-files-")
    os.makedirs(f"{root}/train")
    os.makedirs(f"{root}/test")
    # Made-up rating lines for the test.
    train = ["user_id,business_id,stars"] + [f"u{i},b{i % 7},{1 + i % 5}" for i in range(3000)]
    test = ["user_id,business_id,stars", "", "u1,b1,3"]
    with open(f"{root}/train/part-1.csv", "w") as fh:
        fh.write("\n".join(train) + "\n")
    with open(f"{root}/test/part-1.csv", "w") as fh:
        fh.write("\n".join(test) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_rating_files(spark, root)
        assert df.rdd.getNumPartitions() > 1
        got = {(r.file, r.line_no): r.line for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {("train/part-1.csv", i + 1): line for i, line in enumerate(train)}
    want |= {("test/part-1.csv", i + 1): line for i, line in enumerate(test)}
    assert got == want


def test_review_json_dump(spark):
    folder = tempfile.mkdtemp(prefix="review-json-")
    # A made-up review for the test.
    row = {"review_id": "r1", "user_id": "u1", "business_id": "b1", "stars": 4.0, "useful": 1,
           "funny": 0, "cool": 0, "text": "fine", "date": "2016-03-09 10:20:30"}
    with open(f"{folder}/reviews.json", "w") as fh:
        fh.write(json.dumps(row) + "\n")
    r = read_reviews_json(spark, folder).collect()[0]
    assert (r.review_id, r.stars, str(r.date)) == ("r1", 4.0, "2016-03-09 10:20:30")
