"""Rating-line parsing against Python's csv module on built lines."""

import csv

from starlens.sources import rating_lines as rl
from starlens.sources.tables import RATING_LINES_SCHEMA

# Made-up lines for the test, including odd ones: quotes, blanks, headers.
LINES = [
    ("train/a.csv", 1, "user_id,business_id,stars"),
    ("train/a.csv", 2, "u1,b1,4"),
    ("train/a.csv", 3, "  u2 , b2 ,\t3.5 "),
    ("train/a.csv", 4, ""),
    ("train/a.csv", 5, "   "),
    ("train/a.csv", 6, '"u,3","b ""q""",5'),
    ("train/a.csv", 7, "u4,b4"),
    ("train/a.csv", 8, "u5,,2"),
    ("train/a.csv", 9, "u6,b6,four"),
    ("train/a.csv", 10, "u7,b7,1e3"),
    ("test/b.csv", 1, "user_id,business_id,stars"),
    ("test/b.csv", 2, "u1,b2,.5"),
    ("test/b.csv", 3, "u1,b2,4,"),
    ("test/b.csv", 4, "u8,b8,-2"),
]


def _expected():
    out = {}
    for file, no, line in LINES:
        if line.strip() == "":
            continue
        fields = [f.strip() for f in next(csv.reader([line], skipinitialspace=True))]
        if fields == ["user_id", "business_id", "stars"]:
            continue
        if len(fields) != 3 or not fields[0] or not fields[1]:
            continue
        try:
            if "e" in fields[2].lower() or fields[2].lower() in ("nan", "inf", "-inf"):
                raise ValueError
            stars = float(fields[2])
        except ValueError:
            continue
        out[(file, no)] = (fields[0], fields[1], stars, file.split("/")[0])
    return out


def test_valid_lines_match_csv_reader(spark):
    lines = spark.createDataFrame(LINES, RATING_LINES_SCHEMA)
    got = {
        (r.file, r.line_no): (r.user_id, r.business_id, r.stars, r.set)
        for r in rl.parse_rating_lines(lines, on_bad="drop").collect()
    }
    assert got == _expected()


def test_quarantine_reasons(spark):
    lines = spark.createDataFrame(LINES, RATING_LINES_SCHEMA)
    got = {(r.file, r.line_no): r.reason for r in rl.rating_line_quarantine(lines).collect()}
    assert got == {
        ("train/a.csv", 7): "field_count",
        ("train/a.csv", 8): "empty_id",
        ("train/a.csv", 9): "bad_stars",
        ("train/a.csv", 10): "bad_stars",
        ("test/b.csv", 3): "field_count",
    }
