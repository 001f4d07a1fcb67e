"""Check-in token parsing on built strings with odd tokens."""

import datetime as dt

from starlens.operators.business import explode_checkins
from starlens.sources.tables import SCHEMAS


def test_only_valid_times_survive(spark):
    # Made-up packed check-in strings for the test.
    rows = [
        ("b1", "2020-01-02 03:04:05, 2020-01-02 03:04:05,,  2019-12-31 23:59:59 "),
        ("b2", "2020-02-30 10:00:00,2020-01-01 10:00:60,2020-1-01 10:00:00,garbage,2020-03-01 24:00:00"),
        ("b3", ""),
    ]
    got = sorted((r.business_id, r.checkin_time) for r in explode_checkins(
        spark.createDataFrame(rows, SCHEMAS["checkins"])
    ).collect())
    assert got == [
        ("b1", dt.datetime(2019, 12, 31, 23, 59, 59)),
        ("b1", dt.datetime(2020, 1, 2, 3, 4, 5)),
        ("b1", dt.datetime(2020, 1, 2, 3, 4, 5)),
    ]
