"""Times that no calendar holds never stop a job, and dates are UTC in any session time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import numeric_equals, path_parts
from strata.plans import ratings, traffic

LONG = ["1" * n for n in (13, 14, 17, 25)]


@pytest.fixture(params=["UTC", "America/Los_Angeles"])
def zone(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_every_rating_counts_in_its_utc_month(spark, zone):
    rows = [("1", 4, t) for t in ["1704067200", "1704067199", "", *LONG]]  # 2024-01-01 and a second before
    df = spark.createDataFrame(rows, "movieid string, rate int, times string")
    got = {r.month: r.ratings for r in ratings.monthly_ratings(df).collect()}
    assert got == {dt.date(2024, 1, 1): 1, dt.date(2023, 12, 1): 1, None: 5}


def test_hours_and_sessions_skip_impossible_times(spark):
    rows = [("f", i, f"{t}\t137\tx\t1\t2\t200") for i, t in enumerate(["1704067200000", "1704069000000", *LONG[2:]])]
    df = spark.createDataFrame(rows, "log_file string, line_no int, value string")
    found = traffic.sessions(df).collect()
    assert [(r.lines, r.up) for r in found] == [(1, 1), (1, 1)]
    hours = traffic.hourly_windows(traffic.rows_where(traffic.parse_traffic(df), "good", ["fields", "phone", "up", "down"]))
    assert hours.agg(F.sum("lines")).first()[0] == 2


def test_large_float_ids_and_folders_with_newlines(spark):
    df = spark.createDataFrame([("12345678", "a\nb/c")], "id string, path string")
    row = df.select(numeric_equals("id", 12345678.0).alias("same"), path_parts("path")["parent"].alias("parent")).first()
    assert row.same and row.parent == "a\nb"
