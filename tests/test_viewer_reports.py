"""Reports on viewers, rating features and active phones against plain SQL and exact counts."""

import pytest
from pyspark.sql import functions as F

from strata.plans import active_phones, rating_history, viewer_reports
from strata.session import read_table
from tests.helpers import assert_same_rows, data_dir, duckdb_rows, spark_rows

CASES = {
    "features": (rating_history.run_rating_features, rating_history.RATING_FEATURES_SQL),
    "report": (viewer_reports.run_rating_report, viewer_reports.RATING_REPORT_SQL),
    "retention": (viewer_reports.run_viewer_retention, viewer_reports.VIEWER_RETENTION_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    run, sql = CASES[name]
    assert_same_rows(spark_rows(run(spark, data_dir(folder))), duckdb_rows(data_dir(folder), sql))


def test_times_of_any_length_are_put_in_order(spark):
    """The rows are made up: times with leading zeros, and some beyond any calendar."""
    times = ["5", "05", "99999", "100000", "0100001", "9" * 20, "1" + "0" * 25, "", "-1", "7x", None]
    rows = [("u", "m", 1 + i % 5, t) for i, t in enumerate(times)] + [("u", "m", None, "6")]
    table = spark.createDataFrame(rows, "userid string, movieid string, rate tinyint, times string")
    got = rating_history.rating_features(table).collect()
    used = [(int(t), r) for *_, r, t in rows if r and t and t.isdigit()]
    assert len(got) == len(used) == 7
    for r in got:
        before = [rate for t, rate in used if t < int(r.times)]
        assert r.movie_total == r.viewer_total == len(before)
        assert r.movie_avg == r.viewer_avg == (sum(before) / len(before) if before else None)


def test_more_ratings_take_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(rating_history, "TASK_ROWS", 100, raising=False)
    table = spark.range(5000).selectExpr("cast(id % 500 AS string) userid", "cast(id % 70 AS string) movieid",
                                         "cast(id % 5 AS tinyint) rate", "cast(1600000000 + id * 7919 AS string) times")
    tasks = rating_history.rating_features(table).withColumn("task", F.spark_partition_id())
    sizes = [r.n for r in tasks.groupBy("task").agg(F.count("viewer_total").alias("n"), F.max("movie_avg")).collect()]
    assert sum(sizes) == 5000 and max(sizes) < 250


def test_frequent_movies_and_viewers_get_the_same_features(spark, monkeypatch):
    """The rows are made up: a movie and a viewer with many ratings, some without either, and each row twice."""
    monkeypatch.setattr(rating_history, "TASK_ROWS", 400)
    rows = [(None if i % 11 == 0 else "u" if i % 3 else f"u{i % 50}", None if i % 7 == 0 else "m" if i % 2 else f"m{i % 40}",
             1 + i % 5, ("0" if i % 4 else "") + str(i * i % 97 * 31_000)) for i in range(600)] * 2
    table = spark.createDataFrame(rows, "userid string, movieid string, rate tinyint, times string")
    want = []
    for u, m, rate, times in rows:
        earlier = [r for r in rows if int(r[3]) < int(times)]
        of_movie, of_viewer = [r[2] for r in earlier if r[1] == m], [r[2] for r in earlier if r[0] == u]
        if u and m:
            want.append((u, m, rate, times, *(x for s in (of_movie, of_viewer) for x in (len(s), sum(s) / len(s) if s else None))))
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in rating_history.rating_features(table).collect())


def test_ratings_are_dealt_out_once_for_movies_and_once_for_viewers(spark, capsys):
    table = spark.createDataFrame([("u", "m", 3, "5")], "userid string, movieid string, rate tinyint, times string")
    rating_history.rating_features(table).explain()
    assert capsys.readouterr().out.count("REPARTITION_BY_NUM") == 2


def active_exactly(records, spans):
    days = {}
    for r in records:
        days.setdefault(r.day, set()).add(r.phone)
    return {(day, n): len(set().union(*[p for d, p in days.items() if 0 <= (day - d).days < n])) for day in days for n in spans}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_active_phones_stay_within_their_error(spark, tmp_path, folder):
    lines, table = read_table(spark, data_dir(folder), "traffic_lines"), str(tmp_path / "phones")
    part = F.pmod(F.xxhash64("line_no"), F.lit(3))
    for load in (part == 0, part <= 1, part >= 1, F.lit(False)):  # late lines, repeats, nothing new
        active_phones.add_log_lines(lines.where(load), table)
    want = active_exactly(active_phones.dated_records(lines).select("day", "phone").distinct().collect(), (1, 2, 7, 30))
    got = {(r.day, r.days): r.est_phones for r in active_phones.active_phones(spark, table, (1, 2, 7, 30)).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= max(1, 0.05 * n) for k, n in want.items())
    assert active_phones.summaries(spark, table).agg(F.max(F.length("phones"))).first()[0] < 40_000
