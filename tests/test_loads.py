"""Tables that are loaded from text files or in several deliveries. All rows are made up for the test."""

import itertools

import pytest

from strata import streaming
from strata.plans import daily_traffic, similar, star
from strata.sources import delimited, tables
from tests.helpers import assert_same_rows, data_dir, duckdb_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_similar_movies_match_sql(spark, folder):
    root = data_dir(folder)
    assert_same_rows(spark_rows(similar.run_similar_movies(spark, root)),
                     duckdb_rows(root, similar.SIMILAR_MOVIES_SQL))


def test_external_table_reads_lines_exactly_and_keeps_its_files(spark, tmp_path):
    file = tmp_path / "feed.dat"
    file.write_bytes("1::2::5::9\r\n\ufeff3::4::x::\n  \n\n\"5\"::é::+4::1::extra".encode())
    before = file.read_bytes()
    tables.create_external(spark, "feed_files", delimited.RATING_SCHEMA, str(tmp_path), comment="it's new",
                           column_comments={"rate": "1 to 5"})
    assert {tuple(r) for r in spark.table("feed_files").collect()} == {
        ("1", "2", 5, "9"), ("3", "4", None, None), ("  ", None, None, None), ('"5"', "é", 4, "1")}
    assert {c.name: c.description for c in spark.catalog.listColumns("feed_files")}["rate"] == "1 to 5"
    assert spark.catalog.getTable("feed_files").description == "it's new"
    tables.drop_external(spark, "feed_files")
    assert not spark.catalog.tableExists("feed_files") and file.read_bytes() == before


def test_star_files_may_differ_in_encoding(spark, tmp_path):
    row = "7::Amélie (2001)::Comedy"
    for encoding in ("ISO-8859-1", "UTF-8"):
        (tmp_path / encoding).write_bytes(f"{row}\n".encode(encoding))
    (tmp_path / "users").write_text("1::F::25::4::12345-6789\n2::M\n")
    spark.sql(f"CREATE DATABASE star_test LOCATION '{tmp_path}/tables'")
    star.declare_star(spark, "star_test")
    star.load_star(spark, "star_test", [("t_movie", str(tmp_path / e), e) for e in ("ISO-8859-1", "UTF-8")]
                   + [("t_user", str(tmp_path / "users"), "UTF-8")])
    assert [tuple(r) for r in spark.table("star_test.t_movie").collect()] == [tuple(row.split("::"))] * 2
    rows = star.star_rows(spark, "star_test").where("table_name = 't_user'").select("userid", "zipcode").collect()
    assert {tuple(r) for r in rows} == {("1", "12345-67"), ("2", None)}


def test_daily_traffic_is_the_same_in_any_order_of_loads(spark, tmp_path):
    day = 86_400_000
    values = [f" {day + 5} \tA\tx\t1\t2\t200", f"{2 * day}\tA\tx\t3\t4\t200", f"{day}\tB\tx\t5\t6\t200",
              "x\tB\tx\t5\t6\t200", f"{10 ** 24}\tB\tx\t5\t6\t200", "cut"]
    lines = [("f", i, v) for i, v in enumerate(values)]
    schema = "log_file string, line_no int, value string"
    results = set()
    for n, loads in enumerate(([lines], [lines[1:3], lines, lines], [lines[3:], [], lines[:2] * 2, lines[::-1]])):
        for rows in loads:
            table = daily_traffic.add_traffic(spark.createDataFrame(rows, schema), str(tmp_path / f"t{n}"))
        results.add(tuple(sorted((str(r.day), *r[1:]) for r in table.collect())))
    assert results == {(("1970-01-02", "A", 1, 1, 2), ("1970-01-02", "B", 1, 5, 6), ("1970-01-03", "A", 1, 3, 4))}


def test_compacted_stream_counts_nothing_twice(spark, tmp_path):
    arrivals, partials, state = (str(tmp_path / n) for n in ("in", "partials", "state"))
    counts = []
    for day in itertools.islice(itertools.count(1), 5):
        spark.createDataFrame([("x y",), ("x",)], "body string").write.mode("append").parquet(arrivals)
        stream = spark.readStream.schema("body string").parquet(arrivals)
        streaming.word_count_stream(stream, partials, state).awaitTermination()
        if day in (2, 4):
            streaming.compact(spark, partials, "word")
        counts.append({r.word: r.total for r in streaming.running_word_counts(spark, partials).collect()})
    assert counts == [{"x": 2 * n, "y": n} for n in range(1, 6)]
