"""Faults found in the rating star against plain SQL, and the rows kept for repair."""

import pytest

from strata.plans import star_audit
from tests.helpers import assert_same_rows, data_dir, duckdb_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_match_sql(spark, folder):
    got = spark_rows(star_audit.run_star_audit(spark, data_dir(folder)))
    assert_same_rows(got, duckdb_rows(data_dir(folder), star_audit.STAR_FAULTS_SQL))


def test_faulty_rows_are_kept(spark, tmp_path):
    """The rows are made up: a repeated rating by an unknown viewer, a long title and an empty table."""
    movies = spark.createDataFrame([("1", "𝄞" * 32, ""), ("2", "x" * 33, "War")], "movieid string, moviename string, movietype string")
    viewers = spark.createDataFrame([], "userid string, sex string, age string, occupation string, zipcode string")
    ratings = spark.createDataFrame([("7", "1", 5, "9")] * 3 + [(None, "", None, "9")],
                                    "userid string, movieid string, rate tinyint, times string")
    output = str(tmp_path / "faults")
    counts = star_audit.audit_star(movies, viewers, ratings, output).collect()
    assert len(counts) == 6 + 1 + 10 + 1 + 7 + 2 + 1
    assert {(r.table_name, r.column_name, r.fault, r.bad) for r in counts if r.bad} == {
        ("t_movie", "movietype", "empty", 1), ("t_movie", "moviename", "long", 1),
        ("t_rating", "userid", "unknown", 3), ("t_rating", "*", "repeated", 2), ("t_rating", "userid", "empty", 1),
        ("t_rating", "movieid", "empty", 1), ("t_rating", "rate", "empty", 1)}
    assert {r.total for r in counts if r.table_name == "t_user"} == {0}
    kept = spark.read.parquet(output).where("fault = 'repeated'").collect()
    assert [(r.bad, r.row) for r in kept] == [(2, {"userid": "7", "movieid": "1", "rate": "5", "times": "9"})]
