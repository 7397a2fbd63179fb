"""Faults in the movie, viewer and rating tables that spoil reports, kept with their rows for repair.

Missing values fall out of joins, too long ones are cut when a table with declared widths is loaded,
ratings by unknown viewers vanish from reports, and repeated rows count twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.star import STAR_TABLES
from strata.session import read_table, scratch_path
from strata.sources.delimited import as_schema


def _checks(name: str) -> dict[tuple[str, str], Column]:
    """``(column, fault)`` and its condition for each check of a table; ``n`` is how often a row occurs."""
    schema, widths = STAR_TABLES[name]
    columns = as_schema(schema).names
    empty = {c: F.coalesce(F.col(c).cast("string"), F.lit("")) == "" for c in columns}
    checks = {(c, "empty"): empty[c] for c in columns}
    checks |= {(c, "long"): F.length(c) > width for c, width in widths.items()}
    if name == "t_rating":
        checks |= {(c, "unknown"): ~empty[c] & F.col(f"known_{c}").isNull() for c in ("userid", "movieid")}
    return checks | {("*", "repeated"): F.col("n") > 1}


def _faults(name: str, rows: DataFrame) -> DataFrame:
    """``(table_name, column_name, fault, bad, row)`` for each fault of each different row."""
    bad = {"repeated": F.col("n") - 1}
    found = F.array(*[
        F.when(wrong, F.struct(F.lit(column).alias("column_name"), F.lit(fault).alias("fault"),
                               bad.get(fault, F.col("n")).alias("bad")))
        for (column, fault), wrong in _checks(name).items()])
    fields = [x for c in as_schema(STAR_TABLES[name][0]).names for x in (F.lit(c), F.col(c).cast("string"))]
    return rows.select(F.lit(name).alias("table_name"), F.create_map(*fields).alias("row"),
                       F.explode(F.filter(found, lambda f: f.isNotNull())).alias("f")).select(
        "table_name", "f.*", "row")


def audit_star(movies: DataFrame, viewers: DataFrame, ratings: DataFrame, output: str) -> DataFrame:
    """``(table_name, column_name, fault, bad, total)``: faulty rows by table, column and kind, zeros included.

    ``empty`` is a null or the empty string, ``long`` a value over its declared width, ``unknown`` an id in
    the ratings that the other table lacks, and ``repeated`` every row beyond the first of equal ones. The
    faulty rows themselves go to the new Parquet folder ``output``: each different row once per
    fault, as a map from column to value, with ``bad`` telling how many rows it stands for.

    Equal rows are counted before anything else, so the ratings meet the ids of the other tables once each.
    """
    spark = ratings.sparkSession
    tables = {"t_movie": movies, "t_user": viewers, "t_rating": ratings}
    rows = {name: table.groupBy(*as_schema(STAR_TABLES[name][0]).names).agg(F.count(F.lit(1)).alias("n"))
            for name, table in tables.items()}
    for name, key in (("t_user", "userid"), ("t_movie", "movieid")):
        known = tables[name].select(key).distinct().withColumn(f"known_{key}", F.lit(True))
        rows["t_rating"] = rows["t_rating"].join(known, key, "left")
    reduce(DataFrame.unionByName, [_faults(*x) for x in rows.items()]).write.parquet(output)

    counts = spark.read.parquet(output).groupBy("table_name", "column_name", "fault").agg(F.sum("bad").alias("bad"))
    totals = reduce(DataFrame.unionByName, [
        table.agg(F.count(F.lit(1)).alias("total")).withColumn("table_name", F.lit(name))
        for name, table in tables.items()])
    every = spark.createDataFrame([(name, *check) for name in tables for check in _checks(name)],
                                  "table_name string, column_name string, fault string")
    return (every.join(counts, every.columns, "left").join(totals, "table_name")
            .select(*every.columns, F.coalesce("bad", F.lit(0)).alias("bad"), "total"))


def run_star_audit(spark: SparkSession, root: str) -> DataFrame:
    """Faults in ``movies``, ``viewers`` and ``ratings``; the faulty rows go below the checkpoint folder."""
    return audit_star(*[read_table(spark, root, t) for t in ("movies", "viewers", "ratings")],
                      scratch_path(spark, "star-faults"))


# The same counts in plain SQL, one check after another.
STAR_FAULTS_SQL = """
WITH cells AS (
  SELECT 't_movie' AS table_name, unnest(['movieid', 'moviename', 'movietype']) AS column_name,
         unnest([movieid, moviename, movietype]) AS value, unnest([8, 32, 32]) AS width FROM movies
  UNION ALL
  SELECT 't_user', unnest(['userid', 'sex', 'age', 'occupation', 'zipcode']),
         unnest([userid, sex, age, occupation, zipcode]), unnest([8, 1, 4, 8, 8]) FROM viewers
  UNION ALL
  SELECT 't_rating', unnest(['userid', 'movieid', 'rate', 'times']),
         unnest([userid, movieid, rate::VARCHAR, times]), unnest([8, 8, NULL, 32]) FROM ratings)
SELECT table_name, column_name, 'empty' AS fault, count(*) FILTER (value IS NULL OR value = '') AS bad,
       count(*) AS total FROM cells GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'long', count(*) FILTER (length(value) > width), count(*)
FROM cells WHERE width IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 't_rating', 'userid', 'unknown',
       count(*) FILTER (userid != '' AND NOT EXISTS (FROM viewers v WHERE v.userid = r.userid)), count(*) FROM ratings r
UNION ALL
SELECT 't_rating', 'movieid', 'unknown',
       count(*) FILTER (movieid != '' AND NOT EXISTS (FROM movies m WHERE m.movieid = r.movieid)), count(*) FROM ratings r
UNION ALL
SELECT 't_movie', '*', 'repeated', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM movies)), count(*) FROM movies
UNION ALL
SELECT 't_user', '*', 'repeated', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM viewers)), count(*) FROM viewers
UNION ALL
SELECT 't_rating', '*', 'repeated', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)), count(*)
FROM ratings"""
