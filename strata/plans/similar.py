"""Movies liked by the same viewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import read_table


def similar_movies(ratings: DataFrame, movies: DataFrame, k: int = 10, liked: int = 5) -> DataFrame:
    """For each movie the ``k`` movies that share most of its fans, best first.

    A fan rated the movie ``liked``. ``similarity`` is the share of both movies' fans that they have
    in common; ties go to the smaller id. A viewer's movies meet in pairs, which are counted before
    they are shuffled, and a viewer has at most one entry per movie.
    """
    fans = ratings.where(F.col("rate") == liked).select("userid", "movieid").distinct()
    sizes = fans.groupBy("movieid").agg(F.count(F.lit(1)).alias("fans"))
    others = fans.select("userid", F.col("movieid").alias("other"))
    half = (fans.join(others, "userid").where("movieid < other").groupBy("movieid", "other")
            .agg(F.count(F.lit(1)).alias("shared")))
    sized = (half.join(sizes, "movieid")
             .join(sizes.select(F.col("movieid").alias("other"), F.col("fans").alias("other_fans")), "other")
             .withColumn("similarity", F.col("shared") / (F.col("fans") + F.col("other_fans") - F.col("shared"))))
    pairs = F.array(F.struct(F.col("movieid"), F.col("other").alias("similar_movieid")),
                    F.struct(F.col("other").alias("movieid"), F.col("movieid").alias("similar_movieid")))
    order = Window.partitionBy("movieid").orderBy(F.desc("similarity"), "similar_movieid")
    best = (sized.select(F.inline(pairs), "shared", "similarity")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
    titles = movies.select(F.col("movieid").alias("similar_movieid"),
                           F.substr("moviename", F.lit(1), F.lit(32)).alias("moviename"))
    return best.join(titles, "similar_movieid", "left").select(
        "movieid", "rank", "similar_movieid", "moviename", "shared", "similarity")


def run_similar_movies(spark: SparkSession, root: str) -> DataFrame:
    """The ten movies most liked by the fans of each movie in ``ratings``."""
    return similar_movies(read_table(spark, root, "ratings"), read_table(spark, root, "movies"))


# The same answer in plain SQL.
SIMILAR_MOVIES_SQL = """
WITH fans AS (SELECT DISTINCT userid, movieid FROM ratings WHERE rate = 5),
sizes AS (SELECT movieid, count(*) AS n FROM fans GROUP BY movieid),
pairs AS (
  SELECT a.movieid AS one, b.movieid AS other, count(*) AS shared
  FROM fans a JOIN fans b ON a.userid = b.userid AND a.movieid <> b.movieid GROUP BY 1, 2),
compared AS (
  SELECT one, other, shared, shared / (s.n + o.n - shared) AS similarity
  FROM pairs JOIN sizes s ON s.movieid = one JOIN sizes o ON o.movieid = other),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY one ORDER BY similarity DESC, other) AS rank FROM compared)
SELECT one AS movieid, CAST(rank AS INTEGER) AS rank, other AS similar_movieid,
       substr(m.moviename, 1, 32) AS moviename, shared, similarity
FROM ranked LEFT JOIN movies m ON m.movieid = other WHERE rank <= 10"""
