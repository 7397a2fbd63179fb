"""Movies to suggest to a viewer: those that people with the same favourites love too.

Viewers and the movies they gave five stars form a graph. A random walk starts at the viewer, follows
links, and now and then returns to the start. The more of its steps end at a movie, the closer the movie
is to the viewer's taste.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.ratings import title
from strata.session import read_table, scratch_path

# Chance of returning to the viewer at each step, and how far off a score may be, as a share of it.
RETURN, ERROR = 0.15, 0.005


def _stored(df: DataFrame) -> DataFrame:
    path = scratch_path(df.sparkSession, "walk")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def walk_scores(links: DataFrame, userid: str, error: float = ERROR) -> DataFrame:
    """``(movieid, score)``: the long-run share of steps that end at each movie the walk can reach.

    ``links (userid, movieid)`` has each link once. The chance of being at a movie after so many steps,
    divided by its number of links, is its ``level``. Another two steps replace each level by a mean of
    others, so from then on all levels stay between the lowest and the highest. That bounds what all
    later steps together can add to a score, and the walk ends when the bound is within ``error`` of
    every score.
    """
    of_viewer = links.groupBy("userid").agg(F.count(F.lit(1)).alias("viewer_links"))
    of_movie = links.groupBy("movieid").agg(F.count(F.lit(1)).alias("movie_links"))
    links = _stored(links.join(of_viewer, "userid").join(of_movie, "movieid"))
    stay, step, reached = 1 - RETURN, 1, 0
    now = links.where(F.col("userid") == userid).select(
        "movieid", "movie_links", (1 / (F.col("viewer_links") * F.col("movie_links"))).alias("level"))
    now = now.withColumn("score", RETURN * stay * F.col("level") * F.col("movie_links"))
    while True:
        now = _stored(now)
        # What is left to add is between these two times the lowest and the highest level.
        later = RETURN * stay ** (step + 2) / (1 - stay ** 2)
        low, high, n = now.agg(F.min("level"), F.max("level"), F.count(F.lit(1))).first()
        if n == 0:
            return now.select("movieid", "score")
        rest = F.col("movie_links") * later * (low + high) / 2
        off = F.col("movie_links") * later * (high - low) / 2
        # As long as new movies turn up, there may be some with a level of nothing yet.
        if n == reached and now.agg(F.max(off / (F.col("score") + rest))).first()[0] <= error:
            return now.select("movieid", (F.col("score") + rest).alias("score"))
        viewers = (links.join(now.select("movieid", "level"), "movieid").groupBy("userid")
                   .agg((F.sum("level") / F.first("viewer_links")).alias("level")))
        movies = (links.join(viewers, "userid").groupBy("movieid", "movie_links")
                  .agg((F.sum("level") / F.first("movie_links")).alias("level")))
        step, reached = step + 2, n
        now = movies.join(now.select("movieid", "score"), "movieid", "left").withColumn(
            "score", F.coalesce("score", F.lit(0.0)) + RETURN * stay ** step * F.col("level") * F.col("movie_links"))


def suggestions(ratings: DataFrame, movies: DataFrame, userid: str) -> DataFrame:
    """``(movieid, moviename, score)``: unseen movies for a viewer, with titles cut to their declared width.

    A viewer and a movie are linked if any of the viewer's ratings of it is a 5. Whatever the viewer has
    rated at all is seen.
    """
    links = ratings.where("rate = 5").select("userid", "movieid").distinct()
    seen = ratings.where(F.col("userid") == userid).select("movieid")
    return (walk_scores(links, userid).join(seen, "movieid", "left_anti")
            .join(movies.select("movieid", title().alias("moviename")), "movieid", "left")
            .select("movieid", "moviename", "score"))


def run_suggestions(spark: SparkSession, root: str, userid: str | None = None) -> DataFrame:
    """Suggestions for one viewer; by default the one with the greatest id that gave five stars."""
    ratings = read_table(spark, root, "ratings")
    userid = userid or ratings.where("rate = 5").agg(F.max("userid")).first()[0]
    return suggestions(ratings, read_table(spark, root, "movies"), userid)
