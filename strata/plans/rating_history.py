"""What was known about a movie and a viewer just before each rating.

A model that predicts ratings may only learn from what came earlier. So each rating gets the number
and the mean of the earlier ratings of its movie and of its viewer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import read_table

# Times that differ only in their last digits count as one day: 100,000 seconds are about that.
DAY_DIGITS = 5
# Ratings that a task puts in order, on average.
TASK_ROWS = 200_000
# Movies or viewers whose ratings may be put in order day by day.
MOST_SPLIT = 100_000


def _time() -> Column:
    """The time without leading zeros: a longer one is later; of the same length the text decides."""
    return F.ltrim("times", F.lit("0"))


def _day() -> Column:
    """The time with zeros for its last digits."""
    length = F.length(_time())
    return F.rpad(F.left(_time(), F.greatest(length - DAY_DIGITS, F.lit(0))), length, F.lit("0"))


def _with_days(rows: DataFrame, ratings: DataFrame, key: str, name: str) -> DataFrame:
    """``rows`` with ``<name>_day``: the day of the rating if the ``ratings`` of its ``key`` are many, else null."""
    n = F.count(F.lit(1))
    # At most MOST_SPLIT rows, at any number of ratings. Ties are ordered too, so the choice is always the same.
    many = (ratings.groupBy(F.col(key).alias("many")).agg(n.alias("n")).where(F.col("n") > TASK_ROWS // 10)
            .orderBy(F.desc("n"), "many").limit(MOST_SPLIT).select("many", F.lit(True).alias("split")))
    return (rows.join(F.broadcast(many), F.col(key).eqNullSafe(F.col("many")), "left")
            .withColumn(f"{name}_day", F.when(F.col("split"), _day())).drop("many", "split"))


def _with_earlier(rows: DataFrame, ratings: DataFrame, key: str, name: str, parts: int) -> DataFrame:
    """``rows`` with ``<name>_total`` and ``<name>_avg``: the ``ratings`` of the same ``key`` before each one's time.

    ``rows`` are the ``ratings``, maybe with more columns; ``parts`` tasks share them. A key's ratings are put in
    order together, unless they are many: then each day's are, and the sums of the days before are added. So
    even a movie with a third of all ratings is never put in order as a whole.
    """
    day, n, points = f"{name}_day", F.count(F.lit(1)), F.sum("rate")
    dealt = rows.repartition(parts, key, day).withColumns({"length": F.length(_time()), "time": _time()})
    # Ratings of the same time don't count for each other.
    until = Window.partitionBy(key, day).orderBy("length", "time")
    same = Window.partitionBy(key, day, "length", "time")
    within = dealt.withColumns({"n": n.over(until) - n.over(same), "points": points.over(until) - points.over(same)})
    before = Window.partitionBy(key).orderBy(F.length(day), day).rowsBetween(Window.unboundedPreceding, -1)
    days = (ratings.where(F.col(day).isNotNull()).groupBy(key, day).agg(n.alias("n0"), points.alias("points0"))
            .withColumns({c: F.sum(c).over(before) for c in ("n0", "points0")}))
    total = F.col("n") + F.coalesce("n0", F.lit(0))
    # The ratings lie in the order of a merge already, and the days may be too many to broadcast.
    return (within.join(days.hint("merge"), [key, day], "left")
            .withColumns({f"{name}_total": total,
                          f"{name}_avg": F.try_divide((F.col("points") + F.coalesce("points0", F.lit(0))).cast("double"), total)})
            .drop(day, "length", "time", "n", "points", "n0", "points0"))


def rating_features(ratings: DataFrame) -> DataFrame:
    """Each rating with the number and mean of the strictly earlier ones of its movie and of its viewer.

    Ratings without a rate, or with a time that is not a number of seconds, are left out. Repeated rows
    stay and count each; ratings of the same second don't count for each other. A mean of no ratings is null.
    The ratings are counted first, so that the memory of a task does not grow with the table.
    """
    parts = ratings.count() // TASK_ROWS + 1
    timed = (ratings.where(F.col("rate").isNotNull() & F.col("times").rlike("^[0-9]+\\z"))
             .select("userid", "movieid", "rate", "times"))
    dated = _with_days(_with_days(timed, timed, "movieid", "movie"), timed, "userid", "viewer")
    of_movies = _with_earlier(dated, dated, "movieid", "movie", parts)
    # Ratings without a movie or a viewer count for the other one, but get no features.
    return (_with_earlier(of_movies, dated, "userid", "viewer", parts).where("userid IS NOT NULL AND movieid IS NOT NULL")
            .select("userid", "movieid", "rate", "times", "movie_total", "movie_avg", "viewer_total", "viewer_avg"))


def run_rating_features(spark: SparkSession, root: str) -> DataFrame:
    """All ``ratings`` with what was known just before them."""
    return rating_features(read_table(spark, root, "ratings"))


# The same answer in plain SQL.
RATING_FEATURES_SQL = """
WITH used AS (SELECT *, CAST(times AS HUGEINT) AS t FROM ratings
              WHERE rate IS NOT NULL AND regexp_full_match(times, '[0-9]+'))
SELECT userid, movieid, rate, times, count(*) OVER m AS movie_total, avg(rate) OVER m AS movie_avg,
       count(*) OVER v AS viewer_total, avg(rate) OVER v AS viewer_avg
FROM used
WINDOW m AS (PARTITION BY movieid ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       v AS (PARTITION BY userid ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
