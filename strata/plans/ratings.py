"""Rating star workload: a rating fact and two dimensions, viewers and movies.

Tables, as declared: ``ratings(userid, movieid, rate tinyint, times)``,
``viewers(userid, sex, age, occupation, zipcode)`` and ``movies(movieid, moviename, movietype)``.
Ids are text and compared as text ('0123' is not '123') unless a query reads them as numbers.
Viewers rows repeated per userid are copies and count once. Titles are cut to their declared
32 characters wherever a title is shown as the table would store it.

Plan shapes: facts are aggregated before they meet a dimension wherever the answer allows, k-row
results are the side that gets broadcast, and ordering always ends with the id so that ties give
one answer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import numeric_equals
from strata.functions.fields import utc_date
from strata.operators.joins import distinct_by
from strata.operators.ranking import top_k, top_k_with_ties, with_position
from strata.session import read_table
from strata.sources.delimited import MOVIE_WIDTHS, conform

TITLE_WIDTH = MOVIE_WIDTHS["moviename"]


@dataclass(frozen=True)
class Star:
    ratings: DataFrame
    viewers: DataFrame
    movies: DataFrame


def load_star(spark: SparkSession, root: str) -> Star:
    """The three tables of the folder ``root``."""
    return Star(read_table(spark, root, "ratings"), read_table(spark, root, "viewers"),
                read_table(spark, root, "movies"))


def title(c: str = "moviename") -> Column:
    return F.substr(F.col(c), F.lit(1), F.lit(TITLE_WIDTH))


def segment_ids(viewers: DataFrame, segment: Column) -> DataFrame:
    """Distinct userids of the viewers matching ``segment``."""
    return viewers.where(segment).select("userid").distinct()


def male() -> Column:
    return F.col("sex") == F.lit("M")


def female() -> Column:
    return F.col("sex") == F.lit("F")


def _k_rows(df: DataFrame) -> DataFrame:
    # Results of a limit k are broadcast: their size is bounded by k, not by the data.
    return F.broadcast(df)


def _with_titles(rows: DataFrame, movies: DataFrame, cut: bool = True) -> DataFrame:
    """The k rows ``rows`` with the title of their movieid (null for unknown ids).

    A left join from the k rows: Spark broadcasts the catalogue when its measured size allows
    (it does not grow with the ratings), and otherwise shuffles it against the k rows.
    """
    name = title().alias("moviename") if cut else F.col("moviename")
    return rows.join(movies.select("movieid", name), "movieid", "left")


# --- joins -------------------------------------------------------------------------------------

def ratings_with_viewers(star: Star, cols=("sex", "age", "occupation")) -> DataFrame:
    """Inner join: each rating of a known viewer once, with the viewer's columns."""
    viewers = distinct_by(star.viewers, "userid").select("userid", *cols)
    return star.ratings.join(viewers, "userid", "inner").select(
        "userid", "movieid", "rate", "times", *cols)


def ratings_of_segment_in_on(star: Star, segment: Column) -> DataFrame:
    """Inner join with the segment condition inside ``ON``: ratings of segment viewers only."""
    v = distinct_by(star.viewers, "userid").select(F.col("userid").alias("v_userid"), "sex")
    r = star.ratings
    return r.join(v, (r["userid"] == v["v_userid"]) & segment, "inner").select(
        "userid", "movieid", "rate", "times", "sex")


def viewers_with_ratings(star: Star) -> DataFrame:
    """Left join from viewers: every viewer once, with each of their ratings or one null row.

    Planned as the ratings of known viewers (an inner join with the fact on the streamed side,
    where adaptive execution can split a viewer holding a large share of the ratings) plus the
    viewers with no rating (an anti join against the distinct rating userids). A literal left join
    would put the fact on the build side, where a hot viewer's ratings all meet in one task.
    """
    v = distinct_by(star.viewers, "userid").select("userid", "sex")
    rated = star.ratings.join(v, "userid", "inner").select(
        "userid", "sex", "movieid", "rate", "times")
    raters = star.ratings.select("userid").distinct()
    unrated = v.join(raters, "userid", "left_anti").select(
        "userid", "sex", F.lit(None).cast("string").alias("movieid"),
        F.lit(None).cast("tinyint").alias("rate"), F.lit(None).cast("string").alias("times"))
    return rated.unionByName(unrated)


def ratings_left_on_filter(star: Star, segment: Column) -> DataFrame:
    """Left join with a condition in ``ON``: every rating kept, viewer columns only where it holds."""
    v = distinct_by(star.viewers, "userid").select(
        F.col("userid").alias("v_userid"), "sex", "age")
    r = star.ratings
    return r.join(v, (r["userid"] == v["v_userid"]) & segment, "left").select(
        "userid", "movieid", "rate", "times", "sex", "age")


def ratings_left_where(star: Star, segment: Column) -> DataFrame:
    """Left join, then a ``WHERE`` on the viewer side; Catalyst turns it into an inner join."""
    v = distinct_by(star.viewers, "userid").select("userid", "sex")
    return star.ratings.join(v, "userid", "left").where(segment).select(
        "userid", "movieid", "rate", "times", "sex")


def star_join(star: Star) -> DataFrame:
    """The fact inner-joined to viewers and left-joined to movies, strings as stored."""
    v = distinct_by(star.viewers, "userid").select("userid", "sex", "age")
    m = star.movies.select("movieid", "moviename", "movietype")
    return star.ratings.join(v, "userid", "inner").join(m, "movieid", "left").select(
        "userid", "movieid", "rate", "sex", "age", "moviename", "movietype")


def enrich_ratings(star: Star) -> DataFrame:
    """Every rating with its viewer's sex and age.

    Spark broadcasts the viewers while their measured size is below its own threshold.
    """
    v = distinct_by(star.viewers, "userid").select("userid", "sex", "age")
    return star.ratings.join(v, "userid", "left").select(
        "userid", "movieid", "rate", "times", "sex", "age")


def aliased_projection(star: Star) -> DataFrame:
    """Columns picked through table aliases, names matched regardless of case, then renamed."""
    r = star.ratings.alias("r")
    u = distinct_by(star.viewers, "userid").alias("u")
    return r.join(u, F.col("r.USERID") == F.col("u.userid"), "inner").select(
        F.col("r.USERID").alias("user_id"), F.col("r.MovieId").alias("movie_id"),
        F.col("u.Age").alias("age"), F.col("r.rate").alias("score"))


def unknown_raters(star: Star) -> DataFrame:
    """Distinct rating userids with no viewer row (``EXCEPT DISTINCT``, planned as an anti join)."""
    return star.ratings.select("userid").subtract(star.viewers.select("userid"))


def most_rated_semi(star: Star, k: int = 10) -> DataFrame:
    """Movie rows of the ``k`` most-rated ids, selected by a semi join on a k-row subquery."""
    top = top_k(rating_counts(star.ratings), [F.col("total").desc(), F.col("movieid").asc()], k)
    return star.movies.join(_k_rows(top.select("movieid")), "movieid", "left_semi")


# --- aggregates --------------------------------------------------------------------------------

def rating_counts(ratings: DataFrame, key: str = "movieid") -> DataFrame:
    """Rows per key, repeats and null rates included."""
    return ratings.groupBy(key).agg(F.count(F.lit(1)).alias("total"))


def rating_means(ratings: DataFrame, key: str = "movieid") -> DataFrame:
    """Mean of the non-null rates per key, as a double."""
    return ratings.groupBy(key).agg(F.avg("rate").alias("avgrate"))


def means_by_movie_and_sex(star: Star) -> DataFrame:
    """Mean rate and row count per movie and viewer sex, over ratings of known viewers."""
    return ratings_with_viewers(star, ("sex",)).groupBy("movieid", "sex").agg(
        F.avg("rate").alias("avgrate"), F.count(F.lit(1)).alias("total"))


def rating_count(ratings: DataFrame, movie_id: str | None = None) -> DataFrame:
    """One row: the ratings of ``movie_id`` (exact text), or all ratings when it is None."""
    rows = ratings if movie_id is None else ratings.where(F.col("movieid") == F.lit(movie_id))
    return rows.agg(F.count(F.lit(1)).alias("total"))


def popular_movies(ratings: DataFrame, more_than: int = 50) -> DataFrame:
    """Movies with more than ``more_than`` ratings (strict), with their counts."""
    return rating_counts(ratings).where(F.col("total") > more_than)


def movies_by_popularity(ratings: DataFrame) -> DataFrame:
    """All movies by number of ratings, most first, numbered 1..n in that order."""
    return with_position(rating_counts(ratings),
                         [F.col("total").desc(), F.col("movieid").asc()], "pos")


def most_rated(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` most-rated movies with counts and (uncut) titles."""
    top = top_k(rating_counts(star.ratings), [F.col("total").desc(), F.col("movieid").asc()], k)
    named = _with_titles(top, star.movies, cut=False)
    return named.select("movieid", "moviename", "total").orderBy(
        F.col("total").desc(), F.col("movieid").asc())


def most_five_star(ratings: DataFrame, k: int = 10, raters: DataFrame | None = None) -> DataFrame:
    """Ids of the ``k`` movies with the most 5-star ratings (from ``raters`` only, if given)."""
    fives = ratings.where(F.col("rate") == F.lit(5).cast("tinyint"))
    if raters is not None:
        fives = fives.join(raters, "userid", "left_semi")
    counts = rating_counts(fives)
    return top_k(counts, [F.col("total").desc(), F.col("movieid").asc()], k).select("movieid")


def top_rater(ratings: DataFrame) -> DataFrame:
    """The one userid with the most ratings, known to viewers or not; ties to the smallest id."""
    return top_k(rating_counts(ratings, "userid"),
                 [F.col("total").desc(), F.col("userid").asc()], 1)


def monthly_ratings(ratings: DataFrame) -> DataFrame:
    """Per movie and UTC calendar month of the rating time: number of ratings and mean rate.

    Every rating counts. Those whose time is not a number of epoch seconds before the year 10000
    have a null month. Null rates are not in the mean. The month is the first day of the month.
    """
    month = F.trunc(utc_date("times"), "month")
    return (ratings.groupBy("movieid", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rate").alias("avgrate")))


def genre_ratings_by_age(star: Star) -> DataFrame:
    """Mean rating and number of ratings per film genre and viewer age code.

    A movie's genres are the distinct non-empty parts of its type; a rating counts under each of
    them. Ratings are first summed per movie and age, so the genres multiply only those sums.
    """
    ages = distinct_by(star.viewers, "userid").select("userid", "age")
    per_movie = (star.ratings.join(ages, "userid").groupBy("movieid", "age")
                 .agg(F.sum("rate").alias("points"), F.count("rate").alias("rated"),
                      F.count(F.lit(1)).alias("n")))
    genres = F.explode(F.array_distinct(F.split("movietype", "\\|")))
    tagged = star.movies.select("movieid", genres.alias("genre")).where("genre != ''")
    return per_movie.join(tagged, "movieid").groupBy("genre", "age").agg(
        F.try_divide(F.sum("points").cast("double"), F.sum("rated")).alias("avgrate"),
        F.sum("n").alias("total"))


# --- end-to-end questions ----------------------------------------------------------------------

def most_active(star: Star, segment: Column | None = None, k: int = 1) -> DataFrame:
    """The ``k`` segment viewers with the most ratings; a viewer with none counts 0."""
    viewers = star.viewers if segment is None else star.viewers.where(segment)
    ids = viewers.select("userid").distinct()
    counts = rating_counts(star.ratings, "userid")
    scored = ids.join(counts, "userid", "left").select(
        "userid", F.coalesce("total", F.lit(0)).cast("bigint").alias("totalrate"))
    return top_k(scored, [F.col("totalrate").desc(), F.col("userid").asc()], k)


def _numeric_user(user) -> Column:
    """The user parameter as a Column: a literal id, or the single id of a one-row DataFrame."""
    if isinstance(user, DataFrame):
        return user.select(F.col("userid")).scalar()
    return F.lit(str(user))


def avg_rating_by(star: Star, movie_id, by: str = "age") -> DataFrame:
    """One movie's mean rating per value of a viewer column; the id is matched as a number."""
    mid = movie_id if isinstance(movie_id, Column) else F.lit(movie_id)
    rows = star.ratings.where(numeric_equals("movieid", mid)).select("userid", "rate")
    v = distinct_by(star.viewers, "userid").select("userid", by)
    return rows.join(v, "userid", "inner").groupBy(by).agg(F.avg("rate").alias("avgrate"))


def top_rated(star: Star, segment: Column | None = None, more_than: int = 50,
              k: int = 10) -> DataFrame:
    """The ``k`` best-rated movies among the segment's ratings, of those with more than
    ``more_than`` such ratings. Mean and count cover the segment only; ``segment=None`` takes
    every rating, known viewer or not."""
    r = star.ratings.select("userid", "movieid", "rate")
    if segment is not None:
        r = r.join(segment_ids(star.viewers, segment), "userid", "left_semi")
    stats = r.groupBy("movieid").agg(F.avg("rate").alias("avgrate"),
                                     F.count(F.lit(1)).alias("total"))
    order = [F.col("avgrate").desc_nulls_last(), F.col("movieid").asc()]
    best = top_k(stats.where(F.col("total") > more_than), order, k)
    return _with_titles(best, star.movies).select(
        "movieid", "moviename", "avgrate", "total").orderBy(*order)


def user_top_ratings(star: Star, user, k: int = 20) -> DataFrame:
    """A viewer's ``k`` highest ratings with cut titles; the user id is matched as a number."""
    rows = star.ratings.where(numeric_equals("userid", _numeric_user(user)))
    m = star.movies.select("movieid", title().alias("moviename"))
    order = [F.col("rate").desc_nulls_last(), F.col("movieid").asc(), F.col("times").asc()]
    best = rows.join(m, "movieid", "inner").select("movieid", "moviename", "rate", "times")
    return top_k(best, order, k).select("movieid", "moviename", "rate")


def user_top_with_ties(star: Star, user, k: int = 10) -> DataFrame:
    """A viewer's ratings ranked by rate, keeping every row tied at rank ``k``; exact id match."""
    uid = user.select("userid").scalar() if isinstance(user, DataFrame) else F.lit(user)
    rows = star.ratings.where((F.col("userid") == uid) & F.col("rate").isNotNull())
    ranked = top_k_with_ties(rows, "rate", k)
    # The viewer's ranked rows are few; the title lookup joins the catalogue's id and title.
    m = star.movies.select("movieid", "moviename")
    return ranked.join(m, "movieid", "left").select("movieid", "moviename", "rate", "rank")


def mean_of_titles(star: Star, ids: DataFrame) -> DataFrame:
    """For the movies whose id is in the k-row set ``ids``: mean rating over all raters per cut
    title, movies sharing a title merged. Ratings are reduced per movie before the titles join."""
    chosen = star.movies.join(_k_rows(ids.distinct()), "movieid", "left_semi").select(
        "movieid", title().alias("moviename"))
    per_movie = star.ratings.join(_k_rows(chosen.select("movieid")), "movieid", "left_semi") \
        .groupBy("movieid").agg(F.sum("rate").alias("s"), F.count("rate").alias("n"))
    merged = chosen.join(per_movie, "movieid", "left").groupBy("moviename").agg(
        F.sum("s").alias("s"), F.sum("n").alias("n"))
    return merged.select("moviename", (F.col("s") / F.col("n")).alias("avgrate")).orderBy(
        F.col("avgrate").desc_nulls_last(), F.col("moviename").asc())


def user_favourites(star: Star, user, k: int = 10) -> DataFrame:
    """Mean over all raters of each title among the ``k`` movies ``user`` rated highest."""
    rows = star.ratings.where(numeric_equals("userid", _numeric_user(user)))
    order = [F.col("rate").desc_nulls_last(), F.col("movieid").asc()]
    return mean_of_titles(star, top_k(rows, order, k).select("movieid"))


def segment_favourites(star: Star, segment: Column, k: int = 10) -> DataFrame:
    """Mean over all raters of each title among the ``k`` movies with most 5-star segment ratings."""
    ids = most_five_star(star.ratings, k, segment_ids(star.viewers, segment))
    return mean_of_titles(star, ids)


def most_rated_movie_id(ratings: DataFrame) -> Column:
    """Scalar subquery: the most-rated movieid (ties to the smallest as text)."""
    return top_k(rating_counts(ratings), [F.col("total").desc(), F.col("movieid").asc()], 1) \
        .select("movieid").scalar()


# --- the same questions over a folder of tables ------------------------------------------------

def run_avg_rating_by_age(spark: SparkSession, root: str, movie_id=None) -> DataFrame:
    """One movie's mean rating per age code; by default the most-rated movie."""
    star = load_star(spark, root)
    mid = most_rated_movie_id(star.ratings) if movie_id is None else movie_id
    return avg_rating_by(star, mid, "age")


def run_top_rated_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Ten best movies among men, of those with more than 50 ratings from men."""
    return top_rated(load_star(spark, root), male(), 50, 10)


def run_top_rated_overall(spark: SparkSession, root: str) -> DataFrame:
    """Ten best movies over all raters, of those with more than 50 ratings."""
    return top_rated(load_star(spark, root), None, 50, 10)


def run_most_active_rater(spark: SparkSession, root: str) -> DataFrame:
    """The woman with the most ratings."""
    return most_active(load_star(spark, root), female(), 1)


def run_user_top_ratings(spark: SparkSession, root: str, user=None) -> DataFrame:
    """A viewer's twenty best ratings; by default the most active woman's."""
    star = load_star(spark, root)
    return user_top_ratings(star, most_active(star, female()) if user is None else user, 20)


def run_user_favourites_avg(spark: SparkSession, root: str, user=None) -> DataFrame:
    """Mean over all raters of the most active woman's ten favourite titles."""
    star = load_star(spark, root)
    return user_favourites(star, most_active(star, female()) if user is None else user, 10)


def run_segment_favourites_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean over all raters of the ten titles with the most 5-star ratings from women."""
    return segment_favourites(load_star(spark, root), female(), 10)


def run_top_k_with_ties(spark: SparkSession, root: str, user=None) -> DataFrame:
    """The most active woman's ten best ratings, ties at the cut kept."""
    star = load_star(spark, root)
    return user_top_with_ties(star, most_active(star, female()) if user is None else user, 10)


def run_join_inner(spark, root):
    return ratings_with_viewers(load_star(spark, root))


def run_join_inner_on_filter(spark, root):
    return ratings_of_segment_in_on(load_star(spark, root), male())


def run_join_left(spark, root):
    return viewers_with_ratings(load_star(spark, root))


def run_join_left_on_filter(spark, root):
    return ratings_left_on_filter(load_star(spark, root), male())


def run_join_left_where(spark, root):
    return ratings_left_where(load_star(spark, root), male())


def run_join_star(spark, root):
    return star_join(load_star(spark, root))


def run_join_semi_top_k(spark, root):
    return most_rated_semi(load_star(spark, root), 10)


def run_join_broadcast(spark, root):
    return enrich_ratings(load_star(spark, root))


def run_agg_count_by_key(spark, root):
    return rating_counts(read_table(spark, root, "ratings"))


def run_agg_avg_by_key(spark, root):
    return rating_means(read_table(spark, root, "ratings"))


def run_agg_multi_key(spark, root):
    return means_by_movie_and_sex(load_star(spark, root))


def run_agg_global_count(spark: SparkSession, root: str, movie_id: str | None = None):
    """Ratings of one movie as a one-row table; by default of the most-rated movie."""
    ratings = read_table(spark, root, "ratings")
    if movie_id is None:
        mid = most_rated_movie_id(ratings)
        return ratings.where(F.col("movieid") == mid).agg(F.count(F.lit(1)).alias("total"))
    return rating_count(ratings, movie_id)


def run_agg_distinct(spark, root):
    return read_table(spark, root, "viewers").distinct()


def run_filter_coerced(spark: SparkSession, root: str, movie_id=None):
    """Ratings whose movieid equals a number; by default the most-rated movie's id."""
    ratings = read_table(spark, root, "ratings")
    mid = most_rated_movie_id(ratings) if movie_id is None else movie_id
    return ratings.where(numeric_equals("movieid", mid))


def run_filter_conjunction(spark, root, sex: str = "F", age: str = "25"):
    viewers = read_table(spark, root, "viewers")
    return viewers.where((F.col("sex") == F.lit(sex)) & (F.col("age") == F.lit(age)))


def run_filter_having(spark, root):
    return popular_movies(read_table(spark, root, "ratings"), 50)


def run_project_alias(spark, root):
    return aliased_projection(load_star(spark, root))


def run_except_distinct(spark, root):
    return unknown_raters(load_star(spark, root))


def run_conform_varchar(spark, root):
    return conform(read_table(spark, root, "movies"), MOVIE_WIDTHS)


def run_sort_desc(spark, root):
    return movies_by_popularity(read_table(spark, root, "ratings"))


def run_top_k(spark, root):
    return most_rated(load_star(spark, root), 10)


def run_top_k_hidden_key(spark, root):
    return most_five_star(read_table(spark, root, "ratings"), 10)


def run_top_one_group(spark, root):
    return top_rater(read_table(spark, root, "ratings"))


def run_genre_ratings_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating and number of ratings per genre and viewer age code."""
    return genre_ratings_by_age(load_star(spark, root))


def run_monthly_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Ratings and mean rate per movie and month."""
    return monthly_ratings(read_table(spark, root, "ratings"))


def run_approx_distinct_raters(spark: SparkSession, root: str, rsd: float = 0.01):
    """Estimated distinct raters per movie (HyperLogLog++, relative standard deviation ``rsd``)."""
    ratings = read_table(spark, root, "ratings")
    return ratings.groupBy("movieid").agg(
        F.approx_count_distinct("userid", rsd).cast("bigint").alias("est_raters"))


# --- the same answers in plain SQL ---------------------------------------------------------------
# DuckDB statements over the tables registered as views under their own names. They state each
# answer declaratively and independently of the plans above; the tests compare the two.

_MOST_RATED_ID = "(SELECT movieid FROM ratings GROUP BY movieid ORDER BY count(*) DESC, movieid LIMIT 1)"
_MOST_ACTIVE_WOMAN = """(SELECT v.userid FROM (SELECT DISTINCT userid FROM viewers WHERE sex = 'F') v
  LEFT JOIN ratings r ON r.userid = v.userid
  GROUP BY v.userid ORDER BY count(r.userid) DESC, v.userid LIMIT 1)"""


def _as_number(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*') "
            f"THEN TRY_CAST(trim({c}) AS DOUBLE) END")


MEAN_RATING_BY_AGE_SQL = f"""
SELECT v.age, avg(r.rate) AS avgrate
FROM ratings r JOIN (SELECT DISTINCT userid, age FROM viewers) v ON r.userid = v.userid
WHERE {_as_number('r.movieid')} = (SELECT {_as_number('movieid')} FROM {_MOST_RATED_ID})
GROUP BY v.age"""

_TOP_RATED = """
WITH s AS (SELECT movieid, avg(rate) AS avgrate, count(*) AS total FROM ratings {where}
           GROUP BY movieid HAVING count(*) > 50)
SELECT s.movieid, substr(m.moviename, 1, 32) AS moviename, s.avgrate, s.total
FROM s LEFT JOIN movies m ON m.movieid = s.movieid
ORDER BY s.avgrate DESC NULLS LAST, s.movieid LIMIT 10"""
TOP_RATED_BY_MEN_SQL = _TOP_RATED.format(
    where="WHERE userid IN (SELECT userid FROM viewers WHERE sex = 'M')")
TOP_RATED_OVERALL_SQL = _TOP_RATED.format(where="")

MOST_ACTIVE_WOMAN_SQL = """
SELECT v.userid, count(r.userid) AS totalrate
FROM (SELECT DISTINCT userid FROM viewers WHERE sex = 'F') v LEFT JOIN ratings r ON r.userid = v.userid
GROUP BY v.userid ORDER BY totalrate DESC, v.userid LIMIT 1"""

USER_TOP_RATINGS_SQL = f"""
SELECT r.movieid, substr(m.moviename, 1, 32) AS moviename, r.rate
FROM ratings r JOIN movies m ON m.movieid = r.movieid
WHERE {_as_number('r.userid')} = (SELECT {_as_number('userid')} FROM {_MOST_ACTIVE_WOMAN})
ORDER BY r.rate DESC NULLS LAST, r.movieid, r.times LIMIT 20"""

_MEAN_OF_TITLES = """
WITH picks AS ({picks}),
chosen AS (SELECT movieid, substr(moviename, 1, 32) AS moviename FROM movies
           WHERE movieid IN (SELECT movieid FROM picks))
SELECT c.moviename, avg(r.rate) AS avgrate
FROM chosen c LEFT JOIN ratings r ON r.movieid = c.movieid
GROUP BY c.moviename ORDER BY avgrate DESC"""
USER_FAVOURITES_MEAN_SQL = _MEAN_OF_TITLES.format(picks=f"""
  SELECT movieid FROM ratings
  WHERE {_as_number('userid')} = (SELECT {_as_number('userid')} FROM {_MOST_ACTIVE_WOMAN})
  ORDER BY rate DESC NULLS LAST, movieid LIMIT 10""")
WOMEN_FAVOURITES_MEAN_SQL = _MEAN_OF_TITLES.format(picks="""
  SELECT movieid FROM ratings
  WHERE rate = 5 AND userid IN (SELECT userid FROM viewers WHERE sex = 'F')
  GROUP BY movieid ORDER BY count(*) DESC, movieid LIMIT 10""")

RATINGS_WITH_VIEWERS_SQL = """
SELECT r.userid, r.movieid, r.rate, r.times, v.sex, v.age, v.occupation
FROM ratings r JOIN (SELECT DISTINCT userid, sex, age, occupation FROM viewers) v ON r.userid = v.userid"""

RATINGS_OF_MEN_IN_ON_SQL = """
SELECT r.userid, r.movieid, r.rate, r.times, v.sex
FROM ratings r JOIN (SELECT DISTINCT userid, sex FROM viewers) v ON r.userid = v.userid AND v.sex = 'M'"""

VIEWERS_WITH_RATINGS_SQL = """
SELECT v.userid, v.sex, r.movieid, r.rate, r.times
FROM (SELECT DISTINCT userid, sex FROM viewers) v LEFT JOIN ratings r ON r.userid = v.userid"""

RATINGS_LEFT_ON_MEN_SQL = """
SELECT r.userid, r.movieid, r.rate, r.times, v.sex, v.age
FROM ratings r LEFT JOIN (SELECT DISTINCT userid, sex, age FROM viewers) v
  ON r.userid = v.userid AND v.sex = 'M'"""

RATINGS_LEFT_WHERE_MEN_SQL = """
SELECT r.userid, r.movieid, r.rate, r.times, v.sex
FROM ratings r LEFT JOIN (SELECT DISTINCT userid, sex FROM viewers) v ON r.userid = v.userid
WHERE v.sex = 'M'"""

STAR_JOIN_SQL = """
SELECT r.userid, r.movieid, r.rate, v.sex, v.age, m.moviename, m.movietype
FROM ratings r JOIN (SELECT DISTINCT userid, sex, age FROM viewers) v ON r.userid = v.userid
LEFT JOIN movies m ON m.movieid = r.movieid"""

MOST_RATED_MOVIE_ROWS_SQL = """
SELECT * FROM movies WHERE movieid IN (
  SELECT movieid FROM ratings GROUP BY movieid ORDER BY count(*) DESC, movieid LIMIT 10)"""

ENRICHED_RATINGS_SQL = """
SELECT r.userid, r.movieid, r.rate, r.times, v.sex, v.age
FROM ratings r LEFT JOIN (SELECT DISTINCT userid, sex, age FROM viewers) v ON r.userid = v.userid"""

RATINGS_PER_MOVIE_SQL = "SELECT movieid, count(*) AS total FROM ratings GROUP BY movieid"

MEAN_RATING_PER_MOVIE_SQL = "SELECT movieid, avg(rate) AS avgrate FROM ratings GROUP BY movieid"

CUT_MOVIES_SQL = """
SELECT substr(movieid, 1, 8) AS movieid, substr(moviename, 1, 32) AS moviename,
       substr(movietype, 1, 32) AS movietype
FROM movies"""

RATINGS_OF_MOST_RATED_BY_NUMBER_SQL = f"""
SELECT * FROM ratings
WHERE {_as_number('movieid')} = (SELECT {_as_number('movieid')} FROM {_MOST_RATED_ID})"""

WOMEN_AGED_25_SQL = "SELECT * FROM viewers WHERE sex = 'F' AND age = '25'"

MOVIES_RATED_OVER_50_SQL = """
SELECT movieid, count(*) AS total FROM ratings GROUP BY movieid HAVING count(*) > 50"""

ALIASED_COLUMNS_SQL = """
SELECT r.USERID AS user_id, r.MovieId AS movie_id, u.Age AS age, r.rate AS score
FROM ratings r JOIN (SELECT DISTINCT userid, age FROM viewers) u ON r.userid = u.userid"""

UNKNOWN_RATERS_SQL = "SELECT userid FROM ratings EXCEPT SELECT userid FROM viewers"

MEAN_BY_MOVIE_AND_SEX_SQL = """
SELECT r.movieid, v.sex, avg(r.rate) AS avgrate, count(*) AS total
FROM ratings r JOIN (SELECT DISTINCT userid, sex FROM viewers) v ON r.userid = v.userid
GROUP BY r.movieid, v.sex"""

RATINGS_OF_MOST_RATED_COUNT_SQL = f"""
SELECT count(*) AS total FROM ratings WHERE movieid = {_MOST_RATED_ID}"""

DISTINCT_VIEWERS_SQL = "SELECT DISTINCT * FROM viewers"

USER_TOP_WITH_TIES_SQL = f"""
WITH ranked AS (
  SELECT movieid, rate, CAST(rank() OVER (ORDER BY rate DESC) AS INTEGER) AS rank
  FROM ratings WHERE userid = {_MOST_ACTIVE_WOMAN} AND rate IS NOT NULL)
SELECT k.movieid, m.moviename, k.rate, k.rank
FROM ranked k LEFT JOIN movies m ON m.movieid = k.movieid
WHERE k.rank <= 10"""

MOVIES_BY_POPULARITY_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, movieid) AS pos, movieid, count(*) AS total
FROM ratings GROUP BY movieid ORDER BY pos"""

MOST_RATED_WITH_TITLES_SQL = """
SELECT t.movieid, m.moviename, t.total
FROM (SELECT movieid, count(*) AS total FROM ratings GROUP BY movieid
      ORDER BY total DESC, movieid LIMIT 10) t
LEFT JOIN movies m ON m.movieid = t.movieid
ORDER BY t.total DESC, t.movieid"""

MOST_FIVE_STAR_IDS_SQL = """
SELECT movieid FROM ratings WHERE rate = 5
GROUP BY movieid ORDER BY count(*) DESC, movieid LIMIT 10"""

TOP_RATER_SQL = """
SELECT userid, count(*) AS total FROM ratings GROUP BY userid ORDER BY total DESC, userid LIMIT 1"""

GENRE_RATINGS_BY_AGE_SQL = """
SELECT g.genre, v.age, avg(r.rate) AS avgrate, count(*) AS total
FROM ratings r
JOIN (SELECT DISTINCT userid, age FROM viewers) v ON v.userid = r.userid
JOIN (SELECT DISTINCT movieid, unnest(string_split(movietype, '|')) AS genre FROM movies) g
  ON g.movieid = r.movieid
WHERE g.genre <> ''
GROUP BY 1, 2"""

MONTHLY_RATINGS_SQL = """
SELECT movieid,
       CAST(date_trunc('month', DATE '1970-01-01' + day) AS DATE) AS month,
       count(*) AS ratings, avg(rate) AS avgrate
FROM (SELECT *, CASE WHEN regexp_full_match(times, '[0-9]+') AND TRY_CAST(times AS HUGEINT) < 253402300800
                     THEN CAST(TRY_CAST(times AS HUGEINT) // 86400 AS INTEGER) END AS day
      FROM ratings)
GROUP BY 1, 2"""
