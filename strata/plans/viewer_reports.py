"""Reports on who rates: by sex, age and occupation, and how long viewers keep rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.fields import utc_date
from strata.operators.joins import distinct_by
from strata.session import read_table

GROUPS = ("sex", "age", "occupation")


def rating_report(ratings: DataFrame, viewers: DataFrame) -> DataFrame:
    """``(level, sex, age, occupation, total, avgrate)``: ratings by every combination of the three.

    ``level`` names the columns that a row is grouped by, which tells a subtotal from a group of viewers
    whose value is missing. Ratings by unknown viewers don't count. They are summed per viewer before
    they meet the viewers, so the eight levels multiply only a row for each viewer.
    """
    per_viewer = ratings.groupBy("userid").agg(
        F.count(F.lit(1)).alias("n"), F.count("rate").alias("rated"), F.sum("rate").alias("points"))
    rows = per_viewer.join(distinct_by(viewers, "userid").select("userid", *GROUPS), "userid")
    level = F.concat_ws(",", *[F.when(F.grouping(c) == 0, c) for c in GROUPS])
    return rows.cube(*GROUPS).agg(
        level.alias("level"), F.sum("n").alias("total"),
        F.try_divide(F.sum("points").cast("double"), F.sum("rated")).alias("avgrate")).select(
        "level", *GROUPS, "total", "avgrate").where("total > 0")


def viewer_retention(ratings: DataFrame) -> DataFrame:
    """``(first_month, months_later, active, viewers)``: who still rates some months after the first rating.

    Months are calendar months in UTC. Ratings without a usable time don't count.
    """
    months = (ratings.where(F.col("times").rlike("^[0-9]+\\z"))
              .select("userid", F.trunc(utc_date("times"), "month").alias("month")).where("month IS NOT NULL")
              .groupBy("userid").agg(F.collect_set("month").alias("months")))
    first = F.array_min("months")
    number = lambda day: F.year(day) * 12 + F.month(day)
    active = (months.select(first.alias("first_month"), F.explode("months").alias("month"))
              .groupBy("first_month", (number("month") - number("first_month")).alias("months_later"))
              .agg(F.count(F.lit(1)).alias("active")))
    # All viewers of a month are active in that month itself.
    everyone = F.max(F.when(F.col("months_later") == 0, F.col("active"))).over(Window.partitionBy("first_month"))
    return active.withColumn("viewers", everyone)


def run_rating_report(spark: SparkSession, root: str) -> DataFrame:
    """Number and mean of all ``ratings`` at every level."""
    return rating_report(read_table(spark, root, "ratings"), read_table(spark, root, "viewers"))


def run_viewer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How long the viewers in ``ratings`` keep rating."""
    return viewer_retention(read_table(spark, root, "ratings"))


# The same answers in plain SQL.
RATING_REPORT_SQL = """
SELECT concat_ws(',', CASE WHEN grouping(v.sex) = 0 THEN 'sex' END, CASE WHEN grouping(v.age) = 0 THEN 'age' END,
                 CASE WHEN grouping(v.occupation) = 0 THEN 'occupation' END) AS level,
       v.sex, v.age, v.occupation, count(*) AS total, avg(r.rate) AS avgrate
FROM ratings r JOIN (SELECT DISTINCT userid, sex, age, occupation FROM viewers) v ON r.userid = v.userid
GROUP BY CUBE (v.sex, v.age, v.occupation) HAVING count(*) > 0"""

VIEWER_RETENTION_SQL = """
WITH used AS (
  SELECT userid, date_trunc('month', make_timestamp(CAST(times AS BIGINT) * 1000000))::DATE AS month FROM ratings
  WHERE regexp_full_match(times, '[0-9]+') AND TRY_CAST(times AS HUGEINT) < 253402300800),
firsts AS (SELECT userid, min(month) AS first_month FROM used GROUP BY userid),
sizes AS (SELECT first_month, count(*) AS viewers FROM firsts GROUP BY first_month)
SELECT f.first_month, CAST(datediff('month', f.first_month, u.month) AS INTEGER) AS months_later,
       count(DISTINCT u.userid) AS active, s.viewers
FROM used u JOIN firsts f ON u.userid = f.userid JOIN sizes s ON s.first_month = f.first_month
GROUP BY ALL"""
