"""A table of each phone's daily traffic, kept current as log files arrive.

Files may come late, in part, or more than once; every log line counts once. The table is a folder:

- ``lines``: the good lines of each load that no earlier load had counted,
- ``totals``: the same lines summed per day and phone,
- ``loads``: the loads that finished, written last.

Readers see finished loads only, so a load that broke off counts nothing and is simply run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import field_at
from strata.functions.fields import END_OF_CALENDAR
from strata.operators.rows import rows_where
from strata.plans.traffic import PARSED_LINES, parse_traffic
from strata.session import path_exists

DAY_MS = 86_400_000


def dated_records(lines: DataFrame) -> DataFrame:
    """``(log_file, line_no, day, phone, up, down)`` of the good lines; ``day`` is in UTC.

    Lines whose first field is not a time in milliseconds before the year 10000 are dropped.
    """
    text = F.trim(field_at("fields", 1))
    ms = F.when(text.rlike("^[0-9]+\\z"), text.try_cast("bigint"))
    days = F.floor(F.when(ms < END_OF_CALENDAR * 1000, ms) / DAY_MS).cast("int")
    parsed = parse_traffic(lines).withColumn("day", F.date_add(F.lit("1970-01-01").cast("date"), days))
    return rows_where(parsed, F.col("good") & F.col("day").isNotNull(),
                      ["log_file", "line_no", "day", "phone", "up", "down"])


def _finished(spark: SparkSession, table: str, part: str) -> DataFrame:
    loads = spark.read.parquet(f"{table}/loads")
    return spark.read.parquet(f"{table}/{part}").join(loads, "load", "left_semi")


def add_traffic(lines: DataFrame, table: str) -> DataFrame:
    """Add log lines ``(log_file, line_no, value)`` to the table and return its daily totals.

    A line is known by its file and number. Loads run one after another.
    """
    spark, load = lines.sparkSession, f"load-{uuid.uuid4().hex}"
    records = dated_records(lines)
    fresh = records.dropDuplicates(["log_file", "line_no"])
    if path_exists(spark, f"{table}/loads"):
        # A line delivered again has the same day, so only these days' lines are looked at.
        first, last = records.agg(F.min("day"), F.max("day")).first()
        counted = _finished(spark, table, "lines").where(F.col("day").between(first, last))
        fresh = fresh.join(counted, ["log_file", "line_no"], "left_anti")
    fresh.write.parquet(f"{table}/lines/load={load}")
    (spark.read.schema(fresh.schema).parquet(f"{table}/lines/load={load}").groupBy("day", "phone")
     .agg(F.count(F.lit(1)).alias("lines"), F.sum("up").alias("up"), F.sum("down").alias("down"))
     .write.parquet(f"{table}/totals/load={load}"))
    spark.range(1).select(F.lit(load).alias("load")).write.mode("append").parquet(f"{table}/loads")
    return daily_traffic(spark, table)


def daily_traffic(spark: SparkSession, table: str) -> DataFrame:
    """``(day, phone, lines, up, down)``: all lines counted so far."""
    return _finished(spark, table, "totals").groupBy("day", "phone").agg(
        *[F.sum(c).alias(c) for c in ("lines", "up", "down")])


# The same answer in plain SQL.
DAILY_TRAFFIC_SQL = PARSED_LINES + """
, timed AS (
  SELECT DISTINCT log_file, line_no, phone, up, down, TRY_CAST(trim(fields[1]) AS HUGEINT) AS ms
  FROM good WHERE regexp_full_match(trim(fields[1]), '[0-9]+'))
SELECT DATE '1970-01-01' + CAST(ms // 86400000 AS INTEGER) AS day, phone, count(*) AS lines,
       CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down
FROM timed WHERE ms < 253402300800000 GROUP BY 1, 2"""
