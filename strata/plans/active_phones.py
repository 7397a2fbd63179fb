"""How many phones were active on a day, in a week or in a month, without counting the log again.

Each day of the log is kept as one small summary of its phones (a HyperLogLog sketch). Summaries of
several days add up to one for all of them, however much the days have in common, so any span of days
is counted from its summaries alone. Adding a log line twice changes nothing, and a late line goes to
the summary of its own day.

The summaries are a folder: ``days`` holds those that each load changed, ``loads`` the finished loads
in their order. Of a day the latest finished load holds the summary that counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.daily_traffic import dated_records
from strata.session import path_exists

# A summary has up to two to this power bytes; its estimates are then off by 0.8% on average.
SIZE = 14


def summaries(spark: SparkSession, table: str) -> DataFrame:
    """``(day, phones)``: the current summary of each day."""
    days = spark.read.parquet(f"{table}/days")
    finished = spark.read.parquet(f"{table}/loads")
    return days.join(finished, "load").groupBy("day").agg(F.max_by("phones", "number").alias("phones"))


def add_log_lines(lines: DataFrame, table: str) -> None:
    """Bring the summaries up to date with log lines ``(log_file, line_no, value)``.

    Loads run one after another. One that broke off changes nothing and is simply run again.
    """
    spark, load, number = lines.sparkSession, f"load-{uuid.uuid4().hex}", 1
    days = dated_records(lines).groupBy("day").agg(F.hll_sketch_agg("phone", F.lit(SIZE)).alias("phones"))
    if path_exists(spark, f"{table}/loads"):
        number += spark.read.parquet(f"{table}/loads").agg(F.max("number")).first()[0]
        known = summaries(spark, table).withColumnRenamed("phones", "known")
        days = days.join(known, "day", "left").select(
            "day", F.coalesce(F.hll_union("phones", "known"), "phones").alias("phones"))
    days.write.parquet(f"{table}/days/load={load}")
    (spark.range(1).select(F.lit(load).alias("load"), F.lit(number).cast("long").alias("number"))
     .write.mode("append").parquet(f"{table}/loads"))


def active_phones(spark: SparkSession, table: str, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """``(day, days, est_phones)``: phones active in the ``days`` days that end with ``day``, for each day with traffic."""
    known = summaries(spark, table)
    spans_with = [F.struct(F.lit(n).alias("days"), F.date_add("day", later).alias("day"))
                  for n in spans for later in range(n)]
    return (known.select("phones", F.inline(F.array(*spans_with)))
            .join(known.select("day"), "day", "left_semi").groupBy("day", "days")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("phones")).alias("est_phones")))
