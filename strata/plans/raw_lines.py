"""One line table over every raw input: traffic log lines, rating feed lines and corpus files.

Useful for scanning all raw deliveries at once (sizes, encodings, stray byte-order marks). It is a
``UNION ALL``: nothing is de-duplicated, so it costs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import read_table


def raw_lines(traffic: DataFrame, feed: DataFrame, corpus: DataFrame) -> DataFrame:
    """``(source, name, line)`` rows of all three inputs, repeats kept."""
    return (traffic.select(F.lit("traffic").alias("source"), F.col("log_file").alias("name"),
                           F.col("value").alias("line"))
            .unionByName(feed.select(F.lit("feed").alias("source"),
                                     F.col("file_name").alias("name"), F.col("value").alias("line")))
            .unionByName(corpus.select(F.lit("corpus").alias("source"),
                                       F.col("path").alias("name"), F.col("body").alias("line"))))


def run_union_all(spark: SparkSession, root: str) -> DataFrame:
    """All raw lines of the ``traffic_lines``, ``rating_feed`` and ``corpus_files`` tables."""
    return raw_lines(read_table(spark, root, "traffic_lines"), read_table(spark, root, "rating_feed"),
                     read_table(spark, root, "corpus_files"))


# The same rows in plain SQL (DuckDB, tables registered as views under their names).
RAW_LINES_SQL = """
SELECT 'traffic' AS source, log_file AS name, value AS line FROM traffic_lines
UNION ALL SELECT 'feed', file_name, value FROM rating_feed
UNION ALL SELECT 'corpus', path, body FROM corpus_files"""
