"""Loading the rating star's text files into its three declared tables.

Files are ``::``-delimited and may each have an encoding of their own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources import delimited
from strata.sources.tables import create_managed, load_into
from strata.sources.text import read_lines

# Each table's columns and declared widths.
STAR_TABLES = {
    "t_movie": (delimited.MOVIE_SCHEMA, delimited.MOVIE_WIDTHS),
    "t_user": (delimited.VIEWER_SCHEMA, delimited.VIEWER_WIDTHS),
    "t_rating": (delimited.RATING_SCHEMA, delimited.RATING_WIDTHS),
}


def declare_star(spark: SparkSession, database: str) -> None:
    """Create the empty tables ``t_movie``, ``t_user`` and ``t_rating`` in an existing database."""
    for name, (schema, _) in STAR_TABLES.items():
        create_managed(spark, f"{database}.{name}", schema)


def load_star(spark: SparkSession, database: str, files: list[tuple[str, str, str]]) -> None:
    """Append text files to the star's tables; ``files`` holds (table, path, encoding)."""
    for name, path, encoding in files:
        load_into(spark, f"{database}.{name}", read_lines(spark, path, only_lf=True, encoding=encoding),
                  "::", STAR_TABLES[name][1])


def star_rows(spark: SparkSession, database: str) -> DataFrame:
    """The rows of all three tables with their ``table_name``; columns that a table lacks are null."""
    tables = [spark.table(f"{database}.{name}").select(F.lit(name).alias("table_name"), "*")
              for name in STAR_TABLES]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
