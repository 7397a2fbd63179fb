"""Tables that are looked up by either of two keys, from one copy.

The rows lie in a grid of folders: one key decides the row of the grid, the other the column. A lookup
by one key reads a single row or column of folders and skips all others. Values that hold over a
twentieth of all rows get a row or column of their own, so looking up any other value doesn't read them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows and columns of the grid, without those of frequent values.
LINES = 10
# A value with more than one in so many rows is frequent; there are fewer than so many of them.
FREQUENT = 20


def _line(value: Column, frequent: list) -> Column:
    """The number of the grid line that a value lies in."""
    line = F.pmod(F.xxhash64(value), F.lit(LINES)).cast("int")
    for i, known in enumerate(frequent):
        line = F.when(value == F.lit(known), LINES + i).otherwise(line)
    return line


def write_grid(rows: DataFrame, path: str, keys: tuple[str, str]) -> None:
    """Write ``rows`` as a grid by two ``keys`` into the new folder ``path``."""
    limit = rows.count() / FREQUENT
    lines = {}
    for key in keys:
        counts = rows.groupBy(F.col(key).alias("value")).count().where(F.col("count") > limit)
        counts.select("value").orderBy("value").write.parquet(f"{path}/frequent/{key}")
        lines[f"by_{key}"] = _line(F.col(key), _frequent(rows.sparkSession, path, key))
    # Ranges split the folders that hold very many rows.
    order = [*lines, *keys]
    (rows.withColumns(lines).repartitionByRange(*order).sortWithinPartitions(*order)
     .write.partitionBy(*lines).parquet(f"{path}/rows"))


def _frequent(spark: SparkSession, path: str, key: str) -> list:
    return [r[0] for r in spark.read.parquet(f"{path}/frequent/{key}").orderBy("value").collect()]


def _wanted(spark: SparkSession, path: str, key: str, value) -> int:
    return spark.range(1).select(_line(F.lit(value), _frequent(spark, path, key))).first()[0]


def look_up(spark: SparkSession, path: str, key: str, value) -> DataFrame:
    """The rows of a grid whose ``key`` equals ``value``."""
    rows = spark.read.parquet(f"{path}/rows")
    found = rows.where((F.col(f"by_{key}") == _wanted(spark, path, key, value)) & (F.col(key) == F.lit(value)))
    return found.drop(*[c for c in rows.columns if c.startswith("by_")])


def files_read(spark: SparkSession, path: str, key: str, value) -> tuple[int, int]:
    """How many of the grid's files ``look_up`` reads, and how many there are."""
    files = spark.read.parquet(f"{path}/rows").inputFiles()
    folder = re.compile(f"/by_{re.escape(key)}={_wanted(spark, path, key, value)}/")
    return sum(bool(folder.search(f)) for f in files), len(files)
