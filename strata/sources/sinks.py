"""Key/value text output: ``key<TAB>value`` lines in part files, range-partitioned by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_TEXT = "\\N"


def write_key_values(df: DataFrame, path: str, key: str, values: list[str],
                     partitions: int | None = None) -> None:
    """Write ``key<TAB>v1<TAB>v2…`` lines as UTF-8 text part files into a new folder ``path``.

    Rows are range-partitioned on the key and sorted within each part file, so part files hold
    non-overlapping key ranges in byte order and reading them in name order gives a global sort.
    Nulls are written as ``\\N`` so that a missing value never shifts the columns. The write
    refuses an existing ``path``.
    """
    ranged = (df.repartitionByRange(partitions, key) if partitions
              else df.repartitionByRange(key))
    cols = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_TEXT)) for c in (key, *values)]
    (ranged.sortWithinPartitions(key)
     .select(F.concat_ws("\t", *cols).alias("value"))
     .write.mode("errorifexists").text(path))


def read_key_values(spark: SparkSession, path: str, key: str, values: list[str]) -> DataFrame:
    """Read lines written by ``write_key_values`` back into string columns."""
    parts = F.split(F.col("value"), "\t", len(values) + 1)
    return spark.read.text(path).select(
        *[F.try_element_at(parts, F.lit(i + 1)).alias(name)
          for i, name in enumerate([key] + list(values))])
