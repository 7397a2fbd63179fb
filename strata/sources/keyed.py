"""Tables that are looked up by a key.

Rows are dealt to folders by a hash of their key and sorted by key within, so a lookup reads only the
folders of the keys it wants, and of their files only the stretches whose range of keys fits. A key
with very many rows is spread over several files; adaptive execution sees to that by the measured sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def write_keyed(rows: DataFrame, path: str, key: str, *then: str) -> None:
    """Write ``rows`` into the new folder ``path``, each file ordered by ``key`` and the columns after it.

    The rows are worked out once: no sample of them is needed to deal them out evenly.
    """
    order = ["bucket", key, *then]
    (rows.withColumn("bucket", _bucket(key)).hint("rebalance", BUCKETS, "bucket").sortWithinPartitions(*order)
     .write.partitionBy("bucket").parquet(path))


def read_keyed(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """The rows at ``path`` that have one of ``keys``, a table of one column named like the key."""
    key = keys.columns[0]
    wanted = [r[0] for r in keys.select(_bucket(key)).distinct().collect()]
    rows = spark.read.parquet(path).where(F.col("bucket").isin(wanted)).drop("bucket")
    return rows.join(keys.distinct(), key, "left_semi")
