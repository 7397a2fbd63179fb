"""Top-k and ranking.

``top_k`` plans as ``TakeOrderedAndProject`` (each task keeps k rows, no full sort).
``top_k_with_ties`` keeps every row tied at the cut; it finds the cut with a per-task top-k and
ranks from per-value counts, so no task ever holds more than its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``; make the order total (end with a key) for a stable answer."""
    return df.orderBy(*order).limit(k)


def top_k_with_ties(df: DataFrame, by: str, k: int, descending: bool = True,
                    rank_col: str = "rank") -> DataFrame:
    """Rows whose rank on ``by`` (1 + rows strictly better) is at most ``k``; nulls are not ranked.

    Every row tied with the k-th best is kept, so more than ``k`` rows may come back. Planned
    without moving rows together: the k best values come from a per-task top-k, the cut is the
    worst of them, a filter keeps the rows at or above the cut, and each kept value's rank comes
    from the row counts per value (at most ``k`` values), joined back as a broadcast.
    """
    c = F.col(by)
    rows = df.where(c.isNotNull())
    order = c.desc() if descending else c.asc()
    best = rows.select(by).orderBy(order).limit(k)
    cut = best.agg(F.min(by) if descending else F.max(by)).scalar()
    kept = rows.where(c >= cut if descending else c <= cut)
    counts = kept.groupBy(by).agg(F.count(F.lit(1)).alias("_n"))
    ahead = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(by, (F.coalesce(F.sum("_n").over(ahead), F.lit(0)) + 1)
                          .cast("int").alias(rank_col))
    return kept.join(F.broadcast(ranks), by)


def _number(rows: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Number the rows 1..n in partition order, then in each partition's own order.

    The rows are checkpointed together with each row's partition and its place in the
    partition, so both are fixed; a small per-partition count then gives each partition's
    offset. Only one row per partition ever leaves its task.
    """
    fixed = (rows.withColumn("_part", F.spark_partition_id())
             .withColumn("_mono", F.monotonically_increasing_id())
             .checkpoint())
    per_part = fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                          F.min("_mono").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_part", "_first",
                              F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = fixed.join(F.broadcast(offsets), "_part")
    pos = (F.col("_off") + F.col("_mono") - F.col("_first") + 1).cast("long").alias(name)
    return numbered.select(pos, *columns)


def with_position(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Sort globally and number the rows 1..n in that order, without moving rows to one task."""
    return _number(df.orderBy(*order), df.columns, name).orderBy(name)


def dense_ids(df: DataFrame, key: str, name: str) -> DataFrame:
    """``(key, name)``: each distinct value of ``key`` numbered 0..n-1, computed distributed."""
    numbered = _number(df.select(key).distinct(), [key], name)
    return numbered.select(key, (F.col(name) - 1).alias(name))
