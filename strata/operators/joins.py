"""Joins against dimension tables.

Dimensions in the rating star can hold the same row twice (a file loaded twice); ``distinct_by``
keeps one row per key before any join so a fact row never multiplies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_by(df: DataFrame, *keys: str) -> DataFrame:
    """One row per key; for rows that are exact copies per key this equals ``distinct()``."""
    return df.dropDuplicates(list(keys))
