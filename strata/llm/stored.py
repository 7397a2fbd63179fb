"""Tables that a job writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the session's shared checkpoint folder and read back.

    The copy fixes the rows and cuts the lineage: whatever reads it gives the same answer again
    after an executor is lost, and costly columns are computed once.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
