"""Selecting rows by a flag that is expensive to compute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_where(df: DataFrame, flag, columns) -> DataFrame:
    """Rows of ``df`` where the boolean ``flag`` holds, projected to ``columns`` (types kept).

    ``df.where(flag)`` lets the optimizer push the condition below the projection that computes
    the flag, copying every referenced expression (a parsed line, say) into the filter once per
    reference, so each row is parsed several times. Here each row becomes a one-element array
    that is null unless ``flag`` holds, and ``inline`` unpacks it: the generator is a barrier the
    condition is not pushed through, the parse runs once per row inside whole-stage codegen, and
    rows that fail the flag simply produce nothing.
    """
    cond = F.col(flag) if isinstance(flag, str) else flag
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return df.select(F.inline(F.when(cond, F.array(F.struct(*cols)))))
