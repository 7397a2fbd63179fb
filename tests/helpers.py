"""Shared test helpers: a local session, the test tables, and result comparison with DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = [
    "traffic_lines", "movies", "viewers", "ratings", "rating_feed", "corpus_files",
    "source_tree", "target_tree",
]


def data_dir(name: str) -> str:
    """A folder of test tables below ``$TEST_DATA_DIR`` (``sf0.001``, ``sf0.01``, ``odd`` ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> list[tuple]:
    return [_norm(tuple(r)) for r in df.collect()]


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    try:
        return [_norm(r) for r in con.execute(sql).fetchall()]
    finally:
        con.close()


def assert_same_rows(got: list[tuple], want: list[tuple], ordered: bool = False) -> None:
    """Equal as multisets (and in order when ``ordered``); shows a few differing rows if not."""
    if ordered:
        assert got == want, f"order differs; first rows {got[:3]} vs {want[:3]}"
        return
    g, w = Counter(got), Counter(want)
    if g != w:
        extra = list((g - w).items())[:5]
        missing = list((w - g).items())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; unexpected {extra}; missing {missing}")
