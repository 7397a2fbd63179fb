"""Finding the files that contain a piece of text anywhere, also inside words.

The index says which files have which runs of up to three characters. A file can hold a piece only if
it has all runs of the piece, so only these few files are opened and searched. This needs no words
and works for any script.
"""

from __future__ import annotations

import itertools

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.search import documents_with_all
from strata.sources.files import filesystem, join_path
from strata.sources.keyed import read_keyed, write_keyed
from strata.sources.text import relative_file_path

RUN = 3


def _runs(text: Column, n: int) -> Column:
    """The distinct runs of ``n`` characters; each match looks ``n`` characters ahead and moves on by one."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))."), 1))


def build_run_index(spark: SparkSession, folder: str, index: str) -> None:
    """Write which of the UTF-8 files below ``folder`` has which runs of characters into the new folder ``index``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    text = F.col("content").cast("string")
    runs = F.concat(*[_runs(text, n) for n in range(1, RUN + 1)])
    # The path is worked out before the runs are spread over rows, so once for a file and not for each run.
    named = files.select(relative_file_path(folder).alias("doc_id"), "content")
    write_keyed(named.select("doc_id", F.explode(runs).alias("run")), index, "run", "doc_id")


def candidates(pieces: DataFrame, index: str) -> DataFrame:
    """``(piece, doc_id)``: the files that have every run of a piece, from the index alone."""
    runs = F.when(F.length("piece") > RUN, _runs(F.col("piece"), RUN)).otherwise(F.array("piece"))
    wanted = pieces.where("piece != ''").select("piece").distinct().select(
        F.col("piece").alias("search"), F.explode(runs).alias("key"))
    postings = read_keyed(pieces.sparkSession, index, wanted.select(F.col("key").alias("run"))).select(
        F.col("run").alias("key"), "doc_id")
    return documents_with_all(wanted, postings).select(F.col("search").alias("piece"), "doc_id").distinct()


def _places(text: str, piece: str) -> tuple[int, int]:
    """Place of the first occurrence, from 1, and how many there are; 0 if there is none."""
    first = at = text.find(piece)
    total = 0
    while at >= 0:
        total, at = total + 1, text.find(piece, at + 1)
    return first + 1, total


def find_pieces(pieces: DataFrame, folder: str, index: str) -> DataFrame:
    """``(search, piece, doc_id, first, total)``: the files below ``folder`` that contain each piece.

    ``pieces`` has ``(search, piece)``. Every character counts as it is. ``first`` is the place of the
    first occurrence in characters from 1, ``total`` counts overlapping ones too. An empty piece is
    found nowhere. Files that changed since the index was built may be missed.
    """
    def task(batches):
        fs, base = filesystem(folder)
        rows = ((doc_id, piece) for b in batches for doc_id, piece in zip(*(b.column(c).to_pylist() for c in b.schema.names)))
        # A file's pieces follow each other, so it is read once.
        for doc_id, group in itertools.groupby(rows, key=lambda row: row[0]):
            with fs.open_input_stream(join_path(base, doc_id)) as file:
                text = file.read().decode("utf-8", "replace")
            found = [(piece, doc_id, *_places(text, piece)) for _, piece in group]
            yield pa.RecordBatch.from_pylist([dict(zip(("piece", "doc_id", "first", "total"), r)) for r in found if r[2]],
                                             pa.schema([("piece", pa.string()), ("doc_id", pa.string()),
                                                        ("first", pa.int64()), ("total", pa.int64())]))

    by_file = candidates(pieces, index).select("doc_id", "piece").repartition("doc_id").sortWithinPartitions("doc_id")
    found = by_file.mapInArrow(task, "piece string, doc_id string, first long, total long")
    return pieces.select("search", "piece").distinct().join(found, "piece").select(
        "search", "piece", "doc_id", "first", "total")
