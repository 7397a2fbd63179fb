"""Dropping lines that many documents share, such as menus, notices and page footers.

Only the first document that has such a line keeps it. Lines are compared without the white space
around them and without regard to the case of ASCII letters.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.stored import stored
from strata.operators.rows import rows_where
from strata.session import read_table

# A line is common if over one in so many lines is a copy of it.
COMMON = 1000
SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def line_key(line: Column) -> Column:
    """A line as it is compared: white space around it removed, ASCII letters in lower case."""
    key = F.btrim(line, F.lit(SPACE))
    # lower() is much faster than translate(), but it changes letters beyond ASCII too.
    return F.when(F.octet_length(key) == F.length(key), F.lower(key)).otherwise(
        F.translate(key, string.ascii_uppercase, string.ascii_lowercase))


def _repeats(docs: DataFrame, least_documents: int, least_chars: int) -> DataFrame:
    """``(loser, lost_text, places)``: the lines, counted from 0, that each of ``docs`` loses.

    ``docs`` has ``doc_id``, ``text`` and ``hash``, which tells apart the texts of one id.

    Lines are compared by two independent 64-bit hashes. The documents of a line are counted in two
    steps, first for each line and document, so a line that stands in a third of all documents is
    spread over all tasks. Such lines are then looked up where they are: of lines that make up over
    one in ``COMMON`` of all there are fewer than ``COMMON``, so every task gets their list.
    """
    lines = docs.select("doc_id", "hash", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    keys = stored(rows_where(
        lines.select("doc_id", "hash", "place", line_key(F.col("line")).alias("key")), F.length("key") >= least_chars,
        ["doc_id", "hash", "place", F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b")]),
        "lines")
    # Neither a distinct count nor a minimum sees the document without an id.
    documents = F.count_distinct("doc_id") + F.max(F.col("doc_id").isNull().cast("int"))
    shared = stored(keys.groupBy("a", "b").agg(documents.alias("documents"), F.min("doc_id").alias("keeper"))
                    .where(F.col("documents") >= least_documents), "shared")
    is_common = F.col("documents") * COMMON > keys.count()
    common, others = (F.broadcast(shared.where(is_common)), shared.where(~is_common))
    found = keys.join(common, ["a", "b"]).unionByName(
        keys.join(common.select("a", "b"), ["a", "b"], "left_anti").join(others, ["a", "b"]))
    return (found.where("doc_id IS NULL OR doc_id > keeper")
            .groupBy(F.col("doc_id").alias("loser"), F.col("hash").alias("lost_text"))
            .agg(F.collect_list("place").alias("places")))


def without_repeated_lines(docs: DataFrame, least_documents: int = 2, least_chars: int = 10,
                           doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc, n_lines, n_dropped, kept)`` for each row of ``docs``; ``doc`` holds the row's own columns.

    ``kept`` is the text without the lines that at least ``least_documents`` documents share, unless
    the document has the smallest id of these. Shorter lines than ``least_chars`` always stay.
    Rows that share an id are parts of one document. Those without an id are one document too, which
    comes last. A null text is one empty line and gives an empty text.
    """
    texts = docs.select(F.struct(*docs.columns).alias("doc"), F.col(doc_id).alias("doc_id"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.withColumn("hash", F.xxhash64("text"))
    losses = _repeats(texts.drop("doc"), least_documents, least_chars)
    rows = texts.join(losses, F.expr("doc_id <=> loser AND hash = lost_text"), "left")
    # The generator keeps the lines a column of their own; else each place would split the text again.
    split = rows.select("doc", "text", "places", F.inline(F.array(F.struct(F.split("text", "\n").alias("lines")))))
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("places"))
    kept = F.array_join(F.transform(places, lambda i: F.get("lines", i)), "\n")
    n_lines = F.size("lines").cast("long")
    return split.select("doc", n_lines.alias("n_lines"),
                        F.when(F.col("places").isNull(), 0).otherwise(n_lines - F.size(places)).alias("n_dropped"),
                        F.when(F.col("places").isNull(), F.col("text")).otherwise(kept).alias("kept"))


def run_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of all ``documents``, how many of them go, and a digest of the text that stays."""
    docs = without_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return docs.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
