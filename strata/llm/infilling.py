"""Fill-in-the-middle texts, which teach a model to write what is missing between two pieces of text.

A text is cut at two places into prefix, middle and suffix. The model sees prefix and suffix first and
has to write the middle. Which form a document gets, and where it is cut, depends on its id alone, so
a rerun gives the same texts.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import read_table

# Marks before prefix, suffix and middle; a text that holds one of them stays as it is.
MARKS = ("<P>", "<S>", "<M>")
# Of a hundred documents so many are cut, and of a hundred cut ones so many start with the suffix.
CUT, SUFFIX_FIRST = 90, 20
# One match keeps up to so many units; a longer text takes another match where the last one ended.
UNITS = 500_000


def unit_ends(text: str, units: regex.Pattern) -> np.ndarray:
    """Where each unit of ``text`` ends; ``units`` matches any number of them and captures each.

    The match keeps every repetition of its group, so the ends of the group are the ends of all
    units. A rest that no unit matches counts as one more unit.
    """
    ends, at = [np.empty(0, np.int64)], 0
    while at < len(text):
        match = units.match(text, at)
        found = np.array(match.ends(1) if match and match.end() > at else [len(text)], np.int64)
        ends.append(found)
        at = int(found[-1])
    return np.concatenate(ends)


def infilled(docs: DataFrame, unit: str = "(?s:.)", seed: int = 1, doc_id: str = "doc_id",
             text: str = "text") -> DataFrame:
    """``(doc, n, form, prefix_chars, middle_chars, output)`` for each row of ``docs``.

    ``doc`` holds the row's own columns and ``n`` is the number of units in its text, by default
    characters. Both cuts fall between units, each place being equally likely. ``form`` is ``psm``
    (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain`` (not cut), and
    ``output`` is the text in that form. A null text counts as empty and stays plain. Rows with the
    same id are cut by the same numbers, those without an id too.
    """
    units = f"({unit}){{0,{UNITS}}}+"

    @F.arrow_udf("struct<n:long,start:long,end:long>")
    def cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
        pattern, rows = regex.compile(units), []
        for value, a, b in zip(texts, one.to_pylist(), other.to_pylist()):
            ends = unit_ends(value.as_py(), pattern)
            at = [int(ends[x - 1]) if x else 0 for x in sorted((a % (len(ends) + 1), b % (len(ends) + 1)))]
            rows.append((len(ends), *at))
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)] or [[]] * 3,
                                          ["n", "start", "end"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    numbers = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                       *[x.alias(f"h{i}") for i, x in enumerate(numbers)])
    marked = F.lit(False)
    for mark in MARKS:
        marked |= F.contains("text", F.lit(mark))
    form = (F.when((F.col("text") == "") | marked | (F.col("h2") % 100 >= CUT), "plain")
            .when(F.col("h3") % 100 < SUFFIX_FIRST, "spm").otherwise("psm"))
    start, end = F.col("cut.start"), F.col("cut.end")
    prefix = F.concat(F.lit(MARKS[0]), F.substr("text", F.lit(1), start.cast("int")))
    suffix = F.concat(F.lit(MARKS[1]), F.substr("text", (end + 1).cast("int")))
    middle = F.concat(F.lit(MARKS[2]), F.substr("text", (start + 1).cast("int"), (end - start).cast("int")))
    output = (F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
              .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.col("text")))
    cut = F.col("form") != "plain"
    return (rows.withColumn("cut", cuts("text", "h0", "h1")).withColumn("form", form)
            .select("doc", "cut.n", "form", F.when(cut, start).alias("prefix_chars"),
                    F.when(cut, end - start).alias("middle_chars"), output.alias("output")))


def restored(output: str, form: str) -> Column:
    """The text that ``infilled`` made ``output`` from."""
    p, s, m = (re.escape(mark) + "(.*)" for mark in MARKS)
    return (F.when(F.col(form) == "psm", F.regexp_replace(output, f"(?s){p}{s}{m}", "$1$3$2"))
            .when(F.col(form) == "spm", F.regexp_replace(output, f"(?s){s}{p}{m}", "$2$3$1"))
            .otherwise(F.col(output)))


def run_infilling(spark: SparkSession, root: str) -> DataFrame:
    """Form and cuts of all ``documents``, with digests of the new text and of the text rebuilt from it."""
    docs = infilled(read_table(spark, root, "documents").select("doc_id", "text"))
    return docs.select("doc.doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored("output", "form"), 256).alias("restored_sha256"))
