"""Licence notices, found by looking up whole texts among known ones.

Texts are brought to one canonical form first: letter case, punctuation, spacing, copyright lines
and British or American spelling make no difference. A digest of that form is joined with the
digests of the known texts, so the cost doesn't depend on how many licences are known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.licence_texts import KNOWN_DIGESTS, KNOWN_TEXTS
from strata.session import read_table

# Spellings that are made equal wherever they occur, on both sides of the comparison.
SPELLINGS = [("licenc", "licens"), ("isation", "ization"), ("ise", "ize"), ("our", "or")]
# A line that goes on with one of these words is part of a wrapped sentence, not a copyright line.
_COPYRIGHT = ("^(copyright(?! (notice|holder|owner|license|law|interest|statement|disclaimer|permission|treatie|"
              "and|or|on|to|in|is|of)s?\\b)|c \\p{N}{4}|all rights reserved$)")


def _lines(text: Column) -> Column:
    """The canonical non-empty lines of a text, without its copyright lines."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}\\n]+", " ")
    for one, other in SPELLINGS:
        plain = F.replace(plain, F.lit(one), F.lit(other))
    lines = F.transform(F.split(plain, "\n"), lambda x: F.trim(x))
    return F.filter(lines, lambda x: (x != "") & ~x.rlike(_COPYRIGHT))


def _digest(canonical: Column) -> Column:
    return F.sha2(canonical, 256)


def known_licences(spark: SparkSession, texts: list[tuple[str, str]] = KNOWN_TEXTS,
                   digests: list[tuple[str, str]] = KNOWN_DIGESTS) -> DataFrame:
    """``(licence, digest)`` of known ``(licence, text)`` pairs, and of texts known by their digest."""
    def table(pairs: list[tuple[str, str]], value: str) -> DataFrame:
        return spark.range(1).select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("licence"), F.lit(x).alias(value)) for name, x in pairs])))

    of_texts = table(texts, "text").select("licence", _digest(F.array_join(_lines(F.col("text")), " ")).alias("digest"))
    return of_texts.union(table(digests, "digest")).distinct()


def licence_notices(docs: DataFrame, known: DataFrame, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``(doc_id, licence, whole_text, n_lines)`` for each licence found in a document.

    ``known`` has ``(licence, digest)``. Looked up are the document's whole text and each of its
    lines, which is where one-line notices stand; ``whole_text`` tells whether the document is the
    licence itself, ``n_lines`` counts its lines that are notices. Documents without text and
    without a known notice give no row; rows that share an id are counted together.
    """
    lines = docs.select(F.col(doc_id).alias("doc_id"), _lines(F.col(text)).alias("lines"))
    whole = F.struct(F.lit(True).alias("whole"), _digest(F.array_join("lines", " ")).alias("digest"))
    each = F.transform("lines", lambda x: F.struct(F.lit(False).alias("whole"), _digest(x).alias("digest")))
    units = lines.where(F.size("lines") > 0).select(
        "doc_id", F.inline(F.concat(F.array(whole), each)))
    return units.join(known, "digest").groupBy("doc_id", "licence").agg(
        F.max("whole").alias("whole_text"), F.count_if(~F.col("whole")).alias("n_lines"))


def run_licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Known licences in all ``documents``."""
    return licence_notices(read_table(spark, root, "documents"), known_licences(spark))
