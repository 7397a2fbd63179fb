"""Searches over a text corpus from a stored word index.

The index is built once: where each document has each word, dealt by word so that a search reads a
small part of it, and each document's length. Two kinds of search use it:

- ``search`` ranks the documents that have any of some words by the usual Okapi BM25 score: rare words
  count more, and repeats and long documents count less.
- ``search_phrases`` finds every place where the words of a phrase stand side by side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import document_words
from strata.sources.keyed import read_keyed, write_keyed

# How soon repeats of a word stop adding to the score, and how much a document's length matters.
REPEATS, LENGTH = 1.2, 0.75


def _words(text: Column) -> Column:
    return F.filter(document_words(text), lambda w: w != "")


def build_search_index(docs: DataFrame, index: str, doc_id: str = "path", text: str = "body") -> None:
    """Write the word index of ``docs`` into the new folder ``index``; words are numbered from 1."""
    words = docs.select(F.col(doc_id).alias("doc_id"), _words(F.col(text)).alias("words"))
    words.select("doc_id", F.size("words").alias("length")).write.parquet(f"{index}/documents")
    postings = (words.select("doc_id", F.posexplode("words").alias("place", "word")).groupBy("word", "doc_id")
                .agg(F.count(F.lit(1)).alias("tf"), F.sort_array(F.collect_list(F.col("place") + 1)).alias("places")))
    write_keyed(postings, f"{index}/words", "word", "doc_id")


def documents_with_all(wanted: DataFrame, postings: DataFrame) -> DataFrame:
    """``wanted (search, key, ...)`` beside the ``postings (key, doc_id, ...)`` of documents that have every key.

    Each search starts from the documents of its rarest key. Only for these are the other keys looked
    up, so a search for a rare and a common key costs as much as one for the rare key.
    """
    counts = postings.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    rarest = (wanted.select("search", "key").distinct().join(counts, "key", "left").groupBy("search")
              .agg(F.min_by("key", F.struct(F.coalesce("n", F.lit(0)), "key")).alias("key"), F.count(F.lit(1)).alias("keys")))
    first = rarest.join(postings.select("key", "doc_id"), "key").select("search", "doc_id", "keys")
    found = first.join(wanted, "search").join(postings, ["key", "doc_id"])
    whole = found.groupBy("search", "doc_id").agg(
        F.count_distinct("key").alias("has"), F.first("keys").alias("keys")).where("has = keys")
    return found.drop("keys").join(whole.select("search", "doc_id"), ["search", "doc_id"], "left_semi")


def search_phrases(phrases: DataFrame, index: str) -> DataFrame:
    """``(phrase, doc_id, position)``: every place where all words of a phrase follow each other.

    ``phrases`` has the words of each phrase as an array ``words``; the result names it by its words
    joined by single spaces. ``position`` is the number of the first word. Places may overlap, and
    line ends don't matter. A phrase given twice is searched once, and one without words never found.
    """
    spark = phrases.sparkSession
    wanted = phrases.select("words").distinct().select(
        F.array_join("words", " ").alias("search"), F.posexplode("words").alias("offset", "key"))
    postings = read_keyed(spark, f"{index}/words", wanted.select(F.col("key").alias("word"))).select(
        F.col("word").alias("key"), "doc_id", "places")
    starts = F.transform("places", lambda place: place - F.col("offset"))
    in_document = documents_with_all(wanted, postings).groupBy("search", "doc_id").agg(
        F.collect_list(starts).alias("starts"))
    # A phrase begins where it would begin by each of its words.
    common = F.aggregate(F.slice("starts", 2, F.size("starts")), F.get("starts", F.lit(0)), F.array_intersect)
    return in_document.select(F.col("search").alias("phrase"), "doc_id", F.explode(common.cast("array<long>")).alias("position"))


def search(searches: DataFrame, index: str, k: int = 10) -> DataFrame:
    """``(search, rank, doc_id, score)``: the ``k`` best documents for each search.

    ``searches`` has a row ``(search, word)`` for each word looked for; repeats count once. Scores
    are rounded to six decimals and ties go to the smaller id.
    """
    spark = searches.sparkSession
    wanted = searches.select("search", "word").distinct()
    documents = spark.read.parquet(f"{index}/documents")
    n_docs, mean = documents.agg(F.count(F.lit(1)), F.avg("length")).first()
    found = read_keyed(spark, f"{index}/words", wanted.select("word")).select("word", "doc_id", "tf")
    rarity = found.groupBy("word").agg(F.count(F.lit(1)).alias("n")).select(
        "word", F.log(1 + (n_docs - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("rarity"))
    size = F.lit(1 - LENGTH) + LENGTH * F.col("length") / F.lit(mean or 1.0)
    weight = F.col("rarity") * (REPEATS + 1) * F.col("tf") / (F.col("tf") + REPEATS * size)
    weighted = (found.join(rarity, "word").join(documents, "doc_id")
                .select("word", "doc_id", weight.alias("weight")))
    scores = weighted.join(wanted, "word").groupBy("search", "doc_id").agg(
        F.round(F.sum("weight"), 6).alias("score"))
    order = Window.partitionBy("search").orderBy(F.desc("score"), "doc_id")
    return (scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("search", "rank", "doc_id", "score"))
