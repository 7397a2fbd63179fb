"""From raw documents to a training mix: filter, de-duplicate, decontaminate, clean and mix.

``run`` applies the stages in order. Each is a function of (spark, docs, folder) that returns a table,
which is written as Parquet and read back as the next stage's documents. The folder holds the tables
that the stages look things up in: ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontamination, mixing, quality, secret_scan, simhash
from strata.llm.stored import stored
from strata.session import read_table


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.accepted(docs, read_table(spark, root, "labels"))


def first_of_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    return simhash.without_copies(docs)


def unseen_in_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.clean_of(docs, read_table(spark, root, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets masked in their texts and the lengths brought up to date."""
    return secret_scan.masked(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in the amounts that the weights of their sources ask for."""
    return mixing.mix(docs)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", first_of_copies),
    ("benchmark", unseen_in_benchmark),
    ("secrets", without_secrets),
    ("mix", mixed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The training mix of all ``documents``."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root), "stage")
    return docs
