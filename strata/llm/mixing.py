"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words. Its documents are lined up, each adds its expected
number of copies to a running sum, one random offset is added to all sums, and a document is taken
once for each whole number that its stretch of the sum crosses. The copies then follow the target
as closely as whole documents allow.

A document that holds a good part of its source may throw the total off, as it is taken wholly or
not at all. So the documents after it expect more or fewer copies, to make up for the difference.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.stored import stored
from strata.session import read_table

# Relative weights of the sources in code point order, repeated as often as needed.
WEIGHTS = (5, 2, 1)
# Words of the mix as a share of all words, and the most that a source may be repeated.
SHARE, MOST = 1.5, 2.0
# The copies expected of the others change after each document with over one in so many of its source's words.
LONG = 100


def word_count(text: str) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """Add ``target`` to ``sources (source, source_size)``: its words in the mix.

    The sources share ``share`` times all words by weight. No target exceeds ``most`` times the
    source's own words; what is cut off there is shared by weight among the others. So a target is
    the smaller of the source's limit and its weight times one common level, which is found by
    taking the sources in the order in which a rising level meets their limits.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    order = Window.orderBy("meets", F.col("source").asc_nulls_last())
    through, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    rated = (sources
             .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                (F.row_number().over(by_name) - 1) % len(weights) + 1))
             .withColumn("limit", F.col("source_size") * F.lit(float(most)))
             .withColumn("meets", F.col("limit") / F.col("weight")))
    levels = rated.withColumn("level", (
        F.sum("source_size").over(everything) * F.lit(float(share))
        - F.coalesce(F.sum("limit").over(through), F.lit(0.0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(through), F.lit(0))))
    # The first source, in this order, that the level of the rest leaves below its limit fixes the level for all.
    level = F.min(F.when(F.col("level") <= F.col("meets"), F.struct(
        "meets", F.col("source").isNull(), "source", "level"))).over(everything)["level"]
    return levels.withColumn("common", level).select(
        "source", "source_size",
        F.least("limit", F.coalesce(F.col("common") * F.col("weight"), F.col("limit"))).alias("target"))


def _crossed(start: Column, rate: Column, offset: float) -> Column:
    """How many whole numbers a running sum passes that grows from ``start`` by ``rate``."""
    return F.floor(start + rate + offset) - F.floor(start + offset)


def _long_copies(sized: DataFrame, targets: DataFrame, most: float, offset: float) -> DataFrame:
    """``(source, long, left, rest, start)``: copies of each source's long documents, from the longest on.

    Before each of them its expected copies are set anew: what is missing to the target, over the words
    not yet decided on. ``left`` and ``rest`` are these two after the last one, and ``start`` is the
    running sum there. A source has fewer than ``LONG`` such documents.
    """
    sizes = (sized.alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source"))
             .where(F.col("size") * LONG > F.col("source_size")).groupBy("t.source", "target", "source_size")
             .agg(F.sort_array(F.collect_list("size"), asc=False).alias("sizes")))

    def step(seen: Column, size: Column) -> Column:
        rate = _expected(seen["left"], seen["rest"], most)
        n = _crossed(seen["start"], rate, offset)
        return F.struct((seen["left"] - n * size).alias("left"), (seen["rest"] - size).alias("rest"),
                        (seen["start"] + rate).alias("start"), F.concat(seen["long"], F.array(n)).alias("long"))

    nothing = F.struct(F.col("target").alias("left"), F.col("source_size").alias("rest"), F.lit(0.0).alias("start"),
                       F.array().cast("array<bigint>").alias("long"))
    return sizes.withColumn("done", F.aggregate("sizes", nothing, step)).select("source", "done.*")


def _expected(left: Column, rest: Column, most: float) -> Column:
    """Copies expected of each document when ``left`` words are to come from ``rest`` words."""
    return F.greatest(F.lit(0.0), F.least(F.lit(float(most)), F.coalesce(F.try_divide(left, rest), F.lit(0.0))))


def copies(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: float = MOST,
           seed: int = 42, doc_id: str = "doc_id", text: str = "text",
           source: str = "source") -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies)`` for each document of ``docs``.

    Documents of a source are lined up from the longest to the shortest, so that a document taken
    once too often is made up for by one of nearly the same length. Rows that share id and source
    are parts of one document and are taken together. A null text has no words, null sources form
    one source, and null ids one document in each source.

    The running number of a document comes from a global sort: its place in its partition plus the
    documents of its source in earlier partitions, so a source of any size is spread over many
    tasks and only a few rows a partition are summed in order.
    """
    sized = stored(docs.groupBy(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"))
                   .agg(F.sum(word_count(text)).alias("size")), "sizes")
    lined = stored(sized.orderBy("source", F.desc("size"), F.xxhash64("doc_id"), "doc_id")
                   .withColumn("at", F.monotonically_increasing_id()), "order")
    # The upper bits of the running id name the partition.
    part = F.shiftright("at", 33)
    parts = lined.groupBy("source", part.alias("part")).agg(
        F.min("at").alias("start"), F.count(F.lit(1)).alias("n"), F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("source", "part",
                          (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("start")).alias("shift"))
    targets = stored(source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")),
                                    weights, share, most), "targets")
    offset = random.Random(seed).random()
    rates = targets.join(_long_copies(lined, targets, most, offset).withColumnRenamed("source", "of"),
                         F.expr("source <=> of"), "left").select(
        "source", "source_size", "target", F.coalesce("long", F.array().cast("array<bigint>")).alias("long"),
        F.coalesce("start", F.lit(0.0)).alias("start"),
        _expected(F.coalesce("left", "target"), F.coalesce("rest", "source_size"), most).alias("rate"))
    plan = starts.alias("s").join(rates.alias("t"), F.expr("s.source <=> t.source")).select(
        F.col("s.source").alias("of"), "part", "shift", "source_size", "target", "long", "start", "rate")
    place = F.col("rank") - F.size("long")
    crossed = _crossed(F.col("start") + F.col("rate") * place, F.col("rate"), offset)
    return (lined.withColumn("part", part).alias("d")
            .join(plan.alias("p"), F.expr("d.source <=> p.of AND d.part = p.part"))
            .withColumn("rank", F.col("at") + F.col("shift"))
            .select("doc_id", "source", "size", "source_size", "target",
                    F.when(place < 0, F.get("long", F.col("rank").cast("int"))).otherwise(crossed).alias("copies")))


def mix(docs: DataFrame, **how) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it; all columns are kept.

    ``how`` is passed to ``copies``.
    """
    doc_id, source = how.get("doc_id", "doc_id"), how.get("source", "source")
    taken = copies(docs, **how).where("copies > 0").select(
        F.col("doc_id").alias("taken_id"), F.col("source").alias("taken_source"), "copies")
    same = (docs[doc_id].eqNullSafe(taken["taken_id"])
            & docs[source].eqNullSafe(taken["taken_source"]))
    rows = docs.join(taken, same).select(
        *[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), taken["copies"])).alias("taken_copy"))
    return rows.toDF(*docs.columns, "taken_copy").drop("taken_copy")


def run_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of each of the ``documents``, with its source's size and target."""
    return copies(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
