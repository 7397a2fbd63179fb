"""Finding benchmark items in training texts, edited copies included.

Five words in a row that an item shares with a document are a seed. Around its seeds a passage is cut
out of the document and aligned with the item word by word (Smith-Waterman), so that changed, missing
and added words lower the score instead of hiding the copy.

An edit may break any of an item's seeds, so rare seeds alone won't do. But a copy with one word in six
changed still has a good number of them. So an item can do without nearly as many of its most frequent
seeds, such as those of a question that hundreds of items begin with, and lose no such copy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.stored import stored
from strata.session import read_table

SEED_WORDS = 5
# A copy may have one word in so many changed.
INTACT = 6
# Share of an item's words that the alignment must find again.
SIMILARITY = 0.8
MATCH, MISMATCH, GAP = 2, -1, -1
# Bits of the table that tells quickly whether five words can belong to any item.
FILTER_BITS = 24
# Words whose hashes a task remembers.
REMEMBERED = 200_000

# Scripts without spaces between words, in which each character counts as a word: Thai to Myanmar, Khmer,
# Japanese and Chinese.
_ALONE = "\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff"
_WORD = re.compile(f"[^\\W{_ALONE}]+|[{_ALONE}]")


def words_of(text: str | None) -> list[str]:
    """Lower-case words without punctuation."""
    return _WORD.findall((text or "").lower())


class WordHashes(dict):
    """The hash of each word, remembered from its first use on."""

    def __missing__(self, word: str) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def seeds_of(words: list[str], known: WordHashes) -> np.ndarray:
    """A hash for each ``SEED_WORDS`` words in a row; a shorter text has one for all its words."""
    each = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(SEED_WORDS, len(each))
    n = len(each) - size + 1 if size else 0
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + each[i:i + n]
    return (total ^ total >> np.uint64(31)).view(np.int64)


def align(item: list[str], passage: list[str]) -> tuple[float, int, int]:
    """Best local alignment: the share of the item's words it finds, and where it lies in the passage."""
    numbers: dict[str, int] = {}
    a, b = (np.array([numbers.setdefault(w, len(numbers)) for w in x], np.int64) for x in (item, passage))
    if not len(a) or not len(b):
        return 0.0, 0, 0
    # A cell is one number, so that the better of two is the greater one and no earlier row is needed:
    # the score in the upper bits, then the words found, then the place where the alignment starts.
    start_bits = int(len(b)).bit_length()
    found, point = 1 << start_bits, 1 << start_bits + int(len(a)).bit_length()
    places = np.arange(len(b) + 1)
    slope = GAP * point * places
    cells, best = places, (0, 0)
    for w in a:
        row = cells + GAP * point
        row[1:] = np.maximum(row[1:], cells[:-1] + np.where(b == w, MATCH * point + found, MISMATCH * point))
        row = np.where(row < point, places, row)
        # words added to the passage: the best earlier cell, less a gap for each step
        cells = np.maximum.accumulate(row - slope) + slope
        cells = np.where(cells < point, places, cells)
        end = int(cells.argmax())
        if cells[end] >= point:
            best = max(best, (int(cells[end]), end))
    cell, end = best
    return cell % point // found / len(a), cell % found, end


def _reach_steps(words: np.ndarray) -> np.ndarray:
    """How far items of so many words may extend around a seed, as steps of a fifth more each."""
    # a quarter more than the item, for words added in between
    return np.ceil(4 * np.log2(1.25 * words)).astype(np.uint8)


def _passages(rows: DataFrame, table: np.ndarray) -> DataFrame:
    """``(doc_id, start, words, seeds)``: stretches of documents around possible seeds of any item.

    ``table`` has the reach of the longest item with a seed, by the seed's low bits; 0 for none.
    """
    shared = rows.sparkSession.sparkContext.broadcast(table)
    low = np.uint64((1 << FILTER_BITS) - 1)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = words_of(text.as_py())
                seeds = seeds_of(words, known)
                steps = shared.value[seeds.view(np.uint64) & low]
                at = np.flatnonzero(steps)
                reach = np.exp2(steps[at] / 4).astype(np.int64)
                starts, ends = np.maximum(at - reach, 0), at + SEED_WORDS + reach
                # Stretches that overlap are one passage.
                order = np.argsort(starts, kind="stable")
                until = np.maximum.accumulate(ends[order])
                cuts = np.flatnonzero(starts[order][1:] > until[:-1]) + 1
                for group in np.split(order, cuts) if len(at) else []:
                    start = int(starts[group[0]])
                    out.append((doc_id, start, words[start:int(ends[group].max())], np.unique(seeds[at[group]])))
                if len(known) > REMEMBERED:
                    known.clear()
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], batch.column("doc_id").type), pa.array(columns[1], pa.int32()),
                 pa.array(columns[2], pa.list_(pa.string())), pa.array(columns[3], pa.list_(pa.int64()))],
                ["doc_id", "start", "words", "seeds"])

    return rows.mapInArrow(task, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                 "start int, words array<string>, seeds array<long>")


def _item_words(items: DataFrame) -> DataFrame:
    """``(item_id, item, seeds)``: the words of every item and its seeds in order."""
    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            words = [words_of(text) for text in batch["text"]]
            yield pd.DataFrame({"item_id": batch["item_id"], "item": words,
                                "seeds": [seeds_of(w, known) for w in words]})

    return items.mapInPandas(task, f"item_id {items.schema['item_id'].dataType.simpleString()}, "
                                   "item array<string>, seeds array<long>")


def _telling(seeds: DataFrame, shared: DataFrame) -> DataFrame:
    """``seeds (key, seed)`` without each item's most frequent ones, as many as any edited copy has left, less one.

    With every ``INTACT``-th word changed, each stretch between two changes keeps a seed. What makes a
    seed frequent is the number of pairs it gives: items that have it times passages that do.
    """
    passages = shared.groupBy("seed").agg(F.count(F.lit(1)).alias("passages"))
    uses = (seeds.groupBy("seed").agg(F.count(F.lit(1)).alias("items")).join(passages, "seed", "left")
            .select("seed", (F.col("items") * F.coalesce("passages", F.lit(0))).alias("pairs")))
    of_item = Window.partitionBy("key")
    spare = F.floor((F.count(F.lit(1)).over(of_item) - 1) / INTACT) - 1
    return (seeds.join(uses, "seed").withColumn("spare", spare)
            .withColumn("place", F.row_number().over(of_item.orderBy(F.desc("pairs"), "seed")))
            .where("place > spare").select("key", "seed"))


def contaminated(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, item_id, score, start, end)``: the best copy of an item in a document.

    ``items`` has ``item_id`` and ``text``. ``start`` and ``end`` count the document's words. An item of
    fewer than five words is found where it is all of a document; null texts are never found. Rows that share an id are one document,
    and so are rows without an id; items that share an id are found if any of their texts is.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    named = stored(_item_words(items.select("item_id", "text").where("text IS NOT NULL"))
                   .withColumn("key", F.xxhash64("item")), "items")
    # Items of the same words are looked for once, whatever their ids.
    known = named.groupBy("key").agg(F.first("item").alias("item"), F.first("seeds").alias("seeds"))
    seeds = known.select("key", F.size("item").alias("length"), F.explode("seeds").alias("seed"))
    # At most one row for each slot of the table.
    slots = (seeds.groupBy(F.col("seed").bitwiseAND((1 << FILTER_BITS) - 1).cast("int").alias("slot"))
             .agg(F.max("length").alias("length")).toPandas())
    table = np.zeros(1 << FILTER_BITS, np.uint8)
    table[slots["slot"].to_numpy(np.int64)] = _reach_steps(slots["length"].to_numpy(np.float64))
    passages = stored(_passages(rows, table), "passages")
    hits = passages.select("doc_id", "start", F.xxhash64("words").alias("passage"),
                           F.explode("seeds").alias("seed"))
    # Equal passages are aligned once, however many documents hold them.
    texts = passages.groupBy(F.xxhash64("words").alias("passage")).agg(F.first("words").alias("found"))
    shared = hits.select("passage", "seed").distinct()
    pairs = (shared.join(_telling(seeds.select("key", "seed").distinct(), shared), "seed")
             .select("passage", "key").distinct())

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # An alignment finds no more of the item's words than the passage has at all.
            batch = batch[np.array([sum(map(set(p).__contains__, i)) / len(i) >= similarity
                                    for i, p in zip(batch["item"], batch["found"])], bool)]
            best = [align(list(i), list(p)) for i, p in zip(batch["item"], batch["found"])]
            yield batch[["passage", "key"]].assign(**{
                name: [b[i] for b in best] for i, name in enumerate(("score", "first", "last"))})

    aligned = pairs.join(texts, "passage").join(known.select("key", "item"), "key").mapInPandas(
        score, "passage long, key long, score double, first int, last int")
    places = passages.select("doc_id", "start", F.xxhash64("words").alias("passage"))
    best = F.max(F.struct("score", -F.col("start"), (F.col("start") + F.col("first")).alias("start"),
                          (F.col("start") + F.col("last")).alias("end")))
    return (aligned.where(F.col("score") >= similarity).join(places, "passage")
            .join(named.select("key", "item_id").distinct(), "key")
            .groupBy("doc_id", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", *[F.col("best")[c].alias(c) for c in ("score", "start", "end")]))


def clean_of(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no copy of any item."""
    found = contaminated(docs, items).select(F.col("doc_id").alias("found_id")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["found_id"]), "left_anti")


def run_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Items of ``benchmark`` that occur in ``documents``."""
    return contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
