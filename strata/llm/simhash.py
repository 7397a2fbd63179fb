"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint sums up its word shingles, so texts that share most shingles differ
in few bits. Documents are linked when their fingerprints differ in at most ``max_bits`` bits, and
each linked group gets the smallest document id in it.

Finding the links takes two levels. Two fingerprints within three bits agree on a whole quarter of
their bits, and on a whole quarter of the rest; so each fingerprint is dealt to the shards named by
those equal parts, and no link crosses shards. Inside a shard a vantage-point tree splits the
fingerprints by their distance to one of them, and the triangle inequality tells which ones near
the boundary can have a partner on the other side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.stored import stored
from strata.session import read_table

# Hash seed of a shingle.
SEED = 42
# Shingles whose bits are counted at once, which bounds the memory for a very long text.
CHUNK = 50_000
# A shard with more fingerprints is cut into parts, and every two parts meet in a task of their own.
SHARD_ROWS = 4096
# Below this size the tree compares all fingerprints of a branch.
LEAF = 64
# A branch is not split if over this share of its pairs would be left.
GIVE_UP = 0.95


def fingerprint(text: bytes | None, words_each: int = 3) -> int:
    """SimHash of a UTF-8 text as an unsigned 64-bit number; 0 for a text without words.

    A-Z are lower-cased and words are split at ASCII white space. A bit is set if more than half of
    the shingles' hashes have it; a text shorter than one shingle is hashed whole.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - words_each + 1)
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, total, CHUNK):
        part = words[at:at + CHUNK + words_each - 1]
        shingles = (zip(*(part[i:] for i in range(words_each))) if len(words) >= words_each
                    else [part])
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles],
                          dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    packed = np.packbits(2 * counts > total, bitorder="little")
    return int(packed.view("<u8")[0])


def fingerprints(docs: DataFrame, words_each: int = 3, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``(doc_id, print)`` for each row of ``docs``: its fingerprint as a signed long."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), words_each) for t in batch.column("text")],
                              dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints)],
                                             ["doc_id", "print"])

    return rows.mapInArrow(task, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, print long")


def shard_masks(max_bits: int = 3, width: int = 64) -> list[int]:
    """Bit masks such that two numbers within ``max_bits`` bits agree on all bits of at least one.

    Cut into ``max_bits + 1`` parts, the numbers agree on a whole part; the rest is cut again.
    """
    def cut(bits: list[int]) -> list[list[int]]:
        n, parts = len(bits), max_bits + 1
        return [bits[i * n // parts:(i + 1) * n // parts] for i in range(parts)]

    masks = []
    for first in cut(list(range(width))):
        for second in cut([b for b in range(width) if b not in first]):
            masks.append(sum(1 << b for b in first + second))
    return masks


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many bits fingerprints differ."""
    return np.bitwise_count(a ^ b).astype(np.int16)


def _reached(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of a few fingerprints the index of the first one it is linked with, step by step."""
    root = np.arange(len(prints))
    left = np.arange(len(prints))
    while len(left):
        first, todo = left[0], [left[0]]
        left = left[1:]
        while todo and len(left):
            near = distances(prints[left], prints[todo.pop()]) <= max_bits
            root[left[near]] = first
            todo.extend(left[near])
            left = left[~near]
    return root


def near_links(prints: np.ndarray, max_bits: int = 3) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join all fingerprints (distinct uint64) that a chain of near pairs connects.

    A vantage-point tree: the first fingerprint of a branch is its vantage point, and the others are
    split at their median distance to it. The distances of a near pair differ by no more than
    ``max_bits``. So of the pairs with one fingerprint on each side, only those from a band around the
    median can be near; they are a branch of their own, which the next vantage point splits again.
    A branch that no vantage point separates, such as very many near copies, is chained up as a whole.
    """
    links, nothing = [], prints[:0]
    # Pairs within a, or if there is a b, pairs between the two.
    branches = [(prints, nothing)]
    while branches:
        a, b = branches.pop()
        if len(a) < len(b):
            a, b = b, a
        if len(a) <= LEAF:
            found = np.count_nonzero(distances(a[:, None], b if len(b) else a) <= max_bits)
            if found == (0 if len(b) else len(a)):
                continue
        else:
            far = distances(a, a[0])
            middle = min(int(np.median(far)), int(far.max()) - 1)
            inner = far <= middle
            if len(b):
                far_b = distances(b, a[0])
                split = [(a[inner], b[far_b <= middle + max_bits]), (a[~inner], b[far_b > middle - max_bits])]
                left = sum(len(x) * len(y) for x, y in split) / (len(a) * len(b))
                split = [(x, y) for x, y in split if len(y)]
            else:
                band = a[inner & (far > middle - max_bits)], a[~inner & (far <= middle + max_bits)]
                left = 4 * len(band[0]) * len(band[1]) / len(a) ** 2
                split = [(a[inner], b), (a[~inner], b)] + ([band] if len(band[0]) and len(band[1]) else [])
            if left < GIVE_UP:
                branches += split
                continue
        both = np.concatenate([a, b])
        root = _reached(both, max_bits)
        tied = root != np.arange(len(both))
        links.append((both[tied], both[root[tied]]))
    return links or [(nothing, nothing)]


def linked_prints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """``(a, b)`` links between the distinct fingerprints ``print``, enough to connect every group."""
    masks = shard_masks(max_bits)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = prints.select("print", F.explode(F.array(*[
        F.struct(F.lit(i).alias("part"), F.col("print").bitwiseAND(F.lit(m).cast("long")).alias("bits"))
        for i, m in enumerate(signed)])).alias("shard"))
    sizes = (shards.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
             .withColumn("cuts", F.ceil(F.col("n") / SHARD_ROWS).cast("int")))
    mine = F.pmod(F.xxhash64("print"), F.col("cuts")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("cuts") - 1),
                        lambda other: F.struct(F.least(mine, other).alias("x"),
                                               F.greatest(mine, other).alias("y")))
    dealt = shards.join(sizes, "shard").select("print", "shard", F.explode(cells).alias("cell"))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        found = near_links(rows["print"].to_numpy().view(np.uint64), max_bits)
        return pd.DataFrame({"a": np.concatenate([x for x, _ in found]).view(np.int64),
                             "b": np.concatenate([y for _, y in found]).view(np.int64)})

    return dealt.groupBy("shard", "cell").applyInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, words_each: int = 3, max_bits: int = 3,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row of ``docs``.

    ``fingerprint`` has 16 hex digits; ``component_id`` is the smallest id in the group of documents
    that links of at most ``max_bits`` differing bits connect. A null text counts as empty, and
    texts without words share fingerprint zero. Rows that repeat an id each get their own row; a
    null id is never a group's smallest one unless the group has no other.
    """
    rows = stored(fingerprints(docs, words_each, doc_id, text), "fingerprints")
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = stored(components(linked_prints(prints, max_bits)), "roots")
    first = (prints.join(roots, F.col("print") == F.col("node"), "left")
             .select("print", "first_id", F.coalesce("root", "print").alias("root")))
    groups = first.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = first.join(groups, "root").select("print", "component_id")
    return rows.join(named, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def without_copies(docs: DataFrame, words_each: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the smallest ``doc_id`` stays.

    Rows that share that id all stay, and so do rows without an id in a group that has no other.
    """
    groups = near_duplicates(docs, words_each, max_bits)
    copies = (groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id")))
              .select(F.col("doc_id").alias("copy_id")).distinct())
    return docs.join(copies, docs["doc_id"].eqNullSafe(copies["copy_id"]), "left_anti")


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``: three-word shingles, at most three differing bits."""
    return near_duplicates(read_table(spark, root, "documents"))
