"""Token counts of documents, without tokenizing every text.

Words repeat far more often than they are new. So each document is reduced to how often it has each
pre-token (the pieces a tokenizer cuts a text into before it looks at its vocabulary), every distinct
pre-token is tokenized once, and a document's count is the sum over its pre-tokens. Token ids are
never kept.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType, IntegerType, LongType, StructField, StructType,
)
from tokenizers import Tokenizer

from strata.session import read_table

# Texts counted together hold at most so many bytes, but for a single longer text.
BLOCK_BYTES = 24_000_000
# Numbers of texts in a block take 16 bits.
BLOCK_TEXTS = 1 << 16
# A pre-token in more than one of so many texts is common: its rows are spread over all tasks.
COMMON = 50
# Entries that a task holds before it sums them up, and pre-tokens whose counts it remembers.
HELD = 2_000_000

# How often one text of a block has a pre-token; higher counts take several entries.
ENTRY = np.dtype([("text", "<u2"), ("times", "u1")])
_MOST = 255
# Tokens that some of the pre-tokens add to one text of a block.
SUM = np.dtype([("text", "<u2"), ("tokens", "<i8")])


class PreTokens:
    """Numbers the distinct pre-tokens of words, by the tokenizer's own split pattern.

    Special tokens, and characters whose lower case or composed form could move a boundary, keep
    their word whole: the tokenizer splits it when it is counted.
    """

    def __init__(self, tokenizer: str):
        rules = json.loads(tokenizer)
        steps = rules["pre_tokenizer"].get("pretokenizers", [rules["pre_tokenizer"]])
        self._split = regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split"))
        self._special = [t["content"] for t in rules["added_tokens"]]
        self._plain = regex.compile(r"[\p{Ll}\p{Lu}--İΣ]+[!-/:-@]*", regex.V1)
        self.numbers: dict[str, int] = {}

    def of(self, word: str) -> list[int]:
        """Numbers of the pre-tokens of a word that holds no white space."""
        simple = word.isascii() and word.isprintable() or self._plain.fullmatch(word)
        if simple and not any(s in word for s in self._special):
            pieces = self._split.findall(word.lower())
        else:
            pieces = [word]
        return [self.numbers.setdefault(p, len(self.numbers)) for p in pieces]


def frequencies(texts: list[bytes], tokenizer: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """``(pieces, ends, entries)``: the distinct pre-tokens of some texts and who has them.

    The entries of pre-token i, one for each text that has it, end before ``ends[i]``.
    """
    numbers: dict[bytes, int] = {}
    rows = []
    for text in texts:
        words = text.split()
        rows.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)))
    known = PreTokens(tokenizer)
    pieces = [known.of(w.decode()) for w in numbers]
    each = np.fromiter(map(len, pieces), np.int64, len(pieces))
    flat = np.fromiter((p for x in pieces for p in x), np.int64, int(each.sum()))
    start = np.cumsum(each) - each
    keys, times = [], []
    for i, row in enumerate(rows):
        n = each[row]
        inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        found, count = np.unique(flat[np.repeat(start[row], n) + inner], return_counts=True)
        keys.append(found * BLOCK_TEXTS + i)
        times.append(count)
    key, count = np.concatenate(keys), np.concatenate(times)
    order = np.argsort(key)
    parts = -(-count[order] // _MOST)
    key, left = np.repeat(key[order], parts), np.repeat(count[order], parts)
    left -= _MOST * (np.arange(len(key)) - np.repeat(np.cumsum(parts) - parts, parts))
    entries = np.empty(len(key), ENTRY)
    entries["text"], entries["times"] = key % BLOCK_TEXTS, np.minimum(left, _MOST)
    return list(known.numbers), np.searchsorted(key // BLOCK_TEXTS, np.arange(1, len(known.numbers) + 1)), entries


def _cut(entries: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The packed entries as one binary value for each stretch between two starts."""
    offsets = pa.py_buffer((starts * entries.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, offsets, pa.py_buffer(entries.tobytes())])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """The rows of a partition in blocks of a bounded size: their ids and texts."""
    for batch in batches:
        texts = [t or b"" for t in batch.column("text").to_pylist()]
        sizes = np.cumsum([len(t) for t in texts])
        at = 0
        while at < len(texts):
            before = sizes[at - 1] if at else 0
            end = max(at + 1, min(at + BLOCK_TEXTS, int(np.searchsorted(sizes, before + BLOCK_BYTES, "right"))))
            yield batch.column("doc_id").slice(at, end - at), texts[at:end]
            at = end


def token_counts(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for each row of ``docs``.

    ``tokenizer_file`` is a JSON file of the ``tokenizers`` library, read by the driver, whose
    tokenizer drops white space, so that a word's tokens don't depend on its neighbours. The counts
    equal those of the whole text encoded without added special tokens. A null text counts as empty.
    Rows that repeat an id, or have a null id, each get their own row.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        rules = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    id_type = rows.schema["doc_id"].dataType
    # Each text also has a row of its own, without piece and sums, that carries its id and size.
    about = [StructField("doc_id", id_type), StructField("n_bytes", LongType())]
    counted = StructType([StructField("block", LongType()), StructField("piece", BinaryType()),
                          StructField("deal", IntegerType()), StructField("entries", BinaryType()), *about])
    summed = StructType([StructField("block", LongType()), StructField("text", IntegerType()),
                         StructField("sums", BinaryType()), *about])
    result = StructType([*about, StructField("n_tokens", LongType())])

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 20
        for number, (ids, texts) in enumerate(_blocks(batches)):
            block, n = first + number, len(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, block)), pa.nulls(n, pa.binary()), pa.array(range(n), pa.int32()),
                 pa.nulls(n, pa.binary()), ids, pa.array(map(len, texts), pa.int64())], counted.names)
            pieces, ends, entries = frequencies(texts, rules.value)
            starts, n = np.concatenate([[0], ends]), len(pieces)
            common = np.diff(starts) > max(8, len(texts) / COMMON)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, block)), pa.array([p.encode() for p in pieces], pa.binary()),
                 pa.array(np.where(common, 1 + block % (1 << 30), 0), pa.int32()), _cut(entries, starts),
                 pa.nulls(n, ids.type), pa.nulls(n, pa.int64())], counted.names)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(rules.value)
        known: dict[bytes, int] = {}
        held, waiting = [], 0

        def sums() -> pa.RecordBatch:
            """What is held, as one row for each block."""
            key, place = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
            part = np.empty(len(key), SUM)
            part["text"] = key % BLOCK_TEXTS
            part["tokens"] = np.bincount(place, np.concatenate([t for _, t in held]))
            blocks, starts = np.unique(key // BLOCK_TEXTS, return_index=True)
            held.clear()
            n = len(blocks)
            return pa.RecordBatch.from_arrays(
                [pa.array(blocks), pa.nulls(n, pa.int32()), _cut(part, np.append(starts, len(key))),
                 pa.nulls(n, batch.column("doc_id").type), pa.nulls(n, pa.int64())], summed.names)

        for batch in batches:
            texts = batch.filter(pa.compute.is_null(batch.column("piece")))
            if texts.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [texts.column(c) for c in ("block", "deal", "entries", "doc_id", "n_bytes")], summed.names)
            words = batch.filter(pa.compute.is_valid(batch.column("piece")))
            if not words.num_rows:
                continue
            pieces = words.column("piece").to_pylist()
            if len(known) > HELD:
                known.clear()
            new = list({p for p in pieces if p not in known})
            for p, e in zip(new, tokenizer.encode_batch_fast([p.decode() for p in new], add_special_tokens=False)):
                known[p] = len(e)
            entries = words.column("entries").to_pylist()
            n = np.fromiter(map(len, entries), np.int64, len(entries)) // ENTRY.itemsize
            each = np.frombuffer(b"".join(entries), ENTRY)
            tokens = np.fromiter(map(known.__getitem__, pieces), np.int64, len(pieces))
            held.append((np.repeat(words.column("block").to_numpy() * BLOCK_TEXTS, n) + each["text"],
                         np.repeat(tokens, n) * each["times"]))
            waiting += len(each)
            if waiting > HELD:
                yield sums()
                waiting = 0
        if held:
            yield sums()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(BLOCK_TEXTS, np.int64))
        texts = []
        for batch in batches:
            texts.append(batch.filter(pa.compute.is_null(batch.column("sums"))))
            parts = batch.filter(pa.compute.is_valid(batch.column("sums")))
            for block, part in zip(parts.column("block").to_pylist(), parts.column("sums").to_pylist()):
                part = np.frombuffer(part, SUM)
                totals[block][part["text"]] += part["tokens"]
        for batch in texts:
            tokens = [totals[block][text] for block, text in zip(
                batch.column("block").to_pylist(), batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())], result.names)

    return (rows.mapInArrow(count_words, counted).repartition("piece", "deal")
            .mapInArrow(count_tokens, summed).repartition("block").mapInArrow(add_up, result))


def run_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of all ``documents`` by the word-level vocabulary in ``$TOKENIZER_DIR``.

    ``over_limit`` marks documents that don't fit a context of 2,048 tokens.
    """
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = token_counts(read_table(spark, root, "documents"), file)
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)
