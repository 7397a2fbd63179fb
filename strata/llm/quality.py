"""A quality classifier over simple statistics of documents.

Each document is described by a handful of numbers: how long its words are, how much of it is
capitals, digits or symbols, how often it repeats itself. Random Fourier features turn these into a
vector whose inner products approximate a Gaussian kernel, a ridge regression is fitted to the labels
on top, and isotonic regression turns its output into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.stored import stored
from strata.session import read_table

FEATURES = 160
# Width of the kernel in standard deviations of a statistic, and weight of the ridge penalty.
WIDTH, RIDGE = 3.0, 1e-2
FOLDS = 4
# Scores are calibrated in steps of one part in so many.
STEPS = 500
# A document passes from this probability on.
ACCEPTED = 0.7

_UPPER, _LOWER, _DIGIT = (np.arange(ord(a), ord(z) + 1) for a, z in ("AZ", "az", "09"))
_STOP = np.frombuffer(b".,;:'\"?-()", np.uint8)
_SYMBOL = np.setdiff1d(np.arange(33, 127), np.concatenate([_UPPER, _LOWER, _DIGIT, _STOP]))


def statistics(text: bytes | None) -> list[float]:
    """The numbers that describe a UTF-8 text; an empty one has zeros."""
    text = text or b""
    words, lines = text.split(), text.splitlines()
    n, size = max(1, len(words)), max(1, len(text))
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    times = Counter(words)
    return [
        np.log1p(len(words)), np.log1p(len(text) / n), len(text) / n / 10,
        seen[_UPPER].sum() / size, seen[_DIGIT].sum() / size, seen[_STOP].sum() / size,
        np.sqrt(seen[_SYMBOL].sum() / size), seen[_SYMBOL].max() / size, seen[128:].sum() / size,
        len(times) / n, max(times.values(), default=0) / n, np.sqrt(sum(map(eq, words, words[1:])) / n),
        np.log1p(len(words) / max(1, len(lines))), len(set(lines)) / max(1, len(lines)),
        seen[ord(".")] / n,
    ]


def document_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, stats)`` for each row of ``docs``."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [statistics(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(stats, pa.list_(pa.float64()))], ["doc_id", "stats"])

    return rows.mapInArrow(task, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                 "stats array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)) if len(column) else np.empty((0, 0))


@dataclass
class Quality:
    """A fitted classifier. ``weights`` has one row for each fold left out and, last, one for all."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        x = np.clip((stats - self.mean) / self.scale, -8, 8)
        waves = np.cos(x @ self.waves + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(x), 1))])

    def raw(self, stats: np.ndarray, fold: np.ndarray | int = -1) -> np.ndarray:
        return np.clip((self.features(stats) * self.weights[fold]).sum(axis=1), 0, 1)

    def chance(self, stats: np.ndarray) -> np.ndarray:
        """Probability that a text is good."""
        return np.interp(self.raw(stats), self.steps, self.chances)


def _summed(labelled: DataFrame, model: Quality) -> np.ndarray:
    """The normal equations of each fold: every task sums its rows, Spark sums the tasks' entries."""
    size = FEATURES + 2  # the features, a constant, and the label

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, size, size))
        for batch in batches:
            if batch.num_rows:
                z = np.hstack([model.features(_matrix(batch.column("stats"))),
                               batch.column("label").to_numpy()[:, None]])
                fold = batch.column("fold").to_numpy()
                for k in range(FOLDS):
                    total[k] += z[fold == k].T @ z[fold == k]
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], ["at", "value"])

    entries = labelled.mapInArrow(task, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    found = entries.toPandas().sort_values("at")
    total = np.zeros(FOLDS * size * size)
    total[found["at"]] = found["value"]
    return total.reshape(FOLDS, size, size)


def _rising(good: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Isotonic regression of shares ``good / n``: neighbours out of order are pooled."""
    pools: list[list[float]] = []
    for g, m in zip(good, n):
        pools.append([g, m, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            g, m, k = pools.pop()
            pools[-1] = [pools[-1][0] + g, pools[-1][1] + m, pools[-1][2] + k]
    return np.concatenate([np.full(int(k), g / m) for g, m, k in pools])


def fit_quality(labelled: DataFrame, seed: int = 42) -> Quality:
    """Fit the classifier to ``labelled (doc_id, stats, label)`` with labels 0 and 1.

    The calibration uses, for each row, a regression that left its fold out. Without labelled rows
    every text gets probability 1, so that nothing is rejected for want of labels.
    """
    rows = labelled.select("stats", F.col("label").cast("double").alias("label"),
                           F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int").alias("fold"))
    width = len(statistics(b""))
    facts = rows.agg(*[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(width)]).first()
    if facts[0] is None:
        return Quality(np.zeros(width), np.ones(width), np.zeros((width, 1)), np.zeros(1), np.zeros((1, 2)),
                       np.array([0.0]), np.array([1.0]))
    random = np.random.default_rng(seed)
    model = Quality(np.array(facts[:width]), np.maximum(facts[width:], 1e-6),
                    random.normal(0, 1 / WIDTH, (width, FEATURES)), random.uniform(0, 2 * np.pi, FEATURES),
                    np.zeros((FOLDS + 1, FEATURES + 1)), np.array([0.0]), np.array([0.0]))
    sums = _summed(rows, model)
    for k in range(FOLDS + 1):
        total = sums.sum(axis=0) - (sums[k] if k < FOLDS else 0)
        model.weights[k] = np.linalg.solve(total[:-1, :-1] + RIDGE * np.eye(FEATURES + 1), total[:-1, -1])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                raw = model.raw(_matrix(batch.column("stats")), batch.column("fold").to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.round(raw * STEPS).astype(np.int64)), batch.column("label")], ["step", "label"])

    steps = (rows.mapInArrow(score, "step long, label double").groupBy("step")
             .agg(F.sum("label").alias("good"), F.count(F.lit(1)).alias("n")).toPandas().sort_values("step"))
    model.steps = steps["step"].to_numpy() / STEPS
    model.chances = _rising(steps["good"].to_numpy(), steps["n"].to_numpy())
    return model


def quality_scores(stats: DataFrame, model: Quality) -> DataFrame:
    """``(doc_id, score)`` for each row of ``stats``: the probability that the text is good."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(model.chance(_matrix(batch.column("stats"))))],
                    ["doc_id", "score"])

    return stats.mapInArrow(task, f"doc_id {stats.schema['doc_id'].dataType.simpleString()}, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are kept for measuring: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, score)`` for each row of ``docs``, learned from ``labels (doc_id, quality)``.

    Labels of held-out documents, null labels, and labels without a document are not used. A null
    text counts as empty. Rows that repeat an id, or have a null one, are each scored.
    """
    stats = stored(document_statistics(docs), "statistics")
    known = labels.where(~held_out() & F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").alias("label"))
    return quality_scores(stats, fit_quality(stats.join(known, "doc_id")))


def accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are good with a probability of at least ``ACCEPTED``.

    Rows that share an id stay or go together, by the best of them.
    """
    kept = (scored(docs, labels).where(F.col("score") >= ACCEPTED)
            .select(F.col("doc_id").alias("kept_id")).distinct())
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all ``documents`` as their ``labels`` mark it."""
    scores = scored(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
