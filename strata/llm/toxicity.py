"""A toxicity classifier from weak supervision.

Hand-made labels are few, so most of the signal comes from voters: word lists and simple patterns that
each fire on some toxic texts and stay silent otherwise, and one that fires where no list has a word.
A generative model estimates, over all documents, how often each voter is right and which voters
repeat each other, and gives every document a probability of being toxic. A linear classifier is trained
on these probabilities, those of documents without a label included, and it alone scores the documents.

The word lists are learned: words and word beginnings that occur in labelled toxic texts far more
often than chance explains, so they follow the language of the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.stored import stored
from strata.session import read_table

# The lists and the label model are learned from at most this many labelled documents.
SAMPLE = 20_000
# Words and word beginnings that the classifier knows, dealt to so many lists.
MARKS, LISTS = 256, 12
STEMS = (4, 5)
# How much more likely than by chance a word's spread over toxic and other texts has to be,
# as a natural logarithm and beside the number of words that were tried.
EVIDENCE = 2.0

_WORD = re.compile(r"[^\W\d_]+")
_HIDDEN = re.compile(r"[^\W\d_][*@#$%]{2,}[^\W\d_]")
# Each pattern fires on texts that shout, insist, repeat themselves or hide letters.
PATTERNS = [
    lambda text, words: sum(w.isupper() for w in text.split()) > 0.5 * max(1, len(words)),
    lambda text, words: text.count("!") > 0.2 * max(1, len(words)),
    lambda text, words: len(words) > 20 and len(set(words)) < 0.3 * len(words),
    lambda text, words: bool(_HIDDEN.search(text)),
]
# The last voter speaks for texts without any listed word.
VOTERS = LISTS + len(PATTERNS) + 1


def marks_of(words: list[str]) -> set[str]:
    """The distinct lower-case words, and the beginnings of longer ones with a trailing ``*``."""
    distinct = set(words)
    return distinct.union(*({w[:n] + "*" for w in distinct if len(w) > n} for n in STEMS))


def _copy_key(text: str) -> int:
    """Equal for most near copies of a text: the smallest hash of three words in a row."""
    words = text.split()
    return min(map(hash, zip(words, words[1:], words[2:])), default=hash(text))


def toxic_marks(sample: DataFrame) -> tuple[list[str], np.ndarray]:
    """Marks of toxic texts in ``sample (text, toxic)``, surest first, and their shares in both classes.

    Near copies count once, or the rare words of one much copied text would look like marks.
    """
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(copy=batch["text"].map(_copy_key))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n: tuple[Counter, Counter] = (Counter(), Counter())
            for text, toxic in zip(batch["text"], batch["toxic"]):
                n[toxic].update(marks_of(_WORD.findall(text.lower())))
                n[toxic][""] += 1
            both = pd.DataFrame({"toxic": pd.Series(n[1], dtype=float), "clean": pd.Series(n[0], dtype=float)})
            yield both.fillna(0).rename_axis("mark").reset_index()

    single = (sample.mapInPandas(keys, "text string, toxic int, copy long")
              .dropDuplicates(["copy", "toxic"]).select("text", "toxic"))
    counts = stored(single.mapInPandas(count, "mark string, toxic double, clean double")
                    .groupBy("mark").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
                    .where("toxic >= 2"), "marks")
    every = counts.where("mark = ''").first()
    if every is None:
        return [], np.zeros((0, 2))
    n1, n0 = every["toxic"], max(every["clean"], 1.0)
    base = n1 / (n1 + n0)
    seen = F.col("toxic") + F.col("clean")
    share = F.col("toxic") / seen
    gain = (F.col("toxic") * F.log(share / base)
            + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - base))).otherwise(0.0))
    tried = max(2, counts.count())
    best = (counts.where("mark != ''").withColumn("gain", gain)
            .where((share > max(0.5, 2 * base)) & (F.col("gain") > EVIDENCE + np.log(tried)))
            .orderBy(F.desc("gain"), "mark").limit(MARKS).toPandas())
    best = best.assign(share=best["toxic"] / (best["toxic"] + best["clean"])).sort_values(
        ["share", "gain", "mark"], ascending=False)
    return best["mark"].tolist(), best[["toxic", "clean"]].to_numpy() / [n1, n0]


def votes(docs: DataFrame, marks: list[str]) -> DataFrame:
    """``(doc_id, marks, votes)`` for each row of ``docs (doc_id, text)``.

    ``marks`` are the places of the marks it has, ``votes`` has a bit for each voter that fires.
    """
    place = {m: i for i, m in enumerate(marks)}

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, fired = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                words = _WORD.findall(text.lower())
                has = sorted(place[m] for m in marks_of(words) if m in place)
                bits = {i * LISTS // len(marks) for i in has}
                bits |= {LISTS + i for i, fires in enumerate(PATTERNS) if fires(text, words)}
                bits |= set() if has else {VOTERS - 1}
                found.append(has)
                fired.append(sum(1 << b for b in bits))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.list_(pa.int32())), pa.array(fired, pa.int64())],
                ["doc_id", "marks", "votes"])

    return docs.mapInArrow(task, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                 "marks array<int>, votes long")


def _fired(votes: np.ndarray) -> np.ndarray:
    return (votes[:, None] >> np.arange(VOTERS) & 1).astype(float)


class LabelModel:
    """How likely each voter fires on toxic and on other texts, and how much it repeats the others.

    Expectation maximisation over how often each combination of votes occurs. Labelled documents
    take part with their labels. A silent voter says nothing: texts are short, and a toxic one has
    words from few of the lists. A voter that goes along with others within a class, beyond what the
    class explains, counts for less.
    """

    def __init__(self, votes: np.ndarray, times: np.ndarray, known: np.ndarray, toxic: np.ndarray):
        fires, anchor = _fired(votes), _fired(known)
        # row 0: other texts, row 1: toxic texts
        sure = np.stack([1 - toxic, toxic]).astype(float)
        firing, size = sure @ anchor, sure.sum(axis=1)
        self.trust = np.ones(VOTERS)
        self.prior = (size + 1) / (size.sum() + 2)
        self.rates = (firing + [[0.01], [0.5]]) / (size[:, None] + 1)
        for turn in range(60):
            share = np.stack([1 - (p := self.posterior(votes)), p]) * times
            total = share.sum(axis=1) + size
            self.rates = (share @ fires + firing + [[0.01], [0.5]]) / (total[:, None] + 1)
            self.prior = total / total.sum()
            if turn == 29:
                self.trust = self._independence(fires, share)

    def _independence(self, fires: np.ndarray, share: np.ndarray) -> np.ndarray:
        beyond = np.zeros((VOTERS, VOTERS))
        for weight, rate in zip(share, self.rates):
            apart = fires - rate
            cov = (apart * weight[:, None]).T @ apart / max(weight.sum(), 1)
            spread = np.sqrt(np.maximum(np.diag(cov), 1e-9))
            beyond = np.maximum(beyond, cov / np.outer(spread, spread))
        np.fill_diagonal(beyond, 0)
        return 1 / (1 + np.clip(beyond, 0, 1).sum(axis=1))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of being toxic for each combination of votes."""
        fires, rates = _fired(votes), np.clip(self.rates, 1e-6, 1 - 1e-6)
        odds = np.log(self.prior[1] / self.prior[0]) + fires @ (self.trust * np.log(rates[1] / rates[0]))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def linear_weights(cases: DataFrame, n_marks: int, penalty: float = 1e-5) -> np.ndarray:
    """Logistic regression of ``chance`` on the presence of marks; the last weight is the constant.

    ``cases`` has ``(marks, chance, times)``: which marks, how likely such a text is toxic, and how many
    there are. Each counts as toxic to the extent of its chance, and as harmless for the rest.
    """
    # A place more than needed, as there may be no marks at all.
    features = F.udf(lambda has: Vectors.sparse(n_marks + 1, has, [1.0] * len(has)), VectorUDT())
    both = F.array(F.struct(F.lit(1.0).alias("label"), (F.col("times") * F.col("chance")).alias("weight")),
                   F.struct(F.lit(0.0).alias("label"), (F.col("times") * (1 - F.col("chance"))).alias("weight")))
    rows = cases.select(features("marks").alias("features"), F.inline(both))
    fitted = LogisticRegression(weightCol="weight", regParam=penalty, standardization=False, maxIter=100).fit(rows)
    return np.append(fitted.coefficients.toArray()[:-1], fitted.intercept)


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are kept for measuring: a fifth, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``(doc_id, score)`` for each row of ``docs``, learned from ``labels (doc_id, toxic)``.

    Labels of held-out documents and null labels are not used; of the others, ``SAMPLE`` at most, by
    a hash of the id. A null text counts as empty. Rows that repeat an id, or have a null one, are
    each scored. Without labelled toxic texts every document gets a score near 0.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    chosen = (labels.where(~held_out() & F.col("toxic").isin(0, 1))
              .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(SAMPLE))
    sample = stored(rows.join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled")
    marks, _ = toxic_marks(sample)
    voted = stored(votes(rows, marks), "votes")
    known = voted.join(F.broadcast(chosen), "doc_id").select("votes", "toxic").toPandas()
    # At most one row for each combination of voters.
    times = voted.groupBy("votes").count().toPandas()
    if not len(known):
        return voted.select("doc_id", F.lit(0.0).alias("score"))
    model = LabelModel(times["votes"].to_numpy(), times["count"].to_numpy(), known["votes"].to_numpy(),
                       known["toxic"].to_numpy())
    chances = docs.sparkSession.createDataFrame(
        times.assign(chance=model.posterior(times["votes"].to_numpy()))[["votes", "chance"]])
    cases = voted.groupBy("marks", "votes").agg(F.count(F.lit(1)).alias("times")).join(F.broadcast(chances), "votes")
    weights = linear_weights(stored(cases, "cases"), len(marks))
    each = F.array(*[F.lit(float(w)) for w in weights])
    odds = F.aggregate("marks", F.lit(float(weights[-1])), lambda total, m: total + F.element_at(each, m + 1))
    return voted.select("doc_id", (1 / (1 + F.exp(-odds))).alias("score"))


def run_toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all ``documents`` as their ``labels`` mark it."""
    scores = toxicity_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
