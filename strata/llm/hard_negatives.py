"""Hard negatives for training an embedding model: rows of another label that score almost like a match.

Vectors are clustered by direction. Of a candidate, its length and its angle to a cluster's centre cap
its score with every anchor of the cluster at once, so the anchors of a cluster share one list of
candidates, sorted by that cap. Each anchor walks the list from the top and stops where no later
candidate can change its result. The result is exact. The same caps for whole clusters rule out
clusters before any of their rows are sent to the anchors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.stored import stored
from strata.llm.vector_search import usable, whole
from strata.session import read_table

# Centres are fitted to at most so many rows, one for every so many anchors up to the highest number.
# Rows are sent once to each cluster that needs them, so more clusters rule out more but send more.
SAMPLE, CLUSTER_ANCHORS, CLUSTERS = 8192, 512, 256
# A task compares about so many anchors with so many candidates, and takes so many at a time from the list.
ANCHORS, CANDIDATES, STEP = 2048, 16_384, 1024
# Scores beyond a long count as its smallest or largest value.
LEAST, MOST = -2 ** 63, 2 ** 63 - 1


def _directions(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)


def _angles(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(_directions(x) @ centres.T, -1, 1))


def centres_of(sample: np.ndarray, n: int) -> np.ndarray:
    """``n`` directions, or fewer, that the vectors of a sample gather around."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    points = _directions(sample)
    centres = np.unique(points[:n], axis=0)
    for _ in range(8):
        nearest = (points @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(np.linalg.norm(sums, axis=1, keepdims=True) > 1e-9, _directions(sums), centres)
    return centres


def _bands(marks: pd.Series, band: tuple[int, int] | None) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score that counts for each mark of each anchor; lines of unequal length are filled up."""
    low, high = (np.full((len(marks), max(map(len, marks))), x, object) for x in (1, 0))
    for i, mine in enumerate(marks):
        for j, mark in enumerate(map(int, mine)):
            low[i, j], high[i, j] = (-(-band[0] * mark // 100), band[1] * mark // 100) if band else (LEAST, MOST)
    return np.clip(low, LEAST, MOST).astype(np.int64), np.clip(high, LEAST, MOST).astype(np.int64)


def walk(anchors: pd.DataFrame, rows: pd.DataFrame, centre: np.ndarray, same_label: bool, k: int,
         band: tuple[int, int] | None = None) -> pd.DataFrame:
    """``(row, mark, vec_id, score)``: the ``k`` best of ``rows`` for each anchor and each of its marks.

    Both tables have row, vec_id, label and vector. Only rows of the anchor's label count, or only
    those of others. With a ``band``, the anchor's marks are scores, and only rows count that score
    between these two percentages of the mark. Ties go to the smaller vec_id. An anchor is never its
    own result.
    """
    rows = rows.sort_values(["vec_id", "row"], ascending=False, ignore_index=True)
    a, b = (np.stack(x["vector"].to_numpy()) for x in (anchors, rows))
    size_a, size_b = (np.linalg.norm(x.astype(np.float64), axis=1) for x in (a, b))
    angle_a, angle_b = (_angles(x.astype(np.float64), centre[None])[:, 0] for x in (a, b))
    # The slack covers the rounding of angles and lengths.
    caps = size_b * (np.cos(np.maximum(0, angle_b - angle_a.max())) + 1e-7)
    order = np.argsort(-caps, kind="stable")

    # A held row is one number: its score times the number of rows, plus its place, which is higher
    # for a smaller id. Very large vectors need whole numbers of any length for that.
    n, most = len(rows), size_a.max() * size_b.max()
    kind, none = (np.int64, LEAST) if most < 2.0 ** 53 and most * n < 2.0 ** 62 else (object, -2 ** 200)
    a, b = (x.astype(np.float64 if kind is np.int64 else object) for x in (a, b))
    labels = pd.factorize(pd.concat([anchors["label"], rows["label"]]))[0]
    label_a, label_b = labels[:len(a)], labels[len(a):]
    row_a, row_b = anchors["row"].to_numpy(), rows["row"].to_numpy()
    low, high = _bands(anchors["marks"], band)
    held = np.full((*low.shape, k), none, kind)
    # The score that a row has to reach; infinite where a mark allows none.
    need = np.where(low > high, np.inf, np.where(low == LEAST, -np.inf, low.astype(np.float64)))
    walking = np.arange(len(a))
    for at in range(0, n, STEP):
        walking = walking[size_a[walking] * caps[order[at]] + 1e-6 >= need[walking].min(axis=1)]
        if not len(walking):
            break
        part = order[at:at + STEP]
        scores = np.clip(a[walking] @ b[part].T, LEAST, MOST).astype(kind)
        fits = (label_a[walking][:, None] == label_b[part]) == same_label
        fits &= row_a[walking][:, None] != row_b[part]
        for j in range(low.shape[1]):
            ok = (fits & (scores >= need[walking, j, None]) & (scores >= low[walking, j, None])
                  & (scores <= high[walking, j, None]))
            hit = np.flatnonzero(ok.any(axis=1))
            keys = np.where(ok[hit], scores[hit] * n + part, none).astype(kind)
            best = np.sort(np.concatenate([held[walking[hit], j], keys], axis=1), axis=1)[:, -k:]
            held[walking[hit], j] = best
            full = best[:, 0] > none
            need[walking[hit[full]], j] = np.nextafter((best[full, 0] // n).astype(np.float64), -np.inf)
    i, j, place = np.nonzero(held > none)
    found = held[i, j, place]
    return pd.DataFrame({"row": row_a[i], "mark": j, "vec_id": rows["vec_id"].to_numpy()[(found % n).astype(np.int64)],
                         "score": (found // n).astype(np.int64)})


class _Clusters:
    """Rows dealt to clusters, and what is known of each cluster as a whole."""

    def __init__(self, rows: DataFrame):
        """``rows`` has vec_id, label, vector (whole numbers) and asks."""
        length, n = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count_if("asks")).first()
        even = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(length) - F.size("vector")))
        rows = rows.withColumn("vector", even)
        sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("vector").limit(SAMPLE).toPandas()["vector"]
        self.centres = centres = centres_of(np.array(sample.to_list(), np.float64).reshape(len(sample), length),
                                            min(CLUSTERS, 1 + n // CLUSTER_ANCHORS))

        def deal(batches):
            for batch in filter(len, batches):
                x = np.stack(batch["vector"]).astype(np.float64)
                angles = _angles(x, centres)
                yield batch.assign(cluster=angles.argmin(axis=1), angle=angles.min(axis=1),
                                   size=np.linalg.norm(x, axis=1))

        schema = f"row long, {rows.schema.simpleString()[7:-1]}, cluster int, angle double, size double"
        self.rows = stored(rows.select(F.monotonically_increasing_id().alias("row"), *rows.columns)
                           .mapInPandas(deal, schema), "clusters")
        known = self.rows.groupBy("cluster").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("asks"), F.max("angle").alias("angle"),
            F.max("size").alias("size")).toPandas().set_index("cluster").reindex(range(len(centres)), fill_value=0)
        self.angle, self.size, self.full = known["angle"].to_numpy(), known["size"].to_numpy(), known["rows"].to_numpy() > 0
        self.parts = {"asks": 1 + known["asks"] // ANCHORS, "rows": 1 + known["rows"] // CANDIDATES}

    def parts_of(self, kind: str, cluster: str) -> Column:
        """Into how many parts a cluster's anchors (``asks``) or rows are dealt."""
        return F.get(F.array(*[F.lit(int(n)) for n in self.parts[kind]]), F.col(cluster))

    def search(self, anchors: DataFrame, same_label: bool, k: int, band: tuple[int, int] | None = None,
               own: bool | None = None) -> DataFrame:
        """``walk`` of all ``anchors`` over all rows that can matter; ``k`` rows or more for each mark.

        Anchors have the columns of ``rows``, ``marks`` and ``need``, the lowest score that is of use.
        Only clusters whose cap reaches that score are searched, and of these only the anchor's own
        or only the others if ``own`` says so.
        """
        centres, angle, size, full = self.centres, self.angle, self.size, self.full

        def reach(batches):
            for batch in filter(len, batches):
                x = np.stack(batch["vector"]).astype(np.float64)
                caps = size * (np.maximum(0, np.cos(np.maximum(0, _angles(x, centres) - angle))) + 1e-7)
                met = full & (caps * batch["size"].to_numpy()[:, None] + 1e-6 >= batch["need"].to_numpy()[:, None])
                if own is not None:
                    met &= (batch["cluster"].to_numpy()[:, None] == np.arange(len(centres))) == own
                yield batch.assign(met=[np.flatnonzero(m) for m in met])

        deal = lambda parts, salt: F.pmod(F.xxhash64(F.lit(salt), "row"), parts).cast("int")
        asking = (anchors.mapInPandas(reach, f"{anchors.schema.simpleString()[7:-1]}, met array<int>")
                  .select("row", "vec_id", "label", "vector", "marks", F.col("cluster").alias("of"),
                          deal(self.parts_of("asks", "cluster"), 1).alias("of_part"), F.explode("met").alias("cluster")))
        asking = stored(asking, "anchors")
        sent = asking.withColumn("part", F.explode(F.sequence(F.lit(0), self.parts_of("rows", "cluster") - 1)))
        # At most one row for every two clusters.
        pairs = F.broadcast(asking.select(F.col("of").alias("of"), F.col("cluster").alias("cluster")).distinct())
        rows = (self.rows.withColumn("part", deal(self.parts_of("rows", "cluster"), 2)).join(pairs, "cluster")
                .select("row", "vec_id", "label", "vector", "of", "cluster", "part",
                        F.explode(F.sequence(F.lit(0), self.parts_of("asks", "of") - 1)).alias("of_part")))
        result = {"row": "int64", "mark": "int32", "vec_id": "int64", "score": "int64"}

        def task(key: tuple, anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
            if anchors.empty or rows.empty:
                return pd.DataFrame({name: pd.Series(dtype=kind) for name, kind in result.items()})
            return walk(anchors, rows, centres[key[0]], same_label, k, band)

        place = ["of", "of_part", "cluster", "part"]
        return sent.groupBy(*place).cogroup(rows.groupBy(*place)).applyInPandas(
            task, "row long, mark int, vec_id long, score long")


def _first(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows for each anchor and mark, with their ``rank`` from 1."""
    order = Window.partitionBy("row", "mark").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   band: tuple[int, int] = (50, 95)) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors`` has a long ``vec_id``, a ``label`` and ``vector``, an array of whole numbers. An
    anchor's positives are the ``positives`` other rows of its label with the highest inner product.
    For each of them come the ``negatives`` best rows of other labels that score between the two
    percentages of ``band`` of the positive's score. Ties go to the smaller id.

    Rows without an id, label or vector take no part. Repeated rows count each, and each copy of an
    anchor has results of its own. Shorter vectors count as filled up with zeros.
    """
    rows = vectors.select("vec_id", "label", "vector", F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    clusters = _Clusters(rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL"))
    anchors = clusters.rows.where("asks").withColumn("marks", F.array(F.lit(0).cast("long")))
    anything = F.lit(float("-inf"))
    # An anchor's own cluster tells what the others have to reach.
    near = stored(clusters.search(anchors.withColumn("need", anything), True, positives, own=True), "near")
    worst = (_first(near, positives).where(F.col("rank") == positives)
             .select("row", F.col("score").cast("double").alias("worst")))
    others = anchors.join(worst, "row", "left").withColumn("need", F.coalesce("worst", anything)).drop("worst")
    matches = stored(_first(near.union(clusters.search(others, True, positives, own=False)), positives), "matches")
    marks = matches.groupBy("row").agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))),
                                                   lambda x: x["score"]).alias("marks"))
    asking = anchors.drop("marks").join(marks, "row").withColumn(
        "need", F.array_min("marks").cast("double") * band[0] / 100)
    found = _first(clusters.search(asking, False, negatives, band), negatives)
    return (found.alias("n").join(matches.alias("p"), F.expr("n.row = p.row AND n.mark = p.rank - 1"))
            .join(anchors.alias("a"), F.expr("a.row = n.row"))
            .select(F.col("a.vec_id").alias("anchor_id"), F.col("p.vec_id").alias("positive_id"), "n.rank",
                    F.col("n.vec_id").alias("negative_id"), F.col("p.score").alias("positive_score"),
                    F.col("n.score").alias("negative_score")))


def run_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every fiftieth of the ``embeddings``, compared in 256ths.

    Every seventh row first moves to the next of ten labels, as labels of real data are not all right.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, root, "embeddings").where(usable("embedding")).select(
        "vec_id", label.alias("label"), whole("embedding", 256).alias("vector"))
    return hard_negatives(vectors, F.col("vec_id") % 50 == 0)
