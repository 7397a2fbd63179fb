"""Exact nearest vectors by inner product, with most pairs ruled out by a table of distances.

Some vectors serve as pivots, and every vector's distance to each pivot is kept beside it. By the
triangle inequality two vectors are at least as far apart as their distances to any pivot differ,
which caps their inner product. A query looks at its candidates in the order of these caps and
stops where no cap reaches the worst score it already holds, so the result is exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.stored import stored
from strata.session import read_table

PIVOTS = 32
# Vectors are compared in blocks of about so many queries and candidates.
QUERY_ROWS, CANDIDATE_ROWS = 1024, 8192
# Candidates evaluated first, those with the highest caps; each further step takes twice as many.
FIRST = 256
# Whole numbers up to here are exact as floats.
EXACT = {np.float32: 2.0 ** 24, np.float64: 2.0 ** 53}
# Scores beyond a long count as its smallest or largest value.
LONG = (-2 ** 63, 2 ** 63 - 1)


def whole(vector: str, factor: int = 64) -> Column:
    """A vector as whole numbers: each component times ``factor``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor))


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        cut = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= cut)
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def search_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best candidates in ``rows`` for each query; both have row, vec_id, vector, far."""
    a, b = (np.stack(x["vector"]) for x in (queries, rows))
    size_a, size_b = ((x.astype(np.float64) ** 2).sum(axis=1) for x in (a, b))
    # The smallest type that holds every product exactly.
    most = np.sqrt(size_a.max() * size_b.max())
    kind = next((t for t, limit in EXACT.items() if most < limit), object)
    a, b = a.astype(kind), b.astype(kind)
    far_a, far_b = (np.stack(x["far"]).astype(np.float32) for x in (queries, rows))
    # The slack covers the rounding of the distances.
    slack = 1e-6 * (np.float64(far_a.max()) + far_b.max()) ** 2 + 1e-6
    far_b, half_b = np.ascontiguousarray(far_b.T), size_b / 2 + slack
    ids, numbers, found = rows["vec_id"].to_numpy(), rows["row"].to_numpy(), []
    for i, me in enumerate(queries["row"]):
        apart = np.zeros(len(b), np.float32)
        for mine, theirs in zip(far_a[i], far_b):
            np.maximum(apart, np.abs(theirs - mine), out=apart)
        caps = half_b + size_a[i] / 2 - apart.astype(np.float64) ** 2 / 2
        left, best, scores, step = np.flatnonzero(numbers != me), np.empty(0, int), np.empty(0, kind), FIRST
        while len(left):
            # Those with the highest caps come next; then whatever cannot reach the worst held score goes.
            split = np.argpartition(-caps[left], step) if len(left) > step else np.arange(len(left))
            part, left = left[split[:step]], left[split[step:]]
            new = b[part] @ a[i]
            both = np.concatenate([scores, new if kind is not object else np.clip(new, *LONG)])
            places = np.concatenate([best, part])
            top = _best(both, ids[places], k)
            best, scores, step = places[top], both[top], 2 * step
            if len(best) == k and scores[-1] > LONG[0]:
                left = left[caps[left] >= scores[-1]]
        found.append((np.full(len(best), me), ids[best], scores.astype(np.int64)))
    return pd.DataFrame(dict(zip(("query", "vec_id", "score"), map(np.concatenate, zip(*found)))))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query its ``k`` best other vectors.

    ``vectors`` has a long ``vec_id`` and ``vector``, an array of whole numbers; the score is the
    inner product, ties go to the smaller id. Repeated rows count each: a copy of a query is a
    candidate like any other, and has results of its own. Shorter vectors count as filled up with
    zeros. Rows without an id or vector take no part.

    Queries and candidates are dealt into blocks, and every block of queries meets every block of
    candidates in a task of its own, which keeps ``k`` rows a query.
    """
    rows = vectors.select("vec_id", "vector", F.coalesce(is_query, F.lit(False)).alias("asks")).where(
        "vec_id IS NOT NULL AND vector IS NOT NULL")
    length = rows.agg(F.max(F.size("vector"))).first()[0]
    if length is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(
        F.lit(0).cast("long"), F.lit(length) - F.size("vector"))))
    pivots = np.array([r["vector"] for r in rows.select("vector").distinct().orderBy(
        F.xxhash64("vector")).limit(PIVOTS).collect()], dtype=np.float64)

    def measure(batches):
        for batch in batches:
            if len(batch):
                x = np.stack(batch["vector"]).astype(np.float64)
                far = [np.sqrt(((x - p) ** 2).sum(axis=1)) for p in pivots]
                yield batch.assign(far=list(np.stack(far, axis=1)))

    numbered = rows.select(F.monotonically_increasing_id().alias("row"), "*")
    table = stored(numbered.mapInPandas(
        measure, "row long, vec_id long, vector array<long>, asks boolean, far array<double>"), "pivots")
    n = table.agg(F.count_if("asks").alias("asks"), F.count(F.lit(1)).alias("all")).first()
    across, down = -(-n["asks"] // QUERY_ROWS) or 1, -(-n["all"] // CANDIDATE_ROWS) or 1
    deal = lambda blocks, salt: F.pmod(F.xxhash64("row", F.lit(salt)), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    queries = table.where("asks").withColumn("x", deal(across, 1)).withColumn("y", every(down))
    others = table.withColumn("y", deal(down, 2)).withColumn("x", every(across))

    def search(asking: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or rows.empty:
            return pd.DataFrame({"query": [], "vec_id": [], "score": []}, dtype=np.int64)
        return search_block(asking, rows, k)

    found = queries.groupBy("x", "y").cogroup(others.groupBy("x", "y")).applyInPandas(
        search, "query long, vec_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    ids = table.where("asks").select(F.col("row").alias("query"), F.col("vec_id").alias("query_id"))
    return best.join(ids, "query").select("query_id", "rank", "vec_id", "score")


def run_vector_search(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of every twentieth one, as whole numbers in 64ths."""
    vectors = read_table(spark, root, "embeddings").where(usable("embedding"))
    return top_inner_products(vectors.select("vec_id", whole("embedding").alias("vector")),
                              F.col("vec_id") % 20 == 0)
