"""Table operators against brute-force answers on small hand-built rows."""

import random

from pyspark.sql import functions as F

from strata.operators.joins import distinct_by
from strata.operators.ranking import dense_ids, top_k, top_k_with_ties, with_position
from strata.operators.rows import rows_where


def test_top_k_with_ties_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, 1, 2, 3, 4, 5, 5])) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, rate int").repartition(7)
    got = sorted((r.id, r.rate, r.rank) for r in top_k_with_ties(df, "rate", 10).collect())
    rated = [(i, v) for i, v in rows if v is not None]
    want = sorted((i, v, 1 + sum(1 for _, w in rated if w > v)) for i, v in rated)
    want = [t for t in want if t[2] <= 10]
    assert got == want


def test_top_k_with_ties_on_empty_and_all_null(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id int, rate int")
    assert top_k_with_ties(df, "rate", 3).count() == 0


def test_with_position_numbers_in_order(spark):
    rng = random.Random(5)
    rows = [(f"k{rng.randrange(50)}", rng.randrange(10)) for _ in range(400)]
    df = spark.createDataFrame(rows, "k string, n int").repartition(5)
    order = [F.col("n").desc(), F.col("k").asc()]
    got = [(r.pos, r.k, r.n) for r in with_position(df, order).collect()]
    want = sorted(rows, key=lambda t: (-t[1], t[0]))
    assert [p for p, _, _ in got] == list(range(1, len(rows) + 1))
    assert [(k, n) for _, k, n in got] == want


def test_dense_ids_are_a_bijection(spark):
    df = spark.createDataFrame([(x,) for x in ["0123", "123", "a", "a", "b", ""]], "k string")
    got = {r.k: r.i for r in dense_ids(df.repartition(3), "k", "i").collect()}
    assert set(got) == {"0123", "123", "a", "b", ""}
    assert sorted(got.values()) == list(range(5))


def test_rows_where_keeps_types_and_drops_the_rest(spark):
    df = spark.createDataFrame([(1, "a", True), (2, None, False), (3, "c", None)],
                               "n long, s string, ok boolean")
    out = rows_where(df, "ok", ["n", "s"])
    assert out.schema.simpleString() == "struct<n:bigint,s:string>"
    assert [tuple(r) for r in out.collect()] == [(1, "a")]


def test_distinct_by_keeps_one_row_a_key(spark):
    df = spark.createDataFrame([("1", "F"), ("1", "F"), ("2", None)], "u string, s string")
    assert sorted(tuple(r) for r in distinct_by(df, "u").collect()) == [("1", "F"), ("2", None)]


def test_top_k_orders_and_limits(spark):
    df = spark.createDataFrame([(i % 4, i) for i in range(20)], "g int, i int")
    got = [tuple(r) for r in top_k(df, [F.col("g").desc(), F.col("i").asc()], 3).collect()]
    assert got == [(3, 3), (3, 7), (3, 11)]
