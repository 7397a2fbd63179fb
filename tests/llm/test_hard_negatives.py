"""Hard negatives against a comparison of all rows; the vectors are random."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import hard_negatives
from strata.session import read_table
from tests.helpers import data_dir

SCHEMA = "vec_id long, label int, vector array<long>, row string"


def plain_negatives(rows, is_anchor, positives=5, negatives=3, low=50, high=95):
    """Every anchor against every row, in whole numbers of any size."""
    rows = [r for r in rows if None not in r[:3]]
    found = []
    for i, (vec_id, label, vector, *_) in enumerate(rows):
        if not is_anchor(vec_id):
            continue
        scores = [(-sum(x * y for x, y in zip(vector, other[2])), other[0], other[1])
                  for j, other in enumerate(rows) if j != i]
        scores = sorted((max(-(2 ** 63 - 1), min(2 ** 63, s)), *rest) for s, *rest in scores)
        for score, positive, _ in [s for s in scores if s[2] == label][:positives]:
            near = [(n, o) for n, o, other in scores if other != label and low * -score <= 100 * -n <= high * -score]
            found += [(vec_id, positive, rank + 1, o, -score, -n) for rank, (n, o) in enumerate(near[:negatives])]
    return sorted(found)


def around(rng, n, centres, spread):
    """Vectors near a few centres, and labels that mostly follow them."""
    middle = rng.normal(size=(centres, 12))
    at = rng.integers(0, centres, n)
    vectors = np.floor(100 * (middle[at] + spread * rng.normal(size=(n, 12)))).astype(int)
    return [(i, int(a if rng.random() < 0.7 else rng.integers(0, 4)) % 4, v.tolist(), "x")
            for i, (a, v) in enumerate(zip(at, vectors))]


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, spread):
    for name, value in {"CLUSTER_ANCHORS": 30, "ANCHORS": 40, "CANDIDATES": 150, "STEP": 16}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rows = around(np.random.default_rng(4), 500, 6, spread)
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, lambda i: i % 5 == 0)


def test_hard_negatives_of_odd_rows(spark):
    """Ties, copies, unequal and huge vectors, zeros, a label of one row, and missing values."""
    rng = random.Random(3)
    rows = [(i % 40, i % 3, [rng.randint(-3, 3) for _ in range(4)], None) for i in range(60)]
    rows += [(100, 1, [2, 2], "a"), (101, 0, [0, 0, 0, 0], "b"), (102, 9, [1, 1, 1, 1], "c"), (103, 1, [2 ** 62, 5, 0, 2 ** 62], "d"),
             (105, 2, [2 ** 62 - 1, 5, 0, 7], "d"), (None, 1, [1, 1, 1, 1], ""), (107, None, [1, 1, 1, 1], ""), (110, 1, None, "")]
    table = spark.createDataFrame(rows + rows[:2], SCHEMA)
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows + rows[:2], lambda i: i % 5 == 0)
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(table, F.lit(False)).count() == 0


def test_query_equals_all_pairs(spark):
    folder = data_dir("sf0.01")
    rows = [(r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, np.floor(256 * np.array(r.embedding, float)).astype(int).tolist())
            for r in read_table(spark, folder, "embeddings").collect()
            if r.label is not None and r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)]
    got = hard_negatives.run_hard_negatives(spark, folder)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, lambda i: i % 50 == 0)
