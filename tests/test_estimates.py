"""Approximate answers stay within their stated error bounds; the rating model beats a baseline.

Each is checked against an exact brute-force count over the same table.
"""

import math

import pytest
from pyspark.sql import functions as F
from strata.plans import model, ratings, traffic
from strata.session import read_table
from tests.helpers import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_raters_within_bounds(spark, folder):
    root = data_dir(folder)
    est = {r.movieid: r.est_raters for r in ratings.run_approx_distinct_raters(spark, root).collect()}
    exact = {r.movieid: r.n for r in read_table(spark, root, "ratings").groupBy("movieid")
             .agg(F.countDistinct("userid").alias("n")).collect()}
    assert set(est) == set(exact)
    rel = [(est[m] - exact[m]) / exact[m] for m in exact]
    assert max(abs(x) for x in rel) <= 0.10
    assert math.sqrt(sum(x * x for x in rel) / len(rel)) <= 0.02


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_byte_quantiles_within_rank_bound(spark, folder):
    root = data_dir(folder)
    values = sorted(r.b for r in traffic.traffic_records(read_table(spark, root, "traffic_lines"))
                    .select((F.col("up") + F.col("down")).alias("b")).collect())
    n = len(values)
    rows = {r.q: r.value for r in traffic.run_byte_quantiles(spark, root).collect()}
    assert sorted(rows) == [0.5, 0.9, 0.99]
    for q, v in rows.items():
        # Some rank of the value (repeats give a range of ranks) lies within 1% of N of q*N.
        lo = sum(1 for x in values if x < v) + 1
        hi = sum(1 for x in values if x <= v)
        assert hi >= lo, "the value must occur among the lines"
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_rating_model_beats_global_mean(spark):
    root = data_dir("sf0.01")
    train, test = model.split_pairs(read_table(spark, root, "ratings"))
    scored = model.fit_and_predict(train, test)
    assert scored.count() == test.count()
    assert scored.where((F.col("prediction") < 1) | (F.col("prediction") > 5)).count() == 0
    mean = train.agg(F.avg("rate")).first()[0]
    baseline = test.where("rate is not null").select(
        F.sqrt(F.avg(F.pow(F.col("rate") - F.lit(mean), 2)))).first()[0]
    assert model.rmse(scored).first()[0] < baseline
