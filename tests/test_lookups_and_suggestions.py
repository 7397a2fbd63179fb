"""Lookups by either key, and suggestions against a solved system of equations; the rows are made up."""

import random

import numpy as np
import pytest

from strata.plans import suggestions
from strata.session import read_table
from strata.sources import grid
from tests.helpers import data_dir


def test_either_lookup_reads_a_part_of_the_files(spark, tmp_path):
    rng, path = random.Random(5), str(tmp_path / "grid")
    # a movie with a third of all ratings, and a busy viewer
    rows = [("busy" if i % 9 == 0 else f"u{rng.randrange(500)}", "hit" if i % 3 == 0 else f"m{rng.randrange(300)}", i % 5 + 1)
            for i in range(20_000)] + [(None, "m1", 1), ("u1", None, 2)]
    grid.write_grid(spark.createDataFrame(rows, "userid string, movieid string, rate int"), path, ("userid", "movieid"))
    for key, at in (("userid", 0), ("movieid", 1)):
        for value in {r[at] for r in rows[:30]} - {None} | {"nobody"}:
            assert sorted(map(tuple, grid.look_up(spark, path, key, value).collect())) == sorted(r for r in rows if r[at] == value)
            read, files = grid.files_read(spark, path, key, value)
            assert files >= 64 and read <= files / 4


def solved(ratings, userid):
    """Scores by solving for the state in which a step changes nothing."""
    links = sorted({("u" + u, "m" + m) for u, m, rate in ratings if rate == 5})
    nodes = {n: i for i, n in enumerate(sorted({x for link in links for x in link}))}
    steps = np.zeros((len(nodes), len(nodes)))
    for a, b in links:
        steps[nodes[a], nodes[b]] = steps[nodes[b], nodes[a]] = 1
    steps /= steps.sum(axis=1, keepdims=True)
    start = np.zeros(len(nodes))
    start[nodes["u" + userid]] = 0.15
    scores = np.linalg.solve(np.eye(len(nodes)) - 0.85 * steps.T, start)
    seen = {"m" + m for u, m, _ in ratings if u == userid}
    return {n[1:]: scores[i] for n, i in nodes.items() if n[0] == "m" and n not in seen and scores[i] > 1e-15}


def assert_near(got, want):
    assert got.keys() == want.keys()
    assert all(abs(got[m] / s - 1) < 0.01 for m, s in want.items())


def test_suggestions_equal_the_solved_walk(spark):
    rng = random.Random(3)
    # two groups of viewers with a single link between them, and a third group that nothing leads to
    rows = [(f"{g}{rng.randrange(12)}", f"{g}{rng.randrange(15)}", rng.choice([5, 5, 5, 3, None])) for g in (1, 2, 3) for _ in range(90)]
    rows += [("10", "20", 5), ("10", "20", 5), ("99", "11", 4)]
    ratings = spark.createDataFrame(rows, "userid string, movieid string, rate int")
    movies = spark.createDataFrame([("11", "x" * 40)], "movieid string, moviename string")
    got = suggestions.suggestions(ratings, movies, "10").collect()
    assert_near({r.movieid: r.score for r in got}, solved(rows, "10"))
    assert all(r.moviename == ("x" * 32 if r.movieid == "11" else None) for r in got)
    assert suggestions.suggestions(ratings, movies, "99").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_suggestions_from_the_tables(spark, folder):
    rows = [tuple(r) for r in read_table(spark, data_dir(folder), "ratings").select("userid", "movieid", "rate").collect()]
    userid = max((u for u, _, rate in rows if rate == 5), key=str.encode)
    got = suggestions.run_suggestions(spark, data_dir(folder)).collect()
    assert_near({r.movieid: r.score for r in got}, solved([(u, m, r) for u, m, r in rows], userid))
