"""Repeated lines and fill-in-the-middle texts against plain versions; the texts are made up."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from strata.llm import infilling, repeated_lines
from strata.session import read_table
from tests.helpers import data_dir

SCHEMA = "doc_id long, text string, places string, n long"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def key_of(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip("\x20\t\n\x0b\x0c\r"))


def plain_lines(rows, least_documents=2, least_chars=10):
    """``(lines, dropped, kept)`` for each of ``rows``; a missing id is larger than any other."""
    rows = [(float("inf") if i is None else i, (text or "").split("\n")) for i, text in rows]
    holders = defaultdict(set)
    for i, lines in rows:
        for line in lines:
            holders[key_of(line)].add(i)
    keep = lambda i, key: len(key) < least_chars or len(holders[key]) < least_documents or min(holders[key]) == i
    kept = [[x for x in lines if keep(i, key_of(x))] for i, lines in rows]
    return [(len(lines), len(lines) - len(k), "\n".join(k)) for (_, lines), k in zip(rows, kept)]


def made_up_documents():
    rng = random.Random(9)
    lines = ["Subscribe to our NEWSLETTER", " subscribe to our newsletter\r", "ÉCOLE primaire publique", "école primaire publique",
             "short", "", "\t", "ten chars!", "all rights reserved 𝄞"] + [f"only line number {i}" for i in range(30)]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(8)))) for i in range(80)]
    rows += rows[:3] + [(5, "ten chars!\nanother part of the fifth document"), (None, "ten chars!"), (None, "no id, but a line"),
                        (90, "no id, but a line"), (91, None), (92, "x" * 300_000 + "\n" * 5000 + "ten chars!")]
    return rows


@pytest.mark.parametrize("documents, chars", [(2, 10), (4, 5)])
def test_repeated_lines_equal_a_plain_count(spark, monkeypatch, documents, chars):
    monkeypatch.setattr(repeated_lines, "COMMON", 20)
    rows = made_up_documents()
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = repeated_lines.without_repeated_lines(table, documents, chars).collect()
    want = Counter((i, *x) for (i, _), x in zip(rows, plain_lines(rows, documents, chars)))
    assert Counter((r.doc.doc_id, r.n_lines, r.n_dropped, r.kept) for r in got) == want
    assert repeated_lines.without_repeated_lines(table.limit(0)).count() == 0


def test_query_of_repeated_lines(spark):
    rows = [(r.doc_id, r.text) for r in read_table(spark, data_dir("sf0.01"), "documents").collect()]
    want = [(i, n, dropped, sha(kept)) for (i, _), (n, dropped, kept) in zip(rows, plain_lines(rows))]
    assert sorted(map(tuple, repeated_lines.run_repeated_lines(spark, data_dir("sf0.01")).collect())) == sorted(want)


def plain_infilling(doc_id, text):
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = "<P>" + text[:a], "<M>" + text[a:b], "<S>" + text[b:]
    spm = h[3] % 100 < 20
    return len(text), "spm" if spm else "psm", a, b - a, (suffix + prefix if spm else prefix + suffix) + middle


def test_infilled_texts_equal_plain_cuts_and_can_be_restored(spark):
    rng = random.Random(2)
    texts = ["", "a", "é𝄞", "a<P>b", "<S", "S>", "$1 \\2 \n\r\n end\n", "é" * 40, "w " * 200_000]
    rows = [(i, "".join(rng.choices("ab<>PSM é𝄞\n", k=rng.randrange(40)))) for i in range(400)]
    rows += [(1000 + i, t) for i, t in enumerate(texts * 5)] + rows[:2]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows] + [(-1, None, None, None)], SCHEMA)
    got = infilling.infilled(table).withColumn("back", infilling.restored("output", "form")).collect()
    assert Counter((r.doc.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in got) == Counter(
        (i, *plain_infilling(i, t)) for i, t in rows + [(-1, "")])
    assert all(r.back == (r.doc.text or "") for r in got) and {r.form for r in got} == {"plain", "psm", "spm"}
    assert infilling.infilled(table.limit(0)).count() == 0
    no_id = infilling.infilled(table.withColumn("doc_id", F.lit(None).cast("long"))).collect()
    assert len(no_id) == len(got) and len({r.prefix_chars for r in no_id if r.n == 1}) == 1


def test_cuts_between_words(spark):
    table = spark.createDataFrame([(i, "one two  three four ") for i in range(60)], "doc_id long, text string")
    got = infilling.infilled(table, unit=r"\S+\s*").collect()
    places = {0, 4, 9, 15, 20}
    assert {r.n for r in got} == {4} and {r.prefix_chars for r in got} - {None} <= places
    assert {r.prefix_chars + r.middle_chars for r in got if r.form != "plain"} <= places


def test_a_text_longer_than_one_match():
    units = regex.compile("((?s:.)){0,7}+")
    assert infilling.unit_ends("ab\n" * 20, units).tolist() == list(range(1, 61))
    assert infilling.unit_ends("ab  ", regex.compile("(b|a){0,7}+")).tolist() == [1, 2, 4]


def test_query_of_infilled_texts(spark):
    rows = read_table(spark, data_dir("sf0.01"), "documents").collect()
    want = [(r.doc_id, *plain_infilling(r.doc_id, r.text or "")[:-1], sha(plain_infilling(r.doc_id, r.text or "")[-1]), sha(r.text or ""))
            for r in rows]
    got = infilling.run_infilling(spark, data_dir("sf0.01")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
