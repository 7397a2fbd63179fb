"""WARC derivatives, vector search and the whole pipeline on made-up rows."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import vector_search, warc
from tests.helpers import data_dir

RESPONSE = "record_id string, target_uri string, date string, http_headers string, body string, content string"
PAGE = ("<html lang='en'><head><title>A &amp; B</title><style>p{}</style></head><body><script>x='</p>'</script>"
        "<p>One  <b>t&eacute;xt</b></p><!-- no --><a href='/x?a=1&amp;b=2'>two</a><br>three</body></html>")


def test_derived_records_keep_their_source(spark):
    headers = "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n"
    df = spark.createDataFrame([("<urn:uuid:1>", "http://a.example/p", "2024-01-01T00:00:00Z", headers, PAGE, "mine"),
                                (None, None, None, None, None, None), ("<urn:uuid:3>", "http://[", "", "", "<a href='http://['>", "")],
                               RESPONSE)
    rows = warc.derived_records(df).collect()
    text, facts = (next(r for r in rows if r.refers_to == "<urn:uuid:1>" and r.warc_type == t) for t in ("conversion", "metadata"))
    assert text.content == "One téxt\ntwo\nthree"
    assert facts.content == "title: A & B\r\nlanguage: en\r\noutlink: http://a.example/x?a=1&b=2\r\n"
    for r in (text, facts):
        assert (r.target_uri, r.date, r.source_headers) == ("http://a.example/p", "2024-01-01T00:00:00Z", headers)
        assert r.source_payload_digest == warc.digest(PAGE.encode())
        assert r.block_digest == warc.digest(r.content.encode()) and r.content_length == len(r.content.encode())
    assert len(rows) == 6 and len({r.record_id for r in rows}) == 6
    assert "WARC-Refers-To: <urn:uuid:1>\r\n" in warc.record_text(text.asDict())
    assert warc.derived_records(df.limit(0)).count() == 0


@pytest.mark.parametrize("piece", ["<!--", "<script>", "<a ", "<a href=", "<title>", "<template>x", "<p", "<head><"])
def test_broken_pages_take_time_in_proportion(piece):
    def seconds(n):
        start = time.process_time()
        warc.plain_text(piece * n + ">"), warc.page_facts(piece * n + ">", "http://a.example/")
        return time.process_time() - start

    assert min(seconds(40_000) for _ in range(3)) < 1


def test_what_never_ends_hides_nothing():
    assert warc.plain_text("a<!-- b <p>c<script>d</SCRIPT >e<!-- f") == "a<!-- b\nc e<!-- f"


def plain_search(rows, is_query, k):
    """Every query against every other row, in whole numbers of any size; a shorter vector ends in zeros."""
    found = []
    for i, (query_id, a, *_) in enumerate(rows):
        if query_id is not None and is_query(query_id):
            scores = sorted((-max(-2 ** 63, min(2 ** 63 - 1, sum(x * y for x, y in zip(a, b)))), vec_id)
                            for j, (vec_id, b, *_) in enumerate(rows) if vec_id is not None and j != i)
            found += [(query_id, rank + 1, vec_id, -score) for rank, (score, vec_id) in enumerate(scores[:k])]
    return sorted(found)


def test_search_equals_all_products(spark):
    rng = np.random.default_rng(1)
    x = np.floor(rng.normal(0, 20, (1500, 12))).astype(int)
    x[100:140] = x[7]  # ties
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(None, x[0].tolist(), 0), (5000, [1], 0)]
    rows += [(50, x[50].tolist(), 0), (50, [3, 4], 0)]  # a repeated query and another row of the same id
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>, far int")
    got = vector_search.top_inner_products(df, F.col("vec_id") % 50 == 0, 20)
    assert sorted(map(tuple, got.collect())) == plain_search(rows, lambda i: i % 50 == 0, 20)
    assert vector_search.top_inner_products(df.limit(0), F.lit(True)).count() == 0


def test_search_of_very_large_vectors(spark):
    rows = [(0, [2 ** 62, 1], ""), (1, [2 ** 62, 2], ""), (2, [-2 ** 62, 0], ""), (3, [-2 ** 61, 0], ""), (4, [1, 1], ""), (5, [0, 0], "")]
    got = vector_search.top_inner_products(spark.createDataFrame(rows, "vec_id long, vector array<long>, row string"),
                                           F.col("vec_id") < 5, 4)
    assert sorted(map(tuple, got.collect())) == plain_search(rows, lambda i: i < 5, 4)


def test_unusable_vectors(spark):
    rows = [(1, [0.5, -0.01]), (2, [1.0, None]), (3, [float("nan")]), (4, [float("inf")]), (5, None), (6, [])]
    df = spark.createDataFrame(rows, "vec_id long, e array<float>").where(vector_search.usable("e"))
    assert [r.v for r in df.select(vector_search.whole("e").alias("v")).collect()] == [[32, -1]]


def test_pipeline_keeps_the_columns_and_clean_documents(spark):
    root = data_dir("sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    mix = corpus_pipeline.run(spark, root)
    assert mix.columns == docs.columns
    assert 0 < mix.select("doc_id").distinct().count() < docs.count()
    assert len(corpus_pipeline.STAGES) == 5
