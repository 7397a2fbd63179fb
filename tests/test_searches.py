"""Phrase and substring searches against plain loops over the texts; all texts are made up for the test."""

import itertools
import random
import re

import pytest

from strata.plans import search, substring
from strata.sources.keyed import read_keyed, write_keyed


def words_of(text):
    lines = text.removeprefix("\ufeff").replace("\r\n", "\n").split("\n")
    return [w for line in lines for w in line.split(" ") if w]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(8)
    texts = {f"a/{i}.txt": "".join(rng.choices(["the ", "a ", "cat ", "sat\n", "on", " ", "\r\n", "mat", "x\ty "], k=rng.randrange(60)))
             for i in range(60)}
    return texts | {"b/empty.txt": "", "b/bom é+%41.txt": "\ufeffthe cat\nsat", "b/aaa.txt": "a a a a", "b/𝄞.txt": "𝄞𝄞𝄞x\r\n日本語日本"}


def test_phrases_equal_a_plain_search(spark, tmp_path, corpus):
    index = str(tmp_path / "index")
    search.build_search_index(spark.createDataFrame(list(corpus.items()), "path string, body string"), index)
    phrases = [p.split(" ") for p in ("the cat", "a a", "a a a", "cat sat on", "the", "mat the mat", "cat nowhere", "日本語日本")] + [[]]
    want = {(" ".join(p), doc_id, i + 1) for p in phrases if p for doc_id, text in corpus.items()
            for words in [words_of(text)] for i in range(len(words)) if words[i:i + len(p)] == p}
    got = search.search_phrases(spark.createDataFrame([(p,) for p in phrases * 2], "words array<string>"), index).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_a_search_reads_only_the_folders_of_its_words(spark, tmp_path, capsys):
    index = str(tmp_path / "index")
    docs = [(str(i), " ".join(f"w{j}" for j in range(i, i + 300))) for i in range(20)]
    search.build_search_index(spark.createDataFrame(docs, "path string, body string"), index)
    found = read_keyed(spark, f"{index}/words", spark.createDataFrame([("w7",)], "word string"))
    assert found.count() == 8
    capsys.readouterr()
    found.explain()
    assert re.search(r"PartitionFilters: \[[^]]*bucket", capsys.readouterr().out)
    assert len(list((tmp_path / "index" / "words").glob("bucket=*"))) > 50


def test_rows_of_a_keyed_table_are_worked_out_once(spark, tmp_path, monkeypatch):
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    worked_out = spark.sparkContext.accumulator(0)

    def task(batches):
        for batch in batches:
            worked_out.add(batch.num_rows)
            yield batch

    # One key has most of the rows; null and empty keys are keys too, and a row may come twice.
    key = "CASE WHEN id % 10 > 0 THEN 'hot' WHEN id % 100 = 0 THEN NULL WHEN id % 100 = 10 THEN '' ELSE 'k' || id % 70 END AS key"
    rows = spark.range(0, 40_000, 1, 8).selectExpr(key, "sha(string(id div 2)) AS doc").mapInArrow(task, "key string, doc string")
    table = str(tmp_path / "table")
    try:
        spark.conf.set(setting, "200k")
        write_keyed(rows, table, "key", "doc")
    finally:
        spark.conf.set(setting, before)
    assert worked_out.value == 40_000
    assert sorted(map(repr, spark.read.parquet(table).select("key", "doc").collect())) == sorted(map(repr, rows.collect()))
    assert read_keyed(spark, table, spark.createDataFrame([("hot",)], "key string")).count() == 36_000
    # The frequent key is not left to a single task.
    assert spark.read.parquet(table).where("key = 'hot'").select("_metadata.file_path").distinct().count() > 3


def test_a_path_is_worked_out_once_for_each_file(spark, tmp_path, monkeypatch, capsys):
    (tmp_path / "a.txt").write_text("abcd")
    monkeypatch.setattr(substring, "write_keyed", lambda rows, *_: rows.explain())
    substring.build_run_index(spark, str(tmp_path), "")
    plan = capsys.readouterr().out
    # What stands further down in a plan happens first.
    assert 0 < plan.index("Generate explode") < plan.index("UrlCodec")


def test_pieces_equal_a_plain_search(spark, tmp_path, corpus):
    folder, index = tmp_path / "files", str(tmp_path / "index")
    for path, text in corpus.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(text.encode())
    substring.build_run_index(spark, str(folder), index)
    pieces = ["the cat", "a a", "a", "\r\n", "\ufeffthe", "𝄞𝄞", "𝄞", "本語日", "sat\non", "%41", ".*", "t\nsat", "cat sat"]
    want = set()
    for (n, piece), (path, text) in itertools.product(enumerate(pieces), corpus.items()):
        places = [i + 1 for i in range(len(text)) if text.startswith(piece, i)]
        if places:
            want.add((f"s{n}", piece, path, places[0], len(places)))
    table = spark.createDataFrame([(f"s{n}", p) for n, p in enumerate(pieces)] + [("none", "")], "search string, piece string")
    got = substring.find_pieces(table, str(folder), index).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    # the index alone rules out nearly all files that lack the piece
    rare = spark.createDataFrame([("s", "本語日")], "search string, piece string")
    assert substring.candidates(rare, index).count() == 1
