"""Jobs with side effects: restartable loads, merges, copies and text sinks, on small built input.

All rows here are made up for the test.
"""

import os

import pytest
from pyspark.sql import functions as F
from strata.plans import traffic
from strata.sources.sinks import write_key_values

RATINGS = [("1", "10", 3, "100"), ("2", "10", None, "100"), ("1", "11", 5, "")]
FEED = [
    ("f1", 1, "﻿1::10::4::200\r"),   # newer rating of a stored pair
    ("f1", 2, "1::10::2::50"),            # late: older than the stored row
    ("f1", 3, "3::12:: 4::300"),          # bad: padded rate
    ("f2", 1, ""),                        # bad: empty line
    ("f2", 2, "4::13::5::400::x"),        # bad: extra field
    ("f2", 3, "4::13::5::400"),
    ("f2", 3, "4::13::5::400"),           # the same row twice
]


def _text(row):
    return tuple("" if x is None else str(x) for x in row)


def frames(spark):
    ratings = spark.createDataFrame(RATINGS, "userid string, movieid string, rate tinyint, times string")
    lines = spark.createDataFrame(FEED, "file_name string, line_no int, value string")
    return ratings, lines


def test_key_value_sink_sorts_and_refuses_existing_folder(spark, tmp_path):
    rows = [("8123", 1), ("13800000000", 2), ("1", 3), ("a", None)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(3)
    out = str(tmp_path / "out")
    write_key_values(df, out, "k", ["v"], partitions=2)
    lines = []
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            with open(os.path.join(out, name), encoding="utf-8") as f:
                lines += f.read().splitlines()
    assert lines == ["1\t3", "13800000000\t2", "8123\t1", "a\t\\N"]
    with pytest.raises(Exception):
        write_key_values(df, out, "k", ["v"])


def test_traffic_job_quarantines_and_refuses_existing_output(spark, tmp_path):
    # made-up log lines: time, phone, ..., up, down, status
    values = ["1\t137\tx\t10\t20\t200", "2\t137\t5\t+7\t200\t\t", "bad", "3\t150\t 1\t2\t404", ""]
    lines = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(values)],
                                  "log_file string, line_no int, value string")
    out, bad = str(tmp_path / "report"), str(tmp_path / "bad")
    got = [tuple(r) for r in traffic.phone_traffic_job(lines, out, bad).collect()]
    assert got == [("137", 15, 27, 42)]
    assert spark.read.parquet(bad).count() == 3
    with pytest.raises(FileExistsError):
        traffic.phone_traffic_job(lines, out, str(tmp_path / "bad2"))
    assert not (tmp_path / "bad2").exists()


def test_totals_beyond_a_long_raise(spark):
    most = 2 ** 63 - 1
    lines = spark.createDataFrame([("f", i, f"1\t137\t{most}\t0\t200") for i in range(2)],
                                  "log_file string, line_no int, value string")
    with pytest.raises(Exception, match="(?i)overflow"):
        traffic.traffic_totals(traffic.traffic_records(lines)).collect()


def make_tree(root, files, dirs=()):
    for d in dirs:
        os.makedirs(os.path.join(root, d), exist_ok=True)
    for rel, body in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "wb") as f:
            f.write(body)


SOURCE = {"a/b/c.txt": b"hello", "a/empty.txt": b"", "_SUCCESS": b"", ".hidden": b"x",
          "a b/%41 + résumé.txt": b"accent"}


def test_copy_job_runs_again_with_the_same_arguments(spark, tmp_path):
    from strata.plans.copying import dist_copy_job

    make_tree(str(tmp_path / "export"), SOURCE)
    runs = [sorted(map(tuple, dist_copy_job(spark, str(tmp_path / "export"), str(tmp_path / "t"),
                                            work=str(tmp_path / "w")).collect())) for _ in range(2)]
    assert runs[0] == runs[1] and len(runs[0]) > len(SOURCE)


def test_hourly_windows_stream_equals_batch(spark, tmp_path):
    from strata import streaming
    from tests.helpers import data_dir

    lines = spark.read.parquet(os.path.join(data_dir("sf0.001"), "traffic_lines.parquet"))
    arrivals, partials, ckpt = (str(tmp_path / n) for n in ("in", "partials", "ckpt"))
    half = F.pmod(F.xxhash64("log_file"), F.lit(2))
    for phase in (0, 1):
        lines.where(half == phase).write.mode("append").parquet(arrivals)
        stream = spark.readStream.schema(lines.schema).parquet(arrivals)
        streaming.hourly_windows_stream(stream, partials, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in streaming.running_hourly_windows(spark, partials).collect())
    want = sorted(tuple(r) for r in traffic.run_hourly_windows(spark, data_dir("sf0.001")).collect())
    assert got == want
