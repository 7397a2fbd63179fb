"""Column expressions on small hand-built rows, odd ones included."""

from pyspark.sql import functions as F

from strata.functions import (
    clean_line, document_words, format_postings, format_traffic, java_split, lines_of,
    numeric_equals, path_parts, split_fields, strict_long, whitespace_tokens,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_line_drops_one_bom_and_one_cr(spark):
    got = one_col(spark, ["﻿a\r", "﻿﻿a\r\r", "\r", "﻿", "", "a\rb", None],
                  clean_line)
    assert got == ["a", "﻿a\r", "", "", "", "a\rb", None]


def test_java_split_keeps_leading_and_inner_empties(spark):
    got = one_col(spark, ["a\tb", "\ta\t\tb\t\t", "", "\t\t", "a b\t"],
                  lambda c: java_split(c, "\t"))
    assert got == [["a", "b"], ["", "a", "", "b"], [""], [], ["a b"]]
    got = one_col(spark, ["a::b::", "::", "a:::b"], lambda c: java_split(c, "::"))
    assert got == [["a", "b"], [], ["a", ":b"]]


def test_split_fields_cleans_first(spark):
    got = one_col(spark, ["﻿x\ty\t\r"], split_fields)
    assert got == [["x", "y"]]


def test_strict_long(spark):
    values = ["5", "+5", "-5", " 5", "5 ", "5.0", "", "12a", "-", "9223372036854775807",
              "9223372036854775808", None]
    got = one_col(spark, values, strict_long)
    assert got == [5, 5, -5, None, None, None, None, None, None, 9223372036854775807, None, None]


def test_numeric_equals_reads_text_as_number(spark):
    got = one_col(spark, ["0123", "123", " 123 ", "12a", "", None], lambda c: numeric_equals(c, 123))
    assert got == [True, True, True, False, False, False]


def test_whitespace_tokens(spark):
    # vertical tab and no-break space are part of tokens; the rest split
    got = one_col(spark, ["a  b\tc\r\nd\fe\x0bf g h", "", " \t "], whitespace_tokens)
    assert got == [["a", "b", "c", "d", "e\x0bf", "g h"], [], []]


def test_lines_and_document_words(spark):
    got = one_col(spark, ["a b\r\nc\n", "", "\n", "x\ry"], lines_of)
    assert got == [["a b", "c"], [], [""], ["x\ry"]]
    got = one_col(spark, ["﻿ a  b \n\n   \nc"], document_words)
    assert got == [["", "a", "", "b", "", "c"]]


def test_report_and_postings_text(spark):
    df = spark.createDataFrame([(180, 180)], "u long, d long")
    assert df.select(format_traffic("u", "d")).first()[0] == "PhoneTraffic{up=180, down=180, sum=360}"
    post = spark.createDataFrame(
        [("is", [("0", 2), ("1", 1), ("2", 1)])], "w string, p array<struct<doc_id:string,tf:bigint>>")
    assert post.select(format_postings("w", "p")).first()[0] == '"is" :[(0,2), (1,1), (2,1)]'


def test_path_parts(spark):
    df = spark.createDataFrame([("a/b/%41%20x.txt",), ("top",), ("/a/b.txt",), ("s3://h/a/b",)],
                               "p string")
    got = [tuple(r) for r in df.select(path_parts("p").alias("x")).select("x.*").collect()]
    assert got == [("a/b", "%41%20x.txt", 3), ("", "top", 1), ("/a", "b.txt", 2),
                   ("s3://h/a", "b", 2)]


def test_numeric_equals_accepts_only_decimal_text(spark):
    got = one_col(spark, ["1e3", "NaN", "Infinity", "1000.0", "+1000", ".5"],
                  lambda c: numeric_equals(c, 1000))
    assert got == [False, False, False, True, True, False]
