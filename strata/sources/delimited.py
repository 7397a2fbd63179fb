"""Rows split on a multi-character literal such as ``::``, with no header and no quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType, IntegerType, LongType, ShortType, StringType, StructType, _parse_datatype_string,
)

from strata.functions.fields import STRICT_INTEGER
from strata.functions.text import clean_line
from strata.sources.text import read_lines

RATING_SCHEMA = "userid string, movieid string, rate tinyint, times string"
MOVIE_SCHEMA = "movieid string, moviename string, movietype string"
VIEWER_SCHEMA = "userid string, sex string, age string, occupation string, zipcode string"

# Declared widths of the rating star's text columns (characters, counted as code points).
RATING_WIDTHS = {"userid": 8, "movieid": 8, "times": 32}
MOVIE_WIDTHS = {"movieid": 8, "moviename": 32, "movietype": 32}
VIEWER_WIDTHS = {"userid": 8, "sex": 1, "age": 4, "occupation": 8, "zipcode": 8}

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


def as_schema(schema) -> StructType:
    return _parse_datatype_string(schema) if isinstance(schema, str) else schema


def parse_delimited(lines: DataFrame, schema, sep: str = "::", value: str = "value",
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows from raw lines split on the literal ``sep``.

    One U+FEFF and one trailing CR are dropped first, and lines then empty give no row. Field i
    fills column i; missing fields are null, extra fields are ignored and an empty field is null.
    Text keeps quotes and spaces; integer columns take an optional sign and ASCII digits in the
    type's range, else null. ``keep`` names input columns to carry along (file, line number).
    """
    schema = as_schema(schema)
    v = clean_line(F.col(value))
    parts = F.split(v, "\\Q" + sep + "\\E", -1)
    cols = []
    for i, field in enumerate(schema.fields):
        raw = F.try_element_at(parts, F.lit(i + 1))
        raw = F.when(raw != "", raw)
        if isinstance(field.dataType, _INTEGRAL):
            typed = F.when(raw.rlike(STRICT_INTEGER), raw.try_cast(field.dataType))
        elif isinstance(field.dataType, StringType):
            typed = raw
        else:
            typed = raw.try_cast(field.dataType)
        cols.append(typed.alias(field.name))
    return lines.where(v != "").select(*keep, *cols)


def read_delimited(spark: SparkSession, path: str, schema, sep: str = "::",
                   encoding: str = "UTF-8") -> DataFrame:
    """Read every file below ``path`` as ``sep``-delimited typed rows (see ``parse_delimited``)."""
    return parse_delimited(read_lines(spark, path, only_lf=True, encoding=encoding), schema, sep)


def conform(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """Cut string columns to their declared widths in code points, as a varchar table stores them.

    Nothing is trimmed or padded and nulls stay null; applying it twice equals applying it once.
    """
    return df.select(*[
        F.substr(F.col(c), F.lit(1), F.lit(widths[c])).alias(c) if c in widths else F.col(c)
        for c in df.columns])
