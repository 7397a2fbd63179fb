"""Field expressions for delimited log lines, strict numbers, report text and paths."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import clean_line, java_split

# An optional sign, then one or more ASCII digits, and nothing else.
STRICT_INTEGER = "^[+-]?[0-9]+\\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(c, sep: str = "\t") -> Column:
    """Fields of a raw line: one U+FEFF and one trailing CR dropped, split on each single ``sep``.

    Leading and inner empty fields stay; trailing ones go, so a trailing tab changes nothing.
    """
    return java_split(clean_line(_col(c)), sep)


def field_at(arr, i: int) -> Column:
    """Field ``i`` of an array, 1-based from the start or negative from the end; null if absent."""
    return F.try_element_at(_col(arr), F.lit(i))


def strict_long(c) -> Column:
    """Text to bigint: an optional sign and ASCII digits that fit a bigint, else null.

    Unlike a plain cast this rejects padding (' 5'), decimals ('5.0') and junk, and never raises.
    """
    c = _col(c)
    return F.when(c.rlike(STRICT_INTEGER), c.try_cast("bigint"))


parse_long = strict_long


# Epoch seconds of the year 10000.
END_OF_CALENDAR = 253_402_300_800

# A decimal number in text: optional sign, digits with an optional fraction, spaces around allowed.
DECIMAL_TEXT = "^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*\\z"


def decimal_value(c) -> Column:
    """Text read as a decimal number (as a double), or null when it is not one.

    Exponents, 'NaN' and 'Infinity' are not decimal numbers here, although a double cast reads them.
    """
    # The input is referenced once, so a scalar subquery passed in is planned once: an anchored
    # pattern extracts the whole text or '', and '' does not cast.
    return F.regexp_extract(_col(c).cast("string"), DECIMAL_TEXT, 0).try_cast("double")


def numeric_equals(c, value) -> Column:
    """True when the text ``c``, read as a decimal number, equals ``value``; other text is false.

    '0123' equals 123 and ' 123 ' does too. Use it only when the types really differ: an equality
    on the stored type is cheaper and reaches the Parquet scan.
    """
    if isinstance(value, float):
        value = format(Decimal(repr(value)), "f")  # as text a large float would have an exponent
    v = value if isinstance(value, Column) else F.lit(value)
    return F.coalesce(decimal_value(c) == decimal_value(v), F.lit(False))


def utc_date(seconds) -> Column:
    """UTC date of a text with epoch seconds, in any session time zone.

    Null for other text and for times from the year 10000 on.
    """
    c = _col(seconds)
    number = F.when(c.rlike("^[0-9]+\\z"), c.try_cast("decimal(38,0)"))
    days = F.floor(F.when(number < END_OF_CALENDAR, number).cast("bigint") / 86400).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def format_traffic(up, down) -> Column:
    """Render a traffic total as ``PhoneTraffic{up=U, down=D, sum=S}``."""
    up, down = _col(up), _col(down)
    return F.format_string("PhoneTraffic{up=%d, down=%d, sum=%d}", up, down, up + down)


def path_parts(c) -> Column:
    """Parent folder, last name and depth of a '/'-separated path.

    A scheme and host, or a leading '/', do not count towards the depth: '/a/b.txt' has depth 2.
    Names are taken as stored; nothing is decoded.
    """
    c = _col(c)
    bare = F.regexp_replace(c, "^[A-Za-z][A-Za-z0-9+.-]*://[^/]*", "")
    bare = F.regexp_replace(bare, "^/+", "")
    return F.struct(
        F.regexp_extract(c, "(?s)^(.*)/[^/]*\\z", 1).alias("parent"),
        F.substring_index(c, "/", -1).alias("name"),
        F.size(F.split(bare, "/")).alias("depth"),
    )
