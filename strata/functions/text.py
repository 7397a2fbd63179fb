"""Text expressions: byte-order marks, line endings, the two tokenizers and the index's text form.

Two tokenizers exist on purpose. ``whitespace_tokens`` is the word-count rule: maximal runs of
characters other than space, tab, LF, CR and form feed (vertical tab and no-break space do *not*
split). ``space_words`` is the inverted-index rule: a line split at every single space with the
semantics of Java's ``String.split`` (leading and inner empty fields stay, trailing ones go).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"

# Characters that separate word-count tokens: space, tab, LF, CR, form feed.
WORD_SEPARATORS = " \t\n\r\f"
_TOKEN_PATTERN = "[^ \\t\\n\\r\\f]+"


def _empty() -> Column:
    # Built on demand: a Column needs a live session, which import time on an executor lacks.
    return F.array().cast("array<string>")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_bom(c) -> Column:
    """Drop one leading U+FEFF."""
    c = _col(c)
    return F.substr(c, F.when(c.startswith(BOM), 2).otherwise(1))


def clean_line(c) -> Column:
    """Drop one leading U+FEFF and one trailing carriage return.

    Written as one substring of the input whose bounds only test the input itself, so the
    expression stays cheap wherever the optimizer copies it (for example into a pushed filter).
    """
    c = _col(c)
    start = F.when(c.startswith(BOM), 2).otherwise(1)
    cut = F.when(c.endswith("\r") & (F.length(c) >= start), 1).otherwise(0)
    return F.substr(c, start, F.length(c) - start + 1 - cut)


def java_split(c, sep: str) -> Column:
    """Split on each occurrence of the literal ``sep`` the way Java's ``String.split`` does.

    Leading and inner empty fields are kept, trailing empty fields are removed; an empty string
    gives one empty field and a string made only of separators gives none. A one-character
    separator takes a regex-free path: ``rtrim`` drops the trailing separators and the split
    itself uses Java's single-character fast path.
    """
    c = _col(c)
    if len(sep) == 1:
        stripped = F.rtrim(c, F.lit(sep))
        pattern = sep if sep not in ".$|()[]{}^?*+\\" else "\\" + sep
    else:
        pattern = "\\Q" + sep + "\\E"
        stripped = F.regexp_replace(c, f"(?:{pattern})+\\z", "")
    return F.when((F.length(c) > 0) & (stripped == ""), _empty()).otherwise(
        F.split(stripped, pattern, -1))


def whitespace_tokens(c) -> Column:
    """Maximal runs of characters other than space, tab, LF, CR and form feed; no empty tokens."""
    return F.regexp_extract_all(_col(c), F.lit(_TOKEN_PATTERN), 0)


def lines_of(c) -> Column:
    """Cut a text into lines at LF; a CR before LF goes and a final LF starts no further line.

    An empty text has no lines.
    """
    c = _col(c)
    t = F.regexp_replace(c, "\r\n", "\n")
    t = F.when(t.endswith("\n"), F.left(t, F.length(t) - 1)).otherwise(t)
    return F.when(c == "", _empty()).otherwise(F.split(t, "\n", -1))


def space_words(c) -> Column:
    """Words of one line: split at every single space, Java ``String.split`` semantics."""
    return java_split(c, " ")


def document_words(c) -> Column:
    """All words of a document: leading U+FEFF dropped, cut into lines, each line split at spaces."""
    return F.flatten(F.transform(lines_of(drop_bom(c)), space_words))


def format_postings(word, postings) -> Column:
    """Render an index row as ``"word" :[(doc,n), (doc,n)]``."""
    items = F.transform(_col(postings),
                        lambda p: F.format_string("(%s,%d)", p["doc_id"], p["tf"]))
    return F.concat(F.lit('"'), _col(word), F.lit('" :['), F.array_join(items, ", "), F.lit("]"))
