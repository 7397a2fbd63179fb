"""Finding secrets in texts, including ones that only show by the company they keep.

Three kinds are secrets on their own: a value assigned to a name such as ``password`` or ``token``,
an access key id, and a long hexadecimal string. Weaker parts of a credential (a user or client
name, a key-like string, any other password, a service address) appear in harmless text too. They are
reported only where the parts that complete them stand close by in the same text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.stored import stored
from strata.session import read_table

ASSIGN = ("(?i)(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?"
          "([A-Za-z0-9+/_.=-]+)")
# kind, pattern, group that must be long enough, its least length. Where a match is a whole run of
# some characters, the pattern itself asks for the length, as most words hold short runs of a to f.
SECRETS = [
    ("assign", ASSIGN, 2, 12),
    ("access", "AKIA[A-Z0-9]{14,}+", 0, 18),
    ("hex", "[0-9a-f]{16,}+", 0, 16),
]
# What stands in a value, up to the next space or quote, and the plain values that "assign" finds in full.
_VALUE = "[^\\x20\\x09-\\x0D\"']"
_ASSIGNED = f"[A-Za-z0-9+/_.=-]{{12,}}+(?!{_VALUE})"
_IS = "[\"']?\\x20*[:=]\\x20*[\"']?"
# Names may have a prefix, as in DB_USER, but no part of a longer word counts.
_NAME = "(?i)(?<![A-Za-z0-9])"
# Parts of a credential that count only together.
PARTS = [
    ("login", f"{_NAME}(?:user(?:_?name)?|login|client_?id|account|access_?key_?id){_IS}[A-Za-z0-9@_.-]{{3,}}"),
    ("key", "(?<![A-Za-z0-9/+])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+])"
            f"|{_NAME}(?:(?:pass|pwd){_IS}|(?:password|passwd|secret){_IS}(?!{_ASSIGNED})){_VALUE}{{4,}}"),
    ("address", "\\b(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://"
                "[^\\x20\\x09-\\x0D\"'<>]+"),
]
KINDS = [k for k, *_ in SECRETS + PARTS]
# What role each kind plays when parts are put together.
ROLES = {"assign": "key", "access": "login", "hex": "key", "login": "login", "key": "key",
         "address": "address"}
# Parts belong together when at most this many characters lie between their starts.
SCOPE = 300
MASK = "[SECRET]"
# Matches that are placed at a time, and characters that are masked at a time.
GROUP = 256
BLOCK = 4096

_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Where ``pattern`` matches, as an array of (start, kind number, end) in characters.

    The texts between the matches and the matches themselves alternate, so adding up their lengths
    gives every position. This is done for ``GROUP`` matches at a time, as each step copies the list it adds to.
    """
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def step(seen: Column, x: Column) -> Column:
        start = seen["at"] + F.length(x["gap"])
        end = start + F.length(F.coalesce(x["match"], F.lit("")))
        part = F.regexp_extract(x["match"], pattern, group) if group else x["match"]
        found = F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                                 end.alias("end"))).cast(_SPANS)
        return F.struct(end.alias("at"), F.when(F.length(part) >= least, F.concat(seen["found"], found))
                        .otherwise(seen["found"]).alias("found"))

    def join(seen: Column, part: Column) -> Column:
        moved = F.transform(part["found"], lambda s: F.struct(
            (s["start"] + seen["at"]).alias("start"), s["kind"].alias("kind"), (s["end"] + seen["at"]).alias("end")))
        return F.struct((seen["at"] + part["at"]).alias("at"), F.concat(seen["found"], moved).alias("found"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("found"))
    # The array of one makes the patterns run once, not once for each group.
    groups = F.flatten(F.transform(F.array(steps), lambda every: F.transform(
        F.sequence(F.lit(1), F.size(every), F.lit(GROUP)),
        lambda first: F.aggregate(F.slice(every, first, GROUP), nothing, step))))
    return F.aggregate(groups, nothing, join, lambda seen: seen["found"])


def _linked(marked: DataFrame) -> DataFrame:
    """``(row, linked)``: for each row the weak parts that others nearby complete.

    An interval join inside each text: parts meet only when they fall into the same stretch of
    ``SCOPE`` characters or neighbouring ones, which hold a bounded number of parts.
    """
    kind = F.element_at(F.array(*[F.lit(ROLES[k]) for k in KINDS]), F.col("span.kind") + 1)
    parts = (marked.where(F.size("weak") > 0)
             .select("row", F.explode(F.concat("base", "weak")).alias("span"))
             .select("row", "span", kind.alias("role"),
                     F.floor(F.col("span.start") / SCOPE).alias("stretch")))
    weak = parts.where(F.col("span.kind") >= len(SECRETS)).alias("w")
    others = parts.withColumn("stretch", F.explode(F.array(*[F.col("stretch") + i for i in (-1, 0, 1)])))
    near = weak.join(others.alias("o"), F.expr(
        f"w.row = o.row AND w.stretch = o.stretch AND w.role != o.role "
        f"AND abs(w.span.start - o.span.start) <= {SCOPE}"))
    roles = near.groupBy("w.row", "w.span", "w.role").agg(F.collect_set("o.role").alias("with"))
    has = lambda role: F.array_contains("with", role)
    complete = (F.when(F.col("role") == "login", has("key")).when(F.col("role") == "key", has("login"))
                .otherwise(has("login") & has("key")))
    return roles.where(complete).groupBy("row").agg(F.collect_list("span").alias("linked"))


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(doc, base, spans)`` for each row of ``docs``; ``doc`` holds the row's own columns.

    ``base`` are the secrets that stand on their own, ``spans`` these and the linked parts, both
    ordered by start: arrays of (start, kind, end) with the kind as its place in ``KINDS`` and the
    end exclusive. A null text counts as empty. Repeated rows and null ids each give their own row.
    """
    full = F.coalesce(F.col(text), F.lit(""))
    marked = stored(docs.select(
        F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row"),
        F.array_sort(F.concat(*[_spans(full, *s) for s in SECRETS])).alias("base"),
        F.concat(*[_spans(full, *p) for p in PARTS]).alias("weak")), "secrets")
    every = F.array_sort(F.concat("base", F.coalesce("linked", F.array().cast(_SPANS))))
    return marked.join(_linked(marked), "row", "left").select("doc", "base", every.alias("spans"))


def _without(block: Column, first: Column, spans: Column) -> Column:
    """A stretch of text from character ``first`` on, with a mark for each of ``spans`` that starts in it."""
    def step(seen: Column, s: Column) -> Column:
        gap = F.substring(block, seen["at"] - first + 1, F.greatest(s["start"] - seen["at"], F.lit(0)))
        mark = F.when(s["start"] >= seen["at"], MASK).otherwise("")
        return F.struct(F.greatest(seen["at"], s["end"]).alias("at"),
                        F.concat(seen["out"], gap, mark).alias("out"))

    return F.aggregate(spans, F.struct(first.alias("at"), F.lit("").alias("out")), step,
                       lambda seen: F.concat(seen["out"], F.substr(block, seen["at"] - first + 1)))


def masked(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[SECRET]``; spans that overlap give one mark.

    Texts are masked in blocks, as finding a place in a text takes time in proportion to its length.
    """
    found = find_secrets(docs, text)
    body = F.col("doc")[text]
    blocks = F.regexp_extract_all(body, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))

    def clean(block: Column, i: Column) -> Column:
        first = i * BLOCK
        inside = F.filter("spans", lambda s: (s["start"] < first + BLOCK) & (s["end"] > first))
        return _without(block, first, inside)

    return found.select(*[
        (F.when(F.size("spans") > 0, F.array_join(F.transform(blocks, clean), "")).otherwise(body)
         if c == text else F.col("doc")[c]).alias(c)
        for c in docs.columns])


def _written(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def _number(spans: str, kind: str) -> Column:
    """How many of ``spans`` are of ``kind``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def run_secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all ``documents``: counts by kind, a digest of the plain ones, and every span."""
    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    counts = [_number("base", kind).alias(f"n_{kind}") for kind, *_ in SECRETS]
    return found.select("doc.doc_id", *counts, F.sha2(_written("base"), 256).alias("base_sha256"),
                        _written("spans").alias("spans"))
