"""Traffic log workload: upload, download and total bytes per phone from raw log lines.

A log line is tab-separated: time, phone, station, ip, domain, an optional category, packets sent,
packets received, up bytes, down bytes and status. Because the category may be missing, the
measures are read by position from the end: up is the 3rd and down the 2nd field from the end.

Parse rule (shared by every job here): drop one leading U+FEFF and one trailing CR, split on each
tab, drop trailing empty fields. A line is good when it has at least 3 fields and both measures
are strict integers (optional sign and ASCII digits that fit a bigint). Anything else is bad and
can be quarantined with its file, line number and a reason.

All aggregations are plain ``groupBy``s: Spark aggregates partially before the shuffle, so a phone
holding a large share of the lines costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import (
    field_at, format_traffic, split_fields, strict_long, whitespace_tokens,
)
from strata.functions.fields import END_OF_CALENDAR
from strata.operators.rows import rows_where
from strata.session import path_exists, read_table
from strata.sources.sinks import read_key_values, write_key_values

LINE_COLUMNS = ["log_file", "line_no", "value"]


def parse_traffic(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``fields``, ``phone``, ``up``, ``down``, ``status``, ``good`` and ``reason`` to raw lines."""
    with_fields = lines.withColumn("fields", split_fields(value))
    n = F.size("fields")
    up_text = F.when(n >= 3, field_at("fields", -3))
    down_text = F.when(n >= 3, field_at("fields", -2))
    parsed = with_fields.select(
        "*",
        field_at("fields", 2).alias("phone"),
        strict_long(up_text).alias("up"),
        strict_long(down_text).alias("down"),
        field_at("fields", -1).alias("status"),
        up_text.alias("up_text"),
    )
    good = (n >= 3) & F.col("up").isNotNull() & F.col("down").isNotNull()
    reason = (F.when(F.col(value) == "", "empty line")
              .when(n < 3, "too few fields")
              .when(F.col("up").isNull(), "up is not a strict integer")
              .when(F.col("down").isNull(), "down is not a strict integer"))
    return parsed.withColumn("good", good).withColumn("reason", F.when(~good, reason))


def traffic_records(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Good lines as ``(log_file, line_no, phone, up, down, status)`` plus any other input columns.

    ``on_error="drop"`` skips bad lines; ``"fail"`` raises on the first bad line, as a job that
    trusts its input would.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    parsed = parse_traffic(lines)
    if on_error == "fail":
        parsed = parsed.withColumn("good", F.when(
            F.col("good"), F.lit(True)).otherwise(F.raise_error(
                F.concat(F.lit("unparsable traffic line: "), F.col("reason")))))
    keep = [c for c in lines.columns if c != "value"]
    return rows_where(parsed, "good", [*keep, "phone", "up", "down", "status"])


def bad_lines(lines: DataFrame) -> DataFrame:
    """Lines that break the parse rule, unchanged, with a short reason."""
    return rows_where(parse_traffic(lines), ~F.col("good"), [*lines.columns, "reason"])


def traffic_totals(records: DataFrame) -> DataFrame:
    """Per phone: summed up and down bytes and their total; ANSI mode turns overflow into an error."""
    return (records.groupBy("phone")
            .agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
            .withColumn("total", F.col("up") + F.col("down")))


def totals_by_status(records: DataFrame) -> DataFrame:
    """Per status code: summed up and down bytes and the number of good lines."""
    return records.groupBy("status").agg(
        F.sum("up").alias("up"), F.sum("down").alias("down"), F.count(F.lit(1)).alias("lines"))


def traffic_report(totals: DataFrame) -> DataFrame:
    """Per phone, the fixed report text ``PhoneTraffic{up=U, down=D, sum=S}``."""
    return totals.select("phone", format_traffic("up", "down").alias("report"))


def phone_measures(records: DataFrame) -> DataFrame:
    """Per phone: good lines, total bytes, download share, mean bytes per line and total mod 1024."""
    per_phone = records.groupBy("phone").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("up").alias("up"), F.sum("down").alias("down"))
    total = F.col("up") + F.col("down")
    return per_phone.select(
        "phone", "lines", total.alias("total"),
        F.try_divide(F.col("down").cast("double"), total.cast("double")).alias("down_share"),
        (total.cast("double") / F.col("lines")).alias("avg_bytes"),
        (total % F.lit(1024)).alias("remainder"),
    ).withColumn("down_share", F.when(F.col("total") != 0, F.col("down_share")))


def top_phones(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` phones with the most traffic, ties broken by phone (as bytes), ranked 1..k."""
    order = [F.col("total").desc(), F.col("phone").asc()]
    top = totals.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "phone", "up", "down", "total")


def hourly_windows(records: DataFrame) -> DataFrame:
    """Lines and bytes per phone per UTC hour of event time (field 1, epoch milliseconds).

    Lines whose time field, trimmed, is not all digits are dropped, and so are times that no
    timestamp can hold (from 9,223,372,036,854,776 ms on), which name no hour. A late line lands in the hour
    its own time belongs to, since grouping is by event time rather than arrival.
    """
    ts_text = F.trim(field_at("fields", 1))
    ms = F.when(ts_text.rlike("^[0-9]+\\z"), ts_text.try_cast("bigint"))
    ms = F.when(ms < 9_223_372_036_854_776, ms)
    timed = records.withColumn("event_time", F.timestamp_millis(ms)).where(
        F.col("event_time").isNotNull())
    return (timed.groupBy(F.window("event_time", "1 hour").alias("w"), "phone")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("up").alias("up"),
                 F.sum("down").alias("down"))
            .select(F.col("w.start").alias("window_start"), "phone", "lines", "up", "down"))


def byte_quantiles(records: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000):
    """Approximate quantiles of bytes per line (up + down); rank error at most N / accuracy."""
    qs = [float(q) for q in quantiles]
    agg = records.agg(F.percentile_approx(F.col("up") + F.col("down"), qs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))
    return agg.select(F.inline(pairs)).select(F.col("q").cast("double"), "value")


def status_mix(records: DataFrame) -> DataFrame:
    """Per phone and status code: good lines and their share of the phone's good lines.

    Lines are counted per (phone, status) first, so the window that gives each phone's total
    only sees a handful of rows per phone, however many lines a busy phone has.
    """
    counts = records.groupBy("phone", "status").agg(F.count(F.lit(1)).alias("lines"))
    per_phone = Window.partitionBy("phone")
    return counts.withColumn("share", F.col("lines") / F.sum("lines").over(per_phone))


def domain_totals(lines: DataFrame) -> DataFrame:
    """Upload, download and total bytes per domain (field 5) of the good lines.

    A line with fewer than 10 fields has no domain field and counts under the empty domain.
    """
    domain = F.when(F.size("fields") >= 10, field_at("fields", 5)).otherwise("")
    good = rows_where(parse_traffic(lines).withColumn("domain", domain), "good", ["domain", "up", "down"])
    return (good.groupBy("domain").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
            .withColumn("total", F.col("up") + F.col("down")))


def sessions(lines: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each phone's sessions of use: runs of lines less than ``gap_minutes`` apart.

    Lines without a usable time before the year 10000 are dropped. Lines are first summed per phone
    and millisecond and then per hour of activity, so that the only rows put in order for one phone
    are the stretches that no gap interrupts within an hour.
    """
    ts_text = F.trim(field_at("fields", 1))
    ms = F.when(ts_text.rlike("^[0-9]+\\z"), ts_text.try_cast("bigint"))
    timed = rows_where(parse_traffic(lines).withColumn("ms", F.when(ms < END_OF_CALENDAR * 1000, ms)),
                       F.col("good") & F.col("ms").isNotNull(), ["phone", "ms", "up", "down"])
    sums = [F.sum(c).alias(c) for c in ("lines", "up", "down")]

    def joined(rows: DataFrame, *within: str) -> DataFrame:
        """Merge stretches (first, last) that follow each other without a gap."""
        order = Window.partitionBy("phone", *within).orderBy("first")
        silent = F.col("first") - F.lag("last").over(order) >= gap_minutes * 60_000
        number = F.sum(F.when(F.coalesce(silent, F.lit(True)), 1).otherwise(0)).over(order)
        return (rows.withColumn("number", number).groupBy("phone", *within, "number")
                .agg(F.min("first").alias("first"), F.max("last").alias("last"), *sums).drop("number"))

    moments = timed.groupBy("phone", F.col("ms").alias("first")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("up").alias("up"), F.sum("down").alias("down"))
    hourly = joined(moments.withColumn("last", F.col("first"))
                    .withColumn("hour", F.floor(F.col("first") / 3_600_000)), "hour")
    return joined(hourly.drop("hour")).select(
        "phone", F.timestamp_millis("first").alias("session_start"),
        F.timestamp_millis("last").alias("session_end"), "lines", "up", "down")


def token_counts(lines: DataFrame, value: str = "value") -> DataFrame:
    """Word count over raw lines: tokens split on space, tab, LF, CR and form feed, kept as is."""
    return (lines.select(F.explode(whitespace_tokens(value)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("total")))


def phone_traffic_job(lines: DataFrame, output: str, quarantine: str) -> DataFrame:
    """The batch job: quarantine bad lines, total per phone, write ``phone<TAB>report`` text.

    Bad lines go to the Parquet table ``quarantine`` with file, line number, raw value and reason.
    The report is written sorted by phone (as bytes) into ``output``. Neither may exist yet; that is
    checked before anything is written.
    Returns the totals read back from the written text.
    """
    spark = lines.sparkSession
    for path in (output, quarantine):
        if path_exists(spark, path):
            raise FileExistsError(path)
    # Two scans of the log cost less than keeping every parsed line between the two outputs.
    write_key_values(traffic_report(traffic_totals(traffic_records(lines))), output, "phone", ["report"])
    bad_lines(lines.select(*LINE_COLUMNS)).write.mode("errorifexists").parquet(quarantine)
    text = read_key_values(spark, output, "phone", ["report"])
    pattern = "^PhoneTraffic\\{up=(-?[0-9]+), down=(-?[0-9]+), sum=(-?[0-9]+)\\}\\z"
    return text.select(
        "phone",
        *[F.regexp_extract("report", pattern, i).cast("bigint").alias(name)
          for i, name in ((1, "up"), (2, "down"), (3, "total"))])


def totals_text_job(lines: DataFrame, output: str) -> DataFrame:
    """Write per-phone totals as ``phone<TAB>up<TAB>down<TAB>total`` text into a new folder.

    Part files hold non-overlapping phone ranges, each sorted by phone as bytes; the write fails
    when ``output`` exists. Returns the written lines read back as ``line``.
    """
    totals = traffic_totals(traffic_records(lines))
    write_key_values(totals, output, "phone", ["up", "down", "total"])
    return lines.sparkSession.read.text(output).select(F.col("value").alias("line"))


# --- the same jobs over a folder of tables --------------------------------------------------

def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "traffic_lines")


def run_traffic_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-phone totals over the ``traffic_lines`` table of ``root``."""
    return traffic_totals(traffic_records(_lines(spark, root)))


def run_scan_traffic_log(spark: SparkSession, root: str) -> DataFrame:
    """Parsed good lines: log_file, line_no, phone, up, down."""
    return traffic_records(_lines(spark, root)).select("log_file", "line_no", "phone", "up", "down")


def run_traffic_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Unparsable lines with their reason."""
    return bad_lines(_lines(spark, root))


def run_totals_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Up, down and line count per status code."""
    return totals_by_status(traffic_records(_lines(spark, root)))


def run_split_fields(spark: SparkSession, root: str) -> DataFrame:
    """Each line's fields, with their number."""
    return _lines(spark, root).select(
        "log_file", "line_no", split_fields("value").alias("fields")).withColumn(
        "n_fields", F.size("fields"))


def run_field_at(spark: SparkSession, root: str) -> DataFrame:
    """Field 2 from the start and fields 3 and 2 from the end of each line."""
    f = split_fields("value")
    return _lines(spark, root).select(
        "log_file", "line_no", field_at(f, 2).alias("second"),
        field_at(f, -3).alias("third_last"), field_at(f, -2).alias("second_last"))


def run_parse_long(spark: SparkSession, root: str) -> DataFrame:
    """The upload field of each line, as text and as a strictly parsed bigint."""
    lines = _lines(spark, root).withColumn("f", split_fields("value"))
    up_text = F.when(F.size("f") >= 3, field_at("f", -3))
    return lines.select("log_file", "line_no", up_text.alias("up_text"),
                        strict_long(up_text).alias("up"))


def run_format_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Per-phone report text."""
    return traffic_report(run_traffic_totals(spark, root))


def run_sort_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Per-phone totals in byte order of phone (a range-partitioned global sort)."""
    return run_traffic_totals(spark, root).select("phone", "total").orderBy("phone")


def run_traffic_top_phones(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` phones with the most traffic."""
    return top_phones(run_traffic_totals(spark, root), k)


def run_phone_measures(spark: SparkSession, root: str) -> DataFrame:
    """Derived per-phone measures with safe division."""
    return phone_measures(traffic_records(_lines(spark, root)))


def run_domain_totals(spark: SparkSession, root: str) -> DataFrame:
    """Bytes per domain of the ``traffic_lines``."""
    return domain_totals(read_table(spark, root, "traffic_lines"))


def run_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of use per phone in the ``traffic_lines``."""
    return sessions(read_table(spark, root, "traffic_lines"))


def run_hourly_windows(spark: SparkSession, root: str) -> DataFrame:
    """Per phone and UTC hour: lines, up and down."""
    parsed = parse_traffic(_lines(spark, root))
    return hourly_windows(rows_where(parsed, "good", ["fields", "phone", "up", "down"]))


def run_byte_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of bytes per good line."""
    return byte_quantiles(traffic_records(_lines(spark, root)))


def run_status_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of each status code among each phone's good lines."""
    return status_mix(traffic_records(_lines(spark, root)))


def run_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word count over the raw log lines."""
    return token_counts(_lines(spark, root))


# --- the same answers in plain SQL ---------------------------------------------------------------
# DuckDB statements over the tables registered as views under their own names; the tests compare
# each job with its statement. ``PARSED_LINES`` states the parse rule once: one U+FEFF and one
# trailing CR dropped, split on tab, trailing empty fields dropped, measures strict integers.

PARSED_LINES = r"""
WITH c AS (
  SELECT log_file, line_no, value,
         regexp_replace(regexp_replace(value, '^\x{FEFF}', ''), '\r$', '') AS v
  FROM traffic_lines),
f AS (
  SELECT *, CASE WHEN v <> '' AND regexp_replace(v, '\t+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(v, '\t+$', ''), chr(9)) END AS fields
  FROM c),
m AS (
  SELECT *, len(fields) AS n,
         CASE WHEN len(fields) >= 3 THEN fields[-3] END AS up_text,
         CASE WHEN len(fields) >= 3 THEN fields[-2] END AS down_text
  FROM f),
parsed AS (
  SELECT *, fields[2] AS phone, fields[-1] AS status,
         CASE WHEN regexp_full_match(up_text, '[+-]?[0-9]+') THEN TRY_CAST(up_text AS BIGINT) END AS up,
         CASE WHEN regexp_full_match(down_text, '[+-]?[0-9]+') THEN TRY_CAST(down_text AS BIGINT) END AS down
  FROM m),
good AS (SELECT * FROM parsed WHERE up IS NOT NULL AND down IS NOT NULL),
totals AS (
  SELECT phone, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
         CAST(sum(up) + sum(down) AS BIGINT) AS total, count(*) AS lines
  FROM good GROUP BY phone)
"""

PHONE_TOTALS_SQL = PARSED_LINES + "SELECT phone, up, down, total FROM totals"

PARSED_GOOD_LINES_SQL = PARSED_LINES + "SELECT log_file, line_no, phone, up, down FROM good"

UNPARSABLE_LINES_SQL = PARSED_LINES + """
SELECT log_file, line_no, value,
       CASE WHEN value = '' THEN 'empty line' WHEN n < 3 THEN 'too few fields'
            WHEN up IS NULL THEN 'up is not a strict integer'
            ELSE 'down is not a strict integer' END AS reason
FROM parsed WHERE up IS NULL OR down IS NULL"""

TOTALS_BY_STATUS_SQL = PARSED_LINES + """
SELECT status, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down, count(*) AS lines
FROM good GROUP BY status"""

LINE_FIELDS_SQL = PARSED_LINES + """
SELECT log_file, line_no, fields, CAST(len(fields) AS INTEGER) AS n_fields FROM f"""

FIELDS_BY_POSITION_SQL = PARSED_LINES + """
SELECT log_file, line_no, fields[2] AS second,
       CASE WHEN len(fields) >= 3 THEN fields[-3] END AS third_last,
       CASE WHEN len(fields) >= 2 THEN fields[-2] END AS second_last
FROM f"""

STRICT_UPLOAD_SQL = PARSED_LINES + "SELECT log_file, line_no, up_text, up FROM parsed"

TRAFFIC_REPORT_SQL = PARSED_LINES + """
SELECT phone, 'PhoneTraffic{up=' || up || ', down=' || down || ', sum=' || total || '}' AS report
FROM totals"""

TOTALS_IN_PHONE_ORDER_SQL = PARSED_LINES + "SELECT phone, total FROM totals ORDER BY phone"

TOP_PHONES_SQL = PARSED_LINES + """
SELECT CAST(row_number() OVER (ORDER BY total DESC, phone) AS INTEGER) AS rank,
       phone, up, down, total
FROM totals ORDER BY total DESC, phone LIMIT 10"""

PHONE_MEASURES_SQL = PARSED_LINES + """
SELECT phone, lines, total,
       CASE WHEN total <> 0 THEN CAST(down AS DOUBLE) / total END AS down_share,
       CAST(total AS DOUBLE) / lines AS avg_bytes,
       CAST(total % 1024 AS BIGINT) AS remainder
FROM totals"""

DOMAIN_TOTALS_SQL = PARSED_LINES + r"""
SELECT CASE WHEN n >= 10 THEN fields[5] ELSE '' END AS domain, CAST(sum(up) AS BIGINT) AS up,
       CAST(sum(down) AS BIGINT) AS down, CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM good GROUP BY 1"""

SESSIONS_SQL = PARSED_LINES + r"""
, timed AS (
  SELECT phone, up, down, CAST(trim(fields[1]) AS BIGINT) AS ms FROM good
  WHERE regexp_full_match(trim(fields[1]), '[0-9]+') AND TRY_CAST(trim(fields[1]) AS HUGEINT) < 253402300800000),
started AS (
  SELECT *, CASE WHEN ms - lag(ms) OVER (PARTITION BY phone ORDER BY ms) < 1800000 THEN 0 ELSE 1 END AS opens
  FROM timed),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY phone ORDER BY ms) AS session FROM started)
SELECT phone, make_timestamp(min(ms) * 1000) AS session_start, make_timestamp(max(ms) * 1000) AS session_end,
       count(*) AS lines, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down
FROM numbered GROUP BY phone, session"""

HOURLY_WINDOWS_SQL = PARSED_LINES + r"""
, timed AS (
  SELECT *, trim(fields[1]) AS ts FROM good)
SELECT time_bucket(INTERVAL 1 HOUR, make_timestamp(CAST(ts AS BIGINT) * 1000)) AS window_start,
       phone, count(*) AS lines, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down
FROM timed WHERE regexp_full_match(ts, '[0-9]+')
GROUP BY 1, 2"""

LOG_TOKEN_COUNTS_SQL = r"""
SELECT word, count(*) AS total
FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM traffic_lines)
GROUP BY word"""

TOTALS_TEXT_LINES_SQL = PARSED_LINES + """
SELECT phone || chr(9) || up || chr(9) || down || chr(9) || total AS line FROM totals"""

STATUS_MIX_SQL = PARSED_LINES + """
SELECT phone, status, count(*) AS lines,
       count(*) / sum(count(*)) OVER (PARTITION BY phone) AS share
FROM good GROUP BY phone, status"""
