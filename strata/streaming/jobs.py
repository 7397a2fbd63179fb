"""Streaming jobs; see the package docstring for the exactly-once design."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators.rows import rows_where
from strata.plans import feed, text, traffic
from strata.session import path_exists


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def _start(stream: DataFrame, outputs: dict[str, Callable[[DataFrame], DataFrame]],
           checkpoint: str, available_now: bool = True,
           processing_time: str | None = None) -> StreamingQuery:
    """Run ``stream`` so that each batch writes ``fn(batch)`` to ``<path>/batch_id=<id>``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read once for all outputs
        for path, fn in outputs.items():
            fn(batch).write.mode("overwrite").parquet(_batch_path(path, batch_id))
        batch.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _compacted(path: str) -> str:
    return f"{path.rstrip('/')}-compacted"


def _batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """Outputs of the batches numbered below ``before`` (None: of all), compacted ones as their sums."""
    batches = spark.read.parquet(path)
    if before is not None:
        batches = batches.where(F.col("batch_id") < before)
    if not path_exists(spark, f"{_compacted(path)}/finished"):
        return batches.drop("batch_id")
    last = spark.read.parquet(f"{_compacted(path)}/finished").orderBy(F.desc("before")).first()
    return (batches.where(F.col("batch_id") >= last["before"]).drop("batch_id")
            .unionByName(spark.read.parquet(last["sums"])))


def latest_partials(spark: SparkSession, path: str) -> DataFrame:
    """All outputs below ``path``, those of compacted batches as their sums."""
    return _batches(spark, path)


def _summed(partials: DataFrame, *keys: str) -> DataFrame:
    """Partial aggregates added up: every column but the keys is a sum."""
    return partials.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in partials.columns if c not in keys])


def compact(spark: SparkSession, path: str, *keys: str) -> None:
    """Add up the finished batches of partial aggregates below ``path``, so that reading stays fast.

    ``keys`` are the columns that name a group, such as ``phone``. The newest batch stays apart,
    since a restarted stream may write it again. The sums count only once they are written whole,
    so a compaction that breaks off changes nothing. Batch folders are left in place, unread.
    """
    newest = spark.read.parquet(path).agg(F.max("batch_id")).first()[0]
    sums = f"{_compacted(path)}/sums-{uuid.uuid4().hex}"
    _summed(_batches(spark, path, before=newest), *keys).write.parquet(sums)
    spark.range(1).select(F.lit(newest).cast("long").alias("before"), F.lit(sums).alias("sums")).write.mode(
        "append").parquet(f"{_compacted(path)}/finished")


# --- traffic ----------------------------------------------------------------------------------

def traffic_totals_stream(lines: DataFrame, partials: str, quarantine: str, checkpoint: str,
                          **trigger) -> StreamingQuery:
    """Per-phone partial totals of each batch of log lines, bad lines quarantined."""
    return _start(lines, {
        partials: lambda b: traffic.traffic_totals(traffic.traffic_records(b)).drop("total"),
        quarantine: traffic.bad_lines,
    }, checkpoint, **trigger)


def running_traffic_totals(spark: SparkSession, partials: str) -> DataFrame:
    """Current per-phone totals: the sum of all batches' partial totals."""
    return _summed(latest_partials(spark, partials), "phone").withColumn("total", F.col("up") + F.col("down"))


def hourly_windows_stream(lines: DataFrame, partials: str, checkpoint: str,
                          **trigger) -> StreamingQuery:
    """Per-phone, per-hour partial counts of each batch; late lines join their own hour."""
    return _start(lines, {
        partials: lambda b: traffic.hourly_windows(rows_where(
            traffic.parse_traffic(b), "good", ["fields", "phone", "up", "down"])),
    }, checkpoint, **trigger)


def running_hourly_windows(spark: SparkSession, partials: str) -> DataFrame:
    """Current per-phone, per-hour lines and bytes."""
    return _summed(latest_partials(spark, partials), "window_start", "phone")


# --- words ------------------------------------------------------------------------------------

def word_count_stream(docs: DataFrame, partials: str, checkpoint: str, text_col: str = "body",
                      **trigger) -> StreamingQuery:
    """Partial word counts of each batch of arriving documents."""
    return _start(docs, {partials: lambda b: text.word_count(b, text_col)}, checkpoint, **trigger)


def running_word_counts(spark: SparkSession, partials: str) -> DataFrame:
    """Current word counts: the sum of all batches' partial counts."""
    return _summed(latest_partials(spark, partials), "word")


# --- rating feed ------------------------------------------------------------------------------

def rating_feed_stream(lines: DataFrame, table: str, quarantine: str, checkpoint: str,
                       **trigger) -> StreamingQuery:
    """Append the good lines of arriving feed files to ``table``; bad lines to ``quarantine``.

    ``lines`` carries ``(file_name, line_no, value)``; appended rows keep file and line number.
    """
    return _start(lines, {
        table: lambda b: feed.good_rows(b, keep=("file_name", "line_no")),
        quarantine: feed.bad_rows,
    }, checkpoint, **trigger)
