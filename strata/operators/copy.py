"""Parallel folder copy: plan, copy, verify.

``copy_plan`` maps each listed entry to ``<source name>/<relative path>`` under the target, at
any depth. ``copy_tree`` creates the folders, then copies files in parallel tasks with
``pyarrow.fs``:

- a file is streamed in chunks to a staging name outside the target and then moved into place,
  so a task that dies leaves no partial file in the target;
- an identical existing file is ``skipped`` (which also makes task retries and restarts safe). A
  different one is ``failed`` and stays as it is, or with ``replace`` is ``replaced`` whole. A file
  that can't be read or written is ``failed``; with ``ignore_failures=False`` that fails the job;
- at most ``max_concurrency`` files are copied at once: the files are dealt into that many
  partitions, each copied by one task, one file after another;
- the report is written once to a Parquet table and read back, so using the result never copies
  again.
"""

from __future__ import annotations

import contextlib
import os
import posixpath
import re
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.files import filesystem, join_path, list_tree
from strata.session import scratch_path

REPORT_SCHEMA = "src string, dst string, is_dir boolean, bytes long, status string, error string"
CHUNK = 8 << 20


def copy_plan(manifest: DataFrame, source_name: str) -> DataFrame:
    """``(src, dst, is_dir, size)``: src relative to the source's parent, dst relative to the target.

    Both are ``<source_name>/<path>``; names are never decoded, re-cased or normalised.
    """
    rel = F.concat(F.lit(source_name.strip("/") + "/"), F.col("path"))
    size = F.col("size") if "size" in manifest.columns else F.col("size_bytes")
    return manifest.select(rel.alias("src"), rel.alias("dst"), "is_dir",
                           size.cast("long").alias("size"))


def _same_bytes(fs_a, a: str, fs_b, b: str) -> bool:
    with fs_a.open_input_stream(a) as fa, fs_b.open_input_stream(b) as fb:
        while True:
            x, y = fa.read(CHUNK), fb.read(CHUNK)
            if x != y:
                return False
            if not x:
                return True


def _copy_file(src_fs, src: str, dst_fs, dst: str, tmp: str) -> int:
    """Stream ``src`` to the staging name ``tmp`` and move it to ``dst``; returns the bytes."""
    n = 0
    with src_fs.open_input_stream(src) as fin:
        dst_fs.create_dir(dst.rsplit("/", 1)[0], recursive=True)
        try:
            with dst_fs.open_output_stream(tmp) as fout:
                while chunk := fin.read(CHUNK):
                    fout.write(chunk)
                    n += len(chunk)
            dst_fs.move(tmp, dst)
        except OSError:
            with contextlib.suppress(OSError):
                dst_fs.delete_file(tmp)
            raise
    return n


def _copy_entry(row: dict, src_fs, src: str, dst_fs, dst: str, tmp: str) -> tuple[str, int, str | None]:
    """Copy one planned entry; returns its status, the bytes copied and what went wrong.

    ``pre`` is what the target held before the copy began: True for a folder, False for a file, None
    for nothing. Deciding by it rather than by the live target keeps statuses exact while folders are
    created concurrently and when a retried task finds files an earlier attempt finished.
    """
    import pyarrow.fs as pafs

    pre = row["pre"]
    if row["is_dir"]:
        if pre is False:
            return "failed", 0, "a file is in the way of the folder"
        if pre is None:
            dst_fs.create_dir(dst, recursive=True)
        return ("exists" if pre else "created"), 0, None
    if pre is True:
        return "failed", 0, "a folder is in the way of the file"
    if row["differs"]:
        return "replaced", _copy_file(src_fs, src, dst_fs, dst, tmp), None
    if row["differs"] is False:
        return "skipped", 0, None
    info = dst_fs.get_file_info(dst)
    if pre is None and info.type == pafs.FileType.NotFound:
        return "copied", _copy_file(src_fs, src, dst_fs, dst, tmp), None
    same = info.type == pafs.FileType.File and info.size == row["size"] and _same_bytes(src_fs, src, dst_fs, dst)
    if not same:
        return "failed", 0, "target exists with other content"
    return ("skipped", 0, None) if pre is False else ("copied", info.size, None)


def _copy_task(source_base: str, target_base: str, staging: str, ignore_failures: bool):
    def run(batches):
        src_fs, src_root = filesystem(source_base)
        dst_fs, dst_root = filesystem(target_base)
        _, stage_root = filesystem(staging)
        for batch in batches:
            out = {k: [] for k in ("src", "dst", "is_dir", "bytes", "status", "error")}
            for row in batch.to_pylist():
                try:
                    status, nbytes, error = _copy_entry(
                        row, src_fs, join_path(src_root, row["src"]), dst_fs, join_path(dst_root, row["dst"]),
                        join_path(stage_root, uuid.uuid4().hex))
                except OSError as problem:
                    status, nbytes, error = "failed", 0, str(problem) or type(problem).__name__
                if status == "failed" and not ignore_failures:
                    raise RuntimeError(f"copy failed for {row['src']}: {error}")
                for k, v in (("src", row["src"]), ("dst", row["dst"]), ("is_dir", row["is_dir"]),
                             ("bytes", nbytes), ("status", status), ("error", error)):
                    out[k].append(v)
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("src", pa.string()), ("dst", pa.string()), ("is_dir", pa.bool_()),
                ("bytes", pa.int64()), ("status", pa.string()), ("error", pa.string())]))
    return run


def _compared(files: DataFrame, source_base: str, target_base: str) -> DataFrame:
    """``(dst, differs)``: whether existing target files hold other bytes than their sources.

    Found out before anything is replaced, so that a task run again still reports what happened. Null
    for a file that can't be read.
    """
    def run(batches):
        (src_fs, src_root), (dst_fs, dst_root) = filesystem(source_base), filesystem(target_base)
        for batch in batches:
            differs = []
            for row in batch.to_pylist():
                src, dst = join_path(src_root, row["src"]), join_path(dst_root, row["dst"])
                try:
                    differs.append(src_fs.get_file_info(src).size != dst_fs.get_file_info(dst).size
                                   or not _same_bytes(src_fs, src, dst_fs, dst))
                except OSError:
                    differs.append(None)
            yield pa.RecordBatch.from_arrays([batch.column("dst"), pa.array(differs, pa.bool_())],
                                             ["dst", "differs"])

    spark = files.sparkSession
    path, schema = scratch_path(spark, "compared"), "dst string, differs boolean"
    (files.select("src", "dst").repartition(spark.sparkContext.defaultParallelism)
     .mapInArrow(run, schema).write.parquet(path))
    return spark.read.schema(schema).parquet(path)


def _existing(spark: SparkSession, target_base: str, top: str) -> DataFrame:
    """``(dst, pre)`` for what the target holds below ``top`` now: ``pre`` is True for a folder.

    Taken before anything is copied, as a distributed listing joined to the plan by ``dst``.
    """
    import pyarrow.fs as pafs
    fs, tb = filesystem(target_base)
    kind = fs.get_file_info(join_path(tb, top)).type
    schema = "dst string, pre boolean"
    if kind == pafs.FileType.NotFound:
        return spark.createDataFrame([], schema)
    if kind != pafs.FileType.Directory:
        return spark.createDataFrame([(top, False)], schema)
    listing = list_tree(spark, join_path(target_base, top))
    return listing.select(F.concat(F.lit(top + "/"), F.col("path")).alias("dst"),
                          F.col("is_dir").alias("pre")).union(
        spark.createDataFrame([(top, True)], schema))


def _inside(inner: str, outer: str) -> bool:
    """Whether one folder is the other or lies below it, however the two are spelled."""
    import pyarrow.fs as pafs

    (fs_a, a), (fs_b, b) = filesystem(inner), filesystem(outer)
    clean = os.path.realpath if isinstance(fs_a, pafs.LocalFileSystem) else posixpath.normpath
    return fs_a == fs_b and (clean(a).rstrip("/") + "/").startswith(clean(b).rstrip("/") + "/")


def copy_tree(spark: SparkSession, plan: DataFrame, source_base: str, target_base: str,
              report: str | None = None, ignore_failures: bool = False,
              max_concurrency: int = 3, replace: bool = False) -> DataFrame:
    """Copy the planned entries from ``source_base`` to ``target_base`` and return the report.

    ``source_base`` is the folder holding the copied folder (plan paths start with its name);
    ``target_base`` is the target folder. The report table is written once to ``report``. With
    ``replace`` files that differ from their source are replaced, which brings an older copy up to date.
    """
    if max_concurrency < 1:
        raise ValueError("max_concurrency must be at least 1")
    first_src = plan.select("src").limit(1).collect()
    if not first_src:
        return spark.createDataFrame([], REPORT_SCHEMA)
    top = first_src[0][0].split("/", 1)[0]
    if _inside(target_base, join_path(source_base, top)):
        raise ValueError("the target lies inside the source")
    report = report or scratch_path(spark, "copy-report")
    fs, tb = filesystem(target_base)
    fs.create_dir(tb, recursive=True)
    plan = plan.join(_existing(spark, target_base, top), "dst", "left")
    if replace:
        both_files = plan.where(~F.col("is_dir") & ~F.col("pre"))
        plan = plan.join(_compared(both_files, source_base, target_base), "dst", "left")
    else:
        plan = plan.withColumn("differs", F.lit(None).cast("boolean"))
    parent, name = tb.rstrip("/").rsplit("/", 1) if "/" in tb.rstrip("/") else ("", tb)
    staging_path = f"{parent}/.{name}.staging-{uuid.uuid4().hex}"
    fs.create_dir(staging_path, recursive=True)
    store = re.match("[A-Za-z][A-Za-z0-9+.-]*://[^/]*", target_base)
    staging = (store[0] if store else "") + staging_path
    try:
        task = _copy_task(source_base, target_base, staging, ignore_failures)
        dirs = plan.where("is_dir").repartition(spark.sparkContext.defaultParallelism)
        dirs.mapInArrow(task, REPORT_SCHEMA).write.mode("errorifexists").parquet(
            f"{report}/kind=folders")
        files = plan.where(~F.col("is_dir")).repartition(max_concurrency)
        files.mapInArrow(task, REPORT_SCHEMA).write.mode("errorifexists").parquet(
            f"{report}/kind=files")
    finally:
        fs.delete_dir(staging_path)
    return spark.read.parquet(report).select("src", "dst", "is_dir", "bytes", "status", "error")


def verify_copy(source: DataFrame, target: DataFrame, prefix: str = "export") -> DataFrame:
    """Source entries whose copy under ``prefix`` is missing or differs: ``(path, status)``.

    Both sides are listings ``(path, is_dir, size_bytes, body)``. Bodies are reduced to their
    SHA-256 digest before the join, so the shuffle carries fixed-size keys, never file contents;
    a body missing on one side only counts as different content. Status is 'missing', 'kind'
    (folder against file), 'size' or 'content'.
    """
    t = target.select(F.col("path").alias("t_path"), F.col("is_dir").alias("t_dir"),
                      F.col("size_bytes").alias("t_size"), F.sha2("body", 256).alias("t_body"))
    s = source.select("path", "is_dir", "size_bytes", F.sha2("body", 256).alias("body")).withColumn(
        "t_path", F.concat(F.lit(prefix.strip("/") + "/"), F.col("path")))
    j = s.join(t, "t_path", "left")
    status = (F.when(F.col("t_dir").isNull(), "missing")
              .when(F.col("is_dir") != F.col("t_dir"), "kind")
              .when(F.col("is_dir"), None)
              .when(F.col("size_bytes") != F.col("t_size"), "size")
              .when(~F.col("body").eqNullSafe(F.col("t_body")), "content"))
    return j.select("path", status.alias("status")).where(F.col("status").isNotNull())
