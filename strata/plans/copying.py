"""Folder copy workload: list a source tree, plan destinations, copy in parallel, report, verify.

The job is restartable: a second run over the same source and target lists both again, skips
every file that is already identical and copies only what is missing, never overwriting.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import path_parts
from strata.operators.copy import copy_plan, copy_tree, verify_copy
from strata.session import read_table, scratch_path
from strata.sources.files import list_tree


def _split(folder: str) -> tuple[str, str]:
    folder = folder.rstrip("/")
    parent, _, name = folder.rpartition("/")
    return parent, name


def dist_copy_job(spark: SparkSession, source: str, target: str, ignore_failures: bool = True,
                  max_concurrency: int = 3, work: str | None = None) -> DataFrame:
    """Copy the folder ``source`` to ``target/<source name>`` and return the target's listing.

    Each run keeps its listings and its per-entry report (``report``, with status and error) in a
    new folder below ``work``. Returns ``(path, is_dir, size)`` of everything under ``target`` afterwards.
    """
    work = f"{work.rstrip('/')}/run-{uuid.uuid4().hex}" if work else scratch_path(spark, "distcp")
    parent, name = _split(source)
    manifest = list_tree(spark, source, f"{work}/source-listing")
    plan = copy_plan(manifest, name)
    copy_tree(spark, plan, parent, target, f"{work}/report", ignore_failures, max_concurrency)
    return list_tree(spark, target, f"{work}/target-listing").select("path", "is_dir", "size")


def run_path_parts(spark: SparkSession, root: str) -> DataFrame:
    """Parent, name and depth of every path listed in ``source_tree``."""
    parts = path_parts("path")
    return read_table(spark, root, "source_tree").select(
        "path", parts["parent"].alias("parent"), parts["name"].alias("name"),
        parts["depth"].alias("depth"))


def run_copy_plan(spark: SparkSession, root: str) -> DataFrame:
    """Destinations of the ``source_tree`` listing of the folder ``export``."""
    return copy_plan(read_table(spark, root, "source_tree"), "export")


def run_copy_verify(spark: SparkSession, root: str) -> DataFrame:
    """Entries of ``source_tree`` missing or different under ``export/`` in ``target_tree``."""
    return verify_copy(read_table(spark, root, "source_tree"),
                       read_table(spark, root, "target_tree"), "export")


# --- the same answers in plain SQL ---------------------------------------------------------------
# DuckDB statements over the tables registered as views under their own names; the tests compare
# each job with its statement.

PATH_PARTS_SQL = """
SELECT path,
       CASE WHEN contains(path, '/') THEN regexp_extract(path, '^(.*)/[^/]*$', 1) ELSE '' END AS parent,
       regexp_extract(path, '[^/]*$') AS name,
       CAST(len(string_split(regexp_replace(path, '^/+', ''), '/')) AS INTEGER) AS depth
FROM source_tree"""

COPY_DESTINATIONS_SQL = """
SELECT 'export/' || path AS src, 'export/' || path AS dst, is_dir, size_bytes AS size
FROM source_tree"""

COPY_DIFFERENCES_SQL = """
SELECT path, status FROM (
  SELECT s.path,
         CASE WHEN t.path IS NULL THEN 'missing'
              WHEN s.is_dir <> t.is_dir THEN 'kind'
              WHEN NOT s.is_dir AND s.size_bytes <> t.size_bytes THEN 'size'
              WHEN NOT s.is_dir AND s.body IS DISTINCT FROM t.body THEN 'content' END AS status
  FROM source_tree s LEFT JOIN target_tree t ON t.path = 'export/' || s.path)
WHERE status IS NOT NULL"""
