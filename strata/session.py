"""Where jobs keep intermediate state.

A session on one machine may do without the setting and gets a temporary folder.

Jobs that cut lineage, stage files or keep progress write below the shared folder named by the
session's ``spark.checkpoint.dir`` (the same folder ``DataFrame.checkpoint`` uses), so every executor
sees the same files and a lost executor loses nothing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When the session names none, a local session gets one of its own and a cluster an error.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a folder shared by all executors")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the shared checkpoint folder (not created here)."""
    return f"{checkpoint_root(spark)}/strata-{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any store that Spark reads."""
    try:
        spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def table_path(root: str, name: str) -> str:
    """Path of the Parquet table ``name`` in the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str):
    """Read the Parquet table ``name`` from the folder ``root``."""
    return spark.read.parquet(table_path(root, name))
