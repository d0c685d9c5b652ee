"""Session helpers: where jobs write intermediate tables.

Jobs cut long lineages by writing intermediate tables to the shared folder the
cluster names in ``spark.checkpoint.dir``.  The setting is read from the
session; only when it is unset (a local session, as in tests) does this module
create a private folder and register it.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"
# Scratch paths created by this process, so they can be released later.
_CREATED: list[str] = []


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering a private one if unset."""
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="riskloom-ckpt-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint folder for one run of one job."""
    root = checkpoint_root(spark)
    path = os.path.join(root, "riskloom", f"{name}-{uuid.uuid4().hex[:12]}")
    _CREATED.append(path)
    return path


def materialize(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read it back, cutting its lineage.

    Used before a DataFrame is scanned several times (counts, samples,
    fits), so that the expensive upstream plan runs once and a lost executor
    re-reads a file instead of recomputing the whole lineage.
    """
    spark = df.sparkSession
    target = path or scratch_path(spark, name)
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the path names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def files_digest(spark: SparkSession, path: str) -> str:
    """Digest of the names, sizes and change times of a table's files, in whatever store they lie."""
    if not path_exists(spark, path):
        return "-"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)  # contents are not read
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return "{}:{}".format(*files.agg(F.count("path"), F.sum(mark)).first())


def artifact_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder for what a job keeps between runs over one data folder.

    A new library version or changed input files give a new folder.
    """
    from riskloom import __version__

    tables = ("loan_origination", "loan_performance", "origination_lines", "performance_lines")
    parts = [__version__, data_dir, *(files_digest(spark, os.path.join(data_dir, f"{table}.parquet")) for table in tables)]
    key = hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), "riskloom", "artifacts", key, name)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table, or None if nothing has been written there yet; other failures are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def release_scratch(spark: SparkSession) -> int:
    """Delete the intermediate tables this process wrote; returns how many.

    Only paths made by :func:`scratch_path` in this process are removed.
    DataFrames still reading them must not be used afterwards.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    while _CREATED:
        p = jvm.org.apache.hadoop.fs.Path(_CREATED.pop())
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            fs.delete(p, True)
            removed += 1
    return removed
