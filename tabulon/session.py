"""Session helpers: shared folders and shipping the package to Python workers."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint location.

    The checkpoint directory is the one place every executor can reach, so
    staging, manifests and BFS checkpoints live below it.  When the session
    has none (local tests), a fresh temporary folder is created and set.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
        else:
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tabulon-ckpt-"))
        base = spark.sparkContext.getCheckpointDir()
    base = base.rstrip("/")
    if base.startswith("file:"):
        base = base[len("file:"):]
        while base.startswith("//"):
            base = base[1:]
    return "/".join([base, *parts]) if parts else base


# Spark keeps the plan description of recent queries in the driver even with
# the UI off; ingest plans are wide, so descriptions are bounded unless the
# user chose a bound already.
PLAN_STRING_LIMIT = "200000"
_SPARK_DEFAULT_PLAN_STRING = "2147483632"

# Spark looks up the files of a scan with a task for each of them, up to this many.
# Tasks that look up many files each take less time and send less to the driver.
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SPARK_DEFAULT_LISTING_TASKS = "10000"
LISTING_TASKS_PER_CORE = 4


def ship_package(spark: SparkSession) -> None:
    """Make `tabulon` importable in Python workers (addPyFile of a zip); bound plan descriptions and listing tasks."""
    key = spark.sparkContext.applicationId
    if key in _SHIPPED:
        return
    current = spark.conf.get("spark.sql.maxPlanStringLength", _SPARK_DEFAULT_PLAN_STRING)
    if current in (_SPARK_DEFAULT_PLAN_STRING, "2147483647"):
        spark.conf.set("spark.sql.maxPlanStringLength", PLAN_STRING_LIMIT)
    if spark.conf.get(_LISTING_TASKS, _SPARK_DEFAULT_LISTING_TASKS) == _SPARK_DEFAULT_LISTING_TASKS:
        spark.conf.set(_LISTING_TASKS, str(LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism))
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    out = os.path.join(tempfile.mkdtemp(prefix="tabulon-pkg-"), "tabulon.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(pkg_dir):
            if "__pycache__" in dirpath:
                continue
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(out)
    _SHIPPED.add(key)


def materialize(spark: SparkSession, df, label: str):
    """Write `df` as a Parquet table in the shared folder and read it back.

    This cuts lineage (a lost executor never re-runs the upstream work) and,
    unlike `checkpoint()`, keeps plans built from several such tables
    optimisable.
    """
    import uuid

    path = shared_dir(spark, "tables", f"{label}-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def persist(df, label: str | None = None):
    """Cache a small metadata frame and compute it once; returns (df, row_count).

    Used inside iterative plans (tree walks, archive levels).  Recomputing a
    lost block is safe: every side effect upstream writes deterministic
    targets.
    """
    from pyspark import StorageLevel

    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    return df, df.count()
