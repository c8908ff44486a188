"""Fetching files into shared staging.

`remote_files` plays the servers: the body staged for a URL is its served
version.  The served attempt of every wanted URL is chosen from metadata
alone; only then are the bodies of exactly those attempts read and written,
in parallel tasks, to deterministic targets.  The id list joined against the
body table is broadcast only when its counted size is under a limit; above it
the join falls back to a shuffle join.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.functions import names as N
from tabulon.session import materialize, persist
from tabulon.sources import fetchlog, staging

# Largest id list joined to the body table by broadcast.
BROADCAST_ROWS = 2_000_000

_WRITE_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("staged_path", T.StringType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("write_error", T.StringType()),
    ]
)


def _write_bodies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for fid, target, body in zip(pdf["fetch_id"], pdf["staged_path"], pdf["body"]):
            try:
                out.append((int(fid), target, staging.write_bytes(target, bytes(body)), None))
            except Exception as exc:  # a failed write is an outcome, not a failed job
                out.append((int(fid), target, None, f"{type(exc).__name__}: {exc}"))
        yield pd.DataFrame(out, columns=[f.name for f in _WRITE_SCHEMA.fields])


def fetch_files(
    spark: SparkSession,
    wanted: DataFrame,
    remote_files: DataFrame,
    staging_dir: str,
    known: DataFrame | None = None,
) -> DataFrame:
    """Stage the served body of every wanted URL.

    wanted: url, relative_path (one row per URL).
    Returns url, relative_path, status (staged or error), reason, fetch_id,
    n_bytes, staged_path.  With `known` (url, sha256, staged_path, n_bytes: files
    staged before) each content of a URL has a staged file of its own, known ones
    are not fetched again, and the result also has sha256.
    """
    served = fetchlog.served_versions(remote_files, with_digest=known is not None)
    served = served.withColumnRenamed("file_url", "url").drop("fetched_at", "body_length")
    key = F.col("url") if known is None else F.concat_ws("#", "url", "sha256")
    plan = wanted.join(served, "url", "left").withColumn(
        "staged_path", F.when(F.col("fetch_id").isNotNull(), staging.staged_path(staging_dir, key, N.base_name(N.url_path("url"))))
    )
    if known is not None:
        before = known.select("url", "sha256", F.col("staged_path").alias("known_path"), F.col("n_bytes").alias("known_bytes"))
        plan = plan.join(before, ["url", "sha256"], "left").withColumn("staged_path", F.coalesce("known_path", "staged_path")).drop("known_path")
    else:
        plan = plan.withColumn("known_bytes", F.lit(None).cast("long"))
    plan, _ = persist(plan)
    missing = plan.filter(F.col("fetch_id").isNotNull() & F.col("known_bytes").isNull())
    ids, n_ids = persist(missing.select("fetch_id", "staged_path").dropDuplicates(["fetch_id", "staged_path"]))
    body_rows = remote_files.select("fetch_id", "body")
    bodies = body_rows.join(F.broadcast(ids), "fetch_id") if n_ids <= BROADCAST_ROWS else body_rows.join(ids, "fetch_id")
    written = bodies.select("fetch_id", "staged_path", "body").mapInPandas(_write_bodies, _WRITE_SCHEMA)
    written = materialize(spark, written.dropDuplicates(["fetch_id", "staged_path"]), "fetch-written")
    out = plan.join(written, ["fetch_id", "staged_path"], "left").withColumn("n_bytes", F.coalesce("known_bytes", "n_bytes"))
    ok = F.col("n_bytes").isNotNull()
    return out.select(
        "url",
        "relative_path",
        F.when(ok, F.lit("staged")).otherwise(F.lit("error")).alias("status"),
        F.when(F.col("fetch_id").isNull(), F.lit("no served version"))
        .when(~ok, F.coalesce("write_error", F.lit("write failed")))
        .alias("reason"),
        "fetch_id",
        F.when(ok, F.col("n_bytes")).alias("n_bytes"),
        F.when(ok, F.col("staged_path")).alias("staged_path"),
        *([] if known is None else ["sha256"]),
    )
