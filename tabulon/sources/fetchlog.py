"""The download log: one row per attempt, served versions and change history.

A served version of a URL is its latest good attempt: status 200, a body, and
a declared length that is absent or equal to the body's.  Attempts are reduced
to metadata (length and digest) before any shuffle, so bodies only move when a
file is actually staged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GOOD = "ok"
TRUNCATED = "truncated"
FAILED = "failed"


def attempts(remote_files: DataFrame, with_digest: bool = False) -> DataFrame:
    """One metadata row per distinct fetch_id (logged-twice rows are copies).

    Columns: fetch_id, file_url, fetched_at, logged_at, status, content_type,
    declared_length, body_length, outcome, [sha256].
    """
    body_length = F.octet_length("body").cast("bigint")
    ok = (
        (F.col("status") == 200)
        & F.col("body").isNotNull()
        & (F.col("declared_length").isNull() | (F.col("declared_length") == body_length))
    )
    cols = [
        "fetch_id",
        "file_url",
        "fetched_at",
        "logged_at",
        "status",
        "content_type",
        "declared_length",
        body_length.alias("body_length"),
        F.when(ok, F.lit(GOOD)).when(F.col("status") == 200, F.lit(TRUNCATED)).otherwise(F.lit(FAILED)).alias("outcome"),
    ]
    if with_digest:
        cols.append(F.sha2(F.col("body"), 256).alias("sha256"))
    return remote_files.select(*cols).dropDuplicates(["fetch_id"])


def _latest_key() -> DataFrame:
    return F.struct(F.col("fetched_at"), F.col("fetch_id"))


def served_versions(remote_files: DataFrame, with_digest: bool = False) -> DataFrame:
    """The served attempt per file_url: file_url, fetch_id, fetched_at, body_length[, sha256].

    A grouped `max_by` with partial aggregation: a URL refetched all year costs
    one small partial row per task, not a sorted window.
    """
    a = attempts(remote_files, with_digest).filter(F.col("outcome") == GOOD)
    fields = ["fetch_id", "fetched_at", "body_length"] + (["sha256"] if with_digest else [])
    best = F.max_by(F.struct(*[F.col(c) for c in fields]), _latest_key())
    return a.groupBy("file_url").agg(best.alias("v")).select("file_url", *[F.col(f"v.{c}").alias(c) for c in fields])


def fetch_log_clean(remote_files: DataFrame) -> DataFrame:
    """One classified row per attempt, without bodies."""
    a = attempts(remote_files)
    delay = F.floor(F.expr("timestampdiff(MICROSECOND, fetched_at, logged_at)") / F.lit(1_000_000)).cast("bigint")
    return a.select(
        "fetch_id",
        "file_url",
        "fetched_at",
        "status",
        "outcome",
        "body_length",
        delay.alias("delay_seconds"),
        (delay > 3600).alias("is_late"),
    )


def latest_file_versions(remote_files: DataFrame) -> DataFrame:
    """Served version per URL with size, SHA-256 and the number of distinct good bodies."""
    a = attempts(remote_files, with_digest=True).filter(F.col("outcome") == GOOD)
    best = F.max_by(F.struct("fetch_id", "fetched_at", "body_length", "sha256"), _latest_key())
    return (
        a.groupBy("file_url")
        .agg(best.alias("v"), F.countDistinct("sha256").alias("n_versions"))
        .select(
            "file_url",
            F.col("v.fetch_id").alias("fetch_id"),
            F.col("v.fetched_at").alias("fetched_at"),
            F.col("v.body_length").alias("body_length"),
            F.col("v.sha256").alias("sha256"),
            "n_versions",
        )
    )


def fetch_failures(remote_files: DataFrame) -> DataFrame:
    """Per URL with a bad attempt: attempts, failures, truncations, last status, recovery."""
    a = attempts(remote_files)
    key = _latest_key()
    bad = F.col("outcome") != GOOD
    return (
        a.groupBy("file_url")
        .agg(
            F.count("*").alias("n_attempts"),
            F.sum(F.when(F.col("outcome") == FAILED, 1).otherwise(0)).cast("bigint").alias("n_failed"),
            F.sum(F.when(F.col("outcome") == TRUNCATED, 1).otherwise(0)).cast("bigint").alias("n_truncated"),
            F.max_by("status", key).alias("last_status"),
            F.max(F.when(bad, key)).alias("last_bad"),
            F.max(F.when(~bad, key)).alias("last_good"),
        )
        .filter(F.col("last_bad").isNotNull())
        .select(
            "file_url",
            "n_attempts",
            "n_failed",
            "n_truncated",
            "last_status",
            F.coalesce(F.col("last_good") > F.col("last_bad"), F.lit(False)).alias("recovered"),
        )
    )


def content_versions(remote_files: DataFrame) -> DataFrame:
    """Runs of byte-identical good bodies per URL in fetch order, numbered from 1."""
    a = attempts(remote_files, with_digest=True).filter(F.col("outcome") == GOOD)
    w = Window.partitionBy("file_url").orderBy("fetched_at", "fetch_id")
    marked = a.withColumn(
        "new_version", F.coalesce((F.lag("sha256").over(w) != F.col("sha256")).cast("int"), F.lit(1))
    ).withColumn("version", F.sum("new_version").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return marked.groupBy("file_url", "version").agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count("*").alias("n_fetches"),
        F.first("sha256").alias("sha256"),
    )
