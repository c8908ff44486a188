"""Structured Streaming over the download log.

Fetch records arrive late and sometimes twice.  Every operator here first
drops repeated fetch_ids (exact, state kept per fetch_id), then aggregates
with no watermark, so however late a record is it still lands where it
belongs; `run_to_table` writes each micro-batch's complete result into a
Parquet table under the query's checkpoint, so a restart resumes from the
checkpoint and never counts a record twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.sources import fetchlog as FL


def attempt_stream(records: DataFrame) -> DataFrame:
    """Attempts without bodies, one per fetch_id: fetch_id, file_url, fetched_at, status, body_length, outcome."""
    body_length = F.octet_length("body").cast("bigint")
    ok = (
        (F.col("status") == 200)
        & F.col("body").isNotNull()
        & (F.col("declared_length").isNull() | (F.col("declared_length") == body_length))
    )
    outcome = F.when(ok, F.lit(FL.GOOD)).when(F.col("status") == 200, F.lit(FL.TRUNCATED)).otherwise(F.lit(FL.FAILED))
    return records.select(
        "fetch_id", "file_url", "fetched_at", "logged_at", "status", body_length.alias("body_length"), outcome.alias("outcome")
    ).dropDuplicates(["fetch_id"])


def served_versions_stream(records: DataFrame) -> DataFrame:
    """Per URL: the served attempt (latest good one, ties to the larger fetch_id) and distinct attempts."""
    a = attempt_stream(records)
    good = F.col("outcome") == FL.GOOD
    best = F.max_by(F.struct("fetch_id", "fetched_at", "body_length"), F.when(good, F.struct("fetched_at", "fetch_id")))
    return a.groupBy("file_url").agg(F.count("*").alias("n_attempts"), best.alias("served"), F.max(good.cast("int")).alias("has_good"))


def served_versions_view(table: DataFrame) -> DataFrame:
    """The final shape of `served_versions_stream` output: URLs with a served version."""
    return table.filter(F.col("has_good") == 1).select(
        "file_url",
        F.col("served.fetch_id").alias("fetch_id"),
        F.col("served.fetched_at").alias("fetched_at"),
        F.col("served.body_length").alias("body_length"),
        F.col("n_attempts").cast("long").alias("n_attempts"),
    )


def outcome_counts_stream(records: DataFrame) -> DataFrame:
    """Attempts and bytes per fetch hour and status class."""
    a = attempt_stream(records)
    hour = F.expr("fetched_at - make_dt_interval(0, 0, minute(fetched_at), extract(SECOND FROM fetched_at))")  # stays without a time zone
    return a.groupBy(hour.alias("hour"), F.col("outcome").alias("status_class")).agg(
        F.count("*").alias("n_attempts"), F.sum(F.coalesce("body_length", F.lit(0))).cast("long").alias("n_bytes")
    )


def run_to_table(aggregated: DataFrame, table_path: str, checkpoint: str, max_files: int | None = None):
    """Run a streaming aggregation to completion, keeping its complete result in `table_path`."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    writer = aggregated.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def read_log_stream(spark: SparkSession, landing: str, schema, max_files: int = 1) -> DataFrame:
    """Fetch records landing as Parquet files, oldest file first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(landing)
