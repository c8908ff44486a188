"""Merging files into their groups as their fetch records stream in.

Each micro-batch keeps, per URL, the newest served attempt seen so far (the
`current` table).  URLs whose served attempt changed are staged from the
batch's own bodies, unpacked and read like any other merge; their rows are
appended to the group's output under the batch id, tagged with the fetch_id
they came from.  A group's live rows are those whose (file_url, fetch_id) is
current, so a newer version replaces the older one's rows without deleting
anything, and re-running a batch after a failure rewrites only its own
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions import names as N
from tabulon.operators import archives as AR
from tabulon.operators import merge as MG
from tabulon.operators.fetch import fetch_files
from tabulon.sources import manifest as M
from tabulon.sources import staging
from tabulon.streaming.fetch_stream import attempt_stream

CURRENT_SCHEMA = "file_url string, fetch_id bigint, fetched_at timestamp_ntz"


def _current(spark: SparkSession, path: str) -> DataFrame:
    if staging.exists(path + "/_SUCCESS"):
        return spark.read.parquet(path)
    return spark.createDataFrame([], CURRENT_SCHEMA)


def _batch_manifest(spark, fetched: DataFrame, stage_dir: str) -> DataFrame:
    name = N.base_name(N.url_path("url"))
    f = fetched.filter(F.col("status") == "staged").withColumn("name", name)
    plain = f.filter(N.extension("name").isin(N.TABULAR_EXTENSIONS)).select(
        "staged_path", F.col("name").alias("relative_path"), F.col("name").alias("file_name"), F.col("url").alias("source_url"),
        F.col("name").alias("source_file"), F.lit(None).cast("string").alias("default_group"), F.lit(M.LISTED).alias("origin_kind"),
    )
    members = AR.expand_archives(spark, AR.outer_archives(fetched), stage_dir)
    mem = members.filter(F.col("outcome") == "staged").select(
        "staged_path", "relative_path", "file_name", "source_url", "source_file", "default_group", F.lit(M.ARCHIVE_MEMBER).alias("origin_kind")
    )
    return plain.unionByName(mem)


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, base: str) -> None:
    """Apply one micro-batch of fetch records to the current versions and the group outputs."""
    cur_path = f"{base}/current"
    name = N.base_name(N.url_path("file_url"))
    good = attempt_stream(batch).filter(
        (F.col("outcome") == "ok") & N.is_supported(name) & ~N.is_dictionary_name(name)
    )
    best = good.groupBy("file_url").agg(F.max_by(F.struct("fetch_id", "fetched_at"), F.struct("fetched_at", "fetch_id")).alias("b"))
    best = best.select("file_url", "b.fetch_id", "b.fetched_at")
    old = _current(spark, cur_path)
    both = old.unionByName(best)
    new = both.groupBy("file_url").agg(F.max_by(F.struct("fetch_id", "fetched_at"), F.struct("fetched_at", "fetch_id")).alias("b")).select(
        "file_url", "b.fetch_id", "b.fetched_at"
    )
    new = new.cache()
    changed = new.join(old.select("file_url", "fetch_id"), ["file_url", "fetch_id"], "left_anti").cache()
    if not changed.isEmpty():
        stage_dir = f"{base}/staging"
        bodies = batch.join(F.broadcast(changed.select("fetch_id")), "fetch_id", "left_semi")
        wanted = changed.select(F.col("file_url").alias("url"), name.alias("relative_path"))
        fetched = fetch_files(spark, wanted, bodies, stage_dir)
        man = _batch_manifest(spark, fetched, stage_dir)
        res = MG.merge_files(spark, man, require_rows=False)
        ids = changed.select(F.col("file_url").alias("staged_from"), "fetch_id")
        for g in res.groups:
            rows = res.text(g).drop("_file_key", "_row_id", "_block_start", "file_seq").join(ids, "staged_from")
            label = g.encode("utf-8").hex()
            rows.write.mode("overwrite").parquet(f"{base}/groups/{label}/batch={batch_id}")
        res.outcomes.write.mode("overwrite").parquet(f"{base}/outcomes/batch={batch_id}")
        stats = res.read_files().select("merge_group", "staged_from", "source_file", "n_rows").join(ids, "staged_from")
        stats.write.mode("overwrite").parquet(f"{base}/files/batch={batch_id}")
    tmp = f"{base}/current-next-{batch_id}"
    new.write.mode("overwrite").parquet(tmp)
    spark.read.parquet(tmp).write.mode("overwrite").parquet(cur_path)
    new.unpersist()
    changed.unpersist()


def live_rows(spark: SparkSession, base: str) -> DataFrame:
    """Per (merge_group, file_url, source_file): rows read from the current served versions.

    Built from the per-file counts each micro-batch records, so files of the
    current version that hold no data rows are listed with 0.
    """
    cur = _current(spark, f"{base}/current").select("file_url", "fetch_id")
    if not staging.exists(f"{base}/files") and not _is_dir(f"{base}/files"):
        return spark.createDataFrame([], "merge_group string, file_url string, source_file string, n_rows long")
    stats = spark.read.parquet(f"{base}/files").withColumnRenamed("staged_from", "file_url")
    return (
        stats.join(cur, ["file_url", "fetch_id"])
        .groupBy("merge_group", "file_url", "source_file")
        .agg(F.sum("n_rows").cast("long").alias("n_rows"))
    )


def _is_dir(path: str) -> bool:
    import pyarrow.fs as pafs

    fs, p = staging._fs(path)
    return fs.get_file_info(p).type == pafs.FileType.Directory


def merge_stream(spark: SparkSession, records: DataFrame, base: str) -> DataFrame:
    """Run the merge over a stream of fetch records to completion; return the live row counts."""
    q = (
        records.writeStream.option("checkpointLocation", f"{base}/checkpoint")
        .foreachBatch(lambda df, bid: merge_batch(spark, df, bid, base))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return live_rows(spark, base)
