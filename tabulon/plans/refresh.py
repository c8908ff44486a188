"""Keep merged outputs up to date as new and changed files reach the download log.

A refresh compares the served version of every URL with what the outputs hold.  It
fetches, unpacks and reads only new and changed files and puts their rows in the
place of the old ones; groups without such a file are not touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions import names as N
from tabulon.operators import archives as AR
from tabulon.operators import merge as MG
from tabulon.operators.fetch import fetch_files
from tabulon.plans.ingest import source_files
from tabulon.plans.jobs_sources import _ws
from tabulon.session import materialize
from tabulon.sources import fetchlog, staging
from tabulon.sources import manifest as M
from tabulon.sources import sinks as S

HELD = "url string, sha256 string, merge_group string, n_rows long, held_at timestamp"
CHANGES = "merge_group string, n_new long, n_changed long, n_rows long"
_KNOWN = "url string, sha256 string, staged_path string, n_bytes long"


def held_versions(spark: SparkSession, folder: str) -> DataFrame:
    """url, sha256, merge_group, n_rows: the version of every file that the outputs in `folder` hold."""
    if not staging.exists(f"{folder}/held/_SUCCESS"):
        return spark.createDataFrame([], HELD).drop("held_at")
    latest = F.max_by(F.struct("sha256", "merge_group", "n_rows"), "held_at").alias("v")
    return spark.read.schema(HELD).parquet(f"{folder}/held").groupBy("url").agg(latest).select("url", "v.*")


def staged_manifest(spark: SparkSession, fetched: DataFrame, staging_dir: str) -> DataFrame:
    """Manifest rows of fetched files and of the members of fetched ZIPs, each in its file name's group."""
    name = N.base_name(N.url_path("url"))
    files = fetched.filter("status = 'staged'").withColumns({"name": name, "group": N.merge_group_key(name)})
    plain = files.filter(N.extension("name").isin(N.TABULAR_EXTENSIONS)).select(
        "staged_path", F.col("name").alias("relative_path"), F.col("name").alias("file_name"), F.col("url").alias("source_url"),
        F.col("name").alias("source_file"), F.col("group").alias("default_group"), F.lit(M.LISTED).alias("origin_kind"),
    )
    archives = AR.outer_archives(fetched)
    if archives.isEmpty():
        return plain
    members = AR.expand_archives(spark, archives, staging_dir).filter("outcome = 'staged'")
    return plain.unionByName(members.select(*[c for c in M.COLUMNS if c != "origin_kind"], F.lit(M.ARCHIVE_MEMBER).alias("origin_kind")))


def refresh(spark: SparkSession, urls: DataFrame, remote_files: DataFrame, folder: str) -> DataFrame:
    """Bring the outputs below `folder` up to date with the log and say what changed.

    urls: the files to keep (url).  Returns merge_group, n_new, n_changed (URLs with a
    first or another content) and n_rows (the group's rows now) for every group with
    such a URL.  Groups are CSV outputs `folder/<label>/`, see `sinks`; outcomes of the
    files read are appended to `folder/outcomes`.  A refetch of equal bytes changes
    nothing, and a refresh that was stopped is made good by the next.
    """
    served = fetchlog.served_versions(remote_files, with_digest=True).withColumnRenamed("file_url", "url")
    held = held_versions(spark, folder).select("url", F.col("sha256").alias("old"))
    changed = served.join(urls.select("url").distinct(), "url").join(held, "url", "left").filter(~F.col("sha256").eqNullSafe(F.col("old")))
    group = N.merge_group_key(N.base_name(N.url_path("url")))
    changed = materialize(spark, changed.select("url", "sha256", "fetch_id", F.col("old").isNull().alias("is_new"), group.alias("merge_group")), "changed")
    if changed.isEmpty():
        return spark.createDataFrame([], CHANGES)
    wanted = changed.select("url", N.base_name(N.url_path("url")).alias("relative_path"))
    bodies = remote_files.join(changed.select("fetch_id"), "fetch_id", "left_semi")
    fetched = materialize(spark, fetch_files(spark, wanted, bodies, f"{folder}/staging", spark.createDataFrame([], _KNOWN)), "fetched")
    merged = MG.merge_files(spark, materialize(spark, staged_manifest(spark, fetched, f"{folder}/staging"), "refresh-manifest"), require_rows=False)
    merged.outcomes.write.mode("append").parquet(f"{folder}/outcomes")
    rows = merged.read_files().groupBy(F.col("source_url").alias("url")).agg(F.sum("n_rows").alias("n_rows"))
    counted = materialize(spark, changed.join(rows, "url", "left").fillna(0, "n_rows"), "refreshed")
    summary = counted.groupBy("merge_group").agg(
        F.count_if("is_new").alias("n_new"), F.count_if(~F.col("is_new")).alias("n_changed"), F.map_from_entries(F.collect_list(F.struct("url", "n_rows"))).alias("rows")
    )
    result = []
    for row in summary.withColumn("label", N.group_label("merge_group")).collect():
        table = None
        if row.merge_group in merged.groups:
            names = [n for _, n, _ in merged.group_columns[row.merge_group]]
            table = merged.text(row.merge_group).select(*[F.col("`" + n.replace("`", "``") + "`") for n in names], "source_file", "merge_group", "staged_from")
        path = f"{folder}/{row.label}"
        S.replace_sources(table, "staged_from", path, row.rows)
        result.append((row.merge_group, row.n_new, row.n_changed))
    counted.select("url", "sha256", "merge_group", "n_rows", F.current_timestamp().alias("held_at")).write.mode("append").parquet(f"{folder}/held")
    totals = held_versions(spark, folder).groupBy("merge_group").agg(F.sum("n_rows").alias("n_rows"))
    return materialize(spark, spark.createDataFrame(result, "merge_group string, n_new long, n_changed long").join(totals, "merge_group"), "refresh")


def refresh_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the catalog's outputs once for every month of the log, as if each month's records had just come in."""
    ws = _ws(spark, tables_dir)
    urls = materialize(spark, source_files(ws.catalog_sources, ws.staged.walked_files)[0].select("url").distinct(), "catalog-urls")
    log, folder = ws.tables.remote_files, ws.output_dir("refreshed")
    month = F.trunc("logged_at", "month")
    out = spark.createDataFrame([], f"month date, {CHANGES}")
    for (first,) in log.select(month).distinct().orderBy(month).collect():
        known = log.filter(F.col("logged_at") < F.add_months(F.lit(first), 1))
        out = out.unionByName(refresh(spark, urls, known, folder).filter("n_rows > 0").withColumn("month", F.lit(first)))
    return out
