"""Ingest runs: sources -> discovered files -> staged files -> saved manifest.

Many runs are processed together: every source row carries a `run_key`, and
each stage is one DataFrame job over all runs at once, so a catalog of
hundreds of sources costs the same number of Spark jobs as one source.  The
manifest of every run is written (one folder per run) before any merge reads
it, which also cuts the lineage to the side-effecting fetch and unpack tasks.

`Staged` bundles what discovery, fetch and unpack produced for a set of
roots; `run_manifest` and `run_outcomes` turn it into the manifest rows and
outcome rows of particular runs.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions import names as N
from tabulon.operators import archives as AR
from tabulon.operators.convert import convert_to_csv
from tabulon.operators.fetch import fetch_files
from tabulon.session import materialize, persist, shared_dir
from tabulon.sources import listings as L
from tabulon.sources import manifest as M
from tabulon.sources.journal import Journal

STAGES = ["discover", "fetch", "unpack", "read"]
OUTCOME_COLUMNS = ["run_key", "source_url", "source_file", "stage", "status", "reason"]
WORKBOOK_EXTENSIONS = [".xlsx", ".xls", ".ods"]


@dataclass
class Staged:
    """Discovery and staging of a set of roots.

    walked_files: root_url, url, relative_path
    folders:      root_url, folder_url, level, has_page, last_status, n_fetches
    fetched:      url, relative_path, status, reason, fetch_id, n_bytes, staged_path
    members:      expand_archives rows at the full depth limit
    converted:    url, staged_path, csv_path, n_rows, header, error (direct workbooks)
    walks:        (http walk, ftp walk, scoped HTTP links)
    """

    walked_files: DataFrame
    folders: DataFrame
    fetched: DataFrame
    members: DataFrame
    converted: DataFrame
    walks: tuple


def classify(sources: DataFrame) -> DataFrame:
    """run_key, url (trimmed), kind."""
    return sources.select("run_key", N.strip_blanks("url").alias("url")).withColumn("kind", N.source_kind("url"))


def source_files(sources: DataFrame, walked_files: DataFrame, apply_name_rule: bool = True) -> tuple[DataFrame, DataFrame]:
    """(kept, skipped) files of sources (run_key, url, kind): run_key, url, relative_path, origin, name.

    Listed files come from the walk of the source's root; tabular and ZIP
    URLs are taken as they are.  Repeated links give one row per run.
    """
    listed = (
        sources.alias("s")
        .join(walked_files.alias("f"), F.col("s.url") == F.col("f.root_url"))
        .select("s.run_key", F.col("f.url").alias("url"), "f.relative_path", F.lit(M.LISTED).alias("origin"))
    )
    direct = sources.filter(F.col("kind").isin("zip", "tabular")).select(
        "run_key", "url", N.base_name(N.url_path("url")).alias("relative_path"), F.lit(M.DIRECT).alias("origin")
    )
    cand = listed.unionByName(direct).withColumn("name", N.base_name(N.url_path("url"))).dropDuplicates(["run_key", "url"])
    if not apply_name_rule:
        return cand, cand.limit(0)
    dic = N.is_dictionary_name("name")
    return cand.filter(~dic), cand.filter(dic)


def stage_roots(
    spark: SparkSession,
    roots: DataFrame,
    listing_pages: DataFrame,
    remote_files: DataFrame,
    staging_dir: str,
    extra_urls: DataFrame | None = None,
    max_depth: int = AR.DEFAULT_MAX_DEPTH,
    journal: Journal | None = None,
    skip_dictionaries: bool = False,
    walks: tuple | None = None,
) -> Staged:
    """Walk every root (url, kind), stage every file found (plus `extra_urls`: url) and unpack archives.

    With a journal, files it lists are not fetched again, and new ones are added to it.
    `walks` are those of the same roots, if they have been walked before.
    """
    roots = roots.select("url", "kind").distinct()
    walks = walks or L.walk_all(spark, listing_pages, roots)
    http, ftp, _ = walks
    walked = materialize(spark, L.discovered_files(http).unionByName(L.discovered_files(ftp)), "walked")
    folders = materialize(spark, http.folders.unionByName(ftp.folders), "folders")
    kept, _ = source_files(roots.withColumn("run_key", F.lit("all")), walked, apply_name_rule=skip_dictionaries)
    wanted = kept.select("url", "relative_path")
    if extra_urls is not None:
        wanted = wanted.unionByName(extra_urls.select("url", N.base_name(N.url_path("url")).alias("relative_path")))
    wanted = wanted.groupBy("url").agg(F.min("relative_path").alias("relative_path"))
    known = journal.fetched() if journal else None
    fetched = materialize(spark, fetch_files(spark, wanted, remote_files, staging_dir, known), "fetched")
    if journal:
        journal.record_fetched(fetched.filter(F.col("status") == "staged"))
    members = materialize(spark, AR.expand_archives(spark, AR.outer_archives(fetched), staging_dir, max_depth), "members")
    direct = roots.filter(F.col("kind") == "tabular").select("url")
    books = fetched.join(direct, "url").filter(
        (F.col("status") == "staged") & N.extension(N.base_name(N.url_path("url"))).isin(WORKBOOK_EXTENSIONS)
    )
    converted = materialize(spark, convert_to_csv(spark, books.select("url", "staged_path"), staging_dir), "converted")
    return Staged(walked, folders, fetched, members, converted, walks)


def members_within(members: DataFrame, max_depth: int) -> DataFrame:
    """The expansion a depth limit of `max_depth` gives, derived from one at the full limit.

    Members deeper than the limit disappear and ZIP members at the limit
    become errors, exactly as expanding with that limit would report them.
    """
    if max_depth >= AR.DEFAULT_MAX_DEPTH:
        return members
    too_deep = (F.col("outcome") == "opened") & (F.col("depth") >= max_depth)
    cols = []
    for c in members.columns:
        if c == "outcome":
            cols.append(F.when(too_deep, F.lit("error")).otherwise(F.col(c)).alias(c))
        elif c == "reason":
            cols.append(F.when(too_deep, F.lit(f"nesting deeper than {max_depth}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return members.filter(F.col("depth") <= max_depth).select(*cols)


def levels_within(staged: Staged, sources: DataFrame) -> DataFrame:
    """run_key, deepest: the smallest depth limit under which sources (run_key, url, kind) expand as without one."""
    # An archive that was opened needs a limit above its own level.
    needed = F.max(F.col("depth") + (F.col("outcome") == "opened").cast("int")).alias("deepest")
    archives = staged.members.groupBy(F.col("source_url").alias("url")).agg(needed)
    return source_files(sources, staged.walked_files)[0].join(archives, "url").groupBy("run_key").agg(F.max("deepest").alias("deepest"))


def _fetched_of(staged: Staged, kept: DataFrame) -> DataFrame:
    return kept.join(staged.fetched.drop("relative_path"), "url")


def run_manifest(staged: Staged, sources: DataFrame, max_depth: int = AR.DEFAULT_MAX_DEPTH) -> DataFrame:
    """Manifest rows (run_key + manifest columns) of sources (run_key, url, kind)."""
    kept, _ = source_files(sources, staged.walked_files)
    fetched = _fetched_of(staged, kept)
    is_book = N.extension("name").isin(WORKBOOK_EXTENSIONS)
    direct_book = (F.col("origin") == M.DIRECT) & is_book
    tabular = fetched.filter((F.col("status") == "staged") & N.extension("name").isin(N.TABULAR_EXTENSIONS))
    plain = tabular.filter(~direct_book).select(
        "run_key",
        "staged_path",
        "relative_path",
        F.col("name").alias("file_name"),
        F.col("url").alias("source_url"),
        F.col("name").alias("source_file"),
        F.lit(None).cast("string").alias("default_group"),
        F.col("origin").alias("origin_kind"),
    )
    csv_name = F.concat(N.stem("name"), F.lit(".csv"))
    conv = (
        tabular.filter(direct_book)
        .join(staged.converted.filter(F.col("error").isNull()).select("url", "csv_path"), "url")
        .select(
            "run_key",
            F.col("csv_path").alias("staged_path"),
            csv_name.alias("relative_path"),
            csv_name.alias("file_name"),
            F.col("url").alias("source_url"),
            F.col("name").alias("source_file"),
            F.lit(None).cast("string").alias("default_group"),
            F.lit(M.CONVERTED).alias("origin_kind"),
        )
    )
    zips = fetched.filter((F.col("status") == "staged") & (N.extension("name") == ".zip")).select(
        "run_key", F.col("url").alias("source_url")
    )
    mem = zips.join(members_within(staged.members, max_depth).filter(F.col("outcome") == "staged"), "source_url").select(
        "run_key",
        "staged_path",
        "relative_path",
        "file_name",
        "source_url",
        "source_file",
        "default_group",
        F.lit(M.ARCHIVE_MEMBER).alias("origin_kind"),
    )
    return plain.unionByName(conv).unionByName(mem)


def _outcome(df: DataFrame, url, file, stage: str, status, reason) -> DataFrame:
    return df.select(
        "run_key",
        url.alias("source_url"),
        file.alias("source_file"),
        F.lit(stage).alias("stage"),
        status.alias("status"),
        reason.alias("reason"),
    )


def run_outcomes(staged: Staged, sources: DataFrame, max_depth: int = AR.DEFAULT_MAX_DEPTH) -> DataFrame:
    """Discovery, fetch, unpack and conversion outcomes of sources (run_key, url, kind)."""
    kept, skipped = source_files(sources, staged.walked_files)
    fetched = _fetched_of(staged, kept)
    folders = (
        sources.alias("s")
        .join(staged.folders.alias("f"), F.col("s.url") == F.col("f.root_url"))
        .filter(~F.col("f.has_page"))
        .select("s.run_key", "f.folder_url", "f.n_fetches", "f.last_status")
    )
    page_reason = F.when(F.col("n_fetches") == 0, F.lit("missing_page")).otherwise(
        F.concat(F.lit("http_"), F.col("last_status").cast("string"))
    )
    outs = [
        _outcome(folders, F.col("folder_url"), F.col("folder_url"), "discover", F.lit("error"), page_reason),
        _outcome(
            sources.filter(F.col("kind") == "rejected"), F.col("url"), N.base_name(N.url_path("url")), "discover",
            F.lit("error"), F.lit("rejected scheme"),
        ),
        _outcome(skipped, F.col("url"), F.col("name"), "discover", F.lit("ignored"), F.lit("dictionary")),
        _outcome(fetched.filter(F.col("status") == "error"), F.col("url"), F.col("name"), "fetch", F.lit("error"), F.col("reason")),
    ]
    zips = fetched.filter((F.col("status") == "staged") & (N.extension("name") == ".zip")).select(
        "run_key", F.col("url").alias("source_url"), F.col("name").alias("zip_name")
    )
    mem = zips.join(members_within(staged.members, max_depth), "source_url")
    outs.append(
        _outcome(
            mem.filter(F.col("member_path").isNotNull() & F.col("outcome").isin("ignored", "error", "opened")),
            F.col("source_url"), F.col("source_file"), "unpack",
            F.when(F.col("outcome") == "opened", F.lit("read")).otherwise(F.col("outcome")), F.col("reason"),
        )
    )
    bad = mem.filter(F.col("member_path").isNull()).select("run_key", "source_url").distinct().withColumn("bad", F.lit(True))
    containers = zips.join(bad, ["run_key", "source_url"], "left")
    outs.append(
        _outcome(
            containers, F.col("source_url"), F.col("zip_name"), "unpack",
            F.when(F.col("bad"), F.lit("error")).otherwise(F.lit("read")), F.when(F.col("bad"), F.lit("unreadable archive")),
        )
    )
    books = fetched.filter(
        (F.col("origin") == M.DIRECT) & (F.col("status") == "staged") & N.extension("name").isin(WORKBOOK_EXTENSIONS)
    )
    conv_err = books.join(staged.converted.filter(F.col("error").isNotNull()).select("url", "error"), "url")
    outs.append(_outcome(conv_err, F.col("url"), F.col("name"), "read", F.lit("error"), F.col("error")))
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out


def save_run_manifests(spark: SparkSession, manifest: DataFrame, folder: str | None = None) -> tuple[str, DataFrame]:
    """Write one manifest per run under `folder/run_key=<key>/`; returns the folder and the rows read back."""
    folder = folder or shared_dir(spark, "manifests", uuid.uuid4().hex)
    manifest.select("run_key", *M.COLUMNS).repartition("run_key").write.partitionBy("run_key").option("header", True).option(
        "escape", '"'
    ).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder)
    saved = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("basePath", folder)
        .schema(", ".join(f"{c} string" for c in M.COLUMNS) + ", run_key string")
        .csv(folder)
    )
    return folder, saved


def run_manifest_path(folder: str, run_key: str) -> str:
    return f"{folder}/run_key={run_key}"


@dataclass
class Ingest:
    """One ingest: the staging, the saved manifest of each run and all outcomes."""

    staged: Staged
    sources: DataFrame
    manifest: DataFrame
    outcomes: DataFrame
    manifest_dir: str


def ingest(
    spark: SparkSession,
    sources: DataFrame,
    listing_pages: DataFrame,
    remote_files: DataFrame,
    staging_dir: str,
    max_depth: int = AR.DEFAULT_MAX_DEPTH,
) -> Ingest:
    """Ingest every source (run_key, url): discover, fetch, unpack, convert, save one manifest per run.

    Raises when nothing at all was staged.
    """
    src, _ = persist(classify(sources).dropDuplicates(["run_key", "url"]))
    staged = stage_roots(spark, src, listing_pages, remote_files, staging_dir, max_depth=max_depth)
    man = run_manifest(staged, src, max_depth)
    folder, saved = save_run_manifests(spark, man)
    if saved.isEmpty():
        raise M.ManifestError("nothing was staged")
    return Ingest(staged, src, saved, run_outcomes(staged, src, max_depth), folder)


def final_outcomes(outcomes: DataFrame) -> DataFrame:
    """One final status per (run_key, source_url, source_file): error > ignored > read, with its stage."""
    rank = F.when(F.col("status") == "error", 3).when(F.col("status") == "ignored", 2).otherwise(1)
    stage_no = F.array_position(F.array(*[F.lit(s) for s in STAGES]), F.col("stage"))
    best = F.max_by(F.struct("stage", "status", "reason"), F.struct(rank.alias("r"), (-stage_no).alias("s")))
    return outcomes.groupBy("run_key", "source_url", "source_file").agg(best.alias("b")).select(
        "run_key", "source_url", "source_file", "b.stage", "b.status", "b.reason"
    )
