"""A workspace: everything the control tables lead to, staged once per session.

Many reports look at the same staged files from different angles (a run, a
dataset, the whole catalog).  A workspace walks every root once (catalog
sources and requested runs together), stages every discovered, direct or
logged file once, unpacks every archive once at the full depth limit and
reads every staged table once.  Views of a single run are derived exactly
(see `ingest.members_within` and `ingest.run_manifest`).

Workspaces are kept per Spark application and tables folder; their files
live in the shared checkpoint folder.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions import names as N
from tabulon.operators import merge as MG
from tabulon.plans import ingest as IG
from tabulon.session import materialize, persist, shared_dir
from tabulon.sources import listings as L
from tabulon.sources import manifest as M
from tabulon.sources.tables import Tables, catalog_sources, requests_once

_CACHE: dict[tuple[str, str], "Workspace"] = {}


def workspace(spark: SparkSession, tables_dir: str) -> "Workspace":
    """The workspace of `tables_dir` in this Spark application (built on first use)."""
    key = (spark.sparkContext.applicationId, tables_dir.rstrip("/"))
    ws = _CACHE.get(key)
    if ws is None:
        ws = Workspace(spark, Tables(spark, tables_dir))
        _CACHE[key] = ws
    return ws


def is_data_role(role: str) -> F.Column:
    """Role `dados`, or no role at all."""
    return F.coalesce(F.col(role), F.lit("dados")) == "dados"


@dataclass
class Workspace:
    spark: SparkSession
    tables: Tables
    _memo: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.root = shared_dir(self.spark, "workspaces", uuid.uuid4().hex)
        self.staging = f"{self.root}/staging"

    def _once(self, name, fn):
        if name not in self._memo:
            self._memo[name] = fn()
        return self._memo[name]

    @property
    def catalog(self) -> DataFrame:
        """source_id, dataset, url (trimmed), role, kind."""
        return self._once("catalog", lambda: materialize(self.spark, catalog_sources(self.tables.source_catalog), "catalog"))

    @property
    def requests(self) -> DataFrame:
        """Run requests, one row per run_id, with the trimmed URL and its kind."""

        def build():
            r = requests_once(self.tables.run_requests)
            r = r.withColumn("url", N.strip_blanks("source_url")).withColumn("kind", N.source_kind("url"))
            return materialize(self.spark, r, "requests")

        return self._once("requests", build)

    @property
    def roots(self) -> DataFrame:
        """Every distinct source URL with its kind (catalog and requests)."""
        both = self.catalog.select("url", "kind").unionByName(self.requests.select("url", "kind")).distinct()
        return self._once("roots", lambda: materialize(self.spark, both, "roots"))

    @property
    def walks(self) -> tuple[L.Walk, L.Walk, DataFrame]:
        """HTTP walk, FTP walk and scoped HTTP links of every root; no file is fetched for them."""
        return self._once("walks", lambda: L.walk_all(self.spark, self.tables.listing_pages, self.roots))

    @property
    def staged(self) -> IG.Staged:
        """Walk, fetch, unpack and conversion of every root, plus every logged URL."""
        logged = self.tables.remote_files.select(F.col("file_url").alias("url")).distinct()
        return self._once(
            "staged",
            lambda: IG.stage_roots(self.spark, self.roots, self.tables.listing_pages, self.tables.remote_files, self.staging, logged, walks=self.walks),
        )

    def sources_of(self, rows: DataFrame, key: str) -> DataFrame:
        """run_key, url, kind from rows having `key` and a trimmed `url`."""
        return rows.select(F.col(key).cast("string").alias("run_key"), "url", "kind").distinct()

    @property
    def catalog_sources(self) -> DataFrame:
        """Data sources of the catalog (role dados or null) as one run, keyed `catalog`."""
        return self.catalog.filter(is_data_role("role")).select(F.lit("catalog").alias("run_key"), "url", "kind").distinct()

    @property
    def catalog_manifest_path(self) -> str:
        return f"{self.root}/manifests/catalog"

    @property
    def catalog_manifest(self) -> DataFrame:
        """The saved manifest of the catalog run, as read back from shared storage."""

        def build():
            man = IG.run_manifest(self.staged, self.catalog_sources).drop("run_key").dropDuplicates(["staged_path"])
            M.save_manifest(man, self.catalog_manifest_path)
            return persist(M.read_manifest(self.spark, self.catalog_manifest_path))[0]

        return self._once("catalog_manifest", build)

    @property
    def catalog_outcomes(self) -> DataFrame:
        return self._once(
            "catalog_outcomes", lambda: materialize(self.spark, IG.run_outcomes(self.staged, self.catalog_sources), "catalog-outcomes")
        )

    @property
    def catalog_merge(self) -> MG.MergeResult:
        def build():
            served = served_views(self)[1]
            man = self.catalog_manifest
            uncovered = man.filter(~N.is_dictionary_name("file_name")).join(
                served.files.select("staged_path"), "staged_path", "left_anti"
            )
            return MG.restrict(served, man) if uncovered.isEmpty() else MG.merge_files(self.spark, man)

        return self._once("catalog_merge", build)

    @property
    def staged_manifest(self) -> DataFrame:
        """Manifest of every staged tabular file: fetched URLs and archive members, as staged."""

        def build():
            f = self.staged.fetched.filter(F.col("status") == "staged").withColumn("name", N.base_name(N.url_path("url")))
            plain = f.filter(N.extension("name").isin(N.TABULAR_EXTENSIONS)).select(
                "staged_path",
                "relative_path",
                F.col("name").alias("file_name"),
                F.col("url").alias("source_url"),
                F.col("name").alias("source_file"),
                F.lit(None).cast("string").alias("default_group"),
                F.lit(M.LISTED).alias("origin_kind"),
            )
            mem = self.staged.members.filter(F.col("outcome") == "staged").select(
                "staged_path", "relative_path", "file_name", "source_url", "source_file", "default_group",
                F.lit(M.ARCHIVE_MEMBER).alias("origin_kind"),
            )
            return materialize(self.spark, plain.unionByName(mem), "staged-manifest")

        return self._once("staged_manifest", build)

    def members_within(self, max_depth: int) -> DataFrame:
        return IG.members_within(self.staged.members, max_depth)

    def output_dir(self, label: str) -> str:
        return f"{self.root}/outputs/{label}-{uuid.uuid4().hex[:8]}"


def served_views(ws: Workspace):
    """Manifest and merge of every served file and member (dictionary names skipped)."""

    def build_manifest():
        staged = ws.staged_manifest.filter(~N.is_dictionary_name("file_name"))
        conv = ws.staged.converted.filter(F.col("error").isNull()).select(
            F.col("csv_path").alias("staged_path"),
            F.concat(N.stem(N.base_name(N.url_path("url"))), F.lit(".csv")).alias("relative_path"),
            F.concat(N.stem(N.base_name(N.url_path("url"))), F.lit(".csv")).alias("file_name"),
            F.col("url").alias("source_url"),
            N.base_name(N.url_path("url")).alias("source_file"),
            F.lit(None).cast("string").alias("default_group"),
            F.lit(M.CONVERTED).alias("origin_kind"),
        )
        return materialize(ws.spark, staged.unionByName(conv), "served-manifest")

    man = ws._once("served_manifest", build_manifest)
    merge = ws._once("served_merge", lambda: MG.merge_files(ws.spark, man, require_rows=False))
    return man, merge
