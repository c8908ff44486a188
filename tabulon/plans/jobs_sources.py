"""Jobs over the catalog, the run requests, the fetch log and the listings.

Every job takes the Spark session and the folder holding the control tables
and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions import names as N
from tabulon.plans.workspace import workspace
from tabulon.session import ship_package
from tabulon.sources import fetchlog as FL
from tabulon.sources import listings as L
from tabulon.sources.tables import Tables, page_fetches, requests_once


def _ws(spark: SparkSession, tables_dir: str):
    ship_package(spark)
    return workspace(spark, tables_dir)


# ---------------------------------------------------------------- names and URLs


def classify_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalog URL labelled zip, tabular, ftp_folder, http_page or rejected."""
    return _ws(spark, tables_dir).catalog.select("source_id", "url", "kind")


def path_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheme, host, port, path, name, stem and extension of every logged or catalogued URL."""
    t = Tables(spark, tables_dir)
    urls = (
        t.remote_files.select(F.col("file_url").alias("url"))
        .unionByName(t.source_catalog.select(N.strip_blanks("url").alias("url")))
        .distinct()
    )
    return urls.select("url", N.path_parts("url").alias("p")).select("url", "p.*")


def filter_supported(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each logged URL has an extension the ingestion reads."""
    t = Tables(spark, tables_dir)
    urls = t.remote_files.select("file_url").distinct()
    name = N.base_name(N.url_path("file_url"))
    return urls.select(
        "file_url",
        name.alias("file_name"),
        N.extension(name).alias("extension"),
        N.is_supported(name).alias("supported"),
    )


def fold_accents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run names with accents removed by NFKD decomposition."""
    r = requests_once(Tables(spark, tables_dir).run_requests).filter(F.col("run_name").isNotNull())
    return r.select("run_id", "run_name", N.fold_accents("run_name").alias("folded"))


def slugify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run names as safe folder names (null when nothing is left)."""
    r = requests_once(Tables(spark, tables_dir).run_requests).filter(F.col("run_name").isNotNull())
    return r.select("run_id", N.slugify("run_name").alias("slug"))


def _url_stem_slug(url) -> F.Column:
    segs = F.array_remove(F.split(N.url_path(url), "/"), "")
    last = F.try_element_at(segs, F.lit(-1))
    return N.slugify(N.stem(last))


def run_folder_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folder of every requested run: slug of its name (or URL stem) and its request time.

    A resumed run takes the folder of the run it resumes; chains are followed
    level by level until no folder changes.
    """
    r = requests_once(Tables(spark, tables_dir).run_requests)
    base = F.coalesce(N.slugify("run_name"), _url_stem_slug(N.strip_blanks("source_url")))
    own = r.select(
        "run_id",
        "resumes_run_id",
        F.concat(base, F.lit("_"), F.date_format("requested_at", "yyyyMMdd_HHmmss")).alias("folder"),
    ).cache()
    cur = own.select("run_id", "resumes_run_id", "folder")
    for _ in range(64):
        parent = cur.select(F.col("run_id").alias("pid"), F.col("folder").alias("pfolder"), F.col("resumes_run_id").alias("presumes"))
        nxt = cur.join(parent, cur.resumes_run_id == parent.pid, "left").select(
            "run_id",
            F.when(F.col("pid").isNotNull(), F.col("presumes")).otherwise(F.lit(None)).alias("resumes_run_id"),
            F.coalesce("pfolder", "folder").alias("folder"),
        ).cache()
        if nxt.filter(F.col("resumes_run_id").isNotNull()).isEmpty():
            cur = nxt
            break
        cur = nxt
    return cur.select("run_id", "folder")


def validate_run_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested run checked before it starts, defaults resolved, with the first failing reason."""
    r = requests_once(Tables(spark, tables_dir).run_requests)
    url = N.strip_blanks("source_url")
    known = r.select(F.col("run_id").alias("rid"), F.col("stopped_at").alias("r_stopped"))
    j = r.join(known, r.resumes_run_id == known.rid, "left")
    scheme = N.url_scheme(url)
    depth = F.coalesce(F.col("max_zip_depth"), F.lit(20))
    reason = (
        F.when(scheme.isNull() | ~scheme.isin(N.ALLOWED_SCHEMES), F.lit("bad_scheme"))
        .when(F.col("run_name").isNotNull() & N.slugify("run_name").isNull(), F.lit("bad_name"))
        .when(depth < 0, F.lit("bad_depth"))
        .when(F.col("resumes_run_id").isNotNull() & (F.col("rid").isNull() | F.col("r_stopped").isNull()), F.lit("bad_resume"))
    )
    return j.select(
        "run_id",
        url.alias("url"),
        F.coalesce("output_format", F.lit("csv")).alias("output_format"),
        F.coalesce("write_mode", F.lit("overwrite")).alias("write_mode"),
        depth.cast("int").alias("max_zip_depth"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


# ---------------------------------------------------------------- fetch log


def fetch_log_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One classified row per download attempt, without bodies."""
    return FL.fetch_log_clean(Tables(spark, tables_dir).remote_files)


def latest_file_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The served version of every URL with size, SHA-256 and the number of distinct bodies."""
    return FL.latest_file_versions(Tables(spark, tables_dir).remote_files)


def fetch_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed, truncated and retried downloads per URL, and whether each was recovered."""
    return FL.fetch_failures(Tables(spark, tables_dir).remote_files)


def content_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the content behind each URL changed: one row per run of identical bodies."""
    return FL.content_versions(Tables(spark, tables_dir).remote_files)


def period_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly periods covered by each state-level dataset, with the months missing in between."""
    served = FL.served_versions(Tables(spark, tables_dir).remote_files).select("file_url")
    name = N.base_name(N.url_path("file_url"))
    rx = r"^([A-Z]{2})_([0-9]{6})_(HOSP|AMB)_(CONS|DET)\.zip$"
    f = served.filter(name.rlike(rx)).select(
        "file_url",
        F.regexp_extract(name, rx, 1).alias("uf"),
        F.regexp_extract(name, rx, 2).alias("period"),
        F.regexp_extract(name, rx, 3).alias("dataset_kind"),
        F.regexp_extract(name, rx, 4).alias("part_kind"),
    )
    month = (F.substring("period", 1, 4).cast("int") * 12 + F.substring("period", 5, 2).cast("int") - 1).alias("m")
    f = f.withColumn("m", month)
    g = f.groupBy("dataset_kind", "part_kind", "uf").agg(
        F.countDistinct("file_url").alias("n_files"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.min("m").alias("m0"),
        F.max("m").alias("m1"),
        F.collect_set("m").alias("have"),
    )
    every = F.sequence(F.col("m0"), F.col("m1"))
    gaps = F.array_sort(F.array_except(every, F.col("have")))
    as_text = F.transform(
        gaps, lambda x: F.concat(F.lpad(F.floor(x / 12).cast("string"), 4, "0"), F.lpad((x % 12 + 1).cast("string"), 2, "0"))
    )
    return g.select("dataset_kind", "part_kind", "uf", "n_files", "first_period", "last_period", as_text.alias("missing"))


# ---------------------------------------------------------------- listings


def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every anchor of every distinct HTML capture, resolved against its page."""
    _ws(spark, tables_dir)
    return L.extract_links(Tables(spark, tables_dir).listing_pages)


def _catalog_roots(ws, kind: str) -> DataFrame:
    return ws.catalog.filter(F.col("kind") == kind).select(F.col("url").alias("root_url")).distinct()


def scope_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links that stay within each catalog listing root, with root-relative paths."""
    ws = _ws(spark, tables_dir)
    _, _, scoped = ws.walks
    return scoped.join(_catalog_roots(ws, "http_page"), "root_url", "left_semi")


def _walk_files(ws, kind: str) -> DataFrame:
    http, ftp, _ = ws.walks
    walk = http if kind == "http_page" else ftp
    return walk.files.join(_catalog_roots(ws, kind), "root_url", "left_semi")


def _walk_folders(ws, kind: str) -> DataFrame:
    http, ftp, _ = ws.walks
    walk = http if kind == "http_page" else ftp
    return walk.folders.join(_catalog_roots(ws, kind), "root_url", "left_semi")


def crawl_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supported files of every HTTP listing tree of the catalog, with root-relative paths."""
    ws = _ws(spark, tables_dir)
    return _walk_files(ws, "http_page").groupBy("root_url", "url").agg(F.min("relative_path").alias("relative_path"))


def list_ftp_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supported files of every FTP tree of the catalog, with root-relative paths."""
    ws = _ws(spark, tables_dir)
    return _walk_files(ws, "ftp_folder").groupBy("root_url", "url").agg(F.min("relative_path").alias("relative_path"))


def unvisited_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every folder reached by each HTTP walk, its first level and the in-scope links pointing at it."""
    ws = _ws(spark, tables_dir)
    _, _, scoped = ws.walks
    folders = _walk_folders(ws, "http_page")
    visited = folders.select("root_url", F.col("folder_url").alias("page_url"))
    links_in = (
        scoped.filter("is_folder")
        .join(visited, ["root_url", "page_url"], "left_semi")
        .groupBy("root_url", L.with_slash(F.col("resolved_url")).alias("folder_url"))
        .agg(F.count("*").alias("n_links_in"))
    )
    return folders.join(links_in, ["root_url", "folder_url"], "left").select(
        "root_url",
        "folder_url",
        F.col("level").cast("int").alias("level"),
        F.coalesce("n_links_in", F.lit(0)).cast("long").alias("n_links_in"),
        "has_page",
    )


def distinct_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated discoveries collapsed to one (url, relative_path) with how often each was seen."""
    ws = _ws(spark, tables_dir)
    occ = _walk_files(ws, "http_page").unionByName(_walk_files(ws, "ftp_folder"))
    return occ.groupBy("url", "relative_path").agg(F.count("*").alias("n_seen"))


def crawl_depth_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per walk and level: folders first reached, folders without a page and distinct files found."""
    ws = _ws(spark, tables_dir)
    folders = _walk_folders(ws, "http_page").unionByName(_walk_folders(ws, "ftp_folder"))
    files = _walk_files(ws, "http_page").unionByName(_walk_files(ws, "ftp_folder"))
    f = folders.groupBy("root_url", "level").agg(
        F.count("*").alias("n_folders"), F.sum((~F.col("has_page")).cast("long")).alias("n_missing")
    )
    n = files.groupBy("root_url", "level").agg(F.countDistinct("url").alias("n_files"))
    return f.join(n, ["root_url", "level"], "left").select(
        "root_url",
        F.col("level").cast("int").alias("level"),
        "n_folders",
        F.coalesce("n_missing", F.lit(0)).cast("long").alias("n_missing"),
        F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
    )


def orphan_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched directory pages that no walk from a catalog root reaches."""
    ws = _ws(spark, tables_dir)
    reached = _walk_folders(ws, "http_page").unionByName(_walk_folders(ws, "ftp_folder")).select(
        F.col("folder_url").alias("page_url")
    )
    fetches = page_fetches(ws.tables.listing_pages)
    return (
        fetches.join(reached, "page_url", "left_anti")
        .groupBy("page_url")
        .agg(F.count("*").alias("n_fetches"), F.max_by("status", "fetched_at").alias("last_status"))
    )


def listing_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All captures of each directory page merged, with first and last sighting of each entry."""
    _ws(spark, tables_dir)
    return L.listing_snapshot(Tables(spark, tables_dir).listing_pages)


def broken_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discovered files and folders that cannot be obtained, with the reason."""
    ws = _ws(spark, tables_dir)
    folders = (
        _walk_folders(ws, "http_page")
        .unionByName(_walk_folders(ws, "ftp_folder"))
        .filter(~F.col("has_page"))
        .groupBy("folder_url")
        .agg(F.max("n_fetches").alias("n"), F.first("last_status").alias("last_status"))
        .select(
            F.col("folder_url").alias("url"),
            F.lit("folder").alias("kind"),
            F.when(F.col("n") == 0, F.lit("missing_page"))
            .otherwise(F.concat(F.lit("http_"), F.col("last_status").cast("string")))
            .alias("reason"),
        )
    )
    files = _walk_files(ws, "http_page").unionByName(_walk_files(ws, "ftp_folder")).select("url").distinct()
    att = FL.attempts(ws.tables.remote_files)
    key = F.struct("fetched_at", "fetch_id")
    per = att.groupBy(F.col("file_url").alias("url")).agg(
        F.max((F.col("outcome") == FL.GOOD)).alias("served"),
        F.max_by("status", key).alias("last_status"),
        F.max_by(F.struct("declared_length", "body_length"), F.when(F.col("status") == 200, key)).alias("last200"),
    )
    short = F.col("last200.declared_length").isNotNull() & (
        F.col("last200.body_length").isNull() | (F.col("last200.body_length") < F.col("last200.declared_length"))
    )
    bad_files = files.join(per, "url", "left").filter(F.col("served").isNull() | ~F.col("served")).select(
        "url",
        F.lit("file").alias("kind"),
        F.when(F.col("served").isNull(), F.lit("not_served"))
        .when(short, F.lit("truncated"))
        .otherwise(F.concat(F.lit("http_"), F.col("last_status").cast("string")))
        .alias("reason"),
    )
    return folders.unionByName(bad_files)


# ---------------------------------------------------------------- expected results as SQL
# Each statement states a job's result directly over the tables (DuckDB dialect),
# so tests can compare the DataFrame job with it.

_URL_SQL = "regexp_extract({u}, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1)"
_EXT_SQL = "lower(regexp_extract({n}, '^.+(\\.[^.]*)$', 1))"

CLASSIFY_SOURCES_SQL = f"""
WITH s AS (
  SELECT source_id, regexp_replace(url, '^\\s+|\\s+$', '', 'g') AS url FROM source_catalog
), p AS (
  SELECT source_id, url,
         lower(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*)://', 1)) AS scheme,
         {_EXT_SQL.format(n="regexp_extract(" + _URL_SQL.format(u="url") + ", '([^/]*)$', 1)")} AS ext
  FROM s
)
SELECT source_id, url,
       CASE WHEN scheme NOT IN ('http', 'https', 'ftp') THEN 'rejected'
            WHEN ext = '.zip' THEN 'zip'
            WHEN ext IN ('.csv', '.xlsx', '.xls', '.ods') THEN 'tabular'
            WHEN scheme = 'ftp' THEN 'ftp_folder'
            ELSE 'http_page' END AS kind
FROM p
"""

FILTER_SUPPORTED_SQL = f"""
WITH u AS (SELECT DISTINCT file_url FROM remote_files),
n AS (SELECT file_url, regexp_extract({_URL_SQL.format(u="file_url")}, '([^/]*)$', 1) AS file_name FROM u)
SELECT file_url, file_name, {_EXT_SQL.format(n="file_name")} AS extension,
       {_EXT_SQL.format(n="file_name")} IN ('.csv', '.xlsx', '.xls', '.ods', '.zip') AS supported
FROM n
"""

_ATTEMPTS_SQL = """
SELECT DISTINCT fetch_id, file_url, fetched_at, logged_at, status, declared_length,
       octet_length(body) AS body_length, sha256(body) AS sha,
       CASE WHEN status = 200 AND body IS NOT NULL AND (declared_length IS NULL OR declared_length = octet_length(body)) THEN 'ok'
            WHEN status = 200 THEN 'truncated' ELSE 'failed' END AS outcome
FROM remote_files
"""

FETCH_LOG_CLEAN_SQL = f"""
WITH a AS ({_ATTEMPTS_SQL})
SELECT fetch_id, file_url, fetched_at, status, outcome, body_length,
       CAST(floor((epoch_us(logged_at) - epoch_us(fetched_at)) / 1000000.0) AS BIGINT) AS delay_seconds,
       floor((epoch_us(logged_at) - epoch_us(fetched_at)) / 1000000.0) > 3600 AS is_late
FROM a
"""

LATEST_FILE_VERSIONS_SQL = f"""
WITH a AS ({_ATTEMPTS_SQL}), g AS (SELECT * FROM a WHERE outcome = 'ok'),
r AS (SELECT *, row_number() OVER (PARTITION BY file_url ORDER BY fetched_at DESC, fetch_id DESC) AS k FROM g),
v AS (SELECT file_url, count(DISTINCT sha) AS n_versions FROM g GROUP BY file_url)
SELECT r.file_url, fetch_id, fetched_at, body_length, sha AS sha256, n_versions
FROM r JOIN v USING (file_url) WHERE k = 1
"""

FETCH_FAILURES_SQL = f"""
WITH a AS ({_ATTEMPTS_SQL}),
b AS (
  SELECT file_url,
         count(*) AS n_attempts,
         count(*) FILTER (WHERE outcome = 'failed') AS n_failed,
         count(*) FILTER (WHERE outcome = 'truncated') AS n_truncated,
         arg_max(status, (fetched_at, fetch_id)) AS last_status,
         max((fetched_at, fetch_id)) FILTER (WHERE outcome <> 'ok') AS last_bad,
         max((fetched_at, fetch_id)) FILTER (WHERE outcome = 'ok') AS last_good
  FROM a GROUP BY file_url
)
SELECT file_url, n_attempts, n_failed, n_truncated, last_status, coalesce(last_good > last_bad, false) AS recovered
FROM b WHERE last_bad IS NOT NULL
"""

CONTENT_VERSIONS_SQL = f"""
WITH a AS ({_ATTEMPTS_SQL}), g AS (SELECT * FROM a WHERE outcome = 'ok'),
m AS (SELECT *, CASE WHEN lag(sha) OVER w IS DISTINCT FROM sha THEN 1 ELSE 0 END AS new_version
      FROM g WINDOW w AS (PARTITION BY file_url ORDER BY fetched_at, fetch_id)),
n AS (SELECT *, sum(new_version) OVER (PARTITION BY file_url ORDER BY fetched_at, fetch_id ROWS UNBOUNDED PRECEDING) AS version FROM m)
SELECT file_url, CAST(version AS INTEGER) AS version, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       count(*) AS n_fetches, any_value(sha) AS sha256
FROM n GROUP BY file_url, version
"""

PERIOD_COVERAGE_SQL = f"""
WITH a AS ({_ATTEMPTS_SQL}),
s AS (SELECT DISTINCT file_url FROM a WHERE outcome = 'ok'),
n AS (SELECT file_url, regexp_extract({_URL_SQL.format(u="file_url")}, '([^/]*)$', 1) AS name FROM s),
f AS (
  SELECT file_url,
         regexp_extract(name, '^([A-Z]{{2}})_([0-9]{{6}})_(HOSP|AMB)_(CONS|DET)\\.zip$', 1) AS uf,
         regexp_extract(name, '^([A-Z]{{2}})_([0-9]{{6}})_(HOSP|AMB)_(CONS|DET)\\.zip$', 2) AS period,
         regexp_extract(name, '^([A-Z]{{2}})_([0-9]{{6}})_(HOSP|AMB)_(CONS|DET)\\.zip$', 3) AS dataset_kind,
         regexp_extract(name, '^([A-Z]{{2}})_([0-9]{{6}})_(HOSP|AMB)_(CONS|DET)\\.zip$', 4) AS part_kind
  FROM n WHERE regexp_matches(name, '^[A-Z]{{2}}_[0-9]{{6}}_(HOSP|AMB)_(CONS|DET)\\.zip$')
),
m AS (SELECT *, CAST(substr(period, 1, 4) AS INTEGER) * 12 + CAST(substr(period, 5, 2) AS INTEGER) - 1 AS k FROM f),
g AS (
  SELECT dataset_kind, part_kind, uf, count(DISTINCT file_url) AS n_files, min(period) AS first_period,
         max(period) AS last_period, min(k) AS k0, max(k) AS k1, list(DISTINCT k) AS have
  FROM m GROUP BY 1, 2, 3
)
SELECT dataset_kind, part_kind, uf, n_files, first_period, last_period,
       list_sort([lpad(CAST(x // 12 AS VARCHAR), 4, '0') || lpad(CAST(x % 12 + 1 AS VARCHAR), 2, '0')
                  FOR x IN range(k0, k1 + 1) IF NOT list_contains(have, x)]) AS missing
FROM g
"""

EXPECTED_SQL = {
    "classify_sources": CLASSIFY_SOURCES_SQL,
    "filter_supported": FILTER_SUPPORTED_SQL,
    "fetch_log_clean": FETCH_LOG_CLEAN_SQL,
    "latest_file_versions": LATEST_FILE_VERSIONS_SQL,
    "fetch_failures": FETCH_FAILURES_SQL,
    "content_versions": CONTENT_VERSIONS_SQL,
    "period_coverage": PERIOD_COVERAGE_SQL,
}
