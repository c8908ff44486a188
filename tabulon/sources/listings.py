"""Directory listings: links of index pages, FTP listings and the tree walks.

A listing tree is walked level by level.  Each level is one join of the
frontier with the precomputed edge table followed by an anti join with what
was already visited, so cycles end and every folder is visited once.  Each
level is cached and counted once, so a level costs one job.  Pages are parsed
once, in executors, by the standard library's HTML parser.
"""

from __future__ import annotations

from dataclasses import dataclass
from html.parser import HTMLParser
from typing import Iterator
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.functions import names as N
from tabulon.sources.tables import page_captures, page_fetches

HTML = "text/html"
MLSD = "text/x-mlsd"
NLST = "text/x-nlst"
_HTML_SPACE = " \t\n\r\f"


class _AnchorParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            for k, v in attrs:
                if k == "href":
                    self.hrefs.append("" if v is None else v)
                    break


def anchors(html: str) -> list[str]:
    """Every `<a href>` value in document order, entities decoded."""
    p = _AnchorParser()
    p.feed(html or "")
    p.close()
    return p.hrefs


LINK_SCHEMA = T.StructType(
    [
        T.StructField("page_url", T.StringType()),
        T.StructField("captured_at", T.TimestampNTZType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("href", T.StringType()),
        T.StructField("resolved_url", T.StringType()),
        T.StructField("is_folder", T.BooleanType()),
    ]
)


def _links_of_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for page_url, captured_at, body in zip(pdf["page_url"], pdf["captured_at"], pdf["body"]):
            for i, raw in enumerate(anchors(body), start=1):
                href = raw.strip(_HTML_SPACE)
                rows.append((page_url, captured_at, i, href, urljoin(page_url, href), href.endswith("/")))
        yield pd.DataFrame(rows, columns=[f.name for f in LINK_SCHEMA.fields])


def extract_links(listing_pages: DataFrame) -> DataFrame:
    """One row per anchor of every distinct HTML capture, resolved against its page."""
    caps = page_captures(listing_pages).filter(F.col("content_type") == HTML)
    return caps.select("page_url", "captured_at", "body").mapInPandas(_links_of_pages, LINK_SCHEMA)


def http_roots(sources: DataFrame) -> DataFrame:
    """Distinct roots of kind http_page from classified sources (columns url, kind)."""
    return sources.filter(F.col("kind") == "http_page").select(F.col("url").alias("root_url")).distinct()


def ftp_roots(sources: DataFrame) -> DataFrame:
    return sources.filter(F.col("kind") == "ftp_folder").select(F.col("url").alias("root_url")).distinct()


def _no_trailing_slash(c) -> F.Column:
    return F.regexp_replace(c, "/$", "")


def pages_under(pages: DataFrame, roots: DataFrame) -> DataFrame:
    """(page_url, root_url): every root that a page lies under.

    A page's parent folders are compared with the roots for equality, so the work
    does not grow with the number of roots times pages.
    """
    parts = F.split(with_slash(F.col("page_url")), "/")
    folders = F.transform(F.sequence(F.lit(3), F.size(parts) - 1), lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")))
    parents = pages.select("page_url").distinct().filter(F.size(parts) > 3).select("page_url", F.explode(folders).alias("folder"))
    return parents.join(roots.select("root_url", with_slash(F.col("root_url")).alias("folder")).distinct(), "folder").drop("folder")


def scope_links(links: DataFrame, roots: DataFrame) -> DataFrame:
    """Links of pages under each root that stay on the page's authority and under the root path.

    Drops empty, `../`, `./`, `/`, `#…` and `?…` hrefs, other hosts or ports,
    and paths outside the root by whole segments.  relative_path is the path
    under the root, `.` for the root itself.
    """
    joined = links.join(pages_under(links, roots), "page_url").withColumn("root_path", _no_trailing_slash(N.url_path("root_url")))
    href = F.col("href")
    path = _no_trailing_slash(N.url_path("resolved_url"))
    kept = joined.filter(
        (href != "")
        & ~href.isin("../", "./", "/")
        & ~href.startswith("#")
        & ~href.startswith("?")
        & (N.url_authority("resolved_url") == N.url_authority("page_url"))
    ).withColumn("link_path", path)
    kept = kept.filter(
        ((F.col("link_path") == F.col("root_path")) | F.col("link_path").startswith(F.concat(F.col("root_path"), F.lit("/"))))
        & (N.base_name("link_path") != "")
    )
    rel = F.when(F.col("link_path") == F.col("root_path"), F.lit(".")).otherwise(
        F.expr("substring(link_path, length(root_path) + 2)")
    )
    return kept.select(
        "root_url", "page_url", "captured_at", "position", "resolved_url", rel.alias("relative_path"), "is_folder"
    )


def with_slash(c) -> F.Column:
    return F.when(c.endswith("/"), c).otherwise(F.concat(c, F.lit("/")))


@dataclass
class Walk:
    """Result of a tree walk.

    folders: root_url, folder_url, level, has_page, last_status, n_fetches
    files:   root_url, url, relative_path, level, page_url (one row per occurrence)
    """

    folders: DataFrame
    files: DataFrame


def _bfs(spark, roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Breadth-first levels: roots (root_url, folder_url) and edges (root_url, page_url, child_url).

    Returns root_url, folder_url, level with the smallest level per folder.
    """
    from tabulon.session import persist

    edges = edges.select("root_url", "page_url", "child_url").distinct().cache()
    frontier = roots.select("root_url", "folder_url", F.lit(0).alias("level")).distinct().cache()
    levels = [frontier]
    level = 0
    while True:
        level += 1
        seen = levels[0]
        for lv in levels[1:]:
            seen = seen.unionByName(lv)
        nxt = (
            frontier.alias("f")
            .join(edges.alias("e"), (F.col("f.root_url") == F.col("e.root_url")) & (F.col("f.folder_url") == F.col("e.page_url")))
            .select(F.col("f.root_url").alias("root_url"), F.col("e.child_url").alias("folder_url"))
            .distinct()
            .join(seen.select("root_url", "folder_url"), ["root_url", "folder_url"], "left_anti")
            .withColumn("level", F.lit(level))
        )
        nxt, n = persist(nxt)
        if n == 0:
            break
        levels.append(nxt)
        frontier = nxt
    visited = levels[0]
    for lv in levels[1:]:
        visited = visited.unionByName(lv)
    return visited


def _folder_status(listing_pages: DataFrame) -> DataFrame:
    fetches = page_fetches(listing_pages)
    return fetches.groupBy("page_url").agg(
        F.max((F.col("status") == 200)).alias("has_page"),
        F.max_by("status", "fetched_at").alias("last_status"),
        F.count("*").alias("n_fetches"),
    )


def _attach_status(folders: DataFrame, listing_pages: DataFrame) -> DataFrame:
    st = _folder_status(listing_pages).withColumnRenamed("page_url", "folder_url")
    return folders.join(st, "folder_url", "left").select(
        "root_url",
        "folder_url",
        "level",
        F.coalesce("has_page", F.lit(False)).alias("has_page"),
        "last_status",
        F.coalesce("n_fetches", F.lit(0)).cast("bigint").alias("n_fetches"),
    )


def crawl_http(spark, listing_pages: DataFrame, roots: DataFrame) -> tuple[Walk, DataFrame]:
    """Walk every HTTP root; returns the walk and its scoped links (for link statistics)."""
    from tabulon.session import materialize

    links = extract_links(listing_pages)
    scoped = materialize(spark, scope_links(links, roots), "scoped-links")
    edges = scoped.filter("is_folder").select("root_url", "page_url", with_slash(F.col("resolved_url")).alias("child_url"))
    start = roots.select("root_url", with_slash(F.col("root_url")).alias("folder_url"))
    levels = _bfs(spark, start, edges)
    folders = _attach_status(levels, listing_pages)
    visited_pages = levels.select("root_url", F.col("folder_url").alias("page_url"), "level")
    files = (
        scoped.filter(~F.col("is_folder") & N.is_supported(N.base_name(N.url_path("resolved_url"))))
        .join(visited_pages, ["root_url", "page_url"])
        .select("root_url", F.col("resolved_url").alias("url"), "relative_path", "level", "page_url", "captured_at")
    )
    return Walk(materialize(spark, folders, "http-folders"), materialize(spark, files, "http-files")), scoped


FTP_ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("page_url", T.StringType()),
        T.StructField("captured_at", T.TimestampNTZType()),
        T.StructField("name", T.StringType()),
        T.StructField("entry_type", T.StringType()),
    ]
)


def _ftp_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for page_url, captured_at, ctype, body in zip(pdf["page_url"], pdf["captured_at"], pdf["content_type"], pdf["body"]):
            for line in (body or "").replace("\r\n", "\n").split("\n"):
                if not line.strip():
                    continue
                if ctype == MLSD:
                    facts, sep, name = line.partition("; ")
                    if not sep:
                        continue
                    kind = None
                    for fact in facts.split(";"):
                        k, _, v = fact.partition("=")
                        if k.strip().lower() == "type":
                            kind = v.strip().lower()
                    if kind in ("dir", "file"):
                        rows.append((page_url, captured_at, name, kind))
                else:
                    rows.append((page_url, captured_at, line, "name"))
        yield pd.DataFrame(rows, columns=[f.name for f in FTP_ENTRY_SCHEMA.fields])


def ftp_entries(listing_pages: DataFrame) -> DataFrame:
    """Entries of every distinct FTP capture: page_url, captured_at, name, entry_type (dir, file or name)."""
    caps = page_captures(listing_pages).filter(F.col("content_type").isin(MLSD, NLST))
    return caps.select("page_url", "captured_at", "content_type", "body").mapInPandas(_ftp_entries, FTP_ENTRY_SCHEMA)


def crawl_ftp(spark, listing_pages: DataFrame, roots: DataFrame) -> Walk:
    """Walk every FTP root from MLSD facts or NLST names (a name is a folder when its page exists)."""
    entries = ftp_entries(listing_pages)
    pages = listing_pages.select(F.col("page_url").alias("child_url")).distinct()
    child = F.concat(F.col("page_url"), F.col("name"), F.lit("/"))
    typed = (
        entries.withColumn("child_url", child)
        .join(pages.withColumn("has_listing", F.lit(True)), "child_url", "left")
        .withColumn(
            "is_dir",
            (F.col("entry_type") == "dir") | ((F.col("entry_type") == "name") & F.col("has_listing").isNotNull()),
        )
    )
    from tabulon.session import materialize

    scoped = materialize(spark, typed.join(pages_under(typed, roots), "page_url"), "ftp-entries")
    edges = scoped.filter("is_dir").select("root_url", "page_url", "child_url")
    start = roots.select("root_url", with_slash(F.col("root_url")).alias("folder_url"))
    levels = _bfs(spark, start, edges)
    folders = _attach_status(levels, listing_pages)
    visited_pages = levels.select("root_url", F.col("folder_url").alias("page_url"), "level")
    host = N.url_authority("page_url")
    path = F.concat(N.percent_decode(N.url_path("page_url")), F.col("name"))
    root_path = with_slash(N.percent_decode(N.url_path("root_url")))
    files = (
        scoped.filter(~F.col("is_dir") & N.is_supported("name"))
        .join(visited_pages, ["root_url", "page_url"])
        .select(
            "root_url",
            F.concat(F.lit("ftp://"), host, path).alias("url"),
            path.alias("file_path"),
            root_path.alias("root_path"),
            "level",
            "page_url",
            "captured_at",
        )
        .select(
            "root_url",
            "url",
            F.expr("substring(file_path, length(root_path) + 1)").alias("relative_path"),
            "level",
            "page_url",
            "captured_at",
        )
    )
    return Walk(materialize(spark, folders, "ftp-folders"), materialize(spark, files, "ftp-files"))


def walk_all(spark, listing_pages: DataFrame, sources: DataFrame) -> tuple[Walk, Walk, DataFrame]:
    """HTTP and FTP walks over the classified sources; also returns the scoped HTTP links."""
    http, scoped = crawl_http(spark, listing_pages, http_roots(sources))
    ftp = crawl_ftp(spark, listing_pages, ftp_roots(sources))
    return http, ftp, scoped


def discovered_files(walk: Walk) -> DataFrame:
    """One row per (root_url, url) with its relative path (repeated links collapse)."""
    return walk.files.groupBy("root_url", "url").agg(F.min("relative_path").alias("relative_path"))


def listing_snapshot(listing_pages: DataFrame) -> DataFrame:
    """Union of all captures of each page, with first and last sighting of every entry."""
    fetches = page_fetches(listing_pages).filter(F.col("status") == 200)
    links = extract_links(listing_pages)
    html_entries = links.filter(
        (F.col("href") != "") & ~F.col("href").startswith("#") & ~F.col("href").startswith("?")
    ).select("page_url", "captured_at", F.col("resolved_url").alias("entry"))
    ftp = ftp_entries(listing_pages).select("page_url", "captured_at", F.col("name").alias("entry"))
    per_capture = html_entries.unionByName(ftp).distinct()
    # A capture stands for every fetch that returned the same body.
    caps = page_captures(listing_pages).select("page_url", "captured_at", "body")
    fetch_caps = fetches.select("page_url", "fetched_at", "body").join(caps, ["page_url", "body"]).drop("body")
    return (
        per_capture.join(fetch_caps, ["page_url", "captured_at"])
        .groupBy("page_url", "entry")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.countDistinct("fetched_at").alias("n_fetches"),
        )
    )
