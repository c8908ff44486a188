"""Link extraction, scoping and the level-by-level walks over made-up directory pages."""

import datetime as dt

from tabulon.sources import listings as L

SCHEMA = "page_url string, fetched_at timestamp_ntz, status int, content_type string, body string"
ROOT = "https://h.test/root/"


def page(*hrefs):
    return "<html><body>" + "".join(f'<a href="{h}">x</a>' for h in hrefs) + "</body></html>"


def pages(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [
        (ROOT, t, 200, "text/html", page("a.csv", "a.csv", "B.ZIP", "r0/", "../", "./", "/", "#top", "?C=N", "",
                                          "https://other.test/x.csv", "/root2/x.csv", "r1", "x.pdf", "gone.csv",
                                          "https://h.test:8443/root/p.csv", "mailto:a@h.test", "n%C3%A3o.csv")),
        (ROOT + "r0/", t, 200, "text/html", page("/root/", "deep/", "f&amp;g.csv")),
        (ROOT + "r0/deep/", t, 404, "text/html", "not found"),
        (ROOT + "r0/", t + dt.timedelta(days=1), 200, "text/html", page("late.csv")),
        ("https://h.test/orphan/", t, 200, "text/html", page("o.csv")),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_walk(spark):
    roots = spark.createDataFrame([(ROOT,)], "root_url string")
    walk, scoped = L.crawl_http(spark, pages(spark), roots)
    files = {r["url"]: r["relative_path"] for r in L.discovered_files(walk).collect()}
    assert files == {
        ROOT + "a.csv": "a.csv",
        ROOT + "B.ZIP": "B.ZIP",
        ROOT + "gone.csv": "gone.csv",
        ROOT + "n%C3%A3o.csv": "n%C3%A3o.csv",
        ROOT + "r0/f&g.csv": "r0/f&g.csv",
        ROOT + "r0/late.csv": "r0/late.csv",
    }
    folders = {r["folder_url"]: (r["level"], r["has_page"]) for r in walk.folders.collect()}
    assert folders == {ROOT: (0, True), ROOT + "r0/": (1, True), ROOT + "r0/deep/": (2, False)}


def test_extract_positions_keep_repeats(spark):
    links = L.extract_links(pages(spark)).filter(f"page_url = '{ROOT}'").orderBy("position").collect()
    assert [r["href"] for r in links[:3]] == ["a.csv", "a.csv", "B.ZIP"]
    assert links[0]["resolved_url"] == ROOT + "a.csv" and links[3]["is_folder"] is True


def test_ftp_listing(spark):
    t = dt.datetime(2024, 1, 1)
    root = "ftp://f.test/pub/"
    rows = [
        (root, t, 200, "text/x-nlst", "A.csv\r\nsub\r\nnotes.txt\r\nA.csv\r\n"),
        (root + "sub/", t, 200, "text/x-mlsd", "type=cdir; .\r\ntype=pdir; ..\r\ntype=file;size=1; b%20c.CSV\r\ntype=dir; empty\r\n"),
    ]
    roots = spark.createDataFrame([(root,)], "root_url string")
    walk = L.crawl_ftp(spark, spark.createDataFrame(rows, SCHEMA), roots)
    files = {r["url"]: r["relative_path"] for r in L.discovered_files(walk).collect()}
    assert files == {root + "A.csv": "A.csv", "ftp://f.test/pub/sub/b%20c.CSV": "sub/b%20c.CSV"}
    folders = {r["folder_url"]: r["has_page"] for r in walk.folders.collect()}
    assert folders == {root: True, root + "sub/": True, root + "sub/empty/": False}


def test_pages_find_their_roots_by_equality(spark):
    pages = spark.createDataFrame([("https://h/a/b/",), ("https://h/ab/",), ("ftp://h/a/",), ("odd",)], "page_url string")
    roots = spark.createDataFrame([("https://h/a",), ("https://h/a/b/",), ("https://h",), ("ftp://h/a/",)], "root_url string")
    found = L.pages_under(pages, roots)
    assert {tuple(r) for r in found.collect()} == {
        ("https://h/a/b/", "https://h/a"), ("https://h/a/b/", "https://h/a/b/"), ("https://h/a/b/", "https://h"), ("https://h/ab/", "https://h"), ("ftp://h/a/", "ftp://h/a/"),
    }
    assert "NestedLoop" not in found._jdf.queryExecution().toString()
