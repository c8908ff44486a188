"""Served versions, failures and content history against a brute-force reading of the log."""

import datetime as dt
import hashlib

from tabulon.sources import fetchlog as FL

SCHEMA = (
    "fetch_id bigint, file_url string, fetched_at timestamp_ntz, logged_at timestamp_ntz, status int, "
    "content_type string, declared_length bigint, body binary"
)


def t(h):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=h)


LOG = [
    (1, "u/a.csv", t(1), t(1), 200, "text/csv", None, b"v1"),
    (1, "u/a.csv", t(1), t(1), 200, "text/csv", None, b"v1"),  # logged twice
    (2, "u/a.csv", t(2), t(50), 200, "text/csv", 2, b"v1"),  # same body again, logged late
    (3, "u/a.csv", t(3), t(3), 200, "text/csv", None, b"v2"),
    (4, "u/a.csv", t(4), t(4), 200, "text/csv", None, b"v1"),  # an old body returns
    (5, "u/b.zip", t(1), t(1), 503, "text/html", None, None),
    (6, "u/b.zip", t(2), t(2), 200, "application/zip", 10, b"short"),  # truncated
    (7, "u/c.csv", t(1), t(1), 404, "text/html", None, None),
    (8, "u/d.csv", t(5), t(5), 200, "text/csv", None, b"d1"),
    (9, "u/d.csv", t(5), t(5), 200, "text/csv", None, b"d2"),  # same time: larger fetch_id wins
    (10, "u/e.csv", t(1), t(1), 200, "text/csv", None, None),  # status 200 without a body
]


def test_served_versions(spark):
    df = spark.createDataFrame(LOG, SCHEMA)
    got = {r["file_url"]: (r["fetch_id"], r["body_length"]) for r in FL.served_versions(df).collect()}
    assert got == {"u/a.csv": (4, 2), "u/d.csv": (9, 2)}


def test_latest_versions_digest_and_count(spark):
    df = spark.createDataFrame(LOG, SCHEMA)
    got = {r["file_url"]: r for r in FL.latest_file_versions(df).collect()}
    assert got["u/a.csv"]["sha256"] == hashlib.sha256(b"v1").hexdigest()
    assert got["u/a.csv"]["n_versions"] == 2


def test_failures(spark):
    df = spark.createDataFrame(LOG, SCHEMA)
    got = {r["file_url"]: (r["n_attempts"], r["n_failed"], r["n_truncated"], r["last_status"], r["recovered"]) for r in FL.fetch_failures(df).collect()}
    assert got == {"u/b.zip": (2, 1, 1, 200, False), "u/c.csv": (1, 1, 0, 404, False), "u/e.csv": (1, 0, 1, 200, False)}


def test_content_versions(spark):
    df = spark.createDataFrame(LOG, SCHEMA)
    got = sorted((r["file_url"], r["version"], r["n_fetches"]) for r in FL.content_versions(df).collect())
    assert [g for g in got if g[0] == "u/a.csv"] == [("u/a.csv", 1, 2), ("u/a.csv", 2, 1), ("u/a.csv", 3, 1)]


def test_log_clean(spark):
    df = spark.createDataFrame(LOG, SCHEMA)
    got = {r["fetch_id"]: r for r in FL.fetch_log_clean(df).collect()}
    assert len(got) == 10
    assert got[2]["delay_seconds"] == 48 * 3600 and got[2]["is_late"] is True
    assert got[6]["outcome"] == "truncated" and got[10]["outcome"] == "truncated" and got[5]["outcome"] == "failed"
