"""Runs from a URL to outputs, and their restart after a stop at any step."""

import datetime as dt
import os
import tempfile

import pytest
from helpers import zip_bytes
from tabulon.plans import ingest, jobs_sources
from tabulon.sources import sinks as S

ROOT = "https://data.example.test/root/"
PAGE = '<a href="a_GRP.csv">a</a><a href="b_GRP.csv">b</a><a href="c_DET.zip">c</a><a href="gone_GRP.csv">d</a><a href="Dicionario.csv">e</a>'
FILES = {
    "a_GRP.csv": b"id;x\n1;a\n2;b\n",
    "b_GRP.csv": b"X,ID,y\nc,3,\n",
    "c_DET.zip": zip_bytes({"t.csv": b"k,v\n1,2\n", "notes.txt": b"-"}),
    "Dicionario.csv": b"a,b\n",
}


@pytest.fixture(scope="module")
def tables(spark):
    at = dt.datetime(2024, 1, 1)
    pages = spark.createDataFrame([(ROOT, at, 200, "text/html", PAGE)], "page_url string, fetched_at timestamp_ntz, status int, content_type string, body string")
    log = [(i, ROOT + name, at, at, 200, "", None, bytearray(body)) for i, (name, body) in enumerate(FILES.items())]
    schema = "fetch_id long, file_url string, fetched_at timestamp_ntz, logged_at timestamp_ntz, status int, content_type string, declared_length long, body binary"
    return pages, spark.createDataFrame(log, schema)


def outputs(spark, result):
    found = {r.label: r.path for r in result.outputs.collect()}
    return {label: sorted(map(str, S.read_output(spark, path).collect())) for label, path in found.items()}


def test_a_shared_output_changes_alone(spark, scratch):
    rows = spark.createDataFrame([("1",), ("2",)], "a string")
    S.write_table(rows, f"{scratch}/one")
    S.share_outputs(spark.createDataFrame([(f"{scratch}/one", f"{scratch}/two")], "path string, shared_as string")).collect()
    S.write_table(rows, f"{scratch}/two", mode=S.APPEND)
    assert [S.read_output(spark, f"{scratch}/{name}").count() for name in ("one", "two")] == [2, 4]


def control_tables(folder, spark, pages, log, requests):
    """Write the control tables of a catalog with one source and of requests (run_id, source_url, max_zip_depth)."""
    source = [(1, "ONE", ROOT, "dados", dt.date(2024, 1, 1))]
    frames = {
        "listing_pages": pages, "remote_files": log,
        "source_catalog": spark.createDataFrame(source, "source_id long, dataset string, url string, role string, registered_at date"),
        "run_requests": spark.createDataFrame(requests, "run_id long, source_url string, max_zip_depth int").selectExpr(
            "*", "'r' AS run_name", "true AS merge", "false AS return_unified", "'csv' AS output_format", "'overwrite' AS write_mode", "CAST(NULL AS LONG) AS resumes_run_id"
        ),
    }
    for name, frame in frames.items():
        frame.write.parquet(f"{folder}/{name}.parquet")


def test_links_are_found_without_fetching_a_file(spark, scratch, tables, monkeypatch):
    def fetch_files(*_, **__):
        raise AssertionError("a file was fetched")

    control_tables(scratch, spark, *tables, [(1, ROOT, None)])
    monkeypatch.setattr(ingest, "fetch_files", fetch_files)
    assert {r.relative_path for r in jobs_sources.scope_links(spark, scratch).collect()} == {*FILES, "gone_GRP.csv"}
