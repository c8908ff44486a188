"""Refreshing merged outputs against merging everything from scratch."""

import datetime as dt
import os

from helpers import zip_bytes

from tabulon.plans import refresh
from tabulon.sources import sinks as S

HOST = "https://data.example.test/"
SCHEMA = "fetch_id long, file_url string, fetched_at timestamp_ntz, logged_at timestamp_ntz, status int, content_type string, declared_length long, body binary"


def log(spark, *files):
    at = dt.datetime(2024, 1, 1)
    rows = [(i, HOST + name, at + dt.timedelta(days=i), at, 200, "", None, bytearray(body)) for i, (name, body) in enumerate(files)]
    return spark.createDataFrame(rows, SCHEMA)


def held(spark, folder):
    labels = [d for d in os.listdir(folder) if os.path.exists(f"{folder}/{d}/{S.POINTER}")]
    found = {d: S.read_output(spark, f"{folder}/{d}").collect() for d in labels}
    return {d: sorted(str(sorted((k, v) for k, v in r.asDict().items() if v is not None)) for r in rows) for d, rows in found.items()}


def test_only_touched_groups_are_written(spark, scratch):
    files = [("a_ONE.csv", b"id,x\n1,a\n2,b\n"), ("b_ONE.zip", zip_bytes({"t.csv": b"x;id\nc;3\n"})), ("c_TWO.csv", b"k\n1\n"), ("other.csv", b"k\n1\n")]
    urls = spark.createDataFrame([(HOST + n,) for n in ("a_ONE.csv", "b_ONE.zip", "c_TWO.csv", "d_TWO.csv")], "url string")
    first = refresh.refresh(spark, urls, log(spark, *files), f"{scratch}/kept")
    assert {tuple(r) for r in first.collect()} == {("ONE", 2, 0, 3), ("TWO", 1, 0, 1)}
    old = {d: S.current(f"{scratch}/kept/{d}") for d in ("ONE", "TWO")}
    # One file changes and gains a column, one is fetched again with equal bytes, one is not in the list.
    files += [("a_ONE.csv", b"id,x,new\n9,z,n\n"), ("c_TWO.csv", b"k\n1\n"), ("other.csv", b"k\n2\n")]
    second = refresh.refresh(spark, urls, log(spark, *files), f"{scratch}/kept")
    assert [tuple(r) for r in second.collect()] == [("ONE", 0, 1, 2)]
    new = {d: S.current(f"{scratch}/kept/{d}") for d in ("ONE", "TWO")}
    assert new["TWO"] == old["TWO"]
    same = {w["name"]: w["folder"] for w in old["ONE"]["writes"]}.items() & {w["name"]: w["folder"] for w in new["ONE"]["writes"]}.items()
    assert [name for name, _ in same] == [HOST + "b_ONE.zip"]
    refresh.refresh(spark, urls, log(spark, *files), f"{scratch}/fresh")
    assert held(spark, f"{scratch}/kept") == held(spark, f"{scratch}/fresh")
    # A file that can no longer be read takes its rows along.
    files += [("c_TWO.csv", b"")]
    refresh.refresh(spark, urls, log(spark, *files), f"{scratch}/kept")
    assert held(spark, f"{scratch}/kept")["TWO"] == []
    assert refresh.refresh(spark, urls, log(spark, *files), f"{scratch}/kept").collect() == []
