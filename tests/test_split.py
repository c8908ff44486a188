"""Large CSV files read in pieces give the rows and order of the whole file."""

import csv
import io

import pytest
from helpers import manifest_rows, stage
from pyspark.sql import functions as F

from tabulon.operators import merge as MG
from tabulon.operators import split
from tabulon.sources import readers as R


def test_scan_of_a_range():
    assert split.scan_range(b'a,"b\nc"\nd\n', ",", False) == (2, 8, 5, False)
    assert split.scan_range(b'\n\na,b\nc\n', ",", True) == (0, 6, None, False)
    assert split.scan_range(b'x 5" pipe\n', ",", False)[3] and not split.scan_range(b'"x ""5"" y",\n', ",", False)[3]


@pytest.mark.parametrize("encoding, delimiter", [("utf-8-sig", ","), ("latin-1", ";")])
def test_pieces_give_the_same_rows_in_order(spark, scratch, monkeypatch, encoding, delimiter):
    out = io.StringIO()
    rows = [[str(i), 'say "é",\n;' * (i % 7), "\n" * (i % 3) + "x" * (i % 90)] for i in range(3000)]
    csv.writer(out, delimiter=delimiter, lineterminator="\n").writerows([["id", "text", "more"], *rows])
    stray = "id,text\n" + 'a,5" pipe\nb,"x\ny"\n' * 3000
    files = {"big_GRP.csv": out.getvalue().encode(encoding), "stray_ODD.csv": stray.encode(), "small_GRP.csv": b"id,text\nz,1\n"}
    manifest = manifest_rows(spark, [(stage(scratch, n, n, data), n, n, n, None) for n, data in files.items()])
    monkeypatch.setattr(split, "PIECE_BYTES", 10_000)
    result = MG.merge_files(spark, manifest)
    assert {r.source_file: r.n_rows for r in result.files.collect()} == {"big_GRP.csv": 3000, "stray_ODD.csv": 6000, "small_GRP.csv": 1}
    big = [r for r in MG.order_by_source(result).collect() if r.source_file == "big_GRP.csv"]
    assert [r.row_seq for r in big] == list(range(1, 3001))
    assert [[r.id, r.text or "", r.more or ""] for r in big] == rows
    tasks = result.text("GRP").filter("source_file = 'big_GRP.csv'").select(F.col(R.BLOCK)).distinct().count()
    assert tasks > 5
