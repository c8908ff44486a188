"""Spreadsheet readers and conversion to CSV."""

import io

from helpers import ods_bytes, stage, xlsx_bytes
from tabulon.operators.convert import rows_to_csv
from tabulon.sources import readers as R


def test_xlsx_first_sheet():
    rows = R.xlsx_rows(io.BytesIO(xlsx_bytes()))
    assert rows == [["ID", "NOME", "VALOR"], ["7", "João", "1.5"], ["8", None, "45292"]]


def test_ods_repeats_and_first_table():
    rows = R.ods_rows(io.BytesIO(ods_bytes()))
    assert rows == [["A", "B", "C"], ["3", None, "z"], ["3", None, "z"], ["r", "r", "r"]]


def test_xls_without_decoder_is_an_error():
    try:
        R.xls_rows(io.BytesIO(b"\xd0\xcf\x11\xe0" + b"\x00" * 100))
    except Exception:
        return
    raise AssertionError("a legacy workbook without a decoder must fail")


def test_workbook_job_and_header_stats(spark, scratch):
    x = stage(scratch, "k1", "t.xlsx", xlsx_bytes())
    o = stage(scratch, "k2", "t.ods", ods_bytes())
    bad = stage(scratch, "k3", "t.xls", b"\xd0\xcf\x11\xe0 broken")
    books = spark.createDataFrame([(x,), (o,), (bad,)], "staged_path string")
    stats = {r["staged_path"]: r for r in R.with_header(R.workbook_cells(spark, books)).collect()}
    assert (stats[x]["n_rows"], stats[x]["n_null_cells"]) == (2, 1)
    assert (stats[o]["n_rows"], stats[o]["n_null_cells"]) == (3, 2)
    assert stats[bad]["error"] and stats[bad]["n_rows"] is None


def test_rows_to_csv_round_trip():
    import csv

    rows = [["a", "b"], ['x,"y"', None], ["line\nbreak", " s "]]
    text = rows_to_csv(rows).decode()
    back = list(csv.reader(io.StringIO(text)))
    assert back == [["a", "b"], ['x,"y"', ""], ["line\nbreak", " s "]]
