"""Reading and merging staged files of several dialects and layouts."""

from pyspark.sql import functions as F

from helpers import manifest_rows, stage
from tabulon.operators import merge as MG
from tabulon.operators.inference import file_column_counters
from tabulon.plans import jobs_merge


def build(spark, scratch):
    files = {
        # UTF-8, comma, a quoted delimiter, a doubled quote and a line break in a cell, a blank line
        "a_GRP.csv": 'id,amount,note\n1,10,"x, ""y""\nz"\n\n2,20,\n'.encode(),
        # UTF-8 with BOM, semicolon, columns reordered and in other case, one more column
        "b_GRP.csv": "﻿AMOUNT;ID;NOTE;flag\n1,5;3;;true\n;4;w;false\n".encode("utf-8"),
        # Latin-1, tab, a short row and a long row
        "c_GRP.csv": "id\tnote\n5\tsão\n6\n7\té\textra\n".encode("latin-1"),
        # header only
        "d_GRP.csv": b"id,amount\n",
        # zero bytes
        "e_GRP.csv": b"",
        # a code with a leading zero keeps its group's column as text
        "f_CODES.csv": b"code,value\n007,1.5\n8,2\n",
    }
    rows = []
    for name, data in files.items():
        url = "https://example.test/" + name
        rows.append((stage(scratch, url, name, data), name, url, name, None))
    return MG.merge_files(spark, manifest_rows(spark, rows))


def test_rows_align_by_name_and_types(spark, scratch):
    res = build(spark, scratch)
    st = {r["source_file"]: r for r in res.files.collect()}
    assert st["e_GRP.csv"]["status"] == "error" and st["e_GRP.csv"]["n_rows"] is None
    assert {k: st[k]["n_rows"] for k in ("a_GRP.csv", "b_GRP.csv", "c_GRP.csv", "d_GRP.csv")} == {
        "a_GRP.csv": 2, "b_GRP.csv": 2, "c_GRP.csv": 3, "d_GRP.csv": 0,
    }
    assert [n for _, n, _ in res.group_columns["GRP"]] == ["id", "amount", "note", "flag"]
    types = {k: t for k, _, t in res.group_columns["GRP"]}
    assert types == {"id": "bigint", "amount": "string", "note": "string", "flag": "boolean"}
    assert dict((k, t) for k, _, t in res.group_columns["CODES"]) == {"code": "string", "value": "double"}
    rows = {(r["source_file"], r["id"]): r for r in res.table("GRP").collect()}
    assert rows[("a_GRP.csv", 1)]["note"] == 'x, "y"\nz'
    assert rows[("a_GRP.csv", 2)]["note"] is None
    assert rows[("b_GRP.csv", 3)]["amount"] == "1,5" and rows[("b_GRP.csv", 3)]["flag"] is True
    assert rows[("c_GRP.csv", 5)]["note"] == "são"
    assert rows[("c_GRP.csv", 6)]["note"] is None
    assert rows[("c_GRP.csv", 7)]["note"] == "é"
    assert all(r["merge_group"] == "GRP" for r in rows.values())


def test_unified_and_order(spark, scratch):
    res = build(spark, scratch)
    u = res.unified()
    assert u.count() == 2 + 2 + 3 + 2
    assert u.filter(F.col("source_file").isNull()).count() == 0
    ordered = MG.order_by_source(res).collect()
    a_rows = [r for r in ordered if r["source_file"] == "c_GRP.csv"]
    assert [r["row_seq"] for r in a_rows] == [1, 2, 3]
    assert [r["id"] for r in a_rows] == ["5", "6", "7"]


def test_provenance_columns_replaced(spark, scratch):
    data = b"x,SOURCE_FILE,merge_group\n1,fake,fake\n"
    url = "https://example.test/p_PROV.csv"
    rows = [(stage(scratch, url, "p_PROV.csv", data), "p_PROV.csv", url, "p_PROV.csv", None)]
    res = MG.merge_files(spark, manifest_rows(spark, rows))
    got = res.table("PROV").collect()[0].asDict()
    assert got == {"x": 1, "source_file": "p_PROV.csv", "merge_group": "PROV"}


def test_nothing_read_raises(spark, scratch):
    url = "https://example.test/e.csv"
    rows = [(stage(scratch, url, "e.csv", b""), "e.csv", url, "e.csv", None)]
    try:
        MG.merge_files(spark, manifest_rows(spark, rows))
    except MG.NothingReadError:
        return
    raise AssertionError("an empty merge must raise")


def test_values_stay_as_written_where_types_differ(spark, scratch):
    files = {"a_NUM.csv": b"v,w\n12345678.90,TRUE\n", "b_TXT.csv": b"V,w\nx,y\n"}
    res = MG.merge_files(spark, manifest_rows(spark, [(stage(scratch, n, n, data), n, n, n, None) for n, data in files.items()]))
    assert dict((k, t) for k, _, t in res.group_columns["NUM"]) == {"v": "double", "w": "boolean"}
    assert sorted((r.v, r.w) for r in res.unified().collect()) == [("12345678.90", "TRUE"), ("x", "y")]
    assert [tuple(r) for r in res.outputs(typed=False)["NUM"].collect()] == [("12345678.90", "TRUE", "a_NUM.csv", "NUM")]


def test_types_are_counted_without_a_row_per_cell(spark):
    rows = spark.createDataFrame([("f", "1", None), ("f", "2", "x.y"), ("g", "1.5", "true")], "k string, `A.b` string, c string")
    counted = file_column_counters(rows, ["A.b", "c"], "k")
    assert {tuple(r) for r in counted.collect()} == {("f", "a.b", 2, 2, 2, 2, 0), ("f", "c", 2, 1, 0, 0, 0), ("g", "a.b", 1, 1, 0, 1, 0), ("g", "c", 1, 1, 0, 0, 1)}
    assert "Generate" not in counted._jdf.queryExecution().toString()


def test_tagged_rows_are_counted_in_one_pass(spark, scratch, monkeypatch):
    files = {"a_GRP.csv": b"a,b\n1,x\n2,y\n", "b_GRP.csv": b"a,b\n"}
    res = MG.merge_files(spark, manifest_rows(spark, [(stage(scratch, n, n, data), n, n, n, None) for n, data in files.items()]))
    monkeypatch.setattr(jobs_merge, "_served", lambda *_: res)
    tagged = jobs_merge.add_provenance(spark, scratch)
    assert "FileScan csv" not in tagged._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in tagged.collect()} == {("a_GRP.csv", "a_GRP.csv", "GRP", 2, 2), ("b_GRP.csv", "b_GRP.csv", "GRP", 0, 0)}
