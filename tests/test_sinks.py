"""Writing outputs in versions and reading them back."""

import pytest
from pyspark.sql import functions as F

from tabulon.plans.jobs_merge import misplaced_cells
from tabulon.sources import sinks as S


def test_csv_round_trip_and_append_by_name(spark, scratch):
    first = spark.createDataFrame([("1", "a,b", None), ("2", "", ' q"t\nx '), ("3", "é", "\\")], "id string, text string, other string")
    path = scratch + "/out/G"
    assert S.write_table(first, path) == {"": 3}
    assert sorted(map(tuple, S.read_output(spark, path).collect())) == sorted(map(tuple, first.collect()), key=lambda r: r[0])
    S.write_table(spark.createDataFrame([("z", "4")], "extra string, ID string"), path, mode=S.APPEND)
    back = S.read_output(spark, path)
    assert back.columns == ["id", "text", "other", "extra"]
    rows = {r["id"]: r.asDict() for r in back.collect()}
    assert rows["4"] == {"id": "4", "text": None, "other": None, "extra": "z"}
    assert rows["1"]["extra"] is None and len(rows) == 4
    with pytest.raises(ValueError, match="holds csv"):
        S.write_table(first, path, S.PARQUET, S.APPEND)


def test_write_groups_shares_labels_and_counts_empty_groups(spark, scratch):
    a, b = spark.createDataFrame([(1,)], "x bigint"), spark.createDataFrame([("s",)], "x string")
    tables = {"A.B": a, "A B": b, "EMPTY": a.filter("x > 5"), "NONE": spark.createDataFrame([], "x bigint")}
    out = S.write_groups(spark, tables, {"A.B": "A_B", "A B": "A_B", "EMPTY": "E", "NONE": "N"}, scratch + "/groups")
    got = {r["merge_group"]: (r["label"], r["n_rows"]) for r in out.collect()}
    assert got == {"A.B": ("A_B", 1), "A B": ("A_B", 1), "EMPTY": ("E", 0), "NONE": ("N", 0)}
    assert S.read_output(spark, scratch + "/groups/A_B").count() == 2
    assert S.read_output(spark, scratch + "/groups/E").collect() == []


def test_failed_write_leaves_the_old_output(spark, scratch):
    path, fails = scratch + "/G", F.udf(lambda x: 1 // (3 - x), "long")
    S.write_table(spark.createDataFrame([(1,)], "x long"), path, S.PARQUET)
    many = spark.range(8).repartition(4).select(fails("id").alias("x"))
    for mode in (S.OVERWRITE, S.APPEND):
        with pytest.raises(Exception, match="ZeroDivision"):
            S.write_table(many, path, S.PARQUET, mode)
        assert S.read_output(spark, path).collect() == [(1,)]
    # Nothing here depends on who wrote the output before.
    S.write_table(spark.createDataFrame([(2,)], "x long"), path, S.PARQUET)
    assert S.read_output(spark, path).collect() == [(2,)]


def test_named_write_happens_once(spark, scratch):
    row = spark.createDataFrame([(1,)], "x long")
    for _ in range(2):
        assert S.write_table(row, scratch + "/G", mode=S.APPEND, name="run 1") == {"": 1}
    S.write_table(row, scratch + "/G", mode=S.APPEND, name="run 2")
    assert S.read_output(spark, scratch + "/G").count() == 2


def test_misplaced_cells_are_counted_by_file_and_column(spark):
    names = "source_file string, a string, `b.c` string"
    first = spark.createDataFrame([("f", "1", "x"), ("f", "1", None), ("g", "2", "y"), (None, "3", "z")], names)
    second = spark.createDataFrame([("f", "w")], "source_file string, D string")
    rows = [("f", "1", "x", None), ("f", "1", None, None), ("g", "2", "y", None), (None, "3", "z", None), ("f", None, None, "w")]
    written = lambda rows: spark.createDataFrame(rows, f"{names}, D string")
    assert misplaced_cells(written(rows[::-1]), [first, second]) == 0
    # Two cells that changed places, and one under the name of another column.
    assert misplaced_cells(written([*rows[:2], ("g", "y", "2", None), rows[3], ("f", "w", None, None)]), [first, second]) == 3
    # A repeated row has one cell more in each of its columns than there were.
    assert misplaced_cells(written([*rows, rows[0]]), [first, second]) == 2
