"""Plan shape of the CSV row path: one scan per layout, no Python, no shuffle of data rows."""

from helpers import manifest_rows, stage
from pyspark.sql import functions as F

from tabulon.operators import inference as I
from tabulon.operators import merge as MG
from tabulon.operators.sniff import sniff_files
from tabulon.plans.jobs_indicators import text_rows
from tabulon.sources import manifest as M
from tabulon.sources import readers as R


def test_csv_row_path_is_jvm_only(spark, scratch):
    rows = []
    for i in range(5):
        name = f"f{i}_LAYOUT.csv"
        url = "https://example.test/" + name
        rows.append((stage(scratch, url, name, f"a;b\n{i};x\n{i};y\n".encode()), name, url, name, None))
    res = MG.merge_files(spark, manifest_rows(spark, rows))
    assert len(res.parts) == 1, "five files of one layout are one scan"
    plan = res.table("LAYOUT")._jdf.queryExecution().executedPlan().toString()
    for python_node in ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "PythonUDF"):
        assert python_node not in plan
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan
    assert res.table("LAYOUT").count() == 10


def test_scans_take_the_file_key_without_a_pattern(spark, scratch):
    """A pattern run over the path of every row takes longer than reading the row."""
    path = stage(scratch, "a", "a_GRP.csv", b"a;b\n1;x\n")
    res = MG.merge_files(spark, manifest_rows(spark, [(path, "a_GRP.csv", "https://example.test/a_GRP.csv", "a_GRP.csv", None)]))
    plan = res.parts[0].df._jdf.queryExecution().optimizedPlan().toString()
    assert "_metadata" in plan and "regexp" not in plan


def test_files_of_one_partition_are_opened_by_many_tasks(spark, scratch):
    rows = [(stage(scratch, str(i), "a.csv", b"a,b\n1,2\n"),) for i in range(40)]
    files = spark.createDataFrame(rows, "staged_path string").coalesce(1)
    for opened in (M.with_presence(files), sniff_files(files)):
        assert opened.count() == 40 and opened.select(F.spark_partition_id()).distinct().count() > 1


def test_layouts_share_the_expressions_that_count_types(spark, scratch, monkeypatch):
    """Making them for every column of every layout takes longer than reading small files."""
    made, cell_counters = [], I.cell_counters
    monkeypatch.setattr(I, "cell_counters", lambda value: made.append(value) or cell_counters(value))
    files = {"a_GRP.csv": b"a;b\n1;x\n", "b_GRP.csv": b"b;c\ny;2\n", "c_OTHER.csv": b"d,e,f\n1,2.5,true\n"}
    rows = [(stage(scratch, name, name, data), name, f"https://example.test/{name}", name, None) for name, data in files.items()]
    res = MG.merge_files(spark, manifest_rows(spark, rows))
    assert len(made) == 3
    assert res.group_columns == {"GRP": [("a", "a", "bigint"), ("b", "b", "string"), ("c", "c", "bigint")], "OTHER": [("d", "d", "bigint"), ("e", "e", "double"), ("f", "f", "boolean")]}
    assert sorted(map(tuple, res.table("GRP").collect()), key=str) == [(1, "x", None, "a_GRP.csv", "GRP"), (None, "y", 2, "b_GRP.csv", "GRP")]


def test_rows_are_numbered_and_sorted_without_parsing_files_again(spark, scratch):
    rows = [(stage(scratch, name, name, b"a,b\n1,x\n2,y\n"), name, name, name, None) for name in ("a_GRP.csv", "b_GRP.csv")]
    ordered = MG.order_by_source(MG.merge_files(spark, manifest_rows(spark, rows)))
    assert "FileScan csv" not in ordered._jdf.queryExecution().executedPlan().toString()
    assert [(r.source_file, r.row_seq, r.a, r.b) for r in ordered.collect()] == [("a_GRP.csv", 1, "1", "x"), ("a_GRP.csv", 2, "2", "y"), ("b_GRP.csv", 1, "1", "x"), ("b_GRP.csv", 2, "2", "y")]


def test_one_task_looks_up_many_files(spark, scratch):
    """A task for every file sends more to the driver than the rows that queries return."""
    n = 4 * spark.sparkContext.defaultParallelism + 40
    paths = [stage(scratch, str(i), "a.csv", b"a,b\n1,2\n") for i in range(n)]
    spark.sparkContext.setJobGroup("look-up", "")
    R.read_csv_layout(spark, paths, "UTF-8", ",", ["a", "b"])
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("look-up") for s in tracker.getJobInfo(job).stageIds]
    assert 0 < sum(tracker.getStageInfo(s).numTasks for s in stages) < n


def test_rows_of_datasets_are_not_shuffled_to_find_their_file(spark, scratch):
    path = stage(scratch, "a", "a_GRP.csv", b"a;b\n1; x\n2;\n")
    merged = MG.merge_files(spark, manifest_rows(spark, [(path, "a_GRP.csv", "https://example.test/a_GRP.csv", "a_GRP.csv", None)]))
    files = merged.read_files().select("source_file", F.col("file_key").alias(R.FILE_KEY))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for files too many to be joined this way unasked
    try:
        rows = text_rows(merged, files, ["A"], ["B", "C"]).drop("content")
        assert "Exchange hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()
        assert {tuple(r) for r in rows.select("A", "B", "C", "source_file").collect()} == {("1", "x", None, "a_GRP.csv"), ("2", None, None, "a_GRP.csv")}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
