from pyspark.sql import functions as F

from tabulon.operators.inference import cell_counters


def test_a_line_break_makes_a_number_text(spark):
    cells = spark.createDataFrame([("12",), ("12\n",), ("1.5",), ("1.5\n",)], "v string")
    got = [r.is_num for r in cells.select(*cell_counters(F.col("v"))).collect()]
    assert got == [1, 0, 1, 0]
