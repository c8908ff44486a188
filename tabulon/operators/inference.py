"""Type inference over text cells and the supertype lattice.

A column is bigint when every non-null cell is an integer without a leading
zero (0 alone allowed) within 64-bit range; else double when every cell is
such an integer or digits with one dot and digits after it; else boolean when
every cell is true or false in any case; else string.  A column with no
non-null cell is string.  Codes with leading zeros and decimal commas stay text.

Counters are computed per (group, file, column) by one aggregation over the
rows, a state per column, with partial aggregation before the shuffle, so a hot
group or file costs one partial row per task.  Group types roll up from the
file counters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BIGINT, DOUBLE, BOOLEAN, STRING, NULL = "bigint", "double", "boolean", "string", "null"
DATE, TIMESTAMP = "date", "timestamp"
# Supertype chain for unions; date < timestamp sits beside it.
CHAIN = [NULL, BOOLEAN, BIGINT, DOUBLE, STRING]

INT_RE = r"^-?(0|[1-9][0-9]*)\z"
DEC_RE = r"^-?[0-9]+\.[0-9]+\z"


def cell_counters(value: Column) -> list[Column]:
    """Per-cell indicator columns: non_null, is_int, is_num, is_bool."""
    v = value
    is_int = v.rlike(INT_RE) & v.try_cast("bigint").isNotNull()
    return [
        v.isNotNull().cast("long").alias("non_null"),
        F.coalesce(is_int, F.lit(False)).cast("long").alias("is_int"),
        F.coalesce(is_int | v.rlike(DEC_RE), F.lit(False)).cast("long").alias("is_num"),
        F.coalesce(F.lower(v).isin("true", "false"), F.lit(False)).cast("long").alias("is_bool"),
    ]


def type_from_counts(non_null: Column, n_int: Column, n_num: Column, n_bool: Column, empty: str = STRING) -> Column:
    return (
        F.when(non_null == 0, F.lit(empty))
        .when(n_int == non_null, F.lit(BIGINT))
        .when(n_num == non_null, F.lit(DOUBLE))
        .when(n_bool == non_null, F.lit(BOOLEAN))
        .otherwise(F.lit(STRING))
    )


def supertype(types: list[str]) -> str:
    """Least common supertype: null < boolean < bigint < double < string; date < timestamp; else string."""
    ts = [t for t in types if t != NULL]
    if not ts:
        return NULL
    if all(t in (DATE, TIMESTAMP) for t in ts):
        return TIMESTAMP if TIMESTAMP in ts else DATE
    if any(t in (DATE, TIMESTAMP) for t in ts):
        return STRING
    return max(ts, key=CHAIN.index)


def cast_text(value: Column, to: str) -> Column:
    if to == BIGINT:
        return value.try_cast("bigint")
    if to == DOUBLE:
        return value.try_cast("double")
    if to == BOOLEAN:
        low = F.lower(value)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    return value


_COUNTS = ["non_null", "n_int", "n_num", "n_bool"]


def column_states(width: int) -> list[Column]:
    """The counters of text columns c0, c1, ... up to `width`, one struct per column.

    They are named by position, so that frames of any layout can share them: making
    them anew for each layout takes longer than counting the cells of small files.
    """
    return [F.struct(*[F.sum(c).alias(n) for c, n in zip(cell_counters(F.col(f"c{i}")), _COUNTS)]).alias(f"state{i}") for i in range(width)]


def file_column_counters(rows: DataFrame, columns: list[str], file_key: str, states: list[Column] | None = None) -> DataFrame:
    """Counters of every file and column, aggregated side by side without a row per cell.

    `columns` are text columns of `rows`; the result has file_key, column_key (lower
    case), n_cells, non_null, n_int, n_num and n_bool.  `states` are `column_states`
    for as many columns or more.
    """
    cells = rows.select(file_key, *["`" + c.replace("`", "``") + "`" for c in columns]).toDF("file_key", *[f"c{i}" for i in range(len(columns))])
    per_file = cells.groupBy("file_key").agg(F.count("*").alias("n_cells"), *(states or column_states(len(columns)))[: len(columns)])
    keys = F.array(*[F.lit(c.lower()) for c in columns])
    turned = per_file.unpivot(["file_key", "n_cells"], [f"state{i}" for i in range(len(columns))], "state", "counts")
    return turned.select("file_key", F.get(keys, F.substring("state", 6, 9).cast("int")).alias("column_key"), "n_cells", *[f"counts.{n}" for n in _COUNTS])


def group_types(file_counters: DataFrame) -> DataFrame:
    """merge_group, column_key, inferred_type, n_non_null from per-file counters."""
    g = file_counters.groupBy("merge_group", "column_key").agg(
        F.sum("non_null").alias("non_null"),
        F.sum("n_int").alias("n_int"),
        F.sum("n_num").alias("n_num"),
        F.sum("n_bool").alias("n_bool"),
    )
    return g.select(
        "merge_group",
        "column_key",
        type_from_counts(F.col("non_null"), F.col("n_int"), F.col("n_num"), F.col("n_bool")).alias("inferred_type"),
        F.col("non_null").cast("long").alias("n_non_null"),
    )


def file_types(file_counters: DataFrame, empty: str = STRING) -> DataFrame:
    """Each file's own type per column (`empty` for a column with no non-null cell)."""
    return file_counters.select(
        "merge_group",
        "file_key",
        "column_key",
        type_from_counts(F.col("non_null"), F.col("n_int"), F.col("n_num"), F.col("n_bool"), empty).alias("file_type"),
    )
