"""Jobs over merged groups: provenance, types, outputs, reruns and run reports."""

from __future__ import annotations

import functools
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions import names as N
from tabulon.operators import inference as I
from tabulon.operators import merge as MG
from tabulon.plans import ingest as IG
from tabulon.plans.jobs_sources import _ws
from tabulon.plans.workspace import is_data_role, served_views
from tabulon.session import materialize, persist
from tabulon.sources import readers as R
from tabulon.sources import sinks as S

_RANK = {I.NULL: 0, I.BOOLEAN: 1, I.BIGINT: 2, I.DOUBLE: 3, I.STRING: 4}
#: Groups that are appended to at the same time.
GROUPS_AT_ONCE = 4


def _catalog(spark, tables_dir) -> MG.MergeResult:
    return _ws(spark, tables_dir).catalog_merge


def _served(spark, tables_dir) -> MG.MergeResult:
    return served_views(_ws(spark, tables_dir))[1]


def _lattice(types_col: str) -> F.Column:
    """Least common supertype of an array of type names (null < boolean < bigint < double < string)."""
    ranks = F.transform(
        F.col(types_col),
        lambda t: F.when(t == I.NULL, 0).when(t == I.BOOLEAN, 1).when(t == I.BIGINT, 2).when(t == I.DOUBLE, 3).otherwise(4),
    )
    top = F.array_max(ranks)
    return (
        F.when(top == 0, F.lit(I.STRING))
        .when(top == 1, F.lit(I.BOOLEAN))
        .when(top == 2, F.lit(I.BIGINT))
        .when(top == 3, F.lit(I.DOUBLE))
        .otherwise(F.lit(I.STRING))
    )


# ---------------------------------------------------------------- merged rows


def merge_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each read file of the catalog contributed to its merge group."""
    f = _catalog(spark, tables_dir).read_files()
    return f.groupBy("merge_group", "staged_from", "source_file").agg(F.sum("n_rows").cast("long").alias("n_rows"))


def add_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read from each staged file, all tagged with their source file and merge group."""
    res = _served(spark, tables_dir)
    out = None
    for g in res.groups:
        t = res.text(g).groupBy("staged_from", "source_file").agg(
            F.count("*").alias("n_rows"),
            F.count(F.when(F.col("source_file").isNotNull() & F.col("merge_group").isNotNull(), 1)).alias("n_tagged"),
            F.first("merge_group").alias("merge_group"),
        )
        out = t if out is None else out.unionByName(t)
    empty = res.read_files().select("staged_from", "source_file", "merge_group")
    if out is None:
        return empty.select("staged_from", "source_file", "merge_group", F.lit(0).cast("long").alias("n_rows"), F.lit(0).cast("long").alias("n_tagged"))
    counted = out.groupBy("staged_from", "source_file").agg(
        F.first("merge_group").alias("merge_group"), F.sum("n_rows").alias("n_rows"), F.sum("n_tagged").alias("n_tagged")
    )
    counted = materialize(spark, counted, "tagged-rows")
    zero = empty.join(counted.select("staged_from", "source_file"), ["staged_from", "source_file"], "left_anti").select(
        "staged_from", "source_file", "merge_group", F.lit(0).cast("long").alias("n_rows"), F.lit(0).cast("long").alias("n_tagged")
    )
    return counted.select("staged_from", "source_file", "merge_group", "n_rows", "n_tagged").unionByName(zero).dropDuplicates(
        ["staged_from", "source_file"]
    )


def _file_types(res: MG.MergeResult, empty: str) -> DataFrame:
    return I.file_types(res.counters, empty)


def union_relaxed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group and column: first-seen position, widened type over the files, nulls over stacked rows."""
    res = _served(spark, tables_dir)
    ft = _file_types(res, I.NULL).groupBy("merge_group", "column_key").agg(F.collect_set("file_type").alias("types"))
    rows = res.read_files().groupBy("merge_group").agg(F.sum("n_rows").alias("group_rows"))
    nn = res.counters.groupBy("merge_group", "column_key").agg(F.sum("non_null").alias("non_null"))
    cols = res.columns_frame()
    return (
        cols.join(ft, ["merge_group", "column_key"], "left")
        .join(nn, ["merge_group", "column_key"], "left")
        .join(rows, "merge_group", "left")
        .select(
            "merge_group",
            "column_name",
            "position",
            F.when(F.col("types").isNull(), F.lit(I.STRING)).otherwise(_lattice("types")).alias("data_type"),
            (F.coalesce("group_rows", F.lit(0)) - F.coalesce("non_null", F.lit(0))).cast("long").alias("n_null"),
        )
    )


def group_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the unified catalog table: first-seen position, widened type, groups carrying each."""
    res = _catalog(spark, tables_dir)
    cols = res.columns_frame()
    ft = _file_types(res, I.NULL).groupBy("column_key").agg(F.collect_set("file_type").alias("types"))
    first = cols.groupBy("column_key").agg(
        F.min(F.struct("merge_group", "position", "column_name")).alias("first"),
        F.array_sort(F.collect_set("merge_group")).alias("groups"),
    )
    w = Window.orderBy(F.col("first.merge_group"), F.col("first.position"))
    return (
        first.join(ft, "column_key", "left")
        .select(
            F.col("first.column_name").alias("column_name"),
            F.row_number().over(w).cast("int").alias("position"),
            F.when(F.col("types").isNull(), F.lit(I.STRING)).otherwise(_lattice("types")).alias("data_type"),
            "groups",
        )
    )


def infer_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One inferred type per column of each catalog merge group, from all its text cells."""
    res = _catalog(spark, tables_dir)
    gt = I.group_types(res.counters)
    return res.columns_frame().drop("inferred_type").join(gt, ["merge_group", "column_key"], "left").select(
        "merge_group",
        "column_name",
        F.coalesce("inferred_type", F.lit(I.STRING)).alias("inferred_type"),
        F.coalesce("n_non_null", F.lit(0)).cast("long").alias("n_non_null"),
    )


def type_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns whose type in some file differs from the group's inferred type."""
    res = _served(spark, tables_dir)
    gt = I.group_types(res.counters).select("merge_group", "column_key", F.col("inferred_type").alias("group_type"))
    ft = _file_types(res, I.STRING)
    j = ft.join(gt, ["merge_group", "column_key"])
    agg = j.groupBy("merge_group", "column_key", "group_type").agg(
        F.countDistinct("file_key").alias("n_files"),
        F.countDistinct(F.when(F.col("file_type") != F.col("group_type"), F.col("file_key"))).alias("n_differing"),
        F.array_sort(F.collect_set("file_type")).alias("file_types"),
    )
    names = res.columns_frame().select("merge_group", "column_key", "column_name")
    return agg.filter(F.col("n_differing") > 0).join(names, ["merge_group", "column_key"]).select(
        "merge_group", "column_name", "group_type", "n_files", "n_differing", "file_types"
    )


def unified_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog group stacked under the union of columns, summarised per group."""
    res = _catalog(spark, tables_dir)
    counted = res.unified().groupBy("merge_group").agg(F.count("*").alias("n_rows"), F.count_if(F.col("source_file").isNull()).alias("n_null_source"))
    return _every_group(res, counted)


def _every_group(res: MG.MergeResult, counted: DataFrame) -> DataFrame:
    """Counts (merge_group first) of every group, 0 for groups without rows."""
    groups = res.spark.createDataFrame([(g,) for g in res.groups], "merge_group string")
    return groups.join(counted, "merge_group", "left").fillna(0)


def label_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct groups whose output labels coincide, and the rows the shared output returns once."""
    res = _served(spark, tables_dir)
    files = res.read_files().withColumn("label", N.group_label("merge_group"))
    per = files.groupBy("label").agg(
        F.array_sort(F.collect_set("merge_group")).alias("groups"), F.sum("n_rows").cast("long").alias("n_rows")
    ).filter(F.size("groups") >= 2)
    unified = res.unified().withColumn("label", N.group_label("merge_group")).groupBy("label").agg(F.count("*").alias("n_unified"))
    return per.join(unified, "label", "left").select(
        "label", "groups", "n_rows", F.coalesce("n_unified", F.lit(0)).cast("long").alias("n_unified")
    )


def _paid_frame(part: R.Part) -> DataFrame:
    cols = {c.lower(): c for c in part.columns}
    paid = next((cols[k] for k in ("vl_item_pago_fornecedor", "vl_total_pago") if k in cols), None)
    ano = cols.get("ano_mes_evento")
    if paid is not None:
        v = F.regexp_replace(R.qcol(paid), ",", ".")
        ok = R.qcol(paid).rlike(r"^-?[0-9]+([.,][0-9]+)?$")
        cents = F.when(ok, v.try_cast("decimal(38,6)") * 100)
    else:
        cents = F.lit(None).cast("decimal(38,6)")
    in_2024 = R.qcol(ano).startswith("2024").cast("long") if ano is not None else F.lit(None).cast("long")
    return part.df.select(
        R.FILE_KEY,
        cents.alias("cents"),
        F.coalesce(in_2024, F.lit(0)).alias("is_2024") if ano is not None else F.lit(None).cast("long").alias("is_2024"),
        F.lit(paid is not None).alias("has_paid"),
        F.lit(ano is not None).alias("has_ano"),
    )


def merged_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, paid value in exact cents and 2024 rows each catalog file added to its group."""
    res = _catalog(spark, tables_dir)
    frames = [_paid_frame(p) for p in res.parts]
    files = res.read_files().select(F.col("file_key").alias(R.FILE_KEY), "merge_group", "staged_from", "source_file", "n_rows")
    if not frames:
        return files.select("merge_group", "staged_from", "source_file", "n_rows", F.lit(None).cast("long").alias("paid_cents"), F.lit(None).cast("long").alias("n_2024"))
    cells = frames[0]
    for f in frames[1:]:
        cells = cells.unionByName(f)
    per = cells.groupBy(R.FILE_KEY).agg(
        F.sum("cents").alias("cents"),
        F.sum("is_2024").alias("n_2024"),
        F.max("has_paid").alias("has_paid"),
        F.max("has_ano").alias("has_ano"),
    )
    paid = F.when(F.col("has_paid"), F.coalesce(F.round("cents", 0), F.lit(0)).cast("long"))
    return files.join(per, R.FILE_KEY, "left").select(
        "merge_group",
        "staged_from",
        "source_file",
        F.col("n_rows").cast("long").alias("n_rows"),
        paid.alias("paid_cents"),
        F.when(F.col("has_ano"), F.coalesce("n_2024", F.lit(0))).cast("long").alias("n_2024"),
    )


def order_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows ordered by group, manifest order of files and position in the file."""
    ordered = MG.order_by_source(_catalog(spark, tables_dir))
    return ordered.select("merge_group", "source_file", "file_seq", "row_seq")


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group and column: rows, exact nulls and approximate distinct text values."""
    res = _catalog(spark, tables_dir)
    cells = res.long_cells()
    stats = cells.groupBy("merge_group", "column_key").agg(
        F.count(F.col("value")).alias("non_null"), F.approx_count_distinct("value", 0.01).alias("approx_distinct")
    )
    rows = res.read_files().groupBy("merge_group").agg(F.sum("n_rows").alias("group_rows"))
    return res.columns_frame().join(stats, ["merge_group", "column_key"], "left").join(rows, "merge_group", "left").select(
        "merge_group",
        "column_name",
        F.coalesce("group_rows", F.lit(0)).cast("long").alias("n_rows"),
        (F.coalesce("group_rows", F.lit(0)) - F.coalesce("non_null", F.lit(0))).cast("long").alias("n_null"),
        F.coalesce("approx_distinct", F.lit(0)).cast("long").alias("approx_distinct"),
    )


def _row_digest(names: list[str]) -> F.Column:
    cells = [F.when(R.qcol(n).isNull(), F.lit("\u0000N")).otherwise(F.concat(F.lit("\u0001"), R.qcol(n))) for n in names]
    return F.sha2(F.concat_ws("\u001f", *cells) if cells else F.lit(""), 256)


def duplicate_rows_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fully repeated data rows per group, within and across files."""
    res = _catalog(spark, tables_dir)
    frames = []
    for g in res.groups:
        names = [n for _, n, _ in res.group_columns[g]]
        frames.append(res.text(g).select("merge_group", "source_file", "staged_from", _row_digest(names).alias("digest")))
    if not frames:
        return spark.createDataFrame([], "merge_group string, n_rows long, n_distinct long, n_repeated long, n_cross_file long")
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    per_row = rows.groupBy("merge_group", "digest").agg(
        F.count("*").alias("n"), F.countDistinct("staged_from", "source_file").alias("n_files")
    )
    return per_row.groupBy("merge_group").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.count("*").alias("n_distinct"),
        (F.sum("n") - F.count("*")).cast("long").alias("n_repeated"),
        F.sum((F.col("n_files") > 1).cast("long")).alias("n_cross_file"),
    )


def layout_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where a dataset's layout changed between monthly periods, from the headers of its files."""
    res = _catalog(spark, tables_dir)
    f = res.files.filter(F.col("header").isNotNull())
    tokens = F.array_remove(F.split(N.fold_accents(N.stem("file_name")), "[-_]"), "")
    period = F.try_element_at(F.filter(tokens, lambda t: t.rlike(r"^[0-9]{6}$")), F.lit(1))
    f = f.select("merge_group", period.alias("period"), F.transform("header", lambda h: F.upper(h)).alias("header"))
    f = f.filter(F.col("period").isNotNull())
    counts = f.groupBy("merge_group", "period", "header").agg(F.count("*").alias("n"))
    pick = Window.partitionBy("merge_group", "period").orderBy(F.col("n").desc(), F.col("header"))
    best = counts.withColumn("r", F.row_number().over(pick)).filter("r = 1").drop("r", "n")
    w = Window.partitionBy("merge_group").orderBy("period")
    best = best.withColumn("prev", F.lag("header").over(w)).filter(F.col("prev").isNotNull() & (F.col("prev") != F.col("header")))
    common_cur = F.filter("header", lambda x: F.array_contains(F.col("prev"), x))
    common_prev = F.filter("prev", lambda x: F.array_contains(F.col("header"), x))
    return best.select(
        "merge_group",
        "period",
        F.array_sort(F.array_except("header", "prev")).alias("added"),
        F.array_sort(F.array_except("prev", "header")).alias("removed"),
        (common_cur != common_prev).alias("reordered"),
    )


# ---------------------------------------------------------------- outputs


def _catalog_outputs(ws, fmt: str = S.CSV) -> DataFrame:
    """Catalog groups written once next to the saved manifest (the default output folder)."""

    def build():
        res = ws.catalog_merge
        out_dir = ws.catalog_manifest_path.rsplit("/", 1)[0] + f"/outputs-{fmt}"
        tables = res.outputs(typed=fmt == S.PARQUET)
        if ws.catalog_manifest.count() <= 1:
            tables = {}
        return persist(S.write_groups(ws.spark, tables, res.labels(), out_dir, fmt))[0]

    return ws._once(f"catalog_outputs_{fmt}", build)


def write_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One CSV output folder per label for every catalog group, with its path and rows."""
    ws = _ws(spark, tables_dir)
    return _catalog_outputs(ws).select("merge_group", "label", "path", "n_rows")


def write_parquet_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed catalog groups written as Parquet, with every column's type as read back."""
    ws = _ws(spark, tables_dir)
    out = _catalog_outputs(ws, S.PARQUET)
    res = ws.catalog_merge
    rows = []
    for r in out.select("merge_group", "path").collect():
        schema = S.read_output(spark, r["path"]).schema
        own = {k for k, _, _ in res.group_columns[r["merge_group"]]} | {"source_file", "merge_group"}
        for fld in schema.fields:
            if fld.name.lower() in own:
                rows.append((r["merge_group"], fld.name, fld.dataType.simpleString()))
    return spark.createDataFrame(rows, "merge_group string, column_name string, data_type string")


def write_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of every catalog group's CSV output and header lines of each of its files, read back."""
    ws = _ws(spark, tables_dir)
    out = _catalog_outputs(ws)
    lines = spark.createDataFrame([], "merge_group string, n_lines_written long")
    headers = spark.createDataFrame([], "path string, n_header_lines int")
    for r in out.select("path").distinct().collect():
        back = S.read_output(spark, r["path"])
        lines = lines.unionByName(back.groupBy("merge_group").agg(F.count("*").alias("n_lines_written")))
        headers = headers.unionByName(S.header_lines(spark, r["path"]).select(F.lit(r["path"]).alias("path"), "n_header_lines"))
    return out.join(lines, "merge_group", "left").join(headers, "path").select(
        "merge_group", F.coalesce("n_lines_written", F.lit(0)).alias("n_lines_written"), "n_header_lines"
    )


def rerun_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per group after writing the same catalog merge twice, under overwrite and under append."""
    ws = _ws(spark, tables_dir)
    res = ws.catalog_merge
    tables = res.outputs(typed=False)
    labels = res.labels()
    frames = []
    for mode in (S.OVERWRITE, S.APPEND):
        out_dir = ws.output_dir(f"rerun-{mode}")
        S.write_groups(spark, tables, labels, out_dir, S.CSV, mode)
        S.write_groups(spark, tables, labels, out_dir, S.CSV, mode)
        for label in sorted(set(labels.values())):
            back = S.read_output(spark, f"{out_dir}/{label}")
            frames.append(back.groupBy("merge_group").agg(F.count("*").alias("rows_after_second")).withColumn("write_mode", F.lit(mode)))
    out = functools.reduce(DataFrame.unionByName, frames)
    modes = [_every_group(res, out.filter(F.col("write_mode") == m).drop("write_mode")).withColumn("write_mode", F.lit(m)) for m in (S.OVERWRITE, S.APPEND)]
    return modes[0].unionByName(modes[1]).select("write_mode", "merge_group", "rows_after_second")


def _cell_digests(rows: DataFrame, sign: int) -> DataFrame:
    """source_file, column_key, and the number and hash sums of the filled cells, times `sign`.

    They do not depend on the order of the rows, so no cell has to be shuffled to compare two tables.
    """
    names = [c for c in rows.columns if c != "source_file"]
    cells = rows.select("source_file", *map(R.quoted, names)).toDF("source_file", *[f"c{i}" for i in range(len(names))])

    def digest(c: str) -> F.Column:
        value = F.when(F.col(c).isNotNull(), F.xxhash64(c))
        halves = {"low": value.bitwiseAND(F.lit(0xFFFFFFFF)), "high": F.shiftrightunsigned(value, 32)}
        return F.struct((F.count(c) * sign).alias("n"), *[(F.coalesce(F.sum(h), F.lit(0)) * sign).alias(k) for k, h in halves.items()]).alias(c)

    per_file = cells.groupBy("source_file").agg(*map(digest, cells.columns[1:]))
    keys = F.create_map(*[F.lit(x) for i, n in enumerate(names) for x in (f"c{i}", n.lower())])
    return per_file.unpivot("source_file", cells.columns[1:], "column", "digest").select("source_file", keys[F.col("column")].alias("column_key"), "digest.*")


def _filled_cells(rows: DataFrame, of: DataFrame) -> DataFrame:
    """source_file, column_key, value of the filled cells in the files and columns that `of` lists."""
    names = [c for c in rows.columns if c != "source_file"]
    cell = F.explode(F.array(*[F.struct(F.lit(c.lower()).alias("column_key"), R.qcol(c).alias("value")) for c in names])).alias("c")
    cells = rows.select("source_file", cell).select("source_file", "c.*").filter(F.col("value").isNotNull())
    listed = of.select(F.col("source_file").alias("file"), F.col("column_key").alias("key"))
    return cells.join(F.broadcast(listed), F.col("source_file").eqNullSafe(F.col("file")) & (F.col("column_key") == F.col("key")), "left_semi")


def misplaced_cells(written: DataFrame, originals: list[DataFrame]) -> int:
    """Filled cells of `written` that no original row of the same source_file has under that column name.

    Files and columns whose cells are the same are told by their digests; the cells of the
    others are compared one by one.
    """
    both = functools.reduce(DataFrame.unionByName, [_cell_digests(o, -1) for o in originals if len(o.columns) > 1], _cell_digests(written, 1))
    sums = both.groupBy("source_file", "column_key").agg(*[F.sum(c).alias(c) for c in ("n", "low", "high")])
    differing = materialize(written.sparkSession, sums.filter("n != 0 OR low != 0 OR high != 0"), "differing-columns")
    if differing.isEmpty():
        return 0
    before = functools.reduce(DataFrame.unionByName, [_filled_cells(o, differing) for o in originals if len(o.columns) > 1])
    return _filled_cells(written, differing).exceptAll(before).count()


def append_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups whose files differ in layout: first layout written, the others appended, read back by name."""
    ws = _ws(spark, tables_dir)
    res = _served(spark, tables_dir)
    seqs = {r["file_key"]: r["file_seq"] for r in res.read_files().select("file_key", "file_seq").collect()}
    meta = F.broadcast(res.read_files().select(F.col("file_key").alias(R.FILE_KEY), "source_file"))

    def own(p: R.Part) -> DataFrame:
        data = [R.qcol(c) for c in p.columns if c.lower() not in MG.PROVENANCE]
        return p.df.select(R.FILE_KEY, *data).join(meta, R.FILE_KEY).drop(R.FILE_KEY)

    def appended(group: str) -> tuple[str, int, int] | None:
        parts = sorted([p for p in res.parts if p.group == group], key=lambda p: min(seqs.get(k, 1 << 60) for k in p.keys))
        if len({tuple(c.lower() for c in p.columns) for p in parts}) < 2:
            return None
        path = ws.output_dir("append") + "/" + group.replace("/", "_")
        for i, p in enumerate(parts):
            S.write_table(own(p), path, S.CSV, S.APPEND if i else S.OVERWRITE)
        back = S.read_output(spark, path)
        return group, back.count(), misplaced_cells(back, [own(p) for p in parts])

    with ThreadPoolExecutor(GROUPS_AT_ONCE) as pool:
        rows = [row for row in pool.map(appended, res.groups) if row]
    return spark.createDataFrame(rows, "merge_group string, n_rows long, n_misaligned long")


def group_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest files and files read per catalog group, with its label and output folder."""
    ws = _ws(spark, tables_dir)
    res = ws.catalog_merge
    out = _catalog_outputs(ws).select("merge_group", F.col("path").alias("output_path"))
    counts = res.files.groupBy("merge_group").agg(
        F.count("*").alias("n_files"), F.sum((F.col("status") == "read").cast("long")).alias("n_read")
    )
    return counts.join(out, "merge_group", "left").select(
        "merge_group", "n_files", "n_read", N.group_label("merge_group").alias("label"), "output_path"
    )


def output_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every original source file and every merged output with its format and reading alias."""
    ws = _ws(spark, tables_dir)
    man = ws.catalog_manifest
    original = F.when(F.col("origin_kind") == "converted", F.col("source_file")).otherwise(F.col("file_name"))
    src = man.select(original.alias("name")).distinct().select(
        F.lit("source").alias("kind"),
        "name",
        F.substring(N.extension("name"), 2, 20).alias("format"),
        F.lower(F.concat(F.lit("df_origem_"), F.coalesce(N.slugify(N.stem("name")), F.lit("")))).alias("alias"),
    )
    outs = _catalog_outputs(ws).select("label").distinct().select(
        F.lit("merged").alias("kind"),
        F.col("label").alias("name"),
        F.lit(S.CSV).alias("format"),
        F.lower(F.concat(F.lit("df_mescla_"), F.col("label"))).alias("alias"),
    )
    return src.unionByName(outs).dropDuplicates(["kind", "alias"])


def run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final outcome counts by stage and status over every file of the catalog run."""
    ws = _ws(spark, tables_dir)
    read = ws.catalog_merge.outcomes.withColumn("run_key", F.lit("catalog"))
    final = IG.final_outcomes(ws.catalog_outcomes.unionByName(read.select(*IG.OUTCOME_COLUMNS)))
    return final.groupBy("stage", "status").agg(F.count("*").alias("n_files"))


def run_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned, processed and remaining files per requested run that was not stopped."""
    ws = _ws(spark, tables_dir)
    req = ws.requests.filter(F.col("stopped_at").isNull()).withColumn("depth", F.coalesce("max_zip_depth", F.lit(20)))
    out = None
    for d in sorted({r["depth"] for r in req.select("depth").distinct().collect()}):
        rq = req.filter(F.col("depth") == d)
        src = rq.select(F.col("run_id").cast("string").alias("run_key"), "url", "kind")
        merging = rq.select(F.col("run_id").cast("string").alias("run_key"), "merge")
        kept, _ = IG.source_files(src, ws.staged.walked_files)
        fetched = kept.join(ws.staged.fetched.drop("relative_path"), "url")
        is_zip = N.extension("name") == ".zip"
        url_items = fetched.join(merging, "run_key").select(
            "run_key",
            F.col("url").alias("item"),
            F.when(F.col("status") == "error", F.lit(True))
            .when(is_zip, F.lit(True))
            .otherwise(F.col("merge"))
            .alias("processed"),
        )
        zips = fetched.filter((F.col("status") == "staged") & is_zip).select("run_key", F.col("url").alias("source_url"))
        mem = zips.join(IG.members_within(ws.staged.members, d).filter(F.col("member_path").isNotNull()), "source_url")
        mem_items = mem.join(merging, "run_key").select(
            "run_key",
            F.concat(F.col("source_url"), F.lit("::"), F.col("source_file")).alias("item"),
            F.when(F.col("outcome") != "staged", F.lit(True)).otherwise(F.col("merge")).alias("processed"),
        )
        items = url_items.unionByName(mem_items)
        per = items.groupBy("run_key").agg(F.count("*").alias("planned"), F.sum(F.col("processed").cast("long")).alias("processed"))
        per = src.select("run_key").distinct().join(per, "run_key", "left")
        out = per if out is None else out.unionByName(per)
    if out is None:
        return spark.createDataFrame([], "run_id long, planned long, processed long, remaining long, percent double")
    planned = F.coalesce("planned", F.lit(0)).cast("long")
    processed = F.coalesce("processed", F.lit(0)).cast("long")
    return out.select(
        F.col("run_key").cast("long").alias("run_id"),
        planned.alias("planned"),
        processed.alias("processed"),
        (planned - processed).alias("remaining"),
        F.when(planned == 0, F.lit(0.0)).otherwise(F.round(processed * 100.0 / planned, 2)).alias("percent"),
    )
