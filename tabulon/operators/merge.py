"""Merging staged files into one table per merge group.

Plan of a merge:

1. Manifest entries get their group (name rule or inherited default), a file
   key, a format and a position (`file_seq`) inside the group.
2. Staged files are checked on executors; CSVs are sniffed, workbooks parsed.
   Files that fail get an error outcome here and contribute no row at all.
3. CSV files are scanned once per (group, layout) by Spark's CSV reader.
4. One aggregation per scan, with a state per column, yields per-file and
   per-group type counters; the group types follow the inference rule.
5. Each group's table is the union of its layout scans, columns aligned by
   name ignoring case (first-seen spelling and order), cast to the group
   types, with `source_file` and `merge_group` appended.

Only file metadata is ever broadcast (one row per file, behind a row-count
check); data rows are never shuffled to attach provenance.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions import names as N
from tabulon.operators import inference as I
from tabulon.operators.sniff import sniff_files
from tabulon.operators.split import split_large
from tabulon.session import materialize
from tabulon.sources import manifest as M
from tabulon.sources import readers as R

PROVENANCE = ["source_file", "merge_group"]
_TECHNICAL = [R.FILE_KEY, R.ROW_ID, R.BLOCK, "staged_from", "file_seq"]
BROADCAST_FILES = 2_000_000


class NothingReadError(Exception):
    """Raised when a merge could not read a single file."""


def _format(name: Column) -> Column:
    ext = N.extension(name)
    return F.when(ext.isin(N.TABULAR_EXTENSIONS), F.substring(ext, 2, 10)).otherwise(F.lit(None))


def prepare_files(manifest: DataFrame, skip_dictionaries: bool = True) -> tuple[DataFrame, DataFrame]:
    """(files, skipped): manifest entries with group, key, format and position; dictionary names skipped."""
    m = manifest.dropDuplicates(["staged_path"])
    if skip_dictionaries:
        dic = N.is_dictionary_name("file_name")
        skipped, m = m.filter(dic), m.filter(~dic)
    else:
        skipped = m.limit(0)
    files = m.select(
        *M.COLUMNS,
        F.col("source_url").alias("staged_from"),
        N.merge_group_key("file_name", "default_group").alias("merge_group"),
        R.file_key(F.col("staged_path")).alias("file_key"),
        _format(N.base_name("staged_path")).alias("format"),
    )
    w = Window.partitionBy("merge_group").orderBy("source_file", "staged_from", "staged_path")
    files = files.withColumn("file_seq", F.row_number().over(w))
    return files, skipped


@dataclass
class MergeResult:
    """Outcome of a merge.

    files:    one row per entry (after dictionary skip) with status read/error,
              reason, n_rows, n_columns, header, format details.
    outcomes: source_url, source_file, stage, status, reason per entry.
    """

    spark: SparkSession
    files: DataFrame
    outcomes: DataFrame
    parts: list[R.Part]
    counters: DataFrame
    group_columns: dict[str, list[tuple[str, str, str]]] = field(default_factory=dict)

    @property
    def groups(self) -> list[str]:
        return sorted(self.group_columns)

    def labels(self) -> dict[str, str]:
        """The output label of every group."""
        frame = self.spark.createDataFrame([(g,) for g in self.groups], "merge_group string")
        return dict(frame.select("merge_group", N.group_label("merge_group")).collect())

    def _meta(self) -> DataFrame:
        meta = self.files.filter(F.col("status") == "read").select(
            F.col("file_key").alias(R.FILE_KEY), "source_file", "staged_from", "file_seq"
        )
        return meta

    def text(self, group: str) -> DataFrame:
        """Rows of a group as text, with provenance and row-order columns."""
        return self._build(group, typed=False)

    def table(self, group: str) -> DataFrame:
        """Typed rows of a group: data columns, then source_file and merge_group."""
        return self._build(group, typed=True).drop(*_TECHNICAL)

    def outputs(self, typed: bool) -> dict[str, DataFrame]:
        """The rows of every group as they are written: text as it was read, or typed.

        Groups that share a label get one type for each column they share, so no value
        is cast twice.
        """
        if not typed:
            return {g: self.text(g).drop(*_TECHNICAL) for g in self.groups}
        labels = self.labels()
        return {g: self._build(g, True, self._shared_types([o for o in self.groups if labels[o] == labels[g]])).drop(*_TECHNICAL) for g in self.groups}

    def _shared_types(self, groups: list[str]) -> dict[str, str]:
        """The type that can hold each column of some groups, by its key."""
        types: dict[str, list[str]] = {}
        for key, _, typ in (c for g in groups for c in self.group_columns[g]):
            types.setdefault(key, []).append(typ)
        return {key: I.supertype(found) for key, found in types.items()}

    def _build(self, group: str, typed: bool, types: dict[str, str] | None = None) -> DataFrame:
        cols = [(key, name, (types or {}).get(key, typ)) for key, name, typ in self.group_columns[group]]
        meta = self._meta()
        n_files = meta.count() if not hasattr(self, "_n_files") else self._n_files
        self._n_files = n_files
        meta_b = F.broadcast(meta) if n_files <= BROADCAST_FILES else meta
        keys, names, missing = [R.FILE_KEY, R.ROW_ID, R.BLOCK], [name for _, name, _ in cols], F.lit(None).cast("string")
        out = None
        for part in self.parts:
            if part.group != group:
                continue
            own = {c.lower(): R.quoted(c) for c in part.columns if c.lower() not in PROVENANCE}
            df = R.picked(part.df, [*keys, *[own.get(key, missing) for key, _, _ in cols]], [*keys, *names])
            out = df if out is None else out.union(df)
        if out is None:
            return None
        cells = [I.cast_text(R.qcol(name), typ).alias(name) if typed and typ != I.STRING else R.quoted(name) for _, name, typ in cols]
        return out.join(meta_b, R.FILE_KEY).select(*keys, "staged_from", "file_seq", *cells, "source_file", F.lit(group).alias("merge_group"))

    def columns_frame(self) -> DataFrame:
        """merge_group, column_key, column_name, position, inferred_type of every group column."""
        rows = [(g, k, n, i + 1, t) for g in self.groups for i, (k, n, t) in enumerate(self.group_columns[g])]
        return self.spark.createDataFrame(
            rows, "merge_group string, column_key string, column_name string, position int, inferred_type string"
        )

    def long_cells(self) -> DataFrame:
        """merge_group, file_key, column_key, value: every text cell of every read file."""
        cells = _long_cells(self.parts)
        if cells is None:
            return self.spark.createDataFrame([], "merge_group string, file_key string, column_key string, value string")
        return cells

    def read_files(self) -> DataFrame:
        return self.files.filter(F.col("status") == "read")

    def unified(self, typed: bool = True) -> DataFrame:
        """Every group stacked by column name (ignoring case), types widened.

        The final types are settled first, so text is cast once: a number stays as it
        is written where another group's column of the same name is text.
        """
        final = self._shared_types(self.groups) if typed else {}
        names: dict[str, str] = {}
        for key, name, _ in (c for g in self.groups for c in self.group_columns[g]):
            names.setdefault(key, name)
        out = None
        for g in self.groups:
            rows, own = self._build(g, typed, final).drop(*_TECHNICAL), {k: n for k, n, _ in self.group_columns[g]}
            cells = [(R.qcol(own[k]) if k in own else F.lit(None).cast(final.get(k, I.STRING))).alias(n) for k, n in names.items()]
            df = rows.select(*cells, "source_file", "merge_group")
            out = df if out is None else out.unionByName(df)
        return out


def _long_cells(parts: list[R.Part]) -> DataFrame | None:
    out = None
    for part in parts:
        names = [c for c in part.columns if c.lower() not in PROVENANCE]
        if not names:
            continue
        cells = F.explode(F.array(*[F.struct(F.lit(n.lower()).alias("column_key"), R.qcol(n).alias("value")) for n in names]))
        df = part.df.select(F.lit(part.group).alias("merge_group"), F.col(R.FILE_KEY).alias("file_key"), cells.alias("c")).select(
            "merge_group", "file_key", "c.column_key", "c.value"
        )
        out = df if out is None else out.unionByName(df)
    return out


def merge_files(
    spark: SparkSession,
    manifest: DataFrame,
    multi_line: bool = True,
    require_rows: bool = True,
    skip_dictionaries: bool = True,
) -> MergeResult:
    """Read and align every group of the manifest (see module doc).

    Raises NothingReadError when `require_rows` and no file could be read.
    """
    files, skipped = prepare_files(manifest, skip_dictionaries)
    files = M.with_presence(files)
    csvs = files.filter(F.col("present") & (F.col("format") == "csv"))
    sniffed = sniff_files(csvs)
    books = files.filter(F.col("present") & F.col("format").isin("xlsx", "xls", "ods"))
    cells = R.grouped_workbook_cells(R.workbook_cells(spark, books), books)
    cells = materialize(spark, cells, "workbook-cells")
    wb = R.with_header(cells)
    sniffed = materialize(spark, sniffed, "sniffed")
    status = (
        files.join(
            sniffed.select("staged_path", "encoding", "has_bom", "delimiter", F.col("header").alias("csv_header"), "file_size", "sniff_error"),
            "staged_path",
            "left",
        )
        .join(
            wb.select("staged_path", F.col("header").alias("wb_header"), F.col("n_rows").alias("wb_rows"), F.col("error").alias("wb_error")),
            "staged_path",
            "left",
        )
        .withColumn("header", F.coalesce("csv_header", "wb_header"))
        .withColumn(
            "reason",
            F.when(~F.col("present"), F.lit("missing"))
            .when(F.col("format").isNull(), F.lit("unsupported format"))
            .when(F.col("sniff_error").isNotNull(), F.col("sniff_error"))
            .when((F.col("format") == "csv") & (F.col("file_size") == 0), F.lit("empty file"))
            .when(F.col("wb_error").isNotNull(), F.col("wb_error"))
            .when(F.col("header").isNull(), F.lit("no header")),
        )
        .withColumn("status", F.when(F.col("reason").isNull(), F.lit("read")).otherwise(F.lit("error")))
        .drop("csv_header", "wb_header")
    )
    status = materialize(spark, status, "merge-files")
    ok_csv = status.filter((F.col("status") == "read") & (F.col("format") == "csv"))
    parts = R.csv_parts(spark, split_large(spark, ok_csv), multi_line)
    ok_books = status.filter((F.col("status") == "read") & (F.col("format") != "csv")).select("staged_path")
    parts += R.workbook_parts(spark, cells.join(ok_books, "staged_path", "left_semi"))
    counters = spark.createDataFrame([], "merge_group string, file_key string, column_key string, n_cells long, non_null long, n_int long, n_num long, n_bool long")
    states = I.column_states(max((len(part.columns) for part in parts), default=0))
    for part in parts:
        if names := [c for c in part.columns if c.lower() not in PROVENANCE]:
            counters = counters.unionByName(I.file_column_counters(part.df, names, R.FILE_KEY, states).withColumn("merge_group", F.lit(part.group)))
    # A file that was split has one part per piece.
    sums = [F.sum(c).alias(c) for c in ("n_cells", "non_null", "n_int", "n_num", "n_bool")]
    counters = materialize(spark, counters.groupBy("merge_group", "file_key", "column_key").agg(*sums), "type-counters")
    per_file = counters.groupBy("file_key").agg(
        F.max("n_cells").alias("n_rows"), (F.sum("n_cells") - F.sum("non_null")).alias("n_null_cells")
    )
    status = status.join(per_file, "file_key", "left").select(
        *[c for c in status.columns],
        F.when(F.col("status") == "read", F.coalesce("n_rows", F.lit(0))).cast("long").alias("n_rows"),
        F.when(F.col("status") == "read", F.coalesce("n_null_cells", F.lit(0))).cast("long").alias("n_null_cells"),
        F.when(F.col("status") == "read", F.size("header")).cast("int").alias("n_columns"),
    )
    status = materialize(spark, status, "merge-status")
    outcomes = status.select(
        "source_url", "source_file", F.lit("read").alias("stage"), "status", "reason"
    ).unionByName(
        skipped.select("source_url", "source_file", F.lit("read").alias("stage"), F.lit("ignored").alias("status"), F.lit("dictionary").alias("reason"))
    )
    result = MergeResult(spark, status, outcomes, parts, counters, _group_columns(parts, counters, status))
    if require_rows and status.filter(F.col("status") == "read").isEmpty():
        raise NothingReadError("no file could be read")
    return result


def _group_columns(parts: list[R.Part], counters: DataFrame, status: DataFrame) -> dict[str, list[tuple[str, str, str]]]:
    """Per group: (key, first-seen spelling, inferred type) in first-seen order over files."""
    types = {(r["merge_group"], r["column_key"]): r["inferred_type"] for r in I.group_types(counters).collect()}
    seqs = {
        r["file_key"]: r["file_seq"] for r in status.filter(F.col("status") == "read").select("file_key", "file_seq").collect()
    }
    by_group: dict[str, list[R.Part]] = {}
    for p in parts:
        by_group.setdefault(p.group, []).append(p)
    group_columns = {}
    for g, ps in by_group.items():
        ps.sort(key=lambda p: min((seqs.get(k, 1 << 60) for k in p.keys), default=1 << 60))
        cols: list[tuple[str, str, str]] = []
        seen = set()
        for p in ps:
            for c in p.columns:
                k = c.lower()
                if k in PROVENANCE or k in seen:
                    continue
                seen.add(k)
                cols.append((k, c, types.get((g, k), I.STRING)))
        group_columns[g] = cols
    return group_columns


def restrict(result: MergeResult, manifest: DataFrame, require_rows: bool = True) -> MergeResult:
    """The merge of a subset of `result`'s files, named by `manifest`, without reading anything again.

    File-level facts (status, rows, layout) do not depend on which other
    files are merged; positions are renumbered within each group, types are
    rolled up again from the subset's per-file counters and scans cover only
    the subset's files.
    """
    spark = result.spark
    m = manifest.dropDuplicates(["staged_path"])
    dic = N.is_dictionary_name("file_name")
    skipped = m.filter(dic)
    keep = m.filter(~dic).select("staged_path")
    files = result.files.join(keep, "staged_path", "left_semi").drop("file_seq")
    w = Window.partitionBy("merge_group").orderBy("source_file", "staged_from", "staged_path")
    files = materialize(spark, files.withColumn("file_seq", F.row_number().over(w)), "merge-subset")
    kept = {r["file_key"] for r in files.filter(F.col("status") == "read").select("file_key").collect()}
    parts = [q for q in (p.subset(spark, kept) for p in result.parts) if q is not None]
    counters = materialize(spark, result.counters.join(files.select("file_key"), "file_key", "left_semi"), "subset-counters")
    outcomes = files.select("source_url", "source_file", F.lit("read").alias("stage"), "status", "reason").unionByName(
        skipped.select("source_url", "source_file", F.lit("read").alias("stage"), F.lit("ignored").alias("status"), F.lit("dictionary").alias("reason"))
    )
    sub = MergeResult(spark, files, outcomes, parts, counters, _group_columns(parts, counters, files))
    if require_rows and not kept:
        raise NothingReadError("no file could be read")
    return sub


def order_by_source(result: MergeResult) -> DataFrame:
    """Unified text rows with file_seq and row_seq (position in the file), sorted.

    row_seq comes from the scan order: each file block's rows carry
    consecutive ids, so a block's offset inside its file (a small per-block
    aggregate, broadcast back) plus the id's distance from the block's first
    id is the row's position.  No data row is shuffled to number it; only the
    final sort moves rows.  The text is parsed once: counting the blocks and
    finding the ranges of the sort read the rows as written by that pass.
    """
    frames = []
    for g in result.groups:
        t = result.text(g)
        frames.append(t.select(R.FILE_KEY, R.ROW_ID, R.BLOCK, "merge_group", "source_file", "file_seq", *[R.qcol(n) for _, n, _ in result.group_columns[g]]))
    if not frames:
        return None
    base = frames[0]
    for f in frames[1:]:
        base = base.unionByName(f, allowMissingColumns=True)
    base = materialize(result.spark, base, "numbered-rows")
    blocks = base.groupBy(R.FILE_KEY, R.BLOCK).agg(F.min(R.ROW_ID).alias("first_id"), F.count("*").alias("n"))
    w = Window.partitionBy(R.FILE_KEY).orderBy(R.BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("offset", F.coalesce(F.sum("n").over(w), F.lit(0)))
    ranked = base.join(F.broadcast(blocks.select(R.FILE_KEY, R.BLOCK, "first_id", "offset")), [R.FILE_KEY, R.BLOCK])
    ranked = ranked.withColumn("row_seq", (F.col("offset") + F.col(R.ROW_ID) - F.col("first_id") + 1).cast("long"))
    ranked = ranked.withColumn("file_seq", F.col("file_seq").cast("int"))
    data_cols = [c for c in base.columns if c not in (R.FILE_KEY, R.ROW_ID, R.BLOCK, "merge_group", "source_file", "file_seq")]
    return ranked.select("merge_group", "source_file", "file_seq", "row_seq", *[R.qcol(c) for c in data_cols]).orderBy(
        "merge_group", "file_seq", "row_seq"
    )
