"""Reading staged tabular files into text rows.

CSV rows always go through Spark's own CSV reader: files are grouped by
layout (encoding, delimiter, ordered header) and each layout is one scan, so
the number of scans grows with layouts, not files.  Columns are read
positionally under our own names and renamed from the sniffed header, which
keeps Spark's header handling (case merging, blank and duplicate names) out of
the way.  Workbooks (.xlsx, .ods) are parsed in executors with `zipfile` and
`iterparse`; legacy .xls needs an optional decoder and is otherwise an error.

Every scan carries a file key taken from `_metadata.file_path` (the hash in
the staged name), so provenance is joined per file without any shuffle.
"""

from __future__ import annotations

import posixpath
import zipfile
from dataclasses import dataclass, field
from typing import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.sources import staging

FILE_KEY = "_file_key"
ROW_ID = "_row_id"
BLOCK = "_block_start"
# Most files one scan may carry; larger layouts are read in several scans.
FILES_PER_SCAN = 50_000

_KEY_LENGTH = 40


def file_key(path: Column) -> Column:
    """Key of a staged file: the hash that its staged name starts with.

    Scans derive it for every row, so it is cut out by position: a pattern would take
    longer than reading the row.
    """
    return F.substring(F.substring_index(path, "/", -1), 1, _KEY_LENGTH)


def _key_of(path: str) -> str:
    return path.rpartition("/")[2][:_KEY_LENGTH]


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def qcol(name: str) -> Column:
    return F.col(quoted(name))


def picked(df: DataFrame, columns: list[str | Column], names: list[str]) -> DataFrame:
    """The frame's `columns` (quoted names or expressions) under new names.

    Wide frames are planned much faster this way than with an alias for every column.
    """
    return df.select(*columns).toDF(*names)


def column_names(header: list[str]) -> list[str]:
    """Data column names of one file: blanks become `_cN`, case-insensitive repeats get `_2`, `_3`..."""
    out, seen = [], {}
    for i, h in enumerate(header):
        name = h if h is not None and h != "" else f"_c{i}"
        k = name.lower()
        if k in seen:
            seen[k] += 1
            name = f"{name}_{seen[k]}"
            while name.lower() in seen:
                seen[k] += 1
                name = f"{name}_{seen[k]}"
        seen[name.lower()] = seen.get(name.lower(), 1)
        out.append(name)
    return out


@dataclass
class Part:
    """Text rows of files sharing one layout.

    df has FILE_KEY, ROW_ID, BLOCK and one string column per name in `columns`.
    """

    df: DataFrame
    columns: list[str]
    keys: list[str] = field(default_factory=list)
    fmt: str = "csv"
    group: str | None = None
    paths: list[str] = field(default_factory=list)
    encoding: str | None = None
    delimiter: str | None = None
    header: list[str] | None = None
    multi_line: bool = True

    def subset(self, spark: SparkSession, keep: set[str]) -> "Part | None":
        """The same layout over only the files whose key is in `keep` (None if none is)."""
        pairs = [(k, p) for k, p in zip(self.keys, self.paths) if k in keep]
        if not pairs:
            return None
        if len(pairs) == len(self.keys):
            return self
        keys, paths = [k for k, _ in pairs], [p for _, p in pairs]
        if self.fmt == "csv":
            df = read_csv_layout(spark, paths, self.encoding, self.delimiter, self.header, self.multi_line)
            df = df.toDF(FILE_KEY, ROW_ID, BLOCK, *self.columns)
        else:
            df = self.df.filter(F.col(FILE_KEY).isin(keys))
        return Part(df, self.columns, keys, self.fmt, self.group, paths, self.encoding, self.delimiter, self.header, self.multi_line)


def read_csv_layout(
    spark: SparkSession,
    paths: list[str],
    encoding: str,
    delimiter: str,
    header: list[str],
    multi_line: bool = True,
) -> DataFrame:
    """One scan of CSV files sharing a layout; columns FILE_KEY, ROW_ID, BLOCK, c0..cN."""
    width = len(header)
    # Pieces of a split file are named after the byte at which they start.
    after_key = F.substring(F.substring_index("_metadata.file_path", "/", -1), _KEY_LENGTH + 2, 30)
    piece_start = F.substring_index(after_key, ".", 1)
    schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(width)])
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("sep", delimiter)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(paths)
    )
    return df.select(
        file_key(F.col("_metadata.file_path")).alias(FILE_KEY),
        F.monotonically_increasing_id().alias(ROW_ID),
        (F.col("_metadata.file_block_start") + F.coalesce(piece_start.try_cast("long"), F.lit(0))).alias(BLOCK),
        *[f"c{i}" for i in range(width)],
    )


def csv_parts(spark: SparkSession, sniffed: DataFrame, multi_line: bool = True) -> list[Part]:
    """One Part per (merge_group, layout) of `sniffed` (merge_group, staged_path, encoding, delimiter, header).

    Only the layouts and their paths reach the driver; each group's scans
    read only that group's files.
    """
    layouts = (
        sniffed.filter(F.col("header").isNotNull())
        .groupBy("merge_group", "encoding", "delimiter", "header")
        .agg(F.collect_list("staged_path").alias("paths"))
        .collect()
    )
    parts = []
    for row in layouts:
        header = list(row["header"])
        names = column_names(header)
        paths = sorted(row["paths"])
        for i in range(0, len(paths), FILES_PER_SCAN):
            chunk = paths[i : i + FILES_PER_SCAN]
            df = read_csv_layout(spark, chunk, row["encoding"], row["delimiter"], header, multi_line)
            df = df.toDF(FILE_KEY, ROW_ID, BLOCK, *names)
            keys = [_key_of(p) for p in chunk]
            parts.append(
                Part(df, names, keys, "csv", row["merge_group"], chunk, row["encoding"], row["delimiter"], header, multi_line)
            )
    return parts


# ---------------------------------------------------------------- workbooks

_XLSX_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_ODS_TABLE = "{urn:oasis:names:tc:opendocument:xmlns:table:1.0}"
_ODS_OFFICE = "{urn:oasis:names:tc:opendocument:xmlns:office:1.0}"
_ODS_TEXT = "{urn:oasis:names:tc:opendocument:xmlns:text:1.0}"


class WorkbookError(Exception):
    pass


def _col_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _xlsx_text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{_XLSX_NS}t") if not _inside_phonetic(el, t))


def _inside_phonetic(root, target) -> bool:
    for ph in root.iter(f"{_XLSX_NS}rPh"):
        if any(t is target for t in ph.iter(f"{_XLSX_NS}t")):
            return True
    return False


def xlsx_rows(fh) -> list[list[str | None]]:
    """Rows of the first sheet (workbook order) of an .xlsx file; missing cells are None."""
    with zipfile.ZipFile(fh) as zf:
        wb = ET.fromstring(zf.read("xl/workbook.xml"))
        sheets = wb.find(f"{_XLSX_NS}sheets")
        if sheets is None or len(sheets) == 0:
            raise WorkbookError("workbook has no sheet")
        rid = sheets[0].get(f"{_REL_NS}id")
        target = None
        try:
            rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
            for rel in rels.iter(f"{_PKG_REL_NS}Relationship"):
                if rel.get("Id") == rid:
                    target = rel.get("Target")
        except KeyError:
            pass
        if target is None:
            target = "worksheets/sheet1.xml"
        sheet_path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_xlsx_text(si) for si in sst.iter(f"{_XLSX_NS}si")]
        rows: list[list[str | None]] = []
        with zf.open(sheet_path) as sf:
            for _, el in ET.iterparse(sf):
                if el.tag != f"{_XLSX_NS}row":
                    continue
                cells: dict[int, str | None] = {}
                pos = 0
                for c in el.iter(f"{_XLSX_NS}c"):
                    ref = c.get("r")
                    idx = _col_index(ref) if ref else pos
                    pos = idx + 1
                    t = c.get("t", "n")
                    v = c.find(f"{_XLSX_NS}v")
                    if t == "inlineStr":
                        is_ = c.find(f"{_XLSX_NS}is")
                        val = _xlsx_text(is_) if is_ is not None else None
                    elif v is None or v.text is None:
                        val = None
                    elif t == "s":
                        val = shared[int(v.text)]
                    elif t == "b":
                        val = "true" if v.text.strip() == "1" else "false"
                    else:
                        val = v.text
                    cells[idx] = val
                width = max(cells) + 1 if cells else 0
                rows.append([cells.get(i) for i in range(width)])
                el.clear()
        return rows


def ods_rows(fh) -> list[list[str | None]]:
    """Rows of the first table of an .ods file, repeats expanded; empty cells are None."""
    with zipfile.ZipFile(fh) as zf:
        with zf.open("content.xml") as cf:
            rows: list[list[str | None]] = []
            depth_table = 0
            for ev, el in ET.iterparse(cf, events=("start", "end")):
                if el.tag == f"{_ODS_TABLE}table":
                    if ev == "start":
                        depth_table += 1
                    else:
                        return _trim_rows(rows)
                if ev != "end" or el.tag != f"{_ODS_TABLE}table-row" or depth_table != 1:
                    continue
                cells: list[str | None] = []
                for c in el:
                    if c.tag not in (f"{_ODS_TABLE}table-cell", f"{_ODS_TABLE}covered-table-cell"):
                        continue
                    rep = int(c.get(f"{_ODS_TABLE}number-columns-repeated", "1"))
                    cells.extend([_ods_value(c)] * rep)
                rep_rows = int(el.get(f"{_ODS_TABLE}number-rows-repeated", "1"))
                while cells and cells[-1] is None:
                    cells.pop()
                rows.extend([list(cells) for _ in range(rep_rows)])
                el.clear()
            raise WorkbookError("no table in content.xml")


def _trim_rows(rows):
    while rows and not rows[-1]:
        rows.pop()
    return rows


def _ods_value(c) -> str | None:
    vt = c.get(f"{_ODS_OFFICE}value-type")
    if vt in ("float", "percentage", "currency"):
        return c.get(f"{_ODS_OFFICE}value")
    if vt == "boolean":
        return c.get(f"{_ODS_OFFICE}boolean-value")
    if vt == "date":
        return c.get(f"{_ODS_OFFICE}date-value")
    if vt == "time":
        return c.get(f"{_ODS_OFFICE}time-value")
    paras = ["".join(p.itertext()) for p in c.iter(f"{_ODS_TEXT}p")]
    if not paras:
        return None
    return "\n".join(paras)


def xls_rows(fh) -> list[list[str | None]]:
    """Legacy .xls through an optional decoder (xlrd); raises when none is installed."""
    try:
        import xlrd
    except ImportError as exc:
        raise WorkbookError("no .xls decoder installed") from exc
    book = xlrd.open_workbook(file_contents=fh.read())
    sh = book.sheet_by_index(0)
    return [[None if v == "" else str(v) for v in sh.row_values(i)] for i in range(sh.nrows)]


WORKBOOK_READERS = {".xlsx": xlsx_rows, ".ods": ods_rows, ".xls": xls_rows}

WORKBOOK_SCHEMA = T.StructType(
    [
        T.StructField("staged_path", T.StringType()),
        T.StructField("row_index", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
        T.StructField("error", T.StringType()),
    ]
)


def _read_workbooks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for p in pdf["staged_path"]:
            ext = posixpath.splitext(p)[1].lower()
            try:
                with staging.open_input(p) as fh:
                    rows = WORKBOOK_READERS[ext](fh)
                if not rows:
                    raise WorkbookError("empty sheet")
                out.extend((p, i, r, None) for i, r in enumerate(rows))
            except Exception as exc:  # an unreadable workbook is an outcome, with no rows
                out.append((p, -1, None, f"{type(exc).__name__}: {exc}"))
        yield pd.DataFrame(out, columns=[f.name for f in WORKBOOK_SCHEMA.fields])


def workbook_cells(spark: SparkSession, books: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows of every workbook in `books` (staged_path): staged_path, row_index, cells, error."""
    parts = partitions or spark.sparkContext.defaultParallelism
    return books.select("staged_path").distinct().repartition(parts).mapInPandas(_read_workbooks, WORKBOOK_SCHEMA)


def grouped_workbook_cells(cells: DataFrame, books: DataFrame) -> DataFrame:
    """Attach each workbook's merge_group (books: staged_path, merge_group)."""
    return cells.join(F.broadcast(books.select("staged_path", "merge_group").distinct()), "staged_path")


def workbook_parts(spark: SparkSession, cells: DataFrame) -> list[Part]:
    """One Part per distinct workbook header (row 0), projecting data rows by header position."""
    good = cells.filter(F.col("error").isNull())
    heads = (
        good.filter(F.col("row_index") == 0)
        .groupBy("merge_group", F.col("cells").alias("header"))
        .agg(F.collect_list("staged_path").alias("paths"))
        .collect()
    )
    parts = []
    for row in heads:
        header = [h if h is not None else "" for h in row["header"]]
        names = column_names(header)
        paths = sorted(row["paths"])
        df = good.filter((F.col("row_index") > 0) & F.col("staged_path").isin(paths)).select(
            file_key(F.col("staged_path")).alias(FILE_KEY),
            F.col("row_index").alias(ROW_ID),
            F.lit(0).cast("long").alias(BLOCK),
            *[F.try_element_at("cells", F.lit(j + 1)).alias(n) for j, n in enumerate(names)],
        )
        keys = [_key_of(p) for p in paths]
        parts.append(Part(df, names, keys, "workbook", row["merge_group"], paths))
    return parts


def with_header(cells: DataFrame) -> DataFrame:
    """Per workbook: staged_path, header, n_rows, n_null_cells (within the header width), error."""
    head = cells.filter(F.col("row_index") == 0).select("staged_path", F.col("cells").alias("header"))
    data = cells.filter(F.col("row_index") > 0)
    stats = (
        data.join(head, "staged_path")
        .withColumn("w", F.size("header"))
        .select(
            "staged_path",
            F.expr("size(filter(sequence(1, greatest(w, 1)), i -> i <= w AND (i > size(cells) OR cells[i - 1] IS NULL)))").alias(
                "nulls"
            ),
        )
        .groupBy("staged_path")
        .agg(F.count("*").alias("n_rows"), F.sum("nulls").cast("long").alias("n_null_cells"))
    )
    errors = cells.filter(F.col("error").isNotNull()).select("staged_path", "error")
    ok = head.join(stats, "staged_path", "left").select(
        "staged_path",
        "header",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_null_cells", F.lit(0)).cast("long").alias("n_null_cells"),
        F.lit(None).cast("string").alias("error"),
    )
    bad = errors.select(
        "staged_path",
        F.lit(None).cast("array<string>").alias("header"),
        F.lit(None).cast("long").alias("n_rows"),
        F.lit(None).cast("long").alias("n_null_cells"),
        "error",
    )
    return ok.unionByName(bad)
