"""Jobs over staged files: fetch, unpack, manifests, readers and layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions import names as N
from tabulon.operators import archives as AR
from tabulon.operators.convert import convert_to_csv as convert_books
from tabulon.operators.estimate import estimate_rows
from tabulon.plans import ingest as IG
from tabulon.plans.jobs_sources import _ws
from tabulon.plans.workspace import served_views
from tabulon.sources import manifest as M


def fetch_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging outcome of every file the catalog leads to (dictionary names excluded)."""
    ws = _ws(spark, tables_dir)
    src = ws.catalog.select(F.lit("catalog").alias("run_key"), "url", "kind").distinct()
    kept, _ = IG.source_files(src, ws.staged.walked_files)
    wanted = kept.groupBy("url").agg(F.min("relative_path").alias("relative_path"))
    return wanted.join(ws.staged.fetched.drop("relative_path"), "url").select(
        "url", "relative_path", "status", "fetch_id", "n_bytes"
    )


def expand_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outcome per member of every served ZIP (all levels), depth limit 20."""
    return _ws(spark, tables_dir).staged.members.select("source_url", "source_file", "depth", "outcome")


def archive_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lineage, joined source name and inherited group of every staged archive member."""
    m = _ws(spark, tables_dir).staged.members
    return m.filter(F.col("outcome") == "staged").select("source_url", "source_file", "lineage", "default_group")


def archive_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members by outcome and deepest nesting level of every served ZIP."""
    return AR.archive_inventory(_ws(spark, tables_dir).staged.members)


def exclude_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each logged URL and each archive member is a data dictionary by its name."""
    ws = _ws(spark, tables_dir)
    urls = ws.tables.remote_files.select(F.col("file_url").alias("source_file")).distinct()
    urls = urls.select("source_file", N.base_name(N.url_path("source_file")).alias("name"))
    mem = ws.staged.members.filter(F.col("member_path").isNotNull()).select("source_file", F.col("file_name").alias("name"))
    both = urls.unionByName(mem).dropDuplicates(["source_file"])
    return both.select("source_file", "name", N.is_dictionary_name("name").alias("excluded"))


def _names_seen(ws) -> DataFrame:
    urls = ws.tables.remote_files.select(N.base_name(N.url_path("file_url")).alias("file_name"))
    mem = ws.staged.members.filter(F.col("member_path").isNotNull()).select("file_name")
    return urls.unionByName(mem).distinct()


def merge_group_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge group derived from every logged file name and archive member name."""
    ws = _ws(spark, tables_dir)
    return _names_seen(ws).select("file_name", N.merge_group_key("file_name").alias("merge_group"))


def group_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output label and file name of every merge group (from names and inherited groups)."""
    ws = _ws(spark, tables_dir)
    groups = (
        _names_seen(ws)
        .select(N.merge_group_key("file_name").alias("merge_group"))
        .unionByName(ws.staged.members.select(F.col("default_group").alias("merge_group")))
        .filter(F.col("merge_group").isNotNull())
        .distinct()
    )
    return groups.select("merge_group", N.group_label("merge_group").alias("label"), N.output_name("merge_group").alias("output_name"))


def build_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved manifest of the catalog's data sources, as read back."""
    return _ws(spark, tables_dir).catalog_manifest


def ingest_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest rows of ingesting each catalog data source (one run per source URL)."""
    ws = _ws(spark, tables_dir)
    src = ws.catalog.filter(F.coalesce("role", F.lit("dados")) == "dados").select(
        F.col("url").alias("run_key"), "url", "kind"
    ).distinct()
    man = IG.run_manifest(ws.staged, src)
    return man.drop("run_key").dropDuplicates(["source_url", "source_file", "relative_path"])


def convert_to_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every served .xlsx or .ods rewritten as a comma-separated UTF-8 CSV of the same stem."""
    ws = _ws(spark, tables_dir)
    f = ws.staged.fetched.filter(F.col("status") == "staged")
    name = N.base_name(N.url_path("url"))
    books = f.filter(N.extension(name).isin(".xlsx", ".ods")).select("url", "staged_path")
    done = convert_books(spark, books, ws.staging).filter(F.col("error").isNull())
    return done.select(
        F.col("url").alias("file_url"),
        name.alias("source_file"),
        F.concat(N.stem(name), F.lit(".csv")).alias("csv_name"),
        "n_rows",
        "header",
    )


# ---------------------------------------------------------------- readers


def _served_files(spark, tables_dir) -> DataFrame:
    _, merge = served_views(_ws(spark, tables_dir))
    return merge.files


def sniff_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoding, byte-order mark, delimiter and header of every staged CSV."""
    f = _served_files(spark, tables_dir).filter(F.col("format") == "csv")
    return f.select("source_file", "staged_from", "encoding", "has_bom", "delimiter", "header")


def _read_csv(spark, tables_dir, encoding: str) -> DataFrame:
    f = _served_files(spark, tables_dir).filter(
        (F.col("format") == "csv") & (F.col("encoding") == encoding) & (F.col("status") == "read")
    )
    return f.select("staged_from", "source_file", "n_rows", "n_columns", "n_null_cells")


def read_csv_utf8(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns and null cells of every UTF-8 staged CSV."""
    return _read_csv(spark, tables_dir, "UTF-8")


def read_csv_latin1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns and null cells of every ISO-8859-1 staged CSV."""
    return _read_csv(spark, tables_dir, "ISO-8859-1")


def read_tabular(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reader chosen by extension for every staged file, and whether it read."""
    f = _served_files(spark, tables_dir)
    return f.select(
        "staged_from",
        "source_file",
        F.coalesce("format", F.substring(N.extension("file_name"), 2, 20)).alias("format"),
        "status",
        F.when(F.col("status") == "read", F.col("n_rows")).alias("n_rows"),
    )


def _workbooks(spark, tables_dir, fmt: str) -> DataFrame:
    f = _served_files(spark, tables_dir).filter((F.col("format") == fmt) & (F.col("status") == "read"))
    return f.select("staged_from", "source_file", "n_rows", "header", "n_null_cells")


def read_xlsx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, header and missing cells of the first sheet of every .xlsx workbook."""
    return _workbooks(spark, tables_dir, "xlsx")


def read_ods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, header and empty cells of the first table of every .ods workbook."""
    return _workbooks(spark, tables_dir, "ods")


def read_xls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every legacy .xls workbook that could not be decoded, with the reason."""
    f = _served_files(spark, tables_dir).filter((F.col("format") == "xls") & (F.col("status") == "error"))
    return f.select("staged_from", "source_file", "status", "reason")


def layout_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged files grouped by layout (format, encoding, delimiter, ordered header) within each group."""
    f = _served_files(spark, tables_dir).filter(F.col("header").isNotNull())
    is_csv = F.col("format") == "csv"
    return (
        f.select(
            "merge_group",
            "format",
            F.when(is_csv, F.col("encoding")).alias("encoding"),
            F.when(is_csv, F.col("delimiter")).alias("delimiter"),
            "header",
            "source_file",
        )
        .groupBy("merge_group", "format", "encoding", "delimiter", "header")
        .agg(F.count("*").alias("n_files"), F.array_sort(F.collect_list("source_file")).alias("files"))
    )


def approx_rows_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row estimate per merge group from the head of each staged CSV, before any full read."""
    ws = _ws(spark, tables_dir)
    man = ws.catalog_manifest.filter(~N.is_dictionary_name("file_name") & (N.extension("file_name") == ".csv"))
    files = man.select("staged_path", N.merge_group_key("file_name", "default_group").alias("merge_group")).distinct()
    est = estimate_rows(files)
    return est.groupBy("merge_group").agg(F.count("*").alias("n_files"), F.sum("estimated_rows").cast("long").alias("estimated_rows"))


def missing_files_of(manifest: DataFrame) -> DataFrame:
    """Each manifest entry with `present`: whether its staged file still exists."""
    return M.with_presence(manifest).select("staged_path", "source_file", "present")
