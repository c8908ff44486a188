"""Writing merged groups as versioned outputs.

An output is a folder `<out>/<label>/` with one subfolder per write and a small
file `current.json` that names the subfolders in use.  A write goes to a new
subfolder first and switches `current.json` last, so readers see the old output
or the new one, never a part of one.  `overwrite` makes the new subfolder the only
one in use, `append` adds it to those before, with its columns in the output's
order and new ones at the end.  Subfolders that are no longer in use stay on disk:
a reader may still be busy with them.  An output has one writer at a time.

CSV output is UTF-8 with commas, one header line per part file, quotes doubled,
white space kept, null as an empty field and the empty string as `""`.
"""

from __future__ import annotations

import functools
import json
import operator
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tabulon.operators import inference as I
from tabulon.sources import readers as R
from tabulon.sources import staging

CSV = "csv"
PARQUET = "parquet"
OVERWRITE = "overwrite"
APPEND = "append"
POINTER = "current.json"
#: Stands for an empty field when CSV is read, so that `""` stays an empty string.
_EMPTY_FIELD = "\u0000"


def csv_writer(df: DataFrame, mode: str):
    return (
        df.write.mode(mode)
        .option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("lineSep", "\n")
    )


def current(path: str) -> dict | None:
    """What an output consists of: format, columns and its writes (name, folder, rows of each group)."""
    pointer = f"{path.rstrip('/')}/{POINTER}"
    if not staging.exists(pointer):
        return None
    with staging.open_input(pointer) as file:
        return json.loads(file.read())


def _folder(path: str, write: dict) -> str:
    """Where the rows of one write are: below the output, or in another output that shares them."""
    folder = write["folder"]
    return folder if folder.startswith("/") or "://" in folder else f"{path.rstrip('/')}/{folder}"


def _share(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, target in zip(pdf["path"], pdf["shared_as"]):
            found = current(path)
            _switch(target, found["format"], found["columns"], [w | {"folder": _folder(path, w)} for w in found["writes"]])
        yield pdf


def share_outputs(outputs: DataFrame) -> DataFrame:
    """Make each output (path) an output of its own in another place (shared_as), without copying its rows.

    Written rows never change, so either output can be replaced or appended to without
    touching the other.  The outputs exist once the returned rows have been computed.
    """
    return outputs.select("path", "shared_as").mapInPandas(_share, "path string, shared_as string")


def _aligned(df: DataFrame, columns: list[str]) -> DataFrame:
    """The frame's columns in the order of `columns` (ignoring case), missing ones null, others at the end."""
    own = {c.lower(): c for c in df.columns}
    known = {c.lower() for c in columns}
    first, others = [R.quoted(own[c.lower()]) if c.lower() in own else F.lit(None).cast("string") for c in columns], [c for c in df.columns if c.lower() not in known]
    return R.picked(df, [*first, *map(R.quoted, others)], [*columns, *others])


def write_table(df: DataFrame | dict[str, DataFrame], path: str, fmt: str = CSV, mode: str = OVERWRITE, name: str | None = None) -> dict[str, int]:
    """Write one output and return the rows of each group, counted while writing.

    `df` may be several groups that share the output.  A write that has a `name`
    happens once: if the output already consists of or holds that write, nothing is
    done.  Appending to an output of another format is an error.
    """
    path, tables = path.rstrip("/"), df if isinstance(df, dict) else {"": df}
    before = current(path)
    if name and before and any(w["name"] == name for w in before["writes"]):
        return next(w["rows"] for w in before["writes"] if w["name"] == name)
    kept = before if mode == APPEND and before else {"format": fmt, "columns": [], "writes": []}
    if kept["format"] != fmt:
        raise ValueError(f"{path} holds {kept['format']}, so {fmt} cannot be appended")
    seen = {g: Observation() for g in tables}
    counted = [t.observe(seen[g], F.count(F.lit(1)).alias("rows")) for g, t in tables.items()]
    whole = _aligned(stack_widened(counted), kept["columns"])
    folder = f"write-{uuid.uuid4().hex}"
    if fmt == PARQUET:
        whole.write.parquet(f"{path}/{folder}")
    else:
        csv_writer(whole, "errorifexists").csv(f"{path}/{folder}")
    rows = {g: int(o.get["rows"]) for g, o in seen.items()}
    _switch(path, fmt, whole.columns, [*kept["writes"], {"name": name or folder, "folder": folder, "rows": rows}])
    return rows


def _switch(path: str, fmt: str, columns: list[str], writes: list[dict]) -> None:
    pointer = {"format": fmt, "columns": columns, "writes": writes}
    staging.write_bytes(f"{path}/{POINTER}", json.dumps(pointer, ensure_ascii=False, indent=1).encode())


def replace_sources(df: DataFrame | None, source_col: str, path: str, rows: dict[str, int]) -> int:
    """Put new rows of some sources in the place of their old ones; return the rows of the whole output.

    `rows` names every source that is replaced and counts its new rows in `df` (text
    columns and `source_col`).  What the CSV output holds of other sources is neither
    read nor written.  A source without rows leaves the output.
    """
    path, before = path.rstrip("/"), current(path) or {"columns": [], "writes": []}
    columns, writes = before["columns"], [w for w in before["writes"] if w["name"] not in rows]
    if df is not None and any(rows.values()):
        folder, key = f"write-{uuid.uuid4().hex}", "_source_key"
        whole = _aligned(df.drop(source_col), columns)
        columns = whole.columns
        keyed = _aligned(df.withColumn(key, F.sha1(F.encode(source_col, "UTF-8"))).drop(source_col), columns)
        csv_writer(keyed, "errorifexists").partitionBy(key).csv(f"{path}/{folder}")
        writes += [{"name": s, "folder": f"{folder}/{key}={staging.key_hash(s)}", "rows": {"": n}} for s, n in rows.items() if n]
    _switch(path, CSV, columns, writes)
    return sum(n for w in writes for n in w["rows"].values())


def stack_widened(frames: Sequence[DataFrame]) -> DataFrame:
    """Union frames by column name (ignoring case), widening conflicting types."""
    order, types, names = [], {}, {}
    for f in frames:
        for fld in f.schema.fields:
            k = fld.name.lower()
            if k not in types:
                order.append(k)
                names[k] = fld.name
                types[k] = []
            types[k].append(fld.dataType.simpleString())
    final = {k: ts[0] if len(set(ts)) == 1 and ts[0] != "void" else I.supertype([t if t != "void" else I.NULL for t in ts]) for k, ts in types.items()}
    final = {k: (I.STRING if t == I.NULL else t) for k, t in final.items()}
    out = None
    for f in frames:
        own = {fld.name.lower(): fld for fld in f.schema.fields}
        same = {k for k, fld in own.items() if fld.dataType.simpleString() == final[k]}
        sel = [R.quoted(own[k].name) if k in same else (R.qcol(own[k].name) if k in own else F.lit(None)).cast(final[k]) for k in order]
        df = R.picked(f, sel, [names[k] for k in order])
        out = df if out is None else out.unionByName(df)
    return out


def write_groups(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    labels: dict[str, str],
    out_dir: str,
    fmt: str = CSV,
    mode: str = OVERWRITE,
    names: dict[str, str] | None = None,
) -> DataFrame:
    """Write every group under `out_dir/<label>/`; groups sharing a label share the output.

    Other outputs in `out_dir` stay as they are.  `names` gives each label's write a
    name (see `write_table`).  Returns merge_group, label, path, n_rows (rows written
    for the group).
    """
    by_label: dict[str, dict[str, DataFrame]] = {}
    for g in sorted(tables):
        by_label.setdefault(labels[g], {})[g] = tables[g]
    paths = {label: f"{out_dir.rstrip('/')}/{label}" for label in by_label}
    # One Spark job per label; independent labels are submitted side by side.
    with ThreadPoolExecutor(max_workers=8) as pool:
        jobs = {label: pool.submit(write_table, own, paths[label], fmt, mode, (names or {}).get(label)) for label, own in by_label.items()}
        rows = [(g, label, paths[label], n) for label, job in jobs.items() for g, n in job.result().items()]
    return spark.createDataFrame(rows, "merge_group string, label string, path string, n_rows long")


def _csv_rows(spark: SparkSession, path: str, found: dict, header: bool) -> DataFrame:
    # Later writes only add columns at the end, so one scan reads them all.
    schema = ", ".join("`" + c.replace("`", "``") + "` string" for c in found["columns"])
    if not found["writes"]:
        return spark.createDataFrame([], schema)
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", _EMPTY_FIELD)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv([_folder(path, w) for w in found["writes"]])
    )


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read an output back: Parquet with its types, CSV as text."""
    found = current(path)
    if found is None:
        raise FileNotFoundError(f"no output in {path}")
    if found["format"] == PARQUET:
        return stack_widened([spark.read.parquet(_folder(path, w)) for w in found["writes"]])
    return _csv_rows(spark, path, found, header=True)


def header_lines(spark: SparkSession, path: str) -> DataFrame:
    """The most lines (n_header_lines) in one file of a CSV output that hold the column names."""
    found = current(path)
    rows = _csv_rows(spark, path, found, header=False)
    named = functools.reduce(operator.and_, [R.qcol(c).eqNullSafe(c) | R.qcol(c).isNull() for c in found["columns"]]) & R.qcol(found["columns"][0]).isNotNull()
    return rows.filter(named).groupBy("_metadata.file_path").count().agg(F.coalesce(F.max("count"), F.lit(0)).cast("int").alias("n_header_lines"))


def list_parts(path: str, suffix: str = ".csv") -> list[str]:
    """Part files of one folder (hidden and marker files skipped)."""
    import pyarrow.fs as pafs

    fs, p = staging._fs(path)
    infos = fs.get_file_info(pafs.FileSelector(p, recursive=False))
    scheme = path.split("://", 1)[0] + "://" if "://" in path else ""
    return sorted(
        scheme + i.path if scheme and "://" not in i.path else i.path
        for i in infos
        if i.type == pafs.FileType.File and i.base_name.endswith(suffix) and not i.base_name.startswith(("_", "."))
    )
