"""Recursive ZIP expansion, one nesting level per step.

Each level first lists the members of its archives (reading only each central
directory), decides every member's outcome, and then extracts the members to
stage in tasks spread over the member rows, so one archive with thousands of
members, or a few huge ones, does not serialise on one task.  ZIP members
become the next level's archives.  Outcomes, first match wins:

* ``ignored``  the member's stem names a data dictionary (never opened);
* ``error``    absolute or ``..`` member paths;
* ``opened``   a ZIP member readable within the depth limit, else ``error``;
* ``staged``   .csv .xlsx .xls .ods members;
* ``ignored``  anything else.

An error never stops the sibling members.  Directory entries give no row.
"""

from __future__ import annotations

import posixpath
import zipfile
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.functions import names as N
from tabulon.session import materialize, persist
from tabulon.sources import staging

DEFAULT_MAX_DEPTH = 20

ARCHIVE_SCHEMA = "source_url string, archive_path string, prefix array<string>, depth int, default_group string"

_MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("source_url", T.StringType()),
        T.StructField("archive_path", T.StringType()),
        T.StructField("prefix", T.ArrayType(T.StringType())),
        T.StructField("depth", T.IntegerType()),
        T.StructField("default_group", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def _stem(name: str) -> str:
    i = name.rfind(".")
    return name[:i] if i > 0 else name


def _ext(name: str) -> str:
    i = name.rfind(".")
    return name[i:].lower() if i > 0 else ""


def _is_dictionary(name: str) -> bool:
    return N.DICTIONARY_WORD in N.fold_text(_stem(name)).lower()


def _unsafe(path: str) -> bool:
    return path.startswith("/") or path.startswith("\\") or ".." in path.replace("\\", "/").split("/")


def _member_name(info: zipfile.ZipInfo) -> str:
    return info.filename


def _list_members(max_depth: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for rec in pdf.itertuples(index=False):
                prefix = list(rec.prefix)
                base = (rec.source_url, rec.archive_path, prefix, int(rec.depth), rec.default_group)
                try:
                    with staging.open_input(rec.archive_path) as fh, zipfile.ZipFile(fh) as zf:
                        infos = zf.infolist()
                except Exception as exc:
                    rows.append(base + (None, None, "unreadable", f"{type(exc).__name__}: {exc}"))
                    continue
                rows.append(base + (None, None, "readable", None))
                for info in infos:
                    if info.is_dir():
                        continue
                    name = _member_name(info)
                    leaf = posixpath.basename(name)
                    if _is_dictionary(leaf):
                        outcome, reason = "ignored", "dictionary"
                    elif _unsafe(name):
                        outcome, reason = "error", "unsafe member path"
                    elif _ext(leaf) == ".zip":
                        if rec.depth + 1 > max_depth:
                            outcome, reason = "error", f"nesting deeper than {max_depth}"
                        else:
                            outcome, reason = "to_open", None
                    elif _ext(leaf) in N.TABULAR_EXTENSIONS:
                        outcome, reason = "to_stage", None
                    else:
                        outcome, reason = "ignored", "unsupported extension"
                    rows.append(base + (name, int(info.file_size), outcome, reason))
            yield pd.DataFrame(rows, columns=[f.name for f in _MEMBER_SCHEMA.fields])

    return run


_EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("archive_path", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("staged_path", T.StringType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("extract_error", T.StringType()),
    ]
)


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for archive, group in pdf.groupby("archive_path", sort=False):
            try:
                fh = staging.open_input(archive)
                zf = zipfile.ZipFile(fh)
            except Exception as exc:
                for m, target in zip(group["member"], group["staged_path"]):
                    rows.append((archive, m, target, None, f"{type(exc).__name__}: {exc}"))
                continue
            with fh, zf:
                for m, target in zip(group["member"], group["staged_path"]):
                    try:

                        def chunks(name=m):
                            with zf.open(name) as src:
                                while True:
                                    b = src.read(staging.READ_BLOCK)
                                    if not b:
                                        break
                                    yield b

                        rows.append((archive, m, target, staging.write_bytes(target, chunks()), None))
                    except Exception as exc:
                        rows.append((archive, m, target, None, f"{type(exc).__name__}: {exc}"))
        yield pd.DataFrame(rows, columns=[f.name for f in _EXTRACT_SCHEMA.fields])


def outer_archives(fetched: DataFrame) -> DataFrame:
    """Level-0 archives from staged fetches (url, staged_path) whose path ends in .zip."""
    name = N.base_name(N.url_path("url"))
    return fetched.filter((F.col("status") == "staged") & (N.extension(name) == ".zip")).select(
        F.col("url").alias("source_url"),
        F.col("staged_path").alias("archive_path"),
        F.array(name).alias("prefix"),
        F.lit(0).alias("depth"),
        N.merge_group_key(name).alias("default_group"),
    )


def expand_archives(
    spark: SparkSession,
    archives: DataFrame,
    staging_dir: str,
    max_depth: int = DEFAULT_MAX_DEPTH,
    partitions: int | None = None,
) -> DataFrame:
    """One outcome row per archive member at every level (and per unreadable outer ZIP).

    Columns: source_url, source_file, lineage, depth, outcome, reason,
    member_path, file_name, relative_path, default_group, staged_path, n_bytes.
    """
    parts = partitions or spark.sparkContext.defaultParallelism
    results = []
    level_archives = archives.select("source_url", "archive_path", "prefix", "depth", "default_group")
    opened_prev = None
    while True:
        listed, _ = persist(level_archives.repartition(parts).mapInPandas(_list_members(max_depth), _MEMBER_SCHEMA))
        status = listed.filter(F.col("member").isNull())
        if opened_prev is not None:
            # The previous level's ZIP members become opened or error once we tried to read them.
            fixed = opened_prev.join(
                status.select(
                    F.col("archive_path").alias("staged_path"),
                    F.col("outcome").alias("open_status"),
                    F.col("reason").alias("open_reason"),
                ),
                "staged_path",
                "left",
            ).select(
                *[c for c in opened_prev.columns if c not in ("outcome", "reason")],
                F.when(F.col("open_status") == "readable", F.lit("opened")).otherwise(F.lit("error")).alias("outcome"),
                F.when(F.col("open_status") == "readable", F.lit(None).cast("string"))
                .otherwise(F.coalesce("open_reason", F.lit("not extracted")))
                .alias("reason"),
            )
            results.append(fixed)
        # An outer archive that cannot be opened is one error row of its own.
        bad_outer = status.filter((F.col("outcome") == "unreadable") & (F.col("depth") == 0)).select(
            "source_url",
            F.array_join("prefix", "::").alias("source_file"),
            F.col("prefix").alias("lineage"),
            "depth",
            F.lit("error").alias("outcome"),
            "reason",
            F.lit(None).cast("string").alias("member_path"),
            F.element_at("prefix", -1).alias("file_name"),
            F.lit(None).cast("string").alias("relative_path"),
            "default_group",
            F.lit(None).cast("string").alias("staged_path"),
            F.lit(None).cast("long").alias("n_bytes"),
        )
        results.append(bad_outer)
        members = listed.filter(F.col("member").isNotNull())
        lineage = F.concat("prefix", F.array("member"))
        # The archive's own path tells apart inner ZIPs of one name.
        key = F.concat_ws("::", "source_url", "archive_path", "member")
        zip_stem = N.stem(F.element_at("prefix", -1))
        folder = F.when(F.col("depth") == 0, zip_stem).otherwise(F.concat(zip_stem, F.lit("_nivel_"), F.col("depth").cast("string")))
        members = members.select(
            "source_url",
            "archive_path",
            "prefix",
            "depth",
            "default_group",
            "member",
            "outcome",
            "reason",
            lineage.alias("lineage"),
            F.array_join(lineage, "::").alias("source_file"),
            N.base_name("member").alias("file_name"),
            F.concat(F.lit("extraidos/"), folder, F.lit("/"), F.col("member")).alias("relative_path"),
            F.when(F.col("outcome").isin("to_stage", "to_open"), staging.staged_path(staging_dir, key, N.base_name("member"))).alias(
                "staged_path"
            ),
        )
        todo = members.filter(F.col("staged_path").isNotNull())
        extracted, _ = persist(
            todo.select("archive_path", "member", "staged_path").repartition(parts, "archive_path", "member").mapInPandas(_extract, _EXTRACT_SCHEMA)
        )
        done = members.join(extracted, ["archive_path", "member", "staged_path"], "left")
        ok = F.col("n_bytes").isNotNull()
        final = done.select(
            "source_url",
            "source_file",
            "lineage",
            "depth",
            F.when((F.col("outcome") == "to_stage") & ok, F.lit("staged"))
            .when(F.col("outcome") == "to_stage", F.lit("error"))
            .when((F.col("outcome") == "to_open") & ok, F.lit("to_open"))
            .when(F.col("outcome") == "to_open", F.lit("error"))
            .otherwise(F.col("outcome"))
            .alias("outcome"),
            F.when(F.col("outcome").isin("to_stage", "to_open") & ~ok, F.col("extract_error")).otherwise(F.col("reason")).alias("reason"),
            F.col("member").alias("member_path"),
            "file_name",
            "relative_path",
            "default_group",
            F.when(ok, F.col("staged_path")).alias("staged_path"),
            F.when(ok, F.col("n_bytes")).alias("n_bytes"),
            "prefix",
        )
        final, _ = persist(final)
        nested, n_nested = persist(final.filter(F.col("outcome") == "to_open"))
        results.append(final.filter(F.col("outcome") != "to_open").drop("prefix"))
        if n_nested == 0:
            break
        opened_prev = nested.drop("prefix")
        level_archives = nested.select(
            "source_url",
            F.col("staged_path").alias("archive_path"),
            F.concat("prefix", F.array("file_name")).alias("prefix"),
            (F.col("depth") + 1).alias("depth"),
            "default_group",
        )
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def archive_inventory(members: DataFrame) -> DataFrame:
    """Per served ZIP: members by outcome and the deepest nesting level."""
    o = F.col("outcome")
    return members.groupBy("source_url").agg(
        F.count("*").alias("n_members"),
        F.sum((o == "staged").cast("long")).alias("n_staged"),
        F.sum((o == "opened").cast("long")).alias("n_opened"),
        F.sum((o == "ignored").cast("long")).alias("n_ignored"),
        F.sum((o == "error").cast("long")).alias("n_errors"),
        F.max("depth").cast("int").alias("max_depth"),
    )
