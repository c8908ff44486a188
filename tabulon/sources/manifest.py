"""The manifest: one text row per staged tabular file.

It is written to shared storage before any merge uses it, so a merge can be
rerun alone and nothing upstream (fetch, unpack) is recomputed from lineage.
Saved manifests are read back with the English or the Portuguese header,
with or without a byte-order mark.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.sources import staging

COLUMNS = [
    "staged_path",
    "relative_path",
    "file_name",
    "source_url",
    "source_file",
    "default_group",
    "origin_kind",
]
# The same columns under the Portuguese header, in the same order.
PORTUGUESE = [
    "caminho_local",
    "caminho_relativo",
    "nome_arquivo",
    "origem_url",
    "arquivo_origem",
    "grupo_mescla_padrao",
    "origem_tipo",
]
SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in COLUMNS])

ARCHIVE_MEMBER = "archive_member"
LISTED = "listed"
DIRECT = "direct"
CONVERTED = "converted"


class ManifestError(Exception):
    """A manifest that is missing or has no rows."""


def save_manifest(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write the manifest as UTF-8 CSV files (each with a header) in the folder `path`."""
    df.select(*COLUMNS).write.mode(mode).option("header", True).option("escape", '"').option(
        "ignoreLeadingWhiteSpace", False
    ).option("ignoreTrailingWhiteSpace", False).csv(path)
    return path


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Load a saved manifest (folder or file); raises ManifestError if missing or empty."""
    if not staging.exists(path) and not _is_dir(path):
        raise ManifestError(f"manifest not found: {path}")
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    names = [c.lstrip("﻿").strip() for c in raw.columns]
    mapping = dict(zip(PORTUGUESE, COLUMNS))
    names = [mapping.get(n, n) for n in names]
    missing = [c for c in COLUMNS if c not in names]
    if missing:
        raise ManifestError(f"manifest lacks columns {missing}: {path}")
    df = raw.toDF(*names).select(*COLUMNS)
    if df.isEmpty():
        raise ManifestError(f"manifest has no rows: {path}")
    return df


def _is_dir(path: str) -> bool:
    import pyarrow.fs as pafs

    fs, p = staging._fs(path)
    return fs.get_file_info(p).type == pafs.FileType.Directory


def _presence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = pdf.copy()
        out["present"] = [bool(p) and staging.exists(p) for p in pdf["staged_path"]]
        yield out


def with_presence(manifest: DataFrame) -> DataFrame:
    """Add `present`: whether a file exists at staged_path, checked on executors."""
    schema = T.StructType(list(manifest.schema.fields) + [T.StructField("present", T.BooleanType())])
    # One partition may hold all rows, but each stands for a file to look up.
    manifest = manifest.repartition(manifest.sparkSession.sparkContext.defaultParallelism, "staged_path")
    return manifest.mapInPandas(_presence, schema)
