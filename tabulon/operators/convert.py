"""Rewriting spreadsheets fetched from direct URLs as comma-separated UTF-8 CSV.

Each workbook is decoded and re-encoded inside one task (a workbook is a
single compressed document); the CSV is written next to the other staged
files under a deterministic name, and the workbook name stays the provenance.
"""

from __future__ import annotations

import csv
import io
import posixpath
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.sources import readers as R
from tabulon.sources import staging

_SCHEMA = T.StructType(
    [
        T.StructField("staged_path", T.StringType()),
        T.StructField("csv_path", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("error", T.StringType()),
    ]
)


def rows_to_csv(rows: list[list[str | None]]) -> bytes:
    """Comma-separated UTF-8 with minimal quoting, quotes doubled, `\\n` line ends."""
    buf = io.StringIO()
    w = csv.writer(buf, delimiter=",", quotechar='"', doublequote=True, lineterminator="\n", quoting=csv.QUOTE_MINIMAL)
    width = len(rows[0])
    for i, r in enumerate(rows):
        cells = list(r[:width]) + [None] * max(0, width - len(r)) if i > 0 else list(r)
        w.writerow(["" if c is None else c for c in cells])
    return buf.getvalue().encode("utf-8")


def _convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for src, target in zip(pdf["staged_path"], pdf["csv_path"]):
            ext = posixpath.splitext(src)[1].lower()
            try:
                with staging.open_input(src) as fh:
                    rows = R.WORKBOOK_READERS[ext](fh)
                if not rows:
                    raise R.WorkbookError("empty sheet")
                rows[0] = ["" if h is None else h for h in rows[0]]
                staging.write_bytes(target, rows_to_csv(rows))
                out.append((src, target, len(rows) - 1, rows[0], None))
            except Exception as exc:  # an unreadable workbook is an error outcome
                out.append((src, None, None, None, f"{type(exc).__name__}: {exc}"))
        yield pd.DataFrame(out, columns=[f.name for f in _SCHEMA.fields])


def convert_to_csv(spark: SparkSession, books: DataFrame, staging_dir: str) -> DataFrame:
    """books: url, staged_path of workbooks -> url, staged_path, csv_path, n_rows, header, error."""
    from tabulon.sources.staging import staged_path

    plan = books.select(
        "url", "staged_path", staged_path(staging_dir, F.concat(F.col("url"), F.lit("::csv")), F.lit("x.csv")).alias("csv_path")
    )
    done = plan.select("staged_path", "csv_path").repartition(spark.sparkContext.defaultParallelism).mapInPandas(_convert, _SCHEMA)
    return plan.select("url", "staged_path").join(done, "staged_path")
