"""Splitting large CSV files between records, so that many tasks can read one file.

A line break inside quotes does not end a record, and whether a byte lies inside
quotes depends on all quotes before it.  Byte ranges are scanned side by side: each
counts its quotes and finds its first line break after an even and after an odd
number of them.  A running sum per file then tells which of the two ends a record.
Each piece is staged as a file of its own that starts with the header.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.session import materialize
from tabulon.sources import staging

#: Size of a piece; files of up to two pieces stay whole.
PIECE_BYTES = 128 * 2**20
_SCAN = "staged_path string, start long, stop long, quotes long, after_even long, after_odd long, irregular boolean"
_PIECES = "staged_path string, start long, piece_path string"


def scan_range(data: bytes, delimiter: str, first: bool) -> tuple[int, int | None, int | None, bool]:
    """(quotes, first byte after a line break that follows an even number of quotes, an odd number, irregular).

    In a file's first range the line break must also follow some other byte, so that
    it ends the header.  A quote in the middle of a cell, which is neither doubled nor
    next to a delimiter or line break, makes the range irregular.
    """
    found = np.frombuffer(data, np.uint8)
    quotes = np.cumsum(found == ord('"'))
    breaks = np.flatnonzero(found == ord("\n"))
    if first:
        breaks = breaks[breaks >= len(data) - len(data.lstrip(b"\r\n"))]
    odd = quotes[breaks] % 2 == 1
    starts = [int(at[0]) + 1 if len(at) else None for at in (breaks[~odd], breaks[odd])]
    edge = re.escape(delimiter.encode()) + rb'\r\n"'
    return int(quotes[-1]) if len(data) else 0, *starts, re.search(rb'[^%b]"[^%b]' % (edge, edge), data) is not None


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for row in (r for batch in batches for r in batch.itertuples()):
        with staging.open_input(row.staged_path) as file:
            quotes, even, odd, irregular = scan_range(file.read_at(row.stop - row.start, row.start), row.delimiter, row.start == 0)
        offsets = [None if x is None else row.start + x for x in (even, odd)]
        yield pd.DataFrame([(row.staged_path, row.start, row.stop, quotes, *offsets, irregular)], columns=[c.split()[0] for c in _SCAN.split(", ")]).astype({"after_even": "Int64", "after_odd": "Int64"})


def _write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for row in (r for batch in batches for r in batch.itertuples()):
        stem, _, extension = row.staged_path.rpartition(".")
        target = f"{stem}-{row.start}.{extension}"
        with staging.open_input(row.staged_path) as file:

            def content():
                if row.start:
                    yield file.read_at(row.header_end, 0)
                for at in range(row.start, row.stop, staging.READ_BLOCK):
                    yield file.read_at(min(staging.READ_BLOCK, row.stop - at), at)

            staging.write_bytes(target, content())
        yield pd.DataFrame([(row.staged_path, row.start, target)], columns=["staged_path", "start", "piece_path"])


def split_large(spark: SparkSession, files: DataFrame, piece_bytes: int | None = None) -> DataFrame:
    """Replace large files (staged_path, delimiter, file_size, ...) by their pieces.

    A piece is named after its file and the byte at which it starts, so readers keep
    the file's key and the order of its rows.  A file whose quotes are odd in number
    or irregular stays whole.
    """
    size = piece_bytes or PIECE_BYTES
    large = files.filter(F.col("file_size") > 2 * size).select("staged_path", "delimiter", "file_size")
    if large.isEmpty():
        return files
    ranges = large.select("staged_path", "delimiter", "file_size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("file_size") - 1, F.lit(size).cast("long"))).alias("start"))
    ranges = ranges.withColumn("stop", F.least(F.col("start") + size, "file_size")).repartition("staged_path", "start")
    scanned = materialize(spark, ranges.mapInPandas(_scan, _SCAN), "csv-ranges")
    whole, order = Window.partitionBy("staged_path"), Window.partitionBy("staged_path").orderBy("start")
    inside = F.coalesce(F.sum("quotes").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2 == 1
    known = scanned.withColumns({
        "regular": (F.sum("quotes").over(whole) % 2 == 0) & ~F.max("irregular").over(whole),
        "header_end": F.first("after_even").over(order),
        "size": F.max("stop").over(whole),
        "record": F.when(F.col("start") == 0, 0).when(inside, F.col("after_odd")).otherwise(F.col("after_even")),
    })
    # A range without a record's start belongs to the piece before it.
    cuts = known.filter("regular AND record < size AND (record = 0 OR record > header_end)")
    by_record = Window.partitionBy("staged_path").orderBy("record")
    cuts = cuts.select("staged_path", "header_end", F.col("record").alias("start"), F.coalesce(F.lead("record").over(by_record), "size").alias("stop"))
    pieces = materialize(spark, cuts.repartition("staged_path", "start").mapInPandas(_write, _PIECES), "csv-pieces")
    return files.join(pieces.select("staged_path", "piece_path"), "staged_path", "left").withColumn("staged_path", F.coalesce("piece_path", "staged_path")).drop("piece_path")
