"""Row-count estimates from a bounded head of each staged CSV file.

The head gives the average size of a record; the file size then gives the
estimate.  A head that covers the whole file is counted exactly (non-blank
lines after the header).  Used to plan partitions before a full read.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tabulon.sources import staging

HEAD_BYTES = 1 << 20


def estimate_records(sample: bytes, file_size: int) -> int:
    if not sample or file_size <= 0:
        return 0
    lines = sample.split(b"\n")
    whole = len(sample) >= file_size
    if not whole:
        lines = lines[:-1]
    header_len = len(lines[0]) + 1 if lines else 0
    body = [ln for ln in lines[1:] if ln.strip(b"\r")]
    if whole:
        return len(body)
    if not body:
        return 0
    body_bytes = sum(len(ln) + 1 for ln in lines[1:])
    return int(round((file_size - header_len) * len(body) / max(body_bytes, 1)))


def _estimate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        est = []
        for p in pdf["staged_path"]:
            try:
                n = staging.size_of(p) or 0
                est.append(estimate_records(staging.read_head(p, HEAD_BYTES), n))
            except Exception:  # an unreadable file contributes no rows
                est.append(0)
        out = pdf.copy()
        out["estimated_rows"] = est
        yield out


def estimate_rows(files: DataFrame) -> DataFrame:
    """Add `estimated_rows` to rows carrying a `staged_path`."""
    schema = T.StructType(list(files.schema.fields) + [T.StructField("estimated_rows", T.LongType())])
    return files.mapInPandas(_estimate, schema)
