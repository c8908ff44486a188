"""Encoding, byte-order mark, delimiter and header of staged CSV files.

Only a bounded head of each file is read, in executors.  The encoding is
UTF-8 when the sample decodes as UTF-8 (a character cut by the sample's end
does not count against it), else ISO-8859-1, which accepts any byte.  The
delimiter is the candidate, among comma, semicolon, tab and pipe, that splits
the header into two or more fields and under which most complete sample lines
have the header's field count; ties go to the earlier candidate and with no
candidate the semicolon is used.
"""

from __future__ import annotations

import codecs
import csv
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tabulon.sources import staging

SAMPLE_BYTES = 100_000
# Candidate delimiters, in tie-breaking order.
DELIMITERS = [",", ";", "\t", "|"]
FALLBACK_DELIMITER = ";"
UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"
BOM = b"\xef\xbb\xbf"

SNIFF_FIELDS = [
    T.StructField("encoding", T.StringType()),
    T.StructField("has_bom", T.BooleanType()),
    T.StructField("delimiter", T.StringType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("file_size", T.LongType()),
    T.StructField("sniff_error", T.StringType()),
]


def _fields(line: str, delimiter: str) -> list[str]:
    rows = list(csv.reader([line], delimiter=delimiter, quotechar='"', doublequote=True, strict=False))
    return rows[0] if rows else [""]


def sniff_bytes(sample: bytes, whole: bool, delimiter: str | None = None) -> tuple[str, bool, str, list[str] | None]:
    """(encoding, has_bom, delimiter, header) of a file head; `whole` if it is the entire file.

    A given `delimiter` skips delimiter detection (for files of a known dialect).
    """
    has_bom = sample.startswith(BOM)
    if not sample:
        return UTF8, False, FALLBACK_DELIMITER, None
    try:
        text = codecs.getincrementaldecoder("utf-8")().decode(sample, final=whole)
        encoding = UTF8
    except UnicodeDecodeError:
        text = sample.decode("latin-1")
        encoding = LATIN1
    if has_bom and encoding == UTF8:
        text = text[1:]
    lines = text.split("\n")
    if not whole:
        lines = lines[:-1] if len(lines) > 1 else lines
    lines = [ln[:-1] if ln.endswith("\r") else ln for ln in lines]
    first = lines[0] if lines else ""
    if delimiter is not None:
        return encoding, has_bom, delimiter, _fields(first, delimiter)
    best, best_score = None, -1
    for d in DELIMITERS:
        head = _fields(first, d)
        if len(head) < 2:
            continue
        score = sum(1 for ln in lines if len(_fields(ln, d)) == len(head))
        if score > best_score:
            best, best_score = d, score
    delimiter = best or FALLBACK_DELIMITER
    return encoding, has_bom, delimiter, _fields(first, delimiter)


def _sniff_batches(path_col: str, sample_bytes: int, delimiter: str | None = None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            enc, bom, delim, head, size, err = [], [], [], [], [], []
            for p in pdf[path_col]:
                try:
                    n = staging.size_of(p)
                    if n is None:
                        raise FileNotFoundError(p)
                    sample = staging.read_head(p, sample_bytes)
                    e, b, d, h = sniff_bytes(sample, whole=len(sample) >= n, delimiter=delimiter)
                    enc.append(e), bom.append(b), delim.append(d), head.append(h), size.append(n), err.append(None)
                except Exception as exc:
                    enc.append(None), bom.append(None), delim.append(None), head.append(None), size.append(None)
                    err.append(f"{type(exc).__name__}: {exc}")
            out = pdf.copy()
            out["encoding"], out["has_bom"], out["delimiter"] = enc, bom, delim
            out["header"], out["file_size"], out["sniff_error"] = head, size, err
            yield out

    return run


def sniff_files(
    files: DataFrame, path_col: str = "staged_path", sample_bytes: int = SAMPLE_BYTES, delimiter: str | None = None
) -> DataFrame:
    """Add encoding, has_bom, delimiter, header, file_size and sniff_error to each file row."""
    schema = T.StructType(list(files.schema.fields) + SNIFF_FIELDS)
    # File rows are small and may lie in one partition, but each stands for a file to open.
    files = files.repartition(files.sparkSession.sparkContext.defaultParallelism, path_col)
    return files.mapInPandas(_sniff_batches(path_col, sample_bytes, delimiter), schema)
