"""Exact deduplication that shuffles only the rows whose text may repeat.

The first pass hashes every text into two bit arrays, "seen" and "seen again",
which partitions fill alone and a small aggregation merges.  The second pass
tests each row: a hash that was never seen again belongs to a unique text, and
its row passes straight through.  The others shuffle as (digest, id) pairs, which
settles false positives of the filter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.session import ship_package

#: Size of each bit array, 16 MiB.  More texts than bits only mean more shuffled rows.
FILTER_BITS = 2**27
SLICE_BITS = 2**17


def repeated_filter(hashes: DataFrame, bits: int = FILTER_BITS) -> dict[int, bytes]:
    """Slices of the "seen again" bit array over a column `hash` (long).

    Each partition sends the bits it has set, slice by slice, so what moves is
    bounded by the number of rows and by the size of the arrays.
    """

    def mark(batches):
        found = [b.column("hash").to_numpy(zero_copy_only=False).view(np.uint64) % np.uint64(bits) for b in batches]
        if found:
            bit, times = np.unique(np.concatenate(found), return_counts=True)
            part = (bit // SLICE_BITS).astype(np.int32)
            starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
            for a, b in zip(starts, [*starts[1:], len(bit)]):
                within = (bit[a:b] % SLICE_BITS).astype(np.uint32)
                again = within[times[a:b] > 1]
                yield pa.RecordBatch.from_pydict({"slice": part[a : a + 1], "once": [within.tobytes()], "again": [again.tobytes()]})

    def merge(table: pa.Table) -> pa.Table:
        once, again = np.zeros(SLICE_BITS, bool), np.zeros(SLICE_BITS, bool)
        for x, y in zip(table.column("once").to_pylist(), table.column("again").to_pylist()):
            at = np.frombuffer(x, np.uint32)
            again[at[once[at]]] = True
            again[np.frombuffer(y, np.uint32)] = True
            once[at] = True
        return pa.table({"slice": table.column("slice")[:1], "bits": pa.array([np.packbits(again).tobytes() if again.any() else None], pa.binary())})

    marked = hashes.mapInArrow(mark, "slice int, once binary, again binary")
    merged = marked.groupBy("slice").applyInArrow(merge, "slice int, bits binary")
    return {r["slice"]: bytes(r["bits"]) for r in merged.filter("bits IS NOT NULL").collect()}


def may_repeat(spark: SparkSession, hash_col: Column, slices: dict[int, bytes], bits: int = FILTER_BITS) -> Column:
    """Whether the filter has seen a hash more than once; never false for a repeated one."""
    shared = spark.sparkContext.broadcast(slices)

    @F.pandas_udf("boolean")
    def test(hashes):
        import pandas as pd

        bit = hashes.to_numpy().view(np.uint64) % np.uint64(bits)
        part, out = bit // SLICE_BITS, np.zeros(len(bit), bool)
        order = np.argsort(part, kind="stable")
        starts = np.flatnonzero(np.diff(part[order].astype(np.int64), prepend=-1)).tolist()
        for a, b in zip(starts, [*starts[1:], len(bit)]):
            rows = order[a:b]
            if (data := shared.value.get(int(part[rows[0]]))) is not None:
                within = (bit[rows] % SLICE_BITS).astype(np.int64)
                out[rows] = np.frombuffer(data, np.uint8)[within // 8] >> (7 - within % 8) & 1
        return pd.Series(out)

    return test(hash_col)


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bits: int = FILTER_BITS) -> DataFrame:
    """Add keep_id, group_size, kept and text_sha256 to every row.

    Texts are equal when identical; a null text counts as empty.  Of equal texts
    the row with the largest id stays (a null id is the smallest); of rows equal
    in both, one stays.  The input should be a scan or another repeatable frame.
    Columns of `docs` with those names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    text = F.coalesce(docs[text_col], F.lit(""))
    slices = repeated_filter(docs.select(F.xxhash64(text).alias("hash")), bits)
    marked = docs.withColumns({"text_sha256": F.sha2(text, 256), "_row": F.monotonically_increasing_id(), "_again": may_repeat(spark, F.xxhash64(text), slices, bits)})
    one = F.lit(1).cast("long")
    alone = marked.filter("NOT _again").withColumns({"keep_id": F.col(id_col), "group_size": one, "kept": F.lit(True)})
    several = marked.filter("_again")
    groups = several.groupBy("text_sha256").agg(F.max(F.struct(F.col(id_col).alias("id"), "_row")).alias("_keep"), F.count("*").alias("group_size"))
    several = several.drop("group_size").join(groups, "text_sha256")
    several = several.withColumns({"keep_id": F.col("_keep.id"), "kept": F.col("_row") == F.col("_keep._row")}).drop("_keep")
    return alone.unionByName(several).drop("_row", "_again")


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """For every document the row that stays for its text."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
