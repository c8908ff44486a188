"""Mine hard negatives: rows of another label that score almost as high as an anchor's positives.

Every vector is stored with the mean and deviation of its segments.  For two
vectors, the product of a segment's means plus or minus the product of its
deviations bounds what the segment adds to their inner product.  Pairs are
screened with one segment, then with finer ones, and only what is left is scored
exactly.  Anchors are taken in blocks of bounded size, each against all rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.session import materialize, shared_dir, ship_package

#: Components that one block of anchors holds, 8 MiB.
ANCHOR_VALUES = 2**20
#: Pairs that are screened at once.
PAIRS_AT_ONCE = 2**20
#: Components of a segment, from fine to coarse; a single segment comes first.
SEGMENT_SIZES = (2, 8)


def segments(size: int) -> list[np.ndarray]:
    """First component of each segment, for every level from coarse to fine."""
    return [np.arange(0, size, s) for s in sorted({size, *(s for s in SEGMENT_SIZES if s < size)}, reverse=True)]


def summaries(values: np.ndarray) -> np.ndarray:
    """Means, then deviations, of every level's segments, each scaled by the root of the segment's size."""
    out = []
    for starts in segments(values.shape[1]):
        sizes = np.diff(np.append(starts, values.shape[1]))
        means = np.add.reduceat(values, starts, axis=1) / sizes
        apart = np.add.reduceat((values - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1)
        out += [means * np.sqrt(sizes), np.sqrt(apart)]
    return np.concatenate(out, axis=1)


@dataclass
class Anchors:
    """A block of anchors with ranges of scores; each range looks for its `count` best rows."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    count: int
    stored: np.ndarray = field(init=False)

    def __post_init__(self):
        self.stored = summaries(self.values)

    def pairs(self, some: slice, need: np.ndarray, ids, labels, values, stored) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(anchor, row, score) of all pairs whose bounds do not rule them out."""
        keep = ((self.labels[some, None] == labels) == self.same_label) & (self.ids[some, None] != ids)
        least, most = need.min(axis=1), self.high[some].max(axis=1)
        # Rounding errors are far below this share of the vectors' lengths; scores are whole numbers.
        own = np.linalg.norm(self.values[some], axis=1)
        slack = 1e-10 * own[:, None] * np.linalg.norm(values, axis=1) + 1e-3
        at = 0
        for starts in segments(values.shape[1]):
            mean, apart = slice(at, at + len(starts)), slice(at + len(starts), at + 2 * len(starts))
            at += 2 * len(starts)
            a, r = np.flatnonzero(keep.any(axis=1)), np.flatnonzero(keep.any(axis=0))
            middle = self.stored[some][a, mean] @ stored[r, mean].T
            spread = self.stored[some][a, apart] @ stored[r, apart].T + slack[np.ix_(a, r)]
            keep[np.ix_(a, r)] &= (middle + spread >= least[a, None]) & (middle - spread <= most[a, None])
        a, r = np.nonzero(keep)
        if len(a) * 8 < keep.size:
            score = np.einsum("ij,ij->i", self.values[some][a], values[r])
        else:
            score = (self.values[some] @ values.T)[a, r]
        return a + some.start, r, score.astype(np.int64)

    def search(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best rows of a partition for every anchor and range."""
        size, kinds = self.values.shape[1], self.low.shape[1]
        need, best = self.low.copy(), np.zeros((3, 0), np.int64)
        step = max(1, PAIRS_AT_ONCE // max(1, min(len(self.ids), 1024)))
        for batch in (whole.slice(i, step) for whole in batches for i in range(0, whole.num_rows, step)):
            ids, labels = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("id", "label"))
            values, stored = (np.frombuffer(b"".join(batch.column(n).to_pylist())).reshape(len(ids), -1) for n in ("values", "summary"))
            assert values.shape[1] == size
            for start in range(0, len(self.ids), 1024):
                a, r, score = self.pairs(slice(start, start + 1024), need[start : start + 1024], ids, labels, values, stored)
                found = [best]
                for kind in range(kinds):
                    fits = (score >= need[a, kind]) & (score <= self.high[a, kind])
                    found.append(np.stack([a[fits] * kinds + kind, score[fits], ids[r[fits]]]))
                best = np.concatenate(found, axis=1)
                best = best[:, np.lexsort((best[2], -best[1], best[0]))]
                begins = np.flatnonzero(np.diff(best[0], prepend=-1))
                rank = np.arange(best.shape[1]) - np.repeat(begins, np.diff(np.append(begins, best.shape[1])))
                full = best[:, rank == self.count - 1]
                best = best[:, rank < self.count]
                need.reshape(-1)[full[0]] = np.maximum(need.reshape(-1)[full[0]], full[1])
        yield pa.RecordBatch.from_arrays([pa.array(self.ids[best[0] // kinds]), pa.array((best[0] % kinds).astype(np.int32)), pa.array(best[1]), pa.array(best[2])], ["anchor", "kind", "score", "id"])


def stored_vectors(vectors: DataFrame, id_col: str, label_col: str, vector_col: str, scale: float) -> DataFrame:
    """(id, label, size, values, summary) of the rows that take part, with whole-numbered components."""
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & (F.size("vector") > 0)
    picked = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[label_col].alias("label"), vectors[vector_col].cast("array<double>").alias("vector"))
    # Equal labels get equal numbers, whatever their type.
    picked = picked.filter("id IS NOT NULL AND label IS NOT NULL").filter(usable).withColumn("label", F.xxhash64("label"))

    def run(batches):
        for whole in batches:
            lengths = whole.column("vector").value_lengths().to_numpy()
            for size in np.unique(lengths).tolist():
                batch = whole.filter(pa.array(lengths == size))
                values = np.floor(scale * batch.column("vector").flatten().to_numpy()).reshape(-1, size)
                if (np.einsum("ij,ij->i", values, values) >= 2.0**53).any():
                    raise ValueError("components are too large for exact scores")
                binary = [pa.array([row.tobytes() for row in x], pa.binary()) for x in (values, summaries(values))]
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(np.full(len(values), size, np.int32)), *binary], ["id", "label", "size", "values", "summary"])

    return materialize(vectors.sparkSession, picked.mapInArrow(run, "id long, label long, size int, values binary, summary binary"), "vectors")


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    scale: float = 256.0,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Components are multiplied by `scale` and rounded down, so scores are whole
    numbers.  An anchor (condition `anchors` on `vectors`) has as positives its
    `positives` best rows of the same label; each positive gets the `negatives` best
    rows of another label that score at most as high as it and at least
    `least_percent` of that.  Ties go to the smaller id.  Rows with a null id, label,
    vector or component, with a component that is not finite, or without
    components take no part; vectors of different lengths have no score.  Repeated
    rows count each, a repeated anchor once, and a row is never its own positive or
    negative.  Too few rows give fewer results, an empty table none.  Vectors whose
    squared length reaches 2**53 after scaling raise an error.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    kept = stored_vectors(vectors, id_col, label_col, vector_col, scale)
    chosen = vectors.filter(anchors).select(vectors[id_col].cast("long").alias("id")).distinct()
    chosen = kept.join(chosen, "id", "left_semi").groupBy("id", "size").agg(F.min(F.struct("label", "values")).alias("first"))
    sizes = {r["size"]: r["count"] for r in chosen.groupBy("size").count().collect()}
    dealt = F.lit(0)
    for size, count in sizes.items():
        dealt = F.when(F.col("size") == size, F.pmod(F.xxhash64("id"), F.lit(-(-count * size // ANCHOR_VALUES)))).otherwise(dealt)
    chosen = materialize(spark, chosen.select("id", "size", "first.*", dealt.alias("block")), "anchors")
    folder = shared_dir(spark, f"negatives-{uuid.uuid4().hex}")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(f"{folder}/first")

    def best(rows: DataFrame, block: Anchors) -> DataFrame:
        """The block's best rows of all partitions."""
        order = Window.partitionBy("anchor", "kind").orderBy(F.desc("score"), "id")
        found = rows.mapInArrow(block.search, "anchor long, kind int, score long, id long")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= block.count)

    done = 0
    for size, count in sizes.items():
        rows = kept.filter(F.col("size") == size).select("id", "label", "values", "summary")
        for number in range(-(-count * size // ANCHOR_VALUES)):
            block = chosen.filter((F.col("size") == size) & (F.col("block") == number)).select("id", "label", "values").toArrow()
            ids, labels = (block.column(n).to_numpy() for n in ("id", "label"))
            values = np.frombuffer(b"".join(block.column("values").to_pylist())).reshape(len(ids), size)
            widest = np.full((len(ids), 1), 2**62)
            near = best(rows, Anchors(ids, labels, values, -widest, widest, True, positives)).toArrow().to_pylist()
            # Scores of an anchor's positives as ranges; a range that is empty finds nothing.
            at = {i: row for row, i in enumerate(ids.tolist())}
            low, high = np.full((len(ids), positives), 2**62), np.full((len(ids), positives), -(2**62))
            for r in near:
                low[at[r["anchor"]], r["rank"] - 1], high[at[r["anchor"]], r["rank"] - 1] = -(-least_percent * r["score"] // 100), r["score"]
            ranges = spark.createDataFrame([(r["anchor"], r["rank"] - 1, r["id"], r["score"]) for r in near], "anchor long, kind int, positive_id long, positive_score long")
            found = best(rows, Anchors(ids, labels, values, low, high, False, negatives)).join(ranges, ["anchor", "kind"])
            found.select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).write.parquet(f"{folder}/{done}")
            done += 1
    return spark.read.schema(schema).parquet(f"{folder}/first", *(f"{folder}/{i}" for i in range(done)))


def mined_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, a seventh of the labels being shifted by one."""
    rows = spark.read.parquet(f"{tables}/embeddings.parquet")
    label = F.when(F.pmod("vec_id", F.lit(7)) == 0, F.pmod(F.col("label") + 1, F.lit(10))).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", label), F.col("vec_id") % 100 == 0)
