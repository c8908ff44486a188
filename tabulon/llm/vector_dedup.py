"""Near-duplicate vectors: spherical k-means cells, blocked cosine products, one kept per group.

Each vector has a home cell.  It also visits the cells across whose border a
similar vector may lie, so pairs on both sides are found.  Within a cell, blocks
of bounded size are multiplied with one another; a block pair returns counts and
a few links that connect what it found connected, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.components import components
from tabulon.session import materialize, ship_package

SIMILAR = 0.95
#: Vectors that the cells are fitted on.
SAMPLE_ROWS = 20_000
BLOCK_ROWS = 1024
#: How far from a border, as a share of the largest distance possible, vectors still visit the other cell.
#: 1 finds every pair for certain; in many dimensions 0.6 is over 4 standard deviations of a random direction.
REACH = 0.6


def unit_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(rows, unit vectors in double precision) of the usable vectors: no nulls, finite, not zero."""
    rows = [None if v is None or None in v else np.asarray(v, np.float64) for v in column.to_pylist()]
    good = [i for i, v in enumerate(rows) if v is not None and len(v) and np.isfinite(v).all() and np.abs(v).max() > 0]
    if not good:
        return np.zeros(0, np.int64), np.zeros((0, 0))
    scaled = np.stack([rows[i] / np.abs(rows[i]).max() for i in good])
    return np.array(good), scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_cells(sample: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of spherical k-means."""
    draw = np.random.default_rng(0)
    centers = sample[draw.choice(len(sample), min(cells, len(sample)), replace=False)]
    for _ in range(rounds):
        home = np.concatenate([(part @ centers.T).argmax(1) for part in np.array_split(sample, len(sample) // 4096 + 1)])
        sums = np.zeros_like(centers)
        np.add.at(sums, home, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centers = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centers)
    return np.unique(centers, axis=0)


def cells_of(vectors: np.ndarray, centers: np.ndarray, gap: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """(home cell, whether to visit each cell): later cells whose border is within `reach`."""
    near = vectors @ centers.T
    home = near.argmax(1)
    beyond = near[np.arange(len(near)), home][:, None] - near <= reach * gap[home]
    return home, beyond & (np.arange(len(centers)) > home[:, None])


def forest(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix the smallest row of its component."""
    label = np.arange(len(linked))
    busy = np.flatnonzero(linked.any(1))
    part = linked[np.ix_(busy, busy)]
    while len(busy):
        new = np.minimum(label[busy], np.where(part, label[busy][None, :], len(linked)).min(1))
        if (new == label[busy]).all():
            break
        label[busy] = new
    return label


def similar_vectors(vectors: DataFrame, threshold: float = SIMILAR, id_col: str = "vec_id", vector_col: str = "embedding", reach: float = REACH) -> DataFrame:
    """(id, n_links, component_id, kept) for every row.

    Links join rows whose cosine is `threshold` or more.  Vectors that are null,
    zero, or hold nulls or non-finite numbers have no links; so have vectors of
    different lengths with one another.  Ids should be unique; the smallest id of
    a component stays.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    picked = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[vector_col].alias("vector"))
    count = picked.count()
    cells = max(1, math.isqrt(count))
    drawn = picked.filter("vector IS NOT NULL").orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).toArrow()
    sizes: dict[int, list] = {}
    for v in drawn.column("vector").to_pylist():
        sizes.setdefault(len(v), []).append(v)
    fitted = {}
    for size, own in sizes.items():
        _, sample = unit_vectors(pa.array(own))
        if len(sample):
            centers = fit_cells(sample, cells)
            gap = np.linalg.norm(centers[:, None] - centers[None], axis=2) if len(centers) <= 2048 else np.full((len(centers), len(centers)), 2.0)
            fitted[size] = centers, gap
    span = reach * math.sqrt(2 - 2 * threshold) + 1e-9

    def assign(batches):
        for whole in batches:
            lengths = np.nan_to_num(whole.column("vector").value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            for size in np.unique(lengths[lengths > 0]).tolist():
                batch = whole.filter(pa.array(lengths == size))
                good, units = unit_vectors(batch.column("vector"))
                if not len(good):
                    continue
                ids = batch.column("id").to_numpy(zero_copy_only=False)[good]
                centers, gap = fitted.get(size, (units[:1] * 0, np.ones((1, 1))))
                for a in range(0, len(units), 2048):
                    part = units[a : a + 2048]
                    home, visits = cells_of(part, centers, gap, span)
                    row, cell = np.nonzero(visits)
                    rows, cells_ = np.concatenate([np.arange(len(part)), row]), np.concatenate([home, cell])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([f"{size}:{c}" for c in cells_.tolist()]),
                            pa.array(np.arange(len(rows)) < len(part)),
                            pa.array(ids[a : a + 2048][rows]),
                            pa.array([v.tobytes() for v in part[rows]], pa.binary()),
                        ],
                        ["cell", "home", "id", "unit"],
                    )

    placed = materialize(spark, picked.mapInArrow(assign, "cell string, home boolean, id long, unit binary"), "cells")
    # A cell's rows are dealt into blocks by hash; each block pair is one small group.
    blocks = placed.groupBy("cell").agg(*(F.greatest(F.lit(1), F.ceil(F.count_if(c) / BLOCK_ROWS)).cast("int").alias(n) for c, n in ((F.col("home"), "homes"), (~F.col("home"), "guests"))))
    dealt = placed.join(blocks, "cell").withColumn("own", F.pmod(F.xxhash64("id"), F.when(F.col("home"), F.col("homes")).otherwise(F.col("guests"))).cast("int"))
    inner = F.expr("transform(sequence(0, homes - 1), x -> struct(least(x, own) AS i, greatest(x, own) AS j))")
    hosting = F.expr("transform(sequence(0, guests - 1), x -> struct(-1 - x AS i, own AS j))")
    guest = F.expr("transform(sequence(0, homes - 1), x -> struct(-1 - own AS i, x AS j))")
    pairs = dealt.select("cell", "home", "own", "id", "unit", F.explode(F.when(F.col("home"), F.concat(inner, hosting)).otherwise(guest)).alias("at"))
    pairs = pairs.select("cell", "at.i", "at.j", F.when(F.col("home"), F.col("own")).otherwise(F.lit(-1)).alias("own"), "id", "unit")

    def compare(table: pa.Table) -> pa.Table:
        i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
        own, ids = table.column("own").to_numpy(), table.column("id").to_numpy()
        units = np.frombuffer(b"".join(table.column("unit").to_pylist()), np.float64).reshape(len(ids), -1)
        linked = units @ units.T >= threshold
        np.fill_diagonal(linked, False)
        if i != j:
            linked &= own[:, None] != own[None, :]
        root, links = forest(linked), linked.sum(1)
        some = links > 0
        return pa.table({"id": ids[some], "links": links[some].astype(np.int64), "root": ids[root[some]]})

    found = materialize(spark, pairs.groupBy("cell", "i", "j").applyInArrow(compare, "id long, links long, root long"), "vector-links")
    totals = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).toDF("id", "root")
    joined = picked.select("id").join(totals, "id", "left").join(groups, "id", "left")
    component = F.coalesce("root", "id")
    return joined.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def near_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings that nearly coincide."""
    return similar_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
