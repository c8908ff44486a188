"""Exact ranked search: the best documents for every item, found in ball trees of sparse vectors.

A document's vector holds what each of the searched terms can add to a score, an
item's vector the terms' weights, so a score is their inner product.  Each task
builds trees over its own documents.  A node's centroid and radius bound the score
of everything below it, so an item visits the most promising nodes first and leaves
out all that cannot reach its current results.  At the leaves, scores are computed
in whole numbers.
"""

from __future__ import annotations

import heapq
import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.llm.blocks import texts
from tabulon.llm.word_ids import cut_at_spaces, gathered
from tabulon.session import materialize, shared_dir, ship_package

#: Distinct terms that are searched at once, about; more items are taken in blocks.
TERMS_AT_ONCE = 2**13
#: Documents of one tree and of a leaf.
TREE_ROWS = 4096
LEAF_ROWS = 16
#: Stands for a null id within a task, so that it comes last.
NO_ID = 2**63 - 1
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def terms_of(text: str) -> Iterator[list[bytes]]:
    """Terms of a text: runs of ASCII letters, digits and all other characters beyond ASCII; A-Z count as a-z."""
    for part in cut_at_spaces(text):
        yield part.encode().translate(_LETTERS).split()


class BallTree:
    """Sparse vectors, given as runs of (term, value), in nested balls."""

    def __init__(self, lengths: np.ndarray, terms: np.ndarray, values: np.ndarray, width: int):
        self.lengths, self.starts = lengths, np.cumsum(lengths) - lengths
        self.terms, self.values, self.width = terms, values, width
        self.squares = np.add.reduceat(values.astype(float) ** 2, self.starts)
        #: Rows of leaves, or the numbers of two smaller balls.
        self.below: list[np.ndarray | tuple[int, int]] = []
        centers, radii = [], []
        waiting = [(np.arange(len(lengths)), -1)]
        while waiting:
            rows, parent = waiting.pop()
            if parent >= 0:
                self.below[parent] += (len(centers),)
            terms, values = self.of(rows)
            center = np.bincount(terms, values, width) / len(rows)
            apart = self.distances(rows, center)
            centers.append(center)
            radii.append(apart.max())
            near = None
            if len(rows) > LEAF_ROWS:
                first = self.distances(rows, self.dense(rows[apart.argmax()]))
                near = first < self.distances(rows, self.dense(rows[first.argmax()]))
            if near is None or near.all() or not near.any():  # few rows, or all alike
                self.below.append(rows)
            else:
                waiting += [(rows[near], len(self.below)), (rows[~near], len(self.below))]
                self.below.append(())
        self.centers, self.radii = np.array(centers), np.array(radii)

    def of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return tuple(gathered(x, self.starts[rows], self.lengths[rows]) for x in (self.terms, self.values))

    def products(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Inner products of rows with a dense vector, exact for whole numbers."""
        terms, values = self.of(rows)
        return np.add.reduceat(weights[terms] * values, np.cumsum(self.lengths[rows]) - self.lengths[rows])

    def dense(self, row: int) -> np.ndarray:
        terms, values = self.of(np.array([row]))
        return np.bincount(terms, values, self.width)

    def distances(self, rows: np.ndarray, point: np.ndarray) -> np.ndarray:
        """Distances to a point, never too small: a share of the lengths covers what rounding may take away."""
        both = self.squares[rows] + point @ point
        return np.sqrt(np.maximum(both - 2 * self.products(rows, point), 0) + 1e-11 * both)

    def bounds(self, weights: np.ndarray) -> np.ndarray:
        """For every row of `weights` and every ball the most that a product can be, rounded up."""
        own, far = np.linalg.norm(weights, axis=1), np.linalg.norm(self.centers, axis=1)
        return weights @ self.centers.T + own[:, None] * (self.radii + 1e-9 * (far + self.radii)) + 1e-3

    def best(self, weights: np.ndarray, bounds: np.ndarray, ids: np.ndarray, found: list[tuple[int, int]], count: int) -> list[tuple[int, int]]:
        """The `count` best (-score, id) of `found` and this tree's rows with a score above 0."""
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            # A row with an equal score may still have a smaller id.
            if len(found) == count and -bound < -found[-1][0]:
                break
            below = self.below[node]
            if isinstance(below, tuple):
                for child in below:
                    heapq.heappush(waiting, (-bounds[child], child))
                continue
            scores = self.products(below, weights)
            least = -found[-1][0] if len(found) == count else 1
            good = np.flatnonzero(scores >= least)
            if len(good):
                good = good[np.lexsort((ids[below[good]], -scores[good]))[:count]]
                found = heapq.nsmallest(count, [*found, *zip((-scores[good]).tolist(), ids[below[good]].tolist())])
        return found


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(id, n_terms, terms, times) of every document, for the terms in `vocabulary`."""

    def run(batches):
        for batch in (whole.slice(i, 500) for whole in batches for i in range(0, whole.num_rows, 500)):
            sizes, terms, times, ends = [], [], [], [0]
            for text in batch.column("text").to_pylist():
                found, size = Counter(), 0
                for part in terms_of(text):
                    found.update(map(vocabulary.get, part))
                    size += len(part)
                found.pop(None, None)
                sizes.append(size)
                terms += found.keys()
                times += found.values()
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, t)) for x, t in ((terms, pa.int32()), (times, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), *lists], ["id", "n_terms", "terms", "times"])

    return docs.mapInArrow(run, "id long, n_terms long, terms array<int>, times array<long>")


def search(
    docs: DataFrame,
    items: DataFrame,
    count: int = 10,
    length_percent: int = 90,
    saturation: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """(item, rank, id, score): the `count` best documents of every item.

    A term weighs floor(1000 ln((2N+2) / (2df+1))), for N documents with any term and
    df with this one.  It adds its weight times 10**9 tf div (1000 tf + `saturation` m)
    to a document that holds it tf times, where m is 100 for a document of average
    length and `length_percent` of it follows the length.  Each distinct term of an
    item counts once; rows of one item are taken together.  Only scores above 0 are
    returned, equal ones by ascending id, a null id last.  Null and empty texts have
    no terms, repeated documents rank each, and empty tables give no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    item_type, id_type = (f.schema[c].dataType.simpleString() for f, c in ((items, item_col), (docs, id_col)))
    folder, schema = shared_dir(spark, f"ranked-{uuid.uuid4().hex}"), f"item {item_type}, rank int, id {id_type}, score long"
    done = [f"{folder}/first"]
    spark.createDataFrame([], schema).write.parquet(*done)

    def item_terms(batches):
        for batch in batches:
            for row in batch.to_pylist():
                found = sorted({t for part in terms_of(row["text"]) for t in part})
                yield pa.RecordBatch.from_pydict({"item": pa.array([row["id"]] * len(found), batch.schema.field("id").type), "term": pa.array(found, pa.binary())})

    wanted = texts(items, item_col, item_text_col).mapInArrow(item_terms, f"item {item_type}, term binary").distinct()
    wanted = materialize(spark, wanted, "item-terms")
    blocks = -(-wanted.count() // (4 * TERMS_AT_ONCE))  # items share many of their terms
    rows = texts(docs, id_col, text_col)
    for number in range(blocks):
        block = wanted.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == number)
        asked = {r["item"]: r["terms"] for r in block.groupBy("item").agg(F.collect_list("term").alias("terms")).collect()}
        vocabulary = {t: i for i, t in enumerate(sorted({bytes(t) for terms in asked.values() for t in terms}))}
        counted = materialize(spark, term_counts(rows, vocabulary), "term-counts")
        documents, length = counted.filter("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
        if not documents:
            continue
        holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(vocabulary))]
        names, weights = list(asked), np.zeros((len(asked), len(vocabulary)), np.int64)
        for row, terms in enumerate(asked.values()):
            at = [vocabulary[bytes(t)] for t in terms]
            weights[row, at] = np.array(weight)[at]

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best: list[list[tuple[int, int]]] = [[] for _ in names]
            for batch in (whole.slice(i, TREE_ROWS) for whole in batches for i in range(0, whole.num_rows, TREE_ROWS)):
                lengths = batch.column("terms").value_lengths().to_numpy()
                terms, times = (batch.column(n).flatten().to_numpy() for n in ("terms", "times"))
                norm = 100 - length_percent + length_percent * batch.column("n_terms").to_numpy() * documents // length
                values = 10**9 * times // (1000 * times + saturation * np.repeat(norm, lengths))
                ids = batch.column("id").fill_null(NO_ID).to_numpy()[lengths > 0]
                if len(ids):
                    tree = BallTree(lengths[lengths > 0], terms, values, len(vocabulary))
                    for row, bounds in enumerate(tree.bounds(weights)):
                        best[row] = tree.best(weights[row], bounds, ids, best[row], count)
            found = [(row, i, -score) for row, own in enumerate(best) for score, i in own]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)] if found else [pa.array([], t) for t in kinds], ["row", "id", "score"])

        kinds = [pa.int32(), pa.int64(), pa.int64()]
        order = Window.partitionBy("row").orderBy(F.desc("score"), "id")
        found = counted.filter(F.size("terms") > 0).mapInArrow(run, "row int, id long, score long")
        found = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
        named = spark.createDataFrame(list(enumerate(names)), f"row int, item {item_type}")
        found = found.join(named, "row").select("item", "rank", F.nullif("id", F.lit(NO_ID)).cast(id_type).alias("id"), "score")
        found.write.parquet(f"{folder}/{number}")
        done.append(f"{folder}/{number}")
    return spark.read.schema(schema).parquet(*done).toDF(item_col, "rank", id_col, "score")


def ranked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    docs, items = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "benchmark"))
    return search(docs, items)
