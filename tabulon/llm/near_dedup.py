"""Near-duplicate detection by one-permutation MinHash.

Documents with the same set of word shingles form a class, whose copies never
meet again.  Each class gets a densified one-permutation signature, cut into
bands.  Classes that share a band's bucket are linked to one center of the
bucket, so a bucket of n classes gives n - 1 candidate pairs.  Buckets of two
bands together are finer, and their centers are drawn by hash, so that similar
classes whose first center is unlike one of them meet under another.  Candidates
are confirmed on their full shingle sets.  Members of a bucket that these links
leave in different components are then compared with each other, in blocks of
bounded size.  Components of all confirmed links are the groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.components import components
from tabulon.llm.shingles import band_keys, shingle_sets, signature, similar
from tabulon.session import materialize, ship_package

BINS, BAND_ROWS = 128, 4
#: Distances between the two bands of a finer bucket.
STEPS = (1, 5)
SIMILAR_PERCENT = 80
_AT_ONCE = 500
#: Classes, and characters of their texts, that one block of a bucket holds on average at most.
BLOCK_CLASSES, BLOCK_CHARS = 256, 2**23
#: Pairs are compared in full unless their signatures agree less than this many standard deviations below the limit.
DEVIATIONS = 5


def classes(docs: DataFrame, width: int) -> DataFrame:
    """Each row's shingle count, set digest (null without words) and band keys; input columns stay."""

    def run(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, _AT_ONCE):
                batch = whole.slice(start, _AT_ONCE)
                sets = shingle_sets(batch.column("text").to_pylist(), width)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(n) for n in ("id", "text_hash", "row")),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                        pa.array([band_keys(signature(s, BINS), BAND_ROWS).view("int64") if len(s) else None for s in sets], pa.list_(pa.int64())),
                    ],
                    ["id", "text_hash", "row", "n_shingles", "class", "bands"],
                )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, text_hash long, row long, n_shingles long, class binary, bands array<long>")


def stars(members: DataFrame, order) -> DataFrame:
    """Pairs (a, b) of each bucket's members (bucket, class) with the member that is first by `order`."""
    centers = members.groupBy("bucket").agg(F.min_by("class", order).alias("center"), F.count("*").alias("n")).filter("n > 1")
    return members.join(centers, "bucket").filter("class <> center").select(F.least("class", "center").alias("a"), F.greatest("class", "center").alias("b"))


def shared_buckets(distinct: DataFrame) -> DataFrame:
    """(bucket, class, band) of buckets with several classes, from (class, bands)."""
    every = distinct.select("class", F.posexplode("bands").alias("band", "bucket"))
    shared = every.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
    return materialize(distinct.sparkSession, every.join(shared, "bucket"), "buckets")


def candidates(shared: DataFrame) -> DataFrame:
    """Candidate pairs of classes from their shared buckets."""
    bands = BINS // BAND_ROWS
    own = shared.groupBy("class").agg(F.map_from_entries(F.collect_list(F.struct("band", "bucket"))).alias("at"))
    pairs = [F.expr(f"transform(map_entries(at), x -> xxhash64({step}, x.value, try_element_at(at, (x.key + {step}) % {bands})))") for step in STEPS]
    both = [F.expr(f"transform(map_entries(at), x -> map_contains_key(at, (x.key + {step}) % {bands}))") for step in STEPS]
    found = F.arrays_zip(F.concat(*pairs).alias("bucket"), F.concat(*both).alias("full"))
    finer = own.select("class", F.explode(found).alias("f")).filter("f.full").select("class", F.col("f.bucket").alias("bucket"))
    return stars(shared, F.col("class")).union(stars(finer, F.xxhash64("class", "bucket"))).distinct()


def confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full shingle sets are similar; texts: (class, text)."""

    def run(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, 100):
                batch = whole.slice(start, 100)
                known: dict[bytes, object] = {}
                for keys, words in (("a", "text_a"), ("b", "text_b")):
                    new = {k: t for k, t in zip(batch.column(keys).to_pylist(), batch.column(words).to_pylist()) if k not in known}
                    known.update(zip(new, shingle_sets(list(new.values()), width)))
                keep = [similar(known[a], known[b], percent) for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist())]
                yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = pairs.join(texts.toDF("a", "text_a"), "a")
    return one.join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a binary, b binary")


def links_within(bucket: int, members: list[tuple], width: int, percent: int) -> Iterator[tuple[bytes, bytes]]:
    """Similar pairs that join the components of a block's members (class, root, home, text).

    A pair is compared in the first bucket that it shares, and members of one
    home only if all have it: otherwise another block compares them.
    """
    sets = shingle_sets([m[3] for m in members], width)
    signs = np.stack([signature(s, BINS) for s in sets])
    bands = np.stack([band_keys(s, BAND_ROWS).view("int64") for s in signs])
    roots = np.unique(np.array([m[1].hex() for m in members]), return_inverse=True)[1]
    homes, sizes, share = np.array([m[2] for m in members]), np.array([len(s) for s in sets]), percent / 100
    within = (homes == homes[0]).all()
    filled = BINS * -np.expm1(-sizes / BINS)
    for a in range(len(members) - 1):
        rest = slice(a + 1, None)
        open_ = np.flatnonzero((roots[rest] != roots[a]) & (within | (homes[rest] != homes[a]))) + a + 1
        open_ = open_[bands[open_, (bands[open_] == bands[a]).argmax(1)] == bucket]
        least = share - DEVIATIONS * np.sqrt(share * (1 - share) / np.minimum(filled[open_], filled[a]))
        for b in open_[(signs[open_] == signs[a]).mean(1) >= least]:
            if roots[a] != roots[b] and similar(sets[a], sets[b], percent):
                roots[roots == roots[b]] = roots[a]
                yield members[a][0], members[b][0]


def missed_links(shared: DataFrame, found: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) between members of a bucket that `found` (node, root) has in different components.

    The first member of a bucket was compared with all others before.  A large
    bucket is dealt into blocks, and each pair of blocks is a group of rows; the
    members of its largest component have blocks of their own, which need not
    meet each other.
    """

    def run(batches):
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for (bucket, _, _), group in groupby(rows, lambda row: row[:3]):
            members = [row[3:] for row in group]
            if len(members) > 1 and (links := list(links_within(bucket, members, width, percent))):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in zip(*links)], ["a", "b"])

    sizes = texts.select("class", F.char_length("text").alias("chars"))
    rooted = shared.select("bucket", "class").join(found.toDF("class", "root"), "class", "left").join(sizes, "class")
    rooted = rooted.withColumn("root", F.coalesce("root", "class"))
    centers = shared.groupBy("bucket").agg(F.min("class").alias("center"), F.count("*").alias("n")).filter("n > 2").drop("n")
    rooted = materialize(shared.sparkSession, rooted.join(centers, "bucket").filter("class <> center").drop("center"), "rooted")
    parts = rooted.groupBy("bucket", "root").agg(F.count("*").alias("n"), F.sum("chars").alias("chars"))
    parts = parts.groupBy("bucket").agg(F.max(F.struct("n", "chars", "root")).alias("main"), F.sum("n").alias("n"), F.sum("chars").alias("all_chars"), F.count("*").alias("roots"))
    count = lambda n, chars: f"cast(greatest(ceil(({n}) / {BLOCK_CLASSES}), ceil(({chars}) / {BLOCK_CHARS}), 1) as int)"
    parts = parts.filter("roots > 1").withColumn("small", F.expr(f"{count('n', 'all_chars')} = 1"))
    parts = parts.withColumn("mains", F.expr(f"if(small, 0, {count('main.n', 'main.chars')})"))
    parts = parts.withColumn("others", F.expr(f"if(small, 1, {count('n - main.n', 'all_chars - main.chars')})"))
    dealt = rooted.join(parts.select("bucket", "main.root", "small", "mains", "others").withColumnRenamed("root", "main"), "bucket")
    dealt = dealt.withColumn("in_main", F.expr("not small and root = main")).withColumn("h", F.xxhash64("class"))
    dealt = dealt.withColumn("home", F.expr("cast(if(in_main, pmod(h, mains), mains + pmod(h, others)) as int)"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(if(in_main, mains, 0), mains + others - 1)")))
    dealt = dealt.select("bucket", F.least("home", "other").alias("i"), F.greatest("home", "other").alias("j"), "class", "root", "home")
    key = ["bucket", "i", "j"]
    whole = dealt.join(texts.select("class", "text"), "class").select(*key, "class", "root", "home", "text")
    return whole.repartition(*key).sortWithinPartitions(*key).mapInArrow(run, "a binary, b binary")


def near_copies(
    docs: DataFrame, width: int = 5, percent: int = SIMILAR_PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_shingles, component_id, kept, text_hash) for every row of `docs`.

    Two texts are linked when 100 * |common shingles| >= percent * |all shingles|;
    a component's id is its smallest document id (null ids come last) and that row
    is kept, one of them if rows repeat.  A text without words, or null, is linked
    with nothing.  `text_hash` is xxhash64 of the text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    text = F.coalesce(docs[text_col], F.lit(""))
    picked = docs.select(docs[id_col].alias("id"), text.alias("text"), F.xxhash64(text).alias("text_hash"), F.monotonically_increasing_id().alias("row"))
    table = materialize(spark, classes(picked, width), "shingled")
    filled = table.filter("class IS NOT NULL")
    distinct = filled.groupBy("class").agg(F.min(F.struct(F.col("id").isNull(), "id", "text_hash")).alias("first"), F.first("bands").alias("bands"))
    distinct = materialize(spark, distinct.select("class", "first.id", "first.text_hash", "bands"), "classes")
    shared = shared_buckets(distinct.select("class", "bands"))
    pairs = materialize(spark, candidates(shared), "pairs")
    wanted = pairs.select(F.col("a").alias("class")).union(pairs.select("b")).distinct().join(distinct.select("class", "id", "text_hash"), "class")
    same = (picked["text_hash"] == wanted["text_hash"]) & picked["id"].eqNullSafe(wanted["id"])
    texts = materialize(spark, picked.join(wanted, same).select("class", "text").dropDuplicates(["class"]), "texts")
    found = components(confirmed(pairs, texts, width, percent))
    missed = materialize(spark, missed_links(shared, found, texts, width, percent), "missed")
    if not missed.isEmpty():
        found = components(found.toDF("a", "b").union(missed))

    rows = filled.join(found.withColumnRenamed("node", "class"), "class", "left").select("id", "n_shingles", "row", "text_hash", F.coalesce("root", "class").alias("root"))
    firsts = rows.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"))
    grouped = rows.join(firsts, "root").select("id", "n_shingles", F.col("first.id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("kept"), "text_hash")
    alone = table.filter("class IS NULL").select("id", "n_shingles", F.col("id").alias("component_id"), F.lit(True).alias("kept"), "text_hash")
    return grouped.union(alone).withColumnRenamed("id", id_col)


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = SIMILAR_PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` that `near_copies` keeps, with their columns.

    Rows equal in id and text are one row; texts without words all stay.
    """
    kept = near_copies(docs, width, percent, id_col, text_col).filter("kept").select(F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash"))
    hashed = docs.withColumn("_text", F.xxhash64(F.coalesce(docs[text_col], F.lit(""))))
    same = (hashed["_text"] == kept["_hash"]) & hashed[id_col].eqNullSafe(kept["_id"])
    return hashed.join(kept, same, "left_semi").dropDuplicates([id_col, "_text"]).drop("_text")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs."""
    found = near_copies(spark.read.parquet(f"{tables}/documents.parquet"), width=2)
    return found.select("doc_id", "n_shingles", "component_id", "kept")
