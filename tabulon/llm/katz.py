"""A Katz backoff bigram model of a corpus, and the log probability of every text under it.

Counts are discounted by Good-Turing; what the discounts free goes to words not
seen after a context, by backoff weights that make each context's probabilities
sum to exactly 1.  A token backs off from bigram to unigram to the unknown word.

Texts are split once: each block of documents numbers its words, and all later
steps read those numbers.  Words are counted in hash buckets and get integer ids;
pairs of ids are counted in buckets by context.  Blocks ask each bucket once for
the pairs they hold (see `blocks`).  Contexts with a large share of all tokens are split
over all buckets and their sums added up afterwards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm import blocks
from tabulon.llm.word_ids import Numbers
from tabulon.session import materialize, ship_package

#: Counts above this are reliable and stay as they are.
RELIABLE = 5
#: A context is split if it has more than one in this many of the corpus's characters, so few are.
SPLIT_SHARE = 10_000
START = 0
#: Characters of a block; its pairs take several numbers each.
BLOCK_CHARS = 2**24
END = b"\n"


def words(text: str) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, and the end of the text."""
    return [*text.encode().lower().split(), END]


def discounts(times: list[int]) -> np.ndarray:
    """Katz's factors for counts 0..RELIABLE; times[r]: how many items were seen r times.

    Where the counts of counts give no factor between 0 and 1, r / (r + 1) stands in.
    """
    out, n = np.ones(RELIABLE + 1), np.asarray(times, np.float64)
    for r in range(1, RELIABLE + 1):
        cut = (RELIABLE + 1) * n[RELIABLE + 1] / n[1] if n[1] else 1.0
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - cut) / (1 - cut) if n[r] and cut < 1 else 0.0
        out[r] = factor if 0 < factor < 1 else r / (r + 1)
    return out


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * np.where(counts <= RELIABLE, factors[np.minimum(counts, RELIABLE)], 1.0)


def unigram_shares(counts: np.ndarray, stats: dict) -> np.ndarray:
    """P(word) by its count; the unknown word (count 0) has all that is left."""
    return np.where(counts > 0, discounted(counts, stats["unigram"]) * stats["scale"] / stats["tokens"], stats["unknown"])


def number_texts(docs: DataFrame, buckets: int) -> DataFrame:
    """Split all texts: (bucket, block, words, texts).

    A row with `words` holds a block's distinct words of a bucket and their counts in
    training texts, a row with `texts` the block's documents.  Their words are numbered
    from 1 in the order of the block's buckets.
    """

    def emit(block, numbers, documents, lengths, found):
        parts = blocks.by_bucket(numbers, buckets)
        order = np.fromiter((numbers[w] for own in parts for w in own), np.int64, len(numbers))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        now, sizes, documents = np.concatenate(found), np.concatenate(lengths), pa.Table.from_batches(documents)
        train = np.repeat(documents.column("train").to_numpy(), sizes)
        counts = np.bincount(place[now], train, len(order)).astype(np.int64)
        runs = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array((place[now] + 1).astype(np.int32)))
        yield row(None, block, None, blocks.pack(documents.append_column("words", runs).combine_chunks().to_batches()[0]))
        start = 0
        for bucket, own in enumerate(parts):
            if own:
                yield row(bucket, block, blocks.pack(pa.table({"word": pa.array(own, pa.binary()), "count": counts[start : start + len(own)]})), None)
                start += len(own)

    def row(bucket, block, own, documents):
        return pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([block], pa.int64()), pa.array([own], pa.binary()), pa.array([documents], pa.binary())], ["bucket", "block", "words", "texts"])

    def run(batches):
        current, state = None, None
        for block, batch in blocks.chunked(batches, BLOCK_CHARS):
            if block != current:
                if state:
                    yield from emit(current, *state)
                current, state = block, (Numbers(), [], [], [])
            numbers, documents, lengths, found = state
            own = [words(text) for text in batch.column("text").to_pylist()]
            documents.append(batch.select(["id", "train"]))
            lengths.append(np.array([len(x) for x in own], np.int64))
            found.append(np.fromiter((numbers[w] for x in own for w in x), np.int64))
        if state:
            yield from emit(current, *state)

    return docs.mapInArrow(run, "bucket int, block long, words binary, texts binary")


def number_words(requests: DataFrame, buckets: int) -> DataFrame:
    """Total each word, number it, and answer each block.

    Rows of kind `table` hold a bucket's words and counts, those of kind `answer`
    (id, count) of a block's words in their order.  Frequent words get small ids.
    """

    def run(table: pa.Table) -> pa.Table:
        bucket, asked = table.column("bucket")[0].as_py(), [blocks.unpack(x.as_buffer()) for x in table.column("data")]
        both = pa.concat_tables(asked).group_by("word").aggregate([("count", "sum")]).sort_by([("count_sum", "descending"), ("word", "ascending")])
        known, counts = both.column("word").combine_chunks(), both.column("count_sum").to_numpy()
        ids, out = np.arange(len(counts), dtype=np.int64) * buckets + bucket + 1, []
        for own in asked:
            at = pc.index_in(own.column("word"), value_set=known).to_numpy()
            out.append(blocks.pack(pa.table({"id": ids[at], "count": counts[at]})))
        seen = counts[counts > 0]
        stats = [int(seen.sum()), len(seen), *(int((seen == r).sum()) for r in range(1, RELIABLE + 2))]
        model = blocks.pack(pa.table({"word": known, "id": ids, "count": counts}))
        return pa.table(
            {
                "kind": ["table", *["answer"] * len(out)],
                "bucket": pa.array([bucket] * (len(out) + 1), pa.int32()),
                "block": pa.array([None, *table.column("block").to_pylist()], pa.int64()),
                "data": pa.array([model, *out], pa.binary()),
                "stats": pa.array([stats, *[None] * len(out)], pa.list_(pa.int64())),
            }
        )

    return requests.groupBy("bucket").applyInArrow(run, "kind string, bucket int, block long, data binary, stats array<long>")


class Block:
    """A block's texts as numbers of its words, and its distinct pairs in a fixed order, dealt into buckets."""

    def __init__(self, documents, answers, buckets: int, split_from: float):
        self.ids = np.concatenate([[START], *(t.column("id").to_numpy() for t in answers)])
        self.counts = np.concatenate([[0], *(t.column("count").to_numpy() for t in answers)])
        both = pa.concat_tables(documents)
        own = both.column("words").combine_chunks()
        self.documents, self.lengths = both.drop_columns("words"), own.value_lengths().to_numpy().astype(np.int64)
        self.now = own.flatten().to_numpy().astype(np.int64)
        self.first = first = np.cumsum(self.lengths) - self.lengths
        before = np.concatenate([[0], self.now[:-1]])
        before[first] = 0
        train = np.repeat(self.documents.column("train").to_numpy(), self.lengths)
        # Local indexes make one number of a pair; sorting by ids makes the order independent of them.
        by_rank, rank = np.argsort(self.ids, kind="stable"), np.empty(len(self.ids), np.int64)
        rank[by_rank] = np.arange(len(self.ids))
        keys = rank[before] * len(rank) + rank[self.now]
        self.pairs, self.pair_of = np.unique(keys, return_inverse=True)
        self.pair_counts = np.bincount(self.pair_of, train, len(self.pairs)).astype(np.int64)
        self.context, self.word = by_rank[self.pairs // len(rank)], by_rank[self.pairs % len(rank)]
        context, word = self.ids[self.context].astype(np.uint64), self.ids[self.word].astype(np.uint64)
        self.split = (context == START) | (self.counts[self.context] > split_from)
        mix = context * np.uint64(0x9E3779B97F4A7C15) + np.where(self.split, word * np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0))
        self.bucket = ((mix ^ (mix >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(33)).astype(np.int64) % buckets


def ask_pairs(documents: DataFrame, answers: DataFrame, buckets: int, split_from: float) -> DataFrame:
    """(bucket, block, data): each block's distinct pairs with counts, and the counts of their words."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        if left.num_rows:
            own = Block((blocks.unpack(x.as_buffer()) for x in left.column("data")), [blocks.unpack(x.as_buffer()) for x in right.sort_by("bucket").column("data")], buckets, split_from)
            order = np.argsort(own.bucket, kind="stable")
            ends = np.searchsorted(own.bucket[order], np.arange(buckets + 1))
            for bucket in range(buckets):
                at = order[ends[bucket] : ends[bucket + 1]]
                if len(at):
                    data = pa.table({"context": own.ids[own.context[at]], "word": own.ids[own.word[at]], "count": own.pair_counts[at], "single": own.counts[own.word[at]], "split": own.split[at]})
                    rows.append((bucket, left.column("block")[0].as_py(), blocks.pack(data)))
        return pa.table({"bucket": pa.array([r[0] for r in rows], pa.int32()), "block": pa.array([r[1] for r in rows], pa.int64()), "data": pa.array([r[2] for r in rows], pa.binary())})

    return documents.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, "bucket int, block long, data binary")


def context_sums(context: np.ndarray, counts: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted contexts of distinct seen pairs: (contexts, rows of sums).

    The sums: occurrences, pairs seen 1 to RELIABLE times, and the words' unigram shares.
    """
    first = np.flatnonzero(np.diff(context, prepend=-1))
    columns = [counts, *((counts == r) for r in range(1, RELIABLE + 1)), shares]
    return context[first], np.stack([np.add.reduceat(c.astype(np.float64), first) for c in columns], 1) if len(first) else np.zeros((0, len(columns)))


def count_pairs(requests: DataFrame, stats: dict) -> DataFrame:
    """Total each pair and answer each block.

    `table` rows hold a bucket's bigrams, `split` rows its part of split contexts,
    `answer` rows the counts of a block's pairs, whether all pairs of their context
    were seen more than RELIABLE times, and the sums of contexts whose pair was
    never seen.
    """

    def run(table: pa.Table) -> pa.Table:
        asked = [blocks.unpack(x.as_buffer()) for x in table.column("data")]
        both = pa.concat_tables(asked)
        context, word, count, single, split = (both.column(n).to_numpy() for n in ("context", "word", "count", "single", "split"))
        order = np.lexsort((word, context))
        new = np.concatenate([[True], (np.diff(context[order]) != 0) | (np.diff(word[order]) != 0)])
        first = np.flatnonzero(new)
        totals = np.add.reduceat(count[order], first)
        back = np.empty(len(order), np.int64)
        back[order] = totals[np.cumsum(new) - 1]
        seen = order[first][totals > 0]
        known, sums = context_sums(context[seen], totals[totals > 0], unigram_shares(single[seen], stats))
        at = np.minimum(np.searchsorted(known, context), max(len(known) - 1, 0))
        parts = split[order[first]][totals > 0]
        shared = np.isin(known, np.unique(context[seen][parts]))
        rows = [("table", None, blocks.pack(pa.table({"context": context[seen], "word": word[seen], "count": totals[totals > 0]})))]
        rows.append(("split", None, blocks.pack(pa.table({"context": known[shared], "sums": list(sums[shared])}, schema=SUMS))))
        reliable = np.append(~sums[:, 1:-1].any(1), False)  # the last is for buckets without contexts
        start = 0
        for block, own in zip(table.column("block").to_pylist(), asked):
            here = slice(start, start := start + own.num_rows)
            ask = (back[here] == 0) & ~split[here]
            found = [sums[i] if len(known) and known[i] == c else None for i, c in zip(at[here][ask], context[here][ask])]
            rows.append(("answer", block, blocks.pack(pa.table({"count": back[here], "reliable": reliable[at[here]] & (back[here] > 0) & ~split[here]})) + b"|SUMS|" + blocks.pack(pa.table({"context": context[here][ask], "sums": found}, schema=SUMS))))
        n = len(rows)
        times = [int((totals == r).sum()) for r in range(1, RELIABLE + 2)]
        return pa.table({"kind": [r[0] for r in rows], "bucket": table.column("bucket")[:1].to_pylist() * n, "block": pa.array([r[1] for r in rows], pa.int64()), "data": pa.array([r[2] for r in rows], pa.binary()), "stats": pa.array([times, *[None] * (n - 1)], pa.list_(pa.int64()))}, schema=COUNTED)

    return requests.groupBy("bucket").applyInArrow(run, "kind string, bucket int, block long, data binary, stats array<long>")


SUMS = pa.schema([("context", pa.int64()), ("sums", pa.list_(pa.float64()))])
COUNTED = pa.schema([("kind", pa.string()), ("bucket", pa.int32()), ("block", pa.int64()), ("data", pa.binary()), ("stats", pa.list_(pa.int64()))])


def backoff(sums: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(scale of seen pairs, weight of unseen words) by context from rows of `context_sums`.

    If the discounts free nothing, as all pairs were seen more than RELIABLE
    times, one occurrence is added for the unseen words.
    """
    total, steps = sums[:, 0], np.arange(1, RELIABLE + 1)
    kept = total - (sums[:, 1:-1] * steps * (1 - factors[1:])).sum(1)
    scale = np.where(sums[:, 1:-1].any(1), 1.0, total / (total + 1))
    return scale, (1 - scale * kept / total) / np.maximum(1 - sums[:, -1], 1e-12)


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the rows where `train` holds and score every row.

    Columns: id, train, n_tokens, n_known, train_tokens, base_score (an add-0.1
    unigram model), score (log10 probability under the backoff model).  A null
    text counts as empty and has its end as only token; repeated rows are scored
    each.  Without training rows every token is unknown, and an empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    return _scored(spark, blocks.texts(docs.withColumn("_train", F.coalesce(train, F.lit(False))), id_col, text_col, train="_train"), id_col)


def _scored(spark: SparkSession, picked: DataFrame, id_col: str) -> DataFrame:
    buckets = blocks.bucket_count(spark)
    split_from = (picked.agg(F.sum(F.char_length("text"))).first()[0] or 0) / SPLIT_SHARE
    numbered = materialize(spark, number_texts(picked, buckets), "numbered-texts")
    asked = numbered.filter("words IS NOT NULL").select("bucket", "block", F.col("words").alias("data"))
    unigrams = materialize(spark, number_words(asked, buckets), "unigrams")
    totals = [sum(x) for x in zip(*(r.stats for r in unigrams.filter("kind = 'table'").select("stats").collect()))] or [0] * (RELIABLE + 3)
    tokens, distinct, factors = totals[0], totals[1], discounts([0, *totals[2:]])
    freed = sum(r * n * (1 - factors[r]) for r, n in enumerate(totals[2:-1], 1))
    scale = 1.0 if freed > 0 else tokens / (tokens + 1)
    stats = {"tokens": max(tokens, 1), "unigram": factors, "scale": scale, "unknown": freed / tokens if freed > 0 else 1 / (tokens + 1)}

    documents = numbered.filter("texts IS NOT NULL").select("block", F.col("texts").alias("data"))
    answers = unigrams.filter("kind = 'answer'").select("bucket", "block", "data")
    bigrams = materialize(spark, count_pairs(ask_pairs(documents, answers, buckets, split_from), stats), "bigrams")
    times = [sum(x) for x in zip(*(r.stats for r in bigrams.filter("kind = 'table'").select("stats").collect()))] or [0] * (RELIABLE + 1)
    pair_factors, shared = discounts([0, *times]), {}
    for row in bigrams.filter("kind = 'split'").select("data").toLocalIterator():
        part = blocks.unpack(bytes(row.data))
        for context, sums in zip(part.column("context").to_pylist(), part.column("sums").to_pylist()):
            shared[context] = shared.get(context, 0) + np.array(sums)
    split_ids = np.array(sorted(shared), np.int64)
    split_scale, split_weight = backoff(np.array([shared[c] for c in split_ids.tolist()]).reshape(-1, RELIABLE + 2), pair_factors)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        words_, pairs_ = (right.filter(pc.equal(right.column("level"), n)).sort_by("bucket") for n in (1, 2))
        own = Block((blocks.unpack(x.as_buffer()) for x in left.column("data")), [blocks.unpack(x.as_buffer()) for x in words_.column("data")], buckets, split_from)
        count, weight, scales = np.zeros(len(own.pairs), np.int64), np.ones(len(own.pairs)), np.ones(len(own.pairs))
        order = np.argsort(own.bucket, kind="stable")
        ends = np.searchsorted(own.bucket[order], np.arange(buckets + 1))
        for bucket, data in zip(pairs_.column("bucket").to_pylist(), pairs_.column("data").to_pylist()):
            at = order[ends[bucket] : ends[bucket + 1]]
            counts, _, rest = data.partition(b"|SUMS|")
            known = blocks.unpack(counts)
            count[at] = known.column("count").to_numpy()
            full, total = at[known.column("reliable").to_numpy()], own.counts[own.context]
            scales[full] = total[full] / (total[full] + 1)
            sums, unseen = blocks.unpack(rest).column("sums").to_pylist(), at[(count[at] == 0) & ~own.split[at]]
            some = np.array([s is not None for s in sums], bool)
            if some.any():
                weight[unseen[some]] = backoff(np.array([s for s in sums if s is not None]), pair_factors)[1]
        if len(split_ids):
            context = own.ids[own.context]
            place = np.minimum(np.searchsorted(split_ids, context), len(split_ids) - 1)
            hit = own.split & (split_ids[place] == context)
            weight[hit], scales[hit] = split_weight[place[hit]], split_scale[place[hit]]
        single = own.counts[own.word]
        total = np.where(own.context == 0, shared.get(START, [1])[0], np.maximum(own.counts[own.context], 1))
        lower = np.log10(weight * unigram_shares(single, stats))
        value = np.where(count > 0, np.log10(np.maximum(discounted(count, pair_factors), 1e-300) * scales / total), lower)
        here = own.counts[own.now]
        base = np.log10((here + 0.1) / (tokens + 0.1 * (distinct + 1)))
        out = {id_col: own.documents.column("id"), "train": own.documents.column("train"), "n_tokens": own.lengths}
        out |= {"n_known": np.add.reduceat((here > 0).astype(np.int64), own.first), "train_tokens": np.full(len(own.first), tokens, np.int64)}
        return pa.table(out | {"base_score": np.add.reduceat(base, own.first), "score": np.add.reduceat(value[own.pair_of], own.first)})

    both = answers.withColumn("level", F.lit(1)).union(bigrams.filter("kind = 'answer'").select("bucket", "block", "data", F.lit(2)))
    kind = picked.schema["id"].dataType.simpleString()
    scored = documents.groupBy("block").cogroup(both.groupBy("block")).applyInArrow(score, f"`{id_col}` {kind}, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return materialize(spark, scored, "scores")


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document with a model of nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    found = score_texts(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"), ~held_out)
    return found.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
