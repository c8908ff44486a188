"""Look up values for every word of a corpus without shuffling every word.

A corpus has far more word occurrences than distinct words.  Documents are cut
into blocks of bounded size; each block asks once for each of its distinct
words, the requests of all blocks meet by word bucket, where each distinct word
is worked on once, and the answers return to the block.  Requests, answers and
documents travel as compressed Arrow batches, one row per batch, so a frequent
word costs one entry per block however often it occurs.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_CHARS = 2**25
CHUNK_CHARS = 2**22
_ZSTD = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))


def pack(table: pa.Table | pa.RecordBatch) -> bytes:
    """Serialise a table as one compressed byte string."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=_ZSTD) as writer:
        writer.write(table)
    return sink.getvalue().to_pybytes()


def unpack(data) -> pa.Table:
    """Read back what `pack` wrote."""
    return pa.ipc.open_stream(pa.py_buffer(data)).read_all()


def bucket_count(spark: SparkSession) -> int:
    """Buckets for keys: as many as the session has shuffle partitions, 64 at least."""
    return max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))


def bucket_of(word: bytes, buckets: int) -> int:
    return zlib.crc32(word) % buckets


def texts(docs: DataFrame, id_col: str, text_col: str, **more: str) -> DataFrame:
    """Only (id, text), a null text as an empty one, and `more` (name=column); other columns never clash."""
    rest = [docs[column].alias(name) for name, column in more.items()]
    return docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"), *rest)


def chunked(batches: Iterable[pa.RecordBatch], block_chars: int = BLOCK_CHARS) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Cut a partition's rows into (block number, batch) runs of bounded length.

    The block of a row follows from its partition and the characters before it,
    so two passes over the same scan agree on it.
    """
    done, base = 0, TaskContext.get().partitionId() << 32
    for batch in batches:
        lengths = pc.utf8_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64)
        before = done + np.cumsum(lengths) - lengths
        done += int(lengths.sum())
        chunks = before // CHUNK_CHARS
        cuts = [0, *(np.flatnonzero(np.diff(chunks)) + 1).tolist(), len(chunks)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield base + int(before[start]) // block_chars, batch.slice(start, end - start)


def packed_documents(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(id, text) rows as (block, data), one packed batch of documents a row."""

    def run(batches):
        for block, batch in chunked(batches, block_chars):
            yield pa.RecordBatch.from_pydict({"block": [block], "data": [pack(batch)]})

    return docs.mapInArrow(run, "block long, data binary")


def by_bucket(words: Iterable[bytes], buckets: int) -> list[list[bytes]]:
    """Sorted words of each bucket."""
    out: list[list[bytes]] = [[] for _ in range(buckets)]
    for word in words:
        out[zlib.crc32(word) % buckets].append(word)
    for part in out:
        part.sort()
    return out


def word_requests(docs: DataFrame, words_of: Callable[[list[str]], Iterable[str]], buckets: int) -> DataFrame:
    """One row (bucket, block, data) per block and bucket, holding the block's distinct words."""

    def emit(block, found):
        for bucket, words in enumerate(by_bucket((w.encode() for w in found), buckets)):
            if words:
                data = pack(pa.table({"word": pa.array(words, pa.binary())}))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([bucket], pa.int32()), pa.array([block], pa.int64()), pa.array([data], pa.binary())],
                    ["bucket", "block", "data"],
                )

    def run(batches):
        current, found = None, set()
        for block, batch in chunked(batches):
            if block != current:
                yield from emit(current, found)
                current, found = block, set()
            for text in batch.column("text").to_pylist():
                found.update(words_of(text))
        yield from emit(current, found)

    return docs.mapInArrow(run, "bucket int, block long, data binary")


def answer_requests(requests: DataFrame, answer: Callable[[list[bytes]], pa.Array]) -> DataFrame:
    """Work on each distinct word of a bucket once and send each block its answers.

    Rows: (block, data) with a packed table (word, value).
    """

    def run(table: pa.Table) -> pa.Table:
        asked = [unpack(x.as_buffer()).column("word").combine_chunks() for x in table.column("data")]
        distinct = pc.unique(pa.chunked_array(asked))
        values = answer(distinct.to_pylist())
        out = [pack(pa.table({"word": w, "value": values.take(pc.index_in(w, value_set=distinct))})) for w in asked]
        return pa.table({"block": table.column("block"), "data": pa.array(out, pa.binary())})

    return requests.groupBy("bucket").applyInArrow(run, "block long, data binary")


def with_answers(documents: DataFrame, answers: DataFrame, build: Callable, schema: str) -> DataFrame:
    """Bring each block's documents and answers together.

    `build(documents, answers)` gets an iterator of document tables (id, text) and
    the block's answer tables, and yields result tables.
    """

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        tables = [unpack(x.as_buffer()) for x in right.column("data")]
        return pa.concat_tables(list(build((unpack(x.as_buffer()) for x in left.column("data")), tables)))

    def whole(left: pa.Table, right: pa.Table) -> pa.Table:
        return run(left, right) if left.num_rows else empty

    empty = pa.table({f.name: pa.array([], f.type) for f in arrow_schema(schema)})
    return documents.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(whole, schema)


def arrow_schema(schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    return to_arrow_schema(_parse_datatype_string(schema))
