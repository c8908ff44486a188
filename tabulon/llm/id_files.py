"""Token ids in files of 64-bit words (Simple-8b), in the order of their documents.

A word's upper 4 bits select how many ids share its lower 60 bits.  An id of more
than 60 bits takes two words (an escape).  Layout of a file, little-endian:

    MAGIC, blocks, table of blocks, position of that table (8 bytes), MAGIC

A block holds whole documents: the size of its table (8 bytes), the table
(id, n_tokens, n_words of each document), then the documents' words.  The table of
blocks gives each block's offset and size, its documents and tokens, and the tokens
before it, so readers go straight to any document and decode a block at a time.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.blocks import pack, texts, unpack
from tabulon.llm.word_ids import encoded_texts
from tabulon.session import materialize, shared_dir, ship_package

MAGIC = b"S8B-IDS1"
END_ID = 2
#: Tokens after which a block ends.
BLOCK_TOKENS = 2**20
#: Ids in a word and bits of each, by selector; then the escape and the word that completes it.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1, 0])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60, 0])
ESCAPE, REST = 14, 15


def to_words(values: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words, number of words of each run) for runs of unsigned ids, one after another.

    Each word takes as many ids as fit; the last word of a run may be partly empty.
    """
    values, size = values.astype(np.uint64), len(values)
    if not size:
        return np.zeros(0, np.uint64), np.zeros(len(lengths), np.int64)
    at, left = np.arange(size), np.repeat(np.cumsum(lengths), lengths) - np.arange(size)
    selector, widest = np.full(size, ESCAPE, np.int64), int(values.max())
    for choice in range(ESCAPE - 1, -1, -1):
        # The next id that is too wide ends what this selector can take.
        width, count = int(WIDTHS[choice]), int(COUNTS[choice])
        if widest >> width:
            too_wide = np.where(values >> np.uint64(width), at, size)
            room = np.minimum.accumulate(too_wide[::-1])[::-1] - at
            selector[room >= np.minimum(count, left)] = choice
        else:
            selector[:] = choice
    taken, starts, i = np.minimum(COUNTS[selector], left).tolist(), [], 0
    while i < size:
        starts.append(i)
        i += taken[i]
    starts = np.array(starts)
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for choice in np.unique(chosen):
        rows = np.flatnonzero(chosen == choice)
        for k in range(COUNTS[choice]):
            own = rows[left[starts[rows]] > k]
            words[own] |= (values[starts[own] + k] & np.uint64(2**60 - 1)) << np.uint64(k * WIDTHS[choice])
    ends = np.searchsorted(starts, np.cumsum(lengths))
    wide = np.flatnonzero(chosen == ESCAPE)
    if len(wide):
        words = np.insert(words, wide + 1, (np.uint64(REST) << np.uint64(60)) | values[starts[wide]] >> np.uint64(60))
        ends += np.searchsorted(wide, ends)
    return words, np.diff(ends, prepend=0)


def from_words(words: np.ndarray, n_words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ids that `to_words` packed."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    ends = np.cumsum(counts)
    out = np.zeros(ends[-1] if len(ends) else 0, np.uint64)
    for choice in np.unique(selector[selector != REST]):
        rows = np.flatnonzero(selector == choice)
        first, mask = ends[rows] - counts[rows], np.uint64((1 << int(WIDTHS[choice])) - 1)
        for k in range(COUNTS[choice]):
            out[first + k] = words[rows] >> np.uint64(k * WIDTHS[choice]) & mask
        if choice == ESCAPE:
            out[first] |= words[rows + 1] << np.uint64(60)
    # Each run ends with a whole word, so what its last word has left over goes.
    held = np.diff(np.concatenate([[0], ends])[np.cumsum(n_words)], prepend=0)
    return out[np.arange(len(out)) - np.repeat(np.cumsum(held) - held, held) < np.repeat(lengths, held)]


def _with_end(flat: np.ndarray, lengths: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(flat, np.cumsum(lengths), end_id), lengths + 1


def write_ids(docs: DataFrame, path: str, folder: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Write the token ids of all documents below `folder` and return the table of blocks.

    Files follow one another in ascending order of the documents' ids, nulls first.
    `path` is a tokenizers file that drops white space, `folder` a place that all
    executors reach.  Every document ends with `end_id`; a null text counts as
    empty; repeated rows are written each.  A retried task writes a new file, and
    only finished ones are listed.  Columns: path, file, offset, size, documents,
    tokens, start (tokens before the block in all files).
    """
    spark = docs.sparkSession
    ship_package(spark)
    names = ["path", "file", "offset", "size", "documents", "tokens", "before"]
    schema = "path string, file int, offset long, size long, documents long, tokens long, before long"

    def blocks_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Tables (id, n_tokens, n_words, words) of about `block_tokens` tokens."""
        held, tokens = [], 0
        for batch in batches:
            ids = batch.column("id")
            for first, flat, lengths in encoded_texts(path, batch.column("text").to_pylist()):
                words, n_words = to_words(*_with_end(flat, lengths, end_id))
                held.append((ids.slice(first, len(lengths)), lengths + 1, n_words, words))
                tokens += int(lengths.sum()) + len(lengths)
                if tokens >= block_tokens:
                    yield held
                    held, tokens = [], 0
        if held:
            yield held

    def run(batches):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        number = TaskContext.get().partitionId()
        target, found, before = f"{root}/ids-{number:06d}-{uuid.uuid4().hex}.s8b", [], 0
        file = None
        for held in blocks_of(batches):
            if file is None:
                file = store.open_output_stream(target, compression=None)
                file.write(MAGIC)
            ids, lengths, n_words, words = zip(*held)
            lengths = np.concatenate(lengths)
            table = pack(pa.table({"id": pa.chunked_array(ids), "n_tokens": lengths, "n_words": np.concatenate(n_words)}))
            offset = file.tell()
            file.write(struct.pack("<Q", len(table)) + table)
            for part in words:
                file.write(part.astype("<u8").tobytes())
            found.append((target, number, offset, file.tell() - offset, len(lengths), int(lengths.sum()), before))
            before += int(lengths.sum())
        if file is not None:
            blocks = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), [pa.string(), pa.int32(), *[pa.int64()] * 5])], names)
            end = file.tell()
            file.write(pack(blocks.select(names[2:])) + struct.pack("<Q", end) + MAGIC)
            file.close()
            yield blocks

    # The row number deals out repeated ids, however many there are.
    picked = texts(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    files = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = picked.repartitionByRange(files, "id", "row").sortWithinPartitions("id", "row")
    blocks = materialize(spark, ordered.mapInArrow(run, schema), "id-blocks")
    # One number per file: what the files before it hold.
    totals = sorted(blocks.groupBy("file").agg(F.sum("tokens")).collect())
    starts = np.cumsum([0, *(n for _, n in totals)]).tolist()
    bases = spark.createDataFrame([(n, s) for (n, _), s in zip(totals, starts)], "file int, base long")
    return blocks.join(bases, "file").select("path", "file", "offset", "size", "documents", "tokens", (F.col("base") + F.col("before")).alias("start"))


def read_ids(blocks: DataFrame, folder: str, id_type: str = "long", id_col: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """Every document of the blocks: id, start, n_tokens, ids_crc32, ids (with_ids).

    `blocks` is the table that `write_ids` returned, or some of its rows.
    """

    def run(batches):
        store, _ = fs.FileSystem.from_uri(folder)
        for row in (r for batch in batches for r in batch.to_pylist()):
            with store.open_input_file(row["path"]) as file:
                data = memoryview(file.read_at(row["size"], row["offset"]))
            size = struct.unpack_from("<Q", data)[0]
            table, words = unpack(data[8 : 8 + size]), np.frombuffer(data[8 + size :], "<u8")
            lengths, n_words = table.column("n_tokens").to_numpy(), table.column("n_words").to_numpy()
            if n_words.sum() != len(words):
                raise ValueError(f"{row['path']}: the block at {row['offset']} is damaged")
            flat, ends = from_words(words, n_words, lengths).astype("<u4"), np.cumsum(lengths)
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends - lengths, ends)]
            out = {id_col: table.column("id").combine_chunks(), "start": row["start"] + ends - lengths, "n_tokens": lengths, "ids_crc32": pa.array(sums, pa.int64())}
            if with_ids:
                out["ids"] = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), flat.astype(np.int32))
            yield from pa.table(out).combine_chunks().to_batches(max_chunksize=10_000)

    schema = f"`{id_col}` {id_type}, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return blocks.select("path", "offset", "size", "start").mapInArrow(run, schema)


def written_ids(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Write the ids of all documents and report what the files hold.

    `path` defaults to the word-level tokenizer in the folder TOKENIZER_DIR.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = shared_dir(spark, f"ids-{uuid.uuid4().hex}")
    blocks = write_ids(spark.read.parquet(f"{tables}/documents.parquet"), path, folder)
    tasks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return read_ids(blocks.repartition(tasks), folder, with_ids=False)
