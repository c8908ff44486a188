"""Pack documents into training sequences by splitting them into powers of two.

A document of n tokens is cut along the binary digits of n: pieces of the full
sequence length first, then one piece per set bit.  Every piece is a sequence of
its own whose length is a power of two, so sequences of one length form a
bucket, none holds two documents and none needs padding.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm import blocks, tokens
from tabulon.llm.word_ids import encoded_texts
from tabulon.session import ship_package

SEQUENCE_TOKENS = 4096
END_ID = 2


def binary_lengths(total: int, longest: int) -> list[int]:
    """Full pieces, then the powers of two that make up the rest, largest first."""
    rest = total % longest
    return [longest] * (total // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(
    docs: DataFrame,
    path: str,
    longest: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece: id, start, length, ids (with_ids), ids_crc32, doc_tokens, sequence_id, offset.

    `longest` is a power of two.  Each document ends with `end_id`, so a null or
    empty text gives one piece of one token.  Repeated rows are packed each, an
    empty table gives no pieces, and other columns are ignored.  Sequence ids are
    unique in one evaluation of the result.  Texts are encoded where they are
    scanned if the tokenizer drops white space.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the sequence length must be a power of two")
    id_type = docs.schema[id_col].dataType.simpleString()

    def finish(doc_ids: pa.Array, ids: pa.ListArray) -> pa.Table:
        offsets, flat = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
        rows, starts, lengths, sums, totals, parts = [], [], [], [], [], []
        for row, (a, b) in enumerate(zip(offsets, offsets[1:])):
            whole, at = np.append(flat[a:b], np.uint32(end_id)), 0
            for length in binary_lengths(len(whole), longest):
                piece = whole[at : at + length]
                rows.append(row)
                starts.append(at)
                lengths.append(length)
                sums.append(zlib.crc32(piece.tobytes()))
                totals.append(len(whole))
                if with_ids:
                    parts.append(piece.astype(np.int32))
                at += length
        out = {id_col: doc_ids.take(pa.array(rows, pa.int64()))}
        out |= {n: pa.array(v, pa.int64()) for n, v in (("start", starts), ("length", lengths), ("ids_crc32", sums), ("doc_tokens", totals))}
        return pa.table(out | ({"ids": pa.array(parts, pa.list_(pa.int32()))} if with_ids else {}))

    schema = f"`{id_col}` {id_type}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids

    def run(batches):
        for batch in (whole.slice(i, 500) for whole in batches for i in range(0, whole.num_rows, 500)):
            for first, flat, lengths in encoded_texts(path, batch.column("text").to_pylist()):
                ids = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(flat))
                yield from finish(batch.column("id").slice(first, len(lengths)), ids).to_batches()

    if tokens.drops_space(path):
        ship_package(docs.sparkSession)
        pieces = blocks.texts(docs, id_col, text_col).mapInArrow(run, schema)
    else:
        pieces = tokens.encode(docs, path, id_col, text_col, finish, schema)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(sequences: DataFrame, folder: str) -> None:
    """Write sequences into one folder per length, `length=4096` and so on, for batches without padding.

    Rows are dealt by length and sequence, so a long bucket has many files and a short one few.
    An empty table writes no bucket.  An existing folder is an error.
    """
    dealt = sequences.repartitionByRange("length", F.xxhash64("sequence_id"))
    dealt.write.partitionBy("length").parquet(folder)


def packed_sequences(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Pack every document; `path` defaults to the word-level tokenizer in the folder TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), path, with_ids=False)
