"""Encode documents with a public BPE tokenizer, each distinct word once, and decode them.

BPE never merges across a word boundary, so a text's ids are the ids of its
words in order.  Spark splits the texts, each distinct word of the corpus is
encoded once in its bucket, and ids return to the word positions of every
document (see `blocks`).  Decoding joins ids with the vocabulary's id-to-piece
table, whose size is fixed, and concatenates the pieces' bytes.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm import blocks
from tabulon.session import ship_package

#: White space as the tokenizers' patterns know it, without the plain space and line feed.
OTHER_SPACE = "\t\v\f\r\x85\xa0  -     　"
_UNUSUAL = re.compile(f"[\0{OTHER_SPACE}]|[ \n][ \n]")
#: Ids decoded at once, to bound a task's memory.
DECODED_AT_ONCE = 2**20
_PIECE = re.compile(f"[ \n{OTHER_SPACE}]*[^ \n{OTHER_SPACE}]+|[ \n{OTHER_SPACE}]+")
_WORD = re.compile(f"[^ \n{OTHER_SPACE}]+")
_SPLITS_OTHERWISE = re.compile("[\x1c-\x1f]")
_NOT_LATIN = re.compile("[^\0-ɏ]|<\\|")


def spaced_words(text: str) -> list[str]:
    """Keys of a text's words for tokenizers that keep white space.

    A boundary lies before white space that follows other characters.  A key
    stands for a space and the key itself, but for keys that start with a line
    feed (taken as they are) or a null character (the rest as it is).
    """
    if not text:
        return []
    if _UNUSUAL.search(text):
        return ["\0" + piece for piece in _PIECE.findall(text)]
    first, _, rest = text.replace("\n", " \n").partition(" ")
    if not first:
        return rest.split(" ")
    return ["\0" + first, *rest.split(" ")] if _ else ["\0" + first]


def spaced_source(key: str) -> str:
    """The characters that a key of `spaced_words` stands for."""
    return key[1:] if key[:1] == "\0" else key if key[:1] == "\n" else " " + key


def bare_words(text: str) -> list[str]:
    """Words for tokenizers that drop white space and case.

    Latin text is lower-cased first, as the tokenizer itself does later.
    """
    if not _NOT_LATIN.search(text):
        text = text.lower()
    return _WORD.findall(text) if _SPLITS_OTHERWISE.search(text) else text.split()


@lru_cache(maxsize=2)
def tokenizer(path: str):
    """The tokenizer of a file, without truncation and padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_file(path)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


@lru_cache(maxsize=2)
def drops_space(path: str) -> bool:
    """Whether the tokenizer drops white space, so that words need no leading space."""
    return not tokenizer(path).encode(" ", add_special_tokens=False).ids


def encode_words(path: str, words: list[str]) -> pa.Array:
    """Ids of each word as a list array."""
    model, ids, lengths = tokenizer(path), [], []
    for start in range(0, len(words), 10_000):
        for found in model.encode_batch_fast(words[start : start + 10_000], add_special_tokens=False):
            ids.append(np.asarray(found.ids, np.int32))
            lengths.append(len(ids[-1]))
    offsets = np.zeros(len(words) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(offsets, np.concatenate(ids) if ids else np.zeros(0, np.int32))


def encode(
    docs: DataFrame,
    path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    finish: Callable[[pa.Array, pa.ListArray], pa.Table] | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Token ids of every text: columns `id_col` and `ids` (array<int>).

    A null text counts as empty and gives no ids; repeated rows give repeated
    rows; an empty table gives an empty result; other columns are ignored.
    `path` is a tokenizers file that every executor can read.  `finish(ids of
    documents, token lists)` may turn a batch into other rows of `schema`
    before it leaves the task.
    """
    spark = docs.sparkSession
    ship_package(spark)
    bare = drops_space(path)
    words_of, source = (bare_words, str) if bare else (spaced_words, spaced_source)
    id_type = docs.schema[id_col].dataType.simpleString()

    def answer(words: list[bytes]) -> pa.Array:
        return encode_words(path, [source(w.decode()) for w in words])

    def build(documents, answers):
        index: dict[str, int] = {}
        for table in answers:
            index.update(zip(table.column("word").cast(pa.string()).to_pylist(), range(len(index), len(index) + table.num_rows)))
        values = pa.concat_arrays([c for t in answers for c in t.column("value").chunks]) if answers else encode_words(path, [])
        for table in documents:
            keys = [words_of(text) for text in table.column("text").to_pylist()]
            try:
                at = np.fromiter((index[w] for words in keys for w in words), np.int64)
            except KeyError:  # a retried scan gave the rows in another order: encode what is new here
                new = list({w for words in keys for w in words if w not in index})
                index.update(zip(new, range(len(index), len(index) + len(new))))
                values = pa.concat_arrays([values, encode_words(path, [source(w) for w in new])])
                at = np.fromiter((index[w] for words in keys for w in words), np.int64)
            found = values.take(pa.array(at))
            ends = np.concatenate([[0], np.cumsum([len(words) for words in keys])]).astype(np.int64)
            offsets = found.offsets.to_numpy()[ends]
            ids = pa.ListArray.from_arrays(pa.array(offsets - offsets[0], pa.int32()), found.flatten())
            yield finish(table.column("id").combine_chunks(), ids) if finish else pa.table({id_col: table.column("id"), "ids": ids})

    picked = blocks.texts(docs, id_col, text_col)
    requests = blocks.word_requests(picked, words_of, blocks.bucket_count(spark))
    return blocks.with_answers(
        blocks.packed_documents(picked),
        blocks.answer_requests(requests, answer),
        build,
        schema or f"`{id_col}` {id_type}, ids array<int>",
    )


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes follow
    in order from U+0100.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def pieces(path: str) -> pa.Array:
    """Bytes of every id of a byte-level vocabulary; null for an id that is not in use."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    to_byte = byte_of_character()
    table = {i: bytes(to_byte[c] for c in piece) for piece, i in content["model"]["vocab"].items()}
    table |= {added["id"]: added["content"].encode() for added in content["added_tokens"]}
    return pa.array([table.get(i) for i in range(max(table) + 1)], pa.large_binary())


def decoded(table: pa.Array, ids: pa.ListArray) -> pa.Array:
    """Texts of token lists; `table` holds the bytes of each id."""
    flat = ids.flatten().to_numpy(zero_copy_only=False)
    known = (flat >= 0) & (flat < len(table))
    found = table.take(pa.array(np.where(known, flat, 0), mask=~known)).fill_null(b"")
    ends = np.frombuffer(found.buffers()[1], np.int64)[found.offset :][: len(found) + 1]
    cut = ends[np.cumsum([0, *np.nan_to_num(ids.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)])]
    content = memoryview(found.buffers()[2] or b"")
    return pa.array(
        [str(content[a:b], "utf-8", "replace") for a, b in zip(cut, cut[1:])],
        pa.string(),
        mask=ids.is_null().to_numpy(zero_copy_only=False),
    )


def decode(encoded: DataFrame, path: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add the text of a column of byte-level token ids.

    Ids outside the vocabulary give nothing, bytes that are no UTF-8 the
    replacement character, null ids a null text.
    """
    from pyspark.sql import types as T

    schema = T.StructType([f for f in encoded.schema if f.name != text_col] + [T.StructField(text_col, T.StringType())])

    def run(batches):
        table = pieces(path)
        for whole in batches:
            ends = np.cumsum(np.nan_to_num(whole.column(ids_col).value_lengths().to_numpy(zero_copy_only=False)))
            cuts = [0, *(np.flatnonzero(np.diff(ends // DECODED_AT_ONCE)) + 1).tolist(), whole.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                if end > start:
                    batch = whole.slice(start, end - start)
                    columns = {n: c for n, c in zip(batch.schema.names, batch.columns) if n != text_col}
                    yield pa.RecordBatch.from_pydict(columns | {text_col: decoded(table, batch.column(ids_col))})

    return encoded.mapInArrow(run, schema)


def encoding_digests(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Encode and decode every document and report lengths and digests of both.

    `path` defaults to the byte-level tokenizer in the folder TOKENIZER_DIR.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def with_text(doc_ids: pa.Array, ids: pa.ListArray) -> pa.Table:
        return pa.table({"doc_id": doc_ids, "ids": ids, "decoded": decoded(pieces(path), ids)})

    docs = spark.read.parquet(f"{tables}/documents.parquet")
    both = encode(docs, path, finish=with_text, schema="doc_id long, ids array<int>, decoded string")
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
