"""Encoding, decoding and packing against the tokenizers library itself."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabulon.llm import packing, tokens

# Made-up texts with unusual white space, special tokens and repeated rows.
TEXTS = [None, "", " ", "\n", "a", "It's a test, isn't it?", "two  spaces\n\nand lines \n x", "tab\tand\r\nreturn  end ", "<|endoftext|> x<|endoftext|>y <|ENDOFTEXT|>"]
TEXTS += ["\0zero \0 x", "Größe ÉTÉ İx Σας　 é   é", "unit\x1cseparator \x1f b", "word " * 9000, "same", "same"]
_draw = random.Random(7)
TEXTS += ["".join(_draw.choice(["ab", "B", " ", "  ", "\n", ".", ",", "'s", "1", "é", "\x85", " ", "\x1d"]) for _ in range(30)) for _ in range(150)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 1) for i, t in enumerate(TEXTS)] + [(None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, block int").repartition(3)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(docs, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r.ids for r in tokens.encode(docs, path).collect()}
    assert len(got) == len(TEXTS) + 1
    for i, text in enumerate(TEXTS):
        assert got[i] == library.encode(text or "", add_special_tokens=False).ids, ascii(text)


def test_decoding_gives_the_texts_back(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    got = {r.doc_id: r.decoded for r in tokens.decode(tokens.encode(docs, path), path).collect()}
    assert got == {i: t or "" for i, t in enumerate(TEXTS)} | {None: "no id"}


def test_empty_table(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert tokens.decode(tokens.encode(docs.limit(0), path), path).collect() == []


def test_pieces_cover_each_document_in_powers_of_two(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, longest=64).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        whole = [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert [x for r in own for x in r.ids] == whole
        assert all(r.length & (r.length - 1) == 0 and r.length <= 64 and r.offset == 0 for r in own)
        assert [r.start for r in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.doc_tokens == len(whole) for r in own)


def test_each_length_has_its_own_folder(spark, docs, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(docs, path, longest=64)
    packing.write_buckets(pieces, f"{scratch}/buckets")
    lengths = sorted(r.length for r in pieces.collect())
    assert {int(n.removeprefix("length=")) for n in os.listdir(f"{scratch}/buckets") if "=" in n} == set(lengths)
    assert sorted(len(r.ids) for r in spark.read.parquet(f"{scratch}/buckets").collect()) == lengths
    assert packing.pack_documents(docs.limit(0), path).collect() == []


def test_binary_lengths():
    assert packing.binary_lengths(4096 * 2 + 5, 4096) == [4096, 4096, 4, 1]
    assert packing.binary_lengths(1, 4096) == [1]
