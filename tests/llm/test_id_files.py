"""Files of token ids: coding, order and exact round trips."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabulon.llm import id_files
from tabulon.llm.word_ids import WordIds, cut_at_spaces, encoded_texts, word_ids

WORDS = "word_bpe_49k.json"
# Made-up texts: odd white space, capitals, joined punctuation, other scripts and special tokens.
TEXTS = [None, "", " ", "The cat, the CAT; the cat!!! don't", "é É école. naïve*** <|endoftext|>x a<|", "“Straße” 12.5% 中文 слово", "a\x1cb\tc\r\nd", "İstanbul ﬁ ²", "word, " * 3000, "same", "same"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], WORDS)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 2**16), st.integers(0, 2**64 - 1)), max_size=80), max_size=6))
def test_words_hold_every_id(runs):
    lengths = np.array([len(r) for r in runs], np.int64)
    values = np.array([x for r in runs for x in r], np.uint64)
    words, n_words = id_files.to_words(values, lengths)
    assert n_words.sum() == len(words)
    assert id_files.from_words(words, n_words, lengths).tolist() == values.tolist()


def test_small_ids_share_words():
    assert len(id_files.to_words(np.ones(600, np.uint64), np.array([600]))[0]) == 10
    assert len(id_files.to_words(np.full(600, 2**15 - 1, np.uint64), np.array([600]))[0]) == 150


def test_ids_of_words_equal_the_library(path):
    library, store = Tokenizer.from_file(path), WordIds(path, held=5)
    for _ in range(2):  # the second time after forgetting all words
        flat, lengths = store.ids([t or "" for t in TEXTS])
        ends = np.cumsum(lengths)
        assert [flat[a:b].tolist() for a, b in zip(ends - lengths, ends)] == [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_long_texts_are_cut_at_spaces(path, monkeypatch):
    assert "".join(cut_at_spaces("ab cd  ef gh", 3)) == "ab cd  ef gh"
    whole = word_ids(path).ids(["one two three. " * 50])[0].tolist()
    monkeypatch.setattr("tabulon.llm.word_ids.CHARS_AT_ONCE", 40)
    runs = list(encoded_texts(path, ["x", "one two three. " * 50, None, "y"]))
    assert [first for first, _, _ in runs] == [0, 1, 2] and runs[1][1].tolist() == whole


def test_files_give_the_documents_back(spark, scratch, path):
    rows = [(i * 7 - 20, t, "clash", 1) for i, t in enumerate(TEXTS)] + [(3, "again", None, None), (3, "again", None, None), (None, "no id", None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, path string, start int").repartition(3)
    blocks = id_files.write_ids(docs, path, scratch, block_tokens=50)
    got = sorted(id_files.read_ids(blocks, scratch).collect(), key=lambda r: r.start)
    library = Tokenizer.from_file(path)
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.doc_id for r in got] == [r[0] for r in want]
    assert sorted(map(str, (r.ids for r in got))) == sorted(str([*library.encode(t or "", add_special_tokens=False).ids, 2]) for _, t, _, _ in rows)
    assert [r.start for r in got] == [sum(p.n_tokens for p in got[:i]) for i in range(len(got))]
    assert all(r.n_tokens == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in got)
    assert blocks.count() > 2


def test_empty_table(spark, scratch, path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert id_files.read_ids(id_files.write_ids(empty, path, scratch), scratch).collect() == []


def test_every_document_of_the_table(spark, data_dir, path):
    tables, library = f"{data_dir}/sf0.001", Tokenizer.from_file(path)
    got, start = {r.doc_id: r for r in id_files.written_ids(spark, tables, path).collect()}, 0
    for row in spark.read.parquet(f"{tables}/documents.parquet").orderBy("doc_id").collect():
        ids = [*library.encode(row.text or "", add_special_tokens=False).ids, 2]
        found = got[row.doc_id]
        assert (found.start, found.n_tokens, found.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
