"""Exact deduplication against a plain dictionary."""

import hashlib
from collections import defaultdict

import pytest

from tabulon.llm.exact_dedup import mark_copies

ROWS = [(i, f"text {i % 17}" if i % 3 else f"single {i}", "x") for i in range(200)]
ROWS += [(900, None, None), (901, "", None), (902, " ", None), (903, "long " * 50_000, None), (904, "long " * 50_000, None), (None, "text 1", None), (905, "twice", None), (905, "twice", None)]


@pytest.mark.parametrize("bits", [2**17, 2**27])
def test_one_row_of_each_text_stays(spark, bits):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, group_size string").repartition(5, "doc_id")
    got = mark_copies(docs, bits=bits).collect()
    groups = defaultdict(list)
    for i, text, _ in ROWS:
        groups[text or ""].append(i)
    assert len(got) == len(ROWS)
    for r in got:
        own = groups[r.text or ""]
        assert r.text_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()
        assert (r.keep_id, r.group_size) == (max(own, key=lambda i: -1 if i is None else i), len(own))
    assert sorted(r.text or "" for r in got if r.kept) == sorted(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_empty_table(spark):
    assert mark_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
