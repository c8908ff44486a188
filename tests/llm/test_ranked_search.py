"""Ranked search against scoring every document."""

import math
import re

import numpy as np

from tabulon.llm import ranked_search
from tabulon.llm.ranked_search import BallTree, ranked_documents, search

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(65, 91)}


def plain(docs, items, count=10):
    """{(item, rank): (id, score)} by scoring all documents."""
    terms = [(i, _TERM.findall((t or "").translate(_LOWER))) for i, t in docs]
    n, total = sum(bool(t) for _, t in terms), sum(len(t) for _, t in terms)
    out, asked = {}, {}
    for item, text in items:
        asked.setdefault(item, set()).update(_TERM.findall((text or "").translate(_LOWER)))
    for item, wanted in asked.items():
        scores = {}
        for t in wanted:
            df = sum(t in own for _, own in terms)
            w = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
            for row, (_, own) in enumerate(terms):
                if tf := own.count(t):
                    scores[row] = scores.get(row, 0) + w * (10**9 * tf // (1000 * tf + 8 * (10 + 90 * len(own) * n // total)))
        best = sorted((-s, docs[row][0] is None, docs[row][0] or 0) for row, s in scores.items() if s)[:count]
        out |= {(item, rank): (None if missing else i, -s) for rank, (s, missing, i) in enumerate(best, 1)}
    return out


def test_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", 12)
    draw = np.random.default_rng(2)
    words = [f"w{i}" for i in range(40)] + ["École", "x-ray", "ÀB", "中文", "THE", "the"]
    text = lambda n: " ".join(words[i] for i in (draw.pareto(1, n) * 5).astype(int) % len(words))
    docs = [(i, text(int(draw.integers(1, 60)))) for i in range(400)] + [(i, "w1 w2 the") for i in range(500, 560)]
    docs += [(600, None), (601, ""), (602, "..."), (None, "w3 w3 w39"), (603, "w3 " * 5000), (500, "w1 w2 the")]
    items = [(i, text(6)) for i in range(12)] + [(3, "w30"), (50, None), (51, "unseen"), (None, "the The THE")]
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, score int, item int").repartition(3)
    got = search(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.item_id, r.rank): (r.doc_id, r.score) for r in got} == plain(docs, items)


def test_bounds_cover_all_rows():
    draw = np.random.default_rng(4)
    dense = draw.integers(0, 10**6, (300, 25)) * (draw.random((300, 25)) < 0.3)
    dense[:, 0] += 1
    dense[100:200] = dense[0]
    rows, terms = np.nonzero(dense)
    tree = BallTree(np.bincount(rows), terms, dense[rows, terms], 25)
    weights = draw.integers(0, 9000, (7, 25))
    bounds, exact = tree.bounds(weights), weights @ dense.T
    leaves = [(node, below) for node, below in enumerate(tree.below) if not isinstance(below, tuple)]
    assert sorted(np.concatenate([rows for _, rows in leaves]).tolist()) == list(range(300))
    assert all((exact[:, rows] <= bounds[:, [node]]).all() for node, rows in leaves) and len(leaves) > 10


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(docs, items).collect() == []
    assert search(spark.createDataFrame([(1, "a")], "doc_id long, text string"), items.limit(0)).collect() == []


def test_benchmark_items(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{tables}/{n}.parquet").select(i, "text").collect()] for n, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert {(r.item_id, r.rank): (r.doc_id, r.score) for r in ranked_documents(spark, tables).collect()} == plain(docs, items)
