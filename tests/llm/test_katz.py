"""The backoff model against a plain dictionary version, and its probabilities' sum."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tabulon.llm import katz


def plain_model(texts):
    """log10 probability of a text by the same definitions, one token at a time."""
    single, pair = Counter(), Counter()
    for t in texts:
        own = katz.words(t)
        single.update(own)
        pair.update(zip([None, *own], own))
    times = lambda c: katz.discounts([0, *(sum(v == r for v in c.values()) for r in range(1, katz.RELIABLE + 2))])
    d1, d2, n = times(single), times(pair), sum(single.values())
    cut = lambda c, d: c * (d[c] if c <= katz.RELIABLE else 1.0)
    known = {w: cut(c, d1) / n for w, c in single.items()}
    unknown = 1 - sum(known.values())
    after = defaultdict(dict)
    for (h, w), c in pair.items():
        after[h][w] = c

    def p(h, w):
        low = known.get(w, unknown)
        if h not in after:
            return low
        seen, total = after[h], sum(after[h].values())
        mass = sum(cut(c, d2) for c in seen.values())
        scale = 1.0 if total - mass > 1e-9 * total else total / (total + 1)
        if w in seen:
            return scale * cut(seen[w], d2) / total
        return low * (1 - scale * mass / total) / (1 - sum(known[x] for x in seen))

    return p, set(known)


@pytest.mark.parametrize("share", [10_000, 50])
def test_scores_equal_a_plain_version(spark, monkeypatch, share):
    monkeypatch.setattr(katz, "SPLIT_SHARE", share)
    draw = random.Random(4)
    vocabulary = [f"W{int(draw.paretovariate(0.8))}" for _ in range(300)]
    texts = [None, "", " \n", "never Seen\x0bbefore", "é É"] + [" ".join(draw.choices(vocabulary, k=draw.randrange(1, 60))) for _ in range(200)]
    rows = [(i, t, i % 7 != 0, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, train string").repartition(3, "doc_id")
    p, known = plain_model([t or "" for _, t, learn, _ in rows if learn])
    contexts = [None, *list(known)[:20]]
    assert all(math.isclose(sum(p(h, w) for w in [*known, "?"]), 1, rel_tol=1e-9) for h in contexts)
    got = {r.doc_id: r for r in katz.score_texts(docs, F.col("learn")).collect()}
    assert len(got) == len(rows)
    for i, t, _, _ in rows:
        own = katz.words(t or "")
        assert (got[i].n_tokens, got[i].n_known) == (len(own), sum(w in known for w in own))
        assert math.isclose(got[i].score, sum(math.log10(p(h, w)) for h, w in zip([None, *own], own)), rel_tol=1e-9), i


def test_context_whose_pairs_are_all_frequent(spark, monkeypatch):
    monkeypatch.setattr(katz, "SPLIT_SHARE", 1)
    texts = ["left right"] * 10 + ["up down", "up up down", "left", "left left", "left up", "left down", "left new"]
    docs = spark.createDataFrame([(i, t, i < 12) for i, t in enumerate(texts)], "doc_id long, text string, learn boolean")
    p, known = plain_model(texts[:12])
    assert math.isclose(sum(p(b"left", w) for w in [*known, "?"]), 1, rel_tol=1e-9)
    for r in katz.score_texts(docs, F.col("learn")).collect():
        own = katz.words(texts[r.doc_id])
        assert math.isclose(r.score, sum(math.log10(p(h, w)) for h, w in zip([None, *own], own)), rel_tol=1e-9), texts[r.doc_id]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    assert [r.n_known for r in katz.score_texts(docs, F.lit(False)).collect()] == [0, 0, 0]
    assert katz.score_texts(docs.limit(0), F.lit(True)).collect() == []
