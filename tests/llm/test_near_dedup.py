"""Near-duplicate groups against comparing every pair."""

import random

import pytest

from tabulon.llm import near_dedup
from tabulon.llm.components import components
from tabulon.llm.near_dedup import near_copies


def shingles(text, width):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def groups(rows, width):
    sets, root = [shingles(t, width) for _, t in rows], list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                root[find(i)] = find(j)
    return [min(rows[j][0] for j in range(len(rows)) if find(j) == find(i)) for i in range(len(rows))], sets


def test_groups_equal_brute_force(spark):
    draw = random.Random(5)
    base = [[f"w{draw.randrange(900)}" for _ in range(draw.choice([3, 12, 60, 300]))] for _ in range(40)]
    texts = [None, "", "  \n", "one", "ONE", "one two", "long " * 60_000]  # made-up odd rows
    for words in base:
        for _ in range(draw.choice([1, 1, 2, 7])):
            own = list(words)
            for _ in range(draw.randrange(0, max(1, len(own) // 20) + 1)):
                own[draw.randrange(len(own))] = f"new{draw.randrange(99)}"
            texts.append(" ".join(own))
    rows = [(i + 10, t) for i, t in enumerate(texts)]
    expected, sets = groups(rows, 2)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, class string").repartition(4, "doc_id")
    got = {r.doc_id: r for r in near_copies(docs, width=2).collect()}
    assert {i: got[i].component_id for i, _ in rows} == {i: c for (i, _), c in zip(rows, expected)}
    assert [got[i].n_shingles for i, _ in rows] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


@pytest.mark.parametrize("block", [256, 7])
def test_pairs_among_others_nearly_as_similar(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_CLASSES", block)
    draw, rows = random.Random(3), []
    for family in range(6):
        passage = [f"f{family}w{i}" for i in range(260)]
        for pair in range(15):
            own = [f"p{family}.{pair}.{i}" for i in range(14)]
            for one in range(2):
                rows.append((len(rows), " ".join(passage + own + [f"x{family}.{pair}.{one}.{i}" for i in range(draw.choice([28, 29, 30]))])))
    expected, _ = groups(rows, 1)
    assert len(set(expected)) > 60
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_copies(docs, width=1).collect()} == dict(enumerate(expected))


def test_repeated_rows_leave_one(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, None), (2, None)], "doc_id long, text string")
    got = near_copies(docs, width=2).collect()
    assert sorted((r.n_shingles, r.kept) for r in got) == [(0, True), (0, True), (2, False), (2, False), (2, True)]
    assert near_copies(docs.limit(0)).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    assert dict(components(links).collect()) == {i: 0 for i in range(61)} | {100: 100, 101: 100}
