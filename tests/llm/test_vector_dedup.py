"""Similar vectors against comparing every pair."""

import numpy as np

from tabulon.llm.vector_dedup import similar_vectors


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("tabulon.llm.vector_dedup.BLOCK_ROWS", 100)
    draw = np.random.default_rng(3)
    x = draw.normal(size=(900, 32))
    x[300:600] = x[:300] + draw.normal(size=(300, 32)) * draw.uniform(0.05, 0.5, (300, 1))
    x[600:850] = x[0] + draw.normal(size=(250, 32)) * 0.2  # one large group of near copies
    x[850:860] = x[5]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(2000, None, ""), (2001, [0.0] * 32, ""), (2002, [float("nan")] * 32, ""), (2003, [None, *[1.0] * 31], ""), (2004, [], ""), (2005, [1.0, 2.0], ""), (2006, [2.0, 4.0], ""), (2007, [float("inf")] * 32, "")]
    got = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, home string").repartition(4)).collect()}
    units = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    label = np.arange(len(x))
    while (new := np.minimum(label, np.where(linked, label, len(x)).min(1))).tolist() != label.tolist():
        label = new
    assert [got[i].n_links for i in range(900)] == linked.sum(1).tolist()
    assert [got[i].component_id for i in range(900)] == label.tolist()
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert [(got[i].n_links, got[i].component_id) for i in range(2000, 2008)] == [(0, i) for i in range(2000, 2005)] + [(1, 2005), (1, 2005), (0, 2007)]


def test_empty_table(spark):
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
