"""Hard negatives against scoring every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulon.llm.hard_negatives import hard_negatives, mined_negatives, segments, summaries


def plain(rows, anchor_ids, positives=5, negatives=5):
    """rows: (id, label, whole-numbered components)."""
    score = lambda a, b: int(np.dot(a[2].astype(object), b[2].astype(object)))
    out = set()
    for anchor in {r[0]: r for r in rows if r[0] in anchor_ids}.values():
        others = sorted(((-score(anchor, r), r[0], r[1]) for r in rows if r[0] != anchor[0] and len(r[2]) == len(anchor[2])))
        for p, positive, _ in [o for o in others if o[2] == anchor[1]][:positives]:
            fits = [o for o in others if o[2] != anchor[1] and -80 * p <= -100 * o[0] <= -100 * p]
            out |= {(anchor[0], positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fits[:negatives], 1)}
    return out


def test_equals_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr("tabulon.llm.hard_negatives.ANCHOR_VALUES", 250)
    draw = np.random.default_rng(5)
    x = draw.normal(size=(600, 13)).round(2)
    x[300:400] = x[0]  # ties
    x[400:500] += 2
    rows = [(i, int(draw.integers(0, 3)), v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(1000, None, x[0].tolist(), ""), (1010, 1, None, ""), (1020, 1, [None, *x[0, 1:].tolist()], ""), (1030, 1, [float("nan")] * 13, ""), (1040, 1, [float("inf")] * 13, ""), (1050, 1, [], "")]
    odd += [(1060, 1, [1.0, 2.0], ""), (1061, 1, [1.0, 2.0], ""), (1062, 2, [1.0, 1.9], ""), (None, 1, x[0].tolist(), "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>, size string").repartition(3)
    got = hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    whole = [(i, label, np.floor(256 * np.array(v)).astype(np.int64)) for i, label, v, _ in rows + odd[6:9]]
    assert len(got) == len(set(got)) > 500
    assert {tuple(r) for r in got} == plain(whole, {*range(0, 600, 10), 1060})


def test_repeated_anchor_counts_once(spark):
    rows = [(0, 1, [1.0, 1.0]), (0, 1, [1.0, 1.0]), (1, 1, [1.0, 0.5]), (2, 2, [0.5, 0.9]), (2, 2, [0.5, 0.9])]
    got = hard_negatives(spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>"), F.col("vec_id") == 0).collect()
    assert sorted((r.anchor_id, r.positive_id, r.rank, r.negative_id) for r in got) == [(0, 1, 1, 2), (0, 1, 2, 2)]


def test_bounds_hold():
    x = np.random.default_rng(1).integers(-99, 99, (50, 21)).astype(float)
    stored, at, exact, widths = summaries(x), 0, x @ x.T, []
    for starts in segments(21):
        mean, apart = stored[:, at : at + len(starts)], stored[:, at + len(starts) : at + 2 * len(starts)]
        at += 2 * len(starts)
        assert (abs(exact - mean @ mean.T) <= apart @ apart.T + 1e-6).all()
        widths.append((apart @ apart.T).mean())
    assert widths == sorted(widths, reverse=True) and at == stored.shape[1]


def test_empty_and_too_large(spark):
    schema = "vec_id long, label int, embedding array<double>"
    assert hard_negatives(spark.createDataFrame([], schema), F.lit(True)).collect() == []
    with pytest.raises(Exception, match="too large"):
        hard_negatives(spark.createDataFrame([(1, 1, [1e300])], schema), F.lit(True))


def test_every_hundredth_embedding(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    rows = [(r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, np.floor(256 * np.array(r.embedding, np.float64)).astype(np.int64)) for r in spark.read.parquet(f"{tables}/embeddings.parquet").filter("label IS NOT NULL AND embedding IS NOT NULL").collect()]
    assert {tuple(r) for r in mined_negatives(spark, tables).collect()} == plain(rows, {r[0] for r in rows if r[0] % 100 == 0})
