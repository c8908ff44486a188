"""The classifier tells made-up good texts from junk that it has not seen."""

import random

from tabulon.llm.quality import fit, score


def text(draw, good):
    words = ["".join(draw.choices("abcdefghij", k=draw.randrange(2, 9))) for _ in range(draw.randrange(20, 900))]
    return " ".join(words) if good else " ".join(w + draw.choice(["%%%", "***", "$$$"]) for w in words)


def test_held_out_accuracy(spark):
    draw = random.Random(8)
    rows = [(i, text(draw, i % 4 > 0), i % 4 > 0) for i in range(500)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, "x"), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(good)) for i, _, good in rows if i < 350] + [(900, 1), (5, None), (None, 0)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in score(docs, fit(docs, labels, "quality")).collect()}
    assert sum((got[i] >= 0.5) == good for i, _, good in rows if i >= 350) >= 147
    assert len(got) == 503 and all(0 <= s <= 1 for s in got.values())


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a", 7)], "doc_id long, text string, score int")
    assert fit(docs, spark.createDataFrame([], "doc_id long, quality int"), "quality") is None
    assert score(docs, None).collect()[0].score == 0.5


def test_sample_is_bounded_and_repeatable(spark):
    draw = random.Random(9)
    rows = [(i, text(draw, i % 2 > 0)) for i in range(60)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    once = fit(spark.createDataFrame(rows, "doc_id long, text string"), labels, "quality", sample=40)
    # Another order of rows changes nothing.
    again = fit(spark.createDataFrame(rows[::-1], "doc_id long, text string").repartition(5), labels, "quality", sample=40)
    assert all((once[k] == again[k]).all() for k in once)
