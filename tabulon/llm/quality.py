"""Quality classifier by attention-based multiple-instance learning.

A document is a bag of passages.  Each passage is encoded from what it looks
like: its bytes and its words.  Gated attention weighs the passages, and the
weighted encoding gives the score.  Attention and encoder learn together from
labels of whole documents, on a bounded sample.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.session import ship_package

#: Bytes of a passage, and labelled documents to learn from.
PASSAGE_BYTES, SAMPLE_DOCUMENTS = 2000, 6000
HIDDEN, ATTENTION, PASSES, RATE = 24, 12, 12, 0.01
#: Scores from here on mean good quality.
ACCEPTED = 0.3
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
FEATURES = 96 + 32 + 6


def passages(text: str) -> np.ndarray:
    """One row of features per passage of a text; an empty text is one empty passage.

    Shares of the printable ASCII characters and of groups of other bytes, then
    word length, lines, capitals, repeated neighbours, distinct words and length.
    """
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    count = max(1, -(-len(data) // PASSAGE_BYTES))
    out = np.zeros((count, FEATURES), np.float32)
    if not len(data):
        return out
    kind = np.where(data < 32, 96 + (data == 10), np.where(data < 128, data.astype(np.int64) - 32, 98 + (data >> 3) - 16))
    part = np.arange(len(data)) // PASSAGE_BYTES
    out[:, :128] = np.bincount(part * 128 + kind, minlength=count * 128).reshape(count, 128)
    size = out[:, :128].sum(1, keepdims=True)
    # Words as sums of powers of their letters: equal words have equal sums.
    gap = (data == 32) | (data == 10)
    starts = np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]]))
    if len(starts):
        mixed = np.where(gap, 0, (_LOWER[data].astype(np.uint64) + 7) * np.uint64(0x9E3779B97F4A7C15))
        place = np.arange(len(data)) - starts[np.maximum(np.searchsorted(starts, np.arange(len(data)), "right") - 1, 0)]
        words = np.add.reduceat(mixed * (place.astype(np.uint64) * np.uint64(2) + np.uint64(1)), starts)
        own = starts // PASSAGE_BYTES
        each = np.maximum(np.bincount(own, minlength=count), 1)
        same = np.concatenate([[False], words[1:] == words[:-1]])
        distinct = own[np.unique(words + own.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03), return_index=True)[1]]
        out[:, 128] = size[:, 0] / each / 10
        out[:, 129] = np.bincount(own, same, count) / each * 5
        out[:, 130] = np.bincount(distinct, minlength=count) / each
    out[:, :128] = np.sqrt(out[:, :128] / size)
    out[:, 131] = out[:, 33:59].sum(1)
    out[:, 132] = np.log1p(size[:, 0]) / 8
    out[:, 133] = 1
    return out


def encoded(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(features of all passages, first passage of each text)."""
    bags = [passages(t) for t in texts]
    return np.concatenate(bags), np.cumsum([0, *map(len, bags[:-1])])


def forward(model: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """Scores of the bags, with what learning needs."""
    owner = np.repeat(np.arange(len(starts)), np.diff([*starts, len(x)]))
    h = np.tanh(((x - model["mean"]) / model["spread"]) @ model["encode"])
    t, g = np.tanh(h @ model["look"]), 1 / (1 + np.exp(-h @ model["gate"]))
    raw = (t * g) @ model["weigh"]
    e = np.exp(raw - np.maximum.reduceat(raw, starts)[owner])
    a = e / np.add.reduceat(e, starts)[owner]
    z = np.add.reduceat(a[:, None] * h, starts)
    score = 1 / (1 + np.exp(-np.clip(z @ model["out"] + model["bias"], -30, 30)))
    return {"owner": owner, "h": h, "t": t, "g": g, "a": a, "z": z, "score": score}


def learn(x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Fit encoder, gated attention and output by gradient descent (Adam) on the log loss."""
    draw = np.random.default_rng(0)
    model = {"encode": draw.normal(0, 0.1, (FEATURES, HIDDEN)), "look": draw.normal(0, 0.3, (HIDDEN, ATTENTION)), "gate": draw.normal(0, 0.3, (HIDDEN, ATTENTION)), "weigh": draw.normal(0, 0.3, ATTENTION), "out": draw.normal(0, 0.3, HIDDEN), "bias": np.zeros(1)}
    fixed = {"mean": x.mean(0), "spread": x.std(0) + 0.02}
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in model.items()}
    ends, step = np.append(starts[1:], len(x)), 0
    for _ in range(PASSES):
        order = draw.permutation(len(starts))
        for chosen in np.array_split(order, max(1, len(order) // 64)):
            own = np.concatenate([np.arange(starts[i], ends[i]) for i in chosen])
            first = np.cumsum([0, *(ends[chosen] - starts[chosen])[:-1]])
            part, f = x[own], forward(model | fixed, x[own], first)
            d = (f["score"] - labels[chosen]) / len(chosen)
            dz = d[:, None] * model["out"]
            da = (dz[f["owner"]] * f["h"]).sum(1)
            dw = f["a"] * (da - np.add.reduceat(f["a"] * da, first)[f["owner"]])
            dt = dw[:, None] * model["weigh"] * f["g"] * (1 - f["t"] ** 2)
            dg = dw[:, None] * model["weigh"] * f["t"] * f["g"] * (1 - f["g"])
            dh = (f["a"][:, None] * dz[f["owner"]] + dt @ model["look"].T + dg @ model["gate"].T) * (1 - f["h"] ** 2)
            gradient = {"encode": ((part - fixed["mean"]) / fixed["spread"]).T @ dh, "look": f["h"].T @ dt, "gate": f["h"].T @ dg, "weigh": (f["t"] * f["g"]).T @ dw, "out": f["z"].T @ d, "bias": d.sum(keepdims=True)}
            step += 1
            for k, v in gradient.items():
                m, s = moments[k]
                m += 0.1 * (v - m)
                s += 0.001 * (v * v - s)
                model[k] -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return model | fixed


def fit(docs: DataFrame, labels: DataFrame, label: str, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE_DOCUMENTS) -> dict[str, np.ndarray] | None:
    """Learn from up to `sample` labelled documents, drawn by a hash of their text; None without any.

    Only ids and hashes are sorted and shuffled; texts are then read for the drawn ids
    alone.  Rows with a null text, id or label teach nothing, a repeated id once.
    """
    known = labels.select(labels[id_col].alias("id"), labels[label].cast("double").alias("label")).filter("label IS NOT NULL")
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).filter("text IS NOT NULL")

    def describe(batches):
        for whole in batches:
            for a in range(0, whole.num_rows, 500):
                batch = whole.slice(a, 500)
                bags = [passages(t).astype(np.float32).tobytes() for t in batch.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column("hash"), batch.column("label"), pa.array(bags, pa.binary())], ["hash", "label", "bag"])

    hashes = texts.select("id", F.xxhash64("text").alias("hash"))
    drawn = hashes.join(known, "id").orderBy("hash", "id", "label").limit(sample).dropDuplicates(["id"])
    # At most `sample` rows of three numbers, so every task can hold them.
    fetched = texts.withColumn("hash", F.xxhash64("text")).join(F.broadcast(drawn), ["id", "hash"]).dropDuplicates(["id"])
    rows = fetched.select("hash", "label", "text").mapInArrow(describe, "hash long, label double, bag binary").toArrow()
    rows = rows.sort_by([("hash", "ascending"), ("label", "ascending")])
    if not rows.num_rows:
        return None
    bags = [np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in rows.column("bag").to_pylist()]
    return learn(np.concatenate(bags), np.cumsum([0, *map(len, bags[:-1])]), rows.column("label").to_numpy())


def score(docs: DataFrame, model: dict[str, np.ndarray] | None, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add each text's score from 0 to 1; a null text counts as empty; without a model all score 0.5."""
    from pyspark.sql import types as T

    ship_package(docs.sparkSession)
    schema = T.StructType([f for f in docs.schema if f.name != score_col] + [T.StructField(score_col, T.DoubleType())])

    def run(batches):
        for whole in batches:
            for a in range(0, whole.num_rows, 500):
                batch = whole.slice(a, 500)
                texts = [t or "" for t in batch.column(text_col).to_pylist()]
                found = np.full(len(texts), 0.5) if model is None else forward(model, *encoded(texts))["score"]
                columns = {n: c for n, c in zip(batch.schema.names, batch.columns) if n != score_col}
                yield pa.RecordBatch.from_pydict(columns | {score_col: pa.array(found, pa.float64())})

    return docs.mapInArrow(run, schema)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document with a model that learnt from four fifths of the labels."""
    ship_package(spark)
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit(docs.filter(~held_out), spark.read.parquet(f"{tables}/labels.parquet"), "quality")
    scored = score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
