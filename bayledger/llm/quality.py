"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages and only the bag has a label. A small network
encodes every passage, a gated attention learns which passages decide, and the
weighted sum of the encodings gives the document's score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from bayledger.llm.common import read_table
from bayledger.llm.labelled import held_out, labelled_sample

PASSAGE = 400
#: Bytes of text encoded at a time.
BLOCK = 2500 * PASSAGE
#: Characters that form a class of their own; then digits, capitals, small letters, other ASCII and other bytes.
SINGLE = b" \n.,!?|#$%&*"
KINDS = len(SINGLE) + 5
FEATURES = KINDS * KINDS


def _kinds() -> np.ndarray:
    table = np.full(256, KINDS - 1, np.int64)
    table[:128] = KINDS - 2
    table[ord("0"):ord("9") + 1], table[ord("A"):ord("Z") + 1], table[ord("a"):ord("z") + 1] = (len(SINGLE) + i for i in range(3))
    table[list(SINGLE)] = range(len(SINGLE))
    return table


KIND_OF = _kinds()


def passages(text: bytes) -> np.ndarray:
    """A row for each 400 bytes: square roots of how often one kind of character follows another."""
    kinds = KIND_OF[np.frombuffer(text, np.uint8)]
    n = max(1, -(-len(kinds) // PASSAGE))
    if len(kinds) < 2:
        return np.zeros((1, FEATURES), np.float32)
    pairs = np.arange(len(kinds) - 1) // PASSAGE * FEATURES + kinds[:-1] * KINDS + kinds[1:]
    counts = np.bincount(pairs, minlength=n * FEATURES).reshape(n, FEATURES).astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Encoder, gated attention and output of the document score."""

    def __init__(self, width: int = 24, gate: int = 12, seed: int = 1):
        draw = np.random.default_rng(seed)
        shape = {"encode": (FEATURES, width), "encode0": (width,), "tanh": (width, gate), "gate": (width, gate), "weigh": (gate,),
                 "out": (width,), "out0": (1,)}
        self.p = {k: draw.normal(0, 0 if k.endswith("0") else 1 / np.sqrt(s[0]), s).astype(np.float32) for k, s in shape.items()}

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """All steps for the passages `x` of documents that begin at `starts`."""
        p, sizes = self.p, np.diff(np.r_[starts, len(x)])
        v = {"h": np.tanh(x @ p["encode"] + p["encode0"]), "doc": np.repeat(np.arange(len(starts)), sizes)}
        v["t"], v["g"] = np.tanh(v["h"] @ p["tanh"]), sigmoid(v["h"] @ p["gate"])
        e = (v["t"] * v["g"]) @ p["weigh"]
        most = np.maximum.reduceat(e, starts)
        e = np.exp(e - most[v["doc"]])
        total = np.add.reduceat(e, starts)
        v["a"], v["mass"] = e / total[v["doc"]], most + np.log(total)
        v["z"] = np.add.reduceat(v["h"] * v["a"][:, None], starts)
        v["score"] = sigmoid(v["z"] @ p["out"] + p["out0"])
        return v

    def gradients(self, x: np.ndarray, starts: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        p, v = self.p, self.forward(x, starts)
        d = (v["score"] - y) / len(y)
        dz = np.outer(d, p["out"])[v["doc"]]
        da = (dz * v["h"]).sum(1)
        de = v["a"] * (da - np.add.reduceat(v["a"] * da, starts)[v["doc"]])
        dt = np.outer(de, p["weigh"]) * v["g"] * (1 - v["t"] ** 2)
        dg = np.outer(de, p["weigh"]) * v["t"] * v["g"] * (1 - v["g"])
        dh = (dz * v["a"][:, None] + dt @ p["tanh"].T + dg @ p["gate"].T) * (1 - v["h"] ** 2)
        return {"encode": x.T @ dh, "encode0": dh.sum(0), "tanh": v["h"].T @ dt, "gate": v["h"].T @ dg,
                "weigh": (v["t"] * v["g"]).T @ de, "out": v["z"].T @ d, "out0": d.sum(keepdims=True)}

    def fit(self, texts: list[bytes], y: np.ndarray, steps: int = 250, rate: float = 0.02, decay: float = 1e-4) -> AttentionModel:
        """Adam over all documents at once."""
        bags = [passages(t) for t in texts]
        x, starts = np.concatenate(bags), np.cumsum([0] + [len(b) for b in bags[:-1]])
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        for step in range(1, steps + 1):
            for k, g in self.gradients(x, starts, y).items():
                g = g + decay * self.p[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                self.p[k] = (self.p[k] - rate * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
        return self

    def scores(self, texts: Iterable[bytes]) -> np.ndarray:
        """Of whole texts, in blocks of BLOCK bytes: a long text's blocks are weighed by the attention that each of them draws."""
        z, mass, held, size = [], [], [], 0

        def add() -> None:
            v = self.forward(np.concatenate([bag for _, bag in held]), np.cumsum([0] + [len(bag) for _, bag in held[:-1]]))
            for (i, _), part, weight in zip(held, v["z"], v["mass"]):
                total = np.logaddexp(mass[i], weight)
                z[i], mass[i] = z[i] * np.exp(mass[i] - total) + part * np.exp(weight - total), total

        for i, text in enumerate(texts):
            z.append(np.zeros(len(self.p["out"])))
            mass.append(-np.inf)
            for start in range(0, max(1, len(text)), BLOCK):
                block = text[start:start + BLOCK + 1]  # the last byte only follows another
                if held and size + len(block) > BLOCK:
                    add()
                    held, size = [], 0
                held.append((i, passages(block)[:BLOCK // PASSAGE]))
                size += len(block)
        if held:
            add()
        return sigmoid(np.array(z).reshape(-1, len(self.p["out"])) @ self.p["out"] + self.p["out0"])


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0, threshold: float = 0.3,
                  per_class: int = 1000) -> DataFrame:
    """(doc_id, held_out, score, predicted): how likely a document has quality label 1.

    The model is fitted on at most `per_class` labelled documents of each
    class, none of them held out, and scores every passage of every document.
    Scores say how likely label 1 is where labels are as common as in `labels`.
    A null text counts as empty, and an empty text has a score like any other.
    With no labels of one class, every score is the share of label 1 (0.5 with
    no labels). `doc_id` must be unique; only doc_id and text are read.
    """
    train = labels.where(~held_out(folds, fold) & F.col("quality").isin(0, 1))
    good, total = train.agg(F.coalesce(F.sum("quality"), F.lit(0)), F.count("*")).first()
    sample = labelled_sample(docs, labels, "quality", folds, fold, (per_class, per_class))
    y = np.array([label for _, label in sample], np.float32)
    scored = docs.select("doc_id", held_out(folds, fold).alias("held_out"), F.col("text").cast("binary"))
    if not len(y) or y.min() == y.max():
        return (scored.drop("text").withColumn("score", F.lit(good / total if total else 0.5))
                .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
    model = AttentionModel().fit([text for text, _ in sample], y)
    # The sample has more of the rarer class than the labels have.
    shift = np.log(max(good, 1) / max(total - good, 1)) - np.log(y.sum() / (len(y) - y.sum()))
    schema = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("score", pa.float64()), ("predicted", pa.int32())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = np.clip(model.scores(t.as_py() or b"" for t in batch.column(2)), 1e-9, 1 - 1e-9)
            s = sigmoid(np.log(p / (1 - p)) + shift)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(s), pa.array((s >= threshold).astype(np.int32))], schema=schema)

    return scored.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
