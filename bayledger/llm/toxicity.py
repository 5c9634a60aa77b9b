"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on passages of toxic texts and one
on ordinary text. Words of a new text are compressed with either: what the
toxic dictionary makes shorter reads like toxic text. How often the difference
exceeds each of a few thresholds, calibrated on labelled texts, gives the score.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from bayledger.llm.common import read_table
from bayledger.llm.labelled import held_out, labelled_sample

DICTIONARY_BYTES = 16384
#: Windows of ordinary texts, chosen at random, that train a dictionary.
ORDINARY_WINDOWS = 100_000
#: Bytes saved at which a window counts.
THRESHOLDS = (2, 3, 4, 5, 6, 8)
#: What surrounds the word of a window. zstandard looks for no match in the first and last bytes of its input and
#: stores very short inputs as they are; with the padding, a short word that only one dictionary holds still counts.
BEFORE, AFTER = b"\n ", b" " + b"|" * 12
#: Toxic passages start with so many bytes that are so many times more common in toxic texts.
STEMS = range(5, 9)
TIMES = 30
RIDGE = 0.001


def windows(text: bytes) -> list[bytes]:
    """Windows of one padded word, in lower case."""
    return [BEFORE + w + AFTER for w in text.lower().split()]


def stems(window: bytes) -> list[bytes]:
    """The beginnings of a window, by which toxic passages are found in toxic texts."""
    word = window[len(BEFORE) - 1:len(window) - len(AFTER) + 1]
    return [word[:n] for n in STEMS if n <= len(word)]


def dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary of DICTIONARY_BYTES trained on the samples, or made of them where they're too few or alike."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples * (1 + 100_000 // max(1, len(samples))))
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[-DICTIONARY_BYTES:] or b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


class Distance:
    """Bytes that the toxic dictionary saves on each window against the ordinary one."""

    def __init__(self, toxic: list[bytes], ordinary: list[bytes]):
        found = [Counter(p for t in texts for p in {p for w in set(windows(t)) for p in stems(w)}) for texts in (toxic, ordinary)]
        least = max(3, len(toxic) // 50)
        common = {p for p, n in found[0].items() if n >= least and n / len(toxic) > TIMES * (found[1][p] + 0.5) / len(ordinary)}
        passages = list(dict.fromkeys(w for t in toxic for w in windows(t) if common.intersection(stems(w))))
        usual = [w for t in ordinary for w in windows(t)]
        random.Random(1).shuffle(usual)
        self.parts = [dictionary(x).as_bytes() for x in (passages or [w for t in toxic for w in windows(t)], usual[:ORDINARY_WINDOWS])]
        self.open()

    def open(self) -> None:
        self.known: dict[bytes, int] = {}
        self.toxic, self.ordinary = (zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(x), write_content_size=False, write_dict_id=False).compress for x in self.parts)

    def __getstate__(self) -> list[bytes]:
        return self.parts

    def __setstate__(self, parts: list[bytes]) -> None:
        self.parts = parts
        self.open()

    def saved(self, window: bytes) -> int:
        if window not in self.known:
            if len(self.known) > 500_000:
                self.known.clear()
            self.known[window] = len(self.ordinary(window)) - len(self.toxic(window))
        return self.known[window]

    def features(self, text: bytes) -> np.ndarray:
        """For a text: the most saved, how many windows and what share of them reach each threshold, and the length."""
        found = np.array([self.saved(w) for w in windows(text)] or [0])
        reach = [(found >= t).sum() for t in THRESHOLDS]
        top = np.sort(np.partition(found, -3)[-3:] if len(found) > 3 else found)
        return np.array([top[-1], top.mean(), *np.log1p(reach), *np.sqrt(np.array(reach) / len(found)), np.log(len(found))])


class ToxicityModel:
    """Dictionaries and calibration.

    Each half of the texts has its own dictionaries and is measured with those
    of the other half to calibrate. A score takes the mean of both measurements,
    so that it rests on the same dictionaries as its calibration.
    """

    def __init__(self, sample: list[tuple[bytes, int]], odds: float):
        toxic, ordinary = ([t for t, label in sample if label == k] for k in (1, 0))
        halves = [(toxic[i::2] or toxic, ordinary[i::2] or ordinary) for i in (0, 1)]
        self.distances = [Distance(*half) for half in halves]
        x, y = [], []
        for distance, (other_a, other_b) in zip(self.distances, halves[::-1]):
            x += [distance.features(t) for t in other_a + other_b]
            y += [1] * len(other_a) + [0] * len(other_b)
        x, y = np.array(x), np.array(y)
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-9
        x = np.c_[np.ones(len(x)), (x - self.mean) / self.scale]
        self.weights = np.zeros(x.shape[1])
        for _ in range(40):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            curve = (x * (p * (1 - p))[:, None]).T @ x / len(y) + RIDGE * np.eye(x.shape[1])
            self.weights -= np.linalg.solve(curve, x.T @ (p - y) / len(y) + RIDGE * self.weights)
        self.weights[0] += np.log(odds) - np.log(y.sum() / (len(y) - y.sum()))

    def score(self, text: bytes) -> float:
        x = (np.mean([d.features(text) for d in self.distances], axis=0) - self.mean) / self.scale
        return float(1 / (1 + np.exp(-np.clip(self.weights[0] + x @ self.weights[1:], -30, 30))))


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 3, fold: int = 1, threshold: float = 0.7,
                   toxic_texts: int = 400, ordinary_texts: int = 1600, training: DataFrame | None = None,
                   keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """(doc_id, held_out, score, predicted): how likely a document has toxic label 1.

    Dictionaries and thresholds are fitted on at most `toxic_texts` and
    `ordinary_texts` labelled documents, none of them held out; every window of
    every document is then compared. The labelled texts come from `training`,
    or from `docs` without it. `keep` names the columns of docs to return with
    the scores. A null text counts as empty, and an empty
    text has a score like any other. With no labels of one class, every score
    is the share of label 1 (0 with no labels). `doc_id` must be unique.
    """
    train = labels.where(~held_out(folds, fold) & F.col("toxic").isin(0, 1))
    toxic, total = train.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    sample = labelled_sample(docs if training is None else training, labels, "toxic", folds, fold, (ordinary_texts, toxic_texts))
    added = "held_out boolean, score double, predicted int"
    kept = docs.select(*keep)
    scored = docs.select(F.struct(*keep).alias("kept"), held_out(folds, fold).alias("held_out"), F.col("text").cast("binary").alias("text"))
    if len({label for _, label in sample}) < 2:
        score = toxic / total if total else 0.0
        return scored.select("kept.*", "held_out", F.lit(score).alias("score"), F.lit(int(score >= threshold)).alias("predicted"))
    model = ToxicityModel(sample, toxic / max(1, total - toxic))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            s = np.array([model.score(t.as_py() or b"") for t in batch.column(2)], float)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(s), pa.array((s >= threshold).astype(np.int32))],
                                             ["kept", "held_out", "score", "predicted"])

    return scored.mapInArrow(score, f"kept {kept.schema.simpleString()}, {added}").select("kept.*", "held_out", "score", "predicted")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
