"""Benchmark passages in training documents, found even where words were replaced.

Fixed masks over a span of words choose the words that count; the others are
ignored, so a hit survives replaced words. In items shorter than the span, all
words count. Hits join test and training hashes, and the words around each hit
are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from bayledger.llm.common import BASE, WordHashes, bit_filter, in_filter, mixed, read_table, row_batch, saved

#: 1: the word counts, 0: it is ignored. Whichever two of 13 words or one of 12 are replaced, one mask still fits somewhere.
MASKS = ("10110011011", "11010110101", "10011111001", "11110000111")
SPAN = len(MASKS[0])
#: Items of fewer words match nothing: phrases that short stand in many documents by chance.
SHORTEST = 5
WINDOW = 13
EDGE = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def plain(word: bytes) -> bytes:
    """The word in lower case without punctuation around it."""
    return (word.lower() if word.isascii() else word.decode("utf-8", "replace").lower().encode()).strip(EDGE)


def seeds(words: np.ndarray, masks: Iterable[str]) -> list[np.ndarray]:
    """For each mask, the hash of the words that count at every position where it fits."""
    found = []
    for mask in masks:
        total = np.full(max(0, len(words) - len(mask) + 1), int(mask, 2), np.uint64)
        for i, counts in enumerate(mask):
            if counts == "1":
                total = total * np.uint64(BASE) + words[i:i + len(total)]
        found.append(mixed(total))
    return found


def test_seeds(benchmark: DataFrame) -> DataFrame:
    """(item_id, words, seeds, places) of every benchmark item of at least SHORTEST words."""
    schema = pa.schema([("item_id", pa.int64()), ("words", pa.list_(pa.int64())), ("seeds", pa.list_(pa.int64())),
                        ("places", pa.list_(pa.int32()))])

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = WordHashes(plain)
        for batch in batches:
            rows = []
            for item_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = hashed.of([w for w in (text.as_py() or b"").split() if plain(w)])
                if len(words) >= SHORTEST and item_id is not None:
                    found = seeds(words, MASKS if len(words) >= SPAN else ["1" * len(words)])
                    rows.append((item_id, words.view(np.int64), np.concatenate(found).view(np.int64),
                                 np.tile(np.arange(len(found[0]), dtype=np.int32), len(found))))
            yield row_batch(rows, schema)

    return (benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(emit, "item_id long, words array<long>, seeds array<long>, places array<int>"))


def stretches(docs: DataFrame, bits: np.ndarray, masks: list[str]) -> DataFrame:
    """(doc_id, start, words, seeds, places): the stretches of documents around words whose seed is in the filter."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("words", pa.list_(pa.int64())),
                        ("seeds", pa.list_(pa.int64())), ("places", pa.list_(pa.int32()))])
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed, bits = WordHashes(plain, remember=500_000), shared.value
        empty = hashed[b""]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = hashed.of((text.as_py() or b"").split())
                words = words[words != empty]
                found = seeds(words, masks)
                hits = []
                for values in found:
                    hits.append(np.flatnonzero(in_filter(bits, values.view(np.int64))))
                places = np.concatenate(hits)
                if not len(places):
                    continue
                values = np.concatenate([v[h] for v, h in zip(found, hits)])
                order = np.argsort(places, kind="stable")
                places, values = places[order], values[order]
                for part in np.split(np.arange(len(places)), np.flatnonzero(np.diff(places) > WINDOW) + 1):
                    start = max(0, int(places[part[0]]) - WINDOW)
                    end = int(places[part[-1]]) + SPAN + WINDOW
                    rows.append((doc_id, start, words[start:end].view(np.int64), values[part].view(np.int64),
                                 (places[part] - start).astype(np.int32)))
            yield row_batch(rows, schema)

    return (docs.select("doc_id", F.col("text").cast("binary"))
            .mapInArrow(emit, "doc_id long, start int, words array<long>, seeds array<long>, places array<int>"))


def contaminated(docs: DataFrame, benchmark: DataFrame, least_matches: int = 11) -> DataFrame:
    """(doc_id, item_id, matches, start, end): documents that hold part of a benchmark item.

    A document holds an item if `least_matches` of some 13 words in line with
    each other agree (of all its words for an item of 11 or 12), or if it has all
    words of an item of 5 to 10 in a row. Words are compared in lower
    case without punctuation around them; `start` and `end` count such words
    and bound the part in line with the item. Items under 5 words, and null or
    empty texts, match nothing. One row for each pair, the best match.
    Columns other than the ids and texts are not read.
    """
    items = saved(test_seeds(benchmark).distinct())
    short = items.select(F.size("words").alias("n")).where(F.col("n") < SPAN).distinct().collect()
    parts = saved(stretches(docs, bit_filter(items.select(F.explode("seeds").alias("value"))), [*MASKS, *("1" * n for n, in short)]))
    pairs = lambda df: df.select(F.explode(F.arrays_zip("seeds", "places")).alias("hit"), "*")
    tests = pairs(items).select("item_id", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("there"), F.size("words").alias("length"))
    shifts = (pairs(parts).select("doc_id", "start", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("here"))
              .join(tests, "seed").select("doc_id", "start", "item_id", "length", (F.col("here") - F.col("there")).alias("shift")).distinct())
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("matches", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for x in batch.to_pylist():
                here, test, shift = np.array(x["words"]), np.array(x["item"]), x["shift"]
                a, width = max(0, shift), min(WINDOW, len(test))
                same = here == test[a - shift:a - shift + len(here)]
                if len(here) >= width:
                    sums = np.r_[0, np.cumsum(same)]
                    matches = int((sums[width:] - sums[:-width]).max())
                    if matches >= (least_matches if width >= SPAN else width):
                        rows.append((x["doc_id"], x["item_id"], matches, x["start"] + a, x["start"] + a + len(here)))
            yield row_batch(rows, schema)

    # Only the words in line with the item go on: a repetitive stretch is in line with it in many ways.
    aligned = F.slice("words", F.greatest("shift", F.lit(0)) + 1, F.col("length") + F.least("shift", F.lit(0)))
    found = (shifts.join(parts.select("doc_id", "start", "words"), ["doc_id", "start"])
             .select("doc_id", "start", "shift", "item_id", aligned.alias("words"))
             .join(items.select("item_id", F.col("words").alias("item")), "item_id")
             .select("doc_id", "start", "shift", "words", "item_id", "item")
             .mapInArrow(compare, "doc_id long, item_id long, matches int, start int, end int"))
    return (found.groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("matches", "start", "end")).alias("best")).select("doc_id", "item_id", "best.*"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold benchmark passages, with the items."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
