"""Removal of long passages that repeat across documents.

Every window of `width` words gets a Rabin-Karp hash. Spark gathers the hashes
by bucket, and each window that also starts in a document with a smaller id is
marked. Marked windows merge into maximal intervals of words, which are cut out.

Each block of documents settles its own repeats first and sends one document
per hash; what is settled is gathered by document. So a passage shared by a
third of the corpus stays spread out. Two different windows agree in their 64-bit hash with a chance of about one in
2**64 for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from bayledger.llm.common import (PACKED, RollingHash, WordHashes, blocks, bucket_count, by_id, mixed, packed, read_table,
                                  row_batch, unpacked)

PACKED_ARROW = pa.schema([("bucket", pa.int32()), ("decided", pa.bool_()), ("ids", pa.binary()),
                          ("counts", pa.binary()), ("hashes", pa.binary())])
REPEATS_ARROW = pa.schema([("doc_id", pa.int64()), ("hashes", pa.binary())])
RESULT_ARROW = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                          ("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())), ("kept", pa.string())])


def repeated_windows(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, hashes): windows that also start in a document with a smaller id, in parts for each document."""
    buckets = bucket_count(docs)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, rolling = WordHashes(), RollingHash()
        for ids, hashes in blocks(batches, lambda text: rolling.windows(words.of(text.split()), width)):
            order = np.argsort(hashes, kind="stable")
            ordered, owner = hashes[order], ids[order]
            starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
            later = np.empty(len(ids), bool)
            later[order] = owner > np.repeat(owner[starts], np.diff(np.r_[starts, len(ids)]))
            rows = [*packed(ids[~later], hashes[~later], False, buckets, "<u8"),
                    *packed(ids[later], hashes[later], True, buckets, "<u8", mixed(ids[later].view(np.uint64)))]
            yield row_batch(rows, PACKED_ARROW)

    def meet(rows: pa.Table) -> pa.Table:
        decided = np.asarray(rows["decided"])
        ids, hashes = unpacked(rows.filter(pa.array(~decided)), "<u8")
        order = np.argsort(hashes)
        ids, hashes = ids[order], hashes[order]
        if len(ids):
            starts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
            later = ids > np.repeat(np.minimum.reduceat(ids, starts), np.diff(np.r_[starts, len(ids)]))
            ids, hashes = ids[later], hashes[later]
        known_ids, known = unpacked(rows.filter(pa.array(decided)), "<u8")
        found = by_id(np.r_[ids, known_ids], np.r_[hashes, known])
        return pa.table([pa.array(found[0], pa.int64()), pa.array([x.tobytes() for x in found[1]], pa.binary())],
                        schema=REPEATS_ARROW)

    return (docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(emit, PACKED)
            .groupBy("bucket").applyInArrow(meet, "doc_id long, hashes binary"))


def remove_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """Cuts every passage of `width` words or more that a document with a smaller id has too.

    Returns doc_id, n_words, n_removed, starts and ends (the removed intervals
    of words, end exclusive) and kept (the other words, joined by one space).
    Windows are judged on the input, not on what is left. Repeats within one
    document stay. A null or empty text, or one under `width` words, loses
    nothing. `doc_id` must be unique; columns other than doc_id and text are not read.
    """
    docs = docs.select("doc_id", "text")
    repeats = repeated_windows(docs, width).groupBy("doc_id").agg(F.collect_list("hashes").alias("hashes"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed, rolling = WordHashes(), RollingHash()
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                words = (text.as_py() or b"").split()
                starts = ends = np.empty(0, np.int32)
                kept, removed = words, 0
                if found:
                    windows = rolling.windows(hashed.of(words), width)
                    at = np.flatnonzero(np.isin(windows, np.frombuffer(b"".join(found), "<u8")))
                    breaks = np.flatnonzero(np.diff(at) > width)
                    starts, ends = at[np.r_[0, breaks + 1]], at[np.r_[breaks, len(at) - 1]] + width
                    removed = int((ends - starts).sum())
                    kept = [w for a, b in zip(np.r_[0, ends], np.r_[starts, len(words)]) for w in words[a:b]]
                rows.append((doc_id, len(words), removed, starts, ends, b" ".join(kept).decode("utf-8", "replace")))
            yield row_batch(rows, RESULT_ARROW)

    return (docs.select("doc_id", F.col("text").cast("binary")).join(repeats, "doc_id", "left")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, starts array<int>, ends array<int>, kept string"))


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words before, words removed as repeated passages of 50 words or more, and the digest of the rest."""
    found = remove_repeated_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept"), 256).alias("kept_sha256"))
