"""Documents linked by the Jaccard similarity of their word shingles.

The join partitions the global order of shingles into fragments: the overlap
of a pair is counted in every fragment by itself, and the counts are summed.
Before that, four steps leave only pairs that may pass:

1. Documents with equal shingle sets form one class with one representative.
2. A document stays only if enough of its shingles occur elsewhere at all.
3. Two similar documents share one of their rarest common shingles.
4. Documents known to be connected are not compared again. First, everyone who
   shares a rare shingle is compared with one hub; only pairs still apart
   follow. A large group of near copies so costs links in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from bayledger.llm.common import (PACKED, RollingHash, WordHashes, bit_filter, blocks, bucket_count, by_id, in_filter, packed, read_table,
                                  release, row_batch, saved, unpacked, unsized)
from bayledger.llm.components import connected_components
from bayledger.llm.substring_dedup import PACKED_ARROW

#: Ranges of equal width that the order of shingle hashes is cut into.
FRAGMENTS = 8
#: Hubs stop, and all pairs still apart are compared, when under this share of the last comparisons with hubs gave a
#: link, or when so few comparisons are left for each rare shingle of a document.
PAYING, PAIRS_EACH = 0.05, 4


class Shingles:
    """Distinct 64-bit hashes of a text's word shingles, A-Z lower-cased."""

    def __init__(self, words: int):
        self.words, self.hashed, self.rolling = words, WordHashes(), RollingHash()

    def __call__(self, text: bytes) -> np.ndarray:
        found = self.hashed.of(text.lower().split())
        width = min(self.words, len(found))
        if not width:
            return np.empty(0, np.uint64)
        return np.unique(self.rolling.windows(found, width) + np.uint64(self.words - width))


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, h1, h2): the size of each document's shingle set and a 128-bit hash of the set."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("h1", pa.int64()), ("h2", pa.int64())])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(words)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = shingles(text.as_py() or b"")
                rows.append((doc_id, len(found), *np.frombuffer(xxhash.xxh3_128_digest(found.tobytes()), "<i8").tolist()))
            yield row_batch(rows, schema)

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(measure, "doc_id long, n_shingles long, h1 long, h2 long")


def shared_counts(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, shared): how many of a document's shingles other documents have too, never too few.

    Shingles travel as 32 bits beside their bucket, which may count a few too
    many; later steps compare whole hashes. Each block of documents settles the
    shingles that it holds twice and sends on one document for each.
    """
    buckets = bucket_count(docs)
    schema = pa.schema([("doc_id", pa.int64()), ("shared", pa.int64())])

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, hashes in blocks(batches, Shingles(words)):
            order = np.argsort(hashes, kind="stable")
            first = np.r_[True, hashes[order][1:] != hashes[order][:-1]]
            twice = ~first | np.r_[~first[1:], False]
            known, sent = np.sort(order[twice]), np.sort(order[first])
            already = np.zeros(len(ids), bool)
            already[known] = True
            lone, repeated = sent[~already[sent]], sent[already[sent]]
            rows = [*packed(ids[lone], hashes[lone], False, buckets, "<u4"),
                    *packed(ids[repeated], hashes[repeated], True, buckets, "<u4")]
            # What is settled here needs no hash: the documents' counts travel in the same form.
            owners, counts = np.unique(ids[known], return_counts=True)
            place = int(xxhash.xxh3_64_intdigest(owners.tobytes()) % buckets)
            rows.append((place, None, owners.tobytes(), counts.astype("<i4").tobytes(), b""))
            yield row_batch(rows, PACKED_ARROW)

    def meet(rows: pa.Table) -> pa.Table:
        kinds = [x.as_py() for x in rows["decided"]]
        pick = lambda kind: rows.filter(pa.array([x is kind for x in kinds]))
        (ids, hashes), (others, known) = unpacked(pick(False), "<u4"), unpacked(pick(True), "<u4")
        every = np.r_[hashes, known]
        order = np.argsort(every, kind="stable")
        same = every[order][1:] == every[order][:-1]
        again = np.zeros(len(every), bool)
        again[order] = np.r_[False, same] | np.r_[same, False] if len(every) else False
        settled = pick(None)
        owners, counts = (np.frombuffer(b"".join(x.as_buffer() for x in settled[name]), kind)
                          for name, kind in (("ids", "<i8"), ("counts", "<i4")))
        found = ids[again[:len(ids)]]
        doc_ids, sums = by_id(np.r_[found, owners], np.r_[np.ones(len(found), np.int64), counts])
        return pa.table([pa.array(doc_ids, pa.int64()), pa.array([int(x.sum()) for x in sums], pa.int64())], schema=schema)

    return (docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(emit, PACKED)
            .groupBy("bucket").applyInArrow(meet, "doc_id long, shared long")
            .groupBy("doc_id").agg(F.sum("shared").alias("shared")))


def shingle_rows(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, shingles): every document's shingle hashes."""
    schema = pa.schema([("doc_id", pa.int64()), ("shingles", pa.list_(pa.int64()))])

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(words)
        for batch in batches:
            yield row_batch([(doc_id, shingles(text.as_py() or b"").view(np.int64)) for doc_id, text in
                             zip(batch.column(0).to_pylist(), batch.column(1))], schema)

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(emit, "doc_id long, shingles array<long>")


def likely(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """(doc_id, text) without most documents that are not among `chosen`, so that their texts need not move for a join."""
    bits = docs.sparkSession.sparkContext.broadcast(bit_filter(chosen.select(F.col("doc_id").alias("value"))))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(in_filter(bits.value, batch.column(0).to_numpy())))

    return docs.select("doc_id", "text").mapInArrow(keep, "doc_id long, text string")


def fragment_overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b, n1, n2, overlap) for pairs (a, b): shingles in common, counted in each fragment of their order and summed."""
    cut = F.transform(F.sequence(F.lit(0), F.lit(FRAGMENTS - 1)), lambda f: F.filter(
        "shingles", lambda x: F.shiftrightunsigned(x, 61) == f))
    one = pairs.join(sets.withColumnsRenamed({"doc_id": "a", "n": "n1"}), "a").select("a", "b", "n1", F.posexplode(cut).alias("fragment", "one"))
    other = (sets.join(pairs.select(F.col("b").alias("doc_id")).distinct(), "doc_id")
             .select(F.col("doc_id").alias("b"), F.col("n").alias("n2"), F.posexplode(cut).alias("fragment", "other")))
    partial = one.join(other, ["b", "fragment"]).select("a", "b", "n1", "n2", F.size(F.array_intersect("one", "other")).alias("part"))
    return partial.groupBy("a", "b", "n1", "n2").agg(F.sum("part").alias("overlap"))


def linked_components(docs: DataFrame, sizes: DataFrame, words: int, percent: int) -> DataFrame | None:
    """(doc_id, component) of those documents of `sizes` (doc_id, n) that are similar enough to one with a smaller doc_id,
    by any number of steps; None without any."""
    needed = F.ceil(F.col("n") * percent / 100)
    active = saved(sizes.join(shared_counts(docs, words), "doc_id").where(F.col("shared") >= needed).select("doc_id"))
    rows = saved(shingle_rows(likely(docs, active).join(active, "doc_id"), words))
    tokens = rows.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    # Stored apart, so that adaptive execution can split the join where a shingle is very common.
    frequent = saved(tokens.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1"))
    ordered = saved(tokens.join(frequent, "shingle").groupBy("doc_id", "n").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("df", "shingle"))), lambda x: x["shingle"]).alias("order"))
                    .withColumn("m", F.size("order")).where(F.col("m") >= needed))
    # Of the shingles in common, the rarest stands early enough in both documents' orders.
    labelled = (ordered.select("doc_id", "n", "m", F.posexplode(F.slice("order", F.lit(1), (F.col("m") - needed + 1).cast("int"))).alias("at", "shingle"))
                .select("shingle", "doc_id", "n", "m", (F.col("m") - F.col("at")).alias("left"), F.col("doc_id").alias("component")))
    segments = ordered.select("doc_id", "n", F.col("order").alias("shingles"))

    def may_pass(n1: Column, left1: Column, n2: Column, left2: Column) -> Column:
        """At its first shingle in common, a pair has at most what is left of either order in common."""
        most = F.least(left1, left2)
        return most * 100 >= (n1 + n2 - most) * percent

    components, turn, paying, total = None, 0, True, 0
    while True:
        # The hub of a rare shingle has the fewest shingles of its own; later rounds take another by chance.
        rank = (F.col("n") - F.col("m") if turn == 0 else F.xxhash64(F.lit(turn), "doc_id"))
        lists = saved(labelled.groupBy("shingle").agg(
            F.count("*").alias("k"), F.min("component").alias("low"), F.max("component").alias("high"),
            F.min_by(F.struct("doc_id", "n", "left", "component"), F.struct(rank, "doc_id")).alias("hub")).where("low <> high"))
        # Documents that share a shingle and are all connected stay so: only the other lists go on.
        open_lists = saved(labelled.join(lists.select("shingle", "k", "hub"), "shingle"))
        apart = open_lists.where("component <> hub.component")
        size, comparisons = open_lists.agg(F.count("*"), F.sum(F.when(F.expr("component <> hub.component"), F.col("k")))).first()
        if not size:
            break
        total = total or size
        last = not paying or comparisons <= PAIRS_EACH * total
        if last:
            other = open_lists.select("shingle", *[F.col(x).alias(x + "2") for x in ("doc_id", "n", "left", "component")])
            pairs = apart.select("shingle", "doc_id", "n", "left", "component").join(other, "shingle").where(
                (F.col("component") != F.col("component2")) & may_pass(F.col("n"), F.col("left"), F.col("n2"), F.col("left2")))
            pairs = pairs.select(F.least("doc_id", "doc_id2").alias("a"), F.greatest("doc_id", "doc_id2").alias("b"))
        else:
            pairs = apart.where(may_pass(F.col("n"), F.col("left"), F.col("hub.n"), F.col("hub.left"))).select(
                F.col("doc_id").alias("a"), F.col("hub.doc_id").alias("b"))
        pairs = saved(pairs.distinct())
        compared = saved(fragment_overlaps(pairs, segments).select(
            "a", "b", (F.col("overlap") * 100 >= (F.col("n1") + F.col("n2") - F.col("overlap")) * percent).alias("similar")))
        found = compared.where("similar").select("a", "b")
        tried, gained = compared.agg(F.count("*"), F.count_if("similar")).first()
        turn, paying = turn + 1, gained > PAYING * tried
        if gained:
            links = found if components is None else components.toDF("a", "b").unionAll(found)
            components = connected_components(links).withColumnRenamed("node", "doc_id")
        if last:
            break
        labelled = open_lists.select("shingle", "doc_id", "n", "m", "left", "component")
        if gained:
            labelled = saved(labelled.drop("component").join(components, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")))
        labelled = unsized(labelled)
        del lists, open_lists, apart, pairs, compared, found
        release(docs.sparkSession)
    return components


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Two documents link when 100 times their common shingles reach `percent`
    times the union of both sets. `component_id` is the smallest doc_id that
    links lead to, the document's own included. A document with fewer than
    `words` words has all its words as its one shingle; without words (null,
    empty or blank text) it has none and links with nothing. `doc_id` must be
    unique; columns other than doc_id and text are not read.

    The result is the groups, not their links: documents already known to be in
    one group are not compared, so links are neither listed nor counted.
    """
    docs = docs.select("doc_id", "text")
    sets = saved(shingle_sets(docs, words))
    classes = sets.where("n_shingles > 0").groupBy("h1", "h2").agg(F.min("doc_id").alias("first"), F.first("n_shingles").alias("n_shingles"))
    firsts = saved(classes.select(F.col("first").alias("doc_id"), F.col("n_shingles").alias("n"), "h1", "h2"))
    components = linked_components(docs, firsts.select("doc_id", "n"), words, percent)
    labels = firsts.withColumn("component_id", F.col("doc_id"))
    if components is not None:
        labels = (firsts.join(components, "doc_id", "left")
                  .withColumn("component_id", F.coalesce("component", "doc_id")))
    return (sets.join(labels.select("h1", "h2", "component_id"), ["h1", "h2"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: 4-word shingles, similarity 0.85 or more."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), 4, 85)
