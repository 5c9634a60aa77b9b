"""SimHash fingerprints and the search for close ones, with DataFrame functions only.

Each term of a text, a word with the word after it, votes on 64 bits: by its
hash for or against each bit, with as many votes as it has characters. Texts
with most of their characters in the same terms get fingerprints that differ
in few bits. Block tables then find every fingerprint within a few bits of
another without comparing all of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from math import pi

from pyspark.sql import Column, DataFrame, functions as F

BITS = 64
#: Bits n and n + 32 of a hash are counted in one number, 32 bits for each, which suffices for texts under 2 GB.
HALF = BITS // 2
BOTH = (1 << HALF) + 1


def signed(value: int) -> int:
    """A 64-bit pattern as Spark's signed long."""
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprints(texts: DataFrame, by: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """(*by, fingerprint long): one row for each value of the columns `by`.

    Words are cut at blanks and taken unchanged. Equal texts have equal
    fingerprints. Null, empty and blank texts have fingerprint 0. Repeated rows
    vote together, which changes nothing where their texts are equal. Votes are
    added up before they are shuffled, so a text of any length sends one row.
    """
    words = F.split(F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(" \t\n\x0b\x0c\r")), r"[\x20\x09-\x0D]+")
    terms = (texts.select(*by, F.explode(F.arrays_zip(words.alias("word"), F.slice(words, F.lit(2), F.size(words)).alias("next"))).alias("term"))
             .select(*by, F.xxhash64("term.word", "term.next").alias("hash"),
                     (F.char_length("term.word") + F.coalesce(F.char_length("term.next"), F.lit(0))).cast("long").alias("votes")))
    sums = terms.groupBy(*by).agg(F.sum("votes").alias("total"), *[
        F.sum(F.shiftright("hash", n).bitwiseAND(F.lit(BOTH)) * F.col("votes")).alias(f"bits_{n}") for n in range(HALF)])

    def bit(n: int) -> Column:
        votes = F.col(f"bits_{n % HALF}")
        votes = F.shiftrightunsigned(votes, HALF) if n >= HALF else votes.bitwiseAND(F.lit((1 << HALF) - 1))
        return F.when(votes * 2 > F.col("total"), F.lit(signed(1 << n))).otherwise(F.lit(0).cast("long"))

    return sums.select(*by, reduce(Column.bitwiseOR, map(bit, range(BITS))).alias("fingerprint"))


def distance(one: Column, other: Column) -> Column:
    """In how many bits two fingerprints differ."""
    return F.bit_count(one.bitwiseXOR(other))


def likeness(one: Column, other: Column) -> Column:
    """The share of votes that two texts have in common, 0 to 1, as their fingerprints tell: the cosine of the angle between their votes."""
    return F.greatest(F.lit(0.0), F.cos(distance(one, other) * (pi / BITS)))


def close_fingerprints(searched: DataFrame, indexed: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """(fingerprint, close, distance): for each value of `fingerprint` in `searched`, all in `indexed` that differ in at most `radius` bits.

    The bits are cut into blocks. Two fingerprints that differ in `radius` bits
    agree in all but `radius` blocks, so there is one table for each choice of
    the blocks that agree, and each table is joined on those blocks. A pair
    counts in the first table that finds it. More blocks make longer keys, and
    so fewer comparisons, but more tables. Equal values are compared once,
    whatever number of rows has them; rows without a fingerprint find nothing.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError("needs 0 <= radius < blocks <= 64")
    cuts = [BITS * n // blocks for n in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [F.lit(signed(sum(chosen))) for chosen in combinations(parts, blocks - radius)]

    def tables(rows: DataFrame, name: str) -> DataFrame:
        return (rows.where("fingerprint is not null").select(F.col("fingerprint").alias(name)).distinct()
                .select(name, F.posexplode(F.array(*[F.col(name).bitwiseAND(m) for m in masks])).alias("block_table", "agreeing")))

    pairs = tables(searched, "fingerprint").join(tables(indexed, "close"), ["block_table", "agreeing"])
    differing = F.col("fingerprint").bitwiseXOR(F.col("close"))
    first = F.coalesce(*[F.when(differing.bitwiseAND(m) == 0, n) for n, m in enumerate(masks)])
    return (pairs.where((distance(F.col("fingerprint"), F.col("close")) <= radius) & (F.col("block_table") == first))
            .select("fingerprint", "close", distance(F.col("fingerprint"), F.col("close")).alias("distance")))


def count_close(searched: DataFrame, documents: DataFrame, radius: int = 3) -> DataFrame:
    """(doc_id, n_close): for each row of `searched` (doc_id, fingerprint), how many other rows of `documents` are within `radius` bits."""
    sizes = documents.groupBy("fingerprint").agg(F.count("*").alias("n"))
    found = (close_fingerprints(searched, sizes, radius).join(sizes.withColumnRenamed("fingerprint", "close"), "close")
             .groupBy("fingerprint").agg(F.sum("n").alias("n")))
    return (searched.join(found, "fingerprint", "left")
            .select("doc_id", F.greatest(F.lit(0), F.coalesce("n", F.lit(0)) - 1).cast("long").alias("n_close")))
