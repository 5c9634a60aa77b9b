"""Exact duplicates by distributed radix partitioning, most significant bytes first."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from bayledger.llm.common import read_table, saved

FIRST_DIGIT = 64
GROWTH = 16


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size) of every document whose whole text occurs more than once.

    Documents are split by successive stretches of bytes, 64 first and 16
    times longer each time, until each group has one member or has ended.
    Only stretches are compared; no digest decides equality. A group ends when
    its stretch is shorter than asked for, which equal stretches share.
    Groups are counted with partial sums and joined back, so a text that a
    third of the corpus shares stays spread out.
    """
    left = docs.select("doc_id", F.lit(0).cast("long").alias("part"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("rest"))
    start, width, ended = 1, FIRST_DIGIT, []
    while True:
        digit = left.withColumn("digit", F.substring("rest", start, width))
        # Stored apart, so that adaptive execution can split the join where a group is very large.
        shared = saved(digit.groupBy("part", "digit").agg(F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id"))
                       .where("group_size > 1"))
        split = saved(digit.join(shared, ["part", "digit"])
                      .select("doc_id", "keep_id", "group_size", (F.octet_length("digit") < width).alias("ended"),
                              F.when(F.octet_length("digit") == width, F.col("rest")).alias("rest")))
        ended.append(split.where("ended").select("doc_id", "keep_id", "group_size"))
        left = split.where("not ended").select("doc_id", F.col("keep_id").alias("part"), "rest")
        if left.isEmpty():
            return reduce(DataFrame.unionAll, ended)
        start, width = start + width, width * GROWTH


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """Adds keep_id, group_size and kept to doc_id: of equal texts, the largest doc_id stays.

    Null text counts as empty, and all empty texts are equal. `doc_id` must be
    unique; columns other than doc_id and text are not read.
    """
    return (docs.select("doc_id").join(duplicate_groups(docs), "doc_id", "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.coalesce(F.col("keep_id") == F.col("doc_id"), F.lit(True)).alias("kept")))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it, the number of copies and the digest of its text."""
    docs = read_table(spark, folder, "documents")
    digests = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return mark_duplicates(docs).join(digests, "doc_id")
