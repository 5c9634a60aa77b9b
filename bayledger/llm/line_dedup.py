"""Removal of lines that repeat across documents, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from bayledger.llm.common import read_table, saved

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character unchanged."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def split_lines(text: Column) -> Column:
    """The lines of a text; null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def without_positions(lines: Column, dropped: Column) -> Column:
    """`lines` without the ascending zero-based positions `dropped`: the stretches between them, put together."""
    bounds = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
    stretches = F.transform(F.array(F.struct(lines.alias("lines"), bounds.alias("bounds"))), lambda x: F.flatten(
        F.transform(F.sequence(F.lit(1), F.size(x.bounds) - 1),
                    lambda i: F.slice(x.lines, F.get(x.bounds, i - 1) + 2,
                                      F.get(x.bounds, i) - F.get(x.bounds, i - 1) - 1))))
    return F.get(stretches, F.lit(0))


def drop_repeated_lines(docs: DataFrame, min_length: int = 10, max_documents: int = 1) -> DataFrame:
    """Drops lines whose key occurs in more than `max_documents` documents, except in the smallest doc_id that has it.

    A line's key is the line stripped of blanks, A-Z lower-cased; keys under
    `min_length` characters are left alone. Returns doc_id, n_lines, n_dropped
    and kept (the other lines in order). A null or empty text is one empty
    line. `doc_id` must be unique; columns other than doc_id and text are not read.

    Keys travel as two 64-bit hashes. They are counted with partial sums, so a
    line found in a third of all documents stays spread out, and the join back
    leaves skewed hashes to adaptive execution.
    """
    docs = docs.select("doc_id", "text")
    lines = docs.select("doc_id", F.posexplode(split_lines(F.col("text"))).alias("at", "line"))
    lines = lines.select("doc_id", "at", lower_ascii(F.btrim("line", F.lit(BLANKS))).alias("key"))
    keys = (lines.where(F.length("key") >= min_length)
            .select("doc_id", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")))
    if max_documents == 1:
        counted = keys.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        repeated = counted.where("first < last")
    else:
        counted = keys.groupBy("h1", "h2", "doc_id").agg(F.lit(1).alias("one")).groupBy("h1", "h2")
        repeated = counted.agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where(F.col("n") > max_documents)
    # Stored apart, so that adaptive execution can split the join where a line is very common.
    repeated = saved(repeated.select("h1", "h2", "first"))
    dropped = (keys.join(repeated, ["h1", "h2"]).where("doc_id > first")
               .groupBy("doc_id").agg(F.array_sort(F.collect_list("at")).alias("dropped")))
    lines, dropped_at = split_lines(F.col("text")), F.col("dropped")
    return (docs.join(dropped, "doc_id", "left")
            .select("doc_id", F.size(lines).cast("long").alias("n_lines"),
                    F.coalesce(F.size(dropped_at), F.lit(0)).cast("long").alias("n_dropped"),
                    F.when(dropped_at.isNull(), F.coalesce("text", F.lit("")))
                    .otherwise(F.array_join(without_positions(lines, dropped_at), "\n")).alias("kept")))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines, lines dropped because an earlier document has them, and the digest of what stays."""
    found = drop_repeated_lines(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
