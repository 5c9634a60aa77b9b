"""Mixing sources to target weights along a training run, with DataFrame functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from bayledger.llm.common import WORD_PATTERN, read_table, saved

PER_BUCKET = 4096


def source_targets(sized: DataFrame, weights: Sequence[float], slopes: Sequence[float], share: float,
                   max_passes: float) -> DataFrame:
    """(source, source_size, target, slope) for each source.

    Sources in code point order, null last, take `weights` and `slopes` in
    turn. Together they get `share` times all words; no source gets more than
    `max_passes` times its own, and what is over goes to the others by weight.
    Filling sources by ascending limit per weight finds the final level at once.
    """
    def turn(values: Sequence[float]) -> Column:
        return F.get(F.array(*[F.lit(float(x)) for x in values]), (F.col("rank") - 1) % len(values))

    everything = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("weight"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
               .withColumns({"weight": turn(weights), "slope": turn(slopes), "cap": F.col("source_size") * max_passes,
                             "budget": F.sum("source_size").over(everything) * share}))
    level = ((F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    sources = sources.withColumn("full", level * F.col("weight") >= F.col("cap"))
    left = F.col("budget") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    return sources.select("source", "source_size", "slope", F.when(F.col("full"), F.col("cap")).otherwise(
        left * F.col("weight") / F.nullif(open_weight, F.lit(0.0))).alias("target"))


def time_of(done: Column, slope: Column) -> Column:
    """When a source has given the fraction `done` of its words, if its rate is 1 + slope * (2t - 1) at time t."""
    rise = F.lit(1.0) - slope
    return F.when(F.abs(slope) < 1e-9, done).otherwise(
        (F.sqrt(F.greatest(rise * rise + slope * done * 4, F.lit(0.0))) - rise) / (slope * 2))


def training_positions(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), slopes: Sequence[float] = (-0.5, 0.0, 0.5),
                       share: float = 1.5, max_passes: int = 2, seed: int = 7) -> DataFrame:
    """When each document is trained on, for a mix whose source rates change over the run.

    Returns doc_id, size (words), source_size, target (words the mix wants from
    the source) and positions, one time from 0 to 1 for each pass over the
    document; an empty list leaves it out. Every source runs through its
    documents in a hashed order, again from the start where its target exceeds
    its size, and stops at the document that crosses the target. A document's
    place in that order, inverted through the source's integrated rate, is its
    time. Null and empty texts have size 0; a null source is a source of its
    own. The same rows and seed give the same mix. `doc_id` must be unique.

    Running word counts come from hashed buckets of about 4,096 documents, so
    a source with a third of all rows is spread over many tasks.
    """
    sized = saved(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
                              .cast("long").alias("size"), F.xxhash64(F.lit(seed), "doc_id").alias("order")))
    buckets = max(1, sized.count() // PER_BUCKET)
    sized = sized.withColumn("bucket", F.pmod("order", F.lit(buckets)))
    sources = source_targets(sized, weights, slopes, share, max_passes)
    offsets = (sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
               .withColumn("offset", F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words"))
               .join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
               .select(F.col("source").alias("name"), F.col("bucket").alias("part"), "offset", "source_size", "target", "slope"))
    within = Window.partitionBy("source", "bucket").orderBy("order", "doc_id")
    placed = (sized.withColumn("before", F.sum("size").over(within) - F.col("size"))
              .join(offsets, F.col("source").eqNullSafe(F.col("name")) & (F.col("bucket") == F.col("part"))))
    middle = F.col("offset") + F.col("before") + F.col("size") / 2
    places = F.transform(F.sequence(F.lit(0), F.lit(max_passes - 1)), lambda k: middle + k * F.col("source_size"))
    return placed.select("doc_id", "size", "source_size", "target", F.transform(
        F.filter(places, lambda at: at < F.col("target")),
        lambda at: time_of(at / F.col("target"), F.col("slope"))).alias("positions"))


def training_order(docs: DataFrame, **options: object) -> DataFrame:
    """The documents in training order: every column, plus `position`; a document trained on twice comes twice.

    A column of that name in the input is replaced. Rows are sorted by range,
    so that reading the files in order gives the training stream.
    """
    positions = training_positions(docs, **options).select("doc_id", F.explode("positions").alias("position"))
    return docs.drop("position").join(positions, "doc_id").orderBy("position", "doc_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document, beside its source's size and target.

    Sorted by range of each document's first position; documents left out come last.
    """
    found = training_positions(read_table(spark, folder, "documents"))
    return found.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.size("positions")).alias("taken"), "positions").orderBy(
                            F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
