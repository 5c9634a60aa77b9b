"""From raw documents to a training stream.

Each stage takes the documents that the stage before it kept and returns a
table of its own, which `run` stores under the shared checkpoint folder:
toxic documents go, exact and near copies shrink to one document, documents
with benchmark passages go, and the rest is put in training order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from bayledger.llm.common import read_table
from bayledger.llm.decontamination import contaminated
from bayledger.llm.exact_dedup import mark_duplicates
from bayledger.llm.near_duplicates import near_duplicate_groups
from bayledger.llm.source_mix import training_order
from bayledger.llm.toxicity import score_toxicity
from bayledger.session import in_checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is under 0.7; the classifier learns from the folder's labelled documents."""
    whole = docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"))
    scores = score_toxicity(whole, read_table(spark, folder, "labels"), training=read_table(spark, folder, "documents"), keep=["document"])
    return scores.where("predicted = 0").select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each text: of equal texts, the largest doc_id."""
    return docs.join(mark_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the smallest doc_id, of each group linked by five-word shingles with a similarity of 0.8 or more."""
    copies = near_duplicate_groups(docs, words=5, percent=80).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    leaks = contaminated(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training stream: documents by training position, some of them twice, to the sources' target weights."""
    return training_order(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents; each result is written as Parquet and read by the next stage."""
    docs, place = read_table(spark, folder, "documents"), in_checkpoint_dir(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
