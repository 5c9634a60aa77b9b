"""Training rows for the text classifiers, and which rows are held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training: the checksum of its id leaves `fold` when divided by `folds`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int, per_class: tuple[int, int],
                    longest: int = 40_000) -> list[tuple[bytes, int]]:
    """Up to `per_class` (text, label) of labels 0 and 1, none held out, for fitting in the driver.

    Rows are chosen by a hash of their id. Texts over `longest` bytes are left
    out of training, which bounds the sample to a known size.
    """
    chosen = [labels.where((F.col(label) == value) & ~held_out(folds, fold)).select("doc_id", F.col(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class[value]) for value in (0, 1)]
    sample = F.broadcast(chosen[0].unionAll(chosen[1]))
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(sample, "doc_id").where(F.octet_length("text") <= longest)
    return [(bytes(text), int(value)) for _, text, value in sorted(rows.collect())]
