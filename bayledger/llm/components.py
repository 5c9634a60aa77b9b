"""Connected components of a link table that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from bayledger.llm.common import saved, unsized


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes in links (a, b) but the smallest of each component, which names it.

    Each node and its smaller neighbours are linked to the smallest of them,
    and that link then goes one step further down, until only stars are left.
    Neighbours are reduced to their minimum and joined back, never gathered,
    so a node may have any number of links.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v")
    while True:
        # Stored apart, so that adaptive execution can split the joins where a node has very many links.
        least = saved(edges.groupBy("u").agg(F.min("v").alias("m")))
        nearer = edges.join(least, "u").select(F.expr("if(v = m, u, v)").alias("u"), F.col("m").alias("v"), F.expr("v <> m").alias("open"))
        further = least.select(F.col("u").alias("v"), F.col("m").alias("next"))
        edges = unsized(saved(nearer.join(further, "v", "left").groupBy("u", F.coalesce("next", "v").alias("v"))
                              .agg(F.max(F.col("open") | F.col("next").isNotNull()).alias("open"))))
        if not edges.agg(F.max("open")).first()[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
