"""Joins to small dimension tables.

A stored dimension (store list, calendars, account maps) is broadcast only
after its row count has been checked against a bound; above the bound the
join is left to the planner, which shuffles both sides on the key.

Tables derived from facts (one row per workbook file, per store, per month)
are not counted up front, which would cost an extra pass over the facts;
their joins are left to adaptive execution, which broadcasts a side only
when its measured shuffle output is under the adaptive broadcast threshold
and otherwise keeps the sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 500_000


_row_counts: dict = {}


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """`broadcast(df)` when it has at most `limit` rows, else `df` unchanged.

    Counting runs a job on the dimension only, never on a fact table, and
    at most `limit + 1` rows are counted. Counts are remembered per plan
    (its semantic hash) for the life of the process: a stale count can only
    change the join strategy, never the join's result.
    """
    key = (df.semanticHash(), limit)
    if key not in _row_counts:
        _row_counts[key] = df.limit(limit + 1).count()
    return F.broadcast(df) if _row_counts[key] <= limit else df
