"""The warehouse ledger, typed for reporting.

Raw rows carry the month as a timestamp and amounts as doubles that may be
NaN. Reports need a month date and exact money, so this is the one place
where the ledger is typed; every report starts from `typed_ledger`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import clean_money, month_start
from .tables import write_month_partitions

LEDGER_COLUMNS = ["location", "monthdt", "account", "account_num", "value", "controllable"]

# Hidden column carrying the raw month timestamp. A filter on the typed month
# (a derived value) cannot reach the Parquet scan; a filter on this column
# can, so report scopes add a matching predicate on it.
RAW_MONTH = "_raw_monthdt"


def typed_ledger(raw: DataFrame, extra: tuple[str, ...] = (),
                 keep_raw_month: bool = False) -> DataFrame:
    """One row per raw row, repeats kept: month as a date, value as decimal(18,2).

    `extra` raw columns (such as source_file or loaded_at) are carried
    unchanged; `keep_raw_month` adds the raw month timestamp as RAW_MONTH for
    scan-level month filters.
    """
    return raw.select(
        F.col("location"),
        month_start("monthdt").alias("monthdt"),
        F.col("account"),
        F.col("account_num").cast("int").alias("account_num"),
        clean_money("value").alias("value"),
        F.col("controllable"),
        *[F.col(c) for c in extra],
        *([F.col("monthdt").alias(RAW_MONTH)] if keep_raw_month else []),
    )


def write_typed_ledger(ledger: DataFrame, path: str) -> None:
    """Write the typed ledger partitioned by month, so month filters prune files.

    See `write_month_partitions`: months are spread over many tasks, and a
    rerun after a stop leaves the same table.
    """
    write_month_partitions(ledger, path)


# Typed ledger over the raw table, for checking `typed_ledger` in DuckDB.
LEDGER_LOAD_SQL = """
SELECT location,
       CAST(date_trunc('month', monthdt) AS DATE) AS monthdt,
       account,
       account_num,
       CASE WHEN isfinite(value) THEN CAST(value AS DECIMAL(18,2)) END AS value,
       controllable
FROM ledger
"""
