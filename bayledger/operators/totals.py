"""Account totals: the trial balance and sums over account-number ranges.

The trial balance (one row per location, month, account number and label)
is the base of every statement and KPI. It is a single partial-plus-final
aggregate over the ledger: map-side combining shrinks a hot store's millions
of postings to one row per account and month before the shuffle, so the
skew of the fact table never reaches a reducer.

Account-number ranges are open intervals: `S(4000, 4999)` sums accounts
4001 to 4998, so account 4000 itself is in no subtotal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import expressions as sx
from ..functions.columns import MONEY
from .scope import ResolvedScope, filter_scope


def trial_balance(ledger: DataFrame, keys=("location",)) -> DataFrame:
    """Sum of values per (keys, month, account_num, account).

    value is 0 when every posting is NULL; postings counts rows, repeats
    included. NULL keys form groups of their own.
    """
    return (ledger.groupBy(*keys, F.col("monthdt").alias("month"), "account_num", "account")
            .agg(F.coalesce(F.sum("value"), F.lit(0)).cast(MONEY).alias("value"),
                 F.count(F.lit(1)).alias("postings")))


def account_month_totals(ledger: DataFrame) -> DataFrame:
    """Trial balance in long form over the whole typed ledger."""
    return trial_balance(ledger).select("location", "month", "account_num", "account",
                                        "value", "postings")


def range_total(low: int, high: int, value: str = "value", num: str = "account_num",
                extra: str = "") -> Column:
    """S(low, high): sum of non-null values in the open range, 0 when none."""
    return F.expr(sx.range_total(low, high, value, num, extra))


def range_total_or_null(low: int, high: int, value: str = "value",
                        num: str = "account_num") -> Column:
    """R(low, high): sum in the open range with NULLs as 0; NULL without rows."""
    return F.expr(sx.range_total_or_null(low, high, value, num))


def account_total_or_null(number: int, value: str = "value", num: str = "account_num") -> Column:
    """acct(n): one account's sum, NULLs as 0; NULL when it has no rows."""
    return F.expr(sx.account_total_or_null(number, value, num))


def account_range_sum(ledger: DataFrame, rs: ResolvedScope, low: int = 4000,
                      high: int = 4999) -> DataFrame:
    """Monthly S(low, high) for the scope; one row per month of the scoped ledger."""
    return (filter_scope(ledger, rs)
            .groupBy(F.col("monthdt").alias("month"))
            .agg(range_total(low, high).cast(MONEY).alias("value")))


# Trial balance over the raw ledger, for checking `account_month_totals` in DuckDB.
ACCOUNT_MONTH_TOTALS_SQL = """
SELECT location, CAST(date_trunc('month', monthdt) AS DATE) AS month, account_num, account,
       CAST(coalesce(sum(CASE WHEN isfinite(value) THEN CAST(value AS DECIMAL(18,2)) END), 0)
            AS DECIMAL(18,2)) AS value,
       count(*) AS postings
FROM ledger
GROUP BY ALL
"""

# Revenue range S(4000, 4999) per month in the default scope, for checking
# `account_range_sum` in DuckDB.
ACCOUNT_RANGE_SUM_SQL = """
WITH l AS (SELECT CAST(date_trunc('month', monthdt) AS DATE) AS month, account_num,
                  CASE WHEN isfinite(value) THEN CAST(value AS DECIMAL(18,2)) END AS value
           FROM ledger
           WHERE location IS NULL OR location NOT IN ('Admin', 'Not Specified', 'Saranac')),
w AS (SELECT max(month) AS e FROM l)
SELECT month, CAST(coalesce(sum(value) FILTER (WHERE account_num > 4000 AND account_num < 4999), 0)
                   AS DECIMAL(18,2)) AS value
FROM l, w
WHERE month BETWEEN CAST(w.e - INTERVAL 12 MONTH AS DATE) AND w.e
GROUP BY month
"""
