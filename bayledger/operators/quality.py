"""Data-quality reports on the books.

The statements never check that a balance sheet balances, and restated
postings can arrive months after their month; these reports make both
visible per store and month before statements are published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import expressions as sx
from ..functions.columns import MONEY
from .statements import BALANCE_RANGE_LINES

# Balance subtotals that make up total assets and total liabilities and equity.
ASSET_LINES = (1199, 1498, 1699, 1998)
LIABILITY_EQUITY_LINES = (2099, 2200, 2798, 2998, 3998)

# A difference smaller than half a cent counts as balanced.
BALANCE_TOLERANCE = 0.005

# A posting is late when it is loaded this many months or more after the
# first day of its month (that is, after the month following it has ended).
LATE_AFTER_MONTHS = 2


def balance_check(ledger: DataFrame) -> DataFrame:
    """Per store and month with balance rows: total assets, total liabilities
    and equity (the same open ranges as the balance sheet), their
    difference and whether they agree."""
    ranges = {n: (lo, hi) for n, _, lo, hi in BALANCE_RANGE_LINES}
    assets = " + ".join(sx.range_total(*ranges[n]) for n in ASSET_LINES)
    liab_eq = " + ".join(sx.range_total(*ranges[n]) for n in LIABILITY_EQUITY_LINES)
    totals = (ledger.filter(F.col("location").isNotNull() & (F.col("account_num") < 4000))
              .groupBy("location", F.col("monthdt").alias("month"))
              .agg(F.expr(assets).alias("_a"), F.expr(liab_eq).alias("_le")))
    return totals.selectExpr(
        "location", "month", "CAST(_a AS DOUBLE) AS total_assets",
        "CAST(_le AS DOUBLE) AS total_liabilities_and_equity",
        "CAST(_a - _le AS DOUBLE) AS difference",
        f"abs(_a - _le) < {BALANCE_TOLERANCE} AS balanced")


def late_postings(ledger: DataFrame) -> DataFrame:
    """Per location and month: postings, postings loaded late, their value and
    the latest load time. `ledger` is typed with its loaded_at column."""
    late = f"loaded_at >= CAST(add_months(monthdt, {LATE_AFTER_MONTHS}) AS TIMESTAMP_NTZ)"
    return (ledger.groupBy("location", F.col("monthdt").alias("month"))
            .agg(F.count(F.lit(1)).alias("postings"),
                 F.expr(f"count_if({late})").alias("late_postings"),
                 F.expr(f"CAST(coalesce(sum(CASE WHEN {late} THEN value END), 0) AS {MONEY})")
                 .alias("late_value"),
                 F.max("loaded_at").alias("last_loaded_at")))


def _balance_check_sql() -> str:
    ranges = {n: (lo, hi) for n, _, lo, hi in BALANCE_RANGE_LINES}

    def total(lines):
        return " + ".join(f"coalesce(sum(value) FILTER (WHERE account_num > {ranges[n][0]} "
                          f"AND account_num < {ranges[n][1]}), 0)" for n in lines)

    return f"""
WITH l AS (SELECT location, CAST(date_trunc('month', monthdt) AS DATE) AS month, account_num,
                  CASE WHEN isfinite(value) THEN CAST(value AS DECIMAL(18,2)) END AS value
           FROM ledger WHERE location IS NOT NULL AND account_num < 4000),
t AS (SELECT location, month, {total(ASSET_LINES)} AS a, {total(LIABILITY_EQUITY_LINES)} AS le
      FROM l GROUP BY location, month)
SELECT location, month, CAST(a AS DOUBLE) AS total_assets,
       CAST(le AS DOUBLE) AS total_liabilities_and_equity,
       CAST(a - le AS DOUBLE) AS difference, abs(a - le) < {BALANCE_TOLERANCE} AS balanced
FROM t"""


# Balance check per store and month, for checking `balance_check` in DuckDB.
BALANCE_CHECK_SQL = _balance_check_sql()

# Late postings per location and month, for checking `late_postings` in DuckDB.
LATE_POSTINGS_SQL = f"""
WITH l AS (SELECT location, CAST(date_trunc('month', monthdt) AS DATE) AS month, loaded_at,
                  CASE WHEN isfinite(value) THEN CAST(value AS DECIMAL(18,2)) END AS value
           FROM ledger)
SELECT location, month, count(*) AS postings,
       count(*) FILTER (WHERE loaded_at >= month + INTERVAL {LATE_AFTER_MONTHS} MONTH) AS late_postings,
       CAST(coalesce(sum(value) FILTER (WHERE loaded_at >= month + INTERVAL {LATE_AFTER_MONTHS} MONTH), 0)
            AS DECIMAL(18,2)) AS late_value,
       max(loaded_at) AS last_loaded_at
FROM l GROUP BY location, month"""


# Account ranges of the statements' subtotals. The bounds themselves are outside.
REPORTED_RANGES = [(1000, 1199), (1200, 1426), (1500, 1690), (1700, 1981), (2002, 2099), (2100, 2200), (2201, 2798),
                   (2900, 2998), (3000, 3998), (4000, 4999), (5000, 5998), (6000, 8990), (9000, 9199), (9200, 9980)]
_REPORTED = " OR ".join(f"(account_num > {low} AND account_num < {high})" for low, high in REPORTED_RANGES)


def unreported_accounts(ledger: DataFrame) -> DataFrame:
    """Accounts with amounts that no statement subtotal includes, and how much they hold.

    That is an account outside all ranges, on a bound of one, or without a number.
    """
    rows = ledger.filter(f"NOT coalesce({_REPORTED}, false) AND value IS NOT NULL")
    return rows.groupBy("account_num", "account").agg(
        F.count(F.lit(1)).alias("postings"), F.sum("value").cast("decimal(18,2)").alias("value"),
        F.min("monthdt").alias("first_month"), F.max("monthdt").alias("last_month"))


# Accounts outside the subtotals, for checking `unreported_accounts` in DuckDB.
UNREPORTED_ACCOUNTS_SQL = f"""
SELECT account_num, account, count(*) AS postings, CAST(sum(CAST(value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS value,
       CAST(date_trunc('month', min(monthdt)) AS DATE) AS first_month, CAST(date_trunc('month', max(monthdt)) AS DATE) AS last_month
FROM ledger WHERE isfinite(value) AND ({_REPORTED}) IS NOT TRUE GROUP BY ALL"""
