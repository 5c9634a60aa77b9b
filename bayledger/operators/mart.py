"""Wide store-month fact table for analysts: ledger subtotals and operating
metrics side by side, one row per store and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import expressions as sx
from .cost_classes import CONTROLLABLE, UNCONTROLLABLE, class_map
from .dims import bounded_broadcast
from .scope import PSEUDO_LOCATIONS, filter_pseudo_locations
from .totals import range_total_or_null

MART_COLUMNS = ["location", "month", "revenue", "cogs", "gross_profit", "labor",
                "four_wall_expenses", "four_wall_ebitda", "controllable", "uncontrollable",
                "cash", "cars", "emp_hours", "pmix", "big5", "bay_time", "workdays", "aro",
                "cpd", "lhpc", "ebitda_per_car"]


def ledger_totals(ledger: DataFrame, cost_classes: DataFrame, keys=(),
                  excluded=PSEUDO_LOCATIONS) -> DataFrame:
    """Range totals per (keys, location, month) of store postings, as exact decimals.

    A total is NULL without postings in its range; the cost-class totals are
    NULL without P&L rows and 0 with P&L rows but none of that class. So the
    totals of two sets of postings add up to those of both sets together.
    """
    rows = (filter_pseudo_locations(ledger, excluded).filter(F.col("location").isNotNull())
            .join(bounded_broadcast(class_map(cost_classes)), "account", "left"))

    def class_total(cls):
        total = sx.range_total(7000, 7999, extra=f"cost_class = '{cls}'")
        return F.expr(f"CASE WHEN max(account_num >= 4000) THEN {total} END")

    return (rows.groupBy(*keys, "location", F.col("monthdt").alias("month"))
            .agg(range_total_or_null(4000, 4999).alias("revenue"),
                 range_total_or_null(5000, 5998).alias("cogs"),
                 range_total_or_null(6000, 6999).alias("labor"),
                 range_total_or_null(6000, 7999).alias("four_wall_expenses"),
                 range_total_or_null(1000, 1099).alias("cash"),
                 class_total(CONTROLLABLE).alias("controllable"),
                 class_total(UNCONTROLLABLE).alias("uncontrollable")))


LEDGER_TOTALS = ["revenue", "cogs", "labor", "four_wall_expenses", "cash", "controllable", "uncontrollable"]


def with_metrics(totals: DataFrame, wide: DataFrame, calendar: DataFrame, keys=()) -> DataFrame:
    """Mart rows from `ledger_totals` and the metrics of each (keys, location, month)."""
    ops_side = (wide.filter(F.col("location").isNotNull())
                .select(*keys, "location", "month", "cars", "emp_hours", "pmix", "big5", "bay_time"))
    wd = bounded_broadcast(calendar.select("month", "workdays"))
    both = totals.join(ops_side, [*keys, "location", "month"], "full").join(wd, "month", "left")
    # Differences in exact decimals, cast once.
    ebitda = "(revenue - cogs - four_wall_expenses)"
    return both.selectExpr(
        *keys, "location", "month", "CAST(revenue AS DOUBLE) AS revenue", "CAST(cogs AS DOUBLE) AS cogs",
        "CAST(revenue - cogs AS DOUBLE) AS gross_profit", "CAST(labor AS DOUBLE) AS labor",
        "CAST(four_wall_expenses AS DOUBLE) AS four_wall_expenses",
        f"CAST({ebitda} AS DOUBLE) AS four_wall_ebitda",
        "CAST(controllable AS DOUBLE) AS controllable",
        "CAST(uncontrollable AS DOUBLE) AS uncontrollable", "CAST(cash AS DOUBLE) AS cash",
        "cars", "emp_hours", "pmix", "big5", "bay_time", "workdays",
        f"{sx.div('revenue', 'cars')} AS aro", f"{sx.div('cars', 'workdays')} AS cpd",
        f"{sx.div('emp_hours', 'cars')} AS lhpc", f"{sx.div(ebitda, 'cars')} AS ebitda_per_car")


def store_month_mart(ledger: DataFrame, cost_classes: DataFrame, wide: DataFrame,
                     calendar: DataFrame, excluded=PSEUDO_LOCATIONS) -> DataFrame:
    """One row per store-month with a ledger row or a metrics row."""
    return with_metrics(ledger_totals(ledger, cost_classes, excluded=excluded), wide, calendar)


def mart_sql(postings: str = "SELECT * FROM l", key: str = "", keys: str = "") -> str:
    """The mart over `postings` in DuckDB; with a `key` column, once for each of its values in the table `keys`."""
    from .ops import wide_sql
    from .sql_views import with_views
    k, of_key, same = (f"{key}, ", f"b.{key}, ", f"lp.{key} = ws.{key} AND ") if key else ("", "", "")
    both = f"coalesce(lp.{key}, ws.{key}) AS {key}, " if key else ""
    return with_views(f"""cm AS (SELECT account, max(controllable) AS cls FROM cost_classes GROUP BY account
       HAVING count(DISTINCT controllable) + max(CASE WHEN controllable IS NULL THEN 1 ELSE 0 END) = 1),
lg AS (SELECT l.*, cm.cls FROM ({postings}) l LEFT JOIN cm ON cm.account = l.account WHERE l.location IS NOT NULL),
lp AS (SELECT {k}location, month,
  sum(coalesce(value, 0)) FILTER (WHERE account_num > 4000 AND account_num < 4999) AS revenue,
  sum(coalesce(value, 0)) FILTER (WHERE account_num > 5000 AND account_num < 5998) AS cogs,
  sum(coalesce(value, 0)) FILTER (WHERE account_num > 6000 AND account_num < 6999) AS labor,
  sum(coalesce(value, 0)) FILTER (WHERE account_num > 6000 AND account_num < 7999) AS fwe,
  sum(coalesce(value, 0)) FILTER (WHERE account_num > 1000 AND account_num < 1099) AS cash,
  CASE WHEN bool_or(account_num >= 4000) THEN coalesce(sum(value) FILTER (WHERE account_num > 7000
       AND account_num < 7999 AND cls = 'Controllable'), 0) END AS controllable,
  CASE WHEN bool_or(account_num >= 4000) THEN coalesce(sum(value) FILTER (WHERE account_num > 7000
       AND account_num < 7999 AND cls = 'Uncontrollable'), 0) END AS uncontrollable
  FROM lg GROUP BY {k}location, month),
wd AS ({wide_sql("SELECT * FROM m")}),
ws AS (SELECT * FROM wd{keys} WHERE location IS NOT NULL),
b AS (SELECT {both}coalesce(lp.location, ws.location) AS location, coalesce(lp.month, ws.month) AS month,
             lp.revenue, lp.cogs, lp.labor, lp.fwe, lp.cash, lp.controllable, lp.uncontrollable, ws.cars, ws.emp_hours, ws.pmix, ws.big5, ws.bay_time
      FROM lp FULL JOIN ws ON {same}lp.location = ws.location AND lp.month = ws.month)
SELECT {of_key}b.location, b.month, CAST(revenue AS DOUBLE) AS revenue, CAST(cogs AS DOUBLE) AS cogs,
  CAST(revenue - cogs AS DOUBLE) AS gross_profit, CAST(labor AS DOUBLE) AS labor,
  CAST(fwe AS DOUBLE) AS four_wall_expenses, CAST(revenue - cogs - fwe AS DOUBLE) AS four_wall_ebitda,
  CAST(controllable AS DOUBLE) AS controllable, CAST(uncontrollable AS DOUBLE) AS uncontrollable,
  CAST(cash AS DOUBLE) AS cash, cars, emp_hours, pmix, big5, bay_time, cal.workdays,
  CAST(revenue AS DOUBLE) / nullif(cars, 0) AS aro, cars / nullif(cal.workdays, 0) AS cpd,
  emp_hours / nullif(cars, 0) AS lhpc, CAST(revenue - cogs - fwe AS DOUBLE) / nullif(cars, 0) AS ebitda_per_car
FROM b LEFT JOIN cal ON cal.month = b.month""")


# The store-month mart, for checking `store_month_mart` in DuckDB.
STORE_MONTH_MART_SQL = mart_sql()
