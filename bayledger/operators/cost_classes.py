"""Account label -> cost class (Controllable / Uncontrollable).

The map is maintained by hand, so it has exact repeats and labels given two
classes. Validation collapses repeats and puts a conflicting label in no
class; every report joins the validated map, which has one row per label,
so the join can never multiply ledger rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import expressions as sx
from ..functions.columns import MONEY
from .dims import bounded_broadcast

CONTROLLABLE = "Controllable"
UNCONTROLLABLE = "Uncontrollable"


def cost_class_load(cost_classes: DataFrame) -> DataFrame:
    """One row per exact label: its class, how many classes it was given, status."""
    c = F.col("controllable")
    classes = (F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))).cast("int")
    return (cost_classes.groupBy("account")
            .agg(classes.alias("classes"), F.max(c).alias("_one"))
            .select("account",
                    F.when(F.col("classes") == 1, F.col("_one")).alias("cost_class"),
                    "classes",
                    F.when(F.col("classes") == 1, F.lit("ok")).otherwise(F.lit("conflict"))
                    .alias("status")))


def cost_class_conflicts(validated: DataFrame) -> DataFrame:
    """Side output: labels that were given more than one class."""
    return validated.filter(F.col("status") == "conflict")


def class_map(cost_classes: DataFrame) -> DataFrame:
    """(account, cost_class) for labels with exactly one non-null class."""
    return (cost_class_load(cost_classes)
            .filter((F.col("status") == "ok") & F.col("cost_class").isNotNull())
            .select("account", "cost_class"))


def with_cost_class(df: DataFrame, cost_classes: DataFrame) -> DataFrame:
    """Left-join the validated class onto rows by exact account label.

    The map is small and broadcast, so the join runs inside the scan stage.
    """
    return df.join(bounded_broadcast(class_map(cost_classes)), "account", "left")


def cost_class_totals(ledger: DataFrame, cost_classes: DataFrame) -> DataFrame:
    """Monthly controllable, uncontrollable and unclassed store costs per location.

    Groups are (location, month) pairs with a row of account_num >= 4000;
    costs are S(7000, 7999) split by class.
    """
    rows = with_cost_class(ledger.filter(F.col("account_num") >= 4000), cost_classes)

    def total(cond):
        return F.expr(f"CAST({sx.range_total(7000, 7999, extra=cond)} AS {MONEY})")

    classes = f"'{CONTROLLABLE}', '{UNCONTROLLABLE}'"
    return (rows.groupBy("location", F.col("monthdt").alias("month"))
            .agg(total(f"cost_class = '{CONTROLLABLE}'").alias("controllable"),
                 total(f"cost_class = '{UNCONTROLLABLE}'").alias("uncontrollable"),
                 total(f"(cost_class IS NULL OR cost_class NOT IN ({classes}))").alias("unclassed")))


# Validated cost-class map, for checking `cost_class_load` in DuckDB.
COST_CLASS_LOAD_SQL = """
SELECT account,
       CASE WHEN n = 1 THEN one END AS cost_class,
       CAST(n AS INTEGER) AS classes,
       CASE WHEN n = 1 THEN 'ok' ELSE 'conflict' END AS status
FROM (SELECT account, count(DISTINCT controllable) + max(CASE WHEN controllable IS NULL THEN 1 ELSE 0 END) AS n,
             max(controllable) AS one
      FROM cost_classes GROUP BY account)
"""

# Monthly cost-class totals per location, for checking `cost_class_totals` in DuckDB.
COST_CLASS_TOTALS_SQL = """
WITH m AS (SELECT account, max(controllable) AS cls FROM cost_classes GROUP BY account
           HAVING count(DISTINCT controllable) + max(CASE WHEN controllable IS NULL THEN 1 ELSE 0 END) = 1),
l AS (SELECT location, CAST(date_trunc('month', monthdt) AS DATE) AS month, account, account_num,
             CASE WHEN isfinite(value) THEN CAST(value AS DECIMAL(18,2)) END AS value
      FROM ledger WHERE account_num >= 4000)
SELECT location, month,
  CAST(coalesce(sum(value) FILTER (WHERE account_num > 7000 AND account_num < 7999 AND m.cls = 'Controllable'), 0) AS DECIMAL(18,2)) AS controllable,
  CAST(coalesce(sum(value) FILTER (WHERE account_num > 7000 AND account_num < 7999 AND m.cls = 'Uncontrollable'), 0) AS DECIMAL(18,2)) AS uncontrollable,
  CAST(coalesce(sum(value) FILTER (WHERE account_num > 7000 AND account_num < 7999
                                   AND (m.cls IS NULL OR m.cls NOT IN ('Controllable', 'Uncontrollable'))), 0) AS DECIMAL(18,2)) AS unclassed
FROM l LEFT JOIN m USING (account)
GROUP BY location, month
"""

# Labels given more than one class, for checking `cost_class_conflicts` in DuckDB.
COST_CLASS_CONFLICTS_SQL = f"SELECT * FROM ({COST_CLASS_LOAD_SQL}) WHERE status = 'conflict'"
