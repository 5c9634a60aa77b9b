"""Operating metrics per store and per month: cars, hours, mix rates, bay time.

All inputs are the long metric rows of `ops_metrics_load`; rows are reduced
to (store, month) or (month) with conditional aggregates in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import expressions as sx
from ..functions.columns import MEASURE, safe_div
from .dims import bounded_broadcast
from .scope import ResolvedScope, keep_scoped_labels, month_in_window

# Operating targets, tested on unrounded values: premium-oil mix of at least
# 90%, add-on service share of at least 50%, bay time of at most 10 minutes.
PMIX_TARGET_PCT = 90
BIG5_TARGET_PCT = 50
BAY_TIME_TARGET_MINUTES = 10

WIDE_METRICS = ["emp_hours", "cars", "pmix", "big5", "bay_time"]


def _metric(name: str) -> str:
    return f"CASE WHEN metric = '{name}' THEN value END"


def _mean(name: str) -> str:
    """Exact mean: decimal sum divided once as a double; NULL without values."""
    return sx.div(f"sum({_metric(name)})", f"count({_metric(name)})")


def ops_metrics_wide(metrics_long: DataFrame) -> DataFrame:
    """One row per (location_id, month): the mean of each metric's values there."""
    return (metrics_long.groupBy("location_id", "location", "month")
            .agg(*[F.expr(_mean(m)).alias(m) for m in WIDE_METRICS])
            .select("location_id", "location", "month", *WIDE_METRICS))


def monthly_ops(metrics_long: DataFrame, keys=()) -> DataFrame:
    """Per (keys, month): summed cars and hours, unweighted mean mix rates and
    bay time, and the number of rows with a car value."""
    return (metrics_long.groupBy(*keys, "month")
            .agg(F.expr(f"CAST(sum({_metric('cars')}) AS {MEASURE})").alias("cars"),
                 F.expr(f"CAST(sum({_metric('emp_hours')}) AS {MEASURE})").alias("emp_hours"),
                 F.expr(_mean("pmix")).alias("pmix"),
                 F.expr(_mean("big5")).alias("big5"),
                 F.expr(_mean("bay_time")).alias("bay_time"),
                 F.expr(f"count({_metric('cars')})").alias("open_stores")))


def ops_monthly_rollup(metrics_long: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fleet totals per month over every store, with workdays and cars per day."""
    wd = bounded_broadcast(calendar.select("month", "workdays"))
    return (monthly_ops(metrics_long).join(wd, "month", "left")
            .select("month", "cars", "emp_hours", "pmix", "big5", "bay_time", "open_stores",
                    "workdays", safe_div("cars", "workdays").alias("cpd")))


def store_target_flags(wide: DataFrame) -> DataFrame:
    """Whether each store-month met the P-Mix, Big 5 and bay-time targets."""
    pmix_on = F.coalesce(F.col("pmix") * 100 >= PMIX_TARGET_PCT, F.lit(False))
    big5_on = F.coalesce(F.col("big5") * 100 >= BIG5_TARGET_PCT, F.lit(False))
    bay_on = F.coalesce(F.col("bay_time") <= BAY_TIME_TARGET_MINUTES, F.lit(False))
    return wide.select(
        "location_id", "month",
        pmix_on.alias("pmix_on"), big5_on.alias("big5_on"), bay_on.alias("bay_on"),
        (pmix_on.cast("int") + big5_on.cast("int") + bay_on.cast("int")).alias("on_targets"))


def store_cpd_lhpc(wide: DataFrame, calendar: DataFrame, ledger: DataFrame,
                   rs: ResolvedScope) -> DataFrame:
    """Cars per day (no store-count divisor) and labor hours per car per store-month.

    Stores without a label in the store list are left out."""
    rows = keep_scoped_labels(
        wide.filter(month_in_window("month", rs) & F.col("cars").isNotNull() & F.col("location").isNotNull()), "location", rs)
    wd = bounded_broadcast(calendar.select("month", "workdays"))
    return (rows.join(wd, "month", "inner")
            .select("location", "month", "cars", "workdays",
                    safe_div("cars", "workdays").alias("cpd"),
                    safe_div("emp_hours", "cars").alias("lhpc")))


def wide_sql(metrics_sql: str) -> str:
    """DuckDB form of `ops_metrics_wide` over a long-metrics query."""
    return f"""
SELECT location_id, any_value(location) AS location, month,
  CAST(avg(value) FILTER (WHERE metric = 'emp_hours') AS DOUBLE) AS emp_hours,
  CAST(avg(value) FILTER (WHERE metric = 'cars') AS DOUBLE) AS cars,
  CAST(avg(value) FILTER (WHERE metric = 'pmix') AS DOUBLE) AS pmix,
  CAST(avg(value) FILTER (WHERE metric = 'big5') AS DOUBLE) AS big5,
  CAST(avg(value) FILTER (WHERE metric = 'bay_time') AS DOUBLE) AS bay_time
FROM ({metrics_sql}) GROUP BY location_id, month"""


def rollup_sql(metrics_sql: str, calendar_sql: str) -> str:
    """DuckDB form of `ops_monthly_rollup`."""
    return f"""
WITH m AS ({metrics_sql}), c AS ({calendar_sql}),
r AS (SELECT month,
  CAST(sum(value) FILTER (WHERE metric = 'cars') AS DECIMAL(18,3)) AS cars,
  CAST(sum(value) FILTER (WHERE metric = 'emp_hours') AS DECIMAL(18,3)) AS emp_hours,
  CAST(avg(value) FILTER (WHERE metric = 'pmix') AS DOUBLE) AS pmix,
  CAST(avg(value) FILTER (WHERE metric = 'big5') AS DOUBLE) AS big5,
  CAST(avg(value) FILTER (WHERE metric = 'bay_time') AS DOUBLE) AS bay_time,
  count(*) FILTER (WHERE metric = 'cars') AS open_stores
  FROM m GROUP BY month)
SELECT r.*, c.workdays,
  CASE WHEN c.workdays <> 0 THEN CAST(r.cars AS DOUBLE) / c.workdays END AS cpd
FROM r LEFT JOIN c USING (month)"""


def target_flags_sql(wide: str) -> str:
    """DuckDB form of `store_target_flags`."""
    return f"""
SELECT location_id, month,
  coalesce(pmix * 100 >= 90, false) AS pmix_on,
  coalesce(big5 * 100 >= 50, false) AS big5_on,
  coalesce(bay_time <= 10, false) AS bay_on,
  CAST(coalesce(pmix * 100 >= 90, false) AS INTEGER) + CAST(coalesce(big5 * 100 >= 50, false) AS INTEGER)
  + CAST(coalesce(bay_time <= 10, false) AS INTEGER) AS on_targets
FROM ({wide})"""


def _checks():
    from ..sources.metrics import CALENDAR_LOAD_SQL, OPS_METRICS_LOAD_SQL
    from .sql_views import with_views
    wide = wide_sql(OPS_METRICS_LOAD_SQL)
    cpd = with_views(f"""wd AS ({wide_sql("SELECT * FROM m")}),
ws AS (SELECT wd.* FROM wd, w WHERE wd.month BETWEEN w.s AND w.e AND wd.cars IS NOT NULL
       AND wd.location IN (SELECT location FROM l WHERE location IS NOT NULL))
SELECT ws.location, ws.month, ws.cars, cal.workdays,
       CASE WHEN cal.workdays <> 0 THEN ws.cars / cal.workdays END AS cpd,
       CASE WHEN ws.cars <> 0 THEN ws.emp_hours / ws.cars END AS lhpc
FROM ws JOIN cal ON cal.month = ws.month""")
    return (wide, rollup_sql(OPS_METRICS_LOAD_SQL, CALENDAR_LOAD_SQL), target_flags_sql(wide), cpd)


# Check SQL in DuckDB for `ops_metrics_wide`, `ops_monthly_rollup`,
# `store_target_flags` and `store_cpd_lhpc`.
OPS_METRICS_WIDE_SQL, OPS_MONTHLY_ROLLUP_SQL, STORE_TARGET_FLAGS_SQL, STORE_CPD_LHPC_SQL = _checks()
