"""Per-store monthly series for the dashboard charts, store month-over-month
comparisons and the store leaderboards.

Series are keyed by (location, month). A store-month with no postings in a
range has no value (unlike scorecard sums, which count it as 0). Each chart
series also carries one fleet row per month (location NULL) that adds the
store values; for ratios that is a sum of ratios, by design of the chart.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import expressions as sx
from ..functions.columns import safe_div
from .dims import bounded_broadcast
from .scope import ResolvedScope, filter_scope, keep_scoped_labels
from .totals import range_total_or_null

# Leaderboard order per metric: True = highest first.
HIGHER_IS_BETTER = {"aro": True, "cpd": True, "pmix": True, "big5": True,
                    "lhpc": False, "bay_time": False}

STORE_METRICS = ["aro", "cpd", "lhpc", "pmix", "big5", "bay_time"]


def store_ledger_parts(ledger: DataFrame, rs: ResolvedScope) -> DataFrame:
    """Per (store, month) of the scoped ledger: R() range sums, NULL without rows."""
    return (filter_scope(ledger, rs).filter(F.col("location").isNotNull())
            .groupBy("location", F.col("monthdt").alias("month"))
            .agg(range_total_or_null(4000, 4999).alias("r_revenue"),
                 range_total_or_null(5000, 5998).alias("r_cogs"),
                 range_total_or_null(6000, 7999).alias("r_four_wall"),
                 range_total_or_null(1000, 1099).alias("r_cash")))


def with_fleet_total(series: DataFrame) -> DataFrame:
    """Append per month a row with location NULL: the sum of the store values
    (NULLs skipped, 0 when all are NULL).

    One rollup over the store rows gives both levels, so the series is
    computed once. Each (month, store) group holds exactly one store row, so
    its sum is that row's value (NULL stays NULL).
    """
    agg = (series.rollup("month", "location")
           .agg(F.grouping_id().alias("_gid"), F.sum("value").alias("_v")))
    return (agg.filter(F.col("_gid") < 3)
            .select(F.when(F.col("_gid") == 0, F.col("location")).alias("location"), "month",
                    F.when(F.col("_gid") == 0, F.col("_v"))
                    .otherwise(F.coalesce(F.col("_v"), F.lit(0.0))).alias("value")))


def _series(parts: DataFrame, value: Column) -> DataFrame:
    return parts.select("location", "month", value.cast("double").alias("value"))


def revenue_series(ledger: DataFrame, rs: ResolvedScope) -> DataFrame:
    """R(4000, 4999) per store and month."""
    return _series(store_ledger_parts(ledger, rs), F.col("r_revenue"))


def gross_profit_series(ledger: DataFrame, rs: ResolvedScope) -> DataFrame:
    """Revenue minus cost of goods per store and month; NULL when either has no rows."""
    return _series(store_ledger_parts(ledger, rs), F.col("r_revenue") - F.col("r_cogs"))


def four_wall_ebitda_series(ledger: DataFrame, rs: ResolvedScope) -> DataFrame:
    """Gross profit minus four-wall costs per store and month; NULL when a part has no rows."""
    return _series(store_ledger_parts(ledger, rs),
                   F.col("r_revenue") - F.col("r_cogs") - F.col("r_four_wall"))


def cash_series(ledger: DataFrame, rs: ResolvedScope) -> DataFrame:
    """Bank balances R(1000, 1099) per store and month."""
    return _series(store_ledger_parts(ledger, rs), F.col("r_cash"))


def cars_series(metrics_long: DataFrame, rs: ResolvedScope) -> DataFrame:
    """Cars serviced per (store label, month) over every month, window ignored."""
    rows = keep_scoped_labels(
        metrics_long.filter((F.col("metric") == "cars") & F.col("location").isNotNull()), "location", rs)
    return (rows.groupBy("location", "month")
            .agg(F.sum("value").cast("double").alias("value")))


def ratio_series(top: DataFrame, cars: DataFrame) -> DataFrame:
    """Full match of two store series on (location, month): top / cars."""
    t = top.withColumnRenamed("value", "_top")
    c = cars.withColumnRenamed("value", "_cars")
    return (t.join(c, ["location", "month"], "full")
            .select("location", "month", safe_div("_top", "_cars").alias("value")))


def store_mom_values(ledger: DataFrame, wide: DataFrame, calendar: DataFrame,
                     rs: ResolvedScope) -> DataFrame:
    """Per (store, month) for the last two months of the scope: revenue and
    operating metrics, and the derived ARO, CPD and LHPC."""
    months = [rs.prev_month, rs.end_month]
    # Both months count, also when the scope starts after the first of them.
    ledger_side = (filter_scope(ledger, replace(rs, start=rs.prev_month))
                   .filter(F.col("location").isNotNull())
                   .groupBy("location", F.col("monthdt").alias("month"))
                   .agg(range_total_or_null(4000, 4999).alias("revenue")))
    ops_side = (keep_scoped_labels(
        wide.filter(F.col("location").isNotNull() & F.col("month").isin(months)), "location", rs)
        .select("location", "month", "cars", "emp_hours", "pmix", "big5", "bay_time"))
    wd = bounded_broadcast(calendar.select("month", "workdays"))
    both = ledger_side.join(ops_side, ["location", "month"], "full").join(wd, "month", "left")
    return both.select(
        "location", "month",
        safe_div("revenue", "cars").alias("aro"),
        safe_div("cars", "workdays").alias("cpd"),
        safe_div("emp_hours", "cars").alias("lhpc"),
        "pmix", "big5", "bay_time")


def store_mom_change(values: DataFrame, rs: ResolvedScope) -> DataFrame:
    """Per store and metric: previous and current month, difference and its share."""
    prev, cur = f"DATE'{rs.prev_month.isoformat()}'", f"DATE'{rs.end_month.isoformat()}'"
    aggs = []
    for m in STORE_METRICS:
        aggs.append(F.expr(f"max(CASE WHEN month = {prev} THEN {m} END)").alias(f"{m}__prev"))
        aggs.append(F.expr(f"max(CASE WHEN month = {cur} THEN {m} END)").alias(f"{m}__cur"))
    per_store = values.groupBy("location").agg(*aggs)
    cells = ", ".join(f"named_struct('metric', '{m}', 'previous', {m}__prev, 'current', {m}__cur)"
                      for m in STORE_METRICS)
    long = per_store.select("location", F.expr(f"inline(array({cells}))"))
    return long.select("location", "metric", "previous", "current",
                       F.expr("current - previous").alias("diff"),
                       F.expr(sx.div("current - previous", "previous")).alias("pct"))


def store_leaderboards(change: DataFrame, top_n: int | None = None) -> DataFrame:
    """Rank stores per metric on the current month; NULL last, ties by location."""
    higher = F.col("metric").isin([m for m, hi in HIGHER_IS_BETTER.items() if hi])
    # One ascending sort key: negate the value where higher is better.
    key = F.when(higher, -F.col("current")).otherwise(F.col("current"))
    w = Window.partitionBy("metric").orderBy(key.asc_nulls_last(), F.col("location").asc())
    ranked = change.withColumn("rank", F.row_number().over(w).cast("int"))
    if top_n is not None:
        ranked = ranked.filter(F.col("rank") <= top_n)
    return ranked.select("metric", "rank", "location", "current", "diff")


def _arrow(change: Column, percent: bool) -> Column:
    mag = F.abs(change) * (100 if percent else 1)
    unit = "%" if percent else ""
    return (F.when(change.isNull(), F.lit("(no data)"))
            .when(F.abs(change) < 0.001, F.lit(f"(0{unit})"))
            .when(change > 0, F.concat(F.lit("(↑ "), F.format_number(mag, 2), F.lit(f"{unit})")))
            .otherwise(F.concat(F.lit("(↓ "), F.format_number(mag, 2), F.lit(f"{unit})"))))


def store_tiles_formatted(board: DataFrame) -> DataFrame:
    """Display text of each leaderboard tile: the value in its metric's format
    and an arrow label on the change, with direction and good/bad status."""
    m, cur, diff = F.col("metric"), F.col("current"), F.col("diff")
    whole = F.format_number(cur, 0)
    text = (F.when(m == "aro", F.concat(F.lit("$"), whole))
            .when(m == "cpd", F.format_number(cur.cast("bigint"), 0))
            .when(m == "lhpc", F.regexp_replace(F.format_number(cur, 2), ",", ""))
            .when(m.isin("pmix", "big5"), F.concat(F.format_number(cur * 100, 0), F.lit("%")))
            .otherwise(whole))
    direction = (F.when(diff.isNull(), "no data").when(F.abs(diff) < 0.001, "flat")
                 .when(diff > 0, "up").otherwise("down"))
    lower_better = m.isin([k for k, hi in HIGHER_IS_BETTER.items() if not hi])
    status = (F.when(direction.isin("flat", "no data"), "neutral")
              .when((direction == "up") != lower_better, "good").otherwise("bad"))
    target = (F.when(m == "pmix", cur * 100 >= 90).when(m == "big5", cur * 100 >= 50)
              .when(m == "bay_time", cur <= 10))
    return board.select(
        "metric", "rank", "location",
        F.coalesce(text, F.lit("")).alias("value_text"),
        F.when(m.isin("pmix", "big5"), _arrow(diff, True)).otherwise(_arrow(diff, False))
        .alias("change_text"),
        direction.alias("direction"), status.alias("status"),
        F.coalesce(target, F.lit(False)).alias("on_target"))


def _store_parts_sql() -> str:
    return """p AS (SELECT location, month,
  sum(coalesce(value, 0)) FILTER (WHERE account_num > 4000 AND account_num < 4999) AS r_rev,
  sum(coalesce(value, 0)) FILTER (WHERE account_num > 5000 AND account_num < 5998) AS r_cogs,
  sum(coalesce(value, 0)) FILTER (WHERE account_num > 6000 AND account_num < 7999) AS r_fw,
  sum(coalesce(value, 0)) FILTER (WHERE account_num > 1000 AND account_num < 1099) AS r_cash
  FROM sc WHERE location IS NOT NULL GROUP BY location, month),
pd AS (SELECT location, month, CAST(r_rev AS DOUBLE) AS r_rev,
              CAST(r_rev - r_cogs AS DOUBLE) AS r_gp,
              CAST(r_rev - r_cogs - r_fw AS DOUBLE) AS r_ebitda,
              CAST(r_cash AS DOUBLE) AS r_cash FROM p),
cars AS (SELECT location, month, CAST(sum(value) AS DOUBLE) AS value FROM ms
         WHERE metric = 'cars' AND location IS NOT NULL GROUP BY location, month)"""


def _with_total(series: str) -> str:
    return f"""s AS ({series})
SELECT location, month, value FROM s
UNION ALL
SELECT NULL::VARCHAR AS location, month, coalesce(sum(value), 0.0) AS value FROM s GROUP BY month"""


def _series_sql(column: str, total: bool = True) -> str:
    from .sql_views import with_views
    body = f"SELECT location, month, {column} AS value FROM pd"
    return with_views(f"{_store_parts_sql()},\n{_with_total(body)}")


def _ratio_sql(top: str, total: bool) -> str:
    from .sql_views import with_views
    body = f"""SELECT coalesce(t.location, c.location) AS location, coalesce(t.month, c.month) AS month,
       CASE WHEN c.value <> 0 THEN t.{top} / c.value END AS value
FROM pd t FULL JOIN cars c ON t.location = c.location AND t.month = c.month"""
    if total:
        return with_views(f"{_store_parts_sql()},\n{_with_total(body)}")
    return with_views(f"{_store_parts_sql()}\n{body}")


# Store chart series with fleet rows, for checking the store_* reports in DuckDB.
STORE_REVENUE_SQL = _series_sql("r_rev")
STORE_GROSS_PROFIT_SQL = _series_sql("r_gp")
STORE_FOUR_WALL_EBITDA_SQL = _series_sql("r_ebitda")
STORE_CASH_SQL = _series_sql("r_cash")
STORE_EBITDA_PER_CAR_SQL = _ratio_sql("r_ebitda", True)
STORE_ARO_SQL = _ratio_sql("r_rev", False)


def _store_cars_sql() -> str:
    from .sql_views import with_views
    return with_views(f"{_store_parts_sql()},\n{_with_total('SELECT location, month, value FROM cars')}")


STORE_CARS_SQL = _store_cars_sql()


def _mom_sql() -> str:
    from .ops import wide_sql
    from .sql_views import with_views
    metrics = ", ".join(f"('{m}', p.{m}, c.{m})" for m in STORE_METRICS)
    return with_views(f"""pc AS (SELECT CAST(e - INTERVAL 1 MONTH AS DATE) AS prev, e AS cur FROM w),
lp AS (SELECT location, month, sum(coalesce(value, 0)) FILTER (WHERE account_num > 4000 AND account_num < 4999) AS revenue
       FROM sc WHERE location IS NOT NULL AND month IN (SELECT prev FROM pc UNION SELECT cur FROM pc)
       GROUP BY location, month),
wd AS ({wide_sql("SELECT * FROM m")}),
ws AS (SELECT * FROM wd WHERE location IS NOT NULL
       AND location IN (SELECT location FROM l WHERE location IS NOT NULL)
       AND month IN (SELECT prev FROM pc UNION SELECT cur FROM pc)),
b AS (SELECT coalesce(lp.location, ws.location) AS location, coalesce(lp.month, ws.month) AS month,
             lp.revenue, ws.cars, ws.emp_hours, ws.pmix, ws.big5, ws.bay_time
      FROM lp FULL JOIN ws ON lp.location = ws.location AND lp.month = ws.month),
v AS (SELECT b.location, b.month,
        CASE WHEN b.cars <> 0 THEN CAST(b.revenue AS DOUBLE) / b.cars END AS aro,
        CASE WHEN cal.workdays <> 0 THEN b.cars / cal.workdays END AS cpd,
        CASE WHEN b.cars <> 0 THEN b.emp_hours / b.cars END AS lhpc,
        b.pmix, b.big5, b.bay_time
      FROM b LEFT JOIN cal ON cal.month = b.month),
locs AS (SELECT DISTINCT location FROM v),
p AS (SELECT v.* FROM v, pc WHERE v.month = pc.prev),
c AS (SELECT v.* FROM v, pc WHERE v.month = pc.cur),
mc AS (SELECT locs.location, u.metric, u.previous, u.current
       FROM locs LEFT JOIN p ON p.location = locs.location LEFT JOIN c ON c.location = locs.location,
       LATERAL (VALUES {metrics}) AS u(metric, previous, current))""")


def _checks():
    base = _mom_sql()
    change = base + """
SELECT location, metric, previous, current, current - previous AS diff,
       CASE WHEN previous <> 0 THEN (current - previous) / previous END AS pct FROM mc"""
    higher = ", ".join(f"'{m}'" for m, hi in HIGHER_IS_BETTER.items() if hi)
    board = base + f"""
SELECT metric, CAST(row_number() OVER (PARTITION BY metric ORDER BY
         CASE WHEN metric IN ({higher}) THEN -current ELSE current END ASC NULLS LAST,
         location ASC) AS INTEGER) AS rank,
       location, current, current - previous AS diff FROM mc"""
    return change, board


# Check SQL in DuckDB for `store_mom_change` and `store_leaderboards`.
STORE_MOM_CHANGE_SQL, STORE_LEADERBOARDS_SQL = _checks()
