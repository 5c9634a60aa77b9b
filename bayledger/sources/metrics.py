"""Monthly store operating sheet and the month calendars.

The sheet is typed by hand: months look like '24-Aug' and measures are text
with blanks, 'n/a', padding and thousands separators. Parsing keeps what
reads as a plain number and quarantines the rest with a reason, so bad
entries are visible instead of silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_bad_number_text, parse_month_key, parse_plain_decimal
from ..operators.dims import bounded_broadcast
from .tables import write_month_partitions

# Sheet column -> metric name of the long table.
MEASURES = [
    ("emp_hours", "emp_hours"),
    ("cars_serv", "cars"),
    ("pmix_perc", "pmix"),
    ("big5_perc", "big5"),
    ("bay_times", "bay_time"),
]


def ops_metrics_long(store_metrics: DataFrame) -> DataFrame:
    """(location_id, month, metric, value) for every parsed measure, repeats kept."""
    parsed = store_metrics.select(
        F.col("location").alias("location_id"),
        parse_month_key("date").alias("month"),
        *[parse_plain_decimal(src).alias(name) for src, name in MEASURES])
    return (parsed.filter(F.col("month").isNotNull())
            .unpivot(["location_id", "month"], [name for _, name in MEASURES], "metric", "value")
            .filter(F.col("value").isNotNull()))


def label_locations(df: DataFrame, locations: DataFrame, id_col: str = "location_id") -> DataFrame:
    """Add the store label by id; unlisted ids get NULL."""
    labels = bounded_broadcast(locations.select(F.col("location_id").alias(id_col), "location"))
    return df.join(labels, id_col, "left")


def ops_metrics_load(store_metrics: DataFrame, locations: DataFrame) -> DataFrame:
    """Long metric rows labelled with the store name."""
    return (label_locations(ops_metrics_long(store_metrics), locations)
            .select("location_id", "location", "month", "metric", "value"))


def ops_metrics_quarantine(store_metrics: DataFrame) -> DataFrame:
    """Sheet entries that could not be read: an unreadable month key, or a
    non-blank measure that is not a number (the column is named)."""
    bad_month = (store_metrics.filter(parse_month_key("date").isNull())
                 .select(F.col("location").alias("location_id"), "date",
                         F.lit(None).cast("string").alias("column"),
                         F.col("date").alias("text"),
                         F.lit("unreadable month key").alias("reason")))
    bad_measures = (store_metrics.select(
        F.col("location").alias("location_id"), "date",
        F.explode(F.array(*[F.struct(F.lit(src).alias("column"), F.col(src).alias("text"))
                            for src, _ in MEASURES])).alias("m"))
        .filter(is_bad_number_text("m.text"))
        .select("location_id", "date", "m.column", "m.text",
                F.lit("measure is not a number").alias("reason")))
    return bad_month.unionByName(bad_measures)


def calendar_load(workdays: DataFrame, active_stores: DataFrame) -> DataFrame:
    """One row per month of either calendar: workdays and the supplied open-store count.

    Both calendars are stacked and grouped by month (one shuffle), so two
    spellings of the same month key still give one row.
    """
    wd = workdays.select(parse_month_key("date").alias("month"), "workdays",
                         F.lit(None).cast("int").alias("active"))
    ac = active_stores.select(parse_month_key("date").alias("month"),
                              F.lit(None).cast("int").alias("workdays"), "active")
    return (wd.unionByName(ac).filter(F.col("month").isNotNull())
            .groupBy("month").agg(F.max("workdays").alias("workdays"),
                                  F.max("active").alias("active")))


def calendar_quarantine(workdays: DataFrame, active_stores: DataFrame) -> DataFrame:
    """Calendar rows whose month key cannot be read."""
    def bad(df, table):
        return (df.filter(parse_month_key("date").isNull())
                .select(F.lit(table).alias("table"), "date",
                        F.lit("unreadable month key").alias("reason")))
    return bad(workdays, "workdays").unionByName(bad(active_stores, "active_stores"))


def write_metric_table(metrics: DataFrame, path: str) -> None:
    """Write long metric rows partitioned by month (months present replaced)."""
    write_month_partitions(metrics, path, "month", ("location_id", "metric"))


_MONTH_KEY_SQL = """CASE WHEN regexp_matches({c}, '^[0-9]{{2}}-[A-Za-z]{{3}}$')
      AND lower(substr({c}, 4, 3)) IN ('jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec')
 THEN make_date(CASE WHEN CAST(substr({c}, 1, 2) AS INTEGER) < 69 THEN 2000 ELSE 1900 END
                + CAST(substr({c}, 1, 2) AS INTEGER),
                CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                   lower(substr({c}, 4, 3))) AS INTEGER), 1) END"""


def month_key_sql(c: str) -> str:
    """DuckDB expression parsing a 'yy-Mon' key the way `parse_month_key` does."""
    return _MONTH_KEY_SQL.format(c=c)


def measure_sql(c: str) -> str:
    """DuckDB expression parsing a typed measure the way `parse_plain_decimal` does."""
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
            f"THEN CAST({t} AS DECIMAL(18,3)) END")


# Long metric rows, for checking `ops_metrics_load` in DuckDB.
OPS_METRICS_LOAD_SQL = f"""
WITH p AS (
  SELECT location AS location_id, {month_key_sql('date')} AS month,
         {measure_sql('emp_hours')} AS emp_hours, {measure_sql('cars_serv')} AS cars,
         {measure_sql('pmix_perc')} AS pmix, {measure_sql('big5_perc')} AS big5,
         {measure_sql('bay_times')} AS bay_time
  FROM store_metrics)
SELECT p.location_id, l.location, p.month, u.metric, u.value
FROM p, LATERAL (VALUES ('emp_hours', p.emp_hours), ('cars', p.cars), ('pmix', p.pmix),
                        ('big5', p.big5), ('bay_time', p.bay_time)) AS u(metric, value)
LEFT JOIN locations l ON l.location_id = p.location_id
WHERE p.month IS NOT NULL AND u.value IS NOT NULL
"""

# Month calendar, for checking `calendar_load` in DuckDB.
CALENDAR_LOAD_SQL = f"""
SELECT month, max(workdays) AS workdays, max(active) AS active
FROM (SELECT {month_key_sql('date')} AS month, workdays, NULL::INTEGER AS active FROM workdays
      UNION ALL
      SELECT {month_key_sql('date')} AS month, NULL::INTEGER AS workdays, active FROM active_stores)
WHERE month IS NOT NULL
GROUP BY month
"""


def _quarantine_sql() -> str:
    measures = ", ".join(f"('{src}', {src})" for src, _ in MEASURES)
    t = "regexp_replace(u.text, '^\\s+|\\s+$', '', 'g')"
    return f"""
SELECT location AS location_id, date, NULL::VARCHAR AS "column", date AS text,
       'unreadable month key' AS reason
FROM store_metrics WHERE {month_key_sql('date')} IS NULL
UNION ALL
SELECT location AS location_id, date, u.col AS "column", u.text, 'measure is not a number' AS reason
FROM store_metrics, LATERAL (VALUES {measures}) AS u(col, text)
WHERE {t} <> ''
  AND NOT regexp_matches({t}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')"""


# Unreadable sheet entries, for checking `ops_metrics_quarantine` in DuckDB.
OPS_METRICS_QUARANTINE_SQL = _quarantine_sql()
