"""Shaping long reports for display.

Reports stay long (one row per line and month) for as long as they are
computed; only the last step turns months into columns. The month list is
read from the report itself, which holds at most one row per line and month,
so it is as long as the calendar, not the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import month_label
from .trends import direction_of

# Blank separator lines of the displayed P&L and scorecard.
PL_SPACER_LINES = [10000, 10001, 10002, 10003]
SCORECARD_SPACER_LINES = [10, 20, 24, 30, 40, 50, 60, 70]

# Summary columns of the scorecard, shown after the months.
SUMMARY_COLUMNS = ["LTM", "L3vP3 $", "L3vP3 %"]


def sorted_report(report: DataFrame, keys=()) -> DataFrame:
    """Lines in (number, label) order, so subtotals follow their accounts;
    months in date order."""
    return report.orderBy(*keys, "line_no", "line", "month")


def with_spacer_rows(report: DataFrame, spacer_lines, keys=(), label_col: str = "line") -> DataFrame:
    """Add an empty line for every spacer number in each group and month."""
    groups = report.select(*keys, "month").distinct()
    spacers = groups.select(*keys, "month",
                            F.explode(F.array(*[F.lit(n) for n in spacer_lines])).alias("line_no"))
    blank = spacers.select(*keys, F.col("line_no").cast("int").alias("line_no"),
                           F.lit("").alias(label_col), "month",
                           F.lit(None).cast("double").alias("value"))
    return report.unionByName(blank.select(*report.columns))


def pivot_months(report: DataFrame, index, value: str = "value",
                 summary=(), label_col: str | None = None) -> DataFrame:
    """One column per month ('Aug 24'), in date order, then the summary columns.

    `report` has a `month` column (NULL on summary rows) and, when summary
    columns are wanted, a `label_col` naming them.
    """
    months = [r["month"] for r in report.filter(F.col("month").isNotNull())
              .select("month").distinct().orderBy("month").collect()]
    labels = [m.strftime("%b %y") for m in months]
    col = month_label("month")
    if label_col is not None:
        col = F.coalesce(col, F.col(label_col))
    return (report.withColumn("_col", col)
            .groupBy(*index).pivot("_col", labels + list(summary)).agg(F.first(value)))


def parse_display_value(c: Column | str) -> Column:
    """Display text back to a number: '$' and thousands commas dropped, a
    percentage divided by 100; anything else that is not a number is NULL."""
    text = F.col(c) if isinstance(c, str) else c
    cleaned = F.regexp_replace(text, r"[$,%\s]", "")
    number = F.when(cleaned.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), cleaned.try_cast("double"))
    return F.when(text.contains("%"), number / 100).otherwise(number)


def _arrow(change: Column, lower_is_better: Column) -> Column:
    d = direction_of(change)
    mag = F.format_number(F.abs(change) * 100, 2)
    return (F.when(d == "no data", F.lit("(no data)"))
            .when(d == "flat", F.lit("(0%)"))
            .when(d == "up", F.concat(F.lit("(↑ "), mag, F.lit("%)")))
            .otherwise(F.concat(F.lit("(↓ "), mag, F.lit("%)"))))


def fleet_tiles_formatted(tiles: DataFrame) -> DataFrame:
    """Display text of the fleet tiles: the current value in its line's
    format and an arrow label on the relative change."""
    line, cur = F.col("line_no"), F.col("current")
    text = (F.when(line == 2, F.concat(F.lit("$"), F.format_number(cur, 0)))
            .when(line.isin(1, 51), F.regexp_replace(F.format_number(cur, 2), ",", ""))
            .when(line.isin(61, 62), F.concat(F.format_number(cur * 100, 0), F.lit("%")))
            .when(line == 63, F.format_number(cur, 0)))
    return tiles.select("line_no", "kpi", F.coalesce(text, F.lit("")).alias("value_text"),
                        _arrow(F.col("pct"), line.isin(51, 63)).alias("change_text"),
                        "direction", "status")


def scorecard_display(formatted: DataFrame) -> DataFrame:
    """The formatted scorecard as the dashboard table: one row per KPI in
    display order, one column per month, then LTM and the L3vP3 columns."""
    months = (formatted.filter(~F.col("col").isin(SUMMARY_COLUMNS)).select("col").distinct()
              .withColumn("_m", F.to_date(F.concat(F.lit("01 "), F.col("col")), "dd MMM yy"))
              .orderBy("_m").collect())
    order = [r["col"] for r in months] + SUMMARY_COLUMNS
    return (formatted.groupBy("pos", "kpi").pivot("col", order).agg(F.first("text"))
            .orderBy("pos"))
