"""Month-over-month trends of the scorecard: growth per KPI, the gauge table
and the fleet comparison tiles.

Inputs are monthly scorecard rows (one per line and month), so every window
here is partitioned by KPI line and sees at most one row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import expressions as sx
from .kpis import KPI_LINES

# KPI lines shown as growth gauges.
GAUGE_LINES = [1, 2, 51, 25, 21, 22, 23, 64]

# KPI lines shown as fleet tiles, and those where a lower value is better.
TILE_LINES = [2, 1, 51, 61, 62, 63]
LOWER_IS_BETTER = [51, 63]

# A change smaller than this (in absolute value) counts as flat.
FLAT_EPSILON = 0.001


def kpi_mom_growth(monthly: DataFrame, keys=()) -> DataFrame:
    """r3(x_t / x_(t-1) - 1) per line, with gaps filled by the last earlier value.

    The first month and months without a defined growth give no row.
    """
    over = f"PARTITION BY {', '.join([*keys, 'line_no'])} ORDER BY month"
    df = monthly.withColumn("_x", F.expr(
        f"last(value, true) OVER ({over} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"))
    df = df.withColumn("_prev", F.expr(f"lag(_x) OVER ({over})"))
    growth = sx.rnd(f"{sx.div('_x', '_prev')} - 1.0D", 3)
    return (df.select(*keys, "line_no", "kpi", "month", F.expr(growth).alias("growth"))
            .filter("growth IS NOT NULL"))


def kpi_growth_gauges(growth: DataFrame) -> DataFrame:
    """One row per gauge line: latest and previous growth x 100, their range
    over the window and the change between the last two readings.

    Every gauge line has a row, with NULLs when it has too few readings.
    """
    rows = ", ".join(f"({n}, {sx.quote(KPI_LINES[n])})" for n in GAUGE_LINES)
    lines = F.broadcast(growth.sparkSession.sql(
        f"SELECT CAST(line_no AS INT) AS line_no, kpi FROM VALUES {rows} AS t(line_no, kpi)"))
    w = Window.partitionBy("line_no").orderBy(F.col("month").desc())
    g = (growth.filter(F.col("line_no").isin(GAUGE_LINES))
         .withColumn("_k", F.row_number().over(w))
         .groupBy("line_no")
         .agg(F.max(F.when(F.col("_k") == 1, F.col("growth"))).alias("_latest"),
              F.max(F.when(F.col("_k") == 2, F.col("growth"))).alias("_previous"),
              F.min("growth").alias("_min"), F.max("growth").alias("_max"),
              F.count(F.lit(1)).alias("_n")))
    two = F.col("_n") >= 2
    latest = F.when(two, F.col("_latest") * 100)
    previous = F.when(two, F.col("_previous") * 100)
    return (lines.join(g, "line_no", "left")
            .select("line_no", "kpi", latest.alias("latest"), previous.alias("previous"),
                    (F.col("_min") * 100).alias("min_growth"),
                    (F.col("_max") * 100).alias("max_growth"),
                    (latest - previous).alias("delta")))


def direction_sql(change: str) -> str:
    """SQL: 'no data', 'flat' (|change| < epsilon), 'up' or 'down'."""
    return (f"CASE WHEN ({change}) IS NULL THEN 'no data' "
            f"WHEN abs({change}) < {FLAT_EPSILON} THEN 'flat' "
            f"WHEN ({change}) > 0 THEN 'up' ELSE 'down' END")


def direction_of(change) -> F.Column:
    """'no data', 'flat' (|change| < epsilon), 'up' or 'down' for a change column."""
    return (F.when(change.isNull(), F.lit("no data"))
            .when(F.abs(change) < FLAT_EPSILON, F.lit("flat"))
            .when(change > 0, F.lit("up")).otherwise(F.lit("down")))


def fleet_mom_tiles(monthly: DataFrame) -> DataFrame:
    """The last two scorecard months for ARO, CPD, LHPC, P-Mix, Big 5 and bay
    time, with direction and good/bad status (lower is better for LHPC and bay time)."""
    rows = monthly.filter(F.col("line_no").isin(TILE_LINES))
    per_line = (rows.withColumn("_k", F.expr(
        "row_number() OVER (PARTITION BY line_no ORDER BY month DESC)"))
        .groupBy("line_no", "kpi")
        .agg(F.expr("max(CASE WHEN _k = 1 THEN value END)").alias("current"),
             F.expr("max(CASE WHEN _k = 2 THEN value END)").alias("previous")))
    pct = sx.div("current - previous", "previous")
    lower = ", ".join(str(n) for n in LOWER_IS_BETTER)
    with_direction = per_line.selectExpr(
        "line_no", "kpi", "previous", "current", "current - previous AS diff", f"{pct} AS pct",
        f"{direction_sql(pct)} AS direction")
    return with_direction.selectExpr(
        "line_no", "kpi", "previous", "current", "diff", "pct", "direction",
        "CASE WHEN direction IN ('flat', 'no data') THEN 'neutral' "
        f"WHEN (direction = 'up') != (line_no IN ({lower})) THEN 'good' ELSE 'bad' END AS status")


# Units of the scorecard lines for display.
DOLLAR_LINES = [2, 11, 12, 25, 26, 27, 31, 52, 72, 73]
PERCENT_LINES = [21, 22, 23, 41, 42, 43, 44, 61, 62, 64]
COUNT_LINES = [1, 71]
DECIMAL_LINES = [51, 63]


def scorecard_formatted(scorecard: DataFrame) -> DataFrame:
    """Display text of every scorecard cell in its line's unit; NULL -> ''.

    pos orders lines for display: the line's rank among the scorecard lines.
    """
    v, line = F.col("value"), F.col("line_no")
    by_unit = (F.when(line.isin(DOLLAR_LINES), F.concat(F.lit("$"), F.format_number(v, 0)))
               .when(line.isin(PERCENT_LINES), F.concat(F.format_number(v * 100, 0), F.lit("%")))
               .when(line.isin(COUNT_LINES), F.format_number(v, 0))
               .when(line.isin(DECIMAL_LINES), F.format_number(v, 2)))
    pct = F.concat(F.format_number(v * 100, 0), F.lit("%"))
    text = F.when(F.col("col") == "L3vP3 %", pct).otherwise(by_unit)
    order = [F.lit(x) for i, n in enumerate(sorted(KPI_LINES), start=1) for x in (n, i)]
    pos = F.element_at(F.create_map(*order), line).cast("int")
    return scorecard.select("kpi", "col", pos.alias("pos"),
                            F.coalesce(text, F.lit("")).alias("text"))

