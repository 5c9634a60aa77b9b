"""Report scope: which locations and which months a dashboard shows.

Every dashboard report first drops pseudo-locations, then keeps the chosen
locations and an inclusive month range. The default range is the latest
ledger month and the twelve before it (thirteen months).

The window bounds are resolved to literal dates once per report, so the
month filter reaches the Parquet scan (and prunes month partitions of a
ledger written by `write_typed_ledger`).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import null_safe_isin
from ..sources.ledger import RAW_MONTH

# Ledger locations that are bookkeeping buckets rather than stores.
PSEUDO_LOCATIONS = ("Admin", "Not Specified", "Saranac")

# Months in the default window: the latest month and the twelve before it.
DEFAULT_WINDOW_MONTHS = 13


@dataclass(frozen=True)
class Scope:
    """A report selection.

    locations: None selects every ledger location left after the pseudo
    filter (a NULL location included); otherwise the listed labels, where a
    None entry selects the NULL location. start/end: None takes the default
    window; an end inside a month is floored to that month.
    """

    locations: tuple | None = None
    start: dt.date | None = None
    end: dt.date | None = None
    excluded: tuple = PSEUDO_LOCATIONS


@dataclass(frozen=True)
class ResolvedScope:
    """A selection with literal window bounds.

    `stores` is the table of ledger locations left after the pseudo filter,
    against which other tables are matched when no locations are chosen. It is
    read by the report itself and never listed in the driver.
    """

    locations: tuple | None
    start: dt.date
    end: dt.date
    excluded: tuple
    stores: DataFrame | None = field(default=None, compare=False)

    @property
    def end_month(self) -> dt.date:
        return self.end.replace(day=1)

    @property
    def prev_month(self) -> dt.date:
        e = self.end_month
        return (e.replace(year=e.year - 1, month=12) if e.month == 1
                else e.replace(month=e.month - 1))


def filter_pseudo_locations(ledger: DataFrame, excluded=PSEUDO_LOCATIONS) -> DataFrame:
    """Drop rows booked to pseudo-locations; exact text match, NULL kept."""
    loc = F.col("location")
    return ledger.filter(loc.isNull() | ~loc.isin(list(excluded)))


def default_window(ledger: DataFrame, excluded=PSEUDO_LOCATIONS) -> DataFrame:
    """One row: start_month, end_month and the number of ledger months inside.

    Distinct months are collected per partition before the single final
    merge, so no task sees more than the month calendar.
    """
    months = filter_pseudo_locations(ledger, excluded).select("monthdt")
    agg = months.agg(F.max("monthdt").alias("end_month"),
                     F.collect_set("monthdt").alias("all_months"))
    start = F.add_months(F.col("end_month"), -(DEFAULT_WINDOW_MONTHS - 1))
    return agg.select(
        start.alias("start_month"),
        F.col("end_month"),
        F.size(F.filter("all_months", lambda m: (m >= start) & (m <= F.col("end_month"))))
        .cast("int").alias("months"),
    )


def distinct_locations(ledger: DataFrame, excluded=PSEUDO_LOCATIONS) -> DataFrame:
    """Selectable locations with their row count and first and last month."""
    return (filter_pseudo_locations(ledger, excluded)
            .groupBy("location")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.min("monthdt").alias("first_month"),
                 F.max("monthdt").alias("last_month")))


def _floor_month(d: dt.date) -> dt.date:
    if isinstance(d, dt.datetime):
        d = d.date()
    return d.replace(day=1)


def resolve(ledger: DataFrame, scope: Scope | None = None) -> ResolvedScope:
    """Fix the window to literal dates.

    Only the month column is read for it, reduced per partition first. A
    selection that names both months needs no ledger read at all.
    """
    scope = scope or Scope()
    rows = filter_pseudo_locations(ledger, scope.excluded)
    stores = None if scope.locations is not None else rows.select("location").filter(F.col("location").isNotNull()).distinct()
    start, end = scope.start, scope.end
    if start is None or end is None:
        last = rows.agg(F.max("monthdt")).first()[0]
        if last is None:
            raise ValueError("the ledger has no rows outside pseudo-locations; no report window")
        end = last if end is None else end
        start = _add_months(_floor_month(last), -(DEFAULT_WINDOW_MONTHS - 1)) if start is None else start
    return ResolvedScope(scope.locations, start, _floor_month(end), scope.excluded, stores)


def _add_months(d: dt.date, n: int) -> dt.date:
    k = d.year * 12 + (d.month - 1) + n
    return dt.date(k // 12, k % 12 + 1, 1)


def month_in_window(month: Column | str, rs: ResolvedScope) -> Column:
    """True for months inside the resolved window, both ends included."""
    m = F.col(month) if isinstance(month, str) else month
    return m.between(F.lit(rs.start), F.lit(rs.end_month))


def _next_month(d: dt.date) -> dt.date:
    return d.replace(year=d.year + 1, month=1) if d.month == 12 else d.replace(month=d.month + 1)


def _raw_month_range(ledger: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Add a scan-level predicate covering whole months first..last when the
    ledger carries the raw month timestamp (see `sources.ledger.RAW_MONTH`)."""
    if RAW_MONTH not in ledger.columns:
        return ledger
    lo = dt.datetime.combine(_floor_month(first), dt.time())
    hi = dt.datetime.combine(_next_month(_floor_month(last)), dt.time())
    raw = F.col(RAW_MONTH)
    return ledger.filter((raw >= F.lit(lo).cast("timestamp_ntz"))
                         & (raw < F.lit(hi).cast("timestamp_ntz")))


def filter_months(ledger: DataFrame, months: list[dt.date]) -> DataFrame:
    """Ledger rows of the listed months (first days), with the range of the
    list pushed to the scan."""
    if not months:
        return ledger.limit(0)
    return _raw_month_range(ledger, min(months), max(months)).filter(
        F.col("monthdt").isin(months))


def filter_scope(ledger: DataFrame, rs: ResolvedScope) -> DataFrame:
    """Ledger rows of the selected locations in [start, end], repeats kept.

    When the ledger carries the raw month timestamp, a wider predicate on it
    (whole months from the start's month to the end month) is added so the
    scan skips row groups and month partitions outside the window.
    """
    out = _raw_month_range(ledger, rs.start, rs.end_month)
    out = filter_pseudo_locations(out, rs.excluded).filter(month_in_window("monthdt", rs))
    if rs.locations is not None:
        out = out.filter(null_safe_isin("location", list(rs.locations)))
    return out


def keep_scoped_labels(df: DataFrame, label_col: str, rs: ResolvedScope) -> DataFrame:
    """Rows of `df` whose store label is a selected location.

    A store that the store list lacks has no label and never counts, also when
    ledger rows without a location are selected."""
    if rs.locations is not None:
        return df.filter(F.col(label_col).isin([x for x in rs.locations if x is not None]))
    stores = rs.stores.select(F.col("location").alias("_store"))
    return df.join(stores, F.col(label_col) == F.col("_store"), "left_semi")


# Default window over the typed ledger, for checking `default_window` in DuckDB.
DEFAULT_WINDOW_SQL = """
WITH l AS (SELECT CAST(date_trunc('month', monthdt) AS DATE) AS m FROM ledger
           WHERE location IS NULL OR location NOT IN ('Admin', 'Not Specified', 'Saranac')),
e AS (SELECT max(m) AS end_month FROM l)
SELECT CAST(e.end_month - INTERVAL 12 MONTH AS DATE) AS start_month, e.end_month,
       CAST((SELECT count(DISTINCT m) FROM l
             WHERE m BETWEEN e.end_month - INTERVAL 12 MONTH AND e.end_month) AS INTEGER) AS months
FROM e
"""

# Selectable locations, for checking `distinct_locations` in DuckDB.
DISTINCT_LOCATIONS_SQL = """
SELECT location, count(*) AS rows,
       CAST(min(date_trunc('month', monthdt)) AS DATE) AS first_month,
       CAST(max(date_trunc('month', monthdt)) AS DATE) AS last_month
FROM ledger
WHERE location IS NULL OR location NOT IN ('Admin', 'Not Specified', 'Saranac')
GROUP BY location
"""

_TYPED = """SELECT location, CAST(date_trunc('month', monthdt) AS DATE) AS monthdt, account, account_num,
       CASE WHEN isfinite(value) THEN CAST(value AS DECIMAL(18,2)) END AS value, controllable
FROM ledger WHERE location IS NULL OR location NOT IN ('Admin', 'Not Specified', 'Saranac')"""

# Ledger without pseudo-locations, for checking `filter_pseudo_locations` in DuckDB.
FILTER_PSEUDO_LOCATIONS_SQL = _TYPED

# Ledger rows of the default scope, for checking `filter_scope` in DuckDB.
FILTER_SCOPE_SQL = f"""
WITH t AS ({_TYPED})
SELECT t.* FROM t, (SELECT max(monthdt) AS e FROM t) w
WHERE t.monthdt BETWEEN CAST(w.e - INTERVAL 12 MONTH AS DATE) AND w.e"""
