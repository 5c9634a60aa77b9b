"""Shared DuckDB views for the check SQL of the reports: the typed ledger
without pseudo-locations, the default window, the scoped ledger, parsed
metric rows of the selectable stores and the calendar."""

from __future__ import annotations

from ..sources.metrics import CALENDAR_LOAD_SQL, OPS_METRICS_LOAD_SQL

# l: typed ledger without pseudo-locations; w: default window (s..e);
# sc: scoped ledger; m: parsed metric rows; ms: metric rows of selectable
# stores (never those without a label);
# cal: month calendar.
REPORT_VIEWS = f"""
l AS (SELECT location, CAST(date_trunc('month', monthdt) AS DATE) AS month, account, account_num,
             CASE WHEN isfinite(value) THEN CAST(value AS DECIMAL(18,2)) END AS value
      FROM ledger WHERE location IS NULL OR location NOT IN ('Admin', 'Not Specified', 'Saranac')),
w AS (SELECT max(month) AS e, CAST(max(month) - INTERVAL 12 MONTH AS DATE) AS s FROM l),
sc AS (SELECT l.* FROM l, w WHERE l.month BETWEEN w.s AND w.e),
m AS ({OPS_METRICS_LOAD_SQL}),
ms AS (SELECT * FROM m WHERE location IN (SELECT location FROM l WHERE location IS NOT NULL)),
cal AS ({CALENDAR_LOAD_SQL})"""


def with_views(body: str) -> str:
    """Prefix a query body with the shared report views."""
    return f"WITH {REPORT_VIEWS},\n{body}"
