"""Report jobs: each takes a SparkSession and the folder holding the input
tables and returns the report as a lazy DataFrame.

These are the entry points a scheduler or notebook calls; the operators they
compose live in `bayledger.operators` and take DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cost_classes as cc
from ..operators import (companies, display, forecast, kpis, mart, ops, quality, scope, statements, stores,
                         totals, trends)
from ..operators.scope import Scope
from ..sources import metrics, workbooks
from ..sources.ledger import LEDGER_COLUMNS, typed_ledger
from . import ledger_merge
from ..sources.tables import Tables


class Inputs:
    """Typed inputs of one folder, shared by the report jobs."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.tables = Tables(spark, folder)

    @property
    def ledger(self) -> DataFrame:
        return typed_ledger(self.tables.ledger, keep_raw_month=True)

    @property
    def cost_classes(self) -> DataFrame:
        return self.tables.cost_classes

    @property
    def metrics_long(self) -> DataFrame:
        return metrics.ops_metrics_load(self.tables.store_metrics, self.tables.locations)

    @property
    def metrics_wide(self) -> DataFrame:
        return ops.ops_metrics_wide(self.metrics_long)

    @property
    def calendar(self) -> DataFrame:
        return metrics.calendar_load(self.tables.workdays, self.tables.active_stores)

    def resolve(self, sel: Scope | None = None) -> scope.ResolvedScope:
        return scope.resolve(self.ledger, sel)


def ledger_load(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ledger typed for reporting."""
    return Inputs(spark, folder).ledger.select(*LEDGER_COLUMNS)


def filter_pseudo_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows of stores only."""
    return scope.filter_pseudo_locations(Inputs(spark, folder).ledger).select(*LEDGER_COLUMNS)


def default_window(spark: SparkSession, folder: str) -> DataFrame:
    """The thirteen-month default window."""
    return scope.default_window(Inputs(spark, folder).ledger)


def distinct_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Locations a report user can select."""
    return scope.distinct_locations(Inputs(spark, folder).ledger)


def filter_scope(spark: SparkSession, folder: str, sel: Scope | None = None) -> DataFrame:
    """Ledger rows of the selected stores and months."""
    inp = Inputs(spark, folder)
    return scope.filter_scope(inp.ledger, inp.resolve(sel)).select(*LEDGER_COLUMNS)


def account_range_sum(spark: SparkSession, folder: str, low: int = 4000, high: int = 4999,
                      sel: Scope | None = None) -> DataFrame:
    """Monthly total over an open account range."""
    inp = Inputs(spark, folder)
    return totals.account_range_sum(inp.ledger, inp.resolve(sel), low, high)


def account_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Trial balance per location, month and account."""
    return totals.account_month_totals(Inputs(spark, folder).ledger)


def flagship_monthly_summary(spark: SparkSession, folder: str,
                             sel: Scope | None = None) -> DataFrame:
    """Monthly revenue, gross profit, four-wall EBITDA and margin, default window."""
    inp = Inputs(spark, folder)
    return kpis.flagship_monthly_summary(inp.ledger, inp.resolve(sel))


def cost_class_load(spark: SparkSession, folder: str) -> DataFrame:
    """Validated account-to-cost-class map."""
    return cc.cost_class_load(Inputs(spark, folder).cost_classes)


def cost_class_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Controllable and uncontrollable costs per location and month."""
    inp = Inputs(spark, folder)
    return cc.cost_class_totals(inp.ledger, inp.cost_classes)


def calendar_load(spark: SparkSession, folder: str) -> DataFrame:
    """Workdays and supplied open-store counts per month."""
    return Inputs(spark, folder).calendar


def ops_metrics_load(spark: SparkSession, folder: str) -> DataFrame:
    """Long operating-metric rows labelled with the store."""
    return Inputs(spark, folder).metrics_long


def ops_metrics_wide(spark: SparkSession, folder: str) -> DataFrame:
    """One row of metrics per store and month."""
    return Inputs(spark, folder).metrics_wide


def ops_monthly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet operating totals per month."""
    inp = Inputs(spark, folder)
    return ops.ops_monthly_rollup(inp.metrics_long, inp.calendar)


def store_target_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per store-month target hits for P-Mix, Big 5 and bay time."""
    return ops.store_target_flags(Inputs(spark, folder).metrics_wide)


def kpi_profitability(spark: SparkSession, folder: str, sel: Scope | None = None) -> DataFrame:
    """Monthly profitability lines of the scorecard."""
    inp = Inputs(spark, folder)
    return kpis.kpi_profitability(inp.ledger, inp.resolve(sel))


def kpi_cost_ratios(spark: SparkSession, folder: str, sel: Scope | None = None) -> DataFrame:
    """Monthly cost ratios of the scorecard."""
    inp = Inputs(spark, folder)
    return kpis.kpi_cost_ratios(inp.ledger, inp.cost_classes, inp.resolve(sel))


def kpi_operations(spark: SparkSession, folder: str, sel: Scope | None = None) -> DataFrame:
    """Monthly operating lines of the scorecard."""
    inp = Inputs(spark, folder)
    return kpis.kpi_operations(inp.ledger, inp.metrics_long, inp.calendar, inp.resolve(sel))


def kpi_scorecard(spark: SparkSession, folder: str, sel: Scope | None = None) -> DataFrame:
    """The 24-line KPI scorecard with trailing columns."""
    inp = Inputs(spark, folder)
    return kpis.kpi_scorecard(inp.ledger, inp.cost_classes, inp.metrics_long, inp.calendar,
                              inp.resolve(sel))


def kpi_scorecard_by_location(spark: SparkSession, folder: str,
                              sel: Scope | None = None) -> DataFrame:
    """The scorecard of every store as its own scope, in one job."""
    inp = Inputs(spark, folder)
    return kpis.kpi_scorecard_by_location(inp.ledger, inp.cost_classes, inp.metrics_long,
                                          inp.calendar, inp.resolve(sel))


def company_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """The scorecard of every operating company over its own stores."""
    inp = Inputs(spark, folder)
    return companies.company_scorecard(inp.ledger, inp.cost_classes, inp.metrics_long, inp.calendar,
                                       companies.company_stores(inp.tables.workbook_cells), inp.resolve())


def pl_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly profit-and-loss statement per store."""
    inp = Inputs(spark, folder)
    return statements.pl_by_location(inp.ledger, inp.cost_classes)


def pl_consolidated(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly profit-and-loss statement over every location together."""
    inp = Inputs(spark, folder)
    return statements.pl_consolidated(inp.ledger, inp.cost_classes)


def balance_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly balance sheet per store."""
    return statements.balance_by_location(Inputs(spark, folder).ledger)


def balance_consolidated(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly balance sheet over every location together."""
    return statements.balance_consolidated(Inputs(spark, folder).ledger)


def four_wall_report(spark: SparkSession, folder: str) -> DataFrame:
    """Four-wall expenses, profit and cost shares per store and consolidated."""
    inp = Inputs(spark, folder)
    return statements.four_wall_report(inp.ledger, inp.cost_classes)


def _series_with_total(spark, folder, sel, build) -> DataFrame:
    inp = Inputs(spark, folder)
    return stores.with_fleet_total(build(inp.ledger, inp.resolve(sel)))


def store_revenue(spark: SparkSession, folder: str, sel: Scope | None = None) -> DataFrame:
    """Monthly revenue per store with a fleet row."""
    return _series_with_total(spark, folder, sel, stores.revenue_series)


def store_gross_profit(spark: SparkSession, folder: str, sel: Scope | None = None) -> DataFrame:
    """Monthly gross profit per store with a fleet row."""
    return _series_with_total(spark, folder, sel, stores.gross_profit_series)


def store_four_wall_ebitda(spark: SparkSession, folder: str,
                           sel: Scope | None = None) -> DataFrame:
    """Monthly four-wall EBITDA per store with a fleet row."""
    return _series_with_total(spark, folder, sel, stores.four_wall_ebitda_series)


def store_cash(spark: SparkSession, folder: str, sel: Scope | None = None) -> DataFrame:
    """Monthly cash per store with a fleet row."""
    return _series_with_total(spark, folder, sel, stores.cash_series)


def _cars(inp: Inputs, rs) -> DataFrame:
    return stores.cars_series(inp.metrics_long, rs)


def store_cars(spark: SparkSession, folder: str, sel: Scope | None = None) -> DataFrame:
    """Monthly cars serviced per store over all months, with a fleet row."""
    inp = Inputs(spark, folder)
    return stores.with_fleet_total(_cars(inp, inp.resolve(sel)))


def store_ebitda_per_car(spark: SparkSession, folder: str, sel: Scope | None = None) -> DataFrame:
    """Four-wall EBITDA per car per store; the fleet row adds the store ratios."""
    inp = Inputs(spark, folder)
    rs = inp.resolve(sel)
    return stores.with_fleet_total(
        stores.ratio_series(stores.four_wall_ebitda_series(inp.ledger, rs), _cars(inp, rs)))


def store_aro(spark: SparkSession, folder: str, sel: Scope | None = None) -> DataFrame:
    """Average repair order per store and month."""
    inp = Inputs(spark, folder)
    rs = inp.resolve(sel)
    return stores.ratio_series(stores.revenue_series(inp.ledger, rs), _cars(inp, rs))


def store_cpd_lhpc(spark: SparkSession, folder: str, sel: Scope | None = None) -> DataFrame:
    """Cars per day and labor hours per car per store and month."""
    inp = Inputs(spark, folder)
    return ops.store_cpd_lhpc(inp.metrics_wide, inp.calendar, inp.ledger, inp.resolve(sel))


def store_mom_change(spark: SparkSession, folder: str, sel: Scope | None = None) -> DataFrame:
    """Per store, last month against the month before for six metrics."""
    inp = Inputs(spark, folder)
    rs = inp.resolve(sel)
    values = stores.store_mom_values(inp.ledger, inp.metrics_wide, inp.calendar, rs)
    return stores.store_mom_change(values, rs)


def store_leaderboards(spark: SparkSession, folder: str, sel: Scope | None = None) -> DataFrame:
    """Stores ranked per metric on the latest month."""
    inp = Inputs(spark, folder)
    rs = inp.resolve(sel)
    change = stores.store_mom_change(
        stores.store_mom_values(inp.ledger, inp.metrics_wide, inp.calendar, rs), rs)
    top_n = len(set(rs.locations)) if rs.locations is not None else None
    return stores.store_leaderboards(change, top_n)


def store_tiles_formatted(spark: SparkSession, folder: str, sel: Scope | None = None) -> DataFrame:
    """Display text of the store leaderboard tiles."""
    return stores.store_tiles_formatted(store_leaderboards(spark, folder, sel))


def _monthly_scorecard(spark, folder, sel):
    inp = Inputs(spark, folder)
    return kpis.monthly_scorecard(inp.ledger, inp.cost_classes, inp.metrics_long, inp.calendar,
                                  inp.resolve(sel))


def scorecard_formatted(spark: SparkSession, folder: str, sel: Scope | None = None) -> DataFrame:
    """Display text of the scorecard."""
    return trends.scorecard_formatted(kpi_scorecard(spark, folder, sel))


def kpi_mom_growth(spark: SparkSession, folder: str, sel: Scope | None = None) -> DataFrame:
    """Month-over-month growth of every scorecard line."""
    return trends.kpi_mom_growth(_monthly_scorecard(spark, folder, sel))


def kpi_growth_gauges(spark: SparkSession, folder: str, sel: Scope | None = None) -> DataFrame:
    """Gauge table of eight KPIs."""
    return trends.kpi_growth_gauges(trends.kpi_mom_growth(_monthly_scorecard(spark, folder, sel)))


def fleet_mom_tiles(spark: SparkSession, folder: str, sel: Scope | None = None) -> DataFrame:
    """Fleet tiles comparing the last two scorecard months."""
    return trends.fleet_mom_tiles(_monthly_scorecard(spark, folder, sel))


def fleet_tiles_formatted(spark: SparkSession, folder: str, sel: Scope | None = None) -> DataFrame:
    """Display text of the fleet tiles: current value and arrow on the change."""
    return display.fleet_tiles_formatted(fleet_mom_tiles(spark, folder, sel))


def _fleet_monthly_cars(spark, folder, sel) -> DataFrame:
    inp = Inputs(spark, folder)
    rs = inp.resolve(sel)
    rows = scope.keep_scoped_labels(inp.metrics_long.filter("metric = 'cars'"), "location", rs)
    return rows.groupBy("month").agg(F.sum("value").cast("double").alias("y"))


def cars_forecast(spark: SparkSession, folder: str, sel: Scope | None = None) -> DataFrame:
    """Three-month linear forecast of fleet cars serviced."""
    return forecast.cars_forecast(_fleet_monthly_cars(spark, folder, sel))


def actuals_with_forecast(spark: SparkSession, folder: str, sel: Scope | None = None) -> DataFrame:
    """Monthly fleet cars followed by the three forecast months."""
    return forecast.actuals_with_forecast(_fleet_monthly_cars(spark, folder, sel))


def _store_monthly_cars(spark, folder) -> DataFrame:
    rows = Inputs(spark, folder).metrics_long.filter("metric = 'cars'")
    return rows.groupBy("location_id", "month").agg(F.sum("value").cast("double").alias("y"))


def store_cars_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Three-month linear cars forecast per store, all stores in one job."""
    return forecast.store_cars_forecast(_store_monthly_cars(spark, folder))


def cars_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How far each store's three-month cars forecast would have missed in the past."""
    return forecast.cars_forecast_backtest(_store_monthly_cars(spark, folder))


def store_month_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Wide store-month fact table of ledger subtotals and operating metrics."""
    inp = Inputs(spark, folder)
    return mart.store_month_mart(inp.ledger, inp.cost_classes, inp.metrics_wide, inp.calendar)


def workbook_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every workbook file with its kind, period and validity."""
    return workbooks.workbook_catalog(Tables(spark, folder).workbook_cells)


def ingest_pl_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows from the P&L workbooks, with the Income scaffold."""
    t = Tables(spark, folder)
    return workbooks.ingest_pl_workbooks(t.workbook_cells, t.account_overrides, t.cost_classes)


def ingest_balance_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows from the balance workbooks, with the ASSETS scaffold."""
    t = Tables(spark, folder)
    return workbooks.ingest_balance_workbooks(t.workbook_cells, t.account_overrides)


def workbook_pl_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Per-store P&L statements straight from the P&L workbooks."""
    t = Tables(spark, folder)
    return statements.pl_by_location(ingest_pl_workbooks(spark, folder), t.cost_classes)


def workbook_pl_consolidated(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidated P&L statement straight from the P&L workbooks."""
    t = Tables(spark, folder)
    return statements.pl_consolidated(ingest_pl_workbooks(spark, folder), t.cost_classes)


def workbook_balance_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Per-store balance sheets straight from the balance workbooks."""
    return statements.balance_by_location(ingest_balance_workbooks(spark, folder))


def workbook_balance_consolidated(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidated balance sheet straight from the balance workbooks."""
    return statements.balance_consolidated(ingest_balance_workbooks(spark, folder))


def ledger_month_replace(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger with store-months re-booked from the latest workbook files."""
    t = Tables(spark, folder)
    new_rows = ledger_merge.ingested_rows(t.workbook_cells, t.account_overrides, t.cost_classes)
    return ledger_merge.ledger_month_replace(typed_ledger(t.ledger, ("source_file",)), new_rows)


def balance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and month: whether total assets equal liabilities and equity."""
    return quality.balance_check(Inputs(spark, folder).ledger)


def unreported_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose postings no statement subtotal includes."""
    return quality.unreported_accounts(Inputs(spark, folder).ledger)


def late_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Per location and month: postings loaded more than a month after their month."""
    t = Tables(spark, folder)
    return quality.late_postings(typed_ledger(t.ledger, ("loaded_at",)))


def ops_metrics_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet entries that could not be read, with the column and the reason."""
    return metrics.ops_metrics_quarantine(Tables(spark, folder).store_metrics)


def workbook_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Workbooks of either kind whose period cannot be read, with the reason."""
    cells = Tables(spark, folder).workbook_cells
    return (workbooks.bad_period_files(cells, workbooks.PL)
            .unionByName(workbooks.bad_period_files(cells, workbooks.BALANCE)))


def cost_class_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Account labels given more than one cost class (in no class in reports)."""
    return cc.cost_class_conflicts(cc.cost_class_load(Inputs(spark, folder).cost_classes))
