"""DuckDB SQL stating what each query returns, over views named as the input
tables. Tests run these next to the Spark jobs and compare the results."""

from __future__ import annotations

from .operators import (companies, cost_classes, forecast, kpis, mart, ops, quality, scope, statements,
                        stores, totals)
from .plans import ledger_merge, mart_history, month_end
from .sources import ledger, metrics, workbooks
from .streaming import ledger_totals_stream, workbook_stream


def check_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL over views named as the input tables."""
    return {
        "balance_check": quality.BALANCE_CHECK_SQL,
        "unreported_accounts": quality.UNREPORTED_ACCOUNTS_SQL,
        "company_scorecard": companies.COMPANY_SCORECARD_SQL,
        "cars_forecast_backtest": forecast.CARS_FORECAST_BACKTEST_SQL,
        "late_postings": quality.LATE_POSTINGS_SQL,
        "ops_metrics_quarantine": metrics.OPS_METRICS_QUARANTINE_SQL,
        "workbook_quarantine": workbooks.WORKBOOK_QUARANTINE_SQL,
        "cost_class_conflicts": cost_classes.COST_CLASS_CONFLICTS_SQL,
        "store_revenue": stores.STORE_REVENUE_SQL,
        "store_gross_profit": stores.STORE_GROSS_PROFIT_SQL,
        "store_four_wall_ebitda": stores.STORE_FOUR_WALL_EBITDA_SQL,
        "store_cash": stores.STORE_CASH_SQL,
        "store_cars": stores.STORE_CARS_SQL,
        "store_aro": stores.STORE_ARO_SQL,
        "store_ebitda_per_car": stores.STORE_EBITDA_PER_CAR_SQL,
        "store_mom_change": stores.STORE_MOM_CHANGE_SQL,
        "store_leaderboards": stores.STORE_LEADERBOARDS_SQL,
        "ops_metrics_wide": ops.OPS_METRICS_WIDE_SQL,
        "ops_monthly_rollup": ops.OPS_MONTHLY_ROLLUP_SQL,
        "store_target_flags": ops.STORE_TARGET_FLAGS_SQL,
        "store_cpd_lhpc": ops.STORE_CPD_LHPC_SQL,
        "cars_forecast": forecast.CARS_FORECAST_SQL,
        "actuals_with_forecast": forecast.ACTUALS_WITH_FORECAST_SQL,
        "store_cars_forecast": forecast.STORE_CARS_FORECAST_SQL,
        "ledger_load": ledger.LEDGER_LOAD_SQL,
        "default_window": scope.DEFAULT_WINDOW_SQL,
        "distinct_locations": scope.DISTINCT_LOCATIONS_SQL,
        "account_month_totals": totals.ACCOUNT_MONTH_TOTALS_SQL,
        "account_range_sum": totals.ACCOUNT_RANGE_SUM_SQL,
        "cost_class_load": cost_classes.COST_CLASS_LOAD_SQL,
        "cost_class_totals": cost_classes.COST_CLASS_TOTALS_SQL,
        "calendar_load": metrics.CALENDAR_LOAD_SQL,
        "ops_metrics_load": metrics.OPS_METRICS_LOAD_SQL,
        "kpi_profitability": kpis.KPI_PROFITABILITY_SQL,
        "kpi_cost_ratios": kpis.KPI_COST_RATIOS_SQL,
        "flagship_monthly_summary": kpis.FLAGSHIP_MONTHLY_SUMMARY_SQL,
        "kpi_operations": kpis.KPI_OPERATIONS_SQL,
        "kpi_scorecard": kpis.KPI_SCORECARD_SQL,
        "kpi_scorecard_by_location": kpis.KPI_SCORECARD_BY_LOCATION_SQL,
        "kpi_mom_growth": kpis.KPI_MOM_GROWTH_SQL,
        "kpi_growth_gauges": kpis.KPI_GROWTH_GAUGES_SQL,
        "fleet_mom_tiles": kpis.FLEET_MOM_TILES_SQL,
        "scorecard_formatted": kpis.SCORECARD_FORMATTED_SQL,
        "store_month_mart": mart.STORE_MONTH_MART_SQL,
        "month_end_close": month_end.MONTH_END_CLOSE_SQL,
        "store_month_mart_history": mart_history.STORE_MONTH_MART_HISTORY_SQL,
        "workbook_pl_statements": statements.WORKBOOK_PL_STATEMENTS_SQL,
        "workbook_pl_consolidated": statements.WORKBOOK_PL_CONSOLIDATED_SQL,
        "workbook_balance_statements": statements.WORKBOOK_BALANCE_STATEMENTS_SQL,
        "workbook_balance_consolidated": statements.WORKBOOK_BALANCE_CONSOLIDATED_SQL,
        "filter_pseudo_locations": scope.FILTER_PSEUDO_LOCATIONS_SQL,
        "filter_scope": scope.FILTER_SCOPE_SQL,
        "pl_by_location": statements.PL_BY_LOCATION_SQL,
        "pl_consolidated": statements.PL_CONSOLIDATED_SQL,
        "balance_by_location": statements.BALANCE_BY_LOCATION_SQL,
        "balance_consolidated": statements.BALANCE_CONSOLIDATED_SQL,
        "four_wall_report": statements.FOUR_WALL_REPORT_SQL,
        "workbook_catalog": workbooks.WORKBOOK_CATALOG_SQL,
        "ingest_pl_workbooks": workbooks.INGEST_PL_WORKBOOKS_SQL,
        "ingest_balance_workbooks": workbooks.INGEST_BALANCE_WORKBOOKS_SQL,
        "ledger_month_replace": ledger_merge.LEDGER_MONTH_REPLACE_SQL,
        "ingest_workbooks_stream": workbook_stream.INGEST_WORKBOOKS_STREAM_SQL,
        "ledger_stream_account_totals": ledger_totals_stream.LEDGER_STREAM_ACCOUNT_TOTALS_SQL,
    }
