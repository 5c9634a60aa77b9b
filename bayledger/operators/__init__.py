"""DataFrame-to-DataFrame operators: scope, totals, statements, KPIs, trends, store series, forecasts, mart, data quality and display shaping."""
