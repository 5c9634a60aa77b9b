"""Multi-store financial and operational reporting on Spark.

Turns the accounting ledger, monthly workbooks and store operating sheets
into statements, a KPI scorecard, store series, leaderboards and forecasts,
as DataFrame jobs that scale with the number of postings and stores.
"""
