"""The mart's history grows by new loads and never changes what it has. All postings are made up."""

import datetime as dt
import glob
import os
import shutil

from bayledger.plans import mart_history, reports
from bayledger.sources.tables import SCHEMAS

from .conftest import folder

NAMES = ("store_metrics", "locations", "workdays", "active_stores", "cost_classes")


def ledger_row(store, account, value, loaded):
    month = dt.datetime(2024, 8, 1)
    return store, "August 2024", month, f"{account} x", account, value, None, "f.xlsx", loaded


def with_ledger(spark, tmp_path, rows):
    place = str(tmp_path / "tables")
    os.makedirs(place, exist_ok=True)
    for name in NAMES:
        shutil.copyfile(f"{folder('sf0.001')}/{name}.parquet", f"{place}/{name}.parquet")
    spark.createDataFrame(rows, SCHEMAS["ledger"]).write.mode("append").parquet(f"{place}/ledger.parquet")
    spark.catalog.refreshByPath(place)
    return place


def test_a_refresh_adds_only_what_was_loaded_since(spark, tmp_path):
    first = [ledger_row("A", 4010, 100.0, dt.datetime(2024, 9, 3)), ledger_row("A", 5010, 30.0, dt.datetime(2024, 9, 30, 23, 59)),
             ledger_row("B", 4010, 7.0, dt.datetime(2024, 9, 3))]
    place, table = with_ledger(spark, tmp_path, first), str(tmp_path / "history")
    assert mart_history.add_refreshes(spark, place, table) == [dt.date(2024, 10, 1)]
    before = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{table}/**/*.parquet", recursive=True)}
    assert mart_history.add_refreshes(spark, place, table) == []

    later = [ledger_row("A", 4010, -40.0, dt.datetime(2024, 12, 1)), ledger_row("C", 6010, 5.0, dt.datetime(2024, 11, 1))]
    with_ledger(spark, tmp_path, later)
    assert mart_history.add_refreshes(spark, place, table, dt.date(2024, 12, 31)) == [dt.date(2024, 12, 1)]
    assert mart_history.add_refreshes(spark, place, table) == [dt.date(2025, 1, 1)]
    assert all(os.stat(f).st_mtime_ns == at for f, at in before.items())

    history = mart_history.read_history(spark, table)
    found = {(r.refresh.month, r.location): (r.revenue, r.gross_profit, r.labor) for r in history.filter("location IN ('A', 'B', 'C')").collect()}
    assert found == {(10, "A"): (100, 70, None), (10, "B"): (7, None, None),
                     (12, "A"): (100, 70, None), (12, "B"): (7, None, None), (12, "C"): (None, None, 5),
                     (1, "A"): (60, 30, None), (1, "B"): (7, None, None), (1, "C"): (None, None, 5)}
    latest = history.filter("refresh = DATE '2025-01-01'").drop("refresh")
    mart = reports.store_month_mart(spark, place)
    assert latest.count() == mart.count() and latest.exceptAll(mart).isEmpty()


def test_a_run_that_stopped_is_not_read(spark, tmp_path):
    place, table = with_ledger(spark, tmp_path, [ledger_row("A", 4010, 1.0, dt.datetime(2024, 9, 3))]), str(tmp_path / "history")
    mart_history.add_refreshes(spark, place, table)
    # As a run leaves it that wrote its rows and stopped before it published them.
    shutil.copytree(glob.glob(f"{table}/versions/run=*")[0], f"{table}/versions/run=stopped")
    shutil.copytree(glob.glob(f"{table}/totals/run=*")[0], f"{table}/totals/run=stopped")
    assert mart_history.read_history(spark, table).filter("location = 'A'").count() == 1
    with_ledger(spark, tmp_path, [ledger_row("A", 4010, 1.0, dt.datetime(2024, 10, 3))])
    mart_history.add_refreshes(spark, place, table)
    assert [r.revenue for r in mart_history.read_history(spark, table).filter("location = 'A'").sort("refresh").collect()] == [1, 2]
