"""Writers: month-partitioned tables, quarantines and idempotent reruns."""

import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from bayledger.operators import cost_classes as cc
from bayledger.sources import ledger, metrics
from bayledger.sources.tables import read_table

from .conftest import folder


def fresh_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_typed_ledger_written_by_month(spark, capsys):
    src = folder("sf0.001")
    typed = ledger.typed_ledger(read_table(spark, src, "ledger"))
    out = fresh_dir() + "/ledger"
    ledger.write_typed_ledger(typed, out)
    ledger.write_typed_ledger(typed, out)          # a rerun leaves the same table
    back = spark.read.parquet(out)
    assert back.count() == typed.count()
    assert back.select("monthdt").distinct().count() == typed.select("monthdt").distinct().count()
    back.filter(F.col("monthdt") == F.lit("2024-08-01").cast("date")).explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(monthdt" in plan


def test_metric_quarantine_and_table(spark):
    sheet = spark.createDataFrame(
        [(1, "24-Aug", "10", "1,234", "0.9", "n/a", " 9 "), (1, "Aug-24", "1", "2", "0.5", "0.5", "9"),
         (2, "24-Sep", None, "", "0.91", "0.5", "10")],
        "location bigint, date string, emp_hours string, cars_serv string, pmix_perc string, "
        "big5_perc string, bay_times string")
    q = sorted((r["date"], r["column"], r["reason"]) for r in metrics.ops_metrics_quarantine(sheet).collect())
    assert q == [("24-Aug", "big5_perc", "measure is not a number"),
                 ("24-Aug", "cars_serv", "measure is not a number"),
                 ("Aug-24", None, "unreadable month key")]
    locs = spark.createDataFrame([(1, "1 - One")], "location_id bigint, location string")
    long = metrics.ops_metrics_load(sheet, locs)
    assert long.count() == 3 + 3          # two readable rows, blanks and bad text dropped
    out = fresh_dir() + "/metrics"
    metrics.write_metric_table(long, out)
    assert spark.read.parquet(out).count() == 6


def test_calendar_quarantine_and_conflicts(spark):
    wd = spark.createDataFrame([("24-Aug", 22), ("August", 20)], "date string, workdays int")
    ac = spark.createDataFrame([("24-aug", 3), ("24-Sep", None)], "date string, active int")
    cal = {r["month"].isoformat(): (r["workdays"], r["active"])
           for r in metrics.calendar_load(wd, ac).collect()}
    assert cal == {"2024-08-01": (22, 3), "2024-09-01": (None, None)}
    assert [r["date"] for r in metrics.calendar_quarantine(wd, ac).collect()] == ["August"]
    classes = spark.createDataFrame([("7400 Insurance", "Controllable"),
                                     ("7400 Insurance", "Uncontrollable")],
                                    "account string, controllable string")
    assert [r["account"] for r in cc.cost_class_conflicts(cc.cost_class_load(classes)).collect()] \
        == ["7400 Insurance"]


def test_command_line_report(spark):
    from bayledger.__main__ import main
    out = fresh_dir() + "/report"
    main(["report", "kpi_profitability", folder("sf0.001"), out, "--start", "2025-01", "--end", "2025-06"])
    back = spark.read.parquet(out)
    months = {r["month"] for r in back.select("month").distinct().collect()}
    assert back.columns == ["month", "line_no", "kpi", "value"]
    assert months and all(m.year == 2025 and m.month <= 6 for m in months)
