"""Workbook ingest, catalog, cost classes and the ledger upsert on small
hand-made sheets. The company names, stores and amounts are made up."""

import datetime as dt
from decimal import Decimal

import pytest

from bayledger.operators import cost_classes as cc
from bayledger.plans import ledger_merge
from bayledger.sources.tables import (ACCOUNT_OVERRIDES_SCHEMA, COST_CLASSES_SCHEMA,
                                      WORKBOOK_CELLS_SCHEMA)

T0 = dt.datetime(2024, 9, 5, 10, 0, 0)
T1 = dt.datetime(2024, 10, 1, 9, 0, 0)


def sheet(path, period, headers, body, modified=T0):
    """Cells of one sheet: headers from column B on, body rows from row 6."""
    cells = [(path, 1, 1, "Example Lube Co", None, modified),
             (path, 2, 1, "Profit and Loss", None, modified)]
    if period is not None:
        cells.append((path, 3, 1, period, None, modified))
    for j, h in enumerate(headers, start=2):
        cells.append((path, 5, j, h, None, modified))
    for i, row in enumerate(body, start=6):
        for j, v in enumerate(row, start=1):
            if v is None:
                continue
            if isinstance(v, float):
                cells.append((path, i, j, None, v, modified))
            else:
                cells.append((path, i, j, v, None, modified))
    return cells


PL_BODY = [
    ["Income", None, None, None],
    ["   4100 Sales", "=1000.50", "=0.00", "=(B7)+(C7)"],
    ["   4900 Sales - Discounts", "=-50.00", None, "=(B8)+(C8)"],
    ["Total Income", "=(B7)+(B8)", "=(C7)+(C8)", None],
    ["Uncategorized Expense", "=12.00", 7.0, None],
    ["Ask My Accountant", "=5.00", "=6.00", None],
    ["   4950 Coupon Redemptions", "1,234.56", "=3.00", None],
]


@pytest.fixture(scope="module")
def overrides(spark):
    rows = [("Income", 4000), ("ASSETS", 1000), ("Uncategorized Expense", 8900),
            ("Ask My Accountant", None), ("4950 Coupon Redemptions", 4905)]
    return spark.createDataFrame(rows, ACCOUNT_OVERRIDES_SCHEMA)


@pytest.fixture(scope="module")
def classes(spark):
    return spark.createDataFrame([("4100 Sales", "Controllable")], COST_CLASSES_SCHEMA)


@pytest.fixture(scope="module")
def cells(spark):
    rows = (sheet("/in/pl/2024-08/a_pl_Aug2024.xlsx", "August 2024",
                  ["Store A ", "\tStore B", "Total"], PL_BODY)
            + sheet("/in/pl/2024-10/a_pl_Oct2024.xlsx", "october 2024", ["Store A", "Total"],
                    [["Income", None], ["   4100 Sales", "=9.00"]])
            + sheet("/in/pl/bad/a_pl_x.xlsx", "Agust 2024", ["Store A"], [["   4100 Sales", "=1"]])
            + sheet("/in/pl/none/a_pl_y.xlsx", None, ["Store A"], [["   4100 Sales", "=1"]])
            + sheet("/in/bal/2024-08/a_bal_Aug2024.xlsx", "As of August 31, 2024",
                    ["Store A", "Total"], [["ASSETS", None], ["   1010 Checking", "=250.00"]]))
    return cells_df(spark, rows)


def cells_df(spark, rows):
    return spark.createDataFrame(rows, WORKBOOK_CELLS_SCHEMA)


def test_cost_class_validation(spark):
    rows = [("7100 Supplies", "Controllable"), ("7100 Supplies", "Controllable"),
            ("7150 Repairs ", "Controllable"), ("7400 Insurance", "Uncontrollable"),
            ("7400 Insurance", "Controllable"), ("7500 Misc", None), ("7600 Fees", None),
            ("7600 Fees", "Controllable")]
    v = {r["account"]: r for r in cc.cost_class_load(spark.createDataFrame(rows, COST_CLASSES_SCHEMA)).collect()}
    assert (v["7100 Supplies"]["classes"], v["7100 Supplies"]["status"]) == (1, "ok")
    assert v["7150 Repairs "]["cost_class"] == "Controllable"
    assert (v["7400 Insurance"]["status"], v["7400 Insurance"]["cost_class"]) == ("conflict", None)
    assert (v["7500 Misc"]["status"], v["7500 Misc"]["cost_class"]) == ("ok", None)
    assert (v["7600 Fees"]["classes"], v["7600 Fees"]["status"]) == (2, "conflict")


def test_reissue_supersedes_and_null_location_never_matches(spark, overrides, classes):
    old = sheet("/in/pl/2024-08/a_pl_Aug2024.xlsx", "August 2024", ["Store A"],
                [["Income", None], ["   4100 Sales", "=100.00"], ["   5100 Parts", "=40.00"]], T0)
    new = sheet("/in/pl/2024-08/a_pl_Aug2024_rev1.xlsx", "August 2024", ["Store A"],
                [["Income", None], ["   4100 Sales", "=120.00"]], T1)
    cells = cells_df(spark, old + new)
    ledger_rows = [("Store A", dt.date(2024, 8, 1), "4100 Sales", 4100, Decimal("90.00"), None, "x"),
                   ("Store A", dt.date(2024, 8, 1), "1010 Checking", 1010, Decimal("5.00"), None, "x"),
                   (None, dt.date(2024, 8, 1), "4100 Sales", 4100, Decimal("1.00"), None, "x"),
                   ("Store A", dt.date(2024, 7, 1), "4100 Sales", 4100, Decimal("80.00"), None, "x")]
    ledger = spark.createDataFrame(
        ledger_rows, "location string, monthdt date, account string, account_num int, "
                     "value decimal(18,2), controllable string, source_file string")
    new_rows = ledger_merge.ingested_rows(cells, overrides, classes)
    out = sorted((r["location"] or "", str(r["monthdt"]), r["account"], str(r["value"]), r["source"])
                 for r in ledger_merge.ledger_month_replace(ledger, new_rows).collect())
    assert out == sorted([
        ("Store A", "2024-08-01", "4100 Sales", "120.00", "/in/pl/2024-08/a_pl_Aug2024_rev1.xlsx"),
        ("Store A", "2024-08-01", "1010 Checking", "5.00", "x"),       # other kind kept
        ("", "2024-08-01", "4100 Sales", "1.00", "x"),                  # NULL location kept
        ("Store A", "2024-07-01", "4100 Sales", "80.00", "x"),
    ])
