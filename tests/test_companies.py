"""Company scorecards, forecast tests and unreported accounts on small tables. All figures and names are made up."""

import datetime as dt
from decimal import Decimal

from bayledger.operators import  quality
from bayledger.operators.scope import resolve

MONTH = dt.date(2024, 8, 1)
LEDGER = "location string, monthdt date, account string, account_num int, value decimal(18,2), controllable string"


def cell(path, row, col, text):
    return path, row, col, text, None, dt.datetime(2024, 9, 1)


def test_accounts_on_a_bound_are_unreported(spark):
    rows = [("S1", MONTH, f"{n} x", n, Decimal(1), None) for n in (1000, 1001, 1198, 1199, 4000, 4500, 4999, 9980, 9990)]
    rows += [(None, MONTH, "Sundry", None, Decimal("2.50"), None), ("Admin", dt.date(2024, 1, 1), "Sundry", None, Decimal("0"), None),
             ("S1", MONTH, "9980 x", 9980, None, None)]
    found = {(r.account_num, r.account): tuple(r[2:]) for r in quality.unreported_accounts(spark.createDataFrame(rows, LEDGER)).collect()}
    assert set(found) == {(n, f"{n} x") for n in (1000, 1199, 4000, 4999, 9980, 9990)} | {(None, "Sundry")}
    assert found[None, "Sundry"] == (2, Decimal("2.50"), dt.date(2024, 1, 1), MONTH) and found[9980, "9980 x"][0] == 1
