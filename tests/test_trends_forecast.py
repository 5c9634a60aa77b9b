"""Growth, gauges, tiles, leaderboards and forecasts against brute-force
Python versions on small hand-made rows."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from bayledger.operators import  stores
from bayledger.operators.scope import ResolvedScope


def month(i):
    return dt.date(2024 + (i // 12), i % 12 + 1, 1)


def brute_growth(values):
    out, last, prev = [], None, None
    for i, v in enumerate(values):
        cur = v if v is not None else last
        if prev is not None and cur is not None and prev != 0:
            g = cur / prev - 1
            out.append((i, float(np.round(g, 3))))
        prev = cur
        last = cur
    return out


def test_leaderboard_order_nulls_last_ties_by_location(spark):
    rows = [("B", "aro", 1.0, 50.0, 1.0, 0.1), ("A", "aro", 1.0, 50.0, 2.0, 0.1),
            ("C", "aro", 1.0, None, None, None), ("D", "aro", 1.0, 70.0, 3.0, 0.1),
            ("A", "lhpc", 1.0, 1.2, 0.0, 0.0), ("B", "lhpc", 1.0, 1.1, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "location string, metric string, previous double, "
                                     "current double, diff double, pct double")
    got = sorted((r["metric"], r["rank"], r["location"])
                 for r in stores.store_leaderboards(df).collect())
    assert got == [("aro", 1, "D"), ("aro", 2, "A"), ("aro", 3, "B"), ("aro", 4, "C"),
                   ("lhpc", 1, "B"), ("lhpc", 2, "A")]
    top = stores.store_leaderboards(df, top_n=2).collect()
    assert max(r["rank"] for r in top) == 2


def test_store_tiles_text_direction_and_targets(spark):
    rows = [("aro", 1, "A", 91.56, 8.8851), ("cpd", 1, "A", 1234.9, -0.0004),
            ("lhpc", 1, "A", 1.2345, 0.05), ("pmix", 1, "A", 0.915, -0.012),
            ("big5", 1, "A", 0.49, None), ("bay_time", 1, "A", 10.0, -0.5),
            ("aro", 2, "B", None, None)]
    board = spark.createDataFrame(rows, "metric string, rank int, location string, "
                                        "current double, diff double")
    got = {(r["metric"], r["location"]): r for r in stores.store_tiles_formatted(board).collect()}
    aro = got[("aro", "A")]
    assert (aro["value_text"], aro["change_text"], aro["direction"], aro["status"]) == \
        ("$92", "(↑ 8.89)", "up", "good")
    cpd = got[("cpd", "A")]
    assert (cpd["value_text"], cpd["change_text"], cpd["status"]) == ("1,234", "(0)", "neutral")
    lhpc = got[("lhpc", "A")]
    assert (lhpc["value_text"], lhpc["direction"], lhpc["status"]) == ("1.23", "up", "bad")
    pmix = got[("pmix", "A")]
    assert (pmix["value_text"], pmix["change_text"], pmix["on_target"]) == ("92%", "(↓ 1.20%)", True)
    big5 = got[("big5", "A")]
    assert (big5["change_text"], big5["direction"], big5["on_target"]) == ("(no data)", "no data", False)
    bay = got[("bay_time", "A")]
    assert (bay["status"], bay["on_target"]) == ("good", True)
    assert got[("aro", "B")]["value_text"] == ""


def test_store_change_reads_the_month_before_a_one_month_scope(spark):
    ledger = spark.createDataFrame([("1 - A", month(0), 4100, Decimal(200)), ("1 - A", month(1), 4100, Decimal(330))],
                                   "location string, monthdt date, account_num int, value decimal(18,2)")
    wide = spark.createDataFrame([("1 - A", month(i), 10.0, 5.0, 0.5, 0.5, 9.0) for i in (0, 1)],
                                 "location string, month date, cars double, emp_hours double, pmix double, "
                                 "big5 double, bay_time double")
    calendar = spark.createDataFrame([(month(i), 20) for i in (0, 1)], "month date, workdays int")
    listed = spark.createDataFrame([("1 - A",)], "location string")
    scope = ResolvedScope(None, month(1), month(1), (), listed)
    change = stores.store_mom_change(stores.store_mom_values(ledger, wide, calendar, scope), scope)
    found = {r["metric"]: (r["previous"], r["current"]) for r in change.collect()}
    assert found["aro"] == (20.0, 33.0)
    assert found["cpd"] == (0.5, 0.5)
