"""Column functions on small hand-made values, odd ones included."""

import datetime as dt
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from bayledger.functions import columns as c


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_parse_month_key(spark):
    vals = ["23-Feb", "24-aug", "98-Feb", "68-Dec", "69-Jan", "2024-08", "24-Aux", " 24-Aug", None, ""]
    got = [r[0] for r in one_col(spark, vals).select(c.parse_month_key("v")).collect()]
    assert got == [dt.date(2023, 2, 1), dt.date(2024, 8, 1), dt.date(1998, 2, 1),
                   dt.date(2068, 12, 1), dt.date(1969, 1, 1), None, None, None, None, None]


def test_parse_month_year_and_statement_date(spark):
    vals = ["August 2024", "  august   2024\t", "Agust 2024", "Aug 2024", None]
    got = [r[0] for r in one_col(spark, vals).select(c.parse_month_year("v")).collect()]
    assert got == [dt.date(2024, 8, 1), dt.date(2024, 8, 1), None, None, None]
    vals = ["As of August 31, 2024", "As of February 30, 2024", "As of Febuary 28, 2024",
            "Balance Sheet", "as of march 5, 2023 (draft)"]
    got = [r[0] for r in one_col(spark, vals).select(c.parse_statement_date_month("v")).collect()]
    assert got == [dt.date(2024, 8, 1), None, None, None, dt.date(2023, 3, 1)]


def test_plain_decimal_and_bad_text(spark):
    vals = ["12", " 1180.00 ", "0.820", "1,234", "n/a", "", None, " 7.5", "1e3"]
    df = one_col(spark, vals)
    got = [r[0] for r in df.select(c.parse_plain_decimal("v")).collect()]
    assert got == [Decimal("12.000"), Decimal("1180.000"), Decimal("0.820"), None, None, None,
                   None, Decimal("7.500"), None]
    bad = [r[0] for r in df.select(c.is_bad_number_text("v")).collect()]
    assert bad == [False, False, False, True, True, False, False, False, True]


def test_cell_amount(spark):
    rows = [("=1234.56", None), ("=0.00", None), ("=(B7)+(C7)", None), ("1,234.56", None),
            (None, 7.0), ("=-50.00", None), (" =12 ", None), (None, None)]
    df = spark.createDataFrame(rows, "t string, n double")
    got = [r[0] for r in df.select(c.parse_cell_amount("t", "n")).collect()]
    assert got == [Decimal("1234.56"), Decimal("0.00"), None, None, Decimal("7.00"),
                   Decimal("-50.00"), Decimal("12.00"), None]


def test_round_half_even_matches_numpy_style(spark):
    vals = [0.5, 1.5, 2.5, -0.5, -0.4, 1.015, 0.125, 2.675]
    df = one_col(spark, vals, "double")
    r0 = [r[0] for r in df.select(c.round_half_even("v", 0)).collect()]
    assert r0 == [0.0, 2.0, 2.0, 0.0, 0.0, 1.0, 0.0, 3.0]
    assert all(str(x) != "-0.0" for x in r0)
    r2 = [r[0] for r in df.select(c.round_half_even("v", 2)).collect()]
    assert r2 == [float(np.round(v, 2)) for v in vals]


def test_zero_to_null_and_safe_div(spark):
    df = spark.createDataFrame([(0.0, 1.0), (2.0, 0.0), (None, 2.0), (3.0, 2.0)], "a double, b double")
    got = df.select(c.zero_to_null("a"), c.safe_div("a", "b")).collect()
    assert [tuple(r) for r in got] == [(None, 0.0), (2.0, None), (None, None), (3.0, 1.5)]


def test_clean_money(spark):
    df = one_col(spark, [1.005, float("nan"), float("inf"), -2.5, None], "double")
    got = [r[0] for r in df.select(c.clean_money("v")).collect()]
    assert got[1:] == [None, None, Decimal("-2.50"), None]


def test_null_safe_isin(spark):
    df = one_col(spark, ["a", None, "b"])
    got = [r[0] for r in df.select(c.null_safe_isin("v", ["a", None])).collect()]
    assert got == [True, True, False]
    got = [r[0] for r in df.select(c.null_safe_isin(F.col("v"), ["b"])).collect()]
    assert got == [False, False, True]
