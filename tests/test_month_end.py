"""Month-end runs over a copy of the tables."""

from datetime import date

import pytest

from bayledger.plans import ledger_merge
from bayledger.plans.reports import ledger_month_replace

from .conftest import folder


def test_rows_are_dropped_by_store_month_and_kind(spark):
    schema = "location string, monthdt date, kind string"
    months = [date(y, m, 1) for y in (2023, 2024) for m in range(1, 13)]
    every = [(store, month, kind) for store in ("A", "B", None) for month in [*months, None] for kind in ("pl", "bal")]
    covered = [("A", date(2023, 12, 1), "pl"), ("A", date(2024, 1, 1), "bal"), ("B", date(2023, 1, 1), "pl"),
               ("B", date(2023, 1, 1), "bal"), (None, date(2023, 1, 1), "pl")]
    left = ledger_merge.without_covered(spark.createDataFrame(every * 2, schema), spark.createDataFrame(covered * 2, schema))
    want = [row for row in every if row not in covered or row[0] is None] * 2
    assert sorted(map(tuple, left.select("location", "monthdt", "kind").collect()), key=str) == sorted(want, key=str)
