"""Raw sources to typed tables. All figures and names are made up for the test."""

import datetime as dt
import os

import pytest

from bayledger.plans.source_import import SourceError, import_sources
from bayledger.sources.tables import SCHEMAS, Tables

from .test_sources import _xlsx

SHEETS = {
    "store_metrics": 'location,date,emp_hours,cars_serv,pmix_perc,big5_perc,bay_times\n'
                     '1001,24-Aug," 0120","1,234",0.910,,"n/a ""?"""\n1001,24-Aug,,,,"",\n',
    "locations": "location_id,location\n1001,1001 - L’Anse Bay \n",
    "workdays": "date,workdays\n24-Aug,27\n24-Sep,\n",
    "active_stores": "date,active\n24-Aug,6\n",
    "account_overrides": "account,account_num\nIncome,\nOld Fees,4100\n",
}


@pytest.fixture()
def landing(spark, tmp_path):
    place = str(tmp_path / "landing")
    month = dt.datetime(2024, 8, 1)
    rows = [("1001 - A", "August 2024", month, "4010 Oil", 4010, 10.5, None, "f.xlsx", month),
            ("1001 - A", "August 2024", month, "4010 Oil", 4010, float("nan"), None, "f.xlsx", month),
            (None, "August 2024", month, "4010 Oil", None, float("inf"), None, None, month)]
    spark.createDataFrame(rows, SCHEMAS["ledger"]).write.parquet(f"{place}/ledger")
    for name, text in SHEETS.items():
        with open(f"{place}/{name}.csv", "w", encoding="utf-8") as file:
            file.write(text)
    os.makedirs(f"{place}/workbooks/pl/2024-08")
    _xlsx(f"{place}/workbooks/pl/2024-08/a.xlsx", [("A1", "s", 0), ("B6", "f", "12.50"), ("C6", "n", "3.25"), ("D6", "s", 1)], ["  Lube Co ", ""])
    _xlsx(f"{place}/cost_classes.xlsx", [("A1", "s", 0), ("B1", "s", 1), ("A2", "s", 2), ("B2", "s", 1), ("A3", "s", 3)],
          ["Account", "Controllable", "7100 Supplies ", "7500 Misc"])
    return place


def test_every_source_lands_with_its_control_totals(spark, landing, tmp_path):
    found = {(r.table_name, r.column_name): tuple(r[2:]) for r in import_sources(spark, landing, f"{tmp_path}/tables").collect()}
    t = Tables(spark, f"{tmp_path}/tables")
    assert found["ledger", "value"] == (3, 1, 10.5) and found["ledger", "monthdt"] == (3, 3, None)
    assert found["ledger", "controllable"] == (3, 0, None)
    assert found["store_metrics", "cars_serv"] == (2, 1, 5.0) and found["store_metrics", "big5_perc"] == (2, 0, None)
    assert found["workdays", "workdays"] == (2, 1, 27.0) and found["account_overrides", "account_num"] == (2, 1, 4100.0)
    assert found["locations", "location"] == (1, 1, float(len("1001 - L’Anse Bay ")))
    assert found["workbook_cells", "text"] == (3, 2, float(len("  Lube Co =12.50"))) and ("workbook_cells", "path") not in found
    assert t.store_metrics.first()[2:] == (" 0120", "1,234", "0.910", None, 'n/a "?"')
    assert sorted(map(tuple, t.cost_classes.collect())) == [("7100 Supplies ", "Controllable"), ("7500 Misc", None)]
    assert {f.name: f.dataType for f in t.ledger.schema} == {f.name: f.dataType for f in SCHEMAS["ledger"]}


def test_a_ledger_can_come_from_elsewhere(spark, landing, tmp_path):
    other = spark.createDataFrame([], SCHEMAS["ledger"])
    found = import_sources(spark, landing, f"{tmp_path}/tables", other)
    assert found.filter("table_name = 'ledger'").select("rows").distinct().collect() == [(0,)]


def test_a_missing_source_is_named_before_anything_is_written(spark, landing, tmp_path):
    os.rename(f"{landing}/workdays.csv", f"{landing}/elsewhere.csv")
    with pytest.raises(SourceError, match="workdays: cannot import .*workdays.csv"):
        import_sources(spark, landing, f"{tmp_path}/tables")
    assert not os.path.exists(f"{tmp_path}/tables")


@pytest.mark.parametrize("name, content", [
    ("workdays", "date,workdays\n24-Aug,many\n"), ("locations", "id,name\n1,a\n"), ("workbook_cells", "no workbook"), ("cost_classes", "no workbook")])
def test_an_unreadable_source_is_named(spark, landing, tmp_path, name, content):
    place = {"workbook_cells": "workbooks/pl/2024-08/a.xlsx", "cost_classes": "cost_classes.xlsx"}.get(name, f"{name}.csv")
    with open(f"{landing}/{place}", "w") as file:
        file.write(content)
    with pytest.raises(SourceError, match=f"^{name}: "):
        import_sources(spark, landing, f"{tmp_path}/tables")


def test_existing_tables_are_kept(spark, landing, tmp_path):
    import_sources(spark, landing, f"{tmp_path}/tables")
    with pytest.raises(SourceError, match="^ledger: "):
        import_sources(spark, landing, f"{tmp_path}/tables")
