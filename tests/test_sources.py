"""Source connectors and display helpers: round trips through JDBC (an
in-memory embedded database inside the Spark JVM), CSV and .xlsx files built
by the tests. Workbook contents and names are made up for the tests."""

import datetime as dt
import os
import tempfile
import zipfile
from decimal import Decimal

from bayledger.operators import display
from bayledger.sources import connectors, xlsx
from bayledger.sources.tables import (
                                      LEDGER_SCHEMA, read_table)

from .conftest import folder


def fresh_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_ledger_jdbc_round_trip(spark):
    src = read_table(spark, folder("sf0.001"), "ledger")
    url = "jdbc:derby:memory:ledgertest;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    src.write.jdbc(url, "ledger", mode="overwrite", properties=props)
    got = connectors.read_ledger_jdbc(spark, url, "ledger", props,
                                      dt.date(2024, 1, 1), dt.date(2024, 12, 1), '"monthdt"')
    assert got.rdd.getNumPartitions() == 13
    assert got.schema == LEDGER_SCHEMA
    assert sorted(map(str, got.collect())) == sorted(map(str, src.collect()))


def test_month_predicates_cover_everything():
    preds = connectors.month_predicates(dt.date(2024, 11, 1), dt.date(2025, 1, 1))
    assert len(preds) == 4
    assert preds[0].startswith("monthdt >= '2024-11-01")
    assert "IS NULL" in preds[-1]


def test_csv_round_trip(spark):
    run = fresh_dir()
    sheet = spark.createDataFrame(
        [(1, "24-Aug", "10.5", "1,234", None, "0.5", " 9 "), (2, "24-Sep", None, "12", "0.91", "n/a", "10")],
        "location bigint, date string, emp_hours string, cars_serv string, pmix_perc string, "
        "big5_perc string, bay_times string")
    (sheet.coalesce(1).write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(f"{run}/metrics"))
    back = connectors.read_store_metrics_csv(spark, f"{run}/metrics")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, sheet.collect()))
    wd = spark.createDataFrame([("24-Aug", 22), ("24-Sep", None)], "date string, workdays int")
    wd.coalesce(1).write.option("header", True).csv(f"{run}/workdays")
    assert sorted(map(tuple, connectors.read_workdays_csv(spark, f"{run}/workdays").collect())) == \
        [("24-Aug", 22), ("24-Sep", None)]
    ac = spark.createDataFrame([("24-Aug", 5), ("24-Sep", None)], "date string, active int")
    ac.coalesce(1).write.option("header", True).csv(f"{run}/active")
    assert sorted(map(tuple, connectors.read_active_stores_csv(spark, f"{run}/active").collect())) == \
        [("24-Aug", 5), ("24-Sep", None)]


def _xlsx(path, rows, shared):
    """A minimal .xlsx with one active sheet; `rows` are (ref, kind, value)."""
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    cells = []
    for ref, kind, value in rows:
        if kind == "s":
            cells.append(f'<c r="{ref}" t="s"><v>{value}</v></c>')
        elif kind == "f":
            cells.append(f'<c r="{ref}"><f>{value}</f><v>0</v></c>')
        elif kind == "inline":
            cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>')
        else:
            cells.append(f'<c r="{ref}"><v>{value}</v></c>')
    sheet = f'<worksheet xmlns="{ns}"><sheetData><row>{"".join(cells)}</row></sheetData></worksheet>'
    strings = "".join(f"<si><t>{s}</t></si>" for s in shared)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{ns}" xmlns:r="{rel}"><bookViews><workbookView activeTab="1"/>'
                   f'</bookViews><sheets><sheet name="Other" sheetId="1" r:id="rId1"/>'
                   f'<sheet name="Report" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet xmlns="{ns}"><sheetData><row><c r="A1"><v>99</v></c></row>'
                   f'</sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", sheet)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}">{strings}</sst>')


def test_cost_classes_from_cells(spark):
    cells = spark.createDataFrame(
        [("m.xlsx", 1, 1, "Account", None), ("m.xlsx", 1, 2, "Controllable", None),
         ("m.xlsx", 2, 1, "7100 Supplies", None), ("m.xlsx", 2, 2, "Controllable", None),
         ("m.xlsx", 3, 1, "7300 Rent", None), ("m.xlsx", 3, 2, "Uncontrollable", None),
         ("m.xlsx", 4, 1, "7500 Misc", None)],
        "path string, row int, col int, text string, number double")
    got = sorted(map(tuple, connectors.cost_classes_from_cells(cells).collect()))
    assert got == [("7100 Supplies", "Controllable"), ("7300 Rent", "Uncontrollable"),
                   ("7500 Misc", None)]


def test_display_helpers(spark):
    report = spark.createDataFrame(
        [(4999, "Total Income", dt.date(2024, 8, 1), 10.0), (4100, "4100 Sales", dt.date(2024, 8, 1), 10.0),
         (4100, "4100 Sales", dt.date(2024, 9, 1), 12.0)],
        "line_no int, line string, month date, value double")
    wide = display.pivot_months(report, ["line_no", "line"])
    assert wide.columns == ["line_no", "line", "Aug 24", "Sep 24"]
    ordered = [(r["line_no"], r["month"]) for r in display.sorted_report(report).collect()]
    assert ordered[0] == (4100, dt.date(2024, 8, 1)) and ordered[-1][0] == 4999
    spaced = display.with_spacer_rows(report, display.PL_SPACER_LINES)
    assert spaced.count() == 3 + 2 * 4
    texts = spark.createDataFrame([("$1,234",), ("12%",), ("-3.5",), ("n/a",), (None,)], "t string")
    assert [r[0] for r in texts.select(display.parse_display_value("t")).collect()] == \
        [1234.0, 0.12, -3.5, None, None]
    tiles = spark.createDataFrame(
        [(2, "ARO", 60.0, 66.0, 6.0, 0.1, "up", "good"), (61, "P-Mix %", 0.9, 0.9, 0.0, 0.0, "flat", "neutral")],
        "line_no int, kpi string, previous double, current double, diff double, pct double, "
        "direction string, status string")
    got = {r["line_no"]: (r["value_text"], r["change_text"])
           for r in display.fleet_tiles_formatted(tiles).collect()}
    assert got == {2: ("$66", "(↑ 10.00%)"), 61: ("90%", "(0%)")}


def test_scorecard_display_orders_months_then_summaries(spark):
    rows = [("ARO", "Sep 24", 2, "$66"), ("ARO", "Aug 24", 2, "$60"), ("ARO", "LTM", 2, "$63"),
            ("ARO", "L3vP3 $", 2, "$6"), ("ARO", "L3vP3 %", 2, "10%"),
            ("CPD", "Aug 24", 1, "20"), ("CPD", "Sep 24", 1, "22"), ("CPD", "LTM", 1, "21"),
            ("CPD", "L3vP3 $", 1, "2"), ("CPD", "L3vP3 %", 1, "10%"), ("CPD", "Dec 23", 1, "")]
    formatted = spark.createDataFrame(rows, "kpi string, col string, pos int, text string")
    table = display.scorecard_display(formatted)
    assert table.columns == ["pos", "kpi", "Dec 23", "Aug 24", "Sep 24", "LTM", "L3vP3 $", "L3vP3 %"]
    assert [r["kpi"] for r in table.collect()] == ["CPD", "ARO"]
