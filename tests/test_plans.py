"""Physical plans: no Python evaluation, no pairing joins, filters at the scan."""

import inspect
import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from bayledger.plans import ledger_merge, reports

from .conftest import folder

JOBS = sorted(name for name, fn in vars(reports).items()
              if inspect.isfunction(fn) and not name.startswith("_")
              and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"])


def plan_of(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_no_pairing_joins(spark, capsys, name):
    plan = plan_of(getattr(reports, name)(spark, folder("sf0.001")), capsys)
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF",
                 "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_scorecard_broadcasts_dimensions(spark, capsys):
    plan = plan_of(reports.kpi_scorecard(spark, folder("sf0.01")), capsys)
    assert "BroadcastHashJoin" in plan
    assert "PushedFilters: [IsNotNull(monthdt), GreaterThanOrEqual(monthdt," in plan


def test_flagship_reads_only_needed_columns(spark, capsys):
    plan = plan_of(reports.flagship_monthly_summary(spark, folder("sf0.01")), capsys)
    assert "ReadSchema: struct<location:string,monthdt:timestamp_ntz,account_num:int,value:double>" \
        in plan
    # One shuffle: partial aggregate, exchange, final aggregate.
    assert len(re.findall(r"^\(\d+\) Exchange", plan, flags=re.M)) == 1


def test_broadcast_only_under_the_row_bound(spark, capsys):
    from bayledger.operators.dims import bounded_broadcast
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")     # no automatic broadcast
    try:
        facts = spark.range(1000).withColumnRenamed("id", "k")
        dim = spark.range(50).withColumnRenamed("id", "k")
        small = plan_of(facts.join(bounded_broadcast(dim, limit=100), "k"), capsys)
        large = plan_of(facts.join(bounded_broadcast(dim, limit=10), "k"), capsys)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in small
    assert "BroadcastHashJoin" not in large


def exchanges(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, flags=re.M))


LEDGER = "location string, monthdt date, account string, account_num int, value decimal(18,2), controllable string, source_file string"


def test_upsert_leaves_the_old_ledger_where_it_is(spark, capsys):
    old = spark.createDataFrame([], LEDGER)
    new = (spark.createDataFrame([("A", date(2024, 1, 1), "4100 Sales", 4100, None, None, "a.xlsx")], LEDGER)
           .withColumnRenamed("source_file", "path").withColumns({"kind": F.lit("pl"), "modified": F.current_timestamp()}))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")     # no automatic broadcast
    try:
        plan = plan_of(ledger_merge.ledger_month_replace(old, new), capsys)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The only shuffle sums up what the new rows cover.
    assert exchanges(plan) == 1 and "SortMergeJoin" not in plan
