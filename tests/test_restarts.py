"""Restart behaviour of the streams, the dashboard refresh and the mart writer.

Landing folders, checkpoints and tables are made by each test in a fresh
temporary folder; the only files a test removes are ones it created there.
"""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bayledger.plans import mart_refresh, refresh, reports
from bayledger.sources.tables import SCHEMAS, read_table
from bayledger.sources.ledger import typed_ledger

from .conftest import folder


def fresh_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def land(df, landing, n_files):
    """Write `df` into `landing` as n_files parquet files, one write each."""
    parts = df.withColumn("_part", F.abs(F.hash("path" if "path" in df.columns else "location"))
                          % n_files)
    for i in range(n_files):
        (parts.filter(F.col("_part") == i).drop("_part").coalesce(1)
         .write.mode("append").parquet(landing))


def drop_last_commit(checkpoint):
    """Forget that the last batch was committed, as if the job stopped just
    before recording it; the local file system keeps a checksum file beside it."""
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")),
                     key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def rows(df, cols):
    return sorted(tuple(str(r[c]) for c in cols) for r in df.collect())


def test_dashboard_refresh_resumes_after_a_stop(spark, monkeypatch):
    src = folder("sf0.001")
    root = fresh_dir()
    real = refresh.dashboard_outputs

    def failing(inp, rs):
        outs = dict(real(inp, rs))
        name = list(outs)[3]

        def boom():
            raise RuntimeError("stopped")
        outs[name] = boom
        return outs

    monkeypatch.setattr(refresh, "dashboard_outputs", failing)
    with pytest.raises(RuntimeError):
        refresh.dashboard_refresh(spark, src, root)
    first = {r["name"]: r["path"] for r in
             spark.read.parquet(f"{root}/_manifest").collect()}
    assert len(first) == 15                                    # all but the failed output
    monkeypatch.setattr(refresh, "dashboard_outputs", real)
    done = {r["name"]: r["path"] for r in refresh.dashboard_refresh(spark, src, root).collect()}
    assert len(done) == 16
    assert all(done[n] == p for n, p in first.items())        # finished outputs not redone
    again = {r["name"]: r["path"] for r in refresh.dashboard_refresh(spark, src, root).collect()}
    assert again == done


def copy_tables(spark, src, dst, ledger_change=None):
    for name in SCHEMAS:
        df = read_table(spark, src, name)
        if name == "ledger" and ledger_change is not None:
            df = ledger_change(df)
        df.write.parquet(f"{dst}/{name}.parquet")


def test_mart_refresh_rewrites_only_changed_months(spark):
    src = folder("sf0.001")
    run = fresh_dir()
    copy_tables(spark, src, f"{run}/v1")
    months = mart_refresh.refresh_store_month_mart(spark, f"{run}/v1", f"{run}/mart")
    assert len(months) > 0
    assert mart_refresh.refresh_store_month_mart(spark, f"{run}/v1", f"{run}/mart") == []
    target = sorted(months)[len(months) // 2]

    def bump(df):
        hit = F.trunc(F.to_date("monthdt"), "month") == F.lit(target)
        return df.withColumn("value", F.when(hit & (F.col("account_num") == 4100),
                                             F.col("value") + 1).otherwise(F.col("value")))

    copy_tables(spark, src, f"{run}/v2", bump)
    assert mart_refresh.refresh_store_month_mart(spark, f"{run}/v2", f"{run}/mart") == [target]


def test_mart_table_follows_its_inputs_and_survives_a_stop(spark, monkeypatch):
    src = folder("sf0.001")
    run = fresh_dir()
    copy_tables(spark, src, f"{run}/v1")
    months = mart_refresh.refresh_store_month_mart(spark, f"{run}/v1", f"{run}/mart")
    before = mart_refresh.read_store_month_mart(spark, f"{run}/mart")
    full = reports.store_month_mart(spark, f"{run}/v1").select(before.columns)
    assert rows(before, before.columns) == rows(full, before.columns)

    # Every input of one month goes.
    gone = sorted(months)[3]
    month = F.lit(gone)
    for name in SCHEMAS:
        df = read_table(spark, src, name)
        if name == "ledger":
            df = df.filter(F.trunc(F.to_date("monthdt"), "month") != month)
        elif name in ("store_metrics", "workdays"):
            df = df.filter(~F.lower("date").eqNullSafe(F.lower(F.date_format(month, "yy-MMM"))))
        df.write.parquet(f"{run}/v2/{name}.parquet")

    def stopped(table, *rest):
        table.limit(1).write.partitionBy("month").parquet(rest[0])     # part of the rows arrive
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(mart_refresh, "write_month_partitions", stopped)
        with pytest.raises(RuntimeError):
            mart_refresh.refresh_store_month_mart(spark, f"{run}/v2", f"{run}/mart")
    assert rows(mart_refresh.read_store_month_mart(spark, f"{run}/mart"), before.columns) == rows(full, before.columns)
    assert mart_refresh.refresh_store_month_mart(spark, f"{run}/v2", f"{run}/mart") == [gone]
    after = mart_refresh.read_store_month_mart(spark, f"{run}/mart")
    assert rows(after, before.columns) == rows(full.filter(F.col("month") != month), before.columns)
    assert mart_refresh.refresh_store_month_mart(spark, f"{run}/v2", f"{run}/mart") == []
