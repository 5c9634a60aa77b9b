"""The store-month mart as it stood after each month's loads.

Postings are often restated months later. A refresh is the first day after a
calendar month in which ledger rows were loaded, and its version of the mart
holds what was loaded before that day. Versions differ only by the rows loaded
between them, so the table keeps each refresh's own totals: a new refresh reads
only the rows loaded since the last one and adds their totals to those before.

Every run writes to a folder of its own and then publishes it with one file.
Published versions are never written again, and a run that stops half-way
leaves nothing that readers see.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import mart
from ..session import in_checkpoint_dir
from ..sources.ledger import typed_ledger
from .reports import Inputs

RUNS_SCHEMA = "run string, refresh date"


def refresh_of(loaded_at: str) -> F.Column:
    """The first refresh that has a row loaded at that time."""
    return F.add_months(F.trunc(loaded_at, "month"), 1)


def versions(totals: DataFrame, refreshes: list[dt.date], wide: DataFrame, calendar: DataFrame) -> DataFrame:
    """The mart of each of `refreshes`, from `ledger_totals` per (refresh, location, month).

    The totals of a store-month are summed up in order of refresh, and each sum
    holds until the next refresh that changes it.
    """
    store_month = Window.partitionBy("location", "month").orderBy("refresh")
    so_far = store_month.rowsBetween(Window.unboundedPreceding, 0)
    wanted = F.array(*[F.lit(r) for r in refreshes])
    until = F.lead("refresh").over(store_month)
    grown = totals.select("location", "month", "refresh", until.alias("until"), *[F.sum(c).over(so_far).alias(c) for c in mart.LEDGER_TOTALS])
    each = grown.select("location", "month", *mart.LEDGER_TOTALS, F.explode(F.filter(
        wanted, lambda r: (r >= F.col("refresh")) & (F.col("until").isNull() | (r < F.col("until"))))).alias("refresh"))
    return mart.with_metrics(each, wide.withColumn("refresh", F.explode(wanted)), calendar, ("refresh",))


def _runs(spark: SparkSession, table: str) -> DataFrame:
    """The published (run, refresh)."""
    try:
        return spark.read.schema(RUNS_SCHEMA).parquet(f"{table}/runs")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RUNS_SCHEMA)


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """Every published version, one row per refresh, location and month."""
    published = _runs(spark, table).select("run", "refresh")
    return (spark.read.parquet(f"{table}/versions").join(published, ["run", "refresh"], "left_semi")
            .select("refresh", *mart.MART_COLUMNS))


def add_refreshes(spark: SparkSession, folder: str, table: str, until: dt.date | None = None) -> list[dt.date]:
    """Add the versions that `table` lacks, up to the day `until` if given; return their refreshes.

    In the middle of a month, give today as `until`: that month's version is
    complete only when the month is over.
    """
    inp = Inputs(spark, folder)
    runs = [tuple(r) for r in _runs(spark, table).collect()]
    last = max((refresh for _, refresh in runs), default=None)
    ledger = inp.tables.ledger
    if last is not None:
        ledger = ledger.filter(F.col("loaded_at") >= F.lit(dt.datetime.combine(last, dt.time())).cast("timestamp_ntz"))
    if until is not None:
        first_open = dt.datetime.combine(until.replace(day=1), dt.time())
        ledger = ledger.filter(F.col("loaded_at") < F.lit(first_open).cast("timestamp_ntz"))
    new = sorted(r.refresh for r in ledger.select(refresh_of("loaded_at").alias("refresh")).distinct().collect())
    if not new:
        return []
    run = uuid.uuid4().hex
    rows = typed_ledger(ledger, ("loaded_at",)).withColumn("refresh", refresh_of("loaded_at"))
    mart.ledger_totals(rows, inp.cost_classes, ("refresh",)).write.parquet(f"{table}/totals/run={run}")
    finished = [r for r, _ in runs]
    totals = spark.read.parquet(f"{table}/totals").filter(F.col("run").isin([*finished, run]))
    (versions(totals, new, inp.metrics_wide, inp.calendar).repartitionByRange("refresh", "location")
     .write.partitionBy("refresh").parquet(f"{table}/versions/run={run}"))
    spark.createDataFrame([(run, r) for r in new], RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table}/runs")
    return new


def store_month_mart_history(spark: SparkSession, folder: str) -> DataFrame:
    """The mart's whole history, written as a new table under the checkpoint folder."""
    table = in_checkpoint_dir(spark, f"mart-history-{uuid.uuid4().hex}")
    add_refreshes(spark, folder, table)
    return read_history(spark, table)


_REFRESHES = "SELECT DISTINCT CAST(date_trunc('month', loaded_at) + INTERVAL 1 MONTH AS DATE) AS refresh FROM ledger"

# Every version made from scratch, for checking the history in DuckDB.
STORE_MONTH_MART_HISTORY_SQL = mart.mart_sql(f"""
SELECT r.refresh, location, CAST(date_trunc('month', monthdt) AS DATE) AS month, account, account_num,
       CASE WHEN isfinite(value) THEN CAST(value AS DECIMAL(18,2)) END AS value
FROM ledger JOIN ({_REFRESHES}) r ON loaded_at < r.refresh
WHERE location NOT IN ('Admin', 'Not Specified', 'Saranac')""", "refresh", f", ({_REFRESHES}) r")
