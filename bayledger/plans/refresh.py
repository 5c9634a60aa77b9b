"""Recompute every dashboard output for one scope and store each as a table.

Restartable: each output is written into a fresh attempt folder and, once
the write has committed, recorded in an append-only manifest. A rerun for
the same inputs and scope skips outputs the manifest already lists, so a
stopped refresh resumes at the first missing output. Nothing is deleted:
an interrupted attempt folder is simply never listed.

The monthly scorecard feeds five outputs; it is computed once and saved with
a reliable checkpoint, which also cuts its lineage.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import display, forecast, kpis, scope, stores, trends
from ..operators.scope import Scope
from ..session import checkpoint_dir, in_checkpoint_dir
from .reports import Inputs

MANIFEST_SCHEMA = T.StructType([
    T.StructField("scope_key", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("finished_at", T.TimestampType()),
])


# Input tables of the dashboard.
DASHBOARD_INPUTS = ("ledger", "store_metrics", "locations", "workdays", "active_stores",
                    "cost_classes")


def scope_key(inp: Inputs, rs: scope.ResolvedScope) -> str:
    """Stable key of (input files, selection, window).

    Each table's files count with path, size and modification time, added up
    by Spark without reading a data column, so a file replaced under the same
    name gives a new key and no list of files reaches the driver.
    """
    file = [F.col(f"_metadata.{x}") for x in ("file_path", "file_size", "file_modification_time")]
    files = [str(getattr(inp.tables, name).select(F.xxhash64(*file).alias("h")).distinct()
                 .agg(F.count("*"), F.sum(F.col("h").cast("decimal(38,0)"))).first())
             for name in DASHBOARD_INPUTS]
    text = "|".join([inp.folder, *files, str(rs.locations), str(rs.start), str(rs.end),
                     str(rs.excluded)])
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def dashboard_outputs(inp: Inputs, rs: scope.ResolvedScope) -> dict:
    """Name -> builder of each dashboard output for the scope."""
    ledger, cal = inp.ledger, inp.calendar

    def monthly():
        m = kpis.monthly_scorecard(ledger, inp.cost_classes, inp.metrics_long, cal, rs)
        return m.checkpoint(eager=True)

    cache: dict = {}
    lock = threading.Lock()

    def scorecard_monthly():
        with lock:
            if "m" not in cache:
                cache["m"] = monthly()
            return cache["m"]

    def scorecard():
        return kpis.scorecard_with_trailing(scorecard_monthly()).select(
            "line_no", "kpi", "col", "month", "value")

    def cars_points():
        rows = scope.keep_scoped_labels(inp.metrics_long.filter("metric = 'cars'"), "location", rs)
        return rows.groupBy("month").agg(F.sum("value").cast("double").alias("y"))

    def mom_values():
        return stores.store_mom_values(ledger, inp.metrics_wide, cal, rs)

    def leaderboard():
        return stores.store_leaderboards(
            stores.store_mom_change(mom_values(), rs),
            len(set(rs.locations)) if rs.locations is not None else None)

    return {
        "kpi_scorecard": scorecard,
        "scorecard_formatted": lambda: trends.scorecard_formatted(scorecard()),
        "kpi_mom_growth": lambda: trends.kpi_mom_growth(scorecard_monthly()),
        "kpi_growth_gauges": lambda: trends.kpi_growth_gauges(
            trends.kpi_mom_growth(scorecard_monthly())),
        "fleet_mom_tiles": lambda: trends.fleet_mom_tiles(scorecard_monthly()),
        "fleet_tiles_formatted": lambda: display.fleet_tiles_formatted(
            trends.fleet_mom_tiles(scorecard_monthly())),
        "store_revenue": lambda: stores.with_fleet_total(stores.revenue_series(ledger, rs)),
        "store_gross_profit": lambda: stores.with_fleet_total(stores.gross_profit_series(ledger, rs)),
        "store_four_wall_ebitda": lambda: stores.with_fleet_total(
            stores.four_wall_ebitda_series(ledger, rs)),
        "store_cash": lambda: stores.with_fleet_total(stores.cash_series(ledger, rs)),
        "store_cars": lambda: stores.with_fleet_total(stores.cars_series(inp.metrics_long, rs)),
        "store_ebitda_per_car": lambda: stores.with_fleet_total(stores.ratio_series(
            stores.four_wall_ebitda_series(ledger, rs),
            stores.cars_series(inp.metrics_long, rs))),
        "store_mom_change": lambda: stores.store_mom_change(mom_values(), rs),
        "store_leaderboards": lambda: leaderboard(),
        "store_tiles_formatted": lambda: stores.store_tiles_formatted(leaderboard()),
        "actuals_with_forecast": lambda: forecast.actuals_with_forecast(cars_points()),
    }


def _manifest(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/_manifest")
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], MANIFEST_SCHEMA)
        raise


# Appends to one Parquet path must not overlap (they share the committer's
# temporary folder), so manifest records are written one at a time.
_MANIFEST_LOCK = threading.Lock()


def _write_output(spark: SparkSession, root: str, key: str, name: str, build) -> None:
    """Write one output into a fresh attempt folder, then record it."""
    path = f"{root}/{key}/{name}/attempt={uuid.uuid4().hex}"
    build().write.mode("errorifexists").parquet(path)
    rows = spark.read.parquet(path).count()
    record = spark.createDataFrame(
        [(key, name, path, rows, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
        MANIFEST_SCHEMA)
    with _MANIFEST_LOCK:
        record.coalesce(1).write.mode("append").parquet(f"{root}/_manifest")


def dashboard_refresh(spark: SparkSession, folder: str, root: str | None = None,
                      sel: Scope | None = None, parallel: int = 4) -> DataFrame:
    """Write every dashboard output of the scope under `root` and return the
    manifest rows of this scope (one per output).

    Outputs are independent small jobs, so up to `parallel` of them are
    submitted at once from separate threads (Spark runs concurrent jobs of one
    session side by side). Every output that can finish is recorded before
    the first failure, if any, is raised; a rerun then does only the rest.
    Run one refresh per output root at a time: its manifest is one table.
    """
    checkpoint_dir(spark)
    root = root or in_checkpoint_dir(spark, "dashboard")
    inp = Inputs(spark, folder)
    rs = inp.resolve(sel)
    key = scope_key(inp, rs)
    done = {r["name"] for r in _manifest(spark, root).filter(F.col("scope_key") == key)
            .select("name").distinct().collect()}
    todo = [(n, b) for n, b in dashboard_outputs(inp, rs).items() if n not in done]
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(_write_output, spark, root, key, n, b) for n, b in todo]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]
    return (_manifest(spark, root).filter(F.col("scope_key") == key)
            .groupBy("scope_key", "name")
            .agg(F.max_by("path", "finished_at").alias("path"),
                 F.max_by("rows", "finished_at").alias("rows"),
                 F.max("finished_at").alias("finished_at")))
