"""Keep the store-month mart table current, rewriting only changed months.

Each month's inputs (its ledger postings, metric rows and calendar row) are
summarised by an order-independent fingerprint: the row count and the sum of
64-bit row hashes, which repeats change as they should. On a refresh only
months whose fingerprint differs, is new or is gone are recomputed; the month
filter reaches the Parquet scans of the inputs.

A refresh writes its months to a folder of its own under `rows`, then names
them in one new file under `months`. That file publishes all of them at once:
until it is there, readers get the table as it was, and a refresh that stops
half-way is done again by the next one. A month without any input left is
published as empty. Earlier versions stay on disk.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import mart
from ..operators.scope import filter_months, filter_pseudo_locations
from ..sources.tables import write_month_partitions
from ..session import checkpoint_dir
from .reports import Inputs


def _hash_total(*cols) -> F.Column:
    return F.sum(F.xxhash64(*cols).cast("decimal(38,0)"))


def month_fingerprints(inp: Inputs) -> DataFrame:
    """(month, fingerprint) over every input of the mart."""
    ledger = (filter_pseudo_locations(inp.ledger).filter(F.col("location").isNotNull())
              .groupBy(F.col("monthdt").alias("month"))
              .agg(_hash_total("location", "account", "account_num", "value").alias("h"),
                   F.count(F.lit(1)).alias("n")))
    metrics = (inp.metrics_long.groupBy("month")
               .agg(_hash_total("location_id", "location", "metric", "value").alias("h"),
                    F.count(F.lit(1)).alias("n")))
    calendar = inp.calendar.select("month", F.xxhash64("workdays").cast("decimal(38,0)").alias("h"),
                                   F.lit(1).cast("long").alias("n"))
    # A changed cost class can move costs in any month.
    classes = inp.cost_classes.agg(_hash_total(*inp.cost_classes.columns)).first()[0]
    parts = ledger.unionByName(metrics).unionByName(calendar)
    return (parts.groupBy("month")
            .agg(F.sha2(F.concat_ws("|", F.lit(str(classes)), F.array_sort(F.collect_list(
                F.concat_ws(":", F.col("h").cast("string"), F.col("n").cast("string"))))), 256)
                 .alias("fingerprint")))


MONTHS_SCHEMA = "month date, fingerprint string, refresh long, version string"


def _published(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest record of each month; its fingerprint is NULL where the month is empty."""
    try:
        months = spark.read.schema(MONTHS_SCHEMA).parquet(f"{table_path}/months")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        months = spark.createDataFrame([], MONTHS_SCHEMA)
    return (months.groupBy("month").agg(F.max(F.struct("refresh", "version", "fingerprint")).alias("last"))
            .select("month", "last.*"))


def read_store_month_mart(spark: SparkSession, table_path: str) -> DataFrame:
    """The mart as the last finished refresh left it."""
    current = _published(spark, table_path).filter(F.col("fingerprint").isNotNull()).select("version", "month")
    return (spark.read.parquet(f"{table_path}/rows").join(current, ["version", "month"], "left_semi")
            .select(mart.MART_COLUMNS))


def refresh_store_month_mart(spark: SparkSession, folder: str, table_path: str) -> list:
    """Bring the months whose inputs changed up to date; return those months."""
    checkpoint_dir(spark)
    inp = Inputs(spark, folder)
    old = _published(spark, table_path).select("month", F.col("fingerprint").alias("_old"), "refresh")
    changed = (month_fingerprints(inp).join(old, "month", "full")
               .filter(~F.col("fingerprint").eqNullSafe(F.col("_old")))
               .select("month", "fingerprint").checkpoint(eager=True))
    months = [r["month"] for r in changed.select("month").collect()]
    if not months:
        return []
    version = f"v{uuid.uuid4().hex}"
    number = (old.agg(F.max("refresh")).first()[0] or 0) + 1
    ledger = filter_months(inp.ledger, months)
    wide = inp.metrics_wide.filter(F.col("month").isin(months))
    calendar = inp.calendar.filter(F.col("month").isin(months))
    table = mart.store_month_mart(ledger, inp.cost_classes, wide, calendar)
    write_month_partitions(table, f"{table_path}/rows/version={version}", "month", ("location",))
    (changed.select("month", "fingerprint", F.lit(number).cast("long").alias("refresh"), F.lit(version).alias("version"))
     .coalesce(1).write.mode("append").parquet(f"{table_path}/months"))
    return months
