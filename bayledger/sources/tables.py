"""Declared schemas and readers for the input tables.

Every reader takes the folder that holds the tables and reads
`<folder>/<name>.parquet` with a declared schema, so a drifting file fails
loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType([
    T.StructField("location", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("monthdt", T.TimestampNTZType()),
    T.StructField("account", T.StringType()),
    T.StructField("account_num", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("controllable", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

WORKBOOK_CELLS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("col", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("number", T.DoubleType()),
    T.StructField("modified", T.TimestampNTZType()),
])

STORE_METRICS_SCHEMA = T.StructType([
    T.StructField("location", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("emp_hours", T.StringType()),
    T.StructField("cars_serv", T.StringType()),
    T.StructField("pmix_perc", T.StringType()),
    T.StructField("big5_perc", T.StringType()),
    T.StructField("bay_times", T.StringType()),
])

LOCATIONS_SCHEMA = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("location", T.StringType()),
])

WORKDAYS_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("workdays", T.IntegerType()),
])

ACTIVE_STORES_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("active", T.IntegerType()),
])

COST_CLASSES_SCHEMA = T.StructType([
    T.StructField("account", T.StringType()),
    T.StructField("controllable", T.StringType()),
])

ACCOUNT_OVERRIDES_SCHEMA = T.StructType([
    T.StructField("account", T.StringType()),
    T.StructField("account_num", T.IntegerType()),
])

SCHEMAS = {
    "ledger": LEDGER_SCHEMA,
    "workbook_cells": WORKBOOK_CELLS_SCHEMA,
    "store_metrics": STORE_METRICS_SCHEMA,
    "locations": LOCATIONS_SCHEMA,
    "workdays": WORKDAYS_SCHEMA,
    "active_stores": ACTIVE_STORES_SCHEMA,
    "cost_classes": COST_CLASSES_SCHEMA,
    "account_overrides": ACCOUNT_OVERRIDES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Path of a table file inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """The input tables of one folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)


def write_month_partitions(df: DataFrame, path: str, month_col: str = "monthdt",
                           spread=("location", "account")) -> None:
    """Replace the month partitions of a table that `df` has rows for.

    Rows are range-partitioned on the month plus `spread` columns: Spark
    samples the keys, so a large or skewed month is split over many tasks
    and files, while each task still writes into few months. Only months
    present in `df` are replaced (dynamic partition overwrite), so a rerun
    after a stop leaves the same table.
    """
    (df.repartitionByRange(month_col, *spread).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(month_col).parquet(path))
