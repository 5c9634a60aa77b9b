"""Readers for the raw sources: the ledger in a relational database, the
store metric sheet and the calendars as CSV files, and the cost-class map
kept as a spreadsheet (see `bayledger.sources.xlsx` for the cell decoder).

Every reader returns the declared schema of `bayledger.sources.tables`, so
the rest of the library does not care where a table came from.
"""

from __future__ import annotations

import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import (ACTIVE_STORES_SCHEMA, LEDGER_SCHEMA, STORE_METRICS_SCHEMA,
                     WORKDAYS_SCHEMA)


def _month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    out, d = [], first.replace(day=1)
    while d <= last:
        out.append(d)
        d = d.replace(year=d.year + 1, month=1) if d.month == 12 else d.replace(month=d.month + 1)
    return out


def month_predicates(first: dt.date, last: dt.date, column: str = "monthdt") -> list[str]:
    """One WHERE clause per month from `first` to `last`, plus one for every
    row outside that range (NULL months included), so the read is complete.

    `column` is the month column as the database spells it (quoted if the
    table was created with quoted names)."""
    months = _month_starts(first, last)
    preds = []
    bounds = months + [_next(months[-1])]
    for lo, hi in zip(bounds, bounds[1:]):
        preds.append(f"{column} >= '{lo.isoformat()} 00:00:00' AND {column} < '{hi.isoformat()} 00:00:00'")
    preds.append(f"{column} IS NULL OR {column} < '{bounds[0].isoformat()} 00:00:00' "
                 f"OR {column} >= '{bounds[-1].isoformat()} 00:00:00'")
    return preds


def _next(d: dt.date) -> dt.date:
    return d.replace(year=d.year + 1, month=1) if d.month == 12 else d.replace(month=d.month + 1)


def read_ledger_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
                     first_month: dt.date, last_month: dt.date,
                     month_column: str = "monthdt") -> DataFrame:
    """Read the whole ledger table over JDBC, one partition per month.

    The month predicates split the read into parallel queries that the
    database can answer from a month index; rows outside the range (and
    NULL months) come through one more partition, so nothing is lost.
    """
    preds = month_predicates(first_month, last_month, month_column)
    raw = spark.read.jdbc(url, table, predicates=preds, properties=properties)
    return _conform(raw, LEDGER_SCHEMA)


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns (names matched case-insensitively) with its types."""
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def read_csv_sheet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A sheet exported as CSV with a header row, one file or a folder of files.

    Text stays exactly as typed, white space and leading zeros included; empty
    fields are NULL. A header that differs from the schema, or a value that
    its column's type cannot hold, is an error when the rows are read.
    """
    rows = spark.read.csv(path, header=True, schema=schema, enforceSchema=False, mode="FAILFAST", multiLine=True,
                          escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return rows.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType)
                         else F.col(f.name) for f in schema.fields])


def read_store_metrics_csv(spark: SparkSession, path: str) -> DataFrame:
    """The metric sheet exported as CSV; measures stay text for `ops_metrics_load` to parse."""
    return read_csv_sheet(spark, path, STORE_METRICS_SCHEMA)


def read_workdays_csv(spark: SparkSession, path: str) -> DataFrame:
    """The workday calendar exported as CSV."""
    return read_csv_sheet(spark, path, WORKDAYS_SCHEMA)


def read_active_stores_csv(spark: SparkSession, path: str) -> DataFrame:
    """The open-store calendar exported as CSV."""
    return read_csv_sheet(spark, path, ACTIVE_STORES_SCHEMA)


def read_ledger_export(spark: SparkSession, path: str) -> DataFrame:
    """The ledger table as the database exports it to Parquet. Amounts that are no finite number are NULL."""
    rows = _conform(spark.read.parquet(path), LEDGER_SCHEMA)
    finite = F.col("value").between(-sys.float_info.max, sys.float_info.max)
    return rows.withColumn("value", F.when(finite, F.col("value")))


def cost_classes_from_cells(cells: DataFrame, account_header: str = "Account",
                            class_header: str = "Controllable") -> DataFrame:
    """The account -> cost-class sheet from decoded cells: row 1 names the
    columns, every later row with an account label is one map entry."""
    headers = (cells.filter((F.col("row") == 1) & F.col("text").isin(account_header, class_header))
               .groupBy("path")
               .agg(F.max(F.when(F.col("text") == account_header, F.col("col"))).alias("_acol"),
                    F.max(F.when(F.col("text") == class_header, F.col("col"))).alias("_ccol")))
    body = cells.filter(F.col("row") > 1).join(headers, "path")
    return (body.groupBy("path", "row")
            .agg(F.max(F.when(F.col("col") == F.col("_acol"), F.col("text"))).alias("account"),
                 F.max(F.when(F.col("col") == F.col("_ccol"), F.col("text"))).alias("controllable"))
            .filter(F.col("account").isNotNull())
            .select("account", "controllable"))
