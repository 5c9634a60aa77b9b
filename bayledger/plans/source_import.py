"""Bring the raw sources into the tables that every report reads.

A landing folder holds:

* `ledger` — the ledger table's Parquet export (or pass `ledger`, for example
  from `sources.connectors.read_ledger_jdbc`);
* `store_metrics.csv`, `locations.csv`, `workdays.csv`, `active_stores.csv`,
  `account_overrides.csv` — sheets with a header row;
* `cost_classes.xlsx` — the cost-class sheet;
* `workbooks` — the monthly accounting workbooks, in any subfolders.

Each becomes `<name>.parquet` in the target folder, with its declared schema.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources import connectors, xlsx
from ..sources.tables import SCHEMAS, read_table, table_path

CSV_SHEETS = ("store_metrics", "locations", "workdays", "active_stores", "account_overrides")

# What differs each time a workbook is landed says nothing about its content.
UNCOUNTED = {"workbook_cells": ("path", "modified")}


class SourceError(Exception):
    """A source that is missing or cannot be read; the message names it."""


def _cells(spark: SparkSession, path: str) -> DataFrame:
    cells = xlsx.read_workbook_cells(spark, path)
    cells = cells.withColumns({
        "text": F.nullif("text", F.lit("")),
        "number": F.when(F.abs("number") < float("inf"), F.col("number"))})
    return cells.filter("text IS NOT NULL OR number IS NOT NULL")


def source_readers(spark: SparkSession, landing: str,
                   ledger: DataFrame | None = None) -> dict[str, tuple[str, Callable[[], DataFrame]]]:
    """Table name -> (where it comes from, a function that reads it)."""
    landing = landing.rstrip("/")
    readers = {"ledger": (f"{landing}/ledger", lambda path=f"{landing}/ledger": connectors.read_ledger_export(spark, path))
               if ledger is None else ("the ledger database", lambda: ledger)}
    for name in CSV_SHEETS:
        path = f"{landing}/{name}.csv"
        readers[name] = (path, lambda path=path, name=name: connectors.read_csv_sheet(spark, path, SCHEMAS[name]))
    sheet, books = f"{landing}/cost_classes.xlsx", f"{landing}/workbooks"
    readers["cost_classes"] = (sheet, lambda: connectors.cost_classes_from_cells(_cells(spark, sheet)))
    readers["workbook_cells"] = (books, lambda: _cells(spark, books))
    return readers


def import_sources(spark: SparkSession, landing: str, folder: str, ledger: DataFrame | None = None) -> DataFrame:
    """Write every source of `landing` as a typed table of `folder`; return their control totals.

    All sources must be there before the first is written. A source that is
    missing or unreadable stops the import with a SourceError that names it.
    Existing tables are never overwritten.
    """
    readers = source_readers(spark, landing, ledger)
    found = {}
    for name, (place, read) in readers.items():
        found[name] = _named(name, place, read)
    for name, rows in found.items():
        typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
        _named(name, readers[name][0], lambda: typed.write.mode("errorifexists").parquet(table_path(folder, name)))
    return control_totals(spark, folder)


def _named(name: str, place: str, step: Callable):
    try:
        return step()
    except (PySparkException, Py4JJavaError) as err:
        reason = err.java_exception.getMessage() if isinstance(err, Py4JJavaError) else str(err)
        raise SourceError(f"{name}: cannot import {place}: {reason.strip().splitlines()[0]}") from err


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and column: rows, filled values and their total, to compare with the source's own.

    `total` adds numbers up and counts the characters of texts; times have none.
    """
    return reduce(DataFrame.unionByName, [_table_totals(name, read_table(spark, folder, name)) for name in SCHEMAS])


def _table_totals(name: str, table: DataFrame) -> DataFrame:
    fields = [f for f in table.schema.fields if f.name not in UNCOUNTED.get(name, ())]

    def total(field: T.StructField) -> F.Column:
        if isinstance(field.dataType, T.StringType):
            return F.sum(F.char_length(field.name)).cast("double")
        if isinstance(field.dataType, T.NumericType):
            return F.sum(F.col(field.name)).cast("double")
        return F.lit(None).cast("double")

    sums = table.agg(F.count(F.lit(1)).alias("rows"), F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.count(f.name).alias("filled"), total(f).alias("total"))
        for f in fields]).alias("columns"))
    return sums.select(F.lit(name).alias("table_name"), "rows", F.inline("columns")).select(
        "table_name", "column_name", "rows", "filled", "total")
