"""Decode spreadsheet files (.xlsx) into the cell table.

A folder of workbooks is read with Spark's binaryFile source (one row per
file, filtered by name, optionally recursive), and each file's active sheet
is decoded on the executors with `mapInPandas`. Files are not splittable,
so the parallelism is one file per task slot; a task sees one batch of
files at a time, never the whole folder.

Cells come out as (path, row, col, text, number, modified): strings and
formulas as text (a formula as '=' plus its expression, which is how the
accounting export writes amounts), plain numbers as number.
"""

from __future__ import annotations

import io
import re
import zipfile
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

CELL_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("col", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("number", T.DoubleType()),
    T.StructField("modified", T.TimestampType()),
])


def _col_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n


def _text_of(node) -> str:
    """Concatenated text of an <si> or <is> node (plain or rich runs)."""
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _active_sheet_path(zf: zipfile.ZipFile) -> str:
    book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    view = book.find(f"{_MAIN}bookViews/{_MAIN}workbookView")
    active = int(view.get("activeTab", "0")) if view is not None else 0
    sheets = book.findall(f"{_MAIN}sheets/{_MAIN}sheet")
    rel_id = sheets[active].get(f"{_REL}id")
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no sheet for its active tab")


def decode_workbook(content: bytes) -> list[tuple]:
    """(row, col, text, number) of every non-empty cell of the active sheet."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in zf.namelist():
        root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
        shared = [_text_of(si) for si in root.iter(f"{_MAIN}si")]
    sheet = ElementTree.fromstring(zf.read(_active_sheet_path(zf)))
    cells = []
    for c in sheet.iter(f"{_MAIN}c"):
        ref = re.match(r"([A-Z]+)([0-9]+)", c.get("r", ""))
        if ref is None:
            continue
        col, row = _col_number(ref.group(1)), int(ref.group(2))
        kind = c.get("t", "n")
        f, v = c.find(f"{_MAIN}f"), c.find(f"{_MAIN}v")
        if f is not None and f.text:
            cells.append((row, col, "=" + f.text, None))
        elif kind == "s" and v is not None:
            cells.append((row, col, shared[int(v.text)], None))
        elif kind == "inlineStr":
            node = c.find(f"{_MAIN}is")
            cells.append((row, col, _text_of(node) if node is not None else "", None))
        elif kind in ("str", "e") and v is not None:
            cells.append((row, col, v.text, None))
        elif kind == "b" and v is not None:
            cells.append((row, col, "TRUE" if v.text == "1" else "FALSE", None))
        elif v is not None and v.text is not None:
            cells.append((row, col, None, float(v.text)))
    return cells


def _decode_batches(batches):
    for files in batches:
        for path, modified, content in zip(files["path"], files["modificationTime"],
                                           files["content"]):
            try:
                cells = decode_workbook(bytes(content))
            except Exception as err:
                raise ValueError(f"cannot read workbook {path}: {err}") from err
            yield pd.DataFrame([(path, row, col, text, number, modified)
                                for row, col, text, number in cells],
                               columns=[f.name for f in CELL_SCHEMA.fields])


def read_workbook_cells(spark: SparkSession, folder: str, pattern: str = "*.xlsx",
                        recursive: bool = True) -> DataFrame:
    """Cells of the active sheet of every workbook under `folder`."""
    files = (spark.read.format("binaryFile")
             .option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", str(recursive).lower())
             .load(folder)
             .select("path", "modificationTime", "content"))
    cells = files.mapInPandas(_decode_batches, CELL_SCHEMA)
    return cells.withColumn("modified", F.col("modified").cast("timestamp_ntz"))
