"""Spreadsheet workbooks (.xlsx) read as text rows, in parallel over files.

Spark lists and loads the workbook files (``binaryFile`` source); each task
opens its files (an .xlsx is a zip of XML parts) and emits one row per data row
with every cell as text beside its sheet's header. Lock files (``~$`` prefix) and
empty sheets are skipped; unreadable files are reported rather than failing the job.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_SCHEMA = "workbook_id BIGINT, path STRING, sheet STRING, row_no INT, header ARRAY<STRING>, cells ARRAY<STRING>, error STRING"

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def _sheets(book: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    wb = ElementTree.fromstring(book.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _NS)}
    out = []
    for sheet in wb.find("m:sheets", _NS).findall("m:sheet", _NS):
        target = targets[sheet.get(f"{{{_NS['r']}}}id")]
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((sheet.get("name"), path))
    return out


def _cell_text(cell, strings: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
    value = cell.find("m:v", _NS)
    if value is None or value.text is None:
        return None
    if kind == "s":
        return strings[int(value.text)]
    if kind == "b":
        return "TRUE" if value.text == "1" else "FALSE"
    return value.text


def workbook_rows(name: str, content: bytes) -> Iterator[tuple]:
    """Rows (sheet, row number, cells) of one workbook; cells keep their
    column positions, missing cells are NULL."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        strings = _shared_strings(book)
        for sheet_name, part in _sheets(book):
            root = ElementTree.fromstring(book.read(part))
            data = root.find("m:sheetData", _NS)
            for row in (data.findall("m:row", _NS) if data is not None else []):
                cells: dict[int, str | None] = {}
                for pos, cell in enumerate(row.findall("m:c", _NS)):
                    ref = cell.get("r")
                    cells[_column_index(ref) if ref else pos] = _cell_text(cell, strings)
                if not cells or all(v is None or v == "" for v in cells.values()):
                    continue
                width = max(cells) + 1
                yield sheet_name, int(row.get("r") or 0), [cells.get(i) for i in range(width)]


def _parse_books(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Data rows of each workbook with their sheet's header, in one pass; an
    unreadable one gives a row with its ``error`` only."""
    for batch in batches:
        for book, path, content in zip(batch["workbook_id"], batch["path"], batch["content"]):
            if content is None or posixpath.basename(path).startswith("~$"):
                continue
            headers, out = {}, []
            try:
                for sheet, row_no, cells in workbook_rows(path, bytes(content)):
                    if sheet in headers:
                        out.append((book, path, sheet, row_no, headers[sheet], cells, None))
                    else:
                        headers[sheet] = cells
            except (zipfile.BadZipFile, KeyError, ElementTree.ParseError, AttributeError, ValueError) as problem:
                out = [(book, path, None, None, None, None, f"{type(problem).__name__}: {problem}")]
            yield pd.DataFrame(out, columns=["workbook_id", "path", "sheet", "row_no", "header", "cells", "error"])


def _parsed(books: DataFrame) -> DataFrame:
    # Sent by value, so that workers need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return books.mapInPandas(_parse_books, ROW_SCHEMA)


def read_workbook_files(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Every data row of every workbook file under ``folder`` (recursively).

    Columns: path, sheet, row_no, header, cells (text, NULL for empty cells) and
    error (set, with the columns after path NULL, for a file that could not be
    read). Files are parsed by the task that loads them; none is shuffled.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder))
    return _parsed(files.select(F.lit(None).cast("long").alias("workbook_id"), "path", "content")).drop("workbook_id")


def read_stored_workbooks(workbooks: DataFrame) -> DataFrame:
    """Every data row of every sheet of workbooks held in a table
    (``workbook_id``, ``path``, ``content``).

    Each row has its sheet's first row as ``header`` and its row number in the
    sheet. Lock files, sheets without rows and unreadable files give no rows.
    """
    return _parsed(workbooks.select("workbook_id", "path", "content")).filter("error is null").drop("error")
