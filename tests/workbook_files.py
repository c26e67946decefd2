"""Builds .xlsx workbooks, made up for the tests from slot_bookings: one workbook per source_file, one sheet per source_sheet,
header row then data rows. A lock file, an empty sheet and a broken file are
added to exercise the reader's skipping."""

from __future__ import annotations

import os
import zipfile
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.tables import read_table

_CT = ('<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/'
       'content-types"><Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships'
       '+xml"/><Default Extension="xml" ContentType="application/xml"/></Types>')
_RELS = ('<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/'
         '2006/relationships"><Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
         'relationships/officeDocument" Target="xl/workbook.xml"/></Relationships>')
_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _sheet_xml(rows: list[list]) -> str:
    out = [f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{_MAIN}"><sheetData>']
    for r, row in enumerate(rows, start=1):
        cells = "".join(f'<c r="{_col(c)}{r}" t="inlineStr"><is><t xml:space="preserve">{escape(str(v))}</t></is></c>'
                        for c, v in enumerate(row) if v is not None)
        out.append(f'<row r="{r}">{cells}</row>')
    out.append("</sheetData></worksheet>")
    return "".join(out)


def write_workbook(path: str, sheets: dict[str, list[list]]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    names = list(sheets)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", _CT)
        z.writestr("_rels/.rels", _RELS)
        z.writestr("xl/workbook.xml", f'<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="{_MAIN}" '
                   f'xmlns:r="{_REL}"><sheets>' + "".join(
                       f'<sheet name="{escape(n)}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(names, 1))
                   + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", '<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns='
                   '"http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
                       f'<Relationship Id="rId{i}" Type="{_REL}/worksheet" Target="worksheets/sheet{i}.xml"/>'
                       for i in range(1, len(names) + 1)) + "</Relationships>")
        for i, n in enumerate(names, 1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", _sheet_xml(sheets[n]))


COLUMNS = ["booking_id", "document_ref", "pnr_no", "pax_name", "supplier_code", "journey_type"] + \
    [f"flight_number{i}" for i in range(1, 9)] + [f"departure_date{i}" for i in range(1, 9)] + \
    [f"airport{i}" for i in range(1, 10)]


def land_workbooks(spark: SparkSession, sf_dir: str, folder: str) -> None:
    """Write one workbook per source_file of slot_bookings (one task per file)."""
    bookings = read_table(spark, sf_dir, "slot_bookings").select(
        "source_file", "source_sheet", *[F.col(c).cast("string").alias(c) for c in COLUMNS])

    def write_group(pdf: pd.DataFrame) -> pd.DataFrame:
        sheets: dict[str, list[list]] = {}
        for sheet, part in pdf.groupby("source_sheet", sort=True):
            part = part.sort_values("booking_id", key=lambda s: s.astype("int64"))
            rows = [COLUMNS] + [[None if pd.isna(v) else v for v in rec] for rec in part[COLUMNS].values.tolist()]
            sheets[str(sheet)] = rows
        name = str(pdf["source_file"].iloc[0])
        write_workbook(os.path.join(folder, name), sheets)
        return pd.DataFrame({"source_file": [name], "rows": [len(pdf)]})

    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    bookings.groupBy("source_file").applyInPandas(write_group, "source_file STRING, rows BIGINT").collect()
    extra = os.path.join(folder, "workbooks")
    write_workbook(os.path.join(extra, "~$sales_lock.xlsx"), {"Sheet1": [["x"], ["y"]]})
    write_workbook(os.path.join(extra, "sales_empty_sheet.xlsx"), {"Empty": [], "Data": [["a"], ["1"]]})
    with open(os.path.join(extra, "sales_broken.xlsx"), "wb") as f:
        f.write(b"this is not a zip archive")
