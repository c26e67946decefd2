"""Stored claim flags, claim candidates, merged workbooks and ticket sales."""

import io
import os
import zipfile

import duckdb
import pytest

from skyledger.plans import bookings, claims_table
from skyledger.plans.bookings import WORKBOOK_COLUMNS, cells_by_name
from skyledger.sources.workbooks import read_stored_workbooks
from tests.helpers import dims, leg, legs

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


def view(con, name, folder):
    con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")


def test_only_eligible_journeys_are_updated(spark):
    airports, _, limits = dims(spark)
    table = legs(spark, [
        leg("a", "c1", 1, "FRA", "CDG", "LH", l1=0, l2=None), leg("b", "c2", 1, "JFK", "DEL", "UA", l1=None, l2=1),
        leg("c", None, 1, "FRA", "CDG", "LH", l1=None, l2=0)])
    once = claims_table.with_time_limits(table, airports, limits)
    rows = {r.leg_id: (r.is_time_limit_l1, r.is_time_limit_l2, r.updated) for r in once.collect()}
    assert rows == {"a": (1, 1, True), "b": (None, 1, False), "c": (None, 0, False)}
    twice = claims_table.with_time_limits(once.drop("updated"), airports, limits)
    assert sorted(twice.collect()) == sorted(once.collect())


def workbook(rows):
    """A made-up workbook with one sheet of text cells."""
    cells = "".join(f'<row r="{i}">' + "".join(f'<c t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>' for v in row) + "</row>"
                    for i, row in enumerate(rows, 1))
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    link = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook {main} {link}><sheets><sheet name="S" r:id="r1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                                    '<Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>')
        book.writestr("xl/worksheets/sheet1.xml", f"<worksheet {main}><sheetData>{cells}</sheetData></worksheet>")
    return out.getvalue()


def test_cells_go_by_header_name(spark):
    good = workbook([[" airlineCode ", "PNR", "pnr", "Other"], ["BA", "", "second", "x"], [" LH ", "P1"]])
    books = spark.createDataFrame([(1, "d/a.xlsx", good), (2, "d/~$a.xlsx", good), (3, "d/b.xlsx", b"broken"), (4, "d/c.xlsx", None)],
                                  "workbook_id long, path string, content binary")
    rows = cells_by_name(read_stored_workbooks(books), WORKBOOK_COLUMNS).orderBy("row_no")
    got = [tuple(r) for r in rows.select("workbook_id", "row_no", "airline_code", "pnr", "sector").collect()]
    assert got == [(1, 2, "BA", None, None), (1, 3, " LH ", "P1", None)]


@SCALES
def test_merged_workbooks_have_lasting_ids(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    first, again = (bookings.merge_workbook_bookings(spark, folder).collect() for _ in range(2))
    assert sorted(map(str, first)) == sorted(map(str, again))
    assert len({r.row_id for r in first}) == len(first) > 0
    assert any(r.pnr for r in first) and any(r.sector for r in first)
