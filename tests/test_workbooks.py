"""Workbook files read back to the rows that they were built from."""

import os

from pyspark.sql import functions as F

from skyledger.plans.bookings import read_workbooks
from skyledger.sources.tables import read_table
from skyledger.sources.workbooks import read_workbook_files
from tests.workbook_files import COLUMNS, land_workbooks


def test_round_trip(spark, sf_small, tmp_path):
    land_workbooks(spark, sf_small, str(tmp_path))
    rows = read_workbook_files(spark, f"file://{tmp_path}").filter("error is null")
    rows = rows.withColumn("source_file", F.regexp_replace("path", "^.*?/(?=workbooks/)", ""))
    sources = read_table(spark, sf_small, "slot_bookings").select("source_file").distinct()
    # The folder also holds made-up extra files; only the workbooks built from the
    # table are compared here.
    got = rows.join(sources, "source_file", "left_semi").select("source_file", "sheet", "header", "cells").collect()
    assert all(r["header"] == COLUMNS for r in got)
    src = read_table(spark, sf_small, "slot_bookings").select("source_file", "source_sheet", *[F.col(c).cast("string").alias(c) for c in COLUMNS])
    expected = sorted((r[0], r[1], tuple(r[2:])) for r in src.collect())

    def pad(cells):
        return tuple(list(cells) + [None] * (len(COLUMNS) - len(cells)))

    assert sorted((r["source_file"], r["sheet"], pad(r["cells"])) for r in got) == expected


def test_skips_lock_empty_and_broken(spark, sf_tiny, tmp_path):
    land_workbooks(spark, sf_tiny, str(tmp_path))
    rows = read_workbook_files(spark, f"file://{tmp_path}").withColumn("file", F.substring_index("path", "/", -1))
    assert rows.filter("file = '~$sales_lock.xlsx'").count() == 0
    assert [r.file for r in rows.filter("error is not null").collect()] == ["sales_broken.xlsx"]
    assert [(r.sheet, r.header, r.cells) for r in rows.filter("file = 'sales_empty_sheet.xlsx'").collect()] == [("Data", ["a"], ["1"])]


def test_stored_workbooks_read_like_files(spark, data_root, tmp_path):
    for scale in ("sf0.01", "odd"):
        folder, place = os.path.join(data_root, scale), tmp_path / scale
        for r in read_table(spark, folder, "workbooks").filter("content is not null").collect():
            (place / str(r.workbook_id)).mkdir(parents=True, exist_ok=True)
            (place / str(r.workbook_id) / os.path.basename(r.path)).write_bytes(r.content)
        files = read_workbook_files(spark, f"file://{place}").filter("error is null").select("sheet", "row_no", "header", "cells")
        stored = read_workbooks(spark, folder).select("sheet", "row_no", "header", "cells")
        assert sorted(map(str, stored.collect())) == sorted(map(str, files.collect())) and stored.count()
