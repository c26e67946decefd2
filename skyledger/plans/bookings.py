"""Booking tables from branch workbooks and ticket sales exports. A rerun over
the same data folder replaces a job's table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.text import remove_ws, strip_ws
from skyledger.operators.tables import assign_ids, spread
from skyledger.sources.lasting import output_table
from skyledger.sources.sinks import export_table_csv
from skyledger.sources.stages import StageStore
from skyledger.sources.tables import read_table
from skyledger.sources.workbooks import read_stored_workbooks

# Columns of branch workbooks, by header name without white space and case.
WORKBOOK_COLUMNS = {
    "doc_date": "docdate", "passenger": "passenger", "ticket_number": "ticketnumber", "pnr": "pnr",
    "airline_code": "airlinecode", **{f"flight_no{i}": f"flightno{i}" for i in range(1, 5)},
    **{f"flight_date{i}": f"flightdate{i}" for i in range(1, 5)}, "sector": "sector",
}
AMOUNTS = ("basic_fare", "tax_amt", "tk_cxl_amt", "net_fare")


def cells_by_name(rows: DataFrame, names: dict[str, str]) -> DataFrame:
    """Add a column for each entry of ``names``: the cell under the first header
    of that name, ignoring its white space and case. Empty cells and columns
    that a sheet lacks are NULL."""
    headers = F.transform("header", lambda h: F.lower(remove_ws(F.coalesce(h, F.lit("")))))
    rows = rows.withColumn("_headers", headers)
    cell = lambda name: F.get("cells", F.array_position("_headers", F.lit(name)).cast("int") - 1)
    return rows.withColumns({c: F.nullif(cell(name), F.lit("")) for c, name in names.items()}).drop("_headers")


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data row of every sheet of the branches' workbooks, as text beside the
    sheet's header."""
    return read_stored_workbooks(read_table(spark, data_dir, "workbooks"))


def merge_workbook_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One booking table of all sheets of all workbooks, with its source and an
    id that depends on a row's workbook, sheet and number alone; also written as CSV."""
    books = spread(read_table(spark, data_dir, "workbooks"), "workbook_id")
    rows = cells_by_name(read_stored_workbooks(books), WORKBOOK_COLUMNS)
    rows = assign_ids(rows, ["workbook_id", "sheet", "row_no"], "row_id")
    source = F.substring_index("path", "/", -1).alias("source_file")
    merged = output_table(spark, data_dir, "workbook-bookings").replace(rows.select("workbook_id", "sheet", "row_no", "row_id", source, *WORKBOOK_COLUMNS))
    export_table_csv(merged, StageStore(spark).path("workbook-bookings-csv"))
    return merged


def slash_date(c: Column) -> Column:
    """Month/day/year text as a date; NULL if it is no calendar date."""
    parts = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"
    return F.when(c.rlike(parts), F.regexp_replace(c, parts, "$3-$1-$2")).try_cast("date")


def plain_amount(c: Column) -> Column:
    """Digits with an optional minus and fraction as a number, else NULL."""
    return F.when(c.rlike(r"^-?\d+(\.\d+)?\z"), c).try_cast("double")


def load_ticket_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticket sales export as a typed table: clean text, dates, fares, and
    slots as lists without gaps."""
    sales = spread(read_table(spark, data_dir, "ticket_sales"), "sale_id")
    texts = [c for c in sales.columns if c != "sale_id"]
    sales = sales.withColumns({c: F.nullif(strip_ws(F.regexp_replace(c, r"\r\n|\r|\n", " ")), F.lit("")) for c in texts})
    slots = lambda name, n, read: F.array_compact(F.array(*[read(F.col(f"{name}{i}")) for i in range(1, n + 1)]))
    typed = sales.select(
        "sale_id", "tk_number", "pax_name", "cust_name", F.substring_index("flight_number1", " ", 1).alias("airline_code"),
        slots("flight_number", 4, remove_ws).alias("flights"), slots("flight_date", 4, slash_date).alias("dates"),
        slots("airport", 5, lambda c: c).alias("airports"), slash_date(F.col("bill_date")).alias("bill_date"),
        *[plain_amount(F.col(c)).alias(c) for c in AMOUNTS])
    return output_table(spark, data_dir, "ticket-sales").replace(typed)


# DuckDB statement over the registered tables, compared with the job in the tests.
LOAD_TICKET_SALES_SQL = r"""
WITH s AS (
  SELECT sale_id, {texts} FROM ticket_sales
)
SELECT sale_id, tk_number, pax_name, cust_name, split_part(flight_number1, ' ', 1) AS airline_code,
       list_filter([{flights}], lambda x: x IS NOT NULL) AS flights,
       list_filter([{dates}], lambda x: x IS NOT NULL) AS dates,
       list_filter([airport1, airport2, airport3, airport4, airport5], lambda x: x IS NOT NULL) AS airports,
       try_strptime(bill_date, '%m/%d/%Y')::DATE AS bill_date, {amounts}
FROM s
""".format(
    texts=", ".join(
        rf"nullif(trim(regexp_replace({c}, '\r\n|\r|\n', ' ', 'g'), E' \t\n\r\f\x0b'), '') AS {c}"
        for c in ["tk_number", "pax_name", "cust_name", "bill_date", *AMOUNTS, *[f"flight_number{i}" for i in range(1, 5)],
                  *[f"flight_date{i}" for i in range(1, 5)], *[f"airport{i}" for i in range(1, 6)]]),
    flights=", ".join(rf"regexp_replace(flight_number{i}, '\s', '', 'g')" for i in range(1, 5)),
    dates=", ".join(f"try_strptime(flight_date{i}, '%m/%d/%Y')::DATE" for i in range(1, 5)),
    amounts=", ".join(rf"CASE WHEN regexp_full_match({c}, '-?[0-9]+(\.[0-9]+)?') THEN {c}::DOUBLE END AS {c}" for c in AMOUNTS),
)
