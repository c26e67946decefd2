"""Column-cleaning jobs over the packed booking export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.flights import airline_from_flight, normalize_flight, repair_scientific
from skyledger.functions.text import clean_cell, list_split, remove_ws
from skyledger.operators.itinerary import sector_chain, sector_pairs
from skyledger.sources.tables import read_table


def _exports(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "booking_exports")


def clean_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _exports(spark, data_dir)
    return df.select("record_id", *[clean_cell(c).alias(c) for c in ("company", "group_name", "pax_name")])


def sector_to_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _exports(spark, data_dir)
    return df.select("record_id", sector_pairs("sector").alias("pairs"), sector_chain("sector").alias("chain"))


def _flight_tokens(spark, data_dir, raw: bool = False) -> DataFrame:
    """Flight tokens with their 1-based position; ``raw`` keeps inner spaces."""
    df = _exports(spark, data_dir)
    tokens = list_split("flight_number") if raw else F.transform(list_split("flight_number"), remove_ws)
    return df.select("record_id", F.posexplode_outer(tokens).alias("_p", "token")).filter(
        F.col("token").isNotNull()).select(
        "record_id", (F.col("_p") + 1).cast("int").alias("pos"), "token")


def repair_scientific_notation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _flight_tokens(spark, data_dir)
    return t.select("record_id", "pos", "token", *[repair_scientific("token", s).alias(s)
                                                   for s in ("loose", "strict", "chain")])


def normalize_flight_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _flight_tokens(spark, data_dir)
    return t.select("record_id", "pos", "token", *[normalize_flight("token", s).alias(s)
                                                   for s in ("alpha", "alnum", "hyphen", "spaces")])


def derive_airline_code(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _flight_tokens(spark, data_dir, raw=True)
    return t.select("record_id", "pos", "token", *[airline_from_flight("token", s).alias(s)
                                                   for s in ("space", "space_or_alpha", "left2", "alpha")])


def column_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and non-NULL counts of every column in one aggregation pass."""
    df = _exports(spark, data_dir)
    aggs = [F.count(F.col(c)).alias(c) for c in df.columns]
    filled = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    out = filled.selectExpr("__rows", f"stack({len(df.columns)}, {stack}) as (column_name, filled)")
    return out.select("column_name", (F.col("__rows") - F.col("filled")).alias("nulls"), "filled")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 rows with the smallest record id, in order (a top-k read)."""
    df = _exports(spark, data_dir)
    return df.select("record_id", "ticket_no", "flight_number", "sector").orderBy("record_id").limit(20)


# ---------------------------------------------------------------------------
# SQL checks (DuckDB, over tables registered under their names); the tests
# compare the jobs above with these statements.
# ---------------------------------------------------------------------------

PREVIEW_ROWS_SQL = """
SELECT record_id, ticket_no, flight_number, sector FROM booking_exports ORDER BY record_id LIMIT 20
"""

_EXPORT_COLUMNS = ("record_id", "source_file", "company", "airline_pnr", "gds_pnr", "ticket_no",
                   "invoice_refund_id", "group_name", "pax_name", "airline_code", "airline_name",
                   "booking_status", "flight_number", "sector", "departure_date", "arrival_date", "exported_at")

COLUMN_FILL_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS nulls, count({c}) AS filled FROM booking_exports"
    for c in _EXPORT_COLUMNS)

CLEAN_CELLS_SQL = "SELECT record_id, " + ", ".join(
    f"nullif(regexp_replace(regexp_replace({c}, '[\\r\\n]', ' ', 'g'), '^\\s+|\\s+$', '', 'g'), '') AS {c}"
    for c in ("company", "group_name", "pax_name")) + " FROM booking_exports"

_CHAIN_SQL = """list_filter(list_transform(string_split(coalesce({col}, ''), '/'),
                       lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), lambda x: x <> '')"""

SECTOR_TO_AIRPORTS_SQL = f"""
WITH t AS (SELECT record_id, {_CHAIN_SQL.format(col='sector')} AS chain FROM booking_exports),
     p AS (SELECT record_id, chain, list_filter(chain, lambda x: contains(x, '-')) AS legs FROM t)
SELECT record_id,
  CASE WHEN len(legs) > 0 THEN
    [regexp_replace(string_split(legs[1], '-')[1], '^\\s+|\\s+$', '', 'g')]
    || list_transform(legs, lambda x: regexp_replace(string_split(x, '-')[-1], '^\\s+|\\s+$', '', 'g'))
  ELSE [] END AS pairs,
  chain
FROM p
"""

_TOKENS_SQL = f"""
WITH t AS (SELECT record_id, list_transform({_CHAIN_SQL.format(col='flight_number')},
                                            lambda x: regexp_replace(x, '\\s', '', 'g')) AS toks FROM booking_exports),
     u AS (SELECT record_id, unnest(range(1, len(toks) + 1)) AS pos, unnest(toks) AS token FROM t)
"""

REPAIR_SCIENTIFIC_NOTATION_SQL = _TOKENS_SQL + r"""
SELECT record_id, CAST(pos AS INTEGER) AS pos, token,
  regexp_replace(token, '^(\d+)(?:\.0+)?[eE]\+?(\d+)$', '\1E\2') AS loose,
  regexp_replace(token, '^(\d+)\.0+[eE]\+?(\d+)$', '\1E\2') AS strict,
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(token,
      '(\.[0-9]*[1-9])0+E', '\1E', 'g'), '\.0+E', 'E', 'g'), 'E\+0*', 'E', 'g'), 'E-0*', 'E-', 'g') AS chain
FROM u
"""

NORMALIZE_FLIGHT_NUMBERS_SQL = _TOKENS_SQL + r"""
SELECT record_id, CAST(pos AS INTEGER) AS pos, token,
  regexp_replace(upper(regexp_replace(regexp_replace(token, '^(\d+)(?:\.0+)?[eE]\+?(\d+)$', '\1E\2'),
                                      '\s', '', 'g')), '^([A-Z]{1,3})0+(\d)', '\1\2') AS alpha,
  regexp_replace(upper(regexp_replace(token, '\s', '', 'g')), '^([A-Z0-9]{2,3}?)0*(\d+)$', '\1\2') AS alnum,
  regexp_replace(upper(replace(token, '-', '')), '^([A-Z]+)0+(\d)', '\1\2') AS hyphen,
  regexp_replace(token, '\s', '', 'g') AS spaces
FROM u
"""

DERIVE_AIRLINE_CODE_SQL = f"""
WITH t AS (SELECT record_id, {_CHAIN_SQL.format(col='flight_number')} AS toks FROM booking_exports),
     u AS (SELECT record_id, unnest(range(1, len(toks) + 1)) AS pos, unnest(toks) AS token FROM t)
SELECT record_id, CAST(pos AS INTEGER) AS pos, token,
  CASE WHEN contains(token, ' ') THEN split_part(token, ' ', 1) ELSE token END AS space,
  CASE WHEN contains(token, ' ') THEN split_part(token, ' ', 1)
       WHEN regexp_extract(token, '^([A-Za-z]+)', 1) <> '' THEN regexp_extract(token, '^([A-Za-z]+)', 1)
       ELSE token END AS space_or_alpha,
  substr(token, 1, 2) AS left2,
  regexp_extract(token, '^([A-Z]{{2,3}})', 1) AS alpha
FROM u
"""
