"""Jobs over wide slot bookings (numbered flight, date and airport slots)."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.arrays import at, slots_to_array
from skyledger.functions.dates import SLOT_DATE_FORMATS, parse_first
from skyledger.functions.flights import prefix_carrier
from skyledger.functions.text import is_blank
from skyledger.operators.itinerary import (REJECT_RULES, SPLIT_RULES, child_id, compact, split_open_jaw,
                                           split_pieces)
from skyledger.operators.legs import explode_legs as explode_leg_list
from skyledger.operators.legs import legs_list
from skyledger.operators.validate import (airline_code_faults, airport_faults, count_filled, date_faults, date_years,
                                          flight_number_faults, repeated_faults, required_slot_faults,
                                          slot_count_faults)
from skyledger.plans.chain import LONG, RETURNS, SHORT, SLOTS, Profile, clean_chain, keep_cleaned
from skyledger.sources.stages import StageStore
from skyledger.sources.tables import read_table

FLIGHT_SLOTS = 8
DATE_SLOTS = 8
AIRPORT_SLOTS = 9

STATIC = ["booking_id", "document_ref", "pnr_no", "pax_name", "supplier_code", "journey_type",
          "source_file", "source_sheet"]


def slot_lists(df: DataFrame) -> DataFrame:
    """Raw slot families as position-preserving lists (NULL holes kept)."""
    return df.select(*STATIC,
                     slots_to_array("flight_number", FLIGHT_SLOTS).alias("flights"),
                     slots_to_array("departure_date", DATE_SLOTS).alias("dates"),
                     slots_to_array("airport", AIRPORT_SLOTS).alias("airports"))


def built_flight(slot: Column, carrier="supplier_code", style: str = "always") -> Column:
    """Flight number of carrier and slot in a prefix style; blank slot NULL."""
    return F.when(is_blank(slot), F.lit(None).cast("string")).otherwise(prefix_carrier(carrier, slot, style))


def formatted_slot_date(slot: Column, formats=SLOT_DATE_FORMATS) -> Column:
    """A date that one of ``formats`` reads as a whole, as ``yyyy-MM-dd HH:mm``."""
    return F.date_format(parse_first(slot, formats, trim=False), "yyyy-MM-dd HH:mm")


def built_itineraries(lists: DataFrame, formats=SLOT_DATE_FORMATS, style: str = "always") -> DataFrame:
    """Flights prefixed with the carrier and dates parsed, slot order kept."""
    return lists.withColumn("flights", F.transform("flights", lambda f: built_flight(f, style=style))) \
                .withColumn("dates", F.transform("dates", lambda d: formatted_slot_date(d, formats)))


def audit_lists(df: DataFrame) -> DataFrame:
    """Slots kept in place, flights prefixed (``always``), dates as text."""
    return slot_lists(df).withColumn("flights", F.transform("flights", lambda f: built_flight(f)))


def _bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "slot_bookings")


def _faults_rows(df: DataFrame, faults: Column, value_name: str | None = None) -> DataFrame:
    out = df.select("booking_id", F.explode_outer(faults).alias("_f")).filter(F.col("_f").isNotNull())
    cols = ["booking_id", F.col("_f.slot").alias("slot")]
    if value_name == "code":
        cols.append(F.col("_f.code").alias("code"))
    elif value_name:
        cols.append(F.col("_f.value").alias(value_name))
    return out.select(*cols)


# ---------------------------------------------------------------------------
# Cleaning chains
# ---------------------------------------------------------------------------

def clean_slots(source: DataFrame, profile: Profile, data_dir: str) -> DataFrame:
    """Run ``profile`` over itinerary lists: clean itineraries and rejected rows,
    each in a table that a rerun replaces."""
    store = StageStore(source.sparkSession)
    result = keep_cleaned(source.sparkSession, data_dir, profile.name, clean_chain(source, profile, store)["result"])
    store.drop(*list(store.written))
    return result.select("booking_id", "id", "parent_id", "flights", "dates", "airports", "stage", "reason_code")


def clean_slot_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot profile: build flights, parse dates, split, validate, route."""
    return clean_slots(built_itineraries(slot_lists(_bookings(spark, data_dir))), SLOTS, data_dir)


def clean_return_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile that rejects three- and four-leg loops and cuts shorter returns in
    two; only dates with a time count."""
    source = built_itineraries(slot_lists(_bookings(spark, data_dir)), ("M/d/yyyy H:mm",))
    return clean_slots(source, RETURNS, data_dir)


def clean_short_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile that keeps journeys of at most three legs."""
    return clean_slots(built_itineraries(slot_lists(_bookings(spark, data_dir))), SHORT, data_dir)


def clean_long_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile that halves six-leg journeys and rejects five-leg ones; bare
    flight numbers get the carrier, others stay."""
    formats = ("M/d/yyyy H:mm", "M/d/yyyy", "yyyy-MM-dd")
    source = built_itineraries(slot_lists(_bookings(spark, data_dir)), formats, "if_bare")
    return clean_slots(source, LONG, data_dir)


def open_jaw_parts(df: DataFrame) -> DataFrame:
    """split_open_jaw over raw slot lists with ids and journey types."""
    parts = split_open_jaw(slot_lists(df))
    two = F.col("part") != "whole"
    journey_type = F.when(F.col("part") == "outbound", F.lit("MultiCity-Outbound")) \
        .when(F.col("part") == "inbound", F.lit("MultiCity-Inbound")).otherwise(F.col("journey_type"))
    return parts.select(
        *[c for c in parts.columns if c not in ("journey_type", "open_jaw_reason")],
        child_id(F.col("booking_id").cast("string"), "open-jaw", F.col("part")).alias("id"),
        F.col("booking_id").cast("string").alias("parent_id"),
        F.when(two, journey_type).otherwise(F.col("journey_type")).alias("journey_type"),
        F.col("open_jaw_reason").alias("reason_code"),
    )


def split_open_jaw_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = open_jaw_parts(_bookings(spark, data_dir))
    return parts.select("booking_id", "part", "id", "parent_id", "journey_type", "flights", "dates", "airports",
                        "reason_code")


def clean_open_jaw_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open-jaw split, then the slot profile's date split and validation."""
    store = StageStore(spark)
    parts = store.write(open_jaw_parts(_bookings(spark, data_dir)), "open-jaw")
    rejected = parts.filter(F.col("reason_code").isNotNull()).select(
        *[c for c in parts.columns if c not in ("reason_code",)],
        F.lit(1).alias("part_no"), F.col("reason_code"), F.lit("no real flight").alias("reason_detail"),
        F.lit("open_jaw").alias("stage"))
    ok = built_itineraries(parts.filter(F.col("reason_code").isNull()).drop("reason_code"))
    profile = replace(SLOTS, route=())
    stages = clean_chain(ok, profile, store, id_col="id", parent_col="parent_id")
    result = keep_cleaned(spark, data_dir, "open-jaw", stages["result"].unionByName(rejected, allowMissingColumns=True))
    store.drop(*list(store.written))
    return result.select("booking_id", "id", "parent_id", "journey_type", "flights", "dates", "airports", "stage",
                         "reason_code")


# ---------------------------------------------------------------------------
# Column jobs
# ---------------------------------------------------------------------------

def compact_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    lists = slot_lists(_bookings(spark, data_dir))
    return lists.select("booking_id", compact("flights").alias("flights"), compact("dates").alias("dates"),
                        compact("airports").alias("airports"))


def slots_to_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot lists and a check that converting back restores every slot."""
    df = _bookings(spark, data_dir)
    lists = df.select("*", slots_to_array("flight_number", FLIGHT_SLOTS).alias("flights"),
                      slots_to_array("departure_date", DATE_SLOTS).alias("dates"),
                      slots_to_array("airport", AIRPORT_SLOTS).alias("airports"))
    pairs = ([(f"flight_number{i}", at("flights", i)) for i in range(1, FLIGHT_SLOTS + 1)]
             + [(f"departure_date{i}", at("dates", i)) for i in range(1, DATE_SLOTS + 1)]
             + [(f"airport{i}", at("airports", i)) for i in range(1, AIRPORT_SLOTS + 1)])
    same = F.lit(True)
    for name, back in pairs:
        same = same & F.col(name).eqNullSafe(back)
    return lists.select("booking_id", "flights", "dates", "airports", same.alias("round_trip_equal"))


def prefix_carrier_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    lists = slot_lists(_bookings(spark, data_dir))
    slots = lists.select("booking_id", "supplier_code", F.posexplode_outer("flights").alias("_pos", "_f")) \
                 .filter(~is_blank("_f"))
    return slots.select("booking_id", (F.col("_pos") + 1).cast("int").alias("slot"),
                        prefix_carrier("supplier_code", "_f", "always").alias("always"),
                        prefix_carrier("supplier_code", "_f", "numeric").alias("numeric"),
                        prefix_carrier("supplier_code", "_f", "if_bare").alias("if_bare"))


def unparsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled date slots that no accepted slot format reads."""
    lists = slot_lists(_bookings(spark, data_dir))
    cells = lists.select("booking_id", F.posexplode_outer("dates").alias("_pos", "raw"))
    bad = ~is_blank("raw") & parse_first(F.col("raw"), SLOT_DATE_FORMATS, trim=False).isNull()
    return cells.filter(bad).select("booking_id", (F.col("_pos") + 1).cast("int").alias("slot"), "raw")


def explode_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per flyable leg of each slot booking (slots 1-5)."""
    lists = slot_lists(_bookings(spark, data_dir)).withColumn("flights", F.transform("flights", lambda f: built_flight(f)))
    legs = legs_list(airline=F.col("supplier_code"), max_legs=5, formats=SLOT_DATE_FORMATS,
                     trim_dates=False)
    lists = lists.withColumn("_legs", legs)
    out = explode_leg_list(lists, F.col("_legs"), ["booking_id"])
    return out.select("booking_id", "leg_no", "flight_number", "departure", "from_airport", "to_airport",
                      "airline_code")


def route_rule_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each of the twelve split rules alone over compacted slot lists."""
    whole = F.array(F.struct(F.lit(1).alias("part_no"), "flights", "dates", "airports"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.when(rule.predicate(), split_pieces(rule)).otherwise(whole).alias("pieces"))
                      for name, rule in SPLIT_RULES.items()])
    out = compact_slots(spark, data_dir).select("booking_id", F.explode_outer(rules).alias("_r"))
    out = out.select("booking_id", F.col("_r.rule").alias("rule"), F.explode_outer("_r.pieces").alias("_p"))
    return out.select("rule", "booking_id", F.col("_p.part_no").alias("piece"), "_p.flights", "_p.dates", "_p.airports")


def reject_route_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each of the twelve rejection rules alone over compacted slot lists."""
    lists = compact_slots(spark, data_dir)
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), rule.predicate().alias("rejected"),
                               F.lit(rule.reason).alias("reason")) for name, rule in REJECT_RULES.items()])
    out = lists.select("booking_id", F.explode_outer(rules).alias("_r"))
    return out.select(F.col("_r.rule").alias("rule"), "booking_id", F.col("_r.rejected").alias("rejected"),
                      F.when(F.col("_r.rejected"), F.col("_r.reason")).alias("reason"))


# ---------------------------------------------------------------------------
# Audits (slots in place)
# ---------------------------------------------------------------------------

def audit_required_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    lists = audit_lists(_bookings(spark, data_dir))
    return lists.filter(F.size(required_slot_faults()) > 0).select("booking_id")


def audit_flight_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _faults_rows(audit_lists(_bookings(spark, data_dir)), flight_number_faults(), "code")


def audit_repeated_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    lists = audit_lists(_bookings(spark, data_dir))
    return _faults_rows(lists, repeated_faults("flights", "FN_CONSECUTIVE_DUPLICATE"))


def audit_repeated_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    lists = audit_lists(_bookings(spark, data_dir))
    return _faults_rows(lists, repeated_faults("airports", "AP_CONSECUTIVE_DUPLICATE"))


def audit_slot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    lists = audit_lists(_bookings(spark, data_dir))
    out = lists.filter(F.size(slot_count_faults()) > 0)
    return out.select("booking_id", count_filled("flights").alias("flights"), count_filled("dates").alias("dates"))


def audit_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    lists = audit_lists(_bookings(spark, data_dir)).withColumn("_years", date_years("dates"))
    return _faults_rows(lists, date_faults(parsed_years=F.col("_years")), "code")


def audit_airline_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _bookings(spark, data_dir)
    return df.filter(F.size(airline_code_faults("supplier_code")) > 0).select("booking_id", "supplier_code")


def audit_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return _faults_rows(audit_lists(_bookings(spark, data_dir)), airport_faults(), "airport")


def rows_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per source workbook file, largest first."""
    df = _bookings(spark, data_dir)
    return df.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows"), "source_file")


# ---------------------------------------------------------------------------
# SQL checks (DuckDB, over tables registered under their names); the tests
# compare the jobs above with these statements.
# ---------------------------------------------------------------------------

ROWS_PER_SOURCE_SQL = """
SELECT source_file, count(*) AS rows
FROM slot_bookings GROUP BY source_file ORDER BY rows DESC, source_file
"""

_SLOT_LISTS_SQL = """
SELECT booking_id, supplier_code,
  [flight_number1, flight_number2, flight_number3, flight_number4,
   flight_number5, flight_number6, flight_number7, flight_number8] AS flights,
  [departure_date1, departure_date2, departure_date3, departure_date4,
   departure_date5, departure_date6, departure_date7, departure_date8] AS dates,
  [airport1, airport2, airport3, airport4, airport5, airport6, airport7, airport8, airport9] AS airports
FROM slot_bookings
"""

COMPACT_SLOTS_SQL = f"""
WITH s AS ({_SLOT_LISTS_SQL})
SELECT booking_id,
  list_filter(flights, lambda x: x IS NOT NULL AND NOT regexp_matches(x, '^\\s*$')) AS flights,
  list_filter(dates, lambda x: x IS NOT NULL AND NOT regexp_matches(x, '^\\s*$')) AS dates,
  list_filter(airports, lambda x: x IS NOT NULL AND NOT regexp_matches(x, '^\\s*$')) AS airports
FROM s
"""

SLOTS_TO_ARRAYS_SQL = f"""
WITH s AS ({_SLOT_LISTS_SQL})
SELECT booking_id, flights, dates, airports, true AS round_trip_equal FROM s
"""

AUDIT_AIRLINE_CODES_SQL = """
SELECT booking_id, supplier_code FROM slot_bookings
WHERE supplier_code IS NOT NULL AND NOT regexp_matches(supplier_code, '^\\s*$')
  AND NOT regexp_matches(supplier_code, '^[A-Za-z0-9]{2,3}$')
"""

AUDIT_AIRPORTS_SQL = f"""
WITH s AS ({_SLOT_LISTS_SQL}),
     a AS (SELECT booking_id, unnest(range(1, 10)) AS slot, unnest(airports) AS airport FROM s)
SELECT booking_id, CAST(slot AS INTEGER) AS slot, airport FROM a
WHERE airport IS NOT NULL AND NOT regexp_matches(airport, '^\\s*$')
  AND NOT regexp_matches(regexp_replace(airport, '^\\s+|\\s+$', '', 'g'), '^[A-Za-z]{{3}}$')
"""

_BUILT_SLOTS_SQL = f"""
WITH s AS ({_SLOT_LISTS_SQL})
SELECT booking_id,
  list_transform(flights, lambda x: CASE WHEN x IS NULL OR regexp_matches(x, '^\\s*$') THEN NULL
                                    ELSE coalesce(supplier_code, '') || regexp_replace(x, '^0+', '') END) AS flights,
  dates, airports
FROM s
"""

AUDIT_REQUIRED_SLOT_SQL = f"""
WITH b AS ({_BUILT_SLOTS_SQL})
SELECT booking_id FROM b
WHERE (flights[1] IS NULL OR regexp_matches(flights[1], '^\\s*$'))
  AND (dates[1] IS NULL OR regexp_matches(dates[1], '^\\s*$'))
"""

AUDIT_SLOT_COUNTS_SQL = f"""
WITH b AS ({_BUILT_SLOTS_SQL}),
     c AS (SELECT booking_id,
             CAST(len(list_filter(flights, lambda x: x IS NOT NULL AND NOT regexp_matches(x, '^\\s*$'))) AS INTEGER) AS flights,
             CAST(len(list_filter(dates, lambda x: x IS NOT NULL AND NOT regexp_matches(x, '^\\s*$'))) AS INTEGER) AS dates
           FROM b)
SELECT booking_id, flights, dates FROM c WHERE flights <> dates
"""

AUDIT_REPEATED_AIRPORTS_SQL = f"""
WITH b AS ({_BUILT_SLOTS_SQL}),
     p AS (SELECT booking_id, unnest(range(1, 9)) AS slot FROM b),
     j AS (SELECT p.booking_id, p.slot, b.airports[p.slot] AS x, b.airports[p.slot + 1] AS y
           FROM p JOIN b USING (booking_id))
SELECT booking_id, CAST(slot AS INTEGER) AS slot FROM j
WHERE x IS NOT NULL AND y IS NOT NULL AND NOT regexp_matches(x, '^\\s*$') AND NOT regexp_matches(y, '^\\s*$')
  AND lower(regexp_replace(x, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(y, '^\\s+|\\s+$', '', 'g'))
"""

AUDIT_REPEATED_FLIGHTS_SQL = f"""
WITH b AS ({_BUILT_SLOTS_SQL}),
     p AS (SELECT booking_id, unnest(range(1, 8)) AS slot FROM b),
     j AS (SELECT p.booking_id, p.slot, b.flights[p.slot] AS x, b.flights[p.slot + 1] AS y
           FROM p JOIN b USING (booking_id))
SELECT booking_id, CAST(slot AS INTEGER) AS slot FROM j
WHERE x IS NOT NULL AND y IS NOT NULL AND NOT regexp_matches(x, '^\\s*$') AND NOT regexp_matches(y, '^\\s*$')
  AND lower(regexp_replace(x, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(y, '^\\s+|\\s+$', '', 'g'))
"""

AUDIT_FLIGHT_NUMBERS_SQL = f"""
WITH b AS ({_BUILT_SLOTS_SQL}),
     p AS (SELECT booking_id, unnest(range(1, 9)) AS slot FROM b),
     j AS (SELECT p.booking_id, p.slot, regexp_replace(b.flights[p.slot], '^\\s+|\\s+$', '', 'g') AS f,
                  b.flights[p.slot] AS raw, b.dates[p.slot] AS d
           FROM p JOIN b USING (booking_id)),
     c AS (SELECT booking_id, slot,
             CASE WHEN regexp_matches(f, '^[0-9]+$') THEN 'FN_PURELY_NUMERIC'
                  WHEN length(f) > 8 THEN 'FN_TOO_LONG'
                  WHEN regexp_matches(regexp_replace(f, '0+$', ''), '^\\pL+$') THEN 'FN_ALL_ALPHA_AFTER_STRIP'
                  WHEN NOT regexp_matches(upper(f), '^[A-Z0-9]{{2,3}}[0-9]+$') THEN 'FN_BAD_FORMAT' END AS code
           FROM j
           WHERE raw IS NOT NULL AND NOT regexp_matches(raw, '^\\s*$')
             AND d IS NOT NULL AND NOT regexp_matches(d, '^\\s*$'))
SELECT booking_id, CAST(slot AS INTEGER) AS slot, code FROM c WHERE code IS NOT NULL
"""


_COMPACT_SQL = f"""
WITH s AS ({_SLOT_LISTS_SQL}),
     c AS (SELECT booking_id,
             list_filter(flights, lambda x: x IS NOT NULL AND NOT regexp_matches(x, '^\\s*$')) AS flights,
             list_filter(dates, lambda x: x IS NOT NULL AND NOT regexp_matches(x, '^\\s*$')) AS dates,
             list_filter(airports, lambda x: x IS NOT NULL AND NOT regexp_matches(x, '^\\s*$')) AS airports
           FROM s)"""


def _a(i: int) -> str:
    return f"airports[{i}]"


def _present_sql(i: int) -> str:
    return f"(len(airports) >= {i})"


def _eq_sql(i: int, j: int) -> str:
    return f"coalesce({_a(i)} = {_a(j)}, false)"


_REJECT_PREDICATES_SQL = [
    ("x1", f"{_eq_sql(1, 5)} AND {_present_sql(5)}", "AP1=AP5 AND AP5 IS NOT NULL"),
    ("x2", f"{_eq_sql(1, 4)} AND NOT {_present_sql(5)}", "AP1=AP4 AND AP5 IS NULL"),
    ("x3", _present_sql(5), "AP5 IS NOT NULL"),
    ("x4", _eq_sql(1, 4), "AP1=AP4 AND AP4 IS NOT NULL"),
    ("x5", f"{_present_sql(6)} AND NOT {_present_sql(7)}", "AP6 NOT NULL AND AP7 NULL"),
    ("x6", f"{_present_sql(6)} OR {_present_sql(7)} OR {_present_sql(8)}", "AP6 OR AP7 OR AP8"),
    ("x7", _eq_sql(1, 4), "AP1=AP4"),
    ("x8", f"{_eq_sql(1, 5)} OR {_eq_sql(3, 5)}", "AP1=AP5 OR AP3=AP5"),
    ("x9", _eq_sql(1, 3), "AP1=AP3"),
    ("x10", f"{_eq_sql(3, 5)} AND {_present_sql(7)}", "Airport3=Airport5 AND Airport7 NOT NULL"),
    ("x11", _present_sql(6), "Airport6 IS NOT NULL"),
    ("x12", f"{_eq_sql(1, 4)} AND NOT {_present_sql(5)}", "Airport1=Airport4"),
]

REJECT_ROUTE_PATTERN_SQL = _COMPACT_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS rule, booking_id, coalesce({pred}, false) AS rejected, "
    f"CASE WHEN coalesce({pred}, false) THEN '{reason}' END AS reason FROM c"
    for name, pred, reason in _REJECT_PREDICATES_SQL)

_SPLIT_RULES_SQL = [("a", 2, _eq_sql(1, 3), 1), ("b", 3, _eq_sql(1, 3), 1), ("c", 3, _eq_sql(2, 4), 2),
                    ("d", 4, _eq_sql(2, 4), 2), ("e", 4, f"coalesce({_a(2)} <> {_a(4)}, false)", 2),
                    ("f", 4, _eq_sql(3, 5), 3), ("g", 4, "true", 2), ("h", 5, _eq_sql(2, 4), 2),
                    ("i", 5, _eq_sql(3, 5), 3), ("j", 5, _eq_sql(2, 5), 3), ("k", 6, _eq_sql(3, 5), 3),
                    ("l", 6, "true", 3)]

ROUTE_RULE_SPLIT_SQL = _COMPACT_SQL + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS rule, booking_id, 1 AS piece,
         CASE WHEN m THEN flights[1:{k}] ELSE flights END AS flights,
         CASE WHEN m THEN dates[1:{k}] ELSE dates END AS dates,
         CASE WHEN m THEN airports[1:{k + 1}] ELSE airports END AS airports
       FROM (SELECT *, len(flights) = {n} AND len(airports) = {n + 1} AND {test} AS m FROM c)
       UNION ALL
       SELECT '{name}' AS rule, booking_id, 2 AS piece, flights[{k + 1}:{n}], dates[{k + 1}:{n}],
         airports[{k + 1}:{n + 1}]
       FROM (SELECT *, len(flights) = {n} AND len(airports) = {n + 1} AND {test} AS m FROM c) WHERE m"""
    for name, n, test, k in _SPLIT_RULES_SQL)

_SLOT_TS_SQL = ("CASE WHEN regexp_matches({v}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}$') "
                "THEN try_strptime({v}, '%m/%d/%Y %H:%M') "
                "WHEN regexp_matches({v}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}$') THEN try_strptime({v}, '%m/%d/%Y') END")

UNPARSED_DATES_SQL = f"""
WITH s AS ({_SLOT_LISTS_SQL}),
     u AS (SELECT booking_id, unnest(range(1, 9)) AS slot, unnest(dates) AS raw FROM s)
SELECT booking_id, CAST(slot AS INTEGER) AS slot, raw FROM u
WHERE raw IS NOT NULL AND NOT regexp_matches(raw, '^\\s*$') AND ({_SLOT_TS_SQL.format(v='raw')}) IS NULL
"""

EXPLODE_LEGS_SQL = f"""
WITH b AS ({_BUILT_SLOTS_SQL}),
     s AS (SELECT b.*, sb.supplier_code FROM b JOIN slot_bookings sb USING (booking_id)),
     u AS (SELECT booking_id, supplier_code, unnest(range(1, 6)) AS i, flights, dates, airports FROM s),
     l AS (SELECT booking_id, CAST(i AS INTEGER) AS leg_no,
                  upper(regexp_replace(flights[i], '^\\s+|\\s+$', '', 'g')) AS flight_number,
                  {_SLOT_TS_SQL.format(v='dates[i]')} AS departure,
                  upper(regexp_replace(airports[i], '^\\s+|\\s+$', '', 'g')) AS from_airport,
                  upper(regexp_replace(airports[i + 1], '^\\s+|\\s+$', '', 'g')) AS to_airport,
                  supplier_code
           FROM u)
SELECT booking_id, leg_no, flight_number, departure, from_airport, to_airport,
       CASE WHEN supplier_code IS NOT NULL AND NOT regexp_matches(supplier_code, '^\\s*$')
            THEN upper(regexp_replace(supplier_code, '^\\s+|\\s+$', '', 'g'))
            ELSE regexp_extract(flight_number, '^([A-Z]{{2,3}})', 1) END AS airline_code
FROM l
WHERE from_airport IS NOT NULL AND from_airport <> '' AND to_airport IS NOT NULL AND to_airport <> ''
  AND departure IS NOT NULL AND flight_number IS NOT NULL AND flight_number NOT IN ('', 'NAN', 'NONE', 'N/A')
"""

# Booking date formats in trial order as (strptime pattern, whole-text shape).
_BOOKING_FORMATS_SQL = [
    ("%Y-%m-%d %H:%M:%S", r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$"),
    ("%Y-%m-%d %H:%M", r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}$"),
    ("%d/%m/%Y %H:%M:%S", r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}$"),
    ("%d/%m/%Y %H:%M", r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}$"),
    ("%m/%d/%Y %H:%M:%S", r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}$"),
    ("%m/%d/%Y %H:%M", r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}$"),
    ("%Y-%m-%d", r"^\d{4}-\d{1,2}-\d{1,2}$"),
    ("%d/%m/%Y", r"^\d{1,2}/\d{1,2}/\d{4}$"),
    ("%m/%d/%Y", r"^\d{1,2}/\d{1,2}/\d{4}$"),
    ("%d-%m-%Y", r"^\d{1,2}-\d{1,2}-\d{4}$"),
    ("%m-%d-%Y", r"^\d{1,2}-\d{1,2}-\d{4}$"),
    ("%Y%m%d", r"^\d{8}$"),
    ("%d%m%Y", r"^\d{8}$"),
    ("%d.%m.%Y", r"^\d{1,2}\.\d{1,2}\.\d{4}$"),
    ("%Y.%m.%d", r"^\d{4}\.\d{1,2}\.\d{1,2}$"),
    ("%b %d %Y", r"^[A-Za-z]{3} \d{1,2} \d{4}$"),
    ("%d %b %Y", r"^\d{1,2} [A-Za-z]{3} \d{4}$"),
    ("%B %d %Y", r"^[A-Za-z]{3,9} \d{1,2} \d{4}$"),
    ("%d %B %Y", r"^\d{1,2} [A-Za-z]{3,9} \d{4}$"),
    ("%Y-%m-%d - %H:%M", r"^\d{4}-\d{2}-\d{2} - \d{2}:\d{2}$"),
]


def _booking_ts_sql(v: str) -> str:
    return "coalesce(" + ", ".join(
        f"CASE WHEN regexp_matches({v}, '{shape}') THEN try_strptime({v}, '{fmt}') END"
        for fmt, shape in _BOOKING_FORMATS_SQL) + ")"


AUDIT_DATES_SQL = f"""
WITH s AS ({_SLOT_LISTS_SQL}),
     u AS (SELECT booking_id, unnest(range(1, 9)) AS slot, unnest(dates) AS raw FROM s),
     t AS (SELECT booking_id, slot, year({_booking_ts_sql("regexp_replace(raw, '^\\s+|\\s+$', '', 'g')")}) AS y
           FROM u WHERE raw IS NOT NULL AND NOT regexp_matches(raw, '^\\s*$'))
SELECT booking_id, CAST(slot AS INTEGER) AS slot,
       CASE WHEN y IS NULL THEN 'FD_BAD_FORMAT' ELSE 'FD_OUT_OF_RANGE' END AS code
FROM t WHERE y IS NULL OR y < 2015 OR y > 2030
"""

SPLIT_OPEN_JAW_SQL = f"""
WITH s AS (SELECT booking_id, journey_type,
             [flight_number1, flight_number2, flight_number3, flight_number4,
              flight_number5, flight_number6, flight_number7, flight_number8] AS flights,
             [departure_date1, departure_date2, departure_date3, departure_date4,
              departure_date5, departure_date6, departure_date7, departure_date8] AS dates,
             [airport1, airport2, airport3, airport4, airport5, airport6, airport7, airport8, airport9] AS airports
           FROM slot_bookings),
  u AS (SELECT booking_id, unnest(range(1, 9)) AS i, unnest(flights) AS f, unnest(dates) AS d FROM s),
  l AS (SELECT u.booking_id, u.i, u.f, u.d, s.airports[u.i] AS a, s.airports[u.i + 1] AS b,
               regexp_matches(regexp_replace(u.f, '^\\s+|\\s+$', '', 'g'), '^([A-Za-z0-9]{{2}})?000$') AS ph
        FROM u JOIN s USING (booking_id)
        WHERE u.f IS NOT NULL AND NOT regexp_matches(u.f, '^\\s*$')),
  fp AS (SELECT booking_id, min(i) FILTER (WHERE ph) AS first_ph FROM l GROUP BY booking_id),
  r AS (SELECT l.*, CASE WHEN fp.first_ph IS NULL OR l.i < fp.first_ph THEN 'outbound' ELSE 'inbound' END AS side
        FROM l JOIN fp USING (booking_id) WHERE NOT l.ph),
  agg AS (SELECT booking_id, side, list(f ORDER BY i) AS flights, list(d ORDER BY i) AS dates,
                 list(a ORDER BY i) || [last(b ORDER BY i)] AS airports FROM r GROUP BY booking_id, side),
  n AS (SELECT booking_id, count(*) AS sides FROM agg GROUP BY booking_id),
  parts AS (SELECT agg.booking_id, CASE WHEN n.sides = 2 THEN agg.side ELSE 'whole' END AS part,
                   agg.flights, agg.dates, agg.airports, NULL AS reason_code
            FROM agg JOIN n USING (booking_id)
            UNION ALL
            SELECT s.booking_id, 'whole', [], [], [], 'NO_VALID_FLIGHT_NUMBERS'
            FROM s WHERE booking_id NOT IN (SELECT booking_id FROM agg))
SELECT p.booking_id, p.part,
       md5(concat_ws('|', CAST(p.booking_id AS VARCHAR), 'open-jaw', p.part)) AS id,
       CAST(p.booking_id AS VARCHAR) AS parent_id,
       CASE p.part WHEN 'outbound' THEN 'MultiCity-Outbound' WHEN 'inbound' THEN 'MultiCity-Inbound'
            ELSE s.journey_type END AS journey_type,
       p.flights, p.dates, p.airports, p.reason_code
FROM parts p JOIN s USING (booking_id)
"""

_TRIM = "regexp_replace({v}, '^\\s+|\\s+$', '', 'g')"

PREFIX_CARRIER_SQL = f"""
WITH s AS ({_SLOT_LISTS_SQL}),
  u AS (SELECT booking_id, supplier_code, unnest(range(1, 9)) AS slot, unnest(flights) AS f FROM s),
  v AS (SELECT *, {_TRIM.format(v='f')} AS t, upper({_TRIM.format(v='f')}) AS ut FROM u
        WHERE f IS NOT NULL AND NOT regexp_matches(f, '^\\s*$')),
  w AS (SELECT *, CASE WHEN regexp_matches(t, '^\\d+\\.\\d*$') THEN regexp_extract(t, '^(\\d+)', 1) ELSE t END AS num,
               regexp_replace(CASE WHEN regexp_matches(ut, '^\\d+$') AND supplier_code IS NOT NULL
                                        AND NOT regexp_matches(supplier_code, '^\\s*$')
                                   THEN upper({_TRIM.format(v='supplier_code')}) || ut ELSE ut END,
                              '[ \\-]', '', 'g') AS bare
        FROM v)
SELECT booking_id, CAST(slot AS INTEGER) AS slot,
  coalesce(supplier_code, '') || regexp_replace(f, '^0+', '') AS always,
  substr(coalesce({_TRIM.format(v='supplier_code')}, ''), 1, 2)
    || CASE WHEN regexp_matches(num, '^0+$') THEN '0' ELSE regexp_replace(num, '^0+', '') END AS numeric,
  CASE WHEN regexp_matches(bare, '^\\d+$') AND regexp_matches(ut, '^\\d+$') THEN ut
       ELSE regexp_replace(bare, '^([A-Z]+)0+(\\d)', '\\1\\2') END AS if_bare
FROM w
"""
