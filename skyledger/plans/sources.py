"""Cleaning of further booking sources, and one run over all of them.

Every source is brought into one shape: where a row comes from (``source``,
``source_row`` and ``place``, its order within the source), the ``passenger``, the
carrier (``airline``), what besides the slots tells two segments apart (``identity``),
and the lists of flights, dates and airports. One chain of steps then serves any
mix of sources; route rules follow each source's own list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import parse_first
from skyledger.functions.text import not_blank, remove_ws, strip_ws
from skyledger.operators.itinerary import sector_chain
from skyledger.operators.legs import standard_legs
from skyledger.operators.tables import spread
from skyledger.plans.bookings import load_ticket_sales, merge_workbook_bookings
from skyledger.plans.chain import PACKED, SLOTS, Profile, clean_chain, keep_cleaned, keep_parts, merged_route
from skyledger.plans.packed import packed_itineraries
from skyledger.plans.slots import built_flight, built_itineraries, slot_lists
from skyledger.sources.lasting import output_table
from skyledger.sources.stages import StageStore
from skyledger.sources.tables import read_table

DAY_FIRST_FORMATS = ("d/M/yyyy", "yyyy-M-d", "yyyy-M-d H:m", "yyyy-M-d H:m:s")

ROUTES = {"packed": PACKED.route, "slot": SLOTS.route, "workbook": ("c", "d", "f", "a", "b"), "ticket": ("g", "a"), "direct": ("a",)}


def profile(*sources: str) -> Profile:
    """How rows of the given sources are cleaned in one run."""
    return Profile(name="-".join(sources), key="place", airline="airline", identity=("identity",), route=merged_route({s: ROUTES[s] for s in sources}))


def itineraries(rows: DataFrame, source: str, row: Column, number: str, airline: str, passenger: str, identity: tuple[str, ...],
                row_id: Column | None = None, sheet: Column | None = None, row_no: Column | None = None) -> DataFrame:
    """``rows`` with flights, dates and airports in the common shape."""
    place = F.struct(F.col(number).alias("number"), (F.lit("") if sheet is None else sheet).alias("sheet"), (F.lit(0) if row_no is None else row_no).cast("int").alias("row_no"))
    return rows.select(
        F.lit(source).alias("source"), row.cast("string").alias("source_row"), place.alias("place"), (row if row_id is None else row_id).cast("string").alias("id"),
        F.col(airline).alias("airline"), F.nullif(strip_ws(F.regexp_replace(passenger, r"\s+", " ")), F.lit("")).alias("passenger"), F.to_json(F.struct(F.lit(source).alias("source"), *(strip_ws(c).alias(c) for c in identity))).alias("identity"),
        "flights", "dates", "airports",
    )


def day_first(date: Column, written: str) -> Column:
    """A day-first or ISO date as text in the format ``written``, else NULL."""
    return F.date_format(parse_first(date, DAY_FIRST_FORMATS), written)


def packed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = packed_itineraries(spread(read_table(spark, data_dir, "booking_exports"), "record_id"))
    return itineraries(rows, "packed", F.col("record_id"), "record_id", "airline_code", "pax_name", PACKED.identity)


def slot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = built_itineraries(slot_lists(spread(read_table(spark, data_dir, "slot_bookings"), "booking_id")))
    return itineraries(rows, "slot", F.col("booking_id"), "booking_id", "supplier_code", "pax_name", SLOTS.identity)


def workbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch workbooks: carrier and bare numbers make up flights, the sector text
    gives the airports."""
    rows = merge_workbook_bookings(spark, data_dir).withColumn("carrier", F.coalesce(F.substring(strip_ws("airline_code"), 1, 2), F.lit("")))
    slots = range(1, 5)
    rows = rows.withColumns({
        "flights": F.array(*(built_flight(F.col(f"flight_no{i}"), "carrier", "numeric") for i in slots)),
        "dates": F.array(*(day_first(F.col(f"flight_date{i}"), "yyyy-MM-dd") for i in slots)), "airports": sector_chain("sector"),
    })
    row = F.concat_ws("/", F.col("workbook_id").cast("string"), "sheet", F.col("row_no").cast("string"))
    return itineraries(rows, "workbook", row, "workbook_id", "carrier", "passenger", ("passenger", "pnr", "ticket_number"), F.col("row_id"), F.col("sheet"), F.col("row_no"))


def ticket_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = load_ticket_sales(spark, data_dir).withColumn("dates", F.col("dates").cast("array<string>"))
    return itineraries(rows, "ticket", F.col("sale_id"), "sale_id", "airline_code", "pax_name", ("tk_number", "pax_name"))


def direct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = spread(read_table(spark, data_dir, "direct_bookings"), "direct_id").withColumns({
        "flights": F.array(*(F.nullif(remove_ws(F.col(f"flight_number{i}")), F.lit("")) for i in (1, 2))),
        "dates": F.array(*(day_first(F.col(f"departure_date{i}"), "yyyy-MM-dd HH:mm") for i in (1, 2))),
        "airports": F.array("airport1", "airport2", "airport3"),
    })
    return itineraries(rows, "direct", F.col("direct_id"), "direct_id", "airline", "pax_name", ("pax_name", "eticket_no"))


ROWS = {"packed": packed_rows, "slot": slot_rows, "workbook": workbook_rows, "ticket": ticket_rows, "direct": direct_rows}


def clean_source(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Clean itineraries and rejected rows of one source, each in a table that a
    rerun replaces."""
    store = StageStore(spark)
    result = clean_chain(ROWS[source](spark, data_dir), profile(source), store, id_col="id")["result"]
    kept = keep_cleaned(spark, data_dir, source, result)
    store.drop(*list(store.written))
    return kept


LISTS = ("id", "parent_id", "flights", "dates", "airports", "stage", "reason_code")


def clean_workbook_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spreadsheet bookings of the branches, from workbook files to itineraries."""
    return clean_source(spark, data_dir, "workbook").select(F.col("place.number").alias("workbook_id"), "place.sheet", "place.row_no", *LISTS)


def clean_ticket_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticket sales export, from raw text with gaps between slots to itineraries."""
    return clean_source(spark, data_dir, "ticket").select(F.col("place.number").alias("sale_id"), *LISTS)


def unread_direct_dates(bookings: DataFrame) -> DataFrame:
    """Non-blank departure dates of direct bookings that no format reads."""
    slots = F.posexplode(F.array("departure_date1", "departure_date2")).alias("slot", "value")
    rows = bookings.select("direct_id", slots).filter(not_blank("value") & parse_first("value", DAY_FIRST_FORMATS).isNull())
    return rows.select("direct_id", (F.col("slot") + 1).alias("slot"), "value")


def clean_direct_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-slot direct bookings with day-first dates, from raw rows to itineraries;
    dates that no format reads are listed in a table of their own."""
    output_table(spark, data_dir, "direct-unread-dates").replace(unread_direct_dates(read_table(spark, data_dir, "direct_bookings")))
    return clean_source(spark, data_dir, "direct").select(F.col("place.number").alias("direct_id"), *LISTS)


def merged_run(spark: SparkSession, data_dir: str, sources: tuple[str, ...] = tuple(ROWS)) -> tuple[DataFrame, DataFrame]:
    """Itineraries and rejected rows of the given sources, and all their legs with
    verdict and claim flags.

    One run of the chain cleans all sources. The merged itineraries, rejected rows
    and legs are tables that a rerun over the same sources replaces. No source
    changes the rows of another: ids and identities name their source.
    """
    store, name = StageStore(spark), "-".join(sources)
    rows = reduce(DataFrame.unionByName, (ROWS[source](spark, data_dir) for source in sources))
    rows = rows.withColumn("id", F.concat_ws("/", "source", "id"))
    stages = clean_chain(rows, profile(*sources), store, id_col="id")
    kept = keep_parts(spark, data_dir, f"merged-{name}", stages["clean"], stages["rejected"])
    store.drop(*list(store.written))
    airports = read_table(spark, data_dir, "airports")
    legs = standard_legs(kept.filter(F.col("reason_code").isNull()), airports, "airline", max_legs=5, carry=("source", "source_row", "passenger"), claim_limits=read_table(spark, data_dir, "claim_limits"))
    return kept, output_table(spark, data_dir, f"merged-{name}-legs").replace(legs)


def claimable_legs_of(spark: SparkSession, data_dir: str, sources: tuple[str, ...]) -> DataFrame:
    """Legs of eligible itineraries of the given sources with their claim flags."""
    return merged_run(spark, data_dir, sources)[1].filter("eu_eligible").select(
        "source", "source_row", "leg_no", "departure", "flight_number", "from_airport", "to_airport", "airline_code", "is_time_limit_l1", "is_time_limit_l2")


def claimable_legs_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """From every booking source to the legs that may still be claimed."""
    return claimable_legs_of(spark, data_dir, tuple(ROWS))
