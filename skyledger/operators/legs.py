"""Leg construction: itinerary lists to one row per flyable leg.

Journey facts of the standard leg table (bookends and the eligibility
verdict) are computed on the itinerary row from its own legs list, before the
explode, so building legs needs no shuffle: dimension lookups are broadcast
joins on the streamed side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.arrays import at
from skyledger.functions.dates import BOOKING_DATE_FORMATS, parse_first
from skyledger.functions.flights import EMPTY_FLIGHT_TOKENS, SPECIAL_CARRIERS, airline_from_flight
from skyledger.functions.text import is_blank, norm_code, strip_ws
from skyledger.operators.claims import DEFAULT_AS_OF, itinerary_time_limits
from skyledger.operators.dimensions import SmallDimension, airport_flags, airport_zones, lookup, utc_offset_hours
from skyledger.operators.journeys import cascade

LEG = ("struct<leg_no:int,flight_number:string,departure:timestamp_ntz,from_airport:string,"
       "to_airport:string,airline_code:string>")


def legs_list(flights="flights", dates="dates", airports="airports", airline: Column | None = None,
              max_legs: int | None = None, formats=BOOKING_DATE_FORMATS, trim_dates: bool = True) -> Column:
    """The flyable legs of an itinerary row as a list of structs.

    Slot i (up to max_legs, if given) flies airport i to i + 1 and is kept when both
    airports are filled, its date parses and its flight (trimmed, upper case)
    is not empty, NAN, NONE or N/A. ``leg_no`` is the slot number. The airline
    is the trimmed upper ``airline`` when filled, else the flight's leading
    2-3 letters.
    """
    n = F.greatest(F.size(flights), F.size(dates), F.lit(1))
    n = n if max_legs is None else F.least(n, F.lit(max_legs))

    def leg(i):
        flight = norm_code(at(flights, i))
        own = F.lit(None).cast("string") if airline is None else airline
        code = F.when(~is_blank(own), norm_code(own)).otherwise(airline_from_flight(flight, "alpha"))
        return F.struct(
            i.cast("int").alias("leg_no"),
            flight.alias("flight_number"),
            parse_first(at(dates, i), formats, trim_dates).alias("departure"),
            norm_code(at(airports, i)).alias("from_airport"),
            norm_code(at(airports, i + 1)).alias("to_airport"),
            code.alias("airline_code"),
        )

    def flyable(x):
        return (~is_blank(x["from_airport"]) & ~is_blank(x["to_airport"]) & x["departure"].isNotNull()
                & x["flight_number"].isNotNull() & ~x["flight_number"].isin(*EMPTY_FLIGHT_TOKENS))

    return F.filter(F.transform(F.sequence(F.lit(1), n), leg), flyable)


def blank_to_empty(c: str) -> Column:
    """Trimmed text with NULL as empty text."""
    return F.coalesce(strip_ws(c), F.lit(""))


def explode_legs(df: DataFrame, legs: Column, keep: list[str]) -> DataFrame:
    """One row per element of ``legs`` with the ``keep`` columns."""
    return (df.select(*keep, F.explode_outer(legs).alias("_leg")).filter(F.col("_leg").isNotNull())
              .select(*keep, "_leg.*"))


def standard_legs(itins: DataFrame, airports: DataFrame, airline_col: str = "airline_code",
                  max_legs: int | None = None, formats=BOOKING_DATE_FORMATS, carry: tuple[str, ...] = (),
                  claim_limits: DataFrame | None = None, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The standard leg table of clean itineraries (rows without a flyable
    leg produce none), with the columns ``carry`` of each itinerary.

    Per leg: identity (``connection_id`` shared by the itinerary's legs,
    ``leg_id``), flight, departure, airports, airline, UTC offsets of both
    ends at local noon of the departure day, the journey's first origin, last
    destination and single-flight flag, and the journey's eligibility verdict.
    With ``claim_limits`` (which needs ``max_legs``), the legs of eligible journeys
    have their claim flags as of ``as_of``. Placeholder columns take their neutral
    values.
    """
    rows = itins.withColumn("_legs", legs_list(airline=F.col(airline_col), max_legs=max_legs, formats=formats))
    first, last = F.get("_legs", 0), F.try_element_at("_legs", F.lit(-1))
    rows = rows.select(
        "*",
        first["from_airport"].alias("first_origin"),
        last["to_airport"].alias("last_leg_airport"),
        (F.size("_legs") == 1).alias("is_single_flight"),
        first["airline_code"].alias("_first_airline"),
        F.exists("_legs", lambda x: F.coalesce(x["airline_code"].isin(*SPECIAL_CARRIERS), F.lit(False))).alias("_special"),
    )
    flags = SmallDimension(airport_flags(airports).drop("is_gb"))
    fill = {"is_eu": False, "is_tr": False}
    rows = lookup(rows, flags, F.col("first_origin"), "fo_", fill)
    rows = lookup(rows, flags, F.col("last_leg_airport"), "ld_", fill)
    rows = rows.withColumn("eu_eligible", cascade(F.col("fo_is_tr"), F.col("ld_is_tr"), F.col("fo_is_eu"),
                                                  F.col("ld_is_eu"), F.col("_first_airline"), F.col("_special")))
    flags = ("is_time_limit_l1", "is_time_limit_l2")
    if claim_limits is None:
        rows = rows.withColumns({c: F.lit(False) for c in flags})
    else:
        rows = itinerary_time_limits(rows, "_legs", max_legs, airports, claim_limits, as_of)
        rows = rows.withColumns({c: F.coalesce(F.col("eu_eligible") & F.col(c), F.lit(False)) for c in flags})
    keep = [*flags, *carry, "record_id", "id", "ticket_no", "gds_pnr", "pax_name", "source_file", "first_origin",
            "last_leg_airport", "is_single_flight", "eu_eligible"]
    keep = [c for c in keep if c in rows.columns]
    legs = explode_legs(rows, F.col("_legs"), keep)
    zones = SmallDimension(airport_zones(airports))
    legs = lookup(legs, zones, F.col("from_airport"), "dep_")
    legs = lookup(legs, zones, F.col("to_airport"), "arr_")
    return legs.select(
        *carry, *[c for c in ("record_id",) if c in legs.columns],
        "leg_no", "departure",
        F.md5(F.concat_ws("|", F.col("id"), F.col("leg_no").cast("string"))).alias("leg_id"),
        F.md5(F.concat_ws("|", F.lit("journey"), F.col("id"))).alias("connection_id"),
        F.col("id").alias("itinerary_id"),
        "flight_number", "airline_code", "from_airport", "to_airport", "first_origin", "last_leg_airport",
        utc_offset_hours("dep_zone", "departure").alias("gmt_departure"),
        utc_offset_hours("arr_zone", "departure").alias("gmt_arrival"),
        "eu_eligible", "is_single_flight",
        blank_to_empty("ticket_no").alias("eticket_no") if "ticket_no" in legs.columns else F.lit("").alias("eticket_no"),
        blank_to_empty("gds_pnr").alias("booking_ref") if "gds_pnr" in legs.columns else F.lit("").alias("booking_ref"),
        F.lit(0).alias("eligible_duration"),
        F.lit(False).alias("flight_found"),
        "is_time_limit_l1", "is_time_limit_l2",
        *[F.col(c) for c in ("pax_name", "source_file") if c in legs.columns],
    )
