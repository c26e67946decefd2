"""Work lists and audits over the claims of all booking sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.text import is_blank, norm_code
from skyledger.operators.claims import MISSED_CONNECTION_SECONDS
from skyledger.operators.dimensions import valid_zone
from skyledger.operators.status import STATUS_KEY, flight_key, irregular_flags, latest_status, status_fields
from skyledger.plans.sources import ROWS, merged_run
from skyledger.sources.lasting import output_table
from skyledger.sources.tables import read_table

OPEN = "eu_eligible and (is_time_limit_l1 or is_time_limit_l2)"
ROW = ("source", "source_row")
RAW_TABLES = {"packed": "booking_exports", "slot": "slot_bookings", "ticket": "ticket_sales", "direct": "direct_bookings"}


def disrupted_claims(legs: DataFrame, statuses: DataFrame) -> DataFrame:
    """Itineraries among ``legs`` that may still be claimed and had a cancelled,
    diverted, delayed or missed flight by the latest saved statuses.

    A flight is missed if it was to leave at most 45 minutes after the one before
    arrived, unless a flight was cancelled or diverted or the last one delayed. Legs
    without a status count as undisturbed.
    """
    fields, flags = status_fields(), irregular_flags()
    known = latest_status(statuses).select(*STATUS_KEY, fields["scheduled_departure"].alias("leaves"), fields["actual_arrival"].alias("arrived"), *(v.alias(k) for k, v in flags.items()))
    key = {f"_{name}": c for name, c in flight_key(day="departure").items()}
    joined = legs.filter(OPEN).withColumns(key).join(known.withColumnsRenamed({c: f"_{c}" for c in STATUS_KEY}), list(key), "left")
    leg = F.struct("leg_no", "from_airport", "to_airport", "departure", "leaves", "arrived", *(F.coalesce(c, F.lit(False)).alias(c) for c in flags))
    # The legs of one itinerary are few, so they meet in one row.
    rows = joined.groupBy("itinerary_id", *ROW, "passenger", "is_time_limit_l1", "is_time_limit_l2").agg(F.sort_array(F.collect_list(leg)).alias("legs"))
    some = lambda flag: F.exists("legs", lambda x: x[flag])
    last = F.element_at("legs", -1)
    late = F.zip_with(F.slice("legs", 2, F.size("legs")), F.slice("legs", 1, F.size("legs") - 1), lambda leg, before: F.timestamp_diff("SECOND", before["arrived"], leg["leaves"]) <= MISSED_CONNECTION_SECONDS)
    missed = F.exists(late, lambda x: F.coalesce(x, F.lit(False))) & ~some("is_canceled") & ~some("is_diverted") & ~last["is_delayed"]
    return rows.select(
        *ROW, "passenger", F.get("legs", F.lit(0))["from_airport"].alias("first_origin"), last["to_airport"].alias("last_destination"), F.get("legs", F.lit(0))["departure"].alias("first_departure"),
        *(some(flag).alias(flag) for flag in flags), missed.alias("is_missed"), F.col("is_time_limit_l1").alias("open_l1"), F.col("is_time_limit_l2").alias("open_l2"),
    ).filter("is_canceled or is_diverted or is_delayed or is_missed")


def disrupted_claims_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """From all bookings and the saved statuses to the claims worth filing, in a
    table that a rerun replaces."""
    legs = merged_run(spark, data_dir)[1]
    return output_table(spark, data_dir, "disrupted-claims").replace(disrupted_claims(legs, read_table(spark, data_dir, "status_cache")))


def repeated_flights(legs: DataFrame) -> DataFrame:
    """Flights of one passenger that two or more claimable booking rows cover.
    Passengers are told apart by upper-case name; those without one are left out."""
    key = (F.upper("passenger").alias("passenger"), "flight_number", F.to_date("departure").alias("departure_date"))
    rows = legs.filter(OPEN).filter("passenger is not null").select(*key, *ROW).distinct()
    found = rows.groupBy("passenger", "flight_number", "departure_date").agg(F.count(F.lit(1)).alias("bookings"), F.sort_array(F.collect_set("source")).alias("sources"))
    return found.filter("bookings > 1")


def repeated_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights that would be claimed twice, within a source or across sources."""
    return repeated_flights(merged_run(spark, data_dir)[1])


def reference_gaps(legs: DataFrame, airports: DataFrame, airlines: DataFrame, claim_limits: DataFrame) -> DataFrame:
    """Codes of ``legs`` that the reference tables don't cover, one row per code and
    gap, with the number of legs that use the code.

    An airline is ``unknown`` or has ``no flag`` for the union; an airport is
    ``unknown``, has ``no zone`` that is known, or, though covered, ``no limit``.
    """
    some = lambda condition: F.bool_or(F.coalesce(condition, F.lit(False)))
    gaps = lambda **found: F.array_compact(F.array(*(F.when(missing, F.lit(name.replace("_", " "))) for name, missing in found.items())))
    airline = F.coalesce(norm_code("airline_code"), F.lit(""))
    used = legs.select(F.explode(F.array_union(
        F.array(F.struct(F.lit("airline").alias("kind"), airline.alias("code"))),
        F.array(*(F.struct(F.lit("airport").alias("kind"), norm_code(c).alias("code")) for c in ("from_airport", "to_airport"))))).alias("use"))
    used = used.groupBy("use.kind", "use.code").agg(F.count(F.lit(1)).alias("legs"))
    lines = airlines.filter(~is_blank("iata_code")).groupBy(F.lit("airline").alias("kind"), norm_code("iata_code").alias("code")).agg(some(F.col("in_union").isNotNull()).alias("flag"))
    limited = claim_limits.select(F.col("country").alias("country_name"), F.lit(True).alias("limited")).distinct()
    ports = airports.filter(~is_blank("iata")).join(limited, "country_name", "left").withColumn("zone", valid_zone("timezone")).groupBy(F.lit("airport").alias("kind"), norm_code("iata").alias("code")).agg(
        some(F.col("timezone").isNotNull() & F.col("zone")).alias("zone"), (some(F.col("covered")) & ~some(F.col("covered") & F.col("limited"))).alias("unlimited"))
    known = lines.select("kind", "code", gaps(no_flag=~F.col("flag")).alias("gaps")).union(ports.select("kind", "code", gaps(no_zone=~F.col("zone"), no_limit=F.col("unlimited"))))
    found = used.join(known, ["kind", "code"], "left").withColumn("gap", F.explode(F.coalesce("gaps", F.array(F.lit("unknown")))))
    return found.select("kind", "code", "gap", "legs")


def missing_reference_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in the reference tables that silently cost claims."""
    return reference_gaps(merged_run(spark, data_dir)[1], *(read_table(spark, data_dir, t) for t in ("airports", "airlines", "claim_limits")))


def source_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows of every source survive each stage, one row per source. Fails
    if a source's rows don't balance."""
    kept, legs = merged_run(spark, data_dir)
    tables = {source: read_table(spark, data_dir, table) for source, table in RAW_TABLES.items()} | {"workbook": output_table(spark, data_dir, "workbook-bookings").read()}
    raw = reduce(DataFrame.union, (rows.select(F.lit(source).alias("source")) for source, rows in tables.items())).groupBy("source").agg(F.count(F.lit(1)).alias("source_rows"))
    clean = F.col("reason_code").isNull()
    rejected = {f"rejected_{stage}": F.count_if(F.col("stage") == stage) for stage in ("split", "validate", "route")}
    rows = kept.groupBy(*ROW).agg(F.count_if(clean).alias("itineraries"), *(c.alias(name) for name, c in rejected.items()))
    refused = F.col("rejected_split") + F.col("rejected_validate") + F.col("rejected_route")
    rows = rows.groupBy("source").agg(
        F.count_if(refused == 0).alias("clean_rows"), F.count_if((refused > 0) & (F.col("itineraries") > 0)).alias("partly_rows"), F.count_if(F.col("itineraries") == 0).alias("lost_rows"),
        *(F.sum(name).alias(name) for name in rejected), F.sum("itineraries").alias("itineraries"))
    trips = legs.groupBy("source", "itinerary_id").agg(F.bool_or("eu_eligible").alias("eligible"), F.bool_or(F.expr(OPEN)).alias("claimable"))
    trips = trips.groupBy("source").agg(F.count(F.lit(1)).alias("with_legs"), F.count_if("eligible").alias("eligible"), F.count_if("claimable").alias("claimable"))
    found = spark.createDataFrame([(source,) for source in ROWS], "source string")
    for part in (raw, rows, trips):
        found = found.join(part, "source", "left")
    found = found.na.fill(0)
    balanced = F.col("clean_rows") + F.col("partly_rows") + F.col("lost_rows") == F.col("source_rows")
    checked = F.when(balanced, F.col("source_rows")).otherwise(F.raise_error(F.concat(F.lit("rows do not balance: "), "source")).cast("long"))
    return found.select("source", checked.alias("source_rows"), "clean_rows", "partly_rows", "lost_rows", *rejected, "itineraries", (F.col("itineraries") - F.col("with_legs")).alias("without_legs"), "eligible", "claimable")
