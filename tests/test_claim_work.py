"""Work lists and audits over the claims of all sources, on rows made up for the
tests and on whole small tables."""

import datetime as dt
import json

from pyspark.sql import functions as F

from skyledger.plans import claim_work
from skyledger.plans.sources import ROWS, merged_run
from skyledger.sources.tables import read_table

LEGS = ("itinerary_id string, source string, source_row string, passenger string, leg_no int, flight_number string, departure timestamp_ntz, "
        "from_airport string, to_airport string, airline_code string, eu_eligible boolean, is_time_limit_l1 boolean, is_time_limit_l2 boolean")


def trip(name, *flights, source="packed", passenger="DOE/JO MR", open_=(True, False), eligible=True, day=3):
    """Legs of one itinerary from FRA over other airports."""
    ports = ["FRA", "IST", "JFK", "DEL"]
    return [(name, source, name, passenger, i + 1, flight, dt.datetime(2025, 7, day, 8 + 3 * i), ports[i], ports[i + 1], flight[:2], eligible, *open_) for i, flight in enumerate(flights)]


def lookup(number, leaves="08:00", left=None, lands="10:00", landed=None, code="L", fetched=1):
    at = lambda time: f"2025-07-03T{time}:00.000"
    schedule = {"scheduledDeparture": at(leaves), "estimatedActualDeparture": at(left or leaves), "estimatedActualDepartureTitle": "Actual",
                "scheduledArrival": at(lands), "estimatedActualArrival": at(landed or lands), "estimatedActualArrivalTitle": "Actual"}
    return (fetched, "LH", number, dt.date(2025, 7, 3), json.dumps({"schedule": schedule, "status": {"statusCode": code}}), dt.datetime(2025, 7, 4, fetched))


def test_disrupted_claims(spark):
    legs = [
        *trip("cancelled", "LH1", "LH2"), *trip("missed", "LH10", "LH11"), *trip("in time", "LH10", "LH12"), *trip("late at last", "LH10", "LH13"),
        *trip("closed", "LH2", open_=(False, False)), *trip("not eligible", "LH2", eligible=False), *trip("no status", "LH99"), *trip("other day", "LH2", day=4), *trip("corrected", "LH020"),
    ]
    statuses = [
        lookup("1"), lookup("2", code="C"), lookup("10"), lookup("11", leaves="10:45", lands="12:00"), lookup("12", leaves="10:46", lands="12:00"),
        lookup("13", leaves="10:30", left="10:50", lands="12:00", landed="12:20"), lookup("20", code="C"), lookup("20", fetched=2),
    ]
    table = spark.createDataFrame(statuses, "fetch_id long, airline_code string, flight_number string, flight_date date, raw_json string, fetched_at timestamp_ntz")
    found = {r.source_row: r for r in claim_work.disrupted_claims(spark.createDataFrame(legs, LEGS), table).collect()}
    flags = {name: (r.is_canceled, r.is_diverted, r.is_delayed, r.is_missed) for name, r in found.items()}
    assert flags == {"cancelled": (True, False, False, False), "missed": (False, False, False, True), "late at last": (False, False, True, False)}
    r = found["missed"]
    assert (r.first_origin, r.last_destination, r.first_departure, r.open_l1, r.open_l2) == ("FRA", "JFK", dt.datetime(2025, 7, 3, 8), True, False)


def test_repeated_flights(spark):
    legs = [
        *trip("1", "LH1", "LH1"), *trip("2", "LH1", source="slot", passenger="Doe/Jo Mr"), *trip("3", "LH1", source="slot"), *trip("4", "LH1", day=5), *trip("5", "LH2"),
        *trip("6", "LH2", open_=(False, False)), *trip("7", "LH3", passenger=None), *trip("8", "LH3", passenger=None), *trip("9", "LH2", passenger="DOE/JO MRS"),
    ]
    found = claim_work.repeated_flights(spark.createDataFrame(legs, LEGS)).collect()
    assert [tuple(r) for r in found] == [("DOE/JO MR", "LH1", dt.date(2025, 7, 3), 3, ["packed", "slot"])]


def test_reference_gaps(spark):
    legs = spark.createDataFrame([*trip("1", "LH1", "TK2", "XX3"), *trip("2", "LH1")], LEGS).withColumn("airline_code", F.when(F.col("flight_number") != "TK2", F.lower("airline_code")))
    airports = spark.createDataFrame([
        (" fra", "DE", "Germany", "Europe/Berlin", True), ("FRA", None, None, None, None), ("IST", "TR", "Turkey", "Europe/Istanbul", True), ("IST", "TR", "Turkey", "Europe/Istanbul", True),
        ("JFK", "US", "United States", "No/Zone", False)], "iata string, country_code string, country_name string, timezone string, covered boolean")
    airlines = spark.createDataFrame([("lh ", 1), ("LH", None), ("XX", None), ("XX", None)], "iata_code string, in_union int")
    limits = spark.createDataFrame([("Germany", 3.0, None), ("Germany", 3.0, None)], "country string, limit_l1 double, limit_l2 double")
    found = sorted(tuple(r) for r in claim_work.reference_gaps(legs, airports, airlines, limits).collect())
    assert found == [("airline", "", "unknown", 1), ("airline", "XX", "no flag", 1), ("airport", "DEL", "unknown", 1), ("airport", "IST", "no limit", 3), ("airport", "JFK", "no zone", 2)]


def test_source_funnel(spark, sf_tiny):
    found = {r.source: r for r in claim_work.source_funnel(spark, sf_tiny).collect()}
    kept, legs = merged_run(spark, sf_tiny)
    rows, legs = kept.collect(), legs.collect()
    assert set(found) == set(ROWS)
    assert found["packed"].source_rows == read_table(spark, sf_tiny, "booking_exports").count()
    for source, r in found.items():
        own = [x for x in rows if x.source == source]
        good, bad = ({x.source_row for x in own if (x.reason_code is None) == clean} for clean in (True, False))
        assert (r.clean_rows, r.partly_rows, r.lost_rows) == (len(good - bad), len(good & bad), len(bad - good))
        assert r.rejected_split + r.rejected_validate + r.rejected_route == sum(x.reason_code is not None for x in own)
        trips = {x.itinerary_id: x for x in legs if x.source == source}
        assert (r.itineraries, r.without_legs) == (sum(x.reason_code is None for x in own), sum(x.reason_code is None for x in own) - len(trips))
        eligible = [x for x in trips.values() if x.eu_eligible]
        assert (r.eligible, r.claimable) == (len(eligible), sum(x.is_time_limit_l1 or x.is_time_limit_l2 for x in eligible))
