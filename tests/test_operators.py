"""Golden cases of the operators on small hand-built itineraries and legs."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from skyledger.operators import journeys as J
from skyledger.operators.claims import claim_time_limits, missed_connections
from skyledger.operators.dimensions import airport_zones, lookup, utc_offset_hours
from skyledger.operators.itinerary import (REJECT_RULES, SPLIT_RULES, align_itineraries, apply_reject_rule,
                                           apply_split_rule, split_on_date_gap, split_open_jaw)
from skyledger.operators.validate import validate_itineraries
from skyledger.plans.chain import start_chain
from tests.helpers import dims, leg, legs

ITIN = "record_id bigint, ticket_no string, invoice_refund_id string, airline_code string, " \
       "flights array<string>, dates array<string>, airports array<string>"


def itins(spark, rows):
    return start_chain(spark.createDataFrame(rows, ITIN), "record_id")


def by_record(df):
    return sorted(df.collect(), key=lambda r: (r["record_id"], r["part_no"] if "part_no" in r else 0))


def test_align_rejects_and_cuts(spark):
    df = itins(spark, [
        (1, "t", "i", "BA", ["BA1", "BA2"], ["2024-01-01 - 10:00"], ["FRA", "CDG", "LHR"]),
        (2, "t", "i", "BA", [], ["2024-01-01 - 10:00"], ["FRA", "CDG"]),
        (3, "t", "i", "BA", ["BA 001"], ["2024-01-01 - 10:00", "2024-01-02 - 10:00"], ["FRA", "CDG", "LHR"]),
    ])
    out = {r["record_id"]: r for r in align_itineraries(df).collect()}
    assert out[1]["reason_code"] == "ROUTE_OVERFLOW"
    assert out[2]["reason_code"] == "NO_VALID_FLIGHT_NUMBERS"
    assert out[3]["reason_code"] is None
    assert out[3]["flights"] == ["BA1"] and out[3]["dates"] == ["2024-01-01 - 10:00"]
    assert out[3]["airports"] == ["FRA", "CDG"]


def test_split_on_calendar_day_gap(spark):
    df = itins(spark, [
        (1, "t", "i", "BA", ["BA1", "BA2"], ["2024-01-01 - 00:05", "2024-01-02 - 23:55"], ["A", "B", "C"]),
        (2, "t", "i", "BA", ["BA1", "BA2"], ["2024-01-01 - 23:55", "2024-01-03 - 00:05"], ["A", "B", "C"]),
        (3, "t", "i", "BA", ["BA1", "BA2"], ["2024-01-05 - 10:00", "2024-01-01 - 10:00"], ["A", "B", "C"]),
        (4, "t", "i", "BA", ["BA1", "BA2"], ["TBA", "2024-01-09 - 10:00"], ["A", "B", "C"]),
    ])
    out = split_on_date_gap(align_itineraries(df))
    rows = by_record(out)
    counts = {}
    for r in rows:
        counts[r["record_id"]] = counts.get(r["record_id"], 0) + 1
    assert counts == {1: 1, 2: 2, 3: 2, 4: 1}
    pieces = [r for r in rows if r["record_id"] == 2]
    assert pieces[0]["airports"] == ["A", "B"] and pieces[1]["airports"] == ["B", "C"]
    assert all(p["parent_id"] == "2" for p in pieces) and len({p["id"] for p in pieces}) == 2
    whole = [r for r in rows if r["record_id"] == 1][0]
    assert whole["id"] == "1" and whole["parent_id"] is None


def test_open_jaw(spark):
    df = spark.createDataFrame([(1, ["QR1", "QR000", "QR2"], ["d1", "d2", "d3"], ["DEL", "LHR", "CDG", "DEL"]),
                                (2, ["000", None], [None, None], ["A", "B", "C"]),
                                (3, [None, "1", "2"], ["x", "y", "z"], ["A", "B", "C", "D"])],
                               "booking_id int, flights array<string>, dates array<string>, airports array<string>")
    rows = sorted(split_open_jaw(df).collect(), key=lambda r: (r["booking_id"], r["part"]))
    assert [(r["part"], r["flights"], r["airports"]) for r in rows if r["booking_id"] == 1] == [
        ("inbound", ["QR2"], ["CDG", "DEL"]), ("outbound", ["QR1"], ["DEL", "LHR"])]
    assert [r["open_jaw_reason"] for r in rows if r["booking_id"] == 2] == ["NO_VALID_FLIGHT_NUMBERS"]
    three = [r for r in rows if r["booking_id"] == 3][0]
    assert three["part"] == "whole" and three["flights"] == ["1", "2"] and three["airports"] == ["B", "C", "D"]


def test_route_split_k_and_reject(spark):
    df = itins(spark, [(1, "t", "i", "BA", ["AB1", "AB2", "AB3", "AB4", "AB5", "AB6"], list("abcdef"),
                        ["MAA", "BLR", "AMS", "MSP", "AMS", "BOM", "MAA"])])
    rows = sorted(apply_split_rule(df, SPLIT_RULES["k"]).collect(), key=lambda r: r["flights"][0])
    assert rows[0]["airports"] == ["MAA", "BLR", "AMS", "MSP"] and rows[1]["airports"] == ["MSP", "AMS", "BOM", "MAA"]
    assert rows[0]["flights"] + rows[1]["flights"] == ["AB1", "AB2", "AB3", "AB4", "AB5", "AB6"]
    rej = apply_reject_rule(df, REJECT_RULES["x11"]).first()
    assert rej["reason_code"] == "Airport6 IS NOT NULL" and rej["stage"] == "route"
    kept = apply_reject_rule(itins(spark, [(2, "t", "i", "BA", ["AB1"], ["a"], [None, None])]), REJECT_RULES["x9"])
    assert kept.first()["reason_code"] is None


def test_validation_codes(spark):
    d = "2024-01-01 - 10:00"
    df = itins(spark, [
        (1, "t1", "i", "BA", ["1234"], [d], ["FRA", "XX"]),
        (2, "t2", "i", "BA", ["ABC123456"], [d], ["FRA", "CDG"]),
        (3, "t3", "i", "BA", ["QR0"], [d], ["FRA", "CDG"]),
        (4, "t4", "i", "BA", ["A-12"], [d], ["FRA", "CDG"]),
        (5, "t5", "i", "BA", ["BA1", "ba1"], [d, d], ["FRA", "CDG", "LHR"]),
        (6, "t6", "i", "BA", ["6E78"], ["2014-05-05 - 10:00"], ["FRA", "CDG"]),
        (7, "t7", "i", "BA", ["6E78"], ["2030-12-31 - 10:00"], ["FRA", "CDG"]),
        (8, "t8", "i", "BA", ["6E78"], ["soon"], ["FRA", "CDG"]),
        (9, "t9", "i", "T-K", ["6E78"], [d], ["FRA", "CDG"]),
        (10, "t9", "i", "BA", ["6E0078"], [d], ["FRA", "CDG"]),
        (11, "t9", "i", "BA", ["6E0078"], [d], ["FRA ", "CDG"]),
    ])
    out = {r["record_id"]: r for r in validate_itineraries(df, "airline_code", ["ticket_no", "invoice_refund_id"],
                                                           ["record_id", "part_no", "id"]).collect()}
    assert out[1]["reason_code"] == "FN_PURELY_NUMERIC"
    assert out[2]["reason_code"] == "FN_TOO_LONG"
    assert out[3]["reason_code"] == "FN_ALL_ALPHA_AFTER_STRIP"
    assert out[4]["reason_code"] == "FN_BAD_FORMAT"
    assert out[5]["reason_code"] == "FN_CONSECUTIVE_DUPLICATE"
    assert out[6]["reason_code"] == "FD_OUT_OF_RANGE"
    assert out[7]["reason_code"] is None
    assert out[8]["reason_code"] == "FD_BAD_FORMAT"
    assert out[9]["reason_code"] == "AC_BAD_FORMAT"
    assert out[10]["reason_code"] is None and out[10]["flights"] == ["6E78"]
    assert out[11]["reason_code"] == "DUPLICATE_SEGMENT" and out[11]["flights"] == ["6E0078"]
    assert "slot 1" in out[1]["reason_detail"]


def test_utc_offsets(spark):
    airports, _, _ = dims(spark)
    zones = airport_zones(airports)
    df = spark.createDataFrame([("FRA", dt.datetime(2024, 1, 10)), ("FRA", dt.datetime(2024, 7, 10)),
                                ("DEL", dt.datetime(2024, 7, 10)), ("KTM", dt.datetime(2024, 7, 10)),
                                ("MNL", dt.datetime(2024, 7, 10)), ("XXA", dt.datetime(2024, 7, 10)),
                                ("ZZZ", dt.datetime(2024, 7, 10))], "code string, day timestamp_ntz")
    out = lookup(df, zones, F.col("code"), "z_").select("code", "day", utc_offset_hours("z_zone", "day").alias("o"))
    got = {(r["code"], r["day"].month): r["o"] for r in out.collect()}
    assert got[("FRA", 1)] == Decimal("1.0") and got[("FRA", 7)] == Decimal("2.0")
    assert got[("DEL", 7)] == Decimal("5.5") and got[("KTM", 7)] == Decimal("5.8")
    assert got[("MNL", 7)] is None and got[("XXA", 7)] is None and got[("ZZZ", 7)] is None


def _verdicts(df):
    return {r["leg_id"]: r["eu_eligible"] for r in df.collect()}


def test_eligibility_cascade(spark):
    airports, airlines, _ = dims(spark)
    rows = [leg("a", "A", 1, "IST", "AYT", "TK"), leg("b", "B", 1, "IST", "DOH", "QR"),
            leg("c", "C", 1, "JFK", "DEL", "BA"), leg("d", "D", 1, "FRA", "JFK", "UA"),
            leg("e", "E", 1, "JFK", "FRA", "LH"), leg("f", None, 1, "FRA", "JFK", "UA")]
    got = _verdicts(J.journey_eligibility(legs(spark, rows), airports))
    assert got == {"a": False, "b": True, "c": True, "d": True, "e": False, "f": True}
    regime = {r["leg_id"]: r["eligible"] for r in J.eligibility_by_regime(legs(spark, rows), airports, airlines).collect()}
    assert regime["c"] is False and regime["e"] is True


def test_representative_carrier(spark):
    airports, airlines, _ = dims(spark)
    rows = [leg("a", "J", 1, "IST", "DOH", "QR"), leg("b", "J", 2, "DOH", "DEL", "AF")]
    out = J.eligibility_by_representative(legs(spark, rows), airports, airlines).collect()
    assert {r["selected_airline_code"] for r in out} == {"AF"}
    assert {r["eu_eligible"] for r in out} == {False}
    assert set(_verdicts(J.journey_eligibility(legs(spark, rows), airports)).values()) == {True}


def test_claim_time_limits(spark):
    airports, _, limits = dims(spark)
    schema = ("leg_id string, connection_id string, leg_no int, departure timestamp_ntz, from_airport string, "
              "to_airport string, airline_code string, eu_eligible boolean, is_time_limit_l1 boolean, "
              "is_time_limit_l2 boolean")
    rows = [("a", "A", 1, dt.datetime(2024, 8, 19, 12), "DEL", "JFK", "TK", True, False, False),
            ("b", "B", 1, dt.datetime(2024, 8, 19, 0), "DEL", "JFK", "TK", True, False, False),
            ("c", "C", 1, dt.datetime(2026, 8, 19, 12), "DEL", "JFK", "UA", True, False, False),
            ("d", "D", 1, dt.datetime(2026, 8, 19, 0), "DEL", "JFK", "UA", True, False, False),
            ("e", "E", 1, dt.datetime(2020, 1, 1), "FRA", "JFK", "UA", True, False, False),
            ("f", "F", 1, dt.datetime(2020, 1, 1), "FRA", "JFK", "UA", False, None, True)]
    out = {r["leg_id"]: (r["is_time_limit_l1"], r["is_time_limit_l2"])
           for r in claim_time_limits(spark.createDataFrame(rows, schema), airports, limits).collect()}
    assert out["a"] == (True, True) and out["b"] == (False, False)
    assert out["c"] == (True, True) and out["d"] == (False, False)
    assert out["e"] == (False, False) and out["f"] == (None, True)


def test_missed_connections(spark):
    def journey(conn, gap_min, status=None):
        arr = dt.datetime(2024, 1, 1, 10, 0)
        nxt = arr + dt.timedelta(minutes=gap_min)
        f = "%Y-%m-%d %H:%M:%S"
        return [leg(f"{conn}1", conn, 1, "FRA", "CDG", "LH", act_arr=arr.strftime(f), status=status, single=0),
                leg(f"{conn}2", conn, 2, "CDG", "JFK", "LH", sched_dep=nxt.strftime(f), single=0)]
    rows = journey("ja", 45) + journey("jb", 46) + journey("jc", -10) + journey("jd", 45, status="Cancelled")
    out = {r["leg_id"]: (r["delay_miss_connection"], r["is_miss_connection"])
           for r in missed_connections(legs(spark, rows)).collect()}
    assert out["ja1"] == (2700, True) and out["jb1"] == (2760, False) and out["jc1"] == (-600, True)
    assert out["jd1"] == (None, None) and out["ja2"] == (None, None)
