"""Status payload parsing, flags and the raw export-file reader."""

import csv
import io
import json

from skyledger.operators.status import delay_fields, flatten_boards, irregular_flags, parse_status


def payload(dep_title="Actual", dep_late=0, arr_late=0, code="L", canceled=False, diverted=False, envelope=False):
    body = {"departureAirport": {"fs": "FRA"}, "arrivalAirport": {"fs": "JFK"},
            "flightNote": {"canceled": canceled},
            "schedule": {"scheduledDeparture": "2025-06-01T10:00:00.000",
                         "estimatedActualDeparture": f"2025-06-01T10:{dep_late:02d}:00.000",
                         "estimatedActualDepartureTitle": dep_title,
                         "scheduledArrival": "2025-06-01T12:00:00.000",
                         "estimatedActualArrival": f"2025-06-01T12:{arr_late:02d}:00.000",
                         "estimatedActualArrivalTitle": "Actual"},
            "status": {"statusCode": code, "diverted": diverted}}
    return json.dumps({"data": body} if envelope else body)


def test_payload_usability(spark):
    # Made-up payloads, some deliberately broken or cut off.
    rows = [(1, None), (2, "   "), (3, "{bad"), (4, "null"), (5, "{}"), (6, payload(envelope=True)),
            (7, payload()), (8, '{"data": {}}'), (9, "[1, 2]"), (10, payload()[:40])]
    df = parse_status(spark.createDataFrame(rows, "fetch_id int, raw_json string"))
    got = {r["fetch_id"]: (r["usable"], r["enveloped"]) for r in df.collect()}
    assert got[6] == (True, True) and got[7] == (True, False)
    for k in (1, 2, 3, 4, 5, 8, 9, 10):
        assert got[k] == (False, None), k


def test_irregular_flags(spark):
    rows = [(1, payload(dep_late=10)), (2, payload(dep_late=11)), (3, payload(code="C")),
            (4, payload(dep_title="Estimated", dep_late=30)), (5, payload(canceled=True)),
            (6, payload(diverted=True)), (7, payload(code="D"))]
    df = parse_status(spark.createDataFrame(rows, "fetch_id int, raw_json string"))
    flags = irregular_flags()
    out = {r["fetch_id"]: r for r in df.select("fetch_id", *[v.alias(k) for k, v in flags.items()],
                                               *[v.alias(k) for k, v in delay_fields().items()]).collect()}
    assert not (out[1]["is_delayed"] or out[1]["is_canceled"] or out[1]["is_diverted"])
    assert out[2]["is_delayed"] and out[3]["is_canceled"] and out[4]["is_delayed"]
    assert out[4]["computed_departure"] == 30.0
    assert out[5]["is_canceled"] and out[6]["is_diverted"] and out[7]["is_diverted"]


def test_flatten_boards_drops_codeshares_and_blanks(spark):
    flights = [{"carrier": {"fs": "LH", "flightNumber": 5}, "isCodeshare": False, "airport": {"fs": "JFK"}},
               {"carrier": {"fs": "LH", "flightNumber": "6"}, "isCodeshare": True, "airport": {"fs": "JFK"}},
               {"carrier": {"fs": "", "flightNumber": "7"}, "airport": {"fs": "JFK"}},
               {"carrier": {"fs": "AF"}, "airport": {"fs": "JFK"}},
               {"carrier": {"fs": "LH", "flightNumber": 5}, "airport": {"fs": "JFK"}}]
    import datetime as dt
    boards = spark.createDataFrame(
        [(1, "FRA", dt.date(2025, 6, 1), 0, "dep", json.dumps({"data": {"flights": flights}})),
         (2, "FRA", dt.date(2025, 6, 1), 6, "dep", "<html>blocked</html>"),
         (3, "FRA", dt.date(2025, 6, 1), 12, "dep", None)],
        "board_id int, airport string, board_date date, hour int, direction string, payload string")
    out = flatten_boards(boards).collect()
    assert [(r["airline_code"], r["flight_number"]) for r in out] == [("LH", "5"), ("LH", "5")]


def _lines(spark, files):
    rows, line_id = [], 0
    for name, data in files.items():
        for i, line in enumerate(data.split(b"\n"), start=1):
            rows.append((line_id, name, i, bytearray(line)))
            line_id += 1
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, raw binary")


HEADER = ("COMPANY,AIRLINE_PNR,GDS_PNR,TICKET_NO,INVOICE_REFUNDID,GROUP_NAME,PAX_NAME,AIRLINE_CODE,"
          "AIRLINE_NAME,STATUS,FLIGHTNUMBER,SECTOR,DEPARTUREDATE,ARRIVALDATE")
