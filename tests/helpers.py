"""Small hand-built tables for operator tests (all names and codes invented
for the tests, apart from real airport and zone codes)."""

import datetime as dt

AIRPORTS = [
    ("FRA", "DE", "Germany", "Europe/Berlin", True), ("CDG", "FR", "France", "Europe/Paris", True),
    ("LHR", "GB", "United Kingdom", "Europe/London", True), ("IST", "TR", "Turkey", "Europe/Istanbul", True),
    ("AYT", "TR", "Turkey", "Europe/Istanbul", True), ("BEG", "RS", "Serbia", "Europe/Belgrade", True),
    ("CMN", "MA", "Morocco", "Africa/Casablanca", True), ("JFK", "US", "United States", "America/New_York", False),
    ("DEL", "IN", "India", "Asia/Kolkata", False), ("DOH", "QA", "Qatar", "Asia/Qatar", False),
    ("KTM", "NP", "Nepal", "Asia/Kathmandu", False), ("MNL", "PH", "Philippines", None, False),
    ("XXA", "XX", "Nowhere", "Europe/Not_A_Zone", False), (" fra", "DE", "Germany", "Europe/Berlin", True),
]
AIRPORT_SCHEMA = "iata string, country_code string, country_name string, timezone string, covered boolean"

AIRLINES = [("LH", "Carrier A", "DE", 1), ("AF", "Carrier B", "FR", 1), ("BA", "Carrier C", "GB", 0),
            ("TK", "Carrier D", "TR", 0), ("QR", "Carrier E", "QA", 0), ("UA", "Carrier F", "US", 0),
            ("af ", "Carrier B", "FR", 1)]
AIRLINE_SCHEMA = "iata_code string, airline_name string, country_code string, in_union int"

LIMITS = [("Germany", 3.0, 3.0), ("France", 5.0, None), ("United Kingdom", 6.0, 6.0)]
LIMIT_SCHEMA = "country string, limit_l1 double, limit_l2 double"

LEG_SCHEMA = ("leg_id string, connection_id string, leg_no int, flight_number string, airline_code string, "
              "operating_flight_no string, from_airport string, to_airport string, last_leg_airport string, "
              "departure_date timestamp_ntz, scheduled_departure string, scheduled_arrival string, "
              "actual_departure string, actual_arrival string, status string, is_single_flight int, "
              "is_time_limit_l1 int, is_time_limit_l2 int")


def dims(spark):
    return (spark.createDataFrame(AIRPORTS, AIRPORT_SCHEMA), spark.createDataFrame(AIRLINES, AIRLINE_SCHEMA),
            spark.createDataFrame(LIMITS, LIMIT_SCHEMA))


def leg(leg_id, conn, no, frm, to, airline, op=None, day=dt.datetime(2025, 1, 15), sched_dep=None,
        sched_arr=None, act_dep=None, act_arr=None, status=None, single=1, last=None, l1=1, l2=1):
    return (leg_id, conn, no, f"{airline or 'XX'}{no}", airline, op, frm, to, last, day, sched_dep, sched_arr,
            act_dep, act_arr, status, single, l1, l2)


def legs(spark, rows):
    return spark.createDataFrame(rows, LEG_SCHEMA)
