"""Golden cases of the column functions on small hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from skyledger.functions.dates import BOOKING_DATE_FORMATS, LEG_TIME_FORMATS, parse_first
from skyledger.functions.flights import airline_from_flight, normalize_flight, prefix_carrier, repair_scientific
from skyledger.functions.text import clean_cell, list_split
from skyledger.operators.itinerary import expand_short_time, sector_chain, sector_pairs


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def col_values(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r["r"] for r in df.select(fn(F.col("v")).alias("r")).collect()]


def test_repair_scientific_styles(spark):
    assert col_values(spark, lambda c: repair_scientific(c, "loose"), ["6.00E+032", "6E78", "6.00e78", "AB1"]) == \
        ["6E032", "6E78", "6E78", "AB1"]
    assert col_values(spark, lambda c: repair_scientific(c, "strict"), ["6.00E+032", "6E+78"]) == ["6E032", "6E+78"]
    assert col_values(spark, lambda c: repair_scientific(c, "chain"), ["6.00E+032", "1.2300E+5", "6.00E-007"]) == \
        ["6E32", "1.23E5", "6E-7"]


def test_normalize_flight_styles(spark):
    assert col_values(spark, lambda c: normalize_flight(c, "alpha"), ["SV0020", "G 217", "QR000", "6E0078", "6.00E+78"]) \
        == ["SV20", "G217", "QR0", "6E0078", "6E78"]
    assert col_values(spark, lambda c: normalize_flight(c, "alnum"), ["6E0078", "QR000", "AB1C23", "sv 0020"]) == \
        ["6E78", "QR0", "AB1C23", "SV20"]
    assert col_values(spark, lambda c: normalize_flight(c, "hyphen"), ["EK-0542"]) == ["EK542"]
    assert col_values(spark, lambda c: normalize_flight(c, "spaces"), ["BA 2065"]) == ["BA2065"]


def test_normalize_is_idempotent(spark):
    values = ["SV0020", "G 217", "QR000", "6E0078", "EK-0542", "6.00E+78", "a-12", " tk 0001 "]
    for style in ("alpha", "alnum", "hyphen", "spaces"):
        once = col_values(spark, lambda c: normalize_flight(c, style), values)
        twice = col_values(spark, lambda c: normalize_flight(c, style), once)
        assert once == twice, style


def test_prefix_carrier_styles(spark):
    df = spark.createDataFrame([("AC", "0042"), ("BA", "2439.0"), ("AC", "000"), (None, "42")], "c string, n string")
    rows = df.select(prefix_carrier("c", "n", "always").alias("a"), prefix_carrier("c", "n", "numeric").alias("b"),
                     prefix_carrier("c", "n", "if_bare").alias("i")).collect()
    assert [r["a"] for r in rows] == ["AC42", "BA2439.0", "AC", "42"]
    assert [r["b"] for r in rows][:2] == ["AC42", "BA2439"]
    assert [r["i"] for r in rows] == ["AC42", "2439.0", "AC0", "42"]


def test_airline_from_flight_styles(spark):
    for style, expected in [("space", ["BA", "6E78"]), ("space_or_alpha", ["BA", "6E78"]),
                            ("left2", ["BA", "6E"]), ("alpha", ["BA", ""])]:
        assert col_values(spark, lambda c: airline_from_flight(c, style), ["BA 2065", "6E78"]) == expected, style


def test_unpack_helpers(spark):
    assert one(spark, F.transform(list_split(F.col("v")), lambda t: F.regexp_replace(t, r"\s", "")),
               "AK 585 / AK 11/") == ["AK585", "AK11"]
    assert one(spark, expand_short_time(F.col("v")), "2019-01-01 - 605") == "2019-01-01 - 06:05"
    assert one(spark, expand_short_time(F.col("v")), "TBA") == "TBA"
    assert one(spark, sector_pairs(F.col("v")), "MNL-KUL/KUL-MAA/MAA-KUL/KUL-MNL") == ["MNL", "KUL", "MAA", "KUL", "MNL"]
    assert one(spark, sector_pairs(F.col("v")), "SURFACE/FRA-JFK") == ["FRA", "JFK"]
    assert one(spark, sector_chain(F.col("v")), "MNL-KUL/KUL-MAA") == ["MNL-KUL", "KUL-MAA"]
    assert one(spark, sector_pairs(F.col("v")), None) == []


def test_clean_cell(spark):
    assert col_values(spark, clean_cell, ["  a\r\nb  c ", "   ", None, "x"]) == ["a  b  c", None, None, "x"]


def test_parse_first(spark):
    vals = ["2024-1-5 3:4:5", "5/1/2024 6:05", "13/1/2024", "Jan 5 2024", "2024-01-05 - 06:05", "soon", "2025-02-30"]
    got = col_values(spark, lambda c: parse_first(c, BOOKING_DATE_FORMATS), vals)
    assert got[0] == dt.datetime(2024, 1, 5, 3, 4, 5)
    assert got[1] == dt.datetime(2024, 1, 5, 6, 5)  # day-first wins
    assert got[2] == dt.datetime(2024, 1, 13)
    assert got[3] == dt.datetime(2024, 1, 5)
    assert got[4] == dt.datetime(2024, 1, 5, 6, 5)
    assert got[5] is None and got[6] is None
    assert col_values(spark, lambda c: parse_first(c, LEG_TIME_FORMATS), ["n/a", "2024-1-5 3:4"]) == \
        [None, dt.datetime(2024, 1, 5, 3, 4)]
