"""Odd cells that must neither crash a reader nor slip through a check. All
values are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyledger.functions.dates import parse_first
from skyledger.functions.flights import prefix_carrier
from skyledger.operators.legs import legs_list
from skyledger.operators.status import unwrap_payload
from skyledger.operators.validate import airline_code_faults


def value(spark, column):
    return spark.range(1).select(column.alias("v")).first().v


def test_bare_number_without_carrier_stays(spark):
    rows = [("0012", None, "0012"), ("0012", "ba", "BA12"), ("ba 007", None, "BA7"), (" 15 ", " ", "15")]
    df = spark.createDataFrame(rows, "n string, c string, expected string")
    assert [r.x == r.expected for r in df.select("expected", prefix_carrier("c", "n", "if_bare").alias("x")).collect()] == [True] * 4


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin", "America/New_York"])
def test_wall_clock_does_not_depend_on_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert value(spark, parse_first(F.lit("2024-03-31 02:30"), ("yyyy-MM-dd HH:mm",))) == dt.datetime(2024, 3, 31, 2, 30)
        assert value(spark, parse_first(F.lit("30/02/2024"), ("dd/MM/yyyy",))) is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_text_after_a_json_object_makes_it_unusable(spark):
    texts = ['{"a":1}', '{"a":1} zz', '{"a":1}{"b":2}', "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.u for r in df.select("i", unwrap_payload("t")[0].alias("u")).orderBy("i").collect()] == [True, False, False, False, False]


def test_airline_code_with_line_feed_is_a_fault(spark):
    assert value(spark, F.size(airline_code_faults(F.lit("BA\n")))) == 1


def test_seven_legs_stay_seven_and_padded_dates_can_be_refused(spark):
    df = spark.createDataFrame([(["BA1"] * 7, ["2024-01-02 10:00"] * 6 + [" 2024-01-02 10:00 "], ["LHR", "JFK"] * 4)], "flights array<string>, dates array<string>, airports array<string>")
    formats = ("yyyy-MM-dd HH:mm",)
    assert df.select(F.size(legs_list(formats=formats)), F.size(legs_list(formats=formats, trim_dates=False))).first()[:] == (7, 6)
