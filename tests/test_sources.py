"""Booking sources and their cleaning profiles against a plain-Python version of
the chain, and the tables that reruns replace."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from skyledger.plans import bookings, packed, slots, sources, status_feed
from skyledger.sources.lasting import LastingTable
from skyledger.sources.tables import read_table
from tests.test_bruteforce import WS, blank, first_fault, norm_alnum, present, split_row

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


def alike(a, i, j):
    return len(a) >= j and a[i - 1] is not None and a[i - 1] == a[j - 1]


#: Flights of a row, test on its airports, flights of the first piece.
CUTS = {
    "a": (2, lambda a: alike(a, 1, 3), 1), "b": (3, lambda a: alike(a, 1, 3), 1), "c": (3, lambda a: alike(a, 2, 4), 2),
    "d": (4, lambda a: alike(a, 2, 4), 2), "f": (4, lambda a: alike(a, 3, 5), 3), "g": (4, lambda a: True, 2), "l": (6, lambda a: True, 3),
}
REFUSALS = {
    "x1": (lambda a: alike(a, 1, 5) and present(a, 4), "AP1=AP5 AND AP5 IS NOT NULL"), "x2": (lambda a: alike(a, 1, 4) and not present(a, 4), "AP1=AP4 AND AP5 IS NULL"),
    "x3": (lambda a: present(a, 4), "AP5 IS NOT NULL"), "x4": (lambda a: alike(a, 1, 4), "AP1=AP4 AND AP4 IS NOT NULL"),
    "x5": (lambda a: present(a, 5) and not present(a, 6), "AP6 NOT NULL AND AP7 NULL"),
}


def plain_chain(rows, route):
    """Clean rows of (key, airline, identity, flights, dates, airports)."""
    live, done, seen = [], [], set()
    for key, airline, identity, flights, dates, airports in sorted(rows, key=lambda r: r[0]):
        reason, pieces = split_row(*([x for x in values if x is not None] for values in (flights, dates, airports)))
        for f, d, a in pieces:
            if reason:
                done.append((key, f, d, a, "split", reason))
                continue
            f = [re.sub(r"^(\d+)(?:\.0+)?[eE]\+?(\d+)$", r"\1E\2", x) for x in f]
            fault = first_fault(f, d, a, airline)
            same = tuple(None if x is None else x.strip(WS) for x in identity), *(tuple(x.strip(WS) for x in values) for values in (f, d, a))
            if not fault and same in seen:
                fault = "DUPLICATE_SEGMENT"
            if fault:
                done.append((key, f, d, a, "validate", fault))
            else:
                seen.add(same)
                live.append((key, [norm_alnum(x) for x in f], d, a))
    for rule in route:
        rest = []
        for key, f, d, a in live:
            if rule in REFUSALS and REFUSALS[rule][0](a):
                done.append((key, f, d, a, "route", REFUSALS[rule][1]))
            elif rule in CUTS and len(f) == CUTS[rule][0] and len(a) == len(f) + 1 and CUTS[rule][1](a):
                k = CUTS[rule][2]
                rest += [(key, f[:k], d[:k], a[: k + 1]), (key, f[k:], d[k:], a[k:])]
            else:
                rest.append((key, f, d, a))
        live = rest
    return sorted((key, tuple(f), tuple(d), tuple(a), stage or "", reason or "") for key, f, d, a, stage, reason in done + [(*r, None, None) for r in live])


def cleaned(df, *key):
    return sorted((tuple(r[k] for k in key), tuple(r.flights), tuple(r.dates), tuple(r.airports), r.stage or "", r.reason_code or "") for r in df.collect())


def read_date(text, formats, written, trim=True):
    """The first of ``formats`` (pattern, strptime format) that reads the text."""
    for shape, fmt in formats:
        if text is not None and re.fullmatch(shape, text.strip(WS) if trim else text):
            try:
                return dt.datetime.strptime(text.strip(WS) if trim else text, fmt).strftime(written)
            except ValueError:
                pass
    return None


MINUTE = "%Y-%m-%d %H:%M"
WITH_TIME = (r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}", "%m/%d/%Y %H:%M")
MONTH_FIRST = (r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y")
DAY_FIRST = [(r"\d{1,2}/\d{1,2}/\d{4}", "%d/%m/%Y"), (r"\d{4}-\d{1,2}-\d{1,2}", "%Y-%m-%d"), (r"\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}", "%Y-%m-%d %H:%M"),
             (r"\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}", "%Y-%m-%d %H:%M:%S")]


def if_bare(carrier, number):
    number, carrier = number.strip(WS).upper(), (carrier or "").strip(WS).upper()
    if re.fullmatch(r"\d+", number):
        if not carrier:
            return number
        number = carrier + number
    return re.sub(r"^([A-Z]+)0+(\d)", r"\1\2", re.sub(r"[ \-]", "", number))


@SCALES
@pytest.mark.parametrize("job,formats,flight,identity,route", [
    (slots.clean_return_bookings, [WITH_TIME], None, ("pnr_no", "pax_name"), ("x1", "a", "b", "x2")),
    (slots.clean_short_bookings, [WITH_TIME, MONTH_FIRST], None, ("pnr_no", "pax_name"), ("d", "x3", "b", "c", "x4", "a")),
    (slots.clean_long_bookings, [WITH_TIME, MONTH_FIRST, (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d")], if_bare,
     ("pax_name", "pnr_no", "supplier_code", "document_ref"), ("l", "x5", "d", "c", "b", "a")),
], ids=["return", "short", "long"])
def test_slot_profiles(spark, data_root, scale, job, formats, flight, identity, route):
    flight = flight or (lambda carrier, number: (carrier or "") + number.lstrip("0"))
    rows = [((r.booking_id,), r.supplier_code, [r[c] for c in identity],
             [None if blank(r[f"flight_number{i}"]) else flight(r.supplier_code, r[f"flight_number{i}"]) for i in range(1, 9)],
             [read_date(r[f"departure_date{i}"], formats, MINUTE, trim=False) for i in range(1, 9)], [r[f"airport{i}"] for i in range(1, 10)])
            for r in read_table(spark, os.path.join(data_root, scale), "slot_bookings").collect()]
    assert cleaned(job(spark, os.path.join(data_root, scale)), "booking_id") == plain_chain(rows, route)


@SCALES
def test_workbook_bookings(spark, data_root, scale):
    def flight(carrier, number):
        if blank(number):
            return None
        number = re.sub(r"^(\d+)\.\d*$", r"\1", number.strip(WS))
        return carrier + re.sub(r"^0+(?=.)", "", number)

    folder, rows = os.path.join(data_root, scale), []
    for r in bookings.merge_workbook_bookings(spark, folder).collect():
        carrier = (r.airline_code or "").strip(WS)[:2]
        airports = [x.strip(WS) for x in (r.sector or "").split("/")]
        rows.append(((r.workbook_id, r.sheet, r.row_no), carrier, (r.passenger, r.pnr, r.ticket_number), [flight(carrier, r[f"flight_no{i}"]) for i in range(1, 5)],
                     [read_date(r[f"flight_date{i}"], DAY_FIRST, "%Y-%m-%d") for i in range(1, 5)], [x for x in airports if x]))
    assert cleaned(sources.clean_workbook_bookings(spark, folder), "workbook_id", "sheet", "row_no") == plain_chain(rows, "cdfab")


@SCALES
def test_ticket_sales(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = [((r.sale_id,), r.airline_code, (r.tk_number, r.pax_name), r.flights, [str(d) for d in r.dates], r.airports) for r in bookings.load_ticket_sales(spark, folder).collect()]
    found = cleaned(sources.clean_ticket_sales(spark, folder), "sale_id")
    assert found == plain_chain(rows, "ga")
    assert not any(len(f) == 4 and len(a) == 5 for _, f, _, a, stage, _ in found if not stage)


@SCALES
def test_direct_bookings(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    table = read_table(spark, folder, "direct_bookings")
    bare = lambda text: re.sub(r"\s", "", text or "") or None
    rows = [((r.direct_id,), r.airline, (r.pax_name, r.eticket_no), [bare(r.flight_number1), bare(r.flight_number2)],
             [read_date(d, DAY_FIRST, MINUTE) for d in (r.departure_date1, r.departure_date2)], [r.airport1, r.airport2, r.airport3]) for r in table.collect()]
    assert cleaned(sources.clean_direct_bookings(spark, folder), "direct_id") == plain_chain(rows, "a")
    unread = {(r.direct_id, i, r[f"departure_date{i}"]) for r in table.collect() for i in (1, 2) if not blank(r[f"departure_date{i}"]) and read_date(r[f"departure_date{i}"], DAY_FIRST, MINUTE) is None}
    assert {tuple(r) for r in sources.unread_direct_dates(table).collect()} == unread


def test_sources_do_not_change_each_other(spark, sf_tiny):
    whole = sorted(map(tuple, sources.claimable_legs_all_sources(spark, sf_tiny).collect()), key=str)
    assert {r[0] for r in whole} == set(sources.ROWS)
    some = sources.claimable_legs_of(spark, sf_tiny, ("slot", "direct"))
    assert sorted(map(tuple, some.collect()), key=str) == [r for r in whole if r[0] in ("slot", "direct")]
    alone = packed.claimable_legs(spark, sf_tiny).select(F.lit("packed"), F.col("record_id").cast("string"), "leg_no", "departure", "flight_number", "from_airport", "to_airport", "airline_code", "is_time_limit_l1", "is_time_limit_l2")
    assert sorted(map(tuple, alone.collect()), key=str) == [r for r in whole if r[0] == "packed"]


def test_lasting_table(spark, tmp_path):
    table = LastingTable(spark, f"file://{tmp_path}/table")
    assert table.read() is None
    rows = lambda *values: spark.createDataFrame([(v, f"d{v % 3}") for v in values], "v int, day string")
    found = lambda df: sorted(r.v for r in df.collect())
    assert found(table.replace(rows(1, 2))) == [1, 2]
    assert found(table.replace(rows(3, 4, 5))) == [3, 4, 5]
    # A run that fails while it writes leaves the table as it was.
    with pytest.raises(Exception):
        table.replace(rows(6).withColumn("v", F.raise_error(F.lit("broken off")).cast("int")))
    assert found(table.read()) == [3, 4, 5]
    # A replacement may read the table that it replaces.
    assert found(table.replace(table.read().filter("v > 3"))) == [4, 5]

    days = LastingTable(spark, f"file://{tmp_path}/days")
    assert found(days.replace_parts(rows(0, 1, 2, 3), F.col("day"), ["d0", "d1", "d2"])) == [0, 1, 2, 3]
    assert found(days.replace_parts(rows(6), F.col("day"), ["d0", "d2"])) == [1, 6]
    assert found(days.read_parts(["d0"])) == [6] and found(days.read_parts(["none"])) == []
    with pytest.raises(ValueError):
        days.replace_parts(rows(7), F.col("day"), ["d0"])


def test_status_cache_takes_batches_in_any_order(spark, sf_tiny, tmp_path):
    lookups = read_table(spark, sf_tiny, "status_cache")
    content = lambda df: sorted(map(str, df.collect()))
    whole = content(status_feed.upsert_lookups(LastingTable(spark, f"file://{tmp_path}/whole"), lookups, 8))
    for name, order in (("up", (0, 1, 2, 1)), ("down", (2, 1, 0))):
        cache = LastingTable(spark, f"file://{tmp_path}/{name}")
        for i in order:
            found = status_feed.upsert_lookups(cache, lookups.filter(F.col("fetch_id") % 3 == i), 8)
        assert content(found) == whole
    before = cache._state()["parts"]
    one = lookups.limit(1)
    assert content(status_feed.upsert_lookups(cache, one, 8)) == whole
    assert sum(cache._state()["parts"][k] != v for k, v in before.items()) == 1


def test_reruns_replace(spark, sf_tiny):
    for job in (packed.clean_packed_bookings, slots.clean_short_bookings, bookings.load_ticket_sales, status_feed.irregular_flights_from_feed, status_feed.refresh_status_cache):
        once = sorted(map(str, job(spark, sf_tiny).collect()))
        assert sorted(map(str, job(spark, sf_tiny).collect())) == once and once
