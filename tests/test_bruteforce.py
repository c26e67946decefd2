"""The date split and the route rules checked against plain-Python versions
written straight from their rules, on the whole sf0.01 tables."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from skyledger.plans.packed import PackedRun

WS = " \t\n\x0b\f\r"


def norm_alpha(f):
    f = re.sub(r"^(\d+)(?:\.0+)?[eE]\+?(\d+)$", r"\1E\2", f)
    f = re.sub(r"\s", "", f).upper()
    return re.sub(r"^([A-Z]{1,3})0+(\d)", r"\1\2", f)


def day(text):
    m = re.match(r"^(\d{4})-(\d{2})-(\d{2})", text)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def split_row(flights, dates, airports):
    flights = [x for x in (norm_alpha(f) for f in flights) if x.strip(WS)]
    dates = [d for d in dates if d.strip(WS)]
    airports = [a for a in airports if a.strip(WS)]
    n = len(flights)
    if n > len(dates):
        return "ROUTE_OVERFLOW", [(flights, dates, airports)]
    if n == 0:
        return "NO_VALID_FLIGHT_NUMBERS", [(flights, dates, airports)]
    dates, airports = dates[:n], airports[:n + 1]
    days = [day(d) for d in dates]
    cuts = [i for i in range(1, n) if days[i - 1] and days[i] and abs((days[i] - days[i - 1]).days) > 1]
    bounds = list(zip([0] + cuts, cuts + [n]))
    return None, [(flights[s:e], dates[s:e], airports[s:e + 1]) for s, e in bounds]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_date_split_matches_plain_python(spark, data_root, scale):
    sf_small = os.path.join(data_root, scale)
    run = PackedRun(spark, sf_small)
    src = run.itineraries().select("record_id", "flights", "dates", "airports").collect()
    expected = {}
    for r in src:
        reason, pieces = split_row(r["flights"], r["dates"], r["airports"])
        expected[r["record_id"]] = (reason, pieces)
    got = {}
    for r in run.split().select("record_id", "part_no", "reason_code", "flights", "dates", "airports").collect():
        got.setdefault(r["record_id"], []).append(r)
    assert set(got) == set(expected)
    for rid, rows in got.items():
        rows.sort(key=lambda r: r["part_no"])
        reason, pieces = expected[rid]
        assert [r["reason_code"] for r in rows] == [reason] * len(pieces), rid
        assert [(list(r["flights"]), list(r["dates"]), list(r["airports"])) for r in rows] == \
            [(list(f), list(d), list(a)) for f, d, a in pieces], rid


SPLITS = {"k": (6, lambda a: a[2] == a[4], 3), "h": (5, lambda a: a[1] == a[3], 2),
          "i": (5, lambda a: a[2] == a[4], 3), "j": (5, lambda a: a[1] == a[4], 3),
          "d": (4, lambda a: a[1] == a[3], 2), "e": (4, lambda a: a[1] != a[3], 2)}


def present(a, i):
    return len(a) > i and a[i] is not None and a[i].strip(WS) != ""


REJECTS = {"x10": (lambda a: len(a) > 4 and a[2] == a[4] and present(a, 6), "Airport3=Airport5 AND Airport7 NOT NULL"),
           "x11": (lambda a: present(a, 5), "Airport6 IS NOT NULL")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_route_rules_match_plain_python(spark, data_root, scale):
    sf_small = os.path.join(data_root, scale)
    run = PackedRun(spark, sf_small)
    start = run.validated().filter(F.col("reason_code").isNull()).select("flights", "dates", "airports").collect()
    rows = [(list(r["flights"]), list(r["dates"]), list(r["airports"]), None) for r in start]
    for step in ("k", "x10", "h", "i", "j", "x11", "d", "e"):
        out = []
        for f, d, a, reason in rows:
            if reason is not None:
                out.append((f, d, a, reason))
            elif step in SPLITS:
                n, test, k = SPLITS[step]
                if len(f) == n and len(a) == n + 1 and test(a):
                    out.append((f[:k], d[:k], a[:k + 1], None))
                    out.append((f[k:], d[k:], a[k:], None))
                else:
                    out.append((f, d, a, None))
            else:
                pred, text = REJECTS[step]
                out.append((f, d, a, text if pred(a) else None))
        rows = out
    run.routed()
    # Rejected rows stay in the stage of the step that rejected them.
    rejects = [run.store.read(name).filter(F.col("reason_code").isNotNull()) for name in ("route-02-x10", "route-06-x11")]
    stage = [r for part in (run.store.read("route-08-e"), *rejects) for r in part.select("flights", "dates", "airports", "reason_code").collect()]
    got = sorted((tuple(r["flights"]), tuple(r["dates"]), tuple(r["airports"]), r["reason_code"] or "") for r in stage)
    want = sorted((tuple(f), tuple(d), tuple(a), reason or "") for f, d, a, reason in rows)
    assert got == want and len(got) > 0


PY_FORMATS = ["%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%d/%m/%Y %H:%M:%S", "%d/%m/%Y %H:%M", "%m/%d/%Y %H:%M:%S",
              "%m/%d/%Y %H:%M", "%Y-%m-%d", "%d/%m/%Y", "%m/%d/%Y", "%d-%m-%Y", "%m-%d-%Y", "%Y%m%d", "%d%m%Y",
              "%d.%m.%Y", "%Y.%m.%d", "%b %d %Y", "%d %b %Y", "%B %d %Y", "%d %B %Y", "%Y-%m-%d - %H:%M"]
SHAPES = [r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$", r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}$",
          r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}$", r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}$",
          r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}$", r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}$",
          r"^\d{4}-\d{1,2}-\d{1,2}$", r"^\d{1,2}/\d{1,2}/\d{4}$", r"^\d{1,2}/\d{1,2}/\d{4}$", r"^\d{1,2}-\d{1,2}-\d{4}$",
          r"^\d{1,2}-\d{1,2}-\d{4}$", r"^\d{8}$", r"^\d{8}$", r"^\d{1,2}\.\d{1,2}\.\d{4}$", r"^\d{4}\.\d{1,2}\.\d{1,2}$",
          r"^[A-Za-z]{3} \d{1,2} \d{4}$", r"^\d{1,2} [A-Za-z]{3} \d{4}$", r"^[A-Za-z]{3,9} \d{1,2} \d{4}$",
          r"^\d{1,2} [A-Za-z]{3,9} \d{4}$", r"^\d{4}-\d{2}-\d{2} - \d{2}:\d{2}$"]


def year_of(text):
    t = text.strip(WS)
    for fmt, shape in zip(PY_FORMATS, SHAPES):
        if re.match(shape, t):
            try:
                return dt.datetime.strptime(t, fmt).year
            except ValueError:
                continue
    return None


def blank(v):
    return v is None or v.strip(WS) == ""


def first_fault(flights, dates, airports, airline):
    if blank(flights[0] if flights else None) and blank(dates[0] if dates else None):
        return "MISSING_REQUIRED_SLOT"
    for i in range(max(len(flights), len(dates), 1)):
        f = flights[i] if i < len(flights) else None
        d = dates[i] if i < len(dates) else None
        if blank(f) or blank(d):
            continue
        f = f.strip(WS)
        if re.fullmatch(r"[0-9]+", f):
            return "FN_PURELY_NUMERIC"
        if len(f) > 8:
            return "FN_TOO_LONG"
        if re.fullmatch(r"[^\W\d_]+", re.sub(r"0+$", "", f)):
            return "FN_ALL_ALPHA_AFTER_STRIP"
        if not re.fullmatch(r"[A-Z0-9]{2,3}[0-9]+", f.upper()):
            return "FN_BAD_FORMAT"
    for a, b in zip(flights, flights[1:]):
        if not blank(a) and not blank(b) and a.strip(WS).lower() == b.strip(WS).lower():
            return "FN_CONSECUTIVE_DUPLICATE"
    if sum(not blank(f) for f in flights) != sum(not blank(d) for d in dates):
        return "ROUTE_OVERFLOW"
    for d in dates:
        if blank(d):
            continue
        y = year_of(d)
        if y is None:
            return "FD_BAD_FORMAT"
        if y < 2015 or y > 2030:
            return "FD_OUT_OF_RANGE"
    if not blank(airline) and not re.fullmatch(r"[A-Za-z0-9]{2,3}", airline):
        return "AC_BAD_FORMAT"
    for a in airports:
        if not blank(a) and not re.fullmatch(r"[A-Za-z]{3}", a.strip(WS)):
            return "AP_BAD_FORMAT"
    return None


def norm_alnum(f):
    f = re.sub(r"\s", "", f).upper()
    return re.sub(r"^([A-Z0-9]{2,3}?)0*(\d+)$", r"\1\2", f)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validation_matches_plain_python(spark, data_root, scale):
    sf_small = os.path.join(data_root, scale)
    run = PackedRun(spark, sf_small)
    split = run.split().filter(F.col("reason_code").isNull()).select(
        "id", "record_id", "part_no", "ticket_no", "invoice_refund_id", "airline_code", "flights", "dates",
        "airports").collect()
    expected, seen = {}, {}
    rows = []
    for r in split:
        flights = [re.sub(r"^(\d+)(?:\.0+)?[eE]\+?(\d+)$", r"\1E\2", f) for f in r["flights"]]
        reason = first_fault(flights, list(r["dates"]), list(r["airports"]), r["airline_code"])
        rows.append((r, flights, reason))
    for r, flights, reason in sorted(rows, key=lambda x: (x[0]["record_id"], x[0]["part_no"], x[0]["id"])):
        if reason is None:
            ident = (None if r["ticket_no"] is None else r["ticket_no"].strip(WS),
                     None if r["invoice_refund_id"] is None else r["invoice_refund_id"].strip(WS),
                     tuple(f.strip(WS) for f in flights), tuple(d.strip(WS) for d in r["dates"]),
                     tuple(a.strip(WS) for a in r["airports"]))
            if ident in seen:
                reason = "DUPLICATE_SEGMENT"
            seen.setdefault(ident, r["id"])
        final = [norm_alnum(f) for f in flights] if reason is None else flights
        expected[r["id"]] = (reason, final)
    got = {r["id"]: (r["reason_code"], list(r["flights"]))
           for r in run.validated().select("id", "reason_code", "flights").collect()}
    assert got == expected


def _dims(spark, folder):
    from decimal import Decimal
    from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

    from skyledger.sources.tables import read_table
    flags, zones, limits_by_code = {}, {}, {}
    limits = {}
    for r in read_table(spark, folder, "claim_limits").collect():
        o1, o2 = limits.get(r["country"], (0.0, 0.0))
        limits[r["country"]] = (max(o1, r["limit_l1"] or 0.0), max(o2, r["limit_l2"] or 0.0))
    for r in read_table(spark, folder, "airports").collect():
        if blank(r["iata"]):
            continue
        code = r["iata"].strip(WS).upper()
        cc = (r["country_code"] or "").upper()
        eu, tr = flags.get(code, (False, False))
        flags[code] = (eu or (bool(r["covered"]) and cc not in ("TR", "MA")), tr or cc == "TR")
        if r["timezone"] is not None:
            try:
                ZoneInfo(r["timezone"])
                zones[code] = min(zones.get(code, r["timezone"]), r["timezone"])
            except (ZoneInfoNotFoundError, ValueError):
                pass
        if r["country_name"] in limits:
            l1, l2 = limits[r["country_name"]]
            o1, o2 = limits_by_code.get(code, (0.0, 0.0))
            limits_by_code[code] = (max(o1, l1), max(o2, l2))

    def offset(code, day):
        if code not in zones:
            return None
        delta = ZoneInfo(zones[code]).utcoffset(dt.datetime(day.year, day.month, day.day, 12))
        return (Decimal(int(delta.total_seconds() // 60)) / Decimal(60)).quantize(Decimal("0.1"), "ROUND_HALF_UP")
    return flags, offset, limits_by_code


SPECIAL = {"BA", "TK", "PC", "JU", "FH", "VF", "VS", "XQ"}
FALLBACK = {"BA": 6.0, "VS": 6.0, "TK": 2.0, "PC": 2.0, "JU": 2.0, "FH": 2.0, "VF": 2.0, "XQ": 2.0}


def parse_py(text):
    t = text.strip(WS)
    for fmt, shape in zip(PY_FORMATS, SHAPES):
        if re.match(shape, t):
            try:
                return dt.datetime.strptime(t, fmt)
            except ValueError:
                continue
    return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_legs_and_time_limits_match_plain_python(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    run = PackedRun(spark, folder)
    flags, offset, limits = _dims(spark, folder)
    expected = []
    for r in run.clean_itineraries().collect():
        f, d, a = list(r["flights"]), list(r["dates"]), list(r["airports"])
        legs = []
        for i in range(min(max(len(f), len(d), 1), 5)):
            flight = f[i].strip(WS).upper() if i < len(f) and f[i] is not None else None
            dep = parse_py(d[i]) if i < len(d) and d[i] is not None else None
            frm = a[i].strip(WS).upper() if i < len(a) and a[i] is not None else None
            to = a[i + 1].strip(WS).upper() if i + 1 < len(a) and a[i + 1] is not None else None
            if blank(frm) or blank(to) or dep is None or flight is None or flight in ("", "NAN", "NONE", "N/A"):
                continue
            m = re.match(r"^[A-Z]{2,3}", flight)
            airline = r["airline_code"].strip(WS).upper() if not blank(r["airline_code"]) else (m.group(0) if m else "")
            legs.append((i + 1, flight, dep, frm, to, airline))
        if not legs:
            continue
        fo, ld = legs[0][3], legs[-1][4]
        fo_eu, fo_tr = flags.get(fo, (False, False))
        ld_eu, ld_tr = flags.get(ld, (False, False))
        if fo_tr and ld_tr:
            ok = False
        elif fo_tr and legs[0][5] in ("LH", "XQ", "QR"):
            ok = True
        elif any(leg[5] in SPECIAL for leg in legs):
            ok = True
        elif not fo_eu and not ld_eu:
            ok = False
        else:
            ok = fo_eu
        l1 = l2 = None
        if ok:
            l1 = max(max(limits.get(leg[3], (0.0, 0.0))[0], limits.get(leg[4], (0.0, 0.0))[0]) for leg in legs)
            l2 = max(max(limits.get(leg[3], (0.0, 0.0))[1], limits.get(leg[4], (0.0, 0.0))[1]) for leg in legs)
            first = min(legs, key=lambda leg: (leg[2], leg[0]))
            if l1 == 0 and l2 == 0:
                l1 = l2 = FALLBACK.get(first[5], 0.0)
            age = ((dt.datetime(2026, 8, 20) - first[2]).total_seconds() // 86400) / 365.25
        for leg in legs:
            expected.append((r["record_id"], leg[0], leg[2],
                             leg[1], leg[5], leg[3], leg[4], fo, ld, offset(leg[3], leg[2]), offset(leg[4], leg[2]),
                             ok, len(legs) == 1, (l1 >= age) if ok else False, (l2 >= age) if ok else False))
    got = [(r["record_id"], r["leg_no"], r["departure"],
            r["flight_number"], r["airline_code"], r["from_airport"], r["to_airport"], r["first_origin"],
            r["last_leg_airport"], r["gmt_departure"], r["gmt_arrival"], r["eu_eligible"], r["is_single_flight"],
            r["is_time_limit_l1"], r["is_time_limit_l2"]) for r in run.timed_legs().collect()]
    key = str
    assert len(got) == len(expected) > 0
    assert sorted(got, key=key) == sorted(expected, key=key)


def _python_records(spark, folder):
    """Per file: header and (first line, fields) of every record, parsed by
    Python's csv module from the rebuilt file bytes."""
    import csv
    import io

    from skyledger.sources.tables import read_table
    lines = {}
    for r in read_table(spark, folder, "export_lines").collect():
        lines.setdefault(r["file_name"], []).append((r["line_no"], bytes(r["raw"])))
    out = {}
    for name, parts in lines.items():
        data = b"\n".join(raw for _, raw in sorted(parts))
        if data.startswith(b"\xef\xbb\xbf"):
            data = data[3:]
        try:
            text = data.decode("utf-8")
        except UnicodeDecodeError:
            text = data.decode("cp1252", errors="replace")
        head = text.split("\n", 1)[0]
        delim = max(",\t|;", key=lambda ch: (head.count(ch), -",\t|;".index(ch)))
        reader = csv.reader(io.StringIO(text, newline=""), delimiter=delim, quotechar='"')
        header = next(reader)
        records, start = [], reader.line_num + 1
        for fields in reader:
            records.append((start, fields))
            start = reader.line_num + 1
        out[name] = (header, records)
    return out


def _slot_date(text):
    if text is None:
        return None
    for fmt, shape in (("%m/%d/%Y %H:%M", r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$"), ("%m/%d/%Y", r"^\d{1,2}/\d{1,2}/\d{4}$")):
        if re.match(shape, text):
            try:
                return dt.datetime.strptime(text, fmt).strftime("%Y-%m-%d %H:%M")
            except ValueError:
                continue
    return None


def _eq(a, i, j):
    return len(a) > max(i, j) and a[i] is not None and a[i] == a[j]


SLOT_ROUTE = [
    ("x6", None, lambda a: present(a, 5) or present(a, 6) or present(a, 7), "AP6 OR AP7 OR AP8"),
    ("d", (4, lambda a: a[1] == a[3], 2), None, None),
    ("b", (3, lambda a: a[0] == a[2], 1), None, None),
    ("c", (3, lambda a: a[1] == a[3], 2), None, None),
    ("x7", None, lambda a: _eq(a, 0, 3), "AP1=AP4"),
    ("a", (2, lambda a: a[0] == a[2], 1), None, None),
    ("x8", None, lambda a: _eq(a, 0, 4) or _eq(a, 2, 4), "AP1=AP5 OR AP3=AP5"),
    ("x9", None, lambda a: _eq(a, 0, 2), "AP1=AP3"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_slot_chain_matches_plain_python(spark, data_root, scale):
    from skyledger.plans import slots
    from skyledger.sources.tables import read_table
    folder = os.path.join(data_root, scale)
    rows = []
    for r in read_table(spark, folder, "slot_bookings").collect():
        sup = r["supplier_code"]
        flights = [None if blank(r[f"flight_number{i}"]) else (sup or "") + r[f"flight_number{i}"].lstrip("0")
                   for i in range(1, 9)]
        dates = [_slot_date(r[f"departure_date{i}"]) for i in range(1, 9)]
        airports = [r[f"airport{i}"] for i in range(1, 10)]
        reason, pieces = split_row([f for f in flights if f is not None], [d for d in dates if d is not None],
                                   [a for a in airports if a is not None])
        for part_no, (f, d, a) in enumerate(pieces, start=1):
            rows.append([r["booking_id"], part_no, r, f, d, a, "split" if reason else None, reason])
    # validation of the live rows, then de-duplication in (booking_id, part_no) order
    seen = set()
    for row in sorted(rows, key=lambda x: (x[0], x[1])):
        if row[7] is not None:
            continue
        src = row[2]
        flights = [re.sub(r"^(\d+)(?:\.0+)?[eE]\+?(\d+)$", r"\1E\2", f) for f in row[3]]
        row[3] = flights
        reason = first_fault(flights, row[4], row[5], src["supplier_code"])
        if reason is None:
            ident = (None if src["pnr_no"] is None else src["pnr_no"].strip(WS),
                     None if src["pax_name"] is None else src["pax_name"].strip(WS),
                     tuple(f.strip(WS) for f in flights), tuple(x.strip(WS) for x in row[4]),
                     tuple(x.strip(WS) for x in row[5]))
            if ident in seen:
                reason = "DUPLICATE_SEGMENT"
            seen.add(ident)
        if reason is None:
            row[3] = [norm_alnum(f) for f in flights]
        else:
            row[6], row[7] = "validate", reason
    live = [(row[0], row[3], row[4], row[5], row[6], row[7]) for row in rows]
    for name, split, pred, text in SLOT_ROUTE:
        out = []
        for bid, f, d, a, stage, reason in live:
            if reason is not None:
                out.append((bid, f, d, a, stage, reason))
            elif split is not None:
                n, test, k = split
                if len(f) == n and len(a) == n + 1 and test(a):
                    out += [(bid, f[:k], d[:k], a[:k + 1], None, None), (bid, f[k:], d[k:], a[k:], None, None)]
                else:
                    out.append((bid, f, d, a, None, None))
            else:
                hit = pred(a)
                out.append((bid, f, d, a, "route" if hit else None, text if hit else None))
        live = out
    want = sorted((bid, tuple(f), tuple(d), tuple(a), stage or "", reason or "")
                  for bid, f, d, a, stage, reason in live)
    got = sorted((r["booking_id"], tuple(r["flights"]), tuple(r["dates"]), tuple(r["airports"]), r["stage"] or "",
                  r["reason_code"] or "") for r in slots.clean_slot_bookings(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_open_jaw_chain_matches_plain_python(spark, data_root, scale):
    from skyledger.plans import slots
    from skyledger.sources.tables import read_table
    folder = os.path.join(data_root, scale)
    rows = []
    for r in read_table(spark, folder, "slot_bookings").collect():
        legs = [(i, r[f"flight_number{i}"], r[f"departure_date{i}"], r[f"airport{i}"], r[f"airport{i + 1}"])
                for i in range(1, 9) if not blank(r[f"flight_number{i}"])]
        is_ph = [bool(re.fullmatch(r"([A-Za-z0-9]{2})?000", leg[1].strip(WS))) for leg in legs]
        first_ph = next((leg[0] for leg, ph in zip(legs, is_ph) if ph), None)
        real = [leg for leg, ph in zip(legs, is_ph) if not ph]
        out = [leg for leg in real if first_ph is None or leg[0] < first_ph]
        inb = [leg for leg in real if first_ph is not None and leg[0] > first_ph]
        parts = [out, inb] if out and inb else [out or inb]
        if not real:
            rows.append([r["booking_id"], r, [], [], [], "open_jaw", "NO_VALID_FLIGHT_NUMBERS"])
            continue
        sup = r["supplier_code"]
        for part in parts:
            flights = [(sup or "") + leg[1].lstrip("0") for leg in part]
            dates = [_slot_date(leg[2]) for leg in part]
            airports = [leg[3] for leg in part] + [part[-1][4]]
            reason, pieces = split_row(flights, [x for x in dates if x is not None],
                                       [a for a in airports if a is not None])
            for f, d, a in pieces:
                rows.append([r["booking_id"], r, f, d, a, "split" if reason else None, reason])
    seen = set()
    for row in rows:
        if row[6] is not None:
            continue
        src = row[1]
        flights = [re.sub(r"^(\d+)(?:\.0+)?[eE]\+?(\d+)$", r"\1E\2", f) for f in row[2]]
        row[2] = flights
        reason = first_fault(flights, row[3], row[4], src["supplier_code"])
        if reason is None:
            ident = (None if src["pnr_no"] is None else src["pnr_no"].strip(WS),
                     None if src["pax_name"] is None else src["pax_name"].strip(WS),
                     tuple(f.strip(WS) for f in flights), tuple(x.strip(WS) for x in row[3]),
                     tuple(x.strip(WS) for x in row[4]))
            reason = "DUPLICATE_SEGMENT" if ident in seen else None
            seen.add(ident)
        if reason is None:
            row[2] = [norm_alnum(f) for f in flights]
        else:
            row[5], row[6] = "validate", reason
    want = sorted((bid, tuple(f), tuple(d), tuple(a), stage or "", reason or "")
                  for bid, _, f, d, a, stage, reason in rows)
    got = sorted((r["booking_id"], tuple(r["flights"]), tuple(r["dates"]), tuple(r["airports"]), r["stage"] or "",
                  r["reason_code"] or "") for r in slots.clean_open_jaw_bookings(spark, folder).collect())
    assert got == want
