"""Itinerary validation and de-duplication.

Each check is a function of list Columns that returns the *faults* it finds
(``array<struct<slot, code, value>>``); :func:`verdict` turns them into the
row's ``(code, detail)``. Checks run in a fixed order and the first one that
finds a fault rejects the row, naming every failing slot of that check.

The same fault functions back the per-slot audits, which list the offending
slots of a whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.arrays import as_col, at, holds_each, joined, longest
from skyledger.functions.dates import BOOKING_DATE_FORMATS, VALID_YEARS, parse_first
from skyledger.functions.flights import normalize_flight, repair_scientific
from skyledger.functions.text import is_blank, not_blank, strip_ws
from skyledger.operators.dimensions import bounded_broadcast

FAULT = "struct<slot:int,code:string,value:string>"


def _faults(size: Column, one) -> Column:
    """Collect per-slot faults over slots ``1..size``."""
    return F.filter(F.transform(F.sequence(F.lit(1), size), one), lambda x: x["code"].isNotNull())


def _fault(slot, code: Column, value) -> Column:
    return F.struct(slot.cast("int").alias("slot"), code.alias("code"), as_col(value).alias("value"))


def required_slot_faults(flights="flights", dates="dates") -> Column:
    """MISSING_REQUIRED_SLOT when flight 1 and date 1 are both blank."""
    hit = is_blank(at(flights, 1)) & is_blank(at(dates, 1))
    return F.when(hit, F.array(_fault(F.lit(1), F.lit("MISSING_REQUIRED_SLOT"), F.lit(None).cast("string")))) \
        .otherwise(F.array().cast(f"array<{FAULT}>"))


def flight_number_code(f: Column, max_len: int = 8) -> Column:
    """The first format fault of one trimmed flight number, else NULL."""
    return (F.when(f.rlike(r"^[0-9]+$"), F.lit("FN_PURELY_NUMERIC"))
            .when(F.length(f) > max_len, F.lit("FN_TOO_LONG"))
            .when(F.regexp_replace(f, "0+$", "").rlike(r"^\p{L}+$"), F.lit("FN_ALL_ALPHA_AFTER_STRIP"))
            .when(~F.upper(f).rlike(r"^[A-Z0-9]{2,3}[0-9]+$"), F.lit("FN_BAD_FORMAT")))


def flight_number_faults(flights="flights", dates="dates", max_len: int = 8) -> Column:
    """Format faults of slots that have both a flight and a date."""
    def one(i):
        f, d = at(flights, i), at(dates, i)
        code = F.when(not_blank(f) & not_blank(d), flight_number_code(strip_ws(f), max_len))
        return _fault(i, code, f)
    return _faults(longest(flights, dates), one)


def repeated_faults(values, code: str) -> Column:
    """Neighbouring non-blank slots equal ignoring case and outer white space."""
    def one(i):
        a, b = at(values, i), at(values, i + 1)
        same = not_blank(a) & not_blank(b) & (F.lower(strip_ws(a)) == F.lower(strip_ws(b)))
        return _fault(i, F.when(same, F.lit(code)), a)
    return _faults(longest(values), one)


def count_filled(arr) -> Column:
    return F.size(F.filter(as_col(arr), lambda x: ~is_blank(x)))


def slot_count_faults(flights="flights", dates="dates") -> Column:
    """ROUTE_OVERFLOW when the counts of filled flights and dates differ."""
    nf, nd = count_filled(flights), count_filled(dates)
    detail = F.concat(F.lit("flights="), nf.cast("string"), F.lit(" dates="), nd.cast("string"))
    return F.when(nf != nd, F.array(_fault(F.lit(0), F.lit("ROUTE_OVERFLOW"), detail))) \
        .otherwise(F.array().cast(f"array<{FAULT}>"))


def date_code(d: Column, formats=BOOKING_DATE_FORMATS, years=VALID_YEARS) -> Column:
    """FD_BAD_FORMAT when no format reads the date, FD_OUT_OF_RANGE outside
    the inclusive year range, NULL otherwise."""
    ts = parse_first(d, formats)
    return (F.when(ts.isNull(), F.lit("FD_BAD_FORMAT"))
            .when((F.year(ts) < years[0]) | (F.year(ts) > years[1]), F.lit("FD_OUT_OF_RANGE")))


def date_years(dates="dates", formats=BOOKING_DATE_FORMATS) -> Column:
    """Year of every date slot (NULL when blank or unreadable), parsed once."""
    return F.transform(as_col(dates), lambda d: F.year(parse_first(d, formats)))


def date_faults(dates="dates", formats=BOOKING_DATE_FORMATS, years=VALID_YEARS, parsed_years=None) -> Column:
    """FD_BAD_FORMAT / FD_OUT_OF_RANGE per filled date slot.

    ``parsed_years`` is a Column holding :func:`date_years` of the same slots;
    passing it (as its own column) lets each slot be parsed once.
    """
    parsed = parsed_years if parsed_years is not None else date_years(dates, formats)

    def one(i):
        d = at(dates, i)
        y = F.get(parsed, i - 1)
        code = (F.when(y.isNull(), F.lit("FD_BAD_FORMAT"))
                .when((y < years[0]) | (y > years[1]), F.lit("FD_OUT_OF_RANGE")))
        return _fault(i, F.when(not_blank(d), code), d)
    return _faults(longest(dates), one)


def airline_code_faults(code) -> Column:
    """AC_BAD_FORMAT unless blank or 2-3 ASCII letters/digits as stored."""
    c = as_col(code)
    bad = not_blank(c) & ~F.coalesce(c.rlike(r"^[A-Za-z0-9]{2,3}\z"), F.lit(False))
    return F.when(bad, F.array(_fault(F.lit(0), F.lit("AC_BAD_FORMAT"), c))) \
        .otherwise(F.array().cast(f"array<{FAULT}>"))


def airport_faults(airports="airports") -> Column:
    """AP_BAD_FORMAT for filled airports that are not three ASCII letters."""
    def one(i):
        a = at(airports, i)
        bad = not_blank(a) & ~strip_ws(a).rlike(r"^[A-Za-z]{3}$")
        return _fault(i, F.when(bad, F.lit("AP_BAD_FORMAT")), a)
    return _faults(longest(airports), one)


def verdict(faults: Column) -> Column:
    """``struct(code, detail)`` of the first fault, or NULL when none."""
    detail = F.array_join(F.transform(faults, lambda x: F.concat(
        F.lit("slot "), x["slot"].cast("string"), F.lit(" "), x["code"],
        F.when(x["value"].isNotNull(), F.concat(F.lit(" ["), x["value"], F.lit("]"))).otherwise(F.lit("")))), "; ")
    return F.when(F.size(faults) > 0, F.struct(F.get(faults, 0)["code"].alias("code"), detail.alias("detail")))


# Slots in the plain form most bookings have. Each pattern takes only texts that the checks
# accept, and the repair and normalisation of flights keep, as they are; what it leaves out,
# such as 29 February, is checked in full.
_YEAR, _TIME = "(?:" + "|".join(map(str, range(VALID_YEARS[0], VALID_YEARS[1] + 1))) + ")", r"(?:[01]\d|2[0-3]):[0-5]\d"
_MONTH, _DAY = r"(?:0[1-9]|1[0-2])", r"(?:0[1-9]|1\d|2[0-8])"
PLAIN_FLIGHT = r"(?=[A-Z0-9]{3,8}(?:,|\z))(?:[A-Z][A-Z0-9]|[0-9][A-Z])[A-Z]?[1-9][0-9]*"
PLAIN_DATE = (rf"(?:{_YEAR}-(?:{_MONTH}-{_DAY}|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)(?: (?:- )?{_TIME})?"
              rf"|{_DAY}/{_MONTH}/{_YEAR}(?: {_TIME})?)")
PLAIN_AIRPORT = r"[A-Z]{3}"


def plain_slots() -> Column:
    """True for rows with as many dates as flights, at least one, and every slot in
    plain form: no check of single slots or of their count finds a fault there."""
    def every(name, pattern):
        text = joined(name)
        return (F.size(name) == 0) | (text.rlike(rf"\A(?:{pattern},)*+{pattern}\z") & holds_each(text, name))

    plain = every("flights", PLAIN_FLIGHT) & every("dates", PLAIN_DATE) & every("airports", PLAIN_AIRPORT)
    return F.coalesce((F.size("flights") > 0) & (F.size("flights") == F.size("dates")) & plain, F.lit(False))


def default_checks(airline_col: str, repeated_airports_first: bool = False,
                   parsed_years: str | None = None, plain: str | None = None) -> list[Column]:
    """The ordered fault lists of the validation stage (``parsed_years``:
    name of a column holding :func:`date_years` of ``dates``).

    With ``plain``, the name of a column holding :func:`plain_slots`, checks that
    find nothing in such rows are left out there and give NULL.
    """
    other = F.lit(True) if plain is None else ~F.col(plain)
    # Without a value that comes twice, plain slots have no equal neighbours.
    twice = lambda name: other | (F.size(F.array_distinct(name)) < F.size(name))
    checks = [
        F.when(other, required_slot_faults()),
        F.when(other, flight_number_faults()),
        F.when(twice("flights"), repeated_faults("flights", "FN_CONSECUTIVE_DUPLICATE")),
        F.when(other, slot_count_faults()),
        F.when(other, date_faults(parsed_years=F.col(parsed_years) if parsed_years else None)),
        airline_code_faults(airline_col),
        F.when(other, airport_faults()),
    ]
    if repeated_airports_first:
        checks.insert(0, F.when(twice("airports"), repeated_faults("airports", "AP_CONSECUTIVE_DUPLICATE")))
    return checks


def first_verdict(df: DataFrame, fault_lists: list[Column], live: Column) -> DataFrame:
    """Add ``_v``: the verdict of the first fault list that is not empty.

    Each list is its own column, computed once per live row, and the verdict
    reads the first non-empty one.
    """
    names = [f"_faults{i}" for i in range(len(fault_lists))]
    empty = F.array().cast(f"array<{FAULT}>")
    df = df.withColumns({n: F.when(live, f).otherwise(empty) for n, f in zip(names, fault_lists)})
    first = F.coalesce(*[F.when(F.size(n) > 0, F.col(n)) for n in names])
    return df.withColumn("_vf", first).withColumn("_v", verdict(F.col("_vf"))).drop(*names, "_vf")


def segment_identity(identity: list[str], plain: Column | None = None) -> Column:
    """Digest of what makes two segments the same: the named columns plus every
    flight, date and airport, each trimmed, NULL equal to NULL. Rows that are
    ``plain`` (:func:`plain_slots`) have nothing to trim in their slots."""
    trimmed = lambda name: F.transform(name, strip_ws)
    lists = {f"_{name[0]}": trimmed(name) if plain is None else F.when(plain, F.col(name)).otherwise(trimmed(name))
             for name in ("flights", "dates", "airports")}
    parts = {f"_k{i}": strip_ws(c) for i, c in enumerate(identity)} | lists
    return F.unhex(F.md5(F.to_json(F.struct(*(c.alias(name) for name, c in parts.items())))))


def mark_duplicates(df: DataFrame, order: list[str], row_key: str = "id", materialize=None) -> DataFrame:
    """Add ``_first``: true on the first valid row of each identity ``_ident``.

    The smallest ``order`` tuple wins. Only digests and keys are grouped (partially
    aggregated, so a hot identity does not overload one task), and only the
    identities that occur again are joined to the rows. If ``materialize`` (frame ->
    frame) stores these first, their size is known: while they are few, the rows
    are not shuffled.
    """
    first = F.min(F.struct(*order, *([] if row_key in order else [row_key])))
    again = (df.filter(F.col("reason_code").isNull() & F.col("_v").isNull()).groupBy("_ident").agg(first.alias("_w"), F.count(F.lit(1)).alias("_n"))
               .filter("_n > 1").select("_ident", F.col(f"_w.{row_key}").alias("_winner")))
    if materialize is not None:
        again = bounded_broadcast(materialize(again))
    first = F.col("_winner").isNull() | (F.col("_winner") == F.col(row_key))
    return df.join(again, "_ident", "left").withColumn("_first", first).drop("_ident", "_winner")


# What :func:`with_verdicts` adds to the rows.
VERDICT_COLUMNS = ("_plain", "_repaired", "_v", "_ident")


def with_verdicts(df: DataFrame, airline_col: str, identity: list[str], repeated_airports_first: bool = False,
                  checks: list[Column] | None = None, only: Column | None = None) -> DataFrame:
    """Check the live rows, of ``only`` if given, and note the findings beside them.

    ``_plain`` (:func:`plain_slots`) is NULL for rows that are not checked, ``_repaired``
    has the flights after the loose scientific-notation repair where it changes them,
    ``_v`` the verdict and ``_ident`` the digest that duplicates share. The rows stay as
    they are, so they can be written once, as the outcome of the step before and with
    what :func:`settle_verdicts` needs.
    """
    live = F.col("reason_code").isNull() & (F.lit(True) if only is None else only)
    df = df.withColumn("_plain", F.when(live, plain_slots()))
    df = df.withColumns({"_given": F.col("flights"), "flights": F.when(~F.col("_plain"), F.transform("flights", lambda f: repair_scientific(f, "loose")))
                                                                 .otherwise(F.col("flights"))})
    if checks is None:
        df = df.withColumn("_years", F.when(~F.col("_plain"), date_years("dates")))
        checks = default_checks(airline_col, repeated_airports_first, parsed_years="_years", plain="_plain")
    df = first_verdict(df, checks, F.col("_plain").isNotNull()).drop("_years")
    df = df.withColumn("_ident", F.when(F.col("_plain").isNotNull(), segment_identity(identity, F.col("_plain"))))
    repaired = F.when(F.col("flights") != F.col("_given"), F.col("flights"))
    return df.withColumns({"_repaired": repaired, "flights": F.col("_given")}).drop("_given")


def settle_verdicts(df: DataFrame, order: list[str], stage: str = "validate", clean_style: str = "alnum", materialize=None) -> DataFrame:
    """Act on the findings of :func:`with_verdicts`: reject rows with a fault and all
    but the first of duplicate segments, and normalise the flights of clean rows.
    ``materialize`` (frame -> frame) may store the identities found repeated."""
    df = mark_duplicates(df, order, materialize=materialize)
    failed = F.col("_v").isNotNull()
    dup = ~failed & ~F.col("_first")
    flights = F.coalesce("_repaired", "flights")
    normalised = ~F.col("_plain") & ~failed & F.col("_first")
    return df.withColumns({
        "stage": F.when(failed | dup, F.lit(stage)).otherwise(F.col("stage")),
        "reason_detail": F.when(failed, F.col("_v.detail")).when(dup, F.lit("duplicate segment")).otherwise(F.col("reason_detail")),
        "flights": F.when(normalised, F.transform(flights, lambda f: normalize_flight(f, clean_style))).otherwise(flights),
        "reason_code": F.when(failed, F.col("_v.code")).when(dup, F.lit("DUPLICATE_SEGMENT")).otherwise(F.col("reason_code")),
    }).drop("_v", "_first", "_plain", "_repaired")


def validate_itineraries(df: DataFrame, airline_col: str, identity: list[str], order: list[str],
                         stage: str = "validate", repeated_airports_first: bool = False,
                         checks: list[Column] | None = None, clean_style: str = "alnum") -> DataFrame:
    """Validate live rows, mark duplicate segments, normalise clean flights.

    Flights first get the loose scientific-notation repair. The first check
    that finds a fault sets ``reason_code`` and ``reason_detail``; passing rows
    are de-duplicated (losers get DUPLICATE_SEGMENT); clean rows get flight
    style ``clean_style``. Rows rejected earlier pass through unchanged.
    """
    return settle_verdicts(with_verdicts(df, airline_col, identity, repeated_airports_first, checks), order, stage, clean_style)
