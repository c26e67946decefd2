"""Itinerary reshaping: unpack packed exports, align lists, split journeys.

An itinerary row holds ``flights``, ``dates`` and ``airports`` as
``ARRAY<STRING>``; leg *i* flies airport *i* to airport *i+1*. Splitting turns
one row into several with ``posexplode``-style generators, so no step here
shuffles.

Row lineage: a piece gets a new deterministic ``id`` (a hash of its parent's id,
the step and the piece number) and ``parent_id`` names the row it came from.
Rows that a step leaves whole keep their ``id`` and ``parent_id``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.arrays import as_col, at, holds_each, joined
from skyledger.functions.dates import leading_date
from skyledger.functions.flights import normalize_flight
from skyledger.functions.text import is_blank, list_split, not_blank, remove_ws, strip_ws

LISTS = ("flights", "dates", "airports")
PIECE = "struct<part_no:int,flights:array<string>,dates:array<string>,airports:array<string>>"

_SHORT_TIME = r"^(\d{4}-\d{2}-\d{2})\s*-\s*(\d{1,4})$"


def alive() -> Column:
    return F.col("reason_code").isNull()


def child_id(parent, step: str, piece) -> Column:
    """Deterministic id of piece ``piece`` cut from ``parent`` by ``step``."""
    return F.md5(F.concat_ws("|", as_col(parent), F.lit(step), as_col(piece).cast("string")))


# --------------------------------------------------------------------------
# Unpacking packed exports
# --------------------------------------------------------------------------

def expand_short_time(token) -> Column:
    """``2019-01-01 - 605`` -> ``2019-01-01 - 06:05``; other tokens unchanged."""
    token = as_col(token)
    digits = F.lpad(F.regexp_extract(token, _SHORT_TIME, 2), 4, "0")
    fixed = F.concat(F.regexp_extract(token, _SHORT_TIME, 1), F.lit(" - "),
                     F.substring(digits, 1, 2), F.lit(":"), F.substring(digits, 3, 2))
    return F.when(token.rlike(_SHORT_TIME), fixed).otherwise(token)


def sector_pairs(c) -> Column:
    """``MNL-KUL/KUL-MAA`` -> ``[MNL, KUL, MAA]``.

    Of the tokens holding ``-``, the first origin and then every destination;
    parts are trimmed, case is kept, tokens without ``-`` are ignored.
    """
    legs = F.filter(list_split(c), lambda t: t.contains("-"))
    origin = F.transform(F.slice(legs, 1, 1), lambda t: strip_ws(F.substring_index(t, "-", 1)))
    return F.concat(origin, F.transform(legs, lambda t: strip_ws(F.substring_index(t, "-", -1))))


def sector_chain(c) -> Column:
    """``A/B/C`` split by position, trimmed, empty tokens dropped."""
    return list_split(c)


def unpack_packed_exports(df: DataFrame) -> DataFrame:
    """Add ``flights``, ``dates``, ``arrival_dates`` and ``airports`` lists.

    Flights lose all inner white space; short ``HMM`` times are padded; the
    sector becomes an airport chain by origin-destination pairs.
    """
    def times(c):
        # The tokens are gone through only if some time among them may lack its colon.
        return F.when(F.col(c).rlike(r"\d-\d{2}\s*-\s*\d{1,4}(?![\d:])"), F.transform(list_split(c), expand_short_time)).otherwise(list_split(c))

    return df.select(
        "*",
        list_split(remove_ws("flight_number")).alias("flights"),
        times("departure_date").alias("dates"),
        times("arrival_date").alias("arrival_dates"),
        sector_pairs("sector").alias("airports"),
    )


# --------------------------------------------------------------------------
# Alignment and the calendar-day split
# --------------------------------------------------------------------------

def compact(arr) -> Column:
    """Non-blank values in order."""
    return F.filter(as_col(arr), lambda x: ~is_blank(x))


def normal_flights(style: str) -> Column:
    """The non-blank ``flights`` in canonical form (:func:`normalize_flight`)."""
    each = compact(F.transform("flights", lambda f: normalize_flight(f, style)))
    if style != "alpha":
        return each
    # Of upper-case letters and digits only, all flights are read as one text.
    text = joined("flights")
    together = F.array_remove(F.split(F.regexp_replace(text, r"\b([A-Z]{1,3})0+(?=[0-9])", "$1"), ","), "")
    return F.when(text.rlike(r"\A[A-Z0-9,]*\z") & holds_each(text, "flights"), together).otherwise(each)


def align_itineraries(df: DataFrame, flight_style: str = "alpha", stage: str = "split") -> DataFrame:
    """Normalise flights, drop blank entries and reject impossible rows.

    More flights than dates: ``ROUTE_OVERFLOW``; no flights:
    ``NO_VALID_FLIGHT_NUMBERS``. Kept rows get dates cut to the flight count n
    and airports to n + 1 (fewer airports are accepted).
    """
    df = df.withColumn("flights", normal_flights(flight_style)).withColumn("dates", compact("dates")).withColumn("airports", compact("airports"))
    n = F.size("flights")
    reason = (F.when(n > F.size("dates"), F.lit("ROUTE_OVERFLOW"))
              .when(n == 0, F.lit("NO_VALID_FLIGHT_NUMBERS")))
    ok = reason.isNull()
    return df.select(
        *[c for c in df.columns if c not in ("dates", "airports", "reason_code", "reason_detail", "stage")],
        F.when(ok, F.slice("dates", 1, n)).otherwise(F.col("dates")).alias("dates"),
        F.when(ok, F.slice("airports", 1, n + 1)).otherwise(F.col("airports")).alias("airports"),
        reason.alias("reason_code"),
        F.when(reason.isNotNull(), F.concat(F.lit("flights="), n.cast("string"), F.lit(" dates="),
                                            F.size("dates").cast("string"))).alias("reason_detail"),
        F.when(reason.isNotNull(), F.lit(stage)).alias("stage"),
    )


def _cut_pieces(starts: Column, ends: Column) -> Column:
    """Pieces of an aligned row given the 1-based first and last leg of each.

    The airport after a piece's last leg closes it, so the airport at a cut
    belongs to both neighbouring pieces.
    """
    def piece(s, e):
        return F.struct(
            F.lit(0).alias("part_no"),
            F.slice("flights", s, e - s + 1).alias("flights"),
            F.slice("dates", s, e - s + 1).alias("dates"),
            F.slice("airports", s, e - s + 2).alias("airports"),
        )

    return F.zip_with(starts, ends, piece)


def split_on_date_gap(df: DataFrame, max_gap_days: int = 1, step: str = "date") -> DataFrame:
    """Cut live rows between legs whose calendar dates differ by more than
    ``max_gap_days`` in either direction; an unreadable date never cuts.

    Adds ``part_no`` (1, 2, ... in leg order). Uncut rows keep ``id`` and
    ``parent_id``; pieces get new ids with ``parent_id`` = the source id.
    Intermediate lists (leg days, cut positions, piece bounds) are separate
    columns so that each is computed once per row.
    """
    n = F.size("flights")
    legs = F.when(n >= 2, F.sequence(F.lit(1), n - 1)).otherwise(F.array().cast("array<int>"))
    staged = df.withColumn("_days", F.when(n >= 2, F.transform("dates", leading_date)))
    staged = staged.withColumn("_cuts", F.when(alive(), F.filter(
        legs, lambda i: F.abs(F.datediff(F.get(F.col("_days"), i), F.get(F.col("_days"), i - 1))) > max_gap_days))
        .otherwise(F.array().cast("array<int>")))
    staged = staged.withColumn("_starts", F.concat(F.array(F.lit(1)), F.transform("_cuts", lambda c: c + 1))) \
                   .withColumn("_ends", F.concat(F.col("_cuts"), F.array(F.greatest(n, F.lit(1)))))
    whole = F.array(F.struct(F.lit(0).alias("part_no"), "flights", "dates", "airports"))
    pieces = F.when(F.size("_cuts") > 0, _cut_pieces(F.col("_starts"), F.col("_ends"))).otherwise(whole)
    keep = [c for c in df.columns if c not in LISTS + ("part_no",)]
    out = staged.select(*keep, (F.size("_cuts") > 0).alias("_split"), F.posexplode_outer(pieces).alias("_pos", "_p"))
    split = F.col("_split")
    part_no = (F.col("_pos") + 1).cast("int")
    return out.select(
        *[c for c in keep if c not in ("id", "parent_id")],
        F.when(split, child_id("id", step, part_no)).otherwise(F.col("id")).alias("id"),
        F.when(split, F.col("id")).otherwise(F.col("parent_id")).alias("parent_id"),
        part_no.alias("part_no"),
        F.col("_p.flights").alias("flights"),
        F.col("_p.dates").alias("dates"),
        F.col("_p.airports").alias("airports"),
    )


# --------------------------------------------------------------------------
# Route-shape rules
# --------------------------------------------------------------------------

def _eq(i: int, j: int, arr="airports") -> Column:
    return F.coalesce(at(arr, i) == at(arr, j), F.lit(False))


def _neq(i: int, j: int, arr="airports") -> Column:
    return F.coalesce(at(arr, i) != at(arr, j), F.lit(False))


def _present(i: int, arr="airports") -> Column:
    return not_blank(at(arr, i))


@dataclass(frozen=True)
class SplitRule:
    """Cut an itinerary with exactly ``legs`` flights and ``legs + 1`` airports
    after leg ``cut`` when ``test`` holds."""

    name: str
    legs: int
    test: str
    cut: int

    def predicate(self) -> Column:
        tests = {
            "A1=A3": _eq(1, 3), "A2=A4": _eq(2, 4), "A2!=A4": _neq(2, 4),
            "A3=A5": _eq(3, 5), "A2=A5": _eq(2, 5), "always": F.lit(True),
        }
        return ((F.size("flights") == self.legs) & (F.size("airports") == self.legs + 1)
                & F.coalesce(tests[self.test], F.lit(False)))


@dataclass(frozen=True)
class RejectRule:
    """Move rows whose airports match ``test`` out with a fixed reason."""

    name: str
    test: str
    reason: str

    def predicate(self) -> Column:
        tests = {
            "A1=A5 & A5": _eq(1, 5) & _present(5),
            "A1=A4 & !A5": _eq(1, 4) & ~_present(5),
            "A5": _present(5),
            "A1=A4": _eq(1, 4),
            "A6 & !A7": _present(6) & ~_present(7),
            "A6|A7|A8": _present(6) | _present(7) | _present(8),
            "A1=A5|A3=A5": _eq(1, 5) | _eq(3, 5),
            "A1=A3": _eq(1, 3),
            "A3=A5 & A7": _eq(3, 5) & _present(7),
            "A6": _present(6),
        }
        return F.coalesce(tests[self.test], F.lit(False))


# The twelve route splits: (legs, airport test, cut after leg).
SPLIT_RULES = {r.name: r for r in [
    SplitRule("a", 2, "A1=A3", 1), SplitRule("b", 3, "A1=A3", 1), SplitRule("c", 3, "A2=A4", 2),
    SplitRule("d", 4, "A2=A4", 2), SplitRule("e", 4, "A2!=A4", 2), SplitRule("f", 4, "A3=A5", 3),
    SplitRule("g", 4, "always", 2), SplitRule("h", 5, "A2=A4", 2), SplitRule("i", 5, "A3=A5", 3),
    SplitRule("j", 5, "A2=A5", 3), SplitRule("k", 6, "A3=A5", 3), SplitRule("l", 6, "always", 3),
]}

# The twelve route rejections with the reason text each one records.
REJECT_RULES = {r.name: r for r in [
    RejectRule("x1", "A1=A5 & A5", "AP1=AP5 AND AP5 IS NOT NULL"),
    RejectRule("x2", "A1=A4 & !A5", "AP1=AP4 AND AP5 IS NULL"),
    RejectRule("x3", "A5", "AP5 IS NOT NULL"),
    RejectRule("x4", "A1=A4", "AP1=AP4 AND AP4 IS NOT NULL"),
    RejectRule("x5", "A6 & !A7", "AP6 NOT NULL AND AP7 NULL"),
    RejectRule("x6", "A6|A7|A8", "AP6 OR AP7 OR AP8"),
    RejectRule("x7", "A1=A4", "AP1=AP4"),
    RejectRule("x8", "A1=A5|A3=A5", "AP1=AP5 OR AP3=AP5"),
    RejectRule("x9", "A1=A3", "AP1=AP3"),
    RejectRule("x10", "A3=A5 & A7", "Airport3=Airport5 AND Airport7 NOT NULL"),
    RejectRule("x11", "A6", "Airport6 IS NOT NULL"),
    RejectRule("x12", "A1=A4 & !A5", "Airport1=Airport4"),
]}


def split_pieces(rule: SplitRule) -> Column:
    """The two pieces of a matching row (flights/dates 1..k and k+1..n,
    airports 1..k+1 and k+1..n+1)."""
    n, k = rule.legs, rule.cut
    return F.array(
        F.struct(F.lit(1).alias("part_no"), F.slice("flights", 1, k).alias("flights"),
                 F.slice("dates", 1, k).alias("dates"), F.slice("airports", 1, k + 1).alias("airports")),
        F.struct(F.lit(2).alias("part_no"), F.slice("flights", k + 1, n - k).alias("flights"),
                 F.slice("dates", k + 1, n - k).alias("dates"), F.slice("airports", k + 1, n - k + 1).alias("airports")),
    )


def apply_split_rule(df: DataFrame, rule: SplitRule, only: Column | None = None, step: int | None = None) -> DataFrame:
    """Replace each live matching row by its two pieces (new ids, parent_id =
    the row's id); other rows pass unchanged, as do those outside ``only``.

    With ``step``, the number of this step, the replaced row stays as well:
    ``_until`` names the step before as the last that has it, and ``_since`` of
    the pieces this one.
    """
    whole = F.struct(F.lit(0).alias("part_no"), "flights", "dates", "airports")
    match = alive() & rule.predicate() & (F.lit(True) if only is None else only)
    pieces = split_pieces(rule) if step is None else F.concat(split_pieces(rule), F.array(whole))
    keep = [c for c in df.columns if c not in LISTS]
    out = df.select(*keep, match.alias("_split"), F.explode_outer(F.when(match, pieces).otherwise(F.array(whole))).alias("_p"))
    piece = F.col("_p.part_no") > 0
    steps = {} if step is None else {
        "_since": F.when(piece, F.lit(step)).otherwise(F.col("_since")),
        "_until": F.when(F.col("_split") & ~piece, F.lit(step - 1)).when(~piece, F.col("_until")),
    }
    return out.select(
        *[c for c in keep if c not in ("id", "parent_id", *steps)],
        F.when(piece, child_id("id", f"route-{rule.name}", "_p.part_no")).otherwise(F.col("id")).alias("id"),
        F.when(piece, F.col("id")).otherwise(F.col("parent_id")).alias("parent_id"),
        F.col("_p.flights").alias("flights"), F.col("_p.dates").alias("dates"), F.col("_p.airports").alias("airports"),
        *(c.alias(name) for name, c in steps.items()),
    )


def apply_reject_rule(df: DataFrame, rule: RejectRule, stage: str = "route", only: Column | None = None, step: int | None = None) -> DataFrame:
    """Mark live rows matching the rule, of ``only`` if given, with its reason text.
    With ``step``, the number of this step, it is the last that has them (``_until``)."""
    hit = alive() & rule.predicate() & (F.lit(True) if only is None else only)
    marks = {
        "stage": F.when(hit, F.lit(stage)).otherwise(F.col("stage")),
        "reason_detail": F.when(hit, F.lit(f"route rule {rule.name}")).otherwise(F.col("reason_detail")),
        "reason_code": F.when(hit, F.lit(rule.reason)).otherwise(F.col("reason_code")),
    }
    return df.withColumns(marks if step is None else marks | {"_until": F.when(hit, F.lit(step)).otherwise(F.col("_until"))})


# --------------------------------------------------------------------------
# Open-jaw split at placeholder flights
# --------------------------------------------------------------------------

PLACEHOLDER = r"^([A-Za-z0-9]{2})?000$"


def split_open_jaw(df: DataFrame, flights="flights", dates="dates", airports="airports") -> DataFrame:
    """Split slot itineraries at placeholder flights (``000``, ``QR000``).

    Slot lists keep their positions (NULL holes allowed); leg i flies airport
    i to i + 1. Blank slots are skipped and never cut. Legs before the first
    placeholder are outbound, every later real leg inbound. Output columns
    ``part`` ('outbound', 'inbound' or 'whole'), the part's ``flights``,
    ``dates`` and ``airports`` (each leg's origin, then the last destination),
    and ``reason_code`` NO_VALID_FLIGHT_NUMBERS when no real leg exists.
    """
    size = F.greatest(F.size(flights), F.lit(1))
    legs = F.transform(F.sequence(F.lit(1), size), lambda i: F.struct(
        i.alias("i"), at(flights, i).alias("f"), at(dates, i).alias("d"),
        at(airports, i).alias("a"), at(airports, i + 1).alias("b")))
    filled = F.filter(legs, lambda l: ~is_blank(l["f"]))

    def is_ph(leg):
        return strip_ws(leg["f"]).rlike(PLACEHOLDER)

    first_ph = F.aggregate(filled, F.lit(None).cast("int"),
                           lambda acc, l: F.when(acc.isNull() & is_ph(l), l["i"]).otherwise(acc))
    real = F.filter(filled, lambda l: ~is_ph(l))
    outbound = F.filter(real, lambda l: first_ph.isNull() | (l["i"] < first_ph))
    inbound = F.filter(real, lambda l: first_ph.isNotNull() & (l["i"] > first_ph))

    def part(name, legs_col):
        return F.struct(
            F.lit(name).alias("part"),
            F.transform(legs_col, lambda l: l["f"]).alias("flights"),
            F.transform(legs_col, lambda l: l["d"]).alias("dates"),
            F.when(F.size(legs_col) > 0, F.concat(F.transform(legs_col, lambda l: l["a"]),
                                                  F.array(F.try_element_at(legs_col, F.lit(-1))["b"])))
             .otherwise(F.array().cast("array<string>")).alias("airports"),
        )

    both = (F.size(outbound) > 0) & (F.size(inbound) > 0)
    parts = (F.when(both, F.array(part("outbound", outbound), part("inbound", inbound)))
             .when(F.size(outbound) > 0, F.array(part("whole", outbound)))
             .when(F.size(inbound) > 0, F.array(part("whole", inbound)))
             .otherwise(F.array(part("whole", real))))
    keep = [c for c in df.columns if c not in (flights, dates, airports)]
    out = df.select(*keep, F.size(real).alias("_real"), F.explode_outer(parts).alias("_p"))
    return out.select(
        *keep,
        F.col("_p.part").alias("part"),
        F.col("_p.flights").alias("flights"),
        F.col("_p.dates").alias("dates"),
        F.col("_p.airports").alias("airports"),
        F.when(F.col("_real") == 0, F.lit("NO_VALID_FLIGHT_NUMBERS")).alias("open_jaw_reason"),
    )
