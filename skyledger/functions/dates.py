"""Date parsing with explicit whole-text formats, first match winning.

Patterns use single letters where the sources write unpadded fields; Spark's
parser accepts one or two digits for them. Each pattern gets a cheap shape
regex so that a value is only handed to the (exception-driven) parser when it
can possibly match; this keeps parsing fast without changing its result.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.arrays import as_col
from skyledger.functions.text import strip_ws

# Formats a booking date may take, in trial order (day-first before
# month-first), plus the packed exports' own ``yyyy-MM-dd - HH:mm``.
BOOKING_DATE_FORMATS = (
    "yyyy-M-d H:m:s", "yyyy-M-d H:m", "d/M/yyyy H:m:s", "d/M/yyyy H:m",
    "M/d/yyyy H:m:s", "M/d/yyyy H:m", "yyyy-M-d", "d/M/yyyy", "M/d/yyyy",
    "d-M-yyyy", "M-d-yyyy", "yyyyMMdd", "ddMMyyyy", "d.M.yyyy", "yyyy.M.d",
    "MMM d yyyy", "d MMM yyyy", "MMMM d yyyy", "d MMMM yyyy",
    "yyyy-MM-dd - HH:mm",
)

# The form most dates of exports have. A cast reads it as the formats named here do.
_ISO, _ISO_FORMATS = r"\A[12]\d{3}-\d{2}-\d{2}(?: (?:- )?\d{2}:\d{2})?\z", {"yyyy-M-d", "yyyy-M-d H:m", "yyyy-MM-dd - HH:mm"}

# Scheduled and actual times of enriched legs.
LEG_TIME_FORMATS = ("yyyy-M-d H:m:s", "M/d/yyyy H:m:s", "M/d/yyyy H:m", "yyyy-M-d H:m")

# Workbook slot dates.
SLOT_DATE_FORMATS = ("M/d/yyyy H:mm", "M/d/yyyy")

# Year range a booking date must fall in.
VALID_YEARS = (2015, 2030)

_TOKEN_SHAPES = [
    ("yyyy", r"\d{4}"), ("MMMM", r"[A-Za-z]{3,9}"), ("MMM", r"[A-Za-z]{3}"),
    ("MM", r"\d{2}"), ("M", r"\d{1,2}"), ("dd", r"\d{2}"), ("d", r"\d{1,2}"),
    ("HH", r"\d{2}"), ("H", r"\d{1,2}"), ("mm", r"\d{2}"), ("m", r"\d{1,2}"),
    ("ss", r"\d{2}"), ("s", r"\d{1,2}"),
]


def shape_regex(pattern: str) -> str:
    """A regex every text accepted by ``pattern`` matches."""
    out, i = [], 0
    while i < len(pattern):
        for token, rx in _TOKEN_SHAPES:
            if pattern.startswith(token, i):
                out.append(rx)
                i += len(token)
                break
        else:
            out.append(re.escape(pattern[i]))
            i += 1
    return "^" + "".join(out) + "$"


def parse_first(c, formats=BOOKING_DATE_FORMATS, trim: bool = True) -> Column:
    """Timestamp (without zone) of the first format that reads the whole text.

    No match, an impossible calendar date or NULL input gives NULL.
    """
    groups: dict[str, list[str]] = {}
    for fmt in formats:
        groups.setdefault(re.sub("[A-Za-z]", "", fmt)[:1], []).append(fmt)

    # Read as UTC and counted from the epoch, the wall clock is the same in every
    # session time zone, hours that a zone skips included.
    def read(v: Column) -> Column:
        attempt = lambda fmt: F.when(v.rlike(shape_regex(fmt)), F.try_to_timestamp(F.concat(v, F.lit(" +00:00")), F.lit(f"{fmt} XXX")))
        # The first separator of a text is that of its format, so only formats with it are tried.
        return F.coalesce(*(F.when(v.contains(mark), F.coalesce(*map(attempt, same))) for mark, same in groups.items()))

    # As the only element of a list, the text is read and trimmed once for all formats.
    v = strip_ws(as_col(c)) if trim else as_col(c)
    found = F.get(F.transform(F.array(v), read), F.lit(0))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    found = epoch + F.make_dt_interval(secs=F.unix_seconds(found))
    if not _ISO_FORMATS <= set(formats):
        return found
    return F.when(v.rlike(_ISO), F.replace(v, F.lit(" - "), F.lit(" ")).try_cast("timestamp_ntz")).otherwise(found)


def leading_date(c) -> Column:
    """Calendar date from a leading ``yyyy-MM-dd``; NULL when unreadable."""
    return F.regexp_extract(as_col(c), r"^(\d{4}-\d{2}-\d{2})", 1).try_cast("date")


def iso_ntz(c) -> Column:
    """ISO-8601 local time text (``yyyy-MM-ddTHH:mm:ss.SSS``) as NTZ timestamp."""
    return as_col(c).try_cast("timestamp_ntz")


def minutes_between(start, end) -> Column:
    """Signed fractional minutes from ``start`` to ``end`` (NTZ timestamps)."""
    return F.timestamp_diff("MICROSECOND", as_col(start), as_col(end)) / F.lit(60_000_000.0)


def whole_days_between(start, end) -> Column:
    """Whole elapsed days from ``start`` to ``end``, rounded down."""
    return F.floor(F.timestamp_diff("SECOND", as_col(start), as_col(end)) / F.lit(86400))
