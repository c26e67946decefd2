"""Flight-number repair, normalisation, carrier prefixing and carrier codes.

Each source system damages or formats flight numbers in its own way; the
``style`` argument of each function selects one of those conventions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.arrays import as_col
from skyledger.functions.text import is_blank, remove_ws, strip_ws

# Carriers whose flights make a journey eligible wherever they fly, and the
# carriers that make a Turkish departure eligible.
SPECIAL_CARRIERS = ("BA", "TK", "PC", "JU", "FH", "VF", "VS", "XQ")
TR_DEPARTURE_CARRIERS = ("LH", "XQ", "QR")

# Fallback claim limits in years by carrier, used when no country limit applies.
FALLBACK_LIMIT_YEARS = {"BA": 6.0, "VS": 6.0, "TK": 2.0, "PC": 2.0, "JU": 2.0, "FH": 2.0, "VF": 2.0, "XQ": 2.0}

# Flight tokens that mean "no flight".
EMPTY_FLIGHT_TOKENS = ("", "NAN", "NONE", "N/A")


def repair_scientific(c, style: str = "loose") -> Column:
    """Undo spreadsheet damage such as ``6.00E+78`` -> ``6E78``.

    loose:  digits, optional ``.0+``, E (any case), optional ``+``, digits.
    strict: as loose but the ``.0+`` part is required.
    chain:  four ordered rewrites of mantissa zeros, ``.0+E``, ``E+0*`` and
            ``E-0*``; case-sensitive.
    """
    c = as_col(c)
    if style == "loose":
        return F.regexp_replace(c, r"^(\d+)(?:\.0+)?[eE]\+?(\d+)$", "$1E$2")
    if style == "strict":
        return F.regexp_replace(c, r"^(\d+)\.0+[eE]\+?(\d+)$", "$1E$2")
    if style == "chain":
        c = F.regexp_replace(c, r"(\.[0-9]*[1-9])0+E", "$1E")
        c = F.regexp_replace(c, r"\.0+E", "E")
        c = F.regexp_replace(c, r"E\+0*", "E")
        return F.regexp_replace(c, r"E-0*", "E-")
    raise ValueError(f"unknown repair style {style!r}")


def normalize_flight(c, style: str) -> Column:
    """Canonical flight number (``SV 0020`` -> ``SV20``) in one of four styles.

    alpha:  loose repair, no white space, upper case, zeros after a 1-3 letter
            prefix dropped (one digit stays).
    alnum:  no white space, upper case; a 2-3 character letter-or-digit prefix
            (shortest) followed only by digits loses the digits' leading zeros.
    hyphen: no ``-``, upper case, zeros after a letter prefix of any length go.
    spaces: white space removed, nothing else.
    Every style is idempotent.
    """
    c = as_col(c)
    if style == "alpha":
        v = F.upper(remove_ws(repair_scientific(c, "loose")))
        return F.regexp_replace(v, r"^([A-Z]{1,3})0+(\d)", "$1$2")
    if style == "alnum":
        v = F.upper(remove_ws(c))
        return F.regexp_replace(v, r"^([A-Z0-9]{2,3}?)0*(\d+)$", "$1$2")
    if style == "hyphen":
        v = F.upper(F.regexp_replace(c, "-", ""))
        return F.regexp_replace(v, r"^([A-Z]+)0+(\d)", "$1$2")
    if style == "spaces":
        return remove_ws(c)
    raise ValueError(f"unknown normalisation style {style!r}")


def prefix_carrier(carrier, number, style: str) -> Column:
    """Build a flight number from a carrier column and a bare slot number.

    always:  carrier (empty if NULL) + number without leading ``0``s.
    numeric: first two characters of the trimmed carrier + the trimmed number,
             decimals cut to their integer part, leading zeros dropped but an
             all-zero number kept as ``0``.
    if_bare: only an all-digit number gets the trimmed upper-case carrier, or
             stays as it is without one; then spaces and hyphens go and zeros
             after the letter prefix go.
    """
    carrier, number = as_col(carrier), as_col(number)
    if style == "always":
        return F.concat(F.coalesce(carrier, F.lit("")), F.regexp_replace(number, "^0+", ""))
    if style == "numeric":
        t = strip_ws(number)
        t = F.when(t.rlike(r"^\d+\.\d*$"), F.regexp_extract(t, r"^(\d+)", 1)).otherwise(t)
        t = F.regexp_replace(t, r"^0+(?=.)", "")
        return F.concat(F.substring(F.coalesce(strip_ws(carrier), F.lit("")), 1, 2), t)
    if style == "if_bare":
        t = F.upper(strip_ws(number))
        code = F.upper(strip_ws(carrier))
        bare = t.rlike(r"^\d+$")
        full = F.regexp_replace(F.when(bare, F.concat(code, t)).otherwise(t), r"[ \-]", "")
        return F.when(bare & is_blank(carrier), t).otherwise(F.regexp_replace(full, r"^([A-Z]+)0+(\d)", "$1$2"))
    raise ValueError(f"unknown prefix style {style!r}")


def airline_from_flight(c, style: str) -> Column:
    """Carrier code taken from a flight number.

    space:          text before the first space, else the whole token.
    space_or_alpha: before the first space, else leading letters, else all.
    left2:          first two characters.
    alpha:          leading 2-3 upper-case letters (longest), else empty.
    """
    c = as_col(c)
    if style == "space":
        return F.substring_index(c, " ", 1)
    if style == "space_or_alpha":
        letters = F.regexp_extract(c, r"^([A-Za-z]+)", 1)
        return (F.when(c.contains(" "), F.substring_index(c, " ", 1))
                .when(letters != "", letters).otherwise(c))
    if style == "left2":
        return F.substring(c, 1, 2)
    if style == "alpha":
        return F.regexp_extract(c, r"^([A-Z]{2,3})", 1)
    raise ValueError(f"unknown airline style {style!r}")


def operating_carrier(c) -> Column:
    """First two characters of the trimmed operating flight; NULL when blank."""
    v = F.upper(F.substring(strip_ws(as_col(c)), 1, 2))
    return F.when(is_blank(c), F.lit(None).cast("string")).otherwise(v)
