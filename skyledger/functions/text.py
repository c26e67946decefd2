"""Text helpers that follow Python-style white-space rules on the JVM.

Spark's ``trim`` removes only spaces; booking exports also carry tabs and line
breaks, so these helpers use ``\\s`` regexes instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.arrays import as_col


# The white-space characters stripped from text ends: space, tab, line feed,
# vertical tab, form feed, carriage return (the set Java's \s matches).
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks).

    A character trim (``btrim``), not a regex, so it stays cheap when an
    expression uses it many times.
    """
    return F.btrim(as_col(c), F.lit(WHITE_SPACE))


def remove_ws(c) -> Column:
    """Remove every white-space character."""
    return F.regexp_replace(as_col(c), r"\s", "")


def is_blank(c) -> Column:
    """True for NULL, empty or white-space-only text; never NULL."""
    c = as_col(c)
    return c.isNull() | (strip_ws(c) == "")


def not_blank(c) -> Column:
    return ~is_blank(c)


def norm_code(c) -> Column:
    """Trimmed, upper-cased code used for dimension lookups."""
    return F.upper(strip_ws(c))


def clean_cell(c) -> Column:
    """Line breaks become spaces, ends are trimmed, blank becomes NULL.

    Inner runs of spaces and case are kept, so applying it twice equals once.
    """
    v = strip_ws(F.regexp_replace(as_col(c), r"[\r\n]", " "))
    return F.when(v == "", F.lit(None).cast("string")).otherwise(v)


def list_split(c, sep: str = "/") -> Column:
    """Split packed text at every ``sep``, trim tokens and drop empty ones.

    NULL gives an empty list.
    """
    parts = F.split(F.coalesce(as_col(c), F.lit("")), sep)
    return F.filter(F.transform(parts, strip_ws), lambda t: t != "")


def null_tokens_to_null(c, tokens=("", "NULL", "null", "N/A")) -> Column:
    """Map the export files' missing-value spellings to NULL."""
    c = as_col(c)
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)
