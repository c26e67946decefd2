"""Array helpers for slot families (numbered columns held as lists)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def at(arr, i) -> Column:
    """1-based element access that gives NULL outside the list (ANSI-safe)."""
    idx = F.lit(i) if isinstance(i, int) else i
    return F.get(as_col(arr), idx - 1)


def slots_to_array(prefix: str, count: int) -> Column:
    """``prefix1 .. prefixN`` as a list, NULL holes kept in place."""
    return F.array(*[F.col(f"{prefix}{i}") for i in range(1, count + 1)])


def array_to_slots(arr, prefix: str, count: int) -> list[Column]:
    """Inverse of :func:`slots_to_array`; missing positions become NULL."""
    return [at(arr, i).alias(f"{prefix}{i}") for i in range(1, count + 1)]


def longest(*arrs) -> Column:
    return F.greatest(*[F.size(as_col(a)) for a in arrs], F.lit(1))


def joined(arr) -> Column:
    """The texts of a list, NULL as empty, with a comma between them."""
    return F.array_join(as_col(arr), ",", "")


def holds_each(text: Column, arr) -> Column:
    """True if every comma in the :func:`joined` ``text`` stands between two texts of ``arr``."""
    return F.length(text) - F.length(F.replace(text, F.lit(","), F.lit(""))) == F.size(as_col(arr)) - 1
