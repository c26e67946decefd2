"""Claim rules over leg tables: time limits and missed connections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import LEG_TIME_FORMATS, parse_first, whole_days_between
from skyledger.functions.flights import FALLBACK_LIMIT_YEARS
from skyledger.functions.text import norm_code
from skyledger.operators.dimensions import SmallDimension, airport_limits, lookup
from skyledger.operators.journeys import journey_key, with_journey_facts

# Day on which claims are assessed.
DEFAULT_AS_OF = dt.datetime(2026, 8, 20)

# Layover (seconds) at or below which a connection counts as missed.
MISSED_CONNECTION_SECONDS = 45 * 60


def fallback_limit(carrier: Column) -> Column:
    """Carrier fallback limit in years (0 for carriers without one)."""
    m = F.create_map(*[x for k, v in FALLBACK_LIMIT_YEARS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, carrier), F.lit(0.0))


def limits_in_force(l1: Column, l2: Column, carrier: Column) -> tuple[Column, Column]:
    """Both limits in years. If both are 0, the fallback of the carrier takes their place."""
    none = (l1 == 0) & (l2 == 0)
    return tuple(F.when(none, fallback_limit(carrier)).otherwise(limit) for limit in (l1, l2))


def limit_flags(l1: Column, l2: Column, carrier: Column, departure: Column, as_of: dt.datetime) -> tuple[Column, Column]:
    """Whether each limit in force still allows a claim at ``as_of``."""
    days = whole_days_between(departure, F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz"))
    return tuple(limit >= days / F.lit(365.25) for limit in limits_in_force(l1, l2, carrier))


def last_claim_day(limit: Column, departure: Column) -> Column:
    """The last day whose midnight is no more than ``limit`` years of whole days
    after ``departure``. A departure during the day leaves one day more."""
    days = F.floor(limit * 365.25).cast("int") + (departure > F.date_trunc("day", departure)).cast("int")
    return F.date_add(departure.cast("date"), days)


def itinerary_time_limits(rows: DataFrame, legs: str, max_legs: int, airports: DataFrame, claim_limits: DataFrame,
                          as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Add the journey's two claim flags to itinerary rows with their own list of
    ``legs``, by the rules of :func:`claim_time_limits` and without a shuffle."""
    limits = SmallDimension(airport_limits(airports, claim_limits))
    # Leg n flies airport n to n + 1; only airports of flyable legs count. What is read from
    # lists comes first and in columns of its own, so that the joins compare plain values.
    numbers = F.transform(legs, lambda leg: leg["leg_no"])
    flown = lambda i: F.array_contains("_numbers", i) | F.array_contains("_numbers", i + 1)
    first = F.array_min(F.transform(legs, lambda leg: F.struct(leg["departure"], leg["leg_no"], norm_code(leg["airline_code"]).alias("c"))))
    out = rows.withColumns({"_numbers": numbers, "_first": first})
    found = [f"_a{i}_" for i in range(max_legs + 1)]
    out = out.withColumns({f"{a}at": F.when(flown(i), norm_code(F.get("airports", F.lit(i)))) for i, a in enumerate(found)}).drop("_numbers")
    for a in found:
        out = lookup(out, limits, F.col(f"{a}at"), a, {"limit_l1": 0.0, "limit_l2": 0.0})
    l1, l2 = (F.greatest(*(F.col(f"{a}{limit}") for a in found)) for limit in ("limit_l1", "limit_l2"))
    l1, l2 = limit_flags(l1, l2, F.col("_first.c"), F.col("_first.departure"), as_of)
    return out.select(*rows.columns, l1.alias("is_time_limit_l1"), l2.alias("is_time_limit_l2"))


def _journey_limits(legs: DataFrame, airports: DataFrame, claim_limits: DataFrame, ties: tuple[str, ...]) -> tuple[DataFrame, list[Column]]:
    """``legs`` with the limits of their airports, and what a journey's limits
    follow from: the largest of each (``_j1``, ``_j2``) and its ``_first`` leg."""
    limits = SmallDimension(airport_limits(airports, claim_limits))
    fill = {"limit_l1": 0.0, "limit_l2": 0.0}
    tagged = lookup(legs, limits, norm_code("from_airport"), "o_", fill)
    tagged = lookup(tagged, limits, norm_code("to_airport"), "d_", fill)
    tagged = tagged.withColumn("_l1", F.greatest("o_limit_l1", "d_limit_l1")) \
                   .withColumn("_l2", F.greatest("o_limit_l2", "d_limit_l2"))
    eligible = F.coalesce(F.col("eu_eligible"), F.lit(False))
    return tagged, [
        F.max(F.when(eligible, F.col("_l1"))).alias("_j1"),
        F.max(F.when(eligible, F.col("_l2"))).alias("_j2"),
        F.min(F.when(eligible, F.struct("departure", "leg_no", *ties, norm_code("airline_code").alias("c")))).alias("_first"),
    ]


def claim_deadlines(legs: DataFrame, airports: DataFrame, claim_limits: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                    ties: tuple[str, ...] = ()) -> DataFrame:
    """One row per eligible journey that can still be claimed at ``as_of``: the
    last day for each limit, by the rules of :func:`claim_time_limits`, and the
    days left to the earlier one that has not passed. Without a time of
    departure a journey has no deadline and is left out."""
    tagged, facts = _journey_limits(legs.where("eu_eligible and connection_id is not null"), airports, claim_limits, ties)
    journeys = tagged.groupBy("connection_id").agg(F.min("departure").alias("first_departure"), *facts)
    l1, l2 = (last_claim_day(limit, F.col("_first.departure")) for limit in limits_in_force(F.col("_j1"), F.col("_j2"), F.col("_first.c")))
    today = F.lit(as_of.date())
    found = journeys.select("connection_id", "first_departure", l1.alias("deadline_l1"), l2.alias("deadline_l2"))
    next_one = F.least(*(F.when(F.col(c) >= today, F.col(c)) for c in ("deadline_l1", "deadline_l2")))
    return found.withColumn("days_left", F.date_diff(next_one, today)).where("days_left is not null")


def claim_time_limits(legs: DataFrame, airports: DataFrame, claim_limits: DataFrame,
                      as_of: dt.datetime = DEFAULT_AS_OF, journey: str = "connection_id",
                      ties: tuple[str, ...] = ()) -> DataFrame:
    """Set ``is_time_limit_l1`` / ``is_time_limit_l2`` on legs of eligible
    journeys; other legs keep their values.

    Each limit is the largest country limit over all origins and destinations
    of the journey (unknown counts 0). When both are 0 they fall back to the
    limit of the carrier of the earliest-departing leg (ties: lowest leg_no, then the columns ``ties``).
    A flag is true when the limit in years is at least the whole elapsed days
    from that departure to ``as_of``, divided by 365.25.
    """
    tagged, facts = _journey_limits(legs, airports, claim_limits, ties)
    out = with_journey_facts(tagged, facts, key=F.col(journey))
    eligible = F.coalesce(F.col("eu_eligible"), F.lit(False))
    l1, l2 = limit_flags(F.col("_j1"), F.col("_j2"), F.col("_first.c"), F.col("_first.departure"), as_of)
    return out.select(
        *[c for c in legs.columns if c not in ("is_time_limit_l1", "is_time_limit_l2")],
        F.when(eligible, l1).otherwise(F.col("is_time_limit_l1")).alias("is_time_limit_l1"),
        F.when(eligible, l2).otherwise(F.col("is_time_limit_l2")).alias("is_time_limit_l2"),
    )


def parse_leg_times(legs: DataFrame, cols=("scheduled_departure", "scheduled_arrival",
                                          "actual_departure", "actual_arrival")) -> DataFrame:
    """Leg time texts as NTZ timestamps (first matching format, else NULL)."""
    return legs.withColumns({c: parse_first(F.col(c), LEG_TIME_FORMATS) for c in cols})


def missed_connections(legs: DataFrame, min_layover_seconds: int = MISSED_CONNECTION_SECONDS) -> DataFrame:
    """Add ``delay_miss_connection`` and ``is_miss_connection``.

    Layover = next leg's scheduled departure minus this leg's actual arrival
    (whole seconds). Skipped journeys (a cancelled or diverted leg, or a last
    leg that is part of a multi-leg booking and delayed), last legs, legs
    without a connection and missing times give NULL.
    """
    timed = legs.withColumn("_arr", parse_first(F.col("actual_arrival"), LEG_TIME_FORMATS)) \
                .withColumn("_dep", parse_first(F.col("scheduled_departure"), LEG_TIME_FORMATS))
    status = F.lower(F.col("status"))
    disrupted = status.startswith("cancel") | status.startswith("diver")
    delayed_tail = (F.col("is_single_flight") == 0) & status.contains("delay")
    out = with_journey_facts(timed, [
        F.bool_or(F.coalesce(disrupted, F.lit(False))).alias("_disrupted"),
        F.max(F.struct("leg_no", "leg_id", F.coalesce(delayed_tail, F.lit(False)).alias("t"))).alias("_last"),
    ], key=journey_key())
    w = Window.partitionBy("_journey").orderBy("leg_no", "leg_id")
    gap = F.timestamp_diff("SECOND", F.col("_arr"), F.lead("_dep").over(w))
    skipped = F.col("connection_id").isNull() | F.col("_disrupted") | F.col("_last.t")
    delay = F.when(~skipped, gap)
    return out.select(*legs.columns, delay.alias("delay_miss_connection"),
                      (delay <= F.lit(min_layover_seconds)).alias("is_miss_connection"))
