"""Journey-level rules: bookends, representative carrier, eligibility.

A journey is the set of legs sharing ``connection_id``; a leg without one is
a journey alone. Journey facts are computed with a grouped aggregation
(partially aggregated, so one very large journey does not overload a task)
and joined back to the legs; adaptive execution splits skewed join
partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.flights import SPECIAL_CARRIERS, TR_DEPARTURE_CARRIERS, operating_carrier
from skyledger.functions.text import is_blank, norm_code
from skyledger.operators.dimensions import SERBIAN_AIRPORTS, SmallDimension, airline_flags, airport_flags, lookup

UK_CARRIERS = ("BA", "VS")
TR_CARRIERS = ("TK", "PC", "FH", "XQ", "VF")
SERBIAN_CARRIERS = ("JU",)


def _b(c: Column) -> Column:
    """NULL-safe flag: NULL counts as false."""
    return F.coalesce(c, F.lit(False))


def journey_key(connection="connection_id", leg="leg_id") -> Column:
    """Grouping key of a leg's journey (the leg itself when unconnected)."""
    return F.coalesce(F.col(connection), F.concat(F.lit("leg:"), F.col(leg)))


def with_journey_facts(legs: DataFrame, aggs: list[Column], key: Column | None = None) -> DataFrame:
    """Add journey-level aggregates to every leg (groupBy + join back).

    Without ``key``, legs that bring the column ``_journey``, such as a table bucketed
    by it, are grouped and joined on that column as it is: neither step shuffles them.
    """
    if key is not None or "_journey" not in legs.columns:
        legs = legs.withColumn("_journey", key if key is not None else journey_key())
    facts = legs.groupBy("_journey").agg(*aggs)
    return legs.join(facts, "_journey", "left")


def cascade(fo_tr: Column, ld_tr: Column, fo_eu: Column, ld_eu: Column,
            first_airline: Column, any_special: Column) -> Column:
    """Ordered eligibility cascade; the first matching rule wins.

    1 TR to TR: false. 2 from TR on LH, XQ or QR: true. 3 a special carrier:
    true. 4 neither end in the EU: false. 5 from the EU: true. 6 false.
    """
    return (F.when(_b(fo_tr) & _b(ld_tr), False)
            .when(_b(fo_tr) & _b(first_airline.isin(*TR_DEPARTURE_CARRIERS)), True)
            .when(_b(any_special), True)
            .when(~_b(fo_eu) & ~_b(ld_eu), False)
            .when(_b(fo_eu), True)
            .otherwise(False))


def _first(*cols: str) -> Column:
    return F.min(F.struct("leg_no", "leg_id", *cols))


def _last(*cols: str) -> Column:
    return F.max(F.struct("leg_no", "leg_id", *cols))


def journey_bookends(legs: DataFrame) -> DataFrame:
    """first_origin, first_airline, last_leg_airport, is_single_flight."""
    out = with_journey_facts(legs, [
        _first("from_airport", "airline_code").alias("_f"),
        _last("to_airport").alias("_l"),
        F.count(F.lit(1)).alias("_n"),
    ])
    return out.select(*legs.columns,
                      F.col("_f.from_airport").alias("first_origin"),
                      F.col("_f.airline_code").alias("first_airline"),
                      F.col("_l.to_airport").alias("last_leg_airport_computed"),
                      (F.col("_n") == 1).alias("is_single_flight_computed"))


def tag_jurisdictions(legs: DataFrame, airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per-leg EU, TR and GB membership of both airports and EU carrier flag;
    unknown or NULL codes give false."""
    flags = SmallDimension(airport_flags(airports))
    fill = {"is_eu": False, "is_tr": False, "is_gb": False}
    out = lookup(legs, flags, norm_code("from_airport"), "from_", fill)
    out = lookup(out, flags, norm_code("to_airport"), "to_", fill)
    out = lookup(out, airline_flags(airlines), norm_code("airline_code"), "carrier_", {"is_eu_carrier": False})
    return out


def journey_eligibility(legs: DataFrame, airports: DataFrame, carrier: Column | None = None,
                        last_destination: str = "computed") -> DataFrame:
    """Add ``eu_eligible`` (the journey's cascade verdict) to every leg.

    ``carrier`` is the per-leg carrier expression (default: trimmed upper
    ``airline_code``). ``last_destination`` is ``computed`` (to_airport of the
    last leg) or ``stored`` (``last_leg_airport`` of the first leg).
    """
    carrier = carrier if carrier is not None else norm_code("airline_code")
    legs2 = legs.withColumn("_carrier", F.when(is_blank(carrier), F.lit(None).cast("string")).otherwise(norm_code(carrier)))
    out = with_journey_facts(legs2, [
        _first("from_airport", "_carrier", "last_leg_airport").alias("_f"),
        _last("to_airport").alias("_l"),
        F.bool_or(F.coalesce(F.col("_carrier").isin(*SPECIAL_CARRIERS), F.lit(False))).alias("_special"),
    ])
    dest = F.col("_l.to_airport") if last_destination == "computed" else F.col("_f.last_leg_airport")
    flags = SmallDimension(airport_flags(airports).drop("is_gb"))
    fill = {"is_eu": False, "is_tr": False}
    out = lookup(out, flags, norm_code(F.col("_f.from_airport")), "fo_", fill)
    out = lookup(out, flags, norm_code(dest), "ld_", fill)
    verdict = cascade(F.col("fo_is_tr"), F.col("ld_is_tr"), F.col("fo_is_eu"), F.col("ld_is_eu"),
                      F.col("_f._carrier"), F.col("_special"))
    return out.select(*legs.columns, verdict.alias("eu_eligible"))


def leg_carrier_operating_first(op="operating_flight_no", airline="airline_code") -> Column:
    """Operating carrier (first two characters), else the marketing airline."""
    opc = operating_carrier(op)
    return F.when(opc.isNotNull() & ~is_blank(opc), opc).otherwise(
        F.when(is_blank(airline), F.lit(None).cast("string")).otherwise(norm_code(airline)))


def _carrier_priorities(legs: DataFrame, airlines: DataFrame, carrier: Column | None) -> DataFrame:
    carrier = carrier if carrier is not None else leg_carrier_operating_first()
    legs2 = lookup(legs.withColumn("_carrier", carrier), airline_flags(airlines), F.col("_carrier"), "c_",
                   {"is_eu_carrier": False})
    priority = (F.when(F.col("_carrier").isin(*SPECIAL_CARRIERS), 0)
                .when(F.col("c_is_eu_carrier"), 1).otherwise(2))
    return legs2.withColumn("_priority", priority)


def _selected() -> Column:
    return F.min(F.struct("_priority", "leg_no", "leg_id", "_carrier"))


def representative_per_journey(legs: DataFrame, airlines: DataFrame, carrier: Column | None = None) -> DataFrame:
    """One row per journey (``journey``: connection_id, else leg_id) with
    ``selected_airline_code``: the earliest special carrier, else the
    earliest EU carrier, else the first leg's carrier."""
    legs2 = _carrier_priorities(legs, airlines, carrier)
    journey = F.coalesce(F.col("connection_id"), F.col("leg_id"))
    return legs2.groupBy(journey.alias("journey")).agg(_selected().alias("_sel")) \
                .select("journey", F.col("_sel._carrier").alias("selected_airline_code"))


def representative_airline(legs: DataFrame, airlines: DataFrame, carrier: Column | None = None) -> DataFrame:
    """Per leg, ``selected_airline_code`` of its journey."""
    legs2 = _carrier_priorities(legs, airlines, carrier)
    out = with_journey_facts(legs2, [_selected().alias("_sel")])
    return out.select(*legs.columns, "_journey", "_carrier", F.col("_sel._carrier").alias("selected_airline_code"))


def eligibility_by_representative(legs: DataFrame, airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """Cascade where rule 2 tests the representative carrier and rule 3 is
    'the representative carrier is special'; ends from the lowest and highest
    leg numbers."""
    out = with_journey_facts(_carrier_priorities(legs, airlines, None), [
        _selected().alias("_sel"),
        _first("from_airport").alias("_f"),
        _last("to_airport").alias("_l"),
    ])
    flags = SmallDimension(airport_flags(airports).drop("is_gb"))
    fill = {"is_eu": False, "is_tr": False}
    out = lookup(out, flags, norm_code(F.col("_f.from_airport")), "fo_", fill)
    out = lookup(out, flags, norm_code(F.col("_l.to_airport")), "ld_", fill)
    sel = F.col("_sel._carrier")
    verdict = cascade(F.col("fo_is_tr"), F.col("ld_is_tr"), F.col("fo_is_eu"), F.col("ld_is_eu"),
                      sel, sel.isin(*SPECIAL_CARRIERS))
    return out.select(*legs.columns, sel.alias("selected_airline_code"), verdict.alias("eu_eligible"))


def eligibility_by_regime(legs: DataFrame, airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """The four-regime rule: UK, TR, Serbia and EU; TR to TR is excluded."""
    tagged = tag_jurisdictions(legs, airports, airlines)
    c = norm_code("airline_code")
    touches_gb = F.col("from_is_gb") | F.col("to_is_gb")
    touches_tr = F.col("from_is_tr") | F.col("to_is_tr")
    touches_rs = norm_code("from_airport").isin(*SERBIAN_AIRPORTS) | norm_code("to_airport").isin(*SERBIAN_AIRPORTS)
    into_eu = (~F.col("from_is_eu") & F.col("to_is_eu")
               & (F.col("carrier_is_eu_carrier") | F.coalesce(c.isin(*SPECIAL_CARRIERS), F.lit(False))))
    out = with_journey_facts(tagged, [
        _first("from_airport").alias("_f"),
        _last("to_airport").alias("_l"),
        F.bool_or(_b(c.isin(*UK_CARRIERS) & touches_gb)).alias("uk"),
        F.bool_or(_b(c.isin(*TR_CARRIERS) & touches_tr)).alias("tr"),
        F.bool_or(_b(c.isin(*SERBIAN_CARRIERS) & touches_rs)).alias("rs"),
        F.bool_or(_b(into_eu)).alias("_into_eu"),
    ])
    flags = SmallDimension(airport_flags(airports).drop("is_gb"))
    fill = {"is_eu": False, "is_tr": False}
    out = lookup(out, flags, norm_code(F.col("_f.from_airport")), "fo_", fill)
    out = lookup(out, flags, norm_code(F.col("_l.to_airport")), "ld_", fill)
    eu = F.col("fo_is_eu") | (F.col("ld_is_eu") & F.col("_into_eu"))
    eligible = F.when(F.col("fo_is_tr") & F.col("ld_is_tr"), False).otherwise(
        F.col("uk") | F.col("tr") | F.col("rs") | eu)
    return out.select(*legs.columns, "uk", "tr", "rs", eu.alias("eu"), eligible.alias("eligible"))
