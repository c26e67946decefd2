"""Dimension lookups: airport jurisdictions, zones, claim limits, carriers.

Dimension tables are de-duplicated to one row per trimmed upper-case code
before any join, so repeated or untidy dimension rows never repeat facts.
They are broadcast only after a bounded row count proves them small; beyond
the bound the join falls back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import is_blank, norm_code

# Airports outside the EU regime even when listed as covered.
NON_EU_COUNTRIES = ("TR", "MA")

# Airports of the Serbian regime.
SERBIAN_AIRPORTS = ("BEG", "INI", "KVO")


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` when its size is proven small (see
    :class:`SmallDimension`); a large table is joined by shuffle."""
    return SmallDimension(df).side(df)


def airport_flags(airports: DataFrame) -> DataFrame:
    """One row per airport code: ``is_eu``, ``is_tr``, ``is_gb``.

    EU = some row with the code is covered and its country is not TR or MA;
    TR and GB = some row has that country code.
    """
    cc = F.upper(F.coalesce(F.col("country_code"), F.lit("")))
    return (airports.filter(~is_blank("iata"))
            .groupBy(norm_code("iata").alias("code"))
            .agg(F.bool_or(F.coalesce(F.col("covered"), F.lit(False)) & ~cc.isin(*NON_EU_COUNTRIES)).alias("is_eu"),
                 F.bool_or(cc == "TR").alias("is_tr"),
                 F.bool_or(cc == "GB").alias("is_gb")))


def airline_flags(airlines: DataFrame) -> DataFrame:
    """One row per carrier code: ``is_eu_carrier`` (some row has in_union 1)."""
    return (airlines.filter(~is_blank("iata_code"))
            .groupBy(norm_code("iata_code").alias("code"))
            .agg(F.bool_or(F.coalesce(F.col("in_union") == 1, F.lit(False))).alias("is_eu_carrier")))


def valid_zone(zone) -> Column:
    """True when the JVM knows the zone name (invalid names would raise)."""
    z = F.col(zone) if isinstance(zone, str) else zone
    return F.try_reflect(F.lit("java.time.ZoneId"), F.lit("of"), z).isNotNull()


def airport_zones(airports: DataFrame) -> DataFrame:
    """One row per airport code with a known zone name (``zone``)."""
    return (airports.filter(~is_blank("iata") & F.col("timezone").isNotNull())
            .select(norm_code("iata").alias("code"), F.col("timezone").alias("zone"))
            .filter(valid_zone("zone"))
            .groupBy("code").agg(F.min("zone").alias("zone")))


def airport_limits(airports: DataFrame, claim_limits: DataFrame) -> DataFrame:
    """One row per airport code: its country's ``limit_l1`` / ``limit_l2``.

    Airport country names match ``claim_limits.country`` exactly; NULL limits
    count 0; a code in several countries takes the largest limit.
    """
    limits = claim_limits.select(F.col("country").alias("_country"),
                                 F.coalesce("limit_l1", F.lit(0.0)).alias("l1"),
                                 F.coalesce("limit_l2", F.lit(0.0)).alias("l2"))
    named = airports.filter(~is_blank("iata")).select(norm_code("iata").alias("code"), "country_name")
    return (named.join(bounded_broadcast(limits), named["country_name"] == limits["_country"], "inner")
            .groupBy("code").agg(F.max("l1").alias("limit_l1"), F.max("l2").alias("limit_l2")))


# Largest optimizer size estimate (bytes) of a dimension that is broadcast.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` (from file sizes and the plan),
    obtained without running a job; None when unavailable."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    except Exception:
        return None
    return int(size.toString()) if hasattr(size, "toString") else int(size)


class SmallDimension:
    """A one-row-per-code dimension whose size was checked once; joins with
    it are broadcast when the check proved it small.

    The optimizer's estimate in bytes decides, without a job. Where it is large
    or unknown, joins shuffle.
    """

    def __init__(self, df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES):
        size = estimated_bytes(df)
        self.small = size is not None and size <= max_bytes
        self.df = df

    def side(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self.small else df


def lookup(df: DataFrame, dim, code: Column, prefix: str, fill: dict | None = None) -> DataFrame:
    """Left-join a one-row-per-code dimension on ``code``; dimension columns
    get ``prefix``; ``fill`` gives values for unmatched codes. ``dim`` is a
    DataFrame or a :class:`SmallDimension` (size already checked)."""
    checked = dim if isinstance(dim, SmallDimension) else SmallDimension(dim)
    key = f"_{prefix}code"
    cols = [c for c in checked.df.columns if c != "code"]
    right = checked.df.select(F.col("code").alias(key), *[F.col(c).alias(f"{prefix}{c}") for c in cols])
    joined = df.join(checked.side(right), code == F.col(key), "left")
    fill = fill or {}
    added = [F.coalesce(F.col(f"{prefix}{c}"), F.lit(fill[c])).alias(f"{prefix}{c}") if c in fill
             else F.col(f"{prefix}{c}") for c in cols]
    return joined.select(*[df[c] for c in df.columns], *added)


def utc_offset_hours(zone, day) -> Column:
    """UTC offset in hours at local noon of ``day`` in ``zone``, to one
    decimal (halves away from zero) as DECIMAL(4,1); NULL without a zone."""
    z = F.col(zone) if isinstance(zone, str) else zone
    d = F.col(day) if isinstance(day, str) else day
    noon = F.to_date(d).cast("timestamp_ntz") + F.expr("INTERVAL 12 HOURS")
    minutes = F.timestamp_diff("MINUTE", F.convert_timezone(z, F.lit("UTC"), noon), noon)
    hours = F.round(minutes.cast("decimal(10,2)") / F.lit(60), 1).cast("decimal(4,1)")
    return F.when(z.isNotNull() & d.isNotNull(), hours)
