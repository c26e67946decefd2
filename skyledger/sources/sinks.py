"""CSV exports of leg and booking tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The 34-column leg exchange layout, in file order, with the leg-table column
# that fills each (None: no leg value, written empty).
LEG_EXPORT_LAYOUT = (
    ("Id", "leg_id"), ("ConnectionID", "connection_id"), ("PaxName", "pax_name"),
    ("AgencyRefNumber", None), ("ETicketNo", "eticket_no"), ("FlightNumber", "flight_number"),
    ("DepartureDate", "departure"), ("FileName", "source_file"), ("BookingRef", "booking_ref"),
    ("AirlineCode", "airline_code"), ("FromAirport", "from_airport"), ("ToAirport", "to_airport"),
    ("LastLegAirport", "last_leg_airport"), ("GMTDeparture", "gmt_departure"), ("GMTArrival", "gmt_arrival"),
    ("EUEligible", "eu_eligible"), ("EUEligibleDuration", "eligible_duration"), ("ExtraNote", None),
    ("FlightFound", "flight_found"), ("LegNo", "leg_no"), ("IsTimeLimitL1", "is_time_limit_l1"),
    ("IsTimeLimitL2", "is_time_limit_l2"), ("EUFlights_Id", None), ("Link_Id", None),
    ("DelayInSecond", None), ("Status", None), ("IsSingleFlight", "is_single_flight"),
    ("IsMultiSegment", "is_multi_segment"), ("OperatingFlightNo", None), ("ScheduledDeparture", None),
    ("ScheduledArrival", None), ("ActualDeparture", None), ("ActualArrival", None), ("SourceData", None),
)

# Flags written as 1/0 with NULL as 0.
LEG_EXPORT_FLAGS = ("EUEligible", "FlightFound", "IsTimeLimitL1", "IsTimeLimitL2", "IsSingleFlight", "IsMultiSegment")


def leg_export_frame(legs: DataFrame) -> DataFrame:
    """Legs projected to the exchange layout, every value as text."""
    cols: list[Column] = []
    for name, src in LEG_EXPORT_LAYOUT:
        value = F.col(src) if src and src in legs.columns else F.lit(None)
        if name in LEG_EXPORT_FLAGS:
            value = F.when(value.cast("boolean"), F.lit("1")).otherwise(F.lit("0"))
        elif name == "DepartureDate":
            value = F.date_format(value, "yyyy-MM-dd HH:mm:ss")
        cols.append(value.cast("string").alias(name))
    return legs.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Headered CSV folder, NULL written empty, no BOM.

    Fields are quoted only when needed, quotes inside a field are doubled
    (standard CSV, not backslash escapes) and values keep their leading and
    trailing spaces.
    """
    (df.write.mode("overwrite").option("header", True).option("nullValue", "").option("emptyValue", "")
       .option("quoteAll", False).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered CSV folder back with every column as text."""
    return (spark.read.option("header", True).option("inferSchema", False).option("multiLine", True)
            .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(path))


def export_legs_csv(legs: DataFrame, path: str) -> None:
    write_csv(leg_export_frame(legs), path)


def export_table_csv(df: DataFrame, path: str, date_cols: tuple[str, ...] = ()) -> None:
    """Any table as headered CSV; ``date_cols`` written as ``yyyy-MM-dd``."""
    out = df.withColumns({c: F.date_format(F.col(c), "yyyy-MM-dd") for c in date_cols})
    write_csv(out, path)
