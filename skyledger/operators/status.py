"""Flight-status payloads: parsing, board sightings, delays and flags.

Payloads are saved JSON text, with or without a ``{"data": ...}`` envelope.
Everything is parsed on the JVM with ``json_object_keys`` (cheap validity and
envelope test), ``get_json_object`` and ``from_json`` with fixed schemas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.arrays import as_col
from skyledger.functions.dates import iso_ntz, minutes_between
from skyledger.functions.text import norm_code

SCHEDULE = ("struct<scheduledDeparture:string,estimatedActualDeparture:string,"
            "estimatedActualDepartureTitle:string,scheduledArrival:string,"
            "estimatedActualArrival:string,estimatedActualArrivalTitle:string>")
STATUS = ("struct<statusCode:string,status:string,finalStatus:string,diverted:boolean,"
          "delay:struct<departure:struct<minutes:double>,arrival:struct<minutes:double>>>")
NOTE = "struct<canceled:boolean>"
CARRIER = "struct<fs:string,flightNumber:string,name:string>"

STATUS_SCHEMA = (f"struct<carrier:{CARRIER},departureAirport:struct<fs:string>,arrivalAirport:struct<fs:string>,"
                 f"flightNote:{NOTE},schedule:{SCHEDULE},status:{STATUS}>")
BOARD_SCHEMA = (f"struct<flights:array<struct<carrier:{CARRIER},isCodeshare:boolean,airport:struct<fs:string>,"
                f"schedule:{SCHEDULE},status:{STATUS},flightNote:{NOTE}>>>")

STATUS_KEY = ("airline_code", "flight_number", "flight_date")

# Delay (minutes) above which a flight counts as delayed.
DELAY_THRESHOLD_MINUTES = 10.0


def unwrap_payload(raw) -> tuple[Column, Column, Column]:
    """(usable, enveloped, payload text) of a saved JSON payload.

    An object whose only key is ``data`` holding an object is unwrapped.
    NULL, blank, invalid JSON, JSON null, non-objects and empty objects are
    not usable; ``enveloped`` and the payload are NULL then.
    """
    raw = as_col(raw)
    keys = F.json_object_keys(raw)
    inner = F.get_json_object(raw, "$.data")
    enveloped = F.coalesce((F.size(keys) == 1) & (F.get(keys, 0) == "data")
                           & F.json_object_keys(inner).isNotNull(), F.lit(False))
    payload = F.when(enveloped, inner).otherwise(raw)
    alone = F.json_array_length(F.concat(F.lit("["), raw, F.lit("]"))) == 1  # no text after the object
    usable = F.coalesce((F.size(F.json_object_keys(payload)) > 0) & alone, F.lit(False))
    return usable, F.when(usable, enveloped), F.when(usable, payload)


def parse_status(df: DataFrame, raw: str = "raw_json") -> DataFrame:
    """Add ``usable``, ``enveloped`` and the parsed payload struct ``st``."""
    usable, enveloped, payload = unwrap_payload(raw)
    df = df.withColumn("_payload", payload).withColumn("usable", usable).withColumn("enveloped", enveloped)
    return df.withColumn("st", F.from_json("_payload", STATUS_SCHEMA)).drop("_payload")


def status_fields(st: str = "st") -> dict[str, Column]:
    """Flattened schedule, actual times (only when titled Actual) and status."""
    s = F.col(st)
    sch = s["schedule"]
    return {
        "departure_airport": s["departureAirport"]["fs"],
        "arrival_airport": s["arrivalAirport"]["fs"],
        "scheduled_departure": iso_ntz(sch["scheduledDeparture"]),
        "actual_departure": F.when(sch["estimatedActualDepartureTitle"] == "Actual",
                                   iso_ntz(sch["estimatedActualDeparture"])),
        "scheduled_arrival": iso_ntz(sch["scheduledArrival"]),
        "actual_arrival": F.when(sch["estimatedActualArrivalTitle"] == "Actual",
                                 iso_ntz(sch["estimatedActualArrival"])),
        "status_code": s["status"]["statusCode"],
        "status": s["status"]["status"],
        "final_status": s["status"]["finalStatus"],
    }


def computed_delay(st: str, end: str) -> Column:
    """Actual or estimated minus scheduled time in signed fractional minutes,
    when titled Actual or Estimated; ``end`` is Departure or Arrival."""
    sch = F.col(st)["schedule"]
    title = sch[f"estimatedActual{end}Title"]
    delay = minutes_between(iso_ntz(sch[f"scheduled{end}"]), iso_ntz(sch[f"estimatedActual{end}"]))
    return F.when(title.isin("Actual", "Estimated"), delay)


def delay_fields(st: str = "st") -> dict[str, Column]:
    s = F.col(st)
    return {
        "reported_departure": s["status"]["delay"]["departure"]["minutes"],
        "reported_arrival": s["status"]["delay"]["arrival"]["minutes"],
        "computed_departure": computed_delay(st, "Departure"),
        "computed_arrival": computed_delay(st, "Arrival"),
    }


def irregular_flags(st: str = "st", threshold: float = DELAY_THRESHOLD_MINUTES) -> dict[str, Column]:
    """Cancelled (note flag or code C), diverted (flag or code D), delayed
    (either computed delay above ``threshold``, NULL as 0); never NULL."""
    s = F.col(st)
    code = s["status"]["statusCode"]
    f = F.lit(False)
    return {
        "is_canceled": F.coalesce(s["flightNote"]["canceled"], f) | F.coalesce(code == "C", f),
        "is_diverted": F.coalesce(s["status"]["diverted"], f) | F.coalesce(code == "D", f),
        "is_delayed": (F.coalesce(computed_delay(st, "Departure"), F.lit(0.0)) > threshold)
                      | (F.coalesce(computed_delay(st, "Arrival"), F.lit(0.0)) > threshold),
    }


def any_flag() -> Column:
    return F.col("is_canceled") | F.col("is_diverted") | F.col("is_delayed")


def latest_per_key(df: DataFrame, keys=STATUS_KEY, carry=("raw_json",)) -> DataFrame:
    """The row per key with the latest ``fetched_at`` (ties: largest
    ``fetch_id``), via a partially aggregated ``max`` of a struct."""
    best = F.max(F.struct("fetched_at", "fetch_id", *carry)).alias("_b")
    return df.groupBy(*keys).agg(best).select(*keys, "_b.*")


def latest_status(statuses: DataFrame, keys=STATUS_KEY) -> DataFrame:
    """The latest lookup per key where its payload is usable, parsed as ``st``.
    Payloads are parsed first, so that only their typed fields are shuffled."""
    return latest_per_key(parse_status(statuses), keys, carry=("usable", "st")).filter("usable")


def flight_key(flight_number="flight_number", day="departure_date") -> dict[str, Column]:
    """Status key of a leg: the first two characters of its trimmed upper-case
    flight number, the rest without leading zeros, and the departure day."""
    code = norm_code(flight_number)
    number = F.regexp_replace(F.substring(code, 3, 1 << 20), "^0+", "")
    return dict(zip(STATUS_KEY, (F.substring(code, 1, 2), number, F.to_date(day))))


def first_per_key(df: DataFrame, keys=STATUS_KEY, carry=("raw_json", "fetched_at")) -> DataFrame:
    """The row per key with the smallest ``fetch_id``."""
    best = F.min(F.struct("fetch_id", *carry)).alias("_b")
    return df.groupBy(*keys).agg(best).select(*keys, "_b.*")


def flatten_boards(boards: DataFrame, carriers: DataFrame | None = None) -> DataFrame:
    """One sighting per listed flight of each saved board.

    Codeshares and entries without carrier code or number are dropped;
    repeats within a board are kept (``entry_pos`` tells them apart). An
    optional one-column ``carriers`` frame (``airline_code``) keeps only those
    carriers via a semi join.
    """
    usable, _, payload = unwrap_payload("payload")
    parsed = boards.select("board_id", F.col("airport").alias("board_airport"), "board_date", "hour",
                           "direction", F.from_json(payload, BOARD_SCHEMA)["flights"].alias("_flights"))
    e = F.col("_e")
    out = (parsed.select("board_id", "board_airport", "board_date", "hour", "direction",
                         F.posexplode_outer("_flights").alias("entry_pos", "_e"))
           .filter(~F.coalesce(e["isCodeshare"], F.lit(False))
                   & F.coalesce(e["carrier"]["fs"] != "", F.lit(False))
                   & F.coalesce(e["carrier"]["flightNumber"] != "", F.lit(False)))
           .select("board_id", "board_airport", "board_date", "hour", "direction", "entry_pos",
                   e["carrier"]["fs"].alias("airline_code"),
                   e["carrier"]["flightNumber"].alias("flight_number"),
                   e["airport"]["fs"].alias("other_airport"),
                   F.struct(F.lit(None).cast("struct<fs:string>").alias("departureAirport"),
                            F.lit(None).cast("struct<fs:string>").alias("arrivalAirport"),
                            e["schedule"].alias("schedule"), e["status"].alias("status"),
                            e["flightNote"].alias("flightNote")).alias("entry_status")))
    if carriers is not None:
        out = out.join(carriers.select("airline_code").distinct(), "airline_code", "left_semi")
    return out


def dedup_sightings(sightings: DataFrame, grain: str = "sighting") -> DataFrame:
    """One sighting per flight and day (``flight``: first by board airport,
    ``dep`` before ``arr``, hour, board) or per flight, day, direction and
    board airport (``sighting``: first by hour, board)."""
    s = sightings.withColumn("flight_date", F.col("board_date"))
    key = ["airline_code", "flight_number", "flight_date"]
    rest = [c for c in s.columns if c not in key]
    if grain == "flight":
        dir_rank = F.when(F.col("direction") == "dep", 0).otherwise(1)
        order = [F.col("board_airport"), dir_rank, F.col("hour"), F.col("board_id"), F.col("entry_pos")]
    elif grain == "sighting":
        key = key + ["direction", "board_airport"]
        rest = [c for c in s.columns if c not in key]
        order = [F.col("hour"), F.col("board_id"), F.col("entry_pos")]
    else:
        raise ValueError(f"unknown grain {grain!r}")
    ranked = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    best = F.min(F.struct(*ranked, *[F.col(c) for c in rest])).alias("_b")
    picked = s.groupBy(*key).agg(best)
    return picked.select(*key, *[F.col(f"_b.{c}").alias(c) for c in rest])


def attach_status(sightings: DataFrame, statuses: DataFrame, keys=STATUS_KEY) -> tuple[DataFrame, DataFrame]:
    """Join sightings to the latest cached status of their key.

    Returns (matched, pending): matched sightings with a usable status
    (``st``), and sightings whose key has no cached lookup at all. A key whose
    latest payload is unusable is in neither: it is known to have no status.
    """
    matched = sightings.join(latest_status(statuses, keys).select(*keys, "st"), list(keys), "inner")
    pending = sightings.join(statuses.select(*keys), list(keys), "left_anti")
    return matched, pending
