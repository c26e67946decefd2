"""Jobs over the saved flight-status feed: boards and cached lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.claims import missed_connections
from skyledger.operators.status import (STATUS_KEY, any_flag, attach_status, dedup_sightings, delay_fields,
                                        flatten_boards, irregular_flags, latest_per_key, latest_status, parse_status,
                                        status_fields)
from skyledger.sources.lasting import LastingTable, output_table
from skyledger.sources.stages import StageStore
from skyledger.sources.tables import read_table

IRREGULAR_COLUMNS = ["flight_date", "flight_number", "airline_code", "departure_airport", "arrival_airport",
                     "scheduled_departure", "actual_departure", "scheduled_arrival", "actual_arrival",
                     "status_code", "status", "final_status", "delay_departure_min", "delay_arrival_min",
                     "is_canceled", "is_diverted", "is_delayed"]

CACHE_BUCKETS = 64


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def classified(df: DataFrame, st: str = "st") -> DataFrame:
    """Status fields, computed delays and flags of parsed payloads."""
    fields = status_fields(st)
    delays = delay_fields(st)
    flags = irregular_flags(st)
    return df.withColumns({
        **fields,
        "delay_departure_min": delays["computed_departure"],
        "delay_arrival_min": delays["computed_arrival"],
        **flags,
    })


def checked_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Board sightings (one per flight, day, airport and direction) joined to
    the latest usable cached status of their flight and day."""
    sightings = dedup_sightings(flatten_boards(_t(spark, data_dir, "board_snapshots")), "sighting")
    joined, _ = attach_status(sightings, _t(spark, data_dir, "status_cache"))
    out = classified(joined)
    dep = F.col("direction") == "dep"
    arr = F.col("direction") == "arr"
    return out.withColumns({
        "departure_airport": F.when(dep, F.col("board_airport")).otherwise(F.col("departure_airport")),
        "arrival_airport": F.when(arr, F.col("board_airport")).otherwise(F.col("arrival_airport")),
        "flight_number": F.concat(F.col("airline_code"), F.col("flight_number")),
    })


def irregular_flights_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sighted flights that were cancelled, diverted or delayed, kept in a table by
    flight date: a run replaces the dates that its boards cover, no others."""
    out = checked_sightings(spark, data_dir).filter(any_flag()).select(*IRREGULAR_COLUMNS, "board_airport",
                                                                        "direction")
    days = [str(r.board_date) for r in _t(spark, data_dir, "board_snapshots").select("board_date").distinct().collect()]
    table = output_table(spark, data_dir, "irregular-flights")
    table.replace_parts(out, F.col("flight_date"), days)
    return table.read_parts(days)


def irregular_flights_from_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Irregular flights from status fields carried inside board entries."""
    sightings = dedup_sightings(flatten_boards(_t(spark, data_dir, "board_snapshots")), "sighting")
    s = F.col("entry_status")
    has_status = s["schedule"].isNotNull() | s["status"].isNotNull() | s["flightNote"].isNotNull()
    out = classified(sightings.filter(has_status), st="entry_status")
    dep = F.col("direction") == "dep"
    arr = F.col("direction") == "arr"
    out = out.withColumns({
        "departure_airport": F.when(dep, F.col("board_airport")).otherwise(F.col("other_airport")),
        "arrival_airport": F.when(arr, F.col("board_airport")).otherwise(F.col("other_airport")),
        "flight_number": F.concat(F.col("airline_code"), F.col("flight_number")),
    })
    out = out.filter(any_flag()).select(*IRREGULAR_COLUMNS, "board_airport", "direction")
    return StageStore(spark).write(out, "irregular-flights-boards")


def read_status_json(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_status(_t(spark, data_dir, "status_cache"))
    st = F.col("st")
    return parsed.select("fetch_id", "usable", "enveloped",
                         F.when(F.col("usable"), st["status"]["statusCode"]).alias("status_code"),
                         F.when(F.col("usable"), st["departureAirport"]["fs"]).alias("departure_airport"),
                         F.when(F.col("usable"), st["arrivalAirport"]["fs"]).alias("arrival_airport"))


def _usable_statuses(spark, data_dir) -> DataFrame:
    return parse_status(_t(spark, data_dir, "status_cache")).filter("usable")


def extract_status(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _usable_statuses(spark, data_dir)
    fields = status_fields()
    return df.select("fetch_id", "flight_date",
                     F.concat(F.col("airline_code"), F.col("flight_number")).alias("flight_number"),
                     "airline_code", *[fields[c].alias(c) for c in (
                         "departure_airport", "arrival_airport", "scheduled_departure", "actual_departure",
                         "scheduled_arrival", "actual_arrival", "status_code", "status", "final_status")])


def flight_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _usable_statuses(spark, data_dir)
    return df.select("fetch_id", *[v.alias(k) for k, v in delay_fields().items()])


def irregular_flags_query(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _usable_statuses(spark, data_dir)
    return df.select("fetch_id", *[v.alias(k) for k, v in irregular_flags().items()])


def flatten_boards_query(spark: SparkSession, data_dir: str) -> DataFrame:
    out = flatten_boards(_t(spark, data_dir, "board_snapshots"))
    return out.select("board_id", "board_airport", "board_date", "hour", "direction", "airline_code",
                      "flight_number", "other_airport")


def dedup_sightings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings at both grains, told apart by ``grain``."""
    flat = flatten_boards(_t(spark, data_dir, "board_snapshots"))
    cols = ["airline_code", "flight_number", "flight_date", "board_airport", "direction", "hour"]
    flight = dedup_sightings(flat, "flight").select(F.lit("flight").alias("grain"), *cols)
    sighting = dedup_sightings(flat, "sighting").select(F.lit("sighting").alias("grain"), *cols)
    return flight.unionByName(sighting)


def pending_status_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sighted flights with no cached lookup at all (unusable ones count as
    known)."""
    flat = flatten_boards(_t(spark, data_dir, "board_snapshots"))
    keys = flat.select("airline_code", "flight_number", F.col("board_date").alias("flight_date")).distinct()
    cached = _t(spark, data_dir, "status_cache").select(*STATUS_KEY)
    return keys.join(cached, list(STATUS_KEY), "left_anti")


def missing_board_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport x day x hour x direction windows without any saved board.

    The day range comes from scalar subqueries (min and max board date), so
    each airport row generates its own windows; no cross join is planned.
    """
    boards = _t(spark, data_dir, "board_snapshots")
    first = boards.select(F.min("board_date")).scalar()
    last = boards.select(F.max("board_date")).scalar()
    airports = boards.select("airport").distinct()
    expected = airports.select(
        "airport",
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 DAY"))).alias("board_date"),
    ).select("airport", "board_date", F.explode(F.array(*[F.lit(h) for h in (0, 6, 12, 18)])).alias("hour"),
             F.explode(F.array(F.lit("dep"), F.lit("arr"))).alias("direction"))
    present = boards.select("airport", "board_date", "hour", "direction")
    return expected.join(present, ["airport", "board_date", "hour", "direction"], "left_anti")


def merge_status_cache(cache: DataFrame | None, lookups: DataFrame) -> DataFrame:
    """Upsert lookups into a cache keyed by carrier, number and date: the
    latest fetched row per key wins (ties: largest fetch id). Idempotent and
    independent of batch order."""
    rows = lookups if cache is None else cache.unionByName(lookups)
    merged = latest_per_key(rows.select(*STATUS_KEY, "fetched_at", "fetch_id", "raw_json"))
    return merged.select(*STATUS_KEY, "fetch_id", "fetched_at", "raw_json")


def upsert_lookups(cache: LastingTable, lookups: DataFrame, buckets: int = CACHE_BUCKETS) -> DataFrame:
    """Merge lookups into a lasting cache and return it.

    The cache is kept by bucket of the key, and only buckets with new lookups are
    read and written again. A cache keeps its number of buckets for good.
    """
    bucket = F.pmod(F.xxhash64(*STATUS_KEY), F.lit(buckets))
    touched = [str(r[0]) for r in lookups.select(bucket).distinct().collect()]
    return cache.replace_parts(merge_status_cache(cache.read_parts(touched), lookups), bucket, touched)


def refresh_status_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the saved lookups into the lasting cache of this data folder."""
    cache = upsert_lookups(output_table(spark, data_dir, "status-cache"), _t(spark, data_dir, "status_cache"))
    return parse_status(cache).select(*STATUS_KEY, "fetch_id", "fetched_at", "usable")


def status_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights whose latest lookup changed the first lookup's verdict."""
    cache = _t(spark, data_dir, "status_cache")
    parsed = parse_status(cache)
    flags = irregular_flags()
    flagged = parsed.select(*STATUS_KEY, "fetch_id", "fetched_at",
                            *[F.when(F.col("usable"), v).alias(k) for k, v in flags.items()])
    per_key = flagged.groupBy(*STATUS_KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct("fetch_id", "is_canceled", "is_diverted", "is_delayed")).alias("_first"),
        F.max(F.struct("fetched_at", "fetch_id", "is_canceled", "is_diverted", "is_delayed")).alias("_latest"))
    differs = F.lit(False)
    for k in ("is_canceled", "is_diverted", "is_delayed"):
        differs = differs | ~F.col(f"_first.{k}").eqNullSafe(F.col(f"_latest.{k}"))

    def irregular(p):
        return F.col(f"{p}.is_canceled") | F.col(f"{p}.is_diverted") | F.col(f"{p}.is_delayed")

    return per_key.filter((F.col("_n") >= 2) & differs).select(
        *STATUS_KEY, F.col("_first.fetch_id").alias("first_fetch_id"),
        F.col("_latest.fetch_id").alias("latest_fetch_id"),
        irregular("_first").alias("first_irregular"), irregular("_latest").alias("latest_irregular"))


def delay_quantiles_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90, p99 arrival delay per carrier over the latest
    status of each flight (sketch-based, partially aggregated)."""
    latest = latest_status(_t(spark, data_dir, "status_cache"))
    delays = latest.select("airline_code", delay_fields()["computed_arrival"].alias("d")).filter(F.col("d").isNotNull())
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], 10000)
    return delays.groupBy("airline_code").agg(F.count(F.lit(1)).alias("flights"), q.alias("_q")).select(
        "airline_code", "flights", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def distinct_flights_checked_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flights looked up per flight date, and all lookups.

    The count must be within 5% on every date, including days with a handful
    of flights where a sketch (HyperLogLog) can miss by one, so it is counted
    exactly with two aggregations: per (date, carrier, number) with map-side
    combine, then per date. The shuffled data is bounded by the distinct
    flights per day, not by the lookups.
    """
    cache = _t(spark, data_dir, "status_cache")
    per_flight = cache.groupBy("flight_date", "airline_code", "flight_number").agg(F.count(F.lit(1)).alias("n"))
    return per_flight.groupBy("flight_date").agg(F.count(F.lit(1)).alias("flights_estimate"),
                                                 F.sum("n").alias("lookups"))


def irregular_rate_by_airport_day(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = checked_sightings(spark, data_dir)
    out = checked.groupBy("board_airport", "flight_date").agg(
        F.count(F.lit(1)).alias("checked"), F.count_if(any_flag()).alias("irregular"))
    return out.withColumn("rate", F.col("irregular") / F.col("checked"))


def disruption_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights checked, irregular flights and missed connections, one row.

    Sightings are joined to their statuses once for both of their totals; the
    third is a scalar subquery, so that no cross join is needed.
    """
    legs = missed_connections(_t(spark, data_dir, "flight_legs"))
    checked = checked_sightings(spark, data_dir).agg(F.count(F.lit(1)).alias("flights_checked"), F.count_if(any_flag()).alias("irregular"))
    return checked.select(
        "flights_checked", "irregular",
        legs.select(F.count_if(F.coalesce(F.col("is_miss_connection"), F.lit(False)))).scalar()
            .alias("missed_connections"),
    )


def stream_irregular_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the status stream over the saved lookups until caught up and return
    what it found (see :mod:`skyledger.streaming.irregular`)."""
    from skyledger.streaming import irregular

    store = StageStore(spark)
    sink, checkpoint = store.path("stream-irregular"), store.path("stream-irregular-checkpoint")
    irregular.stream_irregular_flights(spark, data_dir, sink, checkpoint, pattern="{status_cache.parquet}").awaitTermination()
    return irregular.irregular_flights(LastingTable(spark, sink))


# ---------------------------------------------------------------------------
# SQL checks (DuckDB, over tables registered under their names); the tests
# compare the jobs above with these statements.
# ---------------------------------------------------------------------------

def _payload_sql(table: str, raw: str, cols: str, name: str = "p") -> str:
    """CTE ``name``: rows of ``table`` with ``env`` (enveloped), ``payload``
    and ``usable``."""
    return f"""
    {name}0 AS (SELECT {cols}, {raw} AS raw,
             CASE WHEN json_valid({raw}) THEN
               json_type({raw}) = 'OBJECT' AND json_keys({raw}) = ['data'] AND json_type({raw}, '$.data') = 'OBJECT'
             ELSE false END AS env
           FROM {table}),
    {name}1 AS (SELECT *, CASE WHEN env THEN CAST(raw -> '$.data' AS VARCHAR) ELSE raw END AS payload FROM {name}0),
    {name}2 AS (SELECT *, coalesce(CASE WHEN json_valid(payload) THEN
                               json_type(payload) = 'OBJECT' AND len(json_keys(payload)) > 0 END, false) AS usable
          FROM {name}1),
    {name} AS (SELECT * EXCLUDE (payload), CASE WHEN usable THEN payload END AS payload FROM {name}2)"""


_STATUS_COLS = "fetch_id, airline_code, flight_number, flight_date, fetched_at"

_FIELDS_SQL = """
  payload ->> '$.departureAirport.fs' AS departure_airport,
  payload ->> '$.arrivalAirport.fs' AS arrival_airport,
  TRY_CAST(payload ->> '$.schedule.scheduledDeparture' AS TIMESTAMP) AS scheduled_departure,
  CASE WHEN payload ->> '$.schedule.estimatedActualDepartureTitle' = 'Actual'
       THEN TRY_CAST(payload ->> '$.schedule.estimatedActualDeparture' AS TIMESTAMP) END AS actual_departure,
  TRY_CAST(payload ->> '$.schedule.scheduledArrival' AS TIMESTAMP) AS scheduled_arrival,
  CASE WHEN payload ->> '$.schedule.estimatedActualArrivalTitle' = 'Actual'
       THEN TRY_CAST(payload ->> '$.schedule.estimatedActualArrival' AS TIMESTAMP) END AS actual_arrival,
  payload ->> '$.status.statusCode' AS status_code,
  payload ->> '$.status.status' AS status,
  payload ->> '$.status.finalStatus' AS final_status"""


def _computed_sql(end: str) -> str:
    return f"""CASE WHEN payload ->> '$.schedule.estimatedActual{end}Title' IN ('Actual', 'Estimated')
       THEN (epoch_us(TRY_CAST(payload ->> '$.schedule.estimatedActual{end}' AS TIMESTAMP))
             - epoch_us(TRY_CAST(payload ->> '$.schedule.scheduled{end}' AS TIMESTAMP))) / 60000000.0 END"""


_FLAGS_SQL = f"""
  coalesce(CASE WHEN json_type(payload, '$.flightNote.canceled') = 'BOOLEAN'
                THEN payload ->> '$.flightNote.canceled' = 'true' END, false)
    OR coalesce(payload ->> '$.status.statusCode' = 'C', false) AS is_canceled,
  coalesce(CASE WHEN json_type(payload, '$.status.diverted') = 'BOOLEAN'
                THEN payload ->> '$.status.diverted' = 'true' END, false)
    OR coalesce(payload ->> '$.status.statusCode' = 'D', false) AS is_diverted,
  coalesce({_computed_sql('Departure')}, 0) > 10 OR coalesce({_computed_sql('Arrival')}, 0) > 10 AS is_delayed"""

READ_STATUS_JSON_SQL = f"""
WITH {_payload_sql('status_cache', 'raw_json', _STATUS_COLS)}
SELECT fetch_id, usable, CASE WHEN usable THEN env END AS enveloped,
  CASE WHEN usable THEN payload ->> '$.status.statusCode' END AS status_code,
  CASE WHEN usable THEN payload ->> '$.departureAirport.fs' END AS departure_airport,
  CASE WHEN usable THEN payload ->> '$.arrivalAirport.fs' END AS arrival_airport
FROM p
"""

EXTRACT_STATUS_SQL = f"""
WITH {_payload_sql('status_cache', 'raw_json', _STATUS_COLS)}
SELECT fetch_id, flight_date, airline_code || flight_number AS flight_number, airline_code, {_FIELDS_SQL}
FROM p WHERE usable
"""

FLIGHT_DELAYS_SQL = f"""
WITH {_payload_sql('status_cache', 'raw_json', _STATUS_COLS)}
SELECT fetch_id,
  TRY_CAST(payload ->> '$.status.delay.departure.minutes' AS DOUBLE) AS reported_departure,
  TRY_CAST(payload ->> '$.status.delay.arrival.minutes' AS DOUBLE) AS reported_arrival,
  {_computed_sql('Departure')} AS computed_departure,
  {_computed_sql('Arrival')} AS computed_arrival
FROM p WHERE usable
"""

IRREGULAR_FLAGS_SQL = f"""
WITH {_payload_sql('status_cache', 'raw_json', _STATUS_COLS)}
SELECT fetch_id, {_FLAGS_SQL}
FROM p WHERE usable
"""

REFRESH_STATUS_CACHE_SQL = f"""
WITH {_payload_sql('status_cache', 'raw_json', _STATUS_COLS)},
  k AS (SELECT *, row_number() OVER (PARTITION BY airline_code, flight_number, flight_date
                                     ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM p)
SELECT airline_code, flight_number, flight_date, fetch_id, fetched_at, usable FROM k WHERE rn = 1
"""

STATUS_CORRECTIONS_SQL = f"""
WITH {_payload_sql('status_cache', 'raw_json', _STATUS_COLS)},
  f AS (SELECT airline_code, flight_number, flight_date, fetch_id, fetched_at,
               CASE WHEN usable THEN c END AS c, CASE WHEN usable THEN d END AS d, CASE WHEN usable THEN l END AS l
        FROM (SELECT *, {_FLAGS_SQL.replace(' AS is_canceled', ' AS c').replace(' AS is_diverted', ' AS d')
                          .replace(' AS is_delayed', ' AS l')} FROM p)),
  r AS (SELECT *, row_number() OVER w1 AS first_rn, row_number() OVER w2 AS latest_rn,
               count(*) OVER (PARTITION BY airline_code, flight_number, flight_date) AS n
        FROM f
        WINDOW w1 AS (PARTITION BY airline_code, flight_number, flight_date ORDER BY fetch_id),
               w2 AS (PARTITION BY airline_code, flight_number, flight_date ORDER BY fetched_at DESC, fetch_id DESC))
SELECT a.airline_code, a.flight_number, a.flight_date, a.fetch_id AS first_fetch_id, b.fetch_id AS latest_fetch_id,
       a.c OR a.d OR a.l AS first_irregular, b.c OR b.d OR b.l AS latest_irregular
FROM r a JOIN r b USING (airline_code, flight_number, flight_date)
WHERE a.first_rn = 1 AND b.latest_rn = 1 AND a.n >= 2
  AND (a.c IS DISTINCT FROM b.c OR a.d IS DISTINCT FROM b.d OR a.l IS DISTINCT FROM b.l)
"""

_FLAT_BOARDS_SQL = f"""
  {_payload_sql('board_snapshots', 'payload', 'board_id, airport AS board_airport, board_date, hour, direction',
                 name='bp')},
  e AS (SELECT board_id, board_airport, board_date, hour, direction,
               unnest(CASE WHEN usable AND json_type(payload, '$.flights') = 'ARRAY'
                           THEN json_extract(payload, '$.flights[*]') ELSE [] END) AS e FROM bp),
  flat AS (SELECT board_id, board_airport, board_date, hour, direction,
                  e ->> '$.carrier.fs' AS airline_code, e ->> '$.carrier.flightNumber' AS flight_number,
                  e ->> '$.airport.fs' AS other_airport
           FROM e
           WHERE coalesce(e ->> '$.isCodeshare', 'false') <> 'true'
             AND coalesce(e ->> '$.carrier.fs', '') <> '' AND coalesce(e ->> '$.carrier.flightNumber', '') <> '')"""

FLATTEN_BOARDS_SQL = f"""
WITH {_FLAT_BOARDS_SQL}
SELECT * FROM flat
"""

PENDING_STATUS_LOOKUPS_SQL = f"""
WITH {_FLAT_BOARDS_SQL}
SELECT airline_code, flight_number, board_date AS flight_date FROM flat
EXCEPT
SELECT airline_code, flight_number, flight_date FROM status_cache
"""

MISSING_BOARD_WINDOWS_SQL = """
WITH a AS (SELECT DISTINCT airport FROM board_snapshots),
     d AS (SELECT CAST(unnest(generate_series(min(board_date), max(board_date), INTERVAL 1 DAY)) AS DATE) AS board_date
           FROM board_snapshots),
     h AS (SELECT unnest([0, 6, 12, 18]) AS hour),
     r AS (SELECT unnest(['dep', 'arr']) AS direction),
     expected AS (SELECT airport, board_date, hour, direction FROM a, d, h, r)
SELECT * FROM expected
EXCEPT
SELECT airport, board_date, hour, direction FROM board_snapshots
"""

_CHECKED_SQL = f"""
  {_FLAT_BOARDS_SQL},
  s AS (SELECT DISTINCT airline_code, flight_number, board_date AS flight_date, direction, board_airport FROM flat),
  {_payload_sql('status_cache', 'raw_json', _STATUS_COLS)},
  k AS (SELECT *, row_number() OVER (PARTITION BY airline_code, flight_number, flight_date
                                     ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM p),
  checked AS (
    SELECT s.flight_date, s.airline_code || s.flight_number AS flight_number, s.airline_code,
           CASE WHEN s.direction = 'dep' THEN s.board_airport ELSE payload ->> '$.departureAirport.fs' END
             AS departure_airport,
           CASE WHEN s.direction = 'arr' THEN s.board_airport ELSE payload ->> '$.arrivalAirport.fs' END
             AS arrival_airport,
           {_FIELDS_SQL.split('AS arrival_airport,', 1)[1]},
           {_computed_sql('Departure')} AS delay_departure_min,
           {_computed_sql('Arrival')} AS delay_arrival_min,
           {_FLAGS_SQL},
           s.board_airport, s.direction
    FROM s JOIN k ON k.rn = 1 AND k.usable AND k.airline_code = s.airline_code
                 AND k.flight_number = s.flight_number AND k.flight_date = s.flight_date)"""

IRREGULAR_FLIGHTS_FROM_FEED_SQL = f"""
WITH {_CHECKED_SQL}
SELECT * FROM checked WHERE is_canceled OR is_diverted OR is_delayed
"""

IRREGULAR_RATE_BY_AIRPORT_DAY_SQL = f"""
WITH {_CHECKED_SQL}
SELECT board_airport, flight_date, count(*) AS checked,
       count(*) FILTER (WHERE is_canceled OR is_diverted OR is_delayed) AS irregular,
       count(*) FILTER (WHERE is_canceled OR is_diverted OR is_delayed) / count(*) AS rate
FROM checked GROUP BY board_airport, flight_date
"""

DEDUP_SIGHTINGS_SQL = f"""
WITH {_FLAT_BOARDS_SQL},
  f AS (SELECT *, board_date AS flight_date,
          row_number() OVER (PARTITION BY airline_code, flight_number, board_date
                             ORDER BY board_airport, CASE WHEN direction = 'dep' THEN 0 ELSE 1 END, hour, board_id)
            AS rf,
          row_number() OVER (PARTITION BY airline_code, flight_number, board_date, direction, board_airport
                             ORDER BY hour, board_id) AS rs
        FROM flat)
SELECT 'flight' AS grain, airline_code, flight_number, flight_date, board_airport, direction, hour FROM f WHERE rf = 1
UNION ALL
SELECT 'sighting' AS grain, airline_code, flight_number, flight_date, board_airport, direction, hour FROM f WHERE rs = 1
"""

DISTINCT_FLIGHTS_CHECKED_DAILY_SQL = """
SELECT flight_date, count(DISTINCT (airline_code, flight_number)) AS flights_estimate, count(*) AS lookups
FROM status_cache GROUP BY flight_date
"""

IRREGULAR_FLIGHTS_FROM_BOARDS_SQL = f"""
WITH {_payload_sql('board_snapshots', 'payload', 'board_id, airport AS board_airport, board_date, hour, direction',
                   name='bp')},
  e0 AS (SELECT board_id, board_airport, board_date, hour, direction,
                unnest(CASE WHEN usable AND json_type(payload, '$.flights') = 'ARRAY'
                            THEN json_extract(payload, '$.flights[*]') ELSE [] END) AS e,
                unnest(CASE WHEN usable AND json_type(payload, '$.flights') = 'ARRAY'
                            THEN range(CAST(json_array_length(payload, '$.flights') AS BIGINT)) ELSE [] END) AS pos
         FROM bp),
  e1 AS (SELECT *, e ->> '$.carrier.fs' AS airline_code, e ->> '$.carrier.flightNumber' AS fn,
                e ->> '$.airport.fs' AS other_airport
         FROM e0
         WHERE coalesce(e ->> '$.isCodeshare', 'false') <> 'true'
           AND coalesce(e ->> '$.carrier.fs', '') <> '' AND coalesce(e ->> '$.carrier.flightNumber', '') <> ''),
  s AS (SELECT *, row_number() OVER (PARTITION BY airline_code, fn, board_date, direction, board_airport
                                     ORDER BY hour, board_id, pos) AS rn FROM e1),
  chosen AS (SELECT *, CAST(e AS VARCHAR) AS payload FROM s
             WHERE rn = 1 AND (coalesce(json_type(e, '$.schedule') = 'OBJECT', false)
                               OR coalesce(json_type(e, '$.status') = 'OBJECT', false)
                               OR coalesce(json_type(e, '$.flightNote') = 'OBJECT', false))),
  checked AS (
    SELECT board_date AS flight_date, airline_code || fn AS flight_number, airline_code,
           CASE WHEN direction = 'dep' THEN board_airport ELSE other_airport END AS departure_airport,
           CASE WHEN direction = 'arr' THEN board_airport ELSE other_airport END AS arrival_airport,
           {_FIELDS_SQL.split('AS arrival_airport,', 1)[1]},
           {_computed_sql('Departure')} AS delay_departure_min,
           {_computed_sql('Arrival')} AS delay_arrival_min,
           {_FLAGS_SQL},
           board_airport, direction
    FROM chosen)
SELECT * FROM checked WHERE is_canceled OR is_diverted OR is_delayed
"""


def _disruption_totals_sql() -> str:
    from skyledger.plans.legs_table import FLAG_MISSED_CONNECTIONS_SQL
    return f"""
WITH {_CHECKED_SQL}
SELECT (SELECT count(*) FROM checked) AS flights_checked,
       (SELECT count(*) FROM checked WHERE is_canceled OR is_diverted OR is_delayed) AS irregular,
       (SELECT count(*) FROM ({FLAG_MISSED_CONNECTIONS_SQL}) WHERE is_miss_connection) AS missed_connections
"""


DISRUPTION_TOTALS_SQL = _disruption_totals_sql()

STREAM_IRREGULAR_FLIGHTS_SQL = f"""
WITH {_payload_sql('status_cache', 'raw_json', _STATUS_COLS)},
  k AS (SELECT *, row_number() OVER (PARTITION BY airline_code, flight_number, flight_date ORDER BY fetch_id) AS rn
        FROM p),
  f AS (SELECT flight_date, airline_code || flight_number AS flight_number, airline_code, {_FIELDS_SQL},
               {_computed_sql('Departure')} AS delay_departure_min,
               {_computed_sql('Arrival')} AS delay_arrival_min,
               {_FLAGS_SQL}
        FROM k WHERE rn = 1 AND usable)
SELECT * FROM f WHERE is_canceled OR is_diverted OR is_delayed
"""
