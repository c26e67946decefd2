"""Jobs over enriched leg tables (operating flights and actual times)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import LEG_TIME_FORMATS, parse_first
from skyledger.functions.flights import operating_carrier
from skyledger.functions.text import norm_code
from skyledger.operators import journeys as J
from skyledger.operators.claims import missed_connections
from skyledger.operators.dimensions import SmallDimension, airport_zones, lookup, utc_offset_hours
from skyledger.operators.status import STATUS_KEY, flight_key, irregular_flags, latest_status, status_fields
from skyledger.sources.stages import StageStore
from skyledger.sources.tables import read_table


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def tag_jurisdictions(spark: SparkSession, data_dir: str) -> DataFrame:
    legs = _t(spark, data_dir, "flight_legs")
    out = J.tag_jurisdictions(legs, _t(spark, data_dir, "airports"), _t(spark, data_dir, "airlines"))
    return out.select("leg_id", F.col("from_is_eu").alias("from_eu"), F.col("to_is_eu").alias("to_eu"),
                      F.col("from_is_tr").alias("from_tr"), F.col("to_is_tr").alias("to_tr"),
                      F.col("from_is_gb").alias("from_gb"), F.col("to_is_gb").alias("to_gb"),
                      F.col("carrier_is_eu_carrier").alias("carrier_eu"))


def leg_utc_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    legs = _t(spark, data_dir, "flight_legs")
    zones = SmallDimension(airport_zones(_t(spark, data_dir, "airports")))
    out = lookup(legs, zones, norm_code("from_airport"), "dep_")
    out = lookup(out, zones, norm_code("to_airport"), "arr_")
    return out.select("leg_id", utc_offset_hours("dep_zone", "departure_date").alias("gmt_departure"),
                      utc_offset_hours("arr_zone", "departure_date").alias("gmt_arrival"))


def journey_bookends(spark: SparkSession, data_dir: str) -> DataFrame:
    out = J.journey_bookends(_t(spark, data_dir, "flight_legs"))
    return out.select("leg_id", "first_origin", "first_airline",
                      F.col("last_leg_airport_computed").alias("last_leg_airport"),
                      F.col("is_single_flight_computed").alias("is_single_flight"))


def representative_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per journey with its representative carrier."""
    return J.representative_per_journey(_t(spark, data_dir, "flight_legs"), _t(spark, data_dir, "airlines"))


def journey_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    out = J.journey_eligibility(_t(spark, data_dir, "flight_legs"), _t(spark, data_dir, "airports"))
    return out.select("leg_id", "eu_eligible")


def eligibility_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    out = J.eligibility_by_regime(_t(spark, data_dir, "flight_legs"), _t(spark, data_dir, "airports"),
                                  _t(spark, data_dir, "airlines"))
    return out.select("leg_id", "uk", "tr", "rs", "eu", "eligible")


def _flags_if(eligible, col):
    return F.when(eligible, F.col(col)).otherwise(F.lit(0)).cast("int")


def reevaluate_by_operating_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligibility by operating carrier; writes the updated leg table."""
    legs = _t(spark, data_dir, "flight_legs")
    out = J.journey_eligibility(legs, _t(spark, data_dir, "airports"), carrier=operating_carrier("operating_flight_no"),
                                last_destination="stored")
    e = F.col("eu_eligible")
    out = out.select("leg_id", "connection_id", "eu_eligible", _flags_if(e, "is_time_limit_l1").alias("is_time_limit_l1"),
                     _flags_if(e, "is_time_limit_l2").alias("is_time_limit_l2"))
    return StageStore(spark).write(out, "legs-operating-carrier")


def reevaluate_by_representative_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    legs = _t(spark, data_dir, "flight_legs")
    out = J.eligibility_by_representative(legs, _t(spark, data_dir, "airports"), _t(spark, data_dir, "airlines"))
    e = F.col("eu_eligible")
    out = out.select("leg_id", "connection_id", "selected_airline_code", "eu_eligible",
                     _flags_if(e, "is_time_limit_l1").alias("is_time_limit_l1"),
                     _flags_if(e, "is_time_limit_l2").alias("is_time_limit_l2"))
    return StageStore(spark).write(out, "legs-representative-carrier")


def flag_missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    out = missed_connections(_t(spark, data_dir, "flight_legs"))
    out = StageStore(spark).write(out, "legs-missed-connections")
    return out.select("leg_id", "delay_miss_connection", "is_miss_connection")


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    legs = _t(spark, data_dir, "flight_legs")
    cols = ("scheduled_departure", "scheduled_arrival", "actual_departure", "actual_arrival")
    return legs.select("leg_id", *[parse_first(F.col(c), LEG_TIME_FORMATS).alias(c) for c in cols])


def enrich_legs_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest usable cached status of each leg's flight on its departure day."""
    legs = _t(spark, data_dir, "flight_legs")
    keyed = legs.select("leg_id", *[c.alias(name) for name, c in flight_key().items()])
    latest = latest_status(_t(spark, data_dir, "status_cache"))
    fields = status_fields()
    flags = irregular_flags()
    statuses = latest.select(*STATUS_KEY, F.lit(True).alias("matched"), fields["status_code"].alias("status_code"),
                             fields["actual_departure"].alias("actual_departure"),
                             fields["actual_arrival"].alias("actual_arrival"),
                             *[v.alias(k) for k, v in flags.items()])
    out = keyed.join(statuses, list(STATUS_KEY), "left")
    out = out.select("leg_id", F.coalesce("matched", F.lit(False)).alias("matched"), "status_code",
                     "actual_departure", "actual_arrival", "is_canceled", "is_diverted", "is_delayed")
    return StageStore(spark).write(out, "legs-enriched")


# ---------------------------------------------------------------------------
# SQL checks (DuckDB, over tables registered under their names); the tests
# compare the jobs above with these statements.
# ---------------------------------------------------------------------------

def _norm(col: str) -> str:
    return f"upper(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'))"


def _blank(col: str) -> str:
    return f"({col} IS NULL OR regexp_matches({col}, '^\\s*$'))"


_DIMS_SQL = f"""
  ap AS (SELECT {_norm('iata')} AS code,
                bool_or(coalesce(covered, false) AND upper(coalesce(country_code, '')) NOT IN ('TR', 'MA')) AS is_eu,
                bool_or(upper(coalesce(country_code, '')) = 'TR') AS is_tr,
                bool_or(upper(coalesce(country_code, '')) = 'GB') AS is_gb
         FROM airports WHERE NOT {_blank('iata')} GROUP BY 1),
  al AS (SELECT {_norm('iata_code')} AS code, bool_or(coalesce(in_union = 1, false)) AS is_eu_carrier
         FROM airlines WHERE NOT {_blank('iata_code')} GROUP BY 1)"""

_SPECIAL = "('BA', 'TK', 'PC', 'JU', 'FH', 'VF', 'VS', 'XQ')"


def _journeys_sql(carrier: str) -> str:
    """Legs with journey key ``j``, per-leg carrier ``c`` and first/last leg
    values over the journey ordered by (leg_no, leg_id)."""
    return f"""
  l0 AS (SELECT *, coalesce(connection_id, 'leg:' || leg_id) AS j, {carrier} AS c0 FROM flight_legs),
  l AS (SELECT *, CASE WHEN {_blank('c0')} THEN NULL ELSE {_norm('c0')} END AS c,
               first_value(from_airport) OVER w AS fo,
               first_value(CASE WHEN {_blank('c0')} THEN NULL ELSE {_norm('c0')} END) OVER w AS fc,
               first_value(last_leg_airport) OVER w AS stored_last,
               first_value(to_airport) OVER (PARTITION BY j ORDER BY leg_no DESC, leg_id DESC) AS ld,
               count(*) OVER (PARTITION BY j) AS n
        FROM l0 WINDOW w AS (PARTITION BY j ORDER BY leg_no, leg_id))"""


def _cascade_sql(dest: str, rule2: str, rule3: str) -> str:
    return f"""
  e AS (SELECT l.*, coalesce(o.is_tr, false) AS fo_tr, coalesce(o.is_eu, false) AS fo_eu,
               coalesce(d.is_tr, false) AS ld_tr, coalesce(d.is_eu, false) AS ld_eu,
               bool_or(coalesce(c IN {_SPECIAL}, false)) OVER (PARTITION BY j) AS any_special
        FROM l LEFT JOIN ap o ON o.code = {_norm('l.fo')} LEFT JOIN ap d ON d.code = {_norm(dest)}),
  v AS (SELECT *, CASE WHEN fo_tr AND ld_tr THEN false
                       WHEN fo_tr AND coalesce({rule2} IN ('LH', 'XQ', 'QR'), false) THEN true
                       WHEN {rule3} THEN true
                       WHEN NOT fo_eu AND NOT ld_eu THEN false
                       WHEN fo_eu THEN true ELSE false END AS eu_eligible FROM e)"""


JOURNEY_BOOKENDS_SQL = f"""
WITH {_journeys_sql('airline_code')}
SELECT leg_id, fo AS first_origin,
       first_value(airline_code) OVER (PARTITION BY j ORDER BY leg_no, leg_id) AS first_airline,
       ld AS last_leg_airport, n = 1 AS is_single_flight
FROM l
"""

TAG_JURISDICTIONS_SQL = f"""
WITH {_DIMS_SQL}
SELECT leg_id, coalesce(f.is_eu, false) AS from_eu, coalesce(t.is_eu, false) AS to_eu,
       coalesce(f.is_tr, false) AS from_tr, coalesce(t.is_tr, false) AS to_tr,
       coalesce(f.is_gb, false) AS from_gb, coalesce(t.is_gb, false) AS to_gb,
       coalesce(a.is_eu_carrier, false) AS carrier_eu
FROM flight_legs
LEFT JOIN ap f ON f.code = {_norm('from_airport')}
LEFT JOIN ap t ON t.code = {_norm('to_airport')}
LEFT JOIN al a ON a.code = {_norm('airline_code')}
"""

JOURNEY_ELIGIBILITY_SQL = f"""
WITH {_DIMS_SQL}, {_journeys_sql('airline_code')}, {_cascade_sql('l.ld', 'fc', 'any_special')}
SELECT leg_id, eu_eligible FROM v
"""

REEVALUATE_BY_OPERATING_CARRIER_SQL = f"""
WITH {_DIMS_SQL},
  {_journeys_sql("CASE WHEN " + _blank('operating_flight_no') + " THEN NULL ELSE upper(substr(regexp_replace(operating_flight_no, '^\\s+|\\s+$', '', 'g'), 1, 2)) END")},
  {_cascade_sql('l.stored_last', 'fc', 'any_special')}
SELECT leg_id, connection_id, eu_eligible,
       CAST(CASE WHEN eu_eligible THEN is_time_limit_l1 ELSE 0 END AS INTEGER) AS is_time_limit_l1,
       CAST(CASE WHEN eu_eligible THEN is_time_limit_l2 ELSE 0 END AS INTEGER) AS is_time_limit_l2
FROM v
"""

_REP_CARRIER = ("CASE WHEN NOT " + _blank("operating_flight_no") + " AND NOT " +
                _blank("substr(regexp_replace(operating_flight_no, '^\\s+|\\s+$', '', 'g'), 1, 2)") +
                " THEN upper(substr(regexp_replace(operating_flight_no, '^\\s+|\\s+$', '', 'g'), 1, 2)) ELSE "
                "CASE WHEN " + _blank("airline_code") + " THEN NULL ELSE " + _norm("airline_code") + " END END")

_SELECTED_SQL = f"""
  s AS (SELECT l.*, CASE WHEN c IN {_SPECIAL} THEN 0 WHEN coalesce(a.is_eu_carrier, false) THEN 1 ELSE 2 END AS pr
        FROM l LEFT JOIN al a ON a.code = l.c),
  sel AS (SELECT j, first(c ORDER BY pr, leg_no, leg_id) AS selected_airline_code FROM s GROUP BY j)"""

REPRESENTATIVE_AIRLINE_SQL = f"""
WITH {_DIMS_SQL}, {_journeys_sql(_REP_CARRIER)}, {_SELECTED_SQL}
SELECT DISTINCT coalesce(l.connection_id, l.leg_id) AS journey, sel.selected_airline_code
FROM l JOIN sel USING (j)
"""

REEVALUATE_BY_REPRESENTATIVE_CARRIER_SQL = f"""
WITH {_DIMS_SQL}, {_journeys_sql(_REP_CARRIER)}, {_SELECTED_SQL},
  l2 AS (SELECT l.* EXCLUDE (fc), sel.selected_airline_code AS fc FROM l JOIN sel USING (j)),
  {_cascade_sql('l.ld', 'fc', 'coalesce(fc IN ' + _SPECIAL + ', false)').replace('FROM l LEFT JOIN', 'FROM l2 l LEFT JOIN')}
SELECT leg_id, connection_id, fc AS selected_airline_code, eu_eligible,
       CAST(CASE WHEN eu_eligible THEN is_time_limit_l1 ELSE 0 END AS INTEGER) AS is_time_limit_l1,
       CAST(CASE WHEN eu_eligible THEN is_time_limit_l2 ELSE 0 END AS INTEGER) AS is_time_limit_l2
FROM v
"""

_TIME_FORMATS_SQL = "['%Y-%m-%d %H:%M:%S', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%Y-%m-%d %H:%M']"


def _parse_time_sql(col: str) -> str:
    return f"try_strptime(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'), {_TIME_FORMATS_SQL})"


PARSE_DATES_SQL = "SELECT leg_id, " + ", ".join(
    f"{_parse_time_sql(c)} AS {c}" for c in ("scheduled_departure", "scheduled_arrival", "actual_departure",
                                              "actual_arrival")) + " FROM flight_legs"

FLAG_MISSED_CONNECTIONS_SQL = f"""
WITH t AS (SELECT *, {_parse_time_sql('actual_arrival')} AS arr, {_parse_time_sql('scheduled_departure')} AS dep,
                  lower(status) AS st FROM flight_legs),
  j AS (SELECT *,
          bool_or(coalesce(starts_with(st, 'cancel') OR starts_with(st, 'diver'), false))
            OVER (PARTITION BY connection_id) AS disrupted,
          first_value(coalesce(is_single_flight = 0 AND contains(st, 'delay'), false))
            OVER (PARTITION BY connection_id ORDER BY leg_no DESC, leg_id DESC) AS delayed_tail,
          lead(dep) OVER (PARTITION BY connection_id ORDER BY leg_no, leg_id) AS next_dep
        FROM t),
  d AS (SELECT leg_id, CASE WHEN connection_id IS NOT NULL AND NOT disrupted AND NOT delayed_tail
                            THEN CAST(date_diff('second', arr, next_dep) AS BIGINT) END AS delay_miss_connection
        FROM j)
SELECT leg_id, delay_miss_connection, delay_miss_connection <= 2700 AS is_miss_connection FROM d
"""

ELIGIBILITY_BY_REGIME_SQL = f"""
WITH {_DIMS_SQL}, {_journeys_sql('airline_code')},
  t AS (SELECT l.*, coalesce(f.is_eu, false) AS f_eu, coalesce(f.is_tr, false) AS f_tr, coalesce(f.is_gb, false) AS f_gb,
               coalesce(d.is_eu, false) AS t_eu, coalesce(d.is_tr, false) AS t_tr, coalesce(d.is_gb, false) AS t_gb,
               coalesce(a.is_eu_carrier, false) AS c_eu
        FROM l LEFT JOIN ap f ON f.code = {_norm('l.from_airport')} LEFT JOIN ap d ON d.code = {_norm('l.to_airport')}
               LEFT JOIN al a ON a.code = {_norm('l.airline_code')}),
  r AS (SELECT *,
          bool_or(coalesce(c IN ('BA', 'VS') AND (f_gb OR t_gb), false)) OVER (PARTITION BY j) AS uk,
          bool_or(coalesce(c IN ('TK', 'PC', 'FH', 'XQ', 'VF') AND (f_tr OR t_tr), false)) OVER (PARTITION BY j) AS tr,
          bool_or(coalesce(c = 'JU' AND ({_norm('from_airport')} IN ('BEG', 'INI', 'KVO')
                                         OR {_norm('to_airport')} IN ('BEG', 'INI', 'KVO')), false))
            OVER (PARTITION BY j) AS rs,
          bool_or(coalesce(NOT f_eu AND t_eu AND (c_eu OR c IN {_SPECIAL}), false)) OVER (PARTITION BY j) AS into_eu
        FROM t),
  e AS (SELECT r.*, coalesce(o.is_eu, false) AS fo_eu, coalesce(o.is_tr, false) AS fo_tr,
               coalesce(d.is_eu, false) AS ld_eu, coalesce(d.is_tr, false) AS ld_tr
        FROM r LEFT JOIN ap o ON o.code = {_norm('r.fo')} LEFT JOIN ap d ON d.code = {_norm('r.ld')})
SELECT leg_id, uk, tr, rs, fo_eu OR (ld_eu AND into_eu) AS eu,
       CASE WHEN fo_tr AND ld_tr THEN false ELSE uk OR tr OR rs OR fo_eu OR (ld_eu AND into_eu) END AS eligible
FROM e
"""

ENRICH_LEGS_WITH_STATUS_SQL = r"""
WITH k AS (SELECT leg_id, substr(upper(regexp_replace(flight_number, '^\s+|\s+$', '', 'g')), 1, 2) AS airline_code,
                  regexp_replace(substr(upper(regexp_replace(flight_number, '^\s+|\s+$', '', 'g')), 3), '^0+', '')
                    AS flight_number,
                  CAST(departure_date AS DATE) AS flight_date FROM flight_legs),
  s0 AS (SELECT *, row_number() OVER (PARTITION BY airline_code, flight_number, flight_date
                                      ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM status_cache),
  s1 AS (SELECT airline_code, flight_number, flight_date, raw_json AS raw,
                CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'OBJECT' AND json_keys(raw_json) = ['data']
                     AND json_type(raw_json, '$.data') = 'OBJECT' ELSE false END AS env
         FROM s0 WHERE rn = 1),
  s2 AS (SELECT *, CASE WHEN env THEN CAST(raw -> '$.data' AS VARCHAR) ELSE raw END AS payload FROM s1),
  s AS (SELECT * FROM s2 WHERE coalesce(CASE WHEN json_valid(payload) THEN
                                 json_type(payload) = 'OBJECT' AND len(json_keys(payload)) > 0 END, false))
SELECT leg_id, s.payload IS NOT NULL AS matched,
  payload ->> '$.status.statusCode' AS status_code,
  CASE WHEN payload ->> '$.schedule.estimatedActualDepartureTitle' = 'Actual'
       THEN TRY_CAST(payload ->> '$.schedule.estimatedActualDeparture' AS TIMESTAMP) END AS actual_departure,
  CASE WHEN payload ->> '$.schedule.estimatedActualArrivalTitle' = 'Actual'
       THEN TRY_CAST(payload ->> '$.schedule.estimatedActualArrival' AS TIMESTAMP) END AS actual_arrival,
  CASE WHEN s.payload IS NOT NULL THEN
    coalesce(CASE WHEN json_type(payload, '$.flightNote.canceled') = 'BOOLEAN'
                  THEN payload ->> '$.flightNote.canceled' = 'true' END, false)
    OR coalesce(payload ->> '$.status.statusCode' = 'C', false) END AS is_canceled,
  CASE WHEN s.payload IS NOT NULL THEN
    coalesce(CASE WHEN json_type(payload, '$.status.diverted') = 'BOOLEAN'
                  THEN payload ->> '$.status.diverted' = 'true' END, false)
    OR coalesce(payload ->> '$.status.statusCode' = 'D', false) END AS is_diverted,
  CASE WHEN s.payload IS NOT NULL THEN
    coalesce(CASE WHEN payload ->> '$.schedule.estimatedActualDepartureTitle' IN ('Actual', 'Estimated')
       THEN (epoch_us(TRY_CAST(payload ->> '$.schedule.estimatedActualDeparture' AS TIMESTAMP))
             - epoch_us(TRY_CAST(payload ->> '$.schedule.scheduledDeparture' AS TIMESTAMP))) / 60000000.0 END, 0) > 10
    OR coalesce(CASE WHEN payload ->> '$.schedule.estimatedActualArrivalTitle' IN ('Actual', 'Estimated')
       THEN (epoch_us(TRY_CAST(payload ->> '$.schedule.estimatedActualArrival' AS TIMESTAMP))
             - epoch_us(TRY_CAST(payload ->> '$.schedule.scheduledArrival' AS TIMESTAMP))) / 60000000.0 END, 0) > 10
  END AS is_delayed
FROM k LEFT JOIN s USING (airline_code, flight_number, flight_date)
"""


def legs_by_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns of enriched legs that verdicts use, stored in buckets of their
    journey (``_journey``): any number of verdicts then needs no further shuffle."""
    legs = _t(spark, data_dir, "flight_legs").select(
        "leg_id", "connection_id", "leg_no", "from_airport", "to_airport", "last_leg_airport", "airline_code",
        "operating_flight_no", J.journey_key().alias("_journey"))
    return StageStore(spark).write_bucketed(legs, "legs-by-journey", "_journey")


def eligibility_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys whose verdict depends on the carrier rule applied.

    For every journey of the enriched leg table: the cascade by marketing
    airline, by operating carrier (stored last destination), by representative
    carrier, and the four-regime rule. One row per journey where they do not
    all agree, so a reviewer can see which rule grants or denies the claim.
    The legs are shuffled once, into buckets of their journey; each verdict is
    then a grouped pass over them, and the four are joined bucket by bucket.
    """
    legs = legs_by_journey(spark, data_dir)
    airports, airlines = _t(spark, data_dir, "airports"), _t(spark, data_dir, "airlines")

    def per_journey(df, *facts):
        return df.groupBy("_journey").agg(*facts)

    marketing = per_journey(J.journey_eligibility(legs, airports), F.bool_or("eu_eligible").alias("by_marketing"),
                            F.min(F.coalesce("connection_id", "leg_id")).alias("journey"))
    operating = per_journey(J.journey_eligibility(legs, airports, carrier=operating_carrier("operating_flight_no"),
                                                  last_destination="stored"), F.bool_or("eu_eligible").alias("by_operating"))
    representative = per_journey(J.eligibility_by_representative(legs, airports, airlines),
                                 F.bool_or("eu_eligible").alias("by_representative"),
                                 F.min("selected_airline_code").alias("selected_airline_code"))
    regime = per_journey(J.eligibility_by_regime(legs, airports, airlines), F.bool_or("eligible").alias("by_regime"))
    out = marketing.join(operating, "_journey").join(representative, "_journey").join(regime, "_journey")
    verdicts = ["by_marketing", "by_operating", "by_representative", "by_regime"]
    agree = F.greatest(*verdicts) == F.least(*verdicts)
    return out.filter(~agree).select("journey", *verdicts, "selected_airline_code")

LEG_UTC_OFFSETS_SQL = f"""
WITH z AS (SELECT {_norm('iata')} AS code, min(timezone) AS zone FROM airports
           WHERE NOT {_blank('iata')} AND timezone IN (SELECT name FROM pg_timezone_names())
           GROUP BY 1),
  l AS (SELECT leg_id, CAST(CAST(departure_date AS DATE) AS TIMESTAMP) + INTERVAL 12 HOUR AS noon,
               {_norm('from_airport')} AS f, {_norm('to_airport')} AS t
        FROM flight_legs)
SELECT leg_id,
  CAST(round(CAST((epoch(noon) - epoch(noon AT TIME ZONE zf.zone)) / 60 AS DECIMAL(10, 2)) / 60, 1)
       AS DECIMAL(4, 1)) AS gmt_departure,
  CAST(round(CAST((epoch(noon) - epoch(noon AT TIME ZONE zt.zone)) / 60 AS DECIMAL(10, 2)) / 60, 1)
       AS DECIMAL(4, 1)) AS gmt_arrival
FROM l LEFT JOIN z zf ON zf.code = l.f LEFT JOIN z zt ON zt.code = l.t
"""
