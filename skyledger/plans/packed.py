"""Jobs over the packed booking export: cleaning, legs, claims, reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import BOOKING_DATE_FORMATS
from skyledger.functions.flights import SPECIAL_CARRIERS
from skyledger.operators.claims import DEFAULT_AS_OF
from skyledger.operators.dimensions import SmallDimension, airport_flags, lookup
from skyledger.operators.itinerary import unpack_packed_exports
from skyledger.operators.journeys import cascade
from skyledger.operators.legs import legs_list, standard_legs
from skyledger.operators.tables import find_orphans as find_lineage_orphans
from skyledger.operators.tables import spread
from skyledger.operators.validate import VERDICT_COLUMNS
from skyledger.plans.chain import PACKED, check_stage, keep_cleaned, route_stage, settle_stage, split_stage, start_chain
from skyledger.sources.sinks import export_legs_csv, read_csv_text
from skyledger.sources.stages import StageStore
from skyledger.sources.tables import read_table

ITINERARY_COLUMNS = ["record_id", "source_file", "ticket_no", "invoice_refund_id", "airline_code", "pax_name",
                     "gds_pnr", "flights", "dates", "arrival_dates", "airports"]


def packed_itineraries(exports: DataFrame) -> DataFrame:
    """Itinerary rows of the packed export with the source columns kept."""
    return unpack_packed_exports(exports).select(*ITINERARY_COLUMNS)


class PackedRun:
    """One run of the packed cleaning chain with its stage tables.

    The tables of single steps go once the chain is done, unless ``keep_steps``.
    """

    def __init__(self, spark: SparkSession, data_dir: str, store: StageStore | None = None,
                 as_of: dt.datetime = DEFAULT_AS_OF, keep_steps: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.store = store or StageStore(spark)
        self.as_of = as_of
        self.keep_steps = keep_steps
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def unpacked(self) -> DataFrame:
        """Itinerary rows as a step of the chain: readable as ``itineraries``, but
        written only where :meth:`itineraries` asks for the table."""
        if "itineraries" not in self._cache:
            self.store.views["itineraries"] = packed_itineraries(spread(self.table("booking_exports"), "record_id"))
        return self.store.read("itineraries")

    def itineraries(self) -> DataFrame:
        if "itineraries" not in self._cache:
            self.store.views.pop("itineraries", None)
            self._cache["itineraries"] = self.store.write(packed_itineraries(self.table("booking_exports")),
                                                          "itineraries")
        return self._cache["itineraries"]

    def _once(self, name: str, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def split(self) -> DataFrame:
        """All rows after alignment and the calendar-day split (written)."""
        return self._once("split", lambda: self.store.write(self._pieces(), "split"))

    def _pieces(self) -> DataFrame:
        return split_stage(start_chain(self.unpacked(), "record_id"), PACKED)

    def _checked(self) -> DataFrame:
        """Rows after the split with their verdicts, written together with the split
        unless that was written before."""
        if "split" in self._cache:
            return self.store.write(check_stage(self._cache["split"], PACKED), "split-verdicts")
        checked = self.store.write(check_stage(self._pieces(), PACKED), "split")
        self._cache["split"] = self.store.views["split"] = checked.drop(*VERDICT_COLUMNS)
        return checked

    def validated(self) -> DataFrame:
        """Rows kept by the split, validated and de-duplicated (written)."""
        return self._once("validate", lambda: self.store.write(self._validation(), "validate"))

    def _validation(self) -> DataFrame:
        return settle_stage(self._checked().filter(F.col("reason_code").isNull()), PACKED, self.store)

    def routed(self) -> DataFrame:
        """Clean validated rows after the ordered route rules (each readable)."""
        return self._once("route", self._route)

    def _route(self) -> DataFrame:
        if "validate" in self._cache:
            return route_stage(self.validated().filter(F.col("reason_code").isNull()), PACKED, self.store)
        routed = route_stage(self._validation(), PACKED, self.store, before="validate")
        self._cache["validate"] = self.store.read("validate")
        return routed

    def stages(self) -> dict[str, DataFrame]:
        routed = self.routed()  # first, so that the validated rows are written with it
        result = (self.split().filter(F.col("reason_code").isNotNull())
                  .unionByName(self.validated().filter(F.col("reason_code").isNotNull()))
                  .unionByName(routed))
        return {"split": self.split(), "validate": self.validated(), "route": routed, "result": result}

    def cleaned(self) -> DataFrame:
        """Final clean itineraries and every rejected row (written). The clean ones are
        read from the last pass of the route rules, which holds them already."""
        if "rejects" not in self._cache:
            result = self.stages()["result"]
            last = [name for name in self.store.written if name.startswith("route-") and "verdicts" not in name][-1]
            self._cache["rejects"] = self.store.write(result.filter(F.col("reason_code").isNotNull()), "rejects")
            self._cache["clean"] = self.store.views["clean"] = self.store.read("route-clean")
            if not self.keep_steps:
                self.drop_steps("rejects", last)
        return self._cache["clean"].unionByName(self._cache["rejects"])

    def drop_steps(self, *kept: str) -> None:
        self.store.drop(*[name for name in self.store.written if name not in kept])

    def clean_itineraries(self) -> DataFrame:
        self.cleaned()
        return self._cache["clean"]

    def legs(self) -> DataFrame:
        if "legs" not in self._cache:
            legs = standard_legs(self.clean_itineraries(), self.table("airports"), max_legs=5)
            self._cache["legs"] = self.store.write(legs, "legs")
        return self._cache["legs"]

    def timed_legs(self) -> DataFrame:
        if "timed_legs" not in self._cache:
            legs = standard_legs(self.clean_itineraries(), self.table("airports"), max_legs=5,
                                 claim_limits=self.table("claim_limits"), as_of=self.as_of)
            self._cache["timed_legs"] = self.store.write(legs, "legs-time-limits")
        return self._cache["timed_legs"]


# ---------------------------------------------------------------------------
# Query jobs
# ---------------------------------------------------------------------------

def load_packed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed export rows as itinerary rows (written as the itinerary stage)."""
    run = PackedRun(spark, data_dir)
    return run.itineraries().select("record_id", "source_file", "ticket_no", "invoice_refund_id", "airline_code",
                                    "pax_name", "flights", "dates", "arrival_dates", "airports")


def split_itineraries_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned itineraries split on calendar-day gaps, plus rejected rows."""
    run = PackedRun(spark, data_dir)
    split = run.split()
    run.store.write(split.filter(F.col("reason_code").isNotNull()), "rejects-split")
    return split.select("record_id", "part_no", "id", "parent_id", "flights", "dates", "airports", "reason_code")


def validate_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation verdict of every row kept by the date split."""
    run = PackedRun(spark, data_dir)
    validated = run.validated()
    run.store.write(validated.filter(F.col("reason_code").isNotNull()), "rejects-validate")
    return validated.select("record_id", "part_no", "id", "flights", "reason_code", "reason_detail")


def apply_route_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route splits and rejections over clean itineraries."""
    run = PackedRun(spark, data_dir)
    routed = run.routed()
    return routed.select("record_id", "id", "parent_id", "flights", "dates", "airports", "reason_code")


def clean_packed_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole cleaning chain: final clean itineraries and every reject, each in
    a table that a rerun replaces."""
    run = PackedRun(spark, data_dir)
    kept = keep_cleaned(spark, data_dir, "packed", run.stages()["result"])
    run.drop_steps()
    return kept.select("record_id", "id", "parent_id", "flights", "dates", "airports", "stage",
                                "reason_code")


def build_standard_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    run = PackedRun(spark, data_dir)
    return run.legs().select(
        "record_id", "leg_no", "departure", "leg_id", "connection_id", "flight_number", "airline_code",
        "from_airport", "to_airport", "first_origin", "last_leg_airport", "gmt_departure", "gmt_arrival",
        "eu_eligible", "is_single_flight", "eticket_no", "booking_ref", "eligible_duration", "flight_found",
        "is_time_limit_l1", "is_time_limit_l2")


def set_claim_time_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    run = PackedRun(spark, data_dir)
    return run.timed_legs().select("record_id", "leg_no", "departure", "eu_eligible", "is_time_limit_l1",
                                   "is_time_limit_l2")


def claimable_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship job: raw packed export to eligible legs with claim flags.

    Writes the reject table, the standard leg table and the CSV export.
    """
    run = PackedRun(spark, data_dir)
    timed = run.timed_legs()
    export_legs_csv(timed, run.store.path("legs-csv"))
    return timed.filter(F.col("eu_eligible")).select(
        "record_id", "leg_no", "departure", "flight_number", "from_airport", "to_airport", "airline_code",
        "is_time_limit_l1", "is_time_limit_l2")


def export_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the leg exchange CSV and return it read back as text."""
    run = PackedRun(spark, data_dir)
    path = run.store.path("legs-csv")
    export_legs_csv(run.timed_legs(), path)
    return read_csv_text(spark, path).select("LegNo", "FlightNumber", "FromAirport", "ToAirport", "EUEligible",
                                             "IsTimeLimitL1", "IsTimeLimitL2", "FlightFound", "IsSingleFlight",
                                             "IsMultiSegment")


# ---------------------------------------------------------------------------
# Reports over the chain
# ---------------------------------------------------------------------------

def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per (stage, reason) with their share of source rows."""
    run = PackedRun(spark, data_dir)
    source_rows = run.table("booking_exports").select(F.count(F.lit(1))).scalar()
    rejected = run.cleaned().filter(F.col("reason_code").isNotNull())
    return (rejected.groupBy("stage", "reason_code").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("share", F.col("rows") / source_rows)
            .orderBy(F.desc("rows"), "stage", "reason_code"))


def reconcile_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the date-split stage and whether they balance.

    Pieces of a split source row carry ``parent_id``; an uncut row has none,
    so every count is one pass without a shuffle.
    """
    split = split_itineraries_by_date(spark, data_dir)
    kept = F.col("reason_code").isNull()
    piece = kept & F.col("parent_id").isNotNull()
    counts = split.agg(
        F.count_if(kept & F.col("parent_id").isNull()).alias("unsplit"),
        F.count_if(piece & (F.col("part_no") == 1)).alias("split_parents"),
        F.count_if(piece).alias("children"),
        F.count_if(~kept).alias("rejected"),
        F.count_if(kept).alias("output"),
    )
    source = read_table(spark, data_dir, "booking_exports").select(F.count(F.lit(1))).scalar()
    out = counts.select(source.alias("source"), "unsplit", "split_parents", "children", "rejected", "output")
    balanced = (F.col("source") + F.col("children") - F.col("split_parents") - F.col("rejected")) == F.col("output")
    return out.withColumn("balanced", balanced)


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of any stage whose parent id names no row that ever existed."""
    run = PackedRun(spark, data_dir, keep_steps=True)
    run.cleaned()
    # Step outputs only, which hold replaced rows as well: verdict, reject and combined tables repeat their rows.
    steps = [name for name in run.store.written
             if name in ("split", "validate") or (name.startswith("route-") and "-verdicts" not in name)]
    frames = [run.store.read(name).select("id", "parent_id") for name in steps]
    produced = frames[0]
    for f in frames[1:]:
        produced = produced.unionByName(f)
    known = produced.select("id").unionByName(
        run.table("booking_exports").select(F.col("record_id").cast("string").alias("id")))
    return find_lineage_orphans(produced, known).select("id", "parent_id").distinct()


def eligible_journeys_by_first_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys and eligible journeys per first airline, from raw bookings.

    Journeys are the rows kept by the date split; their legs and verdict are
    computed on the row itself, so only the final grouping shuffles.
    """
    run = PackedRun(spark, data_dir)
    chain = start_chain(run.itineraries(), "record_id")
    kept = split_stage(chain, PACKED).filter(F.col("reason_code").isNull())
    rows = kept.withColumn("_legs", legs_list(airline=F.col("airline_code"), max_legs=5,
                                                      formats=BOOKING_DATE_FORMATS))
    first, last = F.get("_legs", 0), F.try_element_at("_legs", F.lit(-1))
    rows = rows.select((F.size("_legs") > 0).alias("_has_legs"), first["airline_code"].alias("first_airline"),
                       first["from_airport"].alias("_fo"), last["to_airport"].alias("_ld"),
                       F.exists("_legs", lambda x: F.coalesce(x["airline_code"].isin(*SPECIAL_CARRIERS),
                                                              F.lit(False))).alias("_special"))
    flags = SmallDimension(airport_flags(run.table("airports")).drop("is_gb"))
    fill = {"is_eu": False, "is_tr": False}
    rows = lookup(rows, flags, F.col("_fo"), "fo_", fill)
    rows = lookup(rows, flags, F.col("_ld"), "ld_", fill)
    verdict = cascade(F.col("fo_is_tr"), F.col("ld_is_tr"), F.col("fo_is_eu"), F.col("ld_is_eu"),
                      F.col("first_airline"), F.col("_special"))
    # Journeys without a flyable leg are not counted; a group made only of
    # them is dropped after the aggregation (filtering before it would make
    # Catalyst evaluate the legs list twice).
    counts = rows.groupBy("first_airline").agg(F.count_if("_has_legs").alias("journeys"),
                                               F.count_if(F.col("_has_legs") & verdict).alias("eligible"))
    return counts.filter(F.col("journeys") > 0)


def claims_by_carrier_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible journeys and claimable ones per first airline and month of
    the first departure (earliest departure, ties lowest leg number)."""
    run = PackedRun(spark, data_dir)
    legs = run.timed_legs().filter(F.col("eu_eligible"))
    journeys = legs.groupBy("connection_id").agg(
        F.min(F.struct("departure", "leg_no", "airline_code")).alias("_first"),
        F.bool_or(F.coalesce(F.col("is_time_limit_l1"), F.lit(False))).alias("l1"),
        F.bool_or(F.coalesce(F.col("is_time_limit_l2"), F.lit(False))).alias("l2"))
    return (journeys.groupBy(F.col("_first.airline_code").alias("first_airline"),
                             F.date_format("_first.departure", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("journeys"), F.count_if("l1").alias("claimable_l1"),
                 F.count_if("l2").alias("claimable_l2")))


# ---------------------------------------------------------------------------
# SQL checks (DuckDB, over tables registered under their names); the tests
# compare the jobs above with these statements.
# ---------------------------------------------------------------------------

def _list_split_sql(col: str) -> str:
    return (f"list_filter(list_transform(string_split(coalesce({col}, ''), '/'), "
            f"lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), lambda x: x <> '')")


_SHORT_TIME_SQL = r"'^(\d{4}-\d{2}-\d{2})\s*-\s*(\d{1,4})$'"


def _dates_sql(col: str) -> str:
    digits = f"lpad(regexp_extract(x, {_SHORT_TIME_SQL}, 2), 4, '0')"
    return (f"list_transform({_list_split_sql(col)}, lambda x: CASE WHEN regexp_matches(x, {_SHORT_TIME_SQL}) "
            f"THEN regexp_extract(x, {_SHORT_TIME_SQL}, 1) || ' - ' || substr({digits}, 1, 2) || ':' "
            f"|| substr({digits}, 3, 2) ELSE x END)")


LOAD_PACKED_EXPORTS_SQL = f"""
WITH t AS (SELECT *, list_filter({_list_split_sql('sector')}, lambda x: contains(x, '-')) AS legs
           FROM booking_exports)
SELECT record_id, source_file, ticket_no, invoice_refund_id, airline_code, pax_name,
  list_transform({_list_split_sql('flight_number')}, lambda x: regexp_replace(x, '\\s', '', 'g')) AS flights,
  {_dates_sql('departure_date')} AS dates,
  {_dates_sql('arrival_date')} AS arrival_dates,
  CASE WHEN len(legs) > 0 THEN
    [regexp_replace(string_split(legs[1], '-')[1], '^\\s+|\\s+$', '', 'g')]
    || list_transform(legs, lambda x: regexp_replace(string_split(x, '-')[-1], '^\\s+|\\s+$', '', 'g'))
  ELSE [] END AS airports
FROM t
"""

SPLIT_ITINERARIES_BY_DATE_SQL = rf"""
WITH base AS ({LOAD_PACKED_EXPORTS_SQL}),
  a AS (SELECT record_id,
          list_filter(list_transform(flights, lambda f: regexp_replace(upper(regexp_replace(
              regexp_replace(f, '^(\d+)(?:\.0+)?[eE]\+?(\d+)$', '\1E\2'), '\s', '', 'g')), '^([A-Z]{{1,3}})0+(\d)', '\1\2')),
            lambda x: NOT regexp_matches(x, '^\s*$')) AS fl,
          list_filter(dates, lambda x: NOT regexp_matches(x, '^\s*$')) AS dl,
          list_filter(airports, lambda x: NOT regexp_matches(x, '^\s*$')) AS al
        FROM base),
  b AS (SELECT *, len(fl) AS n,
          CASE WHEN len(fl) > len(dl) THEN 'ROUTE_OVERFLOW' WHEN len(fl) = 0 THEN 'NO_VALID_FLIGHT_NUMBERS' END AS reason
        FROM a),
  c AS (SELECT *, CASE WHEN reason IS NULL THEN dl[1:n] ELSE dl END AS d2,
               CASE WHEN reason IS NULL THEN al[1:n + 1] ELSE al END AS a2 FROM b),
  e AS (SELECT *, list_transform(d2, lambda x: CAST(try_strptime(regexp_extract(x, '^(\d{{4}}-\d{{2}}-\d{{2}})', 1),
                                                               '%Y-%m-%d') AS DATE)) AS days FROM c),
  f AS (SELECT *, CASE WHEN reason IS NULL AND n >= 2
                       THEN list_filter(range(1, n), lambda i: abs(date_diff('day', days[i], days[i + 1])) > 1)
                       ELSE [] END AS cuts FROM e),
  g AS (SELECT *, [1] || list_transform(cuts, lambda x: x + 1) AS starts, cuts || [greatest(n, 1)] AS ends FROM f),
  h AS (SELECT *, unnest(range(1, len(starts) + 1)) AS p FROM g)
SELECT record_id, CAST(p AS INTEGER) AS part_no,
  CASE WHEN len(cuts) > 0 THEN md5(concat_ws('|', CAST(record_id AS VARCHAR), 'date', CAST(p AS VARCHAR)))
       ELSE CAST(record_id AS VARCHAR) END AS id,
  CASE WHEN len(cuts) > 0 THEN CAST(record_id AS VARCHAR) END AS parent_id,
  CASE WHEN len(cuts) > 0 THEN fl[starts[p]:ends[p]] ELSE fl END AS flights,
  CASE WHEN len(cuts) > 0 THEN d2[starts[p]:ends[p]] ELSE d2 END AS dates,
  CASE WHEN len(cuts) > 0 THEN a2[starts[p]:ends[p] + 1] ELSE a2 END AS airports,
  reason AS reason_code
FROM h
"""

RECONCILE_STAGE_SQL = f"""
WITH s AS ({SPLIT_ITINERARIES_BY_DATE_SQL}),
  k AS (SELECT record_id, count(*) AS pieces FROM s WHERE reason_code IS NULL GROUP BY record_id),
  c AS (SELECT (SELECT count(*) FROM booking_exports) AS source,
               (SELECT count(*) FROM k WHERE pieces = 1) AS unsplit,
               (SELECT count(*) FROM k WHERE pieces > 1) AS split_parents,
               (SELECT CAST(coalesce(sum(pieces), 0) AS BIGINT) FROM k WHERE pieces > 1) AS children,
               (SELECT count(*) FROM s WHERE reason_code IS NOT NULL) AS rejected,
               (SELECT count(*) FROM s WHERE reason_code IS NULL) AS output)
SELECT *, source + children - split_parents - rejected = output AS balanced FROM c
"""


def _eligible_journeys_sql() -> str:
    from skyledger.plans.legs_table import _DIMS_SQL, _SPECIAL, _blank, _norm
    from skyledger.plans.slots import _booking_ts_sql
    trim = "regexp_replace({v}, '^\\s+|\\s+$', '', 'g')"
    return f"""
WITH {_DIMS_SQL},
  s AS ({SPLIT_ITINERARIES_BY_DATE_SQL}),
  k AS (SELECT s.*, b.airline_code AS ac FROM s JOIN booking_exports b USING (record_id) WHERE s.reason_code IS NULL),
  u AS (SELECT record_id, part_no, ac, flights, dates, airports,
               unnest(range(1, least(greatest(len(flights), len(dates), 1), 5) + 1)) AS i FROM k),
  l AS (SELECT record_id, part_no, i, ac, upper({trim.format(v='flights[i]')}) AS fn,
               {_booking_ts_sql(trim.format(v='dates[i]'))} AS dep,
               upper({trim.format(v='airports[i]')}) AS fr, upper({trim.format(v='airports[i + 1]')}) AS t
        FROM u),
  legs AS (SELECT *, CASE WHEN NOT {_blank('ac')} THEN {_norm('ac')}
                          ELSE regexp_extract(fn, '^([A-Z]{{2,3}})', 1) END AS airline
           FROM l
           WHERE NOT {_blank('fr')} AND NOT {_blank('t')} AND dep IS NOT NULL AND fn IS NOT NULL
             AND fn NOT IN ('', 'NAN', 'NONE', 'N/A')),
  j AS (SELECT record_id, part_no, first(airline ORDER BY i) AS first_airline, first(fr ORDER BY i) AS fo,
               last(t ORDER BY i) AS ld, bool_or(coalesce(airline IN {_SPECIAL}, false)) AS special
        FROM legs GROUP BY record_id, part_no),
  v AS (SELECT j.*, CASE WHEN coalesce(o.is_tr, false) AND coalesce(d.is_tr, false) THEN false
                         WHEN coalesce(o.is_tr, false) AND coalesce(first_airline IN ('LH', 'XQ', 'QR'), false) THEN true
                         WHEN special THEN true
                         WHEN NOT coalesce(o.is_eu, false) AND NOT coalesce(d.is_eu, false) THEN false
                         WHEN coalesce(o.is_eu, false) THEN true ELSE false END AS eligible
        FROM j LEFT JOIN ap o ON o.code = j.fo LEFT JOIN ap d ON d.code = j.ld)
SELECT first_airline, count(*) AS journeys, count(*) FILTER (WHERE eligible) AS eligible
FROM v GROUP BY first_airline
"""


ELIGIBLE_JOURNEYS_BY_FIRST_AIRLINE_SQL = _eligible_journeys_sql()

# A correct run leaves no orphans: the audit's expected result is empty.
FIND_ORPHANS_SQL = "SELECT CAST(NULL AS VARCHAR) AS id, CAST(NULL AS VARCHAR) AS parent_id WHERE false"


def _validate_itineraries_sql() -> str:
    from skyledger.plans.slots import _booking_ts_sql
    trim = "regexp_replace({v}, '^\\s+|\\s+$', '', 'g')"

    def blank(v):
        return f"({v} IS NULL OR regexp_matches({v}, '^\\s*$'))"

    def detail(code, value):
        return (f"'slot ' || CAST(i AS VARCHAR) || ' ' || {code} || "
                f"CASE WHEN {value} IS NOT NULL THEN ' [' || {value} || ']' ELSE '' END")

    fn_code = (f"CASE WHEN regexp_matches({trim.format(v='fl[i]')}, '^[0-9]+$') THEN 'FN_PURELY_NUMERIC' "
               f"WHEN length({trim.format(v='fl[i]')}) > 8 THEN 'FN_TOO_LONG' "
               f"WHEN regexp_matches(regexp_replace({trim.format(v='fl[i]')}, '0+$', ''), '^\\pL+$') "
               f"THEN 'FN_ALL_ALPHA_AFTER_STRIP' "
               f"WHEN NOT regexp_matches(upper({trim.format(v='fl[i]')}), '^[A-Z0-9]{{2,3}}[0-9]+$') THEN 'FN_BAD_FORMAT' END")
    year = f"year({_booking_ts_sql(trim.format(v='d[i]'))})"
    fd_code = (f"CASE WHEN {year} IS NULL THEN 'FD_BAD_FORMAT' "
               f"WHEN {year} < 2015 OR {year} > 2030 THEN 'FD_OUT_OF_RANGE' END")
    return f"""
WITH s AS ({SPLIT_ITINERARIES_BY_DATE_SQL}),
  k AS (SELECT s.record_id, s.part_no, s.id, s.dates AS d, s.airports AS ap,
               list_transform(s.flights, lambda f: regexp_replace(f, '^(\\d+)(?:\\.0+)?[eE]\\+?(\\d+)$', '\\1E\\2')) AS fl,
               b.ticket_no, b.invoice_refund_id, b.airline_code AS ac
        FROM s JOIN booking_exports b USING (record_id) WHERE s.reason_code IS NULL),
  f AS (SELECT *,
          CASE WHEN {blank('fl[1]')} AND {blank('d[1]')} THEN ['slot 1 MISSING_REQUIRED_SLOT'] ELSE [] END AS f1,
          list_filter(list_transform(range(1, greatest(len(fl), len(d), 1) + 1), lambda i:
              CASE WHEN NOT {blank('fl[i]')} AND NOT {blank('d[i]')} AND ({fn_code}) IS NOT NULL
                   THEN {detail(fn_code, 'fl[i]')} END), lambda x: x IS NOT NULL) AS f2,
          list_filter(list_transform(range(1, greatest(len(fl), 1) + 1), lambda i:
              CASE WHEN NOT {blank('fl[i]')} AND NOT {blank('fl[i + 1]')}
                        AND lower({trim.format(v='fl[i]')}) = lower({trim.format(v='fl[i + 1]')})
                   THEN {detail("'FN_CONSECUTIVE_DUPLICATE'", 'fl[i]')} END), lambda x: x IS NOT NULL) AS f3,
          CASE WHEN len(list_filter(fl, lambda x: NOT {blank('x')})) <> len(list_filter(d, lambda x: NOT {blank('x')}))
               THEN ['slot 0 ROUTE_OVERFLOW [flights=' || CAST(len(list_filter(fl, lambda x: NOT {blank('x')})) AS VARCHAR)
                     || ' dates=' || CAST(len(list_filter(d, lambda x: NOT {blank('x')})) AS VARCHAR) || ']']
               ELSE [] END AS f4,
          list_filter(list_transform(range(1, greatest(len(d), 1) + 1), lambda i:
              CASE WHEN NOT {blank('d[i]')} AND ({fd_code}) IS NOT NULL THEN {detail(fd_code, 'd[i]')} END),
            lambda x: x IS NOT NULL) AS f5,
          CASE WHEN NOT {blank('ac')} AND NOT regexp_matches(ac, '^[A-Za-z0-9]{{2,3}}$')
               THEN ['slot 0 AC_BAD_FORMAT [' || ac || ']'] ELSE [] END AS f6,
          list_filter(list_transform(range(1, greatest(len(ap), 1) + 1), lambda i:
              CASE WHEN NOT {blank('ap[i]')} AND NOT regexp_matches({trim.format(v='ap[i]')}, '^[A-Za-z]{{3}}$')
                   THEN 'slot ' || CAST(i AS VARCHAR) || ' AP_BAD_FORMAT [' || ap[i] || ']' END),
            lambda x: x IS NOT NULL) AS f7
        FROM k),
  v AS (SELECT *, CASE WHEN len(f1) > 0 THEN f1 WHEN len(f2) > 0 THEN f2 WHEN len(f3) > 0 THEN f3
                       WHEN len(f4) > 0 THEN f4 WHEN len(f5) > 0 THEN f5 WHEN len(f6) > 0 THEN f6
                       WHEN len(f7) > 0 THEN f7 END AS faults FROM f),
  w AS (SELECT *, CASE WHEN faults IS NULL THEN row_number() OVER (
                     PARTITION BY faults IS NULL, {trim.format(v='ticket_no')}, {trim.format(v='invoice_refund_id')},
                                  list_transform(fl, lambda x: {trim.format(v='x')}),
                                  list_transform(d, lambda x: {trim.format(v='x')}),
                                  list_transform(ap, lambda x: {trim.format(v='x')})
                     ORDER BY record_id, part_no, id) END AS rn
        FROM v)
SELECT record_id, part_no, id,
  CASE WHEN faults IS NULL AND rn = 1
       THEN list_transform(fl, lambda x: regexp_replace(upper(regexp_replace(x, '\\s', '', 'g')),
                                                         '^([A-Z0-9]{{2,3}}?)0*(\\d+)$', '\\1\\2'))
       ELSE fl END AS flights,
  CASE WHEN faults IS NOT NULL THEN split_part(regexp_extract(faults[1], '^slot [0-9]+ ([A-Z_]+)', 1), ' ', 1)
       WHEN rn > 1 THEN 'DUPLICATE_SEGMENT' END AS reason_code,
  CASE WHEN faults IS NOT NULL THEN array_to_string(faults, '; ')
       WHEN rn > 1 THEN 'duplicate segment' END AS reason_detail
FROM w
"""


VALIDATE_ITINERARIES_SQL = _validate_itineraries_sql()
