"""Route steps and duplicate segments move each row as little as they can."""

from datetime import datetime

from pyspark.sql import functions as F

from skyledger.functions.dates import BOOKING_DATE_FORMATS, parse_first
from skyledger.functions.flights import normalize_flight
from skyledger.operators.itinerary import compact, normal_flights
from skyledger.operators.validate import date_years, default_checks, first_verdict, mark_duplicates, plain_slots, segment_identity
from skyledger.plans.chain import PACKED, clean_chain, route_stage, start_chain
from skyledger.plans.packed import PackedRun
from skyledger.sources.stages import StageStore


def test_route_steps_between_validations_are_written_once(spark):
    # Six legs with A3=A5 are cut after the third by the first rule.
    rows = [(1, "BA", "t1", "i1", [f"BA{i}" for i in range(1, 7)], ["2024-01-01"] * 6, ["AAA", "BBB", "CCC", "DDD", "CCC", "EEE", "FFF"]),
            (2, "BA", "t2", "i2", ["BA9"], ["2024-01-01"], ["AAA", "BBB"])]
    rows = spark.createDataFrame(rows, "record_id long, airline_code string, ticket_no string, invoice_refund_id string, flights array<string>, dates array<string>, airports array<string>")
    store = StageStore(spark)
    result = route_stage(start_chain(rows, "record_id"), PACKED, store)
    assert [name for name in store.written if "verdicts" not in name] == ["route-01-to-08", "route-09-to-13"]
    assert sorted(len(r.flights) for r in store.read("route-01-k").collect()) == [1, 3, 3]
    assert {r.parent_id for r in store.read("route-01-k").collect()} == {None, "1"}
    assert sorted(r.record_id for r in result.collect()) == [1, 1, 2]
    # The replaced row stays on record.
    assert store.read("route-01-to-08").filter("id = '1' and _until = 0").count() == 1


def test_duplicate_segments_are_found_by_digest(spark):
    rows = spark.createDataFrame([("a", " x"), ("b", "x"), ("c", None), ("d", ""), ("e", None)], "id string, ticket string").withColumns(
        {c: F.array(F.lit("1")) for c in ("flights", "dates", "airports")} | {c: F.lit(None).cast("string") for c in ("reason_code", "_v")})
    found = mark_duplicates(rows.withColumn("_ident", segment_identity(["ticket"])), ["id"])
    assert {r.id: r["_first"] for r in found.collect()} == {"a": True, "b": False, "c": True, "d": True, "e": False}
    assert "hashpartitioning(_ident" in found._jdf.queryExecution().executedPlan().toString()


def test_rows_stay_in_place_while_repeated_identities_are_few(spark, tmp_path):
    rows = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "y")], "id string, _ident string").withColumns({c: F.lit(None).cast("string") for c in ("reason_code", "_v")})

    def stored(df):
        df.write.parquet(str(tmp_path / "again"))
        return spark.read.parquet(str(tmp_path / "again"))

    found = mark_duplicates(rows, ["id"], materialize=stored)
    assert {r.id: r["_first"] for r in found.collect()} == {"a": True, "b": False, "c": True}
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


def test_validated_rows_are_written_with_the_first_route_pass(spark):
    rows = [(1, "BA", "t1", "i1", ["BA1"], ["2024-01-01"], ["AAA", "BBB"]), (2, "BA", "t1", "i1", ["BA1"], ["2024-01-01"], ["AAA", "BBB"]),
            (3, "BA", "t3", "i3", ["77"], ["2024-01-01"], ["AAA", "BBB"])]
    rows = spark.createDataFrame(rows, "record_id long, airline_code string, ticket_no string, invoice_refund_id string, flights array<string>, dates array<string>, airports array<string>")
    store = StageStore(spark)
    stages = clean_chain(rows, PACKED, store)
    assert [name for name in store.written if "verdicts" not in name] == ["split", "route-01-to-08", "route-09-to-13"]
    expected = [(1, None, None), (2, "validate", "DUPLICATE_SEGMENT"), (3, "validate", "FN_PURELY_NUMERIC")]
    for name in ("validate", "result"):
        assert sorted((r.record_id, r.stage, r.reason_code) for r in stages[name].collect()) == expected
    assert [r.record_id for r in stages["route"].collect()] == [1]
    assert [r.record_id for r in stages["clean"].collect()] == [1]
    assert sorted(r.record_id for r in stages["rejected"].collect()) == [2, 3]
    assert {file.split("/")[-2] for file in stages["clean"].inputFiles()} == {"route-09-to-13"}


def test_rejected_rows_are_read_once_from_each_stage(spark):
    places = [["AAA", "BBB"], ["AAA", "BBB"], ["AAA", "BBB", "CCC", "AAA"], ["AAA", "BBB", "CCC", "DDD", "EEE", "FFF"], ["AAA", "BBB"], None]
    flights = [[f"BA{i}" for i in range(1, len(a or [1]))] for a in places]
    flights[4] = ["77"]
    rows = [(i, "BA", "t", None, f, ["2024-01-01"] * len(f), a) for i, (f, a) in enumerate(zip(flights, places))]
    rows = spark.createDataFrame(rows, "record_id long, airline_code string, ticket_no string, invoice_refund_id string, flights array<string>, dates array<string>, airports array<string>")
    stages = clean_chain(rows, PACKED, StageStore(spark))
    found = lambda df: sorted(str(r) for r in df.select(*stages["result"].columns).collect())
    assert found(stages["rejected"]) == found(stages["result"].filter("reason_code is not null"))
    assert {r.stage for r in stages["rejected"].collect()} == {"split", "validate", "route"}
    assert found(stages["clean"]) == found(stages["result"].filter("reason_code is null"))
    assert stages["rejected"]._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 3


def test_plain_rows_get_the_verdict_of_the_full_checks(spark):
    flights = ["BA1", "BA0010", "6E488", "U210", "AB000", "123", "ABC12", "ABCD1", "A1", "BA1234567", "ba1", " BA1", "BA 1", "BA1/BA2", "BA1\n", "", None]
    dates = ["2024-02-28 - 06:07", "2024-02-29", "2023-02-29", "2024-02-30 06:07", "2024-04-31", "2024-12-31", "31/12/2024 06:07", "12/25/2024", "2014-12-31", "2030-12-31 23:59",
             "2031-01-01", "2024-01-01 24:00", "2024-01-01 - 6:07", "2024-13-01", "2024-01-01\n", "", None]
    airports = [["AAA", "BBB"], ["AAA", "AAA"], ["AAA", "aaa"], ["AAA", "BBB", "AAA"], ["AAAA", "BBB"], ["AAA", None], []]
    rows = [([f], ["2024-01-01"], a) for f in flights for a in airports] + [(["BA1"], [d], ["AAA", "BBB"]) for d in dates]
    rows += [(["BA1", f], ["2024-01-01"] * n, ["AAA", "BBB", "CCC"]) for f in ("BA1", "ba1", "BA2") for n in (1, 2, 3)] + [([], [], [])]
    df = spark.createDataFrame([(i, "BA", *row) for i, row in enumerate(rows)], "i int, airline string, flights array<string>, dates array<string>, airports array<string>")
    df = df.withColumns({"_years": date_years("dates"), "_plain": plain_slots()}).localCheckpoint()
    for repeated in (False, True):
        full, short = ({r.i: r["_v"] for r in first_verdict(df, default_checks("airline", repeated, "_years", plain), F.lit(True)).collect()} for plain in (None, "_plain"))
        assert full == short
    assert df.filter("_plain").count() > 20


def test_dates_try_only_formats_with_their_separator(spark):
    texts = ["2024-03-05 - 06:07", " 5/3/2024 6:07", "3/25/2024", "20240305", "5.3.2024", "Mar 5 2024", "5 March 2024", "2024/03/05", "31-31-2024", "", None]
    day, at = datetime(2024, 3, 5), datetime(2024, 3, 5, 6, 7)
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", parse_first("t").alias("d"))
    assert [r.d for r in sorted(rows.collect())] == [at, at, datetime(2024, 3, 25), day, day, day, day, None, None, None, None]
    assert 'contains' in rows._jdf.queryExecution().optimizedPlan().toString().lower()


def test_verdicts_and_clean_rows_have_no_tables_of_their_own(spark, tmp_path):
    row = dict(source_file="f", ticket_no="t", invoice_refund_id="i", airline_code="BA", pax_name="P", gds_pnr="G", arrival_date=None)
    rows = [row | dict(record_id=1, flight_number="BA 01/BA2", departure_date="2024-01-01 - 605/2024-01-09", sector="AAA-BBB/BBB-AAA"),
            row | dict(record_id=2, flight_number="BA1", departure_date="2024-01-01 - 06:05", sector="AAA-BBB"),
            row | dict(record_id=3, flight_number="77", departure_date="2024-01-01", sector="AAA-BBB"),
            row | dict(record_id=4, flight_number="", departure_date="2024-01-01", sector=None)]
    spark.createDataFrame(rows, "record_id long, source_file string, ticket_no string, invoice_refund_id string, airline_code string, pax_name string, gds_pnr string, "
                                "flight_number string, departure_date string, arrival_date string, sector string").write.parquet(str(tmp_path / "booking_exports.parquet"))
    run = PackedRun(spark, str(tmp_path), keep_steps=True)
    found = sorted((r.record_id, r.part_no, r.flights, r.reason_code or "") for r in run.cleaned().collect())
    assert found == [(1, 1, ["BA1"], ""), (1, 2, ["BA2"], ""), (2, 1, ["BA1"], "DUPLICATE_SEGMENT"), (3, 1, ["77"], "FN_PURELY_NUMERIC"), (4, 1, [], "NO_VALID_FLIGHT_NUMBERS")]
    assert [name for name in run.store.written if "repeated" not in name] == ["split", "route-01-to-08", "route-09-to-13", "rejects"]
    assert "_v" not in run.store.read("split").columns
    run.drop_steps("rejects", "route-09-to-13")
    assert run.clean_itineraries().count() == 2


def test_flights_read_as_one_text_are_those_read_one_by_one(spark):
    # Odd flight texts, made up for the test.
    lists = [["BA0010", "6E0307", "U2012"], ["BA000", "A01", "ABCD01"], ["BA01,BA02"], ["BA01", None, "", "X0"], [" ba 01", "6.00E+78"], ["12E5", "1E05"], [], [None], ["", ""], [","]]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lists)], "i int, flights array<string>")
    each = compact(F.transform("flights", lambda f: normalize_flight(f, "alpha")))
    found = rows.select("i", normal_flights("alpha").alias("text"), each.alias("each")).collect()
    assert {r.i: r.text for r in found} == {r.i: r.each for r in found}


def test_usual_dates_are_cast_to_what_the_formats_read(spark):
    texts = ["2024-03-05 - 06:07", "2024-03-05 06:07", "2024-02-29", " 2024-03-05 ", "2023-02-29", "2024-13-01 06:07", "2024-03-05 - 24:00", "2024-03-05 -06:07", "2024-03-05\n- 06:07", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    # Each format alone goes through the parser.
    parsed = F.coalesce(*(parse_first("t", (fmt,)) for fmt in BOOKING_DATE_FORMATS))
    found = rows.select("i", parse_first("t").alias("cast"), parsed.alias("parsed")).collect()
    assert {r.i: r.cast for r in found} == {r.i: r.parsed for r in found}
    assert sum(r.cast is not None for r in found) == 4
