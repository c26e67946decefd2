"""End-to-end properties of the cleaning chains, legs and the status stream."""

import os
import tempfile

from pyspark.sql import functions as F

from skyledger.plans import packed, slots, status_feed
from skyledger.sources.lasting import LastingTable
from skyledger.sources.tables import read_table
from skyledger.streaming.irregular import first_statuses_batch, irregular_flights, keep_first_statuses, stream_irregular_flights


def test_every_source_row_is_accounted_for(spark, sf_tiny):
    out = packed.clean_packed_bookings(spark, sf_tiny)
    source = read_table(spark, sf_tiny, "booking_exports").select("record_id")
    assert source.join(out.select("record_id"), "record_id", "left_anti").count() == 0
    stages = {r["stage"] for r in out.select("stage").distinct().collect()}
    assert stages <= {None, "split", "validate", "route"}
    assert out.filter(F.col("stage").isNull() & F.col("reason_code").isNotNull()).count() == 0


def test_lineage_has_no_orphans_and_split_reconciles(spark, sf_tiny):
    assert packed.find_orphans(spark, sf_tiny).count() == 0
    rec = packed.reconcile_stage(spark, sf_tiny).first()
    assert rec["balanced"] and rec["source"] > 0


def test_date_pieces_concatenate_back(spark, sf_tiny):
    split = packed.split_itineraries_by_date(spark, sf_tiny).filter(F.col("reason_code").isNull())
    pieces = split.filter(F.col("parent_id").isNotNull()).groupBy("record_id").agg(
        F.sort_array(F.collect_list(F.struct("part_no", "flights", "airports"))).alias("p")).collect()
    for row in pieces:
        flights = [f for p in row["p"] for f in p["flights"]]
        airports = [row["p"][0]["airports"][0]] + [a for p in row["p"] for a in p["airports"][1:]]
        assert len(flights) >= 2 and len(airports) >= len(flights)


def test_claimable_legs_do_not_depend_on_partitioning(spark, sf_tiny):
    first = sorted(packed.claimable_legs(spark, sf_tiny).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = sorted(packed.claimable_legs(spark, sf_tiny).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second and len(first) > 0


def test_legs_are_eligible_per_journey(spark, sf_tiny):
    legs = packed.build_standard_legs(spark, sf_tiny)
    per_journey = legs.groupBy("connection_id").agg(F.countDistinct("eu_eligible").alias("v"))
    assert per_journey.filter(F.col("v") > 1).count() == 0
    assert legs.filter(F.col("leg_no") > 5).count() == 0


def test_slot_chain_conserves_rows(spark, sf_tiny):
    out = slots.clean_slot_bookings(spark, sf_tiny)
    source = read_table(spark, sf_tiny, "slot_bookings").select("booking_id")
    assert source.join(out.select("booking_id"), "booking_id", "left_anti").count() == 0
    jaw = slots.clean_open_jaw_bookings(spark, sf_tiny)
    assert source.join(jaw.select("booking_id"), "booking_id", "left_anti").count() == 0


def test_stream_equals_batch_across_restart(spark, sf_small):
    cache = read_table(spark, sf_small, "status_cache")
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="stream-")
    sink, checkpoint = os.path.join(work, "sink"), os.path.join(work, "checkpoint")
    bounds = cache.agg(F.min("fetch_id"), F.max("fetch_id")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // 4 + 1
    # Arrival batches in fetch-id order; all rows arrive in the end.
    batches = [cache.filter((F.col("fetch_id") >= lo + i * step) & (F.col("fetch_id") < lo + (i + 1) * step))
               for i in range(4)]
    for i, b in enumerate(batches[:2]):
        b.coalesce(1).write.parquet(os.path.join(landing, f"part-{i}"))
    q = stream_irregular_flights(spark, landing, sink, checkpoint, pattern="part-*/*.parquet",
                                 max_files_per_trigger=1)
    q.awaitTermination()
    for i, b in enumerate(batches[2:], start=2):
        b.coalesce(1).write.parquet(os.path.join(landing, f"part-{i}"))
    q = stream_irregular_flights(spark, landing, sink, checkpoint, pattern="part-*/*.parquet",
                                 max_files_per_trigger=1)
    q.awaitTermination()
    table = LastingTable(spark, sink)
    streamed = irregular_flights(table)
    keys = ["flight_date", "airline_code", "flight_number"]
    assert streamed.groupBy(*keys).count().filter("count > 1").count() == 0
    expected = first_statuses_batch(cache)
    cols = expected.columns
    got = sorted(tuple(r) for r in streamed.select(*cols).collect())
    want = sorted(tuple(r) for r in expected.collect())
    assert got == want and len(want) > 0
    keep_first_statuses(table, batches[1])  # a batch that runs again changes nothing
    assert sorted(tuple(r) for r in irregular_flights(table).select(*cols).collect()) == want


def test_status_jobs_agree(spark, sf_small):
    feed = status_feed.irregular_flights_from_feed(spark, sf_small).count()
    rate = status_feed.irregular_rate_by_airport_day(spark, sf_small).agg(F.sum("irregular")).first()[0]
    totals = status_feed.disruption_totals(spark, sf_small).first()
    assert feed == rate == totals["irregular"]
    quant = status_feed.delay_quantiles_by_carrier(spark, sf_small).collect()
    assert all(r["p50"] <= r["p90"] <= r["p99"] for r in quant)


def test_verdicts_over_bucketed_legs_do_not_shuffle(spark, sf_small):
    from skyledger.plans import legs_table
    plan = legs_table.eligibility_disagreements(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan
    assert "hashpartitioning(_journey" not in plan


def test_eligibility_disagreements_follow_the_single_verdicts(spark, sf_small):
    from skyledger.plans import legs_table
    legs = read_table(spark, sf_small, "flight_legs").select(
        "leg_id", F.coalesce("connection_id", "leg_id").alias("journey"))

    def verdicts(df, col, name):
        return df.join(legs, "leg_id").groupBy("journey").agg(F.bool_or(col).alias(name))

    parts = [verdicts(legs_table.journey_eligibility(spark, sf_small), "eu_eligible", "m"),
             verdicts(legs_table.reevaluate_by_operating_carrier(spark, sf_small), "eu_eligible", "o"),
             verdicts(legs_table.reevaluate_by_representative_carrier(spark, sf_small), "eu_eligible", "r"),
             verdicts(legs_table.eligibility_by_regime(spark, sf_small), "eligible", "g")]
    joined = parts[0]
    for p in parts[1:]:
        joined = joined.join(p, "journey")
    expected = {r["journey"]: (r["m"], r["o"], r["r"], r["g"]) for r in joined.collect()
                if len({r["m"], r["o"], r["r"], r["g"]}) > 1}
    got = {r["journey"]: (r["by_marketing"], r["by_operating"], r["by_representative"], r["by_regime"])
           for r in legs_table.eligibility_disagreements(spark, sf_small).collect()}
    assert got == expected and len(got) > 0


def test_distinct_flights_estimate_within_five_percent(spark, sf_small):
    exact = {r["flight_date"]: r["n"] for r in read_table(spark, sf_small, "status_cache").groupBy("flight_date").agg(
        F.countDistinct("airline_code", "flight_number").alias("n")).collect()}
    got = status_feed.distinct_flights_checked_daily(spark, sf_small).collect()
    assert {r["flight_date"] for r in got} == set(exact)
    for r in got:
        assert abs(r["flights_estimate"] - exact[r["flight_date"]]) <= 0.05 * exact[r["flight_date"]]


def test_delay_quantiles_are_values_near_their_rank(spark, sf_small):
    import math
    from skyledger.operators.status import delay_fields, latest_per_key, parse_status
    latest = parse_status(latest_per_key(read_table(spark, sf_small, "status_cache"))).filter("usable")
    values = {}
    for r in latest.select("airline_code", delay_fields()["computed_arrival"].alias("d")).collect():
        if r["d"] is not None:
            values.setdefault(r["airline_code"], []).append(r["d"])
    for r in status_feed.delay_quantiles_by_carrier(spark, sf_small).collect():
        vals = sorted(values[r["airline_code"]])
        n = len(vals)
        assert r["flights"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(rank - target) for rank in ranks) <= max(0.01 * n, 1)


def test_rejection_summary_totals_and_order(spark, sf_tiny):
    summary = packed.rejection_summary(spark, sf_tiny).collect()
    cleaned = packed.clean_packed_bookings(spark, sf_tiny)
    rejected = cleaned.filter(F.col("reason_code").isNotNull()).count()
    source = read_table(spark, sf_tiny, "booking_exports").count()
    assert sum(r["rows"] for r in summary) == rejected
    assert all(abs(r["share"] - r["rows"] / source) < 1e-12 for r in summary)
    keys = [(-r["rows"], r["stage"], r["reason_code"]) for r in summary]
    assert keys == sorted(keys)
    assert all(not any(ch.isdigit() for ch in r["reason_code"]) or r["stage"] == "route" for r in summary)
