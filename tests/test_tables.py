"""Generic table operators."""

from pyspark.sql import functions as F

from skyledger.operators.tables import (apply_updates, assign_ids, cast_columns, find_orphans, merge_sources,
                                        replace_parents, spread)
from skyledger.plans.packed import PackedRun


def test_cast_columns_is_lenient(spark):
    df = spark.createDataFrame([("1", "2.5", "x"), ("a", None, "2024-01-01 10:00:00")], "a string, b string, c string")
    out = cast_columns(df, {"a": "int", "b": "double", "c": "timestamp_ntz"}).collect()
    assert out[0]["a"] == 1 and out[0]["b"] == 2.5 and out[0]["c"] is None
    assert out[1]["a"] is None and out[1]["c"] is not None


def test_assign_ids_distinguishes_null_from_empty(spark):
    df = spark.createDataFrame([("a", None), ("a", ""), ("a", None)], "k1 string, k2 string")
    ids = [r["Id"] for r in assign_ids(df, ["k1", "k2"]).collect()]
    assert ids[0] == ids[2] and ids[0] != ids[1]


def test_apply_updates(spark):
    df = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k int, v string, n int")
    up = spark.createDataFrame([(2, "B")], "k int, v string")
    out = sorted(apply_updates(df, up, ["k"], ["v"]).collect())
    assert [tuple(r) for r in out] == [(1, "a", 10), (2, "B", 20)]


def test_merge_and_lineage(spark):
    a = spark.createDataFrame([(1, "x")], "a int, b string")
    b = spark.createDataFrame([("y", 2.0)], "b string, c double")
    merged = merge_sources([(a, "f1.xlsx", "Sheet1"), (b, "f2.xlsx", "Sheet2")]).collect()
    assert {(r["b"], r["_SourceFile"], r["_SourceSheet"]) for r in merged} == {("x", "f1.xlsx", "Sheet1"),
                                                                               ("y", "f2.xlsx", "Sheet2")}
    rows = spark.createDataFrame([("1", None), ("2", None)], "id string, parent_id string")
    kids = spark.createDataFrame([("1a", "1"), ("1b", "1")], "id string, parent_id string")
    out = sorted(r["id"] for r in replace_parents(rows, kids).collect())
    assert out == ["1a", "1b", "2"]
    strays = spark.createDataFrame([("z", "9")], "id string, parent_id string")
    assert find_orphans(kids.unionByName(strays), rows).collect()[0]["id"] == "z"


def test_partitioned_stage_rerun_replaces_only_its_partitions(spark):
    from skyledger.sources.stages import StageStore
    store = StageStore(spark)
    first = spark.createDataFrame([(1, "2025-06-01"), (2, "2025-06-02")], "v int, day string")
    store.write(first, "by-day", partition_by=["day"])
    again = spark.createDataFrame([(3, "2025-06-02")], "v int, day string")
    out = sorted((r["v"], r["day"]) for r in store.write(again, "by-day", partition_by=["day"]).collect())
    assert out == [(1, "2025-06-01"), (3, "2025-06-02")]


def test_rows_of_one_block_are_cleaned_by_several_tasks(spark, tmp_path):
    # Bookings made up for the test; names that all differ keep the file large.
    rows = spark.range(30000).select(
        F.col("id").alias("record_id"), F.lit("f").alias("source_file"), F.col("id").cast("string").alias("ticket_no"), F.lit("i").alias("invoice_refund_id"),
        F.lit("BA").alias("airline_code"), F.sha2(F.col("id").cast("string"), 256).alias("pax_name"), F.lit("G").alias("gds_pnr"), F.lit("BA1").alias("flight_number"),
        F.lit("2024-01-01").alias("departure_date"), F.lit(None).cast("string").alias("arrival_date"), F.lit("AAA-BBB").alias("sector"))
    rows.coalesce(1).write.parquet(str(tmp_path / "booking_exports.parquet"))
    pieces = PackedRun(spark, str(tmp_path)).split()
    tasks = pieces.groupBy(F.input_file_name()).count().collect()
    assert len(tasks) > 4 and sum(t["count"] for t in tasks) == 30000
    assert max(t["count"] for t in tasks) < 10000


def test_small_tables_are_not_spread(spark, tmp_path):
    spark.range(10).coalesce(1).write.parquet(str(tmp_path / "small"))
    small = spark.read.parquet(str(tmp_path / "small"))
    assert spread(small, "id") is small
