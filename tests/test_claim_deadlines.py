"""Deadlines of claims agree with the claim flags of the same journeys."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from skyledger.operators.claims import last_claim_day
from skyledger.plans import claims_table


def test_last_claim_day(spark):
    rows = spark.sql("""SELECT * FROM VALUES (3.0D, timestamp_ntz'2024-03-01 00:00:00'), (0.0D, timestamp_ntz'2024-03-01 00:00:00'),
                        (0.0D, timestamp_ntz'2024-03-01 09:30:00'), (4.0D, timestamp_ntz'2023-01-01 00:00:00') AS t(years, departure)""")
    found = [r[0] for r in rows.select(last_claim_day(F.col("years"), F.col("departure"))).collect()]
    assert found == [dt.date(2027, 3, 1), dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2027, 1, 1)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_deadlines_match_flags(spark, data_root, scale):
    folder, today = os.path.join(data_root, scale), dt.date(2026, 8, 20)
    rows = claims_table.claim_deadlines(spark, folder).collect()
    assert rows and [(r.days_left, r.connection_id) for r in rows] == sorted((r.days_left, r.connection_id) for r in rows)
    legs = spark.read.parquet(os.path.join(folder, "flight_legs.parquet")).select("leg_id", "connection_id").distinct()
    flags = claims_table.update_stored_time_limits(spark, folder).where("updated").join(legs, "leg_id")
    open_ones = flags.groupBy("connection_id").agg(F.max("is_time_limit_l1").alias("l1"), F.max("is_time_limit_l2").alias("l2")).where("l1 = 1 or l2 = 1")
    expected = {r.connection_id: (r.l1 == 1, r.l2 == 1) for r in open_ones.collect()}
    assert {r.connection_id: (r.deadline_l1 >= today, r.deadline_l2 >= today) for r in rows} == expected
    for r in rows:
        assert r.days_left == min((d - today).days for d in (r.deadline_l1, r.deadline_l2) if d >= today)
