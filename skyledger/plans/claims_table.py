"""Jobs over the stored leg table that keep its claim flags current and list
the journeys worth a claim. A rerun over the same data folder replaces a job's
table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import claims
from skyledger.operators.claims import claim_time_limits, missed_connections
from skyledger.operators.journeys import journey_eligibility
from skyledger.sources.lasting import output_table
from skyledger.sources.tables import read_table

FLAGS = ("is_time_limit_l1", "is_time_limit_l2")

# Delay (seconds) above which a journey is worth a claim.
CLAIM_DELAY_SECONDS = 600


def with_time_limits(legs: DataFrame, airports: DataFrame, claim_limits: DataFrame) -> DataFrame:
    """``legs`` with the claim flags of eligible journeys decided anew, and
    whether a leg belongs to one (``updated``). Other legs keep their flags."""
    judged = journey_eligibility(legs, airports).withColumns(
        {"eu_eligible": F.col("eu_eligible") & F.col("connection_id").isNotNull(), "departure": F.col("departure_date")}
        | {f"stored_{c}": F.col(c) for c in FLAGS} | {c: F.lit(None).cast("boolean") for c in FLAGS})
    out = claim_time_limits(judged, airports, claim_limits, ties=("leg_id",))
    flags = {c: F.when(F.col("eu_eligible"), F.coalesce(F.col(c).cast("int"), F.lit(0))).otherwise(F.col(f"stored_{c}"))
             for c in FLAGS}
    return out.withColumns(flags).select(*legs.columns, F.col("eu_eligible").alias("updated"))


def _stored_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_time_limits(*[read_table(spark, data_dir, t) for t in ("flight_legs", "airports", "claim_limits")])


def update_stored_time_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole leg table with current claim flags; a second update of
    the result changes nothing."""
    legs = output_table(spark, data_dir, "legs-time-limits").replace(_stored_legs(spark, data_dir))
    return legs.select("leg_id", *FLAGS, "updated")


def claim_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work list of journeys that can still be claimed, the most urgent first."""
    legs, airports, limits = (read_table(spark, data_dir, t) for t in ("flight_legs", "airports", "claim_limits"))
    judged = journey_eligibility(legs, airports).withColumn("departure", F.col("departure_date"))
    return claims.claim_deadlines(judged, airports, limits, ties=("leg_id",)).orderBy("days_left", "connection_id")


def claim_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible journeys within a time limit that were cancelled, diverted,
    delayed or missed a connection, one row each."""
    legs = missed_connections(_stored_legs(spark, data_dir)).where("updated")
    status, first, last = F.lower("status"), F.struct("leg_no", "leg_id", "from_airport"), F.struct("leg_no", "leg_id", "to_airport")
    some = lambda condition: F.coalesce(F.bool_or(condition), F.lit(False))
    journeys = legs.groupBy("connection_id").agg(
        F.count(F.lit(1)).alias("legs"), F.min(first)["from_airport"].alias("first_origin"),
        F.max(last)["to_airport"].alias("last_destination"), F.min("departure_date").alias("first_departure"),
        some(status.startswith("cancel")).alias("is_canceled"), some(status.startswith("diver")).alias("is_diverted"),
        some(F.col("is_miss_connection")).alias("is_missed"),
        some(F.col("delay_in_second") > CLAIM_DELAY_SECONDS).alias("is_delayed"),
        *[some(F.col(c) == 1).alias(f"open_{c[-2:]}") for c in FLAGS])
    worth = journeys.where("(open_l1 or open_l2) and (is_canceled or is_diverted or is_missed or is_delayed)")
    return output_table(spark, data_dir, "claim-candidates").replace(worth)


# DuckDB statement over the registered tables, given the results of the jobs it
# builds on as ``limits``, ``missed`` (flag_missed_connections).
CLAIM_CANDIDATES_SQL = """
SELECT connection_id, count(*) AS legs, arg_min(from_airport, (leg_no, leg_id)) AS first_origin,
       arg_max(to_airport, (leg_no, leg_id)) AS last_destination, min(departure_date) AS first_departure,
       coalesce(bool_or(lower(status) LIKE 'cancel%'), false) AS is_canceled,
       coalesce(bool_or(lower(status) LIKE 'diver%'), false) AS is_diverted,
       coalesce(bool_or(is_miss_connection), false) AS is_missed,
       coalesce(bool_or(delay_in_second > 600), false) AS is_delayed,
       bool_or(limits.is_time_limit_l1 = 1) AS open_l1, bool_or(limits.is_time_limit_l2 = 1) AS open_l2
FROM flight_legs JOIN limits USING (leg_id) JOIN missed USING (leg_id)
WHERE updated GROUP BY connection_id
HAVING (open_l1 OR open_l2) AND (is_canceled OR is_diverted OR is_missed OR is_delayed)
"""
